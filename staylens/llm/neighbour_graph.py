"""Approximate nearest neighbours by largest inner product, over a neighbour graph.

The graph starts from exact neighbours within small random cells and is refined by NN-descent:
the neighbours of a vector are compared with each other, since a neighbour of a neighbour is
likely to be one too.  Queries then walk the graph greedily, each step looking at the neighbours
of the best vectors found so far that haven't been looked at yet.

Equal vectors are one node, which keeps its smallest ids, so frequent vectors don't fill up a
neighbourhood.  For the graph, a component is added that gives all vectors the same length; the
largest inner product and the smallest angle then agree.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.llm.common import written

CELL, TABLES, NEIGHBOURS, LOCAL = 3000, 16, 30, 20


def _matrix(column) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Ids with vectors of finite numbers, not all zero, of the most frequent length."""
    given = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    given = given.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    sizes = given.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return given.where(F.size("vector") == (sizes.size if sizes else 0))


def _best(edges: DataFrame, keep: int, key: str = "a", other: str = "b") -> DataFrame:
    """The ``keep`` highest-scored distinct partners of each node."""
    order = Window.partitionBy(key).orderBy(F.desc("score"), other)
    return (edges.groupBy(key, other).agg(F.max("score").alias("score"))
            .withColumn("place", F.row_number().over(order)).where(F.col("place") <= keep).drop("place"))


def _top_pairs(ids: np.ndarray, matrix: np.ndarray, keep: int):
    """For each of some vectors, its ``keep`` best others: three arrays of pairs and scores."""
    matrix, keep = matrix.astype(np.float32), min(keep, len(ids) - 1)
    best, top = np.zeros((len(ids), keep), np.int64), np.zeros((len(ids), keep), np.float32)
    for start in range(0, len(ids) if keep else 0, 512):  # a few rows at a time, for bounded memory
        scores = matrix[start:start + 512] @ matrix.T
        rows = np.arange(len(scores))
        scores[rows, start + rows] = -np.inf
        part = np.argpartition(-scores, keep - 1, axis=1)[:, :keep]
        best[start:start + 512], top[start:start + 512] = part, np.take_along_axis(scores, part, 1)
    return np.repeat(ids, keep), ids[best].ravel(), top.ravel()


def _edge_batch(parts) -> pa.RecordBatch:
    a, b, score = (np.concatenate(x) for x in zip(*parts))
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(score.astype(np.float32))], ["a", "b", "score"])


def neighbour_graph(nodes: DataFrame, rounds: int = 2) -> DataFrame:
    """Edges ``a``, ``b``, ``score`` from each node to about its nearest others.

    ``nodes`` has a long ``node`` and a ``unit`` vector of equal length for all.
    """
    count, first = nodes.count(), nodes.select(F.size("unit").alias("n")).first()
    if count < 2:
        return nodes.sparkSession.createDataFrame([], "a long, b long, score float")
    bits = max(0, round(np.log2(count / CELL)))
    planes = np.random.default_rng(11).normal(size=(first.n, TABLES * bits))

    def cells(batches):
        for batch in batches:
            if batch.num_rows:
                signs = (_matrix(batch.column("unit")) @ planes > 0).reshape(batch.num_rows, TABLES, bits)
                cell = signs @ (1 << np.arange(bits)) * TABLES + np.arange(TABLES)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("node"), pa.array(list(cell.astype(np.int64)), pa.list_(pa.int64()))], ["node", "cells"])

    placed = written(nodes.mapInArrow(cells, "node long, cells array<long>")
                     .select("node", F.explode("cells").alias("cell")), "cells")
    parts = placed.groupBy("cell").agg(F.ceil(F.count("*") / (2 * CELL)).alias("parts"))  # a full cell is split at random
    placed = placed.join(parts, "cell").withColumn("part", F.pmod(F.xxhash64("node", "cell"), F.col("parts")))

    def within(table):
        return pa.Table.from_batches([_edge_batch([_top_pairs(
            table["node"].to_numpy(), _matrix(table["unit"].combine_chunks()), NEIGHBOURS)])])

    edges = placed.join(nodes, "node").select("cell", "part", "node", "unit").groupBy("cell", "part").applyInArrow(
        within, "a long, b long, score float")
    graph = written(_best(edges, NEIGHBOURS), "graph")

    def compare(batches):
        for batch in batches:
            found = []
            ids, units = batch.column("ids"), batch.column("units")
            for i in range(batch.num_rows):
                own = ids[i].values.to_numpy()
                if len(own) > 1:
                    found.append(_top_pairs(own, _matrix(units[i].values), 8))
                if len(found) >= 2000:
                    yield _edge_batch(found)
                    found = []
            if found:
                yield _edge_batch(found)

    for _ in range(rounds):
        near = _best(graph, LOCAL)
        back = _best(graph, LOCAL, key="b", other="a").select(F.col("b").alias("a"), F.col("a").alias("b"))
        around = near.select("a", "b").union(back).distinct().join(nodes.withColumnRenamed("node", "b"), "b")
        lists = around.groupBy("a").agg(F.collect_list("b").alias("ids"), F.collect_list("unit").alias("units"))
        better = lists.select("ids", "units").mapInArrow(compare, "a long, b long, score float")
        graph = written(_best(graph.unionByName(better), NEIGHBOURS), "graph")
    return graph


def nearest(vectors: DataFrame, is_query, k: int = 20, steps: int = 5, opened: int = 8,
            id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id``, ``rank``, the found id and ``score`` of the ``k`` nearest of each query.

    ``is_query`` is a condition on the ids (a long column).  Nearest means the largest inner
    product, then the smaller id; a row isn't its own neighbour, but equal vectors are neighbours.
    Vectors that are null, all zero, of another length or hold a null or non-finite number take
    no part.  Rows with equal ids count once (with any of their vectors, if these differ), and an empty
    table gives an empty result.  Each of the ``steps`` looks at the links of the ``opened`` best
    vectors that a query has found and not looked at.
    """
    given = _usable(vectors, id_col, vector_col).dropDuplicates(["id"])
    given = written(given.withColumn("square", F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)), "vectors")
    longest = given.agg(F.max("square")).first()[0] or 0.0
    first = Window.partitionBy("vector").orderBy("id")
    kept = given.withColumn("place", F.row_number().over(first)).where(F.col("place") <= k + 1)
    rest = F.sqrt(F.greatest(F.lit(0.0), F.lit(longest) - F.col("square")))
    nodes = written(kept.groupBy("vector").agg(
        F.min("id").alias("node"), F.sort_array(F.collect_list("id")).alias("ids"),
        F.first("square").alias("square")).select("node", "ids", "vector", F.concat("vector", F.array(rest)).alias("unit")), "nodes")
    graph = neighbour_graph(nodes.select("node", "unit"))
    both = written(graph.select("a", "b").union(_best(graph, NEIGHBOURS, key="b", other="a").select("b", "a")).distinct(), "links")

    queries = given.where(is_query(F.col("id"))).select(F.col("id").alias("query_id"), F.col("vector").alias("query"))
    queries = written(queries.join(nodes.select("node", F.col("vector").alias("query")), "query"), "queries")

    def scored(found: DataFrame) -> DataFrame:
        product = F.aggregate(F.zip_with("query", "vector", lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
        return (found.join(nodes.select("node", "vector"), "node").join(queries.select("query_id", "query"), "query_id")
                .select("query_id", "node", product.alias("score"), F.lit(False).alias("seen")))

    own = queries.select("query_id", "node")
    step = own.unionByName(own.join(both, F.col("node") == F.col("a")).select("query_id", F.col("b").alias("node")))
    found = written(scored(step.distinct()), "found")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "node")
    unseen = Window.partitionBy("query_id", "seen").orderBy(F.desc("score"), "node")
    for _ in range(steps):
        ranked = found.withColumn("place", F.row_number().over(best)).withColumn("turn", F.row_number().over(unseen))
        now = ~F.col("seen") & (F.col("place") <= 2 * k + 1) & (F.col("turn") <= opened)
        new = ranked.where(now).join(both, F.col("node") == F.col("a")).select("query_id", F.col("b").alias("node")).distinct()
        new = new.join(found.select("query_id", "node"), ["query_id", "node"], "left_anti")
        old = ranked.where(F.col("place") <= 4 * k).select("query_id", "node", "score", (F.col("seen") | now).alias("seen"))
        found = written(old.unionByName(scored(new)), "found")

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), id_col)
    return (found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1)
            .join(nodes.select("node", "ids"), "node").select("query_id", F.explode("ids").alias(id_col), "score")
            .where(F.col(id_col) != F.col("query_id")).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k).select("query_id", "rank", id_col, "score"))

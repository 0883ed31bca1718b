"""Exact top-k search by inner product, with a KD-tree per shard.

Vectors are dealt evenly to shards.  Each shard is split at medians into a tree whose nodes carry
tight bounding boxes.  No vector of a box can score higher with a query than the box's best corner,
so a query opens its most promising node first and is done once no open node can reach its k-th
best score.  Every query searches one shard first; the k-th score found there is passed on, so that
the other shards open only boxes that could still change the result.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.llm.common import written

TREE = "n_dims int, shard int, ids binary, points binary, edges binary, low binary, high binary"
# Squared lengths stay below this, so every inner product fits a long.
LONGEST = float(2**62)


def grow_tree(ids: np.ndarray, points: np.ndarray, leaf_rows: int) -> dict[str, np.ndarray]:
    """Order points so that each node of a complete binary tree holds a slice of them.

    Nodes are numbered from the root down: the children of ``i`` are ``2i + 1`` and ``2i + 2``.
    ``edges`` has first and last row of each node, ``low`` and ``high`` the corners of its box.
    """
    ids, points = ids.copy(), points.copy()
    depth = max(0, math.ceil(math.log2(len(ids) / leaf_rows)))
    slices, edges, low, high = [(0, len(ids))], [], [], []
    for level in range(depth + 1):
        halves = []
        for start, end in slices:
            part = points[start:end]
            low.append(part.min(axis=0))
            high.append(part.max(axis=0))
            if level < depth:
                middle = (end - start) // 2
                order = np.argpartition(part[:, (high[-1] - low[-1]).argmax()], middle)
                points[start:end], ids[start:end] = part[order], ids[start:end][order]
                halves += [(start, start + middle), (start + middle, end)]
        edges += slices
        slices = halves
    return {"ids": ids, "points": points, "edges": np.array(edges), "low": np.array(low), "high": np.array(high)}


def search_tree(tree: dict[str, np.ndarray], query_ids: np.ndarray, queries: np.ndarray, floors: np.ndarray,
                k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best-first search of many queries at once: row of the query, id and score of what was found.

    ``floors`` are scores that a result must reach.  Each round opens the best node of every query:
    an inner node adds the bounds of its children, a leaf is scored.
    """
    ids, points, edges, low, high = (tree[name] for name in ("ids", "points", "edges", "low", "high"))
    # Sums of whole numbers below 2**53 are exact in doubles; larger ones are computed as Python integers.
    largest = max(abs(int(a.min())) + abs(int(a.max())) for a in (points, queries))
    number = float if queries.shape[1] * largest**2 < 2**53 else object
    queries, points, low, high = (a.astype(number) for a in (queries, points, low, high))
    n, inner = len(queries), len(edges) // 2
    bounds = np.full((n, len(edges)), -np.inf, dtype=number)
    bounds[:, 0] = np.inf
    scores = np.full((n, k), -np.inf, dtype=number)
    found = np.zeros((n, k), dtype=np.int64)
    kth = floors.astype(number)
    while True:
        node = bounds.argmax(axis=1)
        bound = bounds[np.arange(n), node]
        live = np.flatnonzero((bound >= kth) & (bound > -np.inf))
        if not len(live):
            row, place = np.nonzero(scores > -np.inf)
            return row, found[row, place], scores[row, place].astype(np.int64)
        node = node[live]
        bounds[live, node] = -np.inf
        opened = node < inner
        for child in (2 * node[opened] + 1, 2 * node[opened] + 2):
            query = queries[live[opened]]
            bounds[live[opened], child] = np.maximum(query * low[child], query * high[child]).sum(axis=1)
        for leaf in np.unique(node[~opened]):
            rows = live[node == leaf]
            start, end = edges[leaf]
            score = queries[rows] @ points[start:end].T
            row, place = np.nonzero((score >= kth[rows, None]) & (ids[start:end] != query_ids[rows, None]))
            if not len(row):
                continue
            better = np.unique(row)
            merged = sorted(zip(
                np.concatenate([np.repeat(better, k), row]).tolist(),
                (-np.concatenate([scores[rows[better]].ravel(), score[row, place]])).tolist(),
                np.concatenate([found[rows[better]].ravel(), ids[start + place]]).tolist()))
            for at, best in itertools.groupby(merged, key=lambda x: x[0]):
                best = list(itertools.islice(best, k))
                scores[rows[at]] = [-x[1] for x in best]
                found[rows[at]] = [x[2] for x in best]
            kth[rows[better]] = np.maximum(kth[rows[better]], scores[rows[better], -1])


def _trees(leaf_rows: int):
    def grow(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        points = table["point"].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)
        tree = grow_tree(table["id"].to_numpy(), points, leaf_rows)
        row = {"n_dims": key[0].as_py(), "shard": key[1].as_py()} | {name: a.tobytes() for name, a in tree.items()}
        return pa.Table.from_pylist([row], pa.schema(
            [("n_dims", pa.int32()), ("shard", pa.int32()), *((name, pa.binary()) for name in tree)]))
    return grow


def _searched(blocks: DataFrame, trees: DataFrame, k: int) -> DataFrame:
    """Search each block of queries in the tree of its shard."""
    def search(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                n_dims = batch["n_dims"][row].as_py()
                tree = {name: np.frombuffer(batch[name][row].as_buffer(), np.int64)
                        for name in ("ids", "points", "edges", "low", "high")}
                tree |= {name: tree[name].reshape(-1, 2 if name == "edges" else n_dims)
                         for name in ("points", "edges", "low", "high")}
                block = batch["queries"][row].values
                query_ids = block.field("id").to_numpy()
                found = search_tree(tree, query_ids, block.field("point").flatten().to_numpy().reshape(-1, n_dims),
                                    block.field("floor").to_numpy(zero_copy_only=False), k)
                yield pa.RecordBatch.from_arrays([pa.array(query_ids[found[0]]), *map(pa.array, found[1:])],
                                                 ["query_id", "vec_id", "score"])
    return blocks.join(trees, ["n_dims", "shard"]).mapInArrow(search, "query_id long, vec_id long, score long")


def top_scores(vectors: DataFrame, is_query, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding",
               scale: int = 1024, shard_rows: int = 32_768, leaf_rows: int = 256, block_rows: int = 2048) -> DataFrame:
    """The ``k`` highest integer inner products of each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Components count as ``floor(scale * x)``.  ``is_query`` takes the id column and tells which rows
    are queries; each is compared with every other row, and ties go to the smaller id.  Rows without
    an id and vectors that are null, empty or hold null or non-finite components take no part, nor do
    those so long that a score might not fit a long.  Only vectors of the same length are compared.
    Of rows that share an id, the one with the smallest vector counts.  An empty table gives an empty
    result.
    """
    def number(x: Column) -> Column:
        return x.cast("double")

    usable = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")).where(
        F.col("id").isNotNull() & (F.size("vector") > 0)
        & F.forall("vector", lambda x: x.isNotNull() & (F.abs(number(x)) < 2.0**40))
        & (F.aggregate("vector", F.lit(0.0), lambda total, x: total + (F.abs(number(x)) * scale + 1) ** 2) < LONGEST))
    points = written(
        usable.select("id", F.transform("vector", lambda x: F.floor(number(x) * scale).cast("long")).alias("point"))
        .groupBy("id").agg(F.min("point").alias("point")).withColumn("n_dims", F.size("point")), "points")
    # Small tables have 16 shards all the same, so that several tasks share the work.
    shards = max(16, -(-points.count() // shard_rows))
    trees = written(points.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"))
                    .groupBy("n_dims", "shard").applyInArrow(_trees(leaf_rows), TREE), "trees")

    queries = points.where(is_query(F.col("id")))
    n_blocks = -(-queries.count() // block_rows) or 1
    queries = queries.withColumn("block", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(n_blocks)).cast("int"))
    home = F.col("block") % shards

    def blocks(rows: DataFrame, floor: Column) -> DataFrame:
        return rows.groupBy("n_dims", "block").agg(
            F.collect_list(F.struct("id", "point", floor.cast("double").alias("floor"))).alias("queries"))

    nowhere = F.lit(float("-inf"))
    first = written(_searched(blocks(queries, nowhere).withColumn("shard", home), trees, k), "first_scores")
    kth = first.groupBy(F.col("query_id").alias("id")).agg(
        F.when(F.count("*") == k, F.min("score")).alias("kth"))
    others = F.explode(F.array_remove(F.sequence(F.lit(0), F.lit(shards - 1)), home))
    rest = _searched(blocks(queries.join(kth, "id", "left"), F.coalesce("kth", nowhere)).withColumn("shard", others),
                     trees, k)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (first.unionByName(rest).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))

"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.llm.common import written


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its smallest id) of every node of the edges ``a``, ``b``.

    Each round points every node at its smallest smaller neighbour and the others of these at that
    one too, then lets nodes skip to where the node they point at points.  It ends when all
    nodes point at one that points nowhere.  A node's larger neighbours, which may be very many,
    are never gathered in one place.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b")
    smaller = Window.partitionBy("a").orderBy("b")
    while True:
        ordered = edges.select("a", "b", F.min("b").over(smaller).alias("least"), F.lag("b").over(smaller).alias("before"))
        # (a, least) once, and (b, least) for each further neighbour once
        pointed = ordered.where("before is null or before != b").select(
            F.when(F.col("before").isNull(), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("least").alias("b"),
            F.col("before").isNotNull().alias("more"))
        pointed = written(pointed, "edges")
        onward = pointed.groupBy(F.col("a").alias("b")).agg(F.min("b").alias("next"))
        edges = written(pointed.join(onward, "b", "left").select(
            "a", F.coalesce("next", "b").alias("b"), (F.col("more") | F.col("next").isNotNull()).alias("more")), "edges")
        if edges.where("more").isEmpty():
            break
    roots = edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)

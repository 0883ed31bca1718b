"""Merkle manifest of a dataset: one root digest that vouches for every row.

The rows of a group, in id order, are the leaves of a tree, and so are the groups' digests of a tree
above them.  At every level each node finds its siblings by equijoins with their computed places, and
the first node of each run of siblings emits the parent.  A row's path lists its siblings up to the
root: whoever has it can check the row alone.

Places come from one sort over range partitions and a table of one row per partition and group, so
a group that holds most rows is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.llm.common import written

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*texts: Column | str) -> Column:
    return F.sha2(F.concat(*texts), 256)


def row_digest(*columns: str) -> Column:
    """Digest of a row's values, each as ``-`` for null or its UTF-8 length, a colon and itself."""
    texts = [F.col(c).cast("string") for c in columns]
    return digest(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts))


def proof_digest(path: str = "path") -> Column:
    """Digest of all siblings on a path."""
    return digest(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""))


def folded(leaf: str, path: str = "path") -> Column:
    """The root that a leaf and its path lead to."""
    return F.aggregate(path, F.col(leaf), lambda found, step: digest(step["before"], found, step["after"]))


def no_steps() -> Column:
    return F.array().cast("array<struct<before:string,after:string>>")


def _ordered(rows: DataFrame, *order: str) -> DataFrame:
    """Sort rows and number them: ``row`` ascends, with gaps between partitions (``part``)."""
    return written(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                   .withColumn("row", F.monotonically_increasing_id())
                   .withColumn("part", F.shiftright("row", 33)), "ordered")


def _parts(ordered: DataFrame) -> DataFrame:
    """Per group and partition: what to add to ``row`` for the place in the group; the group's size."""
    group = Window.partitionBy("group")
    return (ordered.groupBy("group", "part").agg(F.min("row").alias("first"), F.count("*").alias("rows"))
            .select("group", "part", F.sum("rows").over(group).alias("size"),
                    (F.sum("rows").over(group.orderBy("part")) - F.col("rows") - F.col("first")).alias("shift")))


def _with_siblings(nodes: DataFrame, arity: int) -> DataFrame:
    """Add the digests of the siblings ``before`` and ``after`` each node."""
    slot = F.col("place") % arity
    found = nodes
    for shift in range(1, arity):
        sibling = nodes.select("tree", (F.col("place")).alias("sibling"), F.col("digest").alias(f"sibling_{shift}"))
        found = (found.withColumn("sibling", F.col("place") - slot + (slot + shift) % arity)
                 .join(sibling, ["tree", "sibling"], "left").drop("sibling"))

    def joined(wanted) -> Column:
        return F.concat_ws("", *(F.when(wanted(slot + s), F.col(f"sibling_{s}")) for s in range(1, arity)))

    return (found.withColumn("before", joined(lambda place: place >= arity))
            .withColumn("after", joined(lambda place: place < arity))
            .drop(*(f"sibling_{s}" for s in range(1, arity))))


def _climb(nodes: DataFrame, arity: int) -> tuple[list[DataFrame], DataFrame]:
    """All levels with their siblings, leaves first, and the roots; a lone node is its own root."""
    levels, size = [], nodes.agg(F.max("size")).first()[0] or 0
    while size > 1:
        levels.append(written(_with_siblings(nodes, arity), "level"))
        nodes = levels[-1].where(F.col("place") % arity == 0).select(
            "tree", F.floor(F.col("place") / arity).alias("place"), F.ceil(F.col("size") / arity).alias("size"),
            F.when(F.col("size") > 1, digest("digest", "after")).otherwise(F.col("digest")).alias("digest"))
        size = -(-size // arity)
    return levels, nodes


def _descend(levels: list[DataFrame], roots: DataFrame, arity: int, *inherited: str) -> DataFrame:
    """Hand ``path`` and the inherited columns from the roots down to the leaves."""
    for level in reversed(levels):
        parents = roots.select("tree", F.col("place").alias("parent"), F.col("path").alias("upper"), *inherited)
        step = F.when(F.col("size") > 1, F.array(F.struct("before", "after"))).otherwise(no_steps())
        roots = (level.withColumn("parent", F.floor(F.col("place") / arity)).join(parents, ["tree", "parent"])
                 .withColumn("path", F.concat(step, "upper")).drop("parent", "upper", "before", "after"))
    return roots


def manifest(docs: DataFrame, fields: tuple[str, ...] = FIELDS, id_col: str = "doc_id", group_col: str = "source",
             arity: int = 3, received: dict[str, str] | None = None) -> DataFrame:
    """Per row: the id, ``leaf``, ``subroot`` of its group, ``root``, ``path`` and ``received``.

    ``leaf`` covers ``fields``.  Every ``arity`` nodes become one, the last of a level perhaps fewer.
    Groups are ordered by their UTF-8 bytes, null first; rows by id (null first), then by digest, so
    that repeated rows give the same tree in any order of input.  ``received`` is the leaf that a row
    has now: the argument names, for fields that may have changed, the column with the present value.
    An empty table gives an empty result.
    """
    now = row_digest(*((received or {}).get(field, field) for field in fields))
    name = F.col(group_col).cast("string").cast("binary")
    leaves = written(docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.concat(F.lit(b"\x01"), name), F.lit(b"")).alias("group"),
        row_digest(*fields).alias("digest"), now.alias("received")), "leaves")
    leaves = _ordered(leaves, "group", "id", "digest", "received")
    parts = written(_parts(leaves), "parts")

    groups = _ordered(parts.select(F.lit(0).alias("group"), F.col("group").alias("name")).distinct(), "group", "name")
    n_groups = groups.count()
    trees = groups.join(_parts(groups), ["group", "part"]).select(
        F.col("name").alias("group"), (F.col("row") + F.col("shift")).alias("tree"))
    nodes = leaves.join(parts.join(trees, "group"), ["group", "part"]).select(
        "tree", (F.col("row") + F.col("shift")).alias("place"), "size", "digest", "id", "received",
        F.col("digest").alias("leaf"))

    levels, subroots = _climb(nodes, arity)
    tops = subroots.select(F.lit(0).alias("tree"), F.col("tree").alias("place"), F.lit(n_groups).alias("size"),
                           "digest", F.col("tree").alias("member"), F.col("digest").alias("subroot"))
    top_levels, top = _climb(tops, arity)
    members = _descend(top_levels, top.select("*", F.col("digest").alias("root"), no_steps().alias("path")), arity, "root")
    subroots = subroots.join(members.select(F.col("member").alias("tree"), "path", "subroot", "root"), "tree")
    return _descend(levels, subroots, arity, "subroot", "root").select(
        F.col("id").alias(id_col), "leaf", "subroot", "root", "path", "received")

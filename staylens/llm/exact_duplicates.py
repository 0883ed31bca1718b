"""Exact duplicates by deterministic block naming.

A text without its white space is cut into blocks of fixed size.  The distinct blocks are sorted
and named by integers; then adjacent names are paired and the distinct pairs named in turn,
until one name is left of each document.  Names stand for equal contents and for nothing else,
so two documents with as many blocks have the same last name exactly if their texts are equal:
no hash decides.

Copies are named once per batch of rows before anything is shuffled, so a text that a third of
the documents share travels a few times, not once per document.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.llm.common import small_batches, written

WHITE = b" \t\n\x0b\x0c\r"


def _ranked(values: DataFrame, *columns: str) -> DataFrame:
    """Add ``name``: an integer for each distinct combination, by sorted order within a bucket.

    Rows are dealt to buckets by a hash, which only spreads the work: equal values meet in one
    bucket, where their rank tells them from all others.
    """
    buckets = 4 * int(values.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket = F.pmod(F.xxhash64(*columns), F.lit(buckets))
    rank = F.dense_rank().over(Window.partitionBy("bucket").orderBy(*columns))
    return (values.withColumn("bucket", bucket)
            .withColumn("name", F.shiftleft("bucket", 40) + rank).drop("bucket"))


def _cut(batches, block_bytes: int, id_col: str):
    """Cut texts into blocks; each batch carries every distinct block once, in ``fresh``."""
    ref = pa.struct([("batch", pa.int64()), ("number", pa.int32())])
    block_of = pa.struct([("ref", ref), ("block", pa.binary())])
    for batch in small_batches(batches, rows=8192):
        first = batch.column(0)[0].as_py()
        known: dict[bytes, dict] = {}
        digests, refs, fresh = [], [], []
        for text in batch.column(2):
            data = (text.as_buffer().to_pybytes() if text.is_valid else b"").translate(None, WHITE)
            digests.append(hashlib.sha256(data).hexdigest())
            own, new = [], []
            for start in range(0, len(data) or 1, block_bytes):
                block = data[start:start + block_bytes]
                if block not in known:
                    known[block] = {"batch": first, "number": len(known)}
                    new.append({"ref": known[block], "block": block})
                own.append(known[block])
            refs.append(own)
            fresh.append(new)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), batch.column(3), pa.array(digests, pa.string()),
             pa.array(refs, pa.list_(ref)), pa.array(fresh, pa.list_(block_of))],
            ["row", id_col, "n_chars", "text_sha256", "refs", "fresh"])


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 block_bytes: int = 16_384, row_col: str | None = None) -> DataFrame:
    """Per row: ``row``, the id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when they are identical without ASCII white space.  Of equal texts the row
    with the most code points stays, then the smallest id; of rows that are equal in both, the
    first.  A null text counts as empty, null ids come last, and an empty table gives an empty
    result.  ``row`` is the distinct number that ``row_col`` holds for each row; without one, rows
    are numbered here, and only this result knows the numbers.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    ref = "struct<batch:bigint,number:int>"
    cut = written(docs.select(
        (F.col(row_col) if row_col else F.monotonically_increasing_id()).alias("row"), id_col, F.col(text_col).cast("string").alias("text"),
        F.coalesce(F.length(text_col), F.lit(0)).alias("n_chars")).mapInArrow(
            lambda batches: _cut(batches, block_bytes, id_col),
            f"row long, `{id_col}` {kind}, n_chars int, text_sha256 string, refs array<{ref}>, "
            f"fresh array<struct<ref:{ref},block:binary>>"), "blocks")

    blocks = cut.select(F.explode("fresh").alias("x")).select("x.ref.*", "x.block")
    names = _ranked(blocks, "block").select("batch", "number", "name")
    parts = written(
        cut.select("row", F.size("refs").alias("n_blocks"), F.posexplode("refs").alias("pos", "ref"))
        .select("row", "n_blocks", "pos", "ref.*").join(names, ["batch", "number"])
        .select("row", "n_blocks", "pos", "name"), "names")
    whole = parts.where("n_blocks = 1").select("row", "n_blocks", "name")
    most = parts.agg(F.max("n_blocks")).first()[0] or 1
    parts, left = parts.where("n_blocks > 1"), most
    while left > 1:
        pairs = parts.groupBy("row", "n_blocks", F.floor(F.col("pos") / 2).cast("int").alias("pos")).agg(
            F.max(F.when(F.col("pos") % 2 == 0, F.col("name"))).alias("left"),
            F.coalesce(F.max(F.when(F.col("pos") % 2 == 1, F.col("name"))), F.lit(-1)).alias("right"))
        pairs = written(pairs, "pairs")
        named = _ranked(pairs.select("left", "right").distinct(), "left", "right")
        parts = written(pairs.join(named, ["left", "right"]).select("row", "n_blocks", "pos", "name"), "names")
        left = -(-left // 2)
    whole = whole.unionByName(parts.select("row", "n_blocks", "name"))

    rows = written(cut.drop("refs", "fresh").join(whole, "row"), "identities")
    best = F.struct((-F.col("n_chars")).alias("n"), F.col(id_col).isNull().alias("no_id"),
                    F.col(id_col).alias("id"), F.col("row").alias("first"))
    groups = rows.groupBy("n_blocks", "name").agg(F.count("*").alias("group_size"), F.min(best).alias("best"))
    return rows.join(groups, ["n_blocks", "name"]).select(
        id_col, F.col("best.id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("best.first")).alias("kept"), "text_sha256", "row")

"""Token ids of a corpus as compressed binary blocks, in document order.

``write_token_files`` sorts the documents by id over range partitions, encodes their whole
texts, ends each with an end id, and packs whole documents into blocks (see ``id_coder``).  A
block can be read without any other.  Blocks are stored as rows of a Parquet table, so Spark's
commit protocol leaves no half-written files behind a lost executor, and any store that Spark
reaches will do.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.common import small_batches
from staylens.llm.id_coder import decode_block, encode_block
from staylens.llm.word_tokens import word_tokens


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 1,
                      block_ids: int = 1 << 20, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write blocks of about ``block_ids`` ids; a longer document gets a block of its own.

    A null text counts as empty and leaves only the end id.  Rows with equal or null ids are all
    written, nulls first, and an empty table gives an empty one.
    """
    def encode(batches):
        tokens, part = word_tokens(tokenizer_file), TaskContext.get().partitionId()
        end = np.array([end_id], "<u4").tobytes()
        start, held, keys, sizes, data = 0, 0, [], [], []

        def block():
            ids = np.frombuffer(b"".join(data), "<u4")
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([start], pa.int64()), pa.array([len(ids)], pa.int64()),
                 pa.array([keys]).cast(pa.list_(kind)), pa.array([sizes], pa.list_(pa.int64())),
                 pa.array([encode_block(ids)], pa.binary())],
                ["part", "start", "n_ids", "keys", "sizes", "block"])

        kind = pa.null()
        for batch in small_batches(batches):
            kind = batch.column(0).type
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = tokens.encode(text) + end
                if keys and held + len(ids) // 4 > block_ids:
                    yield block()
                    start, held, keys, sizes, data = start + held, 0, [], [], []
                keys.append(key)
                sizes.append(len(ids) // 4)
                data.append(ids)
                held += len(ids) // 4
        if keys:
            yield block()

    kind = docs.schema[id_col].dataType.simpleString()
    (docs.select(id_col, text_col).repartitionByRange(id_col).sortWithinPartitions(id_col)
     .mapInArrow(encode, f"part int, start long, n_ids long, keys array<{kind}>, sizes array<long>, block binary")
     .write.option("compression", "none").parquet(path))


def read_token_files(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """Per document: its id, ``start`` (ids of all documents before it) and its ``ids``.

    Ids are little-endian unsigned 32-bit integers.  A damaged block fails the read.
    """
    blocks = spark.read.parquet(path)
    # One number per written partition, whatever the number of documents.
    sizes = {row.part: row.n for row in blocks.groupBy("part").agg(F.sum("n_ids").alias("n")).collect()}
    before, total = {}, 0
    for part in sorted(sizes):
        before[part], total = total, total + sizes[part]
    kind = blocks.schema["keys"].dataType.elementType.simpleString()

    def decode(batches):
        for batch in small_batches(batches, rows=1):
            ids = decode_block(batch.column("block")[0].as_py())
            keys, sizes = batch.column("keys").flatten(), batch.column("sizes").flatten().to_numpy()
            ends = np.cumsum(sizes)
            start = before[batch.column("part")[0].as_py()] + batch.column("start")[0].as_py()
            values = [ids[a:b].astype("<u4").tobytes() for a, b in zip(ends - sizes, ends)]
            yield pa.RecordBatch.from_arrays([keys, pa.array(start + ends - sizes), pa.array(values, pa.binary())],
                                             [id_col, "start", "ids"])

    return blocks.select("part", "start", "keys", "sizes", "block").mapInArrow(
        decode, f"`{id_col}` {kind}, start long, ids binary")

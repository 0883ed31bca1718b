"""Small helpers shared by the training-data operators."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from staylens.session import run_path


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_source(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{table}.parquet")


_temporary: list[list[str]] = []


def written(df: DataFrame, name: str, lasting: bool = False) -> DataFrame:
    """Write ``df`` once to a new folder below the shared folder and return a scan of it.

    Later stages then read files instead of repeating the work, and a lost executor costs
    only its own tasks.  Inside ``temporary_tables``, only ``lasting`` tables stay.
    """
    path = run_path(df.sparkSession, "llm", name)
    df.write.parquet(path)
    if _temporary and not lasting:
        _temporary[-1].append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that ``written`` makes inside the block when it ends."""
    _temporary.append([])
    try:
        yield
    finally:
        for path in _temporary.pop():
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def small_batches(batches: Iterable[pa.RecordBatch], rows: int = 1024) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that few texts are Python objects at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


class BoundedTable(dict):
    """A lookup table that computes missing values and forgets those not used for long.

    ``compute`` must depend on the key alone.  When ``limit`` values are held, they become the
    older half, from which values in use are taken back; so at most twice as many are kept.
    Keys of more than ``longest`` characters are computed each time.
    """

    def __init__(self, compute, limit: int, longest: int = 48):
        super().__init__()
        self.compute, self.limit, self.longest, self.older = compute, limit, longest, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        if len(key) <= self.longest:
            if len(self) >= self.limit:
                self.older = dict(self)
                self.clear()
            self[key] = value
        return value

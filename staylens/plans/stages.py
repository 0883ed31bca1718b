"""The batch chain as materialised stages: merged → cleaned → featured → split.

Each stage is written once per application and source folder (overwriting, never
appending) and read back, so later stages plan against a file scan instead of re-deriving
every statistic before them, and any stage can be rerun alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens import presets
from staylens.operators import clean, features, merge
from staylens.session import output_path, source_key
from staylens.sources.tables import read_table, source_state, write_parquet

_written: dict[tuple, tuple] = {}


def stage_path(spark: SparkSession, source_dir: str, name: str) -> str:
    return output_path(spark, source_key(source_dir), name)


def stage_table(spark: SparkSession, source_dir: str, name: str, build) -> DataFrame:
    """Write ``build()`` once per application and state of the source folder, then scan the written table."""
    key, state = (spark.sparkContext.applicationId, source_dir, name), source_state(spark, source_dir)
    path = stage_path(spark, source_dir, name)
    if _written.get(key) != state:
        write_parquet(build(), path)
        _written[key] = state
    return spark.read.parquet(path)


def forget_stages() -> None:
    """Drop the record of written stages, so the next call recomputes and overwrites them."""
    _written.clear()


def bulk(spark, source_dir) -> DataFrame:
    return read_table(spark, source_dir, "bulk_listings")


def crawl(spark, source_dir) -> DataFrame:
    return read_table(spark, source_dir, "scraped_listings")


def merged(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merged listings (17 columns), written as a stage table."""
    return stage_table(spark, source_dir, "merged_listings",
                  lambda: merge.merge_sources(bulk(spark, source_dir), crawl(spark, source_dir)))


def cleaned(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned listings (18 columns), written as a stage table."""
    return stage_table(spark, source_dir, "cleaned_listings",
                  lambda: clean.clean_listings(merged(spark, source_dir)))


def featured(spark: SparkSession, source_dir: str) -> DataFrame:
    """Featured listings (26 columns, Low class dropped), written as a stage table."""
    return stage_table(spark, source_dir, "featured_listings",
                  lambda: features.featured_listings(cleaned(spark, source_dir)))


def split_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Featured rows with ``stratum`` and ``split`` (80/20 by class and room type, seed 42)."""
    return stage_table(spark, source_dir, "split_listings",
                  lambda: features.stratified_split(featured(spark, source_dir), test_ratio=0.2,
                                                    seed=presets.SEED))


def ready(spark: SparkSession, source_dir: str) -> DataFrame:
    """Model-ready rows (15 columns), written as a stage table."""
    f = featured(spark, source_dir)
    return stage_table(spark, source_dir, "ready_listings", lambda: f.select(*features.ready_columns(f)))


def ready_split(spark: SparkSession, source_dir: str) -> DataFrame:
    s = split_rows(spark, source_dir)
    return s.select(*features.ready_columns(featured(spark, source_dir)), "split")


def train_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return stage_table(spark, source_dir, "train",
                  lambda: ready_split(spark, source_dir).where(F.col("split") == "train").drop("split"))


def test_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return stage_table(spark, source_dir, "test",
                  lambda: ready_split(spark, source_dir).where(F.col("split") == "test").drop("split"))


def write_all(spark: SparkSession, source_dir: str) -> None:
    """Materialise every stage of the chain (merged, cleaned, featured, ready, train, test)."""
    for stage in (merged, cleaned, featured, split_rows, ready, train_rows, test_rows):
        stage(spark, source_dir)

"""Declared-schema scans of the raw listing tables and the Parquet/CSV/JSON sinks.

A source folder holds one Parquet file (or folder) per table, named ``<table>.parquet``.
Scans always use the declared schema, so a drifted file fails fast instead of being
re-inferred, and Catalyst can push filters and column pruning into the Parquet reader.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S, _D, _L, _I, _B, _TS = (
    T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType(), T.BooleanType(),
    T.TimestampType(),
)


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "bulk_listings": _schema(
        ("id", _L), ("log_price", _D), ("property_type", _S), ("room_type", _S),
        ("amenities", _S), ("accommodates", _D), ("bathrooms", _D), ("bed_type", _S),
        ("cancellation_policy", _S), ("cleaning_fee", _S), ("city", _S), ("description", _S),
        ("first_review", _S), ("host_has_profile_pic", _S), ("host_identity_verified", _S),
        ("host_response_rate", _S), ("host_since", _S), ("instant_bookable", _S),
        ("last_review", _S), ("latitude", _D), ("longitude", _D), ("name", _S),
        ("neighbourhood", _S), ("number_of_reviews", _L), ("review_scores_rating", _D),
        ("thumbnail_url", _S), ("zipcode", _S), ("bedrooms", _D), ("beds", _D),
    ),
    "scraped_listings": _schema(
        ("city", _S), ("property_type", _S), ("neighbourhood", _S), ("listing_url", _S),
        ("room_type", _S), ("guests", _L), ("bedrooms", _L), ("beds", _L), ("bathrooms", _D),
        ("bathroom_type", _S), ("price_per_night", _L), ("rating", _D), ("review_count", _L),
        ("latitude", _D), ("longitude", _D), ("is_superhost", _B), ("host_response_rate", _L),
        ("host_identity_verified", _B), ("free_cancellation", _B), ("amenities", _S),
    ),
    "search_pages": _schema(
        ("page_url", _S), ("city", _S), ("page_no", _I), ("fetched_at", _TS), ("html", _S),
    ),
    "detail_pages": _schema(
        ("url", _S), ("fetched_at", _TS), ("http_status", _I), ("html", _S),
    ),
    "prediction_requests": _schema(
        ("request_id", _L), ("requested_at", _TS), ("received_at", _TS), ("city", _S),
        ("neighbourhood", _S), ("property_type", _S), ("room_type", _S),
        ("accommodates", _D), ("bedrooms", _D), ("bathrooms", _D), ("beds", _D),
        ("host_response_rate", _D), ("price", _D), ("amenity_count", _L),
        ("number_of_reviews", _D),
    ),
    "holdout_predictions": _schema(
        ("listing_id", _L), ("model_name", _S), ("run_id", _S), ("scored_at", _TS),
        ("actual", _S), ("predicted", _S), ("prob_medium", _D), ("prob_high", _D),
        ("prob_very_high", _D),
    ),
}


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Scan one raw table of a source folder with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(source_dir, name))


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def read_stream(spark: SparkSession, source_dir: str, name: str, max_files: int = 1) -> DataFrame:
    """The same table as a streaming file source; new files are new input.

    A table stored as a folder is streamed directly; a table stored as one file is streamed
    from its parent folder, filtered to that file name.
    """
    path = table_path(source_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", max_files)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(source_dir.rstrip("/"))


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write a stage table (overwriting, so reruns never append) and return a scan of it.

    Reading the written table back cuts the lineage: later stages plan against a file scan
    instead of re-deriving every statistic of the stages before.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Header CSV whose quoted cells may hold commas, doubled quotes and newlines.

    All cells are read as text and then cast to the declared schema with ``try_cast``, so a
    bad cell becomes null instead of failing the job.  Empty cells are null.
    """
    raw = (
        spark.read.option("header", True).option("escape", '"').option("multiLine", True)
        .option("lineSep", "\n").option("encoding", "UTF-8").csv(path)
    )
    cols = []
    for field in schema.fields:
        if field.name in raw.columns:
            c = F.nullif(raw[field.name], F.lit(""))
            cols.append((c.try_cast(field.dataType) if field.dataType != _S else c).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return raw.select(*cols)


def write_csv(df: DataFrame, path: str) -> None:
    """Header CSV sink.  Every cell is quoted, so line breaks, edge spaces and texts like "null" survive.

    Only an empty text can't be told from null.
    """
    (
        df.write.mode("overwrite").option("header", True).option("escape", '"').option("quoteAll", True)
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def _folder(spark: SparkSession, path: str):
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), folder


def path_exists(spark: SparkSession, path: str) -> bool:
    files, folder = _folder(spark, path)
    return files.exists(folder)


def publish(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the new version of a table and return a scan of it.

    A version counts once it is complete, so readers see the old table or the new one, also after
    a stop in the middle.  Earlier versions stay.
    """
    version = f"{path}/{time.time_ns():020d}"
    df.write.parquet(version)
    return df.sparkSession.read.schema(df.schema).parquet(version)


def published(spark: SparkSession, path: str) -> DataFrame | None:
    """The latest complete version of a published table; None if there is none."""
    files, folder = _folder(spark, f"{path}/*/_SUCCESS")
    found = sorted(str(x.getPath().getParent()) for x in files.globStatus(folder) or [])
    return spark.read.parquet(found[-1]) if found else None


def source_state(spark: SparkSession, source_dir: str) -> tuple:
    """Size, number of files and time of change of each raw table, to notice new data."""
    state = []
    for name in SCHEMAS:
        files, path = _folder(spark, table_path(source_dir, name))
        if files.exists(path):
            content = files.getContentSummary(path)
            state.append((name, content.getLength(), content.getFileCount(), files.getFileStatus(path).getModificationTime()))
    return tuple(state)


def write_json(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").json(path)

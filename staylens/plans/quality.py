"""Data-quality jobs: single checks over coerced listings and the seven-dimension report."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators import quality
from staylens.plans import stages
from staylens.session import run_path

DIMENSIONS = ["Accuracy", "Completeness", "Consistency", "Uniqueness", "Outlier Detection",
              "Distribution Profile", "Relationships"]


def coerced(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merged listings with the ten measures coerced to double (without ``failed_casts``)."""
    return quality.coerce_types(stages.merged(spark, source_dir)).drop("failed_casts")


def coerce_types(spark, source_dir):
    return quality.coerce_types(stages.merged(spark, source_dir))


def check_ranges(spark, source_dir):
    return quality.check_ranges(coerced(spark, source_dir))


def check_membership(spark, source_dir):
    return quality.check_membership(coerced(spark, source_dir))


def check_nulls(spark, source_dir):
    return quality.check_nulls(coerced(spark, source_dir))


def check_table_shape(spark, source_dir):
    return quality.check_table_shape(coerced(spark, source_dir))


def check_cross_column(spark, source_dir):
    return quality.check_cross_column(coerced(spark, source_dir))


def check_value_rules(spark, source_dir):
    return quality.check_value_rules(coerced(spark, source_dir))


def check_dtypes(spark, source_dir):
    return quality.check_dtypes(stages.merged(spark, source_dir), coerced(spark, source_dir))


def check_bounding_box(spark, source_dir):
    return quality.check_bounding_box(coerced(spark, source_dir))


def check_duplicates(spark, source_dir):
    return quality.check_duplicates(coerced(spark, source_dir))


def outliers_iqr(spark, source_dir):
    return quality.outliers_iqr(coerced(spark, source_dir))


def outliers_zscore(spark, source_dir):
    return quality.outliers_zscore(coerced(spark, source_dir))


def profile_numeric(spark, source_dir):
    return quality.profile_numeric(coerced(spark, source_dir))


def profile_categorical(spark, source_dir):
    return quality.profile_categorical(coerced(spark, source_dir))


def check_distribution(spark, source_dir):
    return quality.check_distribution(coerced(spark, source_dir))


def check_pair_correlations(spark, source_dir):
    return quality.check_pair_correlations(coerced(spark, source_dir))


def target_correlations(spark, source_dir):
    return quality.target_correlations(coerced(spark, source_dir))


def complete_case_corr_matrix(spark, source_dir):
    return quality.complete_case_corr_matrix(coerced(spark, source_dir))


def approx_quantile_profile(spark, source_dir):
    return quality.approx_quantile_profile(coerced(spark, source_dir))


def _as_checks(df: DataFrame, dimension: str, name_col: str, passed) -> DataFrame:
    payload = F.to_json(F.struct(*[F.col(c) for c in df.columns]))
    return df.select(F.lit(dimension).alias("dimension"), F.col(name_col).cast("string").alias("check"),
                     passed.alias("passed"), payload.alias("details"))


def check_rows(raw: DataFrame, table: DataFrame) -> tuple[DataFrame, bool]:
    """Every check of the report as (dimension, check, passed, details) rows.

    Returns the rows and whether the relationship dimension had complete rows to test.
    """
    parts = [
        _as_checks(quality.check_ranges(table), "Accuracy", "check", F.col("passed")),
        _as_checks(quality.check_membership(table), "Accuracy", "check", F.col("passed")),
        _as_checks(quality.check_nulls(table), "Completeness", "column", F.col("passed")),
    ]
    shape = quality.check_table_shape(table)
    parts.append(_as_checks(shape.withColumn("check", F.lit("row count")), "Completeness", "check",
                            F.col("rows_passed")))
    parts.append(_as_checks(shape.withColumn("check", F.lit("required columns")), "Completeness", "check",
                            F.col("schema_passed")))
    parts += [
        _as_checks(quality.check_cross_column(table), "Consistency", "check", F.col("passed")),
        _as_checks(quality.check_value_rules(table), "Consistency", "check", F.col("passed")),
        _as_checks(quality.check_dtypes(raw, table), "Consistency", "check", F.col("passed")),
        _as_checks(quality.check_bounding_box(table), "Consistency", "check", F.col("passed")),
        _as_checks(quality.check_duplicates(table), "Uniqueness", "check", F.col("passed")),
    ]
    iqr = quality.outliers_iqr(table)
    z = quality.outliers_zscore(table).select("column", F.col("passed").alias("z_passed"),
                                              F.col("outlier_pct").alias("z_outlier_pct"))
    both = iqr.join(z, "column", "left")
    parts.append(_as_checks(both, "Outlier Detection", "column",
                            F.col("passed") & F.coalesce(F.col("z_passed"), F.lit(True))))
    parts.append(_as_checks(quality.check_distribution(table), "Distribution Profile", "check", F.col("passed")))
    rel = quality.check_pair_correlations(table)
    has_complete = quality.complete_rows(table).limit(1).count() > 0
    parts.append(_as_checks(rel, "Relationships", "pair", F.col("passed")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out, has_complete


def dimension_summary(checks: DataFrame, has_complete: bool) -> DataFrame:
    """Passed and failed counts and status per dimension, plus an 'Overall' row."""
    spark = checks.sparkSession
    names = spark.createDataFrame([(d, i) for i, d in enumerate(DIMENSIONS)], "dimension string, ord int")
    counts = checks.groupBy("dimension").agg(F.count(F.lit(1)).alias("checks"),
                                             F.count_if("passed").alias("passed"))
    dims = names.join(counts, "dimension", "left").select(
        "dimension", "ord", F.coalesce("checks", F.lit(0)).cast("int").alias("checks"),
        F.coalesce("passed", F.lit(0)).cast("int").alias("passed"))
    dims = dims.withColumn("failed", (F.col("checks") - F.col("passed")).cast("int"))
    forced_fail = (F.col("dimension") == "Relationships") & F.lit(not has_complete)
    dims = dims.withColumn("status", F.when(forced_fail | (F.col("failed") > 0), F.lit("FAIL")).otherwise(F.lit("PASS")))
    dims = dims.cache()
    overall = dims.agg(
        F.lit("Overall").alias("dimension"), F.lit(len(DIMENSIONS)).alias("ord"),
        F.count(F.lit(1)).cast("int").alias("checks"),
        F.count_if(F.col("status") == "PASS").cast("int").alias("passed"),
    ).withColumn("failed", (F.col("checks") - F.col("passed")).cast("int")) \
        .withColumn("status", F.when(F.col("failed") > 0, F.lit("FAIL")).otherwise(F.lit("PASS")))
    return dims.unionByName(overall)


def validation_report(raw: DataFrame, table: DataFrame, path: str | None = None) -> DataFrame:
    """Run the seven-dimension report; optionally write it as nested JSON. Returns the summary.

    The coerced table feeds about twenty aggregates, so it is cached for the duration of the
    report; the small summary is materialised before the cache is released.
    """
    table = table.cache()
    checks, has_complete = check_rows(raw, table)
    checks = checks.cache()
    summary = dimension_summary(checks, has_complete)
    if path:
        write_report(table, checks, summary, path)
    out = spark_small(summary.orderBy("ord").select("dimension", "checks", "passed", "failed", "status"))
    checks.unpersist()
    table.unpersist()
    return out


def spark_small(df: DataFrame) -> DataFrame:
    """Collect a small result and rebuild it as a local DataFrame (no lineage left behind)."""
    return df.sparkSession.createDataFrame(df.collect(), df.schema)


def write_report(table: DataFrame, checks: DataFrame, summary: DataFrame, path: str) -> None:
    """Nested JSON: table metadata, per-dimension summary and every check with its details."""
    spark = table.sparkSession
    n_rows = table.count()
    meta = spark.createDataFrame(
        [(n_rows, len(table.columns), table.columns, _dt.datetime.now(_dt.timezone.utc).isoformat())],
        "rows bigint, columns int, column_names array<string>, generated_at string")
    per_dim = checks.groupBy("dimension").agg(
        F.collect_list(F.struct("check", "passed", "details")).alias("checks"))
    dims = summary.join(per_dim.withColumnRenamed("checks", "results"), "dimension", "left").agg(
        F.sort_array(F.collect_list(F.struct("ord", "dimension", "checks", "passed", "failed", "status",
                                             "results"))).alias("dimensions"))
    report = meta.select(F.struct("*").alias("metadata")).crossJoin(dims)
    report.coalesce(1).write.mode("overwrite").json(path)


def validate_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seven-dimension quality report of merged listings, written as nested JSON."""
    raw = stages.merged(spark, source_dir)
    table = quality.coerce_types(raw).drop("failed_casts")
    return validation_report(raw, table, run_path(spark, "reports", "merged_quality"))


def quality_gain_after_cleaning(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality status of merged listings beside that of cleaned listings, per dimension."""
    merged = stages.merged(spark, source_dir)
    cleaned = stages.cleaned(spark, source_dir)
    before = validation_report(merged, quality.coerce_types(merged).drop("failed_casts"),
                               run_path(spark, "reports", "merged_quality"))
    after = validation_report(cleaned, quality.coerce_types(cleaned).drop("failed_casts"),
                              run_path(spark, "reports", "cleaned_quality"))
    b = before.select("dimension", F.col("passed").alias("merged_passed"), F.col("failed").alias("merged_failed"),
                      F.col("status").alias("merged_status"))
    a = after.select("dimension", F.col("passed").alias("cleaned_passed"), F.col("failed").alias("cleaned_failed"),
                     F.col("status").alias("cleaned_status"))
    out = b.join(a, "dimension", "full")
    return out.select(
        "dimension", "merged_passed", "merged_failed", "merged_status", "cleaned_passed", "cleaned_failed",
        "cleaned_status",
        ((F.col("merged_status") == "FAIL") & (F.col("cleaned_status") == "PASS")).alias("improved"),
        ((F.col("merged_status") == "PASS") & (F.col("cleaned_status") == "FAIL")).alias("worsened"),
    )

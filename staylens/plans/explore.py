"""Exploration jobs over merged, cleaned and featured listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylens import presets
from staylens.operators import amenities, correlation, explore, selection
from staylens.operators.features import rating_class
from staylens.plans import stages
from staylens.plans.listings import MERGED_LISTINGS_SQL

NUMERIC = presets.NUMERIC_COLUMNS


def _cleaned_with_class(spark, source_dir) -> DataFrame:
    """Cleaned listings with the rating class, Low kept."""
    return stages.cleaned(spark, source_dir).withColumn("rating_category", rating_class("review_scores_rating"))


def describe(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.describe(stages.cleaned(spark, source_dir), NUMERIC + ["has_response_rate"])


def value_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    df = _cleaned_with_class(spark, source_dir)
    return explore.value_counts(df, ["city", "room_type", "property_type", "rating_category"])


def missing_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.missing_summary(stages.merged(spark, source_dir))


def missing_pattern_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.missing_pattern_sample(stages.merged(spark, source_dir), 1000, presets.SEED)


def histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    c = stages.cleaned(spark, source_dir)
    return explore.histogram(c, "review_scores_rating", 50).unionByName(explore.histogram(c, "price", 30, True))


def kde(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.kde(stages.cleaned(spark, source_dir), NUMERIC)


def grouped_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    c = stages.cleaned(spark, source_dir)
    return (explore.grouped_describe(c, "city", "price", "median")
            .unionByName(explore.grouped_describe(c, "room_type", "price", "mean"))
            .unionByName(explore.grouped_describe(c, "room_type", "review_scores_rating", "mean")))


def box_violin_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    c = stages.cleaned(spark, source_dir)
    return explore.box_stats(c, "city", "price").unionByName(explore.box_stats(c, "room_type", "price"))


def crosstab_percent(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.crosstab_percent(_cleaned_with_class(spark, source_dir), "room_type", "rating_category")


def corr_pearson(spark: SparkSession, source_dir: str) -> DataFrame:
    return correlation.pearson_long(stages.cleaned(spark, source_dir), NUMERIC)


def corr_spearman(spark: SparkSession, source_dir: str) -> DataFrame:
    return correlation.spearman_matrix(stages.cleaned(spark, source_dir), NUMERIC)


def corr_kendall(spark: SparkSession, source_dir: str) -> DataFrame:
    return correlation.kendall_matrix(stages.cleaned(spark, source_dir), NUMERIC)


def high_corr_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.high_corr_pairs(corr_pearson(spark, source_dir), NUMERIC, 0.7)


def _featured_numeric(featured: DataFrame, exclude=("id", "review_scores_rating")):
    kinds = ("double", "float", "int", "bigint", "smallint", "tinyint")
    return [c for c, t in featured.dtypes if (t in kinds or t.startswith("decimal")) and c not in exclude]


def target_corr_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    f = stages.featured(spark, source_dir)
    return explore.target_corr_ranking(f, _featured_numeric(f), "review_scores_rating")


def cardinality_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.cardinality_profile(stages.featured(spark, source_dir))


def approx_cardinality_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.approx_cardinality_profile(stages.featured(spark, source_dir))


def geo_layer(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.geo_layers(stages.cleaned(spark, source_dir))


def bivariate_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.bivariate_summary(stages.cleaned(spark, source_dir))


def binned_means(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.binned_means(stages.featured(spark, source_dir))


def kpi_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.kpi_summary(stages.cleaned(spark, source_dir))


def distinct_domains(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.distinct_domains(stages.featured(spark, source_dir))


def amenity_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of the cleaned listings that offer each amenity."""
    return amenities.amenity_frequency(stages.cleaned(spark, source_dir))


def amenity_rating_lift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean rating with and without each amenity, as advice to hosts."""
    return amenities.amenity_rating_lift(stages.cleaned(spark, source_dir))


def correlation_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    f = stages.featured(spark, source_dir)
    return explore.correlation_filter(f, _featured_numeric(f, ("review_scores_rating",)), 0.95)


def select_features(spark: SparkSession, source_dir: str, target: str = "review_scores_rating") -> DataFrame:
    """Numeric columns kept by the correlation filter, in order, then the target."""
    cols = _without_redundant(spark, source_dir, target) + [target]
    return spark.createDataFrame(list(enumerate(cols)), "position int, column string")


def _without_redundant(spark: SparkSession, source_dir: str, target: str) -> list[str]:
    if target not in stages.featured(spark, source_dir).columns:
        raise ValueError(f"target column {target!r} is not in the table")
    return [r["column"] for r in correlation_filter(spark, source_dir).orderBy("position").collect() if r["kept"]]


def select_ranked_features(spark: SparkSession, source_dir: str, target: str = presets.TARGET, top: int = 15) -> DataFrame:
    """Of the columns that the correlation filter keeps, those that tell most about the class, then the target."""
    kept = _without_redundant(spark, source_dir, target)
    ranked = selection.mutual_information(stages.featured(spark, source_dir), kept, target, 3, presets.SEED, top)
    rows = [(r["feature"], r["mi"]) for r in ranked.orderBy("rank").collect()] + [(target, None)]
    return spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "position int, column string, mi double")


# ---- DuckDB SQL stating the same results over the raw tables (used to check the jobs) --------

_NULL_COUNTS = ", ".join(
    f"COUNT(*) - COUNT({c}) AS {c}" for c in presets.MERGED_COLUMNS)

MISSING_SUMMARY_SQL = "WITH " + MERGED_LISTINGS_SQL + f""",
counts AS (
  UNPIVOT (SELECT COUNT(*) AS __rows, {_NULL_COUNTS} FROM merged)
  ON COLUMNS(* EXCLUDE (__rows)) INTO NAME "column" VALUE null_count)
SELECT "column", CAST(null_count AS BIGINT) AS null_count, 100.0 * null_count / __rows AS null_pct,
       CAST(ROW_NUMBER() OVER (ORDER BY null_count DESC, "column") AS INTEGER) AS rank
FROM counts WHERE null_count > 0
"""

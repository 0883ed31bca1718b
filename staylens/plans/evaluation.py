"""Evaluation jobs over stored prediction runs (one row per run and listing)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions import text
from staylens.operators import metrics, run_analysis
from staylens.operators.ranks import global_quantiles
from staylens.session import output_path, source_key
from staylens.sources.tables import read_table

GROUP = ("run_id",)


def predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored predictions with exact repeats removed (rows equal in run and listing are copies)."""
    return read_table(spark, source_dir, "holdout_predictions").dropDuplicates(["run_id", "listing_id"])


def _cells(spark, source_dir) -> DataFrame:
    return metrics.confusion_cells(predictions(spark, source_dir), GROUP)


def _models(spark, source_dir) -> DataFrame:
    return predictions(spark, source_dir).groupBy("run_id").agg(
        F.min("model_name").alias("model_name"), F.min("scored_at").alias("scored_from"),
        F.max("scored_at").alias("scored_to"))


def _with_model(df: DataFrame, spark, source_dir, extra=()) -> DataFrame:
    return df.join(_models(spark, source_dir).select("run_id", "model_name", *extra), "run_id")


def standard_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    m = metrics.standard_metrics(_cells(spark, source_dir), GROUP)
    return _with_model(m, spark, source_dir).select(
        "run_id", "model_name", "n", "accuracy", "balanced_accuracy", "f1_macro", "f1_weighted",
        "precision_macro", "recall_macro")


def per_class_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    s = metrics.label_stats(_cells(spark, source_dir), GROUP)
    return _with_model(s, spark, source_dir).select(
        "run_id", "model_name", "label", "precision", "recall", "f1", F.col("support").cast("bigint"),
        F.col("predicted").cast("bigint"))


def business_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    b = metrics.business_metrics(_cells(spark, source_dir), GROUP)
    return _with_model(b, spark, source_dir).select(
        "run_id", "model_name", "over_promise", "undersell", "severe", "top_tier_recall", "host_confidence")


def confusion_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    c = metrics.confusion_matrix(_cells(spark, source_dir), GROUP)
    return _with_model(c, spark, source_dir).select("run_id", "model_name", "actual", "predicted", "n")


def classification_report(spark: SparkSession, source_dir: str) -> DataFrame:
    r = metrics.classification_report(_cells(spark, source_dir), GROUP)
    return _with_model(r, spark, source_dir).select(
        "run_id", "model_name", "label", "precision", "recall", "f1", "support", "total_errors", "error_rate")


def evaluate_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Standard and business metrics per run, written with confusion matrices and reports."""
    cells = _cells(spark, source_dir).cache()
    std = metrics.standard_metrics(cells, GROUP)
    bus = metrics.business_metrics(cells, GROUP)
    out = _with_model(std.join(bus, "run_id"), spark, source_dir, ("scored_from", "scored_to")).select(
        "run_id", "model_name", "n", "accuracy", "balanced_accuracy", "f1_macro", "f1_weighted",
        "over_promise", "undersell", "severe", "top_tier_recall", "scored_from", "scored_to")
    base = output_path(spark, source_key(source_dir), "evaluation")
    out.write.mode("overwrite").parquet(f"{base}/metrics")
    _with_model(metrics.confusion_matrix(cells, GROUP), spark, source_dir).write.mode("overwrite") \
        .parquet(f"{base}/confusion_matrices")
    _with_model(metrics.classification_report(cells, GROUP), spark, source_dir).write.mode("overwrite") \
        .parquet(f"{base}/classification_reports")
    cells.unpersist()
    return spark.read.parquet(f"{base}/metrics")


def ensemble_vote(spark: SparkSession, source_dir: str) -> DataFrame:
    """The vote of all models but the baseline; its metrics are written beside those of each run."""
    runs = predictions(spark, source_dir).where("model_name != 'baseline'")
    votes = run_analysis.ensemble_vote(runs)
    both = runs.select("run_id", "actual", "predicted").unionByName(
        votes.select(F.lit("ensemble").alias("run_id"), "actual", "predicted"))
    metrics.standard_metrics(metrics.confusion_cells(both, GROUP), GROUP).select("run_id", "n", "accuracy", "f1_macro") \
        .write.mode("overwrite").parquet(output_path(spark, source_key(source_dir), "evaluation", "ensemble"))
    return votes


def probability_calibration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Can the predicted probabilities be taken at their word?"""
    return run_analysis.probability_calibration(predictions(spark, source_dir))


def errors_by_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Error rates of each run by city, room type, property type and price band."""
    listings = read_table(spark, source_dir, "bulk_listings").select(
        F.col("id").alias("listing_id"), "city", "room_type", "property_type", "log_price").dropDuplicates(["listing_id"])
    scored = predictions(spark, source_dir).join(listings, "listing_id", "left")
    prices = scored.select("listing_id", "log_price").distinct()
    quartiles = global_quantiles(prices, ["log_price"], [0.25, 0.5, 0.75])["log_price"]
    return run_analysis.errors_by_segment(scored, {
        "city": text.normalize_city("city"), "room_type": text.standardize_room_type("room_type"),
        "property_type": F.col("property_type"), "price_band": run_analysis.price_band("log_price", quartiles)})


def model_leaderboard(spark: SparkSession, source_dir: str) -> DataFrame:
    std = standard_metrics(spark, source_dir)
    return metrics.leaderboard(std)


# ---- DuckDB SQL stating the same results over the raw tables (used to check the jobs) --------

# One row per (run, listing), the confusion cells and the per-label counts of each run.
PREDICTION_CELLS_SQL = """
preds AS (SELECT DISTINCT ON (run_id, listing_id) run_id, listing_id, model_name, actual, predicted
          FROM holdout_predictions),
cells AS (SELECT run_id, actual, predicted, COUNT(*) AS n FROM preds GROUP BY ALL),
labels AS (SELECT run_id, actual AS label FROM cells UNION SELECT run_id, predicted FROM cells),
per AS (
  SELECT l.run_id, l.label,
         COALESCE(SUM(CASE WHEN c.actual = l.label AND c.predicted = l.label THEN c.n END), 0) AS tp,
         COALESCE(SUM(CASE WHEN c.actual = l.label THEN c.n END), 0) AS support,
         COALESCE(SUM(CASE WHEN c.predicted = l.label THEN c.n END), 0) AS predicted
  FROM labels l JOIN cells c USING (run_id) GROUP BY ALL),
scored AS (
  SELECT *, CASE WHEN predicted = 0 THEN 0 ELSE tp / predicted END AS p,
            CASE WHEN support = 0 THEN 0 ELSE tp / support END AS r FROM per),
f AS (SELECT *, CASE WHEN p + r = 0 THEN 0 ELSE 2 * p * r / (p + r) END AS f1 FROM scored),
models AS (SELECT run_id, MIN(model_name) AS model_name FROM preds GROUP BY run_id)"""

STANDARD_METRICS_SQL = "WITH " + PREDICTION_CELLS_SQL + """
SELECT run_id, model_name, CAST(SUM(support) AS BIGINT) AS n, SUM(tp) / SUM(support) AS accuracy,
       AVG(CASE WHEN support > 0 THEN r END) AS balanced_accuracy, AVG(f1) AS f1_macro,
       SUM(f1 * support) / SUM(support) AS f1_weighted, AVG(p) AS precision_macro, AVG(r) AS recall_macro
FROM f JOIN models USING (run_id) GROUP BY run_id, model_name
"""

PER_CLASS_METRICS_SQL = "WITH " + PREDICTION_CELLS_SQL + """
SELECT run_id, model_name, label, p AS precision, r AS recall, f1, CAST(support AS BIGINT) AS support,
       CAST(predicted AS BIGINT) AS predicted
FROM f JOIN models USING (run_id)
"""

CONFUSION_MATRIX_SQL = "WITH " + PREDICTION_CELLS_SQL + """
SELECT a.run_id, m.model_name, a.label AS actual, b.label AS predicted, CAST(COALESCE(c.n, 0) AS BIGINT) AS n
FROM labels a JOIN labels b USING (run_id) JOIN models m USING (run_id)
LEFT JOIN cells c ON c.run_id = a.run_id AND c.actual = a.label AND c.predicted = b.label
"""

BUSINESS_METRICS_SQL = "WITH " + PREDICTION_CELLS_SQL + """,
tiered AS (
  SELECT run_id, n, actual, predicted,
         CASE actual WHEN 'Medium Rating' THEN 0 WHEN 'High Rating' THEN 1 WHEN 'Very High Rating' THEN 2
                     ELSE 0 END AS ta,
         CASE predicted WHEN 'Medium Rating' THEN 0 WHEN 'High Rating' THEN 1 WHEN 'Very High Rating' THEN 2
                        ELSE 0 END AS tp
  FROM cells)
SELECT run_id, model_name,
       SUM(CASE WHEN tp > ta THEN n ELSE 0 END) / SUM(n) AS over_promise,
       SUM(CASE WHEN tp < ta THEN n ELSE 0 END) / SUM(n) AS undersell,
       SUM(CASE WHEN abs(tp - ta) >= 2 THEN n ELSE 0 END) / SUM(n) AS severe,
       CASE WHEN SUM(CASE WHEN actual = 'Very High Rating' THEN n ELSE 0 END) = 0 THEN 0.0
            ELSE SUM(CASE WHEN actual = 'Very High Rating' AND predicted = 'Very High Rating' THEN n ELSE 0 END)
                 / SUM(CASE WHEN actual = 'Very High Rating' THEN n ELSE 0 END) END AS top_tier_recall,
       1 - SUM(CASE WHEN tp < ta THEN n ELSE 0 END) / SUM(n) AS host_confidence
FROM tiered JOIN models USING (run_id) GROUP BY run_id, model_name
"""

ENSEMBLE_VOTE_SQL = """
WITH preds AS (SELECT DISTINCT ON (run_id, listing_id) * FROM holdout_predictions WHERE model_name <> 'baseline'),
means AS (
  SELECT listing_id, ARG_MAX(actual, (scored_at, run_id)) AS actual, AVG(prob_medium) AS p_medium,
         AVG(prob_high) AS p_high, AVG(prob_very_high) AS p_very_high, COUNT(*) AS runs
  FROM preds GROUP BY listing_id),
votes AS (
  SELECT *, CASE WHEN p_high >= GREATEST(p_medium, p_high, p_very_high) - 1e-9 THEN 'High Rating'
                 WHEN p_medium >= p_very_high - 1e-9 THEN 'Medium Rating' ELSE 'Very High Rating' END AS predicted
  FROM means)
SELECT v.listing_id, ANY_VALUE(v.actual) AS actual, v.predicted, ANY_VALUE(p_medium) AS p_medium,
       ANY_VALUE(p_high) AS p_high, ANY_VALUE(p_very_high) AS p_very_high, ANY_VALUE(runs) AS runs,
       AVG(CASE WHEN p.predicted = v.predicted THEN 1.0 ELSE 0.0 END) AS agreement
FROM votes v JOIN preds p USING (listing_id) GROUP BY v.listing_id, v.predicted
"""

PROBABILITY_CALIBRATION_SQL = """
WITH preds AS (SELECT DISTINCT ON (run_id, listing_id) * FROM holdout_predictions),
classed AS (
  SELECT run_id, model_name, actual, 'Medium Rating' AS rating_category, prob_medium AS p FROM preds
  UNION ALL SELECT run_id, model_name, actual, 'High Rating', prob_high FROM preds
  UNION ALL SELECT run_id, model_name, actual, 'Very High Rating', prob_very_high FROM preds)
SELECT run_id, model_name, rating_category, CAST(LEAST(FLOOR(10 * p), 9) AS INTEGER) AS bin, COUNT(*) AS n,
       AVG(p) AS mean_probability, AVG(CASE WHEN actual = rating_category THEN 1.0 ELSE 0.0 END) AS observed_share,
       AVG(p) - AVG(CASE WHEN actual = rating_category THEN 1.0 ELSE 0.0 END) AS gap
FROM classed GROUP BY ALL
"""

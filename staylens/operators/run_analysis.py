"""What stored prediction runs say together, by segment and by probability.

Each function takes predictions with one row per ``run_id`` and ``listing_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens import presets

PROBABILITIES = {presets.HIGH: "prob_high", presets.MEDIUM: "prob_medium", presets.VERY_HIGH: "prob_very_high"}
TIE = 1e-9


def ensemble_vote(predictions: DataFrame) -> DataFrame:
    """Per listing: the class with the largest mean probability over all runs, and how many runs agree.

    Means that differ by no more than ``TIE`` are equal, and the alphabetically first class wins.
    ``actual`` comes from the run that was scored last.
    """
    classes = sorted(PROBABILITIES)
    votes = predictions.groupBy("listing_id").agg(
        F.max_by("actual", F.struct("scored_at", "run_id")).alias("actual"), F.count("*").alias("runs"),
        *[F.avg(PROBABILITIES[c]).alias(PROBABILITIES[c].replace("prob", "p")) for c in classes],
        *[F.count_if(F.col("predicted") == c).alias(c) for c in classes])
    means = [F.col(PROBABILITIES[c].replace("prob", "p")) for c in classes]
    best = F.greatest(*means) - TIE
    predicted = F.coalesce(*[F.when(mean >= best, F.lit(c)) for c, mean in zip(classes, means)])
    agreeing = F.coalesce(*[F.when(F.col("predicted") == c, F.col(c)) for c in classes])
    return votes.withColumn("predicted", predicted).select(
        "listing_id", "actual", "predicted", "p_medium", "p_high", "p_very_high", "runs",
        (agreeing / F.col("runs")).alias("agreement"))


def probability_calibration(predictions: DataFrame, bins: int = 10) -> DataFrame:
    """Per run, class and probability bin: the mean probability beside the share that had the class."""
    each = F.explode(F.array(*[F.struct(F.lit(c).alias("rating_category"), F.col(p).alias("p"))
                               for c, p in PROBABILITIES.items()]))
    rows = predictions.select("run_id", "model_name", "actual", each.alias("x")).select("run_id", "model_name", "actual", "x.*")
    return (rows.groupBy("run_id", "model_name", "rating_category",
                         F.least(F.floor(bins * F.col("p")), F.lit(bins - 1)).cast("int").alias("bin"))
            .agg(F.count("*").alias("n"), F.avg("p").alias("mean_probability"),
                 (F.count_if(F.col("actual") == F.col("rating_category")) / F.count("*")).alias("observed_share"))
            .withColumn("gap", F.col("mean_probability") - F.col("observed_share")))


def price_band(column: str, quartiles: list[float] | None) -> Column:
    """'1' to '4' by quartile, upper bounds included; null for a missing value."""
    if quartiles is None:
        return F.lit(None).cast("string")
    first, median, third = quartiles
    value = F.col(column)
    return F.when(value <= first, "1").when(value <= median, "2").when(value <= third, "3").when(value.isNotNull(), "4")


def errors_by_segment(predictions: DataFrame, dimensions: dict[str, Column]) -> DataFrame:
    """Per run, dimension and segment: rows, errors and the rank by error rate within the dimension.

    A missing segment is a segment of its own, so the counts of every dimension add up to the run.
    """
    each = F.explode(F.array(*[F.struct(F.lit(name).alias("dimension"), c.alias("segment")) for name, c in dimensions.items()]))
    wrong = F.col("predicted") != F.col("actual")
    worst = Window.partitionBy("run_id", "dimension").orderBy(
        F.desc("error_rate"), F.desc("n"), F.asc_nulls_last("segment"))
    return (predictions.select("run_id", "model_name", wrong.alias("wrong"), each.alias("x"))
            .groupBy("run_id", "model_name", "x.dimension", "x.segment")
            .agg(F.count("*").alias("n"), F.count_if("wrong").alias("errors"))
            .withColumn("error_rate", F.col("errors") / F.col("n"))
            .withColumn("rank", F.row_number().over(worst)))

"""Classification metrics per group of predictions (for example per model run).

Everything derives from one ``groupBy(group, actual, predicted).count()``: the confusion
cells are tiny (groups × labels²), so the rows themselves are aggregated exactly once and
combined map-side however large the prediction table is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens import presets


def confusion_cells(pred: DataFrame, group=("run_id",), actual="actual", predicted="predicted") -> DataFrame:
    a = F.col(actual) if isinstance(actual, str) else actual
    p = F.col(predicted) if isinstance(predicted, str) else predicted
    return pred.groupBy(*group, a.alias("actual"), p.alias("predicted")).agg(F.count(F.lit(1)).alias("n"))


def _ratio(num, den):
    return F.when(den == 0, F.lit(0.0)).otherwise(num / den)


def label_stats(cells: DataFrame, group=("run_id",)) -> DataFrame:
    """Per group and label: tp, support (true rows), predicted rows, precision, recall, f1."""
    group = list(group)
    truth = cells.select(*group, F.col("actual").alias("label"), "n",
                         F.when(F.col("actual") == F.col("predicted"), F.col("n")).otherwise(0).alias("tp"),
                         F.lit(0).alias("pn"))
    preds = cells.select(*group, F.col("predicted").alias("label"), F.lit(0).alias("n"), F.lit(0).alias("tp"),
                         F.col("n").alias("pn"))
    per = truth.unionByName(preds).groupBy(*group, "label").agg(
        F.sum("tp").alias("tp"), F.sum("n").alias("support"), F.sum("pn").alias("predicted"))
    p = _ratio(F.col("tp"), F.col("predicted"))
    r = _ratio(F.col("tp"), F.col("support"))
    return per.withColumns({"precision": p, "recall": r}).withColumn(
        "f1", _ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")))


def standard_metrics(cells: DataFrame, group=("run_id",)) -> DataFrame:
    group = list(group)
    stats = label_stats(cells, group)
    return stats.groupBy(*group).agg(
        F.sum("support").alias("n"),
        (F.sum("tp") / F.sum("support")).alias("accuracy"),
        F.avg(F.when(F.col("support") > 0, F.col("recall"))).alias("balanced_accuracy"),
        F.avg("f1").alias("f1_macro"),
        (F.sum(F.col("f1") * F.col("support")) / F.sum("support")).alias("f1_weighted"),
        F.avg("precision").alias("precision_macro"),
        F.avg("recall").alias("recall_macro"),
    ).withColumn("n", F.col("n").cast("bigint"))


def business_metrics(cells: DataFrame, group=("run_id",), tiers=None, top=presets.VERY_HIGH) -> DataFrame:
    """Over-promise, undersell and severe-error rates, top-tier recall and host confidence."""
    tiers = tiers or presets.TIERS
    tier_map = F.create_map(*[x for k, v in tiers.items() for x in (F.lit(k), F.lit(v))])
    ta = F.coalesce(F.try_element_at(tier_map, F.col("actual")), F.lit(0))
    tp = F.coalesce(F.try_element_at(tier_map, F.col("predicted")), F.lit(0))
    out = cells.groupBy(*group).agg(
        F.sum("n").alias("N"),
        F.sum(F.when(tp > ta, F.col("n")).otherwise(0)).alias("over"),
        F.sum(F.when(tp < ta, F.col("n")).otherwise(0)).alias("under"),
        F.sum(F.when(F.abs(tp - ta) >= 2, F.col("n")).otherwise(0)).alias("sev"),
        F.sum(F.when(F.col("actual") == top, F.col("n")).otherwise(0)).alias("top_n"),
        F.sum(F.when((F.col("actual") == top) & (F.col("predicted") == top), F.col("n")).otherwise(0)).alias("top_hit"),
    )
    return out.select(
        *group,
        (F.col("over") / F.col("N")).alias("over_promise"), (F.col("under") / F.col("N")).alias("undersell"),
        (F.col("sev") / F.col("N")).alias("severe"), _ratio(F.col("top_hit"), F.col("top_n")).alias("top_tier_recall"),
        (1 - F.col("under") / F.col("N")).alias("host_confidence"),
    )


def confusion_matrix(cells: DataFrame, group=("run_id",)) -> DataFrame:
    """Every (actual, predicted) pair of a group's labels with its count, zeros included."""
    group = list(group)
    labels = cells.select(*group, F.col("actual").alias("label")).unionByName(
        cells.select(*group, F.col("predicted").alias("label"))).distinct()
    grid = labels.withColumnRenamed("label", "actual").join(labels.withColumnRenamed("label", "predicted"), group)
    return grid.join(cells, [*group, "actual", "predicted"], "left").select(
        *group, "actual", "predicted", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def classification_report(cells: DataFrame, group=("run_id",)) -> DataFrame:
    """Per-label rows plus 'accuracy', 'macro avg' and 'weighted avg', with error totals."""
    group = list(group)
    stats = label_stats(cells, group)
    totals = cells.groupBy(*group).agg(
        F.sum("n").alias("N"),
        F.sum(F.when(F.col("actual") != F.col("predicted"), F.col("n")).otherwise(0)).alias("total_errors"))
    per = stats.select(*group, "label", "precision", "recall", "f1", F.col("support").cast("bigint"))
    summary = stats.groupBy(*group).agg(
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        (F.sum(F.col("precision") * F.col("support")) / F.sum("support")).alias("wp"),
        (F.sum(F.col("recall") * F.col("support")) / F.sum("support")).alias("wr"),
        (F.sum(F.col("f1") * F.col("support")) / F.sum("support")).alias("wf"),
        (F.sum("tp") / F.sum("support")).alias("acc"),
        F.sum("support").cast("bigint").alias("N"),
    )
    rows = F.explode(F.array(
        F.struct(F.lit("accuracy").alias("label"), F.col("acc").alias("precision"), F.col("acc").alias("recall"),
                 F.col("acc").alias("f1"), F.col("N").alias("support")),
        F.struct(F.lit("macro avg").alias("label"), F.col("mp").alias("precision"), F.col("mr").alias("recall"),
                 F.col("mf").alias("f1"), F.col("N").alias("support")),
        F.struct(F.lit("weighted avg").alias("label"), F.col("wp").alias("precision"), F.col("wr").alias("recall"),
                 F.col("wf").alias("f1"), F.col("N").alias("support")),
    ))
    agg_rows = summary.select(*group, rows.alias("r")).select(*group, "r.*")
    out = per.unionByName(agg_rows).join(totals, group)
    return out.select(*group, "label", "precision", "recall", "f1", "support",
                      F.col("total_errors").cast("bigint"), (F.col("total_errors") / F.col("N")).alias("error_rate"))


def leaderboard(metrics: DataFrame, baseline_name: str = "baseline") -> DataFrame:
    """Rank runs by macro F1 (then accuracy, then run id); compare with the best baseline run."""
    w = Window.orderBy(F.col("f1_macro").desc(), F.col("accuracy").desc(), F.col("run_id").asc())
    best_base = metrics.where(F.col("model_name") == baseline_name).agg(F.max("f1_macro").alias("__base"))
    ranked = metrics.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.crossJoin(best_base).select(
        "run_id", "model_name", "f1_macro", "accuracy", "rank",
        F.when(F.col("__base").isNull(), F.lit(None).cast("boolean"))
        .otherwise(F.col("f1_macro") > F.col("__base")).alias("beats_baseline"))

"""Data-quality checks over listings: each check returns rows in a common long shape.

Rule-style checks return ``check, column, violations, total, violation_pct, threshold_pct,
passed``.  Percentages are 100·count/total rounded to 3 places (0 for an empty total) and a
rule passes when that rounded value is at most ``(1 − mostly)·100``.  Each check is one
aggregate over the table; checks that need order statistics take two passes (quantiles,
then counts against them).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens import presets
from staylens.functions import text
from staylens.functions.stats import (
    kurtosis_unbiased, pearson, quantile, skewness_unbiased, t_test_pvalue,
)
from staylens.operators import correlation
from staylens.operators.ranks import global_quantiles

RULE_SCHEMA = T.StructType([
    T.StructField("check", T.StringType()), T.StructField("column", T.StringType()),
    T.StructField("violations", T.LongType()), T.StructField("total", T.LongType()),
    T.StructField("violation_pct", T.DoubleType()), T.StructField("threshold_pct", T.DoubleType()),
    T.StructField("passed", T.BooleanType()),
])


def _rules(df_stats: DataFrame, specs) -> DataFrame:
    """Stack (check, column, violations, total, threshold) specs computed in one row."""
    rows = F.explode(F.array(*[
        F.struct(
            F.lit(s["check"]).alias("check"), F.lit(s.get("column")).cast("string").alias("column"),
            s["violations"].cast("bigint").alias("violations"), s["total"].cast("bigint").alias("total"),
            F.lit(float(s["threshold"])).alias("threshold_pct"),
        ) for s in specs
    ]))
    out = df_stats.select(rows.alias("r")).select("r.*")
    vp = text.pct(F.col("violations"), F.col("total"))
    return out.select("check", "column", "violations", "total", vp.alias("violation_pct"), "threshold_pct",
                      (vp <= F.col("threshold_pct")).alias("passed"))


def coerce_types(merged: DataFrame, columns=None) -> DataFrame:
    """Ten measure columns to double (junk, NaN and infinities to null) plus ``failed_casts``."""
    columns = [c for c in (columns or presets.NUMERIC_COLUMNS) if c in merged.columns]
    parsed = {c: text.parse_number(c) for c in columns}
    failed = sum(
        (F.col(c).isNotNull() & parsed[c].isNull()).cast("int") for c in columns
    ) if columns else F.lit(0)
    return merged.select(
        *[parsed[c].alias(c) if c in parsed else F.col(c) for c in merged.columns],
        failed.cast("int").alias("failed_casts"),
    )


def check_ranges(df: DataFrame, bounds=None) -> DataFrame:
    bounds = bounds or presets.RANGE_BOUNDS
    specs, aggs = [], []
    for i, (c, (lo, hi)) in enumerate(bounds.items()):
        if c not in df.columns:
            continue
        x = F.col(c)
        aggs += [F.count_if(x.isNotNull() & ~x.between(lo, hi)).alias(f"v{i}"), F.count(x).alias(f"t{i}")]
        specs.append(dict(check=f"{c} in [{lo}, {hi}]", column=c, violations=F.col(f"v{i}"),
                          total=F.col(f"t{i}"), threshold=0.0))
    return _rules(df.agg(*aggs), specs)


def check_membership(df: DataFrame, valid_sets=None, sample_size: int = 10) -> DataFrame:
    """Share of non-null trimmed values outside each allowed set, with the smallest offenders."""
    valid_sets = {c: v for c, v in (valid_sets or presets.VALID_SETS).items() if c in df.columns}
    types = dict(df.dtypes)

    def as_text(c):
        # Booleans render as True/False, the spelling the allowed set uses.
        if types[c] == "boolean":
            return F.when(F.col(c), F.lit("True")).when(~F.col(c), F.lit("False"))
        return text.utrim(F.col(c).cast("string"))

    stack = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), as_text(c).alias("value"), (~as_text(c).isin(v)).alias("bad"))
        for c, v in valid_sets.items()
    ]))
    long = df.select(stack.alias("s")).select("s.*").where(F.col("value").isNotNull())
    totals = long.groupBy("column").agg(F.count_if("bad").alias("violations"), F.count(F.lit(1)).alias("total"))
    offenders = long.where("bad").groupBy("column", "value").count()
    w = Window.partitionBy("column").orderBy("value")
    samples = offenders.withColumn("k", F.row_number().over(w)).where(F.col("k") <= sample_size) \
        .groupBy("column").agg(F.sort_array(F.collect_list("value")).alias("samples"))
    names = df.sparkSession.createDataFrame([(c,) for c in valid_sets], "column string")
    out = names.join(totals, "column", "left").join(samples, "column", "left")
    vp = text.pct(F.col("violations"), F.col("total"))
    return out.select(
        F.concat(F.col("column"), F.lit(" in valid set")).alias("check"), "column",
        F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations"),
        F.coalesce("total", F.lit(0)).cast("bigint").alias("total"),
        F.coalesce(vp, F.lit(0.0)).alias("violation_pct"), F.lit(0.0).alias("threshold_pct"),
        (F.coalesce(vp, F.lit(0.0)) <= 0).alias("passed"),
        F.coalesce("samples", F.array().cast("array<string>")).alias("samples"),
    )


def _criticality(limit: float) -> str:
    return "critical" if limit == 0 else ("high" if limit <= 5 else "medium")


def check_nulls(df: DataFrame, limits=None) -> DataFrame:
    limits = limits or presets.MAX_NULL_PCT
    present = [c for c in limits if c in df.columns]
    row = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in present])
    rows = F.explode(F.array(*[
        F.struct(
            F.lit(c).alias("column"),
            (F.col(c) if c in present else F.lit(None)).cast("bigint").alias("null_count"),
            F.lit(float(lim)).alias("max_null_pct"), F.lit(_criticality(lim)).alias("criticality"),
            F.lit(c in present).alias("present"),
        ) for c, lim in limits.items()
    ]))
    out = row.select("__rows", rows.alias("r")).select("__rows", "r.*")
    np_ = F.when(F.col("present"), text.pct(F.col("null_count"), F.col("__rows")))
    return out.select(
        "column", "null_count", np_.alias("null_pct"), "max_null_pct", "criticality",
        F.coalesce(np_ <= F.col("max_null_pct"), F.lit(False)).alias("passed"),
    )


def check_table_shape(df: DataFrame, required=None, min_rows: int = presets.MIN_ROWS,
                      ignore=("failed_casts",)) -> DataFrame:
    required = required or presets.REQUIRED_COLUMNS
    cols = [c for c in df.columns if c not in ignore]
    missing = [c for c in required if c not in cols]
    extra = [c for c in cols if c not in required]
    row = df.agg(F.count(F.lit(1)).alias("rows"),
                 sum(F.count_if(F.col(c).isNull()) for c in cols).alias("missing_cells") if cols else F.lit(0))
    cells = F.col("rows") * F.lit(len(cols))
    return row.select(
        F.col("rows").cast("bigint"), F.lit(min_rows).cast("bigint").alias("min_rows"),
        (F.col("rows") >= min_rows).alias("rows_passed"),
        F.array(*[F.lit(c) for c in missing]).cast("array<string>").alias("missing_columns"),
        F.array(*[F.lit(c) for c in extra]).cast("array<string>").alias("extra_columns"),
        F.lit(not missing).alias("schema_passed"),
        F.col("missing_cells").cast("bigint"),
        text.pct(F.col("missing_cells"), cells).alias("missing_cells_pct"),
    )


def check_cross_column(df: DataFrame) -> DataFrame:
    rules = [("beds >= bedrooms", "beds", "bedrooms", 0.98), ("accommodates >= beds", "accommodates", "beds", 0.95)]
    aggs, specs = [], []
    for i, (name, big, small, mostly) in enumerate(rules):
        ok = F.col(big).isNotNull() & F.col(small).isNotNull()
        aggs += [F.count_if(ok & (F.col(big) < F.col(small))).alias(f"v{i}"), F.count_if(ok).alias(f"t{i}")]
        specs.append(dict(check=name, column=None, violations=F.col(f"v{i}"), total=F.col(f"t{i}"),
                          threshold=round((1 - mostly) * 100, 6)))
    return _rules(df.agg(*aggs), specs)


def check_value_rules(df: DataFrame) -> DataFrame:
    rules = [
        ("number_of_reviews >= 0", "number_of_reviews", F.col("number_of_reviews") < 0),
        ("price > 0", "price", F.col("price") <= 0),
        ("host_response_rate in [0, 100]", "host_response_rate",
         (F.col("host_response_rate") < 0) | (F.col("host_response_rate") > 100)),
    ]
    aggs, specs = [F.count(F.lit(1)).alias("t")], []
    for i, (name, c, bad) in enumerate(rules):
        aggs.append(F.count_if(F.coalesce(bad, F.lit(False))).alias(f"v{i}"))
        specs.append(dict(check=name, column=c, violations=F.col(f"v{i}"), total=F.col("t"), threshold=0.0))
    return _rules(df.agg(*aggs), specs)


def check_dtypes(merged: DataFrame, coerced: DataFrame, columns=None) -> DataFrame:
    """Each measure must have a numeric type after coercion; failed casts are counted."""
    columns = columns or presets.DTYPE_COLUMNS
    types = dict(coerced.dtypes)
    parsed = {c: text.parse_number(c) for c in columns if c in merged.columns}
    row = merged.agg(*[F.count_if(F.col(c).isNotNull() & p.isNull()).alias(c) for c, p in parsed.items()]) \
        if parsed else merged.agg(F.count(F.lit(1)).alias("__n"))
    numeric = {c: types.get(c) in ("double", "float", "int", "bigint", "smallint", "tinyint") or
               (types.get(c) or "").startswith("decimal") for c in columns}
    rows = F.explode(F.array(*[
        F.struct(F.lit(f"{c} is numeric dtype").alias("check"), F.lit(c).alias("column"),
                 F.lit(numeric[c]).alias("numeric_type"),
                 (F.col(c) if c in parsed else F.lit(None)).cast("bigint").alias("failed_casts"),
                 F.lit(numeric[c]).alias("passed"))
        for c in columns
    ]))
    return row.select(rows.alias("r")).select("r.*")


def check_bounding_box(df: DataFrame, bounds=None, mostly: float = 0.99) -> DataFrame:
    bounds = bounds or presets.RANGE_BOUNDS
    (la0, la1), (lo0, lo1) = bounds["latitude"], bounds["longitude"]
    inside = F.col("latitude").between(la0, la1) & F.col("longitude").between(lo0, lo1)
    row = df.agg(F.count_if(~F.coalesce(inside, F.lit(False))).alias("v"), F.count(F.lit(1)).alias("t"))
    return _rules(row, [dict(check="coordinates within US bounding box", column=None,
                             violations=F.col("v"), total=F.col("t"), threshold=round((1 - mostly) * 100, 6))])


DUPLICATE_KEYS = [
    ("exact", None, 0.0),
    ("coordinates", ["latitude", "longitude"], 1.0),
    ("fingerprint", ["latitude", "longitude", "price", "room_type"], 0.5),
]


def check_duplicates(df: DataFrame, keys=None, ignore=("failed_casts",)) -> DataFrame:
    """Rows beyond the first per key (nulls equal), each key against its tolerated share."""
    keys = keys or DUPLICATE_KEYS
    all_cols = [c for c in df.columns if c not in ignore]
    total = df.count()
    parts = []
    for name, cols, limit in keys:
        cols = cols or all_cols
        dup = df.groupBy(*cols).count().agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("d"))
        parts.append(dup.select(
            F.lit(name).alias("check"), F.array(*[F.lit(c) for c in cols]).alias("key_columns"),
            F.col("d").cast("bigint").alias("duplicate_count"),
            text.pct(F.col("d"), F.lit(total)).alias("duplicate_pct"), F.lit(float(limit)).alias("threshold_pct"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("duplicate_pct") <= F.col("threshold_pct"))


def _quartiles(df: DataFrame, columns, exact=True) -> dict:
    """{column: ([q1, median, q3], non-null count)}, exact and distributed by default."""
    row = df.agg(*[F.count(c).alias(f"n_{c}") for c in columns],
                 *([] if exact else [quantile(c, [0.25, 0.5, 0.75], False).alias(c) for c in columns])).first()
    qs = global_quantiles(df, columns, [0.25, 0.5, 0.75]) if exact else {c: row[c] for c in columns}
    return {c: (qs[c], row[f"n_{c}"]) for c in columns}


def outliers_iqr(df: DataFrame, columns=None, multiplier: float = 1.5, max_pct: float = 5.0,
                 sample_size: int = 10, exact: bool = True) -> DataFrame:
    columns = [c for c in (columns or presets.OUTLIER_COLUMNS) if c in df.columns]
    qs = _quartiles(df, columns, exact)
    fences = {}
    for c, (q, n) in qs.items():
        if n and q is not None:
            iqr = q[2] - q[0]
            fences[c] = (q[0] - multiplier * iqr, q[2] + multiplier * iqr, n)
    if not fences:
        return df.sparkSession.createDataFrame([], "column string, n_non_null bigint, lower_fence double, "
                                               "upper_fence double, outlier_count bigint, outlier_pct double, "
                                               "passed boolean, samples array<double>")
    stack = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("v"),
                 ((F.col(c) < lo) | (F.col(c) > hi)).alias("out"))
        for c, (lo, hi, _) in fences.items()
    ]))
    long = df.select(stack.alias("s")).select("s.*").where(F.col("v").isNotNull() & F.col("out"))
    counts = long.groupBy("column").agg(F.count(F.lit(1)).alias("outlier_count"))
    distinct = long.groupBy("column", "v").count()
    w = Window.partitionBy("column").orderBy("v")
    samples = distinct.withColumn("k", F.row_number().over(w)).where(F.col("k") <= sample_size) \
        .groupBy("column").agg(F.array_sort(F.collect_list(F.round("v", 2))).alias("samples"))
    base = df.sparkSession.createDataFrame(
        [(c, int(n), float(lo), float(hi)) for c, (lo, hi, n) in fences.items()],
        "column string, n_non_null bigint, lower_fence double, upper_fence double")
    out = base.join(counts, "column", "left").join(samples, "column", "left")
    cnt = F.coalesce("outlier_count", F.lit(0)).cast("bigint")
    op = text.pct(cnt, F.col("n_non_null"))
    return out.select("column", "n_non_null", "lower_fence", "upper_fence", cnt.alias("outlier_count"),
                      op.alias("outlier_pct"), (op <= max_pct).alias("passed"),
                      F.coalesce("samples", F.array().cast("array<double>")).alias("samples"))


def outliers_zscore(df: DataFrame, columns=None, z: float = 3.0, max_pct: float = 5.0) -> DataFrame:
    columns = [c for c in (columns or presets.OUTLIER_COLUMNS) if c in df.columns]
    row = df.agg(*[F.count(c).alias(f"n_{c}") for c in columns], *[F.avg(c).alias(f"m_{c}") for c in columns],
                 *[F.stddev_pop(c).alias(f"s_{c}") for c in columns]).first()
    stats = [(c, row[f"n_{c}"], row[f"m_{c}"], row[f"s_{c}"]) for c in columns if row[f"n_{c}"]]
    if not stats:
        return df.sparkSession.createDataFrame([], "column string, n_non_null bigint, mean double, std_pop double, "
                                               "outlier_count bigint, outlier_pct double, passed boolean")
    counts = df.agg(*[
        (F.count_if(F.abs((F.col(c) - F.lit(m)) / F.lit(s)) > z) if s else F.lit(0)).alias(c) for c, _, m, s in stats
    ])
    rows = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.lit(int(n)).cast("bigint").alias("n_non_null"),
                 F.lit(float(m)).alias("mean"), F.lit(float(s)).alias("std_pop"),
                 F.col(c).cast("bigint").alias("outlier_count"))
        for c, n, m, s in stats
    ]))
    out = counts.select(rows.alias("r")).select("r.*")
    op = text.pct(F.col("outlier_count"), F.col("n_non_null"))
    return out.select("*", op.alias("outlier_pct")).withColumn("passed", F.col("outlier_pct") <= max_pct)


def _shape(skew):
    return (F.when(skew > 2, F.lit("heavily_right_skewed")).when(skew > 1, F.lit("right_skewed"))
            .when(skew < -1, F.lit("left_skewed")).otherwise(F.lit("approximately_symmetric")))


def profile_numeric(df: DataFrame, columns=None, exact: bool = True) -> DataFrame:
    columns = [c for c in (columns or presets.NUMERIC_COLUMNS) if c in df.columns]
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for c in columns:
        x = F.col(c).cast("double")
        aggs.append(F.struct(
            F.count(x).alias("count"), F.count_if(x.isNull()).alias("null_count"), F.avg(x).alias("mean"),
            F.stddev_samp(x).alias("std"), F.min(x).alias("min"), F.max(x).alias("max"),
            skewness_unbiased(x).alias("skewness"), kurtosis_unbiased(x).alias("kurtosis"),
        ).alias(c))
    stats = df.agg(*aggs)
    quart = _quartiles(df, columns, exact)
    qarr = F.create_map(*[x for c in columns for x in (
        F.lit(c), F.array(*[F.lit(v) for v in (quart[c][0] or [None, None, None])]).cast("array<double>"))])
    stack = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("s")) for c in columns]))
    long = stats.select("__rows", stack.alias("p")).select("__rows", "p.column", "p.s.*")
    long = long.where(F.col("count") > 0).withColumn("q", F.element_at(qarr, F.col("column"))).withColumns({
        "q1": F.col("q")[0], "median": F.col("q")[1], "q3": F.col("q")[2],
    }).withColumn("iqr", F.col("q3") - F.col("q1")).withColumns({
        "lower_fence": F.col("q1") - 1.5 * F.col("iqr"), "upper_fence": F.col("q3") + 1.5 * F.col("iqr"),
    })
    long = long.withColumn("std", F.when(F.col("count") > 1, F.col("std")))
    fences = {r["column"]: (r["lower_fence"], r["upper_fence"]) for r in
              long.select("column", "lower_fence", "upper_fence").collect()}
    if fences:
        oc = df.agg(*[F.count_if((F.col(c) < lo) | (F.col(c) > hi)).alias(c) for c, (lo, hi) in fences.items()])
        ocs = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("bigint").alias("iqr_outlier_count"))
                                  for c in fences]))
        oc = oc.select(ocs.alias("o")).select("o.*")
        long = long.join(oc, "column", "left")
    else:
        long = long.withColumn("iqr_outlier_count", F.lit(None).cast("bigint"))
    return long.select(
        "column", F.col("count").cast("bigint"), F.col("null_count").cast("bigint"),
        text.pct(F.col("null_count"), F.col("__rows")).alias("null_pct"),
        "mean", "median", "std", "min", "max", "q1", "q3", "iqr", "skewness", "kurtosis",
        _shape(F.col("skewness")).alias("shape"), "iqr_outlier_count", "lower_fence", "upper_fence",
    )


def profile_categorical(df: DataFrame, columns=None, top: int = 10) -> DataFrame:
    columns = [c for c in (columns or ["property_type", "room_type", "city", "host_identity_verified",
                                       "neighbourhood"]) if c in df.columns]
    stack = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
                                for c in columns]))
    long = df.select(stack.alias("s")).select("s.*")
    counts = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy("column").orderBy(F.col("count").desc(), F.col("value").asc_nulls_last())
    ranked = counts.withColumn("k", F.row_number().over(w))
    tops = ranked.where(F.col("k") <= top).groupBy("column").agg(
        F.array_sort(F.collect_list(F.struct("k", "value", "count"))).alias("t"),
        F.max(F.when(F.col("k") == 1, F.col("count"))).alias("top_count"),
    )
    summary = counts.groupBy("column").agg(
        F.count_if(F.col("value").isNotNull()).alias("unique_values"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("count"))), F.lit(0)).alias("null_count"),
        F.sum("count").alias("rows"),
    )
    out = summary.join(tops, "column")
    dom = text.pct(F.col("top_count"), F.col("rows"))
    return out.select(
        "column", F.col("unique_values").cast("bigint"), F.col("null_count").cast("bigint"),
        F.transform("t", lambda s: F.struct(s["value"].alias("value"), s["count"].cast("bigint").alias("count")))
        .alias("top_values"),
        dom.alias("dominant_value_pct"),
        F.when(dom > 70, F.lit("highly_imbalanced")).when(dom > 50, F.lit("imbalanced"))
        .otherwise(F.lit("balanced")).alias("balance_flag"),
    )


def check_distribution(df: DataFrame, exact: bool = True) -> DataFrame:
    """Sanity checks of typical values that decide the distribution dimension."""
    row = df.agg(
        F.count("review_scores_rating").alias("n_rating"),
        F.count_if(F.col("review_scores_rating") >= 3.5).alias("good"),
    ).first().asDict()
    med = global_quantiles(df, ["review_scores_rating", "price"], [0.5]) if exact else {
        c: [v] for c, v in df.agg(quantile("review_scores_rating", 0.5, False).alias("review_scores_rating"),
                                   quantile("price", 0.5, False).alias("price")).first().asDict().items()}
    row["median_rating"] = (med["review_scores_rating"] or [None])[0]
    row["median_price"] = (med["price"] or [None])[0]
    modal_room = _mode(df, "room_type")
    modal_cap = _mode(df, "accommodates")
    good_share = round(100.0 * row["good"] / row["n_rating"], 3) if row["n_rating"] else None

    def within(v, lo, hi):
        return v is not None and lo <= v <= hi

    cap = float(int(modal_cap)) if modal_cap is not None else None
    rows = [
        ("median_rating", row["median_rating"], None, within(row["median_rating"], 4, 5)),
        ("good_rating_share", good_share, None, good_share is not None and good_share >= 85),
        ("median_price", row["median_price"], None, within(row["median_price"], 50, 300)),
        ("modal_room_type", None, modal_room, modal_room in ("Entire home/apt", "Private room")),
        ("modal_capacity", cap, None, within(cap, 1, 4)),
    ]
    return df.sparkSession.createDataFrame(rows, "check string, value double, value_text string, passed boolean")


def _mode(df: DataFrame, column: str):
    top = (df.where(F.col(column).isNotNull()).groupBy(column).count()
           .orderBy(F.col("count").desc(), F.col(column).asc()).limit(1).collect())
    return top[0][0] if top else None


def _strength(r):
    return F.when(F.abs(r) > 0.6, F.lit("strong")).when(F.abs(r) > 0.3, F.lit("moderate")).otherwise(F.lit("weak"))


def complete_rows(df: DataFrame, columns=None) -> DataFrame:
    columns = columns or presets.NUMERIC_COLUMNS
    return df.dropna(subset=[c for c in columns if c in df.columns])


def _pair_stats(complete: DataFrame, pairs) -> DataFrame:
    """Pearson and Spearman r with two-sided p for each pair over the given rows."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, (a, b) in enumerate(pairs):
        aggs.append(pearson(a, b, complete_pairs=False).alias(f"r{i}"))
    pr = complete.agg(*aggs)
    stack = F.explode(F.array(*[F.struct(F.lit(i).alias("pair"), F.col(f"r{i}").alias("pearson_r"))
                                for i in range(len(pairs))]))
    pr = pr.select("n", stack.alias("p")).select("n", "p.*")
    sp = correlation.spearman_long(complete, pairs)
    idx = F.create_map(*[x for i, (a, b) in enumerate(pairs) for x in (F.lit(f"{a}\u0001{b}"), F.lit(i))])
    sp = sp.select(F.element_at(idx, F.concat_ws("\u0001", "col_a", "col_b")).alias("pair"),
                   F.col("rho").alias("spearman_r"))
    out = pr.join(sp, "pair", "left")
    return out.withColumns({
        "pearson_p": t_test_pvalue(F.col("pearson_r"), F.col("n").cast("double")),
        "spearman_p": t_test_pvalue(F.col("spearman_r"), F.col("n").cast("double")),
    })


def check_pair_correlations(df: DataFrame, pairs=None, columns=None) -> DataFrame:
    pairs = pairs or presets.RELATIONSHIP_PAIRS
    complete = complete_rows(df, columns)
    if complete.limit(1).count() == 0:
        return df.sparkSession.createDataFrame([], "pair string, n bigint, pearson_r double, pearson_p double, "
                                               "spearman_r double, spearman_p double, strength string, "
                                               "significant boolean, passed boolean")
    names = F.create_map(*[x for i, (a, b) in enumerate(pairs) for x in (F.lit(i), F.lit(f"{a} vs {b}"))])
    st = _pair_stats(complete, pairs)
    return st.select(
        F.element_at(names, F.col("pair")).alias("pair"), F.col("n").cast("bigint"), "pearson_r", "pearson_p",
        "spearman_r", "spearman_p", _strength(F.col("pearson_r")).alias("strength"),
        F.coalesce(F.col("pearson_p") < 0.05, F.lit(False)).alias("significant"),
        F.coalesce(F.col("pearson_r") > 0, F.lit(False)).alias("passed"),
    )


def target_correlations(df: DataFrame, target: str = "review_scores_rating", columns=None) -> DataFrame:
    columns = columns or presets.NUMERIC_COLUMNS
    features = [c for c in columns if c != target]
    pairs = [(c, target) for c in features]
    complete = complete_rows(df, columns)
    names = F.create_map(*[x for i, (a, _) in enumerate(pairs) for x in (F.lit(i), F.lit(a))])
    st = _pair_stats(complete, pairs)
    return st.select(
        F.element_at(names, F.col("pair")).alias("column"), F.col("n").cast("bigint"), "pearson_r", "pearson_p",
        "spearman_r", "spearman_p",
        F.when(F.col("pearson_r") > 0, F.lit("positive")).otherwise(F.lit("negative")).alias("direction"),
        _strength(F.col("pearson_r")).alias("strength"),
        F.coalesce(F.col("pearson_p") < 0.05, F.lit(False)).alias("significant"),
    )


def complete_case_corr_matrix(df: DataFrame, columns=None) -> DataFrame:
    columns = columns or presets.NUMERIC_COLUMNS
    complete = complete_rows(df, columns)
    long = correlation.pearson_long(complete, columns)
    return long.where(F.col("n") > 0).select("col_a", "col_b", "r")


def approx_quantile_profile(df: DataFrame, columns=None) -> DataFrame:
    """Quartiles and median from ``percentile_approx`` (rank error 1/accuracy) for large inputs."""
    columns = [c for c in (columns or presets.NUMERIC_COLUMNS) if c in df.columns]
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs.append(F.struct(F.count(x).alias("count"), F.count_if(x.isNull()).alias("null_count"),
                             quantile(x, [0.25, 0.5, 0.75], exact=False).alias("q")).alias(c))
    stack = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("s")) for c in columns]))
    long = df.agg(*aggs).select(stack.alias("p")).select("p.column", "p.s.*").where(F.col("count") > 0)
    return long.select("column", F.col("count").cast("bigint"), F.col("null_count").cast("bigint"),
                       F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))

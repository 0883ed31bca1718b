"""Exploratory statistics: the tables that charts and dashboards draw.

Each function returns a small aggregated table.  Rows are only ever aggregated (combined
map-side) or joined against small per-group statistics; no chart reads raw rows back.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens import presets
from staylens.functions.stats import pearson, quantile
from staylens.functions.text import col_of
from staylens.operators import correlation
from staylens.operators.features import rating_class, seeded_unit_hash
from staylens.operators.ranks import global_quantiles, quantiles as ranked_quantiles

DESCRIBE_FIELDS = ["count", "mean", "std", "min", "q25", "median", "q75", "max"]


def _moments_struct(x):
    x = col_of(x).cast("double")
    n = F.count(x)
    return F.struct(n.alias("count"), F.avg(x).alias("mean"), F.when(n > 1, F.stddev_samp(x)).alias("std"),
                    F.min(x).alias("min"), F.max(x).alias("max"))


def _quartile_table(df: DataFrame, columns, group: str | None = None) -> DataFrame:
    """(__g, column, q25, median, q75) from exact distributed quantiles."""
    q = ranked_quantiles(df, columns, [0.25, 0.5, 0.75], group)
    return q.groupBy("__g", "column").agg(
        F.max(F.when(F.col("p") == 0.25, F.col("q"))).alias("q25"),
        F.max(F.when(F.col("p") == 0.5, F.col("q"))).alias("median"),
        F.max(F.when(F.col("p") == 0.75, F.col("q"))).alias("q75"))


def describe(df: DataFrame, columns, exact: bool = True) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max per column."""
    stats = df.agg(*[_moments_struct(c).alias(c) for c in columns])
    stack = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("s")) for c in columns]))
    out = stats.select(stack.alias("p")).select("p.column", "p.s.*")
    if exact:
        quart = _quartile_table(df, columns).drop("__g")
    else:
        qs = df.agg(*[quantile(c, [0.25, 0.5, 0.75], False).alias(c) for c in columns])
        quart = qs.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c)[0].alias("q25"),
                                                        F.col(c)[1].alias("median"), F.col(c)[2].alias("q75"))
                                             for c in columns])).alias("s")).select("s.*")
    out = out.join(quart, "column", "left")
    return out.select("column", F.col("count").cast("bigint"), "mean", "std", "min", "q25", "median", "q75", "max")


def value_counts(df: DataFrame, columns) -> DataFrame:
    """Count, share and rank of every non-null value of each column."""
    stack = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
                                for c in columns]))
    long = df.select(stack.alias("s")).select("s.*").where(F.col("value").isNotNull())
    counts = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    per = Window.partitionBy("column")
    order = Window.partitionBy("column").orderBy(F.col("n").desc(), F.col("value").asc())
    return counts.select("column", "value", "n", (F.col("n") / F.sum("n").over(per)).alias("share"),
                         F.row_number().over(order).cast("int").alias("rank"))


def missing_summary(df: DataFrame) -> DataFrame:
    cols = df.columns
    row = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    stack = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("null_count")) for c in cols]))
    long = row.select("__rows", stack.alias("p")).select("__rows", "p.*").where(F.col("null_count") > 0)
    w = Window.orderBy(F.col("null_count").desc(), F.col("column").asc())
    return long.select("column", F.col("null_count").cast("bigint"),
                       (100.0 * F.col("null_count") / F.col("__rows")).alias("null_pct"),
                       F.row_number().over(w).cast("int").alias("rank"))


def missing_pattern_sample(df: DataFrame, size: int = 1000, seed: int = presets.SEED, key: str = "id") -> DataFrame:
    """Null mask of a seeded sample of ``size`` rows (a distributed top-k by row hash)."""
    cols = df.columns
    sample = df.withColumn("__h", seeded_unit_hash(cols, seed)).orderBy("__h").limit(size)
    sample = sample.withColumn("sample_position", (F.row_number().over(Window.orderBy("__h")) - 1).cast("int"))
    sample = sample.cache()
    has_null = sample.agg(*[F.max(F.col(c).isNull().cast("int")).alias(c) for c in cols]).first()
    masked = [c for c in cols if has_null[c]]
    pairs = [x for c in masked for x in (F.lit(c), F.col(c).isNull())]
    mask = F.create_map(*pairs) if pairs else F.create_map().cast("map<string,boolean>")
    return sample.select("sample_position", F.col(key).cast("bigint").alias("id"), mask.alias("mask"))


def histogram(df: DataFrame, column: str, bins: int, as_density: bool = False) -> DataFrame:
    """Equal-width bins from min to max (left-closed, the last also holding max), empty bins kept."""
    x = F.col(column).cast("double")
    st = df.agg(F.min(x).alias("mn"), F.max(x).alias("mx"), F.count(x).alias("n"), F.avg(x).alias("mean")).first()
    st = {**st.asDict(), "median": (global_quantiles(df, [column], [0.5])[column] or [None])[0]}
    spark = df.sparkSession
    schema = "column string, bin int, lower double, upper double, count bigint, density double, mean double, median double"
    if not st["n"]:
        return spark.createDataFrame([], schema)
    lo, hi = float(st["mn"]), float(st["mx"])
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    step = (hi - lo) / bins
    edge = lambda b: F.when(b >= bins, F.lit(hi)).otherwise(b.cast("double") * F.lit(step) + F.lit(lo))
    raw = F.least(F.floor((x - F.lit(lo)) * F.lit(bins / (hi - lo))), F.lit(bins - 1)).cast("int")
    idx = (F.when(x < edge(raw), raw - 1)
           .when((x >= edge(raw + 1)) & (raw != bins - 1), raw + 1).otherwise(raw))
    counts = df.where(x.isNotNull()).groupBy(idx.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    n = int(st["n"])
    out = grid.join(counts, "bin", "left").select(
        F.lit(column).alias("column"), "bin", edge(F.col("bin")).alias("lower"), edge(F.col("bin") + 1).alias("upper"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))
    return out.withColumns({
        "density": F.col("count") / F.lit(n * step),
        "mean": F.lit(float(st["mean"])), "median": F.lit(float(st["median"])),
    })


def kde(df: DataFrame, columns, points: int = 1000, min_n: int = 10, cutoff: float = 12.0) -> DataFrame:
    """Gaussian KDE with Scott's bandwidth on a grid spanning min − r/2 to max + r/2.

    Each distinct value contributes only to grid points within ``cutoff`` bandwidths (the
    kernel is below 1e-31 beyond that), so the work is distinct values × nearby points.
    """
    stats = df.agg(*[F.struct(F.count(c).alias("n"), F.stddev_samp(c).alias("s"), F.min(c).alias("mn"),
                              F.max(c).alias("mx")).alias(c) for c in columns]).first()
    parts = []
    for c in columns:
        st = stats[c]
        n, s = st["n"], st["s"]
        if not n or n <= min_n or not s:
            continue
        h = s * n ** (-0.2)
        mn, mx = float(st["mn"]), float(st["mx"])
        r = mx - mn
        g0, g1 = mn - r / 2, mx + r / 2
        step = (g1 - g0) / (points - 1)
        vals = df.where(F.col(c).isNotNull()).groupBy(F.col(c).cast("double").alias("v")).agg(F.count(F.lit(1)).alias("c"))
        first = F.greatest(F.lit(0), F.ceil((F.col("v") - cutoff * h - g0) / step).cast("int"))
        last = F.least(F.lit(points - 1), F.floor((F.col("v") + cutoff * h - g0) / step).cast("int"))
        near = vals.where(first <= last).select("v", "c", F.explode(F.sequence(first, last)).alias("point"))
        gx = F.col("point").cast("double") * F.lit(step) + F.lit(g0)
        z = (gx - F.col("v")) / F.lit(h)
        contrib = F.col("c") * F.exp(-0.5 * z * z)
        dens = near.groupBy("point").agg(F.sum(contrib).alias("k"))
        grid = df.sparkSession.range(points).select(F.col("id").cast("int").alias("point"))
        norm = 1.0 / (n * h * math.sqrt(2 * math.pi))
        parts.append(grid.join(dens, "point", "left").select(
            F.lit(c).alias("column"), "point",
            F.when(F.col("point") == points - 1, F.lit(g1)).otherwise(F.col("point").cast("double") * F.lit(step) + F.lit(g0)).alias("x"),
            (F.coalesce("k", F.lit(0.0)) * F.lit(norm)).alias("density")))
    if not parts:
        return df.sparkSession.createDataFrame([], "column string, point int, x double, density double")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def grouped_describe(df: DataFrame, group_col: str, value_col: str, order: str, exact: bool = True) -> DataFrame:
    """Describe statistics of ``value_col`` per non-null group, ranked by ``order`` descending."""
    base = df.where(F.col(group_col).isNotNull())
    stats = base.groupBy(F.col(group_col).cast("string").alias("group")) \
        .agg(_moments_struct(value_col).alias("s")).select("group", "s.*")
    quart = _quartile_table(base, [value_col], group_col).select(F.col("__g").alias("group"), "q25", "median", "q75")
    stats = stats.join(quart, "group", "left")
    w = Window.orderBy(F.col(order).desc_nulls_last(), F.col("group").asc())
    return stats.select(F.lit(group_col).alias("group_column"), F.lit(value_col).alias("value_column"), "group",
                        F.row_number().over(w).cast("int").alias("rank"), F.col("count").cast("bigint"),
                        *[c for c in DESCRIBE_FIELDS if c != "count"])


def box_stats(df: DataFrame, group_col: str, value_col: str, exact: bool = True) -> DataFrame:
    """Quartiles, whiskers within 1.5·IQR, outlier counts and median of log1p per group."""
    x = F.col(value_col).cast("double")
    base = df.where(F.col(group_col).isNotNull() & x.isNotNull()).select(
        F.col(group_col).cast("string").alias("group"), x.alias("v"))
    counts = base.groupBy("group").agg(F.count(F.lit(1)).alias("n"))
    quart = _quartile_table(base.withColumn("lv", F.log1p("v")), ["v", "lv"], "group")
    quart = quart.groupBy(F.col("__g").alias("group")).agg(
        F.max(F.when(F.col("column") == "v", F.col("q25"))).alias("q1"),
        F.max(F.when(F.col("column") == "v", F.col("median"))).alias("median"),
        F.max(F.when(F.col("column") == "v", F.col("q75"))).alias("q3"),
        F.max(F.when(F.col("column") == "lv", F.col("median"))).alias("log_median"))
    q = counts.join(quart, "group").withColumn("iqr", F.col("q3") - F.col("q1"))
    lo, hi = F.col("q1") - 1.5 * F.col("iqr"), F.col("q3") + 1.5 * F.col("iqr")
    joined = base.join(q.select("group", lo.alias("lo"), hi.alias("hi")), "group")
    wh = joined.groupBy("group").agg(
        F.min(F.when(F.col("v") >= F.col("lo"), F.col("v"))).alias("whisker_low"),
        F.max(F.when(F.col("v") <= F.col("hi"), F.col("v"))).alias("whisker_high"))
    out = q.join(wh, "group")
    outl = base.join(out.select("group", "whisker_low", "whisker_high"), "group").groupBy("group").agg(
        F.count_if((F.col("v") < F.col("whisker_low")) | (F.col("v") > F.col("whisker_high"))).alias("n_outliers"))
    return out.join(outl, "group").select(
        F.lit(group_col).alias("group_column"), "group", F.col("n").cast("bigint"), "q1", "median", "q3",
        "whisker_low", "whisker_high", F.col("n_outliers").cast("bigint"), "log_median")


def crosstab_percent(df: DataFrame, row_col: str, col_col: str) -> DataFrame:
    """Row-percentage table over every occurring row value × column value, zero cells kept."""
    base = df.where(F.col(row_col).isNotNull() & F.col(col_col).isNotNull())
    cells = base.groupBy(row_col, col_col).agg(F.count(F.lit(1)).alias("n"))
    levels = sorted(r[0] for r in base.select(col_col).distinct().collect())
    rows = base.groupBy(row_col).agg(F.count(F.lit(1)).alias("__total"))
    grid = rows.select(row_col, "__total", F.explode(F.array(*[F.lit(v) for v in levels])).alias(col_col)) \
        if levels else rows.select(row_col, "__total", F.lit(None).cast("string").alias(col_col)).limit(0)
    out = grid.join(cells, [row_col, col_col], "left")
    n = F.coalesce("n", F.lit(0)).cast("bigint")
    return out.select(row_col, col_col, n.alias("n"), (100.0 * n / F.col("__total")).alias("pct"))


def high_corr_pairs(pearson_long: DataFrame, columns, threshold: float = 0.7) -> DataFrame:
    order = F.create_map(*[x for i, c in enumerate(columns) for x in (F.lit(c), F.lit(i))])
    ia, ib = F.element_at(order, F.col("col_a")), F.element_at(order, F.col("col_b"))
    up = pearson_long.where((ia < ib) & F.col("r").isNotNull() & (F.abs("r") >= threshold))
    w = Window.orderBy(F.abs("r").desc(), ia.asc(), ib.asc())
    return up.select("col_a", "col_b", "r", F.row_number().over(w).cast("int").alias("rank"))


def target_corr_ranking(df: DataFrame, features, target: str, strong: float = 0.1) -> DataFrame:
    long = correlation.pair_pearson(df, [(c, target) for c in features]).select(F.col("col_a").alias("column"), "r")
    w = Window.orderBy(F.abs("r").desc_nulls_last(), F.col("column").asc())
    return long.select(
        "column", "r", F.row_number().over(w).cast("int").alias("rank"),
        F.coalesce(F.abs("r") > strong, F.lit(False)).alias("strong"),
        F.when(F.col("r") > 0, F.lit("positive")).when(F.col("r") < 0, F.lit("negative")).alias("direction"))


def _value_text(df: DataFrame, c: str):
    t = dict(df.dtypes)[c]
    x = F.col(c)
    if t in ("double", "float"):
        x = x + F.lit(0.0)  # fold -0.0 into 0.0 so equal values share one text form
    return x.cast("string")


def distinct_counts(df: DataFrame, columns=None) -> DataFrame:
    """Exact distinct non-null values per column (one grouped count over an unpivot)."""
    columns = columns or df.columns
    stack = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), _value_text(df, c).alias("value"))
                                for c in columns]))
    long = df.select(stack.alias("s")).select("s.*").where(F.col("value").isNotNull())
    return long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("c")).groupBy("column") \
        .agg(F.count(F.lit(1)).alias("distinct"))


def cardinality_profile(df: DataFrame, columns=None) -> DataFrame:
    columns = columns or df.columns
    rows = df.count()
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column string")
    d = names.join(distinct_counts(df, columns), "column", "left").select(
        "column", F.coalesce("distinct", F.lit(0)).cast("bigint").alias("distinct"))
    ratio = F.when(F.lit(rows) == 0, F.lit(0.0)).otherwise(F.col("distinct") / F.lit(float(rows)))
    out = d.select("column", "distinct", F.lit(rows).cast("bigint").alias("rows"), ratio.alias("ratio"))
    w = Window.orderBy(F.col("ratio").desc(), F.col("column").asc())
    return out.select("column", "distinct", "rows", "ratio", (F.col("ratio") > 0.5).alias("high"),
                      ((F.col("ratio") >= 0.1) & (F.col("ratio") <= 0.5)).alias("moderate"),
                      (F.col("distinct") < 10).alias("low"), F.row_number().over(w).cast("int").alias("rank"))


def _unpivot_text(df: DataFrame, columns) -> DataFrame:
    stack = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), _value_text(df, c).alias("value"))
                                for c in columns]))
    return df.select(stack.alias("s")).select("s.*")


def approx_cardinality_profile(df: DataFrame, columns=None, rsd: float = 0.01, exact_below: int = 1000) -> DataFrame:
    """HyperLogLog distinct estimates per column (relative standard deviation ``rsd``).

    Columns estimated below ``exact_below`` are then counted exactly, which is cheap because
    they have few distinct values, so small cardinalities are never approximate.
    """
    columns = columns or df.columns
    rows = df.count()
    est = {r["column"]: r["e"] for r in _unpivot_text(df, columns).groupBy("column")
           .agg(F.approx_count_distinct("value", rsd).alias("e")).collect()}
    small = [c for c in columns if est.get(c, 0) < exact_below]
    exact = {r["column"]: r["distinct"] for r in distinct_counts(df, small).collect()} if small else {}
    data = [(c, int(rows), int(exact.get(c, 0)) if c in small else int(est[c])) for c in columns]
    return df.sparkSession.createDataFrame(data, "column string, rows bigint, distinct_estimate bigint")


def geo_layers(df: DataFrame, exact: bool = True) -> DataFrame:
    """Points per city with a colour value: class index, or price scaled between p1 and p99."""
    coords = F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & F.col("city").isNotNull()
    cls = df.withColumn("__cls", rating_class("review_scores_rating")).where(coords & F.col("__cls").isNotNull())
    levels = sorted(r[0] for r in cls.select("__cls").distinct().collect())
    idx = F.create_map(*[x for i, v in enumerate(levels) for x in (F.lit(v), F.lit(float(i)))]) if levels else None
    layer1 = cls.select(F.lit("rating_category").alias("layer"), "city", F.col("id").cast("bigint"), "latitude",
                        "longitude", (F.element_at(idx, F.col("__cls")) if idx is not None else F.lit(None)).cast("double").alias("color"))
    priced = df.where(coords & F.col("price").isNotNull())
    qs = global_quantiles(priced, ["price"], [0.01, 0.99])["price"]
    if qs:
        p1, p99 = float(qs[0]), float(qs[1])
        clipped = F.when(F.col("price") < p1, F.lit(p1)).when(F.col("price") > p99, F.lit(p99)).otherwise(F.col("price"))
        color = F.lit(0.0) if p99 == p1 else (clipped - F.lit(p1)) / F.lit(p99 - p1)
    else:
        color = F.lit(None).cast("double")
    layer2 = priced.select(F.lit("price").alias("layer"), "city", F.col("id").cast("bigint"), "latitude",
                           "longitude", color.alias("color"))
    both = layer1.unionByName(layer2)
    counts = both.groupBy("layer", "city").agg(F.count(F.lit(1)).alias("city_n"))
    return both.join(counts, ["layer", "city"]).select("layer", "city", "id", "latitude", "longitude", "color",
                                                       F.col("city_n").cast("bigint"))


def bivariate_summary(df: DataFrame, x: str = "number_of_reviews", y: str = "review_scores_rating") -> DataFrame:
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    pos = both & (F.col(x) > 0)
    return df.agg(
        F.count_if(both).cast("bigint").alias("n_pairs"),
        pearson(F.when(both, F.col(x)), F.when(both, F.col(y))).alias("pearson_r"),
        F.count_if(pos).cast("bigint").alias("n_positive"),
        pearson(F.when(pos, F.col(x)), F.when(pos, F.col(y))).alias("pearson_r_positive"),
        pearson(F.when(pos, F.log(F.col(x))), F.when(pos, F.col(y))).alias("pearson_r_log"),
    )


def binned_means(df: DataFrame, column: str = "amenity_count", bins: int = 10,
                 means=("review_scores_rating", "price")) -> DataFrame:
    """Means per equal-width right-closed bin of ``column`` (the minimum goes to bin 1)."""
    x = F.col(column).cast("double")
    st = df.agg(F.min(x).alias("mn"), F.max(x).alias("mx")).first()
    spark = df.sparkSession
    cols = ", ".join(f"mean_{'rating' if m == 'review_scores_rating' else m} double" for m in means)
    if st["mn"] is None:
        return spark.createDataFrame([], f"bin int, lower double, upper double, n bigint, {cols}")
    mn, mx = float(st["mn"]), float(st["mx"])
    w = (mx - mn) / bins
    names = {m: f"mean_{'rating' if m == 'review_scores_rating' else m}" for m in means}
    if w == 0:
        idx = F.lit(1)
    else:
        edge = lambda b: F.when(b >= bins, F.lit(mx)).otherwise(b.cast("double") * F.lit(w) + F.lit(mn))
        raw = F.least(F.greatest(F.ceil((x - F.lit(mn)) / F.lit(w)).cast("int"), F.lit(1)), F.lit(bins))
        idx = (F.when((raw > 1) & (x <= edge(raw - 1)), raw - 1)
               .when((raw < bins) & (x > edge(raw)), raw + 1).otherwise(raw))
    agg = df.where(x.isNotNull()).groupBy(idx.alias("bin")).agg(
        F.count(F.lit(1)).alias("n"), *[F.avg(m).alias(names[m]) for m in means])
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    lower = F.col("bin").cast("double") - 1
    return grid.join(agg, "bin", "left").select(
        "bin", (lower * F.lit(w) + F.lit(mn)).alias("lower"),
        F.when(F.col("bin") == bins, F.lit(mx if w else mn)).otherwise(F.col("bin").cast("double") * F.lit(w) + F.lit(mn)).alias("upper"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), *[names[m] for m in means])


def kpi_summary(df: DataFrame, high: float = presets.RATING_THRESHOLDS[1]) -> DataFrame:
    return df.agg(
        F.count(F.lit(1)).cast("bigint").alias("listings"), F.avg("review_scores_rating").alias("mean_rating"),
        F.avg("price").alias("mean_price"), F.avg("accommodates").alias("mean_accommodates"),
        (100.0 * F.count_if(F.col("review_scores_rating") >= high) / F.count(F.lit(1))).alias("pct_high"))


def distinct_domains(df: DataFrame, key: str = "city", child: str = "neighbourhood") -> DataFrame:
    per = df.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.array_sort(F.collect_set(child)).alias(child + "s"))
    w = Window.orderBy(F.col(key).asc())
    return per.select(key, F.row_number().over(w).cast("int").alias("rank"), "n", child + "s")


def correlation_filter(df: DataFrame, columns, threshold: float = 0.95) -> DataFrame:
    """Drop a column whose |r| with any earlier column (kept or not) exceeds the threshold."""
    pairs = [(a, b) for j, b in enumerate(columns) for a in columns[:j]]
    rs = {}
    if pairs:
        for r in correlation.pair_pearson(df, pairs).collect():
            if r["r"] is not None:
                rs.setdefault(r["col_b"], []).append(abs(r["r"]))
    out = []
    for j, c in enumerate(columns):
        mine = rs.get(c, [])
        out.append((c, j, not any(v > threshold for v in mine), max(mine) if (mine and j) else None))
    return df.sparkSession.createDataFrame(out, "column string, position int, kept boolean, max_abs_r double")

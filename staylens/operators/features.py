"""Feature engineering, target binning, encoding, scaling and the stratified split."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens import presets
from staylens.functions import text
from staylens.functions.stats import quantile
from staylens.operators.ranks import global_quantiles, quantiles as ranked_quantiles

# Buckets of the hash range used to find per-stratum cut points without sorting a stratum.
HASH_BUCKETS = 1 << 16
_HASH_DIGITS = 13  # 52 bits of md5, exact in a double


def add_amenity_count(df: DataFrame, column: str = "amenities", out: str = "amenity_count") -> DataFrame:
    return df.withColumn(out, text.amenity_count(column))


def price_per(price, divisor):
    p, d = text.col_of(price), text.col_of(divisor)
    return F.when(d > 0, p / d).otherwise(p)


def add_price_ratios(df: DataFrame, price: str = "price") -> DataFrame:
    """Price per bed and per guest, the price itself when the divisor is not positive."""
    return df.withColumns({
        "price_per_bed": price_per(price, "beds"),
        "price_per_guest": price_per(price, "accommodates"),
    })


def add_category_flag(df: DataFrame, column: str = "room_type", value: str = presets.ENTIRE_HOME,
                      out: str = "is_entire_home") -> DataFrame:
    return df.withColumn(out, F.col(column).eqNullSafe(F.lit(value)).cast("int"))


def group_counts(df: DataFrame, key: str, out: str) -> DataFrame:
    """Rows per key value; combined map-side, so a hot key costs one row per task."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(out))


def add_listing_density(df: DataFrame, key: str = "neighbourhood", out: str = "listing_density") -> DataFrame:
    """Rows sharing this row's key (exact match); a null key gives null."""
    return df.join(group_counts(df, key, out), on=key, how="left").select(*df.columns, out)


def group_price_stats(df: DataFrame, group_col: str, price: str = "price", exact: bool = True) -> DataFrame:
    """Median and sample deviation of the price per group (deviation 1 when 0 or undefined).

    The median is exact and distributed (range-partitioned ranks), so a dominant group is
    never gathered into one aggregation buffer.
    """
    sd = F.stddev_samp(price)
    spread = df.groupBy(group_col).agg(
        F.when(sd.isNull() | (sd == 0) | F.isnan(sd), F.lit(1.0)).otherwise(sd).alias("__std"))
    if not exact:
        med = df.groupBy(group_col).agg(quantile(price, 0.5, False).alias("__median"))
    else:
        med = ranked_quantiles(df, [price], [0.5], group_col).select(
            F.col("__g").alias(group_col), F.col("q").alias("__median"))
    return spread.join(med, group_col, "left")


def add_group_relative_price(
    df: DataFrame, group_col: str, out: str, price: str = "price", exact: bool = True
) -> DataFrame:
    """(price − group median) / group sample std; null price or null group gives null."""
    stats = group_price_stats(df, group_col, price, exact).withColumnRenamed(group_col, "__g")
    joined = df.join(stats, df[group_col] == stats["__g"], "left")
    rel = (F.col(price) - F.col("__median")) / F.col("__std")
    return joined.withColumn(out, rel).select(*df.columns, out)


def add_log_features(df: DataFrame, columns=None) -> DataFrame:
    """ln(1 + x) as new ``log_<column>`` columns; null for null or values ≤ −1."""
    columns = columns or ["price", "number_of_reviews"]
    return df.withColumns({f"log_{c}": F.log1p(c) for c in columns if c in df.columns})


def log_transform(df: DataFrame, columns) -> DataFrame:
    """ln(1 + x) in place."""
    return df.withColumns({c: F.log1p(c) for c in columns if c in df.columns})


ENGINEERED = [
    "amenity_count", "price_per_bed", "price_per_guest", "is_entire_home", "listing_density",
    "price_relative_to_room_type", "price_relative_to_city", "log_price", "log_number_of_reviews",
]


def engineer_features(df: DataFrame, exact: bool = True) -> DataFrame:
    """The nine engineered listing features; group statistics cover all input rows."""
    out = add_amenity_count(df)
    out = add_price_ratios(out)
    out = add_category_flag(out)
    out = add_listing_density(out)
    out = add_group_relative_price(out, "room_type", "price_relative_to_room_type", exact=exact)
    out = add_group_relative_price(out, "city", "price_relative_to_city", exact=exact)
    out = add_log_features(out)
    return out.select(*df.columns, *ENGINEERED)


def rating_class(c="review_scores_rating", thresholds=presets.RATING_THRESHOLDS):
    r = text.col_of(c)
    t1, t2, t3 = thresholds
    return (
        F.when((r >= 0) & (r < t1), F.lit(presets.LOW))
        .when((r >= t1) & (r < t2), F.lit(presets.MEDIUM))
        .when((r >= t2) & (r < t3), F.lit(presets.HIGH))
        .when((r >= t3) & (r <= 5), F.lit(presets.VERY_HIGH))
    )


def bin_rating(df: DataFrame, column: str = "review_scores_rating", out: str = "rating_category",
               drop_low: bool = True, thresholds=presets.RATING_THRESHOLDS) -> DataFrame:
    """Rating classes; dropping Low keeps rows whose class is null."""
    res = df.withColumn(out, rating_class(column, thresholds))
    if drop_low:
        res = res.where(~F.col(out).eqNullSafe(F.lit(presets.LOW)))
    return res


def bin_tertiles(df: DataFrame, column: str = "review_scores_rating", out: str = "category",
                 exact: bool = True) -> DataFrame:
    """Low below the 0.33 quantile, Medium below the 0.67 quantile, else High (ties share)."""
    if exact:
        qs = global_quantiles(df, [column], [0.33, 0.67])[column]
    else:
        qs = df.agg(quantile(column, [0.33, 0.67], False).alias("q")).first()["q"]
    q33, q67 = (qs if qs else (None, None))
    r = F.col(column)
    return df.withColumn(
        out,
        F.when(r < F.lit(q33), F.lit("Low")).when(r < F.lit(q67), F.lit("Medium")).otherwise(F.lit("High")),
    )


def one_hot_levels(df: DataFrame, columns, drop_first: bool = False) -> dict:
    """Sorted distinct non-null values per column (the encoding vocabulary)."""
    levels = {}
    for c in columns:
        vals = [r[0] for r in df.where(F.col(c).isNotNull()).select(c).distinct().orderBy(c).collect()]
        levels[c] = vals[1:] if drop_first else vals
    return levels


def one_hot_columns(df: DataFrame, columns, drop_first: bool = False, levels: dict | None = None,
                    as_map: str | None = None) -> DataFrame:
    """Replace categorical columns by 0/1 columns ``<column>_<value>``; null gives all zeros.

    With ``as_map`` the indicators are returned as one map column of that name instead, and
    the original columns are kept.
    """
    levels = levels or one_hot_levels(df, columns, drop_first)
    flags = []
    for c in columns:
        for v in levels[c]:
            flags.append((f"{c}_{v}", F.coalesce((F.col(c) == F.lit(v)).cast("int"), F.lit(0))))
    if as_map:
        pairs = []
        for name, flag in flags:
            pairs += [F.lit(name), flag]
        return df.withColumn(as_map, F.create_map(*pairs) if pairs else F.create_map())
    kept = [F.col(c) for c in df.columns if c not in columns]
    return df.select(*kept, *[flag.alias(name) for name, flag in flags])


def scale_standard(df: DataFrame, columns) -> DataFrame:
    """(x − mean) / population std per column; 0 for a constant column; null stays null."""
    row = df.agg(*[F.avg(c).alias(f"m_{c}") for c in columns],
                 *[F.stddev_pop(c).alias(f"s_{c}") for c in columns]).first()
    updates = {}
    for c in columns:
        m, s = row[f"m_{c}"], row[f"s_{c}"]
        if m is None:
            updates[c] = F.col(c).cast("double")
        elif not s:
            updates[c] = F.when(F.col(c).isNotNull(), F.lit(0.0))
        else:
            updates[c] = (F.col(c) - F.lit(m)) / F.lit(s)
    return df.withColumns(updates)


def scale_minmax(df: DataFrame, columns) -> DataFrame:
    """(x − min) / (max − min) per column; 0 for a constant column; null stays null."""
    row = df.agg(*[F.min(c).alias(f"lo_{c}") for c in columns],
                 *[F.max(c).alias(f"hi_{c}") for c in columns]).first()
    updates = {}
    for c in columns:
        lo, hi = row[f"lo_{c}"], row[f"hi_{c}"]
        if lo is None:
            updates[c] = F.col(c).cast("double")
        elif hi == lo:
            updates[c] = F.when(F.col(c).isNotNull(), F.lit(0.0))
        else:
            updates[c] = (F.col(c) - F.lit(float(lo))) / F.lit(float(hi - lo))
    return df.withColumns(updates)


def featured_listings(cleaned: DataFrame, exact: bool = True) -> DataFrame:
    """Engineered features, rating class with Low dropped, and beds and review count removed."""
    out = engineer_features(cleaned, exact)
    out = bin_rating(out, drop_low=True)
    return out.drop(*presets.FEATURED_DROP)


def ready_columns(featured: DataFrame):
    return [c for c in featured.columns if c not in presets.READY_DROP]


def seeded_unit_hash(columns, seed: int = presets.SEED):
    """A reproducible number in [0, 1) from the seed and row content (md5, partition-free)."""
    payload = F.concat_ws("|", F.lit(str(seed)), F.to_json(F.struct(*columns)))
    digits = F.substring(F.md5(payload), 1, _HASH_DIGITS)
    return F.conv(digits, 16, 10).cast("double") / F.lit(float(16 ** _HASH_DIGITS))


def stratum_label(columns):
    return F.concat_ws("_", *[F.coalesce(F.col(c).cast("string"), F.lit("None")) for c in columns])


def stratum_test_counts(sizes: dict, test_ratio: float) -> dict:
    """Test rows per stratum: train places by floor of the proportional share, the rest by
    largest remainder (ties by stratum text), as a stratified shuffle split assigns them."""
    n = sum(sizes.values())
    if n == 0:
        return {}
    n_test = math.ceil(test_ratio * n)
    n_train = n - n_test
    train = {s: (c * n_train) // n for s, c in sizes.items()}
    left = n_train - sum(train.values())
    order = sorted(sizes, key=lambda s: (-((sizes[s] * n_train) % n), s))
    for s in order[:left]:
        train[s] += 1
    return {s: sizes[s] - train[s] for s in sizes}


def flag_lowest_k(df: DataFrame, group_col: str, hash_col: str, k_by_group: dict, out: str) -> DataFrame:
    """Flag the ``k`` rows with the smallest hash in each group, without sorting any group.

    Rows are counted per (group, hash bucket); a running sum over at most HASH_BUCKETS bucket
    counts per group gives each bucket's offset.  Whole buckets below the cut are flagged
    directly; only the one boundary bucket per group is ranked, over its distinct hashes
    (identical rows share a hash and are split by count).
    """
    k_map = F.create_map(*[x for g, k in k_by_group.items() for x in (F.lit(g), F.lit(int(k)))]) \
        if k_by_group else F.create_map()
    k = F.coalesce(F.try_element_at(k_map, F.col(group_col)), F.lit(0))
    d = df.withColumn("__b", F.floor(F.col(hash_col) * HASH_BUCKETS).cast("int"))
    buckets = d.groupBy(group_col, "__b").agg(F.count(F.lit(1)).alias("__cnt"))
    before = Window.partitionBy(group_col).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.withColumn("__before", F.coalesce(F.sum("__cnt").over(before), F.lit(0)))
    d = d.join(buckets, [group_col, "__b"], "inner").withColumn("__k", k)
    whole = F.col("__before") + F.col("__cnt") <= F.col("__k")
    boundary = (F.col("__before") < F.col("__k")) & ~whole
    settled = d.where(~boundary).withColumn(out, whole)
    edge = d.where(boundary)
    hashes = edge.groupBy(group_col, "__b", hash_col, "__before", "__k").agg(F.count(F.lit(1)).alias("__hc"))
    hw = Window.partitionBy(group_col, "__b").orderBy(hash_col).rowsBetween(Window.unboundedPreceding, -1)
    hashes = hashes.withColumn("__hbefore", F.col("__before") + F.coalesce(F.sum("__hc").over(hw), F.lit(0)))
    hashes = hashes.withColumn(
        "__take", F.greatest(F.lit(0), F.least(F.col("__hc"), F.col("__k") - F.col("__hbefore")))
    ).select(group_col, hash_col, "__take")
    edge = edge.join(hashes, [group_col, hash_col], "inner")
    copies = Window.partitionBy(group_col, hash_col).orderBy(F.lit(1))
    edge = edge.withColumn(
        out,
        F.when(F.col("__take") == 0, F.lit(False))
        .otherwise(F.row_number().over(copies) <= F.col("__take")),
    ).drop("__take")
    cols = [*df.columns, out]
    return settled.select(*cols).unionByName(edge.select(*cols))


def hash_rank(df: DataFrame, group_col: str, hash_col: str, out: str = "rank") -> DataFrame:
    """Exact 1-based rank by ``hash_col`` within each group, without sorting a whole group.

    Bucket counts and their running offsets are small (at most HASH_BUCKETS per group); rows
    are then ranked only within their (group, bucket) slice.
    """
    d = df.withColumn("__b", F.floor(F.col(hash_col) * HASH_BUCKETS).cast("int"))
    buckets = d.groupBy(group_col, "__b").agg(F.count(F.lit(1)).alias("__cnt"))
    before = Window.partitionBy(group_col).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.withColumn("__before", F.coalesce(F.sum("__cnt").over(before), F.lit(0))).drop("__cnt")
    within = Window.partitionBy(group_col, "__b").orderBy(hash_col)
    return d.join(buckets, [group_col, "__b"]).withColumn(
        out, (F.col("__before") + F.row_number().over(within)).cast("long")).drop("__b", "__before")


def stratified_folds(df: DataFrame, label: str, k: int = 3, seed: int = presets.SEED, out: str = "fold",
                     key_columns=None) -> DataFrame:
    """Fold 0..k-1 per row: rank by seeded hash within the label, modulo k (sizes differ by ≤ 1)."""
    key_columns = key_columns or df.columns
    d = df.withColumn("__g", F.coalesce(F.col(label).cast("string"), F.lit("None"))) \
        .withColumn("__h", seeded_unit_hash(key_columns, seed))
    return hash_rank(d, "__g", "__h", "__rank").withColumn(out, ((F.col("__rank") - 1) % k).cast("int")) \
        .drop("__g", "__h", "__rank")


def stratified_split(
    df: DataFrame, strata=("rating_category", "room_type"), test_ratio: float = 0.2,
    seed: int = presets.SEED, key_columns=None, train_ratio: float | None = None,
) -> DataFrame:
    """Seeded stratified train/test split that keeps every stratum's share.

    Adds ``stratum`` and ``split``.  Per-stratum test counts follow the largest-remainder
    rule; which rows go to test is decided by an md5 of the seed and the row, without columns
    that depend on summation order, so the result is the same under any partitioning.
    """
    train_ratio = 1.0 - test_ratio if train_ratio is None else train_ratio
    if abs(train_ratio + test_ratio - 1.0) > 0.001:
        raise ValueError("train and test ratios must sum to 1")
    strata = [c for c in strata if c in df.columns] or [presets.TARGET]
    key_columns = key_columns or [c for c in df.columns if c not in presets.GROUP_STATISTICS]
    d = df.withColumn("stratum", stratum_label(strata)).withColumn("__h", seeded_unit_hash(key_columns, seed))
    sizes = {r["stratum"]: r["count"] for r in d.groupBy("stratum").count().collect()}
    tests = stratum_test_counts(sizes, test_ratio)
    flagged = flag_lowest_k(d, "stratum", "__h", tests, "__test")
    return flagged.withColumn("split", F.when(F.col("__test"), F.lit("test")).otherwise(F.lit("train"))) \
        .drop("__test", "__h")


def split_distribution(split_df: DataFrame, columns=(presets.TARGET, "room_type")) -> DataFrame:
    """Share of each value of ``columns`` within each split."""
    totals = split_df.groupBy("split").agg(F.count(F.lit(1)).alias("__rows"))
    parts = []
    for c in columns:
        parts.append(
            split_df.where(F.col(c).isNotNull()).groupBy("split", F.col(c).cast("string").alias("value"))
            .agg(F.count(F.lit(1)).alias("n")).withColumn("column", F.lit(c))
        )
    long = parts[0]
    for p in parts[1:]:
        long = long.unionByName(p)
    return long.join(totals, "split").select(
        "split", "column", "value", "n", (F.col("n") / F.col("__rows")).alias("share")
    )

"""Cleaning operators: alias maps, flag and rate parsing, null drops, imputation, clipping
and IQR capping.

Operators that learn a statistic compute it with one aggregate over the rows they receive
and apply it as a literal (global statistics) or through an aggregate-then-join (grouped
statistics, whose size grows with the number of groups, so the join strategy is left to
adaptive execution rather than forced to a broadcast).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens import presets
from staylens.functions import text
from staylens.functions.stats import quantile
from staylens.operators.ranks import global_quantiles, quantiles as ranked_quantiles


def normalize_aliases(df: DataFrame, column: str = "city", aliases=None) -> DataFrame:
    """Replace exact alias matches by their canonical value; other values pass through."""
    if column not in df.columns:
        return df
    return df.withColumn(column, text.normalize_city(column, aliases))


def standardize_room_type(df: DataFrame, column: str = "room_type") -> DataFrame:
    if column not in df.columns:
        return df
    return df.withColumn(column, text.standardize_room_type(column))


def parse_boolean(df: DataFrame, column: str = "host_identity_verified", default=None) -> DataFrame:
    if column not in df.columns:
        return df
    return df.withColumn(column, text.parse_boolean(column, default=default))


def parse_percent(df: DataFrame, column: str = "host_response_rate") -> DataFrame:
    if column not in df.columns:
        return df
    return df.withColumn(column, text.parse_number(column))


def drop_required_nulls(df: DataFrame, columns) -> DataFrame:
    """Drop rows missing any of ``columns`` (absent columns are ignored)."""
    present = [c for c in columns if c in df.columns]
    return df.dropna(subset=present) if present else df


def mode_value(df: DataFrame, column: str):
    """Most frequent non-null value, smallest on ties; None when every value is null.

    A grouped count (combined map-side) followed by a top-1, so no single buffer ever holds
    the distinct values.
    """
    top = (
        df.where(F.col(column).isNotNull()).groupBy(column).count()
        .orderBy(F.col("count").desc(), F.col(column).asc()).limit(1).collect()
    )
    return top[0][0] if top else None


def impute_mode(df: DataFrame, column: str = "room_type", fallback: str = "Unknown") -> DataFrame:
    if column not in df.columns:
        return df
    mode = mode_value(df, column)
    return df.withColumn(column, F.coalesce(F.col(column), F.lit(fallback if mode is None else mode)))


def _medians(df: DataFrame, columns, exact: bool) -> dict:
    if exact:
        return {c: (v[0] if v else None) for c, v in global_quantiles(df, columns, [0.5]).items()}
    row = df.agg(*[quantile(c, 0.5, False).alias(c) for c in columns]).first()
    return {c: row[c] for c in columns}


def impute_group_median(
    df: DataFrame, columns=None, group_col: str = "room_type", exact: bool = True
) -> DataFrame:
    """Fill nulls with the median of the row's group, then the median after group filling.

    When the group column itself has nulls, every null gets the plain global median instead.
    Medians are exact and distributed (range-partitioned ranks, no per-group buffer).
    """
    columns = [c for c in (columns or presets.IMPUTE_MEDIAN_COLUMNS) if c in df.columns]
    if not columns:
        return df
    fill = lambda med: {c: F.coalesce(F.col(c), F.lit(med[c]).cast("double")) for c in columns}
    if group_col not in df.columns or df.where(F.col(group_col).isNull()).limit(1).count() > 0:
        return df.withColumns(fill(_medians(df, columns, exact)))
    if exact:
        long = ranked_quantiles(df, columns, [0.5], group_col)
        medians = long.groupBy(F.col("__g").alias(group_col)).pivot("column", columns).agg(F.first("q"))
        medians = medians.select(group_col, *[F.col(c).alias(f"__gm_{c}") for c in columns])
    else:
        medians = df.groupBy(group_col).agg(*[quantile(c, 0.5, False).alias(f"__gm_{c}") for c in columns])
    filled = df.join(medians, on=group_col, how="left").withColumns(
        {c: F.coalesce(F.col(c), F.col(f"__gm_{c}")) for c in columns}
    ).drop(*[f"__gm_{c}" for c in columns]).select(*df.columns)
    return filled.withColumns(fill(_medians(filled, columns, exact)))


def impute_with_indicator(
    df: DataFrame, column: str = "host_response_rate", indicator: str = "has_response_rate",
    exact: bool = True,
) -> DataFrame:
    """Add a 0/1 presence flag (always emitted), then fill nulls with the global median."""
    if column not in df.columns:
        return df
    med = _medians(df, [column], exact)[column]
    return df.withColumn(indicator, F.col(column).isNotNull().cast("int")).withColumn(
        column, F.coalesce(F.col(column), F.lit(med).cast("double"))
    )


def impute_constant(df: DataFrame, column: str = "neighbourhood", value: str = "Unknown") -> DataFrame:
    if column not in df.columns:
        return df
    return df.withColumn(column, F.coalesce(F.col(column), F.lit(value)))


def clip_bounds(df: DataFrame, column: str = "price", lo=None, hi=None) -> DataFrame:
    """Clamp into [lo, hi]; null stays null (``least``/``greatest`` would turn it into a bound)."""
    lo, hi = (presets.PRICE_BOUNDS if lo is None and hi is None else (lo, hi))
    if column not in df.columns:
        return df
    c = F.col(column)
    out = F.when(c.isNull(), c)
    if lo is not None:
        out = out.when(c < lo, F.lit(float(lo)))
    if hi is not None:
        out = out.when(c > hi, F.lit(float(hi)))
    return df.withColumn(column, out.otherwise(c))


def iqr_fences(df: DataFrame, columns, multiplier: float = 1.5, exact: bool = True) -> dict:
    """Exact quartiles and 1.5·IQR fences of several columns."""
    if exact:
        qmap = global_quantiles(df, columns, [0.25, 0.75])
    else:
        row = df.agg(*[quantile(c, [0.25, 0.75], False).alias(c) for c in columns]).first()
        qmap = {c: row[c] for c in columns}
    out = {}
    for c in columns:
        qs = qmap[c]
        if qs is None or qs[0] is None:
            out[c] = None
            continue
        q1, q3 = float(qs[0]), float(qs[1])
        iqr = q3 - q1
        out[c] = dict(q1=q1, q3=q3, iqr=iqr, lower=q1 - multiplier * iqr, upper=q3 + multiplier * iqr)
    return out


def cap_iqr(
    df: DataFrame, columns=None, multiplier: float = 1.5, min_iqr: float = 0.01, exact: bool = True
) -> DataFrame:
    """Clamp values to the IQR fences; a column with IQR below ``min_iqr`` is left unchanged."""
    columns = [c for c in (columns or presets.CAP_COLUMNS) if c in df.columns]
    if not columns:
        return df
    fences = iqr_fences(df, columns, multiplier, exact)
    updates = {}
    for c in columns:
        f = fences[c]
        if f is None or f["iqr"] < min_iqr:
            continue
        x = F.col(c)
        updates[c] = (
            F.when(x < f["lower"], F.lit(f["lower"])).when(x > f["upper"], F.lit(f["upper"]))
            .otherwise(x)
        )
    return df.withColumns(updates) if updates else df


def clean_listings(merged: DataFrame, exact: bool = True) -> DataFrame:
    """The cleaning chain over merged listings, each statistic over the rows of its step.

    Medians are taken before the rating and coordinate drops, fences after them.
    """
    df = normalize_aliases(merged, "city")
    df = standardize_room_type(df, "room_type")
    df = parse_boolean(df, "host_identity_verified")
    df = parse_percent(df, "host_response_rate")
    df = drop_required_nulls(df, ["price", "city", "property_type"])
    df = impute_mode(df, "room_type")
    df = impute_group_median(df, presets.IMPUTE_MEDIAN_COLUMNS, "room_type", exact)
    df = impute_with_indicator(df, "host_response_rate", "has_response_rate", exact)
    df = drop_required_nulls(df, ["review_scores_rating"])
    df = impute_constant(df, "neighbourhood", "Unknown")
    df = drop_required_nulls(df, ["latitude", "longitude"])
    df = clip_bounds(df, "price", *presets.PRICE_BOUNDS)
    df = cap_iqr(df, presets.CAP_COLUMNS, 1.5, 0.01, exact)
    return df

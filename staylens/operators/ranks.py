"""Exact ranks, quantiles and range counts without sorting any group in one task.

``prefix_counts`` is the building block: rows are range-partitioned on (keys, order), each
range partition takes running sums within its own rows, and a small table of per-partition
totals supplies each partition's offset.  A hot key therefore spreads over many range
partitions, and no window ever spans more than one partition's rows.

Quantiles work on distinct (value, count) rows, so repeated values collapse map-side first;
order statistics at positions ⌊(n−1)p⌋ and ⌈(n−1)p⌉ are found by range lookups against the
prefix counts and interpolated linearly, as in the usual quantile definition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


# A window over one key is bounded work when the key has at most this many rows.
MAX_WINDOW_ROWS = 200_000


def prefix_counts(df: DataFrame, keys, order, weight: str, out: str = "before", partitions: int | None = None,
                  max_window_rows: int = MAX_WINDOW_ROWS) -> DataFrame:
    """Add ``out`` = Σ ``weight`` over rows with the same keys that sort before the row.

    When no key has more than ``max_window_rows`` rows, one running-sum window per key does
    it (bounded per task); otherwise rows are range-partitioned on (keys, order) and each
    partition's running sums get the offsets of the partitions before it, so a key of any
    size spreads over many tasks.  Rows tied on every ``order`` column are counted as before
    one another in an arbitrary but consistent way; callers pass orders that are unique or
    ties that do not matter.
    """
    keys, order = list(keys), list(order)
    spark = df.sparkSession
    if partitions is None:
        largest = df.groupBy(*keys).count().agg(F.max("count").alias("m")).first()["m"] or 0
        if largest <= max_window_rows:
            w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
            return df.withColumn(out, F.coalesce(F.sum(weight).over(w), F.lit(0)))
    parts = partitions or max(2, spark.sparkContext.defaultParallelism * 2)
    ranged = df.repartitionByRange(parts, *keys, *order).withColumn("__p", F.spark_partition_id()).checkpoint()
    inside = Window.partitionBy("__p", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("__local", F.coalesce(F.sum(weight).over(inside), F.lit(0)))
    totals = ranged.groupBy("__p", *keys).agg(F.sum(weight).alias("__t"))
    earlier = Window.partitionBy(*keys).orderBy("__p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("__off", F.coalesce(F.sum("__t").over(earlier), F.lit(0))).drop("__t")
    joined = local.join(offsets, ["__p", *keys])
    return joined.withColumn(out, F.col("__off") + F.col("__local")).drop("__p", "__local", "__off")


def value_counts_long(df: DataFrame, columns, group: str | None = None) -> DataFrame:
    """Distinct (group, column, v) with their row counts, nulls dropped."""
    stack = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("v"))
                                for c in columns]))
    g = (F.col(group).cast("string") if group else F.lit("")).alias("__g")
    long = df.select(g, stack.alias("s")).select("__g", "s.column", "s.v").where(F.col("v").isNotNull())
    if group:
        long = long.where(F.col("__g").isNotNull())
    return long.groupBy("__g", "column", "v").agg(F.count(F.lit(1)).alias("c"))


# Spark's percentile keeps one buffer entry per distinct value of a group; below this many
# distinct values (estimated) that buffer has a proven bound and one aggregate is cheapest.
MAX_BUFFERED_DISTINCT = 200_000


def quantiles(df: DataFrame, columns, probs, group: str | None = None,
              max_distinct: int = MAX_BUFFERED_DISTINCT) -> DataFrame:
    """(__g, column, p, q): exact linear-interpolation quantiles per group and column.

    A HyperLogLog estimate of each column's distinct values decides the method: columns
    below ``max_distinct`` use one ``percentile`` aggregate (bounded buffer), the others the
    range-partitioned ranks of ``ranked_quantiles``, which have no per-group buffer at all.
    """
    probs = [float(p) for p in probs]
    est = df.agg(*[F.approx_count_distinct(F.col(c)).alias(c) for c in columns]).first()
    small = [c for c in columns if est[c] <= max_distinct]
    large = [c for c in columns if c not in small]
    parts = []
    if small:
        g = (F.col(group).cast("string") if group else F.lit("")).alias("__g")
        base = df.where(F.col(group).isNotNull()) if group else df
        agg = base.groupBy(g).agg(*[F.percentile(F.col(c).cast("double"), probs).alias(c) for c in small])
        cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("qs")) for c in small]))
        long = agg.select("__g", cells.alias("s")).select("__g", "s.column", "s.qs").where(F.col("qs").isNotNull())
        pairs = F.explode(F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"), F.col("qs").alias("q")))
        parts.append(long.select("__g", "column", pairs.alias("z")).select("__g", "column", "z.p", "z.q"))
    if large:
        parts.append(ranked_quantiles(df, large, probs, group))
    if not parts:
        return df.sparkSession.createDataFrame([], "__g string, column string, p double, q double")
    out = parts[0]
    for extra in parts[1:]:
        out = out.unionByName(extra)
    return out


def ranked_quantiles(df: DataFrame, columns, probs, group: str | None = None) -> DataFrame:
    """(__g, column, p, q): exact linear-interpolation quantiles per group and column,
    from range-partitioned prefix counts (no buffer or window holds a whole group)."""
    probs = [float(p) for p in probs]
    vc = value_counts_long(df, columns, group)
    pc = prefix_counts(vc, ["__g", "column"], ["v"], "c")
    sizes = vc.groupBy("__g", "column").agg(F.sum("c").alias("n"))
    pos = F.explode(F.array(*[F.lit(p) for p in probs])).alias("p")
    targets = sizes.select("__g", "column", "n", pos).withColumn("pos", (F.col("n") - 1) * F.col("p"))
    ends = targets.select("__g", "column", "p", "pos", F.explode(F.array(
        F.struct(F.lit(0).alias("side"), F.floor("pos").cast("long").alias("r")),
        F.struct(F.lit(1).alias("side"), F.ceil("pos").cast("long").alias("r")))).alias("e")) \
        .select("__g", "column", "p", "pos", "e.side", "e.r")
    hit = pc.join(ends, ["__g", "column"]).where((F.col("before") <= F.col("r")) & (F.col("r") < F.col("before") + F.col("c")))
    both = hit.groupBy("__g", "column", "p", "pos").agg(
        F.max(F.when(F.col("side") == 0, F.col("v"))).alias("lo"), F.max(F.when(F.col("side") == 1, F.col("v"))).alias("hi"))
    frac = F.col("pos") - F.floor("pos")
    return both.select("__g", "column", "p", (F.col("lo") + (F.col("hi") - F.col("lo")) * frac).alias("q"))


def global_quantiles(df: DataFrame, columns, probs) -> dict:
    """{column: [q for each p]} (None for a column without values); one small collect."""
    rows = quantiles(df, columns, probs).collect()
    got = {(r["column"], r["p"]): r["q"] for r in rows}
    out = {}
    for c in columns:
        vals = [got.get((c, float(p))) for p in probs]
        out[c] = None if all(v is None for v in vals) else vals
    return out


def average_ranks(df: DataFrame, keys, value: str, weight: str, out: str = "rank") -> DataFrame:
    """Average rank of each distinct (keys, value) row: rows before + (weight + 1) / 2."""
    pc = prefix_counts(df, keys, [value], weight)
    return pc.withColumn(out, F.col("before") + (F.col(weight) + 1) / 2.0).drop("before")

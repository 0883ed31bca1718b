import math

import pytest
from pyspark.sql import functions as F

from staylens.operators import features


def test_price_ratios(spark):
    df = spark.createDataFrame([(100.0, 2.0, 4.0), (200.0, 0.0, None), (300.0, 4.0, 0.0), (None, 1.0, 1.0)],
                               "price double, beds double, accommodates double")
    got = [(r.price_per_bed, r.price_per_guest) for r in features.add_price_ratios(df).collect()]
    assert got == [(50.0, 25.0), (200.0, 200.0), (75.0, 300.0), (None, None)]


def test_listing_density_counts_across_cities(spark):
    rows = [("a", "X"), ("a", "Y"), ("a", "X"), ("b", "X"), ("b", "X"), (None, "X"), ("a ", "X")]
    df = spark.createDataFrame(rows, "neighbourhood string, city string")
    got = sorted((r.neighbourhood or "", r.listing_density or 0) for r in features.add_listing_density(df).collect())
    assert got == [("", 0), ("a", 3), ("a", 3), ("a", 3), ("a ", 1), ("b", 2), ("b", 2)]


def test_group_relative_price(spark):
    rows = [("A", 10.0), ("A", 20.0), ("A", 30.0), ("B", 50.0), (None, 5.0), ("A", None)]
    df = spark.createDataFrame(rows, "room_type string, price double")
    out = {(r.room_type, r.price): r.rel for r in
           features.add_group_relative_price(df, "room_type", "rel").collect()}
    assert out[("A", 10.0)] == pytest.approx(-1.0)
    assert out[("A", 30.0)] == pytest.approx(1.0)
    assert out[("B", 50.0)] == 0.0  # one row: deviation taken as 1
    assert out[(None, 5.0)] is None and out[("A", None)] is None


def test_bin_rating_boundaries_and_low_drop(spark):
    vals = [0.0, 2.99, 3.0, 4.5, 4.51, 4.9, 4.91, 5.0, 5.01, -1.0, None]
    df = spark.createDataFrame([(v,) for v in vals], "review_scores_rating double")
    kept = features.bin_rating(df, drop_low=False).collect()
    assert [r.rating_category for r in kept] == [
        "Low Rating", "Low Rating", "Medium Rating", "Medium Rating", "High Rating", "High Rating",
        "Very High Rating", "Very High Rating", None, None, None]
    dropped = features.bin_rating(df).collect()
    assert len(dropped) == len(vals) - 2


def test_bin_tertiles_ties_share_and_null_is_high(spark):
    vals = [1.0, 2.0, 2.0, 2.0, 3.0, 4.0, None]
    df = spark.createDataFrame([(v,) for v in vals], "review_scores_rating double")
    got = [r.category for r in features.bin_tertiles(df).collect()]
    # q33 = 2.0 and q67 = 2.35 by linear interpolation
    assert got == ["Low", "Medium", "Medium", "Medium", "High", "High", "High"]


def test_one_hot_drop_first_and_nulls(spark):
    df = spark.createDataFrame([("LA",), ("NY",), (None,)], "city string")
    out = features.one_hot_columns(df, ["city"], drop_first=True)
    assert out.columns == ["city_NY"]
    assert [r[0] for r in out.collect()] == [0, 1, 0]
    full = features.one_hot_columns(df, ["city"], as_map="ind").collect()
    assert full[2].ind == {"city_LA": 0, "city_NY": 0}


def test_scale_standard_and_minmax(spark):
    df = spark.createDataFrame([(100.0, 5.0), (200.0, 5.0), (300.0, 5.0), (None, None)], "x double, c double")
    std = [r.x for r in features.scale_standard(df, ["x", "c"]).collect()]
    assert std[:3] == pytest.approx([-1.224744871, 0.0, 1.224744871]) and std[3] is None
    assert [r.c for r in features.scale_standard(df, ["c"]).collect()] == [0.0, 0.0, 0.0, None]
    mm = [r.x for r in features.scale_minmax(df, ["x"]).collect()]
    assert mm == [0.0, 0.5, 1.0, None]


def test_stratum_test_counts_largest_remainder():
    sizes = {"a": 455, "b": 208, "c": 337}
    tests = features.stratum_test_counts(sizes, 0.2)
    assert sum(tests.values()) == math.ceil(0.2 * 1000)
    assert all(abs(tests[s] - 0.2 * n) < 1 for s, n in sizes.items())


def test_stratified_split_counts_and_partition_independence(spark):
    rows = [(i, "A" if i % 3 else "B", "r1" if i % 2 else "r2", float(i % 7)) for i in range(500)]
    rows += [rows[0]] * 5  # repeated rows
    df = spark.createDataFrame(rows, "id int, rating_category string, room_type string, v double")
    one = features.stratified_split(df.repartition(1))
    many = features.stratified_split(df.repartition(13))
    key = lambda d: sorted((r.id, r.split) for r in d.collect())
    assert key(one) == key(many)
    counts = {r.stratum: r["count"] for r in one.where(F.col("split") == "test").groupBy("stratum").count().collect()}
    sizes = {r.stratum: r["count"] for r in one.groupBy("stratum").count().collect()}
    assert counts == features.stratum_test_counts(sizes, 0.2)
    assert one.count() == len(rows)


def test_hash_rank_is_exact(spark):
    df = spark.range(3000).select(F.col("id"), (F.col("id") % 3).alias("g"),
                                  features.seeded_unit_hash(["id"]).alias("h"))
    ranked = features.hash_rank(df, "g", "h").toPandas()
    for _, grp in ranked.groupby("g"):
        expect = grp["h"].rank(method="first").astype(int).to_numpy()
        assert (grp["rank"].to_numpy() == expect).all()


def test_split_ignores_last_digits_of_group_statistics(spark):
    df = spark.range(400).selectExpr("id", "'A' as rating_category", "'r' as room_type",
                                     "id / 7.0D as price_relative_to_room_type")
    other = df.withColumn("price_relative_to_room_type", F.col("price_relative_to_room_type") + 1e-13)
    key = lambda d: sorted((r.id, r.split) for r in features.stratified_split(d).collect())
    assert key(df) == key(other)

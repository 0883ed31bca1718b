import pytest

from staylens.operators import clean


def test_drop_required_nulls(spark):
    df = spark.createDataFrame([(1, 10.0, "A", "House"), (2, None, "A", "House"), (3, 5.0, None, "House")],
                               "id long, price double, city string, property_type string")
    assert [r.id for r in clean.drop_required_nulls(df, ["price", "city", "property_type"]).collect()] == [1]


def test_impute_mode_smallest_on_ties_and_fallback(spark):
    df = spark.createDataFrame([(1, "Entire"), (2, None), (3, "Entire"), (4, "Private")], "id int, room_type string")
    got = {r.id: r.room_type for r in clean.impute_mode(df).collect()}
    assert got[2] == "Entire"
    tie = spark.createDataFrame([(1, "b"), (2, "a"), (3, None)], "id int, room_type string")
    assert {r.id: r.room_type for r in clean.impute_mode(tie).collect()}[3] == "a"
    empty = spark.createDataFrame([(1, None)], "id int, room_type string")
    assert clean.impute_mode(empty).first().room_type == "Unknown"


def test_impute_group_median_group_then_global(spark):
    rows = [(1, "A", 2.0), (2, "A", None), (3, "A", 4.0), (4, "B", None), (5, "B", None)]
    df = spark.createDataFrame(rows, "id int, room_type string, beds double")
    got = {r.id: r.beds for r in clean.impute_group_median(df, ["beds"], "room_type").collect()}
    # A fills with 3; B has no values, so it gets the median after group filling (2, 3, 4 -> 3)
    assert got == {1: 2.0, 2: 3.0, 3: 4.0, 4: 3.0, 5: 3.0}


def test_impute_group_median_with_null_group_uses_global(spark):
    rows = [(1, "A", 1.0), (2, None, None), (3, "A", None), (4, "B", 10.0)]
    df = spark.createDataFrame(rows, "id int, room_type string, beds double")
    got = {r.id: r.beds for r in clean.impute_group_median(df, ["beds"], "room_type").collect()}
    assert got == {1: 1.0, 2: 5.5, 3: 5.5, 4: 10.0}


def test_impute_with_indicator(spark):
    df = spark.createDataFrame([(1, 95.0), (2, None), (3, 100.0)], "id int, host_response_rate double")
    got = {r.id: (r.host_response_rate, r.has_response_rate) for r in clean.impute_with_indicator(df).collect()}
    assert got == {1: (95.0, 1), 2: (97.5, 0), 3: (100.0, 1)}


def test_clip_bounds_keeps_null(spark):
    df = spark.createDataFrame([(v,) for v in [5.0, 50.0, 500.0, 5000.0, 15000.0, None]], "price double")
    assert [r.price for r in clean.clip_bounds(df, "price", 10, 10000).collect()] == [10.0, 50.0, 500.0, 5000.0,
                                                                                     10000.0, None]


def test_cap_iqr_fences_and_small_iqr_skip(spark):
    df = spark.createDataFrame([(float(v), 1.0) for v in [1, 2, 3, 4, 5, 100]], "x double, flat double")
    out = clean.cap_iqr(df, ["x", "flat"])
    assert sorted(r.x for r in out.collect()) == [1.0, 2.0, 3.0, 4.0, 5.0, 8.5]
    assert {r.flat for r in out.collect()} == {1.0}
    fences = clean.iqr_fences(df, ["x"])["x"]
    assert fences["q1"] == pytest.approx(2.25) and fences["q3"] == pytest.approx(4.75)


def test_parse_percent_column(spark):
    df = spark.createDataFrame([("95%",), ("100%",), ("50%",), ("N/A",)], "host_response_rate string")
    assert [r[0] for r in clean.parse_percent(df).collect()] == [95.0, 100.0, 50.0, None]


def test_absent_columns_are_skipped(spark):
    df = spark.createDataFrame([(1,)], "id int")
    for op in (clean.normalize_aliases, clean.standardize_room_type, clean.parse_boolean, clean.parse_percent,
               clean.impute_mode, clean.impute_with_indicator, clean.clip_bounds):
        assert op(df).columns == ["id"]
    assert clean.cap_iqr(df).columns == ["id"]
    assert clean.impute_group_median(df).columns == ["id"]

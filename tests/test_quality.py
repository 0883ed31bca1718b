import pytest

from staylens.operators import quality

SCHEMA = ("id long, property_type string, room_type string, amenities string, accommodates double, "
          "bathrooms double, city string, host_identity_verified string, host_response_rate string, "
          "latitude double, longitude double, neighbourhood string, number_of_reviews double, "
          "review_scores_rating double, bedrooms double, beds double, price double")


@pytest.fixture(scope="module")
def table(spark):
    rows = [
        (1, "House", "Entire home/apt", "{}", 2.0, 1.0, "Boston", "True", "95%", 42.3, -71.0, "A", 3.0, 4.5, 1.0, 2.0, 100.0),
        (2, "Castle", " Private room ", None, 20.0, 1.0, "NYC", "t", "N/A", 0.0, 0.0, None, -1.0, 4.9, 2.0, 1.0, 5.0),
        (3, "House", "Entire home/apt", "{}", 2.0, 1.0, "Boston", "True", "95%", 42.3, -71.0, "A", 3.0, 4.5, 1.0, 2.0, 100.0),
        (4, "Loft", "Shared room", "{TV}", 4.0, None, "Chicago", None, None, None, -87.6, "B", 0.0, None, 3.0, None, 0.0),
    ]
    raw = spark.createDataFrame(rows, SCHEMA)
    return raw, quality.coerce_types(raw)


def test_coerce_types_counts_failed_casts(table):
    _, coerced = table
    got = {r.id: (r.host_response_rate, r.failed_casts) for r in coerced.collect()}
    assert got == {1: (95.0, 0), 2: (None, 1), 3: (95.0, 0), 4: (None, 0)}


def test_range_and_value_rules(table):
    _, t = table
    t = t.drop("failed_casts")
    ranges = {r.column: r for r in quality.check_ranges(t).collect()}
    assert ranges["price"].violations == 2 and ranges["price"].total == 4 and not ranges["price"].passed
    assert ranges["price"].check == "price in [10.0, 10000.0]"
    assert ranges["accommodates"].check == "accommodates in [1, 16]" and ranges["accommodates"].violations == 1
    rules = {r.check: r for r in quality.check_value_rules(t).collect()}
    assert rules["price > 0"].violations == 1 and rules["number_of_reviews >= 0"].violations == 1
    box = quality.check_bounding_box(t).first()
    assert box.violations == 2 and box.violation_pct == 50.0 and not box.passed


def test_membership_trims_and_samples(table):
    _, t = table
    m = {r.column: r for r in quality.check_membership(t.drop("failed_casts")).collect()}
    assert m["room_type"].violations == 0  # trimmed before the comparison
    assert m["city"].samples == ["NYC"] and m["property_type"].samples == ["Castle"]
    assert m["host_identity_verified"].total == 3 and m["host_identity_verified"].samples == ["t"]


def test_nulls_shape_and_duplicates(table):
    _, t = table
    t = t.drop("failed_casts")
    nulls = {r.column: r for r in quality.check_nulls(t).collect()}
    assert nulls["neighbourhood"].null_count == 1 and nulls["neighbourhood"].null_pct == 25.0
    assert nulls["neighbourhood"].criticality == "critical" and not nulls["neighbourhood"].passed
    shape = quality.check_table_shape(t, min_rows=3).first()
    assert shape.rows_passed and shape.schema_passed and shape.extra_columns == ["id"]
    dups = {r.check: r for r in quality.check_duplicates(t).collect()}
    assert dups["exact"].duplicate_count == 0  # ids differ
    assert dups["coordinates"].duplicate_count == 1 and dups["fingerprint"].duplicate_count == 1
    cross = {r.check: r for r in quality.check_cross_column(t).collect()}
    assert cross["beds >= bedrooms"].violations == 1 and cross["beds >= bedrooms"].total == 3

from pyspark.sql import functions as F

from staylens.functions import text


def _values(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v")).alias("o")).collect()]


def test_parse_number_accepts_plain_decimals_only(spark):
    vals = ["95%", "95", "95.0", " 7 ", "-1.5e2", ".5", "N/A", "", "nan", "inf", "1e400", None, " 42%\t", "1,000"]
    got = _values(spark, vals, text.parse_number)
    assert got == [95.0, 95.0, 95.0, 7.0, -150.0, 0.5, None, None, None, None, None, None, 42.0, None]


def test_parse_boolean_defaults_unknown_tokens_to_true(spark):
    vals = ["t", "f", "True", "False", "1", "0", None, "", "TRUE", " t"]
    got = _values(spark, vals, text.parse_boolean)
    assert got == [True, False, True, False, True, False, True, True, True, True]


def test_normalize_city_exact_aliases(spark):
    vals = ["NYC", "LA", "SF", "DC", "Chicago, IL", " Chicago", "new york", None, "Boston, MA, USA"]
    got = _values(spark, vals, text.normalize_city)
    assert got == ["New York", "Los Angeles", "San Francisco", "Washington DC", "Chicago", " Chicago", "new york",
                   None, "Boston"]


def test_standardize_room_type_rules_and_idempotence(spark):
    vals = ["Entire home", "Entire apartment", " entire place ", "Private RoomShareSave", "Room", "Shared room",
            "Hotel room", "  Hotel room ", None, "private room"]
    got = _values(spark, vals, text.standardize_room_type)
    assert got == ["Entire home/apt", "Entire home/apt", "Entire home/apt", "Private room", "Private room",
                   "Shared room", "Hotel room", "Hotel room", None, "Private room"]
    twice = _values(spark, got, text.standardize_room_type)
    assert twice == got


def test_amenity_count_styles(spark):
    vals = ['{TV,"Cable TV",,Wifi}', "Wifi, Kitchen", "{}", "", None, "{TV}", '{"a, b"}', "{ , ,}"]
    got = _values(spark, vals, text.amenity_count)
    assert got == [3, 2, 0, 0, 0, 1, 2, 0]


def test_id_from_url(spark):
    vals = ["https://stays.example/rooms/123?x=1", "https://stays.example/rooms/abc/rooms/9",
            "https://stays.example/home/5", "/rooms/99999999999999999999", "/ROOMS/12", "/rooms/7/photos"]
    got = _values(spark, vals, text.id_from_url)
    assert got == [123, None, None, None, None, 7]


def test_pct_rounds_and_guards_zero(spark):
    df = spark.createDataFrame([(1, 3), (0, 0), (2, 3)], "c long, t long")
    got = [r[0] for r in df.select(text.pct(F.col("c"), F.col("t"))).collect()]
    assert got == [33.333, 0.0, 66.667]

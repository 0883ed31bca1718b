from pyspark.sql import types as T

from staylens.sources.tables import read_csv, write_csv


def test_csv_round_trip_keeps_quotes_commas_newlines(spark, tmp_path):
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
                           T.StructField("price", T.DoubleType())])
    # made-up cells for the test: embedded commas, doubled quotes, a newline and padding
    rows = [(1, 'Loft, "sunny"', 95.5), (2, "two\nlines", None), (3, "  padded  ", 10.0), (4, None, 1e3)]
    df = spark.createDataFrame(rows, schema)
    path = str(tmp_path / "out")
    write_csv(df, path)
    back = read_csv(spark, path, schema)
    assert sorted(map(tuple, back.collect()), key=lambda r: r[0]) == rows


def test_csv_scan_casts_bad_cells_to_null(spark, tmp_path):
    path = tmp_path / "raw.csv"
    path.write_text("id,price,extra\n1,12.5,x\nabc,oops,y\n")
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("price", T.DoubleType()),
                           T.StructField("missing", T.StringType())])
    got = sorted(map(tuple, read_csv(spark, str(path), schema).collect()), key=repr)
    assert got == [(1, 12.5, None), (None, None, None)]

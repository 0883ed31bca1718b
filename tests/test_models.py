import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from staylens.operators import models


@pytest.fixture(scope="module")
def splits(spark):
    rows = []
    for i in range(240):
        cls = ["High Rating", "Medium Rating", "Very High Rating"][i % 3]
        rows.append(("Apartment" if i % 2 else "House", "Entire home/apt" if i % 4 else "Private room",
                     "Boston" if i % 5 else "Chicago", f"n{i % 6}", float(1 + (i % 3) * 2 + (i % 2)),
                     1.0, float(i % 3), 90.0, i % 7, float(50 + 20 * (i % 3)), i % 9, 0.1 * (i % 3),
                     4.0 + 0.3 * (i % 3), 1.0, cls))
    schema = ("property_type string, room_type string, city string, neighbourhood string, accommodates double, "
              "bathrooms double, bedrooms double, host_response_rate double, amenity_count int, "
              "price_per_bed double, listing_density bigint, price_relative_to_room_type double, log_price double, "
              "log_number_of_reviews double, rating_category string")
    df = spark.createDataFrame(rows, schema)
    return df.where(F.col("accommodates") > 0).limit(200), df


def test_preprocessor_drops_first_level_and_zeroes_unseen(spark, splits):
    train, _ = splits
    prep = models.ListingPreprocessor().fit(train)
    odd = spark.createDataFrame(
        [("Castle", None, "Boston", "n0", None, 1.0, 0.0, 90.0, 1, 50.0, 1, 0.0, 4.0, 1.0, "High Rating")],
        train.schema)
    v = prep.transform(odd).select(vector_to_array("features").alias("f")).first().f
    # property: [House]; room: [Private room]; city: [Chicago]; neighbourhood n1..n5; ten numerics
    assert len(v) == 1 + 1 + 1 + 5 + 10
    assert v[:8] == [0.0] * 8
    assert v[8] == 0.0  # a null numeric becomes the train mean


def test_models_predict_known_classes_and_roundtrip(spark, splits, tmp_path):
    train, test = splits
    model = models.fit_model(train, "logistic_regression")
    rows = models.prediction_rows(model, test).collect()
    assert {r.predicted for r in rows} <= {"High Rating", "Medium Rating", "Very High Rating"}
    for r in rows:
        assert r.p_high + r.p_medium + r.p_very_high == pytest.approx(1.0, abs=1e-9)
    path = str(tmp_path / "lr")
    model.write().overwrite().save(path)
    again = models.prediction_rows(PipelineModel.load(path), test).collect()
    assert [tuple(r) for r in again] == [tuple(r) for r in rows]


def test_class_weights(spark):
    df = spark.createDataFrame([("a",)] * 455 + [("b",)] * 208 + [("c",)] * 337, "rating_category string")
    w = models.class_weights(df)
    assert w["a"] == pytest.approx(0.7326, abs=1e-4) and w["b"] == pytest.approx(1.6026, abs=1e-4)
    assert w["c"] == pytest.approx(0.9891, abs=1e-4)
    with pytest.raises(ValueError):
        models.class_weights(df, strategy="odd")


def test_majority_baseline(spark, splits):
    train, test = splits
    out = models.majority_rows(train, test).collect()
    assert len({r.predicted for r in out}) == 1
    assert all(r.p_high + r.p_medium + r.p_very_high == 1.0 for r in out)


def test_logistic_regression_beats_majority_on_held_out_rows(spark, sf001):
    from pyspark.sql import functions as F

    from staylens.operators import metrics
    from staylens.plans import modeling

    def macro_f1(pred):
        cells = metrics.confusion_cells(pred.withColumn("g", F.lit(0)), ("g",))
        return metrics.standard_metrics(cells, ("g",)).first().f1_macro

    lr = macro_f1(modeling.logistic_regression(spark, sf001))
    base = macro_f1(modeling.majority_baseline(spark, sf001))
    assert lr > base


def test_boosting_gets_rows_in_several_partitions(spark):
    rows = spark.range(40_000).selectExpr("id", "if(id % 3 = 0, 'a', 'b') AS kind")
    parts = lambda df, name: models.prepared_rows(df, name, "kind").rdd.getNumPartitions()
    assert parts(rows, "boosting_balanced") == parts(rows, "gradient_boosting") == 3
    assert parts(rows.limit(9_000), "boosting_balanced") == parts(rows, "logistic_regression") == 1


def test_forest_counts_flags_in_order_and_still_splits_on_rare_ones(spark):
    flags = F.array((F.col("id") % 2).cast("double"), (F.col("id") < 3).cast("double"))
    described = {"ml_attr": {"attrs": {"binary": [{"idx": 0}, {"idx": 1}]}, "num_attrs": 2}}
    rows = spark.range(12_000).select(
        F.when(F.col("id") < 3, 2.0).otherwise((F.col("id") % 2).cast("double")).alias("label"),
        array_to_vector(flags).alias("features", metadata=described))
    attributes = models.ordered_flags(rows).schema["features"].metadata["ml_attr"]
    assert "binary" not in attributes["attrs"] and [a["idx"] for a in attributes["attrs"]["nominal"]] == [1]
    forest = models.FlagForest(numTrees=1, maxDepth=3, featureSubsetStrategy="all", bootstrap=False, seed=1).fit(rows)
    assert forest.transform(rows).where("prediction != label").count() == 0

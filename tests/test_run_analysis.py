"""Votes, errors by segment, amenities and inputs that matter, on small built tables and against pandas."""

import collections

import pandas as pd
import pytest
from pyspark.sql import functions as F

from staylens.functions import text
from staylens.operators import amenities, run_analysis
from staylens.plans import evaluation

RUNS = ("listing_id long, run_id string, model_name string, scored_at int, actual string, predicted string, "
        "prob_medium double, prob_high double, prob_very_high double")
HIGH, MEDIUM, VERY_HIGH = "High Rating", "Medium Rating", "Very High Rating"


def test_equal_means_go_to_the_first_class(spark):
    runs = spark.createDataFrame([
        (1, "a", "m", 2, HIGH, VERY_HIGH, 0.1, 0.2, 0.7), (1, "b", "n", 2, MEDIUM, HIGH, 0.1, 0.7, 0.2),
        (2, "a", "m", 1, "Low Rating", MEDIUM, 0.5 + 1e-12, 0.1, 0.4)], RUNS)
    first, second = run_analysis.ensemble_vote(runs).orderBy("listing_id").collect()
    assert (first.predicted, first.actual, first.runs, first.agreement) == (HIGH, MEDIUM, 2, 0.5)
    assert (second.predicted, second.actual, second.p_medium, second.agreement) == (MEDIUM, "Low Rating", 0.5 + 1e-12, 1.0)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_errors_by_segment_equal_pandas(spark, data_root, folder):
    found = evaluation.errors_by_segment(spark, f"{data_root}/{folder}").toPandas()
    runs = pd.read_parquet(f"{data_root}/{folder}/holdout_predictions.parquet").drop_duplicates(["run_id", "listing_id"])
    bulk = spark.read.parquet(f"{data_root}/{folder}/bulk_listings.parquet").select(
        F.col("id").alias("listing_id"), text.normalize_city("city").alias("city"),
        text.standardize_room_type("room_type").alias("room_type"), "property_type", "log_price").toPandas()
    rows = runs.merge(bulk.drop_duplicates("listing_id"), on="listing_id", how="left")
    cuts = rows.drop_duplicates("listing_id")["log_price"].quantile([0.25, 0.5, 0.75]).tolist()
    rows["price_band"] = [None if pd.isna(x) else str(1 + sum(x > cut for cut in cuts)) for x in rows["log_price"]]
    rows["wrong"] = rows["actual"] != rows["predicted"]
    want = {}
    for dimension in ("city", "room_type", "property_type", "price_band"):
        for (run, segment), part in rows.groupby(["run_id", rows[dimension].fillna("none")]):
            want[run, dimension, segment] = (len(part), part["wrong"].sum())
    assert {(r.run_id, r.dimension, r.segment or "none"): (r.n, r.errors) for r in found.itertuples()} == want
    for _, part in found.groupby(["run_id", "dimension"]):
        part = part.sort_values("rank")
        order = [(-r.error_rate, -r.n, r.segment is None, r.segment or "") for r in part.itertuples()]
        assert part["rank"].tolist() == list(range(1, len(part) + 1)) and order == sorted(order)


def test_amenities_with_odd_quotes(spark):
    rows = [('{TV,"Cable TV",,TV}', 4.0), ("TV, Wifi", 5.0), (None, 3.0), ('{" TV "}', None), ("{}", 2.0), ("", 2.0)]
    listings = spark.createDataFrame(rows, "amenities string, review_scores_rating double")
    frequency = {r.amenity: (r.listings, r.share) for r in amenities.amenity_frequency(listings).collect()}
    assert frequency == {"TV": (3, 0.5), "Cable TV": (1, 1 / 6), "Wifi": (1, 1 / 6)}
    lift = {r.amenity: tuple(r)[1:] for r in amenities.amenity_rating_lift(listings).collect()}
    assert lift["TV"] == (3, 3, 4.5, pytest.approx(7 / 3), pytest.approx(4.5 - 7 / 3))
    assert lift["Wifi"] == (1, 5, 5.0, 2.75, 2.25)
    all_have = amenities.amenity_rating_lift(listings.where("amenities like '%TV%' and review_scores_rating > 0"))
    assert [tuple(r) for r in all_have.where("amenity = 'TV'").collect()] == [("TV", 2, 0, 4.5, None, None)]

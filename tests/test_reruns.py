"""Runs on changed sources, after a stop, and with other partitionings."""

import datetime as dt
import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from staylens import presets
from staylens.operators import merge, models
from staylens.operators.features import stratified_folds
from staylens.plans import listings, modeling, stages
from staylens.sources.tables import publish, published, read_csv, write_csv


@pytest.fixture
def copied_pages(data_root, tmp_path):
    for table in ("search_pages", "detail_pages", "bulk_listings", "scraped_listings"):
        shutil.copyfile(f"{data_root}/sf0.001/{table}.parquet", tmp_path / f"{table}.parquet")
    return str(tmp_path)


def test_incomplete_versions_are_not_read(spark, tmp_path):
    path = f"file://{tmp_path}/table"
    assert published(spark, path) is None
    publish(spark.range(3), path)
    publish(spark.range(5), path)
    (tmp_path / "table" / "9999999999999999999999").mkdir()  # a run that stopped in the middle
    assert published(spark, path).count() == 5


def merge_id(url):
    digits = url.split("/rooms/")[-1].split("?")[0] if "/rooms/" in url else ""
    return int(digits) if digits.isdigit() else None


def test_rows_come_whole_from_the_first_source(spark):
    columns = ["id", "city", "beds", "listing_url", "source"]
    rows = [(1, "B", None, "u2", 2), (1, "A", 3.0, "u2", 2), (1, "C", 1.0, None, 2), (1, "D", 9.0, None, 3), (1, "E", 8.0, "u0", 4),
            (2, "F", 2.0, "u9", 4), (None, "G", 1.0, "x", 1), (None, "G", 1.0, "x", 1)]
    table = spark.createDataFrame(rows, "id long, city string, beds double, listing_url string, source int")
    table = table.withColumns({c: F.lit(None).cast("string") for c in presets.MERGED_COLUMNS if c not in columns})
    found = merge.newest_rows([table.where("source < 3"), table.where("source >= 3")]).collect()
    assert sorted((r.id or 0, r.city, r.beds) for r in found) == [(0, "G", 1.0), (0, "G", 1.0), (1, "A", 3.0), (2, "F", 2.0)]


def test_csv_keeps_odd_texts(spark, tmp_path):
    texts = ["null", "N/A", " edge ", "tab\t", "a,b", 'say "hi"', '"', "back\\slash\\", '\\"', "two\nlines", "two\r\nlines",
             "cr\rhere", " 😀 é", "#comment", "id", "1e5", "\n", None]
    rows = [(i, t, i / 7) for i, t in enumerate(texts)] + [(99, "", None), (None, None, None)]
    table = spark.createDataFrame(rows, "id long, text string, x double")
    write_csv(table.repartition(3), str(tmp_path / "csv"))
    back = read_csv(spark, str(tmp_path / "csv"), table.schema).collect()
    assert sorted(map(tuple, back), key=repr) == sorted([*rows[:-2], (99, None, None), (None, None, None)], key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_csv_merge_equals_direct_merge(spark, data_root, folder):
    direct = listings.merge_sources(spark, f"{data_root}/{folder}").collect()
    by_file = listings.merge_csv_exports(spark, f"{data_root}/{folder}").collect()
    assert sorted(repr(tuple(x if x != "" else None for x in r)) for r in direct) == sorted(repr(tuple(r)) for r in by_file)


def test_folds_and_vectors_are_the_same_for_any_partitioning(spark, sf001):
    train = stages.train_rows(spark, sf001)
    folds = [sorted(map(repr, stratified_folds(train.repartition(n), "rating_category", 3, 42, key_columns=["log_price", "city", "neighbourhood"])
                        .select("log_price", "city", "fold").collect())) for n in (1, 7, 13)]
    assert folds[0] == folds[1] == folds[2]


def test_rebalanced_model_starts_from_listing_rows(spark, sf001):
    model, n = modeling.fit_rebalanced(spark, sf001, "logistic_regression", "mild_smote")
    train, test = stages.train_rows(spark, sf001), stages.test_rows(spark, sf001)
    counts = {r[0]: r[1] for r in train.where("rating_category is not null").groupBy("rating_category").count().collect()}
    assert n == sum(max(x, max(counts.values()) // 2) for x in counts.values())
    path = modeling.model_path(spark, sf001, "test_rebalanced")
    model.write().overwrite().save(path)
    rows = models.prediction_rows(models.PipelineModel.load(path), test).collect()
    assert len(rows) == test.count() and {r.predicted for r in rows} <= set(counts)


def test_suite_uses_the_balance_and_an_empty_grid_is_one_fit(spark, sf001):
    run = modeling.train_and_log(spark, sf001, "logistic_regression", balance="borderline").first()
    assert run.n_train > stages.train_rows(spark, sf001).count() and "borderline" in run.best_params
    out, _, _, _ = modeling.cross_validate(stages.train_rows(spark, sf001), "logistic_regression", [])
    assert [(row[0], row[2]) for row in out] == [("preset", 1)]

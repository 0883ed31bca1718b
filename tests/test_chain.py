import pandas as pd
import pytest

from staylens.plans import stages
from tests import reference_impl as ref


def _sorted(df: pd.DataFrame) -> pd.DataFrame:
    cols = list(df.columns)
    return df.sort_values(cols, na_position="first").reset_index(drop=True)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def source(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def raw(source):
    bulk = pd.read_parquet(f"{source}/bulk_listings.parquet")
    crawl = pd.read_parquet(f"{source}/scraped_listings.parquet")
    return bulk, crawl


def test_merged_matches_pandas(spark, source, raw):
    got = stages.merged(spark, source).toPandas()
    want = ref.merged(*raw)
    assert list(got.columns) == list(want.columns)
    assert len(got) == len(want)
    g, w = _sorted(got.fillna(-1)), _sorted(want.fillna(-1))
    pd.testing.assert_frame_equal(g, w, check_dtype=False)


def test_cleaned_matches_pandas(spark, source, raw):
    got = stages.cleaned(spark, source).toPandas()
    want = ref.cleaned(ref.merged(*raw))
    assert list(got.columns) == list(want.columns)
    assert len(got) == len(want)
    g, w = _sorted(got.fillna(-1)), _sorted(want.fillna(-1))
    pd.testing.assert_frame_equal(g, w, check_dtype=False, rtol=1e-9)


def test_engineered_features_match_pandas(spark, source, raw):
    from staylens.operators.features import ENGINEERED, engineer_features

    got = engineer_features(stages.cleaned(spark, source)).select("id", *ENGINEERED).toPandas()
    want = ref.engineered(ref.cleaned(ref.merged(*raw)))[["id", *ENGINEERED]]
    assert len(got) == len(want)
    g, w = _sorted(got.fillna(-1)), _sorted(want.fillna(-1))
    pd.testing.assert_frame_equal(g, w, check_dtype=False, rtol=1e-9)


def test_split_counts_per_stratum(spark, sf001):
    from pyspark.sql import functions as F

    from staylens.operators.features import stratum_test_counts

    split = stages.split_rows(spark, sf001)
    sizes = {r.stratum: r["count"] for r in split.groupBy("stratum").count().collect()}
    tests = {r.stratum: r["count"] for r in split.where(F.col("split") == "test").groupBy("stratum").count().collect()}
    want = {s: n for s, n in stratum_test_counts(sizes, 0.2).items() if n}
    assert tests == want
    assert split.count() == stages.featured(spark, sf001).count()

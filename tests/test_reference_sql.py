import duckdb
import pandas as pd
import pytest

from staylens.plans import evaluation, explore, listings

REFERENCE_SQL = {
    "id_from_url": listings.ID_FROM_URL_SQL, "clip_bounds": listings.CLIP_BOUNDS_SQL,
    "drop_required_nulls": listings.DROP_REQUIRED_NULLS_SQL, "normalize_city": listings.NORMALIZE_CITY_SQL,
    "compare_domains": listings.COMPARE_DOMAINS_SQL, "standard_metrics": evaluation.STANDARD_METRICS_SQL,
    "per_class_metrics": evaluation.PER_CLASS_METRICS_SQL, "confusion_matrix": evaluation.CONFUSION_MATRIX_SQL,
    "business_metrics": evaluation.BUSINESS_METRICS_SQL, "missing_summary": explore.MISSING_SUMMARY_SQL,
    "ensemble_vote": evaluation.ENSEMBLE_VOTE_SQL, "probability_calibration": evaluation.PROBABILITY_CALIBRATION_SQL,
}

JOBS = {
    "id_from_url": listings.id_from_url, "clip_bounds": listings.clip_bounds,
    "drop_required_nulls": listings.drop_required_nulls, "normalize_city": listings.normalize_city,
    "standard_metrics": evaluation.standard_metrics, "per_class_metrics": evaluation.per_class_metrics,
    "confusion_matrix": evaluation.confusion_matrix, "business_metrics": evaluation.business_metrics,
    "missing_summary": explore.missing_summary, "compare_domains": listings.compare_domains,
    "ensemble_vote": evaluation.ensemble_vote, "probability_calibration": evaluation.probability_calibration,
}
TABLES = ["bulk_listings", "scraped_listings", "holdout_predictions"]


def _canon(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if df[c].dtype.kind == "f":
            df[c] = df[c].round(9)
    df = df.astype(object).where(df.notna(), None)
    return df.sort_values(list(df.columns), key=lambda s: s.map(repr)).reset_index(drop=True)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def source(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, source, name):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source}/{t}.parquet')")
    want = con.execute(REFERENCE_SQL[name]).df()
    got = JOBS[name](spark, source).toPandas()
    assert list(got.columns) == list(want.columns)
    pd.testing.assert_frame_equal(_canon(got), _canon(want), check_dtype=False)

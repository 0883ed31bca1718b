"""Quality, exploration and split jobs against pandas, on clean tables and on ones with nulls and repeated rows."""

import math

import numpy as np
import pandas as pd
import pytest

from staylens import presets
from staylens.plans import explore, listings, modeling, quality, stages

OUTLIERS = ["price", "accommodates", "bathrooms", "bedrooms", "beds", "number_of_reviews", "host_response_rate",
            "review_scores_rating"]
MEASURES = [*OUTLIERS, "latitude", "longitude"]
CLASSES = ["Low Rating", "Medium Rating", "High Rating", "Very High Rating"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def source(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def coerced(spark, source):
    return quality.coerced(spark, source).toPandas()


@pytest.fixture(scope="module")
def cleaned(spark, source):
    table = stages.cleaned(spark, source).toPandas()
    bins = np.searchsorted([3.0, 4.51, 4.91], table["review_scores_rating"], side="right")
    table["rating_category"] = np.where(table["review_scores_rating"].between(0, 5), np.array(CLASSES)[bins], None)
    return table


@pytest.fixture(scope="module")
def featured(spark, source):
    return stages.featured(spark, source).toPandas()


def close(a, b):
    if a is None or b is None or pd.isna(a) or pd.isna(b):
        return (a is None or pd.isna(a)) and (b is None or pd.isna(b))
    return math.isclose(a, b, rel_tol=1e-8, abs_tol=1e-8)


def correlation(x, y, method="pearson"):
    both = pd.DataFrame({"x": x, "y": y}).astype(float).dropna()
    if both["x"].nunique() < 2 or both["y"].nunique() < 2:
        return None
    return (both.rank() if method == "spearman" else both).corr().iloc[0, 1]


def test_outliers(spark, source, coerced):
    fences = {r.column: r for r in quality.outliers_iqr(spark, source).collect()}
    scores = {r.column: r for r in quality.outliers_zscore(spark, source).collect()}
    assert set(fences) == set(scores) == {c for c in OUTLIERS if coerced[c].notna().any()}
    for column, row in fences.items():
        values = coerced[column].dropna()
        q1, q3 = values.quantile([0.25, 0.75])
        low, high = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        out = values[(values < low) | (values > high)]
        assert (row.n_non_null, row.outlier_count) == (len(values), len(out))
        assert close(row.lower_fence, low) and close(row.upper_fence, high)
        assert np.allclose(row.samples, sorted(out.unique())[:10], atol=0.0051) and row.passed == (row.outlier_pct <= 5)
        score = scores[column]
        deviation = values.std(ddof=0)
        far = (np.abs(values - values.mean()) > 3 * deviation).sum() if deviation else 0
        assert close(score.mean, values.mean()) and close(score.std_pop, deviation) and score.outlier_count == far


def test_complete_case_correlations(spark, source, coerced):
    rows = coerced[MEASURES].dropna()
    matrix = {(r.col_a, r.col_b): r.r for r in quality.complete_case_corr_matrix(spark, source).collect()}
    assert len(matrix) == 100 and all(close(r, correlation(rows[a], rows[b])) for (a, b), r in matrix.items())
    pairs = quality.check_pair_correlations(spark, source).collect()
    assert len(pairs) == 6
    for row in [*pairs, *quality.target_correlations(spark, source).collect()]:
        a, b = row.pair.split(" vs ") if "pair" in row else (row.column, "review_scores_rating")
        assert row.n == len(rows) and close(row.pearson_r, correlation(rows[a], rows[b]))
        assert close(row.spearman_r, correlation(rows[a], rows[b], "spearman"))
        size = abs(row.pearson_r)
        assert row.strength == ("strong" if size > 0.6 else "moderate" if size > 0.3 else "weak")
        assert row.significant == (row.pearson_p < 0.05)


def test_categorical_profile(spark, source, coerced):
    for row in quality.profile_categorical(spark, source).collect():
        values = coerced[row.column]
        counts = values.value_counts(dropna=False)
        order = sorted(((-n, pd.isna(v), "" if pd.isna(v) else v) for v, n in counts.items()))[:10]
        assert [(-t["count"], t["value"] is None, t["value"] or "") for t in row.top_values] == order
        assert (row.unique_values, row.null_count) == (values.nunique(), values.isna().sum())
        assert row.dominant_value_pct == pytest.approx(100 * counts.iloc[0] / len(values), abs=6e-4)


def test_report_rolls_up_its_checks(spark, source):
    report = quality.validate_listings(spark, source).toPandas()
    checks = quality.check_ranges(spark, source).collect() + quality.check_membership(spark, source).collect()
    accuracy = report[report["dimension"] == "Accuracy"].iloc[0].tolist()
    passed = sum(c.passed for c in checks)
    assert {passed, len(checks) - passed} <= {x for x in accuracy if isinstance(x, (int, np.integer))}


def test_boxes_and_groups(spark, source, cleaned):
    for row in explore.box_violin_stats(spark, source).collect():
        prices = cleaned.loc[cleaned[row.group_column] == row.group, "price"].dropna()
        q1, median, q3 = prices.quantile([0.25, 0.5, 0.75])
        inside = prices[(prices >= q1 - 1.5 * (q3 - q1)) & (prices <= q3 + 1.5 * (q3 - q1))]
        want = [q1, median, q3, inside.min(), inside.max(), np.log1p(prices).median()]
        assert all(map(close, [row.q1, row.median, row.q3, row.whisker_low, row.whisker_high, row.log_median], want))
        assert (row.n, row.n_outliers) == (len(prices), len(prices) - len(inside))
    series = explore.grouped_stats(spark, source).toPandas()
    for (group, value), part in series.groupby(["group_column", "value_column"]):
        stats = cleaned.groupby(group)[value].describe()
        assert set(part["group"]) == set(stats.index)
        for row in part.itertuples():
            want = stats.loc[row.group]
            assert all(map(close, [row.count, row.mean, row.std, row.q25, row.median, row.max],
                           want[["count", "mean", "std", "25%", "50%", "max"]]))
        by = part.sort_values("rank")["median" if group == "city" else "mean"]
        assert by.is_monotonic_decreasing


def test_counts_and_shares(spark, source, cleaned, featured):
    counted = explore.value_counts(spark, source).toPandas()
    for column, part in counted.groupby("column"):
        want = cleaned[column].value_counts()
        assert dict(zip(part["value"], part["n"])) == want.to_dict()
        order = [(-r.n, r.value) for r in part.sort_values("rank").itertuples()]
        assert order == sorted(order) and part["share"].sum() == pytest.approx(1)
    table = pd.crosstab(cleaned["room_type"], cleaned["rating_category"])
    cells = {(r.room_type, r.rating_category): r for r in explore.crosstab_percent(spark, source).collect()}
    assert len(cells) == table.size
    for (room, category), row in cells.items():
        assert row.n == table.loc[room, category] and close(row.pct, 100 * row.n / table.loc[room].sum())
    kpi = explore.kpi_summary(spark, source).first()
    assert kpi.listings == len(cleaned) and close(kpi.mean_price, cleaned["price"].mean())
    assert close(kpi.pct_high, 100 * (cleaned["review_scores_rating"] >= 4.51).mean())
    for row in explore.distinct_domains(spark, source).collect():
        own = featured[featured["city"] == row.city]
        assert row.n == len(own) and row.neighbourhoods == sorted(own["neighbourhood"].dropna().unique())
    for row in explore.cardinality_profile(spark, source).collect():
        assert (row.distinct, row.rows) == (featured[row.column].nunique(), len(featured))
        assert (row.high, row.low) == (row.ratio > 0.5, row.distinct < 10)


def test_correlated_columns(spark, source, cleaned, featured):
    strong = explore.high_corr_pairs(spark, source).orderBy("rank").collect()
    want = {(a, b): r for i, a in enumerate(MEASURES) for b in MEASURES[i + 1:]
            if (r := correlation(cleaned[a], cleaned[b])) is not None and abs(r) >= 0.7}
    assert len(strong) == len(want)
    assert all(close(r.r, want.get((r.col_a, r.col_b), want.get((r.col_b, r.col_a)))) for r in strong)
    kept = explore.correlation_filter(spark, source).orderBy("position").collect()
    for i, row in enumerate(kept):
        earlier = [abs(r) for other in kept[:i] if (r := correlation(featured[row.column], featured[other.column])) is not None]
        assert close(row.max_abs_r, max(earlier, default=None)) and row.kept == (max(earlier, default=0) <= 0.95)
    for row in explore.target_corr_ranking(spark, source).collect():
        assert close(row.r, correlation(featured[row.column], featured["review_scores_rating"]))
    row, pairs = explore.bivariate_summary(spark, source).first(), cleaned[["number_of_reviews", "review_scores_rating"]].dropna()
    positive = pairs[pairs["number_of_reviews"] > 0]
    assert (row.n_pairs, row.n_positive) == (len(pairs), len(positive))
    assert close(row.pearson_r_log, correlation(np.log(positive["number_of_reviews"]), positive["review_scores_rating"]))


def test_splits_and_labels(spark, source, featured):
    rows = stages.ready_split(spark, source).toPandas()
    assert featured.shape[1] == 26 and stages.ready(spark, source).toPandas().shape == (len(featured), 15)
    assert not set(presets.READY_DROP) & set(rows.columns)
    for row in listings.split_distribution(spark, source).collect():
        own = rows[rows["split"] == row.split]
        assert row.n == (own[row["column"]] == row.value).sum() and close(row.share, row.n / len(own))
    codes = {c: i for i, c in enumerate(sorted(rows.loc[rows["split"] == "train", "rating_category"].dropna().unique()))}
    for row in modeling.encode_labels(spark, source).collect():
        assert row.code == codes.get(row.rating_category)
        assert row.n == ((rows["split"] == row.split) & (rows["rating_category"] == row.rating_category)).sum()

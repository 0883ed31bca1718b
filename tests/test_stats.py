import itertools
import math

import numpy as np
import pandas as pd
import pytest

from staylens.functions.stats import betainc, t_test_pvalue_scalar
from staylens.operators import explore, quality


def _kendall_brute(x, y):
    n0 = n1 = n2 = c = d = 0
    for i, j in itertools.combinations(range(len(x)), 2):
        n0 += 1
        dx, dy = x[i] - x[j], y[i] - y[j]
        n1 += dx == 0
        n2 += dy == 0
        if dx * dy > 0:
            c += 1
        elif dx * dy < 0:
            d += 1
    den = math.sqrt((n0 - n1) * (n0 - n2))
    return (c - d) / den if den else None


@pytest.fixture(scope="module")
def frame(spark):
    rng = np.random.default_rng(7)
    n = 120
    a = rng.integers(0, 5, n).astype(float)
    b = a * 2 + rng.normal(0, 1, n)
    c = rng.integers(0, 3, n).astype(float)
    pdf = pd.DataFrame({"a": a, "b": b, "c": c, "k": np.ones(n)})
    pdf.loc[[3, 7, 11], "b"] = np.nan
    pdf.loc[[5], "a"] = np.nan
    sdf = spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None), "a double, b double, c double, k double")
    return pdf, sdf


def test_t_test_pvalue_against_known_values():
    # two-sided p of r = 0.5 with n = 10 (t = 1.633, 8 df) is 0.1411
    assert t_test_pvalue_scalar(0.5, 10) == pytest.approx(0.14111, abs=1e-4)
    assert t_test_pvalue_scalar(1.0, 10) == 0.0
    assert t_test_pvalue_scalar(0.0, 30) == pytest.approx(1.0)
    assert betainc(2.0, 3.0, 0.4) == pytest.approx(0.5248, abs=1e-4)


def test_profile_numeric_matches_pandas(spark):
    vals = [1.0, 2.0, 2.0, 3.0, 7.0, 11.0, None, 40.0]
    df = spark.createDataFrame([(v, 5.0) for v in vals], "x double, const double")
    prof = {r.column: r for r in quality.profile_numeric(df, ["x", "const"]).collect()}
    s = pd.Series([v for v in vals if v is not None])
    p = prof["x"]
    assert p["count"] == 7 and p.null_count == 1
    assert p.skewness == pytest.approx(s.skew()) and p.kurtosis == pytest.approx(s.kurt())
    assert p.q1 == pytest.approx(s.quantile(0.25)) and p.q3 == pytest.approx(s.quantile(0.75))
    assert p.std == pytest.approx(s.std())
    assert prof["const"].skewness == 0.0 and prof["const"].kurtosis == 0.0


def test_histogram_matches_numpy(spark):
    rng = np.random.default_rng(3)
    vals = np.round(rng.normal(10, 3, 400), 2)
    df = spark.createDataFrame([(float(v),) for v in vals], "x double")
    got = explore.histogram(df, "x", 30, True).orderBy("bin").toPandas()
    counts, edges = np.histogram(vals, bins=30)
    assert got["count"].tolist() == counts.tolist()
    assert got["lower"].to_numpy() == pytest.approx(edges[:-1])
    width = edges[1] - edges[0]
    assert got["density"].to_numpy() == pytest.approx(counts / (len(vals) * width))


def test_binned_means_right_closed(spark):
    vals = [0, 3, 3, 4, 6, 10, 20, 40]
    df = spark.createDataFrame([(float(v), float(i), 10.0 * i) for i, v in enumerate(vals)],
                               "amenity_count double, review_scores_rating double, price double")
    got = explore.binned_means(df).orderBy("bin").toPandas()
    cats = pd.cut(pd.Series(vals, dtype=float), bins=10, labels=False) + 1
    want = pd.Series(cats).value_counts().reindex(range(1, 11), fill_value=0)
    assert got["n"].tolist() == want.tolist()
    assert len(got) == 10


def test_kde_matches_direct_sum(spark):
    rng = np.random.default_rng(5)
    vals = rng.normal(0, 1, 60)
    df = spark.createDataFrame([(float(v),) for v in vals], "x double")
    got = explore.kde(df, ["x"], points=50).orderBy("point").toPandas()
    s = vals.std(ddof=1)
    h = s * len(vals) ** (-0.2)
    r = vals.max() - vals.min()
    grid = np.linspace(vals.min() - r / 2, vals.max() + r / 2, 50)
    dens = np.exp(-0.5 * ((grid[:, None] - vals[None, :]) / h) ** 2).sum(1) / (len(vals) * h * math.sqrt(2 * math.pi))
    assert got["x"].to_numpy() == pytest.approx(grid)
    assert got["density"].to_numpy() == pytest.approx(dens, rel=1e-9, abs=1e-15)


def test_describe_matches_pandas(spark):
    vals = [3.0, 1.0, 4.0, 1.0, 5.0, None, 9.0]
    df = spark.createDataFrame([(v, None) for v in vals], "x double, empty double")
    d = {r.column: r for r in explore.describe(df, ["x", "empty"]).collect()}
    s = pd.Series([v for v in vals if v is not None])
    assert d["x"].median == s.median() and d["x"].std == pytest.approx(s.std())
    assert d["empty"]["count"] == 0 and d["empty"].mean is None

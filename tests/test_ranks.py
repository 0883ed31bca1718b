import numpy as np
import pandas as pd
import pytest
from staylens.operators.ranks import average_ranks, global_quantiles, prefix_counts, quantiles, ranked_quantiles


@pytest.fixture(scope="module")
def skewed(spark):
    rng = np.random.default_rng(9)
    # one hot group holding most rows, many ties, a one-row group and nulls
    g = np.array(["hot"] * 700 + ["cold"] * 60 + ["solo"])
    x = np.concatenate([rng.integers(0, 20, 700), rng.normal(5, 2, 60).round(2), [3.0]]).astype(float)
    x[[1, 2, 3]] = np.nan
    pdf = pd.DataFrame({"g": g, "x": x})
    sdf = spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None), "g string, x double")
    return pdf, sdf.repartition(7)


def test_grouped_quantiles_match_pandas(skewed):
    pdf, sdf = skewed
    probs = [0.0, 0.01, 0.25, 0.33, 0.5, 0.67, 0.75, 0.99, 1.0]
    ranked = {(r["__g"], r["p"]): r["q"] for r in ranked_quantiles(sdf, ["x"], probs, "g").collect()}
    buffered = {(r["__g"], r["p"]): r["q"] for r in quantiles(sdf, ["x"], probs, "g").collect()}
    forced = {(r["__g"], r["p"]): r["q"] for r in quantiles(sdf, ["x"], probs, "g", max_distinct=0).collect()}
    for name, grp in pdf.dropna().groupby("g"):
        for p in probs:
            want = grp["x"].quantile(p)
            assert ranked[(name, p)] == pytest.approx(want, abs=1e-12)
            assert buffered[(name, p)] == pytest.approx(want, abs=1e-12)
            assert forced[(name, p)] == pytest.approx(want, abs=1e-12)


def test_global_quantiles_and_empty_column(spark, skewed):
    pdf, sdf = skewed
    q = global_quantiles(sdf.withColumn("none", sdf["x"] * None), ["x", "none"], [0.25, 0.75])
    assert q["x"] == pytest.approx([pdf["x"].quantile(0.25), pdf["x"].quantile(0.75)])
    assert q["none"] is None


def test_average_ranks_and_prefix_counts(skewed):
    pdf, sdf = skewed
    vc = sdf.where("x is not null").groupBy("g", "x").count()
    ranks = {(r["g"], r["x"]): r["rank"] for r in average_ranks(vc, ["g"], "x", "count").collect()}
    for name, grp in pdf.dropna().groupby("g"):
        want = grp.assign(r=grp["x"].rank(method="average")).drop_duplicates("x")
        for x, r in zip(want["x"], want["r"]):
            assert ranks[(name, x)] == pytest.approx(r)
    for pc in (prefix_counts(vc, ["g"], ["x"], "count", partitions=5).toPandas(),
               prefix_counts(vc, ["g"], ["x"], "count", max_window_rows=0).toPandas(),
               prefix_counts(vc, ["g"], ["x"], "count").toPandas()):
        for name, grp in pc.groupby("g"):
            grp = grp.sort_values("x")
            assert (grp["before"].to_numpy() == np.concatenate([[0], np.cumsum(grp["count"].to_numpy())[:-1]])).all()

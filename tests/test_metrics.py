import pytest

from staylens.operators import metrics

H, M, V = "High Rating", "Medium Rating", "Very High Rating"
# Nine predictions with two errors: one High read as Medium and one Very High read as High.
ROWS = [(H, H), (H, H), (H, H), (H, M), (M, M), (M, M), (V, H), (V, V), (V, V)]


@pytest.fixture(scope="module")
def cells(spark):
    df = spark.createDataFrame([("r", a, p) for a, p in ROWS], "run_id string, actual string, predicted string")
    return metrics.confusion_cells(df).cache()


def test_standard_metrics(cells):
    m = metrics.standard_metrics(cells).first()
    assert m.n == 9
    assert m.accuracy == pytest.approx(7 / 9)
    assert m.f1_macro == pytest.approx(0.7833, abs=1e-4)
    assert m.balanced_accuracy == pytest.approx(0.8056, abs=1e-4)


def test_business_metrics(cells):
    b = metrics.business_metrics(cells).first()
    assert b.undersell == pytest.approx(2 / 9) and b.over_promise == 0.0
    assert b.top_tier_recall == pytest.approx(2 / 3)
    assert b.host_confidence == pytest.approx(7 / 9)


def test_business_metrics_extremes(spark):
    df = spark.createDataFrame([("r", M, V)] * 4, "run_id string, actual string, predicted string")
    b = metrics.business_metrics(metrics.confusion_cells(df)).first()
    assert b.over_promise == 1.0 and b.severe == 1.0 and b.top_tier_recall == 0.0


def test_confusion_matrix_square_with_zeros(cells):
    cm = {(r.actual, r.predicted): r.n for r in metrics.confusion_matrix(cells).collect()}
    assert [[cm[(a, p)] for p in (H, M, V)] for a in (H, M, V)] == [[3, 1, 0], [0, 2, 0], [1, 0, 2]]


def test_label_only_predicted_is_keyed_by_name(spark):
    df = spark.createDataFrame([("r", H, H), ("r", H, "Low Rating")], "run_id string, actual string, predicted string")
    per = {r.label: r for r in metrics.label_stats(metrics.confusion_cells(df)).collect()}
    assert per["Low Rating"].support == 0 and per["Low Rating"].precision == 0.0
    assert per[H].recall == 0.5


def test_classification_report_rows(cells):
    rep = {r.label: r for r in metrics.classification_report(cells).collect()}
    assert set(rep) == {H, M, V, "accuracy", "macro avg", "weighted avg"}
    assert rep["accuracy"].f1 == pytest.approx(7 / 9)
    assert rep[H].total_errors == 2 and rep[H].error_rate == pytest.approx(2 / 9)


def test_leaderboard_ranks_and_baseline_flag(spark):
    runs = spark.createDataFrame(
        [("r1", "baseline", 0.2, 0.5), ("r2", "forest", 0.6, 0.6), ("r3", "boosted", 0.6, 0.7),
         ("r4", "baseline", 0.25, 0.45), ("r5", "logistic", 0.22, 0.4)],
        "run_id string, model_name string, f1_macro double, accuracy double")
    board = {r.run_id: r for r in metrics.leaderboard(runs).collect()}
    assert [board[k].rank for k in ("r3", "r2", "r4", "r5", "r1")] == [1, 2, 3, 4, 5]
    assert board["r5"].beats_baseline is False and board["r2"].beats_baseline is True
    none = metrics.leaderboard(runs.where("model_name != 'baseline'")).collect()
    assert all(r.beats_baseline is None for r in none)

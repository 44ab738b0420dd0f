"""Votes, regression errors and classification scores on hand-worked inputs."""

import pytest

from nearfield.operators import metrics, predict


def test_vote_ties_to_smaller_label(spark):
    nb = spark.createDataFrame([(1, b) for b in [3, 3, 1, 1, 2]], "query_id long, band int")
    assert predict.classify_vote(nb).first()["predicted"] == 1


def test_mae_mape(spark):
    p = spark.createDataFrame([(1, 10000.0, 12000.0), (2, 20000.0, 15000.0), (3, 0.0, 5.0)],
                              "id long, actual double, predicted double")
    r = metrics.regression_scores(p.filter("id < 3")).first()
    assert r["mae"] == pytest.approx(3500.0) and r["mape"] == pytest.approx(22.5)
    # A zero actual is left out of MAPE only.
    r = metrics.regression_scores(p).first()
    assert r["mape"] == pytest.approx(22.5) and r["test_rows"] == 3


def test_empty_scores_are_null(spark):
    p = spark.createDataFrame([], "id long, actual double, predicted double")
    r = metrics.regression_scores(p).first()
    assert r["mae"] is None and r["mape"] is None
    s = metrics.classification_scores(spark.createDataFrame([], "id long, actual int, predicted int")).first()
    assert all(v is None for v in s.asDict().values())


def _cls(spark, actual, predicted):
    rows = [(i, a, p) for i, (a, p) in enumerate(zip(actual, predicted))]
    return spark.createDataFrame(rows, "id long, actual int, predicted int")


def test_classification_scores(spark):
    r = metrics.classification_scores(_cls(spark, [0, 0, 0, 1, 2, 2], [0, 1, 2, 2, 2, 2])).first()
    assert r["precision"] == pytest.approx(0.5)
    assert r["recall"] == pytest.approx(4 / 9)
    assert r["f1"] == pytest.approx(0.470588, rel=1e-5)
    assert r["precision_legacy"] == pytest.approx(1.5)
    assert r["recall_legacy"] == pytest.approx(2 / 3)
    assert r["f1_legacy"] == pytest.approx(0.923077, rel=1e-5)


def test_classification_scores_nothing_correct(spark):
    r = metrics.classification_scores(_cls(spark, [0, 1], [1, 0])).first()
    assert (r["precision"], r["recall"], r["f1"]) == (0.0, 0.0, 0.0)
    assert r["precision_legacy"] is None and r["recall_legacy"] == 1.0 and r["f1_legacy"] is None


def test_class_tallies_and_f1(spark):
    t = metrics.class_tallies(_cls(spark, [0, 0, 0, 1, 2, 2], [0, 1, 2, 2, 2, 2]))
    got = {r["band"]: (r["actual_rows"], r["predicted_rows"], r["correct_rows"]) for r in t.collect()}
    assert got == {0: (3, 1, 1), 1: (1, 1, 0), 2: (2, 4, 2)}
    f1 = {r["band"]: r["f1"] for r in metrics.class_f1(t).collect()}
    assert f1[1] == 0.0 and f1[2] == pytest.approx(2 * 0.5 * 1.0 / 1.5)


def test_legacy_precision_by_position(spark):
    labels = lambda xs: [10 * x + 5 for x in xs]
    rows = _cls(spark, labels([0, 0, 0, 1, 2, 2]), labels([0, 1, 2, 2, 2, 2]))
    assert metrics.classification_scores(rows, by_position=True).first()["precision_legacy"] == pytest.approx(1.5)

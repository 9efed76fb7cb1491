import math

import numpy as np
import pytest

from statframe.plans import satisfaction as sat


def _matrix(spark, folder, carrier=None):
    rows = sat._rows(spark, folder, carrier).collect()
    X = np.array([[1.0] + [r[p] for p in sat.PREDICTORS] for r in rows])
    y = np.array([r[sat.TARGET] for r in rows])
    return X, y


def test_linear_fit_matches_numpy(spark, sf01):
    X, y = _matrix(spark, sf01)
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    got = {r["term"]: r for r in sat.satisfaction_linear_fit(spark, sf01).collect()}
    for name, b in zip(["(Intercept)", *sat.PREDICTORS], beta):
        assert got[name]["estimate"] == pytest.approx(b, rel=1e-6, abs=1e-9)
    resid = y - X @ beta
    n, p = X.shape
    se = np.sqrt(np.diag(resid @ resid / (n - p) * np.linalg.inv(X.T @ X)))
    assert got["age"]["std_error"] == pytest.approx(se[1], rel=1e-6)


def test_per_carrier_equals_separate_fit(spark, sf01):
    per = sat.satisfaction_fit_per_carrier(spark, sf01)
    carrier = per.select("airline_name").first()[0]
    X, y = _matrix(spark, sf01, carrier)
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    got = {r["term"]: r for r in per.where(per.airline_name == carrier).collect()}
    assert got["age"]["estimate"] == pytest.approx(beta[1], rel=1e-6)
    assert got["age"]["n"] == len(y)


def test_backward_selection_matches_refits(spark, sf01):
    X, y = _matrix(spark, sf01)
    n = len(y)

    def score(cols):
        A = X[:, [0] + [1 + c for c in cols]]
        b, *_ = np.linalg.lstsq(A, y, rcond=None)
        r = y - A @ b
        return n * math.log(r @ r / n) + 2 * A.shape[1]

    trace = sat.satisfaction_backward_selection(spark, sf01).orderBy("step").collect()
    current = list(range(len(sat.PREDICTORS)))
    assert trace[0]["score"] == pytest.approx(score(current), rel=1e-9)
    for step in trace[1:]:
        current.remove(sat.PREDICTORS.index(step["dropped"]))
        assert step["score"] == pytest.approx(score(current), rel=1e-9)
    best = min(score([c for c in current if c != j]) for j in current) if current else float("inf")
    assert best >= trace[-1]["score"] - 1e-9


def test_models_beat_spread(spark, sf01):
    cmp = {r["model"]: r for r in sat.satisfaction_model_comparison(spark, sf01).collect()}
    assert set(cmp) == {"tree", "kernel", "linear"}
    carrier = sat.default_carrier(spark, sf01)
    split = sat.split_rows(sat._rows(spark, sf01, carrier)).where("side = 'test'")
    sd = np.std([r[sat.TARGET] for r in split.collect()])
    for r in cmp.values():
        assert r["rmse"] < sd


def test_tree_predictions_in_range(spark, sf01):
    pred = sat.satisfaction_tree(spark, sf01).collect()
    assert all(0 <= r["prediction"] <= 5 for r in pred)
    y = np.array([r["satisfaction"] for r in pred])
    err = np.array([r["abs_error"] for r in pred])
    assert math.sqrt((err ** 2).mean()) < y.std()

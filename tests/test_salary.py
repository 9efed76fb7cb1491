import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from statframe.functions.money import clean_currency, format_currency
from statframe.plans import salary
from tests.oracle import assert_same, duck

ORACLE_CASES = [
    (salary.salary_ingest, salary.SALARY_INGEST_SQL),
    (salary.salary_threshold_split, salary.SALARY_THRESHOLD_SPLIT_SQL),
    (salary.conference_recode, salary.CONFERENCE_RECODE_SQL),
    (salary.salary_column_max, salary.SALARY_COLUMN_MAX_SQL),
    (salary.conference_pay_per_coach, salary.CONFERENCE_PAY_PER_COACH_SQL),
    (salary.top_paid_coaches, salary.TOP_PAID_COACHES_SQL),
    (salary.top_pay_breakdown, salary.TOP_PAY_BREAKDOWN_SQL),
    (salary.pay_box_stats, salary.PAY_BOX_STATS_SQL),
    (salary.pay_density, salary.PAY_DENSITY_SQL),
    (salary.pay_correlation_matrix, salary.PAY_CORRELATION_MATRIX_SQL),
    (salary.pay_predictor_r2, salary.PAY_PREDICTOR_R2_SQL),
    (salary.pay_marginal_histogram, salary.PAY_MARGINAL_HISTOGRAM_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=[j.__name__ for j, _ in ORACLE_CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, job, sql):
    path = f"{data_root}/{folder}"
    places = 4 if job is salary.pay_density else 6
    assert_same(job(spark, path), path, sql, places=places)


def test_money_parsing_cases(spark):
    df = spark.createDataFrame([("$1,250,000 ",), ("--",), ("",), ("12d",), ("-$5",), (None,), ("812k",)], "t string")
    got = [r[0] for r in df.select(clean_currency("t")).collect()]
    assert got == [1250000.0, None, None, None, -5.0, None, None]
    f = spark.createDataFrame([(1234567.9,), (-1234.2,)], "v double").select(format_currency("v")).collect()
    assert [r[0] for r in f] == ["$1,234,567", "$-1,234"]


def test_hash_split_known_value(spark):
    from statframe.functions.hashing import hash_uniform

    u = spark.createDataFrame([("7",)], "k string").select(hash_uniform("k", 1234)).first()[0]
    assert u == pytest.approx(0.4127236546482891, abs=1e-15)


def _numpy_fit(rows, predictors, levels):
    X = [[1.0] + [float(r[c]) for c in predictors] + [1.0 if r["conference"] == l else 0.0 for l in levels[1:]] for r in rows]
    y = [r["total_pay"] for r in rows]
    X, y = np.array(X), np.array(y)
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    resid = y - X @ beta
    n, p = X.shape
    s2 = resid @ resid / (n - p)
    se = np.sqrt(np.diag(s2 * np.linalg.inv(X.T @ X)))
    return beta, se, resid @ resid, n, p


def test_ols_matches_numpy(spark, sf01):
    clean = salary.salaries(spark, sf01)
    coef = {(r["model"], r["term"]): r for r in salary.salary_ols_coefficients(spark, sf01).collect()}
    summ = {r["model"]: r for r in salary.salary_ols_summary(spark, sf01).collect()}
    for model, preds in salary.MODELS.items():
        rows = salary.model_rows(clean, model).collect()
        levels = sorted({r["conference"] for r in rows})
        beta, se, rss, n, p = _numpy_fit(rows, preds, levels)
        names = ["Intercept", *preds, *[f"conference[T.{l}]" for l in levels[1:]]]
        for name, b, s in zip(names, beta, se):
            assert coef[(model, name)]["estimate"] == pytest.approx(b, rel=1e-6, abs=1e-3)
            assert coef[(model, name)]["std_error"] == pytest.approx(s, rel=1e-5)
        y = np.array([r["total_pay"] for r in rows])
        r2 = 1 - rss / ((y - y.mean()) @ (y - y.mean()))
        assert summ[model]["n"] == n and summ[model]["p"] == p
        assert summ[model]["r2"] == pytest.approx(r2, rel=1e-8)
        assert summ[model]["adj_r2"] == pytest.approx(1 - (1 - r2) * (n - 1) / (n - p), rel=1e-8)
        t = coef[(model, "stadium_size")]
        assert 0 <= t["p_value"] <= 1 and t["ci_low"] < t["estimate"] < t["ci_high"]


def test_collinear_term_is_null(spark):
    from statframe.operators.regression import ols

    rows = [(float(i), 2.0 * i, float(i % 3), 3.0 * i + (i % 3) + (0.1 if i % 2 else -0.1)) for i in range(30)]
    df = spark.createDataFrame(rows, "a double, b double, c double, y double")
    coef, _ = ols(df, "y", [("a", F.col("a")), ("b", F.col("b")), ("c", F.col("c"))])
    got = {r["term"]: r["estimate"] for r in coef.collect()}
    X = np.array([[1.0, r[0], r[2]] for r in rows])
    beta, *_ = np.linalg.lstsq(X, np.array([r[3] for r in rows]), rcond=None)
    assert got["b"] is None
    assert got["a"] == pytest.approx(beta[1], rel=1e-9) and got["c"] == pytest.approx(beta[2], rel=1e-9)


def test_predictions_and_holdout(spark, sf01):
    preds = salary.salary_ols_predict(spark, sf01)
    split = salary.salary_threshold_split(spark, sf01)
    n_test = split.where("side = 'test'").count()
    assert preds.where("model = 'model1'").count() == n_test
    r2 = {r["model"]: r for r in salary.salary_holdout_r2(spark, sf01).collect()}
    assert 0 <= r2["model1"]["r2"] <= 1
    rows = preds.where("model = 'model1' AND prediction IS NOT NULL").collect()
    y = np.array([r["total_pay"] for r in rows]); p = np.array([r["prediction"] for r in rows])
    assert r2["model1"]["r2"] == pytest.approx(round(np.corrcoef(y, p)[0, 1] ** 2, 3), abs=1e-9)


def test_what_if_own_level_is_prediction(spark, sf01):
    w = salary.conference_what_if(spark, sf01)
    own = w.where(F.col("conference") == F.col("level"))
    assert own.where(F.abs(F.col("what_if") - F.col("prediction")) > 1e-6).count() == 0
    n_levels = w.select("level").distinct().count()
    assert w.count() == own.count() * n_levels


def test_compare_and_largest(spark, sf01):
    cmp = salary.compare_coefficients(spark, sf01).collect()
    assert all(r["gap"] == math.trunc(abs(r["est1"] - r["est2"])) for r in cmp)
    le = salary.largest_effect(spark, sf01).collect()
    assert {r["model"] for r in le} == {"model1", "model2"}


def test_school_lookup_fails_on_unknown(spark, sf01):
    row = salary.school_pay_lookup(spark, sf01).first()
    assert row["pay_text"].startswith("$")
    with pytest.raises(ValueError, match="matches 0"):
        salary.school_pay_lookup(spark, sf01, school="No Such School")


def test_box_stats_hand_case(spark):
    from statframe.operators.stats import box_stats

    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("a", 3.0), ("a", 10.0)], "g string, v double")
    r = {x["grp"]: x for x in box_stats(df, "v", "g").collect()}["a"]
    assert (r["q1"], r["median"], r["q3"], r["upper_whisker"], r["outliers"]) == (1.75, 2.5, 4.75, 3.0, 1)


def test_density_binned_close_to_exact(spark, sf01):
    exact = {(r[0], r[1]): r[3] for r in salary.pay_density(spark, sf01).collect()}
    binned = {(r[0], r[1]): r[3] for r in salary.pay_density_binned(spark, sf01).collect()}
    peak = {}
    for (g, _), d in exact.items():
        peak[g] = max(peak.get(g, 0), d)
    assert exact.keys() == binned.keys()
    assert all(abs(exact[k] - binned[k]) <= 0.01 * peak[k[0]] for k in exact)


def test_trend_line(spark, sf01):
    rows = salary.pay_trend_line(spark, sf01).collect()
    assert len(rows) == 50
    assert all(r["lower"] <= r["fit"] <= r["upper"] for r in rows)
    con = duck(sf01)
    clean = con.execute(salary.CLEAN_SQL + "SELECT regr_slope(total_pay, stadium_size) FROM salaries WHERE total_pay IS NOT NULL").fetchall()
    assert rows[0]["slope"] == pytest.approx(clean[0][0], rel=1e-9)

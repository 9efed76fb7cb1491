"""Values of small result tables, worked out by hand or with NumPy. All rows are made up."""

import numpy as np
import pytest

from statframe.operators import aggregate
from statframe.operators.distributions import t_two_sided_p
from statframe.plans import salary
from statframe.schemas import COACH_PAY
from statframe.sources.tables import read_csv


def test_later_result_sets_win(spark):
    sets = [
        spark.createDataFrame([("a", 1, 0.5), ("a", 2, 0.6), ("b", 1, None)], "label string, model int, score double"),
        spark.createDataFrame([("a", 2, 0.9), ("c", 1, 0.1)], "label string, model int, score double"),
        spark.createDataFrame([("a", 2, None)], "label string, model int, score double"),
    ]
    found = aggregate.union_by_key(sets, ["label", "model"]).select("label", "model", "score", "source")
    assert sorted(map(tuple, found.collect())) == [("a", 1, 0.5, 1), ("a", 2, None, 3), ("b", 1, None, 1), ("c", 1, 0.1, 2)]


def test_design_gives_the_fitted_coefficients(spark, sf01):
    """Solving the design with NumPy gives the model's estimates, and the largest one is named."""
    design = salary.salary_design_matrix(spark, sf01).toPandas()
    names = salary.MODELS["model1"]
    x = np.column_stack([design.intercept, design[names], np.stack(design.conference_dummies)]).astype(float)
    assert (np.stack(design.conference_dummies).sum(axis=1) <= 1).all() and set(design.intercept) == {1.0}
    scale = np.abs(x).max(axis=0)
    best = np.linalg.lstsq(x / scale, design.total_pay, rcond=None)[0] / scale
    rows = [r for r in salary.salary_ols_coefficients(spark, sf01).collect() if r.model == "model1"]
    assert [r.estimate for r in rows] == pytest.approx(best.tolist(), rel=1e-5)
    (largest,) = [r for r in salary.largest_effect(spark, sf01).collect() if r.model == "model1"]
    top = max((r for r in rows if "ntercept" not in r.term), key=lambda r: r.estimate)
    assert largest.term == top.term


def test_csv_headers_are_compared(spark, tmp_path):
    names = COACH_PAY.names
    for folder, header in (("right", names), ("wrong", [*names[1:], names[0]])):
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "a.csv").write_text(",".join(header) + "\nState," + "," * (len(names) - 2) + "\n")
    rows, rejected = read_csv(spark, str(tmp_path / "right"), COACH_PAY, line_breaks=False)
    assert (rows.first().school, rejected.count()) == ("State", 0)
    with pytest.raises(Exception, match="(?i)header"):
        read_csv(spark, str(tmp_path / "wrong"), COACH_PAY)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_outliers_equal_separate_fits(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    design = salary.salary_design_matrix(spark, path).toPandas()
    x = np.column_stack([design.intercept, design[salary.MODELS["model1"]], np.stack(design.conference_dummies)]).astype(float)
    x, y = x / np.abs(x).max(axis=0), design.total_pay.to_numpy()
    want = []
    for i in list(range(len(y)))[:: max(1, len(y) // 150)]:
        others, pay = np.delete(x, i, 0), np.delete(y, i)
        effects, _, rank, _ = np.linalg.lstsq(others, pay, rcond=None)
        if rank < np.linalg.matrix_rank(x) or len(pay) <= rank:
            want.append((design.school[i], y[i], None, None, None))
            continue
        s2 = ((pay - others @ effects) ** 2).sum() / (len(pay) - rank)
        t = (y[i] - x[i] @ effects) / np.sqrt(s2 * (1 + x[i] @ np.linalg.pinv(others.T @ others) @ x[i]))
        want.append((design.school[i], y[i], x[i] @ effects, t, t_two_sided_p(t, len(pay) - rank) * len(y) < 0.05))
    found = {(r.school, r.total_pay): r for r in salary.pay_outliers(spark, path).collect()}
    for school, pay, expected, t, far in want:
        row = found[school, pay]
        if expected is None:
            assert (row.expected, row.t_value, row.p_value, row.outlier) == (None, None, None, False)
        else:
            assert (row.expected, row.t_value) == pytest.approx((expected, t), rel=1e-4) and row.outlier == far
    assert salary.pay_outliers(spark, path).count() == len(y)

"""Redrawn figures: repeatable, and as wide as theory has it."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from statframe.operators.bootstrap import redrawn_lines
from statframe.operators.kernel_regression import KernelSVR, kernel_width
from statframe.plans import salary, survey


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_completion_rates_spread_as_expected(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    found = {r.airline_name: r for r in survey.carrier_rank_certainty(spark, path).collect()}
    rows = spark.read.parquet(f"{path}/flight_survey.parquet").toPandas().dropna(subset="airline_name")
    rows["done"] = (rows.flight_cancelled == "No").astype(int)
    assert found.keys() == set(rows.airline_name)
    assert sum(r.p_worst for r in found.values()) >= 1
    for name, own in rows.groupby("airline_name"):
        row, rate = found[name], own.done.mean()
        assert (row.n, row.completed) == (len(own), own.done.sum()) and row.completion_rate == pytest.approx(rate)
        ids = own.groupby("row_id").done.agg(["sum", "size"])
        if min((ids["sum"] > 0).sum(), (ids["sum"] == 0).sum()) >= 30:
            s = np.sqrt(((ids["sum"] - rate * ids["size"]) ** 2).sum()) / len(own)
            assert abs(row.rate_low - (rate - 1.96 * s)) < 0.5 * s and abs(row.rate_high - (rate + 1.96 * s)) < 0.5 * s


def test_rates_do_not_depend_on_row_order(spark, tmp_path, sf001):
    rows = spark.read.parquet(f"{sf001}/flight_survey.parquet")
    # Made-up perfect carriers: all their flights take place.
    done = rows.withColumn("flight_cancelled", F.when(F.col("airline_name").startswith("A"), "No").otherwise(F.col("flight_cancelled")))
    done.repartition(7, F.rand(3)).write.parquet(f"{tmp_path}/a/flight_survey.parquet")
    done.orderBy(F.desc("row_id")).coalesce(1).write.parquet(f"{tmp_path}/b/flight_survey.parquet")
    first, second = (sorted(survey.carrier_rank_certainty(spark, f"{tmp_path}/{x}").collect()) for x in "ab")
    assert first == second
    assert all(r.rate_low == r.rate_high == 1 for r in first if r.completed == r.n)


def test_line_band_matches_theory(spark):
    draw = np.random.default_rng(9)
    x = draw.uniform(0, 10, 3000)
    y = 1e6 + 5 * x + draw.normal(size=3000)
    rows = spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(zip(x, y))], "id long, x double, y double")
    lines = redrawn_lines(rows.repartition(5), "x", "y", ["id"]).toPandas().sort_values("round")
    again = redrawn_lines(rows.repartition(3), "x", "y", ["id"]).toPandas().sort_values("round")
    assert np.allclose(lines, again, rtol=1e-9) and len(lines) == 1000
    for at in (0.0, 5.0, 10.0):
        expected = np.sqrt(1 / 3000 + (at - x.mean()) ** 2 / ((x - x.mean()) ** 2).sum())
        assert (lines.intercept + lines.slope * at).std() == pytest.approx(expected, rel=0.1)
    assert redrawn_lines(rows.withColumn("x", F.lit(0.1)), "x", "y", ["id"]).count() == 0


def test_pay_band_holds_the_line(spark, sf01):
    rows = salary.pay_trend_bootstrap(spark, sf01, rounds=200).collect()
    assert len(rows) == 50 and all(r.lower < r.fit < r.upper for r in rows)


def test_kernel_width_follows_distances(spark):
    draw = np.random.default_rng(10)
    table = lambda by: spark.createDataFrame([(float(a), float(b)) for a, b in by * draw.normal(size=(2000, 2))], "a double, b double")
    near, far = (kernel_width(table(by), F.struct("a", "b")) for by in (1.0, 10.0))
    assert near / far == pytest.approx(100, rel=0.2)
    rows = table(1.0).withColumn("y", F.sin(3 * F.col("a")) + F.col("b"))
    model = KernelSVR(["a", "b"], "y").fit(rows)
    error = rows.select(F.avg(F.abs(F.col("y") - model.prediction()))).first()[0]
    assert model.converged and error < 0.2

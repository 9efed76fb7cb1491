"""Rows at the edge of what parsing and statistics accept; all values are made up."""

import math

import pytest
from pyspark.sql import functions as F

from statframe.functions.money import clean_currency
from statframe.operators.clean import fill_missing
from statframe.operators.geo import parse_responses
from statframe.operators.regression import backward_selection, collect_moments, ols
from statframe.operators.stats import correlation_matrix


def test_money_text_ends_with_its_digits(spark):
    rows = spark.createDataFrame([("5\n",), ("$5",)], "pay string").select(clean_currency("pay").alias("v"))
    assert [r.v for r in rows.collect()] == [None, 5.0]


@pytest.mark.parametrize(
    ("body", "lon"),
    [
        ('[{"lat": "1.5", "lon": "12"}]', 12.0),
        ('[{"lat": "1.5", "lon": "12d"}]', None),
        ('[{"lat": "1.5", "lon": "NaN"}]', None),
        ('{"lat": "1.5", "lon": "12"}', None),
        ('[{"lat": "1.5", "lon": "12"}] and more', None),
        ('[{"lat": "1.5", "lon": "12"}] and [more]', None),
        ('[{"lat": "1.5", "lon": "12"}][]', None),
        ('[{"lat": "1.5", "lon": "12"}], "more": 1', None),
    ],
)
def test_coordinates_come_from_whole_arrays_of_numbers(spark, body, lon):
    found = parse_responses(spark.createDataFrame([("a", body)], "address string, body string")).first()
    assert found.lon == lon


def test_constant_columns_have_no_correlation(spark):
    rows = spark.createDataFrame([(0.1, float(i)) for i in range(7)], "a double, b double")
    found = {(r.x, r.y): r.r for r in correlation_matrix(rows, ["a", "b"]).collect()}
    assert found["a", "a"] is None and found["a", "b"] is None and found["b", "b"] == pytest.approx(1)


@pytest.mark.parametrize("by", [[], ["g"]])
def test_constant_predictor_gets_no_estimate(spark, by):
    rows = [(g, 0.1, float(i % 7), 2.0 * (i % 7) + g + i % 3) for g in (1, 2) for i in range(70)]
    rows = spark.createDataFrame(rows, "g int, same double, x double, y double").repartition(5)
    terms = [(c, F.col(c)) for c in ("same", "x")]
    coef, summary = ols(rows, "y", terms, by)
    found = {tuple(r[b] for b in by) + (r.term,): r for r in coef.collect()}
    assert len(found) == 3 * (2 if by else 1)
    for key, row in found.items():
        assert (row.estimate is None) == (row.std_error is None) == (row.p_value is None) == (key[-1] == "same")
        assert row.estimate is None or abs(row.estimate) < 10
    assert {r.p for r in summary.collect()} == {2}
    n, mean, cov = collect_moments(rows, [F.col("same"), F.col("x")], F.col("y"))
    steps = backward_selection(n, mean, cov, ["same", "x"])
    assert [s["dropped"] for s in steps] == [None, "same"]


def test_filling_keeps_what_is_there(spark):
    rows = spark.createDataFrame([(float("nan"), None, "a"), (None, 3, None)], "x double, n int, t string")
    first, second = fill_missing(rows).collect()
    assert math.isnan(first.x) and (first.n, first.t) == (0, "a") and tuple(second) == (0.0, 3, "0")

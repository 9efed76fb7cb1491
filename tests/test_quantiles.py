"""Exact quantiles by selection, against Spark's own."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from statframe.operators.stats import quantiles


@pytest.mark.parametrize("accuracy", [20, 100, 10_000])
def test_match_percentile(spark, accuracy):
    draw = np.random.default_rng(2)
    values = {
        "smooth": draw.normal(size=5000), "tail": np.exp(4 * draw.normal(size=3000)), "ties": draw.integers(0, 3, 4000),
        "zeros": np.where(draw.random(2000) < 0.9, 0, draw.random(2000)), "": [5], "two": [1, 2], "few": draw.random(101),
    }
    rows = spark.createDataFrame([(k, float(v)) for k, vs in values.items() for v in vs], "key string, v double").repartition(6)
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.999, 1.0]
    want = {r.key: r.q for r in rows.groupBy("key").agg(F.percentile("v", F.array(*map(F.lit, probs))).alias("q")).collect()}
    got = {r.key: r for r in quantiles(rows, probs, accuracy=accuracy).collect()}
    assert got.keys() == want.keys()
    for key, row in got.items():
        assert row.q == pytest.approx(want[key], rel=1e-12, abs=1e-12) and row.n == len(values[key])
    assert quantiles(rows.where("false"), probs).count() == 0

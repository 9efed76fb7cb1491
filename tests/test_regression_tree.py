"""Exact regression trees against a plain greedy search, and the laws of pruning."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from statframe.operators import regression_tree
from statframe.plans import satisfaction as sat
from statframe.session import read_published


def _greedy(x, y, min_rows, least):
    """Cuts of the best-gain tree as (rows in the node, predictor, threshold), found by trying all."""
    cuts, nodes = [], [np.arange(len(y))]
    for rows in nodes:
        best = (0.0, 0, 0.0)
        for k in range(x.shape[1]):
            for value in np.unique(x[rows, k])[:-1]:
                left = x[rows, k] <= value
                if min(left.sum(), (~left).sum()) >= min_rows:
                    gain = left.sum() * (~left).sum() / len(rows) * (y[rows][left].mean() - y[rows][~left].mean()) ** 2
                    if gain > best[0] * (1 + 1e-9):
                        best = (gain, k, value)
        if best[0] >= least:
            cuts.append((len(rows), best[1], best[2]))
            left = x[rows, best[1]] <= best[2]
            nodes += [rows[left], rows[~left]]
    return cuts


@pytest.mark.parametrize("rows_per_range", [1_000_000, 40])
def test_cuts_match_plain_search(spark, monkeypatch, rows_per_range):
    monkeypatch.setattr(regression_tree, "ROWS_PER_RANGE", rows_per_range)
    draw = np.random.default_rng(8)
    x = np.column_stack([draw.normal(size=400), draw.integers(0, 4, 400), np.ones(400)])
    y = np.where(x[:, 0] > 0.3, x[:, 1], 2.0) + draw.normal(size=400) * 0.3
    rows = spark.createDataFrame([(*map(float, r), float(t)) for r, t in zip(x, y)], ["a", "b", "same", "y"]).repartition(4)
    tree = regression_tree.grow(rows, ["a", "b", "same"], "y", 7, 0.002)
    found = [(n.n, n.predictor, n.threshold) for n in tree.nodes if n.left >= 0]
    assert found == _greedy(x, y, 7, 0.002 * ((y - y.mean()) ** 2).sum()) and len(found) > 3
    leaves = rows.select(tree.leaf().alias("leaf"), "y", tree.prediction().alias("p")).groupBy("leaf").agg(F.count("*").alias("n"), F.avg("y").alias("m"), F.avg("p").alias("p"))
    for row in leaves.collect():
        assert row.n == tree.nodes[row.leaf].n >= 7 and row.m == pytest.approx(row.p)


def test_no_rows_and_constant_target(spark):
    rows = spark.createDataFrame([(float(i), 0.1) for i in range(70)], "a double, y double")
    for table in (rows, rows.where("false")):
        tree = regression_tree.grow(table, ["a"], "y")
        assert len(tree.nodes) == 1 and len(tree.pruned()) == 1
    same = regression_tree.grow(rows, ["a"], "y").prediction()
    assert [r.p for r in rows.select(same.alias("p")).collect()] == pytest.approx([0.1] * 70)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_pruning_and_importance_laws(spark, data_root, tmp_path, folder):
    path = f"{data_root}/{folder}"
    steps = sat.satisfaction_tree_pruning(spark, path, out_dir=str(tmp_path)).orderBy("step").collect()
    assert steps[0].penalty == 0 and (steps[-1].n_leaves, steps[-1].train_error, steps[-1].test_error) == (1, 1, 1)
    for old, new in zip(steps, steps[1:]):
        assert new.penalty > old.penalty and new.n_leaves < old.n_leaves
        assert new.train_error - old.train_error == pytest.approx(new.penalty * (old.n_leaves - new.n_leaves), abs=1e-9)
    (chosen,) = [s for s in steps if s.chosen]
    assert chosen.step == max(s.step for s in steps if s.penalty <= 0.01)

    pred = read_published(spark, f"{tmp_path}/predictions").toPandas()
    assert sorted(pred.row_id) == sorted(r.row_id for r in sat.satisfaction_tree(spark, path).collect())
    train = sat.split_rows(sat._rows(spark, path, None)).where("side = 'train'").toPandas().satisfaction
    root = ((pred.satisfaction - train.mean()) ** 2).sum()
    assert chosen.test_error == pytest.approx((pred.abs_error**2).sum() / root)

    found = sat.satisfaction_tree_importance(spark, path).collect()
    assert {r.predictor for r in found} == set(sat.PREDICTORS)
    assert sum(r.importance for r in found) == pytest.approx(1) and min(r.gain for r in found) >= 0
    assert sum(r.n_splits for r in found) == chosen.n_leaves - 1
    assert sum(r.gain for r in found) == pytest.approx((1 - chosen.train_error) * ((train - train.mean()) ** 2).sum())
    assert all(r.rank == 1 + sum(o.gain > r.gain for o in found) for r in found)


def test_a_task_adds_up_equal_values_of_a_node():
    draw = np.random.default_rng(3)
    x, y = np.vstack([draw.integers(0, 5, 300), draw.integers(0, 40, 300)]).astype(float), draw.normal(size=300)
    nodes = [regression_tree.Node(300, 0.0, 0, 2.0, 1), regression_tree.Node(150, 0.0), regression_tree.Node(150, 0.0)]
    tree = regression_tree.RegressionTree(["a", "b"], nodes, 0.0, 1.0)
    cuts = [[], [10.0, 20.0]]
    found = {}
    for batch in regression_tree._value_sums(np.vstack([x, y]), tree, 1, cuts):
        for r in batch.to_pylist():
            key = r["node"], r["predictor"], r["range"], r["value"]
            assert key not in found
            found[key] = r["n"], r["s"]
    expected = {}
    for a, b, t in zip(*x, y):
        for k, value in enumerate((a, b)):
            key = 1 + int(a > 2), k, sum(c < value for c in cuts[k]), value
            n, total = expected.get(key, (0, 0.0))
            expected[key] = n + 1, total + t
    assert found.keys() == expected.keys()
    assert all(found[k] == pytest.approx(expected[k]) for k in expected)


def test_missing_numbers_of_a_node_are_one_value():
    x, y = np.array([[np.nan, 1.0, np.nan, np.nan]]), np.array([1.0, 2.0, 3.0, 4.0])
    tree = regression_tree.RegressionTree(["a"], [regression_tree.Node(4, 0.0)], 0.0, 1.0)
    (batch,) = regression_tree._value_sums(np.vstack([x, y]), tree, 0, [[]])
    assert sorted((r["n"], r["s"]) for r in batch.to_pylist()) == [(1, 2.0), (3, 8.0)]

"""Regression trees with exact cuts, grown level by level and pruned by cost and complexity.

Every level is one aggregate over the rows: counts and sums per node, predictor and value,
added up task by task before they are merged. Running sums over the values give the gain of every possible cut. Only the best cut of
each node reaches the driver. A cut must lower the squared error by a share of the root's, so
a tree has a bounded number of nodes however many rows there are, and its depth follows from
the data.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statframe.session import discard, stored

MIN_GAIN = 0.001
"""Least share of the root's squared error that a cut must remove while growing: at most 1,000 cuts."""

ROWS_PER_RANGE = 1_000_000
"""Running sums are taken over ranges of values with about this many rows each."""

ROWS_PER_SUM = 250_000
"""A task adds up about this many rows at a time, which bounds its memory."""


@dataclass
class Node:
    """A node's training rows, their sum of target deviations, and its cut, if it has one."""

    n: int
    total: float
    predictor: int = 0
    threshold: float = 0.0
    left: int = -1
    gain: float = 0.0

    @property
    def mean(self) -> float:
        return self.total / self.n if self.n else 0.0


class RegressionTree:
    """Nodes in the order they were grown; the right child of a cut follows the left one.

    ``centre`` is the mean target of all training rows and ``error`` their squared deviation from it.
    """

    def __init__(self, predictors: Sequence[str], nodes: Sequence[Node], centre: float, error: float):
        self.predictors, self.nodes, self.centre, self.error = list(predictors), list(nodes), centre, error

    def _depth(self) -> int:
        depth = [0] * len(self.nodes)
        for at, node in enumerate(self.nodes):
            if node.left >= 0:
                depth[node.left] = depth[node.left + 1] = depth[at] + 1
        return max(depth)

    def leaf(self) -> Column:
        """Number of the leaf that a row's predictors lead to; up to a cut's threshold they go left."""
        column = lambda values: F.array(*[F.lit(v) for v in values])
        lefts, thresholds = column([n.left for n in self.nodes]), column([float(n.threshold) for n in self.nodes])
        chosen = column([n.predictor for n in self.nodes])
        row = F.array(*[F.col(p).cast("double") for p in self.predictors])

        def down(node: Column, _: Column) -> Column:
            right = F.get(row, F.get(chosen, node)) > F.get(thresholds, node)
            return F.when(F.get(lefts, node) < 0, node).otherwise(F.get(lefts, node) + right.cast("int"))

        return F.aggregate(F.sequence(F.lit(0), F.lit(self._depth())), F.lit(0), down)

    def leaves_of(self, predictors: np.ndarray) -> np.ndarray:
        """``leaf`` for many rows at once, given with one row of the array per predictor."""
        lefts, chosen = np.array([n.left for n in self.nodes]), np.array([n.predictor for n in self.nodes])
        thresholds = np.array([n.threshold for n in self.nodes], dtype=float)
        at = np.zeros(predictors.shape[1], dtype=int)
        for _ in range(self._depth()):
            # not "greater than": NaN is above every number
            right = ~(predictors[chosen[at], np.arange(len(at))] <= thresholds[at])
            at = np.where(lefts[at] < 0, at, lefts[at] + right)
        return at

    def prediction(self) -> Column:
        """Mean target of the training rows in a row's leaf."""
        return F.get(F.array(*[F.lit(self.centre + n.mean) for n in self.nodes]), self.leaf())

    def leaves(self) -> list[int]:
        return [at for at, node in enumerate(self.nodes) if node.left < 0]

    def means_in(self, subtree: RegressionTree) -> list[float]:
        """Per node of this tree, the mean target deviation that ``subtree`` predicts there."""
        means, same = [0.0] * len(self.nodes), {0: 0}
        for at, node in enumerate(self.nodes):
            if at in same:
                means[at] = subtree.nodes[same[at]].mean
            for side in (0, 1) if node.left >= 0 else ():
                if at in same and subtree.nodes[same[at]].left >= 0:
                    same[node.left + side] = subtree.nodes[same[at]].left + side
                else:
                    means[node.left + side] = means[at]
        return means

    def cut_back(self, cuts: Sequence[int]) -> RegressionTree:
        """The subtree that keeps only the given cuts, its nodes numbered anew."""
        kept, nodes, origin = set(cuts), [], [0]
        for at in origin:
            old = self.nodes[at]
            node = Node(old.n, old.total)
            if at in kept:
                node = Node(old.n, old.total, old.predictor, old.threshold, len(origin), old.gain)
                origin += [old.left, old.left + 1]
            nodes.append(node)
        return RegressionTree(self.predictors, nodes, self.centre, self.error)

    def pruned(self) -> list[tuple[float, RegressionTree]]:
        """The tree and its ever smaller subtrees down to the root, each with its penalty.

        A step takes away all branches whose loss raises the squared error least per leaf saved;
        that rise, as a share of the root's error, is its penalty.
        """
        cuts = {at for at, node in enumerate(self.nodes) if node.left >= 0}
        out = [(0.0, self)]
        while cuts:
            below: dict[int, tuple[float, int]] = {}
            for at in sorted(cuts, reverse=True):
                sides = [below.get(side, (0.0, 0)) for side in (self.nodes[at].left, self.nodes[at].left + 1)]
                below[at] = (self.nodes[at].gain + sum(g for g, _ in sides), 1 + sum(c for _, c in sides))
            least = min(gain / count for gain, count in below.values())
            gone = [at for at, (gain, count) in below.items() if gain / count <= least * (1 + 1e-9)]
            while gone:
                at = gone.pop()
                if at in cuts:
                    cuts.remove(at)
                    gone += [self.nodes[at].left, self.nodes[at].left + 1]
            out.append((least / self.error, self.cut_back(sorted(cuts))))
        return out

    def importance(self) -> list[tuple[str, int, float]]:
        """Per predictor, its number of cuts and the squared error they remove together."""
        found = {p: [0, 0.0] for p in self.predictors}
        for node in self.nodes:
            if node.left >= 0:
                found[self.predictors[node.predictor]][0] += 1
                found[self.predictors[node.predictor]][1] += node.gain
        return [(p, count, gain) for p, (count, gain) in found.items()]


def _value_sums(table: np.ndarray, tree: RegressionTree, first: int, ranges: Sequence[Sequence[float]]) -> Iterator[pa.RecordBatch]:
    """Rows and summed target deviations per node from number ``first`` on, predictor and value."""
    node = tree.leaves_of(table[:-1])
    table, node = table[:, node >= first], node[node >= first]
    for predictor, values in enumerate(table[:-1]):
        # values are told apart by hash: most repeat in very many rows, and sorting all rows takes several times as long
        known = pa.array(values).dictionary_encode()
        pairs = pa.array(known.indices.to_numpy().astype(np.int64) * len(tree.nodes) + node).dictionary_encode()
        place, own = np.divmod(pairs.dictionary.to_numpy(), len(tree.nodes))
        if len(own):
            value, rows = known.dictionary.to_numpy()[place], pairs.indices.to_numpy()
            yield pa.RecordBatch.from_pydict({
                "node": own.astype(np.int32),
                "predictor": np.full(len(own), predictor, np.int32),
                "range": np.searchsorted(ranges[predictor], value).astype(np.int32),
                "value": value,
                "n": np.bincount(rows),
                "s": np.bincount(rows, weights=table[-1]),
            })


def _best_cuts(rows: DataFrame, tree: RegressionTree, first: int, target: str, min_rows: int, ranges: list[list[float]]) -> list:
    """The cut with the largest gain for every node from number ``first`` on, where one is allowed."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(np.array([column.to_numpy(zero_copy_only=False) for column in batch.columns]))
            size += batch.num_rows
            if size >= ROWS_PER_SUM:
                yield from _value_sums(np.hstack(held), tree, first, ranges)
                held, size = [], 0
        if size:
            yield from _value_sums(np.hstack(held), tree, first, ranges)

    keys = ["node", "predictor", "range"]
    deviation = (F.col(target) - F.lit(tree.centre)).cast("double").alias("y")
    numbers = rows.select(*[F.col(p).cast("double").alias(f"p{k}") for k, p in enumerate(tree.predictors)], deviation)
    values = (
        numbers.mapInArrow(add_up, "node int, predictor int, range int, value double, n long, s double")
        .groupBy(*keys, "value")
        .agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
    )
    # two steps below start from these sums, and the rows are to be read once
    values = stored(values, "value-sums")
    whole = Window.partitionBy("node", "predictor")
    so_far, own = whole.orderBy("range"), Window.partitionBy(*keys).orderBy("value")
    sums = values.groupBy(*keys).agg(F.sum("n").alias("rn"), F.sum("s").alias("rs"))
    before = sums.select(
        *keys,
        (F.sum("rn").over(so_far) - F.col("rn")).alias("bn"),
        (F.sum("rs").over(so_far) - F.col("rs")).alias("bs"),
        F.sum("rn").over(whole).alias("all_n"),
        F.sum("rs").over(whole).alias("all_s"),
    )
    cuts = values.select(
        *keys, "value", F.sum("n").over(own).alias("n"), F.sum("s").over(own).alias("s")
    ).join(before, keys).select(
        "node", "predictor", "value", (F.col("bn") + F.col("n")).alias("n"), (F.col("bs") + F.col("s")).alias("s"), "all_n", "all_s"
    )
    rest = F.col("all_n") - F.col("n")
    apart = F.col("s") / F.col("n") - (F.col("all_s") - F.col("s")) / rest
    cuts = cuts.where((F.col("n") >= min_rows) & (rest >= min_rows)).withColumn("gain", F.col("n") * rest / F.col("all_n") * apart * apart)
    best = F.max(F.struct("gain", -F.col("predictor"), -F.col("value"), "n", "s"))
    found = cuts.groupBy("node").agg(best.alias("cut")).collect()
    discard(values)
    return found


def grow(rows: DataFrame, predictors: Sequence[str], target: str, min_rows: int = 7, min_gain: float = MIN_GAIN) -> RegressionTree:
    """Grow a tree for ``target`` on ``rows``, which are read once per level: pass stored rows.

    Every leaf keeps ``min_rows`` rows, and every cut removes at least ``min_gain`` of the root's
    squared error. Of equal gains the first predictor, then the lowest threshold, wins. Nulls
    are not allowed. Without rows, or with a constant target, the tree is its root.
    """
    total = rows.agg(F.count("*"), F.avg(target), F.var_pop(target), F.min(target), F.max(target)).first()
    n, centre = total[0], total[1] or 0.0
    error = n * total[2] if n and total[3] < total[4] else 0.0
    tree = RegressionTree(predictors, [Node(n, 0.0)], centre, error)
    if not error:
        return tree
    pieces = n // ROWS_PER_RANGE
    shares = [k / (pieces + 1) for k in range(1, pieces + 1)]
    ranges = rows.agg(*[F.percentile_approx(F.col(p).cast("double"), shares) for p in predictors]).first() if shares else [[]] * len(predictors)
    ranges = [sorted(set(r)) for r in ranges]
    first = 0
    while first < len(tree.nodes):
        level, first = first, len(tree.nodes)
        for node, (gain, predictor, value, n_left, s_left) in sorted(_best_cuts(rows, tree, level, target, min_rows, ranges)):
            if gain >= min_gain * error:
                cut = tree.nodes[node]
                cut.predictor, cut.threshold, cut.gain, cut.left = -predictor, -value, gain, len(tree.nodes)
                tree.nodes += [Node(n_left, s_left), Node(cut.n - n_left, cut.total - s_left)]
    return tree

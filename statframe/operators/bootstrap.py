"""Bootstrap figures in one pass: how much would a result change with other rows of the same kind?

Every key is drawn a Poisson(1) number of times per round, which stands for drawing with
replacement when there are many keys. Draws come from hashes, never from a running generator:
a rerun, another row order or a retried task gives the same figures.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 1000

_CHANCES = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(20)])
"""Chance of at most 0, 1, 2, ... draws of one key."""


def redrawn_counts(rows: DataFrame, key: str, group: str, counts: Sequence[str], rounds: int = ROUNDS) -> DataFrame:
    """Sums of whole-number ``counts`` per ``group`` in every round of redrawing ``key``.

    All rows of a key are drawn together. Keys whose rows are alike are drawn in one go: of m
    such keys, a round holds a Poisson(m) number. So the work of drawing grows with the number of
    different kinds of keys, not with the rows. Returns ``round``, ``group`` and ``counts``; a group
    without rows in a round is left out.
    """
    each = rows.groupBy(key, group).agg(F.count("*").alias("_rows"), *[F.sum(c).alias(c) for c in counts])
    kinds = (
        each.groupBy(key).agg(F.sort_array(F.collect_list(F.struct(group, "_rows", *counts))).alias("kind"))
        .groupBy("kind").agg(F.count("*").alias("n"))
        .withColumn("seed", F.xxhash64("kind"))
    )

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for kind in batches:
            times = [np.random.default_rng(seed % 2**63).poisson(n, rounds).tolist() for seed, n in zip(kind["seed"], kind["n"])]
            yield pd.DataFrame({"seed": kind["seed"], "times": times})

    times = kinds.select("seed", "n").mapInPandas(draw, "seed bigint, times array<bigint>")
    drawn = kinds.join(times, "seed").select("kind", F.posexplode("times").alias("round", "times")).where("times > 0")
    return drawn.select("round", "times", F.inline("kind")).groupBy("round", group).agg(
        *[F.sum(F.col(c) * F.col("times")).alias(c) for c in ("_rows", *counts)]
    ).drop("_rows")


def redrawn_lines(rows: DataFrame, x: str, y: str, key: Sequence[str], rounds: int = ROUNDS) -> DataFrame:
    """Least-squares line of ``y`` on ``x`` in every round: ``round``, ``slope``, ``intercept``.

    Rows with an equal ``key`` are drawn together. Each task adds up five weighted sums per round
    with NumPy. Rounds whose rows all share one ``x`` have no line and are left out.
    """
    centre = rows.agg(F.avg(x), F.avg(y)).first()
    mx, my = (float(c or 0.0) for c in centre)
    names = ["w", "wx", "wy", "wxx", "wxy"]

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((rounds, 5))
        steps = np.arange(1, rounds + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        for part in batches:
            for at in range(0, len(part), 1000):
                own = part.iloc[at : at + 1000]
                mixed = own["h"].to_numpy().view(np.uint64) + steps[:, None]
                for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
                    mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
                times = np.searchsorted(_CHANCES, (mixed >> np.uint64(11)) / 2.0**53, "right").astype(float)
                a, b = own["x"].to_numpy() - mx, own["y"].to_numpy() - my
                total += times @ np.column_stack([np.ones(len(own)), a, b, a * a, a * b])
        yield pd.DataFrame(total, columns=names).assign(round=np.arange(rounds))

    given = rows.select(F.xxhash64(*key).alias("h"), F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")).dropna()
    total = given.mapInPandas(sums, "w double, wx double, wy double, wxx double, wxy double, round int")
    total = total.groupBy("round").agg(*[F.sum(n).alias(n) for n in names])
    spread = F.col("wxx") - F.col("wx") ** 2 / F.col("w")
    slope = (F.col("wxy") - F.col("wx") * F.col("wy") / F.col("w")) / spread
    lines = total.where((F.col("w") > 0) & (spread > 1e-12 * F.col("wxx"))).withColumn("slope", slope)
    rise = (F.col("wy") - F.col("slope") * F.col("wx")) / F.col("w")
    return lines.select("round", "slope", (my + rise - F.col("slope") * mx).alias("intercept"))

"""Reproducible train/test splits keyed by a hash of the row key.

Both splits depend only on (seed, key), never on partitioning, row order or task
retries, so a lost executor that recomputes a partition gets the same sides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statframe.functions.hashing import hash_uniform
from statframe.operators.clean import BROADCAST_LEVELS
from statframe.session import stored

# Rows per hash bucket targeted by the exact split: only the bucket that holds the cut
# is ranked row by row, so this bounds the work of that one task.
ROWS_PER_BUCKET = 200_000


def threshold_split(df: DataFrame, key: str, seed: int = 1234, test_below: float = 0.33) -> DataFrame:
    """Add ``u`` and ``side``: 'train' when ``u >= test_below``, else 'test'. No shuffle."""
    u = hash_uniform(key, seed)
    return df.withColumn("u", u).withColumn(
        "side", F.when(F.col("u") >= F.lit(test_below), "train").otherwise("test")
    )


def two_thirds(m: Column) -> Column:
    """floor(2m/3) rows train."""
    return F.floor(m * 2 / 3)


def test_share(share_tenths: int):
    """Train count when ``ceil(share·m)`` rows, share in tenths, go to test."""

    def rule(m: Column) -> Column:
        return m - F.floor((m * share_tenths + 9) / 10)

    return rule


def exact_split(
    df: DataFrame,
    key: str,
    seed: int = 1234,
    train_count=two_thirds,
    by: Sequence[str] = (),
) -> DataFrame:
    """Split the distinct keys (per ``by`` group) into an exact number of train keys.

    Keys are ranked by ``(u, key)`` with ``u = hash_uniform(key, seed)``; the first
    ``train_count(m)`` of the m keys of a group are 'train'. Every input row gets its
    key's side, so repeated keys go together.

    The rank is never computed over the whole table: keys are counted per hash bucket,
    the running count over the (few) buckets finds the one bucket holding the cut, and
    only that bucket's keys are ranked row by row. Returns ``df`` with ``u`` and
    ``side``.
    """
    by = list(by)
    u = hash_uniform(key, seed)
    keys = stored(df.select(*by, key).distinct().withColumn("u", u), "split-keys")
    # Number of buckets grows with the data so the ranked bucket stays bounded.
    groups, largest = keys.groupBy(*by).count().agg(F.count("*"), F.coalesce(F.max("count"), F.lit(0))).first()
    buckets = max(1, -(-largest // ROWS_PER_BUCKET))
    keys = keys.withColumn("_b", F.least(F.floor(F.col("u") * buckets), F.lit(buckets - 1)))
    counts = keys.groupBy(*by, "_b").agg(F.count(F.lit(1)).alias("_c"))
    grp = Window.partitionBy(*by) if by else Window.partitionBy()
    counts = (
        counts.withColumn("_cum", F.sum("_c").over(grp.orderBy("_b")))
        .withColumn("_m", F.sum("_c").over(grp))
        .withColumn("_k", train_count(F.col("_m")).cast("long"))
    )
    cut = counts.where((F.col("_cum") - F.col("_c") < F.col("_k")) & (F.col("_cum") >= F.col("_k")))
    cut = cut.select(*by, "_b", (F.col("_k") - (F.col("_cum") - F.col("_c"))).alias("_need"))
    ranked = keys.join(cut, [*by, "_b"]).withColumn(
        "_rn", F.row_number().over(Window.partitionBy(*by, "_b").orderBy("u", key))
    )
    thresholds = ranked.where(F.col("_rn") == F.col("_need")).select(
        *by, F.struct(F.col("u"), F.col(key)).alias("_t")
    )
    out = df.withColumn("u", u)
    if by:
        # one row per group: sent to every task if it fits there, so that large groups need not come together
        out = out.join(F.broadcast(thresholds) if groups <= BROADCAST_LEVELS else thresholds, by, "left")
    else:
        out = out.crossJoin(F.broadcast(thresholds.agg(F.max("_t").alias("_t"))))
    return out.withColumn(
        "side",
        F.when(
            F.col("_t").isNotNull() & (F.struct(F.col("u"), F.col(key)) <= F.col("_t")), "train"
        ).otherwise("test"),
    ).drop("_t")

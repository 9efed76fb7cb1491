"""Seeded, partition-independent pseudo-random numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_uniform(key: Column | str, seed: int) -> Column:
    """A number in [0, 1) drawn from ``md5('<seed>:<key>')``.

    The first eight hex digits are read as an unsigned 32-bit number and divided by
    2^32. Unlike ``rand(seed)`` the value depends only on the key, so a split made from
    it does not change with partitioning, row order or retries of lost tasks.
    """
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)

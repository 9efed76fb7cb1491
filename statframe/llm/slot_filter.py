"""A filter of fixed size that tells tasks which rows later joins can need."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SLOTS = 1 << 26
_PART = 1 << 15


def slot_filter(values: DataFrame) -> np.ndarray:
    """Bits for the values of a one-column table of longs: 8 MB, however many there are.

    Values that share a slot pass together, so whatever passes still needs a join. Executors
    set the bits; the driver only puts their at most 2,048 parts next to each other.
    """
    slot = F.col(values.columns[0]).bitwiseAND(F.lit(_SLOTS - 1))
    parts = (
        values.groupBy(F.shiftright(slot, 15).alias("part"))
        .agg(F.bitmap_construct_agg(F.pmod(slot, F.lit(_PART))).alias("bits"))
        .toArrow()
    )
    held = np.zeros((_SLOTS // _PART, _PART // 8), np.uint8)
    for part, bits in zip(parts.column("part").to_pylist(), parts.column("bits").to_pylist()):
        held[part] = np.frombuffer(bits, np.uint8)
    return held.ravel()


def passing(held: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which of the 64-bit values have their slot set."""
    slot = values.astype(np.uint64) & np.uint64(_SLOTS - 1)
    return (held[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1).astype(bool)

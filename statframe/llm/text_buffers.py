"""Words and hashes of whole text columns, computed on Arrow buffers with NumPy.

Tasks receive Arrow batches; a string column already lies in memory as one run of UTF-8
bytes with row offsets, so words and their hashes come from a few passes over that run
and no Python string is made per word.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 21
"""Bytes of text worked on at once: bounds a task's memory whatever the batch size."""

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

SPACED_WORDS = np.ones(256, dtype=bool)
"""Bytes of words that end at a space, tab, line feed, vertical tab, form feed or return."""
SPACED_WORDS[[9, 10, 11, 12, 13, 32]] = False

LETTER_WORDS = np.zeros(256, dtype=bool)
"""Bytes of words made of digits, lower-case letters and everything beyond ASCII."""
LETTER_WORDS[48:58] = LETTER_WORDS[97:123] = LETTER_WORDS[128:] = True

_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(20_231).integers(1, 2**63, 256, dtype=np.uint64)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(direction: str, size: int) -> np.ndarray:
    """Powers 0, 1, 2, ... of the hash base, or of its inverse, modulo 2**64."""
    known = _powers[direction]
    if len(known) < size:
        step = _BASE if direction == "up" else pow(_BASE, -1, 2**64)
        known = np.ones(max(size, SLICE_BYTES + 1), np.uint64)
        done = 1
        while done < len(known):
            more = min(done, len(known) - done)
            known[done : done + more] = known[:more] * np.uint64(pow(step, done, 2**64))
            done += more
        _powers[direction] = known
    return known[:size]


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that any of their bits can serve as a hash."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def lower(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z lower-cased and all others unchanged."""
    return _LOWER[data]


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Running polynomial hash of the bytes: ``span_hashes`` reads any span's hash from it."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _power("up", len(data)), out=out[1:])
    return out


def running_hash(values: np.ndarray) -> np.ndarray:
    """As ``prefix_sums``, over any 64-bit values, such as the hashes of words."""
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power("up", len(values)), out=out[1:])
    return out


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Equal for spans of equal bytes, wherever they start."""
    raw = (sums[ends] - sums[starts]) * _power("down", len(sums))[starts]
    return mix(raw + (ends - starts).astype(np.uint64))


def release_memory() -> None:
    """Give freed memory back to the system.

    Spark keeps its Python workers for later tasks, and a worker would hold on to the most that
    any task took, beside the memory of the executor's joins and sorts.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (trim := getattr(ctypes.CDLL(None), "malloc_trim", None)):
        trim(0)


def text_slices(
    batches: Iterable[pa.RecordBatch], column: str, size: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches into runs of whole rows with about ``size`` bytes of text in ``column``.

    Yields the rows, their texts' bytes and the offset of each text, one more than there
    are rows. A null text counts as empty. A text longer than ``size`` has a run of its own.
    Memory that the work on them has freed is released after the last one.
    """
    for batch in batches:
        texts = pc.cast(pc.fill_null(batch.column(column), ""), pa.large_string())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        at = 0
        while at < len(texts):
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
            to = min(to, len(texts))
            first = offsets[at]
            yield batch.slice(at, to - at), data[first : offsets[to]], offsets[at : to + 1] - first
            at = to
    release_memory()


def words(
    data: np.ndarray, offsets: np.ndarray, letters: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of each text as maximal runs of ``letters``.

    Returns start and end of every word in ``data`` and, per text, the index of its first
    word (one more entry than there are texts). Words never cross texts.
    """
    inside = letters[data]
    if not len(inside):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(offsets), np.int64)
    edge = np.zeros(len(inside) + 1, bool)
    edge[offsets] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | edge[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    starts = np.flatnonzero(starts)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)

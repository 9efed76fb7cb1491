"""Stretches of text that repeat themselves word for word, found and collapsed."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statframe.llm.recompression import Grammar
from statframe.llm.text_buffers import SPACED_WORDS, prefix_sums, span_hashes, text_slices, words

SHORTEST = 12
"""Words of the shortest run."""

_GRID = 1 << 20


def _grid(count: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places 0, q, 2q, ... with their period q, for every q that fits twice into ``count`` words.

    Every run of period q has such a place among its first q words. They are some
    count * ln(count) places in all, given in pieces of bounded size.
    """
    low = 1
    while low <= count // 2:
        high = min(count // 2, low + max(0, _GRID * low // count)) + 1
        periods = np.arange(low, high)
        sizes = (count - 1) // periods
        period = np.repeat(periods, sizes)
        step = np.arange(len(period)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        yield step * period, period
        low = high


def _candidates(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Grid places of one text that a run can hold.

    A run of 12 words or more agrees with itself, one period on, for at least six words in a row
    around the place: the place itself and either two more after it or three before it.
    """
    found = []
    padded = np.concatenate([np.zeros(3, np.uint64), hashes, np.zeros(3, np.uint64)])
    last = len(padded) - 1
    for place, period in _grid(len(hashes)):
        hit = np.flatnonzero(hashes[place] == hashes[place + period])
        place, period = place[hit], period[hit]
        agree = lambda by: padded[place + 3 + by] == padded[np.minimum(place + period + 3 + by, last)]
        hit = (agree(1) & agree(2)) | (agree(-1) & agree(-2) & agree(-3))
        found.append((place[hit], period[hit]))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(part) for part in zip(*found))


def runs_of(texts: list[np.ndarray], shortest: int = SHORTEST) -> list[np.ndarray]:
    """Start, length and smallest period of every run in each text, given as word hashes.

    A run lasts at least two periods and ``shortest`` words (no fewer than 12), and no
    neighbouring word goes on with its period. How far each candidate goes on, forwards and
    backwards, comes from the grammars of all texts with candidates and of their mirror image.
    """
    none = np.zeros((0, 3), np.int64)
    found = {i: c for i, c in enumerate(map(_candidates, texts)) if len(c[0])}
    if not found:
        return [none] * len(texts)
    sizes = np.array([len(texts[i]) + 1 for i in found])
    offsets = np.cumsum(sizes) - sizes + 1
    ids = np.unique(np.concatenate([texts[i] for i in found]), return_inverse=True)[1]
    # a symbol of its own before each text and after the last: nothing goes on beyond a text
    symbols = np.full(sizes.sum() + 1, -1)
    symbols[np.delete(np.arange(len(symbols)), np.append(offsets - 1, len(symbols) - 1))] = ids
    walls = np.flatnonzero(symbols < 0)
    symbols[walls] = ids.max() + 1 + np.arange(len(walls))
    owner = np.repeat(np.arange(len(found)), [len(c[0]) for c in found.values()])
    place, period = (np.concatenate([c[k] for c in found.values()]) for k in (0, 1))
    at = place + offsets[owner]
    after = Grammar(symbols).extensions(at, at + period)
    back = len(symbols) - at
    before = Grammar(symbols[::-1].copy()).extensions(back, back - period)
    start, length = place - before, before + after + period
    long = length >= np.maximum(shortest, 2 * period)
    rows = np.stack([owner, start, length, period], axis=1)[long]
    # several places of one run and multiples of its period give the same stretch: the least period counts
    rows = rows[np.lexsort(rows.T[::-1])]
    first = np.ones(len(rows), bool)
    first[1:] = (rows[1:, :3] != rows[:-1, :3]).any(axis=1)
    rows = rows[first]
    rows = rows[np.lexsort((rows[:, 3], rows[:, 1], rows[:, 0]))]
    edges = np.searchsorted(rows[:, 0], np.arange(len(found) + 1))
    out = [none] * len(texts)
    for k, i in enumerate(found):
        out[i] = rows[edges[k] : edges[k + 1], 1:]
    return out


def _search(batches: Iterator[pa.RecordBatch], shortest: int) -> Iterator[pa.RecordBatch]:
    fields = ["start", "length", "period"]
    for rows, data, offsets in text_slices(batches, "text"):
        starts, ends, first = words(data, offsets, SPACED_WORDS)
        hashes = span_hashes(prefix_sums(data), starts, ends)
        runs = runs_of([hashes[a:b] for a, b in zip(first[:-1], first[1:])], shortest)
        raw, texts = data.tobytes(), []
        for at, to, own in zip(first[:-1], first[1:], runs):
            edges = np.zeros(to - at + 1, np.int64)
            np.add.at(edges, own[:, 0] + own[:, 2], 1)
            np.add.at(edges, own[:, 0] + own[:, 1], -1)
            kept = np.flatnonzero(np.cumsum(edges[:-1]) == 0) + at
            texts.append(b" ".join([raw[a:b] for a, b in zip(starts[kept].tolist(), ends[kept].tolist())]).decode())
        together = np.concatenate(runs)
        edges = np.concatenate([[0], np.cumsum([len(r) for r in runs])]).astype(np.int32)
        structs = pa.StructArray.from_arrays([pa.array(together[:, k]) for k in range(3)], fields)
        yield pa.RecordBatch.from_arrays(
            [rows.column("doc_id"), pa.array(np.diff(first)), pa.ListArray.from_arrays(edges, structs), pa.array(texts, pa.string())],
            ["doc_id", "n_words", "runs", "collapsed"],
        )


def collapse_runs(documents: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """Find every stretch of words that repeats with a fixed period, and keep its first period only.

    Words are runs without ASCII white space. A run is at least ``shortest`` words (12 or more) and
    two periods long; its period is the smallest that fits, and it is extended as far as that holds.
    Returns ``doc_id``, ``n_words``, ``runs`` (start, length and period in words, by start, then
    period) and ``collapsed``: the words outside runs and in the first period of a run, joined by
    a space; a word that another run repeats goes.

    Null, empty and short texts have no runs; null and empty ones collapse to an empty text. Each
    row is treated by itself, whatever its doc_id, and repeated rows give repeated results. There
    is no shuffle: a task holds about two million bytes of text at once, or one longer text. Words
    are compared by 64-bit hashes within such a piece. Other columns are ignored.
    """
    schema = "doc_id bigint, n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(lambda batches: _search(batches, shortest), schema)

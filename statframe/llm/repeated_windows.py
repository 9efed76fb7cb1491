"""Word windows that occur more than once: a count-min sketch first, exact groups after."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statframe.llm.slot_filter import passing, slot_filter
from statframe.llm.text_buffers import SPACED_WORDS, mix, prefix_sums, running_hash, span_hashes, text_slices, words
from statframe.session import stored

WINDOW = 35

ROWS = 2
"""Rows of the sketch; a count is the least of one cell in each."""

_CELLS = 1 << 25
_PLACE = np.uint64((1 << 28) - 1)
_OTHER_BYTES = np.random.default_rng(77).permutation(256).astype(np.uint8)


def _anchors(grams: np.ndarray, reach: int) -> np.ndarray:
    """Per window, the place of the gram with the least hash among its first ``reach`` ones.

    Equal windows choose the same gram, and neighbouring windows mostly share theirs.
    """
    least = (mix(grams) & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
    size = 1
    while 2 * size <= reach:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    rest = reach - size
    return ((np.minimum(least[: len(least) - rest], least[rest:]) if rest else least) & _PLACE).astype(np.int64)


class _Slice:
    """Words of some rows and their windows, in pieces: neighbouring windows with one anchor."""

    def __init__(self, rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray, width: int):
        self.rows, self.data, self.width = rows, data, width
        self.starts, self.ends, self.first = words(data, offsets, SPACED_WORDS)
        self.sums = running_hash(span_hashes(prefix_sums(data), self.starts, self.ends))
        gram = (width + 1) // 2
        at = np.arange(max(0, len(self.starts) - gram + 1))
        left = np.repeat(self.first[1:], np.diff(self.first)) - np.arange(len(self.starts))
        places = np.flatnonzero(left >= width)
        anchors = _anchors(span_hashes(self.sums, at, at + gram), width - gram + 1)[places] if len(places) else places
        new = np.ones(len(places), bool)
        new[1:] = (anchors[1:] != anchors[:-1]) | (places[1:] != places[:-1] + 1)
        self.begin = places[new]
        self.size = np.diff(np.append(np.flatnonzero(new), len(places)))
        self.gram = span_hashes(self.sums, anchors[new], anchors[new] + gram)

    def keep(self, chosen: np.ndarray) -> None:
        self.begin, self.size, self.gram = self.begin[chosen], self.size[chosen], self.gram[chosen]

    def hashes(self, begin: np.ndarray, size: np.ndarray | int) -> list[np.ndarray]:
        """Two independent hashes of the words that ``size`` windows from ``begin`` on cover."""
        if not hasattr(self, "others"):
            self.others = running_hash(span_hashes(prefix_sums(_OTHER_BYTES[self.data]), self.starts, self.ends))
        return [span_hashes(sums, begin, begin + size + self.width - 1).view(np.int64) for sums in (self.sums, self.others)]

    def spots(self, begin: np.ndarray) -> tuple[pa.Array, np.ndarray]:
        """Document of each window, and its text's checksum with the window's number in the text."""
        row = np.searchsorted(self.first, begin, "right") - 1
        spot = (self.rows.column("sum").to_numpy()[row] << 32) | (begin - self.first[row])
        return self.rows.column("doc_id").take(pa.array(row)), spot


def _ids(documents: pa.Array, spots: np.ndarray) -> np.ndarray:
    owner = documents.fill_null(np.iinfo(np.int64).min).to_numpy().view(np.uint64)
    return mix(mix(owner) + spots.view(np.uint64)).view(np.int64)


def _cells(grams: np.ndarray) -> np.ndarray:
    """The cell of every gram in each row of the sketch."""
    rows = [mix(grams + np.uint64(row * 0x632BE59BD9B4E019 % 2**64)) % np.uint64(_CELLS) + np.uint64(row * _CELLS) for row in range(ROWS)]
    return np.stack(rows).astype(np.int64)


def _sketch(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for rows in text_slices(batches, "text"):
        cells, counts = np.unique(_cells(_Slice(*rows, width).gram), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(counts)], ["cell", "n"])


def _frequent(batches: Iterator[pa.RecordBatch], width: int, held: np.ndarray) -> Iterator[_Slice]:
    for rows in text_slices(batches, "text"):
        part = _Slice(*rows, width)
        part.keep(np.all([passing(held, cells) for cells in _cells(part.gram)], axis=0))
        if len(part.begin):
            yield part


def _pieces(batches: Iterator[pa.RecordBatch], width: int, held: np.ndarray) -> Iterator[pa.RecordBatch]:
    for part in _frequent(batches, width, held):
        documents, spots = part.spots(part.begin)
        columns = [part.gram.view(np.int64), *part.hashes(part.begin, part.size), _ids(documents, spots), documents, spots, part.size]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["gram", "a", "b", "id", "doc_id", "spot", "size"])


def _single_windows(
    batches: Iterator[pa.RecordBatch], width: int, held: np.ndarray, chosen: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for part in _frequent(batches, width, held):
        part.keep(passing(chosen, _ids(*part.spots(part.begin))))
        piece = np.repeat(np.arange(len(part.begin)), part.size)
        begin = part.begin[piece] + np.arange(len(piece)) - (np.cumsum(part.size) - part.size)[piece]
        columns = [*part.hashes(begin, 1), part.hashes(part.begin, part.size)[0][piece], *part.spots(begin)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["a", "b", "piece", "doc_id", "spot"])


def _cut(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in text_slices(batches, "text"):
        starts, ends, first = words(data, offsets, SPACED_WORDS)
        lists = rows.column("found")
        found = lists.flatten().to_numpy()
        begin = (found >> 32) + np.repeat(first[:-1], lists.value_lengths().fill_null(0).to_numpy())
        edges = np.zeros(len(starts) + 1, np.int64)
        np.add.at(edges, begin, 1)
        np.add.at(edges, begin + (found & 0xFFFFFFFF) + width - 1, -1)
        kept = np.cumsum(edges[:-1]) == 0
        raw, texts = data.tobytes(), []
        for at, to in zip(first[:-1], first[1:]):
            own = np.flatnonzero(kept[at:to]) + at
            texts.append(b" ".join([raw[a:b] for a, b in zip(starts[own].tolist(), ends[own].tolist())]).decode())
        counts = np.diff(first)
        removed = counts - np.diff(np.concatenate([[0], np.cumsum(kept)])[first])
        yield pa.RecordBatch.from_arrays(
            [rows.column("doc_id"), pa.array(counts), pa.array(removed), pa.array(texts, pa.string())],
            ["doc_id", "n_words", "n_removed", "kept"],
        )


def drop_repeated_windows(documents: DataFrame, width: int = WINDOW) -> DataFrame:
    """Take out every word that lies in a run of ``width`` words found in more than one place.

    Words are runs without ASCII white space, compared as they are. All places of a repeated
    window lose it, the first one too; windows are judged on the input and never cross texts.

    First a count-min sketch: every window stands in it by one gram of half its length, chosen by
    least hash, so equal windows always count for the same cells. Tasks add up their counts per
    cell, and Spark merges them. A cell can hold other grams too, so counts are never too low, and
    a window below two has no equal. The sketch takes 8 MB whatever the input; a full one lets more
    windows through to the exact step and changes no result.

    The exact step groups what is left by 128-bit hashes of the words. Neighbouring windows with
    one gram form a piece. Equal pieces are equal windows throughout, so long copies need one row
    per piece. Only where pieces differ around the same gram are their windows grouped one by one,
    taking one piece of each kind.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the words left, joined by a space.
    Null, empty and short texts have no window and lose nothing. Rows that repeat both doc_id and
    text are one document, which does not repeat itself; rows with one doc_id and differing texts
    are documents of their own. Other columns are ignored.
    """
    documents = documents.select(F.col("doc_id").cast("long"), "text", F.crc32(F.coalesce("text", F.lit(""))).alias("sum"))
    counts = documents.select("text").mapInArrow(lambda batches: _sketch(batches, width), "cell bigint, n bigint")
    held = slot_filter(counts.groupBy("cell").agg(F.sum("n").alias("n")).where("n > 1").select("cell"))
    schema = "gram bigint, a bigint, b bigint, id bigint, doc_id bigint, spot bigint, size bigint"
    pieces = stored(documents.mapInArrow(lambda batches: _pieces(batches, width, held), schema), "pieces")
    kinds = stored(pieces.groupBy("gram", "a", "b").agg(F.min("id").alias("id"), F.max("id").alias("last")), "kinds-of-pieces")
    several = kinds.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1").select("gram")
    chosen = slot_filter(kinds.join(several, "gram", "left_semi").select("id"))
    schema = "a bigint, b bigint, piece bigint, doc_id bigint, spot bigint"
    windows = stored(documents.mapInArrow(lambda batches: _single_windows(batches, width, held, chosen), schema), "single-windows")
    shared = windows.groupBy("a", "b").agg(F.min("piece").alias("low"), F.max("piece").alias("high")).where("low != high")
    whole = pieces.join(kinds.where("id != last").select("a", "b"), ["a", "b"], "left_semi").select("doc_id", "spot", "size")
    single = windows.join(shared.select("a", "b"), ["a", "b"], "left_semi").select("doc_id", "spot", F.lit(1).cast("long").alias("size"))
    found = (
        whole.unionByName(single)
        .groupBy("doc_id", F.shiftrightunsigned("spot", 32).alias("sum"))
        .agg(F.collect_set(F.shiftleft("spot", 32).bitwiseOR(F.col("size"))).alias("found"))
    )
    same = documents["doc_id"].eqNullSafe(found["doc_id"]) & (documents["sum"] == found["sum"])
    marked = documents.join(found, same, "left").select(documents["doc_id"], "text", "found")
    return marked.mapInArrow(lambda batches: _cut(batches, width), "doc_id bigint, n_words bigint, n_removed bigint, kept string")

"""Language-model scores of documents by context-tree weighting over bytes.

A text is a row of bytes closed by an end mark, and every byte is eight binary decisions.
Each decision has a tree of contexts: none, the last byte, the last two, up to ``DEPTH``
bytes of the running text, white space included. Each node counts zeros and ones over the
corpus and gives a Krichevsky-Trofimov estimate; context-tree weighting mixes the estimates
of all depths.

The corpus is cut into slices. A slice sends each of its distinct grams (a byte with its
context) once, sorted and compressed; contexts that share their last two bytes are worked
on together, and the slice gets one score per gram back, in the same order.
"""

from __future__ import annotations

import itertools
import math
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statframe.llm.text_buffers import SPACED_WORDS, lower, prefix_sums, release_memory, span_hashes, text_slices, words
from statframe.session import stored

DEPTH = 7

_END = 255
"""A byte that UTF-8 never uses: closes a text and stands before its start."""
_SLICE = 1 << 25
_LEADS = np.arange(256, dtype=np.uint64) << np.uint64(56)
_WORDS = 1 << 16
"""Groups of words are numbered from here on, after those of the grams' last two bytes."""


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series after a shift by six, exact to about 1e-11."""
    shifted = x + 6
    product = x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5)
    series = 1 / (12 * shifted) - 1 / (360 * shifted**3) + 1 / (1260 * shifted**5)
    return (shifted - 0.5) * np.log(shifted) - shifted + 0.5 * math.log(2 * math.pi) + series - np.log(product)


def _log_block(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log of the Krichevsky-Trofimov probability of a row of so many zeros and ones."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0) - math.log(math.pi)


def grams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Each byte of the texts, end marks included, packed with its context into 64 bits.

    The last byte comes first, so contexts that end alike sort together; the byte to be
    told is the lowest. Contexts never cross texts.
    """
    gap = DEPTH + 1
    sizes = np.diff(offsets)
    spread = np.full(len(data) + gap * (len(sizes) + 1), _END, np.uint8)
    told = np.ones(len(spread), bool)
    told[:gap] = False
    ends = offsets[1:] + gap * np.arange(1, len(offsets))
    told[(ends[:, None] + np.arange(1, gap)).ravel()] = False
    text = told.copy()
    text[ends] = False
    spread[text] = data
    before = np.ndarray(len(spread) - gap, "<u8", spread, strides=(1,))
    return ((before & np.uint64(2**64 - 256)) | spread[gap:])[told[gap:]]


def _firsts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    new = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=new[1:])
    return np.flatnonzero(new)


def _merged(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct keys, their summed counts, and where each given key went."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = _firsts(keys)
    place = np.empty(len(keys), np.int64)
    place[order] = np.repeat(np.arange(len(first)), np.diff(first, append=len(keys)))
    return keys[first], np.add.reduceat(n[order], first) if len(n) else n, place


def _packed(values: np.ndarray, codec: str = "zstd") -> bytes:
    """Numbers as compressed bytes, equal places of all numbers side by side."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes, codec, asbytes=True)


def _unpacked(packed: bytes, kind: type, codec: str = "zstd") -> np.ndarray:
    size, width = int.from_bytes(packed[:8], "little"), np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(packed[8:], size * width, codec), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, size).T).view(kind).ravel()


def _steps(rising: np.ndarray) -> np.ndarray:
    return np.diff(rising, prepend=rising.dtype.type(0))


class _Tree:
    """Context trees of sorted distinct grams that share their last two context bytes."""

    def __init__(self, keys: np.ndarray, n: np.ndarray):
        self.levels, up = [], None
        for _ in range(DEPTH, 1, -1):
            shorter = keys >> np.uint64(16) << np.uint64(8) | keys & np.uint64(255)
            above, total, up = _merged(shorter, n)
            self.levels.append((keys, n, up))
            keys, n = above, total
        self.last = int(keys[0] >> np.uint64(8))

    def weigh(self, k: int) -> tuple[list[tuple], np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Nodes of bit ``k`` at every depth; then prefix, zeros, ones and weighted log of the uppermost."""
        found, weighted, below = [], None, None
        for keys, n, _ in self.levels:
            node = keys >> np.uint64(8 - k)
            first = _firsts(node)
            at = np.repeat(np.arange(len(first)), np.diff(first, append=len(node)))
            bit = (keys >> np.uint64(7 - k) & np.uint64(1)).astype(bool)
            total, ones = np.add.reduceat(n, first), np.add.reduceat(n * bit, first)
            own = _log_block(total - ones, ones)
            if below is None:
                ahead, weighted = np.full(len(own), np.inf), own
            else:
                children = np.bincount(at[below], weights=weighted, minlength=len(own))
                ahead, weighted = own - children, np.logaddexp(own, children) - math.log(2)
            found.append((at, bit, total, ones, ahead))
            below = self.levels[len(found) - 1][2][first]
        prefix = (1 << k) | (keys[first].astype(np.int64) & 255) >> (8 - k)
        return found, prefix, total - ones, ones, weighted

    def scores(self, top: np.ndarray) -> np.ndarray:
        """Log10 probability of every gram's byte; ``top`` holds what the upper two depths say."""
        out = np.zeros(len(self.levels[0][0]))
        for k in range(8):
            found, *_ = self.weigh(k)
            for depth in range(len(found) - 1, -1, -1):
                at, bit, total, ones, ahead = found[depth]
                if depth == len(found) - 1:
                    byte = self.levels[depth][0].astype(np.int64) & 255
                    state = top[:, bit.astype(int), self.last, (1 << k) | byte >> (8 - k)]
                else:
                    state = state[:, self.levels[depth][2]]
                state = _mix(state, np.where(bit, ones[at], (total - ones)[at]), total[at], ahead[at])
            out += np.log10(state[2])
        return out


def _mix(state: np.ndarray, count: np.ndarray, total: np.ndarray, ahead: np.ndarray) -> np.ndarray:
    """One context deeper: the chance settled so far, the share left open, and the chance if none is deeper.

    A context that training has not seen leaves the last chance as it is.
    """
    settled, left, chance = state
    own = (count + 0.5) / (total + 1)
    share = 1 / (1 + np.exp(-np.clip(ahead, -700, 700)))
    seen = total > 0
    return np.stack(
        [
            np.where(seen, settled + left * share * own, chance),
            np.where(seen, left * (1 - share), 0),
            np.where(seen, settled + left * own, chance),
        ]
    )


def _top(zeros: np.ndarray, ones: np.ndarray, below: np.ndarray) -> np.ndarray:
    """What no context and the last byte say of each bit, from sums by last byte and bit prefix."""
    own = _log_block(zeros, ones)
    weighted = np.logaddexp(own, below) - math.log(2)
    root = _log_block(zeros.sum(0), ones.sum(0)) - weighted.sum(0)
    sides = []
    for count in (zeros, ones):
        start = np.stack([np.zeros(256), np.ones(256), np.full(256, 0.5)])
        state = _mix(start, count.sum(0), (zeros + ones).sum(0), root)
        state = np.repeat(state[:, None], 256, axis=1)
        sides.append(_mix(state, count, zeros + ones, own - below))
    return np.stack(sides, axis=1)


def _slices(documents: DataFrame) -> DataFrame:
    """Documents packed into slices of about ``_SLICE`` bytes of lower-cased text, one row each.

    A slice is a list of chunks as small as ``text_slices`` makes them: later steps need many times
    the memory of the chunk they work on.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, size, learnt, chunks = TaskContext.get().partitionId() << 32, 0, 0, []

        def row() -> pa.RecordBatch:
            values = [pa.array([number]), pa.array([learnt]), pa.array([chunks], pa.list_(pa.binary()))]
            return pa.RecordBatch.from_arrays(values, ["slice", "learnt", "chunks"])

        for rows, data, offsets in text_slices(batches, "text"):
            texts = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(rows), [None, pa.py_buffer(offsets.copy()), pa.py_buffer(lower(data))]
            )
            chunk = pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("learn"), texts], ["doc_id", "learn", "text"])
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, chunk.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
                writer.write_batch(chunk)
            chunks.append(sink.getvalue().to_pybytes())
            learnt += rows.column("learn").true_count
            size += len(data)
            if size >= _SLICE:
                yield row()
                number, size, learnt, chunks = number + 1, 0, 0, []
        if chunks:
            yield row()

    return documents.mapInArrow(pack, "slice bigint, learnt bigint, chunks array<binary>")


def _opened(chunk: bytes) -> tuple[pa.RecordBatch, np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """A chunk's rows and text offsets; then its grams and its words' hashes, each with their number per text."""
    rows = pa.ipc.open_stream(chunk).read_next_batch()
    _, offsets, data = rows.column("text").buffers()
    offsets = np.frombuffer(offsets, np.int64)[: len(rows) + 1]
    data = np.frombuffer(data, np.uint8)[: offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    starts, ends, first = words(data, offsets, SPACED_WORDS)
    hashes = span_hashes(prefix_sums(data), starts, ends)
    return rows, offsets, [(grams(data, offsets), np.diff(offsets) + 1), (hashes, np.diff(first))]


def _groups(keys: np.ndarray, kind: int) -> tuple[np.ndarray, np.ndarray]:
    """Number and start of each group in sorted keys: by two context bytes, or by ten bits of a word's hash."""
    group = keys >> np.uint64(54 if kind else 48)
    first = _firsts(group)
    return group[first].astype(np.int64) + kind * _WORDS, first


def _pieces(slices: DataFrame) -> DataFrame:
    """Distinct grams and words of every slice by group, with how often training texts hold them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, chunks in ((r["slice"], r["chunks"]) for b in batches for i in range(len(b)) for r in b.slice(i, 1).to_pylist()):
            found = defaultdict(list), defaultdict(list)
            for chunk in chunks:
                rows, _, kinds = _opened(chunk)
                learn = rows.column("learn").to_numpy(zero_copy_only=False)
                for kind, (keys, sizes) in enumerate(kinds):
                    picked = np.repeat(learn, sizes)
                    for part, weight in ((keys[picked], 1), (keys[~picked], 0)):
                        part.sort()
                        first = _firsts(part) if len(part) else np.zeros(0, np.int64)
                        n = (np.diff(first, append=len(part)) * weight).astype(np.int32)
                        part = part[first]
                        # kept compressed: the grams of all chunks take several times the memory of their texts
                        edges = [*np.searchsorted(part, _LEADS).tolist(), len(n)]
                        for lead, (a, b) in enumerate(itertools.pairwise(edges)):
                            if a < b:
                                found[kind][lead].append((_packed(_steps(part[a:b]), "lz4"), _packed(n[a:b], "lz4")))
            # merged by first byte, so that little is copied at a time
            for kind, lead in itertools.product((0, 1), range(256)):
                if not (parts := found[kind].pop(lead, None)):
                    continue
                keys = np.concatenate([np.cumsum(_unpacked(x, np.uint64, "lz4"), dtype=np.uint64) for x, _ in parts])
                keys, n, _ = _merged(keys, np.concatenate([_unpacked(x, np.int32, "lz4") for _, x in parts]))
                n = n.astype(np.int64)
                group, first = _groups(keys, kind)
                edges = [*first.tolist(), len(keys)]
                parts = [(_packed(_steps(keys[a:b])), _packed(n[a:b])) for a, b in zip(edges, edges[1:])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(group), pa.array([number] * len(group)), *(pa.array(x, pa.binary()) for x in zip(*parts))],
                    ["group", "slice", "keys", "n"],
                )
        release_memory()

    return slices.mapInArrow(count, "group bigint, slice bigint, keys binary, n binary")


def _gathered(pieces: DataFrame) -> DataFrame:
    """One row per group: keys and counts of the whole corpus, and which of them each slice holds.

    ``nodes`` has the sums that the upper two depths of the context trees need.
    """

    def gather(table: pa.Table) -> pa.Table:
        parts = [np.cumsum(_unpacked(x.as_py(), np.uint64), dtype=np.uint64) for x in table["keys"]]
        keys, n, place = _merged(np.concatenate(parts), np.concatenate([_unpacked(x.as_py(), np.int64) for x in table["n"]]))
        edges = np.cumsum([0, *map(len, parts)])
        group = table["group"][0].as_py()
        nodes = []
        if group < _WORDS:
            tree = _Tree(keys, n)
            for k in range(8):
                _, prefix, zeros, ones, weighted = tree.weigh(k)
                nodes += zip(((group >> 8 << 8) | prefix).tolist(), zeros.tolist(), ones.tolist(), weighted.tolist())
        row = {
            "group": group,
            "keys": _packed(_steps(keys)),
            "n": _packed(n),
            "total": int(n.sum()),
            "known": int((n > 0).sum()),
            "slices": table["slice"].to_pylist(),
            "places": [_packed(_steps(place[a:b])) for a, b in zip(edges, edges[1:])],
            "nodes": [dict(zip(("node", "zeros", "ones", "below"), x)) for x in nodes],
        }
        return pa.Table.from_pylist([row], schema)

    node = pa.struct([("node", pa.int64()), ("zeros", pa.int64()), ("ones", pa.int64()), ("below", pa.float64())])
    schema = pa.schema(
        [("group", pa.int64()), ("keys", pa.binary()), ("n", pa.binary()), ("total", pa.int64()), ("known", pa.int64())]
        + [("slices", pa.list_(pa.int64())), ("places", pa.list_(pa.binary())), ("nodes", pa.list_(node))]
    )
    return pieces.groupBy("group").applyInArrow(
        gather,
        "group bigint, keys binary, n binary, total bigint, known bigint, slices array<bigint>, places array<binary>, "
        "nodes array<struct<node: bigint, zeros: bigint, ones: bigint, below: double>>",
    )


def _answers(gathered: DataFrame) -> DataFrame:
    """For every slice and group, the scores of its grams or the counts of its words, in the order of their keys."""
    sums = gathered.select(F.inline("nodes")).groupBy("node").agg(*(F.sum(c).alias(c) for c in ("zeros", "ones", "below"))).toArrow()
    nodes = np.zeros((3, 1 << 16))
    nodes[:, sums["node"].to_numpy()] = [sums[c].to_numpy() for c in ("zeros", "ones", "below")]
    top = _top(*nodes.reshape(3, 256, 256))

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (b.slice(i, 1).to_pylist()[0] for b in batches for i in range(len(b))):
            values = _unpacked(row["n"], np.int64)
            if row["group"] < _WORDS:
                keys = np.cumsum(_unpacked(row["keys"], np.uint64), dtype=np.uint64)
                values = _Tree(keys, values).scores(top).astype(np.float32)
            sent = [_packed(values[np.cumsum(_unpacked(p, np.int64))]) for p in row["places"]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["slices"]), pa.array([row["group"]] * len(sent)), pa.array(sent, pa.binary())], ["slice", "group", "values"]
            )
        release_memory()

    return gathered.select("group", "keys", "n", "slices", "places").mapInArrow(answer, "slice bigint, group bigint, values binary")


def score_documents(documents: DataFrame, learn: Column) -> DataFrame:
    """Log10 probability of every whole text under a model of those that ``learn`` picks.

    Words are runs without ASCII white space, A-Z lower-cased. Returns, per row: doc_id,
    learn, n_tokens (words and one end), n_known (tokens that the training texts hold),
    train_tokens, n_bytes, base_score (a unigram model with one added to every count), score
    (the context-tree model) and bits_per_byte.

    A null text counts as empty: its score is that of an end alone. Without training texts
    all bits are even odds. Repeated rows count and are scored one by one. Other columns
    are ignored.
    """
    docs = documents.select(F.col("doc_id").cast("long"), "text", F.coalesce(learn, F.lit(False)).alias("learn"))
    slices = stored(_slices(docs), "corpus-slices")
    gathered = stored(_gathered(_pieces(slices)), "corpus-grams")
    ends = slices.agg(F.sum("learnt")).first()[0] or 0
    known = gathered.where(F.col("group") >= _WORDS).agg(F.sum("total"), F.sum("known")).first()
    tokens, distinct = (known[0] or 0) + ends, (known[1] or 0) + (ends > 0)
    floor = math.log10(tokens + distinct + 1)

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        answers = answers.sort_by("group")
        kinds = [], []
        for group, values in zip(answers["group"].to_pylist(), answers["values"]):
            kinds[group >= _WORDS].append(_unpacked(values.as_py(), np.int64 if group >= _WORDS else np.float32))
        values = [np.concatenate(x) if x else np.zeros(0) for x in kinds]
        # every chunk is opened twice: holding the grams of all chunks would take far more memory
        distinct = [np.zeros(0, np.uint64)] * 2
        for chunk in texts["chunks"][0]:
            for kind, (keys, _) in enumerate(_opened(chunk.as_py())[2]):
                keys.sort()
                keys = np.concatenate([distinct[kind], keys[_firsts(keys)]])
                keys.sort()
                distinct[kind] = keys[_firsts(keys)]
        out = []
        for chunk in texts["chunks"][0]:
            rows, offsets, keyed = _opened(chunk.as_py())
            rows, n_bytes, n_tokens, found = rows.select(["doc_id", "learn"]), np.diff(offsets), keyed[1][1] + 1, []
            for kind, (keys, sizes) in enumerate(keyed):
                order = np.argsort(keys)
                keys = keys[order]
                first = _firsts(keys)
                text = np.repeat(np.arange(len(rows), dtype=np.min_scalar_type(len(rows))), sizes)[order]
                each = values[kind][np.searchsorted(distinct[kind], keys[first])]
                found.append((each, np.diff(first, append=len(keys)), text))

            def summed(kind: int, of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
                each, repeats, text = found[kind]
                return np.bincount(text, weights=np.repeat(of(each), repeats), minlength=len(rows))

            total = summed(0, lambda score: score)
            n_known = summed(1, lambda n: n > 0).astype(np.int64) + int(ends > 0)
            base = summed(1, lambda n: np.log10(n + 1.0)) + math.log10(ends + 1) - n_tokens * floor
            bits = -total * math.log2(10) / np.maximum(n_bytes, 1)
            columns = [n_tokens, n_known, np.full(len(rows), tokens), n_bytes, base, total, bits]
            out.append(pa.RecordBatch.from_arrays([*rows.columns, *map(pa.array, columns)], names))
        release_memory()
        return pa.Table.from_batches(out)

    names = ["doc_id", "learn", "n_tokens", "n_known", "train_tokens", "n_bytes", "base_score", "score", "bits_per_byte"]
    return (
        slices.select("slice", "chunks")
        .groupBy("slice")
        .cogroup(_answers(gathered).groupBy("slice"))
        .applyInArrow(
            score,
            "doc_id bigint, learn boolean, n_tokens bigint, n_known bigint, train_tokens bigint, n_bytes bigint, "
            "base_score double, score double, bits_per_byte double",
        )
    )

"""SentencePiece encoding and decoding: unigram Viterbi over a double-array trie of pieces."""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statframe.llm.text_buffers import prefix_sums, span_hashes, text_slices

_SPACE = 32
_UNKNOWN_PENALTY = 10.0
_LONG = 64
"""Segments of more bytes than this are few; they are searched one at a time."""


@dataclass(frozen=True)
class PieceModel:
    """Pieces with log scores, laid out for lookups.

    ``base``, ``check`` and ``value`` are the double-array trie: from state s, byte c leads
    to t = base[s] + c + 1 if check[t] == s; value[t] is the piece that ends there, or -1.
    Pieces are kept as the bytes they stand for, the white-space marker as a space.
    """

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray
    scores: np.ndarray
    byte_ids: np.ndarray
    piece_bytes: np.ndarray
    piece_offsets: np.ndarray
    unknown_score: float
    words_apart: bool


def double_array(keys: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build base, check and value for ``keys``: lone children fill the holes that larger
    families leave."""
    children: list[dict[int, int]] = [{}]
    ends = [-1]
    for key, number in keys.items():
        node = 0
        for byte in key:
            after = children[node].get(byte)
            if after is None:
                after = children[node][byte] = len(children)
                children.append({})
                ends.append(-1)
            node = after
        ends[node] = number
    size = 4 * len(children) + 1024
    base, check, value = np.zeros(size, np.int32), [-1] * size, np.full(size, -1, np.int32)
    check[0] = 0
    # states start past 256, so that a lone child fits any free place
    hole = frontier = 257
    queue = [(0, 0)]
    for node, state in queue:
        labels = sorted(children[node])
        if not labels:
            continue
        if len(labels) == 1:
            while check[hole] >= 0:
                hole += 1
            start = hole - labels[0] - 1
        else:
            start = frontier - labels[0] - 1
            while any(check[start + label + 1] >= 0 for label in labels):
                start += 1
            frontier = start + labels[0] + 2
        base[state] = start
        for label in labels:
            to = start + label + 1
            check[to] = state
            value[to] = ends[children[node][label]]
            queue.append((children[node][label], to))
    # room for any byte after the last used state
    used = max(i for i, s in enumerate(check) if s >= 0) + 258
    return base[:used], np.array(check[:used], np.int32), value[:used]


def load_pieces(path: str | None = None) -> PieceModel:
    """Read a SentencePiece model file; by default ``piece_bpe_32k.model`` in TOKENIZER_DIR."""
    from sentencepiece import SentencePieceProcessor

    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    texts: list[bytes] = []
    byte_ids, keys = np.zeros(256, np.int32), {}
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            texts.append(bytes([int(piece[3:5], 16)]))
            byte_ids[texts[-1][0]] = i
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            texts.append(b"")
        else:
            texts.append(piece.replace("▁", " ").encode())
            keys.setdefault(texts[-1], i)
    scores = np.array([model.get_score(i) for i in range(len(texts))])
    own = list(keys.values())
    if (scores[own] == np.round(scores[own])).all():
        # merge ranks of a byte-pair model, not log scores: by Zipf's law the piece of
        # rank r has a probability in proportion to 1 / r
        ranks = 1 - scores
        scores = -np.log(ranks) - np.log((1 / ranks[own]).sum())
    base, check, value = double_array(keys)
    return PieceModel(
        base,
        check,
        value,
        scores,
        byte_ids,
        np.frombuffer(b"".join(texts), np.uint8),
        np.concatenate([[0], np.cumsum([len(t) for t in texts])]),
        float(scores[own].min()) - _UNKNOWN_PENALTY,
        all(b" " not in t.lstrip(b" ") for t in texts),
    )


_CHAR_BYTES = np.ones(256, np.int64)
_CHAR_BYTES[0xC0:0xE0], _CHAR_BYTES[0xE0:0xF0], _CHAR_BYTES[0xF0:] = 2, 3, 4


def viterbi(text: bytes, model: PieceModel) -> list[int]:
    """Best pieces of one text, by the sum of their scores; unknown characters become bytes."""
    base, check, value, scores = model.base, model.check, model.value, model.scores
    best = [float("-inf")] * (len(text) + 1)
    best[0] = 0.0
    came: list[tuple[int, int]] = [(0, 0)] * (len(text) + 1)
    for i, lead in enumerate(text):
        so_far = best[i]
        if so_far == float("-inf"):
            continue
        end = i + int(_CHAR_BYTES[lead])
        if so_far + model.unknown_score > best[end]:
            best[end], came[end] = so_far + model.unknown_score, (i, -1)
        state = 0
        for at in range(i, len(text)):
            to = int(base[state]) + text[at] + 1
            if check[to] != state:
                break
            state = to
            if value[to] >= 0 and so_far + scores[value[to]] > best[at + 1]:
                best[at + 1], came[at + 1] = so_far + float(scores[value[to]]), (i, int(value[to]))
    out, at = [], len(text)
    while at:
        start, piece = came[at]
        out += [piece] if piece >= 0 else [int(model.byte_ids[b]) for b in reversed(text[start:at])]
        at = start
    return out[::-1]


def _viterbi_many(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, model: PieceModel):
    """``viterbi`` for many short segments in step. Returns all ids and their number per segment."""
    longest, lanes = int(sizes.max()), len(starts)
    column = np.arange(longest)
    letters = np.where(column < sizes[:, None], data[np.minimum(starts[:, None] + column, len(data) - 1)], 0)
    best = np.full((lanes, longest + 5), -np.inf)
    best[:, 0] = 0
    # by default every byte stands alone; pieces that score better replace that
    back = np.ones((lanes, longest + 5), np.uint8)
    piece = np.zeros((lanes, longest + 5), np.int32)
    piece[:, 1 : longest + 1] = model.byte_ids[letters]
    for i in range(longest):
        lane = np.flatnonzero((best[:, i] > -np.inf) & (sizes > i))
        if not len(lane):
            continue
        so_far = best[lane, i]
        best_end = i + _CHAR_BYTES[letters[lane, i]]
        better = so_far + model.unknown_score > best[lane, best_end]
        rows, ends = lane[better], best_end[better]
        best[rows, ends], back[rows, ends] = so_far[better] + model.unknown_score, 1
        piece[rows, ends] = model.byte_ids[letters[rows, ends - 1]]
        state = np.zeros(len(lane), np.int32)
        for at in range(i, longest):
            to = model.base[state] + letters[lane, at] + 1
            on = (model.check[to] == state) & (sizes[lane] > at)
            if not on.any():
                break
            lane, state, so_far = lane[on], to[on], so_far[on]
            found = model.value[state]
            score = np.where(found >= 0, so_far + model.scores[found], -np.inf)
            better = score > best[lane, at + 1]
            rows = lane[better]
            best[rows, at + 1], back[rows, at + 1], piece[rows, at + 1] = score[better], at + 1 - i, found[better]
    ids = np.zeros((lanes, longest), np.int32)
    count, at, lane = np.zeros(lanes, np.int64), sizes.copy(), np.arange(lanes)
    while len(lane):
        here = at[lane]
        ids[lane, longest - 1 - count[lane]] = piece[lane, here]
        count[lane] += 1
        at[lane] = here - back[lane, here]
        lane = lane[at[lane] > 0]
    return ids[column >= longest - count[:, None]], count


def _gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs ``values[start : start + size]`` one after another."""
    ends = np.cumsum(sizes)
    return values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)]


def _encode(data: np.ndarray, offsets: np.ndarray, model: PieceModel) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts and the offset of each text's first one."""
    full = np.flatnonzero(np.diff(offsets))
    data = np.insert(data, offsets[full], _SPACE)
    offsets = offsets + np.searchsorted(full, np.arange(len(offsets)))
    if not len(data):
        return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
    cut = np.zeros(len(data), bool)
    if model.words_apart:  # no piece goes on past the end of a word, so words can be split apart
        cut[1:] = (data[1:] == _SPACE) & (data[:-1] != _SPACE)
    cut[offsets[:-1][np.diff(offsets) > 0]] = True
    starts = np.flatnonzero(cut)
    ends = np.append(starts[1:], len(data))
    _, first, which = np.unique(span_hashes(prefix_sums(data), starts, ends), return_index=True, return_inverse=True)
    begin, size = starts[first], (ends - starts)[first]

    ids, counts, at = [], np.zeros(len(first), np.int64), np.zeros(len(first), np.int64)
    total = 0
    order = np.argsort(size, kind="stable")
    short = int(np.searchsorted(size[order], _LONG, "right"))
    groups = [order[a:b] for limit in (8, 16, 32, _LONG) for a, b in [np.searchsorted(size[order], [limit // 2 if limit > 8 else 0, limit], "right")]]
    for group in groups:
        for part in np.array_split(group, len(group) // 50_000 + 1):
            if len(part):
                found, n = _viterbi_many(data, begin[part], size[part], model)
                counts[part], at[part] = n, total + np.cumsum(n) - n
                ids.append(found)
                total += len(found)
    for one in order[short:]:
        found = viterbi(data[begin[one] : begin[one] + size[one]].tobytes(), model)
        counts[one], at[one] = len(found), total
        ids.append(np.array(found, np.int32))
        total += len(found)
    per_segment = counts[which]
    edges = np.concatenate([[0], np.cumsum(per_segment)])
    return _gather(np.concatenate(ids), at[which], per_segment), edges[np.searchsorted(starts, offsets)]


def encode(documents: DataFrame, model: PieceModel) -> DataFrame:
    """Token ids of each whole text as ``token_ids``, beside ``doc_id``.

    A space goes before each text, as the pieces expect. Among all ways to write the text
    with pieces the one with the highest sum of scores is taken; characters without a piece
    become one id per UTF-8 byte, the white-space marker itself among them, so ``decode``
    gives back every text exactly. Null and empty texts have no ids. Repeated rows are
    encoded alike, and other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches, "text"):
            ids, edges = _encode(data, offsets, model)
            ids = pa.ListArray.from_arrays(edges.astype(np.int32), pa.array(ids))
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), ids], ["doc_id", "token_ids"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id bigint, token_ids array<int>")


def decode(tokens: DataFrame, model: PieceModel) -> DataFrame:
    """Add the ``text`` that each row's ``token_ids`` stand for.

    Ids from elsewhere that don't form valid UTF-8 give replacement characters; ids outside
    the vocabulary and null ids add nothing. Null lists give an empty text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), 500):
                batch = whole.slice(start, 500)
                lists = batch.column("token_ids")
                counts = pc.fill_null(pc.list_value_length(lists), 0).to_numpy()
                ids = pc.fill_null(lists.flatten(), 0).to_numpy()
                ids = np.where((ids >= 0) & (ids < len(model.scores)), ids, 0)
                size = np.diff(model.piece_offsets)[ids]
                data = _gather(model.piece_bytes, model.piece_offsets[ids], size)
                ends = np.concatenate([[0], np.cumsum(size)])[np.concatenate([[0], np.cumsum(counts)])]
                # the space put before each text goes
                lead = np.flatnonzero(np.diff(ends))
                lead = lead[data[ends[lead]] == _SPACE]
                data = np.delete(data, ends[lead])
                ends = ends - np.searchsorted(lead, np.arange(len(ends)))
                raw = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(batch), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data.tobytes())]
                )
                try:
                    texts = raw.cast(pa.large_string()).cast(pa.string())
                except pa.ArrowInvalid:
                    texts = pa.array([t.decode(errors="replace") for t in raw.to_pylist()], pa.string())
                yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, "text"])

    fields = tokens.drop("text")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields.schema)
    return fields.mapInArrow(run, f"{schema}, text string")

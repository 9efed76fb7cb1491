"""Document quality from a linear-chain conditional random field over lines."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statframe.llm.text_buffers import SPACED_WORDS, lower, mix, prefix_sums, span_hashes, text_slices, words

SAMPLE_DOCUMENTS = 4000
SAMPLE_LINES = 200
"""The model is fitted on so many labelled documents at most, drawn by a hash of their id
from those of up to so many lines. That bounds what reaches the driver; every other step
covers all documents and whole texts."""

_CLASSES = np.full(256, 5, np.uint8)
_CLASSES[[9, 11, 12, 13, 32]] = 0
_CLASSES[97:123] = _CLASSES[128:] = 1
_CLASSES[65:91] = 2
_CLASSES[48:58] = 3
_CLASSES[[33, 34, 39, 40, 41, 44, 45, 46, 58, 59, 63]] = 4


def line_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line, its length in bytes, and the first line of each text.

    An empty text has one empty line. Features are shares of character classes, length,
    words, how often words repeat within the line, and the same of both neighbours.
    """
    breaks = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]), kind="stable")
    # a line feed that ends its text opens an empty line there, before the next text's first
    first = np.arange(len(offsets)) + np.searchsorted(breaks, offsets)
    ends = np.empty_like(starts)
    ends[:-1] = starts[1:] - 1
    last = first[1:] - 1
    ends[last] = offsets[1:]
    size = np.maximum(ends - starts, 0)

    kinds = _CLASSES[data]
    kinds[breaks] = 6
    shares = []
    for kind in range(6):
        sums = np.concatenate([[0], np.cumsum(kinds == kind)])
        shares.append((sums[ends] - sums[starts]) / np.maximum(size, 1))
    lowered = lower(data)
    begin, end, _ = words(lowered, offsets, SPACED_WORDS)
    hashes = span_hashes(prefix_sums(lowered), begin, end)
    line = np.searchsorted(starts, begin, "right") - 1
    count = np.bincount(line, minlength=len(starts))
    keyed = np.unique(mix(hashes + mix(line.astype(np.uint64))), return_index=True)[1]
    distinct = np.bincount(line[keyed], minlength=len(starts))
    own = np.column_stack(
        [
            *shares,
            np.log1p(size) / 5,
            size / (np.maximum(count, 1) * 10),
            np.where(count > 0, distinct / np.maximum(count, 1), 1),
            (count > 0) & (count <= 3),
            size == 0,
        ]
    ).astype(np.float32)
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[first[:-1]] = after[last] = 0
    return np.column_stack([np.ones(len(own), np.float32), own, before, after]), size, first


@dataclass(frozen=True)
class LineModel:
    """Weights of the field and of the step from line labels to a document's score."""

    weights: np.ndarray
    moves: np.ndarray
    slope: float
    intercept: float


def marginals(scores: np.ndarray, moves: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over all texts in step.

    ``scores`` is each line's log-odds of being good and ``moves`` the log weight of
    passing from one label to the next. Returns each line's probability of being good and
    the expected number of passes between labels in total.
    """
    sizes = np.diff(first)
    order = np.argsort(-sizes, kind="stable")
    begin, sizes = first[:-1][order], sizes[order]
    weight = np.column_stack([np.ones(len(scores)), np.exp(np.clip(scores, -30, 30))])
    weight /= weight.sum(axis=1, keepdims=True)
    step = np.exp(np.clip(moves, -30, 30))
    ahead = np.empty((len(scores), 2))
    behind = np.ones((len(scores), 2))
    active = [int(np.searchsorted(-sizes, -t, "left")) for t in range(int(sizes.max()))]
    for t, n in enumerate(active):
        at = begin[:n] + t
        now = weight[at] if t == 0 else (ahead[at - 1] @ step) * weight[at]
        ahead[at] = now / now.sum(axis=1, keepdims=True)
    passes = np.zeros((2, 2))
    for t in range(len(active) - 1, 0, -1):
        at = begin[: active[t]] + t
        onward = weight[at] * behind[at]
        joint = ahead[at - 1][:, :, None] * step * onward[:, None, :]
        passes += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        back = onward @ step.T
        behind[at - 1] = back / back.sum(axis=1, keepdims=True)
    both = ahead * behind
    return both[:, 1] / both.sum(axis=1), passes


def _document_means(good: np.ndarray, size: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Mean probability of a good line per text, each line weighted by its length."""
    weight = size + 1.0
    return np.add.reduceat(good * weight, first[:-1]) / np.add.reduceat(weight, first[:-1])


def fit(features: np.ndarray, size: np.ndarray, first: np.ndarray, labels: np.ndarray) -> LineModel:
    """Fit the field, then the logistic step from weighted marginals to document labels.

    Lines start with their document's label. As poor documents hold good lines too, lines
    of poor documents that the first fit finds good are taken as such in a second one.
    """
    sizes = np.diff(first)
    truth = np.repeat(labels, sizes).astype(float)
    weights, moves = np.zeros(features.shape[1]), np.zeros((2, 2))
    inner = np.ones(len(features), bool)
    inner[first[:-1]] = False
    inner = np.flatnonzero(inner)
    for again in range(2):
        seen = np.zeros((2, 2))
        np.add.at(seen, (truth[inner - 1].astype(int), truth[inner].astype(int)), 1)
        moment, spread = np.zeros(len(weights) + 4), np.zeros(len(weights) + 4)
        for t in range(1, 201):
            good, passes = marginals(features @ weights, moves, first)
            slope = np.concatenate([(truth - good) @ features, (seen - passes).ravel()]) / len(features)
            slope -= 1e-4 * np.concatenate([weights, moves.ravel()])
            moment, spread = 0.9 * moment + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
            change = 0.1 * (moment / (1 - 0.9**t)) / (np.sqrt(spread / (1 - 0.99**t)) + 1e-8)
            weights, moves = weights + change[:-4], moves + change[-4:].reshape(2, 2)
        if not again:
            good, _ = marginals(features @ weights, moves, first)
            truth = np.where(truth > 0, truth, (good > 0.5).astype(float))
    good, _ = marginals(features @ weights, moves, first)
    x = np.column_stack([_document_means(good, size, first), np.ones(len(labels))])
    line = np.zeros(2)
    for _ in range(50):  # Newton's method with a little ridge, which keeps separable labels finite
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2)
        line += np.linalg.solve(curve, x.T @ (labels - p) - 1e-2 * line)
    return LineModel(weights, moves, float(line[0]), float(line[1]))


def train(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> LineModel | None:
    """Fit on up to ``sample`` documents that ``labels`` (doc_id, quality 0 or 1) covers.

    An id with both labels counts as 0. Without any labelled document there is no model.
    """
    chosen = (
        labels.where("doc_id is not null and quality in (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("quality").cast("int").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample)
    )
    # at most ``sample`` narrow rows
    rows = (
        documents.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .where(F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) < SAMPLE_LINES)
    )

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_slices(batches, "text"):
            features, size, first = line_features(data, offsets)
            packed = pa.ListArray.from_arrays(
                (first * features.shape[1]).astype(np.int32), pa.array(features.ravel())
            )
            sizes = pa.ListArray.from_arrays(first.astype(np.int32), pa.array(size))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("quality"), packed, sizes], ["doc_id", "quality", "features", "sizes"]
            )

    schema = "doc_id bigint, quality int, features array<float>, sizes array<bigint>"
    found = rows.select(F.col("doc_id").cast("long"), "quality", "text").mapInArrow(prepare, schema).toArrow()
    if not len(found):
        return None
    found = found.sort_by("doc_id").combine_chunks()
    size = found.column("sizes").combine_chunks().flatten().to_numpy()
    features = found.column("features").combine_chunks().flatten().to_numpy().reshape(len(size), -1)
    counts = np.array([len(x) for x in found.column("sizes")])
    return fit(features, size, np.concatenate([[0], np.cumsum(counts)]), found.column("quality").to_numpy())


def _scores(data: np.ndarray, offsets: np.ndarray, model: LineModel | None) -> tuple[np.ndarray, np.ndarray]:
    if model is None:
        return np.full(len(offsets) - 1, 0.5), np.full(len(offsets) - 1, 0.5)
    features, size, first = line_features(data, offsets)
    good, _ = marginals(features @ model.weights, model.moves, first)
    share = _document_means(good, size, first)
    return 1 / (1 + np.exp(-np.clip(model.slope * share + model.intercept, -30, 30))), share


def score(documents: DataFrame, model: LineModel | None) -> DataFrame:
    """Quality of each whole text: doc_id, ``score`` from 0 to 1, and ``good_share``, the
    length-weighted probability that its lines are good.

    Null and empty texts are scored as one empty line. Without a model every score is 0.5.
    Columns other than doc_id and text play no part.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_slices(batches, "text"):
            result, share = _scores(data, offsets, model)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(result), pa.array(share)], ["doc_id", "score", "good_share"]
            )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id bigint, score double, good_share double"
    )


def keep_good(documents: DataFrame, model: LineModel | None) -> DataFrame:
    """The rows, with all their columns, whose ``score`` is 0.5 or more."""
    names = documents.columns
    text = f"c{names.index('text')}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_slices(batches, text):
            good = batch.filter(pa.array(_scores(data, offsets, model)[0] >= 0.5))
            yield pa.RecordBatch.from_arrays(good.columns, names)

    # neutral names, as a given one may hold a dot
    return documents.toDF(*[f"c{i}" for i in range(len(names))]).mapInArrow(run, documents.schema)

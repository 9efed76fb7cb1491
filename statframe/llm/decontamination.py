"""Benchmark passages in training documents, found with a positional inverted index."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statframe.llm.text_buffers import LETTER_WORDS, lower, prefix_sums, span_hashes, text_slices, words
from statframe.session import stored

WINDOW = 13
"""Words in a row that make a passage."""

_SLOTS = 1 << 23
"""Size of the table of wanted terms that tasks carry: one bit each, whatever their number.
Terms that share a slot cost time only, since joins compare whole terms."""


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    for rows, data, offsets in text_slices(batches, "text"):
        data = lower(data)
        starts, ends, first = words(data, offsets, LETTER_WORDS)
        yield rows, span_hashes(prefix_sums(data), starts, ends).view(np.int64), first


def _around(terms: np.ndarray, first: np.ndarray, chosen: np.ndarray, reach: int) -> pa.ListArray:
    """The ``reach`` terms before and after each chosen one, zero beyond its text."""
    text = np.searchsorted(first, chosen, "right") - 1
    at = chosen[:, None] + np.arange(-reach, reach + 1)
    inside = (at >= first[text][:, None]) & (at < first[text + 1][:, None])
    near = np.where(inside, terms[np.where(inside, at, 0)], 0) if len(terms) else np.zeros(at.shape, np.int64)
    width = 2 * reach + 1
    return pa.ListArray.from_arrays(np.arange(0, near.size + 1, width, dtype=np.int32), pa.array(near.ravel()))


def _slot_table(terms: DataFrame) -> np.ndarray:
    """Packed bits that tell which slots hold a term; at most ``_SLOTS`` numbers are collected."""
    slots = terms.select(F.col("term").bitwiseAND(F.lit(_SLOTS - 1)).alias("slot")).distinct().toArrow()
    held = np.zeros(_SLOTS, bool)
    held[slots.column("slot").to_numpy()] = True
    return np.packbits(held)


def _postings(documents: DataFrame, slots: np.ndarray, reach: int) -> DataFrame:
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.unpackbits(slots).astype(bool)
        for rows, terms, first in _terms(batches):
            chosen = np.flatnonzero(wanted[terms & (_SLOTS - 1)])
            counts = np.searchsorted(chosen, first)
            text = np.searchsorted(first, chosen, "right") - 1
            near = _around(terms, first, chosen, reach)
            postings = pa.StructArray.from_arrays(
                [pa.array(terms[chosen]), pa.array(chosen - first[text]), near], ["term", "position", "around"]
            )
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("doc_id"),
                    pa.array(np.diff(first)),
                    pa.ListArray.from_arrays(counts.astype(np.int32), postings),
                ],
                ["doc_id", "n_words", "postings"],
            )

    schema = (
        "doc_id bigint, n_words bigint, "
        "postings array<struct<term: bigint, position: bigint, around: array<bigint>>>"
    )
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(build, schema)


def passage_terms(items: DataFrame, reach: int = WINDOW - 1) -> DataFrame:
    """One row per word of each item: item, item_id, position, n, term and the terms around it."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, terms, first in _terms(batches):
            text = np.repeat(np.arange(len(first) - 1), np.diff(first))
            every = np.arange(len(terms))
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("item").take(pa.array(text)),
                    rows.column("item_id").take(pa.array(text)),
                    pa.array(every - first[text]),
                    pa.array(np.diff(first)[text]),
                    pa.array(terms),
                    _around(terms, first, every, reach),
                ],
                ["item", "item_id", "position", "n", "term", "around"],
            )

    # equal texts are one item for matching; xxhash64 names it
    named = items.select(F.xxhash64("item_id", "text").alias("item"), F.col("item_id").cast("string"), "text")
    return named.dropDuplicates(["item"]).mapInArrow(
        split, "item bigint, item_id string, position bigint, n bigint, term bigint, around array<bigint>"
    )


def term_frequencies(documents: DataFrame, slots: np.ndarray) -> DataFrame:
    """How often the wanted terms occur over all documents, pre-counted per task."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.unpackbits(slots).astype(bool)
        for _, terms, _ in _terms(batches):
            found, counts = np.unique(terms[wanted[terms & (_SLOTS - 1)]], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts)], ["term", "n"])

    return documents.select("text").mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n"))


def phrase_index(documents: DataFrame, items: DataFrame, window: int = WINDOW) -> tuple[DataFrame, DataFrame]:
    """A positional index of ``documents`` for the passages of ``items``.

    Only the rarest term of each ``window``-word passage is looked up, so only those terms'
    postings are stored, each with the terms around it: lists of the more frequent terms are
    intersected in place, at their offset from the rare one.

    Returns the index, one numbered row per document row with its number of words and its
    postings, and the items' rare terms.
    """
    terms = stored(passage_terms(items, window - 1), "passage-terms")
    counts = term_frequencies(documents, _slot_table(terms))
    passage = Window.partitionBy("item").orderBy("position").rowsBetween(0, window - 1)
    rarest = F.min(F.struct("n_found", "position")).over(passage)["position"]
    counted = terms.join(counts.withColumnRenamed("n", "n_found"), "term", "left").fillna(0, "n_found")
    # a passage starts at each word that has enough words after it, or at a short item's first
    starts = counted.withColumn("rarest", rarest).where((F.col("position") + window <= F.col("n")) | (F.col("position") == 0))
    rare = terms.join(starts.select("item", F.col("rarest").alias("position")).distinct(), ["item", "position"])
    rare = stored(rare, "rare-terms")
    index = _postings(documents, _slot_table(rare), window - 1)
    return stored(index.withColumn("row", F.monotonically_increasing_id()), "postings"), rare


def _looked_up(index: DataFrame, rare: DataFrame) -> DataFrame:
    found = index.select("row", "doc_id", F.explode("postings").alias("p")).select(
        "row", "doc_id", "p.term", F.col("p.position").alias("at"), F.col("p.around").alias("near")
    )
    return found.join(rare, "term")


def phrase_matches(index: DataFrame, rare: DataFrame, window: int = WINDOW) -> DataFrame:
    """Exact matches: row, doc_id, item_id and the first and last word (``low``, ``high``) of each.

    A match is the run of equal words around a rare term, if it holds a whole passage.
    """
    reach = window - 1
    same = F.array_join(
        F.zip_with("near", "around", lambda x, y: F.when((x == y) & (y != 0), "1").otherwise("0")), ""
    )
    before = F.locate("0", F.concat(F.reverse(F.substring("same", 1, reach)), F.lit("0"))) - 1
    after = F.locate("0", F.concat(F.substring("same", window + 1, reach), F.lit("0"))) - 1
    return (
        _looked_up(index, rare)
        .withColumn("same", same)
        .select("row", "doc_id", "item_id", "n", (F.col("at") - before).alias("low"), (F.col("at") + after).alias("high"))
        .where(F.col("high") - F.col("low") + 1 >= F.least(F.lit(window), "n"))
        .drop("n")
    )


def proximity_matches(index: DataFrame, rare: DataFrame, share: float = 0.8) -> DataFrame:
    """Loose matches: places where ``share`` of the terms around a rare term of an item also
    stand around it in a document, in any order. Returns doc_id, item_id, ``at`` and ``share``."""
    terms = F.array_distinct(F.filter("around", lambda t: t != 0))
    found = F.size(F.array_intersect(terms, F.col("near"))) / F.size(terms)
    return _looked_up(index, rare).select("doc_id", "item_id", "at", found.alias("share")).where(F.col("share") >= share)


def benchmark_overlap(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Words of each document that repeat a passage of a benchmark item.

    Words are runs of digits, letters and characters beyond ASCII, A-Z lower-cased. A
    passage is ``window`` consecutive words of one item, or all words of a shorter one; a
    document word inside any occurrence of a passage is hit. Returns per document row:
    doc_id, n_words, n_hit, n_items (items with passages found), item_ids (their ids as
    sorted strings) and contaminated (5 % of the words or more are hit).

    Null and empty texts have no words and are clean; null and empty items match nothing.
    An item without id still marks words but is in no list. Rows that repeat a doc_id or an
    item are judged one by one. Other columns of either table are ignored.
    """
    index, rare = phrase_index(documents, benchmark.select("item_id", "text"), window)
    matches = phrase_matches(index, rare, window)
    hits = matches.groupBy("row").agg(
        F.array_sort(F.collect_set(F.struct("low", "high"))).alias("spans"),
        F.array_sort(F.collect_set("item_id")).alias("item_ids"),
    )
    # words in a union of sorted spans: each adds what lies beyond the furthest end so far
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(-1).cast("long").alias("end")),
        lambda done, s: F.struct(
            (done["n"] + F.greatest(F.lit(0), s["high"] - F.greatest(done["end"], s["low"] - 1))).alias("n"),
            F.greatest(done["end"], s["high"]).alias("end"),
        ),
        lambda done: done["n"],
    )
    n_hit = F.coalesce("hit", F.lit(0).cast("long"))
    return (
        index.select("row", "doc_id", "n_words")
        .join(hits.select("row", covered.alias("hit"), "item_ids"), "row", "left")
        .select(
            "doc_id",
            "n_words",
            n_hit.alias("n_hit"),
            F.coalesce(F.size("item_ids"), F.lit(0)).cast("long").alias("n_items"),
            F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
            ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated"),
        )
    )

"""Groups of near-duplicate documents by SuperMinHash signatures, banding and exact checks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statframe.llm.components import components
from statframe.llm.slot_filter import passing, slot_filter
from statframe.llm.text_buffers import SPACED_WORDS, lower, mix, prefix_sums, span_hashes, text_slices, words
from statframe.session import stored

BANDS, ROWS_PER_BAND = 24, 4
"""At a similarity of 0.8 a pair misses all bands once in 300,000 times."""

SLACK = 0.25
"""Pairs whose signatures agree this much less than asked are dropped unseen: over five
standard deviations of the estimate."""

_WORTH = 50
"""Drawing goes on while one in so many drawn pairs is a link."""

_SIZE = BANDS * ROWS_PER_BAND
_STEP = np.uint64(56)


def shingle_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words; fewer words make one run."""
    if not len(word_hashes):
        return word_hashes
    width = min(width, len(word_hashes))
    out = np.full(len(word_hashes) - width + 1, width, np.uint64)
    for k in range(width):
        out = mix(out * np.uint64(31) + word_hashes[k : k + len(out)])
    return np.unique(out)


def super_minhash(elements: np.ndarray, owner: np.ndarray, owners: int) -> np.ndarray:
    """SuperMinHash signatures of many sets at once.

    ``elements`` holds 64-bit element hashes and ``owner`` the set of each. In step j every
    element puts a random rank between j and j + 1 at the j-th place of its own random
    permutation of the slots; a slot keeps its least rank. A set is done as soon as all its
    slots hold ranks that no later step can beat, so large sets need one step only.
    """
    ranks = np.full(owners * _SIZE, np.iinfo(np.uint64).max, np.uint64)
    places = None
    for step in range(_SIZE):
        random = mix(elements + np.uint64((step + 1) * 0x632BE59BD9B4E019 % 2**64))
        chosen = step + (random % np.uint64(_SIZE - step)).astype(np.int64)
        if places is None:
            slot = chosen
        else:
            rows = np.arange(len(elements))
            slot = places[rows, chosen]
            places[rows, chosen] = places[:, step]
        value = (np.uint64(step) << _STEP) | (mix(random) >> np.uint64(8))
        np.minimum.at(ranks, owner * _SIZE + slot, value)
        open_sets = (ranks.reshape(owners, _SIZE) >= np.uint64(step + 1) << _STEP).any(axis=1)
        going = open_sets[owner]
        if not going.any():
            break
        elements, owner = elements[going], owner[going]
        if places is None:
            places = np.tile(np.arange(_SIZE, dtype=np.uint8), (len(elements), 1))
            places[np.arange(len(elements)), chosen[going]] = 0
        else:
            places = places[going]
    return ranks.reshape(owners, _SIZE)


def _shingle_sets(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray], np.ndarray]]:
    for rows, data, offsets in text_slices(batches, "text"):
        data = lower(data)
        starts, ends, first = words(data, offsets, SPACED_WORDS)
        hashes = span_hashes(prefix_sums(data), starts, ends)
        sets = [shingle_hashes(hashes[a:b], width) for a, b in zip(first[:-1], first[1:])]
        yield rows, sets, np.array([len(s) for s in sets], np.int64)


def _lists(values: np.ndarray, width: int) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.arange(0, values.size + 1, width, dtype=np.int32), pa.array(values.ravel()))


def _sketch(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for rows, sets, sizes in _shingle_sets(batches, width):
        together = np.concatenate(sets)
        ranks = mix(super_minhash(together, np.repeat(np.arange(len(sets)), sizes), len(sets)))
        buckets = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(sets), 1))
        for row in range(ROWS_PER_BAND):
            buckets = mix(buckets * np.uint64(31) + ranks[:, row::ROWS_PER_BAND])
        edges = np.concatenate([[0], np.cumsum(sizes)])
        sums = [np.concatenate([[np.uint64(0)], np.cumsum(h, dtype=np.uint64)]) for h in (together, mix(together))]
        yield pa.RecordBatch.from_arrays(
            [
                rows.column("doc_id"),
                pa.array(sizes),
                *(pa.array((s[edges[1:]] - s[edges[:-1]]).view(np.int64)) for s in sums),
                _lists((ranks & np.uint64(255)).astype(np.uint8).view(np.int8), _SIZE),
                _lists(buckets.view(np.int64), BANDS),
            ],
            ["doc_id", "n_shingles", "set_a", "set_b", "signature", "buckets"],
        )


def _sets_of(documents: DataFrame, needed: DataFrame, width: int) -> DataFrame:
    """Full shingle sets of the documents named in ``needed``, and of some others."""
    held = slot_filter(needed)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chosen = (b.filter(pa.array(passing(held, b.column("doc_id").to_numpy()))) for b in batches)
        for rows, sets, sizes in _shingle_sets(chosen, width):
            edges = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            shingles = pa.ListArray.from_arrays(edges, pa.array(np.concatenate(sets).view(np.int64)))
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(sizes), shingles], ["doc_id", "n", "shingles"])

    found = documents.where("doc_id is not null").mapInArrow(build, "doc_id bigint, n bigint, shingles array<bigint>")
    return stored(found, "compared-sets")


def _confirmed(pairs: DataFrame, classes: DataFrame, documents: DataFrame, width: int, percent: int) -> DataFrame:
    """Of candidate pairs (a, b), those whose full shingle sets are similar enough."""
    agree = F.size(F.filter(F.zip_with("signature_a", "signature_b", lambda x, y: x == y), lambda same: same))
    named = lambda table, x, *columns: table.select(F.col("doc_id").alias(x), *(F.col(c).alias(f"{c}_{x}") for c in columns))
    sketch = lambda x: named(classes, x, "n_shingles", "signature")
    close = (
        pairs.join(sketch("a"), "a")
        .join(sketch("b"), "b")
        .where(100 * F.least("n_shingles_a", "n_shingles_b") >= percent * F.greatest("n_shingles_a", "n_shingles_b"))
        .where(agree >= (percent / 100 - SLACK) * _SIZE)
        .select("a", "b")
    )
    close = stored(close, "close-pairs")
    sets = _sets_of(documents, close.select(F.explode(F.array("a", "b")).alias("doc_id")), width)
    both = F.size(F.array_intersect("shingles_a", "shingles_b"))
    return (
        close.join(named(sets, "a", "n", "shingles"), "a")
        .join(named(sets, "b", "n", "shingles"), "b")
        .where(100 * both >= percent * (F.col("n_a") + F.col("n_b") - both))
        .select("a", "b")
        .distinct()
    )


def _pair(a: str, b: str) -> tuple[Column, Column]:
    return F.least(a, b).alias("a"), F.greatest(a, b).alias("b")


def _drawn_pairs(placed: DataFrame, seed: int) -> DataFrame:
    """Pair the members of every bucket with two of them drawn by hash, where their groups differ."""
    order = F.xxhash64("bucket", "doc_id", F.lit(seed))
    member = F.struct(order.alias("order"), "doc_id", "g")
    drawn = placed.groupBy("bucket").agg(F.min(member).alias("x"), F.max(member).alias("y"), F.min("g").alias("low"), F.max("g").alias("high"))
    mixed = placed.join(drawn.where("low != high"), "bucket")
    sides = [mixed.where(f"g != {hub}.g").select(*_pair("doc_id", f"{hub}.doc_id")) for hub in ("x", "y")]
    return sides[0].unionByName(sides[1]).distinct()


def near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles are ``percent`` % alike.

    Words are runs without ASCII white space, A-Z lower-cased. Documents are linked when
    100 * intersection >= ``percent`` * union, checked on their full sets; a group is
    whatever links connect. Returns, per row, ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest doc_id of the group) and ``kept`` (whether it is the row's own).

    Documents with equal sets become one class before any comparison. In each bucket of
    the banding, members are compared with two members drawn by hash, which joins most of a
    group of copies after as many comparisons as it has members. That is repeated while
    enough of the pairs turn out to be links; who is then still outside a bucket's largest group is compared
    with all of the bucket, so that no link is lost.

    A null or empty text has no shingles and stays alone. A row without doc_id stays alone
    too, with null as component_id, and is kept. Rows that share a doc_id are one document
    and always share its group. Columns besides doc_id and text are ignored.
    """
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    schema = "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, signature array<tinyint>, buckets array<bigint>"
    sketches = stored(documents.mapInArrow(lambda batches: _sketch(batches, width), schema), "sketches")
    same = ["n_shingles", "set_a", "set_b"]
    usable = sketches.where("n_shingles > 0 and doc_id is not null")
    first = usable.groupBy(*same).agg(F.min("doc_id").alias("first_id"))
    members = stored(usable.select("doc_id", *same).join(first, same).select("doc_id", "first_id").distinct(), "classes")
    classes = usable.join(members.where("doc_id = first_id").select("doc_id"), "doc_id", "left_semi")

    bands = classes.select("doc_id", F.explode("buckets").alias("bucket"))
    full = bands.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    shared = stored(bands.join(full, "bucket"), "buckets")
    links = documents.sparkSession.createDataFrame([], "a bigint, b bigint")
    placed, seed = shared.withColumn("g", F.col("doc_id")), 0
    while True:
        drawn = stored(_drawn_pairs(placed, seed), "drawn-pairs")
        count = drawn.count()
        if not count:
            break
        found = stored(_confirmed(drawn, classes, documents, width, percent), "links")
        links, seed = links.unionByName(found), seed + 1
        groups = components(links).select(F.col("node").alias("doc_id"), F.col("component").alias("g"))
        placed = stored(
            shared.join(groups, "doc_id", "left").select("bucket", "doc_id", F.coalesce("g", "doc_id").alias("g")), "placed"
        )
        if found.count() * _WORTH < count:
            break
    if count:
        # who is still outside the largest group of a bucket is compared with all of the bucket
        sizes = placed.groupBy("bucket", "g").agg(F.count("*").alias("n"))
        largest = sizes.groupBy("bucket").agg(F.max_by("g", F.struct("n", "g")).alias("main"))
        outside = placed.join(largest, "bucket").where("g != main")
        outside = outside.select("bucket", F.col("doc_id").alias("a"), F.col("g").alias("g_a"))
        rest = placed.join(outside, "bucket").where("g != g_a").select(*_pair("a", "doc_id")).distinct()
        links = links.unionByName(stored(_confirmed(rest, classes, documents, width, percent), "links"))
    own = members.where("doc_id != first_id").select(F.col("doc_id").alias("a"), F.col("first_id").alias("b"))
    groups = components(links.unionByName(own))
    return (
        sketches.select("doc_id", "n_shingles")
        .join(groups, sketches.doc_id == groups.node, "left")
        .select(
            "doc_id",
            "n_shingles",
            F.coalesce("component", "doc_id").alias("component_id"),
            (F.col("component").isNull()).alias("kept"),
        )
    )

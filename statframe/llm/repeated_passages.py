"""Passages that repeat within and across documents, found exactly, and texts without them."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from statframe.llm.slot_filter import passing, slot_filter
from statframe.llm.suffix_array import suffix_array
from statframe.llm.text_buffers import mix, prefix_sums, span_hashes, text_slices
from statframe.session import discard, stored

PASSAGE = 100
"""Bytes in a row that make a repeated passage."""

_GRAM = 28
_BLOCK = 200
"""Contexts of one anchor that are compared through a suffix array; larger groups are dealt
out string by string."""


def anchors(data: np.ndarray, offsets: np.ndarray, passage: int) -> tuple[np.ndarray, ...]:
    """Give every ``passage``-byte string one anchor: its run of ``_GRAM`` bytes with the least hash.

    Equal strings have the same anchor at the same place, so they only need comparing with
    strings of that anchor. Returns per anchor its hash and position, the first and last
    start of the strings it stands for, and the hash of all bytes they cover.
    """
    none = np.zeros(0, np.int64)
    if len(data) < passage:
        return none.astype(np.uint64), none, none, none, none.astype(np.uint64)
    sums = prefix_sums(data)
    at = np.arange(len(data) - _GRAM + 1)
    hashes = span_hashes(sums, at, at + _GRAM)
    bits = np.uint64(len(data).bit_length())
    least = (hashes >> bits) << bits | at.astype(np.uint64)  # of equal hashes the leftmost wins
    width, covered = passage - _GRAM + 1, 1
    while 2 * covered <= width:
        least = np.minimum(least[:-covered], least[covered:])
        covered *= 2
    last = len(data) - passage + 1
    least = np.minimum(least[:last], least[width - covered : width - covered + last])
    chosen = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    text = np.searchsorted(offsets, np.arange(last), "right") - 1
    inside = np.arange(last) + passage <= offsets[text + 1]
    chosen[~inside] = -1
    edges = np.concatenate([[0], np.flatnonzero((chosen[1:] != chosen[:-1]) | (text[1:] != text[:-1])) + 1])
    first, final = edges, np.append(edges[1:], last) - 1
    real = chosen[first] >= 0
    first, final = first[real], final[real]
    anchor = chosen[first]
    context = span_hashes(sums, first, final + passage) + mix((anchor - first).astype(np.uint64))
    return hashes[anchor], anchor, first, final, context


def _repeated_anchors(documents: DataFrame, passage: int) -> np.ndarray:
    """A filter for the anchors that occur more than once."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, offsets in text_slices(batches, "text"):
            found, counts = np.unique(anchors(data, offsets, passage)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts)], ["anchor", "n"])

    counts = documents.select("text").mapInArrow(scan, "anchor bigint, n bigint").groupBy("anchor").agg(F.sum("n").alias("n"))
    repeated = stored(counts.where("n > 1").select("anchor"), "repeated-anchors")
    held = slot_filter(repeated)
    discard(repeated)
    return held


def _occurrences(documents: DataFrame, held: np.ndarray, passage: int, with_bytes: bool) -> DataFrame:
    """Places whose anchor passes the filter; or, with their bytes, those that pass themselves."""
    names = ["key", "anchor", "context", "first", "final", *(["lead", "bytes"] if with_bytes else [])]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches, "text"):
            hashes, at, first, final, context = anchors(data, offsets, passage)
            text = np.searchsorted(offsets, first, "right") - 1
            keys = rows.column("key").to_numpy()[text].view(np.uint64)
            place = context ^ keys ^ (first - offsets[text]).astype(np.uint64)
            kept = np.flatnonzero(passing(held, place if with_bytes else hashes))
            first, final, text = first[kept], final[kept], text[kept]
            columns = [
                rows.column("doc_id").take(pa.array(text)),
                pa.array(keys[kept].view(np.int64)),
                pa.array(hashes[kept].view(np.int64)),
                pa.array(context[kept].view(np.int64)),
                pa.array(first - offsets[text]),
                pa.array(final - offsets[text]),
            ]
            if with_bytes:
                raw = data.tobytes()
                columns.append(pa.array(at[kept] - first))
                columns.append(pa.array([raw[a : b + passage] for a, b in zip(first.tolist(), final.tolist())], pa.binary()))
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", *names])

    kinds = "".join(f", {n} {'binary' if n == 'bytes' else 'bigint'}" for n in names)
    return documents.mapInArrow(scan, f"doc_id bigint{kinds}")


def _common(parts: list[bytes]) -> list[int]:
    """How many leading bytes each part has in common with some other part."""
    longest = [0] * len(parts)
    for a, b in pairwise(sorted(range(len(parts)), key=parts.__getitem__)):
        size = min(len(parts[a]), len(parts[b]))
        unequal = int.from_bytes(parts[a][:size]) ^ int.from_bytes(parts[b][:size])
        same = size - (unequal.bit_length() + 7) // 8
        longest[a], longest[b] = max(longest[a], same), max(longest[b], same)
    return longest


def _later_strings(found: list[tuple], passage: int) -> Iterator[tuple[int, int, int]]:
    """Of one anchor's contexts, the strings that an earlier context holds too, as (key, start, end).

    ``found`` has (doc_id, key, first, lead, bytes) of each, the earliest first. Contexts are
    first cut to what they can share with others on either side of the anchor. A suffix
    array of the rest puts equal strings next to each other.
    """
    before = _common([text[:lead][::-1] for *_, lead, text in found])
    after = _common([text[lead:] for *_, lead, text in found])
    contexts = [
        (doc, key, first + lead - left, text[lead - left : lead + right])
        for (doc, key, first, lead, text), left, right in zip(found, before, after)
        if left + right >= passage
    ]
    texts = [c[3] for c in contexts]
    together = b"".join(texts)
    owner = [c for c, text in enumerate(texts) for _ in text]
    ends = list(accumulate(map(len, texts)))
    covered: list[int] = []
    same: list[int] = []
    string = b""
    for p in suffix_array(together):
        if p + passage > ends[owner[p]]:
            continue
        if not same or together[p : p + passage] != string:
            covered += [q for q in same if owner[q] != owner[min(same)]]
            same, string = [], together[p : p + passage]
        same.append(p)
    covered += [q for q in same if owner[q] != owner[min(same)]]
    run: tuple[int, int, int] | None = None
    for p in sorted(covered):
        _, key, first, text = contexts[owner[p]]
        start = first + p - ends[owner[p]] + len(text)
        if run and run[0] == key and run[1] <= start <= run[2]:
            run = (key, run[1], max(run[2], start + passage))
            continue
        if run:
            yield run
        run = (key, start, start + passage)
    if run:
        yield run


def _compare(batches: Iterator[pa.RecordBatch], passage: int) -> Iterator[pa.RecordBatch]:
    """Run ``_later_strings`` on each anchor of rows that come sorted by anchor and place."""
    rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns)))
    out: list[tuple[int, int, int]] = []
    for _, group in groupby(rows, key=lambda row: row[0]):
        out += _later_strings([row[1:] for row in group], passage)
        if len(out) > 10_000:
            yield _spans(out)
            out = []
    yield _spans(out)


def _spans(rows: list[tuple[int, int, int]]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else ([], [], [])
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["key", "start", "end"])


def repeated_spans(documents: DataFrame, passage: int = PASSAGE) -> DataFrame:
    """Byte spans of each document that an earlier place repeats: key, start and end.

    ``documents`` has ``doc_id``, ``key`` (which tells rows that share a doc_id apart) and
    ``text``. A byte is in a span when some ``passage`` bytes around it also start earlier.
    Spans of one document may overlap.
    """
    found = stored(_occurrences(documents, _repeated_anchors(documents, passage), passage, False), "occurrences")
    contexts = found.groupBy("anchor", "context").agg(
        F.count("*").alias("n"), F.min(F.struct("doc_id", "key", "first")).alias("p")
    )
    contexts = stored(contexts.select("anchor", "context", "n", "p.key", "p.first"), "contexts")
    # a context met before is covered as a whole
    many = contexts.where("n > 1").select("context", F.col("key").alias("p_key"), F.col("first").alias("p_first"))
    whole = (
        found.select("context", "key", "first", "final")
        .join(many, "context")
        .where("key != p_key or first != p_first")
        .select("key", F.col("first").alias("start"), (F.col("final") + passage).alias("end"))
    )
    whole = stored(whole, "whole-contexts")
    discard(found)
    # different contexts of one anchor can still share strings
    groups = contexts.groupBy("anchor").agg(F.count("*").alias("contexts")).where("contexts > 1")
    place = F.col("context").bitwiseXOR(F.col("key")).bitwiseXOR(F.col("first"))
    mixed = contexts.join(groups, "anchor").select(place.alias("place"), "contexts")
    places = stored(mixed, "mixed-contexts")
    discard(contexts)
    texts = _occurrences(documents, slot_filter(places.select("place")), passage, True).withColumn("place", place)
    # rows that share id and text give the same places again
    mixed = stored(texts.join(places, "place").dropDuplicates(["place"]), "context-texts")
    discard(places)
    columns = ["anchor", "doc_id", "key", "first", "lead", "bytes"]
    part = (
        mixed.where(F.col("contexts") <= _BLOCK)
        .select(*columns)
        .repartition("anchor")
        .sortWithinPartitions(*columns[:4])
        .mapInArrow(lambda batches: _compare(batches, passage), "key bigint, start bigint, end bigint")
    )
    strings = mixed.where(F.col("contexts") > _BLOCK).select(
        "doc_id", "key", "first", "bytes",
        F.explode(F.sequence(F.lit(0).cast("long"), F.length("bytes") - F.lit(passage))).alias("i"),
    )
    strings = strings.select(
        F.struct("doc_id", "key", (F.col("first") + F.col("i")).alias("start")).alias("p"),
        F.unhex(F.md5(F.substring("bytes", F.col("i").cast("int") + 1, F.lit(passage)))).alias("string"),
    )
    earliest = strings.groupBy("string").agg(F.min("p").alias("least"), F.count("*").alias("n")).where("n > 1")
    single = (
        strings.join(earliest, "string")
        .where("p != least")
        .select("p.key", "p.start", (F.col("p.start") + passage).alias("end"))
    )
    shared = stored(part.unionByName(single), "shared-strings")
    discard(mixed)
    return whole.unionByName(shared)


def remove_repeats(documents: DataFrame, passage: int = PASSAGE) -> DataFrame:
    """Take out of every text what an earlier place already says.

    Texts are UTF-8 bytes. Every byte is removed that lies in ``passage`` bytes which also
    start earlier: in a document with a smaller doc_id, or further up in the same one. What
    is a repeat is judged on the texts as given, and matches never cross documents.

    Returns the columns of ``documents``, with ``kept`` (the remaining bytes) and ``spans``
    (the removed ones, as start and end) added. A null text counts as empty. A null doc_id
    comes before all others; of rows that share a doc_id, those with equal texts are one
    document and get one result, and others follow an arbitrary but fixed order.
    """
    span = StructType([StructField("start", LongType()), StructField("end", LongType())])
    fields = [*documents.schema.fields, StructField("kept", BinaryType()), StructField("spans", ArrayType(span))]
    width = len(documents.columns)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns, _, kept, removed in _cuts(batches, width):
            added = [pa.array(kept, pa.binary()), pa.array(removed, _SPANS)]
            yield pa.RecordBatch.from_arrays([*columns, *added], [f.name for f in fields])

    return _with_spans(documents, passage).mapInArrow(cut, StructType(fields))


def drop_repeats(documents: DataFrame, passage: int = PASSAGE) -> DataFrame:
    """The same rows and columns as ``documents``, each text without what ``remove_repeats`` removes.

    Characters of which only a part is left go as well. A null text stays null.
    """
    names = documents.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns, null, kept, _ in _cuts(batches, len(names)):
            texts = [None if n else k.decode(errors="ignore") for n, k in zip(null, kept)]
            columns[names.index("text")] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, names)

    return _with_spans(documents, passage).mapInArrow(cut, documents.schema)


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def _with_spans(documents: DataFrame, passage: int) -> DataFrame:
    """Columns of ``documents`` under neutral names, then the text and its repeated spans."""
    key = F.xxhash64("doc_id", "text")
    spans = repeated_spans(documents.select(F.col("doc_id").cast("long"), key.alias("key"), "text"), passage)
    merged = spans.groupBy("key").agg(F.collect_set(F.struct("start", "end")).alias("found"))
    own = [F.col(f"`{name}`").alias(f"c{i}") for i, name in enumerate(documents.columns)]
    at = documents.columns.index("text")
    return documents.select(*own, key.alias("key")).join(merged, "key", "left").drop("key").withColumn("text", F.col(f"c{at}"))


def _cuts(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[list, list[bool], list[bytes], list[list]]]:
    """Per slice: the first ``width`` columns, which texts are null, what is kept and what is removed."""
    for batch, data, offsets in text_slices(batches, "text"):
        raw, kept, removed = data.tobytes(), [], []
        for a, b, found in zip(offsets[:-1].tolist(), offsets[1:].tolist(), batch.column("found").to_pylist()):
            runs: list[dict[str, int]] = []
            for span in sorted(found or [], key=lambda s: s["start"]):
                if runs and span["start"] <= runs[-1]["end"]:
                    runs[-1]["end"] = max(runs[-1]["end"], span["end"])
                else:
                    runs.append(dict(span))
            edges = [0, *(e for r in runs for e in (r["start"], r["end"])), b - a]
            kept.append(b"".join(raw[a + s : a + e] for s, e in zip(edges[::2], edges[1::2])))
            removed.append(runs)
        yield batch.columns[:width], batch.column("text").is_null().to_pylist(), kept, removed

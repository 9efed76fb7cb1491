"""Bag-of-words features as long sparse tables ``(doc, term, weight)``.

Documents are never turned into one column per term: every table here has one row per
document and term that actually occurs, so its size follows the data, not the
vocabulary.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statframe.functions.text import tokenize


def add_tokens(docs: DataFrame, text: str, stop_words: Sequence[str] | None, out: str = "tokens") -> DataFrame:
    """Add the token list of each document (see ``functions.text.tokenize``)."""
    return docs.withColumn(out, tokenize(text, stop_words))


def term_counts(tokens: DataFrame, doc: str, tokens_col: str = "tokens", by: Sequence[str] = (), one_row: bool = False) -> DataFrame:
    """``(by..., doc, term, count)`` for every term occurring in a document.

    ``one_row`` says that no document has several rows. Each row is then counted by itself, so
    that a task needs no memory for the terms of all its documents.
    """
    if one_row:
        lists = tokens.select(*by, doc, F.sort_array(tokens_col).alias("_sorted"))
        new = lambda term, i: (i == 0) | ~term.eqNullSafe(F.get("_sorted", i - 1))
        starts = F.array_compact(F.transform("_sorted", lambda term, i: F.when(new(term, i), i)))
        end = lambda k: F.coalesce(F.get("_starts", k + 1), F.size("_sorted"))
        counted = F.transform(
            "_starts", lambda at, k: F.struct(F.get("_sorted", at).alias("term"), (end(k) - at).cast("long").alias("count"))
        )
        return lists.withColumn("_starts", starts).select(*by, doc, F.inline(counted))
    return (
        tokens.select(*by, doc, F.explode(tokens_col).alias("term"))
        .groupBy(*by, doc, "term")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def term_presence(counts: DataFrame, doc: str, by: Sequence[str] = ()) -> DataFrame:
    """``(by..., doc, term, weight=1)`` from a count table."""
    return counts.select(*by, doc, "term", F.lit(1).alias("weight"))


def document_frequency(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``(by..., term, doc_freq, total)``: documents holding the term and occurrences."""
    return counts.groupBy(*by, "term").agg(
        F.count(F.lit(1)).alias("doc_freq"), F.sum("count").cast("long").alias("total")
    )


def join_on_terms(entries: DataFrame, table: DataFrame, weight: str, keys: Sequence[str] = ("term",), share: int = 1000) -> DataFrame:
    """Inner join on ``keys`` that no frequent term can hold up.

    ``weight`` says how often each row of ``table`` is looked up. Rows with more than one in
    ``share`` of all look-ups are broadcast: there are fewer than ``share`` of them. Only the
    others are dealt out by term, so no term brings a task more than that share.
    """
    total = table.agg(F.sum(weight).alias("_all"))
    marked = table.crossJoin(F.broadcast(total))
    hot = F.col(weight) * share > F.col("_all")
    rare = entries.join(marked.where(~hot).drop("_all"), list(keys))
    return rare.unionByName(entries.join(F.broadcast(marked.where(hot).drop("_all")), list(keys)))


def tfidf(counts: DataFrame, doc: str, n_docs, by: Sequence[str] = ()) -> DataFrame:
    """Smoothed TF-IDF, unit length per document.

    ``raw = tf·(ln((1+N)/(1+df)) + 1)``; ``weight = raw / ||raw||₂`` over the document's
    terms. ``n_docs`` is a number or a DataFrame of ``(by..., n_docs)``.
    """
    df = document_frequency(counts, by).select(*by, "term", "doc_freq")
    joined = join_on_terms(counts, df, "doc_freq", [*by, "term"])
    if isinstance(n_docs, DataFrame):
        joined = joined.join(n_docs, list(by)) if by else joined.crossJoin(F.broadcast(n_docs))
        n = F.col("n_docs")
    else:
        n = F.lit(float(n_docs))
    raw = F.col("count") * (F.log((n + 1) / (F.col("doc_freq") + 1)) + 1)
    weighted = joined.select(*by, doc, "term", raw.alias("raw"))
    per_doc = Window.partitionBy(*by, doc)
    return weighted.select(
        *by, doc, "term", (F.col("raw") / F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(per_doc))).alias("weight")
    )


def sorted_positions(df: DataFrame, order: str, by: Sequence[str] = (), name: str = "term_id",
                     prefix: int = 3) -> DataFrame:
    """0-based position of every row in byte-wise order of the text column ``order``.

    Positions restart at 0 in each ``by`` group. Rows are grouped by the first
    ``prefix`` characters of the text, which sorts the groups the same way as the full
    strings. The per-prefix counts (a table with one row per prefix) give each prefix
    its offset, and only the rows of one prefix are ranked together, so no task has to
    hold the whole vocabulary. The result does not depend on partitioning.
    """
    by = list(by)
    keyed = df.withColumn("_px", F.substring(F.col(order), 1, prefix))
    counts = keyed.groupBy(*by, "_px").agg(F.count(F.lit(1)).alias("_n"))
    groups = Window.partitionBy(*by) if by else Window.partitionBy()
    offsets = counts.select(*by, "_px", (F.sum("_n").over(groups.orderBy("_px")) - F.col("_n")).alias("_off"))
    ranked = keyed.withColumn(
        "_rn", F.row_number().over(Window.partitionBy(*by, "_px").orderBy(order)) - 1
    )
    return ranked.join(offsets, [*by, "_px"]).withColumn(name, (F.col("_off") + F.col("_rn")).cast("long")).drop(
        "_px", "_rn", "_off"
    )


def vocabulary(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Every term (per ``by`` group) with its alphabetical 0-based id and frequencies."""
    freq = document_frequency(counts, by)
    return sorted_positions(freq, "term", by).select(*by, "term", "term_id", "doc_freq", "total")


def idf_weights(n_docs: int, doc_freq) -> float:
    return math.log((1 + n_docs) / (1 + doc_freq)) + 1

"""Approximate nearest neighbours through a kd-tree over few random projections."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statframe.session import stored


PROJECTIONS = 8
"""Even, so that the chi-square distribution has a closed form."""

CONFIDENCE = 0.995
LEAF = 32
SHARD_ROWS = 8_192
BLOCK_QUERIES = 1_024


def chi_square(x: np.ndarray | float, freedom: int = PROJECTIONS) -> np.ndarray | float:
    """Chance that a chi-square variable with an even number of degrees of freedom is below x."""
    half = np.asarray(x) / 2
    terms = sum(half**j / math.factorial(j) for j in range(freedom // 2))
    return 1 - np.exp(-half) * terms


def kd_leaves(points: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Split points at medians of their widest side; returns leaves and the boxes around them."""
    leaves, todo = [], [np.arange(len(points))]
    while todo:
        rows = todo.pop()
        own = points[rows]
        side = int(np.argmax(np.ptp(own, axis=0)))
        if len(rows) <= LEAF:
            leaves.append(rows)
            continue
        half = len(rows) // 2
        order = np.argpartition(own[:, side], half)
        todo += [rows[order[:half]], rows[order[half:]]]
    return leaves, np.array([points[r].min(axis=0) for r in leaves]), np.array([points[r].max(axis=0) for r in leaves])


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: numbers only, all finite, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _search(pdf: pd.DataFrame, wanted: int, confidence: float) -> pd.DataFrame:
    """Neighbours of one block of queries within one shard of the index."""
    is_query = pdf["is_query"].to_numpy()
    vectors = np.array(pdf["vector"].tolist(), dtype=np.float64)
    ids, copies = pdf["vec_id"].to_numpy(), pdf["ids"].to_numpy()
    index, queries = np.flatnonzero(~is_query), np.flatnonzero(is_query)
    columns = {"query_id": [], "vec_id": [], "score": []}
    if len(index) and len(queries):
        scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        norms = np.sqrt((scaled**2).sum(axis=1))
        unit = scaled / norms[:, None]
        directions = np.random.default_rng(7).standard_normal((vectors.shape[1], PROJECTIONS))
        projected = unit @ directions
        leaves, low, high = kd_leaves(projected[index])
        for q in queries:
            apart = np.maximum(0, np.maximum(low - projected[q], projected[q] - high))
            bound = (apart**2).sum(axis=1)
            order = np.argsort(bound, kind="stable")
            found, near, worst, at, step = [], [], math.inf, 0, 4
            while at < len(order):
                # a still unseen vector lies at least ``bound`` away in projection; were it nearer
                # than the worst one found, so large a projected distance would be this unlikely
                if worst < math.inf and bound[order[at]] > 1e-9 and (
                    worst < 1e-12 or chi_square(bound[order[at]] / worst) >= confidence
                ):
                    break
                rows = index[np.concatenate([leaves[k] for k in order[at : at + step]])]
                at, step = at + step, min(2 * step, 64)
                cosine = unit[rows] @ unit[q]
                found.append(rows)
                near.append(cosine)
                every, so_far = np.concatenate(found), np.concatenate(near)
                if len(every) > wanted:
                    # one more than wanted, as one class may hold the query itself
                    keep = np.flatnonzero(so_far >= np.partition(so_far, -wanted - 1)[-wanted - 1] - 1e-12)
                    found, near = [every[keep]], [so_far[keep]]
                    worst = max(0.0, 2 - 2 * float(np.partition(so_far, -wanted - 1)[-wanted - 1]))
            for row in np.concatenate(found):
                score = float(np.dot(scaled[q], scaled[row]) / (norms[q] * norms[row]))
                for other in copies[row]:
                    if other != ids[q]:
                        columns["query_id"].append(ids[q])
                        columns["vec_id"].append(other)
                        columns["score"].append(min(1.0, max(-1.0, score)))
    return pd.DataFrame(columns).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})


def nearest(vectors: DataFrame, is_query: Column, wanted: int = 5, confidence: float = CONFIDENCE) -> DataFrame:
    """The ``wanted`` vectors with the largest cosine to each query among all other rows.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` picks the queries. Every row
    is indexed, in shards of about ``SHARD_ROWS`` different vectors. Within a shard the
    leaves of a kd-tree over ``PROJECTIONS`` random projections are visited from the nearest
    on and their vectors compared in full, until a chi-square test says with ``confidence``
    that no unseen vector is nearer. The best of all shards make the result: query_id, rank
    from 1, vec_id and score, ties going to the smaller vec_id.

    Null, zero and non-finite vectors take no part, nor do rows without an id; vectors of
    different length are never compared. A vec_id that repeats with another vector counts once per vector as a neighbour,
    never as its own. Equal vectors are compared once and only their smallest ids kept, as
    many as one query can ever return.
    """
    rows = vectors.where("vec_id is not null").select(
        F.col("vec_id").cast("long"), F.col("embedding").alias("vector"), is_query.alias("is_query")
    )
    rows = rows.where(usable(F.col("vector")))
    first = Window.partitionBy("vector").orderBy("vec_id")
    ranked = rows.select("vec_id", "vector").distinct().withColumn("k", F.row_number().over(first)).where(F.col("k") <= wanted + 1)
    classes = ranked.groupBy("vector").agg(F.min("vec_id").alias("vec_id"), F.array_sort(F.collect_set("vec_id")).alias("ids"))
    classes = stored(classes, "vector-classes")
    queries = stored(rows.where("is_query").select("vec_id", "vector").distinct(), "vector-queries")
    shards = max(1, math.ceil(classes.count() / SHARD_ROWS))
    blocks = max(1, math.ceil(queries.count() / BLOCK_QUERIES))

    index = classes.select(
        F.pmod(F.xxhash64("vec_id"), F.lit(shards)).alias("shard"),
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
        F.lit(False).alias("is_query"), "vec_id", "vector", "ids",
    )
    asked = queries.select(
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard"),
        F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"),
        F.lit(True).alias("is_query"), "vec_id", "vector", F.array("vec_id").alias("ids"),
    )
    found = (
        index.unionByName(asked)
        .groupBy("shard", "block", F.size("vector").alias("length"))
        .applyInPandas(
            lambda pdf: _search(pdf, wanted, confidence), "query_id bigint, vec_id bigint, score double"
        )
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.distinct()
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= wanted)
        .select("query_id", "rank", "vec_id", "score")
    )

"""Hash-tree manifest of a document table: proofs for every row, and versions by path copying."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statframe.session import stored

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
"""Columns that a leaf stands for, in the order they are hashed."""

HEIGHT = 12
"""Levels of one block: by default one call builds the tree over 4,096 neighbouring nodes."""


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_digest(values: Sequence[Column]) -> Column:
    """SHA-256 over the values, each ``-`` if null, else its byte count, ``:`` and itself."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


class HashTree:
    """A binary hash tree that keeps all its versions.

    Nodes are only ever added. A changed leaf gets a new root and new nodes between the two;
    everything beside that path is shared with the version before.
    """

    def __init__(self, digests: Sequence[str], height: int | None = None):
        """Pair neighbours ``height`` times, or until one node is left. A last odd node is hashed alone."""
        self.nodes: list[tuple[str, int | None, int | None]] = [(d, None, None) for d in digests]
        level, self.height = list(range(len(digests))), 0
        while self.height < height if height is not None else len(level) > 1:
            level = [self._above(*level[i : i + 2]) for i in range(0, len(level), 2)]
            self.height += 1
        self.root = level[0]

    def _add(self, digest: str, left: int | None = None, right: int | None = None) -> int:
        self.nodes.append((digest, left, right))
        return len(self.nodes) - 1

    def _above(self, left: int, right: int | None = None) -> int:
        return self._add(_digest(self.nodes[left][0] + ("" if right is None else self.nodes[right][0])), left, right)

    def _trail(self, place: int) -> list[tuple[int, int | None, int]]:
        """Both children at every fork from the leaf up, and which of them leads to it."""
        trail, node = [], self.root
        for level in reversed(range(self.height)):
            _, left, right = self.nodes[node]
            side = place >> level & 1
            trail.append((left, right, side))
            node = right if side else left
        return trail[::-1]

    def steps(self, place: int) -> list[str]:
        """Siblings from the leaf up: ``<`` and the digest of a left one, ``>`` and a right one's, or nothing."""
        return [
            "<" + self.nodes[left][0] if side else "" if right is None else ">" + self.nodes[right][0]
            for left, right, side in self._trail(place)
        ]

    def changed(self, place: int, digest: str) -> int:
        """Root node of the version that has ``digest`` at ``place``."""
        node = self._add(digest)
        for left, right, side in self._trail(place):
            node = self._above(left, node) if side else self._above(node, right)
        return node


def climb(digest: str, steps: Sequence[str]) -> str:
    """Digest at the top that a node gives with these siblings."""
    for step in steps:
        digest = _digest(step[1:] + digest if step[:1] == "<" else digest + step[1:])
    return digest


def _block_tree(nodes: pd.DataFrame, height: int) -> HashTree:
    alone = nodes["n"].iloc[0] <= 1 << height
    return HashTree(nodes["digest"].tolist(), None if alone else height)


def _block(height: int) -> Column:
    return F.shiftright("place", height).alias("block")


def _numbered(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add each row's ``place`` in its ``tree`` by ``order``, and the tree's size ``n``.

    Rows are dealt out by ranges of (tree, order), so that a large tree spreads over many
    tasks, and each range is numbered by itself and shifted by the sizes of those before it.
    """
    ranged = rows.withColumn("_tie", F.monotonically_increasing_id()).repartitionByRange("tree", *order, "_tie")
    ranged = stored(ranged.withColumn("_range", F.spark_partition_id()), "ranges")
    sizes = ranged.groupBy("tree", "_range").agg(F.count("*").alias("_size"))
    tree = Window.partitionBy("tree")
    before = sizes.select(
        "tree",
        "_range",
        (F.sum("_size").over(tree.orderBy("_range")) - F.col("_size")).alias("_before"),
        F.sum("_size").over(tree).alias("n"),
    )
    rank = F.row_number().over(Window.partitionBy("tree", "_range").orderBy(*order, "_tie"))
    return (
        ranged.withColumn("_rank", rank)
        .join(before, ["tree", "_range"])
        .withColumn("place", F.col("_before") + F.col("_rank") - 1)
        .drop("_tie", "_range", "_rank", "_before")
    )


def _levels(leaves: DataFrame, height: int) -> list[DataFrame]:
    """The leaves, then the top nodes of their blocks, and so on until every tree has one node."""
    levels = [leaves]
    widest = leaves.agg(F.max("n")).first()[0] or 0
    while widest > 1:
        widest = -(-widest >> height)

        def top(nodes: pd.DataFrame) -> pd.DataFrame:
            tree = _block_tree(nodes.sort_values("place"), height)
            first = nodes.iloc[0]
            row = first["tree"], int(first["place"]) >> height, -(-int(first["n"]) >> height), tree.nodes[tree.root][0]
            return pd.DataFrame([row], columns=["tree", "place", "n", "digest"])

        nodes = levels[-1].select("tree", "place", "n", "digest", _block(height))
        tops = nodes.groupBy("tree", "block").applyInPandas(top, "tree string, place bigint, n bigint, digest string")
        levels.append(stored(tops, "tree-tops"))
    return levels


def _traced(nodes: DataFrame, parents: DataFrame, height: int) -> DataFrame:
    """Add to ``nodes`` their ``steps`` to the top and the digest ``folded`` that ``found`` gives there.

    ``parents`` holds the steps of the node above each block, by tree and place.
    """
    columns = nodes.columns

    def trace(nodes: pd.DataFrame, parent: pd.DataFrame) -> pd.DataFrame:
        nodes = nodes.sort_values("place")
        tree, beyond = _block_tree(nodes, height), list(parent["steps"].iloc[0])
        spots = range(len(nodes))
        tops = [tree.nodes[tree.changed(at, digest)][0] for at, digest in zip(spots, nodes["found"])]
        return nodes[columns].assign(steps=[tree.steps(at) + beyond for at in spots], folded=[climb(top, beyond) for top in tops])

    schema = nodes.withColumns({"steps": F.array(F.lit("")), "folded": F.lit("")}).schema
    blocks = nodes.withColumn("block", _block(height)).groupBy("tree", "block")
    above = parents.select("tree", F.col("place").alias("block"), "steps").groupBy("tree", "block")
    return blocks.cogroup(above).applyInPandas(trace, schema)


def _trace_all(levels: list[DataFrame], tops: DataFrame, height: int) -> DataFrame:
    """Steps of all leaves, worked out from the top of every tree down."""
    for nodes in reversed(levels[1:-1]):
        tops = stored(_traced(nodes.withColumn("found", F.col("digest")), tops, height), "tree-steps")
    return _traced(levels[0], tops, height)


def audit(documents: DataFrame, found: Mapping[str, str] | None = None, height: int = HEIGHT) -> DataFrame:
    """Build the manifest of ``documents`` and check every row against it.

    A row's leaf is the digest of its ``FIELDS``. The rows of a language form a tree by doc_id,
    and the tops of these trees, by language, form the tree that gives the root. ``found`` names,
    for any of the fields, the column with the value that was read back later. Each row read back
    makes a version of the tree: in its block of ``2 ** height`` leaves the nodes above it are copied, and
    the way goes on to the root through the untouched nodes beside it.

    Returns per row ``doc_id``, ``leaf``, ``subroot``, ``root``, ``proof`` (digests of the siblings
    from leaf to root, 64 digits each), ``folded_root`` (what the row read back leads to) and
    ``verified`` (whether that is the root). Null and empty values differ, and a null language
    comes first. Rows without doc_id come first in their language; rows that share one are ordered
    by leaf, and repeated rows each have a leaf. An empty table gives an empty result. Other
    columns are ignored. Whatever a text's length, only its digest leaves the first pass.
    """
    found = found or {}
    leaves = documents.select(
        F.col("doc_id"),
        F.coalesce(F.concat(F.lit("="), F.col("lang").cast("string")), F.lit("")).alias("tree"),
        leaf_digest([F.col(f) for f in FIELDS]).alias("digest"),
        leaf_digest([F.col(found.get(f, f)) for f in FIELDS]).alias("found"),
    )
    rows = stored(_numbered(stored(leaves, "leaves"), ["doc_id", "digest"]), "numbered-leaves")
    levels = _levels(rows, height)
    subroots = levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("lang"), "digest", F.col("digest").alias("found"))
    crown = _levels(stored(_numbered(subroots, ["lang"]), "subroots"), height)
    top = crown[-1].select("tree", "place", "digest", F.array().cast("array<string>").alias("steps"))
    tops = stored(_trace_all(crown, top, height), "subroot-steps").select(
        F.col("lang").alias("tree"), F.lit(0).cast("long").alias("place"), F.col("digest").alias("subroot"), "steps", F.col("folded").alias("root")
    )
    traced = _trace_all(levels, tops, height)
    return traced.join(tops.select("tree", "subroot", "root"), "tree").select(
        "doc_id",
        F.col("digest").alias("leaf"),
        "subroot",
        "root",
        F.array_join(F.transform("steps", lambda s: F.substring(s, 2, 64)), "").alias("proof"),
        F.col("folded").alias("folded_root"),
        (F.col("folded") == F.col("root")).alias("verified"),
    )

"""The manifest against a tree built in plain Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from statframe.llm import merkle_manifest

# Made-up rows: null and repeated ids, null values, a single-row language, non-ASCII text and a long one.
ROWS = [
    *((i, f"text {i}", "en", "web", 6) for i in range(37)),
    (100, None, None, None, None), (101, "", None, "", 0), (7, "text 7", "en", "web", 6), (None, "no id", "en", "web", 5),
    (50, "Été", "fr", "web", 3), (51, "x" * 200_000, "é", "book", 200_000), (52, "a", "z", "book", 1), (53, "b", "z", "book", 1),
]
DDL = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def _hash(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _leaf(doc_id, text, lang, source, n_chars):
    values = (doc_id, source, lang, n_chars, text)
    return _hash("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _tree(nodes):
    """Top of a tree and, per leaf, the siblings on its way up with their side."""
    ways, groups = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, joined = [], []
        for i in range(0, len(nodes), 2):
            pair = nodes[i : i + 2]
            for leaf in groups[i]:
                ways[leaf] += [(1, pair[1])] if len(pair) == 2 else [(1, "")]
            for leaf in groups[i + 1] if len(pair) == 2 else []:
                ways[leaf].append((0, pair[0]))
            joined.append(groups[i] + (groups[i + 1] if len(pair) == 2 else []))
            above.append(_hash("".join(pair)))
        nodes, groups = above, joined
    return nodes[0], ways


def _expected(rows, changed):
    langs = sorted({r[2] for r in rows}, key=lambda l: (l is not None, (l or "").encode()))
    trees = []
    for lang in langs:
        own = sorted((r for r in rows if r[2] == lang), key=lambda r: (r[0] is not None, r[0] or 0, _leaf(*r)))
        trees.append((own, *_tree([_leaf(*r) for r in own])))
    root, upper = _tree([t[1] for t in trees])
    out = []
    for (own, subroot, ways), beyond in zip(trees, upper):
        for row, way in zip(own, ways):
            digest = _leaf(*changed(row))
            for right, other in way + beyond:
                digest = _hash(digest + other if right else other + digest)
            out.append((row[0], _leaf(*row), subroot, root, "".join(o for _, o in way + beyond), digest, digest == root))
    return out


@pytest.mark.parametrize("height", [1, 2, 12])
def test_manifest_matches_plain_tree(spark, height):
    docs = spark.createDataFrame(ROWS, DDL).repartition(5)
    docs = docs.withColumns({"found": F.col("n_chars") + (F.col("doc_id") % 3 == 0).cast("int"), "tree": F.lit("a"), "meta.lang": F.lit("b")})
    changed = lambda r: r[:4] + (r[4] + (r[0] % 3 == 0) if None not in (r[0], r[4]) else None,)
    got = [tuple(r) for r in merkle_manifest.audit(docs, {"n_chars": "found"}, height).collect()]
    key = lambda r: tuple(str(v) for v in r)
    assert sorted(got, key=key) == sorted(_expected(ROWS, changed), key=key)


def test_few_rows(spark):
    docs = spark.createDataFrame(ROWS, DDL)
    assert merkle_manifest.audit(docs.where("false")).count() == 0
    [row] = merkle_manifest.audit(docs.where("doc_id = 50")).collect()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.proof == "" and row.verified


def test_versions_share_untouched_nodes():
    tree = merkle_manifest.HashTree([_hash(str(i)) for i in range(11)])
    size, root = len(tree.nodes), tree.nodes[tree.root][0]
    version = tree.changed(6, _hash("other"))
    assert len(tree.nodes) == size + tree.height + 1 and tree.nodes[tree.root][0] == root
    assert tree.nodes[version][0] == _tree([_hash("other" if i == 6 else str(i)) for i in range(11)])[0]

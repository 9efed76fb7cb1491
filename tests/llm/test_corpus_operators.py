"""Corpus operators against brute-force versions, on small made-up texts and odd rows."""

import itertools
import re
from collections import Counter
from math import lgamma, log, log10, pi

import numpy as np
import pytest
from pyspark.sql import functions as F

from statframe.llm import (
    context_tree,
    decontamination,
    license_scan,
    line_quality,
    main_text,
    near_duplicates,
    nearest_vectors,
    piece_codec,
    repeated_passages,
    url_filter,
)
from statframe.llm.components import components
from statframe.llm.suffix_array import suffix_array
from statframe.llm.text_buffers import SLICE_BYTES
from statframe.session import temporary_tables

SENTENCES = [f"{a} {b} walks slowly over the {c} bridge at {n} o'clock." for n, (a, b, c) in enumerate(
    itertools.product(["An old", "A young"], ["baker", "sailor", "painter"], ["stone", "iron", "Été"])
)]
TEXT = " ".join(SENTENCES)
# Made-up documents: copies, a repeated passage, odd rows and a repeated row.
ROWS = [
    (1, TEXT), (2, TEXT), (3, TEXT.replace("sailor", "Sailor")), (4, "Other words first. " + " ".join(SENTENCES[:4])),
    (5, None), (6, ""), (7, "  \n\t "), (8, "short text"), (8, "short text"), (None, "no id at all"),
    (9, "x" * 700), (10, "Short TEXT"), (11, " ".join(f"w{i}" for i in range(3000))),
]
DDL = "doc_id bigint, text string, score string, row string, found string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*row, "a", "b", "c") for row in ROWS], DDL)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DDL)


def _words(text, pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(pattern, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_suffix_array_matches_sorting():
    for size in range(9):
        for letters in itertools.product(b"ab", repeat=size):
            text = bytes(letters)
            assert suffix_array(text) == sorted(range(size), key=lambda i: text[i:])


def test_repeats_match_brute_force(docs, none):
    seen, want = set(), []
    for _, text in sorted({r for r in ROWS if r[0] is not None}, key=lambda r: r[0]):
        raw = (text or "").encode()
        cut = set()
        for i in range(len(raw) - 99):
            if raw[i : i + 100] in seen:
                cut |= set(range(i, i + 100))
            seen.add(raw[i : i + 100])
        want.append(bytes(b for i, b in enumerate(raw) if i not in cut))
    found = repeated_passages.remove_repeats(docs.where("doc_id is not null").distinct()).orderBy("doc_id").collect()
    assert [bytes(r.kept) for r in found] == want
    assert found[0].found == "c" and repeated_passages.remove_repeats(none).count() == 0
    assert repeated_passages.drop_repeats(docs).columns == docs.columns


def test_many_contexts_of_one_anchor(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "_BLOCK", 2)
    rows = spark.createDataFrame([(i, f"{i + 11:09d}" * 12 + TEXT[:160] + f"{31 * i + 900:09d}" * 12) for i in range(8)], "doc_id bigint, text string")
    kept = {r.doc_id: len(r.kept) for r in repeated_passages.remove_repeats(rows).collect()}
    whole = len(rows.first().text.encode())
    assert kept[0] == whole and all(kept[i] <= whole - 160 for i in range(1, 8))


def test_repeats_leave_only_spans_behind(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("statframe.session.work_root", lambda _: str(tmp_path))
    docs = spark.createDataFrame([(1, TEXT), (2, "Before. " + TEXT)], "doc_id bigint, text string")
    with temporary_tables():
        found = repeated_passages.remove_repeats(docs)
        assert {p.name.rsplit("-", 1)[0] for p in tmp_path.iterdir()} == {"whole-contexts", "shared-strings"}
        assert found.where("size(spans) > 0").count() == 1
    assert not list(tmp_path.iterdir())


def test_near_duplicates_match_brute_force(docs, none):
    sets = {}
    for doc_id, text in ROWS:
        w = _words(text)
        sets[doc_id] = {tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))} if w else set()
    alike = lambda a, b: a and b and 100 * len(a & b) >= 85 * len(a | b)
    want = {d: min([e for e in sets if e is not None and alike(sets[d], sets[e])] or [d]) for d in sets if d is not None}
    found = near_duplicates.near_duplicates(docs, 3, 85).collect()
    assert len(found) == len(ROWS)
    assert {r.doc_id: r.component_id for r in found if r.doc_id is not None} == want
    assert all(r.n_shingles == len(sets[r.doc_id]) for r in found)
    assert near_duplicates.near_duplicates(none).count() == 0


def test_components_of_a_chain(spark):
    edges = spark.range(50).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {tuple(r) for r in components(edges).collect()} == {(i, 0) for i in range(1, 51)}


def test_benchmark_overlap_matches_brute_force(docs, none, spark):
    items = [(1, SENTENCES[0] + " " + SENTENCES[1]), (2, "short text"), (2, "short text"), (3, None), (4, "")]
    found = decontamination.benchmark_overlap(docs, spark.createDataFrame(items, "item_id bigint, text string")).collect()
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    for row in found:
        text = next(t for d, t in ROWS if d == row.doc_id)
        words, hit, ids = _words(text, pattern), set(), set()
        for item, passage in items:
            terms = _words(passage, pattern)
            n = min(13, len(terms))
            for k in range(len(terms) - n + 1 if n else 0):
                for i in range(len(words) - n + 1):
                    if words[i : i + n] == terms[k : k + n]:
                        hit |= set(range(i, i + n))
                        ids.add(str(item))
        assert (row.n_words, row.n_hit, row.item_ids) == (len(words), len(hit), sorted(ids))
        assert row.contaminated == bool(hit and 20 * len(hit) >= len(words))
    assert decontamination.benchmark_overlap(none, spark.createDataFrame(items, "item_id bigint, text string")).count() == 0


def test_pieces_round_trip(docs, none):
    model = piece_codec.load_pieces()
    odd = ["▁marker ▁", "日本語 😀", "a\x00b", " lead", "tail ", "x" * 300]
    tokens = piece_codec.encode(docs.unionByName(docs.limit(6).withColumn("text", F.lit("\n".join(odd)))), model)
    assert Counter(r.text for r in piece_codec.decode(tokens, model).collect())["\n".join(odd)] == 6
    back = piece_codec.decode(piece_codec.encode(docs, model), model)
    assert Counter((r.doc_id, r.text) for r in back.collect()) == Counter((d, t or "") for d, t in ROWS)
    assert piece_codec.encode(none, model).count() == 0


def test_context_tree_scores(docs, none):
    learn = F.col("doc_id") != 4
    found = context_tree.score_documents(docs, learn).collect()
    counts = Counter(w for d, t in ROWS if d not in (4, None) for w in [*_words(t), None])
    total = sum(counts.values())
    for row in found:
        tokens = [*_words(next(t for d, t in ROWS if d == row.doc_id)), None]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(tokens), sum(counts[w] > 0 for w in tokens), total)
        assert row.base_score == pytest.approx(sum(log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens))
        assert row.score < 0
    bits = {r.doc_id: r.bits_per_byte for r in found}
    assert bits[1] < 2 < bits[None]
    assert context_tree.score_documents(none, learn).count() == 0


def _tree_score(text, training):
    """Log10 probability of a text by context-tree weighting, node by node."""
    depth, end = context_tree.DEPTH, 255
    counts = Counter()

    def decisions(text):
        data = bytes([end] * depth) + re.sub("[A-Z]", lambda m: m[0].lower(), text or "").encode() + bytes([end])
        for at in range(depth, len(data)):
            bits = f"{data[at]:08b}"
            yield from ((data[at - depth : at], bits[:k], bits[k]) for k in range(8))

    for context, prefix, bit in itertools.chain.from_iterable(map(decisions, training)):
        counts.update((context[depth - d :], prefix, bit) for d in range(depth + 1))
    nodes = {(c, p) for c, p, _ in counts}
    own = {n: lgamma(counts[*n, "0"] + 0.5) + lgamma(counts[*n, "1"] + 0.5) - lgamma(counts[*n, "0"] + counts[*n, "1"] + 1) - log(pi) for n in nodes}
    weighted, below = {}, Counter()
    for context, prefix in sorted(nodes, key=lambda n: -len(n[0])):
        node = context, prefix
        weighted[node] = own[node] if len(context) == depth else np.logaddexp(own[node], below[node]) - log(2)
        below[context[1:], prefix] += weighted[node] if context else 0
    total = 0
    for context, prefix, bit in decisions(text):
        chance = None
        for d in range(depth, -1, -1):
            node = context[depth - d :], prefix
            if node in nodes:
                here = (counts[*node, bit] + 0.5) / (counts[*node, "0"] + counts[*node, "1"] + 1)
                share = 1 / (1 + np.exp(np.clip(below[node] - own[node], -700, 700)))
                chance = here if chance is None else share * here + (1 - share) * chance
        total += log10(0.5 if chance is None else chance)
    return total


def test_context_tree_works_on_small_chunks(spark):
    rows = spark.range(12).select(F.col("id").alias("doc_id"), F.repeat(F.lit("so many words "), 40_000).alias("text"), F.lit(True).alias("learn"))
    found = context_tree._slices(rows.coalesce(1)).collect()
    sizes = [int(context_tree._opened(bytes(chunk))[1][-1]) for row in found for chunk in row.chunks]
    assert sum(sizes) == 12 * 14 * 40_000 and max(sizes) <= SLICE_BYTES


def test_context_tree_matches_brute_force(spark):
    # Made-up texts; the last two hold the same words in another order.
    texts = [TEXT[:400], "Été\n à  la mer", None, "the iron bridge over the stone", "stone the over bridge iron the"]
    rows = spark.createDataFrame([*enumerate(texts)], "doc_id bigint, text string")
    found = {r.doc_id: r.score for r in context_tree.score_documents(rows, F.col("doc_id") < 3).collect()}
    assert found == {i: pytest.approx(_tree_score(t, texts[:3]), rel=1e-5) for i, t in enumerate(texts)}
    assert found[3] > found[4] + 1


def test_quality_on_held_out_documents(spark, sf01, none):
    documents = spark.read.parquet(f"{sf01}/documents.parquet")
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    model = line_quality.train(documents, labels.where("doc_id % 3 != 1"))
    found = line_quality.score(documents, model).join(labels.where("doc_id % 3 = 1"), "doc_id").toPandas()
    assert ((found.score >= 0.5) == (found.quality == 1)).mean() > 0.95
    assert line_quality.score(none, model).count() == 0 and line_quality.train(none, labels) is None


def test_nearest_vectors(spark):
    draw = np.random.default_rng(5).standard_normal((400, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(draw)] + [(400 + i, draw[0].tolist()) for i in range(9)]
    rows += [(500, None), (501, [0.0] * 16), (502, [float("nan")] * 16), (None, draw[1].tolist())]
    found = nearest_vectors.nearest(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), F.col("vec_id") % 50 == 0)
    got = {(r.query_id, r["rank"]): r.vec_id for r in found.collect()}
    assert [got[0, k] for k in range(1, 6)] == [400, 401, 402, 403, 404]
    unit = draw / np.linalg.norm(draw, axis=1, keepdims=True)
    best = lambda q: set(np.argsort(-(unit @ unit[q]))[1:6])
    hits = sum(len(best(q) & {got[q, k] for k in range(1, 6)}) for q in range(50, 400, 50))
    assert hits >= 0.9 * 35 and 500 not in {q for q, _ in got}


def test_minimum_cut_is_cheapest():
    draw = np.random.default_rng(3)
    for _ in range(60):
        costs = draw.normal(size=5).tolist()
        edges = {(a, b): float(draw.random()) for a in range(5) for b in range(a + 1, 5) if draw.random() < 0.6}
        price = lambda label: sum(abs(c) for c, k in zip(costs, label) if (c > 0) != k) + sum(
            w for (a, b), w in edges.items() if label[a] != label[b]
        )
        best = min(map(price, itertools.product([False, True], repeat=5)))
        assert price(main_text.minimum_cut(costs, edges)) == pytest.approx(best)


def test_main_text_of_a_page(spark):
    # A made-up page with everything that is to go.
    page = (
        "<header>Site</header><nav><a href=/>Home</a></nav><div class='cookie-notice'>We use cookies here.</div>"
        "<article><h1>A &amp; B</h1><p>First<br>part <b>bold</b>.<p>Second  part.</article>"
        "<section id=comments><p>Nice post, I liked it a lot.</p></section><script>var a='</p>';</script><footer>f</footer>"
    )
    rows = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "", "")], "page_id bigint, url string, html string")
    found = {r.page_id: (r.text, r.n_chars) for r in main_text.extract(rows).collect()}
    want = "A & B\nFirst part bold.\nSecond part."
    assert found == {1: (want, len(want)), 2: ("", 0), 3: ("", 0)}


def test_licences_are_inherited(spark):
    rows = [
        ("a/LICENSE", "Released under the MIT License."), ("a/b/x.py", "code"), ("a/b/y.py", "# Licensed under CC BY-NC 4.0.\ncode"),
        ("z.py", "the terms of version 3"), ("a/n.py", None), (None, "MIT License"),
    ]
    found = {r.path: r.license for r in license_scan.scan(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert found == {"a/LICENSE": "MIT", "a/b/x.py": "MIT", "a/b/y.py": "CC-BY-NC-4.0", "z.py": None, "a/n.py": "MIT", None: None}


def test_url_rules_come_before_the_model(spark):
    # Made-up addresses.
    labelled = [(f"https://{h}.example.com/en/1", b) for h, b in [("cheap-pills", 1), ("pills-shop", 1), ("library", 0), ("weather", 0)]]
    model = url_filter.train(spark.createDataFrame(labelled, "url string, blocked int"))
    rules = [url_filter.Rule("org", "/", "allow"), url_filter.Rule("example.org", "/es/", "block")]
    urls = ["http://A.example.ORG/es/1?q", "http://example.org/en/1", "https://new-pills.example.com/en/2", None, "badexample.org/es/"]
    rows = spark.createDataFrame([*enumerate(urls)], "page_id bigint, url string")
    found = {r.page_id: r for r in url_filter.judge(rows, rules, model).collect()}
    assert (found[0].host, found[0].path, found[0].rule, found[0].verdict) == ("a.example.org", "/es/1", "example.org/es/", "block")
    assert (found[1].rule, found[1].verdict) == ("org/", "allow")
    assert (found[2].rule, found[2].verdict) == (None, "block")
    assert (found[3].host, found[3].path, found[4].host) == ("", "", "")

"""Periodic runs against a brute-force search, and the grammar behind them."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from statframe.llm import periodic_runs
from statframe.llm.recompression import Grammar


def _runs(words):
    out = {}
    for q in range(1, len(words) // 2 + 1):
        at = 0
        while at + q < len(words):
            end = at + q
            while end < len(words) and words[end] == words[end - q]:
                end += 1
            if end - at >= max(12, 2 * q):
                out.setdefault((at, end - at), q)
            at = max(at + 1, end - q + 1)
    return sorted((s, n, q) for (s, n), q in out.items())


def _texts():
    draw = random.Random(3)
    for size in range(60):
        yield draw.choices("ab", k=size)
    for size in range(12, 200, 3):
        part = draw.choices("abcdefgh", k=draw.randrange(1, 30))
        text = (part * 40)[: draw.randrange(12, 160)]
        yield draw.choices("abcd", k=draw.randrange(20)) + text + text[: draw.randrange(len(text))] + draw.choices("abcd", k=size % 17)
    yield ["a"] * 300
    fib = ["a"], ["a", "b"]
    for _ in range(9):
        fib = fib[1], fib[1] + fib[0]
    yield fib[1]


def test_extensions_match_comparing():
    draw = np.random.default_rng(1)
    for letters in (1, 2, 5):
        text = np.append(draw.integers(0, letters, 400), [99])
        x, y = draw.integers(0, 400, (2, 3000))
        x, y = x[x != y], y[x != y]
        want = [next(k for k in range(400) if text[a + k] != text[b + k]) for a, b in zip(np.minimum(x, y), np.maximum(x, y))]
        assert Grammar(text).extensions(x, y).tolist() == want


def test_runs_match_brute_force(spark):
    texts = [" ".join(t) for t in _texts()]
    # Made-up odd rows: no text, white space only, a repeated row, no id, a very long text.
    rows = [*enumerate(texts), (900, None), (901, " \t\n"), (0, texts[0]), (None, texts[70]), (902, "w " * 30_000 + " ".join(f"x{i}" for i in range(9000)))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumns({"runs": F.lit("a"), "meta.lang": F.lit("b")})
    found = periodic_runs.collapse_runs(docs).collect()
    assert len(found) == len(rows)
    given = dict(rows)
    for row in found:
        words = re.findall(r"[^\x20\x09-\x0D]+", given[row.doc_id] or "")
        want = [(0, 30_000, 1)] if row.doc_id == 902 else _runs(words)
        assert [tuple(r) for r in row.runs] == want
        gone = {i for s, n, q in want for i in range(s + q, s + n)}
        assert row.n_words == len(words) and row.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)
    assert periodic_runs.collapse_runs(docs.where("false")).count() == 0

"""Repeated word windows against a brute-force version."""

import random
import re
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from statframe.llm import repeated_windows


def _expected(rows, width):
    texts = {r: re.findall(r"[^\x20\x09-\x0D]+", r[1] or "") for r in rows}
    places = defaultdict(set)
    for row, words in texts.items():
        for i in range(len(words) - width + 1):
            places[tuple(words[i : i + width])].add((row, i))
    cut = defaultdict(set)
    for found in places.values():
        for row, i in found if len(found) > 1 else ():
            cut[row] |= set(range(i, i + width))
    return sorted(
        ((r[0], len(texts[r]), len(cut[r]), " ".join(w for i, w in enumerate(texts[r]) if i not in cut[r])) for r in rows), key=str
    )


def test_windows_match_brute_force(spark):
    draw = random.Random(5)
    text = lambda n: draw.choices(["a", "b", "Été", "dd", "e"], k=n)
    shared = text(90)
    # Made-up rows: shared passages, copies, a text that repeats itself, odd and repeated rows.
    rows = [(i, " ".join(text(draw.randrange(80)) + shared[draw.randrange(40) :] + text(draw.randrange(80)))) for i in range(30)]
    rows += [(i, "\t".join(text(60))) for i in range(30, 60)]
    rows += [(60, " ".join(shared[:30] * 3)), (61, None), (62, ""), (63, " \n "), (64, "x" * 3000), (None, rows[0][1]), (None, "few words")]
    rows += [(1, rows[2][1]), (70, " ".join(f"w{i}" for i in range(50_000))), rows[0], (80, " ".join(f"once{i}" for i in range(99)))]
    rows.append(rows[-1])
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(7)
    docs = docs.withColumns({"sum": F.lit("a"), "starts": F.lit("b"), "meta.lang": F.lit("c")})
    for width in (1, 8, 35):
        got = repeated_windows.drop_repeated_windows(docs, width).distinct().collect()
        assert sorted((tuple(r) for r in got), key=str) == _expected(set(rows), width)
    assert repeated_windows.drop_repeated_windows(docs, 35).count() == len(rows)
    assert repeated_windows.drop_repeated_windows(docs.where("false")).count() == 0


def test_full_sketch_loses_nothing(spark, monkeypatch):
    rows = [(i, " ".join(f"{i % 3}w{k}" for k in range(60))) for i in range(5)]
    monkeypatch.setattr(repeated_windows, "slot_filter", lambda cells: np.full(1 << 23, 255, np.uint8))
    got = repeated_windows.drop_repeated_windows(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(tuple(r) for r in got) == _expected(rows, 35)

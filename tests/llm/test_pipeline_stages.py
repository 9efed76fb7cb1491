"""Every pipeline stage on a small made-up corpus with odd rows and clashing column names."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline


def _text(seed, n):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghijklmnop", k=6)) for _ in range(n))


ITEM = _text(99, 20)
BASE = _text(1, 200)
ROWS = [
    (1, BASE), (2, BASE), (3, BASE + " one more"), (4, _text(4, 100)), (4, _text(4, 100)), (5, None), (6, ""), (None, _text(7, 50)),
    (8, _text(8, 30) + " " + ITEM), (None, _text(9, 30) + " " + ITEM), (8, _text(10, 60)), (11, _text(11, 80) + " " + _text(4, 40)),
    (12, _text(12, 20_000)),
]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame(ROWS, "doc_id bigint, text string")
    docs = docs.select("text", "doc_id", F.length("text").alias("n_chars"), F.lit("en").alias("meta.lang"), F.lit(3).alias("key"), F.lit(4).alias("row"))
    docs.repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("q", ITEM), (None, None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    labels = [(i, i % 2, 0) for i in (1, 4, 8, 12)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return spark.read.parquet(f"{folder}/documents.parquet"), folder


def _rows(found):
    return sorted(((r.doc_id, r.text) for r in found.collect()), key=str)


def test_good_documents_stay_whole(spark, corpus):
    docs, folder = corpus
    found = pipeline.keep_good_quality(spark, docs, folder)
    assert found.columns == docs.columns and set(_rows(found)) <= set(ROWS)


def test_one_of_each_group_stays(spark, corpus):
    docs, folder = corpus
    found = pipeline.keep_one_of_each_group(spark, docs, folder)
    want = [r for r in dict.fromkeys(ROWS) if r[0] not in (2, 3)]
    assert found.columns == docs.columns and _rows(found) == sorted(want, key=str)


def test_repeated_passages_go(spark, corpus):
    docs, folder = corpus
    found = pipeline.cut_repeats(spark, docs, folder)
    texts = dict(_rows(found.where("doc_id in (1, 2, 11)")))
    assert found.columns == docs.columns and found.count() == len(ROWS)
    assert texts[1] == BASE and texts[2] == "" and texts[11].strip() == _text(11, 80)
    assert found.where("n_chars != length(text)").count() == 0


def test_contaminated_rows_go_one_by_one(spark, corpus):
    docs, folder = corpus
    found = pipeline.drop_contaminated(spark, docs, folder)
    want = [r for r in ROWS if ITEM not in (r[1] or "")]
    assert found.columns == docs.columns and _rows(found) == sorted(want, key=str)


def test_tokens_give_the_text_back(spark, corpus):
    docs, folder = corpus
    found = pipeline.tokenise(spark, docs, folder)
    assert [(i, t or "") for i, t in _rows(found)] == [(i, t or "") for i, t in sorted(((a, b or "") for a, b in ROWS), key=str)]


def test_stages_take_an_empty_table(spark, corpus):
    docs, folder = corpus
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs.where("false"), folder).count() == 0

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from statframe.operators import text
from statframe.plans import speech
from statframe.schemas import TABLES
from statframe.session import read_published
from tests.oracle import assert_same, duck

ORACLE_CASES = [
    (speech.speech_ingest, speech.SPEECH_INGEST_SQL),
    (speech.speech_tokens, speech.SPEECH_TOKENS_SQL),
    (speech.speech_term_counts, speech.SPEECH_TERM_COUNTS_SQL),
    (speech.speech_term_presence, speech.SPEECH_TERM_PRESENCE_SQL),
    (speech.speech_vocabulary, speech.SPEECH_VOCABULARY_SQL),
    (speech.speech_tfidf, speech.SPEECH_TFIDF_SQL),
    (speech.labeled_corpora, speech.LABELED_CORPORA_SQL),
    (speech.speech_label_split, speech.SPEECH_LABEL_SPLIT_SQL),
]


# Where an id repeats with equal text length, which labels are kept is left open, so
# label-bearing results are compared on the table without such ties only.
LABEL_FREE = {speech.speech_tokens, speech.speech_term_counts, speech.speech_term_presence,
              speech.speech_vocabulary, speech.speech_tfidf}


@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=[j.__name__ for j, _ in ORACLE_CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, job, sql):
    if folder == "odd" and job not in LABEL_FREE:
        pytest.skip("repeated ids with equal text length keep an unspecified label row")
    path = f"{data_root}/{folder}"
    assert_same(job(spark, path), path, sql)


def test_clean_text_cases(spark):
    from statframe.functions.text import clean_text, tokenize

    # Made-up sentences for the test.
    rows = [("NaN is nan\tbut kenanor and financial stay\nnané too",), ("Don't 2x café a",)]
    df = spark.createDataFrame(rows, "t string")
    got = [r[0] for r in df.select(clean_text("t")).collect()]
    assert got[0] == "  is   but kenanor and financial stay nané too"
    toks = df.select(tokenize("t")).collect()[1][0]
    assert toks == ["don", "t", "x", "caf", "a"]
    sub = df.select(clean_text("t", substring=True)).collect()[0][0]
    assert "fi cial" in sub


def test_tfidf_hand_case(spark):
    from statframe.operators import text

    docs = spark.createDataFrame([(1, "x y"), (2, "x")], "id int, t string")
    toks = text.add_tokens(docs, "t", [])
    got = {(r[0], r[1]): r[2] for r in text.tfidf(text.term_counts(toks, "id"), "id", 2).collect()}
    assert got[(1, "x")] == pytest.approx(0.5797, abs=1e-4)
    assert got[(1, "y")] == pytest.approx(0.8148, abs=1e-4)
    assert got[(2, "x")] == pytest.approx(1.0)


def _brute_nb(spark, folder, bernoulli=False):
    split = {(r["id"]): r for r in speech.speech_label_split(spark, folder).where("label = 'party_num'").collect()}
    counts = {}
    for r in speech.speech_term_counts(spark, folder).collect():
        counts.setdefault(r["id"], Counter())[r["term"]] = r["count"]
    train = [i for i, r in split.items() if r["side"] == "train"]
    test = [i for i, r in split.items() if r["side"] == "test"]
    vocab = sorted({t for i in train for t in counts.get(i, {})})
    classes = [0, 1]
    prior = {c: sum(split[i]["value"] == c for i in train) / len(train) for c in classes}
    out = {}
    if not bernoulli:
        nct = {c: Counter() for c in classes}
        for i in train:
            nct[split[i]["value"]].update(counts.get(i, {}))
        nc = {c: sum(nct[c].values()) for c in classes}
        for i in test:
            s = {c: math.log(prior[c]) + sum(n * math.log((nct[c][t] + 1) / (nc[c] + len(vocab)))
                                              for t, n in counts.get(i, {}).items() if t in set(vocab)) for c in classes}
            out[i] = s
    else:
        dfc = {c: Counter() for c in classes}
        ncl = Counter(split[i]["value"] for i in train)
        for i in train:
            dfc[split[i]["value"]].update(set(counts.get(i, {})))
        for i in test:
            present = set(counts.get(i, {}))
            s = {}
            for c in classes:
                tot = math.log(prior[c])
                for t in vocab:
                    p = (dfc[c][t] + 1) / (ncl[c] + 2)
                    tot += math.log(p) if t in present else math.log(1 - p)
                s[c] = tot
            out[i] = s
    return out


def test_multinomial_nb_matches_brute_force(spark, sf001):
    scores = _brute_nb(spark, sf001)
    got = {r["id"]: r["prediction"] for r in speech.multinomial_nb(spark, sf001).collect()}
    assert got.keys() == scores.keys()
    for i, s in scores.items():
        assert got[i] == (1 if s[1] > s[0] else 0)
    probs = {(r["id"], r["class"]): r["probability"] for r in speech.nb_probabilities(spark, sf001).collect()}
    for i, s in scores.items():
        m = max(s.values())
        z = sum(math.exp(v - m) for v in s.values())
        for c in (0, 1):
            assert probs[(i, c)] == pytest.approx(round(math.exp(s[c] - m) / z, 2), abs=1e-9)


def test_bernoulli_nb_matches_brute_force(spark, sf001):
    scores = _brute_nb(spark, sf001, bernoulli=True)
    got = {r["id"]: r["prediction"] for r in speech.bernoulli_nb(spark, sf001).collect()}
    for i, s in scores.items():
        assert got[i] == (1 if s[1] > s[0] else 0)


def test_nb_prior_only_hand_case(spark):
    from statframe.operators import bayes, text

    train = spark.createDataFrame([(1, 0), (2, 0), (3, 0), (4, 1)], "id int, actual int")
    tc = spark.createDataFrame([(1, "a", 1), (2, "b", 1), (3, "a", 2), (4, "c", 1)], "id int, term string, count long")
    test = spark.createDataFrame([(9, 0)], "id int, actual int")
    tec = spark.createDataFrame([], "id int, term string, count long")
    probs = {r["class"]: r["probability"] for r in bayes.class_probabilities(
        bayes.multinomial_nb_scores(train, tc, test, tec, "id", "actual"), "id").collect()}
    assert probs == {0: 0.75, 1: 0.25}


@pytest.mark.parametrize("job", [speech.linear_svm, speech.sigmoid_svm, speech.polynomial_svm])
def test_svm_beats_majority(spark, sf01, job):
    pred = job(spark, sf01).collect()
    actual = [r["actual"] for r in pred]
    acc = sum(r["actual"] == r["prediction"] for r in pred) / len(pred)
    majority = max(Counter(actual).values()) / len(actual)
    assert acc >= majority


def test_classifier_grid_one_label(spark, sf001, tmp_path):
    rows = speech.speech_classifier_grid(spark, sf001, labels=["party_num", "winner"], out_dir=str(tmp_path)).collect()
    assert len(rows) == 30
    for label in ("party_num", "winner"):
        mine = [r for r in rows if r["label"] == label]
        assert sorted(r["rank"] for r in mine) == list(range(1, 16))
        assert {r["model"] for r in mine} == {f"{f}{i}" for f in speech.GRID for i in (1, 2, 3)}
        assert len({r["n_test"] for r in mine}) == 1
        tf = {r["model"]: r["accuracy"] for r in mine}
        assert tf["tf2"] == tf["tf3"]
        assert all(0 <= r["accuracy"] <= 1 for r in mine)


def test_grid_reports_fits_and_labels_without_speeches(spark, sf001, tmp_path):
    # Made-up gap: no speech has the second label.
    speeches = spark.read.parquet(f"{sf001}/speeches.parquet").withColumn("cpi", F.lit(None).cast("int"))
    speeches.write.parquet(f"{tmp_path}/speeches.parquet")
    rows = speech.speech_classifier_grid(spark, str(tmp_path), labels=["party_num", "cpi"], out_dir=f"{tmp_path}/out").collect()
    assert Counter(r.label for r in rows) == {"party_num": 15, "cpi": 15}
    assert all(r.n_test == 0 and r.accuracy is None for r in rows if r.label == "cpi")
    fits = [f for f in read_published(spark, f"{tmp_path}/out/fits").collect() if f.label == "party_num"]
    assert len(fits) == 15 and all(f.converged for f in fits)
    # every training speech is a landmark here, so the features of true kernels miss nothing
    assert max(f.missed for f in fits if not f.model.startswith("sig")) < 1e-5


def _speeches(spark, folder, texts, label):
    """A table of made-up speeches for a test, with one label."""
    full = spark.read.parquet(folder).schema
    rows = spark.createDataFrame(
        [(i, t, label(t)) for i, t in enumerate(texts)], "id bigint, text_01 string, party_num int"
    )
    return rows.select(*[F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in full])


def _accuracy(rows):
    rows = rows.collect()
    return sum(r.actual == r.prediction for r in rows) / len(rows)


def test_one_term_separates(spark, sf001, tmp_path):
    draw = np.random.default_rng(4)
    texts = [" ".join([*draw.choice(["tax", "road", "farm", "sea", "vote"], 20), *["peace"] * (i % 2)]) for i in range(700)]
    table = _speeches(spark, f"{sf001}/speeches.parquet", texts, lambda t: int("peace" in t))
    table.write.parquet(f"{tmp_path}/speeches.parquet")
    assert _accuracy(speech.linear_svm(spark, str(tmp_path))) == 1.0


def test_polynomial_kernel_separates_products(spark, sf001, tmp_path):
    draw = np.random.default_rng(5)
    texts = [f"{'north' if a else 'south'} {'river' if b else 'mountain'} {c}" for a, b, c in
             zip(draw.integers(0, 2, 300), draw.integers(0, 2, 300), draw.choice(["tax", "road", "farm"], 300))]
    table = _speeches(spark, f"{sf001}/speeches.parquet", texts, lambda t: int(("north" in t) == ("river" in t)))
    table.write.parquet(f"{tmp_path}/speeches.parquet")
    assert _accuracy(speech.polynomial_svm(spark, str(tmp_path))) == 1.0
    assert _accuracy(speech.linear_svm(spark, str(tmp_path))) < 0.8


def test_frequent_terms_join(spark):
    from statframe.operators import text

    entries = spark.createDataFrame([(i, t) for i in range(50) for t in ("the", f"w{i}")], "id int, term string")
    table = entries.groupBy("term").agg(F.count("*").alias("n"))
    got = text.join_on_terms(entries, table, "n", share=10)
    assert sorted(got.collect()) == sorted(entries.join(table, "term").collect())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_backtest_equals_separate_fits(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    kept = speech.assemble_speeches(spark.read.parquet(f"{path}/speeches.parquet"), ("speech_year",)).collect()
    terms = {r.id: Counter(r.tokens) for r in speech.speech_tokens(spark, path).collect()}
    want = {}
    for label in speech.SPEECH_LABELS:
        own = [r for r in kept if r[label] is not None]
        for year in {r.speech_year for r in own}:
            train, test = [r for r in own if r.speech_year < year], [r for r in own if r.speech_year == year]
            if not train:
                continue
            docs = Counter(r[label] for r in train)
            words = {c: sum((terms[r.id] for r in train if r[label] == c), Counter()) for c in (0, 1)}
            known = set(words[0]) | set(words[1])
            score = lambda r, c: math.log(docs[c] / len(train)) + sum(
                n * math.log((words[c][t] + 1) / (words[c].total() + len(known))) for t, n in terms[r.id].items() if t in known
            )
            said = [0 if not docs[1] else 1 if not docs[0] else int(score(r, 1) - score(r, 0) > 1e-9) for r in test]
            usual = int(docs[1] > docs[0])
            right = sum(s == r[label] for s, r in zip(said, test))
            want[label, year] = (len(train), len(test), right, right / len(test), sum(r[label] == usual for r in test) / len(test))
    got = {(r.label, r.speech_year): tuple(r)[2:] for r in speech.speech_backtest_by_year(spark, path).collect()}
    assert got == want and len(want) > 30


def test_equally_long_versions(spark):
    """Made-up versions of one speech: neither their order nor how they are batched decides."""
    rows = [(1, "tax road"), (1, "sea vote"), (1, "farm sea"), (1, "short")]
    names = [*speech.SPEECH_TEXT_PIECES, *speech.SPEECH_LABELS]
    table = lambda rs: spark.createDataFrame(rs, "id long, t string").select(
        "id", *[F.col("t").alias(n) if n == "text_01" else F.lit(None).cast("string").alias(n) for n in names]
    )
    kept = lambda rs: speech.assemble_speeches(table(rs)).first().text
    assert kept(rows) == kept(rows[::-1]) == kept([(1, kept(rows[:2])), (1, kept(rows[2:]))])


def test_missing_labels_equal_separate_fits(spark, data_root, tmp_path):
    path = f"{data_root}/odd"
    kept = speech.clean_speeches(spark, path).collect()
    terms = {r.id: Counter(r.tokens) for r in speech.speech_tokens(spark, path).collect()}
    found = {(r.label, r.id): r for r in speech.speech_missing_labels(spark, path, out_dir=str(tmp_path)).collect()}
    whole = {r.id: r for r in read_published(spark, f"{tmp_path}/speeches").collect()}
    assert found.keys() == {(label, r.id) for label in speech.SPEECH_LABELS for r in kept if r[label] is None} and len(whole) == len(kept)
    for label in speech.SPEECH_LABELS:
        train = [r for r in kept if r[label] is not None]
        docs = Counter(r[label] for r in train)
        words = {c: sum((terms[r.id] for r in train if r[label] == c), Counter()) for c in (0, 1)}
        known = set(words[0]) | set(words[1])
        for row in kept:
            assert (label in whole[row.id].filled) == (row[label] is None)
            if row[label] is not None:
                assert whole[row.id][label] == row[label]
                continue
            score = [math.log(docs[c] / len(train)) + sum(n * math.log((words[c][t] + 1) / (words[c].total() + len(known)))
                                                         for t, n in terms[row.id].items() if t in known) for c in (0, 1)]
            got = found[label, row.id]
            assert got.n_train == len(train) and got.prediction == whole[row.id][label] == int(score[1] - score[0] > 1e-9)
            assert got.probability == pytest.approx(1 / (1 + math.exp(-abs(score[1] - score[0]))), abs=1e-9)


def test_terms_are_counted_document_by_document(spark, sf001, capsys):
    docs = spark.createDataFrame([(1, ["b", "a", "b"]), (2, []), (3, None), (None, ["a"])], "id int, tokens array<string>")
    own = text.term_counts(docs, "id", one_row=True)
    assert sorted(map(tuple, own.collect()), key=str) == [(1, "a", 1), (1, "b", 2), (None, "a", 1)]
    assert own.schema["count"].dataType == text.term_counts(docs, "id").schema["count"].dataType
    speech.speech_term_counts(spark, sf001).explain()
    assert "HashAggregate" not in capsys.readouterr().out  # it would hold all terms of a task's speeches


def test_naive_bayes_report_assembles_the_speeches_once(spark, tmp_path, monkeypatch):
    # Made-up speeches for the test.
    words = ["taxes", "peace", "farm", "union", "trade"]
    rows = [{"id": i, "party_num": i % 2, "text_01": f"{words[i % 5]} {words[i * i % 5]} {'left' if i % 4 else 'right'}"} for i in range(30)]
    folder = str(tmp_path)
    spark.createDataFrame(rows, TABLES["speeches"]).write.parquet(f"{folder}/speeches.parquet")
    calls, assemble = [], speech.clean_speeches
    monkeypatch.setattr(speech, "clean_speeches", lambda *given: calls.append(given) or assemble(*given))
    speech.speech_naive_bayes_report(spark, folder, out_dir=f"{folder}/out")
    assert len(calls) == 1
    found = read_published(spark, f"{folder}/out/predictions").where("model = 'bernoulli'").drop("model")
    assert sorted(found.collect()) == sorted(speech.bernoulli_nb(spark, folder).collect())
    found = read_published(spark, f"{folder}/out/probabilities")
    assert sorted(found.collect()) == sorted(speech.nb_probabilities(spark, folder).collect())

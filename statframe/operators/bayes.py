"""Naive Bayes text classifiers fitted and applied with joins and aggregates.

Training is a grouped count over the sparse term table; scoring joins each test
document's terms to the per-class log-probabilities and sums them per document and
class. The per-class tables have one row per vocabulary term and class.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statframe.operators.text import join_on_terms
from statframe.session import stored


def _classes(train_docs: DataFrame, label: str) -> DataFrame:
    """One row per class with its training documents and log prior."""
    per_class = train_docs.groupBy(F.col(label).alias("class")).agg(F.count(F.lit(1)).alias("n_docs"))
    total = F.sum("n_docs").over(Window.partitionBy())
    return per_class.withColumn("log_prior", F.log(F.col("n_docs") / total))


def _score_table(test_docs: DataFrame, doc: str, classes: DataFrame, sparse_scores: DataFrame) -> DataFrame:
    """Every (test document, class) pair with prior + per-class constant + sparse sum."""
    # Classes are the distinct values of a label: a handful of rows.
    base = test_docs.select(doc).distinct().crossJoin(F.broadcast(classes.select("class", "log_prior", "const")))
    return base.join(sparse_scores, [doc, "class"], "left").select(
        doc, "class", (F.col("log_prior") + F.col("const") + F.coalesce(F.col("s"), F.lit(0.0))).alias("score")
    )


def multinomial_nb_scores(
    train_docs: DataFrame, train_counts: DataFrame, test_docs: DataFrame, test_counts: DataFrame,
    doc: str, label: str, alpha: float = 1.0,
) -> DataFrame:
    """``(doc, class, score)`` with ``score = ln P(c) + Σ count·ln P(t|c)``.

    ``P(t|c) = (n_ct + α)/(n_c + α|V|)`` with V the training terms; terms outside V are
    ignored and a document without known terms scores its prior.
    """
    classes = _classes(train_docs, label)
    labelled = train_counts.join(train_docs.select(doc, F.col(label).alias("class")), doc)
    n_ct = labelled.groupBy("term", "class").agg(F.sum("count").alias("n_ct"))
    vocab = train_counts.groupBy("term").agg(F.count("*").alias("rows"))
    v_size = vocab.agg(F.count(F.lit(1)).alias("v"))
    n_c = n_ct.groupBy("class").agg(F.sum("n_ct").alias("n_c"))
    class_tab = classes.join(n_c, "class", "left").crossJoin(F.broadcast(v_size)).withColumn(
        "_den", F.log(F.coalesce(F.col("n_c"), F.lit(0)) + F.lit(alpha) * F.col("v"))
    ).withColumn("const", F.lit(0.0))
    logp = (
        vocab.crossJoin(F.broadcast(class_tab.select("class", "_den")))
        .join(n_ct, ["term", "class"], "left")
        .select("term", "class", "rows", (F.log(F.coalesce(F.col("n_ct"), F.lit(0)) + F.lit(alpha)) - F.col("_den")).alias("logp"))
    )
    sparse = join_on_terms(test_counts, stored(logp, "term-weights"), "rows").groupBy(doc, "class").agg(F.sum(F.col("count") * F.col("logp")).alias("s"))
    return _score_table(test_docs, doc, class_tab, sparse)


def bernoulli_nb_scores(
    train_docs: DataFrame, train_presence: DataFrame, test_docs: DataFrame, test_presence: DataFrame,
    doc: str, label: str, alpha: float = 1.0,
) -> DataFrame:
    """``(doc, class, score)`` of Bernoulli naive Bayes over the training vocabulary.

    ``p = (df_ct + α)/(N_c + 2α)``. Absent terms count too: each class carries the
    constant ``Σ_t ln(1 − p)`` and a present term adds ``ln p − ln(1 − p)``.
    """
    classes = _classes(train_docs, label)
    labelled = train_presence.join(train_docs.select(doc, F.col(label).alias("class")), doc)
    df_ct = labelled.groupBy("term", "class").agg(F.count(F.lit(1)).alias("df_ct"))
    vocab = train_presence.groupBy("term").agg(F.count("*").alias("rows"))
    p = (
        vocab.crossJoin(F.broadcast(classes.select("class", "n_docs")))
        .join(df_ct, ["term", "class"], "left")
        .withColumn("p", (F.coalesce(F.col("df_ct"), F.lit(0)) + F.lit(alpha)) / (F.col("n_docs") + 2 * F.lit(alpha)))
        .select("term", "class", "rows", F.log1p(-F.col("p")).alias("l0"), (F.log("p") - F.log1p(-F.col("p"))).alias("gain"))
    )
    p = stored(p, "term-weights")
    const = p.groupBy("class").agg(F.sum("l0").alias("const"))
    class_tab = classes.join(const, "class", "left").fillna(0.0, subset=["const"])
    sparse = join_on_terms(test_presence, p, "rows").groupBy(doc, "class").agg(F.sum("gain").alias("s"))
    return _score_table(test_docs, doc, class_tab, sparse)


def predict_from_scores(scores: DataFrame, doc: str) -> DataFrame:
    """``(doc, prediction)``: the class with the largest score, ties to the smallest class."""
    return scores.groupBy(doc).agg(
        F.max_by(F.col("class"), F.struct(F.col("score"), -F.col("class"))).alias("prediction")
    )


def class_probabilities(scores: DataFrame, doc: str, places: int | None = 2) -> DataFrame:
    """``(doc, class, probability)`` by a stable log-sum-exp per document."""
    w = Window.partitionBy(doc)
    top = F.max("score").over(w)
    shifted = scores.withColumn("_e", F.exp(F.col("score") - top))
    prob = F.col("_e") / F.sum("_e").over(w)
    if places is not None:
        prob = F.bround(prob, places)
    return shifted.select(doc, "class", prob.alias("probability"))


def backtest(docs: DataFrame, counts: DataFrame, outcomes: int, alpha: float = 1.0) -> DataFrame:
    """Test multinomial models on every period, each learned from all periods before it.

    ``docs`` has ``id``, ``period`` and ``value``, an array with the 0, 1 or null of each of the
    ``outcomes``; ``counts`` has ``id``, ``term`` and ``count``. One pass adds up each term per period,
    and running sums over the periods are the models of all of them, for all outcomes at once.

    Returns one row per outcome and period with training and test documents: ``outcome`` (its
    place), ``period``, ``n_train``, ``n_test``, ``correct`` and ``usual``, how many test documents
    have the class that is more frequent in training. Scores less than 1e-9 apart, and equal
    classes, count as class 0. Later periods never change a row.
    """
    each = range(outcomes)
    has = lambda k, c: F.col("value")[k] == c
    array = lambda parts: F.array(*[F.coalesce(p, F.lit(0)) for p in parts])
    classes = [(k, c) for k in each for c in (0, 1)]
    before = Window.orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    earlier = lambda column, window: array([F.sum(F.col(column)[i]).over(window) for i in range(2 * outcomes)])

    used = (
        counts.join(docs, "id")
        .groupBy("term", "period")
        .agg(F.count("*").alias("rows"), array([F.sum(F.when(has(k, c), F.col("count"))) for k, c in classes]).alias("used"))
    )
    # a term has one row per period, and a table of periods has few rows
    terms = used.select("term", "period", "rows", "used", earlier("used", before.partitionBy("term")).alias("seen"))
    terms = stored(terms, "terms-by-period")
    known = lambda k, column="seen": F.col(column)[2 * k] + F.col(column)[2 * k + 1] > 0
    new = lambda k: F.count_if(known(k, "used") & ~known(k))
    words = terms.groupBy("period").agg(
        array([F.sum(F.col("used")[i]) for i in range(2 * outcomes)]).alias("words"), array([new(k) for k in each for _ in (0, 1)]).alias("new")
    )
    texts = docs.groupBy("period").agg(array([F.count_if(has(k, c)) for k, c in classes]).alias("texts"))
    none = F.array(*[F.lit(0).cast("long")] * (2 * outcomes))
    periods = texts.join(words, "period", "left").select("period", "texts", *[F.coalesce(c, none).alias(c) for c in ("words", "new")])
    periods = periods.select("period", *[earlier(c, before).alias(c) for c in ("texts", "words", "new")])

    weight = lambda k, c: F.sum(F.when(known(k), F.col("count") * F.log(F.col("seen")[2 * k + c] + alpha)))
    tokens = lambda k: F.sum(F.when(known(k), F.col("count")))
    entries = counts.join(docs.select("id", "period"), "id")
    sums = join_on_terms(entries, terms.select("term", "period", "rows", "seen"), "rows", ["term", "period"]).groupBy("id").agg(
        array([weight(k, c) for k, c in classes]).alias("weights"), array([tokens(k) for k in each]).alias("tokens")
    )
    rows = docs.join(F.broadcast(periods), "period").join(sums, "id", "left")

    def score(k: int, c: int) -> Column:
        at = 2 * k + c
        prior = F.log(F.col("texts")[at] / (F.col("texts")[2 * k] + F.col("texts")[2 * k + 1]))
        size = F.log(F.col("words")[at] + alpha * F.col("new")[at])
        return prior + F.coalesce(F.col("weights")[at] - F.col("tokens")[k] * size, F.lit(0.0))

    def judged(k: int) -> Column:
        zeros, ones = F.col("texts")[2 * k], F.col("texts")[2 * k + 1]
        said = F.when(ones == 0, 0).when(zeros == 0, 1).otherwise((score(k, 1) - score(k, 0) > 1e-9).cast("int"))
        return F.struct(
            F.lit(k).alias("outcome"), F.col("value")[k].alias("actual"), said.alias("said"),
            (ones > zeros).cast("int").alias("usual"), (zeros + ones).alias("n_train"),
        )

    cases = rows.select("period", F.inline(F.array(*map(judged, each)))).where("actual IS NOT NULL AND n_train > 0")
    return cases.groupBy("outcome", "period").agg(
        F.first("n_train").alias("n_train"), F.count("*").alias("n_test"),
        F.count_if(F.col("actual") == F.col("said")).alias("correct"), F.count_if(F.col("actual") == F.col("usual")).alias("usual"),
    )


def fill_in(docs: DataFrame, counts: DataFrame, outcomes: int, alpha: float = 1.0) -> DataFrame:
    """Predict the outcomes that documents lack from the documents that have them.

    ``docs`` and ``counts`` are as for ``backtest``, without periods. Each outcome has a multinomial
    model of its own, and one pass over the terms trains them all. Returns one row per outcome and
    document without it: ``outcome``, ``id``, ``n_train``, ``prediction`` and ``probability``. Equal scores
    count as class 0, a class without documents is never predicted, and an outcome that no document
    has gives nulls.
    """
    classes = [(k, c) for k in range(outcomes) for c in (0, 1)]
    has = lambda k, c: F.col("value")[k] == c
    known = lambda k: F.col("seen")[2 * k] + F.col("seen")[2 * k + 1] > 0
    seen = [F.coalesce(F.sum(F.when(has(k, c), F.col("count"))), F.lit(0)) for k, c in classes]
    terms = stored(counts.join(docs, "id").groupBy("term").agg(F.count("*").alias("rows"), F.array(*seen).alias("seen")), "term-counts")
    words = terms.agg(*[F.sum(F.col("seen")[i]) for i in range(2 * outcomes)], *[F.count_if(known(k)) for k in range(outcomes)]).first()
    texts = docs.agg(*[F.count_if(has(k, c)) for k, c in classes]).first()

    def weight(k: int, c: int) -> Column:
        size = math.log(((words[2 * k + c] or 0) + alpha * words[2 * outcomes + k]) or 1.0)
        return F.sum(F.when(known(k), F.col("count") * (F.log(F.col("seen")[2 * k + c] + alpha) - size)).otherwise(0.0))

    lacking = docs.where(F.exists("value", lambda v: v.isNull())).select("id", "value")
    sums = join_on_terms(counts.join(lacking.select("id"), "id"), terms, "rows").groupBy("id").agg(F.array(*[weight(k, c) for k, c in classes]).alias("weights"))

    def judged(k: int) -> Column:
        zeros, ones = texts[2 * k], texts[2 * k + 1]
        if zeros and ones:
            ahead = F.coalesce(F.col("weights")[2 * k + 1] - F.col("weights")[2 * k], F.lit(0.0)) + math.log(ones / zeros)
            said, sure = (ahead > 1e-9).cast("int"), 1 / (1 + F.exp(-F.abs(ahead)))
        else:
            said, sure = (F.lit(int(ones > 0)), F.lit(1.0)) if zeros or ones else (F.lit(None).cast("int"), F.lit(None).cast("double"))
        lacks = F.col("value")[k].isNull().alias("lacks")
        return F.struct(F.lit(k).alias("outcome"), lacks, F.lit(zeros + ones).cast("long").alias("n_train"), said.alias("prediction"), sure.alias("probability"))

    rows = lacking.join(sums, "id", "left").select("id", F.inline(F.array(*map(judged, range(outcomes)))))
    return rows.where("lacks").select("outcome", "id", "n_train", "prediction", "probability")

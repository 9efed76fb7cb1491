"""Speech jobs: assembling text, bag-of-words features, naive Bayes and SVM classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statframe.functions.hashing import hash_uniform
from statframe.functions.stopwords import ENGLISH_STOP_WORDS
from statframe.functions.text import clean_text, concat_text
from statframe.operators import bayes, landmarks, svm, text
from statframe.operators.split import exact_split, test_share
from statframe.schemas import COMPLETE_SPEECH_LABELS, SPEECH_LABELS, SPEECH_TEXT_PIECES
from statframe.session import discard, fresh_work_path, publish, stored, temporary_tables
from statframe.sources.tables import read_table

SEED = 1234
FIRST_LABEL = "party_num"


def assemble_speeches(raw: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per id: pieces joined by a space, newlines/tabs and the word 'nan' removed.

    A repeated id keeps its longest assembled text. ``extra`` columns of the kept row
    are carried along.
    """
    carried = [*SPEECH_LABELS, *extra]
    joined = raw.select("id", clean_text(concat_text(SPEECH_TEXT_PIECES)).alias("text"), *carried)
    # equally long versions are told apart by checksum: neither order nor batches decide
    version = F.struct(F.length("text"), F.md5("text"), "text", *carried)
    # dealt out first: ids rarely repeat, and sorting whole input files by id would save nothing
    return joined.repartition("id").groupBy("id").agg(F.max(version).alias("_r")).select("id", "_r.text", *[F.col(f"_r.{c}").alias(c) for c in carried])


def clean_speeches(spark: SparkSession, folder: str) -> DataFrame:
    return assemble_speeches(read_table(spark, folder, "speeches"))


def speech_ingest(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write one clean row per speech with its text and fifteen labels; returns it."""
    from statframe.session import work_path

    out = out_dir or work_path(spark, "speech_ingest")
    return spark.read.parquet(publish(clean_speeches(spark, folder), f"{out}/speeches"))


def tokenized(spark: SparkSession, folder: str, stop_words=None) -> DataFrame:
    stop = ENGLISH_STOP_WORDS if stop_words is None else stop_words
    return text.add_tokens(clean_speeches(spark, folder), "text", stop)


def speech_tokens(spark: SparkSession, folder: str, stop_words=None) -> DataFrame:
    """Lower-case a-z tokens of every speech without stop words, in text order."""
    toks = tokenized(spark, folder, stop_words)
    return toks.select("id", "tokens", F.size("tokens").cast("int").alias("n_tokens"))


def speech_term_counts(spark: SparkSession, folder: str, stop_words=None) -> DataFrame:
    """Occurrences of each term in each speech, as a long sparse table."""
    return text.term_counts(tokenized(spark, folder, stop_words), "id", one_row=True)


def speech_term_presence(spark: SparkSession, folder: str, stop_words=None) -> DataFrame:
    """Binary presence of each term in each speech."""
    return text.term_presence(speech_term_counts(spark, folder, stop_words), "id")


def speech_tfidf(spark: SparkSession, folder: str, stop_words=None) -> DataFrame:
    """Unit-length smoothed TF-IDF weights of each speech's terms."""
    toks = tokenized(spark, folder, stop_words)
    counts = text.term_counts(toks, "id", one_row=True)
    n_docs = toks.agg(F.count(F.lit(1)).alias("n_docs"))
    return text.tfidf(counts, "id", n_docs)


def speech_vocabulary(spark: SparkSession, folder: str, stop_words=None) -> DataFrame:
    """Every speech term in byte order with its id, document frequency and occurrences."""
    return text.vocabulary(speech_term_counts(spark, folder, stop_words))


def labelled_long(clean: DataFrame, labels=SPEECH_LABELS) -> DataFrame:
    """``(label, id, value)`` for every speech whose label is present."""
    stacked = clean.select(
        "id",
        F.inline(F.array(*[F.struct(F.lit(l).alias("label"), F.col(l).alias("value")) for l in labels])),
    )
    return stacked.where(F.col("value").isNotNull()).select("label", "id", "value")


def labeled_corpora(spark: SparkSession, folder: str, stop_words=None) -> DataFrame:
    """Per label: the vocabulary of the speeches carrying that label, with frequencies."""
    toks = tokenized(spark, folder, stop_words)
    has = toks.select("id", "tokens", *[F.col(label).isNotNull().alias(label) for label in SPEECH_LABELS])
    counted = [F.count_if(label).alias(label) for label in SPEECH_LABELS]
    # every speech and term is counted for all labels at once, so no row is copied per label
    used = text.term_counts(has, "id", by=SPEECH_LABELS, one_row=True).groupBy("term").agg(*counted)
    by_label = lambda name: F.inline(F.array(*[F.struct(F.lit(l).alias("label"), F.col(l).alias(name)) for l in SPEECH_LABELS]))
    freq = used.select("term", by_label("doc_freq")).where("doc_freq > 0")
    sizes = has.agg(*counted).select(by_label("n_docs"))
    numbered = text.sorted_positions(freq, "term", ["label"])
    return numbered.join(F.broadcast(sizes), "label").select("label", "term", "term_id", "doc_freq", "n_docs")


def label_split(clean: DataFrame, seed: int = SEED, labels=SPEECH_LABELS) -> DataFrame:
    """Per label: exactly ceil(0.3·m) of the m labelled speeches test, the rest train."""
    long = labelled_long(clean, labels)
    return exact_split(long, "id", seed, train_count=test_share(3), by=["label"]).select("label", "id", "value", "side")


def speech_label_split(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    """The reproducible 70/30 split of every label's speeches."""
    return label_split(clean_speeches(spark, folder), seed)


SPEECH_LABEL_SPLIT_SQL = "WITH long AS (" + " UNION ALL ".join(
    f"SELECT '{l}' AS label, id, {l} AS value FROM (SELECT DISTINCT id, {l} FROM speeches) WHERE {l} IS NOT NULL"
    for l in SPEECH_LABELS
) + """),
r AS (SELECT *, ('0x' || substr(md5('1234:' || id::VARCHAR), 1, 8))::UBIGINT::DOUBLE / 4294967296.0 AS u FROM long),
k AS (SELECT *, row_number() OVER (PARTITION BY label ORDER BY u, id) AS rn, count(*) OVER (PARTITION BY label) AS m FROM r)
SELECT label, id, value, CASE WHEN rn <= m - ((3 * m + 9) // 10) THEN 'train' ELSE 'test' END AS side FROM k
"""


# --- naive Bayes on the first label ------------------------------------------------------

def _first_label_sets(spark: SparkSession, folder: str, label: str = FIRST_LABEL, seed: int = SEED, stop_words=None):
    # These tables feed several steps of the split and the models: each is written once in
    # the shared folder, so that no branch assembles and tokenises the speeches again.
    toks = stored(tokenized(spark, folder, stop_words).drop("text"), "speech-tokens")
    split = label_split(toks.select("id", *SPEECH_LABELS), seed, [label])
    docs = stored(split.select("id", F.col("value").alias("actual"), "side"), "speech-sides")
    counts = stored(text.term_counts(toks, "id", one_row=True), "speech-terms")
    discard(toks)
    train_docs = docs.where("side = 'train'")
    test_docs = docs.where("side = 'test'")
    train_counts = counts.join(train_docs.select("id"), "id")
    test_counts = counts.join(test_docs.select("id"), "id")
    return train_docs, test_docs, train_counts, test_counts


def _multinomial_scores(sets) -> DataFrame:
    train, test, train_counts, test_counts = sets
    return bayes.multinomial_nb_scores(train, train_counts, test, test_counts, "id", "actual")


def _bernoulli_scores(sets) -> DataFrame:
    train, test, train_counts, test_counts = sets
    return bayes.bernoulli_nb_scores(
        train, text.term_presence(train_counts, "id"), test, text.term_presence(test_counts, "id"), "id", "actual"
    )


def multinomial_scores(spark, folder, label=FIRST_LABEL, seed=SEED, stop_words=None):
    sets = _first_label_sets(spark, folder, label, seed, stop_words)
    return sets[1], _multinomial_scores(sets)


def bernoulli_scores(spark, folder, label=FIRST_LABEL, seed=SEED, stop_words=None):
    sets = _first_label_sets(spark, folder, label, seed, stop_words)
    return sets[1], _bernoulli_scores(sets)


def _predictions(test: DataFrame, scores: DataFrame) -> DataFrame:
    pred = bayes.predict_from_scores(scores, "id")
    return test.select("id", "actual").join(pred, "id").select("id", F.col("actual").cast("int"), F.col("prediction").cast("int"))


def _rounded_probabilities(scores: DataFrame) -> DataFrame:
    return bayes.class_probabilities(scores, "id").select("id", F.col("class").cast("int"), "probability")


def multinomial_nb(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    """Multinomial naive Bayes on term counts for the first label: test predictions."""
    return _predictions(*multinomial_scores(spark, folder, seed=seed))


def nb_probabilities(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    """Class probabilities of the multinomial model per test speech, rounded to 2 places."""
    return _rounded_probabilities(multinomial_scores(spark, folder, seed=seed)[1])


def bernoulli_nb(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    """Bernoulli naive Bayes on term presence for the first label: test predictions."""
    return _predictions(*bernoulli_scores(spark, folder, seed=seed))


def speech_backtest_by_year(spark: SparkSession, folder: str, labels=SPEECH_LABELS, stop_words=None) -> DataFrame:
    """Do speeches foretell an election not yet seen? Each year's are judged by what all earlier years teach.

    One multinomial naive Bayes model per label and year. ``baseline`` is the share that always
    naming the more frequent class of the earlier years gets right.
    """
    stop = ENGLISH_STOP_WORDS if stop_words is None else stop_words
    kept = assemble_speeches(read_table(spark, folder, "speeches"), ("speech_year",))
    toks = stored(text.add_tokens(kept, "text", stop).drop("text"), "speech-tokens")
    docs = toks.select("id", F.col("speech_year").alias("period"), F.array(*labels).alias("value"))
    found = bayes.backtest(docs, stored(text.term_counts(toks, "id", one_row=True), "speech-terms"), len(labels))
    return found.select(
        F.get(F.array(*map(F.lit, labels)), F.col("outcome")).alias("label"),
        F.col("period").alias("speech_year"),
        "n_train",
        "n_test",
        "correct",
        (F.col("correct") / F.col("n_test")).alias("accuracy"),
        (F.col("usual") / F.col("n_test")).alias("baseline"),
    )


def speech_missing_labels(spark: SparkSession, folder: str, stop_words=None, out_dir: str | None = None) -> DataFrame:
    """Fill in the labels that speeches lack, each learned from all speeches that have it.

    Writes every speech with all fifteen labels below ``out_dir``; its ``filled`` column names those that were
    predicted.
    """
    from statframe.session import work_path

    out = out_dir or work_path(spark, "speech_missing_labels")
    toks = stored(tokenized(spark, folder, ENGLISH_STOP_WORDS if stop_words is None else stop_words), "speech-tokens")
    docs = toks.select("id", F.array(*SPEECH_LABELS).alias("value"))
    found = bayes.fill_in(docs, stored(text.term_counts(toks, "id", one_row=True), "speech-terms"), len(SPEECH_LABELS))
    label = F.get(F.array(*map(F.lit, SPEECH_LABELS)), F.col("outcome")).alias("label")
    found = stored(found.select(label, "id", "n_train", "prediction", "probability"), "predicted-labels")
    said = found.where("prediction IS NOT NULL").groupBy("id").agg(
        F.map_from_entries(F.collect_list(F.struct("label", "prediction"))).alias("said"), F.array_sort(F.collect_list("label")).alias("filled")
    )
    whole = toks.join(said, "id", "left").select(
        "id", "text", *[F.coalesce(F.col(l), F.try_element_at("said", F.lit(l))).alias(l) for l in SPEECH_LABELS],
        F.coalesce("filled", F.array().cast("array<string>")).alias("filled"),
    )
    publish(whole, f"{out}/speeches")
    return found


def speech_nb_top_terms(spark: SparkSession, folder: str, k: int = 20, seed: int = SEED) -> DataFrame:
    """The ``k`` terms that speak most for each class of the first label, by naive Bayes log ratio.

    The ratio is that of the term's smoothed probability in the class and in the other one,
    as the multinomial model learns them. Equal ratios are ordered by term.
    """
    docs, _, counts, _ = _first_label_sets(spark, folder, seed=seed)
    used = lambda value: F.sum(F.when(F.col("actual") == value, F.col("count")).otherwise(0))
    terms = stored(counts.join(docs, "id").groupBy("term").agg(used(0).alias("n0"), used(1).alias("n1")), "class-terms")
    sums = terms.agg(F.count("*").alias("v"), F.sum("n0").alias("all0"), F.sum("n1").alias("all1"))
    parts = []
    for value, other in ((0, 1), (1, 0)):
        # the quotient alone decides the order, and equal quotients are exactly equal
        quotient = (F.col(f"n{value}") + 1) / (F.col(f"n{other}") + 1)
        top = terms.withColumn("quotient", quotient).orderBy(F.desc("quotient"), "term").limit(k)
        scale = F.log((F.col(f"all{other}") + F.col("v")) / (F.col(f"all{value}") + F.col("v")))
        parts.append(
            top.crossJoin(F.broadcast(sums)).select(
                F.lit(value).alias("class"),
                F.row_number().over(Window.orderBy(F.desc("quotient"), "term")).alias("rank"),
                "term",
                (F.log("quotient") + scale).alias("log_ratio"),
                F.col(f"n{value}").alias("n_class"),
                F.col(f"n{other}").alias("n_other"),
            )
        )
    return parts[0].unionByName(parts[1])


def speech_naive_bayes_report(spark: SparkSession, folder: str, seed: int = SEED, out_dir: str | None = None) -> DataFrame:
    """Both naive Bayes models for the first label, with confusion matrices and class reports.

    Writes predictions, confusion matrices, class reports and the multinomial model's
    rounded probabilities below ``out_dir``; returns the class reports.
    """
    from statframe.operators.evaluate import classification_report, confusion_matrix
    from statframe.session import work_path

    out = out_dir or work_path(spark, "speech_naive_bayes_report")
    # both models learn from the same split and term counts
    sets = _first_label_sets(spark, folder, seed=seed)
    multinomial = stored(_multinomial_scores(sets), "speech-scores")
    preds = _predictions(sets[1], multinomial).withColumn("model", F.lit("multinomial")).unionByName(
        _predictions(sets[1], _bernoulli_scores(sets)).withColumn("model", F.lit("bernoulli"))
    )
    preds = spark.read.parquet(publish(preds, f"{out}/predictions")).withColumnRenamed("prediction", "predicted")
    conf = spark.read.parquet(publish(confusion_matrix(preds, ["model"]), f"{out}/confusion"))
    publish(_rounded_probabilities(multinomial), f"{out}/probabilities")
    return spark.read.parquet(publish(classification_report(conf, ["model"]), f"{out}/report"))


# --- support-vector classifiers ------------------------------------------------------------

# Grid of (family, cost) in report order; model names are family plus position 1-3.
GRID = {
    "reg": [0.01, 1.0, 100.0],
    "bool": [100.0, 1.0, 0.01],
    "tf": [0.001, 1.0, 1.0],
    "sig": [10.0, 1000.0, 0.001],
    "poly": [1000.0, 10.0, 0.001],
}


def _classifier_features(spark, folder, families, labels, seed, stop_words, out) -> tuple[DataFrame, list[tuple[int, str]]]:
    """Features of all labelled speeches for every label and family, written below ``out``; see ``landmarks``."""
    with temporary_tables():
        toks = stored(tokenized(spark, folder, stop_words).drop("text"), "speech-tokens")
        split = stored(label_split(toks.select("id", *SPEECH_LABELS), seed, labels), "speech-sides")
        own = lambda label, what, missing: F.coalesce(F.max(F.when(F.col("label") == label, what)), F.lit(missing))
        sides = split.groupBy("id").agg(
            F.array(*[own(label, F.col("value"), -1) for label in labels]).alias("value"),
            F.array(*[own(label, F.col("side") == "train", False) for label in labels]).alias("train"),
        )
        documents = stored(toks.select("id", "tokens").join(sides, "id"), "speech-documents")
        discard(toks, split)
        counts = stored(text.term_counts(documents, "id", one_row=True), "speech-terms")
        features, spaces = landmarks.document_features(documents, counts, families, lambda: [hash_uniform("id", seed), "id"])
        discard(counts)
        features = svm.by_space(features, documents.count())
        return spark.read.schema(features.schema).parquet(publish(features, out)), spaces


def _svm_job(spark, folder, family, cost, seed=SEED, stop_words=None) -> DataFrame:
    features, _ = _classifier_features(spark, folder, [family], [FIRST_LABEL], seed, stop_words, fresh_work_path(spark, "speech-features"))
    models = [svm.Model(0, cost)]
    svm.fit(features.where("train"), models)
    return svm.predict(features.where("not train"), models).select("id", "actual", "prediction")


def linear_svm(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    """Linear SVM (C = 1) on term counts for the first label: test predictions."""
    return _svm_job(spark, folder, "reg", 1.0, seed)


def sigmoid_svm(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    """Sigmoid-kernel SVM (C = 10) on term presence for the first label: test predictions."""
    return _svm_job(spark, folder, "sig", 10.0, seed)


def polynomial_svm(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    """Degree-two polynomial-kernel SVM (C = 10) on term presence for the first label: test predictions."""
    return _svm_job(spark, folder, "poly", 10.0, seed)


def speech_classifier_grid(
    spark: SparkSession, folder: str, seed: int = SEED, labels=SPEECH_LABELS, out_dir: str | None = None, stop_words=None
) -> DataFrame:
    """Fifteen SVM settings for every label, scored on each label's hold-out third.

    All settings of all labels are fitted together: every pass over the features moves each
    fit one step on. Writes the features, the score table and the overall top 20 below
    ``out_dir``, and returns the scores with their rank per label. ``fits`` tells for each
    setting how many passes it took, whether it converged, and which share of the kernel its
    features miss. A label without test speeches has a null accuracy.
    """
    from statframe.session import work_path

    out = out_dir or work_path(spark, "speech_classifier_grid")
    features, spaces = _classifier_features(spark, folder, list(GRID), labels, seed, stop_words, f"{out}/features")
    settings = [(space, cost, f"{family}{place}") for space, (_, family) in enumerate(spaces) for place, cost in enumerate(GRID[family], 1)]
    models = [svm.Model(space, cost) for space, cost, _ in settings]
    svm.fit(features.where("train"), models)
    given = [
        (number, labels[spaces[space][0]], name, cost, space, model.passes, model.converged)
        for number, ((space, cost, name), model) in enumerate(zip(settings, models))
    ]
    given = spark.createDataFrame(given, "model int, label string, name string, c double, space int, passes int, converged boolean")
    missed = features.where("train").groupBy("space").agg((F.sum("missed") / F.sum("kernel")).alias("missed"))
    publish(given.join(missed, "space", "left").select("label", F.col("name").alias("model"), "c", "passes", "converged", "missed"), f"{out}/fits")
    right = svm.predict(features.where("not train"), models).groupBy("model").agg(
        F.count("*").alias("n_test"), F.avg((F.col("actual") == F.col("prediction")).cast("double")).alias("accuracy")
    )
    scores = given.join(right, "model", "left").select(
        "label", F.col("name").alias("model"), "c", F.coalesce("n_test", F.lit(0)).cast("long").alias("n_test"), "accuracy"
    )
    place = F.row_number().over(Window.partitionBy("label").orderBy(F.desc("accuracy"), "model"))
    ranked = spark.read.parquet(publish(scores.withColumn("rank", place.cast("int")), f"{out}/scores"))
    publish(ranked.orderBy(F.desc("accuracy"), "label", "model").limit(20), f"{out}/top20")
    return ranked


# --- reference SQL -------------------------------------------------------------------------

_STOP_SQL = "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in ENGLISH_STOP_WORDS) + "]"
_NAN_WORD = r"regexp_replace(regexp_replace(t, '(^|\P{L})(?i:nan)(\P{L}|$)', '\1 \2', 'g'), '(^|\P{L})(?i:nan)(\P{L}|$)', '\1 \2', 'g')"

CLEAN_SPEECHES_SQL = (
    "WITH assembled AS (SELECT id, translate(concat_ws(' ', "
    + ", ".join(SPEECH_TEXT_PIECES)
    + "), chr(10) || chr(9), '  ') AS t, "
    + ", ".join(SPEECH_LABELS)
    + " FROM speeches), cleaned AS (SELECT id, "
    + _NAN_WORD
    + " AS text, "
    + ", ".join(SPEECH_LABELS)
    + " FROM assembled), clean AS (SELECT id, arg_max(text, length(text)) AS text, "
    + ", ".join(f"arg_max({l}, length(text)) AS {l}" for l in SPEECH_LABELS)
    + " FROM cleaned GROUP BY id), toks AS (SELECT id, list_filter(regexp_extract_all(lower(text), '[a-z]+'), "
    + f"lambda x: NOT list_contains({_STOP_SQL}, x)) AS tokens FROM clean), "
    + "counts AS (SELECT id, term, count(*)::BIGINT AS count FROM (SELECT id, unnest(tokens) AS term FROM toks) GROUP BY id, term) "
)

SPEECH_INGEST_SQL = CLEAN_SPEECHES_SQL + "SELECT id, text, " + ", ".join(SPEECH_LABELS) + " FROM clean"
SPEECH_TOKENS_SQL = CLEAN_SPEECHES_SQL + "SELECT id, tokens, len(tokens)::INT AS n_tokens FROM toks"
SPEECH_TERM_COUNTS_SQL = CLEAN_SPEECHES_SQL + "SELECT id, term, count FROM counts"
SPEECH_TERM_PRESENCE_SQL = CLEAN_SPEECHES_SQL + "SELECT id, term, 1 AS weight FROM counts"
SPEECH_VOCABULARY_SQL = CLEAN_SPEECHES_SQL + """
SELECT term, (row_number() OVER (ORDER BY term) - 1)::BIGINT AS term_id, count(*)::BIGINT AS doc_freq,
       sum(count)::BIGINT AS total FROM counts GROUP BY term
"""
SPEECH_TFIDF_SQL = CLEAN_SPEECHES_SQL + """
, n AS (SELECT count(*)::DOUBLE AS n FROM clean),
df AS (SELECT term, count(*) AS df FROM counts GROUP BY term),
raw AS (SELECT c.id, c.term, c.count * (ln((1 + n.n) / (1 + df.df)) + 1) AS raw FROM counts c JOIN df USING (term), n)
SELECT id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY id)) AS weight FROM raw
"""
LABELED_CORPORA_SQL = CLEAN_SPEECHES_SQL + ", long AS (" + " UNION ALL ".join(
    f"SELECT '{l}' AS label, id FROM clean WHERE {l} IS NOT NULL" for l in SPEECH_LABELS
) + """),
nd AS (SELECT label, count(*)::BIGINT AS n_docs FROM long GROUP BY label),
lc AS (SELECT label, term, count(*)::BIGINT AS doc_freq FROM long JOIN counts USING (id) GROUP BY label, term)
SELECT label, term, (row_number() OVER (PARTITION BY label ORDER BY term) - 1)::BIGINT AS term_id, doc_freq, n_docs
FROM lc JOIN nd USING (label)
"""
SPEECH_NB_TOP_TERMS_SQL = CLEAN_SPEECHES_SQL + """
, k AS (SELECT id, party_num AS c, count(*) OVER () AS m, row_number() OVER (
          ORDER BY ('0x' || substr(md5('1234:' || id::VARCHAR), 1, 8))::UBIGINT, id) AS rn FROM clean WHERE party_num IS NOT NULL),
n AS (SELECT term, coalesce(sum(count) FILTER (c = 0), 0) AS n0, coalesce(sum(count) FILTER (c = 1), 0) AS n1
      FROM k JOIN counts USING (id) WHERE rn <= m - ((3 * m + 9) // 10) GROUP BY term),
s AS (SELECT 0 AS class, term, n0 AS a, n1 AS b FROM n UNION ALL SELECT 1, term, n1, n0 FROM n),
r AS (SELECT *, row_number() OVER (PARTITION BY class ORDER BY (a + 1) / (b + 1) DESC, term) AS rank,
             ln((a + 1) / (sum(a) OVER w + count(*) OVER w)) - ln((b + 1) / (sum(b) OVER w + count(*) OVER w)) AS log_ratio
      FROM s WINDOW w AS (PARTITION BY class))
SELECT class::INT AS class, rank::INT AS rank, term, log_ratio, a::BIGINT AS n_class, b::BIGINT AS n_other FROM r WHERE rank <= 20
"""

import os
from datetime import datetime

from pyspark.sql import functions as F

from statframe.plans import speech, survey
from statframe.schemas import FLIGHT_SURVEY
from statframe.streaming import speech as speech_stream
from statframe.streaming import survey as survey_stream
from statframe.streaming.common import write_batch
from tests.oracle import duck


def test_late_rows_match_batch_rule_and_resume(spark, sf01, tmp_path):
    out = str(tmp_path / "late")
    got = survey_stream.survey_late_rows(spark, sf01, out_dir=out)
    n = got.count()
    con = duck(sf01)
    (exp,) = con.execute(
        "SELECT count(*) FROM flight_survey WHERE epoch_us(received_at) - epoch_us(flight_date::TIMESTAMPTZ) > 31 * 86400000000"
    ).fetchall()[0]
    assert n == exp and n > 0
    again = survey_stream.survey_late_rows(spark, sf01, out_dir=out)
    assert again.count() == n


def test_upsert_equals_ingest_and_is_idempotent(spark, sf01, tmp_path):
    merged = survey_stream.survey_upsert(spark, sf01, out_dir=str(tmp_path / "u"))
    clean = survey.latest_responses(survey.read_table(spark, sf01, "flight_survey"))
    key = ["row_id", "received_at", "satisfaction"]
    assert merged.count() == clean.count()
    assert merged.select(*key).exceptAll(clean.select(*key)).count() == 0
    table = survey_stream.ResponseTable(spark, str(tmp_path / "u"))
    raw = survey.read_table(spark, sf01, "flight_survey")
    table.apply(raw.where(F.col("row_id") % 2 == 0), 1)  # re-applying old rows changes nothing
    for batches in (None, 3):  # nor does a rerun with other cut points
        if batches:
            survey_stream.survey_upsert(spark, sf01, out_dir=str(tmp_path / "u"), batches=batches)
        assert table.table().count() == clean.count()
        assert clean.select(*key).exceptAll(table.table().select(*key)).count() == 0


def test_late_rows_of_a_table_of_part_files(spark, sf001, tmp_path):
    spark.read.parquet(f"{sf001}/flight_survey.parquet").repartition(3).write.parquet(str(tmp_path / "flight_survey.parquet"))
    single = survey_stream.survey_late_rows(spark, sf001, out_dir=str(tmp_path / "a"))
    parts = survey_stream.survey_late_rows(spark, str(tmp_path), out_dir=str(tmp_path / "b"))
    assert parts.count() == single.count() > 0


def test_stream_scorecard_counts_latest_on_time(spark, sf01, tmp_path):
    card = {r["airline_name"]: r for r in survey_stream.survey_stream_scorecard(spark, sf01, out_dir=str(tmp_path / "s")).collect()}
    con = duck(sf01)
    exp = con.execute("""
        WITH t AS (SELECT * FROM flight_survey
                   WHERE NOT (epoch_us(received_at) - epoch_us(flight_date::TIMESTAMPTZ) > 31 * 86400000000)),
        l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY received_at DESC, satisfaction DESC NULLS LAST) rn FROM t) WHERE rn = 1)
        SELECT airline_name, count(*), avg(satisfaction), count(*) FILTER (WHERE flight_cancelled = 'No')
        FROM l WHERE airline_name IS NOT NULL GROUP BY 1""").fetchall()
    # Versions tied on arrival time and satisfaction may differ elsewhere; which one
    # counts is left open, so completed flights may differ by at most those ties.
    (ties,) = con.execute("""
        WITH v AS (SELECT row_id, received_at, satisfaction, count(DISTINCT coalesce(flight_cancelled, '?')) AS k FROM flight_survey
                   GROUP BY ALL)
        SELECT count(*) FROM v WHERE k > 1""").fetchall()[0]
    assert len(card) == len(exp)
    for name, n, m, c in exp:
        assert card[name]["n"] == n and abs(card[name]["completed"] - c) <= ties
        assert abs(card[name]["mean_satisfaction"] - m) < 1e-9
    late = spark.read.parquet(str(tmp_path / "s" / "late")).count()
    assert late > 0


def test_stream_vocabulary_equals_batch(spark, sf01, tmp_path):
    got = speech_stream.speech_stream_term_counts(spark, sf01, out_dir=str(tmp_path / "v"))
    batch = speech.speech_vocabulary(spark, sf01).select("term", "doc_freq", "total")
    assert got.count() == batch.count()
    assert got.exceptAll(batch).count() == 0


def test_vocabulary_takes_the_longest_version_of_any_batch(spark, tmp_path, capsys):
    out = str(tmp_path)
    # made-up versions of two speeches, which arrive in three batches
    for batch, (speech_id, words) in enumerate([(1, "tax tax"), (1, "tax cuts now"), (2, "tax")]):
        docs = spark.createDataFrame([(speech_id, len(words), words)], speech_stream.DOCS)
        terms = [(speech_id, len(words), words, w, words.split().count(w)) for w in sorted(set(words.split()))]
        write_batch(docs, f"{out}/docs", batch)
        write_batch(spark.createDataFrame(terms, speech_stream.DOC_TERMS), f"{out}/doc_terms", batch)
    found = speech_stream.stream_vocabulary(spark, out)
    assert sorted(map(tuple, found.collect())) == [("cuts", 1, 1), ("now", 1, 1), ("tax", 2, 2)]
    # as with tables too large to broadcast: dealt out by batch, a large batch would be a single task
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        speech_stream.stream_vocabulary(spark, out).explain()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" not in capsys.readouterr().out


def test_scorecard_of_merged_responses_moves_only_its_columns(spark, tmp_path):
    # Made-up responses for the test; the first one is corrected later.
    given = [(1, "North", 2.0, "Yes", 1), (1, "North", 4.0, "No", 2), (2, "South", None, "No", 1), (3, None, 5.0, None, 1)]
    names = ["row_id", "airline_name", "satisfaction", "flight_cancelled"]
    rows = [{**dict(zip(names, r)), "received_at": datetime(2023, 1, r[-1])} for r in given]
    table = survey_stream.ResponseTable(spark, str(tmp_path))
    table.apply(spark.createDataFrame(rows[:1] + rows[2:], FLIGHT_SURVEY), 0)
    table.apply(spark.createDataFrame(rows[1:2], FLIGHT_SURVEY), 1)
    narrow = table.table(names[1:])
    assert narrow.columns == names[1:]
    assert {tuple(r) for r in narrow.collect()} == {("North", 4.0, "No"), ("South", None, "No"), (None, 5.0, None)}
    plan = narrow._jdf.queryExecution().executedPlan().toString()
    assert "comments" not in plan and "satisfaction" in plan

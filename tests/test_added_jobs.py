"""Monthly scorecards, gap drivers, telling terms, CSV exports, compaction and level codes."""

import pytest
from pyspark.sql import functions as F

from statframe.operators import clean, stats
from statframe.plans import salary, speech, survey
from statframe.schemas import COACH_PAY
from statframe.session import publish, read_published
from statframe.sources.tables import read_csv
from statframe.streaming import survey as survey_stream
from tests.oracle import assert_same


def test_monthly_scorecard(spark, sf01):
    assert_same(survey.carrier_scorecard_by_month(spark, sf01), sf01, survey.CARRIER_SCORECARD_BY_MONTH_SQL)


def test_gap_drivers_add_up(spark, sf01):
    found = survey.carrier_gap_drivers(spark, sf01)
    assert_same(found, sf01, survey.CARRIER_GAP_DRIVERS_SQL)
    assert found.where("abs(mix_effect + score_effect - gap) > 1e-9 or gap is null").count() == 0


def test_telling_terms(spark, sf001):
    assert_same(speech.speech_nb_top_terms(spark, sf001), sf001, speech.SPEECH_NB_TOP_TERMS_SQL)


def test_csv_keeps_odd_text_and_sets_bad_records_apart(spark, tmp_path):
    # Made-up records: quotes, commas, line breaks, outer spaces and a backslash, then three that don't fit.
    rest = ",,,,,100,1,2,0.5,0.25,0.1"
    records = [
        '" A ""B"", C\\","Lake\n1",Zoë,--,$1' + rest,
        "S,L,C,," + rest,
        "S,L,C,," + rest + ",more",
        "S,L,C",
        "S,L,C,," + rest.replace("100", "many"),
    ]
    folder = tmp_path / "exports"
    folder.mkdir()
    (folder / "a.csv").write_text("\n".join([",".join(COACH_PAY.names), *records]) + "\n")
    rows, rejected = read_csv(spark, str(folder), COACH_PAY)
    found = {r.school: r for r in rows.collect()}
    odd = found[' A "B", C\\']
    assert (odd.conference, odd.coach, odd.school_pay, odd.total_pay, odd.bonus) == ("Lake\n1", "Zoë", "--", "$1", None)
    assert (found["S"].stadium_size, found["S"].grad_succ_rate, len(found)) == (100, 0.1, 2)
    assert sorted(r.record.strip() for r in rejected.collect()) == sorted(records[2:])


def test_compaction_changes_nothing(spark, sf001, tmp_path):
    raw = survey.read_table(spark, sf001, "flight_survey")
    key = ["row_id", "received_at", "satisfaction"]
    want = survey.latest_responses(raw).select(*key)
    found = survey_stream.survey_compaction(spark, sf001, out_dir=str(tmp_path))
    table = survey_stream.ResponseTable(spark, str(tmp_path))
    table.apply(raw.where("row_id % 3 = 0"), 1)  # an old batch again
    for rows in (found, table.table()):
        assert rows.count() == want.count() and want.exceptAll(rows.select(*key)).count() == 0
    assert not any("/batches/" in f for f in table.table().inputFiles())


def test_newest_whole_version_is_read(spark, tmp_path):
    path = str(tmp_path)
    publish(spark.range(3), path)
    publish(spark.range(0), path)
    (tmp_path / "version=v9999").mkdir()  # a write that was cut off
    assert read_published(spark, path).count() == 0


def test_level_codes_do_not_shuffle_rows(spark, monkeypatch):
    rows = spark.createDataFrame([("b",), ("a",), (None,), ("b",)], "c string")
    coded = clean.ordinal_encode(rows, {"c": "code"})
    assert "Exchange hashpartitioning" not in coded._jdf.queryExecution().executedPlan().toString()
    monkeypatch.setattr(clean, "BROADCAST_LEVELS", 1)
    for found in (coded, clean.ordinal_encode(rows, {"c": "code"})):
        assert sorted(map(tuple, found.collect()), key=str) == [("a", 1), ("b", 2), ("b", 2), (None, None)]


def test_binned_density_with_an_outlier(spark):
    rows = spark.range(2000).select(F.lit("g").alias("g"), F.when(F.col("id") == 0, 1e6).otherwise(F.col("id") % 97).alias("v"))
    exact, binned = ({r.point: r.density for r in stats.group_density(rows, "v", "g", binned=b).collect()} for b in (None, 10))
    assert all(abs(exact[p] - binned[p]) <= 0.01 * max(exact.values()) for p in exact)


def test_collinear_conference_has_no_effect(spark):
    coefs = {"Intercept": 1.0, **dict.fromkeys(salary.MODELS["model2"], 0.0), "conference[T.b]": None}
    rows = spark.createDataFrame([("a",), ("b",), ("new",)], "conference string")
    rows = rows.select("conference", *(F.lit(0).alias(c) for c in salary.MODELS["model2"]))
    found = rows.select(salary.pay_predictor(coefs, "model2", ["a", "b"])).collect()
    assert [r[0] for r in found] == [pytest.approx(1.0), pytest.approx(1.0), None]

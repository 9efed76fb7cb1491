import pytest
from pyspark.sql import functions as F

from statframe.plans import survey
from tests.oracle import assert_same, duck

ORACLE_CASES = [
    (survey.carrier_scorecard, survey.CARRIER_SCORECARD_SQL),
    (survey.carrier_route_adjusted_completion, survey.CARRIER_ROUTE_ADJUSTED_COMPLETION_SQL),
    (survey.carrier_scorecard_restated, survey.CARRIER_SCORECARD_RESTATED_SQL),
    (survey.survey_preview, survey.SURVEY_PREVIEW_SQL),
    (survey.survey_null_profile, survey.SURVEY_NULL_PROFILE_SQL),
    (survey.survey_fill_missing, survey.SURVEY_FILL_MISSING_SQL),
    (survey.survey_table_summary, survey.SURVEY_TABLE_SUMMARY_SQL),
    (survey.satisfaction_profile, survey.SATISFACTION_PROFILE_SQL),
    (survey.carrier_dimension_profile, survey.CARRIER_DIMENSION_PROFILE_SQL),
    (survey.city_flow_counts, survey.CITY_FLOW_COUNTS_SQL),
    (survey.state_flow_rollup, survey.STATE_FLOW_ROLLUP_SQL),
    (survey.state_map_table, survey.STATE_MAP_TABLE_SQL),
    (survey.survey_feature_encoding, survey.SURVEY_FEATURE_ENCODING_SQL),
    (survey.survey_exact_split, survey.SURVEY_EXACT_SPLIT_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=[j.__name__ for j, _ in ORACLE_CASES])
def test_matches_sql(spark, sf01, job, sql):
    assert_same(job(spark, sf01), sf01, sql)


def test_odd_tables_match_sql(spark, data_root):
    odd = f"{data_root}/odd"
    for job, sql in ORACLE_CASES:
        assert_same(job(spark, odd), odd, sql)


def test_summary_approx_within_rank_error(spark, sf01):
    got = {r["column"]: r for r in survey.survey_summary_approx(spark, sf01).collect()}
    con = duck(sf01)
    for col in survey.SUMMARY_COLUMNS:
        vals = sorted(v for (v,) in con.execute(f"SELECT {col}::DOUBLE FROM flight_survey WHERE {col} IS NOT NULL").fetchall())
        n = len(vals)
        assert got[col]["n"] == n
        for p, name in [(0.25, "q1"), (0.5, "median"), (0.75, "q3")]:
            q = got[col][name]
            lo = next(i for i, v in enumerate(vals) if v == q)
            hi = max(i for i, v in enumerate(vals) if v == q) + 1
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n


def test_exact_split_is_exact_and_stable(spark, sf01):
    a = survey.survey_exact_split(spark, sf01)
    ids = a.select("row_id", "side").distinct()
    m = ids.count()
    assert ids.where("side = 'train'").count() == (2 * m) // 3
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = survey.survey_exact_split(spark, sf01)
        assert a.exceptAll(b).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_city_geocode_keeps_every_city(spark, sf01):
    geo = survey.city_geocode(spark, sf01)
    flows = survey.city_flow_counts(spark, sf01)
    assert geo.count() == flows.count()
    assert geo.where(F.col("lon").isNull()).count() > 0
    import json

    con = duck(sf01)
    answers = {}
    for address, body in con.execute("SELECT address, body FROM geo_responses").fetchall():
        try:
            hits = json.loads(body)
        except ValueError:
            hits = None
        point = None
        if isinstance(hits, list) and hits and isinstance(hits[0], dict):
            try:
                point = (float(hits[0]["lon"]), float(hits[0]["lat"]))
            except (KeyError, TypeError, ValueError):
                point = None
        answers.setdefault(address, []).append(point)
    for row in geo.collect():
        options = answers.get(row["city"].lower(), [])
        usable = [p for p in options if p is not None]
        if usable:
            assert (row["lon"], row["lat"]) in usable
        else:
            assert row["lon"] is None and row["lat"] is None


def test_survey_ingest_keeps_latest(spark, sf01, tmp_path):
    out = survey.survey_ingest(spark, sf01, out_dir=str(tmp_path / "ingest"))
    con = duck(sf01)
    (m,) = con.execute("SELECT count(DISTINCT row_id) FROM flight_survey").fetchall()[0]
    assert out.count() == m
    exp = con.execute(
        "SELECT row_id, max(received_at) FROM flight_survey GROUP BY row_id"
    ).fetchall()
    got = {r[0]: r[1] for r in out.select("row_id", "received_at").collect()}
    assert all(got[k].replace(tzinfo=None) == v.replace(tzinfo=None) for k, v in exp)
    again = survey.survey_ingest(spark, sf01, out_dir=str(tmp_path / "ingest"))
    assert again.count() == m

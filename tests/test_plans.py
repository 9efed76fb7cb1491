"""Plan checks: no row-at-a-time Python UDFs, pruned scans, one scan per scorecard."""

import pytest

from statframe.plans import salary, speech, survey


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [survey.carrier_scorecard, survey.satisfaction_profile, survey.city_geocode, survey.survey_exact_split,
     salary.pay_box_stats, salary.pay_correlation_matrix, speech.speech_tfidf, speech.speech_vocabulary],
)
def test_no_row_at_a_time_python(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "BatchEvalPython" not in plan


def test_scorecard_reads_three_columns_once(spark, sf001):
    df = survey.carrier_scorecard(spark, sf001)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert text.count("FileScan parquet") + text.count("Scan parquet") >= 1
    physical = df._jdf.queryExecution().optimizedPlan().toString()
    assert physical.count("Relation") == 1
    assert "ReadSchema: struct<satisfaction:double,airline_name:string,flight_cancelled:string>" in text


def test_profile_is_one_scan(spark, sf001):
    optimized = survey.satisfaction_profile(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert optimized.count("Relation") == 1

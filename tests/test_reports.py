from pyspark.sql import functions as F

from statframe.plans import salary, speech, survey
from statframe.session import read_published


def test_salary_model_report(spark, sf001, tmp_path):
    rows = {r["model"]: r for r in salary.salary_model_report(spark, sf001, out_dir=str(tmp_path)).collect()}
    assert set(rows) == {"model1", "model2"}
    assert all(r["largest_term"] != "Intercept" for r in rows.values())
    what_if = read_published(spark, str(tmp_path / "what_if"))
    assert what_if.count() > 0


def test_naive_bayes_report(spark, sf001, tmp_path):
    report = speech.speech_naive_bayes_report(spark, sf001, out_dir=str(tmp_path)).collect()
    assert {(r["model"], r["row"]) for r in report} == {
        (m, row) for m in ("multinomial", "bernoulli") for row in ("0", "1", "macro avg", "weighted avg")
    }
    conf = read_published(spark, str(tmp_path / "confusion"))
    preds = read_published(spark, str(tmp_path / "predictions"))
    assert conf.agg(F.sum("count")).first()[0] == preds.count()


def test_carrier_geography_side_tables(spark, sf001, tmp_path):
    cities = survey.carrier_geography(spark, sf001, out_dir=str(tmp_path))
    rollup = read_published(spark, str(tmp_path / "state_rollup"))
    total = rollup.where("level = 'total'").first()
    assert total["departures"] == cities.agg(F.sum("departures")).first()[0]
    assert read_published(spark, str(tmp_path / "map_table")).count() > 0

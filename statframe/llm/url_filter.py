"""Allow and block decisions for web addresses: host and path rules, then a learned score."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM = 4
SLOTS = 1 << 15


@dataclass(frozen=True)
class Rule:
    """``verdict`` for a host and its subdomains where the path starts with ``path``."""

    host: str
    path: str
    verdict: str


def host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark, hash or the end, A-Z lower-cased."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path(url: Column) -> Column:
    """What follows the host up to a question mark, hash or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _grams(host: Column, path: Column) -> Column:
    """Runs of ``GRAM`` characters of host and path, marked by part; numbers look alike."""

    def runs(text: Column, mark: str) -> Column:
        text = F.concat(F.lit("^"), F.regexp_replace(text, "[0-9]+", "0"), F.lit("$"))
        starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.length(text) - (GRAM - 1)))
        return F.transform(starts, lambda i: F.concat(F.lit(mark), F.substring(text, i, F.lit(GRAM))))

    return F.concat(runs(host, "h:"), runs(path, "p:"))


def train(labelled: DataFrame) -> PipelineModel:
    """Logistic regression on hashed character n-grams, from ``url`` and ``blocked`` (0 or 1).

    Null urls and labels are left out; both labels must be there.
    """
    rows = labelled.where("url is not null and blocked in (0, 1)").select(
        _grams(host(F.col("url")), path(F.col("url"))).alias("grams"), F.col("blocked").cast("double").alias("label")
    )
    hashed = HashingTF(inputCol="grams", outputCol="features", numFeatures=SLOTS, binary=True)
    model = LogisticRegression(regParam=0.01, maxIter=100).fit(hashed.transform(rows))
    return PipelineModel(stages=[hashed, model])


def judge(pages: DataFrame, rules: list[Rule], model: PipelineModel) -> DataFrame:
    """Judge every row's ``url``: page_id, host, path, rule, verdict and score.

    The longest fitting rule decides (of equally long ones the first in order of host and
    path) and is named as host and path together; where none fits, ``rule`` is null and the
    model blocks a score of 0.5 or more. ``rules`` is a short, hand-kept list. A null url or
    one without ``://`` has an empty host and path and is judged by the model like others.
    """
    rows = pages.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    fits = [
        F.when(
            ((F.col("host") == r.host) | F.endswith("host", F.lit("." + r.host))) & F.startswith("path", F.lit(r.path)),
            F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")),
        )
        for r in sorted(rules, key=lambda r: (-len(r.host + r.path), r.host, r.path))
    ]
    none = F.lit(None).cast("struct<rule: string, verdict: string>")
    scored = model.transform(rows.withColumn("grams", _grams(F.col("host"), F.col("path"))))
    score = vector_to_array("probability")[1]
    return scored.withColumn("fit", F.coalesce(*fits, none)).select(
        "page_id",
        "host",
        "path",
        F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", F.when(score >= 0.5, "block").otherwise("allow")).alias("verdict"),
        score.alias("score"),
    )

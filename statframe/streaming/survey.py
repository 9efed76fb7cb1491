"""Survey streams: late responses, upserts by response id and a live carrier scorecard."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statframe.operators.clean import latest_version
from statframe.schemas import FLIGHT_SURVEY
from statframe.session import fresh_work_path, publish, published_versions, read_published
from statframe.streaming.common import (
    default_dir,
    read_batches,
    read_table_stream,
    run_available,
    write_batch,
)

DAY_MICROS = 86_400_000_000
LATE_AFTER_DAYS = 30


def lag_days(flight_date: str = "flight_date", received_at: str = "received_at") -> Column:
    """Days from the flight date's midnight (UTC) to the arrival of the response."""
    start = F.unix_date(F.col(flight_date)).cast("long") * F.lit(DAY_MICROS)
    return (F.unix_micros(F.col(received_at)) - start) / F.lit(float(DAY_MICROS))


def is_late(days: int = LATE_AFTER_DAYS) -> Column:
    """More than ``days`` days after the end of the flight date (the next UTC midnight)."""
    return lag_days() > F.lit(float(days + 1))


def late_rows(df: DataFrame, days: int = LATE_AFTER_DAYS) -> DataFrame:
    return df.where(is_late(days)).select("row_id", "flight_date", "received_at", lag_days().alias("lag_days"))


def survey_late_rows(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Stream the survey and write the responses that arrived too late, for reprocessing.

    The file sink and its checkpoint make the output exactly-once: a restarted job
    continues after the last committed batch without repeating rows.
    """
    out = out_dir or default_dir(spark, "survey_late_rows", folder)
    stream = late_rows(read_table_stream(spark, folder, "flight_survey"))
    run_available(stream.writeStream.format("parquet").option("path", f"{out}/late"), f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/late")


def latest_order() -> list[Column]:
    """Newest arrival first, then the highest satisfaction (null lowest)."""
    return [F.col("received_at"), F.col("satisfaction")]


class ResponseTable:
    """The survey table kept current by merging batches of responses by ``row_id``.

    Each batch is reduced to its latest version per id and written as its own folder; the
    table is the latest version per id over all that was ever written. Applying a batch
    twice, cut differently, in any order or after a restart, gives the same table, and an
    older version never replaces a newer one.

    ``compact`` writes the merged table out, after which reads start from it and touch no
    earlier batch. Later batches go to a folder of their own. A compaction that stops
    midway changes nothing. Batches and compactions are applied one after the other.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _batches(self) -> tuple[str | None, str]:
        """The newest compacted table, if any, and the folder of the batches since."""
        compacted = published_versions(self.spark, f"{self.path}/compacted")
        if not compacted:
            return None, f"{self.path}/batches"
        return compacted[-1], f"{self.path}/batches-since/{compacted[-1].rsplit('=')[-1]}"

    def compact(self) -> None:
        publish(self.table(), f"{self.path}/compacted")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        latest = latest_version(batch.select(*FLIGHT_SURVEY.names), "row_id", latest_order())
        write_batch(latest.select(*FLIGHT_SURVEY.names), self._batches()[1], batch_id)

    def table(self, columns: Sequence[str] = FLIGHT_SURVEY.names) -> DataFrame:
        """The newest version of every response. Only ``columns``, and those that tell versions apart, are read."""
        used = [c for c in FLIGHT_SURVEY.names if c in {*columns, "row_id", "received_at", "satisfaction"}]
        compacted, since = self._batches()
        rows = read_batches(self.spark, since, FLIGHT_SURVEY, every_attempt=True).select(*FLIGHT_SURVEY.names)
        if compacted:
            rows = rows.unionByName(self.spark.read.schema(FLIGHT_SURVEY).parquet(compacted))
        return latest_version(rows.select(*used), "row_id", latest_order()).select(*columns)


def arrivals(survey: DataFrame, batches: int) -> Iterator[DataFrame]:
    """Cut responses into ``batches`` slices at quantiles of their arrival time, the earliest first."""
    micros = F.unix_micros("received_at").cast("double")
    cuts = survey.select(micros.alias("t")).approxQuantile("t", [i / batches for i in range(1, batches)], 0.001)
    for lo, hi in pairwise([float("-inf"), *cuts, float("inf")]):
        yield survey.where((micros > F.lit(lo)) & (micros <= F.lit(hi)))


def survey_upsert(spark: SparkSession, folder: str, out_dir: str | None = None, batches: int = 4) -> DataFrame:
    """Apply the survey as time-ordered batches of arrivals and return the merged table.

    The table is cut into ``batches`` slices by ``received_at`` (cut points at
    quantiles of arrival time) and each slice is merged in arrival order with the same
    writer a stream uses. Returns one row per response id, its newest version.
    """
    from statframe.sources.tables import read_table

    out = out_dir or fresh_work_path(spark, "survey_upsert")
    survey = read_table(spark, folder, "flight_survey")
    target = ResponseTable(spark, out)
    for i, batch in enumerate(arrivals(survey, batches)):
        target.apply(batch, i)
    return target.table()


def survey_compaction(spark: SparkSession, folder: str, out_dir: str | None = None, batches: int = 4) -> DataFrame:
    """Merge the survey batch by batch, compacting after every second one and at the end.

    Returns the compacted table: one row per response id, its newest version.
    """
    from statframe.sources.tables import read_table

    out = out_dir or fresh_work_path(spark, "survey_compaction")
    target = ResponseTable(spark, out)
    for i, batch in enumerate(arrivals(read_table(spark, folder, "flight_survey"), batches), 1):
        target.apply(batch, i)
        if i % 2 == 0 or i == batches:
            target.compact()
    return read_published(spark, f"{out}/compacted")


def scorecard(responses: DataFrame) -> DataFrame:
    """n, mean satisfaction, completed flights and completion rate per carrier."""
    card = responses.where(F.col("airline_name").isNotNull()).groupBy("airline_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("satisfaction").alias("mean_satisfaction"),
        F.count_if(F.coalesce(F.col("flight_cancelled") == "No", F.lit(False))).alias("completed"),
    )
    return card.withColumn("completion_rate", F.col("completed") / F.col("n"))


def survey_stream_scorecard(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Keep the carrier scorecard current while responses stream in.

    Per micro-batch: late responses go to ``<out>/late``, the others are merged into the
    response table by id, and a new version of ``<out>/scorecard`` is published from the
    merged table, so
    each response counts once (its newest version) whatever the arrival order. The
    checkpoint lets a restarted job resume after the last completed batch.
    """
    out = out_dir or default_dir(spark, "survey_stream_scorecard", folder)
    responses = ResponseTable(spark, f"{out}/responses")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch(late_rows(batch), f"{out}/late", batch_id)
        responses.apply(batch.where(~is_late()), batch_id)
        publish(scorecard(responses.table(["airline_name", "satisfaction", "flight_cancelled"])), f"{out}/scorecard")
        batch.unpersist()

    stream = read_table_stream(spark, folder, "flight_survey")
    run_available(stream.writeStream.foreachBatch(handle), f"{out}/checkpoint")
    return read_published(spark, f"{out}/scorecard")

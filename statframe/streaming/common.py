"""Stream sources and idempotent per-batch writes."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statframe.schemas import TABLES
from statframe.session import work_path


def read_table_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the table ``<folder>/<name>.parquet``, a single file or a folder of part files."""
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # as a pattern, the path may also name a single file
    return reader.parquet(f"{folder}/{name}.parque[t]")


def source_key(folder: str) -> str:
    """A short stable key of a source folder, so state of different sources never mixes."""
    return hashlib.md5(folder.rstrip("/").encode()).hexdigest()[:12]


def default_dir(spark: SparkSession, job: str, folder: str) -> str:
    return work_path(spark, job, source_key(folder))


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write one attempt of a micro-batch as ``<table>/batch=<id>/attempt=<uid>``.

    A replayed batch adds another attempt with the same rows; readers keep one attempt
    per batch, so replays never double rows and nothing is deleted.
    """
    df.write.mode("errorifexists").parquet(f"{table}/batch={batch_id}/attempt=a{uuid.uuid4().hex}")


def read_batches(spark: SparkSession, table: str, schema, every_attempt: bool = False, with_batch: bool = False) -> DataFrame:
    """All batches written by ``write_batch`` (empty when none exist).

    One attempt of each batch is read, as a replay repeats its rows. Where batches can be
    cut anew and readers ignore repeats, ``every_attempt`` reads them all, so that no row
    is lost. ``with_batch`` keeps the column ``batch``.
    """
    left_out = ["attempt"] if with_batch else ["batch", "attempt"]
    try:
        rows = spark.read.parquet(table)
        if every_attempt:
            return rows.drop(*left_out)
        chosen = rows.select("batch", "attempt").distinct().groupBy("batch").agg(F.max("attempt").alias("attempt"))
        # one row per batch; dealt out by batch instead, a large batch would be a single task
        return rows.join(F.broadcast(chosen), ["batch", "attempt"]).drop(*left_out)
    except Exception as err:  # no batch written yet
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], f"{schema}, batch int" if with_batch else schema)
        raise


def run_available(stream_writer, checkpoint: str) -> None:
    """Process everything available now, then stop; resumes from ``checkpoint``."""
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()

"""Session helpers: shared work folder and recommended settings."""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Intermediate tables, stream checkpoints and job outputs live below it so that they
    survive the loss of an executor. The folder must be on storage every node sees. Where
    the setting is missing, a folder in the warehouse serves, which is shared too.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return (base or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/statframe-work").rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared work folder."""
    return "/".join([work_root(spark), *parts])


def fresh_work_path(spark: SparkSession, name: str) -> str:
    """A new, unused path below the shared work folder, for one run of a job."""
    return work_path(spark, f"{name}-{uuid.uuid4().hex[:12]}")


def write_new(df: DataFrame, path: str) -> None:
    """Write ``df`` to an unused path. The shuffle files it took are removed as soon as it is written."""
    conf, setting = df.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(setting, "false")
    conf.set(setting, "true")
    try:
        df.write.mode("errorifexists").parquet(path)
    finally:
        conf.set(setting, before)


_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_temporary: ContextVar[list[DataFrame] | None] = ContextVar("temporary", default=None)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared work folder and read it back.

    Later steps start from the written rows: they are computed once, stay the same, and
    survive lost executors.
    """
    path = fresh_work_path(df.sparkSession, name)
    write_new(df, path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _folders[table] = path
    if (tables := _temporary.get()) is not None:
        tables.append(table)
    return table


def discard(*tables: DataFrame) -> None:
    """Remove what ``stored`` wrote for ``tables``, which nothing may read any more."""
    for table in tables:
        if path := _folders.pop(table, None):
            spark = table.sparkSession
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Discard at the end of the block all tables that ``stored`` writes in it."""
    tables: list[DataFrame] = []
    token = _temporary.set(tables)
    try:
        yield
    finally:
        _temporary.reset(token)
        discard(*tables)


def _version_id() -> str:
    now = time.time_ns()
    return "v" + time.strftime("%Y%m%d%H%M%S", time.gmtime(now // 1_000_000_000)) + f"{now % 1_000_000_000:09d}-{uuid.uuid4().hex[:8]}"


def publish(df: DataFrame, path: str) -> str:
    """Write ``df`` as a new version ``<path>/version=<id>`` and return that folder.

    Nothing is ever deleted or overwritten: a rerun adds a newer version, and readers
    take the newest with ``read_published``. Versions sort by the time they were written.
    """
    target = f"{path.rstrip('/')}/version={_version_id()}"
    write_new(df, target)
    return target


def published_versions(spark: SparkSession, path: str) -> list[str]:
    """Folders that ``publish`` has completely written under ``path``, the newest last."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    markers = hadoop.Path(f"{path.rstrip('/')}/version=*/_SUCCESS")
    found = markers.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(markers)
    return sorted(f.getPath().getParent().toString() for f in found or [])


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """The newest version written by ``publish`` under ``path``, empty or not.

    A version whose write was cut off is passed over.
    """
    return spark.read.parquet(published_versions(spark, path)[-1])

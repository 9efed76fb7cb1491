"""Parquet tables stored one per name in a folder, and folders of CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from statframe.schemas import TABLES
from statframe.session import stored


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, with the declared schema when one exists.

    The scan is lazy: Catalyst prunes columns and pushes filters into it.
    """
    reader = spark.read
    schema = TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def read_csv(spark: SparkSession, path: str, schema: StructType, line_breaks: bool = True) -> tuple[DataFrame, DataFrame]:
    """Read CSV files with a header line as ``schema`` declares them: rows, and rejected records.

    Cells may be quoted and hold commas, doubled quotes and line breaks. Empty cells are
    null. A record with too few or too many cells, or with text where a number belongs, is
    rejected; its text is returned in ``record``. Files whose header doesn't name the schema's
    columns in order fail the read.

    A file whose cells may hold line breaks is one task. For very large files without any, set
    ``line_breaks`` to False: they are then read in pieces.
    """
    reader = spark.read.schema(StructType([*schema.fields]).add("record", StringType())).options(
        header=True, enforceSchema=False, multiLine=line_breaks, escape='"', mode="PERMISSIVE", columnNameOfCorruptRecord="record", columnPruning=False
    )
    parsed = stored(reader.csv(path), "csv-records")
    cells = [
        F.nullif(F.col(f.name), F.lit("")).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name) for f in schema
    ]
    return parsed.where("record is null").select(*cells), parsed.where("record is not null").select("record")

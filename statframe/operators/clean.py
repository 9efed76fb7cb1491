"""Cleaning: filling gaps, keeping the latest version of a row, recoding categories."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType


BROADCAST_LEVELS = 100_000
"""Level codes up to this number are sent to every task."""


def fill_missing(df: DataFrame, keep: Sequence[str] = (), text_fill: str = "0") -> DataFrame:
    """Every null in a numeric column becomes 0, every null in a text column ``text_fill``.

    Date and timestamp columns and the columns in ``keep`` are left as they are.
    """
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.name in keep:
            cols.append(c)
        elif isinstance(f.dataType, NumericType):
            cols.append(F.coalesce(c, F.lit(0).cast(f.dataType)).alias(f.name))
        elif isinstance(f.dataType, StringType):
            cols.append(F.coalesce(c, F.lit(text_fill)).alias(f.name))
        else:
            cols.append(c)
    return df.select(*cols)


def latest_version(df: DataFrame, key: str, order: Sequence[Column]) -> DataFrame:
    """One row per ``key``: the row with the largest ``order`` tuple (nulls lowest).

    A single aggregate keyed by ``key`` with ``max_by``: partial aggregation collapses
    repeats before the shuffle, and no window sorts the table.
    """
    others = [c for c in df.columns if c != key]
    ordering = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)])
    return (
        df.groupBy(key)
        .agg(F.max_by(F.struct(*[F.col(c) for c in others]), ordering).alias("_row"))
        .select(key, *[F.col(f"_row.{c}").alias(c) for c in others])
    )


def recode_values(col: Column | str, mapping: Sequence[tuple[str, str]]) -> Column:
    """Replace every occurrence of each literal substring, pairs applied in order."""
    c = F.col(col) if isinstance(col, str) else col
    for pattern, replacement in mapping:
        c = F.replace(c, F.lit(pattern), F.lit(replacement))
    return c


def indicator(col: Column | str, value: str) -> Column:
    """1 where the column equals ``value``, 0 otherwise, null where it is null."""
    c = F.col(col) if isinstance(col, str) else col
    return (c == F.lit(value)).cast("int")


def level_codes(df: DataFrame, column: str, code_name: str) -> DataFrame:
    """``(column, code_name)``: 1-based position of each distinct non-null value in text order.

    The level table has one row per distinct value; ranking it does not touch the rows.
    """
    from pyspark.sql import Window

    levels = df.select(column).where(F.col(column).isNotNull()).distinct()
    return levels.withColumn(code_name, F.row_number().over(Window.orderBy(column)).cast("int"))


def ordinal_encode(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add a 1-based alphabetical level code for each ``{column: code_name}``; null stays null.

    The distinct levels of all the columns come from one scan (a (column, level) table
    with one row per distinct value), and each column is then joined to its own codes. Up
    to ``BROADCAST_LEVELS`` levels are broadcast, so that the rows are not shuffled on a
    handful of values; more are joined by a shuffle.
    """
    from pyspark.sql import Window

    pairs = F.array(*[F.struct(F.lit(c).alias("_col"), F.col(c).cast("string").alias("_lvl")) for c in columns])
    levels = (
        df.select(F.inline(pairs))
        .where(F.col("_lvl").isNotNull())
        .distinct()
        .withColumn("_code", F.row_number().over(Window.partitionBy("_col").orderBy("_lvl")).cast("int"))
    )
    found = levels.limit(BROADCAST_LEVELS + 1).collect()
    small = len(found) <= BROADCAST_LEVELS
    if small:
        levels = df.sparkSession.createDataFrame(found, levels.schema)
    out = df
    for column, code_name in columns.items():
        codes = levels.where(F.col("_col") == column).select(F.col("_lvl").alias(column), F.col("_code").alias(code_name))
        out = out.join(F.broadcast(codes) if small else codes, on=column, how="left")
    return out

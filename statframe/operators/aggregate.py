"""Grouped aggregates that run as a single scan with map-side partial aggregation.

The aggregated results (one row per carrier, conference, city ...) are small next to
the fact tables they come from; ranking over them is done after the aggregation, never
over raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType

from statframe.functions.text import level_text


def _missing(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def null_profile(df: DataFrame, total_label: str | None = "*") -> DataFrame:
    """Missing cells per column (NaN counts as missing), in one aggregate.

    Returns ``(column, null_cells, has_nulls)`` for every column, plus a ``total_label``
    row with the sum over all columns.
    """
    names = df.columns
    counts = df.agg(
        *[F.count_if(_missing(df, n)).alias(f"c{i}") for i, n in enumerate(names)]
    )
    pairs = [F.struct(F.lit(n).alias("column"), F.col(f"c{i}").alias("null_cells"))
             for i, n in enumerate(names)]
    if total_label is not None:
        total = sum((F.col(f"c{i}") for i in range(len(names))), F.lit(0).cast("long"))
        pairs.append(F.struct(F.lit(total_label).alias("column"), total.alias("null_cells")))
    return counts.select(F.inline(F.array(*pairs))).withColumn(
        "has_nulls", F.col("null_cells") > 0
    )


def group_scorecard(
    df: DataFrame,
    group: str,
    score: str,
    success: Column,
    *,
    score_name: str = "mean_score",
    success_name: str = "successes",
    rate_name: str = "success_rate",
    rate_rank_name: str = "rank_rate",
) -> DataFrame:
    """Per group: rows, share of all rows, mean score, successes and success rate.

    One aggregate computes every figure; the table total (including rows whose group is
    null) comes from the same aggregate, so the fact table is scanned once. Groups with
    no success are kept with rate 0. ``rank_share`` and ``rate_rank_name`` give
    1 + the number of groups with a larger value (ties share a rank).
    """
    per_group = df.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(score).alias(score_name),
        F.count_if(F.coalesce(success, F.lit(False))).alias(success_name),
    )
    # The total is taken over the aggregated rows (one per group, nulls included) before
    # the null group is dropped; a filter on the group key would otherwise be pushed
    # below the aggregate and force a second scan for the total.
    out = (
        per_group.withColumn("_total", F.sum("n").over(Window.partitionBy()))
        .where(F.col(group).isNotNull())
        .select(
            group,
            "n",
            (F.col("n") / F.col("_total")).alias("share"),
            score_name,
            success_name,
            (F.col(success_name) / F.col("n")).alias(rate_name),
        )
    )
    # A group table has one row per distinct group value: ranking it is cheap.
    by_share = Window.orderBy(F.desc("share"))
    by_rate = Window.orderBy(F.desc(rate_name))
    return out.withColumn("rank_share", F.rank().over(by_share).cast("int")).withColumn(
        rate_rank_name, F.rank().over(by_rate).cast("int")
    )


def dimension_profile(
    df: DataFrame,
    dimensions: Sequence[str],
    measure: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Count and mean of ``measure`` for every level of every dimension, in one scan.

    Each row is expanded into one ``(dimension, level)`` pair per dimension and the
    pairs are aggregated with map-side partial aggregation, the same physical plan as
    ``GROUPING SETS`` but with null levels kept as their own group. ``level`` is the
    value printed as text (see ``level_text``).
    """
    pairs = F.array(
        *[
            F.struct(
                F.lit(d).alias("dimension"),
                level_text(d, df.schema[d].dataType).alias("level"),
            )
            for d in dimensions
        ]
    )
    exploded = df.select(*keys, measure, F.inline(pairs))
    return exploded.groupBy(*keys, "dimension", "level").agg(
        F.count(F.lit(1)).alias("n"), F.avg(measure).alias(f"mean_{measure}")
    )


def flow_counts(df: DataFrame, origin: str, destination: str, place: str = "place") -> DataFrame:
    """Departures and arrivals per place, keyed by place so one-sided places are kept.

    Each row contributes its origin and its destination; a single aggregate counts both
    sides, so no join between two partial results is needed.
    """
    sides = F.array(
        F.struct(F.col(origin).alias(place), F.lit(1).alias("dep"), F.lit(0).alias("arr")),
        F.struct(F.col(destination).alias(place), F.lit(0).alias("dep"), F.lit(1).alias("arr")),
    )
    return (
        df.select(F.inline(sides))
        .where(F.col(place).isNotNull())
        .groupBy(place)
        .agg(F.sum("dep").cast("long").alias("departures"),
             F.sum("arr").cast("long").alias("arrivals"))
    )


def column_max(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Independent maximum of each column as a double, one row per column."""
    row = df.agg(*[F.max(c).cast("double").alias(f"m{i}") for i, c in enumerate(columns)])
    return row.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column"), F.col(f"m{i}").alias("max"))
                    for i, c in enumerate(columns)
                ]
            )
        )
    )


def per_entity_average(
    df: DataFrame,
    group: str,
    entity: str,
    amount: str,
    extra_sum: str | None = None,
    truncate: bool = True,
) -> DataFrame:
    """Per group: rows, sum of ``amount``, distinct entities and sum per entity.

    An entity on two rows counts once in the divisor and twice in the sums. The amount
    per entity is truncated toward zero when ``truncate``; ``extra_sum`` per entity is
    not. Both are null for a group without entities.
    """
    aggs = [
        F.count(F.lit(1)).alias("rows"),
        F.sum(amount).alias(f"{amount}"),
        F.count_distinct(entity).alias("n_entities"),
    ]
    if extra_sum:
        aggs.append(F.sum(extra_sum).alias("_extra"))
    out = df.groupBy(group).agg(*aggs)
    per = F.try_divide(F.col(amount), F.col("n_entities"))
    if truncate:
        per = per.cast("long")
    cols = [group, "rows", amount, "n_entities", per.alias(f"{amount}_per_entity")]
    if extra_sum:
        cols.append(F.try_divide(F.col("_extra").cast("double"), F.col("n_entities"))
                    .alias(f"{extra_sum}_per_entity"))
    return out.select(*cols)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows under ``order`` with their 1-based position.

    ``limit`` after ``orderBy`` plans as ``TakeOrderedAndProject``: each partition keeps
    its own k best rows, so only k rows per partition move.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_breakdown(top: DataFrame, group: str, value: str) -> DataFrame:
    """Rows and distinct values of ``value`` per group within an already cut top k."""
    return top.groupBy(group).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct(value).alias(f"distinct_{value}")
    )


def mean_with_total(df: DataFrame, group: str, value: str) -> DataFrame:
    """Mean and count of ``value`` per group plus a grand total row (``is_total``)."""
    return (
        df.rollup(group)
        .agg(
            F.count(value).alias("n"),
            F.avg(value).alias(f"mean_{value}"),
            F.grouping(group).alias("_g"),
        )
        .withColumn("is_total", F.col("_g") == 1)
        .drop("_g")
    )


def union_by_key(sets: Sequence[DataFrame], keys: Sequence[str], source: str = "source") -> DataFrame:
    """Merge result sets; for the same key the value from the latest set wins.

    Each set is tagged with its 1-based position, and one aggregate per key keeps the
    row with the largest tag (``max_by``), so the outcome depends on set order only.
    """
    tagged = None
    for i, s in enumerate(sets, start=1):
        t = s.withColumn(source, F.lit(i))
        tagged = t if tagged is None else tagged.unionByName(t, allowMissingColumns=True)
    values = [c for c in tagged.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in values])
    return (
        tagged.groupBy(*keys)
        .agg(F.max_by(packed, F.col(source)).alias("_v"))
        .select(*keys, "_v.*")
    )


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, NumericType) and f.name not in exclude
    ]


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]

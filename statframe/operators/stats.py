"""Descriptive statistics and the tables behind statistical charts."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, IntegralType

from statframe.operators.text import join_on_terms

QUARTILES = [0.25, 0.5, 0.75]


def _type_name(dtype) -> str:
    if isinstance(dtype, IntegralType):
        return "int"
    if isinstance(dtype, (DoubleType, FloatType)):
        return "double"
    return dtype.simpleString()


def quantiles(rows: DataFrame, probs: Sequence[float], approx: bool = False, accuracy: int = 10000) -> DataFrame:
    """Quantiles of ``v`` per ``key``, neither of them null, with the count, range and mean.

    Exact ones interpolate linearly at position p·(n−1). A Greenwald–Khanna sketch first brackets
    each quantile between two values, then a second pass counts what lies below the bracket and
    ranks the values within it: some thousandth of a key's values, or all of ``accuracy`` at most.
    With ``approx`` the sketch's own values are returned, at most n/accuracy ranks away.

    Returns ``key``, ``n``, ``lo``, ``hi``, ``mean`` and ``q``, one value per probability.
    """
    reach = [] if approx else [4 / accuracy, -4 / accuracy]
    asked = [min(1.0, max(0.0, p + by)) for by in reach or [0.0] for p in probs]
    found = rows.groupBy("key").agg(
        F.count("*").alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi"), F.avg("v").alias("mean"),
        F.percentile_approx("v", asked, accuracy).alias("q"),
    )
    if approx:
        return found
    few = F.col("n") <= accuracy
    brackets = found.select("key", "n", *[
        F.struct(F.when(few, F.col("lo")).otherwise(F.col("q")[k + len(probs)]).alias("low"), F.when(few, F.col("hi")).otherwise(F.col("q")[k]).alias("high")).alias(f"b{k}")
        for k in range(len(probs))
    ])
    # a null stands for all values below the bracket
    near = [F.struct(F.lit(k).alias("k"), F.when(F.col("v") >= F.col(f"b{k}.low"), F.col("v")).alias("v"), (F.col("v") <= F.col(f"b{k}.high")).alias("in")) for k in range(len(probs))]
    counts = (
        join_on_terms(rows, brackets, "n", ["key"])
        .select("key", "n", F.inline(F.array(*near)))
        .where("in")
        .groupBy("key", "n", "k", "v")
        .agg(F.count("*").alias("c"))
    )
    upto = F.sum("c").over(Window.partitionBy("key", "k").orderBy(F.asc_nulls_first("v")))
    place = F.get(F.array(*[F.lit(float(p)) for p in probs]), F.col("k")) * (F.col("n") - 1)
    ranked = counts.select("key", "k", "v", upto.alias("upto"), place.alias("place"))
    least = lambda above: F.min(F.when(F.col("upto") > F.floor("place") + above, F.col("v")))
    values = ranked.groupBy("key", "k", "place").agg(least(0).alias("a"), least(1).alias("b"))
    part = F.col("place") - F.floor("place")
    exact = F.when(part > 0, F.col("a") + part * (F.col("b") - F.col("a"))).otherwise(F.col("a"))
    exact = values.groupBy("key").agg(F.array(*[F.max(F.when(F.col("k") == k, exact)) for k in range(len(probs))]).alias("q"))
    return found.drop("q").join(exact, "key")


def _by_column(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Non-null values ``v`` of several columns, with the column's place as ``key``."""
    cells = [F.struct(F.lit(i).alias("key"), F.col(c).cast("double").alias("v")) for i, c in enumerate(columns)]
    return df.select(F.inline(F.array(*cells))).where(F.col("v").isNotNull())


def table_summary(df: DataFrame, columns: Sequence[str], approx: bool = False, accuracy: int = 10000) -> DataFrame:
    """Per column: type, non-null count, min, quartiles, mean and max; see ``quantiles``."""
    names = [(i, c, _type_name(df.schema[c].dataType)) for i, c in enumerate(columns)]
    names = df.sparkSession.createDataFrame(names, "key int, column string, data_type string")
    found = quantiles(_by_column(df, columns), QUARTILES, approx, accuracy)
    return names.join(found, "key", "left").select(
        "column", "data_type", F.coalesce("n", F.lit(0)).alias("n"), F.col("lo").alias("min"), F.col("q")[0].alias("q1"),
        F.col("q")[1].alias("median"), "mean", F.col("q")[2].alias("q3"), F.col("hi").alias("max"),
    )


def box_stats(
    df: DataFrame, value: str, group: str, total_label: str = "*", approx: bool = False, accuracy: int = 10000
) -> DataFrame:
    """Box-plot figures per group and over all rows.

    After the quartiles, one more pass finds the most extreme values inside the fences and
    counts the outliers. The row over all groups is computed from the rows themselves, and
    large groups are met by a broadcast, so no group's rows have to come together.
    """
    rows = df.select(F.col(group).cast("string").alias("grp"), F.col(value).cast("double").alias("v")).where("v IS NOT NULL")
    named = F.coalesce(F.concat(F.lit("="), "grp"), F.lit(""))
    whiskers = []
    for key, total in ((named, False), (F.lit("*"), True)):
        keyed = rows.select(key.alias("key"), "v")
        found = quantiles(keyed, QUARTILES, approx, accuracy)
        figures = found.select("key", "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))
        fence = 1.5 * (F.col("q3") - F.col("q1"))
        inside = F.col("v").between(F.col("q1") - fence, F.col("q3") + fence)
        seen = join_on_terms(keyed, figures, "n", ["key"]).groupBy("key", "n", "q1", "median", "q3").agg(
            F.min(F.when(inside, F.col("v"))).alias("lower_whisker"),
            F.max(F.when(inside, F.col("v"))).alias("upper_whisker"),
            F.count_if(~inside).alias("outliers"),
        )
        label = F.lit(total_label) if total else F.when(F.col("key") != "", F.substr("key", F.lit(2)))
        whiskers.append(seen.select(label.alias("grp"), *seen.columns[1:]))
    return whiskers[0].unionByName(whiskers[1])


_PAIR_COLUMNS = ["i", "j", "n", "mx", "my", "sxx", "syy", "sxy", "x_low", "x_high", "y_low", "y_high"]
_PAIR_FIELDS = "i int, j int, n long, " + ", ".join(f"{c} double" for c in _PAIR_COLUMNS[3:])


def _merge_pair(a, b):
    """Combine two pairwise summaries (n, mean x, mean y, Sxx, Syy, Sxy)."""
    if a is None:
        return b
    na, mxa, mya, sxxa, syya, sxya = a
    nb, mxb, myb, sxxb, syyb, sxyb = b
    n = na + nb
    dx, dy = mxb - mxa, myb - mya
    w = na * nb / n
    return (n, mxa + dx * nb / n, mya + dy * nb / n,
            sxxa + sxxb + dx * dx * w, syya + syyb + dy * dy * w, sxya + sxyb + dx * dy * w)


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair of columns, each pair on its complete rows.

    Every task reduces its rows to centred pairwise sums per column pair with NumPy, and
    the per-partition summaries are merged pair by pair (Chan, Golub and LeVeque), so one
    pass suffices and large money values keep their precision. r is null for fewer than
    two rows or a constant column, never an error.
    """
    import numpy as np
    import pandas as pd

    k = len(columns)
    data = df.select(*[F.col(c).cast("double").alias(f"_c{i}") for i, c in enumerate(columns)])

    def partial(batches):
        acc: dict = {}
        ranges: dict = {}
        for pdf in batches:
            if pdf.empty:
                continue
            x = pdf.to_numpy(dtype=float)
            ok = ~np.isnan(x)
            for i in range(k):
                for j in range(i, k):
                    m = ok[:, i] & ok[:, j]
                    n = int(m.sum())
                    if n == 0:
                        continue
                    a, b = x[m, i], x[m, j]
                    da, db = a - a.mean(), b - b.mean()
                    seen = ranges.get((i, j), (np.inf, -np.inf, np.inf, -np.inf))
                    ranges[(i, j)] = (min(seen[0], a.min()), max(seen[1], a.max()), min(seen[2], b.min()), max(seen[3], b.max()))
                    acc[(i, j)] = _merge_pair(acc.get((i, j)), (n, a.mean(), b.mean(), da @ da, db @ db, da @ db))
        yield pd.DataFrame([(*ij, *v, *ranges[ij]) for ij, v in acc.items()], columns=_PAIR_COLUMNS)

    def merge(pdf: pd.DataFrame) -> pd.DataFrame:
        total = None
        for row in pdf.itertuples(index=False):
            total = _merge_pair(total, (int(row.n), row.mx, row.my, row.sxx, row.syy, row.sxy))
        spread = (pdf["x_low"].min(), pdf["x_high"].max(), pdf["y_low"].min(), pdf["y_high"].max())
        return pd.DataFrame([(int(pdf["i"].iloc[0]), int(pdf["j"].iloc[0]), *total, *spread)], columns=_PAIR_COLUMNS)

    sums = data.mapInPandas(partial, _PAIR_FIELDS).groupBy("i", "j").applyInPandas(merge, _PAIR_FIELDS)
    pairs = data.sparkSession.createDataFrame(
        [(i, j, a, b) for i in range(k) for j in range(i, k) for a, b in {(i, j), (j, i)}],
        "i int, j int, a int, b int",
    )
    names = F.array(*[F.lit(c) for c in columns])
    r = F.when(
        (F.col("n") >= 2) & (F.col("x_low") < F.col("x_high")) & (F.col("y_low") < F.col("y_high")),
        F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy")),
    )
    # One row per ordered pair of the given columns: a bounded table.
    return F.broadcast(pairs).join(sums, ["i", "j"], "left").select(
        F.element_at(names, F.col("a") + 1).alias("x"),
        F.element_at(names, F.col("b") + 1).alias("y"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        r.alias("r"),
    )


def group_density(
    df: DataFrame,
    value: str,
    group: str,
    points: int = 100,
    binned: int | None = None,
) -> DataFrame:
    """Gaussian kernel density per group on an evenly spaced grid (a violin plot's data).

    Bandwidth ``h = s·n^(-1/5)`` with ``s`` the sample deviation; the grid runs from
    ``min − 3h`` to ``max + 3h``. Groups with fewer than two rows or no spread are left
    out. With ``binned`` values are first put into that many bins per bandwidth, and each
    bin counts as its mean, weighted by its rows. The work per grid point then grows with
    the spread of the values, not with the number of rows.
    """
    v = F.col(value).cast("double")
    rows = df.select(F.col(group).alias("g"), v.alias("v")).where(F.col("v").isNotNull())
    moments = rows.groupBy("g").agg(
        F.count(F.lit(1)).alias("n"),
        F.stddev_samp("v").alias("s"),
        F.min("v").alias("lo"),
        F.max("v").alias("hi"),
    ).where((F.col("n") >= 2) & (F.col("s") > 0))
    moments = moments.withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), -0.2))
    moments = moments.withColumn("x0", F.col("lo") - 3 * F.col("h")).withColumn(
        "step", (F.col("hi") - F.col("lo") + 6 * F.col("h")) / F.lit(points - 1)
    )
    # One row per group; adaptive execution broadcasts it once its real size is known.
    joined = rows.join(moments, on=rows.g.eqNullSafe(moments.g)).drop(moments.g)
    if binned:
        idx = F.floor((F.col("v") - F.col("lo")) / F.col("h") * F.lit(binned))
        joined = (
            joined.withColumn("b", idx)
            .groupBy("g", "n", "h", "x0", "step", "lo", "hi", "b")
            .agg(F.count(F.lit(1)).alias("w"), F.avg("v").alias("v"))
        )
    else:
        joined = joined.withColumn("w", F.lit(1))
    grid = joined.select(
        "g", "n", "h", "x0", "step", "v", "w",
        F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"),
    ).withColumn("x", F.col("x0") + F.col("point") * F.col("step"))
    z = (F.col("x") - F.col("v")) / F.col("h")
    kernel = F.exp(-0.5 * z * z) / F.lit(math.sqrt(2 * math.pi))
    return grid.groupBy("g", "point", "x", "n", "h").agg(
        F.sum(F.col("w") * kernel).alias("_k")
    ).select(
        F.col("g").alias(group),
        F.col("point").cast("int").alias("point"),
        "x",
        (F.col("_k") / (F.col("n") * F.col("h"))).alias("density"),
    )


def freedman_diaconis_histogram(df: DataFrame, columns: Sequence[str], axis_name: str = "axis") -> DataFrame:
    """Histogram of each column with Freedman–Diaconis bin widths ``2·iqr·n^(-1/3)``.

    Bin b covers ``[min + b·width, min + (b+1)·width)`` and the maximum goes in the last
    bin. Empty bins are listed with count 0, so the counts of an axis sum to its n.
    """
    named = F.get(F.array(*[F.lit(c) for c in columns]), F.col("key")).alias(axis_name)
    values = _by_column(df, columns)
    long = values.select(named, "v")
    spec = quantiles(values, [0.25, 0.75]).select(named, "n", "lo", "hi", "q")
    width = 2 * (F.col("q")[1] - F.col("q")[0]) * F.pow(F.col("n").cast("double"), -1.0 / 3)
    spec = spec.withColumn("width", width).withColumn(
        "bins",
        F.when(F.col("width") > 0, F.greatest(F.ceil((F.col("hi") - F.col("lo")) / F.col("width")), F.lit(1)))
        .otherwise(F.lit(1))
        .cast("int"),
    )
    binned = long.join(F.broadcast(spec.select(axis_name, "lo", "width", "bins")), axis_name)
    b = F.when(
        F.col("width") > 0,
        F.least(F.floor((F.col("v") - F.col("lo")) / F.col("width")).cast("int"), F.col("bins") - 1),
    ).otherwise(F.lit(0))
    counts = binned.groupBy(axis_name, b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    all_bins = spec.select(
        axis_name, "lo", "hi", "width", F.explode(F.sequence(F.lit(0), F.col("bins") - 1)).alias("bin")
    )
    return all_bins.join(counts, [axis_name, "bin"], "left").select(
        axis_name,
        F.col("bin").cast("int").alias("bin"),
        F.when(F.col("width") > 0, F.col("lo") + F.col("bin") * F.col("width")).otherwise(F.col("lo")).alias("lower"),
        F.when(F.col("width") > 0, F.col("lo") + (F.col("bin") + 1) * F.col("width")).otherwise(F.col("hi")).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )

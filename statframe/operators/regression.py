"""Least-squares regression from distributed moments.

A fit needs one pass over the rows: every task reduces its rows (per group) to a count,
a mean vector and a centred cross-product matrix, and the small partial summaries are
merged per group with the pairwise update of Chan, Golub and LeVeque, which stays
accurate for large sums. The p×p normal equations of each group are then solved with
NumPy inside ``applyInPandas`` (one small task per group), so nothing row-sized reaches
the driver, a dominant group is still reduced where its rows are, and many groups fit
in one job.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from statframe.operators.distributions import t_quantile, t_two_sided_p

# Relative residual variance below which a design column counts as exactly collinear
# with the columns before it.
COLLINEAR_TOL = 1e-9


MOMENTS = ["n", "mean", "m2", "low", "high"]


def _summary(x: np.ndarray) -> tuple:
    """Count, means, centred cross-products, minima and maxima of rows."""
    dev = x - x.mean(axis=0)
    return len(x), x.mean(axis=0), dev.T @ dev, x.min(axis=0), x.max(axis=0)


def _merge(a: tuple, b: tuple) -> tuple:
    """Combine two summaries (Chan, Golub and LeVeque)."""
    (na, ma, sa, la, ha), (nb, mb, sb, lb, hb) = a, b
    n, delta = na + nb, mb - ma
    m2 = sa + sb + np.outer(delta, delta) * (na * nb / n)
    return n, ma + delta * (nb / n), m2, np.minimum(la, lb), np.maximum(ha, hb)


def _combine(pdf: pd.DataFrame) -> tuple:
    """One summary from those of several tasks."""
    total = None
    for n, *arrays in pdf[MOMENTS].itertuples(index=False):
        mean, m2, low, high = (np.asarray(a, dtype=float) for a in arrays)
        part = n, mean, m2.reshape(len(mean), -1), low, high
        total = part if total is None else _merge(total, part)
    return total


def _record(summary: tuple) -> dict:
    return dict(zip(MOMENTS, [summary[0], *[a.ravel().tolist() for a in summary[1:]]]))


def moment_partials(df: DataFrame, columns: Sequence[Column], target: Column, by: Sequence[str] = ()) -> DataFrame:
    """Per ``by`` group: row counts, means, centred cross-products and ranges, in a few parts.

    Each task reduces its rows with NumPy to one summary per group of the design columns and
    the target (target last). Those are merged by task number into at most 64 per group, so
    no later step reads one from every task. Rows are used as given: drop rows with missing
    values first.
    """
    by = list(by)
    names = [f"_x{i}" for i in range(len(columns) + 1)]
    cols = [c.cast("double").alias(n) for c, n in zip([*columns, target], names)]
    data = df.select(*[F.col(b) for b in by], *cols)
    key_fields = [f for f in data.schema.fields if f.name in by]

    def partial(batches):
        acc: dict = {}
        for pdf in batches:
            if pdf.empty:
                continue
            for key, part in pdf.groupby(by, dropna=False, sort=False) if by else [((), pdf)]:
                # missing keys are unequal to each other in a dictionary, but one group
                key = tuple(None if pd.isna(k) else k for k in key)
                found = _summary(part[names].to_numpy(dtype=float))
                acc[key] = _merge(acc[key], found) if key in acc else found
        yield pd.DataFrame([{**dict(zip(by, key)), **_record(found)} for key, found in acc.items()], columns=[*by, *MOMENTS])

    def merge(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([{**{b: pdf[b].iloc[0] for b in by}, **_record(_combine(pdf))}], columns=[*by, *MOMENTS])

    arrays = [StructField(name, ArrayType(DoubleType())) for name in MOMENTS[1:]]
    schema = StructType([*key_fields, StructField("n", LongType()), *arrays])
    return data.mapInPandas(partial, schema).groupBy(*by, (F.spark_partition_id() % 64).alias("_some")).applyInPandas(merge, schema)


def combine_partials(pdf: pd.DataFrame, k: int):
    """(n, mean, population covariance) from the partial summaries of one group.

    A constant column has a variance of exactly 0, whatever rounding left in its sums.
    """
    total = _combine(pdf)
    if total is None:
        return 0, np.zeros(k), np.zeros((k, k))
    n, mean, m2, low, high = total
    same = low == high
    moves = ~same
    return n, np.where(same, low, mean), m2 * np.outer(moves, moves) / n


def collect_moments(df: DataFrame, columns: Sequence[Column], target: Column):
    """(n, mean, covariance) of the design and target; at most 64 small records reach the driver."""
    partials = moment_partials(df, columns, target).toPandas()
    return combine_partials(partials, len(columns) + 1)


def solve_from_moments(n: int, mean: np.ndarray, cov: np.ndarray, keep_cols: Sequence[int] | None = None):
    """OLS with intercept from moments; returns a dict of estimates and fit statistics.

    Design columns are taken in order and a column whose variance left after the
    earlier kept columns is (relatively) zero is marked aliased (estimate None), the
    way exactly collinear terms are reported by R and statsmodels.
    """
    k = cov.shape[0] - 1
    cand = list(range(k)) if keep_cols is None else list(keep_cols)
    kept: list[int] = []
    for j in cand:
        vj = cov[j, j]
        if not vj > 0:
            continue
        if kept:
            a = cov[np.ix_(kept, kept)]
            b = cov[kept, j]
            resid = vj - b @ np.linalg.solve(a, b)
        else:
            resid = vj
        if resid > COLLINEAR_TOL * vj:
            kept.append(j)
    p = len(kept) + 1
    tss = n * cov[k, k]
    if kept:
        d = np.sqrt(np.diag(cov)[kept])
        corr = cov[np.ix_(kept, kept)] / np.outer(d, d)
        rhs = cov[kept, k] / d
        gamma = np.linalg.solve(corr, rhs)
        beta = gamma / d
        rss = n * (cov[k, k] - cov[kept, k] @ beta)
        inv = np.linalg.inv(corr) / np.outer(d, d)
    else:
        beta = np.zeros(0)
        rss = tss
        inv = np.zeros((0, 0))
    rss = max(float(rss), 0.0)
    intercept = mean[k] - mean[kept] @ beta if kept else mean[k]
    dof = n - p
    sigma2 = rss / dof if dof > 0 else float("nan")
    cov_beta = sigma2 / n * inv if kept else inv
    var_int = sigma2 / n + (mean[kept] @ cov_beta @ mean[kept] if kept else 0.0)
    est = {j: float(b) for j, b in zip(kept, beta)}
    se = {j: math.sqrt(max(cov_beta[i, i], 0.0)) for i, j in enumerate(kept)}
    return {
        "n": n,
        "p": p,
        "dof": dof,
        "rss": rss,
        "tss": tss,
        "intercept": float(intercept),
        "intercept_se": math.sqrt(var_int) if var_int >= 0 else float("nan"),
        "estimates": est,
        "std_errors": se,
        "kept": kept,
    }


def _finite(x):
    return None if x is None or (isinstance(x, float) and (math.isnan(x) or math.isinf(x))) else float(x)


def coefficient_rows(fit: dict, names: Sequence[str], intercept_name: str) -> list[dict]:
    """Estimate, standard error, t, two-sided p and 95% interval per term."""
    dof = fit["dof"]
    tq = t_quantile(0.975, dof) if dof > 0 else float("nan")
    rows = []
    terms = [(intercept_name, fit["intercept"], fit["intercept_se"])]
    terms += [(name, fit["estimates"].get(j), fit["std_errors"].get(j)) for j, name in enumerate(names)]
    for name, est, se in terms:
        if est is None:
            rows.append(dict(term=name, estimate=None, std_error=None, t_value=None,
                             p_value=None, ci_low=None, ci_high=None))
            continue
        t = est / se if se and se > 0 else float("nan")
        rows.append(
            dict(
                term=name,
                estimate=_finite(est),
                std_error=_finite(se),
                t_value=_finite(t),
                p_value=_finite(t_two_sided_p(t, dof)) if dof > 0 and not math.isnan(t) else None,
                ci_low=_finite(est - tq * se),
                ci_high=_finite(est + tq * se),
            )
        )
    return rows


def summary_row(fit: dict) -> dict:
    """R², adjusted R², F, AIC, BIC and residual standard error of a fit."""
    n, p, rss, tss = fit["n"], fit["p"], fit["rss"], fit["tss"]
    r2 = 1 - rss / tss if tss > 0 else None
    adj = 1 - (1 - r2) * (n - 1) / (n - p) if r2 is not None and n > p else None
    f = ((tss - rss) / (p - 1)) / (rss / (n - p)) if p > 1 and n > p and rss > 0 else None
    if rss > 0 and n > 0:
        loglik = -n / 2.0 * (math.log(2 * math.pi) + math.log(rss / n) + 1)
        aic, bic = -2 * loglik + 2 * p, -2 * loglik + p * math.log(n)
    else:
        aic = bic = None
    se = math.sqrt(rss / (n - p)) if n > p else None
    return dict(n=n, p=p, r2=_finite(r2), adj_r2=_finite(adj), f=_finite(f), aic=_finite(aic),
                bic=_finite(bic), resid_se=_finite(se))


COEF_FIELDS = [
    StructField("term", StringType()),
    StructField("estimate", DoubleType()),
    StructField("std_error", DoubleType()),
    StructField("t_value", DoubleType()),
    StructField("p_value", DoubleType()),
    StructField("ci_low", DoubleType()),
    StructField("ci_high", DoubleType()),
]
SUMMARY_FIELDS = [
    StructField("n", LongType()),
    StructField("p", IntegerType()),
    StructField("r2", DoubleType()),
    StructField("adj_r2", DoubleType()),
    StructField("f", DoubleType()),
    StructField("aic", DoubleType()),
    StructField("bic", DoubleType()),
    StructField("resid_se", DoubleType()),
]


def ols(
    df: DataFrame,
    target: str,
    terms: Sequence[tuple[str, Column]],
    by: Sequence[str] = (),
    intercept_name: str = "Intercept",
) -> tuple[DataFrame, DataFrame]:
    """Fit ``target ~ terms`` (with intercept) per ``by`` group on complete rows.

    ``terms`` are ``(name, column expression)`` pairs. Returns ``(coefficients,
    summary)``: one row per group and term, and one row per group.
    """
    names = [t[0] for t in terms]
    k = len(names)
    by = list(by)
    partials = moment_partials(df, [t[1] for t in terms], F.col(target), by)
    by_fields = [f for f in partials.schema.fields if f.name in by]
    schema = StructType(by_fields + [StructField("_kind", StringType())] + COEF_FIELDS + SUMMARY_FIELDS)
    out_names = [f.name for f in schema.fields]

    def fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
        keys = {b: pdf[b].iloc[0] for b in by}
        n, mean, cov = combine_partials(pdf, k + 1)
        rows = []
        if n > 0:
            fit = solve_from_moments(n, mean, cov)
            rows = [{**keys, "_kind": "coef", **r} for r in coefficient_rows(fit, names, intercept_name)]
            rows.append({**keys, "_kind": "summary", **summary_row(fit)})
        return pd.DataFrame(rows, columns=out_names)

    if by:
        fitted = partials.groupBy(*by).applyInPandas(fit_group, schema)
    else:
        fitted = partials.withColumn("_one", F.lit(1)).groupBy("_one").applyInPandas(
            lambda pdf: fit_group(pdf.drop(columns=["_one"])), schema
        )
    coef = fitted.where(F.col("_kind") == "coef").select(*by, *[f.name for f in COEF_FIELDS])
    summ = fitted.where(F.col("_kind") == "summary").select(*by, *[f.name for f in SUMMARY_FIELDS])
    return coef, summ


def leave_one_out(df: DataFrame, target: str, terms: Sequence[tuple[str, Column]]) -> DataFrame:
    """Judge every row by the fit of ``target ~ terms`` to all other rows.

    Nothing is fitted again: a row's leverage in the common fit tells what leaving it out changes.
    Adds ``expected`` (the other rows' prediction), ``t_value`` (the distance to it in standard errors of
    a forecast), ``p_value`` (two-sided) and ``n_fit`` (rows of the common fit). All but the last are null where
    the other rows don't determine the prediction or leave no degrees of freedom; t and p are null
    where they fit exactly. Rows must be complete.
    """
    n, mean, cov = collect_moments(df, [c for _, c in terms], F.col(target))
    names = df.columns
    fields = [StructField(c, DoubleType()) for c in ("expected", "t_value", "p_value")]
    if not n:
        return df.select("*", *[F.lit(None).cast("double").alias(f.name) for f in fields], F.lit(0).cast("long").alias("n_fit"))
    fit = solve_from_moments(n, mean, cov)
    kept, dof = fit["kept"], fit["dof"] - 1
    scale = np.sqrt(np.diag(cov)[kept])
    inverse = np.linalg.inv(cov[np.ix_(kept, kept)] / np.outer(scale, scale))
    effects = np.array([fit["estimates"][j] for j in kept])

    def judge(batches):
        for pdf in batches:
            x, y = np.stack(pdf["_x"]).astype(float)[:, kept] if len(pdf) else np.zeros((0, len(kept))), pdf["_y"].to_numpy(float)
            z = (x - mean[kept]) / scale
            free = 1 - 1 / n - np.einsum("ij,jk,ik->i", z, inverse, z) / n
            error = y - mean[-1] - (x - mean[kept]) @ effects
            known = (free > COLLINEAR_TOL) & (dof > 0)
            free = np.where(known, free, 1.0)
            rest = fit["rss"] - error**2 / free
            spread = np.sqrt(np.where(known & (rest > 1e-12 * fit["tss"]), rest, np.nan) / max(dof, 1) * free)
            t = error / spread
            p = np.array([t_two_sided_p(v, dof) for v in t])
            found = zip(fields, (np.where(known, y - error / free, np.nan), t, p))
            # a missing figure is null, not NaN
            yield pdf[names].assign(**{f.name: pd.Series(v, index=pdf.index).astype(object).where(~np.isnan(v), None) for f, v in found})

    given = df.select("*", F.array(*[c.cast("double") for _, c in terms]).alias("_x"), F.col(target).cast("double").alias("_y"))
    return given.mapInPandas(judge, StructType([*df.schema.fields, *fields])).withColumn("n_fit", F.lit(n).cast("long"))


def linear_prediction(intercept: float, numeric: dict[str, float], categorical: dict[str, dict[str, float]] | None = None) -> Column:
    """A column expression applying fitted coefficients to a row.

    ``categorical`` maps a column to ``{level: effect}`` (the baseline has effect 0); a
    level missing from the map, or any null input, gives a null prediction.
    """
    expr = F.lit(float(intercept))
    for name, b in numeric.items():
        expr = expr + F.lit(float(b)) * F.col(name).cast("double")
    for name, effects in (categorical or {}).items():
        m = F.create_map(*[x for lvl, e in effects.items() for x in (F.lit(lvl), F.lit(float(e)))])
        expr = expr + F.try_element_at(m, F.col(name))
    return expr


def backward_selection(n: int, mean: np.ndarray, cov: np.ndarray, names: Sequence[str]) -> list[dict]:
    """Backward elimination on ``n·ln(RSS/n) + 2p`` from one moment matrix.

    Every candidate model is a sub-matrix of the same moments, so no refit touches the
    data. Aliased predictors are removed first. Returns the step trace.
    """

    def score(cols):
        fit = solve_from_moments(n, mean, cov, cols)
        rss = fit["rss"]
        # an exact fit leaves nothing to take the logarithm of
        return n * math.log(max(rss / n, sys.float_info.min)) + 2 * fit["p"], fit

    current = list(range(len(names)))
    base, fit = score(current)
    trace = [dict(step=0, dropped=None, n_terms=len(current), score=base)]
    step = 0
    aliased = [j for j in current if j not in fit["kept"]]
    for j in aliased:
        current.remove(j)
        step += 1
        base, _ = score(current)
        trace.append(dict(step=step, dropped=names[j], n_terms=len(current), score=base))
    while current:
        best = None
        for j in current:
            s, _ = score([c for c in current if c != j])
            if s < base - 1e-12 and (best is None or s < best[0]):
                best = (s, j)
        if best is None:
            break
        base, j = best
        current.remove(j)
        step += 1
        trace.append(dict(step=step, dropped=names[j], n_terms=len(current), score=base))
    return trace

"""Kernel ε-insensitive support-vector regression on random Fourier features.

The Gaussian kernel exp(−γ||x − z||²) is approximated by D random Fourier features
``sqrt(2/D)·cos(W x + b)`` (Rahimi and Recht, 2007). The primal objective

    (1/2)||w||² + C · Σ max(0, |y − w·z − w₀| − ε)

is minimised by iteratively re-weighted least squares (Pérez-Cruz et al., 2000): each
round gives active rows the weight C/|e| and shifts their target by ε toward the
fitted value, then solves the weighted ridge system. Every round is one pass over the
cached training rows: each partition computes its share of the (D+1)×(D+1) system
with NumPy in ``mapInPandas`` and Spark sums the shares, so only model-sized
numbers reach the driver, whatever the number of rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf


def standardize(train: DataFrame, columns: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Training mean and sample deviation of each column (deviation 1 when constant)."""
    row = train.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(columns)],
                    *[F.stddev_samp(c).alias(f"s{i}") for i, c in enumerate(columns)]).first()
    out = {}
    for i, c in enumerate(columns):
        m, s = row[f"m{i}"] or 0.0, row[f"s{i}"]
        out[c] = (float(m), float(s) if s and s > 0 else 1.0)
    return out


def kernel_width(rows: DataFrame, key: Column, sample: int = 2000) -> float:
    """γ of a Gaussian kernel that suits the distances between rows.

    Takes the mean of one over the 0.1 and the 0.9 quantile of squared distances, measured
    between random pairs of the ``sample`` rows with the least hash of ``key``.
    """
    drawn = rows.orderBy(F.xxhash64(key, F.lit(11)), *rows.columns).limit(sample).toPandas().to_numpy(dtype=float)
    half = len(drawn) // 2
    apart = ((drawn[:half] - drawn[half : 2 * half]) ** 2).sum(axis=1)
    apart = apart[apart > 0]
    return float(np.mean(1 / np.quantile(apart, [0.1, 0.9]))) if len(apart) else 1.0 / max(len(rows.columns), 1)


class KernelSVR:
    """ε-insensitive regression with a Gaussian kernel approximated by Fourier features."""

    def __init__(self, columns: Sequence[str], target: str, c: float = 1.0, epsilon: float = 0.1,
                 gamma: float | None = None, n_features: int = 100, seed: int = 7, max_rounds: int = 200,
                 tol: float = 1e-4):
        """``gamma`` is the kernel's width; by default it follows from the training rows' distances."""
        self.columns = list(columns)
        self.target = target
        self.c, self.epsilon = c, epsilon
        self.gamma = gamma
        self.n_features, self.seed, self.max_rounds, self.tol = n_features, seed, max_rounds, tol
        self.rounds, self.converged = 0, False

    def _draw_features(self) -> None:
        rng = np.random.default_rng(self.seed)
        self.w_in = rng.normal(0.0, math.sqrt(2.0 * self.gamma), size=(self.n_features, len(self.columns)))
        self.b_in = rng.uniform(0.0, 2 * math.pi, size=self.n_features)

    def _pass(self, data: DataFrame, theta: np.ndarray):
        d = self.n_features
        w_in, b_in, c, eps = self.w_in, self.b_in, self.c, self.epsilon
        amp = math.sqrt(2.0 / d)
        size = (d + 1) * (d + 1) + (d + 1) + 2

        def partial(batches):
            mat = np.zeros((d + 1, d + 1))
            rhs = np.zeros(d + 1)
            loss = 0.0
            rows = 0
            for pdf in batches:
                if pdf.empty:
                    continue
                x = pdf.iloc[:, 1:].to_numpy(dtype=float)
                y = pdf.iloc[:, 0].to_numpy(dtype=float)
                z = np.empty((len(y), d + 1))
                z[:, :d] = amp * np.cos(x @ w_in.T + b_in)
                z[:, d] = 1.0
                e = y - z @ theta
                ae = np.abs(e)
                loss += np.maximum(ae - eps, 0.0).sum()
                a = np.where(ae >= eps, c / np.maximum(ae, 1e-12), 0.0)
                target = y - eps * np.sign(e)
                za = z * a[:, None]
                mat += za.T @ z
                rhs += za.T @ target
                rows += len(y)
            flat = np.concatenate([mat.ravel(), rhs, [loss, rows]])
            yield pd.DataFrame({"k": np.arange(size, dtype=np.int64), "v": flat})

        sums = data.mapInPandas(partial, "k long, v double").groupBy("k").agg(F.sum("v").alias("v")).collect()
        flat = np.zeros(size)
        for r in sums:
            flat[r["k"]] = r["v"]
        mat = flat[: (d + 1) * (d + 1)].reshape(d + 1, d + 1)
        rhs = flat[(d + 1) * (d + 1): (d + 1) * (d + 1) + d + 1]
        loss = flat[-2]
        objective = 0.5 * float(theta[:d] @ theta[:d]) + c * loss
        return objective, mat, rhs

    def fit(self, train: DataFrame) -> "KernelSVR":
        self.scale = standardize(train, self.columns)
        z = [((F.col(c).cast("double") - F.lit(self.scale[c][0])) / F.lit(self.scale[c][1])).alias(f"_x{i}")
             for i, c in enumerate(self.columns)]
        data = train.select(F.col(self.target).cast("double").alias("_y"), *z)
        parallelism = train.sparkSession.sparkContext.defaultParallelism
        if data.rdd.getNumPartitions() < parallelism:
            data = data.repartition(parallelism)
        data = data.persist()
        if self.gamma is None:
            spots = [f"_x{i}" for i in range(len(self.columns))]
            self.gamma = kernel_width(data.select(*spots), F.struct(*spots))
        self._draw_features()
        d = self.n_features
        ymean = data.agg(F.avg("_y")).first()[0] or 0.0
        theta = np.zeros(d + 1)
        theta[d] = ymean
        reg = np.eye(d + 1)
        reg[d, d] = 0.0
        objective, mat, rhs = self._pass(data, theta)
        step = 1.0
        for self.rounds in range(1, self.max_rounds + 1):
            try:
                target = np.linalg.solve(reg + mat, rhs)
            except np.linalg.LinAlgError:
                target = np.linalg.lstsq(reg + mat, rhs, rcond=None)[0]
            accepted = False
            while step > 1e-3:
                cand = theta + step * (target - theta)
                new_obj, new_mat, new_rhs = self._pass(data, cand)
                if new_obj <= objective:
                    accepted = True
                    break
                step *= 0.5
            if not accepted:
                self.converged = True  # no step lowers the objective any more
                break
            change = (objective - new_obj) / max(abs(objective), 1e-12)
            theta, objective, mat, rhs = cand, new_obj, new_mat, new_rhs
            step = min(1.0, step * 2)
            if change < self.tol:
                self.converged = True
                break
        self.theta = theta
        self.objective = objective
        data.unpersist()
        return self

    def prediction(self) -> Column:
        """The fitted function of the raw predictor columns, computed on Arrow batches."""
        middle, spread = (np.array([self.scale[c][i] for c in self.columns]) for i in (0, 1))
        w_in, b_in, theta, amp = self.w_in, self.b_in, self.theta, math.sqrt(2.0 / self.n_features)

        @pandas_udf("double")
        def predict(*columns: pd.Series) -> pd.Series:
            x = (np.column_stack([c.to_numpy(float) for c in columns]) - middle) / spread
            return pd.Series(amp * np.cos(x @ w_in.T + b_in) @ theta[:-1] + theta[-1])

        return predict(*[F.col(c).cast("double") for c in self.columns])

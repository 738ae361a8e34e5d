"""Elastic-net linear regression solved exactly from distributed sufficient statistics.

The objective is

    (1 / 2n) * sum (y - b - w.x)^2 + alpha * r * |w|_1 + alpha * (1 - r) / 2 * |w|^2

(Zou and Hastie, 2005), with ``r`` the L1 ratio and an unpenalised intercept.

The species that carry weight are found step by step. A distributed pass
computes every feature's gradient at the current weights; features that break
the optimality conditions join the active set, and the problem is solved exactly
on that set from its Gram matrix, which a second pass sums. The fit ends when no
feature breaks the conditions. The driver holds vectors of the model's length and
the Gram matrix of active features only, however wide the data is. MLlib's
quasi-Newton stop does not reach the exact minimiser on wide, short data.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ADDED = 512    # features that join the active set at a time
SLICE = 4096   # sums sent in one row


@dataclass
class GramStats:
    n: float
    mean_x: np.ndarray
    mean_y: float
    cov_xx: np.ndarray   # population covariance of the features
    cov_xy: np.ndarray   # population covariance of each feature with the label
    var_y: float


@dataclass
class ElasticNetFit:
    intercept: float
    coefficients: list[float]

    def predict(self, x: Column) -> Column:
        """Prediction for an array<double> column of features in fit order."""
        w = F.lit(np.array(self.coefficients, dtype=float))
        terms = F.zip_with(x, w, lambda a, b: a * b)
        return F.lit(self.intercept) + F.aggregate(terms, F.lit(0.0), lambda acc, t: acc + t)


def _matrix(pdf: pd.DataFrame, x_col: str) -> np.ndarray:
    return np.vstack([np.asarray(v, dtype=float) for v in pdf[x_col]])


def few_tasks(df: DataFrame) -> DataFrame:
    """``df`` in no more tasks than run at once.

    Each task sends one set of sums, so what is shuffled grows with the
    cluster's cores and not with the number of partitions.
    """
    return df.coalesce(df.sparkSession.sparkContext.defaultParallelism)


def gradient(df: DataFrame, x_col: str, y_col: str, fit: ElasticNetFit) -> np.ndarray:
    """Covariance of every feature with the residual of ``fit``, in one distributed pass."""
    w, p = np.array(fit.coefficients), len(fit.coefficients)
    used = np.flatnonzero(w)

    def partial(batches):
        sums = np.zeros(2 * p + 2)
        for pdf in batches:
            if pdf.empty:
                continue
            x = _matrix(pdf, x_col)
            r = pdf[y_col].to_numpy(dtype=float) - fit.intercept - x[:, used] @ w[used]
            sums += np.concatenate([x.T @ r, x.sum(axis=0), [r.sum(), len(r)]])
        starts = range(0, len(sums), SLICE)
        yield pd.DataFrame({"i": list(starts), "v": [sums[i:i + SLICE].tolist() for i in starts]})

    parts = (few_tasks(df.select(x_col, y_col)).mapInPandas(partial, "i int, v array<double>")
               .groupBy("i").agg(Summarizer.sum(array_to_vector("v")).alias("s")).orderBy("i").collect())
    s = np.concatenate([r.s.toArray() for r in parts]) if parts else np.zeros(2 * p + 2)
    n = s[-1]
    if n == 0:
        raise ValueError("no training rows")
    return s[:p] / n - s[p:2 * p] / n * s[-2] / n


def gram_statistics(df: DataFrame, x_col: str, y_col: str, columns: np.ndarray) -> GramStats:
    """Moments of a label and some columns of an array<double>, in one distributed pass."""
    p = len(columns)

    def partial(batches):
        xtx = np.zeros((p, p))
        xty = np.zeros(p)
        sx = np.zeros(p)
        sy = syy = n = 0.0
        for pdf in batches:
            if pdf.empty:
                continue
            x = _matrix(pdf, x_col)[:, columns] if p else np.zeros((len(pdf), 0))
            y = pdf[y_col].to_numpy(dtype=float)
            xtx += x.T @ x
            xty += x.T @ y
            sx += x.sum(axis=0)
            sy += y.sum()
            syy += y @ y
            n += len(y)
        rows = [(i, np.concatenate([xtx[i], [xty[i]]]).tolist()) for i in range(p)]
        rows.append((p, np.concatenate([sx, [sy, syy, n]]).tolist()))
        yield pd.DataFrame(rows, columns=["i", "v"])

    sums = (few_tasks(df.select(x_col, y_col))
              .mapInPandas(partial, "i int, v array<double>")
              .groupBy("i").agg(Summarizer.sum(array_to_vector("v")).alias("s"))
              .collect())
    by = {r.i: r.s.toArray() for r in sums}
    last = by[p]
    n = last[p + 2]
    if n == 0:
        raise ValueError("no training rows")
    sx, sy, syy = last[:p], last[p], last[p + 1]
    mx, my = sx / n, sy / n
    xtx = np.array([by[i][:p] for i in range(p)]).reshape(p, p)
    xty = np.array([by[i][p] for i in range(p)])
    return GramStats(n, mx, my, xtx / n - np.outer(mx, mx), xty / n - mx * my, syy / n - my * my)


def solve_elastic_net(s: GramStats, alpha: float, l1_ratio: float, *,
                      max_iter: int = 200_000) -> ElasticNetFit:
    """Exact minimiser from the moments.

    Accelerated proximal gradient (one p-by-p product per step, momentum set by
    the L2 term's strong convexity) finds the active set and signs; an exact
    linear solve on that set then gives the weights, accepted once the
    optimality conditions hold to rounding error. Raises when they never do.
    """
    p = len(s.mean_x)
    if p == 0:
        return ElasticNetFit(float(s.mean_y), [])
    l1, l2 = alpha * l1_ratio, alpha * (1.0 - l1_ratio)
    c, r = s.cov_xx, s.cov_xy
    eig = np.linalg.eigvalsh(c)
    lip = float(eig[-1]) + l2
    mu = max(float(eig[0]), 0.0) + l2
    momentum = (np.sqrt(lip) - np.sqrt(mu)) / (np.sqrt(lip) + np.sqrt(mu)) if mu > 0 else 0.9
    scale = max(1.0, float(np.abs(r).max()))

    def prox_steps(w: np.ndarray, tol: float) -> np.ndarray:
        prev, y = w.copy(), w.copy()
        for _ in range(max_iter):
            g = c @ y - r + l2 * y
            z = y - g / lip
            nxt = np.sign(z) * np.maximum(np.abs(z) - l1 / lip, 0.0)
            if np.max(np.abs(nxt - prev)) <= tol * scale:
                return nxt
            y = nxt + momentum * (nxt - prev)
            prev = nxt
        return prev

    def kkt_ok(w: np.ndarray, tol: float = 1e-11) -> bool:
        g = c @ w - r + l2 * w
        act = w != 0
        return bool(np.all(np.abs(g[act] + l1 * np.sign(w[act])) <= tol * scale)
                    and np.all(np.abs(g[~act]) <= l1 + tol * scale))

    w = np.zeros(p)
    for tol in (1e-10, 1e-13, 1e-15):
        w = prox_steps(w, tol)
        act = np.flatnonzero(w != 0)
        if len(act):
            sign = np.sign(w[act])
            exact = np.linalg.solve(c[np.ix_(act, act)] + l2 * np.eye(len(act)), r[act] - l1 * sign)
            if np.all(np.sign(exact) == sign):
                trial = np.zeros(p)
                trial[act] = exact
                if kkt_ok(trial):
                    w = trial
                    break
        elif kkt_ok(w):
            break
    if not kkt_ok(w, 1e-8):
        raise ArithmeticError("the elastic net did not converge")
    b = s.mean_y - s.mean_x @ w
    return ElasticNetFit(float(b), [float(v) for v in w])


def fit_elastic_net(train: DataFrame, x_col: str, y_col: str, p: int, *,
                    alpha: float = 0.1, l1_ratio: float = 0.5) -> ElasticNetFit:
    """Fit on ``train`` whose ``x_col`` is an array<double> of ``p`` features."""
    active = np.array([], dtype=int)
    fit = solve_elastic_net(gram_statistics(train, x_col, y_col, active), alpha, l1_ratio)
    fit.coefficients = [0.0] * p
    while p:
        g = np.abs(gradient(train, x_col, y_col, fit))
        g[active] = 0.0
        broken = np.flatnonzero(g > alpha * l1_ratio + 1e-9 * max(1.0, g.max()))
        if not len(broken):
            break
        strongest = broken[np.argsort(-g[broken], kind="stable")[:ADDED]]
        active = np.sort(np.concatenate([active, strongest]))
        solved = solve_elastic_net(gram_statistics(train, x_col, y_col, active), alpha, l1_ratio)
        weights = np.zeros(p)
        weights[active] = solved.coefficients
        fit = ElasticNetFit(solved.intercept, weights.tolist())
    return fit


def regression_metrics(pred: DataFrame, label_col: str = "yield",
                       prediction_col: str = "prediction") -> DataFrame:
    """One row: r2 and mae over ``pred``; null when it is empty.

    For a constant label r2 is 1 when every prediction is exact and 0 otherwise.
    """
    y, p = F.col(label_col), F.col(prediction_col)
    err = y - p
    agg = pred.agg(F.count(F.lit(1)).alias("n"),
                   F.sum(err * err).alias("sse"),
                   F.var_pop(y).alias("var"),
                   F.max(y).alias("ymax"), F.min(y).alias("ymin"),
                   F.max(F.abs(err)).alias("max_err"),
                   F.avg(F.abs(err)).alias("mae"))
    r2 = (F.when(F.col("n") == 0, F.lit(None).cast("double"))
           .when(F.col("ymax") == F.col("ymin"),
                 F.when(F.col("max_err") == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
           .otherwise(F.lit(1.0) - F.col("sse") / (F.col("var") * F.col("n"))))
    return agg.select(r2.alias("r2"), F.col("mae").cast("double").alias("mae"), "n")


# Executors need not have this package installed: tasks carry this module's code.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Choose an elastic net's penalties by cross-validation, all fits sharing their passes over the data.

Every pair of penalties is fitted once for each left-out fold. The fits differ
only in a few sums, so one pass yields the gradients of all of them, and one
more the moments of every fold, from which the driver takes each fit's training
rows as the total less one fold. Features that any fit needs join one active
set. The number of passes thus depends neither on the folds nor on the
penalties. Each fit standardises features by its own training rows.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdant.operators.linear import ADDED, SLICE, GramStats, few_tasks, solve_elastic_net


@dataclass
class FoldScales:
    """Rows per fold, and per left-out fold each feature's mean and deviation over the other rows."""
    rows: np.ndarray
    mean: np.ndarray
    sd: np.ndarray


def summed(df: DataFrame, size: int, sums_of: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``sums_of(x, y, fold)`` over all batches of ``df`` (x, y, fold), in one distributed pass."""
    def partial(batches):
        total = np.zeros(size)
        for pdf in batches:
            if len(pdf):
                x = np.vstack([np.asarray(v, dtype=float) for v in pdf["x"]])
                total += sums_of(x, pdf["y"].to_numpy(dtype=float), pdf["fold"].to_numpy())
        starts = range(0, size, SLICE)
        yield pd.DataFrame({"i": list(starts), "v": [total[i:i + SLICE].tolist() for i in starts]})

    parts = (few_tasks(df).mapInPandas(partial, "i int, v array<double>").groupBy("i")
             .agg(Summarizer.sum(array_to_vector("v")).alias("s")).collect())
    return np.concatenate([r.s.toArray() for r in sorted(parts, key=lambda r: r.i)])


def fold_scales(counts: DataFrame, rows: Sequence[int], features: Sequence[str]) -> FoldScales:
    """Scales from non-zero whole ``counts`` (fold, feature, count); ``rows`` holds each fold's rows.

    Sums are exact, so a constant feature has deviation 0, which becomes 1.
    """
    place = {f: i for i, f in enumerate(features)}
    count = F.col("count").cast("decimal(19,0)")
    total, squares = (np.zeros((len(rows), len(features)), dtype=object) for _ in range(2))
    for r in counts.groupBy("fold", "feature").agg(F.sum(count).alias("s"), F.sum(count * count).alias("q")).collect():
        total[r.fold, place[r.feature]], squares[r.fold, place[r.feature]] = int(r.s), int(r.q)
    mean, sd = np.zeros(total.shape), np.ones(total.shape)
    for k in range(len(rows)):
        n = sum(rows) - rows[k]
        if n:
            s, q = total.sum(axis=0) - total[k], squares.sum(axis=0) - squares[k]
            mean[k] = [a / n for a in s]
            sd[k] = [np.sqrt((n * b - a * a) / (n * n)) or 1.0 for a, b in zip(s, q)]
    return FoldScales(np.array(rows), mean, sd)


def _fold_moments(data: DataFrame, active: np.ndarray, shift: np.ndarray, folds: int) -> np.ndarray:
    """Per fold, the products of (active features less ``shift``, label, 1) with one another."""
    width = len(active) + 2

    def products(x, y, fold):
        z = np.column_stack([x[:, active] - shift, y, np.ones(len(y))])
        return np.concatenate([(z[fold == k].T @ z[fold == k]).ravel() for k in range(folds)])

    return summed(data, folds * width * width, products).reshape(folds, width, width)


def cross_validated_errors(data: DataFrame, scales: FoldScales,
                           penalties: Sequence[tuple[float, float]]) -> list[float]:
    """Mean absolute error of each (alpha, L1 ratio) over all rows of ``data`` (x, y, fold), every
    row predicted by the fit that left its fold out."""
    folds, p = scales.mean.shape
    fits = [(k, alpha, ratio) for k in range(folds) if scales.rows[k] for alpha, ratio in penalties]
    left_out = np.array([k for k, _, _ in fits])
    n = scales.rows.sum() - scales.rows[left_out]
    limit = np.array([alpha * ratio for _, alpha, ratio in fits])
    mean, sd = scales.mean[left_out], scales.sd[left_out]  # one row per fit
    active = np.array([], dtype=int)
    while True:
        shift = mean[:, active].mean(axis=0)
        moments = _fold_moments(data, active, shift, folds)
        weights, intercept = np.zeros((len(fits), p)), np.zeros(len(fits))
        for j, (k, alpha, ratio) in enumerate(fits):
            m = (moments.sum(axis=0) - moments[k]) / n[j]
            centre = m[-1, :-1]
            cov = m[:-1, :-1] - np.outer(centre, centre)
            scale = sd[j, active]
            fit = solve_elastic_net(GramStats(n[j], np.zeros(len(active)), centre[-1],
                                              cov[:-1, :-1] / np.outer(scale, scale), cov[:-1, -1] / scale,
                                              cov[-1, -1]), alpha, ratio)
            weights[j, active] = np.array(fit.coefficients) / scale
            intercept[j] = centre[-1] - weights[j, active] @ (shift + centre[:-1])
        used = weights[:, active].T

        def gradients(x, y, fold):
            residual = y[:, None] - intercept - x[:, active] @ used
            residual[fold[:, None] == left_out] = 0.0
            return np.concatenate([(x.T @ residual).ravel(), residual.sum(axis=0)])

        sums = summed(data, (p + 1) * len(fits), gradients).reshape(p + 1, len(fits)).T
        slope = np.abs(sums[:, :-1] - mean * sums[:, -1:]) / sd / n[:, None]
        slope[:, active] = 0.0
        excess = (slope - limit[:, None] - 1e-9 * np.maximum(1.0, slope.max(axis=1, initial=0.0))[:, None]).max(axis=0)
        broken = np.flatnonzero(excess > 0)
        if not len(broken):
            break
        strongest = broken[np.argsort(-excess[broken], kind="stable")[:ADDED]]
        active = np.sort(np.concatenate([active, strongest]))

    def errors(x, y, fold):
        missed = np.abs(y[:, None] - intercept - x[:, active] @ used)
        missed[fold[:, None] != left_out] = 0.0
        return missed.sum(axis=0)

    per_fit = summed(data, len(fits), errors)
    return (per_fit.reshape(-1, len(penalties)).sum(axis=0) / scales.rows.sum()).tolist()


# Executors need not have this package installed: tasks carry this module's code.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

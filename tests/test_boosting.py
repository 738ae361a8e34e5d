"""Boosted trees against an exhaustive search for every split."""

import numpy as np
from pyspark.sql import functions as F

from verdant.operators import boosting as B
from verdant.operators.tables import write_parquet


def exhaustive_tree(x, residual, depth):
    """Mean residual of the leaf of every row, by trying all splits of all nodes."""
    if depth and len(residual) > 1:
        best = (1e-9, None)
        for f in range(x.shape[1]):
            for low in np.unique(x[:, f])[:-1]:
                left = x[:, f] <= low
                gain = sum(residual[s].sum() ** 2 / s.sum() for s in (left, ~left)) - residual.sum() ** 2 / len(left)
                if gain > best[0] + 1e-9:
                    best = (gain, left)
        if best[1] is not None:
            out = np.empty(len(residual))
            for side in (best[1], ~best[1]):
                out[side] = exhaustive_tree(x[side], residual[side], depth - 1)
            return out
    return np.full(len(residual), residual.mean())


def predicted(nodes, x, rate):
    total = np.zeros(len(x))
    for _, tree in nodes.groupby("tree"):
        by = {n.id: n for n in tree.itertuples()}
        for i, row in enumerate(x):
            node = by[0]
            while node.left >= 0:
                node = by[node.left if row[node.feature] <= node.threshold else node.right]
            total[i] += rate * node.value
    return total


def fitted(spark, x, y, folder, bins=B.BINS, **params):
    rows = spark.createDataFrame([(r.tolist(), float(v)) for r, v in zip(x, y)], "x array<double>, y double").repartition(3)
    values = rows.select(F.posexplode("x").alias("feature", "value")).where("value != 0")
    binning = B.fit_bins(values, len(x), x.shape[1], bins)
    write = lambda df, name: write_parquet(df, f"{folder}/{name}")
    return B.boost(B.to_cells(rows, binning, "x", "y"), binning, write=write, **params)


def test_equals_exhaustive_search(spark, tmp_path):
    rng = np.random.default_rng(4)
    x = rng.poisson(1.2, size=(150, 5)).astype(float) * rng.choice([-1, 1, 2.5], size=(1, 5))
    x[:, 3] = 7  # a constant feature
    y = 3 * x[:, 0] - 2 * (x[:, 1] < -1) * x[:, 2] + rng.normal(0, 0.5, 150)
    residual = y.copy()
    for _ in range(12):
        residual -= 0.3 * exhaustive_tree(x, residual, 3)
    nodes = fitted(spark, x, y, tmp_path, trees=12, depth=3, rate=0.3)
    assert np.allclose(y - predicted(nodes, x, 0.3), residual, atol=1e-9)
    leaves = nodes[nodes.left < 0]
    assert (leaves.groupby("tree").cover.sum() == 150).all()


def test_more_values_than_bins_are_cut_at_quantiles(spark, tmp_path):
    x = np.arange(1.0, 1001)[:, None]
    nodes = fitted(spark, x, (x[:, 0] > 500) * 2.0 - 1, tmp_path, bins=10, trees=1, depth=1, rate=1.0)
    assert 500 <= nodes.threshold[0] <= 501 and nodes.cover.tolist() == [1000, 500, 500]


def test_rows_without_any_difference_stay_a_single_leaf(spark, tmp_path):
    nodes = fitted(spark, np.zeros((4, 2)), np.array([1.0, 2, 3, 4]), tmp_path, trees=2, depth=3, rate=0.1)
    assert len(nodes) == 2 and nodes.value.tolist() == [2.5, 2.25]

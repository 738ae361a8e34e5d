"""Path-dependent Tree SHAP for tree ensembles (Lundberg et al., 2020).

An ensemble is given as a node table: one row per node with its tree, node id,
value, training cover, children and split (feature index and threshold;
``x <= threshold`` goes left). MLlib's tree models store exactly this in the
``data`` folder of a saved model, and ``nodes_from_mllib`` reads it.

For every leaf the contribution is computed in closed form. Let the path to a
leaf with weighted value ``v`` touch ``d`` distinct features. For feature ``j``
let ``z_j`` be the product of child-over-parent cover ratios at its splits and
``o_j`` be 1 when the row satisfies all of them. The leaf adds to feature ``i``

    v * (o_i - z_i) * sum over subsets S of the other path features of
        |S|! (d - |S| - 1)! / d! * prod_{j in S} o_j * prod_{j not in S, j != i} z_j

which is the Shapley value of the leaf's product game. The ensemble's
expected value under the cover is ``sum v * prod_j z_j``. The model (leaf
paths, a few hundred entries) ships with the task closure; samples are scored
in Arrow batches, with NumPy over each batch.
"""

from __future__ import annotations

import itertools
import math
import sys
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass
class LeafPath:
    value: float                      # leaf value times its tree's weight
    feats: list[int]                  # distinct features on the path
    lo: list[float]                   # row passes feature j's splits when lo < x <= hi
    hi: list[float]
    z: list[float]                    # cover share of feature j's splits

    @property
    def cover_share(self) -> float:
        return float(np.prod(self.z)) if self.z else 1.0


def leaf_paths(nodes: pd.DataFrame, tree_weights: dict[int, float]) -> list[LeafPath]:
    """Walk each tree of a node table (columns tree, id, value, cover, left, right,
    feature, threshold) and return every leaf's path summary."""
    out: list[LeafPath] = []
    for tree, tnodes in nodes.groupby("tree"):
        by_id = {int(r.id): r for r in tnodes.itertuples(index=False)}
        weight = float(tree_weights.get(int(tree), 1.0))
        root = int(tnodes["id"].min()) if 0 not in by_id else 0
        stack = [(root, {})]
        while stack:
            nid, bounds = stack.pop()
            node = by_id[nid]
            if int(node.left) < 0:
                feats = sorted(bounds)
                out.append(LeafPath(weight * float(node.value), feats,
                                    [bounds[f][0] for f in feats], [bounds[f][1] for f in feats],
                                    [bounds[f][2] for f in feats]))
                continue
            f, t = int(node.feature), float(node.threshold)
            for child, going_left in ((int(node.left), True), (int(node.right), False)):
                lo, hi, z = bounds.get(f, (-math.inf, math.inf, 1.0))
                share = float(by_id[child].cover) / float(node.cover) if node.cover else 0.0
                nb = dict(bounds)
                nb[f] = (lo, min(hi, t), z * share) if going_left else (max(lo, t), hi, z * share)
                stack.append((child, nb))
    return out


def expected_value(paths: list[LeafPath], offset: float = 0.0) -> float:
    return offset + float(sum(p.value * p.cover_share for p in paths))


def _subset_weights(d: int) -> list[float]:
    return [math.factorial(s) * math.factorial(d - s - 1) / math.factorial(d) for s in range(d)]


def shap_matrix(x: np.ndarray, paths: list[LeafPath], n_features: int,
                offset: float = 0.0) -> tuple[np.ndarray, np.ndarray]:
    """SHAP values (rows x features) and predictions for a dense matrix ``x``."""
    m = x.shape[0]
    phi = np.zeros((m, n_features))
    pred = np.full(m, offset, dtype=float)
    for p in paths:
        d = len(p.feats)
        if d == 0:
            pred += p.value
            continue
        o = [((x[:, j] > lo) & (x[:, j] <= hi)).astype(float)
             for j, lo, hi in zip(p.feats, p.lo, p.hi)]
        pred += p.value * np.prod(o, axis=0)
        w = _subset_weights(d)
        for i in range(d):
            others = [k for k in range(d) if k != i]
            total = np.zeros(m)
            for s in range(d):
                for subset in itertools.combinations(others, s):
                    term = np.full(m, w[s])
                    for k in others:
                        term = term * (o[k] if k in subset else p.z[k])
                    total += term
            phi[:, p.feats[i]] += p.value * (o[i] - p.z[i]) * total
    return phi, pred


CELLS = 1 << 18  # attributions computed and sent at a time


def _explained(batches, x_col: str, paths: list[LeafPath], n: int, offset: float):
    """Slices of the batches with their SHAP matrix and predictions, of bounded size."""
    rows = max(1, CELLS // max(1, n))
    for pdf in batches:
        for low in range(0, len(pdf), rows):
            part = pdf.iloc[low:low + rows]
            x = np.vstack([np.asarray(v, dtype=float) for v in part[x_col]])
            yield part, *shap_matrix(x, paths, n, offset)


SHAP_SCHEMA = T.StructType([
    T.StructField("sample_id", T.StringType()),
    T.StructField("feature", T.StringType()),
    T.StructField("shap", T.DoubleType()),
    T.StructField("base_value", T.DoubleType()),
    T.StructField("prediction", T.DoubleType()),
])


def tree_shap(samples: DataFrame, x_col: str, features: list[str], paths: list[LeafPath],
              offset: float = 0.0, key: str = "sample_id") -> DataFrame:
    """Long table (key, feature, shap, base_value, prediction) for rows holding an
    array ``x_col`` of feature values in ``features`` order."""
    base = expected_value(paths, offset)
    names = np.array(features, dtype=object)
    n = len(features)

    def explain(batches):
        for pdf, phi, pred in _explained(batches, x_col, paths, n, offset):
            m = len(pdf)
            yield pd.DataFrame({
                "sample_id": np.repeat(pdf[key].to_numpy(), n),
                "feature": np.tile(names, m),
                "shap": phi.reshape(-1),
                "base_value": np.full(m * n, base),
                "prediction": np.repeat(pred, n),
            })

    schema = SHAP_SCHEMA if key == "sample_id" else T.StructType(
        [T.StructField(key, samples.schema[key].dataType)] + SHAP_SCHEMA.fields[1:])
    return samples.select(key, x_col).mapInPandas(explain, schema)


def nodes_from_mllib(spark, model_path: str) -> pd.DataFrame:
    """The node table of a saved MLlib tree ensemble (bounded by the model's size)."""
    d = spark.read.parquet(f"{model_path}/data").select(
        F.col("treeID").alias("tree"), F.col("nodeData.id").alias("id"),
        F.col("nodeData.prediction").alias("value"), F.col("nodeData.rawCount").alias("cover"),
        F.col("nodeData.leftChild").alias("left"), F.col("nodeData.rightChild").alias("right"),
        F.col("nodeData.split.featureIndex").alias("feature"),
        F.try_element_at("nodeData.split.leftCategoriesOrThreshold", F.lit(1)).alias("threshold"))
    return d.toPandas()


def mean_attribution(samples: DataFrame, x_col: str, features: list[str],
                     paths: list[LeafPath]) -> DataFrame:
    """Signed and absolute mean attribution per feature over all rows of ``samples``.

    Each task adds up its own rows, so one row per task and feature is shuffled
    instead of one per sample and feature.
    """
    names, n = np.array(features, dtype=object), len(features)

    def add_up(batches):
        total, absolute, rows = np.zeros(n), np.zeros(n), 0
        for part, phi, _ in _explained(batches, x_col, paths, n, 0.0):
            total += phi.sum(axis=0)
            absolute += np.abs(phi).sum(axis=0)
            rows += len(part)
        if rows:
            yield pd.DataFrame({"feature": names, "total": total, "absolute": absolute, "n": rows})

    sums = samples.select(x_col).mapInPandas(
        add_up, "feature string, total double, absolute double, n long")
    return sums.groupBy("feature").agg((F.sum("total") / F.sum("n")).alias("shap_avg"),
                                       (F.sum("absolute") / F.sum("n")).alias("shap_abs_avg"))


# Executors need not have this package installed: tasks carry this module's code.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

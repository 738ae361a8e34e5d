"""Gradient-boosted regression trees on sparse counts, for squared loss.

Values are put into bins once. A training row is then the list of its cells,
each a feature with its bin; features whose value is 0 have no cell. The row
also carries its residual: what the trees so far leave unexplained.

A level of a tree takes one distributed pass. Tasks add up the residuals of
their rows by node, feature and bin; the sums of a feature meet in one task,
which finds its best split of every node, and only the best splits of each task
reach the driver. A finished tree is applied once to every row, which gives the
residuals for the next tree. Rows are written to shared storage every few trees,
so that a lost executor costs no more than these.
"""

from __future__ import annotations

import sys
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BINS = 256  # of a feature; one with more distinct values is cut at quantiles
WRITTEN_EVERY = 10  # trees


@dataclass
class Binning:
    """For each feature the upper limits of its bins but the last, and the bin of the value 0."""

    limits: list[np.ndarray]
    zero: np.ndarray

    @staticmethod
    def of(limits: list[np.ndarray]) -> Binning:
        return Binning(limits, np.array([np.searchsorted(x, 0.0) for x in limits], np.int64))


def fit_bins(values: DataFrame, rows: int, features: int, bins: int = BINS) -> Binning:
    """Bins of ``values(feature, value)``, which holds the values other than 0 of a table with so many rows."""
    seen = values.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"))
    zeros = (seen.groupBy("feature").agg((F.lit(rows) - F.sum("n")).alias("n")).where("n > 0")
             .select("feature", F.lit(0.0).alias("value"), "n"))
    own = Window.partitionBy("feature")
    below = F.sum("n").over(own.orderBy("value")) - F.col("n")
    place = F.row_number().over(own.orderBy("value")) - 1
    binned = seen.union(zeros).select("feature", "value", F.when(
        F.count(F.lit(1)).over(own) <= bins, place).otherwise(F.floor(below * bins / rows)).alias("bin"))
    ends = binned.groupBy("feature", "bin").agg(F.min("value").alias("low"), F.max("value").alias("high")).collect()
    found: list[list] = [[] for _ in range(features)]
    for r in sorted(ends, key=lambda r: r.low):
        found[r.feature].append((r.low, r.high))
    return Binning.of([np.array([(a[1] + b[0]) / 2 for a, b in zip(x, x[1:])]) for x in found])


def to_cells(rows: DataFrame, binning: Binning, x: str, label: str) -> DataFrame:
    """(``cells``, ``residual``) of rows with an array ``x`` of all features' values; the label is the first residual."""

    def run(batches):
        for batch in batches:
            values = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
            row, feature = np.nonzero(values)
            order = np.argsort(feature, kind="stable")
            row, feature = row[order], feature[order]
            cells = feature * BINS
            edges = np.flatnonzero(np.diff(feature, prepend=-1, append=-1))
            for a, b in zip(edges, edges[1:]):
                cells[a:b] += np.searchsorted(binning.limits[feature[a]], values[row[a:b], feature[a]])
            order = np.argsort(row, kind="stable")
            cuts = np.searchsorted(row[order], np.arange(len(batch) + 1))
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(cells[order], pa.int32())),
                 batch.column(1)], names=["cells", "residual"])

    return rows.select(F.col(x), F.col(label).cast("double")).mapInArrow(run, "cells array<int>, residual double")


@dataclass
class Node:
    cover: float
    total: float  # of the residuals
    feature: int = -1
    bin: int = -1  # up to this one, rows go to the left child
    left: int = -1

    @property
    def value(self) -> float:
        return self.total / self.cover if self.cover else 0.0


class _Batch:
    """Cells of a batch of rows, and the nodes that the rows reach."""

    def __init__(self, batch: pa.RecordBatch, zero: np.ndarray):
        lists = batch.column("cells")
        self.cells, self.zero = lists.flatten().to_numpy(), zero
        self.row = np.repeat(np.arange(len(batch)), lists.value_lengths().to_numpy())
        self.residual = batch.column("residual").to_numpy()

    def reached(self, tree: list[Node]) -> np.ndarray:
        at, feature = np.zeros(len(self.residual), np.int64), self.cells // BINS
        for i, node in enumerate(tree):  # parents come before their children
            if node.left >= 0:
                bins = np.full(len(at), self.zero[node.feature])
                own = feature == node.feature
                bins[self.row[own]] = self.cells[own] % BINS
                at = np.where(at == i, node.left + (bins > node.bin), at)
        return at


def _sums(rows: DataFrame, tree: list[Node], open_: list[int], zero: np.ndarray) -> DataFrame:
    """Rows and residuals of every open node by feature and bin, a row for each task and feature."""

    def run(batches):
        slot = np.full(len(tree), -1)
        slot[open_] = np.arange(len(open_))
        held, width = [], len(open_) * BINS

        def merged():
            keys, inverse = np.unique(np.concatenate([h[0] for h in held]), return_inverse=True)
            return [(keys, *[np.bincount(inverse, np.concatenate([h[i] for h in held]), len(keys)) for i in (1, 2)])]

        for batch in batches:
            part = _Batch(batch, zero)
            own = slot[part.reached(tree)][part.row]
            used = own >= 0
            cells = part.cells[used].astype(np.int64)
            keys = cells // BINS * width + own[used] * BINS + cells % BINS
            held.append((keys, np.ones(len(keys)), part.residual[part.row[used]]))
            if sum(len(h[0]) for h in held) > 1 << 22:
                held = merged()
        if not held:
            return
        keys, counts, totals = merged()[0]
        features = keys // width
        edges = np.flatnonzero(np.diff(features, prepend=-1, append=-1))
        cuts = pa.array(edges if len(keys) else [0], pa.int32())
        lists = lambda x, kind: pa.ListArray.from_arrays(cuts, pa.array(x, kind))
        yield pa.RecordBatch.from_arrays(
            [pa.array(features[edges[:-1]], pa.int32()), lists(keys % width, pa.int32()),
             lists(counts, pa.float64()), lists(totals, pa.float64())], names=["feature", "at", "n", "total"])

    return rows.mapInArrow(run, "feature int, at array<int>, n array<double>, total array<double>")


def _best_splits(sums: DataFrame, nodes: list[Node], zero: np.ndarray) -> list:
    """For each node the split that lowers the squared error most; ties go to the lower feature and bin."""
    cover, total = np.array([n.cover for n in nodes]), np.array([n.total for n in nodes])

    def run(batches):
        best = [(0.0,)] * len(nodes)
        last = -1, np.zeros((2, len(nodes), BINS))  # the feature whose sums may go on in the next batch

        def judge(features, sums):
            for x, whole in zip(sums, (cover, total)):  # rows without a cell hold the value 0
                x[np.arange(len(features)), :, zero[features]] += whole - x.sum(axis=2)
            n, s = np.cumsum(sums, axis=3)[..., :-1]
            right = cover[:, None] - n
            with np.errstate(divide="ignore", invalid="ignore"):
                gain = s ** 2 / n + (total[:, None] - s) ** 2 / right - (total ** 2 / cover)[:, None]
            gain[(n < 0.5) | (right < 0.5)] = 0
            for i in range(len(nodes)):
                f, at = np.unravel_index(gain[:, i].argmax(), gain[:, i].shape)
                if gain[f, i, at] > best[i][0]:
                    best[i] = (float(gain[f, i, at]), int(features[f]), int(at), float(n[f, i, at]), float(s[f, i, at]))

        for batch in (b.slice(low, 256) for b in batches for low in range(0, len(b), 256)):
            features, row = np.unique(np.append(last[0], batch.column("feature").to_numpy()), return_inverse=True)
            place = np.repeat(row[1:], batch.column("at").value_lengths().to_numpy()) * len(nodes) * BINS
            place += batch.column("at").flatten().to_numpy()
            sums = np.stack([np.bincount(place, batch.column(c).flatten().to_numpy(), len(features) * len(nodes) * BINS)
                             for c in ("n", "total")]).reshape(2, len(features), len(nodes), BINS)
            sums[:, 0] += last[1]
            done = slice(int(features[0] < 0), len(features) - 1)
            if done.start < done.stop:
                judge(features[done], sums[:, done])
            last = features[-1], sums[:, -1].copy()
        if last[0] >= 0:
            judge(np.array([last[0]]), last[1][:, None])
        found = [(i, *b) for i, b in enumerate(best) if len(b) > 1]
        yield pa.RecordBatch.from_arrays(
            [pa.array([f[c] for f in found], t) for c, t in enumerate(
                (pa.int32(), pa.float64(), pa.int32(), pa.int32(), pa.float64(), pa.float64()))],
            names=["node", "gain", "feature", "bin", "n", "total"])

    found = (sums.repartition("feature").sortWithinPartitions("feature")
             .mapInArrow(run, "node int, gain double, feature int, bin int, n double, total double").collect())
    chosen = {}
    for r in sorted(found, key=lambda r: (-r.gain, r.feature, r.bin)):
        chosen.setdefault(r.node, r)
    return [chosen.get(i) for i in range(len(nodes))]


def grow_tree(rows: DataFrame, root: Node, depth: int, zero: np.ndarray) -> list[Node]:
    """A tree over ``rows(cells, residual)``, parents before children; nodes that no split improves stay leaves."""
    tree, open_ = [root], [0]
    for _ in range(depth):
        open_ = [i for i in open_ if tree[i].cover > 1]
        if not open_:
            break
        splits = _best_splits(_sums(rows, tree, open_, zero), [tree[i] for i in open_], zero)
        grown = []
        for i, split in zip(open_, splits):
            if split is not None and split.gain > 1e-12 * (1 + tree[i].total ** 2):
                node = tree[i]
                node.feature, node.bin, node.left = split.feature, split.bin, len(tree)
                grown += [len(tree), len(tree) + 1]
                tree += [Node(split.n, split.total), Node(node.cover - split.n, node.total - split.total)]
        open_ = grown
    return tree


def _left_over(rows: DataFrame, tree: list[Node], rate: float, zero: np.ndarray) -> DataFrame:
    """``rows`` with the residuals that ``tree`` leaves."""

    def run(batches):
        values = np.array([n.value for n in tree]) * rate
        for batch in batches:
            left = batch.column("residual").to_numpy() - values[_Batch(batch, zero).reached(tree)]
            yield pa.RecordBatch.from_arrays([batch.column("cells"), pa.array(left)], names=["cells", "residual"])

    return rows.mapInArrow(run, "cells array<int>, residual double")


def boost(rows: DataFrame, binning: Binning, *, trees: int, depth: int, rate: float,
          write: Callable[[DataFrame, str], DataFrame]) -> pd.DataFrame:
    """Node table of ``trees`` trees, each with weight ``rate``, fitted to ``rows(cells, residual)``.

    ``write`` stores a table under a name and returns it as read back. The
    columns are tree, id, value, cover, left, right, feature and threshold; a row
    goes left if its value is at most the threshold.
    """
    now = write(rows, "rows-0").persist()
    cover, total = now.agg(F.count(F.lit(1)), F.coalesce(F.sum("residual"), F.lit(0.0))).first()
    nodes, held = [], [now]
    for t in range(trees):
        tree = grow_tree(now, Node(float(cover), float(total)), depth, binning.zero)
        total = sum(n.total for n in tree if n.left < 0) * (1 - rate)
        nodes += [(t, i, n.value, n.cover, n.left, n.left + 1 if n.left >= 0 else -1, n.feature,
                   float(binning.limits[n.feature][n.bin]) if n.left >= 0 else None) for i, n in enumerate(tree)]
        if t + 1 < trees:
            left = _left_over(now, tree, rate, binning.zero)
            if (t + 1) % WRITTEN_EVERY == 0:
                left = write(left, f"rows-{t + 1}")
            held.append(left.persist())  # filled by the next tree's first pass
            now = left
            while len(held) > 2:
                held.pop(0).unpersist()
    for df in held:
        df.unpersist()
    return pd.DataFrame(nodes, columns=["tree", "id", "value", "cover", "left", "right", "feature", "threshold"])


# Executors need not have this package installed: tasks carry this module's code.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

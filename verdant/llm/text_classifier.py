"""Logistic regression over hashed word n-grams, learnt by follow-the-regularised-leader updates.

A text's features are which single words, pairs of neighbouring words and runs
of three word shapes occur in it, each hashed to one of ``BUCKETS`` weights. The
L1 term keeps the weights of most features at exactly zero, so a model is a
short list of buckets and scoring a text is a sparse dot product.

Learning goes through one document after the other, so it runs in one task over
a sample of labelled documents of at most ``sample`` rows. Scoring runs over
whole texts in all tasks.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verdant.llm.texts import SpanHasher, flat_text, map_text, mix, runs, window_hashes

BUCKETS = 1 << 22
SAMPLE = 8_000
EPOCHS = 3
ALPHA, BETA, L1, L2 = 0.3, 1.0, 3.0, 1.0


class Features:
    """Hashed features of a slice of texts: the buckets, and the row that each belongs to."""

    def __init__(self):
        self.hasher = SpanHasher()
        kind = np.full(256, 1, np.uint8)  # letters and digits
        kind[:128] = [1 if chr(b).isalnum() else 2 for b in range(128)]
        kind[[0x20, 9, 10, 11, 12, 13]] = 0
        self.kind = kind
        lower = np.arange(256, dtype=np.uint8)
        lower[65:91] += 32
        self.lower = lower

    def __call__(self, data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        kind = self.kind[data]
        start, end = runs(kind, rows)
        if not len(start):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        row = np.searchsorted(rows, start, "right") - 1
        words = self.hasher(self.lower[data], start, end)
        capitals = np.concatenate([[0], np.cumsum((data >= 65) & (data <= 90), dtype=np.int32)])
        capitals = capitals[end] - capitals[start]
        shape = np.where(kind[start] == 2, 3, np.minimum(capitals, 2)).astype(np.uint64)
        for back in (1, 2):  # a word met just before is a shape of its own
            shape[back:][words[back:] == words[:-back]] += np.uint64(4 * back)
        found, owner = [words], [row]
        for values, size in ((words, 2), (shape + np.uint64(1), 3)):
            grams = window_hashes(values, size)
            inside = row[:len(grams)] == row[size - 1:] if len(grams) else np.zeros(0, bool)
            found.append(mix(grams[inside] + np.uint64(size)))
            owner.append(row[:len(grams)][inside])
        return (np.concatenate(found) >> np.uint64(42)).astype(np.int64), np.concatenate(owner)


def fit(examples: Sequence[np.ndarray], labels: np.ndarray, epochs: int = EPOCHS) -> tuple[np.ndarray, np.ndarray]:
    """Buckets with a weight in some class, and their weights by class; the last bucket is the bias.

    ``examples`` are the distinct buckets of each text, ``labels`` is one row of
    0 or 1 for each text with a column for each class.
    """
    used, place = np.unique(np.concatenate([*examples, np.zeros(0, np.int64)]), return_inverse=True)
    cut = np.concatenate([[0], np.cumsum([len(x) for x in examples])]).astype(np.int64)
    classes = labels.shape[1]
    z, n = np.zeros((len(used) + 1, classes)), np.zeros((len(used) + 1, classes))
    least = np.full((len(used) + 1, 1), L1)
    least[-1] = 0

    def weights(at):
        big = np.abs(z[at]) - least[at]
        return np.where(big > 0, -np.sign(z[at]) * big / ((BETA + np.sqrt(n[at])) / ALPHA + L2), 0)

    for _ in range(epochs):
        for i in range(len(examples)):
            at = np.append(place[cut[i]:cut[i + 1]], len(used))
            w = weights(at)
            error = 1 / (1 + np.exp(-np.clip(w.sum(axis=0), -30, 30))) - labels[i]
            grown = n[at] + error ** 2
            z[at] += error - (np.sqrt(grown) - np.sqrt(n[at])) / ALPHA * w
            n[at] = grown
    w = weights(np.arange(len(used) + 1))
    kept = np.append(np.flatnonzero(w[:-1].any(axis=1)), len(used))
    return np.append(used, BUCKETS)[kept], w[kept]


class Scorer:
    """Probabilities of each class for a slice of texts."""

    def __init__(self, buckets: np.ndarray, weights: np.ndarray):
        self.features, self.weights = Features(), weights
        self.place = np.zeros(BUCKETS + 1, np.int32)  # 0: no weight
        self.place[buckets[:-1]] = np.arange(1, len(buckets))

    def __call__(self, data: np.ndarray, rows: np.ndarray) -> np.ndarray:
        buckets, row = self.features(data, rows)
        place = self.place[buckets]
        weighty = place > 0
        size = len(self.weights)
        once = np.unique(row[weighty] * size + place[weighty])
        total = np.stack([np.bincount(once // size, w[:-1][once % size - 1], len(rows) - 1) + w[-1]
                          for w in self.weights.T], axis=1)
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def train(docs: DataFrame, labels: DataFrame, classes: Sequence[str], *, id: str = "doc_id", text: str = "text",
          sample: int = SAMPLE) -> tuple[np.ndarray, np.ndarray]:
    """Learn the 0/1 columns ``classes`` of ``labels`` from at most ``sample`` of its rows.

    Rows with a null label are left out, and so are those whose id is in no row
    of ``docs``. Of the others, those with the smallest hash of their id are
    taken, so a run can be repeated. Without any example every score is a half.
    """
    chosen = (labels.dropna(subset=[id, *classes]).join(docs.select(id), id, "left_semi")
              .select(F.col(id).alias("_id"), F.array(*[F.col(c).cast("double") for c in classes]).alias("_labels"),
                      F.xxhash64(id).alias("_place"))
              .orderBy("_place", "_labels").limit(sample))  # so few that every task can hold them
    known = docs.select(id, text).join(F.broadcast(chosen), F.col(id) == F.col("_id")).select(
        F.col(text).alias("text"), "_place", "_labels")

    def start():
        features = Features()

        def work(part):
            buckets, row = features(*flat_text(part.column("text")))
            once = np.unique(row * BUCKETS + buckets)
            cut = np.searchsorted(once, np.arange(len(part) + 1) * BUCKETS)
            return [pa.array([(once[a:b] % BUCKETS).astype(np.uint32).tobytes() for a, b in zip(cut, cut[1:])],
                             pa.binary())]

        return work

    def learn(batches):
        examples, labels = [], []
        for batch in batches:
            examples += [np.frombuffer(x, np.uint32).astype(np.int64) for x in batch.column("buckets").to_pylist()]
            labels += batch.column("_labels").to_pylist()
        buckets, weights = fit(examples, np.array(labels, float).reshape(-1, len(classes)))
        yield pa.RecordBatch.from_arrays([pa.array([buckets.tobytes()], pa.binary()),
                                          pa.array([weights.tobytes()], pa.binary())], names=["buckets", "weights"])

    hashed = map_text(known, "text", [T.StructField("buckets", T.BinaryType())], start, drop=["text"])
    model = (hashed.repartition(1).sortWithinPartitions("_place", "buckets")
             .mapInArrow(learn, "buckets binary, weights binary").first())
    if model is None:
        return np.array([BUCKETS]), np.zeros((1, len(classes)))
    return np.frombuffer(model.buckets, np.int64), np.frombuffer(model.weights).reshape(-1, len(classes))


def score(docs: DataFrame, model: tuple[np.ndarray, np.ndarray], *, text: str = "text", name: str = "scores",
          drop: Sequence[str] = ()) -> DataFrame:
    """``docs`` with the array ``name``: for each class of ``model`` how likely the whole text belongs to it.

    Null and empty texts get the score of a text without features. A column of
    ``docs`` named like the result is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # at most the features of the training sample

    def start():
        scorer = Scorer(*shared.value)

        def work(part):
            found = scorer(*flat_text(part.column(text)))
            return [pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1) * found.shape[1], pa.int32()),
                                             pa.array(found.reshape(-1)))]

        return work

    return map_text(docs, text, [T.StructField(name, T.ArrayType(T.DoubleType()))], start, drop=drop)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is of good quality, learnt from two thirds of the labelled ones."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet")).select("doc_id", "text")
    labels = spark.read.parquet(os.path.join(data_dir, "labels.parquet"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    model = train(docs, labels.where(~held_out), ["quality"])
    good = F.col("scores")[0]
    return score(docs, model, drop=["text"]).select(
        "doc_id", held_out.alias("held_out"), good.alias("score"), (good >= 0.5).cast("int").alias("predicted"))


# Executors need not have this package installed: tasks carry this module's code.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Ranked lexical search: the best documents for each query, without scoring most of them.

The index holds, for each document, the query words that it has, and for each
word the most that it adds to any document's score, its impact. For every pair
of frequent words it also holds a joint maximum: the most that both add to one
document that has either. Two words seldom reach their maxima in the same
document, so the joint maximum is below the sum of both.

A query reads its words' lists from the highest impact down. What the remaining
words can add at most is bounded by pairing them so that joint maxima save most.
Once this bound is below the k-th best score so far, no new document can enter
the result, and the remaining lists are looked up for the few candidates left.
Results are exact.
"""

from __future__ import annotations

import math
import os
import sys
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verdant.llm.staging import written
from verdant.llm.texts import SpanHasher, flat_text, map_text, runs

BEST = 20
PAIRED_WORDS = 128  # the most frequent ones, for which joint maxima are kept; others count alone
MOST_QUERY_BYTES = 256 << 20  # of query texts in one call, as every task holds the queries
#: Bytes that end a word: ASCII but for digits and letters. Bytes of other characters belong to words.
BREAKS = [b for b in range(128) if not chr(b).isalnum()]


class _Words:
    """Hashes of the words of texts, A to Z in lower case, and each word's row."""

    def __init__(self, column: pa.Array, hasher: SpanHasher):
        data, rows = flat_text(column)
        data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
        part = np.ones(256, np.uint8)
        part[BREAKS] = 0
        start, end = runs(part[data], rows)
        self.hashes = hasher(data, start, end)
        self.counts = np.diff(np.searchsorted(start, rows))
        self.row = np.repeat(np.arange(len(self.counts)), self.counts)


def _hasher() -> SpanHasher:
    return SpanHasher(skipped=BREAKS)


def _entries(docs: DataFrame, text: str, vocabulary: np.ndarray) -> DataFrame:
    """``docs`` with ``n_words``, and ``words`` and ``times``: places in ``vocabulary`` and how often a text has them."""
    held = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def start():
        hasher, known = _hasher(), held.value

        def work(part):
            words = _Words(part.column(text), hasher)
            place = np.minimum(np.searchsorted(known, words.hashes), max(0, len(known) - 1))
            found = known[place] == words.hashes if len(known) else np.zeros(len(place), bool)
            keys, times = np.unique(words.row[found] * (len(known) + 1) + place[found], return_counts=True)
            row, place = np.divmod(keys, len(known) + 1)
            cuts = pa.array(np.searchsorted(row, np.arange(len(part) + 1)), pa.int32())
            return [pa.array(words.counts, pa.int64()), pa.ListArray.from_arrays(cuts, pa.array(place, pa.int32())),
                    pa.ListArray.from_arrays(cuts, pa.array(times, pa.int32()))]

        return work

    fields = [T.StructField("n_words", T.LongType()), T.StructField("words", T.ArrayType(T.IntegerType())),
              T.StructField("times", T.ArrayType(T.IntegerType()))]
    return map_text(docs, text, fields, start, drop=[text])


@dataclass
class Bounds:
    """How words weigh, and the most that they add to a score, alone and by pairs of frequent ones."""

    documents: int
    length: int  # words of all documents
    weights: np.ndarray
    frequent: np.ndarray  # words, the most frequent first
    alone: np.ndarray | None = None
    joint: np.ndarray | None = None  # by places in ``frequent``

    def impacts(self, word: np.ndarray, times: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        """What ``times`` occurrences add to the score of a document of ``n_words``; whole numbers throughout."""
        size = 100 - 25 + 25 * n_words * self.documents // self.length
        return self.weights[word] * (1_000_000_000 * times // (1000 * times + 12 * size))

    def rest(self, words: list[int], times: list[int]) -> int:
        """The most that the words, repeated as given, add to one document."""
        total = sum(int(self.alone[w]) * t for w, t in zip(words, times))
        place = {w: i for i, w in enumerate(self.frequent.tolist())}
        known = [(place[w], w, t) for w, t in zip(words, times) if w in place]
        saved = []
        for i, (a, x, m) in enumerate(known):
            for b, y, n in known[i + 1:]:
                saved.append((min(m, n) * int(self.alone[x] + self.alone[y] - self.joint[a, b]), a, b))
        used: set[int] = set()
        for gain, a, b in sorted(saved, reverse=True):
            if a not in used and b not in used:
                used |= {a, b}
                total -= gain
        return total


def _lists(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, word, occurrences and the row's length for every entry of a slice of the index."""
    words, times = batch.column("words"), batch.column("times")
    row = np.repeat(np.arange(len(batch)), words.value_lengths().to_numpy())
    return (row, words.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64),
            batch.column("n_words").to_numpy()[row])


def _maxima(index: DataFrame, bounds: Bounds) -> DataFrame:
    """(``a``, ``b``, ``most``): the highest impact of word ``a``, and with ``b`` that of both at places of ``frequent``."""

    def run(batches):
        alone = np.zeros(len(bounds.weights), np.int64)
        joint = np.zeros((len(bounds.frequent),) * 2, np.int64)
        place = np.full(len(bounds.weights), -1)
        place[bounds.frequent] = np.arange(len(bounds.frequent))
        for batch in batches:
            row, word, times, n_words = _lists(batch)
            impact = bounds.impacts(word, times, n_words)
            np.maximum.at(alone, word, impact)
            table = np.zeros((len(batch), len(bounds.frequent)), np.int64)
            known = place[word] >= 0
            table[row[known], place[word[known]]] = impact[known]
            for a in range(len(joint)):
                np.maximum(joint[a], (table[:, a, None] + table).max(axis=0, initial=0), out=joint[a])
        a, b = np.nonzero(joint)
        some = np.flatnonzero(alone)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([some, a]), pa.int32()),
             pa.array(np.concatenate([np.full(len(some), -1), b]), pa.int32()),
             pa.array(np.concatenate([alone[some], joint[a, b]]), pa.int64())], names=["a", "b", "most"])

    return index.mapInArrow(run, "a int, b int, most long").groupBy("a", "b").agg(F.max("most").alias("most"))


def build_index(docs: DataFrame, vocabulary: np.ndarray, *, text: str = "text") -> tuple[DataFrame, Bounds]:
    """The written index of ``docs`` for the words whose hashes are ``vocabulary``, and its bounds.

    The bounds' size follows the vocabulary, not the documents.
    """
    index = written(_entries(docs, text, vocabulary), "word-lists")
    documents, length = index.where("n_words > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n_words"), F.lit(0))).first()
    holding = np.zeros(len(vocabulary), np.int64)
    for word, count in index.select(F.explode("words").alias("word")).groupBy("word").count().collect():
        holding[word] = count
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * h + 1))) for h in holding.tolist()], np.int64)
    frequent = np.argsort(-holding, kind="stable")[:PAIRED_WORDS]
    bounds = Bounds(documents, max(1, length), weights, frequent[holding[frequent] > 0])
    bounds.alone = np.zeros(len(vocabulary), np.int64)
    bounds.joint = np.zeros((len(bounds.frequent),) * 2, np.int64)
    for a, b, most in _maxima(index, bounds).collect():
        if b < 0:
            bounds.alone[a] = most
        else:
            bounds.joint[a, b] = most
    return index, bounds


class _Query:
    """A query's words from the highest possible impact down, and what each and all after it add at most."""

    def __init__(self, words: np.ndarray, bounds: Bounds):
        counts = Counter(words.tolist())
        order = sorted(counts, key=lambda w: (-int(bounds.alone[w]) * counts[w], w))
        self.words = [w for w in order if bounds.alone[w]]
        self.times = [counts[w] for w in self.words]
        self.rest = [bounds.rest(self.words[i:], self.times[i:]) for i in range(len(self.words) + 1)]


def _kth(scores: np.ndarray, most: int) -> int:
    return int(np.partition(scores, -most)[-most]) if len(scores) >= most else 0


def _scored(query: _Query, lists: dict, rows: int, most: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of a slice that may be among the best, with their scores. Scores below ``floor`` don't matter."""
    scores = np.zeros(rows, np.int64)
    for i, (word, times) in enumerate(zip(query.words, query.times)):
        if query.rest[i] < floor:
            break
        if word in lists:
            row, impact = lists[word]
            scores[row] += times * impact
            floor = max(floor, _kth(scores[scores > 0], most))
    else:
        i = len(query.words)
    left = np.flatnonzero(scores)
    for word, times, rest in zip(query.words[i:], query.times[i:], query.rest[i:]):
        left = left[scores[left] + rest >= floor]
        if not len(left):
            break
        if word in lists:
            row, impact = lists[word]
            at = np.minimum(np.searchsorted(row, left), len(row) - 1)
            there = row[at] == left
            scores[left[there]] += times * impact[at[there]]
    left = left[scores[left] >= max(1, floor)]
    return left, scores[left]


def _search(index: DataFrame, queries: list[_Query], bounds: Bounds, id: str, most: int) -> DataFrame:
    """Each task's best documents of every query."""

    def run(batches):
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)
        for batch in batches:
            row, word, times, n_words = _lists(batch)
            impact = bounds.impacts(word, times, n_words)
            order = np.argsort(word, kind="stable")
            edges = np.flatnonzero(np.diff(word[order], prepend=-1, append=-1))
            lists = {int(word[order[a]]): (row[order[a:b]], impact[order[a:b]]) for a, b in zip(edges, edges[1:])}
            ids = batch.column(id).to_numpy()
            for i, query in enumerate(queries):
                found, scores = _scored(query, lists, len(batch), most, _kth(best[i][1], most))
                if len(found):
                    found, scores = np.append(best[i][0], ids[found]), np.append(best[i][1], scores)
                    order = np.lexsort((found, -scores))[:most]
                    best[i] = found[order], scores[order]
        sizes = [len(x) for x, _ in best]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(best)), sizes), pa.int32()),
             *[pa.array(np.concatenate([x[side] for x in best] or [[]]), pa.int64()) for side in (0, 1)]],
            names=["query", "doc_id", "score"])

    return index.select(id, "n_words", "words", "times").mapInArrow(run, "query int, doc_id long, score long")


def search(docs: DataFrame, queries: DataFrame, *, id: str = "doc_id", text: str = "text", query_id: str = "item_id",
           most: int = BEST) -> DataFrame:
    """(``item_id``, ``rank``, ``doc_id``, ``score``): the ``most`` best documents of each row of ``queries``.

    Words are runs of ASCII letters and digits and of characters beyond ASCII;
    only A to Z are lower-cased. A document scores for each word that it shares
    with the query, as in BM25 but in whole numbers. Those without a shared word
    are not returned, and equal scores rank by id. Null and blank texts have no
    words. Documents without an id count in all statistics but can't be results.
    Rows that repeat are documents, or queries, of their own. Ids are whole numbers.

    Both tables may hold other columns. Queries are held by every task; more than
    ``MOST_QUERY_BYTES`` of them raise an error and are to be asked in several calls.
    """
    spark = docs.sparkSession
    size = queries.agg(F.sum(F.octet_length(text))).first()[0] or 0
    if size > MOST_QUERY_BYTES:
        raise ValueError(f"{size} bytes of queries are too many for one call")
    asked = queries.select(query_id, text).collect()
    words = _Words(pa.array([r[1] for r in asked], pa.string()), _hasher())
    vocabulary, place = np.unique(words.hashes, return_inverse=True)
    index, bounds = build_index(docs.select(F.col(id).cast("long").alias("doc_id"), text), vocabulary, text=text)
    cuts = np.cumsum(words.counts)[:-1]
    parsed = [_Query(x, bounds) for x in np.split(place, cuts)] if asked else []
    found = _search(index.where("doc_id is not null and size(words) > 0"), parsed, bounds, "doc_id", most)
    order = Window.partitionBy("query").orderBy(F.col("score").desc(), "doc_id")
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    names = spark.createDataFrame([(i, r[0]) for i, r in enumerate(asked)],
                                  T.StructType([T.StructField("query", T.IntegerType()), queries.schema[query_id]]))
    return best.join(F.broadcast(names), "query").select(query_id, "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty documents that are most like each benchmark item."""
    table = lambda name: spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))
    return search(table("documents"), table("benchmark"))


# Executors need not have this package installed: tasks carry this module's code.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

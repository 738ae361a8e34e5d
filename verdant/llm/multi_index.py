"""Nearest neighbours by cosine, through an inverted multi-index.

Vectors are scaled to length one and cut into two halves, and each half is
quantised by centroids of its own. A pair of centroids names a cell, so a few
hundred centroids part the space into very many cells. A query visits cells in
the order of its summed distance to both centroids, taken from a heap, until
they hold enough vectors, and these are compared with it in double precision.

How many are enough is measured: some queries are first compared with all
vectors, and the number is chosen that reaches ``RECALL`` of their true
neighbours. Where vectors have no structure, that is a good part of the table.
"""

from __future__ import annotations

import heapq
import os
import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verdant.llm.staging import written

NEIGHBOURS = 5
RECALL = 0.97
FITTED = 16_384  # vectors that the centroids are fitted on, about
AUDITED = 256  # queries that are compared with all vectors, about
MOST_CENTROIDS = 512  # of a half
BLOCK_ROWS = 4096  # vectors that a task holds at once
BLOCK_QUERIES = 65_536  # queries that one copy of a block answers, about
_STEP = 256  # queries compared at once


def _usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null, not-a-number or infinite part, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.Array) -> np.ndarray:
    """Rows of a list column, each divided by a power of two, so that squares neither vanish nor overflow."""
    if not len(column):
        return np.zeros((0, 0))
    x = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)
    return np.ldexp(x, -np.frexp(np.abs(x).max(axis=1))[1][:, None])


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.linalg.norm(x, axis=1, keepdims=True) if len(x) else x


def _distances(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (x * x).sum(1)[:, None] - 2 * x @ centroids.T + (centroids * centroids).sum(1)


def _centroids(x: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    """Centroids by Lloyd's method; one that loses all its points moves to the point farthest from its own."""
    found = x[np.random.default_rng(count).choice(len(x), count, replace=False)]
    for _ in range(rounds):
        near = _distances(x, found)
        own = near.argmin(axis=1)
        sizes = np.bincount(own, minlength=count)
        sums = np.zeros_like(found)
        np.add.at(sums, own, x)
        empty = np.flatnonzero(sizes == 0)
        found = sums / np.maximum(sizes, 1)[:, None]
        found[empty] = x[np.argsort(-near.min(axis=1), kind="stable")[:len(empty)]]
    return found


@dataclass
class MultiIndex:
    """Centroids of both halves and how many vectors each cell holds."""

    left: np.ndarray
    right: np.ndarray
    sizes: np.ndarray | None = None  # of cells, by ``left centroid * len(right) + right centroid``

    def halves(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distances of vectors to the centroids of either half."""
        cut = self.left.shape[1]
        return _distances(unit[:, :cut], self.left), _distances(unit[:, cut:], self.right)

    def cells(self, unit: np.ndarray) -> np.ndarray:
        left, right = self.halves(unit)
        return left.argmin(axis=1) * len(self.right) + right.argmin(axis=1)

    def visited(self, left: np.ndarray, right: np.ndarray, enough: int) -> list[int]:
        """Cells by ascending sum of a query's distances to their centroids, until they hold ``enough`` vectors."""
        a, b = np.argsort(left, kind="stable"), np.argsort(right, kind="stable")
        x, y = left[a].tolist(), right[b].tolist()
        held = self.sizes.reshape(len(self.left), len(self.right))[a][:, b].tolist()
        heap, out, count = [(x[0] + y[0], 0, 0)], [], 0
        while heap and count < enough:
            _, i, j = heapq.heappop(heap)
            if held[i][j]:
                out.append(int(a[i]) * len(self.right) + int(b[j]))
                count += held[i][j]
            if j + 1 < len(y):
                heapq.heappush(heap, (x[i] + y[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(x):
                heapq.heappush(heap, (x[i + 1] + y[0], i + 1, 0))
        return out


def _nearest(queries: np.ndarray, own: np.ndarray, vectors: np.ndarray, ids: np.ndarray, most: int,
             met: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, vector, cosine) of each query's ``most`` nearest, ties to the smaller id; ``met`` tells which pairs count."""
    near = _unit(queries) @ _unit(vectors).T
    near[own[:, None] == ids] = -2
    if met is not None:
        near[~met] = -2
    last = np.partition(near, -most, axis=1)[:, -most] if most < len(ids) else np.full(len(near), -1.5)
    query, found = np.nonzero(near >= np.maximum(last - 1e-9, -1.5)[:, None])
    a, b = queries[query], vectors[found]
    score = (a * b).sum(1) / np.sqrt((a * a).sum(1) * (b * b).sum(1))
    order = np.lexsort((ids[found], -score, query))
    query = query[order]
    kept = np.arange(len(query)) - np.searchsorted(query, query) < most
    return query[kept], found[order][kept], score[order][kept]


def _best(pairs: DataFrame, most: int) -> DataFrame:
    """The ``most`` nearest of each query, ties to the smaller id."""
    order = Window.partitionBy("query_id", "twin").orderBy(F.col("score").desc(), "vec_id")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


_PAIRS = "query_id long, twin long, vec_id long, score double"


def _pairs(query_ids, twins, ids, scores) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(query_ids, pa.int64()), pa.array(twins, pa.int64()),
                                       pa.array(ids, pa.int64()), pa.array(scores, pa.float64())],
                                      names=["query_id", "twin", "vec_id", "score"])


def _compared_with_all(rows: DataFrame, chosen: list, most: int) -> DataFrame:
    """The nearest of a bounded number of queries among all rows."""
    packed = (np.array([r.id for r in chosen]), np.array([r.twin for r in chosen]),
              _matrix(pa.array([r.vector for r in chosen], pa.list_(pa.float64()))))
    held = rows.sparkSession.sparkContext.broadcast(packed)

    def run(batches):
        own, twins, queries = held.value
        for batch in batches:
            for low in range(0, len(batch), BLOCK_ROWS):
                part = batch.slice(low, BLOCK_ROWS)
                ids = part.column(0).to_numpy()
                query, found, score = _nearest(queries, own, _matrix(part.column(1)), ids, most)
                yield _pairs(own[query], twins[query], ids[found], score)

    return _best(rows.select("id", "vector").mapInArrow(run, _PAIRS), most)


def _enough(rows: DataFrame, queries: DataFrame, index: MultiIndex, total: int, most: int) -> int:
    """How many vectors a query must meet to find ``RECALL`` of its true neighbours, measured on some queries."""
    share = AUDITED / max(1, queries.count())
    chosen = queries.where(F.pmod(F.xxhash64("id", F.lit("audit")), F.lit(1 << 30)) < int(share * (1 << 30))).collect()
    if not chosen:
        return total
    true = _compared_with_all(rows, chosen, most).alias("n").join(
        rows.alias("r"), (F.col("n.vec_id") == F.col("r.id"))).select("query_id", "n.twin", "r.cell").collect()
    if not true:
        return 1
    left, right = index.halves(_unit(_matrix(pa.array([r.vector for r in chosen], pa.list_(pa.float64())))))
    place = {(r.id, r.twin): i for i, r in enumerate(chosen)}
    needed = []
    for i in range(len(chosen)):
        order = np.argsort((left[i][:, None] + right[i]).ravel(), kind="stable")
        met = np.empty(len(order), np.int64)
        met[order] = np.cumsum(index.sizes[order]) - index.sizes[order]
        needed += [int(met[r.cell]) + 1 for r in true if place[r.query_id, r.twin] == i]
    return int(np.quantile(needed, RECALL, method="higher"))


def nearest_neighbours(vectors: DataFrame, queries: Column, *, id: str = "vec_id", vector: str = "embedding",
                       most: int = NEIGHBOURS) -> DataFrame:
    """(``query_id``, ``rank``, ``vec_id``, ``score``): the nearest rows of each row for which ``queries`` holds.

    ``score`` is the cosine of the stored vectors. Equal scores rank by id. A row
    is never its own neighbour, nor are other rows with its id; rows that repeat
    whole count once. Rows without an id take no part, nor do those whose vector
    is null, zero, holds a null or non-finite part, or is of another length than
    most are. Ids are whole numbers.
    """
    spark = vectors.sparkSession
    usable = (vectors.where(F.col(id).isNotNull() & _usable(F.col(vector)))
              .select(F.col(id).cast("long").alias("id"), F.col(vector).alias("vector"),
                      F.coalesce(queries, F.lit(False)).alias("asks")))
    lengths = usable.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if lengths is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    length, total = lengths
    usable = usable.where(F.size("vector") == length)
    sampled = usable.where(F.pmod(F.xxhash64("id", F.lit("fit")), F.lit(1 << 30)) < int(FITTED / total * (1 << 30)))
    points = _unit(_matrix(pa.array([r.vector for r in sampled.select("vector").collect()]
                                    or [usable.first().vector], pa.list_(pa.float64()))))
    count = min(MOST_CENTROIDS, len(points), max(1, round(total ** 0.5 / 8)))
    cut = length // 2
    index = MultiIndex(_centroids(points[:, :cut], count), _centroids(points[:, cut:], count))

    def locate(batches):
        for batch in batches:
            cells = index.cells(_unit(_matrix(batch.column(1)))) if len(batch) else []
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells, pa.int32())],
                                             names=[*batch.schema.names, "cell"])

    kind = usable.schema["vector"].dataType.simpleString()
    rows = written(usable.mapInArrow(locate, f"id long, vector {kind}, asks boolean, cell int"), "vector-cells")
    index.sizes = np.zeros(count * count, np.int64)
    for cell, size in rows.groupBy("cell").count().collect():  # at most MOST_CENTROIDS squared
        index.sizes[cell] = size
    asking = rows.where("asks").select("id", "vector", F.xxhash64("vector").alias("twin")).dropDuplicates(["id", "twin"])
    return _searched(rows, asking, index, _enough(rows, asking, index, total, most), most)


def _searched(rows: DataFrame, asking: DataFrame, index: MultiIndex, enough: int, most: int) -> DataFrame:
    """Compare queries with the cells that they visit, a block of neighbouring cells at a time."""
    spark = rows.sparkSession
    parts = np.maximum(1, -(-index.sizes // BLOCK_ROWS))  # a crowded cell is dealt over blocks of its own
    before = np.cumsum(index.sizes) - index.sizes
    first = before // BLOCK_ROWS + np.cumsum(parts - 1) - (parts - 1)
    kind = rows.schema["vector"].dataType.simpleString()

    def visit(batches):
        for batch in batches:
            if not len(batch):
                continue
            left, right = index.halves(_unit(_matrix(batch.column(1))))
            at, blocks, cells = [], [], []
            for i in range(len(batch)):
                met = np.array(index.visited(left[i], right[i], enough), np.int64)
                met = met[np.argsort(first[met], kind="stable")]
                cell, part = np.repeat(met, parts[met]), np.arange(parts[met].sum())
                block = first[cell] + part - np.repeat(np.cumsum(parts[met]) - parts[met], parts[met])
                edges = np.flatnonzero(np.diff(block, prepend=-1, append=-1))
                for a, b in zip(edges, edges[1:]):
                    at.append(i)
                    blocks.append(int(block[a]))
                    cells.append(cell[a:b].astype(np.int32).tobytes())
                if len(at) >= _STEP or i == len(batch) - 1:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(blocks, pa.int64()), *[c.take(pa.array(at)) for c in batch.columns],
                         pa.array(cells, pa.binary())], names=["block", "id", "vector", "twin", "cells"])
                    at, blocks, cells = [], [], []

    visits = written(asking.mapInArrow(visit, f"block long, id long, vector {kind}, twin long, cells binary"), "visits")
    copies = visits.groupBy("block").agg(F.ceil(F.count(F.lit(1)) / BLOCK_QUERIES).cast("int").alias("copies"))
    cells = spark.createDataFrame([(int(c), int(first[c]), int(parts[c])) for c in np.flatnonzero(index.sizes)],
                                  "cell int, first long, parts int")
    entries = (rows.join(F.broadcast(cells), "cell")
               .withColumn("block", F.col("first") + F.pmod(F.xxhash64("id"), "parts")).join(copies, "block")
               .select("block", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"), "id", "vector",
                       F.xxhash64("vector").alias("twin"), F.lit(None).cast("binary").alias("cells"), "cell"))
    asked = (visits.join(copies, "block")
             .select("block", (F.pmod(F.xxhash64("id"), "copies") + 1).cast("int").alias("copy"), "id", "vector", "twin",
                     "cells", F.lit(-1).alias("cell")))

    def compare(batches):
        key, held, block = None, [], None
        for batch in batches:
            keys = np.stack([batch.column("block").to_numpy(), batch.column("copy").to_numpy()], axis=1)
            edges = np.flatnonzero(np.append((keys[1:] != keys[:-1]).any(axis=1), True)) + 1 if len(keys) else []
            for a, b in zip([0, *edges], edges):
                part = batch.slice(a, b - a)
                if tuple(keys[a]) != key:
                    key, held, block = tuple(keys[a]), [], None
                questions = int(np.searchsorted(part.column("asked").to_numpy(zero_copy_only=False), True))
                if questions:
                    held.append(part.slice(0, questions).select(["id", "vector", "cell"]))
                if questions < len(part) and held:
                    if block is None:
                        table = pa.Table.from_batches(held).combine_chunks()
                        block = (table["id"].to_numpy(), table["cell"].to_numpy(), _matrix(table["vector"].chunk(0)))
                    yield from _answers(part.slice(questions), *block, most)

    dealt = (entries.withColumn("asked", F.lit(False)).union(asked.withColumn("asked", F.lit(True)))
             .repartition("block", "copy").sortWithinPartitions("block", "copy", "asked", "cell", "id", "twin"))
    return (_best(dealt.mapInArrow(compare, _PAIRS), most)
            .select("query_id", "rank", "vec_id", "score"))


def _answers(asked: pa.RecordBatch, ids: np.ndarray, cells: np.ndarray, vectors: np.ndarray, most: int):
    """Nearest vectors of a block, whose rows are ordered by cell, for queries that visit some of its cells."""
    fresh = np.ones(len(ids), bool)  # of rows that repeat whole, the first
    fresh[1:] = (ids[1:] != ids[:-1]) | (vectors[1:] != vectors[:-1]).any(axis=1)
    for low in range(0, len(asked), _STEP):
        part = asked.slice(low, _STEP)
        met = np.zeros((len(part), len(ids)), bool)
        for row, visited in zip(met, part.column("cells").to_pylist()):
            row[:] = np.isin(cells, np.frombuffer(visited, np.int32)) & fresh
        own, twins = part.column("id").to_numpy(), part.column("twin").to_numpy()
        query, found, score = _nearest(_matrix(part.column("vector")), own, vectors, ids, most, met)
        yield _pairs(own[query], twins[query], ids[found], score)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = spark.read.parquet(os.path.join(data_dir, "embeddings.parquet"))
    return nearest_neighbours(vectors, F.col("vec_id") % 50 == 0)


# Executors need not have this package installed: tasks carry this module's code.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

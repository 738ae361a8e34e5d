"""Link near-identical embeddings that share a label, through small-world graphs.

Equal vectors are joined into one first, so a vector that fills a third of the
table is searched once. The vectors of a label are dealt into shards of bounded
size, and each shard gets its own graph. All vectors query every shard of their
label. A query whose beam holds nothing but links is compared with the whole shard.
For an audit, vectors are also compared with the whole shard until enough links
to others are known or no vector is left, and all beams widen until the search
finds at least ``MIN_RECALL`` of these links. Each link is verified by its cosine
in double precision.
"""

from __future__ import annotations

import os
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.llm.components import connected_components
from verdant.llm.small_world import BATCH, LINKS, SmallWorld
from verdant.llm.staging import written
from verdant.llm.texts import without

COSINE = 0.98
SHARD_ROWS = 8192
BEAM = 32
AUDITED = 64  # queries that an audit adds at once
AUDITED_LINKS = 500
MIN_RECALL = 0.99
_KEYS = ["label", "dims"]


def _usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null, not-a-number or infinite part, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _graphs(packed: DataFrame) -> DataFrame:
    def run(batches):
        for batch in batches:
            for row in range(len(batch)):
                rows = batch.column("rows").slice(row, 1).flatten()
                vectors = rows.field("vector").flatten().to_numpy(False).astype(float).reshape(len(rows), -1)
                length = np.abs(vectors).max(axis=1, keepdims=True)  # so that squares neither vanish nor overflow
                unit = vectors / length
                unit /= np.linalg.norm(unit, axis=1, keepdims=True)
                layers = SmallWorld(unit).layers
                yield pa.RecordBatch.from_arrays(
                    [batch.column(c).slice(row, 1) for c in (*_KEYS, "shard")]
                    + [pa.array([x], pa.binary()) for x in (
                        rows.field("node").to_numpy(False).astype(np.int64).tobytes(),
                        rows.field("copies").to_numpy(False).astype(np.int64).tobytes(),
                        unit.tobytes(), np.stack(layers).tobytes())],
                    names=[*_KEYS, "shard", "nodes", "copies", "vectors", "layers"])

    return packed.mapInArrow(run, "label int, dims int, shard int, nodes binary, copies binary, "
                                  "vectors binary, layers binary")


def _close(graph: SmallWorld, indexed: np.ndarray, queries: np.ndarray, cosine: float, beam: int):
    """Pairs (query, indexed) at or above ``cosine``. A beam full of links is widened to the whole
    shard, which needs no walk: the query is compared with every vector of it."""
    slack = cosine - 1e-4
    for low in range(0, len(queries), BATCH):
        at = np.arange(low, min(low + BATCH, len(queries)))
        ids, near = graph.search(queries[at], beam)
        full = (near[:, -1] >= slack) & (beam < len(indexed))
        row, column = np.nonzero((near >= slack) & ~full[:, None])
        query, found = at[row], ids[row, column]
        true = np.einsum("nd,nd->n", queries[query], indexed[found]) >= cosine
        yield query[true], found[true]
        if full.any():
            row, found = np.nonzero(queries[at[full]] @ indexed.T >= cosine)
            yield at[full][row], found


def _audit(indexed: np.ndarray, queries: np.ndarray, cosine: float, same: bool) -> np.ndarray:
    """Links of some queries to other vectors, by comparison with the whole shard: ``AUDITED_LINKS`` or more,
    or all there are. A link is ``query * len(indexed) + found``."""
    order = np.random.default_rng(len(queries)).permutation(len(queries))
    links, count = [], 0
    for low in range(0, len(order), AUDITED):
        at = order[low:low + AUDITED]
        row, found = np.nonzero(queries[at] @ indexed.T >= cosine)
        other = at[row] != found if same else np.ones(len(found), bool)
        links.append(at[row[other]] * len(indexed) + found[other])
        count += len(links[-1])
        if count >= AUDITED_LINKS:
            break
    return np.concatenate(links)


def _searched(graph: SmallWorld, indexed: np.ndarray, queries: np.ndarray, cosine: float, beam: int, same: bool):
    """All such pairs, with beams as wide as the audit asks for, and the links that only the audit found.
    ``same`` tells that the queries are the indexed vectors."""
    links = _audit(indexed, queries, cosine, same)
    asked = np.unique(links // len(indexed))
    while len(asked) and beam < len(indexed):
        found = [asked[query] * len(indexed) + other
                 for query, other in _close(graph, indexed, queries[asked], cosine, beam)]
        if np.isin(links, np.concatenate(found)).mean() >= MIN_RECALL:
            break
        beam *= 2
    for query, found in _close(graph, indexed, queries, cosine, beam):
        links = np.setdiff1d(links, query * len(indexed) + found, assume_unique=True)
        yield query, found
    yield np.divmod(links, len(indexed))


def _links(pairs: DataFrame, cosine: float) -> DataFrame:
    """For every vector of a searched pair of shards: how many others it links to there, and one that it is connected to."""

    def unpack(row, side):
        nodes, copies = (np.frombuffer(row[f"{side}_{c}"], np.int64) for c in ("nodes", "copies"))
        return nodes, copies, np.frombuffer(row[f"{side}_vectors"]).reshape(len(nodes), -1)

    def run(batches):
        for batch in batches:
            for i in range(len(batch)):
                row = {c: batch.column(c)[i].as_py() for c in batch.schema.names}
                asked, own, queries = unpack(row, "q")
                nodes, copies, indexed = unpack(row, "s")
                same = row["q_shard"] == row["s_shard"]
                layers = np.frombuffer(row["s_layers"], np.int32).reshape(-1, len(nodes), 2 * LINKS)
                graph = SmallWorld(indexed, list(layers))
                links = own - 1 if same else np.zeros(len(asked), np.int64)
                every = asked if same else np.concatenate([asked, nodes])
                root, shift = np.arange(len(every)), 0 if same else len(asked)
                for query, found in _searched(graph, indexed, queries, cosine, BEAM, same):
                    other = asked[query] != nodes[found]
                    query, found = query[other], found[other]
                    np.add.at(links, query, copies[found])
                    a, b = query, found + shift
                    while (root[a] != root[b]).any():
                        low = np.minimum(root[a], root[b])
                        np.minimum.at(root, root[a], low)
                        np.minimum.at(root, root[b], low)
                        while (root[root] != root).any():
                            root = root[root]
                links = np.concatenate([links, np.zeros(len(every) - len(asked), np.int64)])
                yield pa.RecordBatch.from_arrays([pa.array(every), pa.array(links), pa.array(every[root])],
                                                 names=["node", "n_links", "near"])

    return pairs.mapInArrow(run, "node long, n_links long, near long")


def link_embeddings(vectors: DataFrame, *, id: str = "vec_id", vector: str = "embedding", label: str = "label",
                    cosine: float = COSINE) -> DataFrame:
    """``vectors`` with ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other rows whose vector has a cosine of at least
    ``cosine`` and the same label; ``component_id`` is the smallest id reachable
    over such links, and ``kept`` marks the row that bears it. Ids are whole
    numbers. A row without a label, or whose vector is null, zero or holds a null
    or non-finite part, links with nothing, and vectors of different lengths never
    link. Columns named like a result are replaced.
    """
    spark = vectors.sparkSession
    names = without(vectors, ["n_links", "component_id", "kept"])
    usable = F.col(label).isNotNull() & _usable(F.col(vector))
    distinct = written(vectors.where(usable).groupBy(F.col(label).alias("label"), F.col(vector).alias("vector"))
                       .agg(F.min(id).cast("long").alias("node"), F.count(F.lit(1)).alias("copies"))
                       .withColumn("dims", F.size("vector")), "distinct-vectors")
    sizes = distinct.groupBy(*_KEYS).agg(F.ceil(F.count(F.lit(1)) / SHARD_ROWS).alias("shards"))
    parts, searches = (int(x or 0) for x in sizes.agg(F.sum("shards"), F.sum(F.col("shards") ** 2)).first())
    parallel = spark.sparkContext.defaultParallelism
    packed = (distinct.join(sizes, _KEYS)
              .withColumn("shard", F.pmod(F.xxhash64("vector"), "shards").cast("int"))
              .repartition(4 * max(parallel, parts), *_KEYS, "shard").groupBy(*_KEYS, "shard")
              .agg(F.collect_list(F.struct("node", "copies", "vector")).alias("rows")))
    graphs = written(_graphs(packed), "vector-graphs")
    side = lambda s: graphs.select(*_KEYS, *[F.col(c).alias(f"{s}_{c}") for c in graphs.columns if c not in _KEYS])
    pairs = (side("q").drop("q_layers").join(side("s"), _KEYS)
             .repartition(4 * max(parallel, searches), *_KEYS, "q_shard", "s_shard"))
    found = written(_links(pairs, cosine), "vector-links")
    roots = connected_components(found.select(F.col("node").alias("a"), F.col("near").alias("b")))
    counts = found.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    known = (distinct.join(counts, "node").join(roots, "node", "left")
             .select(F.col("label").alias("_label"), F.col("vector").alias("_vector"), "n_links",
                     F.coalesce("root", "node").alias("component_id")))
    joined = vectors.select(*names).join(
        known, usable & (F.col(label) == F.col("_label")) & (F.col(vector) == F.col("_vector")), "left")
    component = F.coalesce("component_id", F.col(id).cast("long"))
    return joined.select(*names, F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                         component.alias("component_id"), component.eqNullSafe(F.col(id)).alias("kept"))


def linked_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of near-identical embeddings of each label."""
    vectors = spark.read.parquet(os.path.join(data_dir, "embeddings.parquet"))
    return link_embeddings(vectors).drop("embedding", "label")


# Executors need not have this package installed: tasks carry this module's code.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""A Merkle manifest of a table: one digest for all rows, and for each row a proof against it.

Rows are leaves. The leaves of a group, in order, are hashed in runs of eight
until one digest is left, the group's subroot; the subroots are hashed likewise
into the root. A proof lists the digests beside a leaf's path to the root.

Proofs are found by pointer jumping. Each node of the tree first points to its
parent and holds the digests beside itself. The table of nodes is then joined
with itself again and again: a node takes over the pointer of the node that it
points to and appends that node's digests, which doubles the distance. After
about log2(height) joins all nodes point to the root, and each run of leaves
takes the digests of its parent.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.llm.staging import written
from verdant.llm.texts import without
from verdant.operators.ordering import written_in_order

FANOUT = 8
_TOP = -1  # the tree over the subroots
_NODE = ["tree", "level", "place"]


def row_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 of the values: ``-`` for null, else the number of UTF-8 bytes, a colon and the value."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def _joined(digests: Column) -> Column:
    return F.array_join(digests, "")


def _parents(nodes: DataFrame, payload: Sequence[str] = ()) -> DataFrame:
    """Each run of up to eight neighbouring nodes as ``run``, with their parent's place, size of its level and digest."""
    by_place = lambda a, b: (a["at"] - b["at"]).cast("int")
    members = F.collect_list(F.struct(F.col("place").alias("at"), "digest", *payload))
    runs = (nodes.groupBy("tree", "size", F.floor(F.col("place") / FANOUT).alias("place"))
            .agg(F.array_sort(members, by_place).alias("run")))
    return runs.withColumns({"size": F.ceil(F.col("size") / FANOUT),
                             "digest": F.sha2(_joined(F.col("run.digest")), 256)})


def _named(tree: Column, level: int, place: Column, size: Column) -> list[Column]:
    """A node's name. A subroot is named as a leaf of the tree over the subroots, ``tree`` being its place there."""
    single = (size == 1) & (tree != _TOP)
    return [F.when(single, _TOP).otherwise(tree).cast("long").alias("tree"),
            F.when(single, 0).otherwise(level).cast("int").alias("level"),
            F.when(single, tree).otherwise(place).cast("long").alias("place")]


def _beside(run: Column, i: Column) -> Column:
    """Digests before and after the ``i``-th of a run, 0-based."""
    digests = run["digest"]
    return F.struct(_joined(F.slice(digests, F.lit(1), i)).alias("before"),
                    _joined(F.slice(digests, i + 2, F.lit(FANOUT))).alias("after"))


def _pointers(runs: DataFrame, level: int) -> DataFrame:
    """For every node of ``runs``, whose parents are at ``level``: its name, its parent's and the digests beside it."""
    child = runs.select("*", F.posexplode("run").alias("i", "node"))
    name = _named(F.col("tree"), level - 1, F.col("node.at"), F.lit(2))  # a node in a run is no subroot
    up = _named(F.col("tree"), level, F.col("place"), F.col("size"))
    return child.select(*name, F.struct(*up).alias("up"), F.array(_beside(F.col("run"), F.col("i"))).alias("path"))


def _jumped(nodes: DataFrame, root: Column) -> DataFrame:
    """All nodes with the digests beside their whole path to the root."""
    distance = 1
    while True:
        there = F.col("up") == root
        if nodes.where(~there).isEmpty():
            return nodes
        # A pointer over this distance ends at least so high in its tree, so that few nodes are met by many.
        target = (nodes.where((F.col("tree") == _TOP) | (F.col("level") > distance))
                  .select(F.struct(*_NODE).alias("at"), F.col("up").alias("next"), F.col("path").alias("rest")))
        moved = (nodes.where(~there).join(target, F.col("up") == F.col("at"))
                 .select(*_NODE, F.col("next").alias("up"), F.concat("path", "rest").alias("path")))
        nodes = written(moved.union(nodes.where(there)), "merkle-paths")
        distance *= 2


class _Trees:
    """The trees over ``leaves``, of which the largest has ``largest``.

    ``runs`` holds the leaves of trees with several, ``pointers`` the nodes
    between leaves and tops, and ``tops`` the digest left of each tree.
    """

    def __init__(self, leaves: DataFrame, largest: int, payload: Sequence[str] = ()):
        self.height, self.runs, self.pointers = 0, None, []
        self.tops = leaves.where("size = 1").select("tree", "digest")
        nodes = leaves
        while largest > 1:
            self.height += 1
            runs = written(_parents(nodes.where("size > 1"), payload if self.height == 1 else ()), "merkle-runs")
            if self.height == 1:
                self.runs = runs
            else:
                self.pointers.append(_pointers(runs, self.height))
            self.tops = self.tops.union(runs.where("size = 1").select("tree", "digest"))
            nodes, largest = runs.select("tree", "size", "place", "digest"), -(-largest // FANOUT)


def add_proofs(rows: DataFrame, *, digest: str = "leaf", group: str = "lang", id: str = "doc_id") -> DataFrame:
    """``rows`` with ``subroot``, ``root`` and ``path``, the digests before and after each node on the way to the root.

    ``digest`` holds each row's leaf. Leaves of a group ascend by ``id``, then
    by digest, so rows that repeat whole are leaves of their own with defined
    places. Groups ascend bytewise; rows with a null group form the first one,
    and a null id comes first in its group. An empty table gives an empty one.
    Columns of ``rows`` named like a result are replaced.
    """
    spark = rows.sparkSession
    names = without(rows, ["subroot", "root", "path"])
    packed = rows.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"))
    ordered = written_in_order(packed, [F.col(f"row.`{c}`").asc_nulls_first() for c in (group, id, digest)])
    spans = ordered.groupBy(F.col(f"row.`{group}`").alias("of")).agg(
        F.min("position").alias("first"), F.count(F.lit(1)).alias("size"))
    trees = written(written_in_order(spans, [F.col("first")], name="tree"), "merkle-groups")
    leaves = (ordered.join(trees, F.col(f"row.`{group}`").eqNullSafe(F.col("of")))
              .select("tree", "size", (F.col("position") - F.col("first")).alias("place"),
                      F.col(f"row.`{digest}`").alias("digest"), "row"))

    lower = _Trees(leaves, trees.agg(F.max("size")).first()[0] or 0, ["row"])
    subroots = written(lower.tops, "merkle-subroots")
    count = subroots.count()
    upper = _Trees(subroots.select(F.lit(_TOP).cast("long").alias("tree"), F.lit(count).cast("long").alias("size"),
                                   F.col("tree").alias("place"), "digest"), count)
    root_digest = F.lit(getattr(upper.tops.first(), "digest", None)).cast("string")
    root_node = F.struct(F.lit(_TOP).cast("long").alias("tree"), F.lit(upper.height).alias("level"),
                         F.lit(0).cast("long").alias("place"))

    pointers = spark.createDataFrame([], "tree long, level int, place long, up struct<tree:long,level:int,place:long>, "
                                         "path array<struct<before:string,after:string>>")
    for part in [*lower.pointers, *([_pointers(upper.runs, 1)] if count > 1 else []), *upper.pointers]:
        pointers = pointers.union(part)
    paths = _jumped(written(pointers, "merkle-pointers"), root_node)
    known = paths.select(F.struct(*_NODE).alias("at"), F.col("path").alias("rest"))

    parent = lambda level: F.struct(*_named(F.col("tree"), level, F.col("place"), F.col("size"))).alias("up")
    runs = leaves.where("size = 1").select(
        "tree", parent(0), F.array(F.struct(F.col("place").alias("at"), "digest", "row")).alias("run"),
        F.lit(False).alias("hashed"))  # a lone leaf is its group's subroot as it is
    if lower.runs is not None:
        runs = runs.union(lower.runs.select("tree", parent(1), "run", F.lit(True)))
    own = F.when(F.col("hashed"), F.array(_beside(F.col("run"), F.col("i")))).otherwise(F.array())
    return (runs.join(known, F.col("up") == F.col("at"), "left")
            .join(subroots.select(F.col("tree").alias("_tree"), F.col("digest").alias("subroot")), F.col("tree") == F.col("_tree"))
            .select("*", F.posexplode("run").alias("i", "node"))
            .select(*[F.col(f"node.row.`{c}`") for c in names], "subroot", root_digest.alias("root"),
                    F.concat(own, F.coalesce("rest", F.array())).alias("path")))


def folded(digest: Column, path: Column) -> Column:
    """The root that follows from a leaf and the digests beside its path; it equals the manifest's if the row does."""
    return F.aggregate(path, digest, lambda inner, beside: F.sha2(F.concat(beside.before, inner, beside.after), 256))


def proof_digest(path: Column) -> Column:
    """SHA-256 over all digests of a proof, from the leaf's neighbours up."""
    return F.sha2(_joined(F.transform(path, lambda beside: F.concat(beside.before, beside.after))), 256)


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """A manifest of the documents, and a check that finds those whose text was lower-cased afterwards.

    A third of the documents, chosen by a checksum of the id, is altered for the check.
    """
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    altered = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0,
                     F.translate("text", capitals, capitals.lower())).otherwise(F.col("text"))
    digest = lambda text: row_digest([F.col(c) for c in ("doc_id", "source", "lang", "n_chars")] + [text])
    leaves = docs.select("doc_id", "lang", digest(F.col("text")).alias("leaf"), digest(altered).alias("now"))
    proven = add_proofs(written(leaves, "document-leaves"))
    return (proven.withColumn("folded_root", folded(F.col("now"), F.col("path")))
            .select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("path")).alias("proof_sha256"),
                    "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")))

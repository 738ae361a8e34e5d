"""Remove passages that occur more than once anywhere in a corpus.

A window is ``size`` consecutive words of one document. Every word that lies in
a window whose word sequence starts at another place too goes.

1. A count-min sketch counts passages. A window is counted through its anchor,
   the smallest hash among its inner half-length windows: equal windows share
   it, so the count of an anchor is never below the count of a window it stands
   for. Tasks send the cells that they touched; tasks that own a segment of the
   sketch merge them into one bit for each cell: touched twice or more.
2. Windows whose anchor's cells all have that bit are compared exactly, by two
   independent 64-bit hashes. A task sends a sequence that it holds repeatedly
   only once, so the most frequent passage costs one entry for each slice of
   text, however many documents share it.
3. The starts of repeated windows return to their documents, packed by group of
   documents.

The sketch only saves work. If it is too narrow for a corpus, more windows take
the exact pass and the result stays the same.
"""

from __future__ import annotations

import os
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verdant.llm.texts import (SpanHasher, Words, flat_text, join_spans, slices,
                               window_hashes, without)

WINDOW = 35
SEGMENT = 1 << 17
MOST_CELLS = 1 << 28
BUCKET_WINDOWS = 1 << 22
GROUP_BYTES = 4 << 20
PART_BYTES = 2 << 20  # of text whose windows a task compares before it sends them
_LAST = np.uint64(2**64 - 1)


def _sliding(values: np.ndarray, size: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) of every ``size`` neighbours."""
    width = 1
    while 2 * width <= size:
        values = pick(values[:-width], values[width:])
        width *= 2
    return pick(values[:len(values) - (size - width)], values[size - width:]) if size > width else values


def _anchors(hashes: np.ndarray, row: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor value of every window start, which starts lie in one row, and the values at anchor places."""
    inner = (size + 1) // 2
    grams = window_hashes(hashes, inner)
    smallest = _sliding(grams, size - inner + 1, np.minimum)
    whole = row[:len(smallest)] == row[size - 1:]
    span = size - inner
    held = np.concatenate([np.zeros(span, np.uint64), np.where(whole, smallest, 0), np.zeros(span, np.uint64)])
    return smallest, whole, grams[_sliding(held, span + 1, np.maximum) == grams]


def _cells(anchors: np.ndarray, cells: int) -> list[np.ndarray]:
    """The cell of each anchor in the sketch's two rows, numbered through."""
    return [anchors & np.uint64(cells - 1), (anchors >> np.uint64(32)) % np.uint64(cells) + np.uint64(cells)]


def _touched(texts: DataFrame, text: str, size: int, cells: int) -> DataFrame:
    def run(batches):
        hasher = SpanHasher()
        for batch in batches:
            for low, high in slices(batch.column(0), PART_BYTES):
                words = Words(*flat_text(batch.column(0).slice(low, high - low)))
                if len(words.start) < size:
                    continue
                hashes = hasher(words.data, words.start, words.end)
                found = _anchors(hashes, words.row_of_word(), size)[2]
                cell, times = np.unique(np.concatenate(_cells(found, cells)), return_counts=True)
                segment = (cell // np.uint64(SEGMENT)).astype(np.int64)
                inside = (cell % np.uint64(SEGMENT)).astype(np.uint32)
                at = np.flatnonzero(np.diff(segment, prepend=-1, append=-1))
                yield pa.RecordBatch.from_arrays([
                    pa.array(segment[at[:-1]], pa.int32()),
                    pa.array([inside[a:b].tobytes() for a, b in zip(at, at[1:])], pa.binary()),
                    pa.array([inside[a:b][times[a:b] > 1].tobytes() for a, b in zip(at, at[1:])], pa.binary()),
                ], names=["segment", "cells", "again"])

    return texts.select(text).mapInArrow(run, "segment int, cells binary, again binary")


def _merged(touched: DataFrame) -> DataFrame:
    def run(batches):
        once, twice = {}, {}
        for batch in batches:
            for segment, cells, again in zip(*[c.to_pylist() for c in batch.columns]):
                if segment not in once:
                    once[segment], twice[segment] = np.zeros(SEGMENT, bool), np.zeros(SEGMENT, bool)
                at = np.frombuffer(cells, np.uint32)
                twice[segment][at] |= once[segment][at]
                once[segment][at] = True
                twice[segment][np.frombuffer(again, np.uint32)] = True
        for segment, bits in twice.items():
            yield pa.RecordBatch.from_arrays([pa.array([segment], pa.int32()),
                                              pa.array([np.packbits(bits).tobytes()], pa.binary())],
                                             names=["segment", "bits"])

    return touched.repartition("segment").mapInArrow(run, "segment int, bits binary")


def repeated_anchor_bits(texts: DataFrame, text: str, size: int, cells: int) -> np.ndarray:
    """One bit for each of the sketch's ``2 * cells`` cells: touched at two places or more.

    The sketch's size is fixed by ``cells`` and doesn't grow with the corpus.
    """
    bits = np.zeros(max(1, 2 * cells // SEGMENT) * SEGMENT // 8, np.uint8)
    for row in _merged(_touched(texts, text, size, cells)).toLocalIterator():
        at = row.segment * SEGMENT // 8
        bits[at:at + SEGMENT // 8] = np.frombuffer(row.bits, np.uint8)
    return bits


_ENTRIES = T.StructType([
    T.StructField("bucket", T.IntegerType()),
    T.StructField("keys", T.BinaryType()),
    T.StructField("docs", T.BinaryType()),
    T.StructField("counts", T.BinaryType()),
    T.StructField("starts", T.BinaryType()),
])
_STARTS = "group long, docs binary, counts binary, starts binary"


def _by_document(doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First entry of each run of one document, and the runs' lengths."""
    at = np.flatnonzero(np.diff(doc, prepend=-1))
    return at, np.diff(np.append(at, len(doc)))


def _candidates(rows: DataFrame, text: str, size: int, cells: int, bits, buckets: int) -> DataFrame:
    """Windows estimated repeated, packed by slice and bucket; those without keys are known repeated."""

    def run(batches):
        first, second, held = SpanHasher(0), SpanHasher(1), bits.value
        twice = lambda cell: held[cell >> np.uint64(3)] >> (7 - (cell & np.uint64(7)).astype(np.uint8)) & 1
        for batch in batches:
            for low, high in slices(batch.column(0), PART_BYTES):
                part = batch.slice(low, high - low)
                words = Words(*flat_text(part.column(0)))
                if len(words.start) < size:
                    continue
                row = words.row_of_word()
                hashes = first(words.data, words.start, words.end)
                anchor, whole, _ = _anchors(hashes, row, size)
                start = np.flatnonzero(whole)
                for cell in _cells(anchor, cells):
                    start = start[twice(cell[start]) > 0]
                if not len(start):
                    continue
                one = window_hashes(hashes, size)[start]
                two = window_hashes(second(words.data, words.start, words.end), size, 1)[start]
                order = np.lexsort((two, one))
                same = (one[order][1:] == one[order][:-1]) & (two[order][1:] == two[order][:-1])
                sent, known = np.ones(len(start), bool), np.zeros(len(start), bool)
                sent[order[1:][same]] = False
                known[order[1:][same]] = known[order[:-1][same]] = True
                ids = np.stack([part.column(i).to_numpy() for i in (1, 2)], axis=1)
                doc, place = row[start], (start - words.first[row[start]]).astype(np.uint32)
                keys = np.stack([one, two], axis=1)
                bucket = (one >> np.uint64(33)).astype(np.int64) % buckets
                out = []

                def add(number, chosen, with_keys):
                    at, counts = _by_document(doc[chosen])
                    out.append((number, keys[chosen].tobytes() if with_keys else None,
                                ids[doc[chosen][at]].tobytes(), counts.astype(np.uint32).tobytes(),
                                place[chosen].tobytes()))

                rest = np.flatnonzero(sent)
                rest = rest[np.argsort(bucket[rest], kind="stable")]
                edges = np.flatnonzero(np.diff(bucket[rest], prepend=-1, append=-1))
                for a, b in zip(edges, edges[1:]):
                    add(int(bucket[rest[a]]), rest[a:b], True)
                if known.any():
                    add(int(bucket[0]), np.flatnonzero(known), False)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (
                    pa.int32(), pa.binary(), pa.binary(), pa.binary(), pa.binary()))], names=_ENTRIES.names)

    return rows.select(text, "doc_hash", "id_hash").mapInArrow(run, _ENTRIES)


def _repeated_starts(candidates: DataFrame, buckets: int, groups: int) -> DataFrame:
    """Starts of windows whose sequence occurs twice or more; a bucket at a time, packed by group."""

    def flags(docs, counts, starts, chosen=slice(None)):
        doc, starts = np.repeat(np.arange(len(counts)), counts)[chosen], starts[chosen]
        group = (docs[:, 0] % groups)[doc]
        order = np.argsort(group, kind="stable")
        doc, group, starts = doc[order], group[order], starts[order]
        cut = np.flatnonzero(np.diff(group, prepend=-1, append=-1))
        out = []
        for a, b in zip(cut, cut[1:]):
            at, sizes = _by_document(doc[a:b])
            out.append((int(group[a]), docs[doc[a:b][at]].tobytes(), sizes.astype(np.uint32).tobytes(),
                        starts[a:b].tobytes()))
        columns = zip(*out) if out else [[]] * 4
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.binary(), pa.binary(), pa.binary()))],
            names=["group", "docs", "counts", "starts"])

    def arrays(held):
        return (np.frombuffer(b"".join(x[1] for x in held), np.int64).reshape(-1, 2),
                np.frombuffer(b"".join(x[2] for x in held), np.uint32),
                np.frombuffer(b"".join(x[3] for x in held), np.uint32))

    def repeated(held):
        keys = np.frombuffer(b"".join(x[0] for x in held), np.uint64).reshape(-1, 2)
        order = np.lexsort((keys[:, 1], keys[:, 0]))
        ranked = keys[order]
        same = (ranked[1:] == ranked[:-1]).all(axis=1)
        found = np.zeros(len(keys), bool)
        found[order[1:][same]] = found[order[:-1][same]] = True
        return flags(*arrays(held), found)

    def run(batches):
        held, current = [], None
        for batch in batches:
            for number, *entry in zip(*[c.to_pylist() for c in batch.columns]):
                if entry[0] is None:
                    yield flags(*arrays([entry]))
                    continue
                if number != current and held:
                    yield repeated(held)
                    held = []
                current = number
                held.append(entry)
        if held:
            yield repeated(held)

    return candidates.repartition(buckets, "bucket").sortWithinPartitions("bucket").mapInArrow(run, _STARTS)


def _without_starts(docs: DataFrame, starts: DataFrame, text: str, size: int) -> DataFrame:
    """Take the windows at ``starts`` out of the documents of each group."""
    fields = [T.StructField("kept_text", T.StringType()), T.StructField("n_words", T.LongType()),
              T.StructField("n_removed", T.LongType())]
    passed = without(docs, ["kept_text", "n_words", "n_removed", "_doc_hash", "_id_hash", "_group"])
    schema = T.StructType([docs.schema[c] for c in passed] + fields)

    def finish(part: pa.Table, found: pa.Table) -> pa.Table:
        part = part.combine_chunks()
        column = part.column(text)
        words = Words(*flat_text(pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.string())))
        places = {}
        for i, key in enumerate(zip(part.column("_doc_hash").to_pylist(), part.column("_id_hash").to_pylist())):
            places.setdefault(key, []).append(words.first[i])
        begun = np.zeros(len(words.start) + 1, np.int64)
        for keys, counts, at in zip(*[found.column(c).to_pylist() for c in ("docs", "counts", "starts")]):
            at = np.frombuffer(at, np.uint32)
            cut = np.concatenate([[0], np.cumsum(np.frombuffer(counts, np.uint32), dtype=np.int64)])
            for key, a, b in zip(np.frombuffer(keys, np.int64).reshape(-1, 2).tolist(), cut, cut[1:]):
                for first in places.get(tuple(key), ()):
                    begun[first + at[a:b]] = 1
        windows = np.cumsum(begun[:-1])
        gone = windows.copy()
        gone[size:] -= windows[:-size]
        gone = gone > 0
        removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[words.first])
        return pa.Table.from_arrays(
            [part.column(c) for c in passed]
            + [join_spans(words, ~gone), pa.array(words.counts, pa.int64()), pa.array(removed, pa.int64())],
            names=[*passed, *[f.name for f in fields]])

    return docs.groupBy("_group").cogroup(starts.groupBy("group")).applyInArrow(finish, schema)


def remove_repeated_passages(docs: DataFrame, *, id: str = "doc_id", text: str = "text",
                             size: int = WINDOW, cells: int | None = None) -> DataFrame:
    """``docs`` with ``kept_text``, ``n_words`` and ``n_removed``.

    ``kept_text`` holds the words outside repeated windows, joined by one space.
    A null or blank text has no words and an empty ``kept_text``; a text shorter
    than a window keeps all its words. Rows that repeat whole count as copies of
    each other, and so do rows that share an id: each row is judged by its own
    text. Columns of ``docs`` named like a result are replaced.

    ``cells`` is the width of the sketch, a power of two. By default it follows
    the amount of text, up to ``MOST_CELLS`` (64 MB of bits).
    """
    spark = docs.sparkSession
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    if cells is None:
        cells = min(MOST_CELLS, max(SEGMENT, 1 << (total // 16).bit_length()))
    parallel = spark.sparkContext.defaultParallelism
    buckets = max(parallel, -(-total // (6 * BUCKET_WINDOWS)))
    groups = max(parallel, -(-total // GROUP_BYTES))
    bits = spark.sparkContext.broadcast(repeated_anchor_bits(docs, text, size, cells))
    keyed = docs.withColumns({"_doc_hash": F.xxhash64(id, text), "_id_hash": F.xxhash64(id)})
    rows = keyed.select(text, F.col("_doc_hash").alias("doc_hash"), F.col("_id_hash").alias("id_hash"))
    starts = _repeated_starts(_candidates(rows, text, size, cells, bits, buckets), buckets, groups)
    return _without_starts(keyed.withColumn("_group", F.pmod("_doc_hash", F.lit(groups))), starts, text, size)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts and a digest of what is left of each document without its repeated passages."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet")).select("doc_id", "text")
    return remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.encode("kept_text", "UTF-8"), 256).alias("kept_sha256"))


# Executors need not have this package installed: tasks carry this module's code.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

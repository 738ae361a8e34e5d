"""Group documents whose SimHash fingerprints differ in a few bits.

A fingerprint is cut into more blocks than bits may differ, so a close pair
agrees on some blocks whole. Fingerprints, each once however many documents
share it, are dealt out by every choice of that many blocks and compared only
with those that agree there. A frequent block value is cut into chunks, and any
two chunks meet in a task of their own. Tasks send the links of a spanning
forest instead of all close pairs.
"""

from __future__ import annotations

import os
import sys
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verdant.llm.components import connected_components
from verdant.llm.staging import written
from verdant.llm.texts import Words, flat_text, join_spans, map_text, set_aside, without

SHINGLE_WORDS = 4
MOST_BITS = 4
CHUNK = 1024


def _fingerprints(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """For each row's hashes, the bits that are set in over half of them."""
    out = np.zeros((len(rows) - 1, 8), np.uint8)
    full = np.flatnonzero(np.diff(rows))
    if len(full):
        bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        counts = np.add.reduceat(bits, rows[full], axis=0, dtype=np.int32)
        out[full] = np.packbits(2 * counts > np.diff(rows)[full, None], axis=1)
    return out.reshape(-1).view(">u8").astype(np.uint64)


def add_fingerprints(docs: DataFrame, *, text: str = "text", shingle: int = SHINGLE_WORDS,
                     drop: tuple[str, ...] = ()) -> DataFrame:
    """``docs`` with ``fingerprint``, a 64-bit SimHash over runs of ``shingle`` words in lower case.

    Only A to Z are lower-cased. Fewer words count as one run; a text without
    words, or null, has the fingerprint 0. Repeated runs count each time.
    """

    def start():
        hashed = xxhash.xxh64_intdigest

        def work(part):
            data, rows = flat_text(part.column(text))
            lowered = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
            raw = Words(lowered, rows)
            words = Words(*flat_text(join_spans(raw, np.ones(len(raw.start), bool))))
            runs = np.where(words.counts, np.maximum(words.counts - shingle + 1, 1), 0)
            at = np.concatenate([[0], np.cumsum(runs)])
            first = np.arange(at[-1]) + np.repeat(words.first[:-1] - at[:-1], runs)
            last = np.minimum(first + shingle, np.repeat(words.first[1:], runs)) - 1
            line = words.data.tobytes()
            hashes = np.fromiter((hashed(line[a:b], 42) for a, b in zip(
                words.start[first].tolist(), words.end[last].tolist())), np.uint64, len(first))
            return [pa.array(_fingerprints(hashes, at).view(np.int64), pa.int64())]

        return work

    return map_text(docs, text, [T.StructField("fingerprint", T.LongType())], start, drop=drop)


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _block_masks(n: int, most_bits: int) -> list[int]:
    """Bits on which a close pair may agree whole; longer for more fingerprints, so that few agree by chance."""
    blocks = most_bits + 2
    while blocks < 2 * most_bits and n > 4 << (64 * (blocks - most_bits) // blocks):
        blocks += 1
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    block = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    return [_signed(sum(chosen)) for chosen in combinations(block, blocks - most_bits)]


def _forest(prints: np.ndarray, most_bits: int) -> list[tuple[int, int]]:
    """Links that connect what close pairs connect, at most one for each fingerprint."""
    if len(prints) == 2:
        a, b = prints.tolist()
        return [(a, b)] if ((a ^ b) & (1 << 64) - 1).bit_count() <= most_bits else []
    out, left = [], prints
    while len(left) > 1:
        reached, left = left[:1], left[1:]
        while len(reached) and len(left):
            near = np.bitwise_count((left[:, None] ^ reached[None, :]).view(np.uint64)) <= most_bits
            hit = near.any(axis=1)
            out += zip(left[hit].tolist(), reached[near[hit].argmax(axis=1)].tolist())
            reached, left = left[hit], left[~hit]
    return out


def close_links(prints: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Links (``a``, ``b``) that connect every two of the distinct ``fingerprint`` values that are close."""
    masks = _block_masks(prints.count(), most_bits)
    keys = F.array(*[F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
                     for i, m in enumerate(masks)])
    dealt = prints.select("fingerprint", F.explode(keys).alias("key")).select("fingerprint", "key.*")
    shared = (dealt.groupBy("mask", "bits").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
              .select("mask", "bits", F.ceil(F.col("n") / CHUNK).cast("int").alias("chunks")))
    chunk = F.pmod(F.xxhash64("fingerprint"), F.col("chunks")).cast("int")
    cells = (dealt.join(shared, ["mask", "bits"]).withColumn("chunk", chunk)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
             .groupBy("mask", "bits", F.least("chunk", "other").alias("low"), F.greatest("chunk", "other").alias("high"))
             .agg(F.collect_list("fingerprint").alias("prints")).where(F.size("prints") > 1))

    def run(batches):
        for batch in batches:
            lists = batch.column(0)
            values, at = lists.flatten().to_numpy(), np.concatenate([[0], np.cumsum(lists.value_lengths())])
            links = [x for a, b in zip(at, at[1:]) for x in _forest(values[a:b], most_bits)]
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)],
                                             names=["a", "b"])

    return cells.select("prints").mapInArrow(run, "a long, b long")


def group_fingerprints(prints: DataFrame, *, id: str = "doc_id", most_bits: int = MOST_BITS) -> DataFrame:
    """``prints`` with ``component_id``: the smallest id reachable over links between close fingerprints.

    Equal fingerprints link too, that of blank texts included. Ids may repeat; a
    null id counts only where a component has no other. An input column named
    ``component_id`` is replaced.
    """
    aside, back = set_aside(prints, without(prints, ["component_id"]))
    distinct = written(prints.groupBy("fingerprint").agg(F.min(id).alias("least_id")), "fingerprints")
    roots = connected_components(close_links(distinct, most_bits))
    rooted = (distinct.join(roots, distinct.fingerprint == roots.node, "left")
              .select("fingerprint", "least_id", F.coalesce("root", "fingerprint").alias("root")))
    least = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    known = rooted.join(least, "root").select(F.col("fingerprint").alias("_print"), "component_id")
    return (prints.select(*aside, F.col("fingerprint").alias("_own")).join(known, F.col("_own") == F.col("_print"))
            .select(*back, "component_id"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint and the smallest id of its group of near copies."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet")).select("doc_id", "text")
    prints = written(add_fingerprints(docs, drop=("text",)), "document-fingerprints")
    return group_fingerprints(prints).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


# Executors need not have this package installed: tasks carry this module's code.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

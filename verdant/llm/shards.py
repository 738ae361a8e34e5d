"""Divide a table of documents into shards of near equal size by a histogram sort.

Documents are ordered by a hash of their text, then of their id, so equal texts
lie side by side. Splitters between shards start as ranges of that order. Each
round counts the exact bytes below the candidate boundaries inside every open
range and narrows it, until a boundary is close enough to its target. Only then
do the rows move, once. A group of equal texts is cut only where no other place
is close enough, so one text that fills a third of the table still spreads.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verdant.llm.staging import written
from verdant.llm.texts import set_aside, without

SHARDS = 24
STEP_BITS = 12  # each round splits an open range into 2 ** 12
BLOCK_ROWS = 20_000
ROW_BYTES = 8


def _text_place(text: str) -> Column:
    return F.xxhash64(text)


def _id_place(id: str) -> Column:
    return F.xxhash64(id)


def _search(places: DataFrame, total: int, shards: int, tolerance: float) -> list[tuple[int, int | None]]:
    """For each boundary, the first (text place, id place) above it; no id place: the whole text is above."""
    slack = tolerance * total / shards
    targets = [total * i / shards for i in range(1, shards)]
    found: list[tuple[int, int | None]] = []
    # An open range: (text place, if it is fixed; leading bits; how many; bytes below) -> its targets.
    ranges = {(None, 0, 0, 0): targets}
    while ranges:
        narrower: dict[tuple, list[float]] = {}
        for text in {key[0] for key in ranges}:
            own = {key[1]: key for key in ranges if key[0] == text}
            bits = next(key[2] for key in own.values())
            place = "text_place" if text is None else "id_place"
            rows = places if text is None else places.where(F.col("text_place") == text)
            if bits:
                rows = rows.where(F.shiftright(place, 64 - bits).isin(list(own)))
            more = min(STEP_BITS, 64 - bits)
            counted = (rows.groupBy(F.shiftright(place, 64 - bits - more).alias("lead") if bits + more < 64
                                    else F.col(place).alias("lead"))
                       .agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows")).collect())
            parts: dict[int, list] = {}
            for part in sorted(counted, key=lambda r: r.lead):
                parts.setdefault(part.lead >> more if bits else 0, []).append(part)
            for lead, key in own.items():
                below = key[3]
                waiting = list(ranges[key])
                for part in parts.get(lead, []):
                    start = part.lead << (64 - bits - more)
                    after = (part.lead + 1) << (64 - bits - more)
                    while waiting and waiting[0] <= below + part.bytes:
                        target = waiting.pop(0)
                        early = target - below <= below + part.bytes - target
                        off = min(target - below, below + part.bytes - target)
                        last = bits + more == 64
                        if off <= slack or part.rows == 1 or last and text is not None:
                            at = start if early else after
                            found.append((at, None) if text is None else (text, at))
                        elif last:
                            narrower.setdefault((part.lead, 0, 0, below), []).append(target)
                        else:
                            narrower.setdefault((text, part.lead, bits + more, below), []).append(target)
                    below += part.bytes
        ranges = narrower
    return sorted(found, key=lambda x: (x[0], -(1 << 63) if x[1] is None else x[1]))


def _shard(splitters: list[tuple[int, int | None]]) -> Column:
    """How many splitters lie at or below a row's place."""
    shard = F.lit(0)
    for text, id in splitters:
        if text >= 1 << 63:
            continue  # above every row
        above = F.col("text_place") >= text
        if id is not None:
            same = F.lit(False) if id >= 1 << 63 else F.col("id_place") >= id
            above = (F.col("text_place") > text) | (F.col("text_place") == text) & same
        shard = shard + above.cast("int")
    return shard


def shard_by_bytes(docs: DataFrame, shards: int = SHARDS, *, id: str = "doc_id", text: str = "text",
                   tolerance: float = 0.02) -> DataFrame:
    """``docs`` with ``size`` (bytes), ``shard`` from 0 and ``slot``, its gapless place in the shard from 0.

    A boundary lies within ``tolerance`` of a shard's size from its target, or
    as close as whole rows allow. A null text has no bytes of its own. Rows that
    repeat whole share a place, so they stay together. With fewer rows than
    shards some shards are empty. Columns named like a result are replaced.
    """
    aside, back = set_aside(docs, without(docs, ["size", "shard", "slot"]))
    sized = docs.select(*aside, _text_place(text).alias("text_place"),
                        _id_place(id).alias("id_place"),
                        (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_BYTES).cast("long").alias("size"))
    places = written(sized.select("text_place", "id_place", "size"), "shard-places")
    rows, total = places.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    shard = _shard(_search(places, total, shards, tolerance) if total else [])
    block = F.pmod(F.col("text_place").bitwiseXOR(F.col("id_place")), F.lit(1 + rows // (shards * BLOCK_ROWS)))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (places.groupBy(shard.alias("shard"), block.alias("block")).agg(F.count(F.lit(1)).alias("n"))
               .select("shard", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")))
    inside = Window.partitionBy("shard", "block").orderBy("text_place", "id_place")
    return (sized.withColumns({"shard": shard, "block": block})
            .withColumn("place", F.row_number().over(inside))
            .join(offsets, ["shard", "block"])
            .select(*back, "size", "shard", (F.col("offset") + F.col("place") - 1).alias("slot")))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document, with its size and a checksum of its text."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet")).select("doc_id", "text")
    checked = docs.withColumn("text_crc32", F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")))
    return shard_by_bytes(checked).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))

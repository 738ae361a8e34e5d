"""Row numbering and top-k that stay balanced when one key holds much of the data.

``row_number() OVER (PARTITION BY k ORDER BY o)`` sends every row of a key to
one task. ``row_number_by`` splits each key into ordered blocks given by
expressions that never decrease along ``o`` (say, a coarse prefix of the
ordering such as ``id div 65536``). Rows are numbered inside each (key, block)
in one hash-partitioned window, each block's offset is the number of rows of
its key in earlier blocks (a small aggregate with one row per block), and one
join adds the offset. Every step depends only on row values, so re-running a
lost task reproduces exactly the same numbers.

``written_in_order`` needs no such expressions: Spark cuts the table at
quantiles of its own values, each task writes its part in order, and a row's
position is its line in the written file plus the lines of the files before.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verdant.workspace import run_folder


def written_in_order(df: DataFrame, order_by: Sequence[Column], *, name: str = "position") -> DataFrame:
    """``df`` with ``name``, each row's 0-based position in ``order_by`` order, scanned from a new shared folder.

    Rows tied on every ordering column are placed arbitrarily, but keep their
    place from then on. A column called ``name`` is replaced.
    """
    rows = df.drop(name)
    path = run_folder(df.sparkSession, "ordered")
    rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by).write.parquet(path)
    stored = df.sparkSession.read.schema(rows.schema).parquet(path)
    lines = stored.select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_line"))
    part = lambda i: F.regexp_extract("_file", r"^part-(\d+)-.*-c(\d+)", i).cast("long")
    earlier = Window.orderBy(part(1), part(2)).rowsBetween(Window.unboundedPreceding, -1)  # a row for each file
    starts = lines.groupBy("_file").agg(F.count(F.lit(1)).alias("_lines")).select(
        F.col("_file").alias("_of"), F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_start"))
    return (lines.join(F.broadcast(starts), F.col("_file") == F.col("_of"))
            .select(*rows.columns, (F.col("_start") + F.col("_line")).alias(name)))


def numbered_within(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column], *,
                    name: str = "row_number") -> DataFrame:
    """``df`` with ``name``: the 1-based row number within ``partition_by`` in ``order_by`` order.

    Null keys form one partition, as in SQL. However many rows share a key, they
    are ordered by as many tasks as their number asks for.
    """
    keys = list(partition_by)
    placed = written_in_order(df, [*[F.col(k).asc_nulls_first() for k in keys], *order_by], name="_position")
    firsts = placed.groupBy(*[F.col(k).alias(f"_of_{k}") for k in keys]).agg(F.min("_position").alias("_first"))
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_of_{k}"))
    number = (F.col("_position") - F.col("_first") + 1).cast("long")
    return placed.join(firsts, same).select(*df.drop(name).columns, number.alias(name))


def row_number_by(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column], *,
                  blocks: Sequence[Column] = (), name: str = "row_number") -> DataFrame:
    """Add ``name``: the 1-based row number within ``partition_by`` in ``order_by`` order.

    ``blocks`` are expressions, ascending with nulls first, that never decrease
    along ``order_by``; each (key, block) is numbered by one task, so a key is
    spread over as many tasks as it has blocks. Null keys form one partition,
    as in SQL. Rows tied on every ordering column are numbered arbitrarily, as
    in SQL; make ``order_by`` unique for a fixed result.
    """
    keys = list(partition_by)
    bcols = [f"_blk{i}" for i in range(len(blocks))]
    if not bcols:
        numbered = df.withColumn("_local", F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by)))
        return numbered.withColumnRenamed("_local", name).select(*df.columns, F.col(name).cast("long"))

    # One struct names a row's key and block: structs are equal where their nulls are, so a plain join
    # on it finds null keys too and takes the rows where the window has left them.
    data = df.withColumn("_block", F.struct(*keys, *[b.alias(c) for c, b in zip(bcols, blocks)]))
    held = {k: F.col("_block")[k].alias(k) for k in keys}
    numbered = data.withColumn("_local", F.row_number().over(Window.partitionBy("_block").orderBy(*order_by))).drop(*keys)

    sizes = data.groupBy("_block").agg(F.count(F.lit(1)).alias("_size"))
    earlier = (Window.partitionBy(*[F.col("_block")[k] for k in keys])
               .orderBy(*[F.col("_block")[c].asc_nulls_first() for c in bcols])
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select(F.col("_block").alias("_of"), F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset"))
    joined = numbered.join(offsets, F.col("_block") == F.col("_of"))
    return joined.select(*[held.get(c, c) for c in df.columns], (F.col("_local") + F.col("_offset")).cast("long").alias(name))


def top_k_per_group(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column],
                    k: int, *, name: str = "row_number") -> DataFrame:
    """The first ``k`` rows of every group, numbered.

    The rank filter lets Spark cut each group to ``k`` rows inside every task
    before the shuffle, so a hot group ships only ``k`` rows per task.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)


def first_k(df: DataFrame, order_by: Sequence[Column], k: int, *, position: str | None = None) -> DataFrame:
    """The first ``k`` rows in ``order_by`` order, optionally numbered 1..k.

    Spark runs this as a per-task top-k followed by a merge of at most ``k``
    rows per task; the numbering window only ever sees those ``k`` rows.
    """
    top = df.orderBy(*order_by).limit(k)
    if position is None:
        return top
    return top.withColumn(position, F.row_number().over(Window.orderBy(*order_by)).cast("int"))

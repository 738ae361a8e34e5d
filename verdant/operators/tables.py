"""Catalog tables: namespaces, replace, append and partition-wise overwrite.

Tables live in namespaces whose location the caller gives, so a job's output
lands in shared storage rather than a driver-local warehouse folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from verdant.workspace import quote_ident


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ensure_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    """Create ``namespace`` (at ``location`` when given) unless it exists."""
    sql = f"CREATE NAMESPACE IF NOT EXISTS {quote_ident(namespace)}"
    if location:
        sql += f" LOCATION {_literal(location)}"
    spark.sql(sql)


def table_exists(spark: SparkSession, table: str) -> bool:
    quote_ident(table)
    return spark.catalog.tableExists(table)


def replace_table(df: DataFrame, table: str, *, partition_by: Sequence[str] = ()) -> None:
    """Replace ``table`` with the rows of ``df``, schema included."""
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(quote_ident(table).replace("`", ""))


def create_if_missing(df: DataFrame, table: str, *, partition_by: Sequence[str] = ()) -> bool:
    """Create an empty ``table`` with ``df``'s schema when absent; True if it was created."""
    spark = df.sparkSession
    if table_exists(spark, table):
        return False
    replace_table(df.limit(0), table, partition_by=partition_by)
    return True


def append_rows(df: DataFrame, table: str) -> None:
    """Append ``df`` to an existing table, matching columns by name; nothing is rewritten."""
    spark = df.sparkSession
    target = spark.table(table).columns
    df.select(*target).write.insertInto(table, overwrite=False)


def overwrite_partitions(df: DataFrame, table: str) -> None:
    """Replace, in one write, those partitions of ``table`` that ``df`` has rows for; others stay.

    New files are moved into place together when the write ends. The overwrite
    mode is set in a session of its own, so that the caller's keeps its settings.
    """
    view = f"_verdant_src_{uuid.uuid4().hex[:12]}"
    df.select(*df.sparkSession.table(table).columns).createGlobalTempView(view)
    session = df.sparkSession.newSession()
    session.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    shared = session.conf.get("spark.sql.globalTempDatabase")
    try:
        session.table(f"{shared}.{view}").write.insertInto(table, overwrite=True)
    finally:
        session.catalog.dropGlobalTempView(view)
    df.sparkSession.catalog.refreshTable(table)


def drop_partitions(spark: SparkSession, table: str, specs: Sequence[dict]) -> None:
    """Drop the listed partitions of ``table`` (missing ones are ignored)."""
    for spec in specs:
        parts = ", ".join(f"{quote_ident(k)} = {int(v)}" for k, v in spec.items())
        spark.sql(f"ALTER TABLE {quote_ident(table)} DROP IF EXISTS PARTITION ({parts})")


def write_parquet(df: DataFrame, path: str, *, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to a new Parquet folder and return a scan of what was written."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    reader = df.sparkSession.read
    if partition_by:  # a partitioned write without rows leaves no file to take the schema from
        reader = reader.schema(df.schema)
    return reader.parquet(path)

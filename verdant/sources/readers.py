"""Scans of Parquet tables, headed CSV files and monthly file drops.

All readers apply a declared schema, so column types never depend on what a
file happens to contain and nothing is inferred from a sample of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verdant.sources import schemas


def table_path(data_dir: str, table: str) -> str:
    """Location of one raw table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Scan a Parquet table with a declared schema (columns pruned, filters pushed)."""
    return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Scan one raw table of a data folder with its declared schema."""
    return read_parquet(spark, table_path(data_dir, table), schemas.BY_TABLE[table])


def read_csv(spark: SparkSession, path: str, schema: T.StructType, *,
             strict: bool = True) -> DataFrame:
    """Read headed CSV files by column position with a declared schema.

    ``strict`` fails the whole read on any malformed line instead of silently
    nulling it, which is what an all-or-nothing load wants.
    """
    return (spark.read.schema(schema)
            .option("header", True)
            .option("mode", "FAILFAST" if strict else "PERMISSIVE")
            .option("enforceSchema", True)
            .csv(path))


def read_file_drop(spark: SparkSession, paths: list[str], schema: T.StructType) -> DataFrame:
    """Read a set of delivered files, keeping each line's file name and 0-based position.

    The position comes from the Parquet reader's ``_metadata.row_index``, so it
    is the line's place in its file however the scan is split into tasks.
    """
    df = spark.read.schema(schema).parquet(*paths)
    return (df.withColumn("file_name", F.col("_metadata.file_name"))
              .withColumn("file_row", F.col("_metadata.row_index")))

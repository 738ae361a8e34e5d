"""Streaming file sources with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def file_stream(spark: SparkSession, folder: str, schema: T.StructType, *,
                pattern: str = "*.parquet", files_per_batch: int | None = None) -> DataFrame:
    """Parquet files arriving in ``folder`` whose names match ``pattern``, oldest first."""
    reader = (spark.readStream.schema(schema).option("pathGlobFilter", pattern)
              .option("latestFirst", False))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def table_files(spark: SparkSession, path: str) -> dict[str, str]:
    """``folder`` and ``pattern`` that stream the table at ``path``, be it one file or a folder of part files."""
    folder, _, name = path.rstrip("/").rpartition("/")
    first = spark.read.format("binaryFile").load(path).select("path").first()
    if first and first.path.endswith(f"/{name}"):
        return {"folder": folder, "pattern": name}
    return {"folder": path, "pattern": "*.parquet"}

"""Intermediate tables of a job, in the shared folder that the session names."""

from __future__ import annotations

from pyspark.sql import DataFrame

from verdant.workspace import run_folder


def written(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` to a new shared folder and scan it from there.

    This cuts the lineage: a lost executor costs its own tasks only, and what
    was computed with random or costly steps is never computed again.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)

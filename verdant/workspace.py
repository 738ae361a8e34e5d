"""Where jobs keep the tables, quarantines, models and stream checkpoints they write.

Jobs never invent a machine-local folder: the root is the shared folder the
cluster names in ``spark.checkpoint.dir``. Each run takes a fresh sub-folder so
that concurrent or repeated runs never touch one another's output.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession

_IDENT = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; raises when it is unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:  # sessions without a SparkContext, such as Spark Connect
            root = None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` below the shared root."""
    return f"{shared_root(spark)}/verdant/{job}-{uuid.uuid4().hex[:12]}"


def unique_name(prefix: str) -> str:
    """A catalog-safe identifier that no other run uses."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def quote_ident(name: str) -> str:
    """Back-quote a one- or two-part identifier after checking each part."""
    parts = name.split(".")
    if not 1 <= len(parts) <= 2 or not all(_IDENT.match(p) for p in parts):
        raise ValueError(f"not a plain identifier: {name!r}")
    return ".".join(f"`{p}`" for p in parts)


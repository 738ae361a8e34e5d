"""Seeded, partition-independent train/test assignment.

A row is a test row when the first 8 hex digits of the MD5 digest of
``'<seed>:<key>'``, read as an unsigned 32-bit integer, fall below
``share * 2**32``. The outcome depends on nothing but the key, so it is the same
however the data is partitioned, ordered or re-read.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 78239
TEST_SHARE = 0.3


def split_hash(key: Column, seed: int = SEED) -> Column:
    """The 32-bit hash the split compares, as a bigint."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def is_test(key: Column, seed: int = SEED, share: float = TEST_SHARE) -> Column:
    return split_hash(key, seed) < F.lit(share * 2 ** 32)

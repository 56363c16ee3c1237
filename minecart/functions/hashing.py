"""Repeatable hash buckets.

Folds and samples come from the first eight hex digits of an MD5 digest read
as an unsigned integer.  The value depends only on the key text, never on
partitioning, row order or a random seed stream, and any SQL engine with MD5
can recompute it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def md5_prefix(text: Column) -> Column:
    """First 8 hex digits of MD5(text) as an unsigned 32-bit value (bigint)."""
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def seeded_hash(key: str | Column, seed: int = DEFAULT_SEED) -> Column:
    """md5_prefix of '<seed>:<key in decimal>'."""
    k = F.col(key) if isinstance(key, str) else key
    return md5_prefix(F.concat(F.lit(f"{seed}:"), k.cast("string")))


def hash_bucket(key: str | Column, n: int, seed: int = DEFAULT_SEED) -> Column:
    """Bucket 0..n-1 of a key, stable across runs and partitionings."""
    return F.pmod(seeded_hash(key, seed), F.lit(n)).cast("int")

"""Seeded, partition-independent hashes for reproducible splits.

A row's bucket depends only on the seed and its key, so reruns, partition
counts and row order never move a row between splits.  The hash is the
first hex digits of ``md5('<seed>:<key>')``, which any SQL engine with md5
can recompute.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Number of equally likely buckets a key falls into.
BUCKETS = 10000
#: Bits of the sort key that ``seeded_order`` gives.
HASH_BITS = 60


def _key(seed: int, key) -> Column:
    key_col = F.col(key) if isinstance(key, str) else key
    return F.md5(F.concat(F.lit(f"{seed}:"), key_col.cast("string")))


def seeded_bucket(seed: int, key) -> Column:
    """A bucket in ``[0, BUCKETS)`` from the first 8 hex digits of the hash."""
    digits = F.substring(_key(seed, key), 1, 8)
    return (F.conv(digits, 16, 10).cast("bigint") % F.lit(BUCKETS)).cast("int")


def seeded_order(seed: int, key) -> Column:
    """A 60-bit sort key from the first 15 hex digits of the hash."""
    digits = F.substring(_key(seed, key), 1, 15)
    return F.conv(digits, 16, 10).cast("bigint")


def seeded_uniform(seed: int, *keys) -> Column:
    """A reproducible pseudo-random number in [0, 1) per combination of ``keys``."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    return (F.pmod(F.xxhash64(F.lit(seed), *cols), F.lit(1 << 30)) / F.lit(float(1 << 30))).cast("double")

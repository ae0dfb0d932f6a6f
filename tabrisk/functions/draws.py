"""Deterministic pseudo-random values derived from row keys.

``rand(seed)`` depends on partitioning and row order, so a task retry or a cluster resize can change
its output. A seeded hash of the key is reproducible across runs and clusters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 42


def draw(salt: str, seed: int, *keys: Column | str) -> Column:
    """Hash the keys to a uniformly distributed 64-bit integer, independent across salts and seeds.

    The hash permutes the 64-bit integers, so distinct values of one bigint key never collide.
    """
    return F.xxhash64(F.lit(f"{salt}:{seed}"), *keys)


def hash_uniform(salt: str, seed: int, *keys: Column | str) -> Column:
    """Hash the keys to a uniformly distributed double in [0, 1)."""
    return F.shiftrightunsigned(draw(salt, seed, *keys), 11) / float(1 << 53)


def hash_bucket(num_buckets: Column | int, salt: str, *keys: Column | str) -> Column:
    """Hash the keys to a uniformly distributed bucket in [0, ``num_buckets``) for sharding rows."""
    return F.pmod(draw(salt, 0, *keys), F.lit(num_buckets)).cast("int")

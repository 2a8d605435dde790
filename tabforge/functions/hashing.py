"""Seeded hash buckets for splits that do not depend on layout."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BUCKET_SPACE = 2 ** 32


def seeded_bucket(key: str | Column, seed: int) -> Column:
    """First 8 hex digits of MD5('<seed>:<key>') as an unsigned 32-bit integer.

    The key must be non-null; rows sharing a key share the bucket.  The value
    depends only on the key and the seed, never on partitioning or row order.
    """
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def bucket_bound(weight: float) -> int:
    """Bucket threshold for a cumulative weight: floor(weight * 2^32)."""
    return int(weight * BUCKET_SPACE)


def seeded_part(key: str | Column, seed: int, train_weight: float) -> Column:
    """'train' when the seeded bucket is below the weight's bound, else 'test'."""
    return F.when(seeded_bucket(key, seed) < F.lit(bucket_bound(train_weight)),
                  F.lit("train")).otherwise(F.lit("test"))

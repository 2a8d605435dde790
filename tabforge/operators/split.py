"""Train/test splits that survive recomputation.

Both splits decide a row's part from a hash of its key, never from row order
or partitioning, so a task recomputed after a lost executor puts every row
on the same side, and rows sharing a key share a part.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabforge.functions.hashing import BUCKET_SPACE, seeded_bucket


def _part(position: Column, weights: list[float], names: list[str]) -> Column:
    if len(weights) != len(names):
        raise ValueError("one name per weight")
    total = float(sum(weights))
    expr = None
    cumulative = 0.0
    for w, name in zip(weights[:-1], names[:-1]):
        cumulative += w / total
        bound = F.lit(int(cumulative * BUCKET_SPACE))
        expr = F.when(position < bound, name) if expr is None else expr.when(position < bound, name)
    return F.lit(names[-1]) if expr is None else expr.otherwise(F.lit(names[-1]))


def split_seeded(df: DataFrame, key: str, weights: list[float], seed: int,
                 names: list[str] | None = None) -> DataFrame:
    """Append ``bucket`` (seeded MD5 of the key) and ``part``: repeatable for
    the same key, weights and seed, in Spark or any SQL engine with MD5."""
    names = names or (["train", "test"] if len(weights) == 2 else [f"part{i}" for i in range(len(weights))])
    bucket = seeded_bucket(key, seed)
    return df.withColumn("bucket", bucket).withColumn("part", _part(F.col("bucket"), weights, names))


def split_random(df: DataFrame, key: str, weights: list[float],
                 names: list[str] | None = None) -> DataFrame:
    """Append ``part`` from a seed drawn for this run: parts differ between
    runs but are disjoint, cover every row, and hold about the weights."""
    names = names or (["train", "test"] if len(weights) == 2 else [f"part{i}" for i in range(len(weights))])
    seed = random.SystemRandom().randrange(1, 2 ** 31)
    position = F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(BUCKET_SPACE))
    return df.withColumn("part", _part(position, weights, names))

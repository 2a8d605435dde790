"""Column profiles and quantile sketches.

Each profile is one aggregation pass (partial aggregates per partition,
merged after a small shuffle) whose single wide row is then turned into one
row per column.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def per_column_stats(df: DataFrame, columns: list[str],
                     stats: dict[str, Callable[[str], Column]],
                     name_col: str = "column_name") -> DataFrame:
    """Compute ``stats[name](column)`` for every column in one pass and return
    one row per column with one field per statistic."""
    aggs = [fn(c).alias(f"{i}__{s}") for i, c in enumerate(columns) for s, fn in stats.items()]
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias(name_col),
                     *[F.col(f"{i}__{s}").alias(s) for s in stats]) for i, c in enumerate(columns)]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def approx_quantiles(df: DataFrame, columns: list[str], probabilities: list[float],
                     accuracy: int = 10000, name_col: str = "measure",
                     value_type: str = "bigint") -> DataFrame:
    """One row per column and probability, from Greenwald-Khanna sketches.

    A sketch is built per partition and merged, so memory stays bounded by
    ``accuracy`` whatever the row count; the rank error is at most n / accuracy.
    Nulls are ignored.
    """
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    wide = df.agg(*[F.percentile_approx(F.col(c), probs, accuracy).alias(f"q{i}")
                    for i, c in enumerate(columns)])
    rows = [F.struct(F.lit(c).alias(name_col), F.col(f"q{i}").alias("values"))
            for i, c in enumerate(columns)]
    return (wide.select(F.explode(F.array(*rows)).alias("r"))
            .select(F.col(f"r.{name_col}").alias(name_col),
                    F.arrays_zip(probs.alias("probability"), F.col("r.values").alias("value")).alias("z"))
            .select(name_col, F.explode("z").alias("p"))
            .select(name_col, F.col("p.probability").alias("probability"),
                    F.col("p.value").cast(value_type).alias("value")))

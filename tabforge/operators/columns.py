"""Column-level operators: projection, derived columns and safe casts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project(df: DataFrame, cols: list[str]) -> DataFrame:
    """Keep the named columns, in the given order."""
    return df.select(*cols)


def derive_column(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Append a column, or replace the one of the same name."""
    return df.withColumn(name, expr)


def cast_column(df: DataFrame, name: str, type_name: str) -> DataFrame:
    """Cast in place; text that does not fit the type becomes null instead of
    failing the job."""
    return df.withColumn(name, F.col(name).try_cast(type_name))

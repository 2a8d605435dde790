"""Delimited-file readers on Spark's CSV source.

Every reader states ``header`` explicitly, and a declared schema skips the
extra inference pass over the data.  Lines that do not fit the schema give
nulls (``PERMISSIVE`` mode); extra fields are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Declared schema of flower measurement files: an id, four measures, a class.
FLOWER_CSV_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("sepalLength", T.DoubleType()),
    T.StructField("sepalWidth", T.DoubleType()),
    T.StructField("petalLength", T.DoubleType()),
    T.StructField("petalWidth", T.DoubleType()),
    T.StructField("species", T.StringType()),
])


def csv_declared(spark: SparkSession, path: str, schema: T.StructType | str,
                 header: bool = True, sep: str = ",") -> DataFrame:
    """Read against a fixed schema; bad or missing fields become null."""
    return (spark.read.option("mode", "PERMISSIVE")
            .csv(path, schema=schema, header=header, sep=sep))


def csv_inferred(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Names from the header line, types inferred from the data."""
    return spark.read.csv(path, header=True, inferSchema=True, sep=sep)


def csv_headerless(spark: SparkSession, path: str, names: list[str] | None = None,
                   sep: str = ",") -> DataFrame:
    """No header: types inferred, columns named ``_c0, _c1, ...`` or by
    position from ``names`` (a wrong count raises)."""
    df = spark.read.csv(path, header=False, inferSchema=True, sep=sep)
    return rename_positional(df, names) if names else df


def csv_delimited(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """Header and inferred types with another delimiter; quoted fields may
    contain the delimiter."""
    return spark.read.csv(path, header=True, inferSchema=True, sep=sep, quote='"')


def rename_positional(df: DataFrame, names: list[str]) -> DataFrame:
    """Rename every column by position."""
    if len(names) != len(df.columns):
        raise ValueError(f"{len(names)} names given for {len(df.columns)} columns")
    return df.toDF(*names)

"""Readers for the typed Parquet tables the jobs start from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BANK_CONTACT_COLUMNS = [
    "contact_id", "client_id", "branch_id", "contacted_at", "loaded_at", "age", "job",
    "marital", "education", "in_default", "balance", "housing", "loan", "contact", "day",
    "month", "duration", "campaign", "pdays", "previous", "poutcome", "y", "call_notes",
]

FLOWER_MEASURES = ["sepal_length", "sepal_width", "petal_length", "petal_width"]

SPEND_FAMILIES = ["fresh", "milk", "grocery", "frozen", "detergents_paper", "delicassen"]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Read one table; naming the columns keeps the scan to those columns."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df


def bank_contacts(spark: SparkSession, tables_dir: str,
                  columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, tables_dir, "bank_contacts", columns)


def flower_samples(spark: SparkSession, tables_dir: str,
                   columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, tables_dir, "flower_samples", columns)


def wholesale_spend(spark: SparkSession, tables_dir: str,
                    columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, tables_dir, "wholesale_spend", columns)


def landing_lines(spark: SparkSession, tables_dir: str,
                  columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, tables_dir, "landing_lines", columns)

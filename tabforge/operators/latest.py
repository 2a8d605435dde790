"""Latest row per key, and one row per repeated delivery.

Deliveries arrive more than once: exact copies, and re-deliveries that
replace an earlier version.  Every job that reads "current" rows starts here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _desc(cols: list[str | Column]) -> list[Column]:
    return [(F.col(c) if isinstance(c, str) else c).desc_nulls_last() for c in cols]


def latest_per_key(df: DataFrame, keys: list[str], order_by: list[str | Column]) -> DataFrame:
    """Keep, per key, the row that sorts last by ``order_by``.

    Expressed as ``row_number() = 1`` over a window: Spark shuffles once on
    the key and, for this pattern, limits each group before the shuffle, so
    a key with many copies does not move them all.
    """
    w = Window.partitionBy(*keys).orderBy(*_desc(order_by))
    return (df.withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") == 1)
            .drop("_rank"))


def first_per_key(df: DataFrame, keys: list[str], order_by: list[str | Column]) -> DataFrame:
    """Keep, per key, the row that sorts first by ``order_by``."""
    w = Window.partitionBy(*keys).orderBy(
        *[(F.col(c) if isinstance(c, str) else c).asc_nulls_last() for c in order_by])
    return (df.withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") == 1)
            .drop("_rank"))


def current_contacts(contacts: DataFrame) -> DataFrame:
    """One row per ``contact_id``: the delivery with the greatest ``loaded_at``.

    Rows equal in ``contact_id`` and ``loaded_at`` are copies, so any of them
    may stand for the delivery.
    """
    return latest_per_key(contacts, ["contact_id"], ["loaded_at"])


def distinct_deliveries(contacts: DataFrame) -> DataFrame:
    """One row per distinct ``(contact_id, loaded_at)``."""
    return contacts.dropDuplicates(["contact_id", "loaded_at"])


def current_customers(spend: DataFrame) -> DataFrame:
    """One row per ``customer_id``: the row with the greatest ``reported_at``."""
    return latest_per_key(spend, ["customer_id"], ["reported_at"])


def distinct_samples(samples: DataFrame) -> DataFrame:
    """One row per ``sample_id``; rows sharing it are identical copies."""
    return samples.dropDuplicates(["sample_id"])

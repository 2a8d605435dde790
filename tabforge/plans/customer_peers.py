"""The wholesale customers most similar in spend to each customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabforge.operators.neighbours import nearest_neighbours
from tabforge.plans.wholesale import quarantined_incomplete
from tabforge.session import checkpointed
from tabforge.sources.tables import SPEND_FAMILIES

PEERS = 10


def customer_peers(customers: DataFrame, peers: int = PEERS) -> DataFrame:
    """Each customer's nearest others by their six spend figures, nearest first.

    Any number of customers may have equal figures, such as all zeros.  The first of them by
    number are enough as peers for everybody, so only those are searched; the others take them
    as peers at distance 0."""
    customers = checkpointed(customers.select("customer_id", *SPEND_FAMILIES))
    alike = Window.partitionBy(*SPEND_FAMILIES).orderBy("customer_id")
    first = checkpointed(customers.withColumn("place", F.row_number().over(alike)).where(F.col("place") <= peers + 1))
    searched = nearest_neighbours(first, "customer_id", SPEND_FAMILIES, peers)
    others = customers.join(first.select("customer_id"), "customer_id", "left_anti")
    same = first.where(F.col("place") <= peers).withColumnRenamed("customer_id", "peer_id")
    return searched.unionByName(others.join(same, SPEND_FAMILIES).select(
        "customer_id", "place", "peer_id", F.lit(0.0).alias("distance")))


def customer_peers_job(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Ten peers of every customer; customers with a missing figure go to the table at ``quarantine``."""
    return customer_peers(quarantined_incomplete(spark, tables_dir, quarantine))

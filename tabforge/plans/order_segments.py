"""Spending segments of customers, straight from their order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.operators.cluster import assign_clusters, fit_kmeans_centres, segment_summary
from tabforge.plans.wholesale import SEGMENT_K, SEGMENT_MAX_ITER, SEGMENT_SEED
from tabforge.session import checkpointed, work_path
from tabforge.sources.sinks import write_table
from tabforge.sources.tables import read_table

PRODUCT_TYPES = ["ECONOMY", "LARGE", "MEDIUM", "PROMO", "SMALL", "STANDARD"]
SPEND_COLUMNS = [t.lower() for t in PRODUCT_TYPES]


def judged_lines(lineitem: DataFrame, orders: DataFrame, part: DataFrame) -> DataFrame:
    """Distinct order lines with their customer, product type and spend, and a ``reason`` for those
    that can't be counted.

    Lines are dealt by order once, which serves both finding copies and joining the orders."""
    lines = lineitem.repartition("l_orderkey").dropDuplicates()
    known = lines.join(orders.select(F.col("o_orderkey").alias("l_orderkey"), "o_custkey"), "l_orderkey", "left").join(
        part.select(F.col("p_partkey").alias("l_partkey"), "p_type"), "l_partkey", "left")

    def no_number(name: str):
        return F.col(name).isNull() | F.isnan(F.col(name).cast("double"))

    reason = (F.when(no_number("l_extendedprice") | no_number("l_discount"), "no price or discount")
              .when(F.col("o_custkey").isNull(), "no customer")
              .when(~F.coalesce(F.col("p_type").isin(PRODUCT_TYPES), F.lit(False)), "no product type"))
    return known.withColumn("spend", F.col("l_extendedprice") * (1 - F.col("l_discount"))).withColumn("reason", reason)


def spend_by_type(lines: DataFrame) -> DataFrame:
    """One row per customer with the spend on each product type, 0 without lines."""
    return lines.where("reason IS NULL").groupBy(F.col("o_custkey").alias("customer_id")).agg(*[
        F.sum(F.when(F.col("p_type") == t, F.col("spend")).otherwise(0.0)).alias(c)
        for t, c in zip(PRODUCT_TYPES, SPEND_COLUMNS)])


def order_segments_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Each customer's spend per product type and segment.

    Under ``out``: the ``spend`` table, the ``segments`` (centre, size and squared error of each) and
    the ``quarantine`` of order lines that could not be counted, with the reason."""
    out = out or work_path(spark, "order_segments")
    lines = checkpointed(judged_lines(*[read_table(spark, tables_dir, t) for t in ("lineitem", "orders", "part")]))
    write_table(lines.where("reason IS NOT NULL"), f"{out}/quarantine")
    spend = write_table(spend_by_type(lines), f"{out}/spend")
    centres = fit_kmeans_centres(spend, SPEND_COLUMNS, SEGMENT_K, seed=SEGMENT_SEED, max_iter=SEGMENT_MAX_ITER,
                                 key="customer_id")
    assigned = assign_clusters(spend, SPEND_COLUMNS, centres)
    write_table(segment_summary(assigned, [f"centre_{c}" for c in SPEND_COLUMNS], centres), f"{out}/segments")
    return assigned.select("customer_id", *SPEND_COLUMNS, "cluster")


# ---- reference SQL (DuckDB) ---------------------------------------------------------

SPEND_BY_TYPE_SQL = f"""
SELECT o_custkey AS customer_id, {", ".join(
    f"sum(CASE WHEN p_type = '{t}' THEN l_extendedprice * (1 - l_discount) ELSE 0 END) AS {t.lower()}"
    for t in PRODUCT_TYPES)}
FROM (SELECT DISTINCT * FROM lineitem) l JOIN orders ON o_orderkey = l_orderkey JOIN part ON p_partkey = l_partkey
WHERE NOT isnan(l_extendedprice) AND NOT isnan(l_discount) AND o_custkey IS NOT NULL
  AND p_type IN ({", ".join(f"'{t}'" for t in PRODUCT_TYPES)})
GROUP BY o_custkey
"""

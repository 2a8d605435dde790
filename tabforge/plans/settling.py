"""How a month's figures grow and change while late and corrected deliveries arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabforge.operators.latest import distinct_deliveries
from tabforge.sources.tables import bank_contacts

FIGURES = ["contacts", "subscribed", "pending"]


def figures_settling(contacts: DataFrame) -> DataFrame:
    """One row per first of a month (``as_of``) and month of calls known by then.

    Each delivery adds to its month's figures at the first ``as_of`` after it and takes the contact's
    former delivery back out.  These changes are summed per pair of months before they are
    followed along the months, so deliveries are never repeated."""
    versions = distinct_deliveries(contacts.select("contact_id", "loaded_at", "contacted_at", "y"))
    replaced = F.lead("loaded_at").over(Window.partitionBy("contact_id").orderBy("loaded_at"))

    def change(at: str, sign: int):
        return F.struct(F.add_months(F.trunc(at, "month"), 1).alias("as_of"), F.lit(sign).alias("contacts"),
                        F.when(F.col("y") == "yes", sign).otherwise(0).alias("subscribed"),
                        F.when(F.col("y").isNull(), sign).otherwise(0).alias("pending"))

    changes = (versions.withColumn("replaced_at", replaced)
               .select(F.trunc("contacted_at", "month").alias("call_month"),
                       F.explode(F.array(change("loaded_at", 1), change("replaced_at", -1))).alias("c"))
               .where("c.as_of IS NOT NULL").groupBy("call_month", "c.as_of")
               .agg(*[F.sum(f"c.{f}").alias(f) for f in FIGURES]))
    # From here on there is at most one row per pair of months.
    last = F.max(F.max("as_of")).over(Window.partitionBy())
    moments = (changes.groupBy("call_month").agg(F.min("as_of").alias("first"), last.alias("last"))
               .select("call_month", F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("as_of")))
    month = Window.partitionBy("call_month")
    so_far = month.orderBy("as_of").rowsBetween(Window.unboundedPreceding, 0)
    figures = moments.join(changes, ["call_month", "as_of"], "left").select(
        "as_of", "call_month", *[F.coalesce(F.sum(f).over(so_far), F.lit(0)).alias(f) for f in FIGURES])
    return figures.withColumn("final_subscribed", F.max_by("subscribed", "as_of").over(month)).where("contacts > 0")


def figures_settling_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return figures_settling(bank_contacts(spark, tables_dir))


# ---- reference SQL (DuckDB) ---------------------------------------------------------

FIGURES_SETTLING_SQL = """
WITH moments AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(loaded_at)) + INTERVAL 1 MONTH,
    date_trunc('month', max(loaded_at)) + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS DATE) AS as_of
  FROM bank_contacts),
known AS (
  SELECT m.as_of, CAST(date_trunc('month', contacted_at) AS DATE) AS call_month, y
  FROM moments m JOIN bank_contacts b ON b.loaded_at < m.as_of
  QUALIFY row_number() OVER (PARTITION BY m.as_of, contact_id ORDER BY loaded_at DESC) = 1),
figures AS (
  SELECT as_of, call_month, count(*) AS contacts, count(*) FILTER (WHERE y = 'yes') AS subscribed,
         count(*) FILTER (WHERE y IS NULL) AS pending
  FROM known GROUP BY ALL)
SELECT f.*, coalesce(l.subscribed, 0) AS final_subscribed
FROM figures f LEFT JOIN figures l
  ON l.call_month = f.call_month AND l.as_of = (SELECT max(as_of) FROM moments)
"""

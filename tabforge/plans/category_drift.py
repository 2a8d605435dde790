"""How far the mix of each categorical contact column moves from month to month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabforge.operators.indexing import unpivot_as_text
from tabforge.operators.latest import current_contacts
from tabforge.plans.bank_reports import CATEGORY_COLUMNS
from tabforge.plans.client_history import CURRENT_SQL
from tabforge.sources.tables import bank_contacts


def category_drift(contacts: DataFrame) -> DataFrame:
    """One row per column and month that follows a month with contacts.

    ``drift`` is half the sum of the differences between the value's shares in the two months;
    ``unseen_share`` the share of contacts whose value no earlier month had.  Null is a value.
    Contacts are counted per column, month and value once; all else works on those counts."""
    current = current_contacts(contacts.select("contact_id", "loaded_at", "contacted_at", *CATEGORY_COLUMNS))
    month = F.trunc("contacted_at", "month")
    counts = (unpivot_as_text(current.withColumn("month_start", month), CATEGORY_COLUMNS, keep=["month_start"])
              .groupBy("column_name", "value", "month_start").agg(F.count(F.lit(1)).alias("n")))
    value = Window.partitionBy("column_name", "value")
    counts = counts.withColumn("unseen", F.when(
        F.col("month_start") == F.min("month_start").over(value), F.col("n")).otherwise(0))
    totals = current.groupBy(month.alias("month_start")).agg(F.count(F.lit(1)).alias("contacts"))
    shares = counts.join(totals, "month_start").withColumn("share", F.col("n") / F.col("contacts"))

    # Each share counts for its own month and against the next one's.
    following = F.add_months("month_start", 1)
    sides = F.explode(F.array(
        F.struct("month_start", F.col("share"), "unseen", F.lit(True).alias("own")),
        F.struct(following.alias("month_start"), (-F.col("share")).alias("share"), F.lit(0).cast("long").alias("unseen"),
                 F.lit(False).alias("own"))))
    moved = (shares.select("column_name", "value", sides.alias("s")).select("column_name", "value", "s.*")
             .groupBy("column_name", "month_start", "value")
             .agg(F.abs(F.sum("share")).alias("moved"), F.sum("unseen").alias("unseen"),
                  F.bool_or("own").alias("own"), F.bool_or(~F.col("own")).alias("before")))
    return (moved.groupBy("month_start", "column_name")
            .agg((F.sum("moved") / 2).alias("drift"), F.sum("unseen").alias("unseen"),
                 F.bool_or("own").alias("own"), F.bool_or("before").alias("before"))
            .where("own AND before").join(totals, "month_start")
            .select("month_start", "column_name", "contacts", "drift",
                    (F.col("unseen") / F.col("contacts")).alias("unseen_share")))


def category_drift_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_drift(bank_contacts(spark, tables_dir))


# ---- reference SQL (DuckDB) ---------------------------------------------------------

CATEGORY_DRIFT_SQL = f"""
WITH cur AS (SELECT *, CAST(date_trunc('month', contacted_at) AS DATE) AS m FROM ({CURRENT_SQL}) c),
counts AS ({" UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, m, count(*) AS n FROM cur GROUP BY ALL"
    for c in CATEGORY_COLUMNS)}),
totals AS (SELECT m, count(*) AS contacts FROM cur GROUP BY m),
found AS (
  SELECT DISTINCT t.m, t.contacts, c.column_name, c.value
  FROM totals t JOIN counts c ON c.m = t.m OR c.m = t.m - INTERVAL 1 MONTH
  WHERE t.m - INTERVAL 1 MONTH IN (SELECT m FROM totals)),
first AS (SELECT column_name, value, min(m) AS first_month FROM counts GROUP BY ALL)
SELECT f.m AS month_start, f.column_name, any_value(f.contacts) AS contacts,
       sum(abs(coalesce(a.n, 0) / f.contacts - coalesce(b.n, 0) / p.contacts)) / 2 AS drift,
       coalesce(sum(a.n) FILTER (WHERE s.first_month = f.m), 0) / any_value(f.contacts) AS unseen_share
FROM found f
JOIN totals p ON p.m = f.m - INTERVAL 1 MONTH
JOIN first s ON s.column_name = f.column_name AND s.value IS NOT DISTINCT FROM f.value
LEFT JOIN counts a ON a.column_name = f.column_name AND a.value IS NOT DISTINCT FROM f.value AND a.m = f.m
LEFT JOIN counts b ON b.column_name = f.column_name AND b.value IS NOT DISTINCT FROM f.value AND b.m = p.m
GROUP BY f.m, f.column_name
"""

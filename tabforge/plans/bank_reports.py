"""Reports over contact deliveries: current contacts, outcomes, profiles, splits.

Contacts are delivered more than once.  "Current" contacts keep, per
``contact_id``, the delivery with the greatest ``loaded_at``; each report
selects only the columns it needs before that step, so the Parquet scan
reads no more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabforge.functions.hashing import bucket_bound, seeded_bucket
from tabforge.functions.text import truncate_text
from tabforge.operators.indexing import (category_cardinality, category_dictionary,
                                         unpivot_as_text)
from tabforge.operators import split as splits
from tabforge.operators.cluster import in_even_tasks
from tabforge.operators.latest import current_contacts, distinct_deliveries
from tabforge.operators.profile import approx_quantiles
from tabforge.session import checkpointed, work_path
from tabforge.sources.sinks import merge_latest, write_table
from tabforge.sources.tables import BANK_CONTACT_COLUMNS, bank_contacts

CATEGORY_COLUMNS = ["age", "job", "marital", "education", "in_default", "housing", "loan",
                    "pdays", "previous", "poutcome"]
CONVERSION_COLUMNS = ["job", "marital", "education", "in_default", "housing", "loan",
                      "contact", "month", "poutcome"]

SPLIT_SEED = 1234


def _is_yes():
    return F.col("y") == F.lit("yes")


def _current(contacts: DataFrame, columns: list[str]) -> DataFrame:
    needed = list(dict.fromkeys(["contact_id", "loaded_at", *columns]))
    return current_contacts(contacts.select(*needed))


def _rate(num: str, den: str):
    return F.when(F.col(den) > 0, F.col(num) / F.col(den))


def _share_of_total(col: str):
    # Used on small grouped results only (branches, months, outcomes, lags).
    return F.col(col) / F.sum(col).over(Window.partitionBy())


def client_summary(contacts: DataFrame) -> DataFrame:
    cur = _current(contacts, ["client_id", "contacted_at", "y"])
    return cur.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("contacts"),
        F.min("contacted_at").alias("first_contact_at"),
        F.max("contacted_at").alias("last_contact_at"),
        F.count_if(_is_yes()).alias("yes_count"),
        F.count_if(F.col("y").isNull()).alias("pending"),
    ).withColumn("ever_yes", F.col("yes_count") > 0)


def monthly_outcomes(contacts: DataFrame) -> DataFrame:
    cur = _current(contacts, ["contacted_at", "y"])
    return (cur.groupBy(F.trunc(F.to_date("contacted_at"), "month").alias("month_start"))
            .agg(F.count(F.lit(1)).alias("contacts"), F.count("y").alias("labelled"),
                 F.count_if(_is_yes()).alias("yes_count"))
            .withColumn("yes_rate", _rate("yes_count", "labelled")))


def branch_outcomes(contacts: DataFrame) -> DataFrame:
    """Per branch; partial aggregation absorbs a branch holding many calls."""
    cur = _current(contacts, ["branch_id", "y"])
    return (cur.groupBy("branch_id")
            .agg(F.count(F.lit(1)).alias("contacts"), F.count("y").alias("labelled"),
                 F.count_if(_is_yes()).alias("yes_count"))
            .withColumn("yes_rate", _rate("yes_count", "labelled"))
            .withColumn("share", _share_of_total("contacts")))


def label_balance(contacts: DataFrame) -> DataFrame:
    cur = _current(contacts, ["y"])
    outcome = (F.when(F.col("y").isNull(), "pending").when(_is_yes(), "yes").otherwise("no"))
    counts = cur.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("contacts"))
    all_w = Window.partitionBy()
    yes = F.sum(F.when(F.col("outcome") == "yes", F.col("contacts")).otherwise(0)).over(all_w)
    no = F.sum(F.when(F.col("outcome") == "no", F.col("contacts")).otherwise(0)).over(all_w)
    return counts.select(
        "outcome", "contacts", _share_of_total("contacts").alias("share"),
        F.when(yes + no > 0, F.greatest(yes, no) / (yes + no)).alias("majority_share"))


def rule_baseline(contacts: DataFrame) -> DataFrame:
    """Confusion counts of 'previous campaign succeeded means yes'."""
    cur = _current(contacts, ["y", "poutcome"]).where(F.col("y").isNotNull())
    truth = _is_yes()
    rule = F.col("poutcome") == F.lit("success")
    agg = cur.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(truth & rule).alias("tp"),
        F.count_if(~truth & rule).alias("fp"),
        F.count_if(~truth & ~rule).alias("tn"),
        F.count_if(truth & ~rule).alias("fn"))
    accuracy = F.when(F.col("rows") > 0, (F.col("tp") + F.col("tn")) / F.col("rows"))
    return agg.select("*", accuracy.alias("accuracy"), (F.lit(1.0) - accuracy).alias("error"))


def conversion_by_category(contacts: DataFrame) -> DataFrame:
    cur = _current(contacts, [*CONVERSION_COLUMNS, "y"]).where(F.col("y").isNotNull())
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in CONVERSION_COLUMNS]))
    long = cur.select(_is_yes().alias("is_yes"), pairs.alias("p")).select("p.*", "is_yes")
    return (long.groupBy("column_name", "value")
            .agg(F.count(F.lit(1)).alias("labelled"), F.count_if("is_yes").alias("yes_count"))
            .withColumn("yes_rate", F.col("yes_count") / F.col("labelled")))


def category_index(contacts: DataFrame) -> DataFrame:
    return category_dictionary(_current(contacts, CATEGORY_COLUMNS), CATEGORY_COLUMNS)


def category_bins(contacts: DataFrame) -> DataFrame:
    return category_cardinality(category_index(contacts))


def split_seeded(contacts: DataFrame, seed: int = SPLIT_SEED, train_weight: float = 0.6) -> DataFrame:
    ids = contacts.select("contact_id").distinct()
    return splits.split_seeded(ids, "contact_id", [train_weight, 1 - train_weight], seed)


def split_balance(contacts: DataFrame, seed: int = SPLIT_SEED, train_weight: float = 0.6) -> DataFrame:
    cur = _current(contacts, ["y"])
    part = F.when(seeded_bucket("contact_id", seed) < F.lit(bucket_bound(train_weight)), "train") \
        .otherwise("test")
    return (cur.groupBy(part.alias("part"))
            .agg(F.count(F.lit(1)).alias("contacts"), F.count("y").alias("labelled"),
                 F.count_if(_is_yes()).alias("positives"))
            .withColumn("positive_share", _rate("positives", "labelled"))
            .withColumn("part_share", _share_of_total("contacts")))


def split_random(contacts: DataFrame, train_weight: float = 0.7) -> DataFrame:
    """Unseeded split: a seed is drawn per run, then each contact's side is a
    hash of its id and that seed, so a recomputed task puts it on the same side."""
    ids = contacts.select("contact_id").distinct()
    return splits.split_random(ids, "contact_id", [train_weight, 1 - train_weight])


def balance_quantiles(contacts: DataFrame,
                      probabilities=(0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)) -> DataFrame:
    cur = _current(contacts, ["balance", "duration"])
    return approx_quantiles(cur, ["balance", "duration"], list(probabilities), name_col="measure")


def distinct_clients_by_month(contacts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ per month: bounded memory whatever the number of clients."""
    return (contacts.groupBy(F.trunc(F.to_date("contacted_at"), "month").alias("month_start"))
            .agg(F.approx_count_distinct("client_id", rsd).cast("bigint").alias("clients")))


def late_arrivals(contacts: DataFrame) -> DataFrame:
    first = contacts.groupBy("contact_id").agg(
        F.min("loaded_at").alias("first_loaded_at"), F.min_by("contacted_at", "loaded_at").alias("contacted_at"))
    lag = F.floor(F.expr("timestampdiff(MICROSECOND, contacted_at, first_loaded_at)")
                  / F.lit(86_400_000_000)).cast("bigint")
    counts = first.groupBy(lag.alias("lag_days")).agg(F.count(F.lit(1)).alias("contacts"))
    running = Window.orderBy("lag_days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum("contacts").over(Window.partitionBy())
    return counts.select("lag_days", "contacts", (F.col("contacts") / total).alias("share"),
                         (F.sum("contacts").over(running) / total).alias("cumulative_share"))


def delivery_copies(contacts: DataFrame) -> DataFrame:
    """One row per distinct ``(contact_id, loaded_at)`` with all columns and
    ``copies``.  Partial aggregation collapses repeated rows before the shuffle."""
    others = [c for c in contacts.columns if c not in ("contact_id", "loaded_at")]
    return contacts.groupBy("contact_id", "loaded_at").agg(
        F.count(F.lit(1)).alias("copies"), *[F.first(c).alias(c) for c in others])


def dedup_report(copies: DataFrame) -> DataFrame:
    versions = copies.groupBy("contact_id").agg(F.count(F.lit(1)).alias("versions"))
    return copies.select("contact_id", "loaded_at", "copies").join(versions, "contact_id")


def contact_changes(contacts: DataFrame) -> DataFrame:
    versions = distinct_deliveries(contacts.select("contact_id", "loaded_at", "y", "duration"))
    per = versions.groupBy("contact_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("loaded_at").alias("first_loaded_at"), F.max("loaded_at").alias("last_loaded_at"),
        F.min_by("y", "loaded_at").alias("y_first"), F.max_by("y", "loaded_at").alias("y_last"),
        F.min_by("duration", "loaded_at").alias("duration_first"),
        F.max_by("duration", "loaded_at").alias("duration_last"))
    return (per.where(F.col("versions") >= 2)
            .withColumn("y_changed", ~F.col("y_first").eqNullSafe(F.col("y_last"))))


def column_profile(contacts: DataFrame) -> DataFrame:
    """Rows, nulls and distinct non-null values of every column.

    Null counts come from one aggregate; distinct values from one unpivot of
    all columns to ``(column_name, value as text)`` and a distinct, which
    partial aggregation shrinks before the shuffle.  Text is an exact key for
    these column types (integers, timestamps, strings).  A task holds all
    distinct values of its rows, so the rows are dealt out evenly first."""
    cols = contacts.columns
    dealt = in_even_tasks(contacts, "contact_id", contacts.count())
    nulls = contacts.agg(F.count(F.lit(1)).alias("_rows"),
                         *[F.count(F.col(c)).alias(f"_{i}") for i, c in enumerate(cols)])
    nulls = nulls.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col("_rows").alias("rows"),
                 (F.col("_rows") - F.col(f"_{i}")).alias("nulls"))
        for i, c in enumerate(cols)])).alias("r")).select("r.*")
    distinct = (unpivot_as_text(dealt, cols).where(F.col("value").isNotNull()).distinct()
                .groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_values")))
    # Both sides hold one row per column of the table.
    return (nulls.join(F.broadcast(distinct), "column_name", "left")
            .select("column_name", "rows", "nulls",
                    F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values")))


def validation_status(deliveries: DataFrame) -> DataFrame:
    """First failed rule per delivery; 'ok' rows have a null reason."""
    def blank(c):
        return F.col(c).isNull() | (F.trim(F.col(c)) == F.lit(""))
    reason = (F.when(F.col("age").isNull() | (F.col("age") < 18) | (F.col("age") > 100), "age")
              .when(F.col("balance").isNull(), "balance")
              .when(F.col("duration").isNull(), "duration")
              .when(blank("job") | blank("marital") | blank("education") | blank("loan"), "category"))
    return (deliveries.withColumn("reason", reason)
            .withColumn("status", F.when(F.col("reason").isNull(), "ok").otherwise("quarantined")))


def preview(contacts: DataFrame, n: int = 20, width: int = 20) -> DataFrame:
    """First ``n`` rows by key with long text cut to ``width`` characters."""
    top = contacts.orderBy("contact_id", "loaded_at").limit(n)
    string_cols = {f.name for f in contacts.schema.fields if f.dataType.simpleString() == "string"}
    return top.select(*[truncate_text(c, width).alias(c) if c in string_cols else F.col(c)
                        for c in contacts.columns])


def first_row(contacts: DataFrame) -> DataFrame:
    return contacts.orderBy("contact_id", "loaded_at").limit(1)


# ---- jobs over the bank_contacts table ----------------------------------------------

def client_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return client_summary(bank_contacts(spark, tables_dir))


def monthly_outcomes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_outcomes(bank_contacts(spark, tables_dir))


def branch_outcomes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return branch_outcomes(bank_contacts(spark, tables_dir))


def label_balance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return label_balance(bank_contacts(spark, tables_dir))


def rule_baseline_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rule_baseline(bank_contacts(spark, tables_dir))


def conversion_by_category_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conversion_by_category(bank_contacts(spark, tables_dir))


def category_index_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Learn the ten dictionaries and save them for scoring."""
    dictionary = category_index(bank_contacts(spark, tables_dir))
    return write_table(dictionary, out or work_path(spark, "category_dictionaries"))


def category_cardinality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_bins(bank_contacts(spark, tables_dir))


def split_seeded_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split_seeded(bank_contacts(spark, tables_dir, ["contact_id"]))


def split_balance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split_balance(bank_contacts(spark, tables_dir))


def split_random_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split_random(bank_contacts(spark, tables_dir, ["contact_id"]))


def balance_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return balance_quantiles(bank_contacts(spark, tables_dir))


def distinct_clients_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_clients_by_month(bank_contacts(spark, tables_dir, ["contacted_at", "client_id"]))


def late_arrivals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_arrivals(bank_contacts(spark, tables_dir, ["contact_id", "contacted_at", "loaded_at"]))


def dedup_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write the de-duplicated delivery table; report copies and versions."""
    copies = write_table(delivery_copies(bank_contacts(spark, tables_dir)),
                         out or work_path(spark, "bank_deliveries"))
    return dedup_report(copies)


def contact_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return contact_changes(bank_contacts(spark, tables_dir))


def column_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return column_profile(bank_contacts(spark, tables_dir))


def validate_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write clean rows and quarantined rows (with reason) as two tables,
    ``<out>/clean`` and ``<out>/quarantine``; return the status of every row."""
    out = out or work_path(spark, "bank_validated")
    checked = checkpointed(validation_status(distinct_deliveries(bank_contacts(spark, tables_dir))))
    is_clean = F.col("status") == "ok"
    clean = write_table(checked.where(is_clean), f"{out}/clean")
    quarantine = write_table(checked.where(~is_clean), f"{out}/quarantine")
    return clean.unionByName(quarantine).select("contact_id", "loaded_at", "status", "reason")


def preview_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return preview(bank_contacts(spark, tables_dir))


def first_row_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return first_row(bank_contacts(spark, tables_dir))


def upsert_contacts(deliveries: DataFrame, target: str) -> DataFrame:
    """Merge deliveries into the table keyed by ``contact_id``: a later
    ``loaded_at`` replaces the stored row; applying rows again changes nothing."""
    return merge_latest(deliveries, target, ["contact_id"], ["loaded_at"])


def timestamp_ntz(moment):
    """A literal without a time zone: the session's zone must not shift it."""
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def load_windows(contacts: DataFrame, batches: int) -> list[tuple]:
    """``batches`` consecutive ``loaded_at`` windows covering the deliveries."""
    lo, hi = contacts.agg(F.min("loaded_at"), F.max("loaded_at")).first()
    if lo is None:
        return []
    step = (hi - lo) / batches
    edges = [lo + step * i for i in range(batches)] + [hi]
    return [(edges[i], edges[i + 1]) for i in range(batches)]


def upsert_job(spark: SparkSession, tables_dir: str, target: str | None = None,
               batches: int = 4) -> DataFrame:
    """Apply the deliveries to the contacts table in ``loaded_at`` order, one
    window at a time, as a scheduled incremental load would.

    The first and last windows are open, so every delivery is in one."""
    target = target or work_path(spark, "bank_contacts_current")
    contacts = bank_contacts(spark, tables_dir)
    table = None
    windows = load_windows(contacts, batches)
    for i, (start, end) in enumerate(windows):
        window = F.lit(True)
        if i > 0:
            window = window & (F.col("loaded_at") > timestamp_ntz(start))
        if i < len(windows) - 1:
            window = window & (F.col("loaded_at") <= timestamp_ntz(end))
        table = upsert_contacts(contacts.where(window), target)
    if table is None:
        return contacts.limit(0)
    return table.select(*BANK_CONTACT_COLUMNS)


# ---- reference SQL (DuckDB) ---------------------------------------------------------

CURRENT_CONTACTS_SQL = """
SELECT * FROM bank_contacts
QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY loaded_at DESC) = 1
"""

UPSERT_SQL = "SELECT " + ", ".join(BANK_CONTACT_COLUMNS) + f" FROM ({CURRENT_CONTACTS_SQL}) c"

CLIENT_SUMMARY_SQL = f"""
SELECT client_id, count(*) AS contacts, min(contacted_at) AS first_contact_at,
       max(contacted_at) AS last_contact_at,
       count(*) FILTER (WHERE y = 'yes') AS yes_count,
       count(*) FILTER (WHERE y IS NULL) AS pending,
       count(*) FILTER (WHERE y = 'yes') > 0 AS ever_yes
FROM ({CURRENT_CONTACTS_SQL}) c GROUP BY client_id
"""

MONTHLY_OUTCOMES_SQL = f"""
SELECT CAST(date_trunc('month', contacted_at) AS DATE) AS month_start, count(*) AS contacts,
       count(y) AS labelled, count(*) FILTER (WHERE y = 'yes') AS yes_count,
       CASE WHEN count(y) > 0 THEN (count(*) FILTER (WHERE y = 'yes')) / count(y) END AS yes_rate
FROM ({CURRENT_CONTACTS_SQL}) c GROUP BY 1
"""

BRANCH_OUTCOMES_SQL = f"""
SELECT branch_id, count(*) AS contacts, count(y) AS labelled,
       count(*) FILTER (WHERE y = 'yes') AS yes_count,
       CASE WHEN count(y) > 0 THEN (count(*) FILTER (WHERE y = 'yes')) / count(y) END AS yes_rate,
       count(*) / sum(count(*)) OVER () AS share
FROM ({CURRENT_CONTACTS_SQL}) c GROUP BY branch_id
"""

LABEL_BALANCE_SQL = f"""
WITH g AS (
  SELECT CASE WHEN y IS NULL THEN 'pending' WHEN y = 'yes' THEN 'yes' ELSE 'no' END AS outcome,
         count(*) AS contacts
  FROM ({CURRENT_CONTACTS_SQL}) c GROUP BY 1)
SELECT outcome, contacts, contacts / sum(contacts) OVER () AS share,
       greatest(sum(contacts) FILTER (WHERE outcome = 'yes') OVER (),
                sum(contacts) FILTER (WHERE outcome = 'no') OVER ())
       / (coalesce(sum(contacts) FILTER (WHERE outcome = 'yes') OVER (), 0)
          + coalesce(sum(contacts) FILTER (WHERE outcome = 'no') OVER (), 0)) AS majority_share
FROM g
"""

RULE_BASELINE_SQL = f"""
WITH c AS (SELECT y = 'yes' AS truth, coalesce(poutcome = 'success', false) AS rule
           FROM ({CURRENT_CONTACTS_SQL}) x WHERE y IS NOT NULL)
SELECT count(*) AS rows,
       count(*) FILTER (WHERE truth AND rule) AS tp,
       count(*) FILTER (WHERE NOT truth AND rule) AS fp,
       count(*) FILTER (WHERE NOT truth AND NOT rule) AS tn,
       count(*) FILTER (WHERE truth AND NOT rule) AS fn,
       (count(*) FILTER (WHERE truth AND rule) + count(*) FILTER (WHERE NOT truth AND NOT rule))
         / count(*) AS accuracy,
       1 - (count(*) FILTER (WHERE truth AND rule) + count(*) FILTER (WHERE NOT truth AND NOT rule))
         / count(*) AS error
FROM c
"""

CONVERSION_BY_CATEGORY_SQL = f"""
WITH c AS (SELECT * FROM ({CURRENT_CONTACTS_SQL}) x WHERE y IS NOT NULL),
long AS (
""" + "\n  UNION ALL\n".join(
    f"  SELECT '{col}' AS column_name, {col} AS value, y FROM c" for col in CONVERSION_COLUMNS) + """
)
SELECT column_name, value, count(*) AS labelled, count(*) FILTER (WHERE y = 'yes') AS yes_count,
       (count(*) FILTER (WHERE y = 'yes')) / count(*) AS yes_rate
FROM long GROUP BY column_name, value
"""


def dictionary_sql(base_sql: str, columns: list[str]) -> str:
    """DuckDB statement for the dictionaries of ``columns`` over ``base_sql``."""
    long = "\n  UNION ALL\n".join(
        f"  SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM base" for c in columns)
    return f"""
WITH base AS ({base_sql}),
long AS (
{long}
),
counts AS (SELECT column_name, value, count(*) AS rows FROM long GROUP BY column_name, value)
SELECT column_name, value, rows,
       CAST(CASE WHEN value IS NULL THEN count(value) OVER (PARTITION BY column_name)
                 ELSE row_number() OVER (PARTITION BY column_name, value IS NULL
                                         ORDER BY rows DESC, value) - 1 END AS DOUBLE) AS idx
FROM counts
"""


CATEGORY_INDEX_SQL = dictionary_sql(CURRENT_CONTACTS_SQL, CATEGORY_COLUMNS)

CATEGORY_CARDINALITY_SQL = f"""
WITH d AS ({CATEGORY_INDEX_SQL}),
c AS (SELECT column_name, count(*) AS categories FROM d GROUP BY column_name)
SELECT column_name, categories, categories > 32 AS exceeds_default_bins,
       greatest(32, max(categories) OVER ()) AS bins_needed
FROM c
"""

SPLIT_BUCKET_SQL = "('0x' || substr(md5('1234:' || CAST(contact_id AS VARCHAR)), 1, 8))::BIGINT"

SPLIT_SEEDED_SQL = f"""
SELECT contact_id, {SPLIT_BUCKET_SQL} AS bucket,
       CASE WHEN {SPLIT_BUCKET_SQL} < 2576980377 THEN 'train' ELSE 'test' END AS part
FROM (SELECT DISTINCT contact_id FROM bank_contacts) c
"""

SPLIT_BALANCE_SQL = f"""
SELECT CASE WHEN {SPLIT_BUCKET_SQL} < 2576980377 THEN 'train' ELSE 'test' END AS part,
       count(*) AS contacts, count(y) AS labelled,
       count(*) FILTER (WHERE y = 'yes') AS positives,
       CASE WHEN count(y) > 0 THEN (count(*) FILTER (WHERE y = 'yes')) / count(y) END AS positive_share,
       count(*) / sum(count(*)) OVER () AS part_share
FROM ({CURRENT_CONTACTS_SQL}) c GROUP BY 1
"""

LATE_ARRIVALS_SQL = """
WITH f AS (SELECT contact_id, min(loaded_at) AS first_loaded_at,
                  arg_min(contacted_at, loaded_at) AS contacted_at
           FROM bank_contacts GROUP BY contact_id),
g AS (SELECT CAST(floor(date_diff('microsecond', contacted_at, first_loaded_at) / 86400000000) AS BIGINT)
               AS lag_days, count(*) AS contacts
      FROM f GROUP BY 1)
SELECT lag_days, contacts, contacts / sum(contacts) OVER () AS share,
       sum(contacts) OVER (ORDER BY lag_days ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         / sum(contacts) OVER () AS cumulative_share
FROM g
"""

DEDUP_SQL = """
WITH d AS (SELECT contact_id, loaded_at, count(*) AS copies FROM bank_contacts GROUP BY ALL)
SELECT contact_id, loaded_at, copies, count(*) OVER (PARTITION BY contact_id) AS versions FROM d
"""

CONTACT_CHANGES_SQL = """
WITH v AS (SELECT DISTINCT ON (contact_id, loaded_at) contact_id, loaded_at, y, duration
           FROM bank_contacts)
SELECT contact_id, count(*) AS versions, min(loaded_at) AS first_loaded_at,
       max(loaded_at) AS last_loaded_at,
       first(y ORDER BY loaded_at) AS y_first, last(y ORDER BY loaded_at) AS y_last,
       first(duration ORDER BY loaded_at) AS duration_first,
       last(duration ORDER BY loaded_at) AS duration_last,
       first(y ORDER BY loaded_at) IS DISTINCT FROM last(y ORDER BY loaded_at) AS y_changed
FROM v GROUP BY contact_id HAVING count(*) >= 2
"""

COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS nulls, "
    f"count(DISTINCT {c}) AS distinct_values FROM bank_contacts" for c in BANK_CONTACT_COLUMNS)

VALIDATION_SQL = """
SELECT contact_id, loaded_at,
       CASE WHEN reason IS NULL THEN 'ok' ELSE 'quarantined' END AS status, reason
FROM (
  SELECT contact_id, loaded_at,
         CASE WHEN age IS NULL OR age < 18 OR age > 100 THEN 'age'
              WHEN balance IS NULL THEN 'balance'
              WHEN duration IS NULL THEN 'duration'
              WHEN job IS NULL OR trim(job, ' ') = '' OR marital IS NULL OR trim(marital, ' ') = ''
                OR education IS NULL OR trim(education, ' ') = '' OR loan IS NULL
                OR trim(loan, ' ') = '' THEN 'category' END AS reason
  FROM (SELECT DISTINCT ON (contact_id, loaded_at) * FROM bank_contacts) d
) r
"""

PREVIEW_SQL = "SELECT " + ", ".join(
    c if c not in ("job", "marital", "education", "in_default", "housing", "loan", "contact",
                   "month", "poutcome", "y", "call_notes")
    else f"CASE WHEN length({c}) > 20 THEN substr({c}, 1, 17) || '...' ELSE {c} END AS {c}"
    for c in BANK_CONTACT_COLUMNS) + " FROM bank_contacts ORDER BY contact_id, loaded_at LIMIT 20"

FIRST_ROW_SQL = "SELECT * FROM bank_contacts ORDER BY contact_id, loaded_at LIMIT 1"

"""What a client's contacts tell: the history known before each call, how many
calls a subscription takes, and one clean record per client.

One client (a switchboard, say) can hold a large share of all contacts, so none
of these jobs brings a client's contacts together in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabforge.functions.text import clean_text
from tabforge.operators.cluster import in_even_tasks
from tabforge.operators.latest import current_contacts, distinct_deliveries
from tabforge.operators.running import running_totals
from tabforge.session import work_path
from tabforge.sources.sinks import write_table
from tabforge.sources.tables import bank_contacts

TEXT_FACTS = ["job", "marital", "education", "in_default", "housing", "loan"]
NUMBER_FACTS = ["age", "balance"]
FACTS = ["age", "job", "marital", "education", "in_default", "balance", "housing", "loan"]


def is_yes() -> Column:
    return F.coalesce(F.col("y") == "yes", F.lit(False)).cast("long")


# ---- history known at the moment of a call --------------------------------------------

def known_versions(contacts: DataFrame) -> DataFrame:
    """Deliveries with the time span in which each is the best knowledge of its contact.

    A delivery counts from the moment at which it is loaded and its call is over, until a later
    delivery of the same contact counts.  ``is_current`` marks a contact's last delivery,
    ``corrected`` those of contacts whose call time was changed, other than the last."""
    versions = distinct_deliveries(contacts.select(
        "contact_id", "client_id", "contacted_at", "loaded_at", is_yes().alias("yes"),
        F.col("y").isNull().cast("long").alias("pending")))
    call = Window.partitionBy("contact_id", "client_id")
    after_call = F.col("contacted_at") + F.expr("INTERVAL '0.000001' SECOND")
    later = call.orderBy("loaded_at").rowsBetween(1, Window.unboundedFollowing)
    last = F.lead("loaded_at").over(Window.partitionBy("contact_id").orderBy("loaded_at")).isNull()
    return (versions.withColumn("is_current", last)
            .withColumn("known_from", F.greatest("loaded_at", after_call))
            .withColumn("known_until", F.min("known_from").over(later))
            .withColumn("corrected", F.col("known_until").isNotNull() & (
                F.min("contacted_at").over(call) < F.max("contacted_at").over(call))))


def history_features(contacts: DataFrame) -> DataFrame:
    """One row per current contact: the client's other contacts known when the call began.

    Deliveries enter a timeline of the client when they become known and leave it when they are
    replaced; totals run along it month by month.  Contacts whose call time was corrected are
    compared with the calls between two of their deliveries instead, as a latest call can't be
    taken back out of a running maximum."""
    versions = known_versions(contacts)
    month = F.date_trunc("month", "at")

    def step(at: str | Column, sign: int) -> Column:
        latest = F.col("contacted_at") if sign > 0 else F.lit(None)
        return F.struct(F.col(at).alias("at"), F.lit(False).alias("is_call"), F.lit(sign).cast("long").alias("n"),
                        (sign * F.col("yes")).alias("yes"), (sign * F.col("pending")).alias("pending"),
                        latest.cast("timestamp_ntz").alias("contacted_at"))

    call = F.struct(F.col("contacted_at").alias("at"), F.lit(True).alias("is_call"), F.lit(0).cast("long").alias("n"),
                    F.lit(0).cast("long").alias("yes"), F.lit(0).cast("long").alias("pending"),
                    F.lit(None).cast("timestamp_ntz").alias("contacted_at"))
    steps = F.array(F.when(~F.col("corrected"), step("known_from", 1)),
                    F.when(~F.col("corrected"), step("known_until", -1)), F.when(F.col("is_current"), call))
    timeline = (versions.select("contact_id", "client_id", F.explode(steps).alias("step"))
                .select("contact_id", "client_id", "step.*").where("at IS NOT NULL").withColumn("month", month))
    known = running_totals(timeline, ["client_id"], "month", [F.col("at"), F.col("is_call")], {
        "earlier": (F.sum, F.col("n")), "earlier_yes": (F.sum, F.col("yes")),
        "earlier_pending": (F.sum, F.col("pending")), "latest": (F.max, F.col("contacted_at"))})
    calls = known.where("is_call").select("contact_id", "client_id", "at", "month", "earlier", "earlier_yes",
                                          "earlier_pending", "latest")

    months = F.sequence(F.date_trunc("month", "known_from"), F.date_trunc("month", "known_until"),
                        F.expr("INTERVAL 1 MONTH"))
    replaced = versions.where("corrected AND known_from < known_until").select(
        "client_id", F.col("contact_id").alias("other_id"), "known_from", "known_until", "contacted_at", "yes",
        "pending", F.explode(months).alias("month"))
    current = versions.where("is_current").select("contact_id", "client_id", F.col("contacted_at").alias("at"))
    extra = (current.withColumn("month", month).join(replaced, ["client_id", "month"])
             .where("other_id <> contact_id AND known_from <= at AND at < known_until")
             .groupBy("contact_id").agg(F.count(F.lit(1)).alias("more"), F.sum("yes").alias("more_yes"),
                                        F.sum("pending").alias("more_pending"), F.max("contacted_at").alias("other")))

    def with_more(name: str, more: str) -> Column:
        return F.col(name) + F.coalesce(F.col(more), F.lit(0))

    latest = F.greatest("latest", "other")
    return calls.join(extra, "contact_id", "left").select(
        "contact_id", "client_id", with_more("earlier", "more").alias("earlier_contacts"),
        with_more("earlier_yes", "more_yes").alias("earlier_yes"),
        with_more("earlier_pending", "more_pending").alias("earlier_pending"),
        F.extract(F.lit("DAY"), F.col("at") - latest).cast("long").alias("days_since_last"))


# ---- calls until a subscription --------------------------------------------------------

def call_attempts(contacts: DataFrame) -> DataFrame:
    """One row per attempt number: clients called so often, and those who subscribed at it.

    A client's calls end with the first that led to a subscription."""
    calls = current_contacts(contacts.select("contact_id", "client_id", "contacted_at", "loaded_at", "y")).select(
        "client_id", "contact_id", "contacted_at", is_yes().alias("yes"),
        F.date_trunc("month", "contacted_at").alias("month"))
    numbered = running_totals(calls, ["client_id"], "month", [F.col("contacted_at"), F.col("contact_id")],
                              {"attempt": (F.sum, F.lit(1)), "subscriptions": (F.sum, F.col("yes"))})
    attempts = (numbered.where(F.col("subscriptions") == F.col("yes")).groupBy("attempt")
                .agg(F.count(F.lit(1)).alias("clients"), F.sum("yes").alias("subscribed"))
                .withColumn("everyone", F.lit(1)).withColumn("part", F.floor(F.col("attempt") / 100_000)))
    # The first attempt has every client, and no later one has more.
    summed = running_totals(attempts, ["everyone"], "part", [F.col("attempt")],
                            {"so_far": (F.sum, F.col("subscribed")), "all_clients": (F.max, F.col("clients"))})
    return summed.select("attempt", "clients", "subscribed", (F.col("subscribed") / F.col("clients")).alias("rate"),
                         (F.col("so_far") / F.col("all_clients")).alias("cumulative_share"))


# ---- one record per client --------------------------------------------------------------

def client_master(contacts: DataFrame) -> DataFrame:
    """One row per client with the most frequent value of each personal fact.

    Ties go to the value reported last, then to the smallest.  ``conflicts`` counts the facts
    with more than one value.  Text is trimmed and lower-cased; 'unknown' and ages outside
    18..100 are missing.  All facts are counted in one pass: contacts become one row per fact,
    which are combined per value before they are shuffled, in tasks of bounded size."""
    current = in_even_tasks(current_contacts(contacts.select(
        "contact_id", "client_id", "contacted_at", "loaded_at", *FACTS)), "contact_id", contacts.count())

    def fact(name: str) -> Column:
        number, text = F.lit(None).cast("long"), F.lit(None).cast("string")
        if name in TEXT_FACTS:
            cleaned = F.lower(clean_text(name))
            text = F.when(~cleaned.isin("", "unknown"), cleaned)
        else:
            number = F.col(name).cast("long")
            if name == "age":
                number = F.when(number.between(18, 100), number)
        return F.struct(F.lit(name).alias("fact"), number.alias("number"), text.alias("text"))

    values = current.select("client_id", "contacted_at", F.explode(F.array(*map(fact, FACTS))).alias("v"))
    counts = values.groupBy("client_id", "v").agg(F.count(F.lit(1)).alias("n"), F.max("contacted_at").alias("latest"))
    given = F.coalesce(F.col("v.number").isNotNull() | F.col("v.text").isNotNull(), F.lit(False))
    before_all_else = F.struct((-F.col("n")).alias("n"), (F.lit("9999-12-31").cast("timestamp_ntz") - F.col("latest"))
                               .alias("age"), "v.number", "v.text")

    def of(name: str) -> Column:
        return given & (F.col("v.fact") == name)

    picked = counts.groupBy("client_id").agg(
        F.sum(F.when(F.col("v.fact") == FACTS[0], F.col("n"))).alias("contacts"),
        *[F.min(F.when(of(f), before_all_else)).alias(f) for f in FACTS],
        *[F.count_if(of(f)).alias(f"n_{f}") for f in FACTS])
    types = {"age": "int", "balance": "long"}
    conflicts = sum(((F.col(f"n_{f}") > 1).cast("int") for f in FACTS), F.lit(0))
    return picked.select("client_id", "contacts", *[
        F.col(f"{f}.number").cast(types[f]).alias(f) if f in types else F.col(f"{f}.text").alias(f) for f in FACTS],
        conflicts.alias("conflicts"))


# ---- jobs ---------------------------------------------------------------------------

def history_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history_features(bank_contacts(spark, tables_dir))


def call_attempts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return call_attempts(bank_contacts(spark, tables_dir))


def client_master_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The client master, written as a table to ``out``."""
    return write_table(client_master(bank_contacts(spark, tables_dir)), out or work_path(spark, "client_master"))


# ---- reference SQL (DuckDB) ---------------------------------------------------------

CURRENT_SQL = """
SELECT * FROM bank_contacts QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY loaded_at DESC) = 1
"""

HISTORY_FEATURES_SQL = f"""
WITH cur AS ({CURRENT_SQL}),
known AS (
  SELECT c.contact_id, h.y, h.contacted_at
  FROM cur c JOIN bank_contacts h
    ON h.client_id = c.client_id AND h.contact_id <> c.contact_id
   AND h.contacted_at < c.contacted_at AND h.loaded_at <= c.contacted_at
  QUALIFY row_number() OVER (PARTITION BY c.contact_id, h.contact_id ORDER BY h.loaded_at DESC) = 1)
SELECT c.contact_id, any_value(c.client_id) AS client_id, count(k.contact_id) AS earlier_contacts,
       count(*) FILTER (WHERE k.y = 'yes') AS earlier_yes,
       count(*) FILTER (WHERE k.contact_id IS NOT NULL AND k.y IS NULL) AS earlier_pending,
       CAST(floor(epoch(any_value(c.contacted_at) - max(k.contacted_at)) / 86400) AS BIGINT) AS days_since_last
FROM cur c LEFT JOIN known k USING (contact_id) GROUP BY c.contact_id
"""

CALL_ATTEMPTS_SQL = f"""
WITH numbered AS (
  SELECT client_id, y, row_number() OVER w AS attempt,
         count(*) FILTER (WHERE y = 'yes') OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM ({CURRENT_SQL}) c WINDOW w AS (PARTITION BY client_id ORDER BY contacted_at, contact_id)),
attempts AS (
  SELECT attempt, count(*) AS clients, count(*) FILTER (WHERE y = 'yes') AS subscribed
  FROM numbered WHERE before = 0 GROUP BY attempt)
SELECT attempt, clients, subscribed, subscribed / clients AS rate,
       sum(subscribed) OVER (ORDER BY attempt) / (SELECT count(DISTINCT client_id) FROM bank_contacts)
         AS cumulative_share
FROM attempts
"""


def _fact_sql(name: str) -> str:
    space = r"[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}]"
    text = f"lower(regexp_replace(regexp_replace({name}, '^{space}+', ''), '{space}+$', ''))"
    return {"age": "CASE WHEN age BETWEEN 18 AND 100 THEN age END", "balance": "balance"}.get(
        name, f"CASE WHEN {text} NOT IN ('', 'unknown') THEN {text} END")


CLIENT_MASTER_SQL = f"""
WITH cur AS ({CURRENT_SQL}),
""" + ",\n".join(f"""{f}_values AS (
  SELECT client_id, value, count(*) OVER (PARTITION BY client_id) AS n_values
  FROM (SELECT client_id, {_fact_sql(f)} AS value, count(*) AS n, max(contacted_at) AS latest FROM cur GROUP BY ALL) v
  WHERE value IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY n DESC, latest DESC, value) = 1)""" for f in FACTS) + f"""
SELECT client_id, c.contacts, {", ".join(f"{f}_values.value AS {f}" for f in FACTS)},
       CAST({" + ".join(f"coalesce(CAST({f}_values.n_values > 1 AS INTEGER), 0)" for f in FACTS)} AS INTEGER)
         AS conflicts
FROM (SELECT client_id, count(*) AS contacts FROM cur GROUP BY client_id) c
""" + "\n".join(f"LEFT JOIN {f}_values USING (client_id)" for f in FACTS)

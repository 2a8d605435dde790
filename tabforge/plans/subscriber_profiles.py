"""Which combinations of client and call facts go with many subscriptions, and
which fact of each combination matters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.operators.indexing import value_counts
from tabforge.operators.latest import current_contacts
from tabforge.session import checkpointed
from tabforge.sources.tables import bank_contacts

PROFILE_FACTS = ["job", "marital", "education", "in_default", "housing", "loan", "contact", "month", "poutcome"]
SMALLEST_SHARE = 100    # a profile must match one contact in so many


def only_common_values(labelled: DataFrame, total: int) -> list[Column]:
    """The facts with values that are too rare for any profile replaced by null.

    A fact has at most ``SMALLEST_SHARE`` common values, so the lists are short whatever the data."""
    common = value_counts(labelled, PROFILE_FACTS).where(
        F.col("value").isNotNull() & (F.col("rows") * SMALLEST_SHARE >= total)).collect()
    return [F.when(F.col(c).isin([r["value"] for r in common if r["column_name"] == c]), F.col(c)).alias(c)
            for c in PROFILE_FACTS]


def with_facts_freed(profiles: DataFrame, facts: list[str]) -> DataFrame:
    """Add up the profiles for every choice of the ``facts`` that stay fixed.

    A freed fact is null, and a missing value is never fixed."""
    choice = F.explode(F.sequence(F.lit(0), F.lit(2 ** len(facts) - 1)))
    fixed = {c: F.col("_choice").bitwiseAND(1 << i) != 0 for i, c in enumerate(facts)}
    possible = F.lit(True)
    for c in facts:
        possible = possible & (~fixed[c] | F.col(c).isNotNull())
    return (profiles.withColumn("_choice", choice).where(possible)
            .withColumns({c: F.when(fixed[c], F.col(c)) for c in facts})
            .groupBy(*PROFILE_FACTS).agg(F.sum("contacts").alias("contacts"), F.sum("subscribed").alias("subscribed")))


def common_profiles(labelled: DataFrame) -> DataFrame:
    """Contacts and subscribers of every profile with enough contacts, and of the empty profile.

    A contact matches one profile for each choice of facts, so at most ``SMALLEST_SHARE`` profiles
    a choice are common: some 51,000 rows at any size of the input.  Contacts are first counted
    per combination of all nine facts.  Three facts at a time are then freed and the counts added
    up, which keeps the number of rows far below 512 for each combination."""
    total = labelled.count()
    profiles = (labelled.select(*only_common_values(labelled, total), (F.col("y") == "yes").cast("long").alias("yes"))
                .groupBy(*PROFILE_FACTS).agg(F.count(F.lit(1)).alias("contacts"), F.sum("yes").alias("subscribed")))
    for start in range(0, len(PROFILE_FACTS), 3):
        profiles = with_facts_freed(profiles, PROFILE_FACTS[start:start + 3])
    return profiles.where(F.col("contacts") * SMALLEST_SHARE >= total).withColumn(
        "rate", F.col("subscribed") / F.col("contacts"))


def subscriber_profiles(current: DataFrame) -> DataFrame:
    """Every common profile with its subscription rate and ``gain``.

    The gain is what the profile's rate adds to the best rate among the profiles that fix one fact
    less, so a fact that doesn't matter gives none.  Profiles with one fact are compared with all
    contacts.  A smaller profile is always common too, so none is missing from the comparison."""
    labelled = current.where("y IS NOT NULL").select(*PROFILE_FACTS, "y")
    profiles = checkpointed(common_profiles(labelled))
    fixed = profiles.where(F.coalesce(*PROFILE_FACTS).isNotNull())
    one_freed = F.array(*[
        F.when(F.col(freed).isNotNull(), F.struct(*[
            (F.lit(None).cast("string") if c == freed else F.col(c)).alias(c) for c in PROFILE_FACTS]))
        for freed in PROFILE_FACTS])
    smaller = profiles.select(F.struct(*PROFILE_FACTS).alias("smaller"), F.col("rate").alias("smaller_rate"))
    return (fixed.withColumn("smaller", F.explode(F.array_compact(one_freed))).join(smaller, "smaller")
            .groupBy(*PROFILE_FACTS, "contacts", "subscribed", "rate")
            .agg((F.col("rate") - F.max("smaller_rate")).alias("gain")))


def subscriber_profiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiles that at least one labelled contact in a hundred matches."""
    contacts = bank_contacts(spark, tables_dir, ["contact_id", "loaded_at", "y", *PROFILE_FACTS])
    return subscriber_profiles(checkpointed(current_contacts(contacts)))


# ---- reference SQL (DuckDB) ---------------------------------------------------------

SUBSCRIBER_PROFILES_SQL = f"""
WITH labelled AS (
  SELECT * FROM bank_contacts
  QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY loaded_at DESC) = 1
), counted AS (SELECT * FROM labelled WHERE y IS NOT NULL),
profiles AS (
  SELECT {", ".join(PROFILE_FACTS)}, count(*) AS contacts, count(*) FILTER (WHERE y = 'yes') AS subscribed,
         count(*) FILTER (WHERE y = 'yes') / count(*) AS rate
  FROM counted GROUP BY CUBE ({", ".join(PROFILE_FACTS)})
  HAVING count(*) * 100 >= (SELECT count(*) FROM counted)
     AND {" AND ".join(f"({c} IS NOT NULL OR grouping({c}) = 1)" for c in PROFILE_FACTS)}
)
SELECT {", ".join(f"p.{c}" for c in PROFILE_FACTS)}, p.contacts, p.subscribed, p.rate,
       p.rate - max(s.rate) AS gain
FROM profiles p JOIN profiles s
  ON {" AND ".join(f"(s.{c} IS NULL OR s.{c} = p.{c})" for c in PROFILE_FACTS)}
 AND {" + ".join(f"(p.{c} IS NOT NULL)::INT" for c in PROFILE_FACTS)}
   = 1 + {" + ".join(f"(s.{c} IS NOT NULL)::INT" for c in PROFILE_FACTS)}
GROUP BY {", ".join(f"p.{c}" for c in PROFILE_FACTS)}, p.contacts, p.subscribed, p.rate
"""

"""Judging contacts by facts known before the call: a test on past quarters, and
the plan for the next campaign.

The model is one pipeline that takes contacts as delivered: text facts are
hashed into slots together with their column's name, so no dictionary is
learnt, and nulls and values never seen before need no special care.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabforge.operators import classify as C
from tabforge.operators.latest import current_contacts, latest_per_key
from tabforge.operators.running import in_ordered_parts, ranked, running_totals
from tabforge.plans.bank_models import split_part
from tabforge.session import work_path
from tabforge.sources.sinks import write_table
from tabforge.sources.tables import bank_contacts

#: Facts known before the call.  Its length, outcome and notes arise during it.
TEXT_FACTS = ["job", "marital", "education", "in_default", "housing", "loan", "contact", "month", "poutcome"]
NUMBER_FACTS = ["age", "balance", "campaign", "pdays", "previous"]
VERSION = ["contact_id", "client_id", "branch_id", "contacted_at", "loaded_at", "y"]
HASH_SLOTS = 1024

# Balances and counts have long tails; a logarithm keeps single rows from ruling the fit.
FACTS_STATEMENT = f"""
SELECT *, {", ".join(f"coalesce({c}, 'missing') AS fact_{c}" for c in TEXT_FACTS)},
       CASE WHEN age BETWEEN 18 AND 100 THEN CAST(floor(age / 10) AS STRING) ELSE 'missing' END AS fact_age,
       CAST(pdays >= 0 AS STRING) AS fact_known_client,
       CAST(signum(balance) * ln(1 + abs(balance)) AS DOUBLE) AS fact_balance,
       CAST(ln(1 + greatest(campaign, 0)) AS DOUBLE) AS fact_campaign,
       CAST(ln(1 + greatest(previous, 0)) AS DOUBLE) AS fact_previous
FROM __THIS__
"""
FACT_COLUMNS = [f"fact_{c}" for c in TEXT_FACTS + ["age", "known_client", "balance", "campaign", "previous"]]


def fact_stages() -> PipelineModel:
    """Turns raw contacts into vectors of their facts; it learns nothing from them."""
    return PipelineModel(stages=[SQLTransformer(statement=FACTS_STATEMENT), FeatureHasher(
        inputCols=FACT_COLUMNS, outputCol="facts", numFeatures=HASH_SLOTS)])


def fit_on_facts(labelled: DataFrame):
    """A model of subscribing, fitted on labelled contacts that have their ``facts``.

    The fit depends on the rows alone, not on how they are stored."""
    target = F.coalesce(F.col("y") == "yes", F.lit(False)).cast("double")
    return C.fit_on(labelled.select("contact_id", "facts", target.alias("target")),
                    C.logistic("facts", "target", reg=0.001, elastic_net=0.0, max_iter=20), key="contact_id")


def fit_outreach_model(labelled: DataFrame) -> PipelineModel:
    """A pipeline that gives raw contacts a probability of subscribing, fitted on labelled ones."""
    preparing = fact_stages()
    return PipelineModel(stages=[*preparing.stages, fit_on_facts(preparing.transform(labelled))])


def with_probability(model, contacts: DataFrame) -> DataFrame:
    scored = model.transform(contacts)
    return scored.select(*contacts.columns, C.probability_of("probability", 1).alias("p")).withColumnRenamed(
        "p", "probability")


def ranking_quality(scored: DataFrame) -> DataFrame:
    """One row: in which share of pairs a subscriber has a higher probability than a non-subscriber.

    Ties count half; rows without an outcome are left out.  Outcomes are counted per probability,
    then non-subscribers are added up along the probabilities, in ranges."""
    yes = (F.col("y") == "yes").cast("long")
    counts = (scored.where("y IS NOT NULL").groupBy("probability")
              .agg(F.sum(yes).alias("yes"), F.sum(1 - yes).alias("no")).withColumn("everyone", F.lit(1)))
    below = running_totals(in_ordered_parts(counts, [F.col("probability")]), ["everyone"], "part",
                           [F.col("probability")], {"so_far": (F.sum, F.col("no"))})
    won = F.sum(F.col("yes") * (F.col("so_far") - F.col("no") / 2))
    pairs = F.sum("yes").cast("double") * F.sum("no")
    return below.agg(F.sum("yes").alias("subscribers"), F.sum("no").alias("others"),
                     F.when(pairs > 0, won / pairs).alias("pairs_ranked_right"))


# ---- past quarters, judged by what was known before them -------------------------------

def forward_test(contacts: DataFrame) -> DataFrame:
    """Every current contact of a quarter, judged by a model of the contacts known at its start.

    The first quarter has no past; one whose past lacks subscribers or others gives no rows."""
    spark = contacts.sparkSession
    # Copies of a delivery follow each other, so all but the last are replaced at their own time.
    replaced_at = F.lead("loaded_at").over(Window.partitionBy("contact_id").orderBy("loaded_at"))
    versions = (contacts.select(*dict.fromkeys(VERSION + TEXT_FACTS + NUMBER_FACTS))
                .withColumn("replaced_at", replaced_at).where("replaced_at IS NULL OR replaced_at > loaded_at")
                .withColumn("quarter_start", F.trunc("contacted_at", "quarter")))
    # A version takes part in the fits of many quarters, so its facts are kept as a vector.
    versions = write_table(fact_stages().transform(versions).select(
        "contact_id", "contacted_at", "loaded_at", "replaced_at", "quarter_start", "y", "facts"),
        work_path(spark, "contact_versions"))
    current = versions.where("replaced_at IS NULL")
    # One row per quarter.
    quarters = sorted(r.quarter_start for r in current.select("quarter_start").distinct().collect())
    tested = work_path(spark, "forward_test")
    columns = "contact_id long, quarter_start date, trained_on long, probability double, y string"
    write_table(spark.createDataFrame([], columns), tested)
    for quarter in quarters[1:]:
        start = F.lit(quarter).cast("timestamp_ntz")
        known = versions.where((F.col("loaded_at") < start) & (F.col("contacted_at") < start)
                               & (F.col("replaced_at").isNull() | (F.col("replaced_at") >= start))
                               & F.col("y").isNotNull())
        rows, subscribed = known.agg(F.count(F.lit(1)), F.count_if(F.col("y") == "yes")).first()
        if 0 < subscribed < rows:
            scored = with_probability(fit_on_facts(known), current.where(F.col("quarter_start") == quarter))
            write_table(scored.select("contact_id", "quarter_start", F.lit(rows).cast("long").alias("trained_on"),
                                      "probability", "y"), tested, mode="append")
    return spark.read.parquet(tested)


def lift_by_quarter(tested: DataFrame) -> DataFrame:
    """Subscription rate of each quarter's labelled contacts, and of the tenth that scored highest."""
    labelled = ranked(tested.where("y IS NOT NULL"), ["quarter_start"],
                      [F.col("probability").desc(), F.col("contact_id")], "place")
    # One row per quarter.
    sizes = labelled.groupBy("quarter_start").agg(F.count(F.lit(1)).alias("labelled"))
    yes = (F.col("y") == "yes").cast("double")
    return (labelled.join(sizes, "quarter_start").groupBy("quarter_start")
            .agg(F.max("labelled").alias("labelled"), F.avg(yes).alias("rate"),
                 F.avg(F.when(F.col("place") <= F.ceil(F.col("labelled") / 10), yes)).alias("top_tenth_rate")))


def forward_test_job(spark: SparkSession, tables_dir: str, report: str | None = None) -> DataFrame:
    """Each quarter's contacts as judged beforehand; the rates per quarter are written to ``report``."""
    tested = forward_test(bank_contacts(spark, tables_dir))
    write_table(lift_by_quarter(tested), report or work_path(spark, "forward_test_report"))
    return tested.drop("y")


# ---- the next campaign ------------------------------------------------------------------

def call_plan(current: DataFrame, model: PipelineModel) -> DataFrame:
    """Each branch's clients who never subscribed, ranked by their chance of subscribing.

    A client belongs to the branch of its last call and is judged by that call's facts."""
    subscribed = current.where("y = 'yes'").select("client_id").distinct()
    last_calls = latest_per_key(current.join(subscribed, "client_id", "left_anti"), ["client_id"],
                                ["contacted_at", "contact_id"])
    scored = with_probability(model, last_calls).select("client_id", "branch_id", "probability")
    return ranked(scored, ["branch_id"], [F.col("probability").desc(), F.col("client_id")], "call_rank")


def call_plan_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The call plan, written to ``<out>/plan`` with its model (``<out>/model``) and how well the same
    model ranks held-out contacts when fitted on the others (``<out>/quality``)."""
    out = out or work_path(spark, "call_plan")
    current = write_table(current_contacts(bank_contacts(spark, tables_dir).select(
        *dict.fromkeys(VERSION + TEXT_FACTS + NUMBER_FACTS))), f"{out}/current")
    labelled = current.where("y IS NOT NULL")
    held_out = with_probability(fit_outreach_model(labelled.where(split_part() == "train")),
                                labelled.where(split_part() == "test"))
    write_table(ranking_quality(held_out), f"{out}/quality")
    fit_outreach_model(labelled).write().overwrite().save(f"{out}/model")
    return write_table(call_plan(current, PipelineModel.load(f"{out}/model")), f"{out}/plan")

"""Client history, call attempts, client master and category drift against reference SQL, on the
test tables and on contacts made up for the tests."""

from __future__ import annotations

import os
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from conftest import assert_matches_sql
from tabforge.operators import cluster
from tabforge.operators.running import ranked
from tabforge.plans import category_drift as drift
from tabforge.plans import client_history as history
from tabforge.sources.tables import bank_contacts

CASES = [
    (history.history_features_job, history.HISTORY_FEATURES_SQL),
    (history.call_attempts_job, history.CALL_ATTEMPTS_SQL),
    (history.client_master_job, history.CLIENT_MASTER_SQL),
    (drift.category_drift_job, drift.CATEGORY_DRIFT_SQL),
]
IDS = [job.__name__ for job, _ in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    tables = os.path.join(data_root, folder)
    assert_matches_sql(job(spark, tables), sql, tables)


@pytest.fixture(scope="module")
def made_up_dir(spark, data_root, tmp_path_factory):
    """Few clients with many deliveries: corrected call times, changed clients, calls and loads at the
    same moment, months without calls, odd spaces and copies."""
    rng, start = random.Random(2), datetime(2024, 1, 30)
    words = [None, "", " ", "unknown", "Yes", " yes ", "　NO\n", "no", "Élan", "élan\t"]
    rows = []
    for contact in range(300):
        client = rng.choice([1, 1, 1, 2, 3, 4])
        called = start + timedelta(days=rng.choice([0, 1, 2, 30, 31, 32, 100, 101, 131]), hours=rng.randrange(3))
        for version in range(rng.choice([1, 1, 2, 3])):
            loaded = called + timedelta(days=rng.choice([0, 1, 40]) + version, hours=version)
            if version and rng.random() < 0.3:
                called += timedelta(days=rng.choice([-40, -1, 1, 35]))
            if version and rng.random() < 0.1:
                client = rng.choice([1, 2])
            row = (contact, client, called, loaded, rng.choice(["yes", "no", "no", None]), rng.choice([None, 17, 18, 40]),
                   *[rng.choice(words) for _ in range(6)], rng.choice([None, -5, 70]), rng.randrange(3), 0, "success")
            rows += [row] * rng.choice([1, 1, 2])
    contacts = spark.createDataFrame(rows, (
        "contact_id long, client_id long, contacted_at timestamp_ntz, loaded_at timestamp_ntz, y string, age int, "
        "job string, marital string, education string, in_default string, housing string, loan string, "
        "balance long, pdays int, previous int, poutcome string"))
    # Deliveries of one contact at the same moment are copies, so one of them stands for all.
    contacts = contacts.groupBy("contact_id", "loaded_at").agg(F.min(F.struct("*")).alias("r")).select("r.*")
    folder = tmp_path_factory.mktemp("contacts")
    contacts.unionByName(contacts.where("contact_id % 3 = 0")).coalesce(1).toPandas().to_parquet(
        folder / "bank_contacts.parquet", index=False, coerce_timestamps="us")
    return str(folder)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_job_matches_sql_on_corrected_contacts(spark, made_up_dir, job, sql):
    assert_matches_sql(job(spark, made_up_dir), sql, made_up_dir)


def test_later_deliveries_never_change_known_history(spark, made_up_dir):
    contacts = bank_contacts(spark, made_up_dir).where("contact_id < 150")
    late = (contacts.dropDuplicates(["contact_id"]).withColumn("loaded_at", F.lit("2030-01-01").cast("timestamp_ntz"))
            .withColumn("contact_id", F.col("contact_id") + 1000).withColumn("y", F.lit("yes")))

    def known(rows):
        return {tuple(r) for r in history.history_features(rows).where("contact_id < 1000").collect()}

    assert known(contacts) == known(contacts.unionByName(late))


def test_empty_contacts_give_empty_results(spark, medium_dir):
    none = bank_contacts(spark, medium_dir).limit(0)
    for report in (history.history_features, history.call_attempts, history.client_master, drift.category_drift):
        assert report(none).collect() == []


def test_ranks_have_no_gaps_in_groups_spread_over_partitions(spark):
    rows = spark.range(5000).select("id", F.when(F.col("id") % 10 < 8, 1).otherwise(F.col("id") % 7).alias("g"),
                                    (F.hash("id") % 50).alias("score"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = ranked(rows, ["g"], [F.col("score").desc(), F.col("id")], "place").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    groups: dict[int, list] = {}
    for r in sorted(got, key=lambda r: (r.g, -r.score, r.id)):
        groups.setdefault(r.g, []).append(r.place)
    assert all(places == list(range(1, len(places) + 1)) for places in groups.values())
    assert sum(map(len, groups.values())) == 5000


def test_facts_are_counted_in_tasks_of_bounded_size(spark, small_dir, monkeypatch):
    monkeypatch.setattr(cluster, "ROWS_PER_PARTITION", 50)
    contacts = bank_contacts(spark, small_dir)
    plan = history.client_master(contacts)._jdf.queryExecution().executedPlan().toString()
    assert f", {-(-contacts.count() // 50)}), REPARTITION_BY_NUM" in plan

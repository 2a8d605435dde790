"""The forward test and the call plan: what models may know, ranking quality and ranks."""

from __future__ import annotations

import os
from itertools import product

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tabforge.plans import flowers, outreach
from tabforge.operators.latest import current_contacts
from tabforge.sources.tables import bank_contacts, flower_samples


@pytest.fixture(scope="module")
def contacts(spark, medium_dir):
    return bank_contacts(spark, medium_dir)


@pytest.fixture(scope="module")
def tested(contacts):
    return outreach.forward_test(contacts)


def test_forward_test_judges_every_contact_but_the_first_quarters(tested, contacts):
    current = current_contacts(contacts).withColumn("quarter_start", F.trunc("contacted_at", "quarter"))
    first = current.agg(F.min("quarter_start")).first()[0]
    expected = current.where(F.col("quarter_start") != first).select("contact_id", "quarter_start")
    got = tested.select("contact_id", "quarter_start")
    assert got.count() == expected.count() and got.exceptAll(expected).count() == 0
    assert tested.where("probability IS NULL OR probability NOT BETWEEN 0 AND 1").count() == 0
    assert outreach.ranking_quality(tested).first().pairs_ranked_right >= 0.55


def test_rows_loaded_later_never_change_an_earlier_model(spark, tested, contacts):
    """Deliveries from 2025 on, with outcomes turned round, leave the models of 2024 as they were."""
    moment = F.lit("2025-01-01").cast("timestamp_ntz")
    turned = F.when(F.col("loaded_at") < moment, F.col("y")).otherwise(
        F.when(F.col("y") == "yes", "no").otherwise("yes"))
    changed = outreach.forward_test(contacts.where("contacted_at < '2025-04-01'").withColumn("y", turned))

    def judged(rows):
        rows = rows.where("quarter_start <= '2025-01-01'").select("contact_id", "trained_on", "probability")
        return {r.contact_id: (r.trained_on, r.probability) for r in rows.collect()}

    before, after = judged(tested), judged(changed)
    shared = before.keys() & after.keys()
    assert len(shared) > 5000 and all(before[c] == after[c] for c in shared)


def test_facts_are_hashed_once_for_all_quarters(contacts, tested, monkeypatch):
    made = []
    hasher = outreach.FeatureHasher
    monkeypatch.setattr(outreach, "FeatureHasher", lambda **how: made.append(how) or hasher(**how))
    again = outreach.forward_test(contacts.unionByName(contacts.where("contact_id % 3 = 0")))
    assert len(made) == 1
    assert again.count() == tested.count() and again.exceptAll(tested).isEmpty()


def test_lift_matches_sorting(tested):
    rows = [r for r in tested.collect() if r.y is not None]
    for report in outreach.lift_by_quarter(tested).collect():
        own = sorted((r for r in rows if r.quarter_start == report.quarter_start),
                     key=lambda r: (-r.probability, r.contact_id))
        top = own[:-(-len(own) // 10)]
        assert report.labelled == len(own)
        assert report.rate == pytest.approx(sum(r.y == "yes" for r in own) / len(own))
        assert report.top_tenth_rate == pytest.approx(sum(r.y == "yes" for r in top) / len(top))


def test_ranking_quality_matches_all_pairs(spark):
    rows = [(i, (i * 7 % 11) / 10, ["yes", "no", "no", None, " yes"][i % 5]) for i in range(60)]
    yes = [p for _, p, y in rows if y == "yes"]
    no = [p for _, p, y in rows if y not in (None, "yes")]
    won = sum((a > b) + (a == b) / 2 for a, b in product(yes, no))
    scored = spark.createDataFrame(rows, "contact_id long, probability double, y string")
    got = outreach.ranking_quality(scored).first()
    assert (got.subscribers, got.others) == (len(yes), len(no))
    assert got.pairs_ranked_right == pytest.approx(won / len(yes) / len(no))
    assert outreach.ranking_quality(scored.where("y = 'yes'")).first().pairs_ranked_right is None


def test_call_plan_ranks_clients_without_a_subscription(spark, data_root, contacts, tmp_path):
    tables = os.path.join(data_root, "sf0.01")
    plan = [r.asDict() for r in outreach.call_plan_job(spark, tables, str(tmp_path)).collect()]
    clients: dict[int, list] = {}
    for r in current_contacts(contacts).collect():
        clients.setdefault(r.client_id, []).append(r)
    open_clients = {c: max(rows, key=lambda r: (r.contacted_at, r.contact_id)).branch_id
                    for c, rows in clients.items() if all(r.y != "yes" for r in rows)}
    assert {r["client_id"]: r["branch_id"] for r in plan} == open_clients and len(plan) == len(open_clients)
    places: dict[int, int] = {}
    for r in sorted(plan, key=lambda r: (r["branch_id"], -r["probability"], r["client_id"])):
        places[r["branch_id"]] = places.get(r["branch_id"], 0) + 1
        assert r["call_rank"] == places[r["branch_id"]]
    assert spark.read.parquet(f"{tmp_path}/quality").first().pairs_ranked_right >= 0.55


def test_saved_species_model_takes_samples_as_delivered(spark, medium_dir, tmp_path):
    filled = {r.sample_id: r for r in flowers.fill_missing_job(spark, medium_dir, str(tmp_path)).collect()}
    names = set(flowers.RECOGNISED)
    assert all(r.species_predicted in names and r.species == (r.species_given or r.species_predicted)
               for r in filled.values())
    accuracy = spark.read.parquet(f"{tmp_path}/accuracy").first()
    assert accuracy.accuracy >= 0.85 and accuracy.error == pytest.approx(1 - accuracy.accuracy)
    set_aside = {r.sample_id for r in spark.read.parquet(f"{tmp_path}/quarantine").collect()}
    samples = flower_samples(spark, medium_dir)
    scored = PipelineModel.load(f"{tmp_path}/model").transform(samples).collect()
    assert {r.sample_id for r in scored} == filled.keys() | set_aside and set_aside
    assert all(filled[r.sample_id].species_predicted == r.species_predicted for r in scored if r.sample_id in filled)

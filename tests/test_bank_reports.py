"""Contact reports against reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import math
import re

import pytest
from pyspark.sql import functions as F

from conftest import assert_matches_sql, duckdb_rows
from tabforge.operators import cluster
from tabforge.operators.latest import latest_per_key
from tabforge.plans import bank_reports as R
from tabforge.sources import sinks

SQL_CASES = [
    (R.client_summary_job, R.CLIENT_SUMMARY_SQL),
    (R.monthly_outcomes_job, R.MONTHLY_OUTCOMES_SQL),
    (R.branch_outcomes_job, R.BRANCH_OUTCOMES_SQL),
    (R.label_balance_job, R.LABEL_BALANCE_SQL),
    (R.rule_baseline_job, R.RULE_BASELINE_SQL),
    (R.conversion_by_category_job, R.CONVERSION_BY_CATEGORY_SQL),
    (R.category_index_job, R.CATEGORY_INDEX_SQL),
    (R.category_cardinality_job, R.CATEGORY_CARDINALITY_SQL),
    (R.split_seeded_job, R.SPLIT_SEEDED_SQL),
    (R.split_balance_job, R.SPLIT_BALANCE_SQL),
    (R.late_arrivals_job, R.LATE_ARRIVALS_SQL),
    (R.dedup_job, R.DEDUP_SQL),
    (R.contact_changes_job, R.CONTACT_CHANGES_SQL),
    (R.column_profile_job, R.COLUMN_PROFILE_SQL),
    (R.validate_job, R.VALIDATION_SQL),
    (R.preview_job, R.PREVIEW_SQL),
    (R.first_row_job, R.FIRST_ROW_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[j.__name__ for j, _ in SQL_CASES])
def test_report_matches_sql(spark, medium_dir, job, sql):
    assert_matches_sql(job(spark, medium_dir), sql, medium_dir)


@pytest.mark.parametrize("job,sql", SQL_CASES[:8], ids=[j.__name__ for j, _ in SQL_CASES[:8]])
def test_report_on_odd_rows(spark, data_root, job, sql):
    odd = f"{data_root}/odd"
    assert_matches_sql(job(spark, odd), sql, odd)


def test_quantiles_within_rank_error(spark, medium_dir):
    got = {(r.measure, r.probability): r.value
           for r in R.balance_quantiles_job(spark, medium_dir).collect()}
    assert len(got) == 14
    for measure in ("balance", "duration"):
        _, rows = duckdb_rows(f"SELECT {measure} FROM ({R.CURRENT_CONTACTS_SQL}) c "
                              f"WHERE {measure} IS NOT NULL ORDER BY 1", medium_dir)
        values = [r[0] for r in rows]
        n = len(values)
        for p in (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99):
            v = got[(measure, p)]
            first = values.index(v) + 1
            last = n - values[::-1].index(v)
            target = math.ceil(p * n)
            assert first - 0.001 * n <= target <= last + 0.001 * n


def test_distinct_clients_within_five_percent(spark, medium_dir):
    got = {r.month_start: r.clients for r in R.distinct_clients_job(spark, medium_dir).collect()}
    _, rows = duckdb_rows("SELECT CAST(date_trunc('month', contacted_at) AS DATE), "
                          "count(DISTINCT client_id) FROM bank_contacts GROUP BY 1", medium_dir)
    assert set(got) == {r[0] for r in rows}
    for month, exact in rows:
        assert abs(got[month] - exact) <= 0.05 * exact


def test_random_split_covers_every_contact_once(spark, medium_dir):
    parts = R.split_random_job(spark, medium_dir)
    n = parts.count()
    assert parts.select("contact_id").distinct().count() == n
    train = parts.where(F.col("part") == "train").count()
    assert abs(train - 0.7 * n) <= 4 * math.sqrt(0.21 * n) + 1


def test_seeded_split_ignores_layout(spark, medium_dir):
    a = R.split_seeded_job(spark, medium_dir)
    b = R.split_seeded(a.select("contact_id").repartition(5).unionByName(a.select("contact_id")))
    assert sorted(a.collect()) == sorted(b.collect())


def test_upsert_is_idempotent_and_order_free(spark, small_dir):
    from tabforge.session import work_path
    contacts = spark.read.parquet(f"{small_dir}/bank_contacts.parquet")
    once = R.upsert_job(spark, small_dir)
    target = work_path(spark, "test_upsert")
    windows = R.load_windows(contacts, 3)
    # Later deliveries first, then everything again: the table must not change.
    for start, end in reversed(windows):
        R.upsert_contacts(contacts.where((F.col("loaded_at") >= F.lit(start))
                                         & (F.col("loaded_at") <= F.lit(end))), target)
    again = R.upsert_contacts(contacts, target).select(*once.columns)
    assert sorted(once.collect()) == sorted(again.collect())
    assert again.count() == again.select("contact_id").distinct().count()


def test_column_profile_deals_rows_out_before_it_collects_values(spark, small_dir, monkeypatch):
    monkeypatch.setattr(cluster, "ROWS_PER_PARTITION", 100)
    contacts = spark.read.parquet(f"{small_dir}/bank_contacts.parquet")
    profile = R.column_profile(contacts)
    plan = profile._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(rf"RepartitionByExpression \[contact_id#\d+L?\], {-(-contacts.count() // 100)}\b", plan)
    assert_matches_sql(profile, R.COLUMN_PROFILE_SQL, small_dir)


@pytest.mark.parametrize("limits", [{}, {"MAX_REPEATED_KEYS": 0}, {"MAX_FILES_PER_BUCKET": 0}])
def test_merge_moves_only_stored_rows_that_arrive_again(spark, tmp_path, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(sinks, name, value)

    def merge(rows):
        updates = spark.createDataFrame(rows, "id long, version int, text string")
        moved = []
        monkeypatch.setattr(sinks, "latest_per_key",
                            lambda df, *how: moved.append(df.count()) or latest_per_key(df, *how))
        table = sinks.merge_latest(updates, f"{tmp_path}/table", ["id"], ["version"], bucket_count=4)
        return moved[-1], {r.id: (r.version, r.text) for r in table.collect()}, table.count()

    merge([(i, 1, "a") for i in range(1000)] + [(None, 1, "a")])
    moved, table, rows = merge([(i, i % 2 * 2, "b") for i in range(990, 1100)] + [(None, 2, "b")])
    assert moved == (111 + 11 if not limits else 111 + 1001)
    expected = {i: (1, "a") for i in range(1000)} | {i: (i % 2 * 2, "b") for i in range(990, 1100)
                                                     if i >= 1000 or i % 2} | {None: (2, "b")}
    assert table == expected and rows == len(expected)

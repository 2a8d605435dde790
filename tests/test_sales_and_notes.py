"""Note words, settling figures and order segments against reference SQL and the laws of segments."""

from __future__ import annotations

import os

import numpy as np
import pytest

from conftest import assert_matches_sql, duckdb_rows
from tabforge.operators import running
from tabforge.plans import note_words, order_segments, settling

CASES = [(note_words.note_features_job, note_words.NOTE_FEATURES_SQL),
         (settling.figures_settling_job, settling.FIGURES_SETTLING_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    tables = os.path.join(data_root, folder)
    assert_matches_sql(job(spark, tables), sql, tables)


def test_note_words_are_split_at_every_kind_of_space(spark):
    # Notes made up for the test; the second delivery replaces the first.
    notes = [(1, 1, "old"), (1, 2, "Ring RING ring! Élan\t\n"), (2, 1, "  "), (3, 1, None), (4, 1, "élan")]
    words = note_words.note_words(spark.createDataFrame(notes, "contact_id long, loaded_at int, call_notes string"))
    assert {tuple(r) for r in words.collect()} == {(1, "ring", 2), (1, "ring!", 1), (1, "élan", 1), (4, "élan", 1)}
    entries = note_words.word_dictionary(words).orderBy("word_index").collect()
    assert [tuple(r) for r in entries] == [("élan", 0, 2), ("ring", 1, 1), ("ring!", 2, 1)]
    assert note_words.word_dictionary(words.limit(0)).collect() == []


def test_customers_are_in_the_segment_with_the_nearest_centre(spark, medium_dir, tmp_path):
    segments = order_segments.order_segments_job(spark, medium_dir, str(tmp_path))
    rows = segments.toPandas().sort_values("customer_id")
    names, expected = duckdb_rows(order_segments.SPEND_BY_TYPE_SQL, medium_dir)
    assert rows.columns.tolist() == [*names, "cluster"] and len(rows) == len(expected)
    assert np.allclose(rows[names].to_numpy(), np.array(sorted(expected)), rtol=1e-9)
    spend, cluster = rows[order_segments.SPEND_COLUMNS].to_numpy(), rows["cluster"].to_numpy()
    centres = np.array([spend[cluster == k].mean(axis=0) for k in range(3)])
    nearest = ((spend[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == cluster).mean() >= 0.98
    assert spark.read.parquet(f"{tmp_path}/segments").count() == 3


def test_running_totals_without_groups_carry_over_parts(spark):
    from pyspark.sql import functions as F
    rows = spark.range(100).withColumn("part", F.floor(F.col("id") / 7))
    got = running.running_totals(rows, [], "part", [F.col("id")], {"so_far": (F.sum, F.col("id")),
                                                                   "most": (F.max, -F.col("id"))}).collect()
    assert all(r.so_far == r.id * (r.id + 1) // 2 and r.most == 0 for r in got) and len(got) == 100


def test_words_are_counted_within_each_note(spark):
    rows = spark.createDataFrame([(1, 1, "b a b")], "contact_id long, loaded_at int, call_notes string")
    words = note_words.note_words(rows)
    assert "Aggregate" not in words._jdf.queryExecution().executedPlan().toString()
    assert {tuple(r) for r in words.collect()} == {(1, "a", 1), (1, "b", 2)}

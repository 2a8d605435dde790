"""Flower jobs: reference SQL, class-code edge cases, and model accuracy."""

from __future__ import annotations

import pytest

from conftest import assert_matches_sql
from tabforge.functions.recode import (binary_label, fill_null, remap_values,
                                       species_contains_code, species_exact_code)
from tabforge.plans import flowers as Fl

SQL_CASES = [
    (Fl.clean_records_job, Fl.CLEAN_RECORDS_SQL),
    (Fl.column_profile_job, Fl.COLUMN_PROFILE_SQL),
    (Fl.species_means_job, Fl.SPECIES_MEANS_SQL),
    (Fl.code_contains_job, Fl.CODE_CONTAINS_SQL),
    (Fl.value_codes_job, Fl.VALUE_CODES_SQL),
    (Fl.label_index_job, Fl.LABEL_INDEX_SQL),
    (Fl.feature_vectors_job, Fl.FEATURE_VECTORS_SQL),
    (Fl.split_seeded_job, Fl.SPLIT_SEEDED_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[j.__name__ for j, _ in SQL_CASES])
def test_matches_sql(spark, medium_dir, job, sql):
    assert_matches_sql(job(spark, medium_dir), sql, medium_dir)


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[j.__name__ for j, _ in SQL_CASES])
def test_matches_sql_on_odd_rows(spark, data_root, job, sql):
    assert_matches_sql(job(spark, f"{data_root}/odd"), sql, f"{data_root}/odd")


def test_exact_codes(spark):
    df = spark.createDataFrame([("Iris-virginica",), ("xIris-virginica",), ("iris-virginica",),
                                (None,), ("Iris-versicolor",), (" Iris-virginica",)], "species string")
    got = [r[0] for r in df.select(species_exact_code("species")).collect()]
    assert got == [2.0, 3.0, 3.0, 3.0, 1.0, 3.0]


def test_contains_codes(spark):
    df = spark.createDataFrame([("xIris-setosa",), ("Iris-virginica Iris-setosa",), ("iris-setosa",),
                                (None,), ("IRIS-SETOSA",), ("xIris-versicolor",), ("Iris-virginica",)],
                               "species string")
    got = [r[0] for r in df.select(species_contains_code("species")).collect()]
    assert got == [1.0, 1.0, 2.0, 2.0, 2.0, 2.0, 3.0]


def test_label_and_remap(spark):
    df = spark.createDataFrame([("yes",), ("no",), ("YES",), (None,)], "y string")
    labels = [r[0] for r in df.select(binary_label("y", "yes")).collect()]
    assert labels == [1, 2, 2, 2]
    df2 = spark.createDataFrame([(1,), (2,), (2,), (None,)], "label int")
    assert [r[0] for r in df2.select(remap_values("label", {2: 0})).collect()] == [1, 0, 0, None]


def test_fill_null_keeps_nan(spark):
    df = spark.createDataFrame([(float("nan"),), (None,), (1.0,)], "x double")
    got = [r[0] for r in df.select(fill_null("x")).collect()]
    assert got[0] != got[0] and got[1:] == [0.0, 1.0]


def test_class_among_features_is_rejected(spark, small_dir):
    records = Fl.clean_records(spark.read.parquet(f"{small_dir}/flower_samples.parquet"))
    with pytest.raises(ValueError):
        Fl.feature_vectors(records, ["sepal_length", "species_code"])


def test_forest_accuracy(spark, medium_dir):
    good, _ = Fl.feature_vectors(Fl.clean_records(
        spark.read.parquet(f"{medium_dir}/flower_samples.parquet")))
    predictions, metrics, _ = Fl.train_forest(good, "sample_id")
    m = metrics.first()
    assert m.accuracy >= 0.85 and m.error == pytest.approx(1 - m.accuracy)
    test_ids = Fl.split_seeded_job(spark, medium_dir).where("part_7030 = 'test'")
    assert predictions.count() == test_ids.join(good, "sample_id", "left_semi").count()
    decoded = predictions.selectExpr("CAST(species_code AS STRING) = predicted_label AS hit",
                                     "prediction").collect()
    assert sum(r.hit for r in decoded) / len(decoded) == pytest.approx(m.accuracy)


def test_network_accuracy(spark, medium_dir):
    predictions, metrics, _ = Fl.train_network(
        Fl.network_input(spark.read.parquet(f"{medium_dir}/flower_samples.parquet")), "sample_id")
    assert metrics.first().accuracy >= 0.85
    rows = predictions.collect()
    assert sum(r.code == r.predicted_code for r in rows) / len(rows) >= 0.85


def test_forest_importance_covers_the_measures(spark, small_dir):
    rows = Fl.forest_importance_job(spark, small_dir).collect()
    assert [r.feature for r in rows] == ["sepal_length", "sepal_width", "petal_length", "petal_width"]
    assert sum(r.importance for r in rows) == pytest.approx(1.0)


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_forest_confusion_brute_force(spark, medium_dir, data_root, which):
    tables = medium_dir if which == "medium" else f"{data_root}/odd"
    rows = Fl.forest_confusion_job(spark, tables).collect()
    good, _ = Fl.feature_vectors(Fl.clean_records(
        spark.read.parquet(f"{tables}/flower_samples.parquet")))
    predictions, metrics, _ = Fl.train_forest(good, "sample_id")
    pdf = predictions.toPandas()
    pdf["predicted_code"] = pdf["predicted_label"].astype(float)
    counts = pdf.groupby(["species_code", "predicted_code"]).size()
    assert {(r.actual_code, r.predicted_code): r.samples for r in rows} == \
        {k: int(v) for k, v in counts.items()}
    actual_totals = pdf.groupby("species_code").size()
    predicted_totals = pdf.groupby("predicted_code").size()
    for r in rows:
        assert r.share_of_actual == pytest.approx(r.samples / actual_totals[r.actual_code])
        assert r.share_of_predicted == pytest.approx(r.samples / predicted_totals[r.predicted_code])
    hits = sum(r.samples for r in rows if r.actual_code == r.predicted_code)
    assert hits / len(pdf) == pytest.approx(metrics.first().accuracy)

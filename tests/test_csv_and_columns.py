"""CSV readers, column operators, generic splits and pipeline fitting."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.sql import functions as F

from tabforge.operators import classify as C
from tabforge.operators.columns import cast_column, derive_column, project
from tabforge.operators.split import split_random, split_seeded
from tabforge.sources.csv import (csv_declared, csv_delimited, csv_headerless, csv_inferred,
                                  rename_positional)


def _write(text: str, name: str = "data.csv") -> str:
    folder = tempfile.mkdtemp(prefix="tabforge-csv-")
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


# Made-up lines: a good row, a missing field, a non-number, a short line and
# a line with an extra field.
SAMPLE = "1.5,2,a\n2.5,,b\nxx,4,c\n3.5\n4.5,5,d,extra\n"


def test_declared_schema_with_header_drops_first_line(spark):
    df = csv_declared(spark, _write(SAMPLE), "x double, y double, s string", header=True)
    assert [tuple(r) for r in df.collect()] == [(2.5, None, "b"), (None, 4.0, "c"),
                                                (3.5, None, None), (4.5, 5.0, "d")]


def test_headerless_inferred_types(spark):
    df = csv_headerless(spark, _write(SAMPLE))
    assert [(f.name, f.dataType.simpleString()) for f in df.schema.fields] == [
        ("_c0", "string"), ("_c1", "int"), ("_c2", "string")]
    named = csv_headerless(spark, _write(SAMPLE), ["a", "b", "c"])
    assert named.columns == ["a", "b", "c"]
    with pytest.raises(ValueError):
        rename_positional(df, ["only_one"])


def test_semicolon_file_keeps_quoted_delimiter(spark):
    df = csv_delimited(spark, _write('"n";"t";"f";"big"\n1;"a;b";"yes";3000000000\n'))
    row = df.first()
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["int", "string", "string", "bigint"]
    assert row.t == "a;b"


def test_inferred_header(spark):
    df = csv_inferred(spark, _write("Fresh,Milk\n1,2\n3,4\n"))
    assert df.columns == ["Fresh", "Milk"] and df.agg(F.sum("Milk")).first()[0] == 6


def test_column_operators(spark):
    df = spark.createDataFrame([("1", "x"), ("oops", "y")], "a string, b string")
    out = cast_column(derive_column(df, "c", F.upper("b")), "a", "int")
    assert [tuple(r) for r in project(out, ["c", "a"]).collect()] == [("X", 1), ("Y", None)]


def test_seeded_split_is_layout_free_and_keyed(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "k")
    a = split_seeded(df, "k", [0.6, 0.4], 1234)
    b = split_seeded(df.repartition(7).union(df), "k", [0.6, 0.4], 1234).distinct()
    assert sorted(a.collect()) == sorted(b.collect())
    train = a.where(F.col("part") == "train").count()
    assert abs(train - 3000) < 4 * math.sqrt(5000 * 0.24)


def test_random_split_covers_once(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "k")
    parts = split_random(df, "k", [0.7, 0.3])
    assert parts.count() == 5000
    train = parts.where(F.col("part") == "train").count()
    assert abs(train - 3500) <= 4 * math.sqrt(0.21 * 5000) + 1


def test_label_index_ties_sort_as_text(spark):
    df = spark.createDataFrame([(9,), (10,), (2,), (2,), (-1,)], "v int")
    model = C.label_indexer(df.select(F.col("v").cast("string").alias("v")), "v")
    assert model.labels == ["2", "-1", "10", "9"]


def test_label_index_unseen_value_raises(spark):
    model = C.label_indexer(spark.createDataFrame([("a",), ("b",)], "v string"), "v")
    with pytest.raises(Exception):
        model.transform(spark.createDataFrame([("z",)], "v string")).collect()


def test_fit_pipeline_keeps_fitted_stages(spark):
    df = spark.createDataFrame([("a", 1.0, 0.0), ("b", 2.0, 1.0), ("a", 3.0, 0.0)], "s string, x double, y double")
    fitted = StringIndexer(inputCol="s", outputCol="si").fit(df)
    model = C.fit_pipeline(df, [fitted, VectorAssembler(inputCols=["si", "x"], outputCol="f")])
    assert model.stages[0] is fitted
    assert model.transform(df).select("f").count() == 3

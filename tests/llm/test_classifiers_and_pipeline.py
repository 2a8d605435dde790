"""Held-out accuracy of the classifiers, and the pipeline's effect on the documents."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tabforge.llm import queries


@pytest.mark.parametrize("job, label, least", [(queries.quality_scores, "quality", 0.95),
                                               (queries.toxicity_scores, "toxic", 0.9)])
def test_held_out_accuracy(spark, data_root, job, label, least):
    tables = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    rows = job(spark, tables).where("held_out").join(labels, "doc_id").collect()
    assert sum(r.predicted == r[label] for r in rows) >= least * len(rows)


def test_pipeline_stages_keep_the_columns(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_dir)
        assert docs.columns == columns
        docs = docs.checkpoint()
    assert 0.5 * before < docs.count() < before
    mixed = corpus_pipeline.STAGES[-1][1](spark, docs, small_dir)
    assert mixed.select("doc_id").distinct().count() >= 0.95 * docs.count()

"""Prepare a training corpus: clean, deduplicate, decontaminate, mask secrets, mix.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, tables_dir)``
and returns a DataFrame; all but the last keep the columns of the documents.
``run`` writes each step's result as Parquet and passes it on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.llm import decontaminate, mixing, near_dedup, quality_rules, secrets
from tabforge.llm.text_chunks import bound_text_batches
from tabforge.session import work_path
from tabforge.sources.sinks import write_table
from tabforge.sources.tables import read_table


def with_text(docs: DataFrame, text) -> DataFrame:
    """The documents with a new text and its length."""
    return docs.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long"))


def clean_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove failing lines; drop the documents that the quality rules reject."""
    bound_text_batches(spark)
    # Exploding an array of one keeps the optimizer from judging each text again for the filter.
    judged = docs.withColumn("_report", F.explode(F.array(quality_rules.report_column("text"))))
    return with_text(judged.where("_report.kept"), F.col("_report.clean_text")).drop("_report")


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    bound_text_batches(spark)
    groups = near_dedup.near_duplicates(docs)
    return docs.join(groups.where("NOT kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that occur in a benchmark out of the texts."""
    bound_text_batches(spark)
    hits = decontaminate.benchmark_hits(read_table(spark, tables_dir, "benchmark"))
    found = docs.withColumn("_spans", hits["spans"])
    return with_text(found, decontaminate.without_spans("text", "_spans")).drop("_spans")


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secret values in the texts."""
    bound_text_batches(spark)
    found = secrets.scan_secrets(docs, work_path(spark, "secret_ledger")).where(F.size("spans") > 0)
    marked = docs.join(found.select("doc_id", F.col("spans").alias("_spans")).dropDuplicates(["doc_id"]),
                       "doc_id", "left")
    masked = F.when(F.col("_spans").isNull(), F.col("text")).otherwise(
        secrets.mask_secrets("text", "_spans"))
    return with_text(marked, masked).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row per use of a document in the mix, with its place in it."""
    return mixing.mix_sources(docs)


STAGES = [
    ("quality_rules", clean_lines),
    ("near_duplicates", drop_near_copies),
    ("benchmark_decontamination", cut_benchmark_passages),
    ("secret_masking", mask_secrets),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; returns the last one's result."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, tables_dir), work_path(spark, "corpus", name))
    return docs

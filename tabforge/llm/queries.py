"""Jobs over the document tables: each applies one operator to its whole table.

Every function takes ``(spark, tables_dir)`` and returns one row per document,
conversation or use of a document.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.llm import (decontaminate, labelled, mixing, near_dedup, quality_model, quality_rules,
                          secrets, suffix_dedup, token_count, toxicity, window_dedup)
from tabforge.session import work_path
from tabforge.sources.tables import read_table


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents a balanced mix of the sources uses, how often and in which order."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "source", "text"])
    return mixing.mix_sources(docs).drop("text")


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that occur in a benchmark, and the items they come from."""
    hits = decontaminate.benchmark_hits(read_table(spark, tables_dir, "benchmark"))
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    n_hit = F.aggregate("h.spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return docs.select("doc_id", hits.alias("h")).select(
        "doc_id", "h.n_words", n_hit.alias("n_hit"), F.size("h.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("h.items", ","), 256).alias("items_sha256"),
        (F.size("h.spans") > 0).alias("contaminated"))


def line_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of the line-first quality rules for each document."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    return quality_rules.quality_report(docs).drop("clean_text")


def secret_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and positions of the secrets in each document, found through a new ledger."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    found = secrets.scan_secrets(docs, work_path(spark, "secret_ledger"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    return found.select(
        "doc_id", *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in ("assign", "access", "hex")],
        F.sha2(listed(of("assign", "access", "hex")), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"))


def repeated_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document left after removing 13-word passages that a smaller document holds."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    return window_dedup.remove_repeats(docs, with_text=False).drop("spans", "kept_text")


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes of each document left after removing 50-byte strings that a smaller document holds."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    return suffix_dedup.remove_repeats(docs, with_text=False).drop("spans", "kept_text")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates each document belongs to, and whether it is the one to keep."""
    return near_dedup.near_duplicates(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document, by a model that never saw the labels of every fifth one."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    held_out = labelled.fold("doc_id", 5) == 0
    labels = read_table(spark, tables_dir, "labels", ["doc_id", "toxic"]).where(~held_out)
    score = toxicity.fit_toxicity_model(docs, labels).column("text")
    return docs.select("doc_id", held_out.alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of each document, by a model that never saw the labels of every fourth one."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    held_out = labelled.fold("doc_id", 4) == 2
    labels = read_table(spark, tables_dir, "labels", ["doc_id", "quality"]).where(~held_out)
    score = quality_model.fit_quality_model(docs, labels).column("text")
    return docs.select("doc_id", held_out.alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.7).cast("int"))


def token_counts(spark: SparkSession, tables_dir: str, model_file: str | None = None,
                 limit: int = 4096) -> DataFrame:
    """Size of each document in bytes and tokens, and whether it exceeds a context of ``limit`` tokens.

    The vocabulary is ``model_file``, or the 32,000-piece one in the folder ``TOKENIZER_DIR``."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    return docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                       token_count.token_count("text", model_file).alias("n_tokens")).withColumn(
        "over_limit", F.col("n_tokens") > limit)

"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(key: str, folds: int) -> Column:
    """A repeatable fold number of every document: CRC-32 of its key as text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, key: str, text: str,
                    per_class: int, max_chars: int) -> list[tuple[str, int]]:
    """Up to ``per_class`` whole texts of each class, drawn by a hash of the key.

    Texts above ``max_chars`` are not drawn, so the sample's size has a bound.  Null texts
    count as empty; rows without a key or a label are never drawn.
    """
    known = labels.select(F.col(key).alias("_key"), F.col(label).cast("int").alias("_label"))
    texts = docs.select(F.col(key).alias("_key"), F.coalesce(text, F.lit("")).alias("_text"))
    sizes = texts.where(F.length("_text") <= max_chars).select("_key")
    drawn = None
    for value in (0, 1):
        one = (known.where(F.col("_label") == value).join(sizes, "_key", "left_semi")
               .orderBy(F.xxhash64("_key"), "_key").limit(per_class))
        drawn = one if drawn is None else drawn.unionByName(one)
    # At most 2 * per_class rows.
    rows = texts.join(F.broadcast(drawn.dropDuplicates(["_key"])), "_key").select("_text", "_label")
    return [(r["_text"], r["_label"]) for r in rows.orderBy(F.xxhash64("_key")).toLocalIterator()]

"""Value-to-index dictionaries for categorical columns, and vector slot categories.

A dictionary ranks each column's values (as text) by row count, most
frequent first, ties by the text in code-point order; null and values not
seen when fitting take the next index.  All columns are learnt in one
aggregation pass: the columns are unpivoted to ``(column_name, value)``
pairs, which partial aggregation collapses before the shuffle.

Dictionaries of up to ``MAX_DICTIONARY_ENTRIES`` values travel inside fitted
indexers.  Larger ones stay tables: they are ranked in ranges and applied by
joins.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabforge.operators.running import ranked

# A dictionary is shipped to every task inside the fitted indexer, so its
# size is checked before it is collected.
MAX_DICTIONARY_ENTRIES = 1_000_000


def unpivot_as_text(df: DataFrame, columns: list[str], name_col: str = "column_name",
                    value_col: str = "value", keep: list[str] | None = None) -> DataFrame:
    """One row per input row and column: the column's name and its value as text."""
    keep = keep or []
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias(name_col), F.col(c).cast("string").alias(value_col))
        for c in columns]))
    return df.select(*keep, pairs.alias("_p")).select(*keep, f"_p.{name_col}", f"_p.{value_col}")


def value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """``(column_name, value, rows)``: how often each column has each value, null included."""
    return (unpivot_as_text(df.select(*columns), columns)
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows")))


def category_dictionary(df: DataFrame, columns: list[str]) -> DataFrame:
    """``(column_name, value, rows, idx)``: one row per column and distinct value,
    null included as its own row.  Non-null values are ranked by rows desc,
    then value asc, from 0.0; null gets the number of non-null values."""
    return rank_values(value_counts(df, columns))


def rank_values(counts: DataFrame) -> DataFrame:
    """Add the index of each value to :func:`value_counts`."""
    rank_w = Window.partitionBy("column_name", F.col("value").isNull()).orderBy(
        F.col("rows").desc(), F.col("value").asc())
    size_w = Window.partitionBy("column_name")
    return counts.select(
        "column_name", "value", "rows",
        F.when(F.col("value").isNull(), F.count("value").over(size_w))
        .otherwise(F.row_number().over(rank_w) - 1).cast("double").alias("idx"))


def rank_many_values(counts: DataFrame) -> DataFrame:
    """The same as :func:`rank_values`, without bringing a column's values together in one task."""
    places = ranked(counts.where("value IS NOT NULL"), ["column_name"], [F.col("rows").desc(), F.col("value")], "place")
    sizes = counts.groupBy("column_name").agg(F.count("value").cast("double").alias("idx"))
    nulls = counts.where("value IS NULL").join(sizes, "column_name")
    return (places.withColumn("idx", (F.col("place") - 1).cast("double")).drop("place")
            .unionByName(nulls).select("column_name", "value", "rows", "idx"))


@dataclass
class JoinedIndexer:
    """Applies dictionaries of any size by one join per column; null and unseen values take the
    index after the last."""

    dictionary: DataFrame
    sizes: dict[str, int]  # values per column, without null
    input_cols: list[str]
    output_cols: list[str]

    def transform(self, df: DataFrame) -> DataFrame:
        for c, o in zip(self.input_cols, self.output_cols):
            entries = self.dictionary.where((F.col("column_name") == c) & F.col("value").isNotNull()).select(
                F.col("value").alias("_value"), F.col("idx").alias(o))
            df = df.join(entries, F.col(c).cast("string") == F.col("_value"), "left").drop("_value").withColumn(
                o, F.coalesce(o, F.lit(float(self.sizes.get(c, 0)))))
        return df


def dictionary_labels(dictionary: DataFrame, columns: list[str]) -> dict[str, list[str]]:
    """Collect each column's non-null values in index order (checked size)."""
    entries = dictionary.where(F.col("value").isNotNull())
    n = entries.count()
    if n > MAX_DICTIONARY_ENTRIES:
        raise ValueError(
            f"category dictionaries hold {n} values, more than {MAX_DICTIONARY_ENTRIES}; "
            "such columns are identifiers, not categories")
    labels: dict[str, list[str]] = {c: [] for c in columns}
    for row in entries.orderBy("column_name", "idx").collect():
        labels[row["column_name"]].append(row["value"])
    return labels


def indexer_from_labels(labels: dict[str, list[str]], input_cols: list[str],
                        output_cols: list[str]) -> PipelineModel:
    """Fitted Spark indexers that apply the given dictionaries; null and
    unseen values take the extra index (``handleInvalid='keep'``).

    One single-column indexer per column: a multi-column indexer built from
    label arrays pads them to one length, which would move the extra index.
    """
    return PipelineModel(stages=[
        StringIndexerModel.from_labels(labels[c], inputCol=c, outputCol=o, handleInvalid="keep")
        for c, o in zip(input_cols, output_cols)])


def category_cardinality(dictionary: DataFrame, default_bins: int = 32) -> DataFrame:
    """Categories per column (null counts as one) against the tree bin limit."""
    counts = dictionary.groupBy("column_name").agg(F.count(F.lit(1)).alias("categories"))
    w = Window.partitionBy()
    return counts.select(
        "column_name", F.col("categories").cast("bigint").alias("categories"),
        (F.col("categories") > default_bins).alias("exceeds_default_bins"),
        F.greatest(F.lit(default_bins), F.max("categories").over(w)).cast("bigint").alias("bins_needed"))


def vector_slot_categories(df: DataFrame, slot_cols: list[str],
                           max_categories: int = 4) -> DataFrame:
    """``(slot, feature, value, category)`` for slots with at most
    ``max_categories`` distinct values: 0.0 maps to 0 when present, the other
    values ascending from the next number.  Other slots give no rows."""
    # Slots with many values are set aside before their values are shuffled.  An estimate of a
    # few values is off by less than one, so no slot within the limit is lost; the exact count follows.
    slots = list(enumerate(slot_cols))
    estimates = df.agg(*[F.approx_count_distinct(F.col(c).cast("double")) for c in slot_cols]).first()
    candidates = [slot for slot, n in zip(slots, estimates) if n <= 2 * max_categories] or slots[:1]
    pairs = F.explode(F.array(*[
        F.struct(F.lit(i).alias("slot"), F.lit(c).alias("feature"),
                 F.col(c).cast("double").alias("value"))
        for i, c in candidates]))
    distinct_values = df.select(pairs.alias("p")).select("p.*").distinct()
    small = (distinct_values.groupBy("slot").agg(F.count(F.lit(1)).alias("n"))
             .where(F.col("n") <= max_categories).select("slot"))
    kept = distinct_values.join(small, "slot", "left_semi")
    w = Window.partitionBy("slot", F.col("value") == 0.0).orderBy("value")
    has_zero = Window.partitionBy("slot")
    zero_present = F.max((F.col("value") == 0.0).cast("int")).over(has_zero)
    return kept.select(
        F.col("slot").cast("int").alias("slot"), "feature", "value",
        F.when(F.col("value") == 0.0, F.lit(0))
        .otherwise(F.row_number().over(w) - 1 + zero_present).cast("int").alias("category"))

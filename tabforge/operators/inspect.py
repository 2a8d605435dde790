"""Model parameters as tables: linear weights, tree nodes and tree text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.session import work_path


def svm_weights(spark: SparkSession, model, feature_names: list[str]) -> DataFrame:
    rows = [(n, float(w)) for n, w in zip(feature_names, model.coefficients.toArray())]
    rows.append(("(intercept)", float(model.intercept)))
    return spark.createDataFrame(rows, "feature string, weight double")


def logistic_weights(spark: SparkSession, model, feature_names: list[str], family: str,
                     class_indices: list[int] | None = None) -> DataFrame:
    """One row per class, feature and intercept, on the original feature scale."""
    matrix = model.coefficientMatrix.toArray()
    intercepts = model.interceptVector.toArray()
    class_indices = class_indices or list(range(matrix.shape[0]))
    rows = []
    for r, cls in enumerate(class_indices):
        rows += [(family, int(cls), n, float(w)) for n, w in zip(feature_names, matrix[r])]
        rows.append((family, int(cls), "(intercept)", float(intercepts[r])))
    return spark.createDataFrame(rows, "family string, class_index int, feature string, weight double")


def save_model(spark: SparkSession, model, name: str, path: str | None = None) -> str:
    path = path or work_path(spark, "models", name)
    model.write().overwrite().save(path)
    return path


def tree_nodes(spark: SparkSession, model, path: str | None = None) -> DataFrame:
    """Nodes of a fitted decision tree, read from the saved model's node table.

    ``node`` 0 is the root.  Internal nodes carry children, the feature slot
    and either a threshold (go left when value <= threshold) or the sorted
    left categories; leaves carry the predicted label index.
    """
    path = save_model(spark, model, "tree", path)
    nodes = spark.read.parquet(f"{path}/data")
    internal = F.col("leftChild") >= 0
    categorical = F.col("split.numCategories") >= 0
    return nodes.select(
        F.col("id").cast("int").alias("node"),
        F.when(internal, F.col("leftChild")).cast("int").alias("left"),
        F.when(internal, F.col("rightChild")).cast("int").alias("right"),
        F.when(internal, F.col("split.featureIndex")).cast("int").alias("feature"),
        F.when(internal & ~categorical, F.col("split.leftCategoriesOrThreshold").getItem(0))
        .alias("threshold"),
        F.when(internal & categorical, F.array_sort("split.leftCategoriesOrThreshold"))
        .alias("left_categories"),
        F.when(~internal, F.col("prediction")).alias("prediction"))


def tree_node_map(spark: SparkSession, model) -> dict[int, dict]:
    """Every node of a depth-bounded tree by id, internal nodes with their own
    (majority) prediction.  A tree of depth d has at most 2^(d+1) - 1 nodes."""
    nodes = spark.read.parquet(f"{save_model(spark, model, 'tree')}/data")
    rows = nodes.select(
        F.col("id").cast("int").alias("node"), "prediction",
        F.col("leftChild").cast("int").alias("left"), F.col("rightChild").cast("int").alias("right"),
        F.col("split.featureIndex").cast("int").alias("feature"),
        F.col("split.leftCategoriesOrThreshold").alias("values"),
        (F.col("split.numCategories") >= 0).alias("categorical")).collect()
    return {r["node"]: r.asDict() for r in rows}


def tree_text(spark: SparkSession, model) -> DataFrame:
    """The tree as indented if-else text, one row per line."""
    lines = model.toDebugString.splitlines()
    return spark.createDataFrame(list(enumerate(lines, start=1)), "line_no int, text string")

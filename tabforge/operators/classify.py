"""Classifier building blocks on Spark ML: label indexing, feature vectors with
categorical metadata, seeded fits on a stable layout, and evaluation.

Every fit is a stock ``pyspark.ml`` estimator, so training runs as Spark jobs
(histogram aggregation for trees, distributed gradients for the network and
the linear models).  The key, features and label of the training set are
persisted for the fit and released afterwards.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (DecisionTreeClassifier, LinearSVC, LogisticRegression,
                                       MultilayerPerceptronClassifier, RandomForestClassifier)
from pyspark.ml.feature import (IndexToString, StandardScaler, StringIndexerModel,
                                VectorAssembler, VectorIndexer)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabforge.functions.hashing import bucket_bound, seeded_bucket
from tabforge.operators.cluster import stable_layout
from tabforge.operators.indexing import category_dictionary
from tabforge.operators.inspect import tree_node_map


def check_no_leakage(feature_cols: list[str], label_cols: list[str]) -> None:
    """Reject a feature list that contains the class."""
    leaked = [c for c in feature_cols if c in label_cols]
    if leaked:
        raise ValueError(f"the class column(s) {leaked} must not be among the features")


def label_indexer(df: DataFrame, label_col: str, output_col: str = "label_idx") -> StringIndexerModel:
    """Index a label by frequency (descending), ties by its text ascending."""
    dictionary = category_dictionary(df.select(label_col), [label_col])
    labels = [r["value"] for r in dictionary.where(F.col("value").isNotNull())
              .orderBy("idx").select("value").collect()]
    return StringIndexerModel.from_labels(labels, inputCol=label_col, outputCol=output_col,
                                          handleInvalid="error")


def decode_labels(model: StringIndexerModel, input_col: str = "prediction",
                  output_col: str = "predicted_label") -> IndexToString:
    return IndexToString(inputCol=input_col, outputCol=output_col, labels=model.labels)


def assemble(df: DataFrame, cols: list[str], output_col: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=cols, outputCol=output_col).transform(df)


def fit_on(data: DataFrame, estimator, key: str | None = None):
    """Fit ``estimator`` on ``data`` laid out by ``key`` and persisted for the fit.

    Only the columns that the estimator reads are moved and kept."""
    return fit_each(data, [estimator], key)[0]


def fit_each(data: DataFrame, estimators: list, key: str | None = None) -> list:
    """Fit several estimators on the same rows, which are laid out and persisted once for all."""
    columns = dict.fromkeys(c for e in estimators for c in (e.getFeaturesCol(), e.getLabelCol()))
    data = stable_layout(data.select(key, *columns), key) if key else data.select(*columns)
    data = data.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return [e.fit(data) for e in estimators]
    finally:
        data.unpersist()


def standardizer(train: DataFrame, input_col: str = "features", output_col: str = "scaled"):
    """Mean and sample standard deviation of the training part."""
    return StandardScaler(inputCol=input_col, outputCol=output_col,
                          withMean=True, withStd=True).fit(train)


def mlp(layers: list[int], features_col: str, label_col: str, seed: int = 1234,
        max_iter: int = 100, block_size: int = 128) -> MultilayerPerceptronClassifier:
    return MultilayerPerceptronClassifier(layers=layers, featuresCol=features_col,
                                          labelCol=label_col, seed=seed, maxIter=max_iter,
                                          blockSize=block_size)


def choose_iterations(train: DataFrame, layers: list[int], features_col: str, label_col: str, key: str,
                      seed: int = 1234, choices: tuple[int, ...] = (5, 15, 40, 100)) -> int:
    """How long to train a network: to the end, unless there are few rows for its weights.

    With fewer than 200 rows for each weight a network can learn its rows by heart.  Then one
    network per choice is fitted on four fifths of the rows, and the best on the rest decides."""
    weights = sum((a + 1) * b for a, b in zip(layers, layers[1:]))
    if train.count() >= 200 * weights:
        return choices[-1]
    inner = seeded_bucket(key, 4321) < F.lit(bucket_bound(0.8))
    check = train.where(~inner)

    def accuracy(iterations: int) -> float:
        model = fit_on(train.where(inner), mlp(layers, features_col, label_col, seed, iterations), key=key)
        return accuracy_table(model.transform(check), label_col).first()["accuracy"] or 0.0

    return max(choices, key=accuracy)


def forest(features_col: str, label_col: str, num_trees: int = 10, seed: int = 1234,
           max_depth: int = 5, max_bins: int = 32) -> RandomForestClassifier:
    return RandomForestClassifier(featuresCol=features_col, labelCol=label_col, numTrees=num_trees,
                                  seed=seed, maxDepth=max_depth, maxBins=max_bins, impurity="gini")


def tree(features_col: str, label_col: str, max_depth: int = 5, max_bins: int = 32,
         seed: int = 1234) -> DecisionTreeClassifier:
    return DecisionTreeClassifier(featuresCol=features_col, labelCol=label_col, maxDepth=max_depth,
                                  maxBins=max_bins, impurity="gini", minInstancesPerNode=1, seed=seed)


def answers_by_depth(nodes: dict[int, dict], max_depth: int) -> dict[int, list[float]]:
    """For each leaf of a tree, numbered from left to right, its ancestors' majority classes.

    Entry ``d`` is what the tree answers when it is cut at depth ``d``.  Trees grow level by level
    and a split never depends on the depth limit, so this is also what the same tree fitted with
    ``maxDepth = d`` answers."""
    answers: dict[int, list[float]] = {}

    def walk(node_id: int, above: list[float]) -> None:
        node = nodes[node_id]
        path = [*above, float(node["prediction"])]
        if node["left"] < 0:
            answers[len(answers)] = path + path[-1:] * (max_depth + 1 - len(path))
        else:
            walk(node["left"], path)
            walk(node["right"], path)

    walk(0, [])
    return answers


def hits_by_depth(model, rows: DataFrame, label_col: str, max_depth: int) -> dict[int, float | None]:
    """Accuracy of a fitted tree cut at each depth, from one count of rows per leaf and label."""
    answers = answers_by_depth(tree_node_map(rows.sparkSession, model), max_depth)
    finder = model.copy().setLeafCol("_leaf")
    # At most one row per leaf and class.
    counts = finder.transform(rows).groupBy("_leaf", F.col(label_col).cast("double").alias("label")).count().collect()
    total = sum(r["count"] for r in counts)
    return {d: sum(r["count"] for r in counts if answers[int(r["_leaf"])][d] == r["label"]) / total if total else None
            for d in range(1, max_depth + 1)}


def cut_tree_size(nodes: dict[int, dict], depth: int) -> int:
    """Nodes of the tree cut at ``depth`` once two leaf children that predict
    the same class are merged into their parent, bottom-up, as a fit does."""
    def walk(node_id: int, left_depth: int) -> tuple[int, float | None]:
        node = nodes[node_id]
        if node["left"] < 0 or left_depth == 0:
            return 1, float(node["prediction"])
        left_size, left_leaf = walk(node["left"], left_depth - 1)
        right_size, right_leaf = walk(node["right"], left_depth - 1)
        if left_leaf is not None and left_leaf == right_leaf:
            return 1, left_leaf
        return 1 + left_size + right_size, None
    return walk(0, depth)[0]


def choose_tree_depth(train: DataFrame, features_col: str, label_col: str, key: str,
                      max_depth: int = 5, max_bins: int = 32, seed: int = 4321,
                      fit_weight: float = 0.8) -> int:
    """Pick a depth up to ``max_depth`` on a validation slice of the training part.

    A seeded hash of the key sets ``1 - fit_weight`` of the training rows
    aside; one tree of ``max_depth`` is fitted on the rest, and the slice is
    scored by that tree cut at every depth 1..max_depth in a single pass
    (each cut equals the tree fitted to that depth).  The depth with the best
    validation accuracy (the shallower on ties) is returned.  The test part
    is never looked at.  Deep trees on many-valued categorical slots fit
    noise in rare categories; this keeps them only when they help.
    """
    inner = seeded_bucket(key, seed) < F.lit(bucket_bound(fit_weight))
    data = train.select(key, features_col, label_col).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fit_part, check_part = data.where(inner), data.where(~inner)
        model = tree(features_col, label_col, max_depth=max_depth, max_bins=max_bins).fit(fit_part)
        accuracies = hits_by_depth(model, check_part, label_col, max_depth)
    finally:
        data.unpersist()
    best_depth, best_acc = max_depth, -1.0
    for depth in range(1, max_depth + 1):
        acc = accuracies[depth]
        if acc is not None and acc > best_acc + 1e-12:
            best_depth, best_acc = depth, acc
    return best_depth


def linear_svm(features_col: str, label_col: str, max_iter: int = 10,
               reg: float = 0.1) -> LinearSVC:
    return LinearSVC(featuresCol=features_col, labelCol=label_col, maxIter=max_iter, regParam=reg,
                     fitIntercept=True, standardization=True, threshold=0.0)


def logistic(features_col: str, label_col: str, family: str = "binomial", max_iter: int = 10,
             reg: float = 0.3, elastic_net: float = 0.8) -> LogisticRegression:
    return LogisticRegression(featuresCol=features_col, labelCol=label_col, family=family,
                              maxIter=max_iter, regParam=reg, elasticNetParam=elastic_net,
                              fitIntercept=True, standardization=True)


def categorical_slot_indexer(train: DataFrame, input_col: str, output_col: str,
                             max_categories: int = 4):
    """Mark slots with at most ``max_categories`` values as categorical."""
    return VectorIndexer(inputCol=input_col, outputCol=output_col,
                         maxCategories=max_categories, handleInvalid="keep").fit(train)


def max_categories_in(df: DataFrame, vector_col: str) -> tuple[int, int | None]:
    """Largest number of categories among the vector's nominal slots, and its slot."""
    meta = df.schema[vector_col].metadata.get("ml_attr", {})
    best, slot = 0, None
    for attr in meta.get("attrs", {}).get("nominal", []):
        n = attr.get("num_vals") or len(attr.get("vals", []))
        if n > best:
            best, slot = n, attr.get("idx")
    return best, slot


def bins_for(df: DataFrame, vector_col: str, slot_names: list[str], default_bins: int = 32) -> int:
    """Bins that cover every categorical slot.  A split needs as many rows as bins, so a slot
    with more categories than rows is an error that names its column."""
    needed, slot = max_categories_in(df, vector_col)
    if needed > default_bins and df.limit(needed).count() < needed:
        name = slot_names[slot] if slot is not None and slot < len(slot_names) else str(slot)
        raise ValueError(f"categorical feature {name!r} has {needed} categories, more than "
                         f"there are rows to train on")
    return max(default_bins, needed)


def probability_of(col: str = "probability", index: int = 1):
    return vector_to_array(F.col(col)).getItem(index)


def accuracy_table(predictions: DataFrame, label_col: str, prediction_col: str = "prediction") -> DataFrame:
    """One row: rows, accuracy and error (1 - accuracy)."""
    hit = (F.col(label_col).cast("double") == F.col(prediction_col).cast("double")).cast("double")
    return predictions.agg(F.count(F.lit(1)).alias("rows"), F.avg(hit).alias("accuracy")) \
        .withColumn("error", F.lit(1.0) - F.col("accuracy"))


def fit_pipeline(train: DataFrame, stages: list) -> PipelineModel:
    """Fit the stages in order; stages that arrive fitted are used as they are."""
    return Pipeline(stages=stages).fit(train)

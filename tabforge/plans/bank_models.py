"""Subscription models on contacts: prepared features, network, linear SVM,
logistic regressions, decision tree, forest, comparison, scoring and export.

Features (slot order): balance, day, duration, pdays, previous as doubles,
then frequency indexes of age, job, marital, education, in_default,
housing, loan, pdays, previous and poutcome.  The label is 1 when ``y`` is
exactly 'yes', else 2; binary models use the target 1/0 instead, so the
sign of a weight never depends on which class is commoner.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (DecisionTreeClassificationModel, LinearSVCModel,
                                       LogisticRegressionModel)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.functions.hashing import bucket_bound, seeded_bucket
from tabforge.operators import classify as C
from tabforge.operators import indexing
from tabforge.operators.indexing import (JoinedIndexer, dictionary_labels, indexer_from_labels, rank_many_values,
                                         rank_values, value_counts, vector_slot_categories)
from tabforge.operators.inspect import (logistic_weights, save_model, svm_weights, tree_node_map,
                                        tree_nodes, tree_text)
from tabforge.operators.latest import current_contacts
from tabforge.session import checkpointed, work_path
from tabforge.sources.sinks import write_table
from tabforge.sources.tables import bank_contacts

RAW_FEATURES = ["balance", "day", "duration", "pdays", "previous"]
CATEGORY_SOURCES = ["age", "job", "marital", "education", "in_default", "housing", "loan",
                    "pdays", "previous", "poutcome"]
INDEX_FEATURES = ["idx_age", "idx_job", "idx_marital", "idx_education", "idx_default",
                  "idx_housing", "idx_loan", "idx_pdays", "idx_previous", "idx_poutcome"]
FEATURES = RAW_FEATURES + INDEX_FEATURES
SOURCE_COLUMNS = ["contact_id", "loaded_at", "y", *dict.fromkeys(RAW_FEATURES + CATEGORY_SOURCES)]
SPLIT_SEED = 1234
KEY = "contact_id"


@dataclass
class PreparedFeatures:
    """Prepared rows and the dictionaries that produced them."""
    table: DataFrame            # contact_id, label, fifteen features
    dictionary: DataFrame       # column_name, value, rows, idx
    indexer: object             # fitted indexers, source columns -> idx_*
    category_counts: dict       # idx_* name -> number of dictionary entries
    min_bins: int = 0           # categories of the widest column, over unusable rows too


def usable(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows with balance and duration, and the quarantined rest."""
    ok = F.col("balance").isNotNull() & F.col("duration").isNotNull()
    return rows.where(ok), rows.where(~ok)


def label_column():
    return F.when(F.col("y") == F.lit("yes"), F.lit(1)).otherwise(F.lit(2)).cast("int")


def target_column(label: str = "label"):
    return F.when(F.col(label) == 1, 1).otherwise(0).cast("int")


def fit_dictionaries(rows: DataFrame) -> tuple[DataFrame, object, dict]:
    """The dictionaries as a table, what applies them, and the number of entries of each index.

    They are applied inside tasks while they are small, and by joins beyond that."""
    value_table = value_counts(rows, CATEGORY_SOURCES).persist()
    sizes = {r["column_name"]: r for r in value_table.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n"), F.count("value").alias("values")).collect()}
    counts = {idx: int(sizes[src]["n"]) if src in sizes else 0
              for src, idx in zip(CATEGORY_SOURCES, INDEX_FEATURES)}
    if sum(r["values"] for r in sizes.values()) > indexing.MAX_DICTIONARY_ENTRIES:
        dictionary = rank_many_values(value_table)
        return dictionary, JoinedIndexer(dictionary, {c: r["values"] for c, r in sizes.items()},
                                         CATEGORY_SOURCES, INDEX_FEATURES), counts
    dictionary = rank_values(value_table)
    labels = dictionary_labels(dictionary, CATEGORY_SOURCES)
    return dictionary, indexer_from_labels(labels, CATEGORY_SOURCES, INDEX_FEATURES), counts


def apply_features(rows: DataFrame, indexer, category_counts: dict | None = None) -> DataFrame:
    """``contact_id, label, fifteen features``; idx columns carry nominal metadata
    (number of categories) so trees treat them as categorical."""
    indexed = indexer.transform(rows)
    idx_cols = []
    for c in INDEX_FEATURES:
        col = F.col(c).cast("double")
        if category_counts:
            n = max(int(category_counts[c]), 1)
            col = col.alias(c, metadata={"ml_attr": {"type": "nominal", "name": c, "num_vals": n}})
        else:
            col = col.alias(c)
        idx_cols.append(col)
    return indexed.select(KEY, label_column().alias("label"),
                          *[F.col(c).cast("double").alias(c) for c in RAW_FEATURES], *idx_cols)


def prepare_features(rows: DataFrame) -> PreparedFeatures:
    """Label and fifteen features over usable rows, dictionaries fitted on them.

    The rows are read twice, to learn the dictionaries and to apply them, so they should come
    from a table or checkpoint."""
    dictionary, indexer, counts = fit_dictionaries(rows)
    return PreparedFeatures(apply_features(rows, indexer, counts), dictionary, indexer, counts)


def current_usable(contacts: DataFrame) -> DataFrame:
    cur = current_contacts(contacts.select(*SOURCE_COLUMNS))
    good, _ = usable(cur)
    return good


def split_part(seed: int = SPLIT_SEED, train_weight: float = 0.6):
    return F.when(seeded_bucket(KEY, seed) < F.lit(bucket_bound(train_weight)), "train") \
        .otherwise("test")


def with_target(features: DataFrame) -> DataFrame:
    return C.assemble(features, FEATURES, "features").withColumn("target", target_column())


# ---- models -------------------------------------------------------------------------

def fit_network(train: DataFrame, seed: int = SPLIT_SEED):
    """Scaler fitted on the train part plus a 15-7-7-2 network."""
    scaler = C.standardizer(train, "features", "scaled")
    scaled = scaler.transform(train)
    layers = [len(FEATURES), 7, 7, 2]
    iterations = C.choose_iterations(scaled, layers, "scaled", "target", KEY, seed=seed)
    model = C.fit_on(scaled, C.mlp(layers, "scaled", "target", seed=seed, max_iter=iterations, block_size=128),
                     key=KEY)
    return scaler, model


def network_scores(scaler, model, rows: DataFrame) -> DataFrame:
    scored = model.transform(scaler.transform(rows))
    prob = C.probability_of("probability", 1)
    return scored.withColumn("probability", prob).withColumn(
        "prediction", (F.col("probability") > 0.5).cast("int"))


def tree_inputs(features: DataFrame, train_filter, min_bins: int = 0) -> tuple[DataFrame, object, object, int]:
    """Index the label text, mark small raw slots categorical (fitted on the
    train part), and assemble the tree's feature vector with metadata."""
    labels = C.label_indexer(features.select(F.col("label").cast("string").alias("label_text")),
                             "label_text")
    data = labels.transform(features.withColumn("label_text", F.col("label").cast("string")))
    data = C.assemble(data, RAW_FEATURES, "raw_vec")
    slots = C.categorical_slot_indexer(data.where(train_filter), "raw_vec", "raw_idx")
    data = VectorAssembler(inputCols=["raw_idx", *INDEX_FEATURES], outputCol="tree_features") \
        .transform(slots.transform(data))
    bins = max(min_bins, C.bins_for(data.where(train_filter), "tree_features", FEATURES))
    return data, labels, slots, bins


def fit_trees(features: DataFrame, test_weight_bound: int, min_bins: int, kinds: list) -> list[tuple]:
    """Fit each kind of tree model on the same inputs, to the same depth.

    Each gives the model, the label indexer and the scored test rows."""
    is_test = seeded_bucket(KEY, SPLIT_SEED) >= F.lit(test_weight_bound)
    data, labels, slots, bins = tree_inputs(features, ~is_test, min_bins)
    depth = C.choose_tree_depth(data.where(~is_test), "tree_features", "label_idx", KEY,
                                max_depth=5, max_bins=bins)
    models = C.fit_each(data.where(~is_test),
                        [kind("tree_features", "label_idx", max_depth=depth, max_bins=bins) for kind in kinds], key=KEY)
    return [(model, labels, C.decode_labels(labels).transform(model.transform(data.where(is_test))))
            for model in models]


def fit_tree(features: DataFrame, test_weight_bound: int, min_bins: int = 0):
    return fit_trees(features, test_weight_bound, min_bins, [C.tree])[0]


# ---- jobs ---------------------------------------------------------------------------

def prepared_table(spark: SparkSession, tables_dir: str, out: str | None = None
                   ) -> tuple[DataFrame, PreparedFeatures]:
    """Prepare current contacts once; write the table, the dictionaries and the contacts
    that lack a balance or duration (``<out>/quarantine``)."""
    out = out or work_path(spark, "bank_features")
    current = checkpointed(current_contacts(bank_contacts(spark, tables_dir).select(*SOURCE_COLUMNS)))
    good, bad = usable(current)
    write_table(bad.withColumn("reason", F.lit("no balance or duration")), f"{out}/quarantine")
    prepared = prepare_features(good)
    dictionary = write_table(prepared.dictionary, f"{out}/dictionaries")
    values = dictionary.select("column_name", "value").union(
        value_counts(bad, CATEGORY_SOURCES).select("column_name", "value")).distinct()
    prepared.min_bins = values.groupBy("column_name").count().agg(F.max("count")).first()[0] or 0
    table = write_table(prepared.table, f"{out}/features")
    # Column metadata survives the Parquet round trip; it is re-attached so
    # the table works the same when read by other tools.
    table = table.select(KEY, "label", *[F.col(c) for c in RAW_FEATURES],
                         *[F.col(c).alias(c, metadata={"ml_attr": {
                             "type": "nominal", "name": c,
                             "num_vals": max(prepared.category_counts[c], 1)}})
                           for c in INDEX_FEATURES])
    return table, prepared


def features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    table, _ = prepared_table(spark, tables_dir)
    return table


def standardize_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    table, _ = prepared_table(spark, tables_dir)
    wide = table.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(FEATURES)],
                     *[F.stddev_samp(c).alias(f"s{i}") for i, c in enumerate(FEATURES)])
    rows = [F.struct(F.lit(i).alias("slot"), F.lit(c).alias("feature"),
                     F.col(f"m{i}").alias("mean_value"), F.col(f"s{i}").alias("stddev_value"))
            for i, c in enumerate(FEATURES)]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def vector_index_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    table, _ = prepared_table(spark, tables_dir)
    return vector_slot_categories(table, FEATURES, max_categories=4)


def svm_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    table, _ = prepared_table(spark, tables_dir)
    model = C.fit_on(with_target(table), C.linear_svm("features", "target", max_iter=10, reg=0.1),
                     key=KEY)
    return svm_weights(spark, model, FEATURES)


def logistic_job(spark: SparkSession, tables_dir: str, reg: float = 0.3) -> DataFrame:
    table, _ = prepared_table(spark, tables_dir)
    data = with_target(table)
    out = None
    families = {"binomial": [1], "multinomial": [0, 1]}
    models = C.fit_each(data, [C.logistic("features", "target", family=f, reg=reg) for f in families], key=KEY)
    for (family, classes), model in zip(families.items(), models):
        weights = logistic_weights(spark, model, FEATURES, family, classes)
        out = weights if out is None else out.unionByName(weights)
    return out


def penalty_sweep_job(spark: SparkSession, tables_dir: str,
                      penalties=(0.3, 0.1, 0.03, 0.01)) -> DataFrame:
    table, _ = prepared_table(spark, tables_dir)
    data = with_target(table).withColumn("part", split_part())
    train, test = data.where(F.col("part") == "train"), data.where(F.col("part") == "test")
    models = C.fit_each(train, [C.logistic("features", "target", family="binomial", reg=reg) for reg in penalties],
                        key=KEY)
    # All models score the test part in one pass.
    scored = test.select("features", "target")
    for i, model in enumerate(models):
        scored = model.transform(scored).drop("rawPrediction", "probability").withColumnRenamed("prediction", f"p{i}")
    accuracies = scored.agg(*[F.avg((F.col("target") == F.col(f"p{i}")).cast("double"))
                              for i in range(len(models))]).first()
    rows = [(float(reg), sum(1 for w in model.coefficients.toArray() if abs(w) > 1e-6), accuracy)
            for reg, model, accuracy in zip(penalties, models, accuracies)]
    return spark.createDataFrame(rows, "penalty double, nonzero_weights int, accuracy double")


def network_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Test predictions of the 15-7-7-2 network; writes them and an accuracy row."""
    out = out or work_path(spark, "bank_network")
    table, _ = prepared_table(spark, tables_dir)
    data = with_target(table).withColumn("part", split_part())
    scaler, model = fit_network(data.where(F.col("part") == "train"))
    scored = network_scores(scaler, model, data.where(F.col("part") == "test"))
    predictions = write_table(scored.select(KEY, "target", "prediction", "probability"),
                              f"{out}/predictions")
    write_table(C.accuracy_table(predictions, "target"), f"{out}/accuracy")
    return predictions


def tree_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Decision tree on the 70% part; test predictions, error table and rules."""
    out = out or work_path(spark, "bank_tree")
    table, prepared = prepared_table(spark, tables_dir)
    model, _, scored = fit_tree(table, bucket_bound(0.7), prepared.min_bins)
    predictions = write_table(scored.select(KEY, "label", "prediction", "predicted_label"),
                              f"{out}/predictions")
    write_table(C.accuracy_table(scored, "label_idx"), f"{out}/error")
    write_table(tree_nodes(spark, model, f"{out}/model"), f"{out}/rules")
    return predictions


def tree_depth_curve_job(spark: SparkSession, tables_dir: str, max_depth: int = 5) -> DataFrame:
    """Hold-out accuracy of the contact tree for each depth up to ``max_depth``
    on the 70/30 split, beside the test part's majority share.

    One tree of ``max_depth`` is fitted; each shallower tree is that tree
    cut at its depth (the same tree a fit to that depth gives), so the test
    part is scored for every depth in one pass."""
    table, _ = prepared_table(spark, tables_dir)
    is_test = seeded_bucket(KEY, SPLIT_SEED) >= F.lit(bucket_bound(0.7))
    data, _, _, bins = tree_inputs(table, ~is_test)
    model = C.fit_on(data.where(~is_test), C.tree("tree_features", "label_idx",
                                                  max_depth=max_depth, max_bins=bins), key=KEY)
    test = data.where(is_test)
    hits = C.hits_by_depth(model, test, "label_idx", max_depth)
    majority = test.agg(F.greatest(F.count_if(F.col("label") == 1), F.count_if(F.col("label") != 1))
                        / F.count(F.lit(1))).first()[0]
    nodes = tree_node_map(spark, model)
    rows = [(d, C.cut_tree_size(nodes, d), hits[d], majority) for d in range(1, max_depth + 1)]
    return spark.createDataFrame(rows, "depth int, nodes int, accuracy double, majority_share double")


def tree_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    table, prepared = prepared_table(spark, tables_dir)
    model, _, _ = fit_tree(table, bucket_bound(0.7), prepared.min_bins)
    return tree_nodes(spark, model)


def tree_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    table, prepared = prepared_table(spark, tables_dir)
    model, _, _ = fit_tree(table, bucket_bound(0.7), prepared.min_bins)
    return tree_text(spark, model)


def scored_models(spark: SparkSession, tables_dir: str) -> list[tuple[str, DataFrame]]:
    """Every classifier fitted on the same 60/40 split: ``(model, test rows)``
    pairs whose rows carry ``target`` and ``predicted`` (1 = subscribed)."""
    table, prepared = prepared_table(spark, tables_dir)
    data = with_target(table).withColumn("part", split_part())
    train, test = data.where(F.col("part") == "train"), data.where(F.col("part") == "test")
    results = []

    scaler, net = fit_network(train)
    results.append(("mlp", network_scores(scaler, net, test).select(
        "target", F.col("prediction").cast("int").alias("predicted"))))

    linear = C.fit_each(train, [C.linear_svm("features", "target"),
                                C.logistic("features", "target", family="binomial", reg=0.01)], key=KEY)
    for name, model in zip(("svm", "logistic"), linear):
        results.append((name, model.transform(test).select(
            "target", F.col("prediction").cast("int").alias("predicted"))))

    trees = fit_trees(table, bucket_bound(0.6), prepared.min_bins, [C.tree, C.forest])
    for name, (_, _, scored) in zip(("tree", "forest"), trees):
        results.append((name, scored.select(
            target_column().alias("target"),
            F.when(F.col("predicted_label") == "1", 1).otherwise(0).alias("predicted"))))
    return results


def _one_row_per_model(spark: SparkSession, results: list[tuple[str, DataFrame]],
                       *aggregates) -> DataFrame:
    out = None
    for name, scored in results:
        row = scored.agg(*aggregates).select(F.lit(name).alias("model"), "*")
        out = row if out is None else out.unionByName(row)
    # One row per model; kept on the driver so that every later action on
    # the result does not refit the models.
    return spark.createDataFrame(out.collect(), out.schema)


def comparison_table(spark: SparkSession, results: list[tuple[str, DataFrame]]) -> DataFrame:
    """Test rows, accuracy and majority share of each scored model."""
    return _one_row_per_model(
        spark, results,
        F.count(F.lit(1)).alias("test_rows"),
        F.avg((F.col("target") == F.col("predicted")).cast("double")).alias("accuracy"),
        (F.greatest(F.sum("target"), F.count(F.lit(1)) - F.sum("target"))
         / F.count(F.lit(1))).alias("majority_share"))


def confusion_counts(spark: SparkSession, results: list[tuple[str, DataFrame]]) -> DataFrame:
    """Confusion counts of each scored model with precision, recall and F1
    of the subscribed class; a ratio with no rows under it is null."""
    def hits(target: int, predicted: int):
        return F.sum(((F.col("target") == target) & (F.col("predicted") == predicted))
                     .cast("long"))
    counts = _one_row_per_model(
        spark, results, F.count(F.lit(1)).alias("test_rows"),
        hits(1, 1).alias("true_pos"), hits(0, 1).alias("false_pos"),
        hits(0, 0).alias("true_neg"), hits(1, 0).alias("false_neg"))
    precision = F.when(F.col("true_pos") + F.col("false_pos") > 0,
                       F.col("true_pos") / (F.col("true_pos") + F.col("false_pos")))
    recall = F.when(F.col("true_pos") + F.col("false_neg") > 0,
                    F.col("true_pos") / (F.col("true_pos") + F.col("false_neg")))
    return (counts.withColumn("precision", precision).withColumn("recall", recall)
            .withColumn("f1", F.when(F.col("precision") + F.col("recall") > 0,
                                     2 * F.col("precision") * F.col("recall")
                                     / (F.col("precision") + F.col("recall")))))


def comparison_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every classifier on the same 60/40 split, against the majority share."""
    return comparison_table(spark, scored_models(spark, tables_dir))


def confusion_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every classifier on the same 60/40 split: how many subscribers each finds.

    Few contacts subscribe, so accuracy alone can sit at the majority share
    while a model finds none of them; recall and precision show it."""
    return confusion_counts(spark, scored_models(spark, tables_dir))


def scoring_pipeline(spark: SparkSession, tables_dir: str, out: str | None = None
                     ) -> tuple[PipelineModel, str, DataFrame]:
    """Train on labelled current contacts; save dictionaries and the pipeline
    (indexer, assembler, scaler, network) for scoring raw contact rows."""
    out = out or work_path(spark, "bank_scoring")
    cur = current_usable(bank_contacts(spark, tables_dir)).persist()
    labelled = cur.where(F.col("y").isNotNull())
    dictionary, indexer, counts = fit_dictionaries(labelled)
    write_table(dictionary, f"{out}/dictionaries")
    train = with_target(apply_features(labelled, indexer))
    scaler, net = fit_network(train)
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    pipeline = PipelineModel(stages=[indexer, assembler, scaler, net])
    pipeline.write().overwrite().save(f"{out}/model")
    return pipeline, f"{out}/model", cur


def score_rows(pipeline: PipelineModel, rows: DataFrame, keys: list[str]) -> DataFrame:
    scored = pipeline.transform(rows)
    prob = C.probability_of("probability", 1)
    return scored.select(*keys, prob.alias("probability"),
                         (prob > 0.5).cast("int").alias("prediction"))


def score_new_contacts_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Score contacts whose outcome is pending; writes the scores."""
    out = out or work_path(spark, "bank_scores")
    pipeline, _, cur = scoring_pipeline(spark, tables_dir, f"{out}/artifacts")
    pending = cur.where(F.col("y").isNull())
    scores = write_table(score_rows(pipeline, pending, [KEY]), f"{out}/scores")
    cur.unpersist()
    return scores


def same_answers(rows: DataFrame, model, loaded, answer) -> tuple[int, int]:
    """How many rows two models were compared on, and on how many their ``answer`` differs."""
    first = model.transform(rows).select(*rows.columns, answer.alias("_answer"))
    return tuple(loaded.transform(first).agg(
        F.count(F.lit(1)), F.count_if(~answer.eqNullSafe(F.col("_answer")))).first())


def model_export_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save every fitted contact model and the dictionaries, load them back and
    check that the loaded models score all prepared rows identically."""
    out = work_path(spark, "bank_models")
    table, prepared = prepared_table(spark, tables_dir, f"{out}/prepared")
    # Not persisted: a file split of the compressed table holds gigabytes once its rows are unpacked.
    data = with_target(table)
    checks = []

    svm, lr = C.fit_each(data, [C.linear_svm("features", "target"),
                                C.logistic("features", "target", family="binomial")], key=KEY)
    for name, model, loader in (("svm", svm, LinearSVCModel), ("logistic", lr, LogisticRegressionModel)):
        path = save_model(spark, model, name, f"{out}/{name}")
        checks.append((name, path, model, loader.load(path), data))

    tree_model, _, _ = fit_tree(table, bucket_bound(0.7))
    tree_data, _, _, _ = tree_inputs(table, F.lit(True))
    path = save_model(spark, tree_model, "tree", f"{out}/tree")
    checks.append(("tree", path, tree_model, DecisionTreeClassificationModel.load(path), tree_data))

    idx_path = save_model(spark, prepared.indexer, "dictionaries", f"{out}/dictionaries")
    loaded_idx = PipelineModel.load(idx_path)

    rows = [(name, path, *same_answers(frame, model, loaded, F.col("prediction")))
            for name, path, model, loaded, frame in checks]
    raw = current_usable(bank_contacts(spark, tables_dir))
    rows.append(("dictionaries", idx_path, *same_answers(raw, prepared.indexer, loaded_idx, F.array(*INDEX_FEATURES))))
    return spark.createDataFrame(
        rows, "artifact string, path string, rows_checked bigint, mismatches bigint")


# ---- reference SQL (DuckDB) ---------------------------------------------------------

def _features_sql() -> str:
    from tabforge.plans.bank_reports import CURRENT_CONTACTS_SQL, dictionary_sql
    base = (f"SELECT * FROM ({CURRENT_CONTACTS_SQL}) c "
            "WHERE balance IS NOT NULL AND duration IS NOT NULL")
    idx = ",\n       ".join(
        f"(SELECT d.idx FROM d WHERE d.column_name = '{src}' AND d.value IS NOT DISTINCT FROM "
        f"CAST(b.{src} AS VARCHAR)) AS {name}"
        for src, name in zip(CATEGORY_SOURCES, INDEX_FEATURES))
    raw = ", ".join(f"CAST(b.{c} AS DOUBLE) AS {c}" for c in RAW_FEATURES)
    return f"""
WITH b AS ({base}),
d AS ({dictionary_sql(base, CATEGORY_SOURCES)})
SELECT b.contact_id, CAST(CASE WHEN b.y = 'yes' THEN 1 ELSE 2 END AS INTEGER) AS label, {raw},
       {idx}
FROM b
"""


FEATURES_SQL = _features_sql()

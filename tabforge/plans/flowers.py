"""Flower samples: cleaning, class codes, profiles, splits, a 10-tree forest and
a 4-5-4-3 feed-forward network.

Two class codings exist: an exact lookup (versicolor 1, virginica 2, setosa
and anything else 3) used by the forest, and ordered substring rules
(setosa 1, virginica 3, else 2) used by the network.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler, VectorIndexer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabforge.functions.hashing import bucket_bound, seeded_bucket
from tabforge.functions.recode import (SPECIES_EXACT_CODES, fill_null, species_contains_code,
                                       species_exact_code)
from tabforge.operators import classify as C
from tabforge.operators.cluster import stable_layout
from tabforge.operators.latest import distinct_samples
from tabforge.operators.profile import per_column_stats
from tabforge.session import work_path
from tabforge.sources.sinks import write_table
from tabforge.sources.tables import FLOWER_MEASURES, flower_samples

FEATURES = ["f0", "f1", "f2", "f3"]
SPLIT_SEED = 1234
RECOGNISED = [name for name, _ in SPECIES_EXACT_CODES]


def _valid(c: str):
    return F.when(~F.isnan(F.col(c)), F.col(c))


def clean_records(samples: DataFrame) -> DataFrame:
    """All-number records: null measures become 0.0 (NaN stays), exact class code."""
    s = distinct_samples(samples)
    return s.select("sample_id", *[fill_null(m, 0.0).alias(m) for m in FLOWER_MEASURES],
                    species_exact_code("species").alias("species_code"))


def column_profile(samples: DataFrame) -> DataFrame:
    s = distinct_samples(samples).select(*FLOWER_MEASURES)
    stats = {
        "rows": lambda c: F.count(F.lit(1)),
        "nulls": lambda c: F.count_if(F.col(c).isNull()),
        "nans": lambda c: F.count_if(F.isnan(F.col(c))),
        "min_value": lambda c: F.min(_valid(c)),
        "max_value": lambda c: F.max(_valid(c)),
        "mean_value": lambda c: F.avg(_valid(c)),
    }
    return per_column_stats(s, FLOWER_MEASURES, stats, name_col="measure")


def species_means(samples: DataFrame) -> DataFrame:
    s = distinct_samples(samples)
    return s.groupBy(species_exact_code("species").alias("species_code")).agg(
        F.count(F.lit(1)).alias("samples"),
        *[F.avg(_valid(m)).alias(f"mean_{m}") for m in FLOWER_MEASURES])


def code_contains(samples: DataFrame) -> DataFrame:
    s = distinct_samples(samples)
    return s.select("sample_id", "species", species_contains_code("species").alias("code"))


def value_codes(samples: DataFrame) -> DataFrame:
    s = distinct_samples(samples)
    return s.groupBy("species").agg(F.count(F.lit(1)).alias("samples")).select(
        "species", "samples", species_exact_code("species").alias("exact_code"),
        species_contains_code("species").alias("contains_code"),
        F.coalesce(F.col("species").isin(*RECOGNISED), F.lit(False)).alias("recognised"))


def label_index(samples: DataFrame) -> DataFrame:
    codes = clean_records(samples).select("species_code")
    counts = codes.groupBy("species_code").agg(F.count(F.lit(1)).alias("samples"))
    w = Window.orderBy(F.col("samples").desc(), F.col("label_text").asc())
    return (counts.withColumn("label_text", F.col("species_code").cast("string"))
            .select("species_code", "label_text", "samples",
                    (F.row_number().over(w) - 1).cast("double").alias("idx")))


def feature_vectors(records: DataFrame, feature_cols: list[str] | None = None,
                    label_col: str = "species_code") -> tuple[DataFrame, DataFrame]:
    """``(features, quarantined)``: samples with a NaN measure are set aside."""
    feature_cols = feature_cols or FLOWER_MEASURES
    C.check_no_leakage(feature_cols, [label_col, "species"])
    any_nan = F.lit(False)
    for m in feature_cols:
        any_nan = any_nan | F.isnan(F.col(m))
    good = records.where(~any_nan).select(
        "sample_id", *[F.col(m).alias(f"f{i}") for i, m in enumerate(feature_cols)], label_col)
    return good, records.where(any_nan)


def split_seeded(samples: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    ids = samples.select("sample_id").distinct()
    bucket = seeded_bucket("sample_id", seed)
    return ids.select("sample_id", bucket.alias("bucket")).select(
        "sample_id", "bucket",
        F.when(F.col("bucket") < F.lit(bucket_bound(0.6)), "train").otherwise("test").alias("part_6040"),
        F.when(F.col("bucket") < F.lit(bucket_bound(0.7)), "train").otherwise("test").alias("part_7030"))


def train_forest(data: DataFrame, key: str, label_col: str = "species_code",
                 train_weight: float = 0.7, seed: int = SPLIT_SEED):
    """Index the class, mark small slots categorical, train 10 trees on the
    seeded train part; return test predictions and the accuracy table."""
    labels = C.label_indexer(data.select(F.col(label_col).cast("string").alias("label_text")),
                             "label_text")
    data = labels.transform(data.withColumn("label_text", F.col(label_col).cast("string")))
    data = C.assemble(data, FEATURES, "raw_features")
    is_test = seeded_bucket(key, seed) >= F.lit(bucket_bound(train_weight))
    train, test = data.where(~is_test), data.where(is_test)
    slots = C.categorical_slot_indexer(train, "raw_features", "features")
    train = slots.transform(train)
    bins = C.bins_for(train, "features", FEATURES)
    model = C.fit_on(train, C.forest("features", "label_idx", num_trees=10, seed=seed,
                                     max_depth=5, max_bins=bins), key=key)
    scored = C.decode_labels(labels).transform(model.transform(slots.transform(test)))
    predictions = scored.select(key, label_col, "prediction", "predicted_label")
    metrics = C.accuracy_table(scored, "label_idx")
    return predictions, metrics, model


def train_network(data: DataFrame, key: str, code_col: str = "code", train_weight: float = 0.6,
                  seed: int = SPLIT_SEED):
    """Index the class code, standardise with train statistics, train a
    4-5-4-3 network on the seeded train part; return test predictions."""
    labels = C.label_indexer(data.select(F.col(code_col).cast("string").alias("label_text")),
                             "label_text")
    data = labels.transform(data.withColumn("label_text", F.col(code_col).cast("string")))
    data = C.assemble(data, FEATURES, "raw_features")
    is_test = seeded_bucket(key, seed) >= F.lit(bucket_bound(train_weight))
    train, test = data.where(~is_test), data.where(is_test)
    scaler = C.standardizer(train, "raw_features", "features")
    classes = len(labels.labels)
    model = C.fit_on(scaler.transform(train),
                     C.mlp([len(FEATURES), 5, 4, classes], "features", "label_idx", seed=seed,
                           max_iter=100, block_size=128), key=key)
    scored = C.decode_labels(labels, output_col="predicted_text").transform(
        model.transform(scaler.transform(test)))
    predictions = scored.select(key, code_col, "prediction",
                                F.col("predicted_text").cast("double").alias(f"predicted_{code_col}"))
    metrics = C.accuracy_table(scored, "label_idx")
    return predictions, metrics, model


def network_input(samples: DataFrame) -> DataFrame:
    s = distinct_samples(samples)
    any_nan = F.lit(False)
    for m in FLOWER_MEASURES:
        any_nan = any_nan | F.isnan(F.col(m))
    return s.where(~any_nan).select(
        "sample_id", *[fill_null(m, 0.0).alias(f"f{i}") for i, m in enumerate(FLOWER_MEASURES)],
        species_contains_code("species").alias("code"))


def fit_species_pipeline(labelled: DataFrame, seed: int = SPLIT_SEED) -> PipelineModel:
    """Cleaning, indexing, a 10-tree forest and label decoding as one model.

    ``labelled`` are samples as delivered, all with a recognised species.  The model takes samples
    as delivered, too: whatever they say of their species, it adds ``species_predicted``."""
    cleaned = ", ".join(f"coalesce({m}, 0.0D) AS clean_{m}" for m in FLOWER_MEASURES)
    labels = C.label_indexer(labelled, "species").setHandleInvalid("keep")
    stages = [SQLTransformer(statement=f"SELECT *, {cleaned} FROM __THIS__"), labels,
              VectorAssembler(inputCols=[f"clean_{m}" for m in FLOWER_MEASURES], outputCol="measures",
                              handleInvalid="keep"),
              VectorIndexer(inputCol="measures", outputCol="features", maxCategories=4, handleInvalid="keep"),
              C.forest("features", "label_idx", num_trees=10, seed=seed),
              C.decode_labels(labels, output_col="species_predicted")]
    return C.fit_pipeline(stable_layout(labelled, "sample_id"), stages)


def fill_species(model: PipelineModel, samples: DataFrame) -> DataFrame:
    """Each sample's species as given, as predicted, and the given one where it is recognised."""
    given = F.when(F.col("species").isin(*RECOGNISED), F.col("species"))
    return model.transform(samples).select(
        "sample_id", given.alias("species_given"), "species_predicted",
        F.coalesce(given, F.col("species_predicted")).alias("species"))


# ---- jobs over the flower_samples table ---------------------------------------------

def clean_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_records(flower_samples(spark, tables_dir))


def column_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return column_profile(flower_samples(spark, tables_dir))


def species_means_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return species_means(flower_samples(spark, tables_dir))


def code_contains_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return code_contains(flower_samples(spark, tables_dir))


def value_codes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return value_codes(flower_samples(spark, tables_dir))


def label_index_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return label_index(flower_samples(spark, tables_dir))


def feature_vectors_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Feature vectors; samples with a NaN measure are written to a quarantine table."""
    good, bad = feature_vectors(clean_records(flower_samples(spark, tables_dir)))
    write_table(bad.withColumn("reason", F.lit("NaN measure")),
                out or work_path(spark, "flower_quarantine"))
    return good


def split_seeded_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split_seeded(flower_samples(spark, tables_dir, ["sample_id"]))


def forest_job(spark: SparkSession, tables_dir: str, report: str | None = None) -> DataFrame:
    """Test predictions of the 10-tree forest on the 70/30 seeded split; the accuracy is
    written to the table at ``report``."""
    good, _ = feature_vectors(clean_records(flower_samples(spark, tables_dir)))
    predictions, metrics, _ = train_forest(good, "sample_id")
    write_table(metrics, report or work_path(spark, "species_forest_accuracy"))
    return predictions


def network_job(spark: SparkSession, tables_dir: str, report: str | None = None) -> DataFrame:
    """Test predictions of the 4-5-4-3 network on the 60/40 seeded split; the accuracy is
    written to the table at ``report``."""
    predictions, metrics, _ = train_network(network_input(flower_samples(spark, tables_dir)), "sample_id")
    write_table(metrics, report or work_path(spark, "species_mlp_accuracy"))
    return predictions


def fill_missing_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Species of all samples, predicted where none is recognised.

    Under ``out``: the saved ``model``, its ``accuracy`` on the samples it was not fitted on, and the
    ``quarantine`` of samples with a NaN measure."""
    out = out or work_path(spark, "species_fill_missing")
    samples = distinct_samples(flower_samples(spark, tables_dir))
    has_nan = F.greatest(*[F.coalesce(F.isnan(m), F.lit(False)) for m in FLOWER_MEASURES])
    write_table(samples.where(has_nan).withColumn("reason", F.lit("NaN measure")), f"{out}/quarantine")
    usable = samples.where(~has_nan)
    in_train = seeded_bucket("sample_id", SPLIT_SEED) < F.lit(bucket_bound(0.7))
    model = fit_species_pipeline(usable.where(in_train & F.col("species").isin(*RECOGNISED)))
    model.write().overwrite().save(f"{out}/model")
    filled = fill_species(PipelineModel.load(f"{out}/model"), usable)
    hit = (F.col("species_given") == F.col("species_predicted")).cast("double")
    write_table(filled.where(~in_train & F.col("species_given").isNotNull())
                .agg(F.count(F.lit(1)).alias("rows"), F.avg(hit).alias("accuracy"))
                .withColumn("error", 1 - F.col("accuracy")), f"{out}/accuracy")
    return filled


def forest_importance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of the forest's impurity reduction owed to each measure.

    The class is never an input, so the four measures share all of it."""
    good, _ = feature_vectors(clean_records(flower_samples(spark, tables_dir)))
    _, _, model = train_forest(good, "sample_id")
    rows = [(i, m, float(w)) for i, (m, w) in
            enumerate(zip(FLOWER_MEASURES, model.featureImportances.toArray()))]
    return spark.createDataFrame(rows, "slot int, feature string, importance double")


def confusion_table(predictions: DataFrame, actual_col: str = "species_code",
                    predicted_col: str = "predicted_code") -> DataFrame:
    """Held-out samples per (actual, predicted) class pair that occurs, with
    the pair's share of its actual class (recall on the diagonal) and of its
    predicted class (precision on the diagonal).

    The pair counts are one partial aggregation; the shares are windows over
    that grouped result, which holds at most classes x classes rows."""
    pairs = predictions.groupBy(F.col(actual_col).alias("actual_code"),
                                F.col(predicted_col).alias("predicted_code")) \
        .agg(F.count(F.lit(1)).alias("samples"))
    by_actual, by_predicted = Window.partitionBy("actual_code"), Window.partitionBy("predicted_code")
    return pairs.select(
        "actual_code", "predicted_code", "samples",
        (F.col("samples") / F.sum("samples").over(by_actual)).alias("share_of_actual"),
        (F.col("samples") / F.sum("samples").over(by_predicted)).alias("share_of_predicted")) \
        .orderBy("actual_code", "predicted_code")


def forest_confusion_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which species the 10-tree forest confuses on the 70/30 seeded split."""
    good, _ = feature_vectors(clean_records(flower_samples(spark, tables_dir)))
    predictions, _, _ = train_forest(good, "sample_id")
    return confusion_table(predictions.withColumn(
        "predicted_code", F.col("predicted_label").cast("double")))


# ---- reference SQL (DuckDB) ---------------------------------------------------------

DISTINCT_SAMPLES_SQL = "SELECT DISTINCT ON (sample_id) * FROM flower_samples"

EXACT_CODE_SQL = ("CASE species WHEN 'Iris-versicolor' THEN 1.0 WHEN 'Iris-virginica' THEN 2.0 "
                  "WHEN 'Iris-setosa' THEN 3.0 ELSE 3.0 END")
CONTAINS_CODE_SQL = ("CASE WHEN contains(species, 'Iris-setosa') THEN 1.0 "
                     "WHEN contains(species, 'Iris-virginica') THEN 3.0 ELSE 2.0 END")

CLEAN_RECORDS_SQL = f"""
SELECT sample_id, coalesce(sepal_length, 0.0) AS sepal_length, coalesce(sepal_width, 0.0) AS sepal_width,
       coalesce(petal_length, 0.0) AS petal_length, coalesce(petal_width, 0.0) AS petal_width,
       CAST({EXACT_CODE_SQL} AS DOUBLE) AS species_code
FROM ({DISTINCT_SAMPLES_SQL}) s
"""

COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{m}' AS measure, count(*) AS rows, count(*) FILTER (WHERE {m} IS NULL) AS nulls, "
    f"count(*) FILTER (WHERE isnan({m})) AS nans, "
    f"min({m}) FILTER (WHERE NOT isnan({m})) AS min_value, "
    f"max({m}) FILTER (WHERE NOT isnan({m})) AS max_value, "
    f"avg({m}) FILTER (WHERE NOT isnan({m})) AS mean_value FROM ({DISTINCT_SAMPLES_SQL}) s"
    for m in FLOWER_MEASURES)

SPECIES_MEANS_SQL = (f"SELECT CAST({EXACT_CODE_SQL} AS DOUBLE) AS species_code, count(*) AS samples, "
                     + ", ".join(f"avg({m}) FILTER (WHERE NOT isnan({m})) AS mean_{m}"
                                 for m in FLOWER_MEASURES)
                     + f" FROM ({DISTINCT_SAMPLES_SQL}) s GROUP BY 1")

CODE_CONTAINS_SQL = (f"SELECT sample_id, species, CAST({CONTAINS_CODE_SQL} AS DOUBLE) AS code "
                     f"FROM ({DISTINCT_SAMPLES_SQL}) s")

VALUE_CODES_SQL = f"""
SELECT species, count(*) AS samples, CAST({EXACT_CODE_SQL} AS DOUBLE) AS exact_code,
       CAST({CONTAINS_CODE_SQL} AS DOUBLE) AS contains_code,
       coalesce(species IN ('Iris-versicolor', 'Iris-virginica', 'Iris-setosa'), false) AS recognised
FROM ({DISTINCT_SAMPLES_SQL}) s GROUP BY species
"""

LABEL_INDEX_SQL = f"""
WITH c AS (SELECT species_code, count(*) AS samples FROM ({CLEAN_RECORDS_SQL}) r GROUP BY 1)
SELECT species_code, CAST(species_code AS VARCHAR) AS label_text, samples,
       CAST(row_number() OVER (ORDER BY samples DESC, CAST(species_code AS VARCHAR)) - 1 AS DOUBLE) AS idx
FROM c
"""

FEATURE_VECTORS_SQL = f"""
SELECT sample_id, sepal_length AS f0, sepal_width AS f1, petal_length AS f2, petal_width AS f3,
       species_code
FROM ({CLEAN_RECORDS_SQL}) r
WHERE NOT (isnan(sepal_length) OR isnan(sepal_width) OR isnan(petal_length) OR isnan(petal_width))
"""

FLOWER_BUCKET_SQL = "('0x' || substr(md5('1234:' || CAST(sample_id AS VARCHAR)), 1, 8))::BIGINT"

SPLIT_SEEDED_SQL = f"""
SELECT sample_id, {FLOWER_BUCKET_SQL} AS bucket,
       CASE WHEN {FLOWER_BUCKET_SQL} < 2576980377 THEN 'train' ELSE 'test' END AS part_6040,
       CASE WHEN {FLOWER_BUCKET_SQL} < 3006477107 THEN 'train' ELSE 'test' END AS part_7030
FROM (SELECT DISTINCT sample_id FROM flower_samples) s
"""

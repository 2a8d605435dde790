"""K-means segmentation: fit, numbered centres, nearest-centre assignment and cost.

The fit is Spark ML's ``KMeans`` (k-means|| start, Lloyd iterations with
centres broadcast and partial sums shuffled).  Assignment and cost are
computed from the *final* centres with plain column expressions, so the
reported cost is exact for the reported centres rather than the training
summary of the previous iteration.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Larger partitions would leave cores idle at the end of every iteration.
ROWS_PER_PARTITION = 250_000
# Below this many rows a partition costs more in per-iteration task
# scheduling and tree-aggregation stages than it saves in compute.
MIN_ROWS_PER_PARTITION = 25_000
# A small fit's partitions; fixed, so that every cluster gives the same model.
BASE_PARTITIONS = 8


def layout_partitions(df: DataFrame, rows_per_partition: int = ROWS_PER_PARTITION,
                      min_rows_per_partition: int = MIN_ROWS_PER_PARTITION) -> int:
    """Partitions for an iterative fit, from the number of rows alone: seeded
    fits depend on the layout, so it must not follow the cluster's cores.

    A few base partitions, more when they would exceed ``rows_per_partition``
    rows, fewer when they would hold under ``min_rows_per_partition``: tiny
    partitions cost more to schedule in every iteration than to compute."""
    rows = df.count()
    base = min(BASE_PARTITIONS, -(-rows // min_rows_per_partition))
    return max(1, base, -(-rows // rows_per_partition))


def stable_layout(df: DataFrame, key: str, partitions: int | None = None,
                  min_rows_per_partition: int = MIN_ROWS_PER_PARTITION) -> DataFrame:
    """Hash-partition by key to a fixed count and sort within partitions.

    Seeded iterative fits depend on row layout; this makes the layout a
    function of the data only, so a rerun gives the same model anywhere.
    """
    n = partitions or layout_partitions(df, min_rows_per_partition=min_rows_per_partition)
    return df.repartition(n, key).sortWithinPartitions(key)


def in_even_tasks(df: DataFrame, key: str, rows: int) -> DataFrame:
    """Deal ``df`` out by ``key`` so that no task gets much more than ``ROWS_PER_PARTITION`` of its
    ``rows``, for steps whose memory grows with the rows of a task."""
    return df.repartition(max(BASE_PARTITIONS, -(-rows // ROWS_PER_PARTITION)), key)


def fit_kmeans_centres(df: DataFrame, feature_cols: list[str], k: int, seed: int = 1,
                       max_iter: int = 20, tol: float = 1e-4, key: str | None = None,
                       init_steps: int = 5) -> list[list[float]]:
    """Fit Euclidean k-means and return the centres sorted ascending.

    The start is k-means|| with five rounds (Spark's default is two): on
    heavy-tailed spend the better start lets Lloyd iterations settle well
    within the iteration cap, so each centre ends at its members' mean.
    The k-means|| start samples each partition, so the layout is part of
    the seeded result: it has the base partitions (or more at scale),
    however few the rows.

    Sorting compares coordinates in feature order; a centre's position in
    the returned list is its cluster number.
    """
    if k < 2:
        raise ValueError("k-means needs k >= 2")
    data = df.select(*([key] if key else []), *[F.col(c).cast("double").alias(c) for c in feature_cols])
    if key:
        data = stable_layout(data, key, min_rows_per_partition=1)
    assembled = VectorAssembler(inputCols=feature_cols, outputCol="features").transform(data)
    assembled = assembled.select("features").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, initMode="k-means||",
                       initSteps=init_steps, featuresCol="features").fit(assembled)
        centres = [[float(v) for v in c] for c in model.clusterCenters()]
    finally:
        assembled.unpersist()
    return sorted(centres)


def squared_distance(feature_cols: list[str], centre: list[float]) -> Column:
    terms = [(F.col(c).cast("double") - F.lit(float(v))) * (F.col(c).cast("double") - F.lit(float(v)))
             for c, v in zip(feature_cols, centre)]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def assign_clusters(df: DataFrame, feature_cols: list[str], centres: list[list[float]]) -> DataFrame:
    """Append ``cluster`` (nearest centre, ties to the lower number) and
    ``sq_distance`` (squared Euclidean distance to it)."""
    distances = F.array(*[squared_distance(feature_cols, c) for c in centres])
    return (df.withColumn("_d", distances)
            .withColumn("sq_distance", F.array_min("_d"))
            .withColumn("cluster", (F.array_position("_d", F.col("sq_distance")) - 1).cast("int"))
            .drop("_d"))


def centres_frame(spark, feature_names: list[str], centres: list[list[float]]) -> DataFrame:
    schema = T.StructType([T.StructField("cluster", T.IntegerType(), False)] +
                          [T.StructField(n, T.DoubleType(), False) for n in feature_names])
    rows = [(i, *[float(v) for v in c]) for i, c in enumerate(centres)]
    return spark.createDataFrame(rows, schema)


def segment_summary(assigned: DataFrame, centre_names: list[str],
                    centres: list[list[float]]) -> DataFrame:
    """One row per cluster: centre coordinates, members and summed squared distance."""
    stats = assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("sq_distance").alias("cost"))
    spark = assigned.sparkSession
    # k rows: the join side is bounded by the number of clusters.
    return (centres_frame(spark, centre_names, centres)
            .join(F.broadcast(stats), "cluster", "left")
            .select("cluster", *centre_names,
                    F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"),
                    F.coalesce("cost", F.lit(0.0)).alias("cost"))
            .orderBy("cluster"))


"""Writing job outputs: plain Parquet tables, and keyed merges into them.

A job that must keep a table writes it under a folder the caller names, or
under the shared checkpoint folder of the session (see ``tabforge.session``).
Written tables also cut lineage: later stages read the files instead of
recomputing the plan, which keeps recovery after a lost executor short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.operators.latest import latest_per_key
from tabforge.session import checkpointed


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet and return a DataFrame reading it back."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


# Rows whose keys are in both the table and an increment are found by a broadcast of this many hashes at most.
MAX_REPEATED_KEYS = 4_000_000
# A table with more files per bucket than this is merged, and thereby written, as a whole.
MAX_FILES_PER_BUCKET = 16


def merge_latest(updates: DataFrame, target: str, keys: list[str], order_by: list[str],
                 bucket_count: int = 64) -> DataFrame:
    """Merge ``updates`` into the Parquet table at ``target``, keeping per key the
    row that sorts last by ``order_by``.

    The table is partitioned by a hash bucket of the key.  Only buckets that
    the updates touch are read, merged and rewritten (dynamic partition
    overwrite), so a small increment does not rewrite the whole table.  Of
    those, only stored rows whose key arrives again are moved between tasks.
    Applying the same updates again gives the same table.
    """
    spark = updates.sparkSession
    bucket = F.pmod(F.xxhash64(*keys), F.lit(bucket_count)).cast("int")
    # The increment is reduced to one row per key first: that window keeps
    # Spark's map-side group limit, so many copies of one key never cross
    # the shuffle together.  Stored rows are already one per key.
    incoming = latest_per_key(updates, keys, order_by).withColumn("_bucket", bucket)
    staying = None
    if path_exists(spark, target):
        touched = updates.select(bucket.alias("_bucket")).distinct()
        stored = (spark.read.parquet(target)
                  .join(F.broadcast(touched), "_bucket", "left_semi"))
        repeated = _repeated_keys(stored, updates, keys, MAX_FILES_PER_BUCKET * bucket_count)
        if repeated is not None:
            hashed = stored.withColumn("_key_hash", F.xxhash64(*keys))
            staying = hashed.join(F.broadcast(repeated), "_key_hash", "left_anti").drop("_key_hash")
            stored = hashed.join(F.broadcast(repeated), "_key_hash", "left_semi").drop("_key_hash")
        incoming = stored.unionByName(incoming)
    # Rows are clustered by bucket, so each bucket is merged and written by
    # one task instead of being spread over many small files.
    merged = latest_per_key(incoming.repartition("_bucket"), ["_bucket", *keys], order_by)
    if staying is not None:
        merged = merged.unionByName(staying)
    # A dynamic overwrite writes all rows beside the table before it replaces
    # the buckets, so it may read the files that it replaces.
    (merged.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("_bucket")
     .parquet(target))
    return spark.read.parquet(target).drop("_bucket")


def _repeated_keys(stored: DataFrame, updates: DataFrame, keys: list[str], max_files: int) -> DataFrame | None:
    """Hashes of the keys that both sides hold; none if they are too many to send to every task,
    or if the table has gathered so many files that all its rows should be written anew."""
    if len(stored.inputFiles()) > max_files:
        return None
    key_hash = F.xxhash64(*keys).alias("_key_hash")
    # A chance match of hashes only moves a row more.
    repeated = checkpointed(stored.select(key_hash).join(updates.select(key_hash), "_key_hash", "left_semi").distinct())
    return repeated if repeated.count() <= MAX_REPEATED_KEYS else None

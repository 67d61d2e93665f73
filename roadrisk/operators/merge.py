"""Idempotent merges into Parquet tables.

Without a transactional table format, a merge is made safe to repeat by
construction: new rows are staged in a fresh folder first and the target is
then changed by Spark's own job commit (an append, or a dynamic overwrite of
only the partitions a batch touches). Re-running a merge with the same input
recomputes the same staged rows against the target, so a restart after a stop
neither loses nor repeats rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.functions import floor_div
from roadrisk.sinks.snapshots import folder_names, is_marked_complete, mark_complete, newest_snapshot, next_version


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def has_partitions(spark: SparkSession, path: str, partition_col: str) -> bool:
    """Whether the table in ``path`` holds any rows; a merge that had none to write leaves a folder without partitions."""
    return any(name.startswith(f"{partition_col}=") for name in folder_names(spark, path))


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` has finished, by this package's marker or Spark's own, which some clusters switch off."""
    return is_marked_complete(spark, path) or path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def publish(df: DataFrame, path: str) -> None:
    """Write a new table beside ``path`` and give it that name once it is complete.

    So a table that exists is whole, however its writer was stopped. A folder
    that an interrupted writer left there without any data is filled instead.
    """
    spark = df.sparkSession
    if path_exists(spark, path):
        df.write.mode("append").parquet(path)
        mark_complete(spark, path)
        return
    draft = f"{path.rstrip('/')}-{uuid.uuid4().hex}"
    df.write.parquet(draft)
    mark_complete(spark, draft)
    jvm = spark.sparkContext._jvm
    source, target = jvm.org.apache.hadoop.fs.Path(draft), jvm.org.apache.hadoop.fs.Path(path)
    if not source.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).rename(source, target):
        raise OSError(f"can't rename {draft} to {path}")


def swap_partitions(spark: SparkSession, staging_path: str, table_path: str, partition_col: str, merged) -> None:
    """Replace partitions of a table by those of the DataFrame that ``merged()`` builds.

    They are staged first. A merge that was stopped while it replaced partitions
    has a complete staging folder, and running it again finishes from there
    instead of merging with what is left of the table.
    """
    if not is_complete(spark, staging_path):
        merged().write.mode("overwrite").parquet(staging_path)
        mark_complete(spark, staging_path)
    (spark.read.parquet(staging_path).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(table_path))


def finish_last_merge(spark: SparkSession, merges_path: str, table_path: str, partition_col: str) -> None:
    """Put the partitions of the newest complete merge in place if any of them is missing or older.

    ``merges_path`` holds one staged merge per version. A job that was stopped
    while it replaced partitions leaves some of them out; its staged rows are
    whole, and no later merge can have changed them.
    """
    staged = newest_snapshot(spark, merges_path)
    if staged is None:
        return
    expected = {f"{partition_col}={r[0]}" for r in spark.read.parquet(staged).select(partition_col).distinct().collect()}
    if not is_marked_complete(spark, f"{staged}/_placed") or expected - set(folder_names(spark, table_path)):
        swap_partitions(spark, staged, table_path, partition_col, None)
        mark_complete(spark, f"{staged}/_placed")


def insert_missing(spark: SparkSession, table_path: str, candidates: DataFrame, keys, staging_path: str,
                   table_columns) -> DataFrame:
    """Append the rows of ``candidates`` whose ``keys`` are absent from the table.

    Returns the staged rows that were appended (all columns of ``candidates``).
    Running it again with the same candidates appends nothing.
    """
    existing = spark.read.parquet(table_path).select(*keys)
    new_rows = candidates.join(existing, list(keys), "left_anti")
    new_rows.write.mode("errorifexists").parquet(staging_path)
    staged = spark.read.parquet(staging_path)
    staged.select(*table_columns).write.mode("append").parquet(table_path)
    return staged


VERSION_FIELDS = ("occurred_at", "station_id", "persons_injured", "motorists_injured", "factor_1")


def upsert_latest_versions(spark: SparkSession, table_path: str, batch: DataFrame, staging_path: str,
                           batch_id: str = "", fields=VERSION_FIELDS, block_size: int = 1_000_000) -> None:
    """Merge delivered collision rows into a table keyed by ``collision_id``.

    The table keeps, per key, the fields of the latest delivery (greatest
    ``loaded_at``), and how many rows each batch brought, whose sum is
    ``versions``. ``batch_id`` names the batch: merging it again replaces its
    count, other batches add theirs, and batches may arrive in any order. The
    table is partitioned by blocks of ``block_size`` consecutive keys; a batch
    rewrites only the blocks it touches, for a feed of mostly new keys the newest.
    """
    latest = F.struct(*[F.col(c) for c in fields])
    new = (batch.withColumn("id_block", floor_div(F.col("collision_id"), F.lit(block_size)))
           .groupBy("collision_id", "id_block")
           .agg(F.max(F.struct("loaded_at", latest.alias("fields"))).alias("latest"), F.count(F.lit(1)).alias("rows"))
           .select("collision_id", "id_block", "latest", F.lit(batch_id).alias("batch_id"), "rows"))

    def merged() -> DataFrame:
        rows = new
        if has_partitions(spark, table_path, "id_block"):
            blocks = new.select("id_block").distinct()
            old = spark.read.parquet(table_path).join(blocks, "id_block", "left_semi")
            rows = old.select("collision_id", "id_block", F.struct("loaded_at", latest.alias("fields")).alias("latest"),
                              F.explode("batches").alias("batch_id", "rows")).unionByName(new)
        per_batch = rows.groupBy("collision_id", "id_block", "batch_id").agg(
            F.max("latest").alias("latest"), F.max("rows").alias("rows"))
        return (per_batch.groupBy("collision_id", "id_block")
                .agg(F.max("latest").alias("latest"), F.sum("rows").cast("long").alias("versions"),
                     F.map_from_entries(F.collect_list(F.struct("batch_id", "rows"))).alias("batches"))
                .select("collision_id", *[F.col(f"latest.fields.{c}").alias(c) for c in fields],
                        F.col("latest.loaded_at").alias("loaded_at"), "versions", "batches", "id_block")
                .repartitionByRange("id_block", "collision_id"))

    swap_partitions(spark, staging_path, table_path, "id_block", merged)


def merge_delivery(spark: SparkSession, table_path: str, delivery: DataFrame, name: str) -> None:
    """Merge a named delivery into the current-version table; safe to run again after a stop, in any order.

    The merges are staged in a folder beside the table, the newest of which must stay.
    """
    merges = f"{table_path.rstrip('/')}-merges"
    finish_last_merge(spark, merges, table_path, "id_block")
    staging = next_version(spark, merges)
    upsert_latest_versions(spark, table_path, delivery, staging, batch_id=name)
    mark_complete(spark, f"{staging}/_placed")


def read_latest_versions(spark: SparkSession, table_path: str, fields=VERSION_FIELDS) -> DataFrame:
    return spark.read.parquet(table_path).select("collision_id", *fields, "loaded_at", "versions")

"""Structured Streaming jobs: continuous weather ingestion, collision join and counts.

Each job reads newly landed Parquet files of a raw feed, applies the same
operators as the batch jobs, and keeps its progress in a checkpoint folder so a
stopped job resumes exactly where it left off:

* appends (flagged weather, joined facts) use the file sink, whose commit log
  makes every micro-batch land exactly once;
* maintained tables (monthly counts, hourly weather) keep their aggregates in
  the state store with no watermark -- arbitrarily late rows still update their
  month or hour -- and each micro-batch upserts the changed keys with a
  dynamic overwrite of only the partitions it touches. Upserting absolute
  values is idempotent, so a replayed micro-batch changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadrisk.functions import hour_bucket, year_month_text
from roadrisk.operators.collisions import normalize_collisions
from roadrisk.operators.enrich import join_weather_by_hour
from roadrisk.operators.merge import has_partitions, path_exists, swap_partitions
from roadrisk.operators.segments import SEGMENTS, segment_predicates, with_segments
from roadrisk.operators.weather import HOURLY_FIELDS, normalize_weather
from roadrisk.schemas import RAW_COLLISIONS, RAW_OBSERVATIONS
from roadrisk.sinks.snapshots import remove_own_folder


def read_feed(spark: SparkSession, source_path: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """Stream of rows from Parquet files landing in ``source_path``."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_path)


def start_query(writer, available_now: bool) -> StreamingQuery:
    """Start a stream, which ends after the files that are there if ``available_now``."""
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


@contextmanager
def state_parts(spark: SparkSession, number: int | None) -> Iterator[None]:
    """Streams started within keep their state, and shuffle, in ``number`` partitions; if None, in as many as the session says.

    Every micro-batch opens and commits all of them, so a small state should
    have few. The first run of a checkpoint settles the number for later ones.
    """
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, number or before)
    try:
        yield  # a stream copies the settings when it starts
    finally:
        spark.conf.set(name, before)


def weather_ingest_stream(spark: SparkSession, source_path: str, stations: DataFrame, table_path: str,
                          checkpoint_path: str, files_per_batch: int | None = None,
                          available_now: bool = False) -> StreamingQuery:
    """Append arriving weather lines, typed and flagged, to the flagged weather table."""
    flagged = normalize_weather(read_feed(spark, source_path, RAW_OBSERVATIONS, files_per_batch), stations)
    writer = (flagged.writeStream.format("parquet").outputMode("append")
              .option("path", table_path).option("checkpointLocation", checkpoint_path))
    return start_query(writer, available_now)


def collision_join_stream(spark: SparkSession, source_path: str, hourly: DataFrame, table_path: str,
                          checkpoint_path: str, files_per_batch: int | None = None,
                          available_now: bool = False) -> StreamingQuery:
    """Append arriving collisions, joined with their hour's weather, to the joined facts.

    ``hourly`` is a static table (one row per station and hour); a
    stream-static inner join needs no state, so records arriving months late
    are joined like any other.

    Spark broadcasts a batch below its broadcast threshold, through its driver,
    and shuffles larger ones. To catch up on much data, let a batch take many files.
    """
    collisions = normalize_collisions(read_feed(spark, source_path, RAW_COLLISIONS, files_per_batch))
    facts = join_weather_by_hour(collisions, hourly)
    writer = (facts.writeStream.format("parquet").outputMode("append").partitionBy("year")
              .option("path", table_path).option("checkpointLocation", checkpoint_path))
    return start_query(writer, available_now)


def upsert_partitions(spark: SparkSession, changed: DataFrame, table_path: str, keys, partition_col: str,
                      staging_path: str) -> None:
    """Replace the rows of ``changed`` keys in a table partitioned by ``partition_col``.

    Only partitions present in ``changed`` are read and rewritten (their list
    is bounded by the partition count). A micro-batch that is replayed after a stop
    finishes from its own complete staging folder if it has one. Its rows are read
    all the same: a stream saves its state while they are, and fails if they aren't.
    """
    changed.write.mode("overwrite").parquet(f"{staging_path}/changed")

    def merged() -> DataFrame:
        fresh = spark.read.parquet(f"{staging_path}/changed")
        if not has_partitions(spark, table_path, partition_col):
            return fresh
        touched = [r[0] for r in fresh.select(partition_col).distinct().collect()]
        old = spark.read.parquet(table_path).where(F.col(partition_col).isin(touched))
        return old.join(fresh.select(*keys), list(keys), "left_anti").unionByName(fresh)

    swap_partitions(spark, f"{staging_path}/merged", table_path, partition_col, merged)


def keep_last_staging(spark: SparkSession, staging_root: str, merge):
    """A batch function that gives ``merge`` a staging folder per batch.

    Only the last batch can be repeated after a stop, so once a batch is
    complete, the staging folder of the one before is deleted if this run made it.
    """
    made: list[str] = []

    def merge_staged(batch: DataFrame, batch_id: int) -> None:
        staging = f"{staging_root}/batch={batch_id}"
        is_new = not path_exists(spark, staging)
        merge(batch, staging)
        while made:
            remove_own_folder(spark, made.pop())
        if is_new:
            made.append(staging)
    return merge_staged


def _merge_batches(spark: SparkSession, table_path: str, staging_root: str, keys, partition_col: str):
    return keep_last_staging(spark, staging_root, lambda batch, staging: upsert_partitions(
        spark, batch, table_path, keys, partition_col, staging))


def monthly_counts_stream(spark: SparkSession, source_path: str, hourly: DataFrame, table_path: str,
                          checkpoint_path: str, files_per_batch: int | None = None,
                          available_now: bool = False, state_partitions: int | None = None) -> StreamingQuery:
    """Maintain joined-collision counts per (year, month, segment) as collisions arrive.

    The state holds one running count per month and segment; every
    micro-batch upserts the months it changed into the counts table.
    """
    collisions = normalize_collisions(read_feed(spark, source_path, RAW_COLLISIONS, files_per_batch))
    facts = join_weather_by_hour(collisions, hourly).select("year", "month", "rain", "snow", "windy",
                                                            "low_visibility", "freezing")
    counts = (with_segments(facts, segment_predicates(SEGMENTS))
              .groupBy("year", "month", "segment").agg(F.count(F.lit(1)).alias("collisions")))
    writer = (counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint_path)
              .foreachBatch(_merge_batches(spark, table_path, f"{checkpoint_path}/_merges",
                                           ("year", "month", "segment"), "year")))
    with state_parts(spark, state_partitions):
        return start_query(writer, available_now)


def hourly_weather_stream(spark: SparkSession, source_path: str, stations: DataFrame, table_path: str,
                          checkpoint_path: str, files_per_batch: int | None = None,
                          available_now: bool = False, state_partitions: int | None = None) -> StreamingQuery:
    """Maintain the one-report-per-station-hour table as weather lines arrive.

    The state keeps, per station and hour, the earliest report (latest load
    on ties) and the report count; an hour whose choice or count changes is
    upserted, so a late or re-issued report replaces the earlier choice.
    """
    flagged = normalize_weather(read_feed(spark, source_path, RAW_OBSERVATIONS, files_per_batch), stations)
    order_key = [F.col("observed_utc").alias("observed_utc"),
                 (-F.unix_micros(F.col("loaded_at"))).alias("_newest_first")]
    payload = [F.col(c).alias(c) for c in HOURLY_FIELDS if c != "observed_utc"]
    hours = (flagged.withColumn("local_hour", hour_bucket(F.col("observed_local")))
             .groupBy("station_id", "local_hour")
             .agg(F.min(F.struct(*order_key, *payload)).alias("_first"), F.count(F.lit(1)).alias("n_reports"))
             .select("station_id", "local_hour", *[F.col(f"_first.{c}").alias(c) for c in HOURLY_FIELDS],
                     "n_reports", year_month_text(F.year("local_hour"), F.month("local_hour")).alias("year_month")))
    writer = (hours.writeStream.outputMode("update").option("checkpointLocation", checkpoint_path)
              .foreachBatch(_merge_batches(spark, table_path, f"{checkpoint_path}/_merges",
                                           ("station_id", "local_hour"), "year_month")))
    with state_parts(spark, state_partitions):
        return start_query(writer, available_now)

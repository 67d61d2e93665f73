"""Stored downloads of weather history, merged into the flagged weather table as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadrisk.functions import year_month_text
from roadrisk.operators.merge import has_partitions, swap_partitions
from roadrisk.operators.stored_reports import PLACE, first_reports, page_rows, payload_lines
from roadrisk.operators.weather import FLAGGED_COLUMNS
from roadrisk.schemas import WEATHER_PAGES
from roadrisk.streaming.jobs import keep_last_staging, read_feed, start_query

KEYS = ["station_id", "observed_utc"]


def _by_month(weather: DataFrame) -> DataFrame:
    return weather.withColumn("year_month", year_month_text(F.year("observed_utc"), F.month("observed_utc")))


def create_weather_table(weather: DataFrame, table_path: str) -> None:
    """Store flagged weather so that stored downloads can be merged into it.

    Reports of the feed lie in ``origin=feed`` and those of downloads in
    ``origin=stored``, both by UTC month; whoever reads ``table_path`` gets all of them.
    """
    _by_month(weather.select(*FLAGGED_COLUMNS)).hint("rebalance", "year_month").write \
        .partitionBy("year_month").parquet(f"{table_path}/origin=feed")


def weather_backfill_stream(spark: SparkSession, pages_path: str, stations: DataFrame, table_path: str, checkpoint_path: str,
                            files_per_batch: int | None = None, available_now: bool = False) -> StreamingQuery:
    """Add the reports of arriving downloads, of both forms, that the weather feed lacks.

    Of several stored reports for one station and time, the one of the smallest
    page, then line, wins, in whatever order they arrive. A micro-batch reads and
    rewrites only the months that its pages speak of, and finishes from its
    staged rows when it is repeated after a stop.
    """
    def merge(pages: DataFrame, staging: str) -> None:
        reports = payload_lines(pages, stations).unionByName(page_rows(pages, stations))
        _by_month(first_reports(reports)).write.mode("overwrite").parquet(f"{staging}/arrived")
        arrived = spark.read.parquet(f"{staging}/arrived")
        months = [r[0] for r in arrived.select("year_month").distinct().collect()]
        if not months:
            return
        stored = f"{table_path}/origin=stored"

        def merged() -> DataFrame:
            known = spark.read.parquet(f"{table_path}/origin=feed").where(F.col("year_month").isin(months)).select(*KEYS)
            rows = arrived.join(known, KEYS, "left_anti")
            if has_partitions(spark, stored, "year_month"):
                earlier = spark.read.parquet(stored).where(F.col("year_month").isin(months))
                rows = rows.unionByName(earlier)
            return first_reports(rows)

        swap_partitions(spark, f"{staging}/merged", stored, "year_month", merged)

    pages = read_feed(spark, pages_path, WEATHER_PAGES, files_per_batch)
    return start_query(pages.writeStream.option("checkpointLocation", checkpoint_path)
                       .foreachBatch(keep_last_staging(spark, f"{checkpoint_path}/_merges", merge)), available_now)


def read_stored_reports(spark: SparkSession, table_path: str) -> DataFrame:
    """The reports that downloads have added to the weather table, with the page each comes from."""
    stored = f"{table_path}/origin=stored"
    if not has_partitions(spark, stored, "year_month"):
        return spark.read.parquet(f"{table_path}/origin=feed").select(
            *FLAGGED_COLUMNS, *[F.lit(None).cast("long").alias(c) for c in PLACE]).limit(0)
    return spark.read.parquet(stored).select(*FLAGGED_COLUMNS, *PLACE)

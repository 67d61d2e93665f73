"""Ingestion jobs that write the typed tables: collisions, weather and joined facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadrisk.operators.collisions import NORMALIZED_COLUMNS, normalize_collisions
from roadrisk.operators.merge import merge_delivery, read_latest_versions
from roadrisk.operators.weather import FLAGGED_COLUMNS
from roadrisk.plans.pipeline import (
    FACT_COLUMNS, flagged_weather, hourly_weather_table, joined_facts, normalized_collisions, pipeline_sql,
)
from roadrisk.schemas import RAW_COLLISIONS
from roadrisk.session import fresh_path
from roadrisk.sinks import write_parquet
from roadrisk.sources import MALFORMED, read_csv_positional


def ingest_collisions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Normalize raw collision records and write them partitioned by year.

    Returns the written table. Rows with an unparsable time land in the
    NULL-year partition; nothing is filtered or de-duplicated.
    """
    out = out_dir or fresh_path(spark, "collisions")
    table = normalized_collisions(spark, data_dir)
    write_parquet(table, out, partition_by=("year",))
    return spark.read.schema(table.schema).parquet(out).select(*NORMALIZED_COLUMNS)


def ingest_collision_files(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Normalize collision export files (CSV with a header line, plain or compressed) and write them.

    Fields are taken by position. Records with another number of fields are
    written as text to the folder ``malformed`` and don't reach the table
    (folder ``collisions``), which is returned.
    """
    out = out_dir or fresh_path(spark, "collision_files_table")
    staged = f"{out}/delivered"
    read_csv_positional(spark, path, RAW_COLLISIONS).write.parquet(staged)
    delivered = spark.read.parquet(staged)
    delivered.where(f"{MALFORMED} is not null").select(MALFORMED).write.text(f"{out}/malformed")
    table = normalize_collisions(delivered.where(f"{MALFORMED} is null"))
    write_parquet(table, f"{out}/collisions")
    return spark.read.schema(table.schema).parquet(f"{out}/collisions")


def ingest_weather(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Type and flag raw weather report lines and write the flagged weather table."""
    out = out_dir or fresh_path(spark, "weather")
    table = flagged_weather(spark, data_dir)
    write_parquet(table, out)
    return spark.read.schema(table.schema).parquet(out).select(*FLAGGED_COLUMNS)


def hourly_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weather side of the collision join: the first report of each station and local hour."""
    return hourly_weather_table(spark, data_dir)


def join_collisions_weather(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Join collisions with their hour's weather and write the facts partitioned by year."""
    out = out_dir or fresh_path(spark, "facts")
    facts = joined_facts(spark, data_dir)
    write_parquet(facts, out, partition_by=("year",))
    return spark.read.schema(facts.schema).parquet(out).select(*FACT_COLUMNS)


def latest_collision_versions(spark: SparkSession, data_dir: str, table_path: str | None = None,
                              delivery: str | None = None) -> DataFrame:
    """Merge the delivered collision records into the current-version table and return it.

    ``delivery`` names what is merged, by default after its folder: merging the
    same delivery again changes nothing, and finishes what a stopped run began.
    """
    table = table_path or fresh_path(spark, "collisions_current")
    merge_delivery(spark, table, normalized_collisions(spark, data_dir), delivery or data_dir.rstrip("/"))
    return read_latest_versions(spark, table)


# Reference SQL (DuckDB) for the current-version table; see ``pipeline.PIPELINE_CTES_SQL``.
LATEST_COLLISION_VERSIONS_SQL = pipeline_sql("""
SELECT collision_id, arg_max_null(occurred_at, loaded_at) AS occurred_at, arg_max_null(station_id, loaded_at) AS station_id,
  arg_max_null(persons_injured, loaded_at) AS persons_injured, arg_max_null(motorists_injured, loaded_at) AS motorists_injured,
  arg_max_null(factor_1, loaded_at) AS factor_1, max(loaded_at) AS loaded_at, CAST(count(*) AS BIGINT) AS versions
FROM norm_collisions GROUP BY collision_id""")

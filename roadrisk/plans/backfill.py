"""Backfill the flagged weather table from stored daily downloads and web pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.operators.merge import insert_missing, is_complete, publish
from roadrisk.operators.stored_reports import first_reports, page_rows, payload_lines
from roadrisk.operators.weather import FLAGGED_COLUMNS
from roadrisk.plans.pipeline import flagged_weather
from roadrisk.session import fresh_path
from roadrisk.sources import parse_observation_tables, read_table
from roadrisk.sources import payloads as stored_payloads

BACKFILL_COLUMNS = ("station_id", "observed_utc", "observed_local", "freezing", "windy", "low_visibility",
                    "rain", "snow", "page_id")


def _weather_table(spark: SparkSession, data_dir: str, table_path: str | None) -> str:
    table = table_path or fresh_path(spark, "weather")
    if not is_complete(spark, table):
        publish(flagged_weather(spark, data_dir), table)
    return table


def payload_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, flagged reports from stored comma-form downloads, one per (station, UTC time):
    the line of the smallest page id, then line number."""
    return first_reports(payload_lines(read_table(spark, data_dir, "weather_pages"), read_table(spark, data_dir, "stations")))


def backfill_weather(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Insert reports from stored downloads that the flagged weather table lacks.

    Returns the inserted rows. Merging again inserts nothing; a run stopped
    before its append is simply run again.
    """
    table = _weather_table(spark, data_dir, table_path)
    staged = insert_missing(spark, table, payload_reports(spark, data_dir), ("station_id", "observed_utc"),
                            fresh_path(spark, "staging"), FLAGGED_COLUMNS)
    return staged.select(*BACKFILL_COLUMNS)


def page_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, flagged reports from stored web pages, one per (station, UTC time)."""
    return first_reports(page_rows(read_table(spark, data_dir, "weather_pages"), read_table(spark, data_dir, "stations")))


def backfill_from_pages(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Insert reports parsed from stored web pages that the flagged weather table lacks."""
    table = _weather_table(spark, data_dir, table_path)
    staged = insert_missing(spark, table, page_reports(spark, data_dir), ("station_id", "observed_utc"),
                            fresh_path(spark, "staging"), FLAGGED_COLUMNS)
    return staged.select(*BACKFILL_COLUMNS, F.col("position").alias("row_number"))


def parse_daily_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored comma-form daily downloads split into one 14-field report line per row."""
    return stored_payloads.parse_daily_payloads(read_table(spark, data_dir, "weather_pages"))


def parse_observation_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The observation table of stored daily web pages, one row of 12 cell texts per table row."""
    return parse_observation_tables(read_table(spark, data_dir, "weather_pages"))

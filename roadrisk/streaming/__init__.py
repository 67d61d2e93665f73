"""Structured Streaming versions of weather ingestion, the collision join and counting."""

from roadrisk.streaming.backfill import create_weather_table, read_stored_reports, weather_backfill_stream
from roadrisk.streaming.jobs import (
    collision_join_stream, hourly_weather_stream, monthly_counts_stream, read_feed, upsert_partitions,
    weather_ingest_stream,
)
from roadrisk.streaming.month_report import collision_places_stream, month_report_stream, read_month_report

__all__ = ["collision_join_stream", "collision_places_stream", "create_weather_table", "hourly_weather_stream",
           "month_report_stream", "monthly_counts_stream", "read_feed", "read_month_report", "read_stored_reports",
           "upsert_partitions", "weather_backfill_stream", "weather_ingest_stream"]

"""Weather reports found in stored downloads, typed and flagged like those of the live feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrisk.functions import clock_12h_to_time, leading_number, local_to_utc, utc_to_local
from roadrisk.operators.weather import FLAGGED_COLUMNS, add_flags, normalize_weather
from roadrisk.sources import parse_daily_payloads, parse_observation_tables

#: A report's place among all stored ones; of several for one moment, the smallest place counts.
PLACE = ("page_id", "position")


def payload_lines(pages: DataFrame, stations: DataFrame) -> DataFrame:
    """Reports of comma-form downloads, one per line with a usable UTC time."""
    lines = parse_daily_payloads(pages, keep=("fetched_at",)).withColumnsRenamed({"line": "position", "fetched_at": "loaded_at"})
    return normalize_weather(lines, stations, keep=PLACE)


def page_rows(pages: DataFrame, stations: DataFrame) -> DataFrame:
    """Reports of stored web pages, one per row of their observation table.

    Pages name local times only. Of a time that occurs twice in autumn, the
    earlier instant is taken; a time that never occurs in spring gives no report.
    Units behind numbers are ignored.
    """
    cells = parse_observation_tables(pages, keep=("fetched_at",)).join(stations.select("station_id", "time_zone"), "station_id")
    local = clock_12h_to_time(F.col("page_date"), F.col("time_text"))
    timed = cells.withColumn("observed_local", local).withColumn("observed_utc", local_to_utc(F.col("observed_local"), F.col("time_zone"))) \
        .where(utc_to_local(F.col("observed_utc"), F.col("time_zone")) == F.col("observed_local"))
    text = lambda name: F.when(~F.col(name).isin("", "-", "N/A"), F.col(name)).alias(name)
    numbers = {"temperature_f": "temperature", "dew_point_f": "dew_point", "humidity": "humidity", "pressure_in": "pressure",
               "visibility_mi": "visibility", "wind_mph": "wind_speed", "gust_mph": "gust_speed", "precipitation_in": "precipitation"}
    typed = timed.select(
        "station_id", "observed_utc", "observed_local", F.col("time_text").alias("clock_text"),
        *[leading_number(F.col(cell)).alias(name) for name, cell in numbers.items()],
        text("wind_direction"), text("events"), text("conditions"), F.lit(None).cast("int").alias("wind_degrees"),
        F.col("fetched_at").alias("loaded_at"), "page_id", F.col("row_number").alias("position"))
    return add_flags(typed).select(*FLAGGED_COLUMNS, *PLACE)


def first_reports(reports: DataFrame) -> DataFrame:
    """One report per station and UTC time, the one with the smallest place; repeats change nothing."""
    others = [c for c in reports.columns if c not in ("station_id", "observed_utc", *PLACE)]
    first = F.min(F.struct(*PLACE, *others)).alias("_first")
    return (reports.groupBy("station_id", "observed_utc").agg(first)
            .select(*[c if c in ("station_id", "observed_utc") else F.col(f"_first.{c}") for c in reports.columns]))

"""Joins that attach context: weather to collisions, link details to readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadrisk.functions import hour_bucket

WEATHER_FIELDS = ("observed_utc", "freezing", "windy", "low_visibility", "rain", "snow",
                  "temperature_f", "visibility_mi", "events", "conditions")


def with_local_hour(collisions: DataFrame) -> DataFrame:
    """Collisions with a known time, keyed by their local clock hour."""
    return (collisions.where(F.col("occurred_at").isNotNull())
            .withColumn("local_hour", hour_bucket(F.col("occurred_at"))))


def join_weather_by_hour(collisions: DataFrame, hourly: DataFrame, keys=("station_id",),
                         fields=WEATHER_FIELDS) -> DataFrame:
    """Attach the hour's chosen weather report to each collision (inner join).

    ``hourly`` has one row per key and hour, so no collision is duplicated;
    collisions without weather in their hour, or without a time, are dropped.
    This is a bucket join, not an as-of join: a 9:05 collision takes the report
    chosen for 9:00-9:59 even when 8:51 is closer. The planner broadcasts the
    hourly side only when its measured size is under the broadcast threshold and
    otherwise shuffles both sides on (station, hour), which spreads a busy
    station over all its hours.
    """
    weather = hourly.select(*keys, "local_hour", *fields)
    return with_local_hour(collisions).join(weather, [*keys, "local_hour"], "inner")


def join_link_readings(readings: DataFrame, links: DataFrame,
                       link_fields=("owner", "borough", "link_name")) -> DataFrame:
    """Readings with their link's details; readings of unknown links are dropped.

    Link ids are unique, so no reading is duplicated. The planner broadcasts the
    link table while its size allows that.
    """
    return readings.join(links.select("link_id", *link_fields), "link_id", "inner")


def join_on_keys(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                 how: str = "inner") -> DataFrame:
    """Join on an explicit equality between differently named (or spelled) keys."""
    cond: Column = left[left_key] == right[right_key]
    return left.join(right, cond, how)

"""The current state of collisions whose records are delivered again when they are revised."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrisk.functions import hour_bucket
from roadrisk.operators.segments import FLAGS

#: What became of a collision's latest version.
JOINED, NO_TIME, NO_WEATHER = "joined", "no_time", "no_weather"


def latest_versions(collisions: DataFrame, fields) -> DataFrame:
    """One row per ``collision_id``: ``loaded_at`` and ``fields`` of the version delivered last.

    Each map task keeps one version per collision before the shuffle. Copies of a
    record change nothing.
    """
    newest = F.max(F.struct("loaded_at", *fields)).alias("_newest")
    return (collisions.groupBy("collision_id").agg(newest)
            .select("collision_id", "_newest.loaded_at", *[f"_newest.{c}" for c in fields]))


def match_weather(latest: DataFrame, hourly: DataFrame) -> DataFrame:
    """Every collision with its hour's report, or with the reason why it has none.

    ``status`` is ``no_time`` for a collision without a usable time,
    ``no_weather`` if its station has no report for its hour, else ``joined``.
    An older version never stands in for the latest one.
    """
    weather = hourly.select("station_id", "local_hour", "observed_utc", *FLAGS, F.lit(True).alias("_found"))
    keyed = latest.withColumn("local_hour", hour_bucket(F.col("occurred_at")))
    status = (F.when(F.col("occurred_at").isNull(), NO_TIME).when(F.col("_found"), JOINED).otherwise(NO_WEATHER))
    return keyed.join(weather, ["station_id", "local_hour"], "left").withColumn("status", status).drop("_found")

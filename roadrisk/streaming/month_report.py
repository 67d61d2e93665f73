"""The monthly collision report, kept right while collisions and weather reports are revised.

Two streams work together. :func:`collision_places_stream` follows each collision
and says, for every station and month that any of its versions names, whether the
latest version lies there. :func:`month_report_stream` keeps the collisions and the
hourly reports of each station and month, and passes on by how much the month's
figures change: a collision that moves away or a report that replaces another
withdraws what it had added. Nothing expires, so late arrivals count like any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from roadrisk.functions import wall_clock_seconds
from roadrisk.operators.collisions import injured_total, killed_total, normalize_collisions
from roadrisk.operators.segments import FLAGS, SEGMENTS, segment_predicates, with_segments
from roadrisk.operators.statistics import MEASURES
from roadrisk.operators.weather import normalize_weather
from roadrisk.schemas import RAW_COLLISIONS, RAW_OBSERVATIONS
from roadrisk.sinks.snapshots import read_snapshot, write_snapshot
from roadrisk.streaming.jobs import read_feed, start_query, state_parts

#: What the two kinds of input have in common: one row tells a station's month, named by its first
#: day, of a collision or of a report. ``id`` is the collision or the report's UTC second, ``delivered`` the microsecond
#: of its delivery. ``hour`` counts from the start of the month and is -1 for a collision that isn't there any more.
EVENTS = ("station_id long, month date, is_report boolean, hour int, id long, delivered long, flags int, "
          "injured long, killed long")
REPORT = f"year int, month int, segment string, {', '.join(f'{m} long' for m in MEASURES)}"

#: Flags as bits; among reports tied on time and delivery, the smallest number is the one that batch jobs choose.
_FLAG_BITS = {"freezing": 16, "windy": 8, "low_visibility": 4, "rain": 2, "snow": 1}
_HOURS = 31 * 24
_REPORTS = np.dtype([("hour", "i2"), ("id", "i8"), ("delivered", "i8"), ("flags", "i1")])
_COLLISIONS = np.dtype([("id", "i8"), ("delivered", "i8"), ("hour", "i2"), ("injured", "i8"), ("killed", "i8")])


def _hour_of_month(time: str) -> Column:
    return (F.dayofmonth(time) - 1) * 24 + F.hour(time)


def collision_places_stream(spark: SparkSession, source_path: str, places_path: str, checkpoint_path: str,
                            files_per_batch: int | None = None, available_now: bool = False,
                            state_partitions: int | None = None) -> StreamingQuery:
    """Write where each arriving collision now lies, and that it no longer lies where earlier versions did.

    The state holds the latest version of every collision and the months
    and stations it was ever in, which are few. A batch that is repeated after a stop writes its rows again;
    the reader of ``places_path`` takes the latest word on each collision, so that changes nothing.
    """
    place = F.struct("station_id", F.trunc("occurred_at", "month").alias("month"))
    latest = F.struct("loaded_at", place.alias("place"), F.coalesce(_hour_of_month("occurred_at"), F.lit(-1)).alias("hour"),
                      injured_total().alias("injured"), killed_total().alias("killed"))
    versions = (normalize_collisions(read_feed(spark, source_path, RAW_COLLISIONS, files_per_batch))
                .groupBy("collision_id").agg(F.max(latest).alias("latest"), F.collect_set(place).alias("places")))
    rows = (versions.select("collision_id", "latest", F.explode("places").alias("place")).where("place.month is not null")
            .select("place.station_id", "place.month", F.lit(False).alias("is_report"),
                    F.when(F.col("latest.place") == F.col("place"), F.col("latest.hour")).otherwise(-1).alias("hour"),
                    F.col("collision_id").alias("id"), F.unix_micros("latest.loaded_at").alias("delivered"),
                    F.lit(0).alias("flags"), "latest.injured", "latest.killed"))
    # The reading stream needs the folder from its start on.
    spark.createDataFrame([], EVENTS).write.mode("append").parquet(places_path)
    with state_parts(spark, state_partitions):
        return start_query(rows.writeStream.outputMode("update").option("checkpointLocation", checkpoint_path)
                           .foreachBatch(lambda batch, _: batch.write.mode("append").parquet(places_path)), available_now)


def _first_of_each(rows: np.ndarray, key: str, *order: np.ndarray) -> np.ndarray:
    """The first row of every key when sorted by ``order``, most significant first."""
    rows = rows[np.lexsort((*reversed(order), rows[key]))]
    return rows[np.append(True, rows[key][1:] != rows[key][:-1])] if len(rows) else rows


def _totals(reports: np.ndarray, collisions: np.ndarray) -> np.ndarray:
    """The five measures of a station's month for each of the 32 combinations of flags."""
    flags_of_hour = np.full(_HOURS, -1)
    flags_of_hour[reports["hour"]] = reports["flags"]
    there = collisions[collisions["hour"] >= 0]
    flags = flags_of_hour[there["hour"]]
    there, flags = there[flags >= 0], flags[flags >= 0]
    totals = np.zeros((32, len(MEASURES)), np.int64)
    np.add.at(totals, flags, np.stack([np.ones(len(there), np.int64), there["injured"] != 0, there["killed"] != 0,
                                       there["injured"], there["killed"]], axis=1))
    return totals


def _records(rows: pd.DataFrame, dtype: np.dtype) -> np.ndarray:
    out = np.empty(len(rows), dtype)
    for name in dtype.names:
        out[name] = rows[name]
    return out


def month_changes(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Take in what arrived about a station's month and return by how much its figures change."""
    reports, collisions = (np.frombuffer(part, dtype) for part, dtype in
                           zip(state.get if state.exists else (b"", b""), (_REPORTS, _COLLISIONS)))
    before = _totals(reports, collisions)
    for rows in batches:
        reports = np.append(reports, _records(rows[rows["is_report"]], _REPORTS))
        collisions = np.append(collisions, _records(rows[~rows["is_report"]], _COLLISIONS))
        # The earliest report of an hour counts, in its latest issue; a collision counts as delivered last.
        reports = _first_of_each(reports, "hour", reports["id"], -reports["delivered"], reports["flags"])
        collisions = _first_of_each(collisions, "id", -collisions["delivered"])
    state.update((reports.tobytes(), collisions.tobytes()))
    change = _totals(reports, collisions) - before
    changed = np.flatnonzero(change.any(axis=1))
    if len(changed):
        yield pd.DataFrame({"month": [key[1]] * len(changed), "flags": changed.astype(np.int32),
                            **{name: change[changed, i] for i, name in enumerate(MEASURES)}})


def month_report_stream(spark: SparkSession, places_path: str, observations_path: str, stations: DataFrame,
                        report_path: str, checkpoint_path: str, files_per_batch: int | None = None,
                        available_now: bool = False, state_partitions: int | None = None) -> StreamingQuery:
    """Keep the monthly report of all joined collisions current; :func:`read_month_report` reads it.

    ``places_path`` is what :func:`collision_places_stream` writes. Each
    micro-batch adds its changes to the report before it, a table of a few rows
    per month, and writes the sum as a new version.
    """
    weather = normalize_weather(read_feed(spark, observations_path, RAW_OBSERVATIONS, files_per_batch), stations)
    bits = sum((F.when(F.col(flag), bit).otherwise(0) for flag, bit in _FLAG_BITS.items()), F.lit(0))
    reports = weather.select(
        "station_id", F.trunc("observed_local", "month").alias("month"), F.lit(True).alias("is_report"),
        _hour_of_month("observed_local").alias("hour"), wall_clock_seconds(F.col("observed_utc")).alias("id"),
        F.unix_micros("loaded_at").alias("delivered"), bits.alias("flags"),
        F.lit(0).cast("long").alias("injured"), F.lit(0).cast("long").alias("killed"))
    places = read_feed(spark, places_path, spark.createDataFrame([], EVENTS).schema, files_per_batch)
    changes = (places.unionByName(reports).groupBy("station_id", "month").applyInPandasWithState(
        month_changes, f"month date, flags int, {', '.join(f'{m} long' for m in MEASURES)}",
        "reports binary, collisions binary", "update", GroupStateTimeout.NoTimeout))

    def add_to_report(batch: DataFrame, batch_id: int) -> None:
        flagged = batch.select(F.year("month").alias("year"), F.month("month").alias("month"), *MEASURES,
                               *[F.col("flags").bitwiseAND(_FLAG_BITS[flag]).cast("boolean").alias(flag) for flag in FLAGS])
        change = with_segments(flagged, segment_predicates(SEGMENTS)).select("year", "month", "segment", *MEASURES)
        previous = read_snapshot(spark, report_path, REPORT, before=batch_id)
        report = (previous.unionByName(change).groupBy("year", "month", "segment")
                  .agg(*[F.sum(m).alias(m) for m in MEASURES]).where("collisions > 0"))
        write_snapshot(report.coalesce(1), report_path, number=batch_id)

    with state_parts(spark, state_partitions):
        return start_query(changes.writeStream.outputMode("update").option("checkpointLocation", checkpoint_path)
                           .foreachBatch(add_to_report), available_now)


def read_month_report(spark: SparkSession, report_path: str) -> DataFrame:
    """The newest report: one row per year, month and segment that has collisions."""
    return read_snapshot(spark, report_path, REPORT)

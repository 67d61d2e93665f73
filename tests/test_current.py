"""Figures follow the latest version of each collision and the best report of each hour."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from roadrisk.operators.current import latest_versions, match_weather
from roadrisk.plans import current
from roadrisk.schemas import RAW_COLLISIONS, RAW_OBSERVATIONS, STATIONS
from roadrisk.sinks.snapshots import folder_names, newest_snapshot, read_snapshot, write_snapshot
from roadrisk.streaming import collision_places_stream, month_report_stream, read_month_report
from tests.compare import assert_same_rows, duck_rows, spark_rows
from tests.conftest import duck_for


def _collision(key, date, time, loaded, injured="0"):
    return {"collision_id": key, "crash_date": date, "crash_time": time, "station_id": 1, "loaded_at": loaded,
            "motorists_injured": injured}


def _report(utc, conditions, loaded):
    return {"station_id": 1, "observed_utc": utc, "conditions": conditions, "clock_text": "", "loaded_at": loaded}


DAY = [dt.datetime(2016, 1, d) for d in range(1, 29)]
COLLISIONS = [
    _collision(1, "05/31/2015", "9:10", DAY[0], "1"), _collision(1, "06/01/2015", "9:10", DAY[5], "3"),  # moves to June
    _collision(2, "05/31/2015", "9:59", DAY[1]), _collision(2, "05/31/2015", "9:59", DAY[1]),              # delivered twice
    _collision(3, "05/31/2015", "9:30", DAY[0]), _collision(3, "05/31/2015", "23:30", DAY[6]),           # moves to an hour without weather
    _collision(4, "05/31/2015", "9:30", DAY[0]), _collision(4, "02/30/2015", "9:30", DAY[7]),            # loses its time
    _collision(5, "06/01/2015", "9:00", DAY[2], "2000000000"),
]
REPORTS = [
    _report("2015-05-31 13:40:00", "Clear", DAY[0]),
    _report("2015-05-31 13:20:00", "Rain", DAY[9]),     # late, but the first of its hour
    _report("2015-06-01 13:20:00", "Snow", DAY[1]),
    _report("2015-06-01 13:20:00", "Clear", DAY[8]),    # issued again without the snow
]


def _frame(spark, rows, schema):
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


@pytest.mark.parametrize("seed", [None, 1, 2])
def test_month_report_withdraws_what_revisions_replace(spark, tmp_path, seed):
    """The same figures in any order of arrival, with a restart between all batches."""
    collisions, reports = list(COLLISIONS), list(REPORTS)
    if seed is not None:
        random.Random(seed).shuffle(collisions), random.Random(seed).shuffle(reports)
    stations = spark.createDataFrame([(1, "A", "A", "America/New_York", 40.0, -73.0, None)], STATIONS)
    path = {name: str(tmp_path / name) for name in ("collisions", "observations", "places", "report", "c1", "c2")}
    for i in range(3):
        _frame(spark, collisions[i::3], RAW_COLLISIONS).coalesce(1).write.mode("append").parquet(path["collisions"])
        _frame(spark, reports[i::3], RAW_OBSERVATIONS).coalesce(1).write.mode("append").parquet(path["observations"])
        collision_places_stream(spark, path["collisions"], path["places"], path["c1"], available_now=True).awaitTermination()
        month_report_stream(spark, path["places"], path["observations"], stations, path["report"], path["c2"],
                            available_now=True).awaitTermination()
    assert sorted(map(tuple, read_month_report(spark, path["report"]).collect())) == [
        (2015, 5, "inclement", 1, 0, 0, 0, 0), (2015, 5, "overall", 1, 0, 0, 0, 0), (2015, 5, "rain", 1, 0, 0, 0, 0),
        (2015, 6, "overall", 2, 2, 0, 2_000_000_003, 0)]


def test_small_report_has_few_state_partitions_and_one_place_a_month(spark, tmp_path):
    """Every micro-batch opens all partitions; a collision that moves within its month stays in its place."""
    stations = spark.createDataFrame([(1, "A", "A", "America/New_York", 40.0, -73.0, None)], STATIONS)
    path = {name: str(tmp_path / name) for name in ("collisions", "observations", "places", "report", "c1", "c2")}
    rows = [_collision(1, "05/01/2015", "9:10", DAY[0]), _collision(1, "05/31/2015", "9:10", DAY[1])]
    _frame(spark, rows, RAW_COLLISIONS).write.parquet(path["collisions"])
    _frame(spark, REPORTS, RAW_OBSERVATIONS).write.parquet(path["observations"])
    before = spark.conf.get("spark.sql.shuffle.partitions")
    collision_places_stream(spark, path["collisions"], path["places"], path["c1"], available_now=True,
                            state_partitions=2).awaitTermination()
    month_report_stream(spark, path["places"], path["observations"], stations, path["report"], path["c2"],
                        available_now=True, state_partitions=3).awaitTermination()
    parts = [sum(name.isdigit() for name in folder_names(spark, f"{path[c]}/state/0")) for c in ("c1", "c2")]
    assert (parts, spark.conf.get("spark.sql.shuffle.partitions")) == ([2, 3], before)
    assert spark.read.parquet(path["places"]).count() == 1
    assert read_month_report(spark, path["report"]).where("segment = 'rain'").first()["collisions"] == 1


def test_latest_version_decides_even_if_it_cannot_be_joined(spark):
    rows = spark.createDataFrame(
        [(1, dt.datetime(2015, 5, 1, 9, 5), 1, DAY[0]), (1, None, 1, DAY[1]), (2, dt.datetime(2015, 5, 1, 9, 5), 1, DAY[0]),
         (3, dt.datetime(2015, 5, 1, 10, 5), 1, DAY[0]), (3, dt.datetime(2015, 5, 1, 10, 5), 1, DAY[0])],
        "collision_id long, occurred_at timestamp_ntz, station_id long, loaded_at timestamp")
    hourly = spark.createDataFrame(
        [(1, dt.datetime(2015, 5, 1, 9), dt.datetime(2015, 5, 1, 13), True, False, False, False, False)],
        "station_id long, local_hour timestamp_ntz, observed_utc timestamp_ntz, rain boolean, snow boolean, "
        "windy boolean, low_visibility boolean, freezing boolean")
    found = match_weather(latest_versions(rows, ("occurred_at", "station_id")), hourly)
    assert sorted(map(tuple, found.select("collision_id", "status", "rain").collect())) == [
        (1, "no_time", None), (2, "joined", True), (3, "no_weather", None)]


def test_published_facts_match_reference_sql_and_stay_when_published_again(spark, data_dir, tmp_path):
    expected = duck_rows(duck_for(data_dir), current.PUBLISH_CURRENT_FACTS_SQL)
    for _ in range(2):
        assert_same_rows(spark_rows(current.publish_current_facts(spark, data_dir, str(tmp_path / "out"))), expected)
    version = newest_snapshot(spark, str(tmp_path / "out"))
    facts, rejects = (spark.read.parquet(f"{version}/destination={d}") for d in ("facts", "rejects"))
    assert {r[0] for r in rejects.select("status").distinct().collect()} <= {"no_time", "no_weather"}
    assert facts.where("status != 'joined' or year != year(occurred_at)").isEmpty()


def test_readers_never_see_an_unfinished_version(spark, tmp_path):
    path = str(tmp_path / "table")
    assert read_snapshot(spark, path, "id long").isEmpty()
    write_snapshot(spark.range(3), path)
    spark.range(9).write.parquet(f"{path}/version-0000000001")  # what a writer that was stopped leaves
    assert read_snapshot(spark, path, "id long").count() == 3
    write_snapshot(spark.range(4), path)
    assert read_snapshot(spark, path, "id long").agg(F.count("*")).first()[0] == 4
    assert read_snapshot(spark, path, "id long", before=2).count() == 3

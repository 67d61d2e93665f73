"""Merges are idempotent, independent of batch order, and finish after a stop."""

from __future__ import annotations

import datetime as dt
import shutil

from pyspark.sql import functions as F

from roadrisk.operators.merge import publish, read_latest_versions, upsert_latest_versions
from roadrisk.plans.ingest import LATEST_COLLISION_VERSIONS_SQL, latest_collision_versions
from roadrisk.plans.pipeline import flagged_weather
from roadrisk.schemas import RAW_COLLISIONS
from roadrisk.sources import read_table
from roadrisk.streaming import create_weather_table, monthly_counts_stream, read_stored_reports
from roadrisk.streaming.jobs import upsert_partitions
from tests.compare import assert_same_rows, duck_rows, spark_rows
from tests.conftest import duck_for

ROWS = [
    (1, dt.datetime(2015, 7, 4, 9, 5), 7, 0, 0, "Unspecified", dt.datetime(2015, 7, 5)),
    (1, dt.datetime(2015, 7, 4, 9, 5), 7, 2, 2, "Driver Distraction", dt.datetime(2015, 9, 1)),
    (1, dt.datetime(2015, 7, 4, 9, 5), 7, 2, 2, "Driver Distraction", dt.datetime(2015, 9, 1)),
    (2, None, 7, None, None, None, dt.datetime(2015, 7, 6)),
    (3_000_001, dt.datetime(2016, 1, 1, 0, 0), 8, 1, 1, "Glare", dt.datetime(2016, 1, 2)),
]
SCHEMA = ("collision_id long, occurred_at timestamp_ntz, station_id long, persons_injured int, "
          "motorists_injured int, factor_1 string, loaded_at timestamp")


def _merge(spark, table, name, rows, staging):
    upsert_latest_versions(spark, table, spark.createDataFrame(rows, SCHEMA), str(staging), batch_id=name)


def _rows(spark, table):
    return sorted(tuple(r) for r in read_latest_versions(spark, table).collect())


def _table(spark, tmp_path, name, batches):
    table = str(tmp_path / name)
    for i, (batch_id, batch) in enumerate(batches):
        _merge(spark, table, batch_id, batch, tmp_path / f"{name}-s{i}")
    return _rows(spark, table)


def test_batches_in_any_split_and_order_and_reruns_give_the_same_table(spark, tmp_path):
    whole = _table(spark, tmp_path, "whole", [("a", ROWS)])
    copies_apart = _table(spark, tmp_path, "apart", [("a", ROWS[2:]), ("b", ROWS[1:2]), ("c", ROWS[:1])])
    rerun = _table(spark, tmp_path, "rerun", [("a", ROWS), ("a", ROWS)])
    assert whole == copies_apart == rerun
    by_key = {r[0]: r for r in whole}
    assert by_key[1][5] == "Driver Distraction" and by_key[1][-1] == 3
    assert by_key[2][-1] == 1 and by_key[3_000_001][-1] == 1


def test_merge_stopped_while_it_replaced_partitions_finishes(spark, tmp_path):
    table, staging = str(tmp_path / "table"), tmp_path / "second"
    _merge(spark, table, "a", ROWS[:1] + ROWS[3:], tmp_path / "first")
    _merge(spark, table, "b", ROWS[1:3], staging)
    done = _rows(spark, table)
    shutil.rmtree(tmp_path / "table" / "id_block=0")  # what a stop after the deletion leaves behind
    _merge(spark, table, "b", ROWS[1:3], staging)
    assert _rows(spark, table) == done


def test_replayed_micro_batch_restores_a_lost_partition(spark, tmp_path):
    table, staging = str(tmp_path / "counts"), str(tmp_path / "batch=1")
    first = spark.createDataFrame([(2015, m, m) for m in range(1, 13)], "year int, month int, n long")
    upsert_partitions(spark, first, table, ("year", "month"), "year", str(tmp_path / "batch=0"))
    change = spark.createDataFrame([(2015, 3, 30)], "year int, month int, n long")
    upsert_partitions(spark, change, table, ("year", "month"), "year", staging)
    shutil.rmtree(tmp_path / "counts" / "year=2015")
    upsert_partitions(spark, change, table, ("year", "month"), "year", staging)
    assert sorted(tuple(r) for r in spark.read.parquet(table).select("month", "n").collect()) == \
        [(m, 30 if m == 3 else m) for m in range(1, 13)]


def test_publish_fills_a_folder_that_a_stopped_writer_left(spark, tmp_path):
    (tmp_path / "left" / "_temporary").mkdir(parents=True)
    for name in ("left", "new"):
        publish(spark.range(5), str(tmp_path / name))
        assert spark.read.parquet(str(tmp_path / name)).agg(F.sum("id")).first()[0] == 10


def test_current_versions_survive_a_stop_and_repeated_deliveries(spark, tmp_path, sf001_dir):
    """Two deliveries are merged; blocks of the table get lost; running either again restores every key and count."""
    raw, table = read_table(spark, sf001_dir, "collisions"), str(tmp_path / "table")
    folders = [str(tmp_path / name) for name in ("monday", "tuesday")]
    for i, folder in enumerate(folders):
        raw.where(F.pmod(F.xxhash64("collision_id", "loaded_at"), F.lit(2)) == i).write.parquet(f"{folder}/collisions.parquet")
        latest_collision_versions(spark, folder, table)
    expected = duck_rows(duck_for(sf001_dir), LATEST_COLLISION_VERSIONS_SQL)
    assert_same_rows(spark_rows(read_latest_versions(spark, table)), expected)
    for folder in reversed(folders):
        shutil.rmtree(next((tmp_path / "table").glob("id_block=*")))
        assert_same_rows(spark_rows(latest_collision_versions(spark, folder, table)), expected)


def test_a_first_batch_without_rows_leaves_a_table_that_later_ones_can_fill(spark, tmp_path):
    table, counts = str(tmp_path / "counts"), spark.createDataFrame([(2015, 3, 30)], "year int, month int, n long")
    for number, batch in enumerate((counts.where("n < 0"), counts, counts.where("n < 0"))):
        upsert_partitions(spark, batch, table, ("year", "month"), "year", str(tmp_path / f"batch={number}"))
    assert [tuple(r) for r in spark.read.parquet(table).select("year", "month", "n").collect()] == [(2015, 3, 30)]


def test_a_first_delivery_without_rows_leaves_a_table_that_later_ones_can_fill(spark, tmp_path):
    table = str(tmp_path / "table")
    _merge(spark, table, "none", [], tmp_path / "first")
    _merge(spark, table, "a", ROWS, tmp_path / "second")
    assert {r.collision_id: r.versions for r in read_latest_versions(spark, table).collect()} == {1: 3, 2: 1, 3_000_001: 1}


def test_downloads_without_news_leave_no_stored_reports(spark, odd_dir, tmp_path):
    create_weather_table(flagged_weather(spark, odd_dir), str(tmp_path / "weather"))
    (tmp_path / "weather" / "origin=stored").mkdir()
    assert read_stored_reports(spark, str(tmp_path / "weather")).count() == 0


def test_monthly_counts_go_on_after_a_stop_between_the_merge_and_the_end_of_its_batch(spark, tmp_path):
    hourly = spark.sql("""select 1L station_id, timestamp_ntz'2015-05-31 09:00:00' local_hour, timestamp_ntz'2015-05-31 13:20:00' observed_utc,
        false freezing, false windy, false low_visibility, true rain, false snow, 50D temperature_f, 9D visibility_mi, 'Rain' events, 'Rain' conditions""")
    landing, table, checkpoint = (str(tmp_path / name) for name in ("landing", "table", "checkpoint"))
    for number in range(3):
        row = {"collision_id": number, "crash_date": "05/31/2015", "crash_time": "9:10", "station_id": 1, "loaded_at": dt.datetime(2015, 6, 1)}
        spark.createDataFrame([tuple(row.get(f.name) for f in RAW_COLLISIONS.fields)], RAW_COLLISIONS).write.mode("append").parquet(landing)
        monthly_counts_stream(spark, landing, hourly, table, checkpoint, available_now=True, state_partitions=2).awaitTermination()
        if number == 1:  # as if the job had been stopped before it noted that this batch is done
            for name in ("1", ".1.crc"):
                (tmp_path / "checkpoint" / "commits" / name).unlink()
    counts = spark.read.parquet(table).select("year", "month", "segment", "collisions").collect()
    assert sorted(map(tuple, counts)) == [(2015, 5, segment, 3) for segment in ("inclement", "overall", "rain")]

"""Reports of stored downloads reach the weather table once, in whatever order they arrive."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from roadrisk.operators.stored_reports import first_reports, page_rows, payload_lines
from roadrisk.plans.backfill import BACKFILL_COLUMNS
from roadrisk.plans.pipeline import flagged_weather
from roadrisk.schemas import RAW_OBSERVATIONS, STATIONS, WEATHER_PAGES
from roadrisk.operators.weather import normalize_weather
from roadrisk.sources import read_table
from roadrisk.streaming import create_weather_table, read_stored_reports, weather_backfill_stream
from tests.compare import assert_same_rows, spark_rows


def _csv(*lines):
    return "\nTimeEST,...<br />\n" + "".join(f"{line}<br />\n" for line in lines)


def _line(utc, temperature="50.0", conditions="Clear"):
    return f"1:51 PM,{temperature},40,80,30,10.0,North,5,-,N/A,,{conditions},0,{utc}"


def _html(*rows):
    cells = "".join("<tr>" + "".join(f"<td><span>{c}</span></td>" for c in row) + "</tr>" for row in rows)
    return f"<table><tr><td>other</td></tr></table><table id=\"obsTable\"><tr><th>Time</th></tr>{cells}</table>"


def _row(time, temperature="50.0 °F", gust="-", conditions="Clear"):
    return [time, temperature, "40 °F", "80%", "30 in", "10.0 mi", "North", "5 mph", gust, "N/A", "", conditions]


SPRING, AUTUMN, SUMMER = dt.date(2015, 3, 8), dt.date(2015, 11, 1), dt.date(2015, 7, 1)
PAGES = [
    (5, SUMMER, "csv", _csv(_line("2015-07-01 17:51:00", "20.0"), _line("2015-07-01 17:51:00", "70.0"), _line("junk"),
                            _line("2015-07-01 12:00:00"))),                              # the last is in the feed
    (4, SUMMER, "html", _html(_row("1:51 PM", conditions="Rain"), _row("1:51 PM"), _row("noon"))),   # an earlier page, the same moment
    (7, SPRING, "html", _html(_row("2:30 AM"), _row("3:30 AM", "-5 °F"), _row("4:30 AM", "about 20"))),
    (8, AUTUMN, "html", _html(_row("1:30 AM", gust="35.5 mph"))),
    (9, AUTUMN, "csv", "\nNo daily or hourly history data available<br />\n"),
]


@pytest.mark.parametrize("order", [[0, 1, 2, 3, 4], [1, 0, 4, 3, 2, 1]])
def test_backfill_is_the_same_in_any_order_and_with_repeated_pages(spark, tmp_path, order):
    stations = spark.createDataFrame([(1, "A", "A", "America/New_York", 40.0, -73.0, None)], STATIONS)
    known = [(1, *[None] * 13, "2015-07-01 12:00:00", dt.datetime(2015, 7, 2))]
    table, landing = str(tmp_path / "weather"), str(tmp_path / "landing")
    create_weather_table(normalize_weather(spark.createDataFrame(known, RAW_OBSERVATIONS), stations), table)
    for i in order:
        page, day, form, body = PAGES[i]
        row = [(page, 1, day, form, dt.datetime(2016, 1, 1 + page), body)]
        spark.createDataFrame(row, WEATHER_PAGES).coalesce(1).write.mode("append").parquet(landing)
        weather_backfill_stream(spark, landing, stations, table, str(tmp_path / "c"), available_now=True).awaitTermination()
    found = read_stored_reports(spark, table).select("page_id", F.col("observed_utc").cast("string"), "freezing", "windy", "rain")
    assert sorted(map(tuple, found.collect())) == [
        (4, "2015-07-01 17:51:00", False, False, True), (7, "2015-03-08 07:30:00", True, False, False),
        (7, "2015-03-08 08:30:00", False, False, False), (8, "2015-11-01 05:30:00", False, True, False)]
    assert spark.read.parquet(table).count() == 5


def test_backfill_stream_equals_batch(spark, data_dir, tmp_path):
    table, landing = str(tmp_path / "weather"), str(tmp_path / "landing")
    pages, stations, weather = read_table(spark, data_dir, "weather_pages"), read_table(spark, data_dir, "stations"), flagged_weather(spark, data_dir)
    create_weather_table(weather, table)
    pages.repartition(3).write.parquet(landing)
    weather_backfill_stream(spark, landing, stations, table, str(tmp_path / "c"), 1, available_now=True).awaitTermination()
    all_reports = first_reports(payload_lines(pages, stations).unionByName(page_rows(pages, stations)))
    expected = all_reports.join(weather, ["station_id", "observed_utc"], "left_anti").select(*BACKFILL_COLUMNS)
    assert_same_rows(spark_rows(read_stored_reports(spark, table).select(*BACKFILL_COLUMNS)), spark_rows(expected))

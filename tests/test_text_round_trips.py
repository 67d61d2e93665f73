"""Texts survive export and parsing rejects what only looks right. All inputs are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from roadrisk.functions import combine_date_time, parse_utc_text
from roadrisk.sinks import read_back, write_csv
from roadrisk.sources import parse_observation_tables


def test_csv_returns_every_text_unchanged(spark, tmp_path):
    # An empty text has the same form as NULL in such files, and comes back as NULL.
    texts = ["  padded  ", 'a "quoted" word', "comma, inside", "line\nbreak", "back\\slash", None, "é ü", '"', "tab\tinside"]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    write_csv(df, str(tmp_path / "out"))
    assert [r["text"] for r in read_back(spark, str(tmp_path / "out"), df.schema).orderBy("id").collect()] == texts


def test_dates_and_times_take_whole_fields_only(spark):
    dates = ["07/04/2015", "2015-07-04", "07/04/15", "2015-07-+4", "02/30/2015"]
    df = spark.createDataFrame([(d,) for d in dates], "d string").select(combine_date_time(F.col("d"), F.lit("9:05")).alias("t"))
    assert [r["t"] for r in df.collect()] == [dt.datetime(2015, 7, 4, 9, 5)] * 2 + [None] * 3
    times = spark.createDataFrame([("2015-07-04 12:51:59",), ("2015-07-04 12:51:60",)], "t string").select(parse_utc_text(F.col("t")).alias("t"))
    assert [r["t"] for r in times.collect()] == [dt.datetime(2015, 7, 4, 12, 51, 59), None]


def test_only_the_table_with_exactly_the_wanted_id_is_read(spark):
    table = "<table id={}><tr><th>Time</th></tr><tr><td>{}</td></tr></table>"
    for quoted in ('"obsTable"', "'obsTable'", "obsTable"):
        body = table.format('"obsTableSummary"', "wrong") + table.format(quoted, "right")
        pages = spark.createDataFrame([(1, 2, dt.date(2015, 7, 4), "html", body)],
                                      "page_id long, station_id long, page_date date, body_format string, body string")
        assert [r["time_text"] for r in parse_observation_tables(pages).collect()] == ["right"]

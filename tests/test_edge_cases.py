"""Edge cases on small hand-built rows: flags, clock hours, rounding, parsing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from roadrisk.functions import combine_date_time, hour_bucket, parse_utc_text, percent_2dp, percent_of, utc_to_local
from roadrisk.operators.enrich import join_weather_by_hour
from roadrisk.operators.weather import add_flags, first_observation_per_hour
from roadrisk.sources import parse_daily_payloads, parse_observation_tables

WEATHER = "temperature_f double, gust_mph double, visibility_mi double, events string, conditions string"


def _flags(spark, rows):
    df = add_flags(spark.createDataFrame(rows, WEATHER))
    return [tuple(name for name in ("freezing", "windy", "low_visibility", "rain", "snow") if r[name])
            for r in df.collect()]


def test_weather_flag_thresholds(spark):
    base = (50.0, None, 10.0, None, "Clear")
    rows = [
        base,
        (32.0, None, 10.0, None, "Clear"), (32.1, None, 10.0, None, "Clear"), (None, None, 10.0, None, "Clear"),
        (-9999.0, None, 10.0, None, "Clear"),
        (50.0, 30.0, 10.0, None, "Clear"), (50.0, 29.9, 10.0, None, "Clear"),
        (50.0, None, 0.0, None, "Clear"), (50.0, None, 2.0, None, "Clear"), (50.0, None, 2.1, None, "Clear"),
        (50.0, None, -9999.0, None, "Clear"), (50.0, None, -9999.0, "Fog", "Clear"), (50.0, None, None, "Fog", "Clear"),
        (50.0, None, 10.0, None, "Mist"), (50.0, None, 10.0, None, "Fog"),
        (50.0, None, 10.0, None, "Thunderstorm"), (50.0, None, 10.0, "Thunderstorm", "Clear"),
        (50.0, None, 10.0, None, "Light Freezing Rain"), (50.0, None, 10.0, None, "Drizzle"),
        (50.0, None, 10.0, None, "light rain"), (50.0, None, 10.0, "Fog-Rain-Snow", "Clear"),
    ]
    assert _flags(spark, rows) == [
        (), ("freezing",), (), (), ("freezing",), ("windy",), (), ("low_visibility",), ("low_visibility",), (),
        (), ("low_visibility",), (), ("low_visibility",), (), ("rain",), (), ("rain",), (), (),
        ("low_visibility", "rain", "snow"),
    ]


def test_collision_time_parsing(spark):
    rows = [("07/04/2015", "9:05"), ("2015-07-04T00:00:00.000", "23:59"), ("02/30/2015", "9:05"),
            ("03/08/2015", "2:30"), ("07/04/2015", "24:00"), ("junk", "9:05"), ("07/04/2015", None)]
    got = [r[0] for r in spark.createDataFrame(rows, "d string, t string")
           .select(combine_date_time(F.col("d"), F.col("t"))).collect()]
    assert got == [dt.datetime(2015, 7, 4, 9, 5), dt.datetime(2015, 7, 4, 23, 59), None,
                   dt.datetime(2015, 3, 8, 2, 30), None, None, None]


def test_utc_text_parsing(spark):
    rows = [("2015-07-04 12:51:00",), ("2015-13-45 25:61:00",), (None,), ("No daily data",)]
    got = [r[0] for r in spark.createDataFrame(rows, "u string").select(parse_utc_text(F.col("u"))).collect()]
    assert got == [dt.datetime(2015, 7, 4, 12, 51), None, None, None]


def test_hourly_join_follows_local_clock_hours(spark):
    # Observations in UTC at a New York station; collisions in local wall clock.
    obs = [("2015-07-04 12:51:00", 1), ("2015-07-04 13:51:00", 2), ("2015-07-04 13:40:00", 3),
           ("2015-11-01 05:51:00", 4), ("2015-11-01 06:10:00", 5), ("2015-03-08 06:51:00", 6),
           ("2015-03-08 07:51:00", 7), ("2016-01-01 04:51:00", 8)]
    weather = (spark.createDataFrame(obs, "u string, w int")
               .select(F.lit(1).cast("long").alias("station_id"), parse_utc_text(F.col("u")).alias("observed_utc"),
                       F.col("w"), F.lit("2016-01-01 00:00:00").cast("timestamp").alias("loaded_at"))
               .withColumn("observed_local", utc_to_local(F.col("observed_utc"), "America/New_York"))
               .withColumn("temperature_f", F.lit(50.0)).withColumn("gust_mph", F.lit(None).cast("double"))
               .withColumn("visibility_mi", F.lit(10.0)).withColumn("events", F.lit(None).cast("string"))
               .withColumn("conditions", F.col("w").cast("string")))
    hourly = first_observation_per_hour(add_flags(weather))
    collisions = (spark.createDataFrame(
        [(1, "07/04/2015", "9:05"), (2, "07/04/2015", "9:59"), (3, "07/04/2015", "10:00"),
         (4, "11/01/2015", "1:30"), (5, "03/08/2015", "2:30"), (6, "12/31/2015", "23:10"),
         (7, "02/30/2015", "9:05")], "collision_id long, d string, t string")
        .select("collision_id", F.lit(1).cast("long").alias("station_id"),
                combine_date_time(F.col("d"), F.col("t")).alias("occurred_at")))
    got = {r.collision_id: r.conditions for r in join_weather_by_hour(collisions, hourly).collect()}
    assert got == {1: "3", 2: "3", 4: "4", 6: "8"}
    n_reports = {r.local_hour: r.n_reports for r in hourly.collect()}
    assert n_reports[dt.datetime(2015, 11, 1, 1, 0)] == 2


def test_hour_bucket_keeps_gap_times(spark):
    got = spark.sql("select timestamp_ntz'2015-03-08 02:30:00' t").select(hour_bucket(F.col("t"))).collect()[0][0]
    assert got == dt.datetime(2015, 3, 8, 2, 0)


def test_golden_percents(spark):
    pairs = [(2769, 18022), (17, 18022), (1270, 15965), (18022, 226560), (15965, 226560), (1, 200), (0, 5), (3, 0)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(percent_2dp(F.col("n"), F.col("d"))).collect()]
    assert got == [15.36, 0.09, 7.95, 7.95, 7.05, 0.5, 0.0, None]
    yearly = spark.createDataFrame([(42569, 226560), (222, 226560), (12231, 226560)], "n long, d long")
    assert [r[0] for r in yearly.select(percent_of(F.col("n"), F.col("d"))).collect()] == [
        42569 / 226560 * 100, 222 / 226560 * 100, 12231 / 226560 * 100]


def test_daily_payload_split(spark):
    # Made-up stored download bodies for the test.
    body = ("\nTimeEDT,TemperatureF,Dew PointF,Humidity,Sea Level PressureIn,VisibilityMPH,Wind Direction,"
            "Wind SpeedMPH,Gust SpeedMPH,PrecipitationIn,Events,Conditions,WindDirDegrees,DateUTC<br />\n"
            "12:51 AM,55.3,54.4,98,29.85,10.0,NNW,9.5,-,N/A,,Partly Cloudy,350,2016-11-03 07:51:00<br />\n"
            "1:51 AM,52.5,too,few,fields<br />\n"
            "2:51 AM,49.0,32.8,29,30.10,10.0,NNE,6.1,-,N/A,Rain,Light Rain,30,2016-11-03 09:51:00<br />\n")
    empty = "\nNo daily or hourly history data available<br />\n"
    pages = spark.createDataFrame([(1, 7, "csv", body), (2, 7, "csv", empty), (3, 7, "html", body)],
                                  "page_id long, station_id long, body_format string, body string")
    rows = parse_daily_payloads(pages).collect()
    assert [(r.page_id, r.line, r.clock_text, r.events, r.observed_utc) for r in rows] == [
        (1, 1, "12:51 AM", None, "2016-11-03 07:51:00"), (1, 3, "2:51 AM", "Rain", "2016-11-03 09:51:00")]


def test_observation_page_table(spark):
    # Made-up stored web page for the test: another table first, then the observation table.
    html = ("<html><table id=\"summaryTable\"><tr><td>x</td></tr></table>"
            "<table id=\"obsTable\"><thead><tr><th>Time</th><th>Temp.</th></tr></thead><tbody>"
            "<tr><td>\n 12:51 AM\n</td><td><span>56.6</span> °F</td><td>1</td><td>2</td><td>3</td>"
            "<td>4</td><td> Calm </td><td>5</td><td> - </td><td>N/A</td><td>-</td>"
            "<td>Mostly Cloudy</td></tr></tbody></table></html>")
    pages = spark.createDataFrame([(1, 7, dt.date(2015, 10, 28), "html", html),
                                   (2, 7, dt.date(2015, 10, 29), "html", "<p>No daily or hourly history data available</p>")],
                                  "page_id long, station_id long, page_date date, body_format string, body string")
    rows = parse_observation_tables(pages).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.row_number, r.time_text, r.temperature, r.wind_direction, r.gust_speed, r.conditions) == (
        1, "12:51 AM", "56.6 °F", "Calm", "-", "Mostly Cloudy")

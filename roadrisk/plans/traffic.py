"""How weather slows down traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.functions import fraction_of, hour_bucket, parse_us_timestamp
from roadrisk.operators.nearest import nearest_place
from roadrisk.operators.segments import FLAGS
from roadrisk.plans.pipeline import hourly_weather_table, pipeline_sql
from roadrisk.plans.side import link_readings_enriched
from roadrisk.sources import read_table


def link_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weather station nearest to the start of each traffic link."""
    start = F.split(F.regexp_extract("link_points", r"^\s*([^\s,]+,[^\s,]+)", 1), ",")
    links = read_table(spark, data_dir, "traffic_links").select(
        "link_id", F.get(start, 0).try_cast("double").alias("latitude"), F.get(start, 1).try_cast("double").alias("longitude"))
    return nearest_place(links, read_table(spark, data_dir, "stations"), "link_id", "station_id")


def traffic_speed_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per road link and weather condition, the mean speed under the condition against that without it.

    Readings without a number or a usable time, and those whose station has no
    report for their hour, are left out. Readings are summed per link and hour
    before they meet the weather, so the join moves one row per link and hour.
    """
    readings = link_readings_enriched(spark, data_dir).where("speed is not null").select(
        "link_id", "speed", hour_bucket(parse_us_timestamp(F.col("data_as_of"))).alias("local_hour"))
    hours = (readings.where("local_hour is not null").groupBy("link_id", "local_hour")
             .agg(F.count("*").alias("n"), F.sum("speed").alias("speed")))
    located = hours.join(link_stations(spark, data_dir), "link_id")
    weather = hourly_weather_table(spark, data_dir).select("station_id", "local_hour", *FLAGS)
    sums = located.join(weather, ["station_id", "local_hour"]).groupBy("link_id").agg(*[
        F.sum(F.when(F.col(flag) == under, F.col(value))).alias(f"{flag}_{value}_{under}")
        for flag in FLAGS for value in ("n", "speed") for under in (True, False)])
    rows = F.array(*[F.struct(F.lit(flag).alias("condition"), *[
        F.col(f"{flag}_{value}_{under}").alias(f"{name}_{value}") for value in ("n", "speed")
        for name, under in (("flagged", True), ("other", False))]) for flag in FLAGS])
    return (sums.select("link_id", F.inline(rows)).where("flagged_n > 0")
            .select("link_id", "condition", F.col("flagged_n").alias("flagged_readings"),
                    F.coalesce("other_n", F.lit(0)).cast("long").alias("other_readings"),
                    fraction_of(F.col("flagged_speed"), F.col("flagged_n")).alias("flagged_speed"),
                    fraction_of(F.col("other_speed"), F.col("other_n")).alias("other_speed"))
            .withColumn("speed_ratio", fraction_of(F.col("flagged_speed"), F.col("other_speed"))))


# Reference SQL (DuckDB): every link is compared with every station here; see ``pipeline.PIPELINE_CTES_SQL``.
TRAFFIC_SPEED_BY_WEATHER_SQL = pipeline_sql(r"""
, link_starts AS (
  SELECT link_id, CAST(split_part(p, ',', 1) AS DOUBLE) AS lat, CAST(split_part(p, ',', 2) AS DOUBLE) AS lon
  FROM (SELECT link_id, split_part(trim(link_points), ' ', 1) AS p FROM traffic_links)
),
link_station AS (
  SELECT link_id, arg_min(station_id, (distance, station_id)) AS station_id FROM (
    SELECT link_id, station_id, round(asin(sqrt(pow(sin(radians(latitude - lat) / 2), 2)
      + cos(radians(lat)) * cos(radians(latitude)) * pow(sin(radians(longitude - lon) / 2), 2))), 12) AS distance
    FROM link_starts, stations)
  GROUP BY link_id
),
readings AS (
  SELECT l.link_id, try_cast(trim(r.speed) AS DOUBLE) AS speed, s.station_id,
    date_trunc('hour', try_strptime(trim(r.data_as_of), '%m/%d/%Y %I:%M:%S %p')) AS local_hour
  FROM link_speeds r JOIN traffic_links l ON r.link_id = l.link_id JOIN link_station s ON l.link_id = s.link_id
),
by_condition AS (
  SELECT r.link_id, r.speed, c.condition, CASE c.condition WHEN 'rain' THEN h.rain WHEN 'snow' THEN h.snow
      WHEN 'windy' THEN h.windy WHEN 'low_visibility' THEN h.low_visibility ELSE h.freezing END AS under
  FROM readings r JOIN hourly h ON r.station_id = h.station_id AND r.local_hour = h.local_hour,
    (VALUES ('rain'), ('snow'), ('windy'), ('low_visibility'), ('freezing')) c(condition)
  WHERE r.speed IS NOT NULL
)
SELECT link_id, condition, CAST(count_if(under) AS BIGINT) AS flagged_readings, CAST(count_if(NOT under) AS BIGINT) AS other_readings,
  avg(speed) FILTER (under) AS flagged_speed, avg(speed) FILTER (NOT under) AS other_speed,
  CASE WHEN avg(speed) FILTER (NOT under) <> 0 THEN avg(speed) FILTER (under) / avg(speed) FILTER (NOT under) END AS speed_ratio
FROM by_condition GROUP BY link_id, condition HAVING count_if(under) > 0""")

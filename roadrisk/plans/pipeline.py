"""The shared ingestion pipeline: raw tables -> typed tables -> hourly weather -> joined facts.

Every query in this package starts from these builders, so each is one lazy
plan from the Parquet scans to its result; Catalyst prunes the columns and
pushes the filters each query needs down to the scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadrisk.operators.collisions import normalize_collisions
from roadrisk.operators.enrich import join_weather_by_hour
from roadrisk.operators.weather import first_observation_per_hour, normalize_weather
from roadrisk.sources import read_table

#: Columns of the joined facts, in order.
FACT_COLUMNS = (
    "collision_id", "occurred_at", "local_hour", "year", "month", "station_id", "latitude", "longitude",
    "location", "borough", "persons_injured", "persons_killed", "pedestrians_injured", "pedestrians_killed",
    "cyclists_injured", "cyclists_killed", "motorists_injured", "motorists_killed", "factor_1", "factor_2",
    "loaded_at", "observed_utc", "freezing", "windy", "low_visibility", "rain", "snow", "temperature_f",
    "visibility_mi", "events", "conditions",
)

HOURLY_COLUMNS = (
    "station_id", "local_hour", "observed_utc", "observed_local", "freezing", "windy", "low_visibility",
    "rain", "snow", "temperature_f", "visibility_mi", "gust_mph", "events", "conditions", "n_reports",
)


def normalized_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed collision records, one per delivered row."""
    return normalize_collisions(read_table(spark, data_dir, "collisions"))


def flagged_weather(spark: SparkSession, data_dir: str, **thresholds) -> DataFrame:
    """Typed, flagged weather with UTC and station-local wall clocks."""
    return normalize_weather(read_table(spark, data_dir, "observations"),
                             read_table(spark, data_dir, "stations"), **thresholds)


def hourly_weather_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One chosen report per station and local hour."""
    return first_observation_per_hour(flagged_weather(spark, data_dir)).select(*HOURLY_COLUMNS)


def joined_facts(spark: SparkSession, data_dir: str, all_columns: bool = False) -> DataFrame:
    """Collisions joined with their hour's weather (one row per matched collision row).

    With ``all_columns`` every normalized collision field is kept (for exports);
    otherwise the fact columns in :data:`FACT_COLUMNS` order.
    """
    facts = join_weather_by_hour(normalized_collisions(spark, data_dir), hourly_weather_table(spark, data_dir))
    if all_columns:
        extra = [c for c in facts.columns if c not in FACT_COLUMNS]
        return facts.select(*FACT_COLUMNS, *extra)
    return facts.select(*FACT_COLUMNS)


# Reference SQL (DuckDB dialect) for the same pipeline, written independently of
# the Spark code and used by the tests as an oracle. Tables are views named as the
# raw tables. Each query's SQL appends its SELECT to these common table expressions.
PIPELINE_CTES_SQL = r"""
WITH
collision_parts AS (
  SELECT *,
    coalesce(try_cast(regexp_extract(crash_date, '^\s*(\d{1,2})/(\d{1,2})/(\d{4})\s*$', 3) AS INTEGER),
             try_cast(regexp_extract(crash_date, '^\s*(\d{4})-(\d{1,2})-(\d{1,2})(T\d{2}:\d{2}:\d{2}(\.\d+)?)?\s*$', 1) AS INTEGER)) AS p_year,
    coalesce(try_cast(regexp_extract(crash_date, '^\s*(\d{1,2})/(\d{1,2})/(\d{4})\s*$', 1) AS INTEGER),
             try_cast(regexp_extract(crash_date, '^\s*(\d{4})-(\d{1,2})-(\d{1,2})(T\d{2}:\d{2}:\d{2}(\.\d+)?)?\s*$', 2) AS INTEGER)) AS p_month,
    coalesce(try_cast(regexp_extract(crash_date, '^\s*(\d{1,2})/(\d{1,2})/(\d{4})\s*$', 2) AS INTEGER),
             try_cast(regexp_extract(crash_date, '^\s*(\d{4})-(\d{1,2})-(\d{1,2})(T\d{2}:\d{2}:\d{2}(\.\d+)?)?\s*$', 3) AS INTEGER)) AS p_day,
    try_cast(regexp_extract(crash_time, '^\s*(\d{1,2}):(\d{2})\s*$', 1) AS INTEGER) AS p_hour,
    try_cast(regexp_extract(crash_time, '^\s*(\d{1,2}):(\d{2})\s*$', 2) AS INTEGER) AS p_minute
  FROM collisions
),
norm_collisions AS (
  SELECT collision_id,
    CASE WHEN p_hour BETWEEN 0 AND 23 AND p_minute BETWEEN 0 AND 59 THEN
      try_strptime(printf('%04d-%02d-%02d %02d:%02d', p_year, p_month, p_day, p_hour, p_minute), '%Y-%m-%d %H:%M')
    END AS occurred_at,
    borough, zip_code,
    try_cast(trim(latitude) AS DOUBLE) AS latitude, try_cast(trim(longitude) AS DOUBLE) AS longitude,
    location, on_street, cross_street, off_street,
    CASE WHEN regexp_matches(trim(persons_injured), '^[+-]?\d+$') THEN try_cast(trim(persons_injured) AS INTEGER) END AS persons_injured,
    CASE WHEN regexp_matches(trim(persons_killed), '^[+-]?\d+$') THEN try_cast(trim(persons_killed) AS INTEGER) END AS persons_killed,
    CASE WHEN regexp_matches(trim(pedestrians_injured), '^[+-]?\d+$') THEN try_cast(trim(pedestrians_injured) AS INTEGER) END AS pedestrians_injured,
    CASE WHEN regexp_matches(trim(pedestrians_killed), '^[+-]?\d+$') THEN try_cast(trim(pedestrians_killed) AS INTEGER) END AS pedestrians_killed,
    CASE WHEN regexp_matches(trim(cyclists_injured), '^[+-]?\d+$') THEN try_cast(trim(cyclists_injured) AS INTEGER) END AS cyclists_injured,
    CASE WHEN regexp_matches(trim(cyclists_killed), '^[+-]?\d+$') THEN try_cast(trim(cyclists_killed) AS INTEGER) END AS cyclists_killed,
    CASE WHEN regexp_matches(trim(motorists_injured), '^[+-]?\d+$') THEN try_cast(trim(motorists_injured) AS INTEGER) END AS motorists_injured,
    CASE WHEN regexp_matches(trim(motorists_killed), '^[+-]?\d+$') THEN try_cast(trim(motorists_killed) AS INTEGER) END AS motorists_killed,
    factor_1, factor_2, factor_3, factor_4, factor_5,
    vehicle_type_1, vehicle_type_2, vehicle_type_3, vehicle_type_4, vehicle_type_5,
    station_id, loaded_at
  FROM collision_parts
),
norm_collisions_y AS (
  SELECT *, CAST(year(occurred_at) AS INTEGER) AS year, CAST(month(occurred_at) AS INTEGER) AS month FROM norm_collisions
),
typed_weather AS (
  SELECT o.station_id,
    CASE WHEN regexp_matches(trim(o.observed_utc), '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$')
         THEN try_strptime(trim(o.observed_utc), '%Y-%m-%d %H:%M:%S') END AS observed_utc,
    s.time_zone, o.clock_text,
    try_cast(trim(o.temperature_f) AS DOUBLE) AS temperature_f,
    try_cast(trim(o.dew_point_f) AS DOUBLE) AS dew_point_f,
    try_cast(trim(o.humidity) AS DOUBLE) AS humidity,
    try_cast(trim(o.pressure_in) AS DOUBLE) AS pressure_in,
    try_cast(trim(o.visibility_mi) AS DOUBLE) AS visibility_mi,
    o.wind_direction,
    try_cast(trim(o.wind_mph) AS DOUBLE) AS wind_mph,
    try_cast(trim(o.gust_mph) AS DOUBLE) AS gust_mph,
    try_cast(trim(o.precipitation_in) AS DOUBLE) AS precipitation_in,
    o.events, o.conditions,
    CASE WHEN regexp_matches(trim(o.wind_degrees), '^[+-]?\d+$') THEN try_cast(trim(o.wind_degrees) AS INTEGER) END AS wind_degrees,
    o.loaded_at
  FROM observations o JOIN stations s ON o.station_id = s.station_id
),
flagged AS (
  SELECT station_id, observed_utc,
    timezone(time_zone, timezone('UTC', observed_utc)) AS observed_local,
    clock_text, temperature_f, dew_point_f, humidity, pressure_in, visibility_mi, wind_direction, wind_mph,
    gust_mph, precipitation_in, events, conditions, wind_degrees,
    coalesce(temperature_f <= 32, false) AS freezing,
    coalesce(gust_mph >= 30, false) AS windy,
    coalesce(visibility_mi IS NOT NULL AND (visibility_mi BETWEEN 0 AND 2
             OR coalesce(contains(events, 'Fog'), false) OR coalesce(contains(conditions, 'Mist'), false)), false) AS low_visibility,
    coalesce(contains(events, 'Rain'), false) OR coalesce(contains(conditions, 'Rain'), false)
      OR coalesce(contains(conditions, 'Thunderstorm'), false) AS rain,
    coalesce(contains(events, 'Snow'), false) OR coalesce(contains(conditions, 'Snow'), false) AS snow,
    loaded_at
  FROM typed_weather WHERE observed_utc IS NOT NULL
),
hourly AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT station_id, date_trunc('hour', observed_local) AS local_hour, observed_utc, observed_local,
      freezing, windy, low_visibility, rain, snow, temperature_f, visibility_mi, gust_mph, events, conditions,
      count(*) OVER (PARTITION BY station_id, date_trunc('hour', observed_local)) AS n_reports,
      row_number() OVER (PARTITION BY station_id, date_trunc('hour', observed_local)
                         ORDER BY observed_utc, loaded_at DESC, observed_local, freezing, windy, low_visibility,
                                  rain, snow, temperature_f NULLS FIRST, visibility_mi NULLS FIRST,
                                  gust_mph NULLS FIRST, events NULLS FIRST, conditions NULLS FIRST) AS rn
    FROM flagged) WHERE rn = 1
),
facts AS (
  SELECT c.collision_id, c.occurred_at, date_trunc('hour', c.occurred_at) AS local_hour, c.year, c.month,
    c.station_id, c.latitude, c.longitude, c.location, c.borough, c.persons_injured, c.persons_killed,
    c.pedestrians_injured, c.pedestrians_killed, c.cyclists_injured, c.cyclists_killed,
    c.motorists_injured, c.motorists_killed, c.factor_1, c.factor_2, c.loaded_at, h.observed_utc,
    h.freezing, h.windy, h.low_visibility, h.rain, h.snow, h.temperature_f, h.visibility_mi, h.events, h.conditions,
    coalesce(c.pedestrians_injured, 0) + coalesce(c.cyclists_injured, 0) + coalesce(c.motorists_injured, 0) AS inj_sum,
    coalesce(c.pedestrians_killed, 0) + coalesce(c.cyclists_killed, 0) + coalesce(c.motorists_killed, 0) AS kill_sum
  FROM norm_collisions_y c JOIN hourly h
    ON c.station_id = h.station_id AND date_trunc('hour', c.occurred_at) = h.local_hour
  WHERE c.occurred_at IS NOT NULL
),
segment_names AS (
  SELECT * FROM (VALUES ('overall'), ('rain'), ('snow'), ('windy'), ('low_visibility'), ('freezing'), ('inclement')) t(segment)
),
fact_segments AS (
  SELECT f.*, s.segment FROM facts f JOIN segment_names s ON
    CASE s.segment WHEN 'overall' THEN true WHEN 'rain' THEN f.rain WHEN 'snow' THEN f.snow
      WHEN 'windy' THEN f.windy WHEN 'low_visibility' THEN f.low_visibility WHEN 'freezing' THEN f.freezing
      ELSE (f.rain OR f.snow OR f.windy OR f.low_visibility OR f.freezing) END
),
month_spine AS (
  SELECT y.year, CAST(m.month AS INTEGER) AS month, s.segment
  FROM (SELECT DISTINCT year FROM facts) y, range(1, 13) m(month), segment_names s
),
measures AS (
  SELECT sp.year, sp.month, sp.segment,
    CAST(coalesce(a.collisions, 0) AS BIGINT) AS collisions,
    CAST(coalesce(a.injury_collisions, 0) AS BIGINT) AS injury_collisions,
    CAST(coalesce(a.fatal_collisions, 0) AS BIGINT) AS fatal_collisions,
    CAST(coalesce(a.persons_injured, 0) AS BIGINT) AS persons_injured,
    CAST(coalesce(a.persons_killed, 0) AS BIGINT) AS persons_killed
  FROM month_spine sp LEFT JOIN (
    SELECT year, month, segment, count(*) AS collisions, count_if(inj_sum <> 0) AS injury_collisions,
      count_if(kill_sum <> 0) AS fatal_collisions, sum(inj_sum) AS persons_injured, sum(kill_sum) AS persons_killed
    FROM fact_segments GROUP BY year, month, segment) a
  ON sp.year = a.year AND sp.month = a.month AND sp.segment = a.segment
),
measures_m AS (
  SELECT m.*, o.collisions AS month_collisions FROM measures m JOIN measures o
    ON m.year = o.year AND m.month = o.month AND o.segment = 'overall'
),
yearly AS (
  SELECT year, segment, CAST(sum(collisions) AS BIGINT) AS collisions,
    CAST(sum(injury_collisions) AS BIGINT) AS injury_collisions, CAST(sum(fatal_collisions) AS BIGINT) AS fatal_collisions,
    CAST(sum(persons_injured) AS BIGINT) AS persons_injured, CAST(sum(persons_killed) AS BIGINT) AS persons_killed
  FROM measures GROUP BY year, segment
)
"""


def pipeline_sql(select: str) -> str:
    """A full reference query: the pipeline CTEs followed by ``select``."""
    return PIPELINE_CTES_SQL + select


INGEST_COLLISIONS_SQL = pipeline_sql("SELECT * FROM norm_collisions_y")
INGEST_WEATHER_SQL = pipeline_sql("SELECT * FROM flagged")
HOURLY_WEATHER_SQL = pipeline_sql("SELECT * FROM hourly")
JOINED_FACTS_SQL = pipeline_sql("SELECT * EXCLUDE (inj_sum, kill_sum) FROM facts")

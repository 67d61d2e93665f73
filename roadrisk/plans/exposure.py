"""How often each condition occurred, and whether collisions were over-represented under it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.operators import exposure as E
from roadrisk.operators.enrich import with_local_hour
from roadrisk.plans.pipeline import (
    flagged_weather, hourly_weather_table, joined_facts, normalized_collisions, pipeline_sql,
)


def weather_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and UTC month, every observation counted: prevalence of each condition."""
    return E.weather_baseline(flagged_weather(spark, data_dir)).select(
        "station_id", "year", "month", "condition", "observations", "flagged", "fraction")


def weather_baseline_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and local month, one observation per hour: prevalence of each condition."""
    return E.weather_baseline_hourly(hourly_weather_table(spark, data_dir)).select(
        "station_id", "year", "month", "condition", "hours", "flagged_hours", "fraction")


def baseline_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collision share under each condition against its hourly prevalence, per station-month."""
    hourly = hourly_weather_table(spark, data_dir)
    return E.compare_to_baseline(joined_facts(spark, data_dir), E.weather_baseline_hourly(hourly))


def overrepresentation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and condition: months in which collisions were over-represented."""
    return E.overrepresentation_summary(baseline_comparison(spark, data_dir))


def join_match_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and month, the share of collisions that found weather in their hour.

    One left join of collisions against the (station, hour) keys of hourly
    weather, then one aggregate; low rates point at gaps in the weather feed.
    """
    keys = hourly_weather_table(spark, data_dir).select("station_id", "local_hour", F.lit(True).alias("_matched"))
    rows = with_local_hour(normalized_collisions(spark, data_dir)).join(keys, ["station_id", "local_hour"], "left")
    return (rows.groupBy("station_id", "year", "month")
            .agg(F.count(F.lit(1)).alias("collisions"), F.count_if(F.col("_matched")).alias("joined"))
            .withColumn("match_pct", F.try_divide(F.col("joined").cast("double"), F.col("collisions")) * 100.0))


def condition_risk_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per condition, collisions per hour under it against those without it, comparing like hours."""
    return E.condition_risk_ratio(hourly_weather_table(spark, data_dir), joined_facts(spark, data_dir))


# Reference SQL (DuckDB) for each query above; see ``pipeline.PIPELINE_CTES_SQL``.
_CONDITIONS = "(VALUES ('rain'), ('snow'), ('windy'), ('low_visibility'), ('freezing')) c(condition)"
_FLAG_OF = ("CASE c.condition WHEN 'rain' THEN {t}.rain WHEN 'snow' THEN {t}.snow WHEN 'windy' THEN {t}.windy "
            "WHEN 'low_visibility' THEN {t}.low_visibility ELSE {t}.freezing END")
WEATHER_BASELINE_SQL = pipeline_sql(f"""
SELECT w.station_id, CAST(year(w.observed_utc) AS INTEGER) AS year, CAST(month(w.observed_utc) AS INTEGER) AS month,
  c.condition, CAST(count(*) AS BIGINT) AS observations, CAST(count_if({_FLAG_OF.format(t='w')}) AS BIGINT) AS flagged,
  count_if({_FLAG_OF.format(t='w')}) / count(*) AS fraction
FROM flagged w, {_CONDITIONS} GROUP BY ALL""")
_HOURLY_BASELINE = f"""
, hourly_baseline AS (
  SELECT h.station_id, CAST(year(h.local_hour) AS INTEGER) AS year, CAST(month(h.local_hour) AS INTEGER) AS month,
    c.condition, CAST(count(*) AS BIGINT) AS hours, CAST(count_if({_FLAG_OF.format(t='h')}) AS BIGINT) AS flagged_hours,
    count_if({_FLAG_OF.format(t='h')}) / count(*) AS fraction
  FROM hourly h, {_CONDITIONS} GROUP BY ALL)
, comparison AS (
  SELECT b.station_id, b.year, b.month, b.condition, f.collisions, f.flagged_collisions, b.hours, b.flagged_hours,
    f.flagged_collisions / f.collisions AS collision_share, b.flagged_hours / b.hours AS prevalence,
    f.flagged_collisions * b.hours > b.flagged_hours * f.collisions AS exceeds
  FROM hourly_baseline b JOIN (
    SELECT x.station_id, x.year, x.month, c.condition, CAST(count(*) AS BIGINT) AS collisions,
      CAST(count_if({_FLAG_OF.format(t='x')}) AS BIGINT) AS flagged_collisions
    FROM facts x, {_CONDITIONS} GROUP BY ALL) f
  ON b.station_id = f.station_id AND b.year = f.year AND b.month = f.month AND b.condition = f.condition)
"""
WEATHER_BASELINE_HOURLY_SQL = pipeline_sql(_HOURLY_BASELINE + "SELECT * FROM hourly_baseline")
BASELINE_COMPARISON_SQL = pipeline_sql(_HOURLY_BASELINE + "SELECT * FROM comparison")
OVERREPRESENTATION_SUMMARY_SQL = pipeline_sql(_HOURLY_BASELINE + """
SELECT station_id, condition, CAST(count(*) AS BIGINT) AS months_compared,
  CAST(count_if(exceeds) AS BIGINT) AS months_exceeding, count_if(exceeds) / count(*) AS exceed_share
FROM comparison GROUP BY ALL""")
JOIN_MATCH_RATES_SQL = pipeline_sql("""
SELECT c.station_id, c.year, c.month, CAST(count(*) AS BIGINT) AS collisions,
  CAST(count(h.local_hour) AS BIGINT) AS joined, count(h.local_hour) / count(*) * 100 AS match_pct
FROM norm_collisions_y c LEFT JOIN hourly h
  ON c.station_id = h.station_id AND date_trunc('hour', c.occurred_at) = h.local_hour
WHERE c.occurred_at IS NOT NULL GROUP BY ALL""")
CONDITION_RISK_RATIO_SQL = pipeline_sql("""
, hours AS (
  SELECT h.station_id, month(h.local_hour) AS m, hour(h.local_hour) AS hh, c.condition,
    CASE c.condition WHEN 'rain' THEN h.rain WHEN 'snow' THEN h.snow WHEN 'windy' THEN h.windy
      WHEN 'low_visibility' THEN h.low_visibility WHEN 'freezing' THEN h.freezing
      ELSE h.rain OR h.snow OR h.windy OR h.low_visibility OR h.freezing END AS under,
    (SELECT count(*) FROM facts f WHERE f.station_id = h.station_id AND f.local_hour = h.local_hour) AS n
  FROM hourly h, (VALUES ('rain'), ('snow'), ('windy'), ('low_visibility'), ('freezing'), ('inclement')) c(condition)
),
like_hours AS (
  SELECT condition, count_if(under) AS h1, count_if(NOT under) AS h0,
    coalesce(sum(n) FILTER (under), 0) AS c1, coalesce(sum(n) FILTER (NOT under), 0) AS c0
  FROM hours GROUP BY condition, station_id, m, hh
),
totals AS (
  SELECT condition, sum(h1) AS h1, sum(h0) AS h0, sum(c1) AS c1, sum(c0) AS c0,
    sum(c1 * h0 / (h1 + h0)) AS a1, sum(c0 * h1 / (h1 + h0)) AS a0
  FROM like_hours GROUP BY condition
)
SELECT condition, CAST(h1 AS BIGINT) AS flagged_hours, CAST(h0 AS BIGINT) AS other_hours, CAST(c1 AS BIGINT) AS flagged_collisions,
  CAST(c0 AS BIGINT) AS other_collisions, CASE WHEN h1 > 0 AND h0 > 0 AND c0 > 0 THEN (c1 / h1) / (c0 / h0) END AS crude_ratio,
  CASE WHEN a0 <> 0 THEN a1 / a0 END AS adjusted_ratio
FROM totals""")

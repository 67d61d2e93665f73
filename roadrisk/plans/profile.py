"""Profiling queries over the raw and typed tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.functions import at_fixed_offset, keep_above_or_zero
from roadrisk.operators.segments import filter_period
from roadrisk.plans.pipeline import flagged_weather, normalized_collisions, pipeline_sql
from roadrisk.schemas import RAW_TABLES
from roadrisk.sources import read_table, station_day_spine


def table_row_counts(spark: SparkSession, data_dir: str, tables=tuple(RAW_TABLES)) -> DataFrame:
    """Row counts of each raw table, NULLs and repeats included (Parquet metadata answers most)."""
    counts = [read_table(spark, data_dir, t).agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(t).alias("table_name"), "rows") for t in tables]
    return reduce(DataFrame.unionByName, counts)


def value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per borough value as delivered, NULL as its own group."""
    return (read_table(spark, data_dir, "collisions").groupBy("borough")
            .agg(F.count(F.lit(1)).alias("rows")))


def weather_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct event and condition texts of the weather feed with their row counts."""
    obs = read_table(spark, data_dir, "observations")
    pairs = F.array(F.struct(F.lit("events").alias("field"), F.col("events").alias("value")),
                    F.struct(F.lit("conditions").alias("field"), F.col("conditions").alias("value")))
    return (obs.select(F.inline(pairs)).where(F.col("value").isNotNull())
            .groupBy("field", "value").agg(F.count(F.lit(1)).alias("rows")))


def humid_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per observation, the dew point when above 65 °F, else 0.0."""
    return flagged_weather(spark, data_dir).select(
        "station_id", "observed_utc", keep_above_or_zero(F.col("dew_point_f"), 65.0).alias("dew_point_high"))


def collision_instants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each collision's local time read at the fixed offset -05:00, as a UTC instant."""
    return normalized_collisions(spark, data_dir).select(
        "collision_id", "loaded_at", at_fixed_offset(F.col("occurred_at"), "-05:00").alias("occurred_utc"))


def preview_rows(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Any ``n`` normalized collision rows."""
    return normalized_collisions(spark, data_dir).select("collision_id", "occurred_at", "station_id").limit(n)


def collisions_in_period(spark: SparkSession, data_dir: str, year: int = 2015, month: int = 7) -> DataFrame:
    """Collisions of one calendar month by local collision time (July 2015 by default)."""
    rows = normalized_collisions(spark, data_dir).drop("year")
    return filter_period(rows, year, month).select("collision_id", "occurred_at", "station_id", "loaded_at")


STUDY_START, STUDY_END, STUDY_AS_OF = "2012-07-01", "2017-04-30", "2017-05-10"


def station_day_manifest(spark: SparkSession, data_dir: str, start: str = STUDY_START,
                         end: str = STUDY_END, as_of: str = STUDY_AS_OF) -> DataFrame:
    """Every station and local day of the study up to the cut-off: days whose history to ingest."""
    return station_day_spine(read_table(spark, data_dir, "stations"), start, end, as_of)


def missing_weather_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest days without any observation, and whether a stored download exists for each."""
    days = station_day_manifest(spark, data_dir)
    seen = flagged_weather(spark, data_dir).select("station_id", F.to_date("observed_local").alias("day")).distinct()
    pages = (read_table(spark, data_dir, "weather_pages")
             .select("station_id", F.col("page_date").alias("day")).distinct()
             .withColumn("has_page", F.lit(True)))
    missing = days.join(seen, ["station_id", "day"], "left_anti")
    return (missing.join(pages, ["station_id", "day"], "left")
            .select("station_id", "day", F.coalesce(F.col("has_page"), F.lit(False)).alias("has_page")))


# Reference SQL (DuckDB) for each query above; see ``pipeline.PIPELINE_CTES_SQL``.
TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM {t}" for t in RAW_TABLES)
VALUE_FREQUENCIES_SQL = "SELECT borough, CAST(count(*) AS BIGINT) AS rows FROM collisions GROUP BY borough"
WEATHER_VOCABULARY_SQL = """
SELECT 'events' AS field, events AS value, CAST(count(*) AS BIGINT) AS rows FROM observations WHERE events IS NOT NULL GROUP BY events
UNION ALL
SELECT 'conditions', conditions, CAST(count(*) AS BIGINT) FROM observations WHERE conditions IS NOT NULL GROUP BY conditions"""
HUMID_OBSERVATIONS_SQL = pipeline_sql("""
SELECT station_id, observed_utc, CASE WHEN dew_point_f > 65 THEN dew_point_f ELSE 0.0 END AS dew_point_high FROM flagged""")
COLLISION_INSTANTS_SQL = pipeline_sql("""
SELECT collision_id, loaded_at, timezone('UTC', occurred_at + INTERVAL 5 HOUR) AS occurred_utc FROM norm_collisions""")
COLLISIONS_IN_PERIOD_SQL = pipeline_sql("""
SELECT collision_id, occurred_at, station_id, loaded_at FROM norm_collisions
WHERE occurred_at >= TIMESTAMP '2015-07-01 00:00:00' AND occurred_at < TIMESTAMP '2015-08-01 00:00:00'""")
STATION_DAY_MANIFEST_SQL = """
SELECT s.station_id, CAST(d.day AS DATE) AS day
FROM stations s, range(DATE '2012-07-01', least(DATE '2017-04-30', DATE '2017-05-10') + INTERVAL 1 DAY, INTERVAL 1 DAY) d(day)"""
MISSING_WEATHER_DAYS_SQL = pipeline_sql("""
, manifest AS (""" + STATION_DAY_MANIFEST_SQL + """)
SELECT m.station_id, m.day,
  EXISTS (SELECT 1 FROM weather_pages p WHERE p.station_id = m.station_id AND p.page_date = m.day) AS has_page
FROM manifest m
WHERE NOT EXISTS (SELECT 1 FROM flagged w WHERE w.station_id = m.station_id AND CAST(w.observed_local AS DATE) = m.day)""")

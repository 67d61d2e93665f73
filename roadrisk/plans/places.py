"""Place-level queries: hotspots, profiles, condition shares, point lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadrisk.operators import locations as L
from roadrisk.plans.exports import stage_places, write_hotspot_layers, write_share_layers
from roadrisk.plans.pipeline import joined_facts, pipeline_sql
from roadrisk.session import fresh_path


def location_hotspots(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write geocoded joined collisions per exact place as one map layer per segment, and return them."""
    return write_hotspot_layers(stage_places(spark, data_dir), out_dir or fresh_path(spark, "hotspots"))


def location_weather_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per place: total and, per flag, count and unrounded percent."""
    return L.location_weather_profile(L.place_counts(joined_facts(spark, data_dir)))


def location_condition_shares(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the share of each flag in a place's collisions as one map layer per flag, and return them."""
    return write_share_layers(stage_places(spark, data_dir), out_dir or fresh_path(spark, "shares"))


def share_band_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places where a flag accounts for more than half, but not all, of the collisions."""
    return L.filter_share_band(L.location_condition_shares(location_weather_profile(spark, data_dir)), 50.0, 100.0)


def lookup_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rainy joined collisions at the busiest exact coordinate."""
    staged = fresh_path(spark, "geocoded_points")
    L.geocoded(joined_facts(spark, data_dir)).select("collision_id", "occurred_at", *L.PLACE, "rain").write.parquet(staged)
    facts = spark.read.parquet(staged)
    return (L.lookup_point(facts, L.busiest_point(facts), condition="rain")
            .select("collision_id", "occurred_at", "latitude", "longitude", "location"))


def location_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct location labels and distinct places, NULL counting as a value."""
    return L.location_cardinality(joined_facts(spark, data_dir))


# Reference SQL (DuckDB) for each query above; see ``pipeline.PIPELINE_CTES_SQL``.
_GEO = "latitude IS NOT NULL AND latitude <> 0"
LOCATION_HOTSPOTS_SQL = pipeline_sql(f"""
SELECT segment, location, latitude, longitude, CAST(count(*) AS BIGINT) AS collisions
FROM fact_segments WHERE {_GEO} GROUP BY ALL""")
LOCATION_WEATHER_PROFILE_SQL = pipeline_sql(f"""
SELECT location, latitude, longitude, CAST(count(*) AS BIGINT) AS total,
  CAST(count_if(rain) AS BIGINT) AS rain_count, count_if(rain) / count(*) * 100 AS rain_pct,
  CAST(count_if(snow) AS BIGINT) AS snow_count, count_if(snow) / count(*) * 100 AS snow_pct,
  CAST(count_if(windy) AS BIGINT) AS windy_count, count_if(windy) / count(*) * 100 AS windy_pct,
  CAST(count_if(low_visibility) AS BIGINT) AS low_visibility_count, count_if(low_visibility) / count(*) * 100 AS low_visibility_pct,
  CAST(count_if(freezing) AS BIGINT) AS freezing_count, count_if(freezing) / count(*) * 100 AS freezing_pct
FROM facts WHERE {_GEO} GROUP BY location, latitude, longitude""")
LOCATION_CONDITION_SHARES_SQL = pipeline_sql(f"""
SELECT segment AS condition, location, latitude, longitude, flagged, total, CAST(flagged AS DOUBLE) / total * 100 AS percent
FROM (
  SELECT s.segment, f.location, f.latitude, f.longitude, CAST(count(*) AS BIGINT) AS flagged,
    CAST(any_value(t.total) AS BIGINT) AS total
  FROM fact_segments f JOIN (SELECT location, latitude, longitude, count(*) AS total FROM facts WHERE {_GEO}
                             GROUP BY ALL) t
    ON f.location IS NOT DISTINCT FROM t.location AND f.latitude = t.latitude AND f.longitude IS NOT DISTINCT FROM t.longitude
  JOIN (SELECT segment FROM segment_names WHERE segment NOT IN ('overall', 'inclement')) s ON f.segment = s.segment
  GROUP BY s.segment, f.location, f.latitude, f.longitude)""")
SHARE_BAND_LOCATIONS_SQL = "SELECT * FROM (" + LOCATION_CONDITION_SHARES_SQL + ") WHERE percent > 50 AND percent < 100"
LOOKUP_POINT_SQL = pipeline_sql(f"""
, point AS (
  SELECT latitude, longitude FROM facts WHERE {_GEO} AND longitude IS NOT NULL
  GROUP BY latitude, longitude ORDER BY count(*) DESC, latitude, longitude LIMIT 1)
SELECT f.collision_id, f.occurred_at, f.latitude, f.longitude, f.location
FROM facts f JOIN point p ON f.latitude = p.latitude AND f.longitude = p.longitude WHERE f.rain""")
LOCATION_CARDINALITY_SQL = pipeline_sql("""
SELECT (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT location FROM facts)) AS distinct_labels,
  (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT location, latitude, longitude FROM facts)) AS distinct_places""")

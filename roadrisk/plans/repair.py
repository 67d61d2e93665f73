"""Filling in what delivered collision records lack."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.operators.locations import fill_coordinates
from roadrisk.plans.pipeline import normalized_collisions, pipeline_sql
from roadrisk.session import fresh_path
from roadrisk.sinks import write_parquet


def fill_missing_coordinates(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write coordinates for the collisions that were delivered without, for use in map layers; returns them as written."""
    out = out_dir or fresh_path(spark, "filled_coordinates")
    filled = fill_coordinates(normalized_collisions(spark, data_dir)).select(
        "collision_id", "loaded_at", "latitude", "longitude", "support")
    write_parquet(filled, out)
    return spark.read.schema(filled.schema).parquet(out)


# Reference SQL (DuckDB); see ``pipeline.PIPELINE_CTES_SQL``.
FILL_MISSING_COORDINATES_SQL = pipeline_sql("""
, named AS (
  SELECT collision_id, loaded_at, latitude, longitude, station_id,
    nullif(lower(trim(on_street)), '') AS a, nullif(lower(trim(cross_street)), '') AS b
  FROM norm_collisions
),
crossings AS (SELECT * EXCLUDE (a, b), CASE WHEN a < b THEN [a, b] WHEN a >= b THEN [b, a] END AS streets FROM named),
pairs AS (
  SELECT station_id, streets, latitude, longitude, count(*) AS support,
    row_number() OVER (PARTITION BY station_id, streets ORDER BY count(*) DESC, latitude, longitude) AS rank
  FROM crossings WHERE streets IS NOT NULL AND latitude <> 0 AND longitude IS NOT NULL
  GROUP BY station_id, streets, latitude, longitude
)
SELECT c.collision_id, c.loaded_at, p.latitude, p.longitude, CAST(coalesce(p.support, 0) AS BIGINT) AS support
FROM crossings c LEFT JOIN pairs p ON p.rank = 1 AND c.station_id = p.station_id AND c.streets = p.streets
WHERE c.latitude IS NULL OR c.latitude = 0""")

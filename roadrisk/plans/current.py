"""One fact per collision, from its latest delivered version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.operators.current import JOINED, latest_versions, match_weather
from roadrisk.plans.pipeline import hourly_weather_table, normalized_collisions, pipeline_sql
from roadrisk.session import fresh_path
from roadrisk.sinks.snapshots import newest_snapshot, write_snapshot

CURRENT_COLUMNS = ("collision_id", "status", "occurred_at", "station_id", "loaded_at", "persons_injured", "factor_1",
                   "observed_utc", "freezing", "windy", "low_visibility", "rain", "snow")


def publish_current_facts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish one weather-joined fact per collision, and set aside those that can't be joined.

    One write sends each collision's latest version to the folder
    ``destination=facts``, by year, or to ``destination=rejects`` with the reason
    as its ``status``. Each run writes a whole new version of both, which readers
    see once it is complete; running it again gives the same rows. Returns all
    rows as written.
    """
    out = out_dir or fresh_path(spark, "current_facts")
    latest = latest_versions(normalized_collisions(spark, data_dir),
                             ("occurred_at", "station_id", "persons_injured", "factor_1"))
    rows = match_weather(latest, hourly_weather_table(spark, data_dir)).select(
        *CURRENT_COLUMNS, F.year("occurred_at").alias("year"),
        F.when(F.col("status") == JOINED, "facts").otherwise("rejects").alias("destination"))
    write_snapshot(rows.hint("rebalance", "destination", "year"), out, partition_by=("destination", "year"))
    return spark.read.schema(rows.schema).parquet(newest_snapshot(spark, out)).select(*CURRENT_COLUMNS)


# Reference SQL (DuckDB); see ``pipeline.PIPELINE_CTES_SQL``.
_CURRENT_CTES_SQL = """
, latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY collision_id ORDER BY loaded_at DESC) AS rn FROM norm_collisions_y)
  WHERE rn = 1
),
current_facts AS (
  SELECT l.*, h.observed_utc, h.freezing, h.windy, h.low_visibility, h.rain, h.snow,
    CASE WHEN l.occurred_at IS NULL THEN 'no_time' WHEN h.station_id IS NULL THEN 'no_weather' ELSE 'joined' END AS status
  FROM latest l LEFT JOIN hourly h ON l.station_id = h.station_id AND date_trunc('hour', l.occurred_at) = h.local_hour
)
"""
PUBLISH_CURRENT_FACTS_SQL = pipeline_sql(_CURRENT_CTES_SQL + f"SELECT {', '.join(CURRENT_COLUMNS)} FROM current_facts")
CURRENT_MONTH_REPORT_SQL = pipeline_sql(_CURRENT_CTES_SQL + """
, counted AS (
  SELECT *,
    coalesce(pedestrians_injured, 0)::BIGINT + coalesce(cyclists_injured, 0) + coalesce(motorists_injured, 0) AS inj,
    coalesce(pedestrians_killed, 0)::BIGINT + coalesce(cyclists_killed, 0) + coalesce(motorists_killed, 0) AS kill
  FROM current_facts WHERE status = 'joined'
)
SELECT year, month, segment, CAST(count(*) AS BIGINT) AS collisions, CAST(count_if(inj <> 0) AS BIGINT) AS injury_collisions,
  CAST(count_if(kill <> 0) AS BIGINT) AS fatal_collisions, CAST(sum(inj) AS BIGINT) AS persons_injured,
  CAST(sum(kill) AS BIGINT) AS persons_killed
FROM counted f JOIN segment_names s ON
  CASE s.segment WHEN 'overall' THEN true WHEN 'rain' THEN f.rain WHEN 'snow' THEN f.snow WHEN 'windy' THEN f.windy
    WHEN 'low_visibility' THEN f.low_visibility WHEN 'freezing' THEN f.freezing
    ELSE (f.rain OR f.snow OR f.windy OR f.low_visibility OR f.freezing) END
GROUP BY ALL""")

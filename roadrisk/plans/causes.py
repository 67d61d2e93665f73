"""Contributing-factor rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadrisk.operators.ranking import top_contributing_factors
from roadrisk.plans.pipeline import joined_facts, pipeline_sql


def factor_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 20 factors for vehicles 1 and 2 separately, in nine segments."""
    return top_contributing_factors(joined_facts(spark, data_dir), slots=(1, 2), k=20)


# Reference SQL (DuckDB) for the query above; see ``pipeline.PIPELINE_CTES_SQL``.
FACTOR_RANKINGS_SQL = pipeline_sql("""
, factor_segments AS (
  SELECT segment, factor_1, factor_2 FROM fact_segments
  UNION ALL SELECT 'injury', factor_1, factor_2 FROM facts WHERE inj_sum <> 0
  UNION ALL SELECT 'death', factor_1, factor_2 FROM facts WHERE kill_sum <> 0
), slot_counts AS (
  SELECT segment, 1 AS slot, factor_1 AS factor, count(*) AS collisions FROM factor_segments GROUP BY ALL
  UNION ALL SELECT segment, 2 AS slot, factor_2 AS factor, count(*) AS collisions FROM factor_segments GROUP BY ALL
)
SELECT segment, CAST(slot AS INTEGER) AS slot, CAST(rank AS INTEGER) AS rank, factor, CAST(collisions AS BIGINT) AS collisions
FROM (SELECT *, row_number() OVER (PARTITION BY segment, slot ORDER BY collisions DESC, factor ASC NULLS LAST) AS rank
      FROM slot_counts) WHERE rank <= 20""")

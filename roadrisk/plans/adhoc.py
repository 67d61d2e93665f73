"""An analyst's own SQL over the joined facts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from roadrisk.operators.profiling import query_views
from roadrisk.plans.pipeline import joined_facts, pipeline_sql

#: Collisions per borough with one factor in a period.
FACTOR_BY_BOROUGH = """
SELECT borough, count(*) AS collisions, sum(coalesce(persons_injured, 0)) AS persons_injured
FROM facts WHERE occurred_at >= :start AND occurred_at < :end AND factor_1 = :factor
GROUP BY borough"""
EXAMPLE = {"start": dt.date(2015, 1, 1), "end": dt.date(2016, 1, 1), "factor": "Driver Distraction"}


def run_sql_report(spark: SparkSession, data_dir: str, text: str = FACTOR_BY_BOROUGH, parameters: dict | None = None) -> DataFrame:
    """Run ``text`` over the joined facts, offered as table ``facts``.

    ``parameters`` are bound as values to the names that the text marks with a
    colon, so nothing in them is read as SQL. No table stays registered.
    """
    return query_views(spark, text, EXAMPLE if parameters is None else parameters, facts=joined_facts(spark, data_dir))


# Reference SQL (DuckDB); see ``pipeline.PIPELINE_CTES_SQL``.
RUN_SQL_REPORT_SQL = pipeline_sql("""
SELECT borough, CAST(count(*) AS BIGINT) AS collisions, CAST(sum(coalesce(persons_injured, 0)) AS BIGINT) AS persons_injured
FROM facts WHERE year = 2015 AND factor_1 = 'Driver Distraction' GROUP BY borough""")

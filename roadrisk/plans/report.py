"""Monthly and yearly statistics of joined collisions per weather segment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.operators import collisions as C
from roadrisk.operators import statistics as S
from roadrisk.plans.pipeline import joined_facts, pipeline_sql


def measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled five measures per year, month and segment (one pass over the facts)."""
    return S.monthly_measures(joined_facts(spark, data_dir))


def monthly_collision_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined collisions per year, month and segment, every month present, zero-filled."""
    return S.monthly_collision_counts(measures(spark, data_dir))


def monthly_severity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Injury and fatal collisions per year, month and segment, zero-filled."""
    return S.monthly_severity_counts(measures(spark, data_dir))


def monthly_casualties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons injured and killed (sum of the three road-user categories) per month and segment."""
    return S.monthly_casualties(measures(spark, data_dir))


def casualty_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Injury or fatal collisions by number of victims per month, segment, outcome and user type."""
    return S.casualty_histogram(joined_facts(spark, data_dir))


def yearly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year sums of the five measures per segment."""
    return S.yearly_totals(measures(spark, data_dir))


def yearly_severity_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly injury and death rates per segment, unrounded percents."""
    return S.yearly_severity_rates(yearly_totals(spark, data_dir))


def monthly_severity_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly two-decimal injury and death rates, months with collisions in the segment only."""
    return S.monthly_severity_rates(measures(spark, data_dir))


def yearly_condition_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each year's collisions per non-overall segment, unrounded percent."""
    return S.yearly_condition_share(yearly_totals(spark, data_dir))


def monthly_condition_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-decimal share of each month's collisions per non-overall segment."""
    return S.monthly_condition_share(measures(spark, data_dir))


def month_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's two-decimal share of its year's collisions."""
    return S.month_weight(measures(spark, data_dir))


def yearly_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average collisions per month (all segments) and per day (overall), fixed divisors."""
    return S.yearly_averages(yearly_totals(spark, data_dir))


def daily_average_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall collisions per day of each month, by the month's true length."""
    return S.daily_average_by_month(measures(spark, data_dir))


def monthly_condition_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collisions, injury collisions, month share and injury rate per month and segment."""
    return S.monthly_condition_summary(measures(spark, data_dir))


def monthly_report_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """All five measures with rates and share, one row per month and segment."""
    return S.monthly_report_wide(measures(spark, data_dir))


def monthly_series_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly collision counts per year and segment as stored-series text."""
    return S.monthly_series_text(monthly_collision_counts(spark, data_dir))


def severity_by_casualty_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Injury and fatal counts under the category rule and the rule with persons totals."""
    return S.severity_by_casualty_rule(joined_facts(spark, data_dir))


def audit_casualty_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined rows whose injured categories are all zero while the persons total is not."""
    return C.audit_casualty_totals(joined_facts(spark, data_dir))


def total_persons_injured(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of persons injured (NULLs skipped) and the number of joined rows."""
    return joined_facts(spark, data_dir).agg(
        F.coalesce(F.sum("persons_injured"), F.lit(0)).cast("long").alias("total"),
        F.count(F.lit(1)).alias("rows"))


# Reference SQL (DuckDB) for each query above; see ``pipeline.PIPELINE_CTES_SQL``.
_ROUND2 = "CASE WHEN {d} <> 0 THEN ((20000 * {n} + {d}) // (2 * {d})) / 100.0 END"


def _pct2(n: str, d: str) -> str:
    return _ROUND2.format(n=n, d=d)


MONTHLY_COLLISION_COUNTS_SQL = pipeline_sql("SELECT year, month, segment, collisions FROM measures")
MONTHLY_SEVERITY_COUNTS_SQL = pipeline_sql(
    "SELECT year, month, segment, injury_collisions, fatal_collisions FROM measures")
MONTHLY_CASUALTIES_SQL = pipeline_sql("SELECT year, month, segment, persons_injured, persons_killed FROM measures")
CASUALTY_HISTOGRAM_SQL = pipeline_sql("""
SELECT year, month, segment, outcome, user_type, CAST(victims AS INTEGER) AS victims, CAST(count(*) AS BIGINT) AS collisions
FROM (
  SELECT year, month, segment, 'injured' AS outcome, u.user_type,
    CASE u.user_type WHEN 'pedestrians' THEN coalesce(pedestrians_injured, 0)
      WHEN 'cyclists' THEN coalesce(cyclists_injured, 0) ELSE coalesce(motorists_injured, 0) END AS victims
  FROM fact_segments, (VALUES ('pedestrians'), ('cyclists'), ('motorists')) u(user_type) WHERE inj_sum <> 0
  UNION ALL
  SELECT year, month, segment, 'killed' AS outcome, u.user_type,
    CASE u.user_type WHEN 'pedestrians' THEN coalesce(pedestrians_killed, 0)
      WHEN 'cyclists' THEN coalesce(cyclists_killed, 0) ELSE coalesce(motorists_killed, 0) END AS victims
  FROM fact_segments, (VALUES ('pedestrians'), ('cyclists'), ('motorists')) u(user_type) WHERE kill_sum <> 0
) GROUP BY ALL""")
YEARLY_TOTALS_SQL = pipeline_sql("SELECT * FROM yearly")
YEARLY_SEVERITY_RATES_SQL = pipeline_sql("""
SELECT year, segment,
  CASE WHEN collisions > 0 THEN CAST(injury_collisions AS DOUBLE) / collisions * 100 END AS injury_rate_pct,
  CASE WHEN collisions > 0 THEN CAST(fatal_collisions AS DOUBLE) / collisions * 100 END AS death_rate_pct
FROM yearly""")
MONTHLY_SEVERITY_RATES_SQL = pipeline_sql(f"""
SELECT year, month, segment, {_pct2('injury_collisions', 'collisions')} AS injury_rate_pct,
  {_pct2('fatal_collisions', 'collisions')} AS death_rate_pct
FROM measures WHERE collisions > 0""")
YEARLY_CONDITION_SHARE_SQL = pipeline_sql("""
SELECT y.year, y.segment, CAST(y.collisions AS DOUBLE) / o.collisions * 100 AS share_pct
FROM yearly y JOIN yearly o ON y.year = o.year AND o.segment = 'overall' WHERE y.segment <> 'overall'""")
MONTHLY_CONDITION_SHARE_SQL = pipeline_sql(f"""
SELECT year, month, segment, {_pct2('collisions', 'month_collisions')} AS share_pct
FROM measures_m WHERE segment <> 'overall' AND month_collisions > 0""")
MONTH_WEIGHT_SQL = pipeline_sql(f"""
SELECT m.year, m.month, {_pct2('m.collisions', 'y.collisions')} AS weight_pct
FROM measures m JOIN yearly y ON m.year = y.year AND y.segment = 'overall' WHERE m.segment = 'overall'""")
YEARLY_AVERAGES_SQL = pipeline_sql("""
SELECT year, segment, CAST(collisions // 12 AS BIGINT) AS avg_per_month,
  CASE WHEN segment = 'overall' THEN CAST(collisions // 365 AS BIGINT) END AS avg_per_day
FROM yearly""")
DAILY_AVERAGE_BY_MONTH_SQL = pipeline_sql("""
SELECT year, month, CAST(day(last_day(make_date(year, month, 1))) AS INTEGER) AS days,
  CAST(collisions // day(last_day(make_date(year, month, 1))) AS BIGINT) AS avg_per_day
FROM measures WHERE segment = 'overall'""")
MONTHLY_REPORT_WIDE_SQL = pipeline_sql(f"""
SELECT year, month, segment, collisions, injury_collisions, fatal_collisions, persons_injured, persons_killed,
  {_pct2('injury_collisions', 'collisions')} AS injury_rate_pct,
  {_pct2('fatal_collisions', 'collisions')} AS death_rate_pct,
  {_pct2('collisions', 'month_collisions')} AS share_pct
FROM measures_m""")
MONTHLY_CONDITION_SUMMARY_SQL = pipeline_sql(f"""
SELECT year, month, segment, collisions, injury_collisions,
  {_pct2('collisions', 'month_collisions')} AS share_pct,
  {_pct2('injury_collisions', 'collisions')} AS injury_rate_pct
FROM measures_m""")
MONTHLY_SERIES_TEXT_SQL = pipeline_sql("""
SELECT year, segment,
  list(printf('(''%s'', %d)', monthname(make_date(year, month, 1)), collisions) ORDER BY month) AS series
FROM measures GROUP BY year, segment""")
SEVERITY_BY_CASUALTY_RULE_SQL = pipeline_sql("""
SELECT sp.year, sp.month,
  CAST(coalesce(a.i, 0) AS BIGINT) AS injury_collisions, CAST(coalesce(a.it, 0) AS BIGINT) AS injury_with_total,
  CAST(coalesce(a.d, 0) AS BIGINT) AS fatal_collisions, CAST(coalesce(a.dt, 0) AS BIGINT) AS fatal_with_total
FROM (SELECT DISTINCT year, month FROM month_spine) sp LEFT JOIN (
  SELECT year, month,
    count_if(coalesce(pedestrians_injured, 0) <> 0 OR coalesce(cyclists_injured, 0) <> 0 OR coalesce(motorists_injured, 0) <> 0) AS i,
    count_if(coalesce(pedestrians_injured, 0) <> 0 OR coalesce(cyclists_injured, 0) <> 0 OR coalesce(motorists_injured, 0) <> 0
             OR coalesce(persons_injured, 0) <> 0) AS it,
    count_if(coalesce(pedestrians_killed, 0) <> 0 OR coalesce(cyclists_killed, 0) <> 0 OR coalesce(motorists_killed, 0) <> 0) AS d,
    count_if(coalesce(pedestrians_killed, 0) <> 0 OR coalesce(cyclists_killed, 0) <> 0 OR coalesce(motorists_killed, 0) <> 0
             OR coalesce(persons_killed, 0) <> 0) AS dt
  FROM facts GROUP BY year, month) a ON sp.year = a.year AND sp.month = a.month""")
AUDIT_CASUALTY_TOTALS_SQL = pipeline_sql("""
SELECT CAST(count(*) AS BIGINT) AS checked,
  CAST(count_if(coalesce(pedestrians_injured, 0) = 0 AND coalesce(cyclists_injured, 0) = 0
       AND coalesce(motorists_injured, 0) = 0 AND coalesce(persons_injured, 0) <> 0) AS BIGINT) AS mismatched
FROM facts""")
TOTAL_PERSONS_INJURED_SQL = pipeline_sql(
    "SELECT CAST(coalesce(sum(persons_injured), 0) AS BIGINT) AS total, CAST(count(*) AS BIGINT) AS rows FROM facts")
#: Every monthly series of the year reports as tidy rows; months without a rate are left out.
MONTHLY_SERIES_ROWS_SQL = pipeline_sql("""
, values_of AS (
  SELECT year, segment, month, unnest([
    {'metric': 'collisions', 'value': collisions::DOUBLE}, {'metric': 'injury_collisions', 'value': injury_collisions::DOUBLE},
    {'metric': 'fatal_collisions', 'value': fatal_collisions::DOUBLE}, {'metric': 'persons_injured', 'value': persons_injured::DOUBLE},
    {'metric': 'persons_killed', 'value': persons_killed::DOUBLE},
    {'metric': 'injury_rate_pct', 'value': CASE WHEN collisions > 0 THEN ((20000 * injury_collisions + collisions) // (2 * collisions)) / 100.0 END},
    {'metric': 'death_rate_pct', 'value': CASE WHEN collisions > 0 THEN ((20000 * fatal_collisions + collisions) // (2 * collisions)) / 100.0 END},
    {'metric': 'share_pct', 'value': CASE WHEN month_collisions > 0 AND segment <> 'overall'
      THEN ((20000 * collisions + month_collisions) // (2 * month_collisions)) / 100.0 END},
    {'metric': 'weight_pct', 'value': CASE WHEN segment = 'overall' THEN ((20000 * collisions + year_collisions) // (2 * year_collisions)) / 100.0 END},
    {'metric': 'avg_per_day', 'value': CASE WHEN segment = 'overall' THEN collisions // day(last_day(make_date(year, month, 1))) END}], recursive := true)
  FROM (SELECT *, sum(collisions) OVER (PARTITION BY year, segment)::BIGINT AS year_collisions FROM measures_m)
)
SELECT year, segment, metric, month, value FROM values_of WHERE value IS NOT NULL""")

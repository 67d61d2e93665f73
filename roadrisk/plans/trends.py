"""What changes with weather and time: causes, places, days and numbers of victims."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadrisk.operators import locations as L
from roadrisk.operators.segments import FLAGS, SEGMENTS, is_geocoded, segment_predicates
from roadrisk.plans.pipeline import joined_facts, normalized_collisions, pipeline_sql


def factor_condition_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much more common each contributing factor is under each weather flag than overall.

    ``lift`` is the factor's share of the collisions under the flag over its
    share of all collisions; above 1, the flag's weather goes with that cause.
    Vehicle slots 1 and 2 are kept apart, and a missing factor counts as one.
    """
    slots = F.array(*[F.struct(F.lit(s).alias("slot"), F.col(f"factor_{s}").alias("factor")) for s in (1, 2)])
    # One row per slot and factor; shares follow from sums over those few rows.
    counts = (joined_facts(spark, data_dir).select(*FLAGS, F.inline(slots)).groupBy("slot", "factor")
              .agg(F.count("*").alias("total"), *[F.count_if(f).alias(f) for f in FLAGS]))
    slot = Window.partitionBy("slot")
    conditions = F.array(*[F.struct(F.lit(f).alias("condition"), F.col(f).alias("flagged"), F.sum(f).over(slot).alias("under")) for f in FLAGS])
    return (counts.select("slot", "factor", "total", F.sum("total").over(slot).alias("all"), conditions.alias("c"))
            .select("slot", "factor", "total", "all", F.inline("c")).where("under > 0")
            .select("slot", "factor", "condition", "flagged", "total", (F.col("flagged") / F.col("under")).alias("condition_share"),
                    (F.col("total") / F.col("all")).alias("overall_share"))
            .withColumn("lift", F.col("condition_share") / F.col("overall_share")))


def station_hotspot_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of collisions per exact place and weather segment against the year before.

    Years are compared over the calendar months in which both have collisions,
    so that partly covered years don't look like a decline. Places without
    collisions in one of the two years are kept.
    """
    facts = joined_facts(spark, data_dir)
    monthly = (facts.groupBy("year", "month", *L.PLACE, is_geocoded().alias("geocoded"))
               .agg(*[F.count_if(p).alias(s) for s, p in segment_predicates(SEGMENTS).items()]))
    months = monthly.select("year", "month").distinct()
    # Months that a year shares with the one before it; at most twelve per year.
    common = months.join(months.select((F.col("year") + 1).alias("year"), "month"), ["year", "month"])
    rows = monthly.where("geocoded").drop("geocoded")
    own = rows.join(common, ["year", "month"]).withColumn("before", F.lit(False))
    previous = rows.withColumn("year", F.col("year") + 1).join(common, ["year", "month"]).withColumn("before", F.lit(True))
    segments = F.array(*[F.struct(F.lit(s).alias("segment"), F.col(s).alias("n")) for s in SEGMENTS])
    sums = (own.unionByName(previous).select("year", "before", *L.PLACE, F.inline(segments)).where("n > 0")
            .groupBy("segment", *L.PLACE, "year")
            .agg(F.sum(F.when(~F.col("before"), F.col("n")).otherwise(0)).alias("collisions"),
                 F.sum(F.when(F.col("before"), F.col("n")).otherwise(0)).alias("previous")))
    change = F.col("collisions") - F.col("previous")
    return sums.select("segment", *L.PLACE, F.col("year").cast("int").alias("year"), "collisions", "previous", change.alias("change"),
                       F.when(F.col("previous") > 0, change / F.col("previous") * 100).alias("change_pct"))


def collision_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered records and distinct collisions of every year, month and day with any."""
    # A collision that was delivered often for one day counts there once before periods are put together.
    days = (normalized_collisions(spark, data_dir).where("occurred_at is not null")
            .groupBy(F.to_date("occurred_at").alias("day"), "collision_id").agg(F.count("*").alias("records")))
    periods = F.array(*[F.struct(F.lit(level).alias("level"), F.trunc("day", level).alias("period_start")) for level in ("year", "month")],
                      F.struct(F.lit("day").alias("level"), F.col("day").alias("period_start")))
    return (days.select("collision_id", "records", F.inline(periods)).groupBy("level", "period_start", "collision_id")
            .agg(F.sum("records").alias("records")).groupBy("level", "period_start")
            .agg(F.sum("records").alias("records"), F.count("*").alias("collisions")))


VICTIMS = ("persons", "pedestrians", "cyclists", "motorists")


def victims_per_collision(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many joined collisions of each month had each number of victims, none and unknown included."""
    columns = [f"{v}_{o}" for o in ("injured", "killed") for v in VICTIMS]
    profile = joined_facts(spark, data_dir).groupBy("year", "month", *columns).agg(F.count("*").alias("n"))
    rows = F.array(*[F.struct(F.lit(c.split("_")[1]).alias("outcome"), F.lit(c.split("_")[0]).alias("victim_type"), F.col(c).alias("victims"))
                     for c in columns])
    return (profile.select("year", "month", "n", F.inline(rows)).groupBy("year", "month", "outcome", "victim_type", "victims")
            .agg(F.sum("n").alias("collisions")))


def covered_period_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average collisions per month and day over the months and days that each year's data covers."""
    days = (joined_facts(spark, data_dir).groupBy("year", "month", F.to_date("occurred_at").alias("day"))
            .agg(*[F.count_if(p).alias(s) for s, p in segment_predicates(SEGMENTS).items()]))
    years = days.groupBy("year").agg(*[F.sum(s).alias(s) for s in SEGMENTS], F.count_distinct("month").cast("int").alias("covered_months"),
                                     F.count("*").cast("int").alias("covered_days"))
    rows = F.array(*[F.struct(F.lit(s).alias("segment"), F.col(s).alias("collisions")) for s in SEGMENTS])
    return (years.select("year", "covered_months", "covered_days", F.inline(rows))
            .select("year", "segment", "collisions", "covered_months", "covered_days",
                    (F.col("collisions") / F.col("covered_months")).alias("avg_per_month"),
                    (F.col("collisions") / F.col("covered_days")).alias("avg_per_day")))


# Reference SQL (DuckDB) for each query above; see ``pipeline.PIPELINE_CTES_SQL``.
FACTOR_CONDITION_LIFT_SQL = pipeline_sql("""
, slots AS (SELECT 1 AS slot, factor_1 AS factor, segment FROM fact_segments UNION ALL SELECT 2, factor_2, segment FROM fact_segments)
, conditions AS (SELECT slot, segment, count(*) AS n FROM slots GROUP BY ALL)
, factors AS (SELECT slot, factor, count(*) AS total FROM slots WHERE segment = 'overall' GROUP BY ALL)
SELECT CAST(f.slot AS INTEGER) AS slot, f.factor, c.segment AS condition, CAST(count(s.slot) AS BIGINT) AS flagged, CAST(f.total AS BIGINT) AS total,
  count(s.slot) / c.n AS condition_share, f.total / o.n AS overall_share, (count(s.slot) / c.n) / (f.total / o.n) AS lift
FROM factors f
JOIN conditions c ON c.slot = f.slot AND c.segment NOT IN ('overall', 'inclement')
JOIN conditions o ON o.slot = f.slot AND o.segment = 'overall'
LEFT JOIN slots s ON s.slot = f.slot AND s.segment = c.segment AND s.factor IS NOT DISTINCT FROM f.factor
GROUP BY f.slot, f.factor, c.segment, f.total, c.n, o.n""")
STATION_HOTSPOT_TRENDS_SQL = pipeline_sql("""
, months AS (SELECT DISTINCT year, month FROM facts)
, common AS (SELECT a.year, a.month FROM months a JOIN months b ON a.year = b.year + 1 AND a.month = b.month)
, geo AS (SELECT * FROM fact_segments WHERE latitude IS NOT NULL AND latitude <> 0)
, both_years AS (
  SELECT segment, location, latitude, longitude, g.year, 1 AS now, 0 AS earlier FROM geo g JOIN common c ON g.year = c.year AND g.month = c.month
  UNION ALL
  SELECT segment, location, latitude, longitude, c.year, 0, 1 FROM geo g JOIN common c ON g.year + 1 = c.year AND g.month = c.month)
SELECT segment, location, latitude, longitude, CAST(year AS INTEGER) AS year, CAST(sum(now) AS BIGINT) AS collisions,
  CAST(sum(earlier) AS BIGINT) AS previous, CAST(sum(now) - sum(earlier) AS BIGINT) AS change,
  CASE WHEN sum(earlier) > 0 THEN (sum(now) - sum(earlier)) / sum(earlier) * 100 END AS change_pct
FROM both_years GROUP BY ALL""")
COLLISION_CALENDAR_SQL = pipeline_sql("""
SELECT level, CAST(date_trunc(level, occurred_at) AS DATE) AS period_start, CAST(count(*) AS BIGINT) AS records,
  CAST(count(DISTINCT collision_id) AS BIGINT) AS collisions
FROM norm_collisions_y, (VALUES ('year'), ('month'), ('day')) levels(level) WHERE occurred_at IS NOT NULL GROUP BY ALL""")
VICTIMS_PER_COLLISION_SQL = pipeline_sql(" UNION ALL ".join(f"""
SELECT year, month, '{o}' AS outcome, '{v}' AS victim_type, {v}_{o} AS victims, CAST(count(*) AS BIGINT) AS collisions FROM facts GROUP BY ALL"""
                                                        for o in ("injured", "killed") for v in VICTIMS))
COVERED_PERIOD_AVERAGES_SQL = pipeline_sql("""
, covered AS (SELECT year, count(DISTINCT month) AS months, count(DISTINCT CAST(occurred_at AS DATE)) AS days FROM facts GROUP BY year)
SELECT c.year, n.segment, CAST(count(f.year) AS BIGINT) AS collisions, CAST(c.months AS INTEGER) AS covered_months,
  CAST(c.days AS INTEGER) AS covered_days, count(f.year) / c.months AS avg_per_month, count(f.year) / c.days AS avg_per_day
FROM covered c CROSS JOIN segment_names n LEFT JOIN fact_segments f ON f.year = c.year AND f.segment = n.segment
GROUP BY c.year, n.segment, c.months, c.days""")

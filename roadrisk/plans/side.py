"""Side analyses: traffic links, schools and SAT scores, bike trips and hashtags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.functions import bucket_duration, number, trunc_div, whole_number
from roadrisk.operators.enrich import join_link_readings, join_on_keys
from roadrisk.operators.profiling import approx_distinct, exact_percentile
from roadrisk.operators.ranking import tag_frequencies
from roadrisk.sources import read_table


def link_readings_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speed readings with their link's owner, borough and name; unknown links dropped."""
    readings = read_table(spark, data_dir, "link_speeds").select(
        "reading_id", "link_id", number(F.col("speed")).alias("speed"),
        whole_number(F.col("travel_time")).alias("travel_time"), "status", "data_as_of")
    return join_link_readings(readings, read_table(spark, data_dir, "traffic_links")).select(
        "reading_id", "link_id", "speed", "travel_time", "status", "data_as_of", "owner", "borough", "link_name")


def large_schools(spark: SparkSession, data_dir: str, min_students: int = 500) -> DataFrame:
    """Schools with a known borough and more than ``min_students`` students."""
    return (read_table(spark, data_dir, "schools")
            .where(F.col("boro").isNotNull() & (F.col("total_students") > min_students))
            .select("dbn", "boro"))


def valid_sat_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed SAT math score and takers per school code; suppressed entries dropped."""
    return (read_table(spark, data_dir, "sat_scores")
            .select("dbn", whole_number(F.col("sat_math_avg")).alias("math_score"),
                    whole_number(F.col("sat_takers")).alias("takers"))
            .na.drop(subset=["math_score", "takers"])
            .withColumn("sum_scores", F.col("math_score").cast("long") * F.col("takers")))


def borough_sat_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Takers-weighted SAT math average per borough over large schools, truncated."""
    schools = large_schools(spark, data_dir).withColumnRenamed("dbn", "school_dbn")
    joined = join_on_keys(schools, valid_sat_scores(spark, data_dir), "school_dbn", "dbn")
    return (joined.groupBy("boro")
            .agg(F.sum("sum_scores").cast("long").alias("sum_scores"), F.sum("takers").cast("long").alias("takers"))
            .withColumn("avg_math", trunc_div(F.col("sum_scores"), F.col("takers")).cast("int")))


def shortest_trips(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` shortest bike trips (distributed take-ordered; ties by trip id)."""
    return (read_table(spark, data_dir, "bike_trips")
            .select("trip_id", "trip_duration", "start_time", "start_station_name")
            .orderBy("trip_duration", "trip_id").limit(k))


def median_trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact interpolated median trip duration."""
    return exact_percentile(read_table(spark, data_dir, "bike_trips"), "trip_duration", 0.5) \
        .withColumnRenamed("percentile", "median_seconds")


def approx_distinct_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate and exact count of distinct trip durations in seconds."""
    return approx_distinct(read_table(spark, data_dir, "bike_trips"), F.col("trip_duration"))


def approx_distinct_trip_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate and exact count of distinct trip durations in whole minutes."""
    return approx_distinct(read_table(spark, data_dir, "bike_trips"), bucket_duration(F.col("trip_duration"), 60))


def hashtag_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each hashtag across posts, most frequent first."""
    return tag_frequencies(read_table(spark, data_dir, "posts")).orderBy(F.desc("occurrences"), "hashtag")


# Reference SQL (DuckDB) for the queries above that have one exact answer.
_INT = "CASE WHEN regexp_matches(trim({c}), '^[+-]?\\d+$') THEN try_cast(trim({c}) AS INTEGER) END"
LINK_READINGS_ENRICHED_SQL = f"""
SELECT r.reading_id, r.link_id, try_cast(trim(r.speed) AS DOUBLE) AS speed, {_INT.format(c='r.travel_time')} AS travel_time,
  r.status, r.data_as_of, l.owner, l.borough, l.link_name
FROM link_speeds r JOIN traffic_links l ON r.link_id = l.link_id"""
LARGE_SCHOOLS_SQL = "SELECT dbn, boro FROM schools WHERE boro IS NOT NULL AND total_students > 500"
VALID_SAT_SCORES_SQL = f"""
SELECT dbn, math_score, takers, CAST(math_score AS BIGINT) * takers AS sum_scores FROM (
  SELECT dbn, {_INT.format(c='sat_math_avg')} AS math_score, {_INT.format(c='sat_takers')} AS takers FROM sat_scores)
WHERE math_score IS NOT NULL AND takers IS NOT NULL"""
BOROUGH_SAT_AVERAGE_SQL = f"""
SELECT boro, CAST(sum(sum_scores) AS BIGINT) AS sum_scores, CAST(sum(takers) AS BIGINT) AS takers,
  CAST(trunc(sum(sum_scores) / sum(takers)) AS INTEGER) AS avg_math
FROM ({LARGE_SCHOOLS_SQL}) s JOIN ({VALID_SAT_SCORES_SQL}) v ON s.dbn = v.dbn GROUP BY boro"""
MEDIAN_TRIP_DURATION_SQL = "SELECT quantile_cont(trip_duration, 0.5) AS median_seconds FROM bike_trips"
HASHTAG_FREQUENCIES_SQL = """
SELECT tag AS hashtag, CAST(count(*) AS BIGINT) AS occurrences
FROM (SELECT unnest(entities.hashtags).text AS tag FROM posts) WHERE tag IS NOT NULL GROUP BY tag"""

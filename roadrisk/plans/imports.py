"""Jobs that take in files of other systems: archived reports, posts and school scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.functions import whole_number
from roadrisk.schemas import POSTS
from roadrisk.session import fresh_path
from roadrisk.sources.archives import read_archived_reports
from roadrisk.sources.files import MALFORMED, read_csv_by_heading, read_json_lines


def import_archived_reports(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Import archived year reports as tidy rows of every monthly series, and return the written table."""
    out = out_dir or fresh_path(spark, "archived_reports")
    rows = read_archived_reports(spark, path)
    rows.write.parquet(out)
    return spark.read.schema(rows.schema).parquet(out)


def ingest_post_lines(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Ingest posts stored as one JSON document per line, with their hashtags and links as plain lists.

    Lines that aren't such a document, or hold a value of another type, are
    written as text to the folder ``malformed``; the table lies in ``posts`` and
    is returned. Missing lists are NULL, empty ones stay empty.
    """
    out = out_dir or fresh_path(spark, "posts")
    read_json_lines(spark, path, POSTS).write.parquet(f"{out}/delivered")
    delivered = spark.read.parquet(f"{out}/delivered")
    delivered.where(f"{MALFORMED} is not null").select(MALFORMED).write.text(f"{out}/malformed")
    posts = delivered.where(f"{MALFORMED} is null").select(
        "post_id", "created_at", "lang", "text", F.col("entities.hashtags.text").alias("hashtags"), F.col("entities.urls").alias("urls"))
    posts.write.parquet(f"{out}/posts")
    return spark.read.schema(posts.schema).parquet(f"{out}/posts")


#: Headings of the published school score file.
SCORE_HEADINGS = {
    "dbn": "DBN", "school_name": "SCHOOL NAME", "takers": "Num of SAT Test Takers",
    "reading_score": "SAT Critical Reading Avg. Score", "math_score": "SAT Math Avg. Score", "writing_score": "SAT Writing Avg. Score",
}


def ingest_score_file(spark: SparkSession, path: str) -> DataFrame:
    """School scores as numbers in plainly named columns; suppressed scores are NULL and no school is dropped."""
    raw = read_csv_by_heading(spark, path, SCORE_HEADINGS)
    scores = ("takers", "reading_score", "math_score", "writing_score")
    return raw.select("dbn", "school_name", *[whole_number(F.col(c)).alias(c) for c in scores])


# Reference SQL (DuckDB) over the tables that such files carry.
POST_LISTS_SQL = """
SELECT post_id, created_at, lang, text, list_transform(entities.hashtags, lambda h: h.text) AS hashtags, entities.urls AS urls FROM posts"""
SCORE_FILE_SQL = r"""
SELECT nullif(dbn, '') AS dbn, nullif(school_name, '') AS school_name,
  CASE WHEN regexp_matches(trim(sat_takers), '^[+-]?\d+$') THEN try_cast(trim(sat_takers) AS INTEGER) END AS takers,
  CASE WHEN regexp_matches(trim(sat_reading_avg), '^[+-]?\d+$') THEN try_cast(trim(sat_reading_avg) AS INTEGER) END AS reading_score,
  CASE WHEN regexp_matches(trim(sat_math_avg), '^[+-]?\d+$') THEN try_cast(trim(sat_math_avg) AS INTEGER) END AS math_score,
  CASE WHEN regexp_matches(trim(sat_writing_avg), '^[+-]?\d+$') THEN try_cast(trim(sat_writing_avg) AS INTEGER) END AS writing_score
FROM sat_scores"""

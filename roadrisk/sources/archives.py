"""Archived year reports: indented JSON documents with sections and series named in plain words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.functions import month_number, series_label, series_value
from roadrisk.sinks.nested import read_documents

#: Sections of an archived report and the segments they stand for.
SECTIONS = {
    "Overall": "overall", "Rain": "rain", "Snow": "snow", "Windy": "windy", "LowVisibility": "low_visibility",
    "Freezing": "freezing", "Inclement Weather": "inclement",
}

#: How the titles of monthly series begin. What follows names the segment again, or units.
SERIES_TITLES = {
    "Collisions in ": "collisions",
    "Collisions Per Month": "collisions",
    "Number of Collisions w/ Injuries": "injury_collisions",
    "Number of Collisions w/ Deaths": "fatal_collisions",
    "Total Number of Persons Injured": "persons_injured",
    "Total Number of Persons Killed": "persons_killed",
    "Injury Rate Per Month": "injury_rate_pct",
    "Injury Collision Rate Per Month": "injury_rate_pct",
    "Death Rate Per Month": "death_rate_pct",
    "Death Collision Rate Per Month": "death_rate_pct",
    "Percent of Collisions in Each Month": "share_pct",
    "Monthly Adjusted Average Collision Weight": "weight_pct",
    "Average Collisions Per Day": "avg_per_day",
}


def read_archived_reports(spark: SparkSession, path: str) -> DataFrame:
    """Rows of ``year, segment, metric, month, value`` from all archived reports below ``path``.

    Only monthly series give rows, one for each month they list; the year's
    single values have the same beginnings but no list. Months may be misspelt
    as the archive does. Documents hold one year each, so they stay small.
    """
    # A map of texts keeps every value as it is written, whatever its type.
    level = "map<string,string>"
    sections = read_documents(spark, path, level).select(
        F.col("document")["0_YEAR"].cast("int").alias("year"), F.explode("document").alias("section", "content"))
    known = sections.where(F.col("section").isin(*SECTIONS))
    series = known.select("year", "section", F.explode(F.from_json("content", level)).alias("title", "items")).where(F.col("items").startswith("["))
    metric = F.coalesce(*[F.when(F.col("title").startswith(title), name) for title, name in SERIES_TITLES.items()])
    segment = F.coalesce(*[F.when(F.col("section") == section, name) for section, name in SECTIONS.items()])
    return (series.select("year", segment.alias("segment"), metric.alias("metric"), F.explode(F.from_json("items", "array<string>")).alias("item"))
            .where("metric is not null")
            .select("year", "segment", "metric", month_number(series_label(F.col("item"))).cast("int").alias("month"),
                    series_value(F.col("item")).alias("value")))

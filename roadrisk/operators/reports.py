"""Year reports: one JSON document per year with 120 metrics for seven segments.

Each segment carries its monthly series (stored as text items such as
``('January', 18022)``), year totals, rates and averages; overall adds month
weights and daily averages, the weather segments add their share of the year
and of each month. All of it is computed from the small zero-filled measures
table, so the report costs one pass over the facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadrisk.functions import days_in_month, floor_div, month_name, percent_2dp, percent_of, series_item
from roadrisk.operators.statistics import MEASURES

_SERIES = T.ArrayType(T.StringType())
#: Fields of a segment's report; fields that do not apply to a segment are absent.
SEGMENT_REPORT = T.StructType([
    *[T.StructField(f"{m}_per_month", _SERIES) for m in MEASURES],
    *[T.StructField(m, T.LongType()) for m in MEASURES],
    T.StructField("injury_rate_pct", T.DoubleType()), T.StructField("death_rate_pct", T.DoubleType()),
    T.StructField("monthly_injury_rate_pct", _SERIES), T.StructField("monthly_death_rate_pct", _SERIES),
    T.StructField("avg_per_month", T.LongType()),
    T.StructField("share_pct", T.DoubleType()), T.StructField("monthly_share_pct", _SERIES),
    T.StructField("month_weight_pct", _SERIES), T.StructField("avg_per_day", T.LongType()),
    T.StructField("daily_average_by_month", _SERIES),
])
REPORT_SCHEMA = T.StructType([
    T.StructField("year", T.IntegerType()),
    T.StructField("segments", T.MapType(T.StringType(), SEGMENT_REPORT)),
])


def _series(items: str, value: str, keep: str | None = None):
    arr = F.col(items)
    if keep is not None:
        arr = F.filter(arr, lambda x: x[keep])
    return F.transform(arr, lambda x: x[value])


def build_year_reports(measures: DataFrame) -> DataFrame:
    """One row per year: ``year`` and a map from segment to its report struct."""
    is_overall = F.col("segment") == "overall"
    year_n = F.sum(F.when(is_overall, F.col("collisions"))).over(Window.partitionBy("year"))
    label = month_name(F.col("month"))
    monthly = measures.select(
        "year", "month", "segment", *MEASURES, "month_collisions",
        year_n.alias("_year_n"),
        F.struct(
            F.col("month").alias("month"),
            *[series_item(label, F.col(m)).alias(m) for m in MEASURES],
            series_item(label, percent_2dp(F.col("injury_collisions"), F.col("collisions"))).alias("inj_rate"),
            series_item(label, percent_2dp(F.col("fatal_collisions"), F.col("collisions"))).alias("fat_rate"),
            series_item(label, percent_2dp(F.col("collisions"), F.col("month_collisions"))).alias("share"),
            series_item(label, percent_2dp(F.col("collisions"), year_n)).alias("weight"),
            series_item(label, floor_div(F.col("collisions"), days_in_month(F.col("year"), F.col("month"))))
            .alias("daily"),
            (F.col("collisions") > 0).alias("has_rows"),
            (F.col("month_collisions") > 0).alias("month_has_rows"),
        ).alias("_item"),
    )
    per_segment = monthly.groupBy("year", "segment").agg(
        F.sort_array(F.collect_list("_item")).alias("_items"),
        *[F.sum(m).cast("long").alias(m) for m in MEASURES],
        F.max("_year_n").alias("_year_n"),
    )
    overall = F.col("segment") == "overall"
    report = F.struct(
        *[_series("_items", m).alias(f"{m}_per_month") for m in MEASURES],
        *[F.col(m) for m in MEASURES],
        percent_of(F.col("injury_collisions"), F.col("collisions")).alias("injury_rate_pct"),
        percent_of(F.col("fatal_collisions"), F.col("collisions")).alias("death_rate_pct"),
        _series("_items", "inj_rate", "has_rows").alias("monthly_injury_rate_pct"),
        _series("_items", "fat_rate", "has_rows").alias("monthly_death_rate_pct"),
        floor_div(F.col("collisions"), F.lit(12)).alias("avg_per_month"),
        F.when(~overall, percent_of(F.col("collisions"), F.col("_year_n"))).alias("share_pct"),
        F.when(~overall, _series("_items", "share", "month_has_rows")).alias("monthly_share_pct"),
        F.when(overall, _series("_items", "weight")).alias("month_weight_pct"),
        F.when(overall, floor_div(F.col("collisions"), F.lit(365))).alias("avg_per_day"),
        F.when(overall, _series("_items", "daily")).alias("daily_average_by_month"),
    )
    return (per_segment.groupBy("year")
            .agg(F.map_from_entries(F.collect_list(F.struct("segment", report))).alias("segments"))
            .select(F.col("year").cast("int").alias("year"), F.col("segments").cast(REPORT_SCHEMA["segments"].dataType)))


def write_year_reports(reports: DataFrame, path: str) -> None:
    """One JSON document per year under ``year=YYYY``; inapplicable fields are omitted."""
    (reports.select("year", F.to_json(F.struct("year", "segments")).alias("value"))
     .write.mode("errorifexists").partitionBy("year").text(path))


def read_year_reports(spark, path: str) -> DataFrame:
    """Stored reports parsed with the explicit report schema (one document per line)."""
    return spark.read.schema(REPORT_SCHEMA).json(f"{path.rstrip('/')}/year=*")

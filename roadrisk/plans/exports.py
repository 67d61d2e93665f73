"""Export jobs: facts by year, geocoded facts, ordered facts, month slices, map layers, year reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.functions import fraction_of, month_name, month_number, series_label, series_value, year_month_text
from roadrisk.operators import locations as L, statistics as S
from roadrisk.operators.reports import build_year_reports, read_year_reports as read_reports, write_year_reports
from roadrisk.operators.segments import FLAGS, SEGMENTS, is_geocoded, segment_predicates, with_segments
from roadrisk.operators.statistics import monthly_measures
from roadrisk.plans.pipeline import flagged_weather, joined_facts, pipeline_sql
from roadrisk.session import fresh_path
from roadrisk.sinks import read_back, write_by_year, write_csv, write_layers, write_single_csv
from roadrisk.sinks.nested import read_documents, write_nested_json


def export_facts_by_year(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the joined facts (all columns) as one header CSV dataset per year present.

    Returns one row per written year with its row count, read from the output.
    """
    out = out_dir or fresh_path(spark, "facts_by_year")
    facts = joined_facts(spark, data_dir, all_columns=True)
    write_by_year(facts, out)
    written = read_back(spark, out, facts.schema)
    return written.groupBy("year").agg(F.count(F.lit(1)).alias("rows"))


def export_geocoded_by_year(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write geocoded joined facts (latitude present and not 0) as one dataset per year.

    Returns, per year with geocoded rows, the written count and the year's total.
    """
    out = out_dir or fresh_path(spark, "geocoded_by_year")
    staged = fresh_path(spark, "facts")
    joined_facts(spark, data_dir, all_columns=True).write.parquet(staged)
    facts = spark.read.parquet(staged)
    write_by_year(facts.where(is_geocoded()), out)
    totals = facts.groupBy("year").agg(F.count(F.lit(1)).alias("all_rows"))
    written = read_back(spark, out, facts.schema).groupBy("year").agg(F.count(F.lit(1)).alias("geocoded_rows"))
    return written.join(totals, "year", "inner").select("year", "geocoded_rows", "all_rows")


CHRONOLOGICAL_COLUMNS = ("collision_id", "occurred_at", "station_id", "loaded_at", "rain")


def chronological_facts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the joined facts in ascending collision time as one ordered header CSV file.

    Fails if the target exists. The returned rows are read from that file, in its order.
    """
    out = out_dir or fresh_path(spark, "chronological_facts")
    facts = joined_facts(spark, data_dir).select(*CHRONOLOGICAL_COLUMNS)
    write_single_csv(facts, out, order_by=["occurred_at", "collision_id", "loaded_at"])
    return read_back(spark, out, facts.schema)


SLICE_SEGMENTS = ("all",) + FLAGS + ("inclement",)


def month_slices(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the 14 overlapping slices of every month in one partitioned write.

    A row goes to each segment it belongs to, in the all scope and, when
    geocoded, in the geocoded scope too. Only non-empty slices get a folder.
    As most rows are written several times over, the CSV files are compressed.
    Returns one row per slice with its row count, read from the written files.
    """
    out = out_dir or fresh_path(spark, "month_slices")
    staged = fresh_path(spark, "facts")
    # Months are brought together before rows are multiplied, so that a slice is a few files, not one per task.
    joined_facts(spark, data_dir).withColumn("year_month", year_month_text(F.col("year"), F.col("month"))) \
        .hint("rebalance", "year_month").write.parquet(staged)
    preds = {("all" if k == "overall" else k): v for k, v in segment_predicates(SEGMENTS).items()}
    scopes = F.array_compact(F.array(F.lit("all"), F.when(is_geocoded(), F.lit("geocoded"))))
    sliced = with_segments(spark.read.parquet(staged), preds).select("*", F.explode(scopes).alias("scope"))
    write_csv(sliced, out, partition_by=("year_month", "segment", "scope"), compression="gzip")
    return read_back(spark, out, sliced.schema).groupBy("year_month", "segment", "scope").agg(F.count(F.lit(1)).alias("rows"))


HOTSPOT_LAYERS = tuple(f"hotspots_{s}" for s in SEGMENTS)
SHARE_LAYERS = tuple(f"shares_{f}" for f in FLAGS)


def _by_place() -> list[Column]:
    return [F.asc_nulls_last(c) for c in L.PLACE]


def stage_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per place, stored once for all layers that are written from them."""
    path = fresh_path(spark, "places")
    L.place_counts(joined_facts(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def write_hotspot_layers(counts: DataFrame, path: str) -> DataFrame:
    """Write one layer per segment, busiest places first; returns the rows as written."""
    hot = L.location_hotspots(counts)
    layers = hot.withColumn("layer", F.concat(F.lit("hotspots_"), "segment")).drop("segment")
    write_layers(layers, path, "layer", [F.desc("collisions"), *_by_place()], HOTSPOT_LAYERS)
    return (read_back(counts.sparkSession, path, layers.schema)
            .withColumn("segment", F.replace("layer", F.lit("hotspots_"))).select(*hot.columns))


def write_share_layers(counts: DataFrame, path: str) -> DataFrame:
    """Write one layer per weather flag, largest share first; returns the rows as written."""
    shares = L.location_condition_shares(L.location_weather_profile(counts))
    layers = shares.withColumn("layer", F.concat(F.lit("shares_"), "condition")).drop("condition")
    write_layers(layers, path, "layer", [F.desc("percent"), F.desc("total"), *_by_place()], SHARE_LAYERS)
    return (read_back(counts.sparkSession, path, layers.schema)
            .withColumn("condition", F.replace("layer", F.lit("shares_"))).select(*shares.columns))


def map_layers_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the map inputs: 7 hotspot layers, 5 condition-share layers and the place profile.

    Each layer is a header CSV dataset ordered for display (largest first);
    layers without rows are still written. Returns the rows of each layer.
    """
    out = out_dir or fresh_path(spark, "map_layers")
    counts = stage_places(spark, data_dir)
    hot = write_hotspot_layers(counts, f"{out}/hotspots").select(F.concat(F.lit("hotspots_"), "segment").alias("layer"))
    shares = write_share_layers(counts, f"{out}/shares").select(F.concat(F.lit("shares_"), "condition").alias("layer"))
    profile = L.location_weather_profile(counts)
    write_csv(profile.orderBy(F.desc("total"), *_by_place()), f"{out}/profile")
    profile = read_back(spark, f"{out}/profile", profile.schema)
    layers = spark.createDataFrame([(layer,) for layer in (*HOTSPOT_LAYERS, *SHARE_LAYERS, "profile")], "layer string")
    found = hot.unionByName(shares).unionByName(profile.select(F.lit("profile").alias("layer"))).groupBy("layer").agg(F.count("*").alias("rows"))
    return layers.join(found, "layer", "left").select("layer", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))


def year_reports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one JSON report per year (120 metrics over 7 segments) and return them as read back."""
    out = out_dir or fresh_path(spark, "year_reports")
    write_year_reports(build_year_reports(monthly_measures(joined_facts(spark, data_dir))), out)
    return read_reports(spark, out).select("year", F.to_json("segments").alias("report"))


def read_year_reports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the year reports, read them back with their schema, and turn each flag's
    monthly share series into (year, condition, month, percent) rows."""
    out = out_dir or fresh_path(spark, "year_reports")
    write_year_reports(build_year_reports(monthly_measures(joined_facts(spark, data_dir))), out)
    return monthly_share_rows(read_reports(spark, out))


def monthly_share_rows(reports: DataFrame, conditions=FLAGS) -> DataFrame:
    """(year, condition, month, percent) from the stored monthly share series of reports."""
    per_condition = reports.select(
        "year", F.explode(F.map_filter("segments", lambda k, v: k.isin(*conditions))).alias("condition", "report"))
    items = per_condition.select("year", "condition", F.explode("report.monthly_share_pct").alias("item"))
    return items.select("year", "condition", month_number(series_label(F.col("item"))).cast("int").alias("month"),
                        series_value(F.col("item")).alias("percent"))


def condition_maps_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write weather prevalence and collision shares as two nested JSON documents, and read them back side by side.

    ``weather`` maps year and month to the observations of all stations and, per
    condition, their count and fraction; ``collisions`` maps year, condition and
    month name to the percent of collisions. A month that only one document has
    is NULL on the other side.
    """
    out = out_dir or fresh_path(spark, "condition_maps")
    flagged = flagged_weather(spark, data_dir)
    months = flagged.groupBy(F.year("observed_utc").alias("year"), F.month("observed_utc").alias("month")).agg(
        F.count("*").alias("observations"), *[F.count_if(f).alias(f) for f in FLAGS])
    prevalence = F.struct("observations", *[F.struct(
        F.col(f).alias("count"), fraction_of(F.col(f), F.col("observations")).alias("fraction")).alias(f) for f in FLAGS])
    write_nested_json(months, [F.col("year"), F.format_string("%02d", "month")], prevalence, f"{out}/weather")
    shares = S.monthly_condition_share(monthly_measures(joined_facts(spark, data_dir))).where(F.col("segment").isin(*FLAGS))
    write_nested_json(shares, [F.col("year"), F.col("segment"), month_name(F.col("month"))], F.col("share_pct"), f"{out}/collisions")
    return read_condition_maps(spark, out)


def read_condition_maps(spark: SparkSession, path: str) -> DataFrame:
    """Rows of year, month and condition from both documents that :func:`condition_maps_export` wrote."""
    counts = ", ".join(f"{f}: struct<count: bigint, fraction: double>" for f in FLAGS)
    weather = (read_documents(spark, f"{path}/weather", f"map<string, map<string, struct<observations: bigint, {counts}>>>")
               .select(F.explode("document").alias("year", "months")).select("year", F.explode("months").alias("month", "found"))
               .select(F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"), "found.observations",
                       F.inline(F.array(*[F.struct(F.lit(f).alias("condition"), F.col(f"found.{f}.count").alias("flagged"),
                                                   F.col(f"found.{f}.fraction").alias("fraction")) for f in FLAGS]))))
    collisions = (read_documents(spark, f"{path}/collisions", "map<string, map<string, map<string, double>>>")
                  .select(F.explode("document").alias("year", "conditions")).select("year", F.explode("conditions").alias("condition", "months"))
                  .select("year", "condition", F.explode("months").alias("month", "share_pct"))
                  .select(F.col("year").cast("int").alias("year"), month_number(F.col("month")).alias("month"), "condition", "share_pct"))
    return weather.join(collisions, ["year", "month", "condition"], "full").select(
        "year", "month", "condition", "observations", "flagged", "fraction", "share_pct")


# Reference SQL (DuckDB) for what each export writes; see ``pipeline.PIPELINE_CTES_SQL``.
EXPORT_FACTS_BY_YEAR_SQL = pipeline_sql("SELECT year, CAST(count(*) AS BIGINT) AS rows FROM facts GROUP BY year")
EXPORT_GEOCODED_BY_YEAR_SQL = pipeline_sql("""
SELECT year, CAST(count_if(latitude IS NOT NULL AND latitude <> 0) AS BIGINT) AS geocoded_rows,
  CAST(count(*) AS BIGINT) AS all_rows
FROM facts GROUP BY year HAVING count_if(latitude IS NOT NULL AND latitude <> 0) > 0""")
CHRONOLOGICAL_FACTS_SQL = pipeline_sql("""
SELECT collision_id, occurred_at, station_id, loaded_at, rain FROM facts ORDER BY occurred_at, collision_id, loaded_at""")
MONTH_SLICES_SQL = pipeline_sql("""
SELECT printf('%04d-%02d', year, month) AS year_month,
  CASE segment WHEN 'overall' THEN 'all' ELSE segment END AS segment, scope, CAST(count(*) AS BIGINT) AS rows
FROM (SELECT year, month, segment, 'all' AS scope FROM fact_segments
      UNION ALL
      SELECT year, month, segment, 'geocoded' FROM fact_segments WHERE latitude IS NOT NULL AND latitude <> 0)
GROUP BY ALL""")
MAP_LAYERS_EXPORT_SQL = pipeline_sql("""
, geo AS (SELECT * FROM fact_segments WHERE latitude IS NOT NULL AND latitude <> 0)
, hot AS (SELECT 'hotspots_' || segment AS layer, CAST(count(*) AS BIGINT) AS rows
          FROM (SELECT DISTINCT segment, location, latitude, longitude FROM geo) GROUP BY segment)
, shr AS (SELECT 'shares_' || segment AS layer, CAST(count(*) AS BIGINT) AS rows
          FROM (SELECT DISTINCT segment, location, latitude, longitude FROM geo
                WHERE segment NOT IN ('overall', 'inclement')) GROUP BY segment)
SELECT l.layer, coalesce(h.rows, s.rows, 0) AS rows
FROM (SELECT 'hotspots_' || segment AS layer FROM segment_names
      UNION ALL SELECT 'shares_' || segment FROM segment_names WHERE segment NOT IN ('overall', 'inclement')) l
LEFT JOIN hot h ON l.layer = h.layer LEFT JOIN shr s ON l.layer = s.layer
UNION ALL
SELECT 'profile', CAST(count(*) AS BIGINT)
FROM (SELECT DISTINCT location, latitude, longitude FROM facts WHERE latitude IS NOT NULL AND latitude <> 0)""")
READ_YEAR_REPORTS_SQL = pipeline_sql("""
SELECT year, segment AS condition, month,
  CASE WHEN month_collisions <> 0 THEN ((20000 * collisions + month_collisions) // (2 * month_collisions)) / 100.0 END AS percent
FROM measures_m WHERE segment NOT IN ('overall', 'inclement') AND month_collisions > 0""")
CONDITION_MAPS_EXPORT_SQL = pipeline_sql("""
, conditions AS (SELECT segment AS condition FROM segment_names WHERE segment NOT IN ('overall', 'inclement')),
weather AS (
  SELECT CAST(year(observed_utc) AS INTEGER) AS year, CAST(month(observed_utc) AS INTEGER) AS month, condition, count(*) AS observations,
    count_if(CASE condition WHEN 'rain' THEN rain WHEN 'snow' THEN snow WHEN 'windy' THEN windy
      WHEN 'low_visibility' THEN low_visibility ELSE freezing END) AS flagged
  FROM flagged, conditions GROUP BY ALL
),
shares AS (
  SELECT year, month, segment AS condition, ((20000 * collisions + month_collisions) // (2 * month_collisions)) / 100.0 AS share_pct
  FROM measures_m WHERE segment IN (FROM conditions) AND month_collisions > 0
)
SELECT year, month, condition, observations, flagged, flagged / observations AS fraction, share_pct
FROM weather FULL JOIN shares USING (year, month, condition)""")

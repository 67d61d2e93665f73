"""Weather reports: typing, condition flags and the one report chosen per hour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadrisk.functions import has_text, hour_bucket, number, parse_utc_text, utc_to_local, whole_number

NUMERIC_FIELDS = ("temperature_f", "dew_point_f", "humidity", "pressure_in", "visibility_mi",
                  "wind_mph", "gust_mph", "precipitation_in")

#: Columns of flagged weather, in order.
FLAGGED_COLUMNS = (
    "station_id", "observed_utc", "observed_local", "clock_text", "temperature_f", "dew_point_f",
    "humidity", "pressure_in", "visibility_mi", "wind_direction", "wind_mph", "gust_mph",
    "precipitation_in", "events", "conditions", "wind_degrees",
    "freezing", "windy", "low_visibility", "rain", "snow", "loaded_at",
)


def flag_freezing(temperature: Column, max_f: float = 32.0, sentinels=()) -> Column:
    """Temperature at or below ``max_f``; non-numeric and listed sentinels are not freezing."""
    pred = temperature <= F.lit(max_f)
    if sentinels:
        pred = pred & ~temperature.isin(*[float(s) for s in sentinels])
    return F.coalesce(pred, F.lit(False))


def flag_windy(gust: Column, min_mph: float = 30.0) -> Column:
    """Gust speed (not sustained wind) at or above ``min_mph``; non-numeric is false."""
    return F.coalesce(gust >= F.lit(min_mph), F.lit(False))


def flag_low_visibility(visibility: Column, events: Column, conditions: Column,
                        max_miles: float = 2.0) -> Column:
    """Visibility is a number and (0 <= miles <= ``max_miles``, or Fog in events, or
    Mist in conditions). Without a number the text tests are not reached."""
    return F.coalesce(
        visibility.isNotNull() & (visibility.between(F.lit(0.0), F.lit(max_miles))
                                  | has_text(events, "Fog") | has_text(conditions, "Mist")),
        F.lit(False),
    )


def flag_rain(events: Column, conditions: Column) -> Column:
    """Rain in either text, or Thunderstorm in conditions (case-sensitive)."""
    return has_text(events, "Rain") | has_text(conditions, "Rain") | has_text(conditions, "Thunderstorm")


def flag_snow(events: Column, conditions: Column) -> Column:
    """Snow in either text (case-sensitive)."""
    return has_text(events, "Snow") | has_text(conditions, "Snow")


def typed_report(df: DataFrame) -> dict[str, Column]:
    """Typed columns of a report line: numbers, wind degrees and UTC time."""
    out = {c: number(F.col(c)) for c in NUMERIC_FIELDS}
    out["wind_degrees"] = whole_number(F.col("wind_degrees"))
    out["observed_utc"] = parse_utc_text(F.col("observed_utc"))
    return out


def add_flags(df: DataFrame, freezing_max_f: float = 32.0, windy_min_mph: float = 30.0,
              visibility_max_mi: float = 2.0, temperature_sentinels=()) -> DataFrame:
    """Append the five boolean condition flags to typed weather."""
    ev, cond = F.col("events"), F.col("conditions")
    return df.withColumns({
        "freezing": flag_freezing(F.col("temperature_f"), freezing_max_f, temperature_sentinels),
        "windy": flag_windy(F.col("gust_mph"), windy_min_mph),
        "low_visibility": flag_low_visibility(F.col("visibility_mi"), ev, cond, visibility_max_mi),
        "rain": flag_rain(ev, cond),
        "snow": flag_snow(ev, cond),
    })


def normalize_weather(raw: DataFrame, stations: DataFrame, keep=(), **thresholds) -> DataFrame:
    """Typed, flagged weather with UTC and station-local wall clocks.

    Lines without a valid UTC time (no-data notices, impossible dates) and lines
    of unknown stations are dropped; repeats and re-issues are kept. The
    station table is small and grows with the number of stations only, so the
    join is left to the planner's size-checked broadcast. Columns in ``keep``
    (such as provenance ids) are carried through.
    """
    typed = raw.withColumns(typed_report(raw)).where(F.col("observed_utc").isNotNull())
    zoned = typed.join(stations.select("station_id", "time_zone"), "station_id", "inner")
    local = zoned.withColumn("observed_local", utc_to_local(F.col("observed_utc"), F.col("time_zone")))
    return add_flags(local, **thresholds).select(*FLAGGED_COLUMNS, *keep)


HOURLY_FIELDS = ("observed_utc", "observed_local", "freezing", "windy", "low_visibility", "rain",
                 "snow", "temperature_f", "visibility_mi", "gust_mph", "events", "conditions")


def first_observation_per_hour(weather: DataFrame, keys=("station_id",), fields=HOURLY_FIELDS) -> DataFrame:
    """One row per key and local clock hour: the earliest report of the hour.

    Ties on the UTC time go to the latest ``loaded_at`` (a corrected re-issue).
    The two autumn 01:00 hours share one key; the skipped spring hour has none.
    ``n_reports`` counts all reports of the hour, repeats included.

    This is a single aggregate: ``min`` over a struct ordered by (UTC time,
    newest load first) keeps one candidate per hour on each map task before the
    shuffle, so a busy station never ships its raw rows.
    """
    ranked = weather.withColumn("local_hour", hour_bucket(F.col("observed_local")))
    order_key = [F.col("observed_utc").alias("observed_utc"),
                 (-F.unix_micros(F.col("loaded_at"))).alias("_newest_first")]
    payload = [F.col(c).alias(c) for c in fields if c != "observed_utc"]
    first = F.min(F.struct(*order_key, *payload))
    return (
        ranked.groupBy(*keys, "local_hour")
        .agg(first.alias("_first"), F.count(F.lit(1)).alias("n_reports"))
        .select(*keys, "local_hour", *[F.col(f"_first.{c}").alias(c) for c in fields], "n_reports")
    )

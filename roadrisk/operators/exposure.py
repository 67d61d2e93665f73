"""Weather prevalence baselines and the comparison with collision shares."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrisk.functions import fraction_of
from roadrisk.operators.segments import FLAGS, segment_predicates


def _unpivot_flags(df: DataFrame, keys, total_col: str, flagged_fmt: str, flagged_name: str) -> DataFrame:
    rows = F.array(*[F.struct(F.lit(f).alias("condition"), F.col(flagged_fmt.format(f)).alias(flagged_name))
                     for f in FLAGS])
    return df.select(*keys, total_col, F.inline(rows))


def weather_baseline(weather: DataFrame) -> DataFrame:
    """Per station and UTC month: observations, flagged observations and fraction per condition.

    Every observation counts, repeats and re-issues included. Months without
    observations have no rows.
    """
    monthly = (weather.groupBy("station_id", F.year("observed_utc").alias("year"),
                               F.month("observed_utc").alias("month"))
               .agg(F.count(F.lit(1)).alias("observations"),
                    *[F.count_if(F.col(f)).alias(f"{f}__n") for f in FLAGS]))
    return (_unpivot_flags(monthly, ["station_id", "year", "month"], "observations", "{}__n", "flagged")
            .withColumn("fraction", fraction_of(F.col("flagged"), F.col("observations"))))


def weather_baseline_hourly(hourly: DataFrame) -> DataFrame:
    """Per station and local month: hours with weather, hours flagged and fraction per condition."""
    monthly = (hourly.groupBy("station_id", F.year("local_hour").alias("year"),
                              F.month("local_hour").alias("month"))
               .agg(F.count(F.lit(1)).alias("hours"),
                    *[F.count_if(F.col(f)).alias(f"{f}__n") for f in FLAGS]))
    return (_unpivot_flags(monthly, ["station_id", "year", "month"], "hours", "{}__n", "flagged_hours")
            .withColumn("fraction", fraction_of(F.col("flagged_hours"), F.col("hours"))))


def collision_condition_counts(facts: DataFrame) -> DataFrame:
    """Per station and local month: joined collisions and flagged collisions per condition."""
    monthly = (facts.groupBy("station_id", "year", "month")
               .agg(F.count(F.lit(1)).alias("collisions"),
                    *[F.count_if(F.col(f)).alias(f"{f}__n") for f in FLAGS]))
    return _unpivot_flags(monthly, ["station_id", "year", "month"], "collisions", "{}__n", "flagged_collisions")


def compare_to_baseline(facts: DataFrame, hourly_baseline: DataFrame) -> DataFrame:
    """Collision share against prevalence per station, month and condition, in equal units.

    ``exceeds`` cross-multiplies the integer counts, so no rounding can flip it.
    Both sides are already one row per station-month-condition.
    """
    base = hourly_baseline.select("station_id", "year", "month", "condition", "hours", "flagged_hours")
    joined = collision_condition_counts(facts).join(base, ["station_id", "year", "month", "condition"], "inner")
    return joined.select(
        "station_id", "year", "month", "condition", "collisions", "flagged_collisions", "hours", "flagged_hours",
        fraction_of(F.col("flagged_collisions"), F.col("collisions")).alias("collision_share"),
        fraction_of(F.col("flagged_hours"), F.col("hours")).alias("prevalence"),
        (F.col("flagged_collisions") * F.col("hours") > F.col("flagged_hours") * F.col("collisions")).alias("exceeds"),
    )


def overrepresentation_summary(comparison: DataFrame) -> DataFrame:
    """Per station and condition: months compared, months exceeding, and their ratio."""
    return (comparison.groupBy("station_id", "condition")
            .agg(F.count(F.lit(1)).alias("months_compared"), F.count_if("exceeds").alias("months_exceeding"))
            .withColumn("exceed_share", fraction_of(F.col("months_exceeding"), F.col("months_compared"))))


#: Conditions that have a risk: the five flags, and any of them.
RISK_CONDITIONS = (*FLAGS, "inclement")


def condition_risk_ratio(hourly: DataFrame, collisions: DataFrame) -> DataFrame:
    """How many times more often collisions happen per hour under a condition than without it.

    ``collisions`` are joined facts. Every weather hour counts, also those without a collision. The crude ratio compares
    all hours; the adjusted one compares hours of the same station, calendar month
    and time of day and weighs them together (Mantel-Haenszel), so that a
    condition isn't blamed for the traffic of the hours it favours.
    """
    counted = collisions.groupBy("station_id", "local_hour").agg(F.count("*").alias("n"))
    hours = hourly.select("station_id", "local_hour", *FLAGS).join(counted, ["station_id", "local_hour"], "left")
    n = F.coalesce("n", F.lit(0))
    under = segment_predicates(RISK_CONDITIONS)
    like = hours.groupBy("station_id", F.month("local_hour").alias("month"), F.hour("local_hour").alias("hour")).agg(*[
        total.alias(f"{name}_{what}") for name, flag in under.items() for what, total in (
            ("h1", F.count_if(flag)), ("h0", F.count_if(~flag)),
            ("c1", F.sum(F.when(flag, n).otherwise(0))), ("c0", F.sum(F.when(~flag, n).otherwise(0))))])
    rows = F.array(*[F.struct(F.lit(name).alias("condition"), *[F.col(f"{name}_{what}").alias(what) for what in ("h1", "h0", "c1", "c0")])
                     for name in under])
    h1, h0, c1, c0 = (F.col(what) for what in ("h1", "h0", "c1", "c0"))
    sums = like.select(F.inline(rows)).groupBy("condition").agg(
        F.sum(h1).alias("flagged_hours"), F.sum(h0).alias("other_hours"),
        F.sum(c1).alias("flagged_collisions"), F.sum(c0).alias("other_collisions"),
        F.sum(c1 * h0 / (h1 + h0)).alias("_flagged"), F.sum(c0 * h1 / (h1 + h0)).alias("_other"))
    rate = lambda side: fraction_of(F.col(f"{side}_collisions"), F.col(f"{side}_hours"))
    return sums.select("condition", "flagged_hours", "other_hours", "flagged_collisions", "other_collisions",
                       F.try_divide(rate("flagged"), rate("other")).alias("crude_ratio"),
                       F.try_divide("_flagged", "_other").alias("adjusted_ratio"))

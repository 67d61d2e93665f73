"""Monthly and yearly collision statistics per weather segment.

Everything follows from five additive measures per (year, month, segment):
collisions, injury collisions, fatal collisions, persons injured and persons
killed. They are computed in one conditional aggregate over the facts grouped
by (year, month) -- a handful of groups, partially aggregated on every map
task -- then unpivoted to segments and zero-filled. Rates, shares, weights and
averages are cheap expressions over that small table.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadrisk.functions import days_in_month, floor_div, month_name, percent_2dp, percent_of, series_item
from roadrisk.operators.collisions import INJURED, KILLED, has_death, has_injury, injured_total, killed_total
from roadrisk.operators.segments import FLAGS, SEGMENTS, segment_predicates, with_segments

MEASURES = ("collisions", "injury_collisions", "fatal_collisions", "persons_injured", "persons_killed")


def zero_fill_months(monthly: DataFrame) -> DataFrame:
    """Rows for months 1-12 of every year present in ``monthly`` (keyed by year, month).

    Each year's (at most twelve) aggregated months are gathered into one map and
    expanded over the full calendar, so no self-join re-evaluates the input;
    absent months carry NULL measures.
    """
    values = [c for c in monthly.columns if c not in ("year", "month")]
    per_year = monthly.groupBy("year").agg(
        F.map_from_entries(F.collect_list(F.struct("month", F.struct(*values)))).alias("_by_month"))
    months = per_year.select("year", "_by_month", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"))
    return months.select("year", "month", *[F.col("_by_month")[F.col("month")][c].alias(c) for c in values])


def monthly_measures(facts: DataFrame, segments=SEGMENTS) -> DataFrame:
    """Zero-filled ``(year, month, segment)`` rows with the five measures.

    Every year present in the facts gets months 1-12 for every segment. Also
    returns ``month_collisions``, the month's overall count, for share math.
    """
    preds = segment_predicates(segments)
    inj, fat = has_injury(), has_death()
    pi, pk = injured_total(), killed_total()
    aggs = [F.count(F.lit(1)).alias("_month_n")]
    for name, p in preds.items():
        aggs += [
            F.count_if(p).alias(f"{name}__collisions"),
            F.count_if(p & inj).alias(f"{name}__injury_collisions"),
            F.count_if(p & fat).alias(f"{name}__fatal_collisions"),
            F.sum(F.when(p, pi).otherwise(F.lit(0))).cast("long").alias(f"{name}__persons_injured"),
            F.sum(F.when(p, pk).otherwise(F.lit(0))).cast("long").alias(f"{name}__persons_killed"),
        ]
    filled = zero_fill_months(facts.groupBy("year", "month").agg(*aggs))
    rows = F.array(*[
        F.struct(F.lit(name).alias("segment"),
                 *[F.coalesce(F.col(f"{name}__{m}"), F.lit(0)).cast("long").alias(m) for m in MEASURES])
        for name in preds
    ])
    return filled.select(
        "year", "month", F.coalesce(F.col("_month_n"), F.lit(0)).cast("long").alias("month_collisions"),
        F.inline(rows),
    ).select("year", "month", "segment", *MEASURES, "month_collisions")


def monthly_collision_counts(measures: DataFrame) -> DataFrame:
    return measures.select("year", "month", "segment", "collisions")


def monthly_severity_counts(measures: DataFrame) -> DataFrame:
    return measures.select("year", "month", "segment", "injury_collisions", "fatal_collisions")


def monthly_casualties(measures: DataFrame) -> DataFrame:
    return measures.select("year", "month", "segment", "persons_injured", "persons_killed")


def yearly_totals(measures: DataFrame) -> DataFrame:
    """Year sums of the five measures per segment."""
    return (measures.groupBy("year", "segment")
            .agg(*[F.sum(m).cast("long").alias(m) for m in MEASURES]))


def yearly_severity_rates(yearly: DataFrame) -> DataFrame:
    """Injury and death rates as unrounded percents; NULL for an empty segment."""
    return yearly.select(
        "year", "segment",
        percent_of(F.col("injury_collisions"), F.col("collisions")).alias("injury_rate_pct"),
        percent_of(F.col("fatal_collisions"), F.col("collisions")).alias("death_rate_pct"),
    )


def monthly_severity_rates(measures: DataFrame) -> DataFrame:
    """Two-decimal injury and death rates; months where the segment is empty are omitted."""
    return measures.where(F.col("collisions") > 0).select(
        "year", "month", "segment",
        percent_2dp(F.col("injury_collisions"), F.col("collisions")).alias("injury_rate_pct"),
        percent_2dp(F.col("fatal_collisions"), F.col("collisions")).alias("death_rate_pct"),
    )


def _year_overall(df: DataFrame) -> F.Column:
    w = Window.partitionBy("year")
    return F.max(F.when(F.col("segment") == "overall", F.col("collisions"))).over(w)


def yearly_condition_share(yearly: DataFrame) -> DataFrame:
    """Each non-overall segment's share of the year's collisions, unrounded percent."""
    return (yearly.withColumn("_overall", _year_overall(yearly))
            .where(F.col("segment") != "overall")
            .select("year", "segment", percent_of(F.col("collisions"), F.col("_overall")).alias("share_pct")))


def monthly_condition_share(measures: DataFrame) -> DataFrame:
    """Two-decimal share of the month's collisions; months without collisions omitted."""
    return (measures.where((F.col("segment") != "overall") & (F.col("month_collisions") > 0))
            .select("year", "month", "segment",
                    percent_2dp(F.col("collisions"), F.col("month_collisions")).alias("share_pct")))


def month_weight(measures: DataFrame) -> DataFrame:
    """Each month's two-decimal share of its year's overall collisions (0.0 when empty)."""
    overall = measures.where(F.col("segment") == "overall")
    year_n = F.sum("collisions").over(Window.partitionBy("year"))
    return overall.select("year", "month", percent_2dp(F.col("collisions"), year_n).alias("weight_pct"))


def yearly_averages(yearly: DataFrame) -> DataFrame:
    """Collisions per month (÷12) for every segment and per day (÷365) for overall, floored."""
    return yearly.select(
        "year", "segment",
        floor_div(F.col("collisions"), F.lit(12)).alias("avg_per_month"),
        F.when(F.col("segment") == "overall", floor_div(F.col("collisions"), F.lit(365))).alias("avg_per_day"),
    )


def daily_average_by_month(measures: DataFrame) -> DataFrame:
    """Overall collisions per day of each month, floor-divided by the month's true length."""
    overall = measures.where(F.col("segment") == "overall")
    days = days_in_month(F.col("year"), F.col("month"))
    return overall.select("year", "month", days.alias("days"),
                          floor_div(F.col("collisions"), days).alias("avg_per_day"))


def monthly_report_wide(measures: DataFrame) -> DataFrame:
    """All measures with two-decimal rates and the month share, one row per month and segment."""
    return measures.select(
        "year", "month", "segment", *MEASURES,
        percent_2dp(F.col("injury_collisions"), F.col("collisions")).alias("injury_rate_pct"),
        percent_2dp(F.col("fatal_collisions"), F.col("collisions")).alias("death_rate_pct"),
        percent_2dp(F.col("collisions"), F.col("month_collisions")).alias("share_pct"),
    )


def monthly_condition_summary(measures: DataFrame) -> DataFrame:
    """Collisions, injury collisions, month share and injury rate per month and segment."""
    wide = monthly_report_wide(measures)
    return wide.select("year", "month", "segment", "collisions", "injury_collisions",
                       "share_pct", "injury_rate_pct")


def monthly_series_text(counts: DataFrame, value_col: str = "collisions") -> DataFrame:
    """Per year and segment, the 12 months as stored-series text, e.g. ``('January', 18022)``."""
    item = F.struct(F.col("month"), series_item(month_name(F.col("month")), F.col(value_col)).alias("text"))
    return (counts.groupBy("year", "segment")
            .agg(F.sort_array(F.collect_list(item)).alias("_items"))
            .select("year", "segment", F.transform("_items", lambda x: x["text"]).alias("series")))


def severity_by_casualty_rule(facts: DataFrame) -> DataFrame:
    """Injury and fatal counts per month under the category rule and the rule that
    also tests the persons totals, zero-filled over all months of each year."""
    def any_nonzero(cols):
        return reduce(or_, [F.coalesce(F.col(c), F.lit(0)) != 0 for c in cols])

    inj, fat = any_nonzero(INJURED), any_nonzero(KILLED)
    inj_t = inj | (F.coalesce(F.col("persons_injured"), F.lit(0)) != 0)
    fat_t = fat | (F.coalesce(F.col("persons_killed"), F.lit(0)) != 0)
    cols = ("injury_collisions", "injury_with_total", "fatal_collisions", "fatal_with_total")
    wide = facts.groupBy("year", "month").agg(
        F.count_if(inj).alias(cols[0]), F.count_if(inj_t).alias(cols[1]),
        F.count_if(fat).alias(cols[2]), F.count_if(fat_t).alias(cols[3]),
    )
    return (zero_fill_months(wide)
            .select("year", "month", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols]))


USER_TYPES = ("pedestrians", "cyclists", "motorists")


def casualty_histogram(facts: DataFrame, segments=SEGMENTS) -> DataFrame:
    """Injury (fatal) collisions by number of victims of each road-user type.

    The facts are first collapsed to distinct (month, flags, outcome, victim
    counts) profiles with their row counts -- a small table whatever the data
    size -- and only those profiles are expanded to segments, outcomes and user
    types before the final aggregate.
    """
    counts = {f"{u}_{o}": F.coalesce(F.col(f"{u}_{o}"), F.lit(0)) for u in USER_TYPES for o in ("injured", "killed")}
    profile = (
        facts.select("year", "month", *FLAGS, has_injury().alias("_inj"), has_death().alias("_fat"),
                     *[v.alias(k) for k, v in counts.items()])
        .where(F.col("_inj") | F.col("_fat"))
        .groupBy("year", "month", *FLAGS, "_inj", "_fat", *counts)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    outcomes = F.array_compact(F.array(
        *[F.when(F.col(flag), F.struct(F.lit(outcome).alias("outcome"), F.lit(u).alias("user_type"),
                                       F.col(f"{u}_{outcome}").alias("victims")))
          for outcome, flag in (("injured", "_inj"), ("killed", "_fat")) for u in USER_TYPES]))
    return (
        with_segments(profile, segment_predicates(segments))
        .select("year", "month", "segment", "_n", F.inline(outcomes))
        .groupBy("year", "month", "segment", "outcome", "user_type", "victims")
        .agg(F.sum("_n").cast("long").alias("collisions"))
    )

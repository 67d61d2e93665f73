"""Stored year reports hold what the single queries return."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from roadrisk.operators.reports import build_year_reports
from roadrisk.operators.statistics import MEASURES, monthly_measures
from roadrisk.plans import report
from roadrisk.plans.pipeline import joined_facts

MONTHS = ("January", "February", "March", "April", "May", "June", "July", "August", "September", "October", "November", "December")


def _series(items):
    """Month number and value of stored items such as ('January', 18022)."""
    pairs = [re.fullmatch(r"\('(\w+)', (.*)\)", item).groups() for item in items]
    return {MONTHS.index(m) + 1: None if v in ("None", "null") else float(v) for m, v in pairs}


@pytest.fixture(scope="module")
def stored(spark, sf001_dir):
    facts = monthly_measures(joined_facts(spark, sf001_dir))
    return {r["year"]: r["segments"] for r in build_year_reports(facts).collect()}


def test_every_monthly_series_equals_its_query(spark, sf001_dir, stored):
    wide = report.monthly_report_wide(spark, sf001_dir).collect()
    names = {"injury_rate_pct": "monthly_injury_rate_pct", "death_rate_pct": "monthly_death_rate_pct", "share_pct": "monthly_share_pct"}
    for row in wide:
        segment = stored[row["year"]][row["segment"]]
        for measure in MEASURES:
            assert _series(segment[f"{measure}_per_month"])[row["month"]] == row[measure]
        for column, name in names.items():
            if segment[name] is not None:
                assert _series(segment[name]).get(row["month"]) == row[column], (row, name)


def test_weights_and_daily_averages_equal_their_queries(spark, sf001_dir, stored):
    weights = report.month_weight(spark, sf001_dir)
    value = [c for c in weights.columns if c not in ("year", "month")][-1]
    for row in weights.collect():
        assert _series(stored[row["year"]]["overall"]["month_weight_pct"])[row["month"]] == row[value]
    daily = report.daily_average_by_month(spark, sf001_dir)
    value = [c for c in daily.columns if c not in ("year", "month")][-1]
    for row in daily.collect():
        assert _series(stored[row["year"]]["overall"]["daily_average_by_month"])[row["month"]] == row[value]


def test_year_totals_equal_their_query(spark, sf001_dir, stored):
    for row in report.yearly_totals(spark, sf001_dir).collect():
        assert [stored[row["year"]][row["segment"]][m] for m in MEASURES] == [row[m] for m in MEASURES]


def test_hour_joins_do_not_depend_on_the_session_time_zone(spark, sf001_dir):
    def joined():
        return joined_facts(spark, sf001_dir).agg(F.count("*"), F.bit_xor(F.xxhash64("collision_id", F.col("local_hour").cast("string")))).first()

    zone, found = spark.conf.get("spark.sql.session.timeZone"), []
    try:
        for name in ("UTC", "America/New_York", "Europe/London"):
            spark.conf.set("spark.sql.session.timeZone", name)
            found.append(tuple(joined()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert len(set(found)) == 1

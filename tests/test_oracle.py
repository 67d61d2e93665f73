"""Every query with one exact answer matches independently written DuckDB SQL."""

from __future__ import annotations

import importlib

import pytest

from tests.compare import assert_same_rows, duck_rows, spark_rows
from tests.conftest import duck_for

CASES = [
    ("pipeline", "normalized_collisions", "INGEST_COLLISIONS_SQL"),
    ("pipeline", "flagged_weather", "INGEST_WEATHER_SQL"),
    ("pipeline", "hourly_weather_table", "HOURLY_WEATHER_SQL"),
    ("pipeline", "joined_facts", "JOINED_FACTS_SQL"),
    ("report", "monthly_collision_counts", "MONTHLY_COLLISION_COUNTS_SQL"),
    ("report", "monthly_severity_counts", "MONTHLY_SEVERITY_COUNTS_SQL"),
    ("report", "monthly_casualties", "MONTHLY_CASUALTIES_SQL"),
    ("report", "casualty_histogram", "CASUALTY_HISTOGRAM_SQL"),
    ("report", "yearly_totals", "YEARLY_TOTALS_SQL"),
    ("report", "yearly_severity_rates", "YEARLY_SEVERITY_RATES_SQL"),
    ("report", "monthly_severity_rates", "MONTHLY_SEVERITY_RATES_SQL"),
    ("report", "yearly_condition_share", "YEARLY_CONDITION_SHARE_SQL"),
    ("report", "monthly_condition_share", "MONTHLY_CONDITION_SHARE_SQL"),
    ("report", "month_weight", "MONTH_WEIGHT_SQL"),
    ("report", "yearly_averages", "YEARLY_AVERAGES_SQL"),
    ("report", "daily_average_by_month", "DAILY_AVERAGE_BY_MONTH_SQL"),
    ("report", "monthly_condition_summary", "MONTHLY_CONDITION_SUMMARY_SQL"),
    ("report", "monthly_report_wide", "MONTHLY_REPORT_WIDE_SQL"),
    ("report", "monthly_series_text", "MONTHLY_SERIES_TEXT_SQL"),
    ("report", "severity_by_casualty_rule", "SEVERITY_BY_CASUALTY_RULE_SQL"),
    ("report", "audit_casualty_totals", "AUDIT_CASUALTY_TOTALS_SQL"),
    ("report", "total_persons_injured", "TOTAL_PERSONS_INJURED_SQL"),
    ("places", "location_hotspots", "LOCATION_HOTSPOTS_SQL"),
    ("places", "location_weather_profile", "LOCATION_WEATHER_PROFILE_SQL"),
    ("places", "location_condition_shares", "LOCATION_CONDITION_SHARES_SQL"),
    ("places", "share_band_locations", "SHARE_BAND_LOCATIONS_SQL"),
    ("places", "lookup_point", "LOOKUP_POINT_SQL"),
    ("places", "location_cardinality", "LOCATION_CARDINALITY_SQL"),
    ("causes", "factor_rankings", "FACTOR_RANKINGS_SQL"),
    ("exposure", "weather_baseline", "WEATHER_BASELINE_SQL"),
    ("exposure", "weather_baseline_hourly", "WEATHER_BASELINE_HOURLY_SQL"),
    ("exposure", "baseline_comparison", "BASELINE_COMPARISON_SQL"),
    ("exposure", "overrepresentation_summary", "OVERREPRESENTATION_SUMMARY_SQL"),
    ("exposure", "join_match_rates", "JOIN_MATCH_RATES_SQL"),
    ("profile", "table_row_counts", "TABLE_ROW_COUNTS_SQL"),
    ("profile", "value_frequencies", "VALUE_FREQUENCIES_SQL"),
    ("profile", "weather_vocabulary", "WEATHER_VOCABULARY_SQL"),
    ("profile", "humid_observations", "HUMID_OBSERVATIONS_SQL"),
    ("profile", "collision_instants", "COLLISION_INSTANTS_SQL"),
    ("profile", "collisions_in_period", "COLLISIONS_IN_PERIOD_SQL"),
    ("profile", "station_day_manifest", "STATION_DAY_MANIFEST_SQL"),
    ("profile", "missing_weather_days", "MISSING_WEATHER_DAYS_SQL"),
    ("side", "link_readings_enriched", "LINK_READINGS_ENRICHED_SQL"),
    ("side", "large_schools", "LARGE_SCHOOLS_SQL"),
    ("side", "valid_sat_scores", "VALID_SAT_SCORES_SQL"),
    ("side", "borough_sat_average", "BOROUGH_SAT_AVERAGE_SQL"),
    ("side", "median_trip_duration", "MEDIAN_TRIP_DURATION_SQL"),
    ("side", "hashtag_frequencies", "HASHTAG_FREQUENCIES_SQL"),
]


@pytest.mark.parametrize("module,func,sql", CASES, ids=[c[1] for c in CASES])
def test_query_matches_reference_sql(spark, data_dir, module, func, sql):
    mod = importlib.import_module(f"roadrisk.plans.{module}")
    actual = spark_rows(getattr(mod, func)(spark, data_dir))
    expected = duck_rows(duck_for(data_dir), getattr(mod, sql))
    assert_same_rows(actual, expected, f"{func} on {data_dir}")

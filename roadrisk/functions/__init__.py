"""Column builders used across the package."""

from roadrisk.functions.clock import (
    at_fixed_offset, clock_12h_to_time, combine_date_time, days_in_month, hour_bucket,
    local_to_utc, month_name, month_number, parse_date, parse_us_timestamp, parse_utc_text, utc_to_local,
    wall_clock_seconds, year_month_text,
)
from roadrisk.functions.numbers import (
    bucket_duration, floor_div, fraction_of, keep_above_or_zero, leading_number, number,
    percent_2dp, percent_of, trunc_div, truncate_to_int, whole_number, zero_if_null,
)
from roadrisk.functions.text import has_text, series_item, series_label, series_value

__all__ = [
    "at_fixed_offset", "bucket_duration", "clock_12h_to_time", "combine_date_time",
    "days_in_month", "floor_div", "fraction_of", "has_text", "hour_bucket",
    "keep_above_or_zero", "leading_number", "local_to_utc", "month_name", "month_number",
    "number", "parse_date", "parse_utc_text", "parse_us_timestamp", "percent_2dp", "percent_of",
    "series_item", "series_label", "series_value", "trunc_div", "truncate_to_int", "utc_to_local",
    "wall_clock_seconds", "whole_number", "year_month_text", "zero_if_null",
]

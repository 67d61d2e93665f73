"""Date and time column builders.

Every wall-clock value is a ``timestamp_ntz`` built from its fields, so results
do not depend on the session time zone and times inside a spring-forward gap
are kept as written.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 12-hour clock text such as 1:51 PM.
CLOCK_12H = r"^\s*(\d{1,2}):(\d{2})\s*([AaPp][Mm])\s*$"


def _field(text: Column, pattern: str, group: int) -> Column:
    return F.regexp_extract(text, pattern, group).try_cast("int")


def _int(text: Column) -> Column:
    """A field of digits alone as a number; NULL for anything else, signs included."""
    return F.when((F.length(text) > 0) & (F.translate(text, "0123456789", "") == ""), text.try_cast("int"))


# Dates as feeds write them, with or without a time behind them, and the layouts that are cast once they match:
# a cast alone would also take other forms. Each value is checked and parsed by two short
# expressions, as planners repeat them and long ones aren't compiled to machine code.
_US_DATE = r"^(\d{1,2})/(\d{1,2})/(\d{4})$"
_DATE = r"^\d{4}-\d{1,2}-\d{1,2}$"
_MINUTE = r"^\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{2}$"
_SECOND = r"^ *\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2} *$"


def _iso_date(text: Column) -> Column:
    """US (``M/d/yyyy``) or ISO (``yyyy-MM-dd[T...]``) date text in ISO order, without its time."""
    return F.regexp_replace(F.substring_index(F.trim(text), "T", 1), _US_DATE, "$3-$1-$2")


def parse_date(text: Column) -> Column:
    """The date of US or ISO date text; NULL when impossible or unparsable."""
    date = _iso_date(text)
    return F.when(date.rlike(_DATE), date.try_cast("date"))


def combine_date_time(date_text: Column, time_text: Column) -> Column:
    """Local wall clock from date text and ``H:mm`` text, seconds 0.

    NULL when the date or the time is impossible (``02/30/2015``, ``25:00``) or
    unparsable.
    """
    minute = F.concat(_iso_date(date_text), F.lit(" "), F.trim(time_text))
    return F.when(minute.rlike(_MINUTE), minute.try_cast("timestamp_ntz"))


def parse_utc_text(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text as a wall clock; NULL when not a real time."""
    return F.when(text.rlike(_SECOND), F.trim(text).try_cast("timestamp_ntz"))


def clock_12h_to_time(day: Column, text: Column) -> Column:
    """Wall clock of a date plus 12-hour clock text (``1:51 PM``); NULL if unparsable."""
    hour12 = _field(text, CLOCK_12H, 1)
    minute = _field(text, CLOCK_12H, 2)
    is_pm = F.upper(F.regexp_extract(text, CLOCK_12H, 3)) == "PM"
    hour = F.when(hour12.between(1, 12), F.pmod(hour12, F.lit(12)) + F.when(is_pm, 12).otherwise(0))
    return F.try_make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day), hour, minute, F.lit(0))


# US date and 12-hour clock text with seconds, such as 5/31/2015 1:51:09 PM.
_US_TIMESTAMP = r"^\s*(\d{1,2}/\d{1,2}/\d{4})\s+(\d{1,2}:\d{2}):(\d{2})\s*([AaPp][Mm])\s*$"


def parse_us_timestamp(text: Column) -> Column:
    """Wall clock of ``M/d/yyyy h:mm:ss AM`` text; NULL when unparsable or impossible."""
    date, clock, second, half = [F.regexp_extract(text, _US_TIMESTAMP, i) for i in range(1, 5)]
    minute = clock_12h_to_time(parse_date(date), F.concat_ws(" ", clock, half))
    return F.when(_int(second) < 60, minute + F.make_dt_interval(secs=_int(second)))


def utc_to_local(utc_wall_clock: Column, zone: Column | str) -> Column:
    """UTC wall clock to the wall clock of ``zone`` (an IANA name), daylight saving included."""
    zone_col = F.lit(zone) if isinstance(zone, str) else zone
    return F.convert_timezone(F.lit("UTC"), zone_col, utc_wall_clock)


def local_to_utc(local_wall_clock: Column, zone: Column | str) -> Column:
    """Wall clock of ``zone`` to UTC wall clock; an ambiguous autumn hour takes the earlier offset."""
    zone_col = F.lit(zone) if isinstance(zone, str) else zone
    return F.convert_timezone(zone_col, F.lit("UTC"), local_wall_clock)


def hour_bucket(wall_clock: Column) -> Column:
    """The wall clock truncated to its hour (``timestamp_ntz``, no time zone involved).

    Built from the clock's fields. The input is passed on as a lambda's argument,
    so that an input which is itself a parsed expression is parsed once per row.
    """
    truncated = F.transform(F.array(wall_clock), lambda t: F.try_make_timestamp_ntz(
        F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0)))
    return F.get(truncated, 0)


def wall_clock_seconds(wall_clock: Column) -> Column:
    """Seconds from 1970 to a wall clock, as a number that sorts like it."""
    return (F.unix_date(F.to_date(wall_clock)).cast("long") * 86_400 + F.hour(wall_clock) * 3_600
            + F.minute(wall_clock) * 60 + F.second(wall_clock))


def at_fixed_offset(wall_clock: Column, offset: str = "-05:00") -> Column:
    """The instant (``timestamp``) that a wall clock denotes at a fixed UTC offset."""
    return F.try_make_timestamp(
        F.year(wall_clock), F.month(wall_clock), F.dayofmonth(wall_clock),
        F.hour(wall_clock), F.minute(wall_clock), F.second(wall_clock), F.lit(offset),
    )


def year_month_text(year: Column, month: Column) -> Column:
    """``yyyy-MM`` text of a year and month."""
    return F.format_string("%04d-%02d", year, month)


def month_name(month: Column) -> Column:
    """Full English month name (January ... December) of a month number."""
    return F.date_format(F.make_date(F.lit(2000), month, F.lit(1)), "MMMM")


# Full English month names in calendar order, and one misspelling that older
# stored year reports used for February.
MONTH_NAMES = ("January", "February", "March", "April", "May", "June", "July",
               "August", "September", "October", "November", "December")
LEGACY_MONTH_SPELLINGS = {"Feburary": 2}


def month_number(name: Column) -> Column:
    """Month number 1-12 of a full English month name (legacy spellings included); else NULL."""
    pairs = [(n, i + 1) for i, n in enumerate(MONTH_NAMES)] + list(LEGACY_MONTH_SPELLINGS.items())
    lookup = F.create_map(*[F.lit(v) for pair in pairs for v in pair])
    return F.try_element_at(lookup, F.trim(name))


def days_in_month(year: Column, month: Column) -> Column:
    """Number of days of a month, leap years included."""
    return F.dayofmonth(F.last_day(F.make_date(year, month, F.lit(1))))

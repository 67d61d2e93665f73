"""Numeric column builders: typed reads of text, percents and integer division."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# Shapes of decimal and whole-number text. Casting is attempted only on text of
# that shape: a failed cast costs a thrown exception per value, and feeds where
# most values are placeholders (``-``, ``N/A``) would pay it on most rows.
DECIMAL_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
WHOLE_TEXT = r"^\s*[+-]?\d+\s*$"


def number(text: Column) -> Column:
    """The double that trimmed text spells, else NULL (``-``, ``N/A``, ``Calm``)."""
    return F.when(text.rlike(DECIMAL_TEXT), F.trim(text).try_cast("double"))


def whole_number(text: Column) -> Column:
    """The integer that text spells, else NULL (``Unknown``, ``s``, ``1.5``)."""
    return F.when(text.rlike(WHOLE_TEXT), F.trim(text).try_cast("int"))


def leading_number(text: Column) -> Column:
    """The decimal number that text with units begins with (``54.0 °F`` -> 54.0), else NULL."""
    return F.regexp_extract(text, r"^\s*([-+]?(?:\d+(?:\.\d*)?|\.\d+))", 1).try_cast("double")


def zero_if_null(value: Column) -> Column:
    return F.coalesce(value, F.lit(0))


def floor_div(num: Column, den: Column) -> Column:
    """Exact floor division of integers as a bigint; NULL when ``den`` is 0."""
    num = num.cast("long")
    den = den.cast("long")
    return F.when(den != 0, ((num - F.pmod(num, den)) / den).cast("long"))


def percent_of(num: Column, den: Column) -> Column:
    """``num / den * 100`` unrounded (divide first, then multiply); NULL when ``den`` is 0."""
    return F.try_divide(num.cast("double"), den.cast("double")) * F.lit(100.0)


def fraction_of(num: Column, den: Column) -> Column:
    """``num / den`` as a double; NULL when ``den`` is 0."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def percent_2dp(num: Column, den: Column) -> Column:
    """``num / den * 100`` rounded half away from zero to 2 decimals, from exact integers.

    For non-negative counts: ``floor((20000 * num + den) / (2 * den)) / 100``.
    Rounding the double instead would turn 1.005 into 1.01 or 1.0 depending on
    the engine; the integer form is exact. NULL when ``den`` is 0.
    """
    num = num.cast("long")
    den = den.cast("long")
    sign = F.when((num < 0) != (den < 0), F.lit(-1)).otherwise(F.lit(1))
    a = F.abs(num) * 20000 + F.abs(den)
    b = F.abs(den) * 2
    return F.when(den != 0, sign * floor_div(a, b) / F.lit(100.0))


def truncate_to_int(value: Column) -> Column:
    """Truncate toward zero to an integer (``506.75 -> 506``, ``-1.5 -> -1``)."""
    return value.cast("double").cast("int")


def bucket_duration(seconds: Column, width: int = 60) -> Column:
    """``seconds / width`` truncated toward zero (whole minutes by default)."""
    return truncate_to_int(seconds.cast("double") / F.lit(float(width)))


def keep_above_or_zero(value: Column, bound: float = 65.0) -> Column:
    """The value when it is a number strictly above ``bound``, else 0.0 (NULL gives 0.0)."""
    return F.when(value > F.lit(bound), value.cast("double")).otherwise(F.lit(0.0))


def trunc_div(num: Column, den: Column) -> Column:
    """Exact integer division truncated toward zero; NULL when ``den`` is 0."""
    num = num.cast("long")
    den = den.cast("long")
    sign = F.when((num < 0) != (den < 0), F.lit(-1)).otherwise(F.lit(1))
    return sign * floor_div(F.abs(num), F.abs(den))

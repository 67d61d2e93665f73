"""Text predicates and formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_text(column: Column, needle: str) -> Column:
    """Case-sensitive substring test; NULL text contains nothing (never NULL)."""
    return F.coalesce(column.contains(needle), F.lit(False))


def series_item(label: Column, value: Column) -> Column:
    """Stored-series text of one month: ``('January', 18022)``."""
    return F.format_string("('%s', %s)", label, value.cast("string"))


SERIES_ITEM = r"^\s*\(\s*'([^']*)'\s*,\s*([-+0-9.eE]+)\s*\)\s*$"


def series_label(item: Column) -> Column:
    """The label of a stored-series text item."""
    return F.regexp_extract(item, SERIES_ITEM, 1)


def series_value(item: Column) -> Column:
    """The numeric value of a stored-series text item, as a double."""
    return F.regexp_extract(item, SERIES_ITEM, 2).try_cast("double")

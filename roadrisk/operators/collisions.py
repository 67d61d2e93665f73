"""Collision records: normalization, casualty predicates and version merging."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadrisk.functions import combine_date_time, number, whole_number, zero_if_null
from roadrisk.schemas import CASUALTY_COLUMNS, FACTOR_COLUMNS, VEHICLE_COLUMNS

#: Columns of a normalized collision, in order.
NORMALIZED_COLUMNS = (
    "collision_id", "occurred_at", "borough", "zip_code", "latitude", "longitude", "location",
    "on_street", "cross_street", "off_street", *CASUALTY_COLUMNS, *FACTOR_COLUMNS,
    *VEHICLE_COLUMNS, "station_id", "loaded_at", "year", "month",
)

INJURED = ("pedestrians_injured", "cyclists_injured", "motorists_injured")
KILLED = ("pedestrians_killed", "cyclists_killed", "motorists_killed")


def normalize_collisions(raw: DataFrame) -> DataFrame:
    """Type raw collision records; no row is filtered or de-duplicated.

    Date and time merge into one local wall clock (``occurred_at``), NULL when
    impossible; coordinates and casualty counts become numbers or NULL; all
    other text is kept exactly as delivered.
    """
    occurred = combine_date_time(F.col("crash_date"), F.col("crash_time"))
    typed = raw.select(
        "collision_id", occurred.alias("occurred_at"), "borough", "zip_code",
        number(F.col("latitude")).alias("latitude"), number(F.col("longitude")).alias("longitude"),
        "location", "on_street", "cross_street", "off_street",
        *[whole_number(F.col(c)).alias(c) for c in CASUALTY_COLUMNS],
        *FACTOR_COLUMNS, *VEHICLE_COLUMNS, "station_id", "loaded_at",
    )
    return typed.withColumns({"year": F.year("occurred_at"), "month": F.month("occurred_at")})


def injured_total(columns=INJURED) -> Column:
    """Sum of the three road-user injured counts, NULL as 0; 64 bits, so that absurd counts can't overflow."""
    first, *others = [zero_if_null(F.col(c)).cast("long") for c in columns]
    return sum(others, first)


def killed_total(columns=KILLED) -> Column:
    """Sum of the three road-user killed counts, NULL as 0."""
    return injured_total(columns)


def has_injury(include_total: bool = False) -> Column:
    """Injury collision: the three injured categories sum to non-zero (or, with
    ``include_total``, the persons-injured total is non-zero)."""
    pred = injured_total() != 0
    if include_total:
        pred = pred | (zero_if_null(F.col("persons_injured")) != 0)
    return pred


def has_death(include_total: bool = False) -> Column:
    """Fatal collision, by the same rule on the killed columns."""
    pred = killed_total() != 0
    if include_total:
        pred = pred | (zero_if_null(F.col("persons_killed")) != 0)
    return pred


def audit_casualty_totals(facts: DataFrame) -> DataFrame:
    """Rows checked, and rows whose injured categories are all 0 or NULL while the
    persons-injured total is neither 0 nor NULL."""
    categories_zero = injured_total() == 0
    total_set = F.col("persons_injured").isNotNull() & (F.col("persons_injured") != 0)
    return facts.agg(
        F.count(F.lit(1)).alias("checked"),
        F.count_if(categories_zero & total_set).alias("mismatched"),
    )

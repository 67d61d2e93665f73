"""Weather segments: named, overlapping row predicates over joined facts."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The five weather flags, in report order.
FLAGS = ("rain", "snow", "windy", "low_visibility", "freezing")
#: Report segments: every row, each flag, and any flag.
SEGMENTS = ("overall",) + FLAGS + ("inclement",)


def is_inclement() -> Column:
    """Any of the five flags; a row with several flags counts once."""
    return reduce(or_, [F.col(f) for f in FLAGS])


def segment_predicates(names=SEGMENTS) -> dict[str, Column]:
    """Predicate of each named segment (``overall``, a flag, or ``inclement``)."""
    preds = {"overall": F.lit(True), "inclement": is_inclement()}
    preds.update({f: F.col(f) for f in FLAGS})
    return {n: preds[n] for n in names}


def with_segments(df: DataFrame, predicates: dict[str, Column], name: str = "segment") -> DataFrame:
    """One row per input row and segment it belongs to (segments overlap)."""
    labels = F.array_compact(F.array(*[F.when(p, F.lit(n)) for n, p in predicates.items()]))
    return df.select("*", F.explode(labels).alias(name))


def is_geocoded(latitude: Column | None = None) -> Column:
    """Latitude present and not 0 (``0`` and ``0.0`` both excluded); longitude unchecked."""
    lat = F.col("latitude") if latitude is None else latitude
    return lat.isNotNull() & (lat != F.lit(0.0))


def filter_period(df: DataFrame, year: int, month: int | None = None, day: int | None = None,
                  time_col: str = "occurred_at") -> DataFrame:
    """Rows of a calendar year, month or day as a half-open wall-clock range.

    When the data carries ``year`` (a partition column of written facts), the
    same bound is added on it so that partition pruning skips other years.
    """
    start_m, start_d = month or 1, day or 1
    start = F.make_timestamp_ntz(F.lit(year), F.lit(start_m), F.lit(start_d), F.lit(0), F.lit(0), F.lit(0))
    if day is not None:
        end = start + F.expr("interval 1 day")
    elif month is not None:
        end = start + F.expr("interval 1 month")
    else:
        end = start + F.expr("interval 1 year")
    ts = F.col(time_col)
    cond = (ts >= start) & (ts < end)
    if "year" in df.columns:
        cond = cond & (F.col("year") == F.lit(year))
    return df.where(cond)

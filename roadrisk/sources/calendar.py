"""Station-day manifest: which days of weather history a job should ingest."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def station_day_spine(stations: DataFrame, start: dt.date | str, end: dt.date | str,
                      as_of: dt.date | str) -> DataFrame:
    """One row per station and day from ``start`` to the earlier of ``end`` and ``as_of``.

    Both bounds are inclusive and leap days are included. An empty range gives
    no rows. Each station expands on its own executor task, so the manifest
    scales with the station table.
    """
    first = F.lit(str(start)).cast("date")
    last = F.least(F.lit(str(end)).cast("date"), F.lit(str(as_of)).cast("date"))
    days = F.when(first <= last, F.sequence(first, last, F.expr("interval 1 day")))
    return stations.select("station_id", F.explode(days).alias("day"))

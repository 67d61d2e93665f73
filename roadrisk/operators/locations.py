"""Place-level views of joined facts: hotspots, condition profiles and shares.

A place is the exact triple (location label, latitude, longitude); grouping
treats NULL labels as equal, and a label with two coordinates is two places.
Only geocoded rows (latitude present and not 0) count. Places are Zipf-like --
a few are very busy -- which hash aggregation absorbs with map-side combining.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadrisk.functions import percent_of
from roadrisk.operators.segments import FLAGS, SEGMENTS, is_geocoded, segment_predicates

PLACE = ("location", "latitude", "longitude")


def geocoded(facts: DataFrame) -> DataFrame:
    return facts.where(is_geocoded())


def place_counts(facts: DataFrame, segments=SEGMENTS) -> DataFrame:
    """One row per geocoded place with its rows in each segment; all map layers follow from it."""
    return geocoded(facts).groupBy(*PLACE).agg(*[F.count_if(p).alias(s) for s, p in segment_predicates(segments).items()])


def location_hotspots(counts: DataFrame, segments=SEGMENTS) -> DataFrame:
    """Collisions per segment and place (segments overlap), from :func:`place_counts`."""
    rows = F.array(*[F.struct(F.lit(s).alias("segment"), F.col(s).alias("collisions")) for s in segments])
    return counts.select(*PLACE, F.inline(rows)).where("collisions > 0").select("segment", *PLACE, "collisions")


def location_weather_profile(counts: DataFrame) -> DataFrame:
    """Per place: total, and count and unrounded percent for each flag, from :func:`place_counts`."""
    cols = []
    for f in FLAGS:
        cols += [F.col(f).alias(f"{f}_count"), percent_of(F.col(f), F.col("overall")).alias(f"{f}_pct")]
    return counts.select(*PLACE, F.col("overall").alias("total"), *cols)


def location_condition_shares(profile: DataFrame) -> DataFrame:
    """Per flag and place where the flag occurred: flagged, total and unrounded percent.

    Derived from the one-pass profile, so no per-flag aggregate or join is needed.
    """
    rows = F.array(*[F.struct(F.lit(f).alias("condition"), F.col(f"{f}_count").alias("flagged")) for f in FLAGS])
    return (profile.select(*PLACE, "total", F.inline(rows))
            .where(F.col("flagged") > 0)
            .select("condition", *PLACE, "flagged", "total",
                    percent_of(F.col("flagged"), F.col("total")).alias("percent")))


def filter_share_band(shares: DataFrame, low: float | None = 50.0, high: float | None = 100.0,
                      min_flagged: int | None = None) -> DataFrame:
    """Rows with ``low < percent < high`` (strict) and, optionally, ``flagged >= min_flagged``."""
    cond = F.lit(True)
    if low is not None:
        cond = cond & (F.col("percent") > F.lit(low))
    if high is not None:
        cond = cond & (F.col("percent") < F.lit(high))
    if min_flagged is not None:
        cond = cond & (F.col("flagged") >= F.lit(min_flagged))
    return shares.where(cond)


def busiest_point(facts: DataFrame) -> DataFrame:
    """The geocoded (latitude, longitude) pair with the most rows; ties by latitude, then
    longitude. A distributed top-1: each task keeps its best candidate."""
    return (facts.where(is_geocoded() & F.col("longitude").isNotNull())
            .groupBy("latitude", "longitude").agg(F.count(F.lit(1)).alias("_n"))
            .orderBy(F.desc("_n"), "latitude", "longitude").limit(1)
            .select("latitude", "longitude"))


def lookup_point(facts: DataFrame, point: DataFrame, condition: str | None = None) -> DataFrame:
    """Rows at exactly the coordinates in ``point`` (one row), optionally under one flag.

    ``point`` has at most one row, so broadcasting it is always safe.
    """
    rows = facts.join(F.broadcast(point), ["latitude", "longitude"], "left_semi")
    return rows.where(F.col(condition)) if condition else rows


def location_cardinality(facts: DataFrame) -> DataFrame:
    """Distinct location labels and distinct places, NULL counting as a value."""
    places = facts.select(*PLACE).distinct()
    labels = F.count_distinct("location") + F.max(F.col("location").isNull().cast("int"))
    return places.agg(F.coalesce(labels, F.lit(0)).cast("long").alias("distinct_labels"),
                      F.count(F.lit(1)).alias("distinct_places"))


def _street(name: str) -> Column:
    """A street's name as compared: lower case, without spaces around it; NULL if nothing is left."""
    return F.nullif(F.lower(F.trim(name)), F.lit(""))


def fill_coordinates(collisions: DataFrame) -> DataFrame:
    """Every row that lacks coordinates, with the most frequent ones of its street crossing.

    A crossing is a station's pair of street names in any order, case and
    padding. ``support`` says how many rows have the chosen pair; ties go to the
    smaller latitude, then longitude. Where no row of the crossing has
    coordinates, or a street is unnamed, they stay NULL and ``support`` is 0.
    Coordinates are counted before they move, so a busy crossing ships few rows.
    """
    on, cross = _street("on_street"), _street("cross_street")
    rows = collisions.select("collision_id", "loaded_at", "station_id", "latitude", "longitude",
                             F.when(on.isNotNull() & cross.isNotNull(), F.least(on, cross)).alias("street"),
                             F.greatest(on, cross).alias("crossing"))
    pairs = (rows.where(is_geocoded() & F.col("longitude").isNotNull() & F.col("street").isNotNull())
             .groupBy("station_id", "street", "crossing", "latitude", "longitude").agg(F.count("*").alias("support")))
    best = pairs.groupBy("station_id", "street", "crossing").agg(
        F.min(F.struct((-F.col("support")).alias("rarity"), "latitude", "longitude")).alias("best"))
    lacking = rows.where(~F.coalesce(is_geocoded(), F.lit(False))).drop("latitude", "longitude")
    # Rows without a crossing match nothing; numbers for names spread them over the tasks of the join.
    spread = lacking.withColumns({
        "street": F.coalesce("street", F.xxhash64("collision_id").cast("string")),
        "crossing": F.when(F.col("street").isNotNull(), F.col("crossing")).otherwise("")})
    return spread.join(best, ["station_id", "street", "crossing"], "left").select(
        "collision_id", "loaded_at", "station_id", "best.latitude", "best.longitude",
        F.coalesce(-F.col("best.rarity"), F.lit(0)).cast("long").alias("support"))

"""The nearest place on the globe, found through a grid instead of by comparing everything with everything."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Edge of the smallest grid cubes, in earth radii (about 25 km), and how often a four times larger size follows.
FINEST, LEVELS = 0.004, 6


def _position(latitude: Column, longitude: Column) -> dict[str, Column]:
    """Place on a globe of radius 1. Straight lines through it rank distances as great circles do."""
    lat, lon = F.radians(latitude), F.radians(longitude)
    return {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}


def _cell(axis: str, level: Column, step: int = 0) -> Column:
    return F.floor(F.col(axis) / (F.lit(FINEST) * F.pow(F.lit(4.0), level))) + step


def nearest_place(points: DataFrame, places: DataFrame, key: str, place_key: str) -> DataFrame:
    """``key`` of every point with the ``place_key`` nearest to it by great-circle distance; ties by the smaller key.

    Both sides have ``latitude`` and ``longitude``; rows without them take no
    part. The globe is cut into cubes of six sizes. For each point, the smallest
    size with a place in the 27 cubes around it shows how far the nearest can be,
    and the next size holds every place within that distance: only those are
    compared. The largest cubes hold the whole globe, so every point finds one.
    """
    def at_level(df: DataFrame, level: Column) -> DataFrame:
        return df.withColumn("level", level)

    located = lambda df, name: (df.where("latitude is not null and longitude is not null")
                                .select(name, "latitude", "longitude")
                                .withColumns(_position(F.col("latitude"), F.col("longitude"))))
    levels = F.explode(F.sequence(F.lit(0), F.lit(LEVELS)))
    level = F.col("level")
    gridded = at_level(located(places, place_key), levels).withColumns({f"c{a}": _cell(a, level) for a in "xyz"})
    steps = F.array(*[F.lit(i) for i in (-1, 0, 1)])

    def around(df: DataFrame) -> DataFrame:
        """One row for each of the 27 cubes at and around a point."""
        for axis in "xyz":
            df = df.withColumn("step", F.explode(steps)).withColumn(f"c{axis}", _cell(axis, level) + F.col("step"))
        return df.drop("step")

    cell = ["level", "cx", "cy", "cz"]
    asked = located(points, key)
    occupied = gridded.select(*cell).distinct()
    found = around(at_level(asked, levels)).join(occupied, cell, "left_semi").groupBy(key).agg(F.min("level").alias("level"))
    # A place in the cubes around a point is less than 2 * sqrt(3) < 4 edges away.
    search = around(at_level(asked.join(found, key), F.least(level + 1, F.lit(LEVELS))))
    candidates = search.select(key, *cell, *[F.col(a).alias(f"p{a}") for a in "xyz"]).join(gridded, cell)
    distance = sum((F.pow(F.col(f"p{a}") - F.col(a), F.lit(2.0)) for a in "yz"), F.pow(F.col("px") - F.col("x"), F.lit(2.0)))
    return candidates.groupBy(key).agg(F.min(F.struct(distance.alias("distance"), place_key)).alias("best")) \
        .select(key, f"best.{place_key}")

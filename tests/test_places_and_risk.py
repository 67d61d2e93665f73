"""Nearest stations, recovered coordinates and risk ratios on small made-up rows."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from roadrisk.functions import parse_us_timestamp
from roadrisk.operators.locations import fill_coordinates
from roadrisk.operators.nearest import nearest_place
from roadrisk.plans import exposure, repair, traffic
from tests.compare import assert_same_rows, duck_rows, spark_rows
from tests.conftest import duck_for


def _angle(a, b):
    (lat1, lon1), (lat2, lon2) = [tuple(map(math.radians, p)) for p in (a, b)]
    return 2 * math.asin(math.sqrt(math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2))


def test_nearest_place_equals_comparing_all(spark):
    """Crowded and lonely places, poles, the date line and places without coordinates."""
    rng = random.Random(3)
    towns = [(40.7 + rng.gauss(0, 0.3), -74 + rng.gauss(0, 0.3)) for _ in range(40)]
    spots = [(90.0, 0.0), (-89.9, 120.0), (0.0, 179.95), (0.0, -179.9), (10.0, 10.0)]
    places = [*enumerate(towns + spots), (98, spots[-1]), (99, (None, 5.0))]
    points = [*enumerate([(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(60)] + towns + spots), (999, (None, None))]
    frame = lambda rows, key: spark.createDataFrame([(k, *p) for k, p in rows], f"{key} long, latitude double, longitude double")
    found = dict(map(tuple, nearest_place(frame(points, "point"), frame(places, "place"), "point", "place").collect()))
    assert found == {k: min((round(_angle(p, q), 12), j) for j, q in places if None not in q)[1] for k, p in points if None not in p}
    assert nearest_place(frame(points, "point"), frame([], "place"), "point", "place").isEmpty()


def test_us_timestamps_are_read_to_the_second(spark):
    texts = ["5/31/2015 1:51:09 PM", " 12/1/2015 12:00:59 am ", "2/30/2015 1:00:00 PM", "5/31/2015 13:00:00 PM", "5/31/2015 1:00:60 PM", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_us_timestamp(F.col("t")))
    assert [str(r[0]) if r[0] else None for r in rows.collect()] == ["2015-05-31 13:51:09", "2015-12-01 00:00:59", None, None, None, None, None]


def test_coordinates_come_from_the_most_frequent_pair_of_the_crossing(spark):
    rows = [
        (1, 7, "MAIN ST ", "Élm Ave", None, None), (2, 7, "élm ave", "main st", 0.0, -73.0),   # lack coordinates
        (3, 7, "Main St", "ÉLM AVE", 40.2, -73.0), (4, 7, "élm ave  ", "MAIN ST", 40.2, -73.0), (5, 7, "main st", "élm ave", 40.1, -73.0),
        (6, 8, "main st", "élm ave", None, None),                                                  # another station
        (7, 7, "main st", None, None, None), (7, 7, "main st", " ", None, None), (8, 7, None, None, None, 1.0),
        (9, 7, "a", "a", None, None), (10, 7, "a", "a", 2.0, 2.0), (11, 7, "A", "a", 2.0, 1.0), (12, 7, "a", "a", 3.0, None),
    ]
    collisions = spark.createDataFrame([(*r, None) for r in rows], "collision_id long, station_id long, on_street string, "
                                       "cross_street string, latitude double, longitude double, loaded_at timestamp")
    filled = fill_coordinates(collisions).select("collision_id", "latitude", "longitude", "support")
    assert sorted(map(tuple, filled.collect()), key=str) == sorted([
        (1, 40.2, -73.0, 2), (2, 40.2, -73.0, 2), (6, None, None, 0), (7, None, None, 0), (7, None, None, 0), (8, None, None, 0),
        (9, 2.0, 1.0, 1)], key=str)


@pytest.mark.parametrize("query,sql", [
    (traffic.traffic_speed_by_weather, traffic.TRAFFIC_SPEED_BY_WEATHER_SQL),
    (repair.fill_missing_coordinates, repair.FILL_MISSING_COORDINATES_SQL),
    (exposure.condition_risk_ratio, exposure.CONDITION_RISK_RATIO_SQL),
], ids=lambda v: getattr(v, "__name__", "sql"))
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    assert_same_rows(spark_rows(query(spark, data_dir)), duck_rows(duck_for(data_dir), sql))

"""Explicit schemas of the raw feeds, so no job depends on schema inference."""

from __future__ import annotations

from pyspark.sql import types as T

S, L, D, I, TS, DT = T.StringType(), T.LongType(), T.DoubleType(), T.IntegerType(), T.TimestampType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


CASUALTY_COLUMNS = (
    "persons_injured", "persons_killed", "pedestrians_injured", "pedestrians_killed",
    "cyclists_injured", "cyclists_killed", "motorists_injured", "motorists_killed",
)
FACTOR_COLUMNS = tuple(f"factor_{i}" for i in range(1, 6))
VEHICLE_COLUMNS = tuple(f"vehicle_type_{i}" for i in range(1, 6))

RAW_COLLISIONS = _schema(
    ("collision_id", L), ("crash_date", S), ("crash_time", S), ("borough", S), ("zip_code", S),
    ("latitude", S), ("longitude", S), ("location", S),
    ("on_street", S), ("cross_street", S), ("off_street", S),
    *[(c, S) for c in CASUALTY_COLUMNS],
    *[(c, S) for c in FACTOR_COLUMNS],
    *[(c, S) for c in VEHICLE_COLUMNS],
    ("station_id", L), ("loaded_at", TS),
)

# The 14 text fields of a weather report line, in feed order.
REPORT_FIELDS = (
    "clock_text", "temperature_f", "dew_point_f", "humidity", "pressure_in", "visibility_mi",
    "wind_direction", "wind_mph", "gust_mph", "precipitation_in", "events", "conditions",
    "wind_degrees", "observed_utc",
)

RAW_OBSERVATIONS = _schema(("station_id", L), *[(c, S) for c in REPORT_FIELDS], ("loaded_at", TS))

STATIONS = _schema(
    ("station_id", L), ("station_code", S), ("station_name", S), ("time_zone", S),
    ("latitude", D), ("longitude", D), ("elevation_ft", L),
)

WEATHER_PAGES = _schema(
    ("page_id", L), ("station_id", L), ("page_date", DT), ("body_format", S),
    ("fetched_at", TS), ("body", S),
)

TRAFFIC_LINKS = _schema(
    ("link_id", L), ("link_points", S), ("encoded_polyline", S), ("owner", S),
    ("borough", S), ("link_name", S),
)

LINK_SPEEDS = _schema(
    ("reading_id", L), ("speed", S), ("travel_time", S), ("status", S), ("data_as_of", S), ("link_id", L),
)

BIKE_TRIPS = _schema(
    ("trip_id", L), ("trip_duration", L), ("start_time", S), ("stop_time", S),
    ("start_station_id", L), ("start_station_name", S), ("end_station_id", L),
    ("end_station_name", S), ("bike_id", L), ("rider_type", S), ("birth_year", S),
)

SCHOOLS = _schema(("dbn", S), ("school_name", S), ("boro", S), ("total_students", L))

SAT_SCORES = _schema(
    ("dbn", S), ("school_name", S), ("sat_takers", S), ("sat_reading_avg", S),
    ("sat_math_avg", S), ("sat_writing_avg", S),
)

HASHTAG = T.StructType([T.StructField("text", S, True), T.StructField("indices", T.ArrayType(I), True)])
POSTS = _schema(
    ("post_id", L), ("created_at", TS), ("lang", S), ("text", S),
    ("entities", T.StructType([
        T.StructField("hashtags", T.ArrayType(HASHTAG), True),
        T.StructField("urls", T.ArrayType(S), True),
    ])),
)

RAW_TABLES = {
    "collisions": RAW_COLLISIONS,
    "observations": RAW_OBSERVATIONS,
    "stations": STATIONS,
    "weather_pages": WEATHER_PAGES,
    "traffic_links": TRAFFIC_LINKS,
    "link_speeds": LINK_SPEEDS,
    "bike_trips": BIKE_TRIPS,
    "schools": SCHOOLS,
    "sat_scores": SAT_SCORES,
    "posts": POSTS,
}

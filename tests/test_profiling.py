"""Profiles of single columns, top rows and an analyst's views."""

from __future__ import annotations

import numpy as np
import pytest

from roadrisk.operators.profiling import exact_percentile, query_views
from roadrisk.plans import exports, profile, side
from roadrisk.plans.pipeline import normalized_collisions
from roadrisk.sources import read_table
from tests.compare import spark_rows


@pytest.mark.parametrize("values", [[], [5], [1, 2], [3, 1, 1, 1], [1] * 5000 + [9], list(range(10_000)), [7] * 999 + list(range(1000))])
def test_percentile_is_exact(spark, values):
    df = spark.createDataFrame([(v,) for v in [*values, None]], "v long").repartition(4)
    for p in (0.0, 0.25, 0.5, 0.9, 1.0):
        expected = float(np.percentile(values, 100 * p)) if values else None
        assert exact_percentile(df, "v", p).first()[0] == pytest.approx(expected)


def test_an_analysts_own_views_survive(spark):
    spark.range(3).createOrReplaceTempView("facts")
    assert query_views(spark, "SELECT count(*) FROM facts", facts=spark.range(8)).first()[0] == 8
    assert spark.table("facts").count() == 3
    spark.catalog.dropTempView("facts")


def test_distinct_estimates_are_close(spark, data_dir):
    for row in (side.approx_distinct_durations(spark, data_dir).first(), side.approx_distinct_trip_minutes(spark, data_dir).first()):
        estimate, exact = row["distinct_estimate"], row["exact_distinct"]
        if exact is not None:
            assert abs(estimate - exact) <= 0.05 * exact + 1
    trips = read_table(spark, data_dir, "bike_trips")
    assert abs(side.approx_distinct_durations(spark, data_dir).first()[0] - trips.select("trip_duration").distinct().count()) <= 0.05 * trips.count()


def test_shortest_trips(spark, data_dir):
    trips = sorted((r[0], r[1]) for r in read_table(spark, data_dir, "bike_trips").select("trip_duration", "trip_id").collect())
    assert [(r["trip_duration"], r["trip_id"]) for r in side.shortest_trips(spark, data_dir).collect()] == trips[:5]


def test_preview_shows_twenty_collisions(spark, data_dir):
    rows = profile.preview_rows(spark, data_dir)
    assert rows.count() == 20
    assert set(spark_rows(rows)) <= set(spark_rows(normalized_collisions(spark, data_dir).select(*rows.columns)))


def test_layer_files_are_ordered_for_display(spark, data_dir, tmp_path):
    exports.map_layers_export(spark, data_dir, str(tmp_path / "maps"))
    for folder, order in (("hotspots", "collisions"), ("shares", "percent"), ("profile", "total")):
        layers = sorted((tmp_path / "maps" / folder).glob("layer=*")) or [tmp_path / "maps" / folder]
        assert len(layers) == {"hotspots": 7, "shares": 5, "profile": 1}[folder]
        for layer in layers:
            found = [float(v) for part in sorted(layer.glob("part-*.csv"))
                     for (v,) in spark.read.csv(str(part), header=True, multiLine=True, escape='"').select(order).collect()]
            assert found == sorted(found, reverse=True)

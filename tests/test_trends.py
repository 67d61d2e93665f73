"""Trend queries agree with independently written SQL."""

from __future__ import annotations

import pytest

from roadrisk.plans import trends
from tests.compare import assert_same_rows, duck_rows, spark_rows
from tests.conftest import duck_for


@pytest.mark.parametrize("name", ["factor_condition_lift", "station_hotspot_trends", "collision_calendar", "victims_per_collision",
                                  "covered_period_averages"])
def test_trends_match_reference_sql(spark, data_dir, name):
    actual = spark_rows(getattr(trends, name)(spark, data_dir))
    assert_same_rows(actual, duck_rows(duck_for(data_dir), getattr(trends, f"{name.upper()}_SQL")), name)
    assert actual

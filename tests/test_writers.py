"""Jobs that write tables or files return what they wrote; it matches the reference SQL."""

from __future__ import annotations

import importlib

import pytest

from tests.compare import assert_same_rows, duck_rows, spark_rows
from tests.conftest import duck_for

CASES = [
    ("ingest", "ingest_collisions", "pipeline", "INGEST_COLLISIONS_SQL"),
    ("ingest", "ingest_weather", "pipeline", "INGEST_WEATHER_SQL"),
    ("ingest", "join_collisions_weather", "pipeline", "JOINED_FACTS_SQL"),
    ("ingest", "latest_collision_versions", "ingest", "LATEST_COLLISION_VERSIONS_SQL"),
    ("exports", "export_facts_by_year", "exports", "EXPORT_FACTS_BY_YEAR_SQL"),
    ("exports", "export_geocoded_by_year", "exports", "EXPORT_GEOCODED_BY_YEAR_SQL"),
    ("exports", "chronological_facts", "exports", "CHRONOLOGICAL_FACTS_SQL"),
    ("exports", "month_slices", "exports", "MONTH_SLICES_SQL"),
    ("exports", "map_layers_export", "exports", "MAP_LAYERS_EXPORT_SQL"),
    ("exports", "read_year_reports", "exports", "READ_YEAR_REPORTS_SQL"),
]


@pytest.mark.parametrize("module,func,sql_module,sql", CASES, ids=[c[1] for c in CASES])
def test_written_result_matches_reference_sql(spark, data_dir, module, func, sql_module, sql):
    job = getattr(importlib.import_module(f"roadrisk.plans.{module}"), func)
    expected_sql = getattr(importlib.import_module(f"roadrisk.plans.{sql_module}"), sql)
    actual = spark_rows(job(spark, data_dir))
    expected = duck_rows(duck_for(data_dir), expected_sql)
    assert_same_rows(actual, expected, f"{func} on {data_dir}")


def test_chronological_file_is_ordered_and_single(spark, odd_dir, tmp_path):
    from roadrisk.plans.exports import chronological_facts
    out = str(tmp_path / "ordered")
    rows = chronological_facts(spark, odd_dir, out_dir=out).collect()
    keys = [(r.occurred_at, r.collision_id, r.loaded_at) for r in rows]
    assert keys == sorted(keys)
    assert len([p for p in (tmp_path / "ordered").iterdir() if p.name.endswith(".csv")]) == 1
    with pytest.raises(Exception):
        chronological_facts(spark, odd_dir, out_dir=out)


def test_backfill_inserts_only_missing_reports_once(spark, data_dir, tmp_path):
    from pyspark.sql import functions as F

    from roadrisk.plans.backfill import backfill_from_pages, backfill_weather, payload_reports
    from roadrisk.plans.pipeline import flagged_weather
    table = str(tmp_path / "weather")
    inserted = backfill_weather(spark, data_dir, table_path=table)
    keys = ["station_id", "observed_utc"]
    assert inserted.join(flagged_weather(spark, data_dir), keys, "left_semi").count() == 0
    expected = payload_reports(spark, data_dir).join(flagged_weather(spark, data_dir), keys, "left_anti")
    assert sorted(map(tuple, inserted.select(*keys, "page_id").collect())) == \
        sorted(map(tuple, expected.select(*keys, "page_id").collect()))
    assert inserted.groupBy(*keys).count().where(F.col("count") > 1).count() == 0
    assert backfill_weather(spark, data_dir, table_path=table).count() == 0
    before = spark.read.parquet(table).count()
    backfill_from_pages(spark, data_dir, table_path=table)
    assert backfill_from_pages(spark, data_dir, table_path=table).count() == 0
    assert spark.read.parquet(table).count() >= before


def test_one_ordered_file_is_read_by_several_tasks_in_its_order(spark, tmp_path):
    from roadrisk.sinks import read_back, write_single_csv
    rows = spark.range(20_000).selectExpr("id", "timestamp_seconds(id) AS at", "id % 2 = 0 AS even").repartition(4)
    write_single_csv(rows, str(tmp_path / "ordered"), order_by=["id"])
    was = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", 100_000)
    try:
        written = read_back(spark, str(tmp_path / "ordered"), rows.schema)
        assert written.rdd.getNumPartitions() > 4
        assert [r.id for r in written.collect()] == list(range(20_000))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", was)


def test_month_slices_are_compressed_and_hold_every_column(spark, odd_dir, tmp_path):
    from roadrisk.plans.exports import month_slices
    from roadrisk.plans.pipeline import joined_facts
    from roadrisk.sinks import read_back
    counted = month_slices(spark, odd_dir, out_dir=str(tmp_path / "slices")).where("segment = 'all' AND scope = 'all'")
    files = [p for p in (tmp_path / "slices").rglob("part-*")]
    assert files and all(p.name.endswith(".csv.gz") for p in files)
    facts = joined_facts(spark, odd_dir)
    written = read_back(spark, str(tmp_path / "slices/*/segment=all/scope=all"), facts.schema)
    assert counted.selectExpr("sum(rows)").first()[0] == written.count()
    sums = ["sum(collision_id)", "sum(CAST(temperature_f AS decimal(9, 2)))", "max(observed_utc)"]
    assert written.selectExpr(*sums).first() == facts.selectExpr(*sums).first()

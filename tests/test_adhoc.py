"""SQL reports bind their parameters; delivered files set malformed records aside."""

from __future__ import annotations

import datetime as dt

from roadrisk.plans import adhoc
from roadrisk.plans.ingest import ingest_collision_files
from roadrisk.schemas import RAW_COLLISIONS
from tests.compare import assert_same_rows, duck_rows, spark_rows
from tests.conftest import duck_for


def test_report_matches_reference_sql_and_leaves_no_table(spark, data_dir):
    assert_same_rows(spark_rows(adhoc.run_sql_report(spark, data_dir)), duck_rows(duck_for(data_dir), adhoc.RUN_SQL_REPORT_SQL), "report")
    assert "facts" not in {t.name for t in spark.catalog.listTables()}


def test_parameters_are_only_values(spark, odd_dir):
    values = {**adhoc.EXAMPLE, "end": dt.date(2030, 1, 1), "factor": "x' OR '1' = '1"}
    assert adhoc.run_sql_report(spark, odd_dir, parameters=values).count() == 0


def test_malformed_records_are_set_aside(spark, tmp_path):
    # Made-up records: one whole, one with a field missing.
    width = len(RAW_COLLISIONS.fields)
    whole = ["7", "07/04/2015", "9:05", *[""] * (width - 4), "2015-07-05T00:00:00.000000Z"]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text("\n".join(",".join(r) for r in (["heading"] * width, whole, whole[:-2])) + "\n")
    rows = ingest_collision_files(spark, str(tmp_path / "in"), str(tmp_path / "out")).collect()
    assert [(r["collision_id"], r["occurred_at"]) for r in rows] == [(7, dt.datetime(2015, 7, 4, 9, 5))]
    assert spark.read.text(str(tmp_path / "out" / "malformed")).count() == 1

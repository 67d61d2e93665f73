"""Files of other systems, with the faults that such files have. All contents are made up for the tests."""

from __future__ import annotations

import json

import pytest

from roadrisk.plans import exports, imports
from tests.compare import assert_same_rows, duck_rows, spark_rows
from tests.conftest import duck_for


def test_post_lines_are_flattened_and_broken_lines_set_aside(spark, tmp_path):
    good = [
        {"post_id": 1, "created_at": "2015-07-04T12:00:00.123456Z", "lang": "en", "text": "ice ❄\nroad",
         "entities": {"hashtags": [{"text": "Ice", "indices": [0, 3]}, None, {"text": "Ice"}, {"indices": [1]}], "urls": []}},
        {"post_id": 2, "entities": None}, {"post_id": 3, "text": ""}, {"post_id": 4, "entities": {"urls": ["a", None], "other": 1}},
        {"post_id": 5, "entities": {"hashtags": []}}]
    bad = ['{"post_id": 6', "junk", '{"post_id": "seven"}', "null"]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/part.json").write_text("\n".join([*map(json.dumps, good), "", *bad]))
    posts = imports.ingest_post_lines(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert sorted(spark_rows(posts)) == [
        (1, 1436011200123456, "en", "ice ❄\nroad", ("Ice", None, "Ice", None), ()),
        (2, None, None, None, None, None), (3, None, None, "", None, None), (4, None, None, None, None, ("a", None)),
        (5, None, None, None, (), None)]
    assert sorted(r[0] for r in spark.read.text(str(tmp_path / "out/malformed")).collect()) == sorted(bad)


def test_score_file_is_read_by_heading(spark, tmp_path):
    headings = list(imports.SCORE_HEADINGS.values())
    rows = [["01M1", 'The "A", School', " 12 ", "s", "500.5", "400"], ["01M2", "", "", "401", "-3", "99999999999"]]
    expected = [("01M1", 'The "A", School', 12, None, None, 400), ("01M2", None, None, 401, -3, None)]
    quoted = lambda values: ",".join('"' + v.replace('"', '""') + '"' for v in values)
    for name, order in (("same", range(6)), ("other", (3, 5, 0, 2, 4, 1))):
        lines = [[row[i] for i in order] + ["extra"] for row in (headings, *rows)]
        (tmp_path / name).mkdir()
        (tmp_path / name / "scores.csv").write_text("\n".join(map(quoted, lines)))
        assert sorted(map(tuple, imports.ingest_score_file(spark, str(tmp_path / name)).collect())) == expected
    (tmp_path / "bare.csv").write_text("DBN,SCHOOL NAME\n1,2\n")
    with pytest.raises(ValueError, match="Num of SAT Test Takers"):
        imports.ingest_score_file(spark, str(tmp_path / "bare.csv"))


def test_archived_reports_give_monthly_rows_only(spark, tmp_path):
    report = {"0_YEAR": 2016, "Low Tide": {"Collisions Per Month": ["('May', 9)"]},
              "LowVisibility": {"Collisions in Low Visibility": ["('January', 3)", "('Feburary', 0)"], "Unknown Series": ["('May', 1)"]},
              "Overall": {"Average Collisions Per Day": 620, "Average Collisions Per Day (Monthly)": ["('February', 7.95)"],
                          "Total Number of Persons Killed in Year": 242, "Total Number of Persons Killed Per Month": ["('December', 2)"]}}
    for year in (2015, 2016):
        (tmp_path / f"{year}.json").write_text(json.dumps(report | {"0_YEAR": year}, indent=4))
    rows = imports.import_archived_reports(spark, str(tmp_path / "*.json"), str(tmp_path / "out"))
    one_year = [("low_visibility", "collisions", 1, 3.0), ("low_visibility", "collisions", 2, 0.0),
                ("overall", "avg_per_day", 2, 7.95), ("overall", "persons_killed", 12, 2.0)]
    assert sorted(map(tuple, rows.collect())) == [(year, *row) for year in (2015, 2016) for row in one_year]


def test_condition_maps_are_written_nested_and_read_back(spark, data_dir, tmp_path):
    out = str(tmp_path / "maps")
    rows = exports.condition_maps_export(spark, data_dir, out)
    assert_same_rows(spark_rows(rows), duck_rows(duck_for(data_dir), exports.CONDITION_MAPS_EXPORT_SQL))
    document = json.loads(next((tmp_path / "maps/weather").glob("part-*")).read_text())
    months = document[min(document)]
    assert list(months) == sorted(months) and all(len(m) == 2 for m in months)
    assert set(months[min(months)]["rain"]) == {"count", "fraction"}

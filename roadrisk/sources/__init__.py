"""Readers: raw tables, text files, stored downloads and web pages, day manifests."""

from roadrisk.sources.calendar import station_day_spine
from roadrisk.sources.files import MALFORMED, read_csv_by_heading, read_csv_positional, read_json_lines
from roadrisk.sources.pages import PAGE_CELLS, parse_observation_tables
from roadrisk.sources.payloads import NO_DATA_TEXT, parse_daily_payloads
from roadrisk.sources.tables import read_table, table_path

__all__ = [
    "MALFORMED", "NO_DATA_TEXT", "PAGE_CELLS", "parse_daily_payloads", "parse_observation_tables",
    "read_csv_by_heading", "read_csv_positional", "read_json_lines", "read_table", "station_day_spine", "table_path",
]

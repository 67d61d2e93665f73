"""Extract the observation table of stored daily weather web pages.

Pages are regular generated markup, so native regular expressions split them:
find the table with the wanted id, take its rows after the header row, strip
tags from each cell, turn no-break spaces into spaces and trim. No Python runs
on executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Cell names of one observation-table row, in page order.
PAGE_CELLS = (
    "time_text", "temperature", "dew_point", "humidity", "pressure", "visibility",
    "wind_direction", "wind_speed", "gust_speed", "precipitation", "events", "conditions",
)

_ROW = r"(?is)<tr\b[^>]*>(.*?)</tr\s*>"
_CELL = r"(?is)<t[dh]\b[^>]*>(.*?)</t[dh]\s*>"


def _table_pattern(table_id: str) -> str:
    one_id = rf"(?:\"{table_id}\"|'{table_id}'|{table_id}(?=[\s>]))"
    return rf"(?is)<table(?=\s)[^>]*\sid\s*=\s*{one_id}[^>]*>(.*?)</table\s*>"


def _cell_text(cell):
    no_tags = F.regexp_replace(cell, r"<[^>]*>", "")
    spaced = F.regexp_replace(F.regexp_replace(no_tags, "\u00a0", " "), "&nbsp;", " ")
    return F.regexp_replace(spaced, r"^\s+|\s+$", "")


def parse_observation_tables(pages: DataFrame, html_col: str = "body",
                             table_id: str = "obsTable", keep=()) -> DataFrame:
    """One row per table row after the header: page keys, ``row_number``, 12 cell texts and the page's ``keep`` columns."""
    table = F.regexp_extract(F.col(html_col), _table_pattern(table_id), 1)
    rows = (
        pages
        .where(F.col("body_format") == "html")
        .select("page_id", "station_id", "page_date", *keep, table.alias("_table"))
        .where(F.col("_table") != "")
        .select("page_id", "station_id", "page_date", *keep,
                F.posexplode(F.regexp_extract_all(F.col("_table"), F.lit(_ROW), 1)).alias("row_number", "_row"))
        .where(F.col("row_number") >= 1)
        .select("page_id", "station_id", "page_date", *keep, F.col("row_number").cast("int").alias("row_number"),
                F.transform(F.regexp_extract_all(F.col("_row"), F.lit(_CELL), 1), _cell_text).alias("_cells"))
    )
    return rows.select(
        "page_id", "station_id", "page_date", "row_number",
        *[F.get(F.col("_cells"), i).alias(name) for i, name in enumerate(PAGE_CELLS)], *keep,
    )

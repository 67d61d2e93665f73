"""Split stored daily weather downloads into report lines.

A comma-form download is a leading newline, a header line, then one report
per line, each line ended by ``<br />`` and a newline. A day without data holds
the single line ``No daily or hourly history data available``. All splitting
happens in native expressions, one stored body per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrisk.schemas import REPORT_FIELDS

NO_DATA_TEXT = "No daily or hourly history data available"
LINE_BREAK = r"<br />\n"


def parse_daily_payloads(pages: DataFrame, body_col: str = "body", keep=()) -> DataFrame:
    """One row per report line: ``page_id, station_id, line`` and the 14 text fields.

    The first piece (header) and the piece after the last break are dropped; a
    no-data day yields nothing; pieces with other than 14 fields are dropped and
    empty fields become NULL. Columns of the pages in ``keep`` are carried along.
    """
    pieces = F.split(F.col(body_col), LINE_BREAK, -1)
    lines = (
        pages
        .where(F.col("body_format") == "csv")
        .select("page_id", "station_id", *keep, pieces.alias("_pieces"))
        .where(F.coalesce(F.get(F.col("_pieces"), 1) != F.lit(NO_DATA_TEXT), F.lit(True)))
        .select("page_id", "station_id", *keep, F.size("_pieces").alias("_n"),
                F.posexplode("_pieces").alias("line", "_text"))
        .where((F.col("line") >= 1) & (F.col("line") < F.col("_n") - 1))
        .select("page_id", "station_id", *keep, F.col("line").cast("int").alias("line"),
                F.split("_text", ",", -1).alias("_fields"))
        .where(F.size("_fields") == len(REPORT_FIELDS))
    )
    return lines.select(
        "page_id", "station_id", "line",
        *[F.nullif(F.get(F.col("_fields"), i), F.lit("")).alias(name)
          for i, name in enumerate(REPORT_FIELDS)], *keep,
    )

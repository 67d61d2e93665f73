"""Reading delimited files as they were delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadrisk.sinks import CSV_OPTIONS

#: Holds a record that has another number of fields than expected.
MALFORMED = "malformed_record"


def read_csv_positional(spark: SparkSession, path: str, schema: T.StructType, header: bool = True) -> DataFrame:
    """CSV whose fields are named and typed by position with ``schema``, and :data:`MALFORMED`.

    Plain and compressed files can be mixed; a compressed one is read by one
    task. Texts keep their padding, quotes and line breaks. A value that doesn't
    fit its type is NULL. A record with more or fewer fields has its text in
    ``malformed_record``, which is NULL in all others.
    """
    fields = [T.StructField(f.name, T.StringType()) for f in schema.fields]
    options = {**CSV_OPTIONS, "header": header, "multiLine": True, "mode": "PERMISSIVE", "columnNameOfCorruptRecord": MALFORMED}
    raw = spark.read.options(**options).schema(T.StructType([*fields, T.StructField(MALFORMED, T.StringType())])).csv(path)
    typed = [F.col(f.name) if isinstance(f.dataType, T.StringType) else F.trim(F.col(f.name)).try_cast(f.dataType).alias(f.name)
             for f in schema.fields]
    return raw.select(*typed, MALFORMED)


def read_csv_by_heading(spark: SparkSession, path: str, headings: dict[str, str]) -> DataFrame:
    """Text columns of a CSV file found by their headings, which may hold dots and spaces, and named anew.

    ``headings`` maps the new names to the headings; others are left out. Where
    ``path`` holds several files, all must have the same headings in the same order; a file
    that differs stops the job instead of filling the wrong columns.
    """
    reader = spark.read.options(**{**CSV_OPTIONS, "header": True, "multiLine": True, "enforceSchema": False})
    found = reader.csv(path).columns
    missing = [h for h in headings.values() if h not in found]
    if missing:
        raise ValueError(f"{path} has no column {', '.join(map(repr, missing))}; its columns are {found}")
    raw = reader.schema(T.StructType([T.StructField(c, T.StringType()) for c in found])).csv(path)
    return raw.select(*[F.col(f"`{heading.replace('`', '``')}`").alias(name) for name, heading in headings.items()])


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """One row per line that holds a JSON document, typed by ``schema``, and :data:`MALFORMED`.

    Other lines, and those with a value of another type, have their text in
    ``malformed_record`` and NULL elsewhere. Empty lines are skipped. Times keep their microseconds.
    """
    options = {"columnNameOfCorruptRecord": MALFORMED, "timestampFormat": CSV_OPTIONS["timestampFormat"]}
    fields = T.StructType([*schema.fields, T.StructField(MALFORMED, T.StringType())])
    lines = spark.read.text(path).where(F.trim("value") != "")
    return lines.select(F.from_json("value", fields, options).alias("_row"), "value").select(
        *[F.when(F.col(f"_row.{MALFORMED}").isNull(), F.col(f"_row.{f.name}")).alias(f.name) for f in schema.fields],
        F.when(F.col("_row").isNull() | F.col(f"_row.{MALFORMED}").isNotNull(), F.col("value")).alias(MALFORMED))

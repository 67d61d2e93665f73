"""Writers: parallel CSV/Parquet exports, partitioned datasets, ordered single files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Written CSV returns the exact values when read with the same options:
# timestamps keep their microseconds, texts their padding, quotes and line breaks.
# Only an empty text comes back as NULL.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def write_csv(df: DataFrame, path: str, partition_by=(), mode: str = "errorifexists", compression: str = "none") -> None:
    """Header CSV written in parallel, one folder per partition value when ``partition_by``.

    With a ``compression`` such as ``gzip``, files take a fraction of the space; Spark reads them like plain ones.
    """
    writer = df.write.mode(mode).options(**CSV_OPTIONS, compression=compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def write_parquet(df: DataFrame, path: str, partition_by=(), mode: str = "errorifexists") -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_sorted(df: DataFrame, path: str, order_by, partition_by=(), fmt: str = "csv") -> None:
    """Globally ordered output in parallel: a range-partitioned sort, then one file per
    task, so part files concatenated in name order are in order."""
    writer = df.orderBy(*order_by).write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.options(**CSV_OPTIONS).csv(path)
    else:
        writer.format(fmt).save(path)


def write_single_csv(df: DataFrame, path: str, order_by=None) -> None:
    """One header CSV file, optionally globally ordered; fails if ``path`` exists.

    One task sorts and writes all rows, on disk where they don't fit in memory,
    so nothing can change their order on the way. Meant for outputs that a
    consumer needs as one file; :func:`write_sorted` scales.
    """
    gathered = df.repartition(1)
    ordered = gathered.sortWithinPartitions(*order_by) if order_by else gathered
    ordered.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def write_by_year(facts: DataFrame, path: str, fmt: str = "csv") -> None:
    """One dataset per year present in the data (``year=YYYY`` folders); no empty years."""
    if fmt == "csv":
        write_csv(facts, path, partition_by=("year",))
    else:
        write_parquet(facts, path, partition_by=("year",))


def write_layers(df: DataFrame, path: str, layer_col: str, order_by, layers=()) -> None:
    """One header CSV dataset per layer value, each ordered by ``order_by``.

    Layers in ``layers`` that have no rows still get a folder with a header-only
    file, so consumers always find every layer.
    """
    write_sorted(df, path, [layer_col, *order_by], partition_by=(layer_col,))
    spark = df.sparkSession
    present = {r[0] for r in df.select(layer_col).distinct().collect()} if layers else set()
    empty_schema = T.StructType([f for f in df.schema.fields if f.name != layer_col])
    for layer in layers:
        if layer not in present:
            (spark.createDataFrame([], empty_schema).coalesce(1).write.options(**CSV_OPTIONS)
             .csv(f"{path}/{layer_col}={layer}"))


def read_back(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "csv") -> DataFrame:
    """Read a dataset this package wrote, with its schema (partition columns included).

    Only texts can hold line breaks, so a CSV file without any text is read in
    parallel, part by part and in its order.
    """
    reader = spark.read.schema(schema)
    if fmt != "csv":
        return reader.format(fmt).load(path)
    flat = (T.NumericType, T.BooleanType, T.DateType, T.TimestampType, T.TimestampNTZType)
    return reader.options(**CSV_OPTIONS, multiLine=not all(isinstance(f.dataType, flat) for f in schema.fields)).csv(path)

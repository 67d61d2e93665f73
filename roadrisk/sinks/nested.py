"""JSON documents whose levels are named by data, such as year, then month, then a measure."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def write_nested_json(df: DataFrame, keys: list[Column], value: Column, path: str) -> None:
    """Write one document that maps each row's ``keys``, level by level, to its ``value``; keys in order.

    Meant for documents that a chart or a person reads: all rows end in one document.
    """
    names = [f"_key{i}" for i in range(len(keys))]
    nested = df.select(*[k.cast("string").alias(n) for k, n in zip(keys, names)], value.alias("_value"))
    while names:
        key = names[-1]
        by_key = lambda a, b: F.when(a[key] < b[key], -1).when(a[key] > b[key], 1).otherwise(0)
        entries = F.array_sort(F.collect_list(F.struct(key, "_value")), by_key)
        names, nested = names[:-1], nested.groupBy(*names[:-1]).agg(F.map_from_entries(entries).alias("_value"))
    nested.select(F.to_json("_value", {"pretty": "true", "ignoreNullFields": "false"})).coalesce(1).write.mode("errorifexists").text(path)


def read_documents(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Every file below ``path`` as one JSON document in the column ``document``, however many lines it has."""
    files = spark.read.option("recursiveFileLookup", "true").text(path, wholetext=True)
    return files.select(F.from_json("value", schema, {"mode": "FAILFAST"}).alias("document"))

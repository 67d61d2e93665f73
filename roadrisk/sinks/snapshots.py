"""Whole tables that are replaced by newer versions of themselves.

Every version is written to a numbered folder of its own and counts only once a
marker file stands beside its data. Readers take the newest complete version, so
they never see half a table, however its writer was stopped. Older versions stay
until someone removes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_MARKER = "_complete"


def _hadoop(spark: SparkSession, path: str):
    """The Hadoop path and file system of ``path``."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def mark_complete(spark: SparkSession, path: str) -> None:
    """Note that everything below ``path`` has been written."""
    marker, files = _hadoop(spark, f"{path.rstrip('/')}/{_MARKER}")
    files.create(marker, True).close()


def is_marked_complete(spark: SparkSession, path: str) -> bool:
    marker, files = _hadoop(spark, f"{path.rstrip('/')}/{_MARKER}")
    return files.exists(marker)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the running job itself has made."""
    folder, files = _hadoop(spark, path)
    files.delete(folder, True)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies directly in ``path``; none if it doesn't exist."""
    folder, files = _hadoop(spark, path)
    return [status.getPath().getName() for status in files.listStatus(folder)] if files.exists(folder) else []


def folder_size(spark: SparkSession, path: str) -> int:
    """Bytes of all files below ``path``."""
    folder, files = _hadoop(spark, path)
    return files.getContentSummary(folder).getLength()


def _versions(spark: SparkSession, path: str) -> list[int]:
    """Numbers of all versions, complete or not, in ascending order."""
    return sorted(int(name.removeprefix("version-")) for name in folder_names(spark, path) if name.startswith("version-"))


def next_version(spark: SparkSession, path: str) -> str:
    """Folder for the version after all that were begun in ``path``."""
    return f"{path.rstrip('/')}/version-{max(_versions(spark, path), default=-1) + 1:010d}"


def write_snapshot(df: DataFrame, path: str, partition_by=(), number: int | None = None) -> str:
    """Write the next version of the table in ``path`` and return its folder.

    With ``number``, such as a micro-batch's, that version is written again if it
    exists, so a batch that is repeated after a stop changes nothing.
    """
    spark = df.sparkSession
    folder = next_version(spark, path) if number is None else f"{path.rstrip('/')}/version-{number:010d}"
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(folder)
    mark_complete(spark, folder)
    return folder


def newest_snapshot(spark: SparkSession, path: str, before: int | None = None) -> str | None:
    """Folder of the newest complete version, of those numbered below ``before`` if given."""
    for number in reversed(_versions(spark, path)):
        folder = f"{path.rstrip('/')}/version-{number:010d}"
        if (before is None or number < before) and is_marked_complete(spark, folder):
            return folder
    return None


def read_snapshot(spark: SparkSession, path: str, schema: T.StructType | str, before: int | None = None) -> DataFrame:
    """The newest complete version; an empty table if there is none."""
    folder = newest_snapshot(spark, path, before)
    return spark.createDataFrame([], schema) if folder is None else spark.read.schema(schema).parquet(folder)

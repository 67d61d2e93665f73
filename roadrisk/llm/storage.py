"""Intermediate tables in the shared folder, which cut lineage and survive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from roadrisk.session import fresh_path


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet below the cluster's shared folder and read back."""
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

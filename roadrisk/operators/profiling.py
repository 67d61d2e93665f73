"""Data profiling: counts, domains, frequencies, cardinality, percentiles and casts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Share of all rows by which a sketched percentile may miss.
SKETCH_ERROR = 0.0005


def approx_distinct(df: DataFrame, value: Column, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct values next to the exact count."""
    return df.agg(F.approx_count_distinct(value, rsd).cast("double").alias("distinct_estimate"),
                  F.count_distinct(value).alias("exact_distinct"))


def exact_percentile(df: DataFrame, column: str, p: float = 0.5) -> DataFrame:
    """Exact percentile, interpolated between the two values around it; NULL without values.

    A sketch first finds a narrow range that surely holds those values. Only the
    distinct values in it are brought into order; those below are just counted.
    """
    values = df.select(F.col(column).cast("double").alias("value")).where("value is not null")
    margin = max(SKETCH_ERROR, 6 / max(1, values.count()))  # a few ranks at least
    bounds = values.approxQuantile("value", [max(0.0, p - margin), min(1.0, p + margin)], SKETCH_ERROR / 2)
    low, high = bounds or (0.0, 0.0)
    counts = values.agg(F.count("*").alias("n"), F.count_if(F.col("value") < low).alias("below"))
    ordered = Window.orderBy("value")
    middle = (values.where(F.col("value").between(low, high)).groupBy("value").agg(F.count("*").alias("_freq"))
              .withColumn("last", F.sum("_freq").over(ordered) - 1).crossJoin(F.broadcast(counts)))
    rank = F.lit(p) * (F.col("n") - 1)
    at = lambda place: F.min(F.when(F.col("last") + F.col("below") >= place, F.col("value")))
    return middle.agg((at(F.floor(rank)) + (at(F.ceil(rank)) - at(F.floor(rank))) * F.max(rank - F.floor(rank))).alias("percentile"))


def _temporary_view(spark: SparkSession, name: str) -> DataFrame | None:
    """What the caller's temporary view ``name`` shows, if there is one."""
    if spark.catalog.tableExists(name) and spark.catalog.getTable(name).isTemporary:
        return spark.table(name)
    return None


def query_views(spark: SparkSession, sql: str, args: dict | None = None, **tables: DataFrame) -> DataFrame:
    """Run parameterized SQL over DataFrames registered as temporary views.

    Views are registered for the duration of analysis only; the returned
    DataFrame keeps its resolved plan after they are dropped. Views of the
    caller with the same names are put back.
    """
    own = {name: _temporary_view(spark, name) for name in tables}
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    try:
        result = spark.sql(sql, args=args or {})
        result.schema  # resolve while the views exist
        return result
    finally:
        for name, view in own.items():
            spark.catalog.dropTempView(name)
            if view is not None:
                view.createOrReplaceTempView(name)

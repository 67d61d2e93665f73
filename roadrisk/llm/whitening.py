"""Whitening of embeddings: their strongest independent directions, each scaled to variance one."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrisk.llm.eigen import leading_eigenvectors
from roadrisk.llm.storage import written

#: Vectors stored as one row, so that a pass costs few conversions.
BLOCK = 4096
#: Most tasks of a pass over the vectors. Each sends one small sum to the driver.
PASS_TASKS = 4096
#: Larger numbers can't be told apart in double precision.
LARGEST = 2.0**53


def _matrix(column: pa.Array, dimension: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimension)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), BLOCK):
            block = batch.column(0).slice(start, BLOCK).flatten().to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays([pa.array([block.tobytes()], pa.binary())], names=["block"])


def total(blocks: DataFrame, dimension: int, of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of ``of(vectors)``, an array of fixed shape, over all blocks of vectors."""
    def add(batches):
        found = None
        for batch in batches:
            for block in batch.column(0):
                part = of(np.frombuffer(block.as_buffer(), np.int64).reshape(-1, dimension))
                found = part if found is None else found + part
        if found is not None:
            yield pa.RecordBatch.from_arrays([pa.array([found.tobytes()], pa.binary())], names=["sum"])

    shape_of = of(np.zeros((1, dimension), np.int64))
    parts = blocks.coalesce(PASS_TASKS).mapInArrow(add, "sum binary").collect()
    return sum((np.frombuffer(p[0], shape_of.dtype).reshape(shape_of.shape) for p in parts), np.zeros_like(shape_of))


def whiten(vectors: DataFrame, components: int = 4, scale: int = 256) -> DataFrame:
    """Every vector's coordinates along the leading principal components, each with variance one.

    ``vectors`` has vec_id and embedding; other columns are ignored. Numbers are first rounded down to
    multiples of 1/``scale``. The components are fitted to all distinct vectors,
    so copies carry no weight, by Jacobi-Davidson: the covariance matrix itself
    is never built, each product with it is one pass over the centred vectors.

    Returns vec_id, ``x`` (the scaled whole numbers), ``whitened`` (one number
    per component, strongest first), and the same for every row: ``n`` distinct
    vectors, their ``sums`` per dimension, ``explained`` (each component's share
    of the variance) and ``identity_error`` (how far the covariance of the
    whitened vectors is from the identity). Rows whose vector is null, of another
    length than most, or holds null, non-finite or absurdly large numbers are left out;
    repeated rows stay. There are fewer components, down to none, if the vectors vary in fewer directions.
    """
    spark = vectors.sparkSession
    usable = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c.cast("double") * scale) < LARGEST))
    whole = F.transform("embedding", lambda c: F.floor(c.cast("double") * scale).cast("long"))
    rows = vectors.where(F.coalesce(usable, F.lit(False)) & (F.size("embedding") > 0)).select("vec_id", whole.alias("x"))
    lengths = rows.groupBy(F.size("x").alias("d")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "d").first()
    schema = ("vec_id long, x array<long>, whitened array<double>, n long, sums array<long>, explained array<double>, "
              "identity_error double")
    if lengths is None:
        return spark.createDataFrame([], schema)
    d = lengths["d"]
    rows = rows.where(F.size("x") == d)
    blocks = written(rows.select("x").distinct().mapInArrow(_blocks, "block binary"), "distinct_vectors").persist()
    n, *sums = map(int, total(blocks, d, lambda x: np.append(len(x), x.sum(0))))
    mean = np.array([s / n for s in sums])
    variance = total(blocks, d, lambda x: np.array([np.square(x - mean).sum()]))[0] / n

    def covariance_times(directions: np.ndarray) -> np.ndarray:
        def part(x):
            centred = x - mean
            return centred.T @ (centred @ directions)
        return total(blocks, d, part) / n

    values, directions = np.zeros(0), np.zeros((d, 0))
    if variance > 0:
        values, directions = leading_eigenvectors(covariance_times, d, min(components, n - 1))
        real = values > 1e-12 * variance
        values, directions = values[real], directions[:, real] / np.sqrt(values[real])

    def squares(x):
        along = (x - mean) @ directions
        return along.T @ along

    error = float(np.abs(total(blocks, d, squares) / n - np.eye(len(values))).max(initial=0.0))
    blocks.unpersist()

    def project(batches):
        for batch in batches:
            along = (_matrix(batch.column(1), d) - mean) @ directions
            offsets = pa.array(np.arange(len(batch) + 1, dtype=np.int32) * len(values))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(offsets, pa.array(along.ravel()))],
                                             names=["vec_id", "x", "whitened"])

    numbers = lambda items, kind: F.lit(list(items)).cast(f"array<{kind}>") if len(items) else F.array().cast(f"array<{kind}>")
    return rows.mapInArrow(project, "vec_id long, x array<long>, whitened array<double>").withColumns({
        "n": F.lit(n).cast("long"), "sums": numbers(sums, "long"),
        "explained": numbers([float(v / variance) for v in values], "double"), "identity_error": F.lit(error)})

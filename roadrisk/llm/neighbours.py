"""Approximate nearest neighbours by inner product with a forest of random-projection trees.

Each tree splits all vectors at medians along random directions. A query walks
all trees at once: one priority queue holds the branches not yet taken, the one
least far on the wrong side of its splits first, and leaves are visited in that
order. What the visited leaves hold is then ranked by its exact inner product.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Numbers in the sample of vectors from which the splits are taken.
SAMPLE_NUMBERS = 4_000_000
#: Vectors compared at once with a block of queries.
PART = 4096
#: Vectors held at once while queries pass; larger leaves are cut into parts, each of which a query visits.
HELD = 65_536
#: Splits on the way to a leaf at most. Leaves then grow with the corpus, and the visits of a query don't.
DEPTH = 6


@dataclass
class Forest:
    """Random-projection trees of equal depth over vectors scaled into the unit ball."""

    directions: np.ndarray      # tree, level, dimension
    splits: list[np.ndarray]    # for each level: tree, node
    scale: float

    @classmethod
    def fit(cls, sample: np.ndarray, scale: float, trees: int, depth: int, seed: int) -> Forest:
        rng = np.random.default_rng(seed)
        lifted = cls._lift(sample, scale)
        directions = np.stack([np.linalg.qr(rng.normal(size=(lifted.shape[1], lifted.shape[1])))[0][:, np.arange(depth) % lifted.shape[1]].T
                               for _ in range(trees)])
        node, splits = np.zeros((trees, len(lifted)), int), []
        for level in range(depth):
            along = directions[:, level] @ lifted.T
            splits.append(np.array([[np.median(along[t][node[t] == k]) if (node[t] == k).any() else 0.0 for k in range(2**level)]
                                    for t in range(trees)]))
            node = 2 * node + (along > np.take_along_axis(splits[-1], node, 1))
        return cls(directions, splits, scale)

    @staticmethod
    def _lift(vectors: np.ndarray, scale: float) -> np.ndarray:
        """Unit vectors with one more dimension, whose angles to a query order as the inner products do."""
        scaled = vectors / scale
        return np.c_[scaled, np.sqrt(np.maximum(0, 1 - (scaled**2).sum(1)))]

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of every vector in each tree (tree, vector)."""
        lifted = self._lift(vectors, self.scale)
        node = np.zeros((len(self.directions), len(vectors)), int)
        for level, split in enumerate(self.splits):
            node = 2 * node + (self.directions[:, level] @ lifted.T > np.take_along_axis(split, node, 1))
        return node

    def search(self, query: np.ndarray, visits: int) -> list[tuple[int, int]]:
        """The (tree, leaf) pairs to visit for a query, most promising first."""
        along = self.directions @ np.append(query / np.linalg.norm(query), 0.0)
        queue, found = [(0.0, tree, 0, 0) for tree in range(len(self.directions))], []
        while queue and len(found) < visits:
            far, tree, level, node = heapq.heappop(queue)
            while level < len(self.splits):
                margin = along[tree, level] - self.splits[level][tree, node]
                right = int(margin > 0)
                heapq.heappush(queue, (far + margin * margin, tree, level + 1, 2 * node + 1 - right))
                level, node = level + 1, 2 * node + right
            found.append((tree, node))
        return found


def best(query: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> pa.RecordBatch:
    """The k best candidates of each query: largest exact inner product, ties to the smaller id."""
    rough, out = query @ vectors.T, []
    rough[query_ids[:, None] == ids[None]] = -np.inf
    wanted = min(k, len(ids)) - 1
    least = -np.partition(-rough, wanted, axis=1)[:, wanted] if wanted < len(ids) else rough.min(1)
    for i, row in enumerate(rough):
        # Products of equal vectors may differ in the last digits here, so near ties are all kept and computed alike.
        near = np.flatnonzero((row >= least[i] - 1e-9 * (1 + abs(least[i]))) & (row > -np.inf))
        exact = (vectors[near] * query[i]).sum(1)
        order = np.lexsort((ids[near], -exact))[:k]
        out.append((np.full(len(order), query_ids[i]), ids[near][order], exact[order]))
    columns = map(np.concatenate, zip(*out))
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query_id", "vec_id", "score"])


def _matrix(column: pa.Array, dimension: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dimension)


def nearest(vectors: DataFrame, is_query, k: int = 20, trees: int = 8, leaf_size: int = 200, visit: float = 0.1,
            seed: int = 3) -> DataFrame:
    """The ``k`` nearest other vectors of every vector for which ``is_query`` (a column) holds.

    ``vectors`` has vec_id and embedding. ``visit`` is the share of all leaves
    that a query visits, 64 at least. Vectors without any structure need about a
    tenth, which reaches half of the vectors, for nine of ten true neighbours;
    clustered ones far less. The splits come from a sample of
    :data:`SAMPLE_NUMBERS` numbers; every vector is indexed.

    Returns query_id, rank (from 1), vec_id and score, the inner product in
    double precision; ties go to the smaller vec_id. Vectors that are null,
    zero, of another length than most, or that hold null or non-finite numbers
    take no part, nor do null ids. Of rows that repeat an id with different
    vectors, each counts, the best score once.
    """
    spark = vectors.sparkSession
    own = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"),
                         F.coalesce(is_query, F.lit(False)).alias("asks"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x * x))
    own = own.where(F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False))).withColumn("norm", norm).where("norm > 0")
    sizes = own.groupBy(F.size("embedding").alias("d")).agg(F.count("*").alias("n"), F.max("norm").alias("norm")) \
        .orderBy(F.desc("n"), "d").first()
    result = "query_id long, vec_id long, score double"
    if sizes is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    dimension = sizes["d"]
    own = own.where(F.size("embedding") == dimension).drop("norm")
    sample = own.select("embedding").orderBy(F.xxhash64("vec_id")).limit(max(1, SAMPLE_NUMBERS // dimension)).toArrow()
    sample = _matrix(sample["embedding"].combine_chunks(), dimension)
    depth = min(DEPTH, int(np.ceil(np.log2(max(1.0, min(sizes["n"] / leaf_size, len(sample) / 8))))))
    fitted = Forest.fit(sample, sizes["norm"], trees, depth, seed)
    # Leaves that hold many vectors, say near copies of one, are cut into parts; a query visits each.
    held = np.stack([np.bincount(own, minlength=1 << depth) for own in fitted.leaves(sample)])
    parts = np.maximum(1, np.ceil(held * (sizes["n"] / len(sample)) / HELD)).astype(int)
    forest = spark.sparkContext.broadcast((fitted, parts))
    visits = min(trees << depth, max(64, round(visit * (trees << depth))))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forest_, parts_ = forest.value
        for batch in batches:
            matrix, ids = _matrix(batch["embedding"], dimension), batch["vec_id"].to_numpy()
            tree, row = np.repeat(np.arange(trees), len(ids)), np.tile(np.arange(len(ids)), trees)
            leaf = forest_.leaves(matrix).ravel()
            rows = [(tree, leaf, ids[row] % parts_[tree, leaf], row, np.zeros(len(row), bool))]
            for i in np.flatnonzero(batch["asks"].to_numpy(zero_copy_only=False)):
                tree, leaf = np.array(forest_.search(matrix[i], visits)).T
                copies = parts_[tree, leaf]
                part = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
                rows.append((np.repeat(tree, copies), np.repeat(leaf, copies), part, np.full(len(part), i), np.ones(len(part), bool)))
            tree, leaf, part, row, asks = map(np.concatenate, zip(*rows))
            place = (tree << depth | leaf) << 24 | part
            for at in range(0, len(row), 20_000):
                cut = slice(at, at + 20_000)
                yield pa.RecordBatch.from_arrays([pa.array(place[cut]), pa.array(asks[cut]), pa.array(ids[row[cut]]),
                                                  batch["embedding"].take(pa.array(row[cut]))], names=["place", "asks", "vec_id", "embedding"])

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leaf, held, ids = None, [], []
        for batch in batches:
            matrix, own_ids = _matrix(batch["embedding"], dimension), batch["vec_id"].to_numpy()
            leaves, asks = batch["place"].to_numpy(), batch["asks"].to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((np.diff(leaves) != 0) | (np.diff(asks.astype(int)) != 0)) + 1
            for piece in np.split(np.arange(len(leaves)), cuts):
                if not len(piece):
                    continue
                if leaves[piece[0]] != leaf:
                    leaf, held, ids = leaves[piece[0]], [], []
                if not asks[piece[0]]:
                    held.append(matrix[piece])
                    ids.append(own_ids[piece])
                elif held:
                    members, names = np.concatenate(held), np.concatenate(ids)
                    for at in range(0, len(piece), 512):
                        for low in range(0, len(names), PART):
                            some = piece[at:at + 512]
                            yield best(matrix[some], own_ids[some], members[low:low + PART], names[low:low + PART], k)

    routed = own.mapInArrow(route, "place long, asks boolean, vec_id long, embedding array<double>")
    found = routed.repartition("place").sortWithinPartitions("place", "asks").mapInArrow(rank, result)
    order = (F.desc("score"), F.asc("vec_id"))
    # The same neighbour may come from several trees; equal rows share a dense rank.
    some = found.withColumn("rank", F.dense_rank().over(Window.partitionBy("query_id").orderBy(*order))).where(F.col("rank") <= k)
    once = some.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return once.select("query_id", F.row_number().over(Window.partitionBy("query_id").orderBy(*order)).alias("rank"), "vec_id", "score")

"""Best-fit-decreasing packing of tokenised documents into fixed-length sequences.

Best fit decreasing treats pieces of one length alike, so the whole packing
follows from how many pieces there are of each length. Only those counts (one
per length) reach the driver; each piece then finds its own place from its
number among the pieces of its length. The result is that of best fit
decreasing over all documents together, whatever their number.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadrisk.llm.storage import written
from roadrisk.llm.tokens import encoder


class CapacityTree:
    """Segment tree over remaining capacities 0..capacity that finds the tightest open bins."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.open = [False] * (2 * self.size)

    def set(self, remaining: int, is_open: bool) -> None:
        i = remaining + self.size
        self.open[i] = is_open
        while i > 1:
            i //= 2
            self.open[i] = self.open[2 * i] or self.open[2 * i + 1]

    def tightest(self, needed: int) -> int | None:
        """The smallest remaining capacity of at least ``needed`` that some bin has."""
        i = needed + self.size
        while not self.open[i]:
            while i % 2:  # up, past right children
                i //= 2
                if i <= 1:
                    return None
            i += 1
        while i < self.size:
            i = 2 * i if self.open[2 * i] else 2 * i + 1
        return i - self.size


def best_fit_decreasing(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Places for ``counts[length]`` pieces of each length, longest first.

    Returns runs ``(length, first, bin, per_bin, offset)``: from number ``first``
    of its length on, pieces fill consecutive bins from ``bin``, ``per_bin`` to
    each, the first of them at ``offset``. Bins with equal room are kept
    together, so the work grows with the number of lengths, not of pieces.
    """
    tree, groups, runs, bins = CapacityTree(capacity), defaultdict(list), [], 0
    for length in sorted((n for n in counts if counts[n]), reverse=True):
        placed, left = 0, counts[length]
        while left:
            room = tree.tightest(length)
            if room is None:
                room = capacity
                new = -(-left // (capacity // length))
                first, number = bins, new
                bins += new
            else:
                first, number = groups[room].pop()
            each = min(room // length, left)
            used = min(number, left // each)
            runs.append((length, placed, first, each, capacity - room))
            placed, left = placed + used * each, left - used * each
            for size, start, n in ((room - each * length, first, used), (room, first + used, number - used)):
                if n:
                    groups[size].append((start, n))
            for size in (room, room - each * length):
                tree.set(size, bool(groups[size]))
    return runs


PIECES = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("piece", T.IntegerType()),
    T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
    T.StructField("ids_crc32", T.LongType()), T.StructField("ids", T.BinaryType()),
    T.StructField("task", T.IntegerType()), T.StructField("number", T.LongType())])


def cut_pieces(docs: DataFrame, tokenizer: str, length: int, end_id: int, keep_ids: bool) -> DataFrame:
    """Token pieces of every document, numbered within their task and length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own_encoder, end = encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        encode = own_encoder.encode
        seen, task = defaultdict(int), TaskContext.get().partitionId()
        for batch in batches:
            rows = []
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                for doc_id, ids in zip(part["doc_id"].to_pylist(), encode(part["text"].to_pylist())):
                    ids += end
                    total, start = len(ids) // 4, 0
                    for piece in range(-(-total // length)):
                        stop = total if total <= length else (total - 1) % length + 1 + piece * length
                        own = ids[4 * start:4 * stop]
                        rows.append((doc_id, piece, start, stop - start, zlib.crc32(own), own if keep_ids else None,
                                     task, seen[stop - start]))
                        seen[stop - start] += 1
                        start = stop
            columns = zip(*rows) if rows else [[] for _ in PIECES]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, kind in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(),
                                                                pa.int64(), pa.binary(), pa.int32(), pa.int64()))],
                names=PIECES.names)
        own_encoder.cache.clear()  # later stages need the memory

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .mapInArrow(run, PIECES)


def pack(docs: DataFrame, tokenizer: str, length: int = 1024, end_id: int = 2, keep_ids: bool = False) -> DataFrame:
    """Pack ``docs`` (doc_id, text) into sequences of at most ``length`` tokens.

    Each document's ids end with ``end_id``. Longer documents are cut into
    pieces of ``length`` tokens, of which the first may be shorter. Returns one
    row per piece: doc_id, piece, start (the document's ids before it), length,
    ids_crc32 (of the little-endian 32-bit ids), sequence_id and offset in that
    sequence, and with ``keep_ids`` the ids themselves.

    A null or empty text is a piece of the end id alone; repeated rows are
    packed as often as they occur; a null doc_id stays null; other columns are
    ignored; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    pieces = written(cut_pieces(docs, tokenizer, length, end_id, keep_ids), "pieces")
    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    bases = by_task.withColumn("base", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n")
    # At most one count per length.
    counts = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = np.array(best_fit_decreasing(counts, length) or np.zeros((0, 5)), dtype=np.int64)
    runs = spark.sparkContext.broadcast(runs[np.lexsort((runs[:, 1], runs[:, 0]))])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = runs.value
        keys = table[:, 0] << 48 | table[:, 1]
        for batch in batches:
            size, number = (batch[c].to_numpy(zero_copy_only=False).astype(np.int64) for c in ("length", "number"))
            found = table[np.searchsorted(keys, size << 48 | number, side="right") - 1] if len(size) else table[:0]
            _, first, at, each, offset = found.T
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(at + (number - first) // each), pa.array(offset + (number - first) % each * size)],
                names=[*batch.schema.names[:-1], "sequence_id", "offset"])

    kept = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * keep_ids]
    numbered = pieces.join(bases, ["length", "task"]).select(*kept, (F.col("number") + F.col("base")).alias("number"))
    return numbered.mapInArrow(place, T.StructType([*numbered.schema.fields[:-1], T.StructField("sequence_id", T.LongType()),
                                                    T.StructField("offset", T.LongType())]))

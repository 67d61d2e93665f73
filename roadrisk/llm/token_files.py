"""Token ids of a corpus as flat binary files that training jobs can memory-map.

A shard is two files. ``NNNNN.ids`` holds the ids of its documents one after
another as little-endian unsigned integers, 16 bits wide if the vocabulary
allows it, else 32. ``NNNNN.docs`` holds 64-bit integers: the number of
documents n, the bytes per id, n + 1 offsets into the ids, and n document ids.
Shards and the documents within them are in ascending order of doc_id.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadrisk.llm.files import read_mapped, write_whole
from roadrisk.llm.storage import written
from roadrisk.llm.tokens import encoder

#: Stands for a null doc_id in the files.
NO_ID = -2**63
#: Bytes of text in a shard, about, in large corpora.
SHARD_BYTES = 2**30


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Encode ``docs`` (doc_id, text) into token files below ``folder``.

    Each document's ids end with ``end_id``. Returns the manifest, one row per
    shard: shard, docs, tokens and start, the ids in all shards before it. Ids
    are written as they are found; only the index of a shard is held in memory.

    Null texts count as empty and get the end id alone. Every row is written,
    those without a doc_id first; rows that share one stand together. An empty
    table gives no shards; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, end = encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        width = 2 if max(own.tokenizer.get_vocab_size() - 1, end_id) < 2**16 else 4
        doc_ids, offsets = array("q"), array("q", [0])

        def encoded(part: pa.RecordBatch) -> Iterator[bytes]:
            while part is not None:
                for at in range(0, part.num_rows, 256):
                    rows = part.slice(at, 256)
                    doc_ids.extend(rows["doc_id"].fill_null(NO_ID).to_pylist())
                    for found in own.encode(rows["text"].to_pylist()):
                        offsets.append(offsets[-1] + len(found) // 4 + 1)
                        yield np.frombuffer(found + end, "<u4").astype(f"<u{width}").tobytes()
                part = next(batches, None)

        first = next((batch for batch in batches if batch.num_rows), None)
        if first is not None:
            shard = TaskContext.get().partitionId()
            write_whole(f"{folder}/{shard:05d}.ids", encoded(first))
            write_whole(f"{folder}/{shard:05d}.docs", [np.array([len(doc_ids), width], "<i8"), np.array(offsets, "<i8"), np.array(doc_ids, "<i8")])
            yield pa.RecordBatch.from_pylist([{"shard": shard, "docs": len(doc_ids), "tokens": offsets[-1]}])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # Rows that share a doc_id, or have none, may be too many for one shard; their texts tell them apart.
    order = "doc_id", F.xxhash64("text")
    spread = rows.repartitionByRange(max(2 * docs.sparkSession.sparkContext.defaultParallelism, -(-size // SHARD_BYTES)), *order)
    shards = written(spread.sortWithinPartitions(*order).mapInArrow(run, "shard long, docs long, tokens long"), "token_shards")
    # One row per shard; where a shard starts is the sum of those before it.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return shards.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_token_files(spark: SparkSession, folder: str, manifest: DataFrame, keep_ids: bool = False) -> DataFrame:
    """The documents of token files: doc_id, start, n_tokens, ids_crc32 and optionally ids.

    start counts the ids of all documents before; ids are widened to 32 bits
    for the checksum and for ``ids`` (binary).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, start in zip(batch["shard"].to_pylist(), batch["start"].to_pylist()):
                index = np.frombuffer(read_mapped(f"{folder}/{shard:05d}.docs"), "<i8")
                n, width = int(index[0]), int(index[1])
                offsets, doc_ids = index[2:n + 3], index[n + 3:]
                ids = np.frombuffer(read_mapped(f"{folder}/{shard:05d}.ids"), f"<u{width}")
                for at in range(0, n, 1000):
                    bounds = offsets[at:min(at + 1000, n) + 1]
                    texts = [ids[a:b].astype("<u4").tobytes() for a, b in zip(bounds, bounds[1:])]
                    own = doc_ids[at:at + 1000]
                    columns = [pa.array(own, mask=own == NO_ID), pa.array(bounds[:-1] + start), pa.array(np.diff(bounds)),
                               pa.array([zlib.crc32(t) for t in texts], pa.int64())]
                    yield pa.RecordBatch.from_arrays(
                        columns + [pa.array(texts, pa.binary())] * keep_ids,
                        names=["doc_id", "start", "n_tokens", "ids_crc32", *["ids"] * keep_ids])

    shards = manifest.select("shard", "start").repartition(max(1, manifest.count()))
    return shards.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids binary" * keep_ids)

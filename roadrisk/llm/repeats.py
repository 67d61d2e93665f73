"""Removing long passages that earlier documents already have.

A passage counts when at least ``threshold`` consecutive words of it occur in a
document with a smaller doc_id. Suffix automata find such passages, but one
over a whole corpus would not fit anywhere, and streaming every document past
every shard of it would take quadratic time. So the references are cut down
first, in three passes that only move small numbers:

1. Every window of words has an anchor, the smallest hash of the short runs in
   it. Anchors that several documents have mark the text worth looking at.
2. Windows around those are hashed; the document with the smallest doc_id that
   has a window is its reference.
3. References become suffix automata, one for the repeated passages of a
   document, and the passages of later documents are streamed past the
   automata of their references. Matching statistics give the spans to remove.

Step 1 sends its findings to every task in a bit table of fixed size. If a very
large corpus fills that table, more windows are hashed; the result is the same.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadrisk.llm.automaton import SuffixAutomaton
from roadrisk.llm.storage import written
from roadrisk.llm.words import Words, grams, words

#: Words of an anchor.
ANCHOR = 8
#: Size of the table of repeated anchors: 2**TABLE_BITS bits.
TABLE_BITS = 27
_CHUNK_BITS = 19
#: Passages streamed past one copy of an automaton; for more, the automaton is built again elsewhere.
STREAMED = 2_000


def window_anchors(hashes: np.ndarray, threshold: int) -> np.ndarray:
    """For each window of ``threshold`` words, the smallest hash of the short runs in it."""
    size = min(ANCHOR, threshold)
    least, covered, wanted = grams(hashes, size), 1, threshold - size + 1
    while covered < wanted:
        step = min(covered, wanted - covered)
        least = np.minimum(least[:len(least) - step], least[step:]) if len(least) > step else least[:0]
        covered += step
    return least


def anchor_table(docs: DataFrame, threshold: int) -> np.ndarray:
    """Bits of the anchors that occur under more than one doc_id."""

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words(batch["text"]):
                found = [np.unique(window_anchors(part.hashes[own], threshold)) for _, own in part]
                ids = batch["doc_id"].slice(part.rows.start, len(part.rows)).to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(found).view(np.int64)), pa.array(np.repeat(ids, [len(f) for f in found]))],
                    names=["anchor", "doc_id"])

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks: dict[int, np.ndarray] = {}
        for batch in batches:
            place = batch["place"].to_numpy()
            for chunk in np.unique(place >> _CHUNK_BITS):
                own = chunks.setdefault(int(chunk), np.zeros(1 << _CHUNK_BITS, bool))
                own[place[place >> _CHUNK_BITS == chunk] & ((1 << _CHUNK_BITS) - 1)] = True
        for chunk, own in chunks.items():
            yield pa.RecordBatch.from_arrays([pa.array([chunk], pa.int32()), pa.array([np.packbits(own).tobytes()])],
                                             names=["chunk", "bits"])

    repeated = (docs.where("doc_id is not null").mapInArrow(anchors, "anchor long, doc_id long")
                .groupBy("anchor").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first != last"))
    places = repeated.select(F.col("anchor").bitwiseAND((1 << TABLE_BITS) - 1).alias("place"))
    table = np.zeros((1 << TABLE_BITS - _CHUNK_BITS, 1 << _CHUNK_BITS - 3), np.uint8)
    for row in (places.repartition(F.shiftright("place", _CHUNK_BITS)).mapInArrow(bits, "chunk int, bits binary")
                .toLocalIterator()):
        table[row["chunk"]] = np.frombuffer(row["bits"], np.uint8)
    return table.reshape(-1)


def kept_digest(part: Words, own: slice, keep: np.ndarray | None = None) -> str:
    """SHA-256 of a document's kept words, joined by one space."""
    starts, ends = part.starts[own], part.ends[own]
    if keep is not None:
        starts, ends = starts[keep], ends[keep]
    return hashlib.sha256(b" ".join([part.data[a:b] for a, b in zip(starts.tolist(), ends.tolist())])).hexdigest()


def suspects(docs: DataFrame, table, threshold: int, windows: bool) -> DataFrame:
    """Documents, or those of their windows that others may have.

    Documents: row (a hash that names the row), doc_id, n_words and either the
    digest of the words or, where others may have some of them, the text.
    Windows: row, doc_id, start and window, the hash of its words.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = table.value
        for batch in batches:
            ids = batch["doc_id"].to_pylist()
            for part in words(batch["text"]):
                rows = []
                for i, own in part:
                    hashes = part.hashes[own]
                    row = int(np.uint64(xxhash.xxh3_64_intdigest(hashes.tobytes(), hash(ids[i]) % 2**64)).astype(np.int64))
                    place = window_anchors(hashes, threshold) & np.uint64((1 << TABLE_BITS) - 1)
                    starts = np.flatnonzero(bits[place >> np.uint64(3)] >> (np.uint64(7) - (place & np.uint64(7))).astype(np.uint8) & 1)
                    may = ids[i] is not None and len(starts) > 0
                    if not windows:
                        rows.append((row, ids[i], len(hashes), None if may else kept_digest(part, own), batch["text"][i].as_py() if may else None))
                    elif may:
                        rows.append((np.full(len(starts), row), np.full(len(starts), ids[i]), starts, grams(hashes, threshold)[starts].view(np.int64)))
                if not rows:
                    continue
                if windows:
                    row, doc_id, start, window = map(np.concatenate, zip(*rows))
                    yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(doc_id), pa.array(start.astype(np.int32)), pa.array(window)],
                                                     names=["row", "doc_id", "start", "window"])
                else:
                    kinds = pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                                     names=["row", "doc_id", "n_words", "digest", "text"])

    return docs.mapInArrow(run, "row long, doc_id long, start int, window long" if windows else
                           "row long, doc_id long, n_words long, digest string, text string")


def _runs(starts: np.ndarray, owners: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Consecutive windows with one owner: first window, last window, owner."""
    cuts = np.flatnonzero((np.diff(starts) != 1) | (np.diff(owners) != 0)) + 1
    for own in np.split(np.arange(len(starts)), cuts):
        if len(own):
            yield int(starts[own[0]]), int(starts[own[-1]]), int(owners[own[0]])


def passages(found: DataFrame, threshold: int) -> DataFrame:
    """The words of repeated passages: once for the reference's automaton, once for each later document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for part in words(batch["text"]):
                for i, own in part:
                    hits = sorted({(h["start"], h["owner"]) for h in batch["hits"][i].as_py()})
                    starts, owners = np.array(hits, np.int64).T
                    for a, b, owner in _runs(starts, owners):
                        text = part.data[part.starts[own][a]:part.ends[own][b + threshold - 1]]
                        rows.append((owner, batch["row"][i].as_py(), batch["doc_id"][i].as_py() != owner, a, bytes(text).decode()))
            columns = zip(*rows) if rows else [[]] * 5
            kinds = pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.string()
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             names=["owner", "row", "later", "start", "text"])

    return found.select("row", "doc_id", "text", "hits").mapInArrow(run, "owner long, row long, later boolean, start long, text string")


def matched_spans(parts: DataFrame, threshold: int) -> DataFrame:
    """Spans (row, start, end) of later documents that their reference's automaton recognises."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, references, automaton = None, [], None
        for batch in batches:
            spans = []
            tokens = (part.hashes[own].tolist() for part in words(batch["text"]) for _, own in part)
            for (owner, part, later, row, start), tokens in zip(zip(*(batch[c].to_pylist() for c in (
                    "owner", "part", "later", "row", "start"))), tokens):
                if (owner, part) != group:
                    group, references, automaton = (owner, part), [], None
                if not later:
                    references.append(tokens)
                    continue
                automaton = automaton or SuffixAutomaton(references)
                low = high = -1
                for at, (length, _) in enumerate(automaton.matches(tokens), start + 1):
                    if length >= threshold:
                        if at - length > high:
                            spans += [(row, low, high)] * (high > 0)
                            low = at - length
                        high = at
                spans += [(row, low, high)] * (high > 0)
            columns = zip(*spans) if spans else [[]] * 3
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["row", "start", "end"])

    # References come first in each group, so documents stream past a finished automaton.
    return (parts.repartition("owner", "part").sortWithinPartitions("owner", "part", "later", "row", "start")
            .mapInArrow(run, "row long, start long, end long"))


def remove_repeats(docs: DataFrame, threshold: int = 50) -> DataFrame:
    """Remove passages of ``threshold`` words or more that a document with a smaller doc_id has.

    ``docs`` has doc_id and text; words lie between ASCII white space and count
    with their case. Every word goes that is covered by a window of
    ``threshold`` words whose sequence also starts in an earlier document,
    judged on the input as it is. Returns doc_id, n_words, n_removed,
    kept_sha256 (of the kept words joined by single spaces) and removed, the
    spans of removed words (start and end, counted from 0; they may overlap).

    Null and blank texts have no words; rows that share a doc_id don't remove
    each other's text; rows with a null doc_id neither lose text nor cause
    others to; other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    table = docs.sparkSession.sparkContext.broadcast(anchor_table(docs, threshold))
    rows = written(suspects(docs, table, threshold, windows=False), "suspects")
    same = Window.partitionBy("window")
    hits = (suspects(docs, table, threshold, windows=True)
            .withColumns({"owner": F.min("doc_id").over(same), "last": F.max("doc_id").over(same)}).where("owner != last")
            .groupBy("row").agg(F.collect_list(F.struct("start", "owner")).alias("hits")))
    parts = written(passages(rows.join(hits, "row"), threshold), "passages")
    copies = parts.where("later").groupBy("owner").agg(F.ceil(F.count("*") / STREAMED).alias("parts"))
    shared = parts.join(copies, "owner").withColumn("part", F.explode(F.when(
        F.col("later"), F.array(F.pmod(F.xxhash64("row"), "parts"))).otherwise(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))))
    spans = matched_spans(shared.drop("parts"), threshold).groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("removed"))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, digests = [], []
            for part in words(batch["text"]):
                for i, own in part:
                    keep = np.ones(own.stop - own.start, bool)
                    for span in batch["removed"][i].as_py() or ():
                        keep[span["start"]:span["end"]] = False
                    removed.append(int((~keep).sum()))
                    digests.append(batch["digest"][i].as_py() or kept_digest(part, own, keep))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["n_words"], pa.array(removed, pa.int64()), pa.array(digests, pa.string()), batch["removed"]],
                names=["doc_id", "n_words", "n_removed", "kept_sha256", "removed"])

    return (rows.select("row", "doc_id", "n_words", "digest", "text").join(spans, "row", "left")
            .mapInArrow(finish, "doc_id long, n_words long, n_removed long, kept_sha256 string, removed array<struct<start:long,end:long>>"))

"""Stretches of text that repeat a short sequence of words over and over.

Inside such a run, a word equals the one a period before it. Periods up to
:data:`SHORT` are found by comparing all words at that lag. For longer ones, each
scale looks at hashes of S words in a row and marks the smallest hash of every
window of S/2. Inside a run with a period between S/2 and S, the marked places
repeat at the distance of the period, and no equal hash lies between them, so
each marked place and the one before it with the same hash suggest a period.
Suggestions are then extended word by word as far as they hold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from roadrisk.llm.words import Words, mix, words

#: Longest period that is looked for at every place.
SHORT = 8
#: A run repeats its period this many times and has this many words, at least.
REPEATS, LEAST = 4, 6

RUN = "struct<start: long, length: long, period: long>"


def _sliding(values: np.ndarray, size: int, best: np.ufunc) -> np.ndarray:
    """``best`` (minimum or maximum) of every ``size`` neighbours, a power of two."""
    step = 1
    while step < size:
        values = best(values[:-step], values[step:])
        step *= 2
    return values


def _extended(text: np.ndarray, place: int, period: int) -> tuple[int, int]:
    """Start and end of the stretch around ``place`` where words equal those a period later."""
    step, end = 64, place
    while True:
        same = text[end:end + step][:max(0, len(text) - period - end)] == text[end + period:end + period + step]
        if not same.all() or not len(same):
            end += int(np.argmin(same)) if len(same) else 0
            break
        end, step = end + len(same), 2 * step
    step, start = 64, place
    while start > 0:
        low = max(0, start - step)
        different = np.flatnonzero(text[low:start] != text[low + period:start + period])
        if len(different):
            start = low + int(different[-1]) + 1
            break
        start, step = low, 2 * step
    return start, end


def _at_lag(text: np.ndarray, period: int) -> Iterator[tuple[int, int]]:
    """Start and end of every long stretch where words equal those ``period`` later."""
    same = np.zeros(len(text) - period + 2, bool)
    same[1:-1] = text[:-period] == text[period:]
    edges = np.flatnonzero(same[1:] != same[:-1])
    starts, ends = edges[::2], edges[1::2]
    long = ends - starts + period >= max(LEAST, REPEATS * period)
    yield from zip(starts[long].tolist(), ends[long].tolist())


def _suggested(text: np.ndarray, longest: int) -> Iterator[tuple[int, int]]:
    """(place, period) pairs for periods above :data:`SHORT`, from the minimizers of each scale."""
    hashes, scale = text, 1
    while scale < 2 * longest and len(hashes) > scale:
        hashes, scale = mix(hashes[:-scale] * np.uint64(0x9E3779B97F4A7C15) + hashes[scale:]), 2 * scale
        window = scale // 2
        if scale <= SHORT or len(hashes) <= 2 * window:
            continue
        # A hash is the smallest of some window if it reaches the largest minimum of the windows around it.
        least = _sliding(hashes, window, np.minimum)
        around = np.concatenate([np.zeros(window - 1, np.uint64), least, np.zeros(window - 1, np.uint64)])
        marked = np.flatnonzero(hashes == _sliding(around, window, np.maximum))
        order = np.argsort(hashes[marked], kind="stable")
        places, values = marked[order], hashes[marked[order]]
        distance = places[1:] - places[:-1]
        near = (values[1:] == values[:-1]) & (distance > window) & (distance <= scale)
        yield from zip(places[:-1][near].tolist(), distance[near].tolist())


def runs(text: np.ndarray, longest: int) -> np.ndarray:
    """All runs in an array of word hashes with periods up to ``longest``: rows of start, length and period.

    A run repeats its smallest period :data:`REPEATS` times or more and can't be
    made longer on either side. Rows are in order of start, then period.
    """
    found: dict[tuple[int, int], int] = {}

    def add(start: int, end: int, period: int) -> None:
        # Multiples of a run's period give the same stretch.
        if end - start + period >= max(LEAST, REPEATS * period):
            stretch = start, end + period - start
            found[stretch] = min(period, found.get(stretch, period))

    for period in range(1, min(SHORT, longest, len(text) - 1) + 1):
        for start, end in _at_lag(text, period):
            add(start, end, period)
    reached: dict[int, int] = {}
    for place, period in sorted(set(_suggested(text, longest))):
        if place >= reached.get(period, 0):
            start, end = _extended(text, place, period)
            reached[period] = max(end, place + 1)
            add(start, end, period)
    rows = sorted((start, period, length) for (start, length), period in found.items())
    return np.array([(start, length, period) for start, period, length in rows], np.int64).reshape(-1, 3)


def _runs_of_rows(part: Words) -> tuple[np.ndarray, np.ndarray]:
    """All runs of consecutive texts, placed by words, and the row that each lies in."""
    sizes = np.diff(part.first)
    # A value of its own before every text keeps runs from reaching into the next.
    text = np.insert(part.hashes, part.first[:-1], mix(np.arange(1, len(sizes) + 1, dtype=np.uint64) << np.uint64(40)))
    found = runs(text, int(sizes.max(initial=0)) // REPEATS)
    row = np.searchsorted(part.first[:-1] + np.arange(len(sizes)), found[:, 0], side="right") - 1
    found[:, 0] -= part.first[row] + row + 1
    return found, row


def _without_repeats(part: Words, found: np.ndarray, row: np.ndarray) -> list[bytes]:
    """Each text's words joined by single spaces, without those that only repeat a run's first period."""
    n, size = len(part.starts), len(part.data)
    start = part.first[row] + found[:, 0]
    dropped = np.zeros(n + 1, np.int64)
    np.add.at(dropped, start + found[:, 2], 1)
    np.add.at(dropped, start + found[:, 1], -1)
    kept = np.flatnonzero(np.cumsum(dropped[:-1]) == 0)
    first = np.searchsorted(kept, part.first)
    # Every kept word takes the white space behind it along, but for the last one of a text.
    ends = part.ends[kept] + 1
    ends[first[1:][first[1:] > first[:-1]] - 1] -= 1
    edges = np.zeros(size + 2, np.int8)
    edges[part.starts[kept]] += 1
    edges[ends] -= 1
    text = np.frombuffer(part.data, np.uint8).copy()
    text[(ends - 1)[ends > part.ends[kept]]] = ord(" ")
    inside = np.cumsum(edges[:size], dtype=np.int8).astype(bool)
    joined = text[inside].tobytes()
    at = np.append(0, np.cumsum(ends - part.starts[kept]))[first]
    return [joined[a:b] for a, b in zip(at[:-1].tolist(), at[1:].tolist())]


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Find the periodic runs of every whole text and leave each run's first period only.

    ``docs`` has doc_id and text; other columns are ignored and repeated rows stay. Words lie
    between ASCII white space and are compared exactly as they are written.
    Returns doc_id, n_words, ``runs`` (start, length and period in words, in
    order) and ``collapsed``, the words that are left, joined by single spaces.
    Null, empty and blank texts have no words and no runs. A text is handled whole by one task, in memory of some ten times its size.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words(batch.column(1)):
                found, row = _runs_of_rows(part)
                offsets = pa.array(np.searchsorted(row, np.arange(len(part.rows) + 1)), pa.int32())
                items = pa.StructArray.from_arrays([pa.array(column) for column in found.T], ["start", "length", "period"])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.rows.start, len(part.rows)), pa.array(np.diff(part.first), pa.int64()),
                     pa.ListArray.from_arrays(offsets, items), pa.array(_without_repeats(part, found, row), pa.binary()).cast(pa.string())],
                    names=["doc_id", "n_words", "runs", "collapsed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", docs["text"].cast("string").alias("text")).mapInArrow(
        run, f"doc_id {kind}, n_words long, runs array<{RUN}>, collapsed string")

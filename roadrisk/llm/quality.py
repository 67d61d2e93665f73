"""A text-quality score from how well examples of good and bad text help to compress a document.

Small zstandard dictionaries are built from labelled good and bad texts, once
of the texts themselves and once of their outlines (letters and digits
replaced by their kind, so that only layout is left). A document that the good
dictionary compresses better than the bad one resembles the good texts. Those
differences, and how far the document compresses at all, each per byte of
text, become a probability by logistic regression on further labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled documents of each kind that a model learns from, half of them for the dictionaries.
EXAMPLES = 4_000
#: Bytes that are compressed at a time. In longer pieces a text would soon serve as its own dictionary.
PIECE_BYTES = 512
DICTIONARY_BYTES, LEVEL = 4096, 3

_KINDS = bytearray(b"a" * 256)
_KINDS[:128] = bytes(range(128))
for _kind, _bytes in ((b"a", b"abcdefghijklmnopqrstuvwxyz"), (b"A", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"), (b"0", b"0123456789")):
    for _byte in _bytes:
        _KINDS[_byte] = _kind[0]


def _views(text: str | None) -> tuple[bytes, bytes]:
    own = (text or "").encode()
    return own, own.translate(_KINDS)


def _compressed(compressor: zstandard.ZstdCompressor, view: bytes) -> int:
    return sum(len(compressor.compress(view[i:i + PIECE_BYTES])) for i in range(0, max(1, len(view)), PIECE_BYTES))


def _dictionary(samples: list[bytes]) -> bytes:
    pieces = [s[i:i + 2000] for s in samples for i in range(0, len(s), 2000)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces, level=LEVEL).as_bytes()
    except zstandard.ZstdError:  # too few samples to train on; they serve as they are
        return b"\n".join(pieces)[:DICTIONARY_BYTES] or b"\n" * 8


@dataclass
class CompressionFeatures:
    """Compressed sizes under dictionaries of bad and good text, for the text and its outline."""

    dictionaries: list[tuple[bytes, bytes]]  # (bad, good) for each view

    @classmethod
    def learn(cls, bad: list[str], good: list[str]) -> CompressionFeatures:
        views = [[_views(t) for t in texts if t] for texts in (bad, good)]
        return cls([tuple(_dictionary([v[i] for v in own]) for own in views) for i in range(2)])

    def __call__(self, texts: list[str | None]) -> np.ndarray:
        pairs = []
        for pair in self.dictionaries:
            own = [zstandard.ZstdCompressionDict(d) for d in pair]
            for d in own:
                d.precompute_compress(level=LEVEL)
            pairs.append([zstandard.ZstdCompressor(level=LEVEL, dict_data=d, write_content_size=False, write_dict_id=False)
                          for d in own])
        rows = np.empty((len(texts), 4))
        for i, text in enumerate(texts):
            for k, (view, (bad, good)) in enumerate(zip(_views(text), pairs)):
                a, b, size = _compressed(bad, view), _compressed(good, view), len(view) + 20
                rows[i, k], rows[i, k + 2] = (a - b) / size, np.log(min(a, b) / size)
        return rows


@dataclass
class Calibration:
    """Logistic regression on standardised features."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray

    @classmethod
    def learn(cls, features: np.ndarray, labels: np.ndarray, penalty: float = 0.01) -> Calibration:
        mean, spread = features.mean(0), features.std(0) + 1e-9
        x, w = np.c_[(features - mean) / spread, np.ones(len(features))], np.zeros(features.shape[1] + 1)
        for _ in range(50):  # Newton's method
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(w)), x.T @ (p - labels) + penalty * w)
            w -= step
            if np.abs(step).max() < 1e-9:
                break
        return cls(mean, spread, w)

    def __call__(self, features: np.ndarray) -> np.ndarray:
        x = np.c_[(features - self.mean) / self.spread, np.ones(len(features))]
        return 1 / (1 + np.exp(-np.clip(x @ self.weights, -30, 30)))


def _scores(docs: DataFrame, score, name: str, kind: str) -> DataFrame:
    """``docs`` with a column ``name`` computed from the whole texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for at in range(0, batch.num_rows, 512):
                found += list(score(batch["text"].slice(at, 512).to_pylist()))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([np.asarray(f).tolist() for f in found],
                                                                       pa.float64() if kind == "double" else pa.list_(pa.float64()))],
                                             names=[*batch.schema.names, name])

    docs = docs.drop(name)
    return docs.mapInArrow(run, docs.withColumn(name, F.lit(None).cast(kind)).schema)


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``score``, the probability that a document is good text.

    ``docs`` has doc_id and text, ``labels`` doc_id and quality (1 good, 0
    bad). At most :data:`EXAMPLES` documents of each kind are learnt from,
    chosen by a hash of doc_id, each by its whole text; half of these texts are
    held by the driver while the dictionaries are built. Every document is
    scored by its whole text and nothing else. Null texts score as empty ones,
    and repeated rows alike. A column ``score`` in ``docs`` is replaced. Where
    labels are all of one kind or missing, every score is the share of good
    ones, or 0.5.
    """
    chosen = None
    for quality in (0, 1):
        some = (labels.where((F.col("quality") == quality) & F.col("doc_id").isNotNull()).select("doc_id", "quality").distinct()
                .orderBy(F.xxhash64("doc_id"), "doc_id").limit(EXAMPLES))
        chosen = some if chosen is None else chosen.unionByName(some)
    # The sample's size is bounded, so documents needn't be moved to find it.
    examples = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").withColumn("half", F.crc32(F.col("doc_id").cast("string")) % 2)
    taught = examples.where("half = 0").select("quality", "text").collect()
    texts = [[r["text"] for r in taught if r["quality"] == q and r["text"]] for q in (0, 1)]
    if all(texts):
        features = CompressionFeatures.learn(*texts)
        rows = _scores(examples.where("half = 1").select("quality", "text"), features, "x", "array<double>").select("quality", "x").collect()
        if len({r["quality"] for r in rows}) == 2:
            calibration = Calibration.learn(np.array([r["x"] for r in rows]), np.array([r["quality"] for r in rows], float))
            return _scores(docs, lambda texts: calibration(features(texts)), "score", "double")
    good = chosen.agg(F.avg("quality")).first()[0]
    return docs.withColumn("score", F.lit(0.5 if good is None else float(good)))

"""SentencePiece ids of texts, and back.

The usual models mark the space before a word, and no piece reaches from one word
into the mark of the next. A text's ids are then those of its marked words in a row,
so each distinct word is segmented once and its ids are put wherever it stands.
"""

from __future__ import annotations

import functools
import re
from array import array
from collections.abc import Iterable, Iterator
from itertools import accumulate, chain, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

#: Distinct marked words that a task keeps, and bytes of their text; a fuller table starts anew.
TABLE_WORDS, TABLE_BYTES = 300_000, 30_000_000

MARK = "▁"
# A word's mark is the last space before it; the spaces before that one belong to it, too.
_CUT = re.compile(r"(?<=[^ ]) ")


def _bytes(ids: Iterable[int]) -> bytes:
    return array("I", ids).tobytes()


class WordTable:
    """Ids of the distinct marked words that a task has met."""

    def __init__(self, model: SentencePieceProcessor):
        self.model, self.ids, self.size = model, {}, 0
        self.begin, self.end = _bytes([model.bos_id()]), _bytes([model.eos_id()])
        # An empty word is a lone mark, at the end of a text; the library gives an empty text no mark.
        self.lone_mark = _bytes(model.encode("a ")[len(model.encode("a")):])
        self.apart = self._words_are_apart()

    def _words_are_apart(self) -> bool:
        """Whether no piece crosses a mark and texts are taken as they are, without joining or replacing characters."""
        pieces = (self.model.id_to_piece(i) for i in range(self.model.get_piece_size()))
        odd = "a  b  　\tﬁＡéΩ "
        return not any(MARK in piece.lstrip(MARK) for piece in pieces) and self.model.normalize(odd) == MARK + odd.replace(" ", MARK)

    def _learn(self, words: set[str]) -> None:
        new = list(words)
        found = self.model.encode(new, num_threads=1)
        ids, ends = _bytes(chain.from_iterable(found)), [0, *accumulate(4 * len(own) for own in found)]
        self.ids.update(zip(new, (ids[start:end] for start, end in pairwise(ends))))
        self.ids[""] = self.lone_mark
        self.size += sum(map(len, new))

    def _words(self, text: str) -> list[str]:
        return _CUT.split(text) if text[0] == " " or "  " in text else text.split(" ")

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each text, with those for begin and end."""
        # Texts that hold the mark itself are rare, and segmented whole.
        words = [self._words(text) if text and self.apart and MARK not in text else None for text in texts]
        distinct = set().union(*filter(None, words))
        new = distinct.difference(self.ids)
        if len(self.ids) + len(new) > TABLE_WORDS or self.size > TABLE_BYTES:
            self.ids, self.size, new = {}, 0, distinct
        self._learn(new)
        return [b"".join((self.begin, *(map(self.ids.__getitem__, own) if own else [_bytes(self.model.encode(text or ""))]), self.end))
                for text, own in zip(texts, words)]


@functools.lru_cache(maxsize=1)
def _model(path: str) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=path)


def encode(docs: DataFrame, model_path: str) -> DataFrame:
    """doc_id and ``ids`` of every row's whole text: little-endian unsigned 32-bit numbers, with begin and end.

    The ids equal those of the library. Null and empty texts have those two ids only; repeated rows stay, other columns
    are ignored. All workers find the model at ``model_path``. Where a model's
    pieces cross marks, or it changes characters, whole texts are segmented instead.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable(_model(model_path))
        for batch in batches:
            # A few texts at a time, so that their ids don't pile up.
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                ids = pa.array(table.encode(part.column(1).to_pylist()), pa.binary())
                yield pa.RecordBatch.from_arrays([part.column(0), ids], names=["doc_id", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", docs["text"].cast("string").alias("text")).mapInArrow(run, f"doc_id {kind}, ids binary")


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """doc_id, ``ids`` and the ``text`` that they stand for; null ids give an empty text. The reverse of :func:`encode`."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model(model_path)
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                texts = [model.decode(array("I", ids.as_py() or b"").tolist()) for ids in part.column(1)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names=["doc_id", "ids", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {kind}, ids binary, text string")

"""Ids and texts equal those of the library on whole texts."""

from __future__ import annotations

import os
import random
from array import array

from sentencepiece import SentencePieceProcessor

from roadrisk.llm import sentence_pieces
from roadrisk.llm.sentence_pieces import WordTable, decode, encode


def _odd_texts():
    rng = random.Random(4)
    return ["".join(rng.choice("ab é漢😀\n\t▁.  ") for _ in range(rng.randint(0, 25))) for _ in range(400)]


def test_ids_and_decoded_texts_equal_the_library(spark, documents, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    texts = dict(enumerate([t for _, t in documents] + _odd_texts() + ["a ", " a", "<s> </s> <unk>", "x" * 20_000, "a\0b", None]))
    rows = [(i, t, b"other") for i, t in texts.items()] + [(0, texts[0], None), (None, "no id", None)]
    found = decode(encode(spark.createDataFrame(rows, "doc_id long, text string, ids binary"), path), path).collect()
    assert len(found) == len(rows)
    for row in found:
        ids = model.encode(texts[row["doc_id"]] or "" if row["doc_id"] is not None else "no id", add_bos=True, add_eos=True)
        assert row["ids"] == array("I", ids).tobytes() and row["text"] == model.decode(ids)
    assert encode(spark.createDataFrame([], "doc_id long, text string"), path).isEmpty()


def test_a_full_table_starts_anew(tokenizer_dir, monkeypatch):
    monkeypatch.setattr(sentence_pieces, "TABLE_WORDS", 5)
    model = SentencePieceProcessor(model_file=os.path.join(tokenizer_dir, "piece_bpe_32k.model"))
    table, texts = WordTable(model), ["one two three", "four five  six seven ", "one eight nine", "ten", "one two"]
    for text in texts:
        assert table.encode([text]) == [array("I", model.encode(text, add_bos=True, add_eos=True)).tobytes()]

"""The corpus queries: each applies one operator to a whole table of a data folder."""

from __future__ import annotations

import os
import secrets
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.llm import (
    fingerprints, licences, mixing, neighbours, ngram_join, packing, privacy, quality, repeats, sentence_pieces, token_files, whitening,
)
from roadrisk.llm.storage import written
from roadrisk.session import fresh_path
from roadrisk.sources.tables import table_path


#: The folder that holds the package.
_PACKAGE_HOME = str(Path(__file__).resolve().parents[2])


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of the data folder."""
    # Python workers find the package where it isn't installed but lies in the same place.
    spark.sparkContext.environment.setdefault("PYTHONPATH", _PACKAGE_HOME)
    return spark.read.parquet(table_path(data_dir, name))


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose word 5-grams overlap by four fifths or more."""
    return ngram_join.similar_groups(table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document piece in training sequences of 1024 tokens."""
    return packing.pack(table(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.json"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes from each document."""
    docs = table(spark, data_dir, "documents").select("doc_id", "source", mixing.count_words(F.col("text")).alias("size"))
    mixed = mixing.mix(written(docs, "document_sizes"), size=F.col("size"))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("copies") + F.col("extra")).alias("taken"), "source", "copies")


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as found in the token files written from the whole corpus."""
    folder = fresh_path(spark, "token_files")
    manifest = token_files.write_token_files(table(spark, data_dir, "documents"), folder, _tokenizer("word_bpe_49k.json"), 1)
    return token_files.read_token_files(spark, folder, manifest)


def unrepeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 50 words that earlier documents have."""
    return repeats.remove_repeats(table(spark, data_dir, "documents")).drop("removed")


def is_held_out(doc_id: Column) -> Column:
    """The fifth of all documents whose labels are kept for testing."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labels that aren't held out."""
    labels = table(spark, data_dir, "labels").where(~is_held_out(F.col("doc_id")))
    scored = quality.score_quality(table(spark, data_dir, "documents").select("doc_id", "text"), labels)
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of its half-replaced text, and how alike they are."""
    found = fingerprints.compare_with_edits(table(spark, data_dir, "documents"))
    own = {c: fingerprints.as_text(fingerprints.hashes(F.col(c))) for c in ("kept", "edited_kept")}
    return found.select("doc_id", "n_chars", "edited_sha256", own["kept"].alias("fingerprint"),
                        own["edited_kept"].alias("edited_fingerprint"), "near_edited", "near_next")


def surrogate_key() -> str:
    """The secret in ``SURROGATE_KEY``, or else one that nobody knows and no other run uses."""
    return os.environ.get("SURROGATE_KEY") or secrets.token_hex(16)


def private_text_replaced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with made-up data in place of personal data."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return privacy.replace_personal_data(docs, key=surrogate_key())


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty nearest vectors of every twentieth vector."""
    return neighbours.nearest(table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def licence_finds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices of every document, with a score for how complete the best notice is."""
    found = licences.scan_licences(table(spark, data_dir, "documents"))
    labels = lambda *columns: F.array_join(F.array_sort(F.array_distinct(F.concat(*[F.col(f"{c}.label") for c in columns]))), ",")
    # A phrase alone is a mention; a whole notice is certain.
    score = F.greatest(F.when(F.size("phrases") > 0, 0.5).otherwise(0.0), F.coalesce(F.array_max("notices.share"), F.lit(0.0)))
    return found.select("doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
                        F.array_min("phrases.first").alias("first_word"), F.array_max("phrases.first").alias("last_word"),
                        labels("phrases").alias("base_labels"), labels("phrases", "notices").alias("labels"), score.alias("score"))


def sentence_piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as SentencePiece ids, and as the text that they stand for."""
    docs = table(spark, data_dir, "documents")
    model = _tokenizer("piece_bpe_32k.model")
    decoded = sentence_pieces.decode(sentence_pieces.encode(docs, model), model)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along the four strongest components, and its distance from the mean in whole numbers."""
    found = whitening.whiten(table(spark, data_dir, "embeddings"))
    squares = F.zip_with("x", "sums", lambda x, s: F.try_multiply(F.col("n") * x - s, F.col("n") * x - s))
    deviation = F.aggregate(squares, F.lit(0).cast("long"), F.try_add)
    return found.select("vec_id", "n", deviation.alias("deviation"), "explained", "identity_error", F.posexplode("whitened").alias("i", "whitened")) \
        .select("vec_id", (F.col("i") + 1).alias("component"), "n", "deviation", "whitened",
                F.col("explained")[F.col("i")].alias("explained"), "identity_error")

"""Prepares a text corpus for language-model training, from raw documents to packed token sequences."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.llm import mixing, ngram_join, packing, privacy, quality
from roadrisk.llm.queries import is_held_out, surrogate_key, table
from roadrisk.llm.storage import written

#: Documents with a lower quality score are dropped.
LEAST_QUALITY = 0.3


def good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    labels = table(spark, sf_dir, "labels").where(~is_held_out(F.col("doc_id")))
    return quality.score_quality(docs, labels).where(F.col("score") >= LEAST_QUALITY).drop("score")


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of every group of near duplicates, the one with the smallest doc_id; one without only if no other has any.

    Rows are told apart by doc_id and text, as ids may be missing or repeated.
    Texts without words are in no group and stay.
    """
    rows = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    groups = ngram_join.similar_groups(rows.select(F.col("_row").alias("doc_id"), "text")).where("n_shingles > 0")
    counted = groups.groupBy(F.col("doc_id").alias("_row"), "component_id").agg(F.count("*").alias("n"))
    members = written(counted.join(rows.select("_row", "doc_id").distinct(), "_row"), "group_members")
    first = members.groupBy("component_id").agg(F.min_by("_row", F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("_row"))
    kept = rows.join(members.join(first, "_row", "left_anti").select("_row"), "_row", "left_anti")
    # Equal rows that share their doc_id, too, are rare; only they are brought together.
    equal = members.where("n > 1").select("_row")
    if not equal.isEmpty():
        kept = kept.join(equal, "_row", "left_anti").unionByName(kept.join(equal, "_row").dropDuplicates(["_row"]))
    return kept.select(docs.columns)


def no_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with made-up data in place of personal data."""
    safe = privacy.replace_personal_data(docs, key=surrogate_key())
    return safe.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def weighted_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources have their target sizes."""
    mixed = mixing.mix(docs)
    # A partial repetition keeps the leading words, with the white space between them.
    leading = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0)), 1, F.col("extra").cast("int")), "")
    whole = F.col("copies") + ((F.col("extra") == F.col("size")) & (F.col("size") > 0)).cast("int")
    repeated = mixed.where(whole > 0).withColumn("_copy", F.explode(F.sequence(F.lit(1), whole)))
    part = mixed.where((F.col("extra") > 0) & (F.col("extra") < F.col("size"))).withColumn("text", leading)
    return (repeated.select(docs.columns).unionByName(
        part.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of all documents in training sequences of 1024 tokens."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


#: Each stage takes (spark, docs, sf_dir) and works on all that the one before it kept.
STAGES = [
    ("quality", good_text),
    ("near_duplicates", one_of_each),
    ("personal_data", no_personal_data),
    ("source_mix", weighted_sources),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each result is written before the next stage reads it."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs

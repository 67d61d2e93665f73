"""Rankings, top-k and ordering helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadrisk.operators.collisions import has_death, has_injury
from roadrisk.operators.segments import FLAGS, SEGMENTS, segment_predicates, with_segments

#: Segments of the contributing-factor rankings: the report segments plus
#: injury and fatal collisions.
FACTOR_SEGMENTS = SEGMENTS + ("injury", "death")


def top_contributing_factors(facts: DataFrame, slots=(1, 2), k: int = 20,
                             segments=FACTOR_SEGMENTS) -> DataFrame:
    """The ``k`` most frequent factors per segment and vehicle slot, ranked separately.

    Factor text is compared exactly and NULL is a group. Ties go to the factor
    ascending, NULL last. Rows are first collapsed to (slot, factor, flags)
    counts, then expanded to segments; the ranking window sees one row per
    distinct factor, and ``rank <= k`` lets Spark keep only k rows per task.
    """
    slot_rows = F.array(*[F.struct(F.lit(s).alias("slot"), F.col(f"factor_{s}").alias("factor")) for s in slots])
    profile = (facts.select(*FLAGS, has_injury().alias("injury"), has_death().alias("death"), F.inline(slot_rows))
               .groupBy("slot", "factor", *FLAGS, "injury", "death").agg(F.count(F.lit(1)).alias("_n")))
    preds = {name: (F.col(name) if name in ("injury", "death") else segment_predicates((name,))[name])
             for name in segments}
    counts = (with_segments(profile, preds)
              .groupBy("segment", "slot", "factor").agg(F.sum("_n").cast("long").alias("collisions")))
    w = Window.partitionBy("segment", "slot").orderBy(F.desc("collisions"), F.asc_nulls_last("factor"))
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("segment", F.col("slot").cast("int").alias("slot"), F.col("rank").cast("int").alias("rank"),
                    "factor", "collisions"))


def tag_frequencies(posts: DataFrame, path: str = "entities.hashtags.text") -> DataFrame:
    """Occurrences of each nested tag, compared exactly; repeats within a post count."""
    return (posts.select(F.explode(F.col(path)).alias("hashtag"))
            .where(F.col("hashtag").isNotNull())
            .groupBy("hashtag").agg(F.count(F.lit(1)).alias("occurrences")))


def preview_rows(df: DataFrame, n: int = 20) -> DataFrame:
    """Any ``n`` rows."""
    return df.limit(n)

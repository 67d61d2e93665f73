"""Mixing sources to target weights, with a limit on how often a source repeats."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadrisk.llm.storage import written

#: Groups of documents of each source over which fractional repetitions are summed.
BUCKETS = 4096


def fill_to_caps(weights: list[float], caps: list[float], total: float) -> list[float]:
    """Share ``total`` by weight; what exceeds a cap is shared again among the others.

    When every source is at its cap, less than ``total`` is handed out.
    """
    shares, free = [0.0] * len(caps), {i for i, w in enumerate(weights) if w > 0}
    left = total
    while free:
        weight = sum(weights[i] for i in free)
        full = {i for i in free if left * weights[i] / weight >= caps[i]}
        if not full:
            for i in free:
                shares[i] = left * weights[i] / weight
            break
        for i in full:
            shares[i] = float(caps[i])
        left -= sum(caps[i] for i in full)
        free -= full
    return shares


def count_words(text: Column) -> Column:
    """Words between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def mix(docs: DataFrame, weights=(5, 2, 1), share: float = 1.5, max_epochs: float = 2.0, seed: int = 17,
        size: Column | None = None) -> DataFrame:
    """How often to repeat each document so that sources reach their target sizes.

    Sources in code-point order, null last, take ``weights`` in turn and share
    ``share`` times the words of all documents; no source exceeds
    ``max_epochs`` times its own. A source at r times its size takes every
    document floor(r) times; in an order drawn from ``seed``, documents are
    taken once more until the target is met, the last of them in part.

    ``size`` tells the words of each document where they have been counted before.

    Adds to ``docs``: size (words), source_size, target, copies (whole repetitions) and extra (leading words of
    one more). Null and empty texts have size 0; a null source is a source of
    its own; repeated rows count as often as they occur; other columns with
    these names are replaced. Only one row per source passes through the driver.
    """
    sized = docs.withColumn("size", count_words(F.col("text")) if size is None else size).drop("source_size", "target", "copies", "extra") \
        .withColumn("_draw", F.xxhash64(F.lit(seed), F.col("doc_id"))).withColumn("_bucket", F.pmod("_draw", F.lit(BUCKETS)))
    in_source = Window.partitionBy("source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = written(sized.groupBy("source", "_bucket").agg(F.sum("size").alias("n"))
                      .withColumn("before", F.coalesce(F.sum("n").over(in_source), F.lit(0))), "source_buckets")
    totals = sorted(((r["source"], r["n"]) for r in buckets.groupBy("source").agg(F.sum("n").alias("n")).collect()),
                    key=lambda r: (r[0] is None, r[0] or ""))
    sizes = [n for _, n in totals]
    targets = fill_to_caps([weights[i % len(weights)] for i in range(len(sizes))], [max_epochs * n for n in sizes],
                           share * sum(sizes))
    plan = docs.sparkSession.createDataFrame(
        [(s, n, t, *(divmod(round(t), n) if n else (0, 0))) for (s, n), t in zip(totals, targets)],
        "_source string, source_size long, target double, copies int, _part long")
    own = F.col("source").eqNullSafe(F.col("_source"))
    # The bucket in which a source's partial repetition ends.
    ends = (buckets.join(F.broadcast(plan), own)
            .where((F.col("before") < F.col("_part")) & (F.col("_part") <= F.col("before") + F.col("n")))
            .select(F.col("_source").alias("_in"), F.col("_bucket").alias("_last"), F.col("before").alias("_before")))
    planned = (sized.join(F.broadcast(plan), own)
               .join(F.broadcast(ends), F.col("_source").eqNullSafe(F.col("_in")), "left"))
    at_end = F.coalesce(F.col("_bucket") == F.col("_last"), F.lit(False))
    whole = planned.where(~at_end).withColumn("extra", F.when(F.col("_bucket") < F.col("_last"), F.col("size")).otherwise(0))
    in_order = Window.partitionBy("_source").orderBy("_draw", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("_part") - F.col("_before") - F.coalesce(F.sum("size").over(in_order), F.lit(0))
    cut = planned.where(at_end).withColumn("extra", F.greatest(F.lit(0), F.least(F.col("size"), left)))
    return whole.unionByName(cut).drop("_draw", "_bucket", "_source", "_part", "_in", "_last", "_before")

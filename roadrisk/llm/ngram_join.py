"""Near duplicates: a set-similarity join on word n-grams by prefix filtering.

Two sets with Jaccard similarity of at least t share one of the first
n - ceil(t n) + 1 grams of both, in any fixed order of all grams. The rarest
grams come first, so few documents meet. The join works in these steps:

1. Count all grams in a table of fixed size (a gram may share its counter, which
   changes the order but never the result) and take each document's prefix.
2. Put equal sets together and bring the others together on prefix grams that
   sets of similar sizes share.
3. Compare families, documents that meet one another or the same others, in
   blocks of bounded size. An index of a block's grams counts what its documents
   share, and only links that connect them leave the task.
4. Pair documents of different families that share a prefix gram, pass the
   length and positional filters, and aren't connected yet. Each pair is
   verified once.

So thousands of near copies are never expanded into pairs, and no link that
would connect two groups is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadrisk.llm.components import components
from roadrisk.llm.storage import written
from roadrisk.llm.words import FOLDED_BYTES, SPACED, grams, words

#: The gram counters: 2**COUNTER_BITS numbers, which every task holds.
COUNTER_BITS = 21
_CHUNK = 1 << 16

#: Size of the table of document ids that a join of texts needs: 2**ID_BITS bits.
ID_BITS = 23

#: Most documents and grams of a block; larger families are cut into blocks, and those are compared in pairs.
BLOCK_DOCS, BLOCK_GRAMS = 3_000, 3_000_000


def shingles(text: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of each text; of a shorter text, one hash of all its words."""
    for part in words(text, SPACED, FOLDED_BYTES):
        for _, own in part:
            found = part.hashes[own]
            yield np.unique(grams(found, min(size, len(found)))) if len(found) else found


def set_key(grams: np.ndarray) -> int:
    """Names a set of grams."""
    return int(np.uint64(xxhash.xxh3_64_intdigest(grams.tobytes())).astype(np.int64))


def range_counts(grams: np.ndarray) -> np.ndarray:
    """How many grams lie in each of 64 ranges of the hash."""
    return np.bincount((grams >> np.uint64(58)).astype(np.int64), minlength=64)


def prefix_length(n, percent: int):
    """Grams of a set of n that any set with the given similarity must touch."""
    return n - -(-n * percent // 100) + 1


def count_grams(docs: DataFrame, size: int) -> np.ndarray:
    """How often grams occur in the corpus, by the lowest bits of their hash."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in batches:
            for part in words(batch["text"], SPACED, FOLDED_BYTES):
                found = grams(part.hashes, size)
                ends = np.repeat(part.first[1:], np.diff(part.first))[:len(found)]
                found = found[np.arange(len(found)) + size <= ends]  # none across two documents
                counts += np.bincount(found & np.uint64(len(counts) - 1), minlength=len(counts))
        yield from _chunks(enumerate(counts.reshape(-1, _CHUNK)))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, width, data in zip(*(batch[c].to_pylist() for c in ("chunk", "width", "counts"))):
                sums[chunk] = sums.get(chunk, 0) + np.frombuffer(data, f"<u{width}").astype(np.int64)
        yield from _chunks(sums.items())

    schema = "chunk int, width int, counts binary"
    out = np.zeros(((1 << COUNTER_BITS) // _CHUNK, _CHUNK), np.int64)
    for row in docs.select("text").mapInArrow(count, schema).repartition("chunk").mapInArrow(add, schema).toLocalIterator():
        out[row["chunk"]] = np.frombuffer(row["counts"], f"<u{row['width']}")
    return out.reshape(-1)


def _chunks(parts) -> Iterator[pa.RecordBatch]:
    """Rows of counters, each in the narrowest integers that hold it; empty ones are left out."""
    for chunk, counts in parts:
        if most := int(counts.max()):
            width = next(w for w in (1, 2, 4, 8) if most < 1 << 8 * w)
            yield pa.RecordBatch.from_pylist([{"chunk": int(chunk), "width": width, "counts": counts.astype(f"<u{width}").tobytes()}],
                                             pa.schema([("chunk", pa.int32()), ("width", pa.int32()), ("counts", pa.binary())]))


def prefixes(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Each document's number of grams, a hash of the whole set, and the set's rarest grams.

    A task lists the rarest grams of equal sets once.
    """
    counts = docs.sparkSession.sparkContext.broadcast(count_grams(docs, size).astype(np.uint32))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, seen = counts.value, set()
        for batch in batches:
            sizes, keys, rare, ranges = [], [], [], []
            for own in shingles(batch["text"], size):
                sizes.append(len(own))
                keys.append(set_key(own))
                ranges.append(range_counts(own).astype("<i4").tobytes())
                if keys[-1] in seen or not len(own):
                    rare.append(own[:0])
                    continue
                seen.add(keys[-1])
                order = np.argsort(table[own & np.uint64(len(table) - 1)], kind="stable")
                rare.append(own[order[:prefix_length(len(own), percent)]])
            offsets = np.cumsum([0, *map(len, rare)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()),
                 pa.ListArray.from_arrays(offsets, np.concatenate([*rare, np.zeros(0, np.uint64)]).view(np.int64)), pa.array(ranges, pa.binary())],
                names=["doc_id", "n_shingles", "key", "prefix", "ranges"])

    return docs.mapInArrow(run, "doc_id long, n_shingles long, key long, prefix array<long>, ranges binary")


class _Profile:
    """A set of grams with its counts by range of the hash, which bound what it shares with another set."""

    __slots__ = ("grams", "key", "ranges")

    def __init__(self, key: int, grams: np.ndarray):
        self.key, self.grams = key, grams
        self.ranges = range_counts(grams)

    def similar(self, other: _Profile, percent: int) -> bool:
        a, b = len(self.grams), len(other.grams)
        if 100 * min(a, b) < percent * max(a, b):
            return False
        # Suffix filter: grams in different ranges can't be equal.
        most = int(np.minimum(self.ranges, other.ranges).sum())
        if 100 * most < percent * (a + b - most):
            return False
        shared = len(np.intersect1d(self.grams, other.grams, assume_unique=True))
        return 100 * shared >= percent * (a + b - shared)


def connecting_links(keys: list[int], sets: list[np.ndarray], sides: list[bool], percent: int) -> list[tuple[int, int]]:
    """Enough links between similar sets to connect all that are similar.

    Where sets are of two ``sides``, only those of different sides are compared.
    """
    n, sizes = len(keys), np.array([len(s) for s in sets])
    _, gram, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(n), sizes)[np.argsort(gram, kind="stable")]
    starts, side = np.cumsum(counts) - counts, np.array(sides)
    group, links, at = np.arange(n), [], np.cumsum(sizes) - sizes
    for i in range(n - 1):
        own = gram[at[i]:at[i] + sizes[i]]
        own = own[counts[own] > 1]
        lengths = counts[own]
        places = np.arange(lengths.sum()) + np.repeat(starts[own] - np.cumsum(lengths) + lengths, lengths)
        shared = np.bincount(owner[places], minlength=n)
        similar = 100 * shared >= percent * (sizes + sizes[i] - shared)
        similar &= (np.arange(n) > i) & ((side != side[i]) if side.any() and not side.all() else True)
        for other in np.flatnonzero(similar):
            if group[other] != group[i]:
                links.append((keys[i], keys[other]))
                group[group == group[other]] = group[i]
    return links


def link_families(members: DataFrame, size: int, percent: int) -> DataFrame:
    """Links within families; ``members`` has family, key, n_shingles and text."""
    parts = members.groupBy("family").agg(F.greatest(
        F.ceil(F.count("*") / (BLOCK_DOCS // 2)), F.ceil(F.sum("n_shingles") / (BLOCK_GRAMS // 2))).alias("parts"))
    own = F.pmod("key", F.col("parts"))
    blocks = (members.join(parts, "family").withColumn("part", F.when(F.col("parts") > 2, own).otherwise(0))
              .withColumn("other", F.explode(F.when(F.col("parts") > 2, F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
                                             .otherwise(F.array(F.lit(0).cast("long")))))
              .select("family", F.least("part", "other").alias("a"), F.greatest("part", "other").alias("b"),
                      (F.col("part") > F.col("other")).alias("side"), "key", "text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held = None, ([], [], [])
        for batch in batches:
            rows = zip(zip(*(batch[c].to_pylist() for c in ("family", "a", "b"))), batch["key"].to_pylist(), batch["side"].to_pylist(),
                       shingles(batch["text"], size))
            for own, key, side, found in rows:
                if own != block:
                    if len(held[0]) > 1:
                        yield _pairs(connecting_links(*held, percent))
                    block, held = own, ([], [], [])
                if set_key(found) == key:  # else another text under the same doc_id
                    for column, value in zip(held, (key, found, side)):
                        column.append(value)
        if len(held[0]) > 1:
            yield _pairs(connecting_links(*held, percent))

    return (blocks.repartition("family", "a", "b").sortWithinPartitions("family", "a", "b").mapInArrow(run, "a long, b long"))


def plausible(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs that pass the suffix filter: grams in different ranges of the hash can't be equal.

    It rules out most unrelated pairs before any text is moved for them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (np.stack([np.frombuffer(r, "<i4") for r in batch[c].to_pylist()]).astype(np.int64) for c in ("ranges_a", "ranges_b"))
                most, total = np.minimum(a, b).sum(1), a.sum(1) + b.sum(1)
                yield batch.filter(pa.array(100 * most >= percent * (total - most))).select(["a", "b"])

    own = lambda c: sets.select(F.col("key").alias(c), F.col("ranges").alias(f"ranges_{c}"))
    return pairs.join(own("a"), "a").join(own("b"), "b").mapInArrow(run, "a long, b long")


def verify(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) of keys whose texts are similar."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None, None
        for batch in batches:
            links = []
            for row, (a, b) in enumerate(zip(batch["a"].to_pylist(), batch["b"].to_pylist())):
                # Rows come in order of b; where ids repeat, a text of another set may stand among them.
                if held[0] != b or set_key(held[1].grams) != b:
                    held = b, _Profile(b, next(shingles(batch["text_b"].slice(row, 1), size)))
                one = _Profile(a, next(shingles(batch["text_a"].slice(row, 1), size)))
                if set_key(one.grams) == a and set_key(held[1].grams) == b and held[1].similar(one, percent):
                    links.append((a, b))
            yield _pairs(links)

    own = lambda c: texts.select(F.col("key").alias(c), F.col("text").alias(f"text_{c}"))
    return pairs.join(own("a"), "a").join(own("b"), "b").select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def _pairs(links: list[tuple[int, int]]) -> pa.RecordBatch:
    a, b = zip(*links) if links else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def unconnected_pairs(shared: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets that may be similar but lie in different families and groups.

    ``shared`` has the prefix grams that several sets have: gram, key, n_shingles,
    family and pos, the gram's place in the set's order. A gram whose sets all lie
    in one group or family gives no pair. Otherwise only sets outside the gram's
    largest group are paired with the rest.
    """
    same_gram = Window.partitionBy("gram")
    spanning = written(shared.withColumns({"low": F.min("family").over(same_gram), "high": F.max("family").over(same_gram)})
                       .where("low != high").select("gram", "key", "n_shingles", "pos", "family"), "spanning_grams")
    labelled = spanning.join(groups, F.col("key") == F.col("node"), "left") \
        .select("gram", "key", "n_shingles", "pos", "family", F.coalesce("component", "key").alias("label"))
    largest = (labelled.groupBy("gram", "label").agg(F.count("*").alias("n"))
               .groupBy("gram").agg(F.max_by("label", F.struct("n", "label")).alias("largest"), F.count("*").alias("labels"))
               .where("labels > 1").select("gram", "largest"))
    open_grams = written(labelled.join(largest, "gram"), "open_grams")
    x = open_grams.where("label != largest").select("gram", *(F.col(c).alias(f"x_{c}") for c in ("key", "n_shingles", "pos", "family", "label")))
    both = x.join(open_grams, "gram").where(
        (F.col("x_label") != F.col("label")) & (F.col("x_family") != F.col("family"))
        & ((F.col("label") == F.col("largest")) | (F.col("x_key") < F.col("key")))
        & (100 * F.least("x_n_shingles", "n_shingles") >= percent * F.greatest("x_n_shingles", "n_shingles")))
    first = F.col("x_key") < F.col("key")
    pick = lambda c, d: F.when(first, F.col(c)).otherwise(F.col(d))
    ordered = both.select(*(pick(f"x_{c}", c).alias(f"a_{c}") for c in ("key", "n_shingles", "pos")),
                          *(pick(c, f"x_{c}").alias(f"b_{c}") for c in ("key", "n_shingles", "pos")))
    # Positional filter: beyond the last shared prefix gram, at most all of the shorter rest is shared.
    found = ordered.groupBy(F.col("a_key").alias("a"), F.col("b_key").alias("b")).agg(
        F.count("*").alias("met"), F.first("a_n_shingles").alias("n_a"), F.first("b_n_shingles").alias("n_b"),
        F.max("a_pos").alias("last_a"), F.max("b_pos").alias("last_b"))
    most = F.col("met") + F.least(F.col("n_a") - 1 - F.col("last_a"), F.col("n_b") - 1 - F.col("last_b"))
    return found.where(100 * most >= percent * (F.col("n_a") + F.col("n_b") - most)).select("a", "b")


def of_like_size(shared: DataFrame, percent: int) -> DataFrame:
    """Rows of ``shared`` (gram, key, n_shingles) whose gram also has another set of a similar size.

    Only the next smaller and the next larger set need a look: all others are further away.
    """
    by_size = Window.partitionBy("gram").orderBy("n_shingles")
    near = lambda small, large: F.coalesce(100 * small >= percent * large, F.lit(False))
    size = F.col("n_shingles")
    return (shared.withColumns({"smaller": F.lag(size).over(by_size), "larger": F.lead(size).over(by_size)})
            .where(near(F.col("smaller"), size) | near(size, F.col("larger"))).drop("smaller", "larger"))


def only_ids(docs: DataFrame, members: DataFrame, column: str = "doc_id") -> DataFrame:
    """``column`` and text of ``docs``, without most rows that ``members`` lacks, so that fewer texts are moved for a join.

    Works with a bit table of fixed size, into which ids are hashed.
    """
    place = F.pmod(F.xxhash64(column), F.lit(1 << ID_BITS))
    rows = (members.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("word"))
            .agg(F.expr("bit_or(shiftleft(1L, cast(place % 64 as int)))").alias("bits")))
    table = np.zeros(1 << ID_BITS - 6, np.int64)
    for batch in rows.toArrow().to_batches():
        table[batch["word"].to_numpy()] = batch["bits"].to_numpy()
    bits = docs.sparkSession.sparkContext.broadcast(table)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch["place"].to_numpy()
            yield batch.filter(pa.array((bits.value[at >> 6] >> (at & 63) & 1).astype(bool))).select([column, "text"])

    return docs.where(F.col(column).isNotNull()).select(column, "text", place.alias("place")).mapInArrow(run, f"{column} long, text string")


def similar_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents connected by near-duplicate links.

    ``docs`` has doc_id and text. Words are what lies between ASCII white
    space, with A-Z in lower case; a document's set has its distinct runs of
    ``size`` words, or all its words as one run if there are fewer. Two
    documents link when 100 * shared grams >= ``percent`` * grams of either.

    Returns doc_id, n_shingles (the set's size) and component_id, the smallest
    doc_id reachable by links. Null and blank texts have no grams and stay
    alone; repeated rows are returned as often as they occur; a null doc_id
    never names a group, and a text that only has null ids links with equal
    sets alone; other columns are ignored. Sets are told apart by 64-bit hashes.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sets = written(prefixes(docs, size, percent), "sets")
    same_gram = Window.partitionBy("gram")
    repeated = (sets.select("key", "n_shingles", F.posexplode("prefix").alias("pos", "gram"))
                .withColumns({"first": F.min("key").over(same_gram), "last": F.max("key").over(same_gram)})
                .where("first != last").drop("first", "last").distinct())
    shared = written(of_like_size(repeated, percent).withColumn("first", F.min("key").over(same_gram)), "shared_grams")
    distinct = sets.where("n_shingles > 0").groupBy("key").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"),
                                                                       F.first("ranges").alias("ranges"))
    nearest = shared.groupBy("key").agg(F.min("first").alias("family"))
    meeting = shared.join(nearest, "key").groupBy("gram").agg(F.min("family").alias("family"))
    families = written(shared.join(meeting, "gram").groupBy("key").agg(F.min("family").alias("family")), "families")
    shared = shared.join(families, "key")
    members = written(families.join(distinct, "key"), "family_members")
    texts = written(members.drop("ranges").join(only_ids(docs, members), "doc_id"), "family_texts")
    links = written(link_families(texts.select("family", "key", "n_shingles", "text"), size, percent), "family_links")
    pairs = written(plausible(unconnected_pairs(shared, components(links), percent), members, percent), "pairs")
    paired = only_ids(texts, pairs.select(F.explode(F.array("a", "b")).alias("key")), "key")
    groups = components(links.unionByName(verify(pairs, paired, size, percent)))
    named = distinct.join(groups, F.col("key") == F.col("node"), "left").select(
        "key", "doc_id", F.coalesce("component", "key").alias("label"))
    names = named.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    return (sets.join(named.select("key", "label").join(names, "label").drop("label"), "key", "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
                    .alias("component_id")))

"""Document fingerprints by winnowing, in built-in Spark expressions only.

A text's grams are its runs of ``gram`` characters, each with a hash; white space
doesn't count. Of every ``window`` neighbouring grams the one with the smallest hash
is kept, the rightmost if several tie. So two texts that share ``gram + window - 1``
characters in a row always share a kept gram, in scripts with and without spaces,
and runs shorter than ``gram`` characters never count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GRAM, WINDOW = 12, 12

#: A kept gram is one number: 40 bits of hash, then 24 bits that fall as the position grows.
_PLACES = 1 << 24


def _once(value: Column, step) -> Column:
    """``step(value)``; a step may refer to its value several times, as a lambda's argument it is computed once."""
    return F.element_at(F.transform(F.array(value), step), 1)


def unspaced(text: Column) -> Column:
    """``text`` without ASCII white space."""
    return F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")


def winnow(text: Column, gram: int = GRAM, window: int = WINDOW) -> Column:
    """The kept grams of a text in order, as numbers for :func:`hashes` and :func:`positions`.

    A text of fewer than ``gram`` characters has one gram of all of them; null and
    blank texts have none.
    """
    # Four bytes a character: any gram is found without a walk through the text.
    characters = F.encode(unspaced(F.coalesce(text, F.lit(""))), "UTF-32")

    def grams(own: Column) -> Column:
        size = (F.octet_length(own) / 4).cast("int")
        count = F.greatest(size - gram + 1, F.least(size, F.lit(1)))
        return F.when(count > 0, F.transform(F.sequence(F.lit(0), count - 1), lambda i: F.shiftleft(
            F.xxhash64(F.substring(own, i * 4 + 1, F.lit(4 * gram))), 24) + (_PLACES - 1) - i % _PLACES)).otherwise(F.array().cast("array<bigint>"))

    def smallest(own: Column) -> Column:
        """The smallest gram of every window, from those of shorter windows."""
        found, span = own, 1
        while span < window:
            step = min(span, window - span)
            # Past the end there are nulls, which least() passes over.
            found = _once(found, lambda a: F.zip_with(a, F.slice(a, step + 1, F.size(a)), lambda x, y: F.least(x, y)))
            span += step
        return F.array_distinct(F.slice(found, 1, F.greatest(F.size(own) - window + 1, F.lit(1))))

    return _once(_once(characters, grams), smallest)


def hashes(kept: Column) -> Column:
    """The hashes of kept grams."""
    return F.transform(kept, lambda v: F.shiftrightunsigned(v, 24))


def positions(kept: Column) -> Column:
    """The place of each kept gram's first character (counted from 0 without white space, modulo 2**24)."""
    return F.transform(kept, lambda v: (_PLACES - 1) - F.pmod(v, F.lit(_PLACES)))


def likeness(a: Column, b: Column) -> Column:
    """Share of the hashes of either fingerprint that both have; 1 if neither has any."""
    shared, total = F.size(F.array_intersect(a, b)), F.size(F.array_union(a, b))
    return F.when(total == 0, 1.0).otherwise(shared / total)


def as_text(own: Column) -> Column:
    """A fingerprint's hashes in order, ten hexadecimal digits each."""
    return F.array_join(F.transform(own, lambda h: F.lpad(F.hex(h), 10, "0")), "")


def _spliced(start: Column, kept: Column, head: Column, head_kept: Column) -> Column:
    """``winnow(start + head)``, where ``kept`` and ``head_kept`` are of texts that begin with ``start`` and ``head``.

    Only windows near the ends of both parts are looked at anew. Both parts are
    without white space and shorter than 2**24 characters together.
    """
    reach = GRAM + WINDOW - 1  # characters of a window
    size, more = F.char_length(start), F.char_length(head)
    place = lambda v: (_PLACES - 1) - F.pmod(v, F.lit(_PLACES))
    moved = lambda own, by: F.transform(own, lambda v: v - by)
    long = more > 2 * reach
    before = F.greatest(size - 2 * reach, F.lit(0))
    seam = moved(winnow(F.concat(F.right(start, F.lit(2 * reach)), F.left(head, F.lit(2 * reach)))), before)
    end = moved(winnow(F.right(head, F.lit(2 * reach))), size + more - 2 * reach)
    return F.concat(
        F.filter(kept, lambda v: place(v) <= size - reach),
        F.filter(seam, lambda v: (place(v) > size - reach) & (~long | (place(v) < size + WINDOW - 1))),
        F.when(long, F.concat(
            moved(F.filter(head_kept, lambda v: (place(v) >= WINDOW - 1) & (place(v) <= more - reach)), size),
            F.filter(end, lambda v: place(v) > size + more - reach))).otherwise(F.array().cast("array<bigint>")))


def _with_next(texts: DataFrame) -> DataFrame:
    """``texts`` with ``kept`` and ``next``: text and kept of the next document in descending doc_id.

    Documents move once, in groups of neighbouring ids; each group also gets the
    first document of the group after it.
    """
    ids = texts.select("doc_id").where("doc_id is not null")
    size = max(32, ids.count() // 1000)
    numbered = ids.orderBy(F.desc("doc_id")).withColumn("number", F.monotonically_increasing_id())
    firsts = list(dict.fromkeys(r[0] for r in numbered.where((F.col("number") % (1 << 33)) % size == 0).orderBy("number").collect()))
    spot = lambda group, guest: F.struct(group.cast("int").alias("group"), F.lit(guest).alias("guest"))
    # Rows without doc_id have no next document and go anywhere.
    spots = F.array(spot(-F.pmod(F.monotonically_increasing_id(), F.lit(1000)), False))
    if firsts:
        known = F.array(*map(F.lit, firsts))
        group = F.size(F.filter(known, lambda first: first >= F.col("doc_id")))
        spots = F.when(F.col("doc_id").isNull(), spots).otherwise(_once(group, lambda g: F.when(
            F.get(known, g - 1) == F.col("doc_id"), F.array(spot(g, False), spot(F.when(g > 1, g - 1).otherwise(len(firsts)), True)))
            .otherwise(F.array(spot(g, False)))))
    dealt = texts.select("doc_id", "text", F.inline(spots)).repartition("group").withColumn("kept", winnow(F.col("text")))
    order = F.dense_rank().over(Window.partitionBy("group").orderBy("guest", F.desc("doc_id")))
    following = F.min(F.struct("text", "kept")).over(Window.partitionBy("group").orderBy("order").rangeBetween(1, 1))
    return dealt.withColumn("order", order).withColumn("next", following).where("not guest").withColumn(
        "next", F.when(F.col("doc_id").isNotNull(), F.col("next"))).drop("group", "guest", "order")


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every document, an edited form of it, and compare them.

    ``docs`` has doc_id and text. The edited text has its last floor(n / 2)
    characters replaced by the first as many (or all) of the next document in
    descending doc_id, the first document following the last.

    Returns doc_id, n_chars, edited_sha256, kept and edited_kept (see
    :func:`winnow`), near_edited and near_next: the fingerprint's likeness to that
    of the edited text and of the next document. Null texts count as empty. Rows
    that share a doc_id share their next document; where that id is repeated,
    its smallest row is taken. A row without doc_id has an empty next document.
    """
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    half = F.expr("char_length(text) div 2").cast("int")
    both = _with_next(texts).select(
        "doc_id", "text", "kept", F.left("text", F.char_length("text") - half).alias("start"),
        F.coalesce(F.left("next.text", half), F.lit("")).alias("head"),
        F.coalesce("next.kept", F.array().cast("array<bigint>")).alias("next_kept"))
    edited = F.concat("start", "head")
    parts = F.struct(unspaced(F.col("start")).alias("start"), unspaced(F.col("head")).alias("head"))
    edited_kept = F.when(F.char_length(edited) < _PLACES, _once(parts, lambda p: _spliced(p["start"], F.col("kept"), p["head"], F.col("next_kept")))) \
        .otherwise(winnow(edited))
    return both.select("doc_id", F.char_length("text").cast("long").alias("n_chars"), F.sha2(edited, 256).alias("edited_sha256"),
                       "kept", edited_kept.alias("edited_kept"), "next_kept") \
        .select("doc_id", "n_chars", "edited_sha256", "kept", "edited_kept",
                likeness(hashes(F.col("kept")), hashes(F.col("edited_kept"))).alias("near_edited"),
                likeness(hashes(F.col("kept")), hashes(F.col("next_kept"))).alias("near_next"))

"""Near duplicates, repeated passages, fingerprints and licences against brute force."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from roadrisk.llm.automaton import SuffixAutomaton
from roadrisk.llm.fingerprints import compare_with_edits, hashes, positions, winnow
from roadrisk.llm.licences import NOTICES, PHRASES, scan_licences
from roadrisk.llm.ngram_join import connecting_links, of_like_size, set_key, shingles, similar_groups, verify
from roadrisk.llm.repeats import remove_repeats
from roadrisk.llm.words import ALPHANUMERIC, FOLDED_BYTES, words

SPACED = re.compile("[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _shingles(text):
    found = SPACED.findall((text or "").translate(LOWER))
    return frozenset(tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))) if found else frozenset()


def _groups(sets):
    """Smallest reachable id of every document, by comparing all pairs."""
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return group


def test_words_split_like_a_pattern():
    texts = ["", "a  b\tc\n", "Été ÉTÉ été", " x", "MIT-License 4.0", None, "no break"]
    for in_word, pattern in ((None, SPACED), (ALPHANUMERIC, re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"))):
        parts = list(words(pa.array(texts), *([in_word, FOLDED_BYTES] if in_word is not None else [])))
        found = [[bytes(p.data[a:b]).decode() for a, b in zip(p.starts[own], p.ends[own])] for p in parts for _, own in p]
        expected = pattern.findall
        if in_word is not None:
            assert [[w.translate(LOWER) for w in f] for f in found] == [expected((t or "").translate(LOWER)) for t in texts]
        else:
            assert found == [expected(t or "") for t in texts]


def test_near_duplicate_groups_equal_brute_force(docs, documents):
    sets = {i: _shingles(t) for i, t in documents}
    found = {r["doc_id"]: r for r in similar_groups(docs.withColumns({"key": F.lit(1), "prefix": F.lit("x")})).collect()}
    assert {i: r["n_shingles"] for i, r in found.items()} == {i: len(s) for i, s in sets.items()}
    assert {i: r["component_id"] for i, r in found.items()} == _groups(sets)


def test_near_duplicates_with_null_and_repeated_ids(spark):
    text = " ".join(f"w{i}" for i in range(40))
    rows = [(None, text), (3, text), (3, text), (3, "another text"), (5, text + " end")]
    found = similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["n_shingles"], r["component_id"]) for r in found) == [(0, 36, 3), (3, 1, 3), (3, 36, 3), (3, 36, 3), (5, 37, 3)]


def test_links_are_found_among_other_texts_of_the_same_id(spark):
    a = " ".join(f"w{i}" for i in range(40))
    b = a + " end"
    key = lambda text: int(set_key(np.unique(next(shingles(pa.array([text]), 5)))))
    texts = [(key(a), a), (key(b), "another text"), (key(b), b), (key(b), "a third text")]
    pairs = spark.createDataFrame([(key(a), key(b))], "a long, b long")
    found = verify(pairs, spark.createDataFrame(texts, "key long, text string").coalesce(1), 5, 80).collect()
    assert {tuple(r) for r in found} == {(key(a), key(b))}


def test_grams_are_kept_where_a_set_of_similar_size_has_them(spark):
    rng = random.Random(4)
    rows = [(rng.randrange(60), key, rng.randrange(1, 60)) for key in range(200)]
    found = of_like_size(spark.createDataFrame(rows, "gram long, key long, n_shingles long"), 80).collect()
    like = lambda a, b: a[0] == b[0] and a[1] != b[1] and 100 * min(a[2], b[2]) >= 80 * max(a[2], b[2])
    assert sorted(map(tuple, found)) == sorted(r for r in rows if any(like(r, other) for other in rows)) and 0 < len(found) < 200


def test_connecting_links_join_what_is_similar():
    rng = np.random.default_rng(1)
    base = rng.choice(10_000, 100, replace=False).astype(np.uint64)
    sets = [np.unique(np.r_[base[rng.permutation(100)[:92]], rng.integers(20_000, 30_000, 4).astype(np.uint64)]) for _ in range(40)]
    expected = _groups({i: frozenset(s.tolist()) for i, s in enumerate(sets)})
    links = connecting_links(list(range(40)), sets, [False] * 40, 80)
    group = {i: i for i in range(40)}
    for a, b in links:
        low, high = sorted((group[a], group[b]))
        group = {i: low if g == high else g for i, g in group.items()}
    assert group == expected and len(links) < 40
    sides = [i % 2 == 0 for i in range(40)]
    assert all(sides[a] != sides[b] for a, b in connecting_links(list(range(40)), sets, sides, 80))


def test_matching_statistics_equal_a_search():
    rng = random.Random(2)
    references = [[rng.randrange(3) for _ in range(rng.randrange(1, 12))] for _ in range(6)]
    automaton = SuffixAutomaton(references)
    text = [rng.randrange(4) for _ in range(200)]
    has = lambda run: any(run == r[i:i + len(run)] for r in references for i in range(len(r)))
    for at, (length, _) in enumerate(automaton.matches(text), 1):
        assert length == max((n for n in range(at + 1) if n == 0 or has(text[at - n:at])), default=0)


def test_repeated_passages_equal_brute_force(docs, documents):
    first, expected = {}, {}
    for i, text in documents:
        own = SPACED.findall(text or "")
        keep = [True] * len(own)
        for j in range(len(own) - 49):
            if first.setdefault(tuple(own[j:j + 50]), i) < i:
                keep[j:j + 50] = [False] * 50
        kept = " ".join(w for w, k in zip(own, keep) if k)
        expected[i] = (len(own), keep.count(False), hashlib.sha256(kept.encode()).hexdigest())
    found = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_sha256"]) for r in remove_repeats(docs).collect()}
    assert found == expected and sum(n for _, n, _ in found.values()) > 500


def test_fingerprints_and_edits(docs, documents):
    found = {r["doc_id"]: r for r in compare_with_edits(docs).collect()}
    order = sorted(documents, reverse=True)
    for k, (i, text) in enumerate(order):
        text, following = text or "", order[(k + 1) % len(order)][1] or ""
        edited = text[:len(text) - len(text) // 2] + following[:len(text) // 2]
        assert (found[i]["n_chars"], found[i]["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert found[i]["near_edited"] == 1 or edited != text
    same = {}
    for i, text in documents:
        same.setdefault(text, set()).add(tuple(found[i]["kept"]))
    assert all(len(kept) == 1 for kept in same.values())


def test_edited_fingerprints_equal_those_of_the_edited_text(spark, documents):
    rows = [(i, t or "") for i, t in documents] + [(100 + n, "".join(chr(0x4E00 + (n * 37 + i * i) % 900) for i in range(n))) for n in range(0, 200, 7)]
    found = {r["doc_id"]: r["edited_kept"] for r in compare_with_edits(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    order = sorted(rows, reverse=True)
    edited = [(i, t[:len(t) - len(t) // 2] + order[(k + 1) % len(order)][1][:len(t) // 2]) for k, (i, t) in enumerate(order)]
    expected = spark.createDataFrame(edited, "doc_id long, text string").select("doc_id", winnow(F.col("text")).alias("kept")).collect()
    assert found == {r["doc_id"]: r["kept"] for r in expected}


def test_fingerprints_tell_half_replaced_short_and_unspaced_texts(spark):
    texts = ["The library opens at nine on weekdays and closes early on Friday", "図書館は平日の午前九時に開館し、金曜日は早めに閉館しますのでご注意ください。毎月最初の月曜日は休館日です。",
             "ห้องสมุดเปิดเวลาเก้าโมงเช้าในวันธรรมดาและปิดเร็วในวันศุกร์โปรดตรวจสอบเวลาก่อนมา"]
    found = compare_with_edits(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len(found) == 3 and all(0.1 < r["near_edited"] < 1 and r["near_next"] == 0 for r in found)


def test_fingerprints_with_null_and_repeated_ids(spark):
    rows = [(None, "x" * 40), (None, "y" * 40), (1, "b" * 40), (1, "a" * 40), (2, "c" * 40)]
    found = compare_with_edits(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    expected = [(0, "x" * 20), (0, "y" * 20), (1, "b" * 20 + "c" * 20), (1, "a" * 20 + "c" * 20), (2, "c" * 20 + "a" * 20)]
    assert sorted((r["doc_id"] or 0, r["edited_sha256"]) for r in found) == sorted((i, sha(t)) for i, t in expected)


def test_winnowing_keeps_the_rightmost_smallest_and_covers_matches(spark, documents):
    df = spark.createDataFrame(documents, "doc_id long, text string")
    every = winnow(F.col("text"), 4, 1)  # a window of one keeps every gram
    for row in df.select(every.alias("all"), winnow(F.col("text"), 4, 12).alias("kept"), positions(every).alias("at"),
                         hashes(every).alias("h"), positions(winnow(F.col("text"), 4, 12)).alias("places")).collect():
        assert row["at"] == list(range(len(row["all"])))
        windows = [range(i, min(i + 12, len(row["h"]))) for i in range(max(1, len(row["h"]) - 11))] if row["h"] else []
        signed = [v >> 24 for v in row["all"]]
        chosen = [max(i for i in w if signed[i] == min(signed[j] for j in w)) for w in windows]
        assert row["places"] == list(dict.fromkeys(chosen))


def test_licences_equal_brute_force(spark, documents):
    texts = [t for _, t in documents] + ["MIT license, Apache\nLicense! GENERAL-public (license)", "mit licenses", "Licensed under CC BY-NC 4.0.",
                                         "Redistribution and use in source and binary forms, with or without changes, are permitted provided that the following"]
    found = {r["doc_id"]: r for r in scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    pattern = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    for i, text in enumerate(texts):
        own = pattern.findall((text or "").translate(LOWER))
        places = sorted((label, j) for phrase, label in PHRASES.items() for j in range(len(own)) if own[j:j + len(phrase.split())] == phrase.split())
        assert (found[i]["n_words"], sorted(map(tuple, found[i]["phrases"]))) == (len(own), places)
    assert [n["label"] for n in found[len(texts) - 2]["notices"]] == ["cc-by-nc"] and [n["label"] for n in found[len(texts) - 1]["notices"]] == ["bsd"]
    assert not any(found[i]["notices"] for i, _ in documents)


def test_notices_need_the_words_that_name_their_licence(spark):
    expected = {
        "The album was released under the label of a friend, and the study was done under the MIT umbrella.": [],
        "Released under the Apache License": [],
        "It is licensed under the terms that both sides signed, subject to the terms of the contract.": [],
        "This work is licensed under the GNU Free Documentation License, version 1.3": [],
        "This work is licensed under the GNU Lesser General Public License, version 3": [],
        "You may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.osedu.org/licenses/ECL-2.0": [],
        "Released under the MIT License": ["mit"],
        "Released under the MIT licence.": ["mit"],
        "Licensed under CC BY 4.0": ["cc-by"],
        "Licensed under CC BY-SA 4.0": ["cc-by-sa"],
        "Licensed under CC BY-NC 3.0": ["cc-by-nc"],
        "Licensed under CC BY-NC-ND 4.0": ["cc-by-nc-nd"],
        "licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License": ["cc-by-nd"],
        "licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License": ["cc-by-nc-sa"],
        "licensed under a Creative Commons Attribution 3.0 Unported License": ["cc-by"],
        "licensed under a Creative Commons Attribution-NonCommercial-NoDerivs 3.0 Unported License": ["cc-by-nc-nd"],
        "licensed under a Creative Commons Attribution-NonCommercial License": ["cc-by-nc"],
        "All texts are licensed under CC BY-NC, unless marked": ["cc-by-nc"],
        "licensed under a Creative Commons Attribution-NonCommercial (see below) 4.0 International License": ["cc-by-nc"],
        "licensed under a Creative Commons Attribution-Share Alike (see below) 4.0 International License": ["cc-by-sa"],
        "licensed under a Creative Commons Attribution-Non-Commercial-ShareAlike 2.5 Generic License": ["cc-by-nc-sa"],
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided "
        "that the above notice and this permission notice appear in all copies. The software is provided as is": ["isc"],
    }
    found = scan_licences(spark.createDataFrame(list(enumerate(expected)), "doc_id long, text string")).collect()
    assert {list(expected)[r["doc_id"]]: [n["label"] for n in r["notices"]] for r in found} == expected


def test_every_place_of_a_run_is_known():
    rng = random.Random(3)
    references = [[rng.randrange(2) for _ in range(rng.randrange(1, 14))] for _ in range(7)]
    automaton, laid = SuffixAutomaton(references), []
    places = automaton.places()
    for reference in references:
        laid.append((sum(len(r) for _, r in laid), reference))
    for _ in range(300):
        text = [rng.randrange(2) for _ in range(rng.randrange(1, 9))]
        *_, (length, state) = automaton.matches(text)
        run = text[len(text) - length:]
        assert places[state] == [start + i + length - 1 for start, r in laid for i in range(len(r) - length + 1) if r[i:i + length] == run]


def test_whole_licence_texts_and_own_notices(spark):
    licence = next(text for label, text, _ in NOTICES if label == "mit" and len(text) > 900)
    altered = licence.replace("copyright", "(c)").replace("ANY CLAIM", "each and every claim")
    docs = spark.createDataFrame([(1, f"Read this first. {altered} Thanks!"), (2, "Use it as the Example Licence allows, at home")], "doc_id long, text string")
    found = {r["doc_id"]: r["notices"] for r in scan_licences(docs).collect()}
    (whole,), none = found[1], found[2]
    assert none == [] and whole["label"] == "mit" and whole["first"] == 3 and whole["end"] > 160 and whole["share"] > 0.9
    own = scan_licences(docs, (("example", "as the Example Licence allows", "Example Licence"),)).collect()
    assert {r["doc_id"]: [n["label"] for n in r["notices"]] for r in own} == {1: [], 2: ["example"]}

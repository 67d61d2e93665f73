"""Runs equal those of a search that compares all words at all lags."""

from __future__ import annotations

import random

from roadrisk.llm.periodic import collapse_runs


def _brute_force(words):
    out, n = [], len(words)
    for q in range(1, n // 4 + 1):
        at = 0
        while at + q < n:
            end = at
            while end + q < n and words[end] == words[end + q]:
                end += 1
            length = end - at + q
            smaller = any(q % d == 0 and words[at:at + length - d] == words[at + d:at + length] for d in range(1, q))
            if end > at and length >= max(6, 4 * q) and not smaller:
                out.append((at, length, q))
            at = end + 1
    return sorted(out, key=lambda r: (r[0], r[2]))


def _text(rng):
    """Random words of a small or large vocabulary, with stretches that repeat 1 to 70 words up to seven times."""
    words, vocabulary = [], rng.choice((1, 2, 3, 40))
    for _ in range(rng.randint(1, 4)):
        some = [f"w{rng.randrange(vocabulary)}" for _ in range(rng.choice((1, 2, 5, 8, 9, 16, 17, 33, 70)))]
        words += (some * 8)[:rng.randint(1, 7 * len(some))]
    return rng.choice((" ", "\n", " \t ")).join(words)


def test_runs_and_collapsed_text_equal_brute_force(spark):
    rng = random.Random(7)
    texts = [_text(rng) for _ in range(700)] + [None, "", " \n ", "one", "é " * 5000, " a a a a a", "a a a a a a", " ".join(map(str, range(300)))]
    rows = [(i, t, "en", 5) for i, t in enumerate(texts)] + [(3, texts[3], None, None), (None, "b b b b b b b", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, n_words int").repartition(3)
    found = collapse_runs(docs).collect()
    assert len(found) == len(rows)
    texts = dict(enumerate(texts)) | {None: "b b b b b b b"}
    for row in found:
        words = (texts[row["doc_id"]] or "").split()
        runs = _brute_force(words) if len(words) < 5000 else [(0, 5000, 1)]
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row["n_words"] == len(words) and [tuple(r) for r in row["runs"]] == runs
        assert row["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_no_rows(spark):
    assert collapse_runs(spark.createDataFrame([], "doc_id long, text string")).isEmpty()

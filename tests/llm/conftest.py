"""Made-up documents for the corpus operators, with the odd rows that real corpora have."""

from __future__ import annotations

import os
import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_texts(n: int, seed: int = 5) -> list[str]:
    """Texts of invented words: some copied, some slightly edited, some sharing a long passage."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choice("abcdefgéü") for _ in range(rng.randint(1, 7))) for _ in range(400)]
    text = lambda size: " ".join(rng.choice(vocabulary) for _ in range(size))
    passage, out = text(70), []
    for i in range(n):
        kind = i % 6
        if kind == 1 and out:
            out.append(rng.choice(out))
        elif kind == 2 and out:
            words = rng.choice(out).split(" ")
            words[rng.randrange(len(words))] = "Edited"
            out.append(" ".join(words))
        elif kind == 3:
            out.append(f"{text(rng.randint(0, 40))} {passage}\n{text(rng.randint(0, 40))}")
        else:
            out.append(text(rng.choice((1, 3, 5, 30, 120, 260))))
    return out


@pytest.fixture(scope="session")
def documents():
    """Rows of doc_id and text: ordinary ones, then null, empty, blank and repeated ones."""
    return [*enumerate(made_up_texts(90)), (90, None), (91, ""), (92, " \t\n "), (93, "one"), (94, "ONE"), (95, "x " * 3000)]


@pytest.fixture(scope="session")
def docs(spark, documents):
    return spark.createDataFrame([(i, t, "en", f"s{i % 4}" if i % 7 else None, len(t or "")) for i, t in documents], SCHEMA)


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]

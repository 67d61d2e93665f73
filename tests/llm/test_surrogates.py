"""Surrogates leave no letter of a name, never run out, and follow a person through all titles. All data is made up."""

from __future__ import annotations

import re

from roadrisk.llm.privacy import replace_personal_data


def _replaced(spark, texts, key="key"):
    rows = replace_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), key).collect()
    return [r["text"] for r in sorted(rows, key=lambda r: r["doc_id"])]


def test_letters_of_every_script_are_replaced(spark):
    texts = ["mail wyxy@qq.com", "Ask Dr Παπαδοπουλος now", "Ask Dr Кузнецов now", "Ask Dr Wyszyński now", "Ask Dr Żółć now", "Ask Dr Łyżwiński now"]
    out = _replaced(spark, texts)
    assert not out[0].startswith("mail wyxy@qq") and out[0].endswith(".example")
    for text, new in zip(texts[1:], out[1:]):
        old_name, new_name = text.split()[2], new.split()[2]
        assert len(new_name) == len(old_name) and new_name[0].isupper() and new_name != old_name
        assert sum(a == b for a, b in zip(old_name, new_name)) < len(old_name) - 1
    assert re.fullmatch("[Ͱ-Ͽ]+", out[1].split()[2])
    assert re.fullmatch("[Ѐ-ӿ]+", out[2].split()[2])


def test_short_names_never_run_out(spark):
    """Every two-letter name of these letters occurs, more than there are surrogates of two letters."""
    names = [a + b for a in "BCDFGHJKLMNPQRSTVWXYZ" for b in "aeiouwy"]
    out = _replaced(spark, [f"Ask Dr {name} now" for name in names])
    new = [text.split()[2] for text in out]
    assert len(set(new)) == len(names) and not set(new) & set(names)


def test_a_person_keeps_one_name_under_every_title(spark):
    texts = ["John Smith came", "Mr John Smith came", "Dr John Smith came", "Mr Smith came", "James Smith came", "Mrs Mary Smith came",
             "Dr Mary Smith came", "Dr Иван Кузнецов came", "Mr John Doe came"]
    out = [re.sub(r"^(?:Mrs|Mr|Dr) | came$", "", text) for text in _replaced(spark, texts)]
    john, family = out[0], out[0].split()[1]
    assert out[1] == out[2] == john and out[3] == family and out[4].split()[1] == family
    assert out[4] != john and out[5] == out[6] != john and out[5].split()[1] == family
    assert re.fullmatch("[Ѐ-ӿ]+ [Ѐ-ӿ]+", out[7]) and out[8].split()[0] == john.split()[0]


def test_rows_without_an_id_keep_their_own_data(spark):
    docs = spark.createDataFrame([(None, f"mail user{i}@mail.com") for i in range(30)] + [(None, None)], "doc_id long, text string")
    out = [r["text"] for r in replace_personal_data(docs, "key").collect()]
    assert len(out) == 31 and len(set(out)) == 31 and not any(t and "user" in t for t in out)

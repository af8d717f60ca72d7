"""Replaced personal data; every person, address and number here is made up for the test."""

from __future__ import annotations

import re

from roadpulse.llm.surrogates import replace_personal_data

TEXT = "Write to jane.doe7@mail.example.com or JANE.DOE7@mail.example.com, call +1 (555) 010-7713, host 10.20.30.40."


def test_surrogates_are_consistent_distinct_and_keyed(spark):
    rows = [(1, TEXT, "x"), (2, "again jane.doe7@mail.example.com", "x"), (3, None, "x"), (4, "", "x"), (5, "nothing here", "x")]
    rows += [(100 + i, f"user{i}@mail.example.com", "x") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_entities string")
    out = {r.doc_id: r for r in replace_personal_data(docs, "key").collect()}
    assert len(out) == len(rows)
    assert "jane" not in out[1].text.lower() and "10.20.30.40" not in out[1].text and "010-7713" not in out[1].text
    mail = re.findall(r"\S+@[\w.]+\w", out[1].text)
    assert out[2].text == "again " + mail[0]
    assert len({out[100 + i].text for i in range(300)}) == 300
    assert [(out[i].text, out[i].n_entities) for i in (3, 4, 5)] == [(None, 0), ("", 0), ("nothing here", 0)]
    assert {r.doc_id: r.text for r in replace_personal_data(docs, "key").collect()} == {i: r.text for i, r in out.items()}
    assert replace_personal_data(docs.where("doc_id = 1"), "other").first().text != out[1].text
    assert replace_personal_data(docs.limit(0), "key").count() == 0


def test_a_person_keeps_one_surrogate_in_all_mentions(spark):
    texts = ["Mr John Smith came. John Smith said that Smith, or John, left.", "Dr John Smith and Mr Smith", "Ms Jane Smith", "Smith is a trade"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = {r.doc_id: r for r in replace_personal_data(docs, "key").collect()}
    given, family = re.match(r"Mr (\w+) (\w+) came", out[0].text).groups()
    assert out[0].text == f"Mr {given} {family} came. {given} {family} said that {family}, or {given}, left." and out[0].n_entities == 4
    assert out[1].text == f"Dr {given} {family} and Mr {family}"
    assert out[2].text.endswith(" " + family) and given not in out[2].text and "Jane" not in out[2].text
    assert out[3].text == texts[3] and not {"John", "Smith"} & {given, family}

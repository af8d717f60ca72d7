"""Spelling variants against a comparison of all pairs, also with crowded states split into blocks."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from roadpulse.llm import spelling


def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(words: list[str]) -> set[tuple]:
    n = {w: k for w, k in Counter(words).items() if len(w) >= 7 and k >= 2}
    near = {w: set() for w in n}
    for a, b in combinations(n, 2):
        if one_edit(a, b):
            near[a].add(b), near[b].add(a)
    form = {}
    for w in n:
        best = min(near[w], key=lambda x: (-n[x], x), default=None)
        form[w] = best if best and n[best] >= 10 * n[w] else None
    rows = set()
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, n[w], len(near[w]), n.get(form[w])))
    return rows


def occurrences() -> list[str]:
    rng = random.Random(1)
    words = ["junction"] * 4000 + ["junctiom"] * 300 + ["junctom"] * 20 + ["unctom"] * 9 + ["aaaaaaa"] * 40 + ["aaaaaaaa"] * 4 + ["éclairée"] * 20 + ["éclairee"] * 2
    # Made up: few letters, so that many words lie one edit apart.
    return words + ["".join(rng.choices("ab", k=rng.randint(6, 11))) for _ in range(3000)]


@pytest.mark.parametrize("state_words", [spelling.STATE_WORDS, 12])
def test_variants_equal_a_comparison_of_all_pairs(spark, state_words):
    words = occurrences()
    table = spark.createDataFrame([(w, i) for i, w in enumerate(words)] + [(None, 0), ("", 1)], "word string, n int")
    out = spelling.spelling_variants(table, state_words=state_words).collect()
    assert {tuple(r) for r in out} == expected(words) and len(out) == len({r.word for r in out})
    assert next(r.root for r in out if r.word == "junctom") == "junction"


def test_no_words(spark):
    empty = spark.createDataFrame([], "word string")
    assert spelling.spelling_variants(empty).columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert spelling.spelling_variants(empty).count() == 0


def test_words_of_a_text(spark):
    texts = spark.createDataFrame([("The JUNCTION-Éclairée, sixsix! " + "x" * 9,), (None,), ("",)], "text string")
    found = [r.w for r in texts.select(spelling.words_of(F.col("text")).alias("w")).collect()]
    assert found == [["junction", "Éclairée", "x" * 9], [], []]

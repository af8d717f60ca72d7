"""Benchmark windows in documents against a search for every window at every place."""

from __future__ import annotations

import random
import re

from roadpulse.llm.decontaminate import contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def every_place(docs, items, window=10):
    places = {}
    for i, text in items:
        w = words(text)
        n = min(window, len(w))
        for at in range(len(w) - n + 1 if w and i is not None else 0):
            places.setdefault(tuple(w[at : at + n]), set()).add(str(i))
    out = {}
    for i, text in docs:
        w, hit, seen = words(text), set(), set()
        for n in {len(p) for p in places}:
            for at in range(len(w) - n + 1):
                if tuple(w[at : at + n]) in places:
                    hit.update(range(at, at + n))
                    seen |= places[tuple(w[at : at + n])]
        out[i] = (len(w), len(hit), sorted(seen))
    return out


def test_equals_a_search_at_every_place(spark):
    rng = random.Random(5)
    draw = lambda n: [rng.choice(["a", "B", "c", "É", "é", "k", "7", "don't"]) + str(rng.randrange(9)) for _ in range(n)]
    items = [(i, " ".join(draw(n))) for i, n in enumerate([40, 25, 11, 10, 9, 3, 2, 1])] + [(20, None), (21, "!!"), (22, "")]
    docs = [(1, None), (2, ""), (3, "... --")]
    for i in range(10, 90):
        source = items[i % 8][1].split(" ")
        start = rng.randrange(len(source))
        docs.append((i, " ,".join(draw(rng.randrange(30)) + source[start : start + rng.randrange(5, 30)] + draw(5))))
    # Lower-casing a final capital sigma depends on the sign after the word.
    items.append((30, "ΟΔΟΣ"))
    docs += [(100, "ΟΔΟΣ ΑΒ"), (101, "ΟΔΟΣ.ΑΒ"), (102, "x ΟΔΟΣ"), (103, "οδος")]
    frame = lambda rows, key: spark.createDataFrame([(i, t, "x") for i, t in rows], f"{key} long, text string, items string")
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in contamination(frame(docs, "doc_id"), frame(items, "item_id")).collect()}
    assert got == every_place(docs, items)
    assert contamination(frame(docs, "doc_id").limit(0), frame(items, "item_id")).count() == 0
    assert all(r.n_hit == 0 for r in contamination(frame(docs, "doc_id"), frame(items, "item_id").limit(0)).collect())

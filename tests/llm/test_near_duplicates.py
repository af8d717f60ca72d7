"""Near-duplicate texts against a comparison of all pairs."""

from __future__ import annotations

import random
import re

from roadpulse.llm import near_duplicates as near_duplicates_module
from roadpulse.llm import tables
from roadpulse.llm.near_duplicates import near_duplicates

SCHEMA = "doc_id long, text string, n string"


def all_pairs(rows, width, percent):
    """(number of shingles, component) of every id, from every pair of sets."""
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()

    sets = {i: shingles(t) for i, t in rows}
    root = {i: i for i in sets}
    ids = sorted(sets)
    changed = True
    links = [(a, b) for a in ids for b in ids if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return {i: (len(sets[i]), root[i]) for i in ids}


def found(spark, rows, width, percent):
    docs = spark.createDataFrame([(i, t, "extra") for i, t in rows], SCHEMA)
    out = near_duplicates(docs, shingle_words=width, percent=percent).collect()
    assert len(out) == len(rows)
    assert all(r.kept == (r.component_id == r.doc_id) for r in out)
    return {r.doc_id: (r.n_shingles, r.component_id) for r in out}


def test_equals_all_pairs_on_families_of_edited_texts(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)]
    rows = []
    for size, length in ((60, 40), (30, 90), (15, 300)):
        base = rng.choices(vocabulary, k=length)
        for _ in range(size):
            text = list(base)
            for _ in range(rng.randrange(4)):
                text[rng.randrange(length)] = rng.choice(vocabulary)
            rows.append((len(rows) * 7 % 1009, " ".join(text)))
    rows += [(5000, None), (5001, ""), (5002, " \t"), (5003, "One two"), (5004, "one  TWO"), (5005, "two one"), (5006, "É"), (5007, "é")]
    for width, percent in ((3, 85), (5, 80)):
        assert found(spark, rows, width, percent) == all_pairs(rows, width, percent)


def test_a_large_family_of_edited_texts_gives_few_pairs(spark, monkeypatch):
    rng = random.Random(11)
    vocabulary = [f"w{i}" for i in range(3000)]
    base = rng.choices(vocabulary, k=130)
    rows = []
    for i in range(600):
        text = list(base)
        for _ in range(2):
            text[rng.randrange(130)] = rng.choice(vocabulary)
        rows.append((i, " ".join(text)))
    compared = []
    across = near_duplicates_module._pairs_across

    def counted(members, percent):
        pairs = across(members, percent)
        compared.append(pairs.count())
        return pairs

    monkeypatch.setattr(near_duplicates_module, "_pairs_across", counted)
    assert found(spark, rows, 3, 85) == all_pairs(rows, 3, 85)
    assert sum(compared) < len(rows)


def test_repeated_and_null_ids_and_an_empty_table(spark):
    docs = spark.createDataFrame([(2, "a b c d e f", ""), (2, "g h i j k l", ""), (1, "g h i j k l", ""), (None, "a b c d e f", "")], SCHEMA)
    out = {(r.doc_id, r.component_id, r.kept) for r in near_duplicates(docs).collect()}
    assert out == {(1, 1, True), (2, 1, False), (None, None, True)}
    assert near_duplicates(docs.limit(0)).count() == 0


def test_texts_are_sketched_a_few_at_a_time(spark, monkeypatch):
    sizes = spark.sparkContext.accumulator(0)
    sketch = near_duplicates_module._sketch

    def watched(width):
        def too_many(batches):
            for batch in batches:
                sizes.add(int(batch.num_rows > tables.FEW_ROWS))
                yield batch

        return lambda batches: sketch(width)(too_many(batches))

    monkeypatch.setattr(near_duplicates_module, "_sketch", watched)
    before = spark.conf.get(tables.BATCH_ROWS)
    docs = spark.range(5000).coalesce(1).selectExpr("id as doc_id", "concat('road ', id) as text")
    assert near_duplicates(docs).where("kept").count() == 5000
    assert sizes.value == 0 and spark.conf.get(tables.BATCH_ROWS) == before

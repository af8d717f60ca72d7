"""Models learnt from texts, judged on held-out rows, odd rows and empty tables."""

from __future__ import annotations

import math
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from roadpulse.llm import bytetext, jobs, language, language_model, quality
from roadpulse.llm.tables import stored

from ..conftest import data_dir

ODD = [(9001, None), (9002, ""), (9003, "12 !?"), (9004, "x" * 20000), (9004, "x" * 20000), (9005, "漢字 é")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.read.parquet(data_dir("sf0.001") + "/documents.parquet")


def with_odd(spark, docs, columns):
    return docs.select("doc_id", "text", *columns).unionByName(spark.createDataFrame(ODD, "doc_id long, text string"), allowMissingColumns=True)


def test_languages_of_held_out_texts(spark, docs):
    table = with_odd(spark, docs, ["lang"])
    model = language.learn(table, jobs.fold(3) != 1)
    out = language.identify(table, model).withColumn("held_out", jobs.fold(3) == 1).collect()
    assert len(out) == table.count() and all(0 <= r.lang_score <= 1 for r in out)
    judged = [r for r in out if r.held_out and r.lang and r.lang_pred != "und"]
    assert sum(r.lang == r.lang_pred for r in judged) >= 0.9 * len(judged) > 0
    assert {r.doc_id for r in out if r.lang_pred == "und"} >= {9001, 9002, 9003}
    nothing = language.learn(table.limit(0), F.lit(True))
    assert {r.lang_pred for r in language.identify(table.limit(5), nothing).collect()} == {"und"}
    assert language.identify(table.limit(0), model).count() == 0


def test_text_likelihood_of_held_out_texts(spark):
    table = with_odd(spark, spark.read.parquet(data_dir("sf0.01") + "/documents.parquet"), [])
    out = language_model.score_texts(table, jobs.fold(7) != 2).collect()
    assert len(out) == table.count()
    held_out = [r for r in out if not r.learnt and r.doc_id not in dict(ODD)]
    # Contexts must tell much about the next byte: single bytes alone take over 4 bits each.
    assert sum(r.bits_per_byte for r in held_out) < 3 * len(held_out)
    assert all(r.score <= 0 and r.n_known <= r.n_tokens for r in out)
    assert {r.n_tokens for r in out if r.doc_id in (9001, 9002)} == {1}
    assert language_model.score_texts(table.limit(0), F.lit(True)).count() == 0


def test_rare_contexts_tell_the_next_byte(spark):
    rng = random.Random(3)
    # Made-up texts: a few words in any order, and among them some copies of two sentences.
    noise = [" ".join(rng.choices(["alpha", "bravo", "delta", "gamma", "kilo"], k=350)) for _ in range(1000)]
    known = ["the quick road report says that traffic was calm", "Σήμερα η κίνηση в городе спокойная 今天交通平静"]
    rows = [(i, t, True) for i, t in enumerate(noise + [k + f" {i}" for k in known for i in range(8)])] + [(-1 - i, k, False) for i, k in enumerate(known)]
    out = language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string, train boolean"), F.col("train"))
    bits = {r.doc_id: r.bits_per_byte for r in out.where("doc_id < 0").collect()}
    assert len(bits) == 2 and max(bits.values()) < 2.5


def test_words_of_copied_texts_are_counted_once_for_all_copies(spark, monkeypatch):
    tables = {}
    monkeypatch.setattr(language_model, "stored", lambda df, label: tables.setdefault(label, stored(df, label)))
    # Made-up texts: one of them 500 times.
    texts = ["calm road"] * 500 + ["calm sea", "wild sea"]
    docs = spark.createDataFrame([(i, t, i != 501) for i, t in enumerate(texts)], "doc_id long, text string, train boolean")
    out = {r.doc_id: r for r in language_model.score_texts(docs, F.col("train")).collect()}
    assert len(out) == 502 and tables["texts"].count() == 3
    # 501 calm, 500 road, 1 sea and 501 ends.
    assert {(r.n_tokens, r.train_tokens) for r in out.values()} == {(3, 1503)} and (out[0].n_known, out[501].n_known) == (3, 2)
    of = lambda *counts: sum(math.log10((n + 1) / (1503 + 4 + 1)) for n in counts)
    assert out[7].base_score == pytest.approx(of(501, 500, 501)) and out[501].base_score == pytest.approx(of(0, 1, 501))


def test_contexts_travel_packed_and_chunks_do_not_change_scores(spark, monkeypatch):
    tables = {}
    monkeypatch.setattr(language_model, "stored", lambda df, label: tables.setdefault(label, stored(df, label)) if label != "scores" else stored(df, label))
    rng = random.Random(5)
    # Made-up texts: random words, some texts in several copies.
    texts = ["".join(rng.choices("abcde é\n", k=rng.randrange(2000))) for _ in range(60)]
    docs = spark.createDataFrame([(i, texts[i % 60], i % 7 != 2) for i in range(90)], "doc_id long, text string, train boolean")
    score = lambda: {r.doc_id: r for r in language_model.score_texts(docs, F.col("train")).collect()}
    whole = score()
    # Not a row for each of the contexts, of which nearly every byte has its own.
    assert len(whole) == 90 and tables["contexts"].count() < sum(map(len, texts)) / 20
    tables.clear()
    monkeypatch.setattr(language_model, "CHUNK_BYTES", 5000)
    monkeypatch.setattr(language_model, "PART_BYTES", 3000)
    for i, r in score().items():
        assert (r.n_tokens, r.n_known, r.train_tokens) == (whole[i].n_tokens, whole[i].n_known, whole[i].train_tokens)
        assert (r.score, r.base_score) == pytest.approx((whole[i].score, whole[i].base_score), rel=1e-6)


def test_words_of_many_texts_are_hashed_with_kept_tables(monkeypatch):
    asked = []
    power = bytetext._power
    monkeypatch.setattr(bytetext, "_power", lambda name, base, n: asked.append(n) or power(name, base, n))
    # Made-up texts, together longer than what is hashed at a time.
    texts = [f"road {i} is calm " * 100 for i in range(1000)]
    table = pa.table({"chunk": pa.array([0] * 1000, pa.int32()), "text": texts})
    out = language_model._ask(np.arange(256, dtype=np.uint64) << np.uint64(56))(table)
    n = sum(r["n"] for r in out.to_pylist() if r["kind"] == language_model.WORDS)
    assert n == 1003 and 0 < max(asked) <= bytetext.SLICE_BYTES + 1 < sum(map(len, texts))


def test_packed_columns_come_back_without_their_zero_bytes():
    none, few, all_ = np.zeros(5000, np.int64), np.arange(5000) % 7, np.random.default_rng(1).standard_normal(5000)
    assert [x.tolist() for x in language_model._unpack(language_model._pack(none), 5000, np.int64)] == [none.tolist()]
    back = language_model._unpack(language_model._pack(none, few - 3, few, all_), 5000, *[np.int64] * 3, np.float64)
    assert [x.tolist() for x in back] == [none.tolist(), (few - 3).tolist(), few.tolist(), all_.tolist()]


def test_quality_of_held_out_texts(spark):
    rng = random.Random(1)
    # Made-up texts: sentences are good, runs of capitals and signs are not.
    good = lambda: " ".join("The quick road report says that traffic was calm.".split()[: rng.randrange(4, 10)] * rng.randrange(3, 9))
    bad = lambda: " ".join(rng.choices(["BUY!!!", "$$$", "CLICK", "NOW", "www", "###"], k=rng.randrange(5, 60)))
    rows = [(i, (good if i % 2 else bad)(), i % 2) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = quality.learn(table.where(jobs.fold(3) != 1), "label")
    scored = quality.score_quality(table.where(jobs.fold(3) == 1), model).collect()
    assert sum((r.quality_score >= 0.5) == (r.label == 1) for r in scored) >= 0.95 * len(scored) > 0
    odd = quality.score_quality(spark.createDataFrame(ODD, "doc_id long, text string"), model).collect()
    assert len(odd) == len(ODD) and all(0 <= r.quality_score <= 1 for r in odd)
    constant = quality.learn(table.limit(0), "label")
    assert {0 <= r.quality_score <= 1 for r in quality.score_quality(table.limit(3), constant).collect()} == {True}


def test_every_language_is_learnt_however_long_its_texts(spark):
    long = [(i, "de", f"der Wagen {i} steht auf der Straße und wartet " * 200) for i in range(3)]
    short = [(10 + i, "en", f"the car number {i} waits in the street") for i in range(50)]
    docs = spark.createDataFrame(long + short, "doc_id long, lang string, text string")
    for size in (1, 100, 1000):
        assert language.learn(docs, F.lit(True), sample_bytes=size).languages == ["de", "en"]


def test_counting_contexts_takes_bounded_memory():
    text = "".join(random.Random(1).choices("abcdefghijklmnopqrstuvwxyz", k=3 << 20))
    batch = pa.RecordBatch.from_arrays([pa.array([text]), pa.array([1])], ["text", "learnt"])
    limits = np.arange(256, dtype=np.uint64) << np.uint64(56)
    tracemalloc.start()
    try:
        packed = list(language_model._count(limits)(iter([batch])))
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert packed
    assert most < 60 * len(text)

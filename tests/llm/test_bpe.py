"""Token ids against the whole text encoded at once, and the round trip back to its bytes."""

from __future__ import annotations

import os
import random

import pytest

from roadpulse.llm import bpe
from roadpulse.llm.jobs import RANKS


@pytest.fixture(scope="module")
def ranks():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no vocabulary folder")
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS))


def test_chunks_stitch_to_the_ids_of_the_whole_text(spark, ranks):
    rng = random.Random(2)
    pieces = ["word", " ", "  ", "\n", "\r\n", "don't", "1234567", "é", "漢字", "👍🏽", "...", "\t", "'LL", "<|endoftext|>", "a" * 70, " " * 60]
    rows = [(i, "".join(rng.choices(pieces, k=rng.randrange(900)))) for i in range(40)] + [(90, None), (91, ""), (92, "a" * 3000), (93, " " * 3000), (93, " " * 3000)]
    docs = spark.createDataFrame([(i, t, "old") for i, t in rows], "doc_id long, text string, ids string")
    summary = lambda enc, ids: {"ids": ids, "back": enc.decode_bytes(ids)}
    enc = bpe.encoding(ranks)
    for sizes in ({}, {"chunk": 500, "overlap": 40}):
        out = bpe.encode(docs, ranks, summary, "ids array<long>, back binary", **sizes).collect()
        assert len(out) == len(rows)
        for r in out:
            assert list(r.ids) == enc.encode_ordinary(r.text or "")
            assert bytes(r.back) == (r.text or "").encode()
    assert bpe.encode(docs.limit(0), ranks, summary, "ids array<long>, back binary").count() == 0


def test_copies_of_a_long_text_are_merged_before_it_is_cut(spark, ranks):
    docs = spark.createDataFrame([(i, "long text " * 300) for i in range(50)], "doc_id long, text string")
    out = bpe.encode(docs, ranks, lambda enc, ids: {"n": len(ids)}, "n long", chunk=500, overlap=40)
    assert {r.n for r in out.collect()} == {len(bpe.encoding(ranks).encode_ordinary("long text " * 300))} and out.count() == 50
    # The plan lists each step before those it reads from.
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [" in plan[plan.index("Generate explode") :]

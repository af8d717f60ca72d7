"""Toxicity: held-out accuracy, insults with other characters inside, the kernel itself, and odd rows."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from roadpulse.llm import toxicity

# Made up for the tests: two insults among plain words.
PLAIN = "the road was calm today and every junction reported little traffic near north bridge while rain fell".split()
INSULTS = ["blockhead", "nitwit"]


def texts(n: int, seed: int) -> list[tuple[int, str, int]]:
    rng = random.Random(seed)
    out = []
    for i in range(n):
        words, toxic = rng.choices(PLAIN, k=rng.randint(20, 200)), i % 4 == 0
        if toxic:
            words = [rng.choice(INSULTS) if rng.random() < 0.06 else w for w in words] + [rng.choice(INSULTS)]
        out.append((i, " ".join(w + ("." if rng.random() < 0.1 else "") for w in words), int(toxic)))
    return out


@pytest.fixture(scope="module")
def model(spark):
    # Half of the rows are copies of one text; they must not crowd out the others.
    rows = texts(400, 1) + [(1000 + i, "the road was calm", 0) for i in range(400)] + [(3000, None, 0), (3001, "", None), (3002, "nitwit", 5)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    return toxicity.learn(table.drop("toxic"), table.drop("text"), "toxic")


def test_held_out_texts(spark, model):
    rows = texts(200, 2)
    odd = [(2001, None, 0), (2002, "", 0), (2003, "12 !?", 0), (2004, PLAIN[0] * 200_000, 0), (2004, PLAIN[0] * 200_000, 0)]
    table = spark.createDataFrame(rows + odd, "doc_id long, text string, toxicity int")
    out = toxicity.score_toxicity(table, model, score_col="score").collect()
    assert len(out) == len(rows) + len(odd) and all(0 <= r.score <= 1 for r in out)
    assert sum((r.score >= 0.5) == r.toxicity for r in out) >= 0.97 * len(out)
    assert all(r.score < 0.5 for r in out if r.doc_id > 2000)


def test_insults_with_characters_put_in(model):
    plain = " ".join(PLAIN)
    spoilt = [f"{plain} you block-head {plain}", f"{plain} you ni*twit {plain}", f"{plain} you b.lock.head {plain}", plain]
    assert (model.score(pa.array(spoilt)) >= 0.5).tolist() == [True, True, True, False]


def test_a_long_text_is_scored_as_its_sentences_together(model):
    text = " ".join(t for _, t, _ in texts(400, 3))
    assert len(text) > toxicity.PIECE_BYTES / 2
    assert model.score(pa.array([text * 4]))[0] == pytest.approx(model.score(pa.array([text * 4, "x"]))[0])


def brute_kernel(a: str, b: str) -> float:
    def counts(s: str) -> dict:
        out = {}
        for at in combinations(range(len(s)), toxicity.LETTERS):
            letters = "".join(s[i] for i in at)
            if at[-1] - at[0] < toxicity.SPAN and letters.isalpha():
                out[letters] = out.get(letters, 0) + toxicity.DECAY ** (at[-1] - at[0] + 1 - toxicity.LETTERS)
        return out

    x, y = counts(a), counts(b)
    return sum(v * y.get(k, 0) for k, v in x.items()) / np.sqrt(sum(v * v for v in y.values()))


def test_features_give_the_string_kernel():
    landmarks, strings = ["nitwit", "blockhead", "bridge"], ["a nit-wit", "block head", "bridge bridges", "calm"]
    kernel = toxicity.Kernel(landmarks)
    symbols, at, _ = toxicity.sentences(*toxicity.bt.utf8(pa.array(strings + landmarks)))
    x = kernel.features(symbols, at, np.arange(len(at)))[:, :-1]
    # Landmarks have length one only after scaling by their own norm.
    norms = np.array([brute_kernel(w, w) for w in landmarks])
    exact = np.array([[brute_kernel(s, w) for w in landmarks] for s in strings])
    assert x[: len(strings)] @ (x[len(strings) :] / norms[:, None]).T == pytest.approx(exact, abs=1e-4)


def test_without_both_labels_the_model_is_a_constant(spark):
    rows = spark.createDataFrame([(1, "nitwit", 1), (2, "blockhead", 1)], "doc_id long, text string, toxic int")
    for table in (rows, rows.limit(0)):
        scores = toxicity.learn(table.drop("toxic"), table.drop("text"), "toxic").score(pa.array(["calm", None, "nitwit"]))
        assert len(set(scores)) == 1 and 0 < scores[0] < 1

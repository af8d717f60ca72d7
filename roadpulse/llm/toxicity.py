"""Scores toxicity by a string-kernel support vector machine over sentences.

Two strings are as similar as the letter sequences they share, also where other
characters stand between the letters (the wider the gap, the less it counts). An
insult thus stays close to itself with a character put in or letters spaced out. The
machine is fitted on sentences of labelled texts, each described by its kernel with a
number of landmark words (Nyström's method). A sentence of a toxic text counts as
toxic while the machine itself takes it for that, or no other of its text more. Because
the kernel is a sum over letter sequences, the fitted machine is one table of their
weights, and a text is scored in one pass over its bytes.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm import bytetext as bt
from roadpulse.llm.tables import stored

# Letters in a sequence, the bytes it may stretch over, and its weight for each byte between them.
LETTERS, SPAN, DECAY = 4, 6, 0.6
# Symbols: a to z, then five groups of the bytes that tell other letters apart; 0 is none.
SYMBOLS = 32
SYMBOL = np.zeros(256, np.int32)
SYMBOL[97:123] = SYMBOL[65:91] = np.arange(1, 27)
SYMBOL[128:192] = 27 + np.arange(64) % 5
# Where the later letters of a sequence may stand after its first, and what such a sequence weighs.
GAPS = [(places, DECAY ** (places[-1] + 1 - LETTERS)) for places in combinations(range(1, SPAN), LETTERS - 1)]
STOP = np.isin(np.arange(256), list(b".!?\n"))

# A sentence ends at a stop or after so many bytes; a longer text than a piece is scored in pieces.
SENTENCE_BYTES, PIECE_BYTES = 128, 1 << 18

# What is learnt from at most: texts of each label, and their bytes in all.
SAMPLE_ROWS, SAMPLE_BYTES = 3000, 7_000_000
# Sentences of clean texts that the machine is fitted on at most.
CLEAN_SENTENCES = 30_000
LANDMARKS, ROUNDS = 300, 4


def sentences(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The symbols of all rows, the start of every sentence among them, and its row; rows do not touch."""
    n, gap = len(bounds) - 1, SPAN - 1
    data = np.insert(data, np.repeat(bounds[1:], gap), 0)
    starts = bounds[:-1] + gap * np.arange(n)
    first = np.zeros(len(data), bool)
    first[1:] = STOP[data[:-1]]
    first |= (np.arange(len(data)) - np.repeat(starts, np.diff(bounds) + gap)) % SENTENCE_BYTES == 0
    at = np.flatnonzero(first)
    return SYMBOL[data], at, np.searchsorted(starts, at, "right") - 1


def sequences(symbols: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
    """For each way to leave gaps: the code of the sequence that starts at each position, and its weight."""
    n = len(symbols) - SPAN + 1
    for places, weight in GAPS:
        code = symbols[:n]
        for k in places:
            code = code * SYMBOLS + symbols[k : k + n]
        yield code, weight


def _no_gap(codes: np.ndarray) -> np.ndarray:
    return np.all([codes // SYMBOLS**k % SYMBOLS > 0 for k in range(LETTERS)], axis=0)


class Kernel:
    """The kernel of sentences with landmark words, turned so that its products are the kernel's own."""

    def __init__(self, landmarks: list[str]) -> None:
        symbols, at, word = sentences(*bt.utf8(pa.array(landmarks, pa.string())))
        word = np.repeat(word, np.diff(np.append(at, len(symbols))))
        found = [(code[ok], word[: len(code)][ok], np.full(ok.sum(), weight)) for code, weight in sequences(symbols) for ok in [_no_gap(code)]]
        codes, words, weights = (np.concatenate(x) for x in zip(*found))
        self.codes, place = np.unique(codes, return_inverse=True)
        shape = len(self.codes), len(landmarks)
        counts = np.bincount(place * shape[1] + words, weights, shape[0] * shape[1]).reshape(shape)
        counts /= np.maximum(np.linalg.norm(counts, axis=0), 1e-9)
        size, turn = np.linalg.eigh(counts.T @ counts)
        some = size > 1e-6 * size.max()
        self.axes = (counts @ (turn[:, some] / np.sqrt(size[some]))).astype(np.float32)
        self.place = np.full(SYMBOLS**LETTERS, -1, np.int32)
        self.place[self.codes] = np.arange(shape[0])

    def features(self, symbols: np.ndarray, at: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """One row for each of the ``wanted`` sentences, with a last column of ones."""
        out, width, ends = np.ones((len(wanted), self.axes.shape[1] + 1), np.float32), len(self.codes), np.append(at, len(symbols))
        for i in range(0, len(wanted), 500):
            some = wanted[i : i + 500]
            length = ends[some + 1] - ends[some]
            sentence = np.repeat(np.arange(len(some)), length)
            position = np.arange(len(sentence)) + np.repeat(ends[some] - np.cumsum(length) + length, length)
            cells, weights = [], []
            for places, weight in GAPS:
                code = symbols[position]
                for k in places:
                    code = code * SYMBOLS + symbols[np.minimum(position + k, len(symbols) - 1)]
                place = self.place[code]
                hit = np.flatnonzero(place >= 0)
                cells.append(sentence[hit] * width + place[hit])
                weights.append(np.full(len(hit), weight, np.float32))
            counts = np.bincount(np.concatenate(cells), np.concatenate(weights), len(some) * width)
            out[i : i + 500, :-1] = counts.reshape(-1, width).astype(np.float32) @ self.axes
        return out


def _squared_hinge(x: np.ndarray, y: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The support vector machine with squared losses, by Newton's method; the last column is not penalised."""
    w, penalty = np.zeros(x.shape[1]), np.append(np.ones(x.shape[1] - 1), 1e-6)
    for _ in range(15):
        loss = 1 - y * (x @ w.astype(np.float32))
        short = np.flatnonzero((loss > 0) & (weights > 0))
        curve, slope = np.diag(penalty), penalty * w
        for part in np.array_split(short, len(short) // 4096 + 1):
            rows = x[part].astype(np.float64)
            curve = curve + (rows * weights[part, None]).T @ rows
            slope = slope - rows.T @ (weights[part] * y[part] * loss[part])
        step = np.linalg.solve(curve, slope)
        w = w - step
        if np.abs(step).max() < 1e-4:
            break
    return w


def _logistic(x: np.ndarray, y: np.ndarray, weights: np.ndarray) -> np.ndarray:
    w, penalty = np.zeros(x.shape[1]), np.append(np.full(x.shape[1] - 1, 0.1), 1e-6)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w = w - np.linalg.solve((x * (weights * p * (1 - p))[:, None]).T @ x + np.diag(penalty), x.T @ (weights * (p - y)) + penalty * w)
    return w


def _pooled(value: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    """What a text's sentences say together: sum and greatest of their values, toxic ones, all."""
    value, most = np.clip(value, -1, 1), np.full(rows, -1.0)
    np.maximum.at(most, row, value)
    return np.column_stack([np.bincount(row, value, rows), most, np.bincount(row, value > 0, rows), np.bincount(row, minlength=rows)])


def _described(pooled: np.ndarray) -> np.ndarray:
    total, most, toxic, n = pooled.T
    # A text without letters counts as one sentence that is surely not toxic.
    total, n = np.where(n, total, -1), np.maximum(n, 1)
    return np.column_stack([total / n, most, toxic / n, np.log((toxic + 0.5) / (n + 1)), np.ones(len(n))])


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of all letter sequences, a sentence's bias, and the weights of what its sentences say of a text."""

    table: np.ndarray | None
    bias: float
    weights: np.ndarray

    def _pool(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        symbols, at, row = sentences(data, bounds)
        value = np.zeros(len(symbols), np.float32)
        for code, weight in sequences(symbols):
            value[: len(code)] += self.table[code] * np.float32(weight)
        worded = np.add.reduceat(symbols, at) > 0
        return _pooled((np.add.reduceat(value, at) + self.bias)[worded], row[worded], len(bounds) - 1)

    def pooled(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """What the sentences of every row say together; long rows are worked on in pieces."""
        pooled = np.zeros((len(bounds) - 1, 4))
        pooled[:, 1] = -1
        pieces = np.unique(np.concatenate([bounds, *[np.arange(a, b, PIECE_BYTES) for a, b in zip(bounds, bounds[1:]) if b - a > PIECE_BYTES]]))
        for i, j in bt.slices(pieces, PIECE_BYTES):
            found = self._pool(data[pieces[i] : pieces[j]], pieces[i : j + 1] - pieces[i])
            row = np.searchsorted(bounds, pieces[i:j], "right") - 1
            np.add.at(pooled, (row[:, None], [0, 2, 3]), found[:, [0, 2, 3]])
            np.maximum.at(pooled[:, 1], row, found[:, 1])
        return pooled

    def score(self, texts: pa.Array) -> np.ndarray:
        """The probability that each text is toxic; null counts as empty."""
        data, bounds = bt.utf8(texts)
        pooled = np.tile([0.0, -1, 0, 0], (len(bounds) - 1, 1)) if self.table is None else self.pooled(data, bounds)
        return 1 / (1 + np.exp(-np.clip(_described(pooled) @ self.weights, -30, 30)))


def landmark_words(texts: list[str], toxic: np.ndarray, n: int) -> list[str]:
    """The words that tell the labels apart best, two thirds of ``n``, and others at random."""
    seen = [Counter(), Counter()]
    for text, y in zip(texts, toxic):
        seen[int(y)].update(set(re.findall(r"[^\W\d_]{3,}", text.lower())))
    rows = [max(1, len(toxic) - toxic.sum()), max(1, toxic.sum())]
    apart = lambda w: abs(seen[1][w] / rows[1] - seen[0][w] / rows[0]) / np.sqrt(seen[0][w] + seen[1][w] + 3)
    words = sorted(seen[0].keys() | seen[1].keys(), key=lambda w: (-apart(w), w))
    others = words[n * 2 // 3 :]
    return words[: n * 2 // 3] + [others[i] for i in np.random.default_rng(0).permutation(len(others))[: n - n * 2 // 3]]


def fit(texts: list[str], toxic: np.ndarray, weights: np.ndarray, landmarks: int = LANDMARKS) -> ToxicityModel:
    """Fits on whole texts with labels 0 and 1; ``weights`` say how many texts each stands for."""
    words = landmark_words(texts, toxic, landmarks)
    if not words or toxic.min() == toxic.max():
        share = (np.sum(weights * toxic) + 1) / (np.sum(weights) + 2)
        return ToxicityModel(None, 0.0, np.array([0, 0, 0, 0, np.log(share / (1 - share))]))
    kernel = Kernel(words)
    data, bounds = bt.utf8(pa.array(texts, pa.large_string()))
    symbols, at, row = sentences(data, bounds)
    of_toxic = toxic[row] == 1
    fitted = (np.add.reduceat(symbols, at) > 0) & (of_toxic | (np.random.default_rng(1).random(len(at)) < CLEAN_SENTENCES / max(1, (~of_toxic).sum())))
    x, row, of_toxic = kernel.features(symbols, at, np.flatnonzero(fitted)), row[fitted], of_toxic[fitted]
    used = of_toxic
    for _ in range(ROUNDS):
        each = np.where(used, 1000 / used.sum(), np.where(of_toxic, 0, 2000 / max(1, (~of_toxic).sum())))
        w = _squared_hinge(x, np.where(of_toxic, 1.0, -1.0), each)
        value = x @ w
        most = np.full(len(texts), -np.inf)
        np.maximum.at(most, row, value)
        used = of_toxic & ((value > 0) | (value == most[row]))
    table = np.zeros(SYMBOLS**LETTERS, np.float32)
    table[kernel.codes] = kernel.axes @ w[:-1]
    model = ToxicityModel(table, float(w[-1]), np.zeros(5))
    return replace(model, weights=_logistic(_described(model.pooled(data, bounds)), toxic, weights / weights.mean()))


def learn(
    docs: DataFrame, labels: DataFrame, label_col: str, id_col: str = "doc_id", text_col: str = "text",
    sample_rows: int = SAMPLE_ROWS, sample_bytes: int = SAMPLE_BYTES,
) -> ToxicityModel:
    """Learn from the texts in ``docs`` that ``labels`` (by id) mark 0 or 1; others are left out.

    At most ``sample_rows`` whole texts of each label are learnt from, and at most
    half of ``sample_bytes`` per label; copies of a text count once, with its
    greatest label. Texts are chosen by a hash of their content. Without texts of
    both labels the model is a constant.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    hashed = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.xxhash64(text).alias("h"), F.octet_length(text).alias("bytes"))
    marks = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("y"))
    # Texts stay where they are until the few to learn from are known.
    each = hashed.drop("text").join(marks, "id").groupBy("h").agg(F.max("y").alias("y"), F.max("bytes").alias("bytes"), F.min("id").alias("id"))
    each = stored(each, "labelled-texts")
    counts = {r.y: r["count"] for r in each.groupBy("y").count().collect()}
    chosen = []
    for y in sorted(counts):
        some = each.where(F.col("y") == y).orderBy("h").limit(sample_rows).toPandas()
        some = some[some.bytes.cumsum() <= sample_bytes // 2]
        chosen += [(int(h), i, y, counts[y] / len(some)) for h, i in zip(some.h, some.id.tolist())]
    wanted = docs.sparkSession.createDataFrame(chosen, f"h long, id {dict(each.dtypes)['id']}, y int, weight double")
    sample = hashed.join(F.broadcast(wanted), ["id", "h"]).dropDuplicates(["h"]).orderBy("h").toPandas()
    return fit(list(sample.text), sample.y.to_numpy(), sample.weight.to_numpy())


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "toxicity") -> DataFrame:
    """``docs`` with the probability that the text is toxic; all rows and other columns stay, and null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score(pa.array(texts, pa.large_string(), from_pandas=True)))

    return docs.withColumn(score_col, score(F.col(text_col)))

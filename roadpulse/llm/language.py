"""Language identification by prediction by partial matching (PPM).

Each language has a tree of byte contexts of up to three bytes, with the bytes
that followed them in its sample texts. A byte's code length under a language is
taken from the longest context that knows the byte; each longer one that doesn't
costs an escape. The statistics are frozen once learnt, so a text's code length
is a sum over its bytes, and the language that codes it shortest is predicted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.llm import bytetext as bt

# Text learnt from per language, in bytes: whole texts chosen by a hash of their content.
SAMPLE_BYTES = 4_000_000
UNKNOWN = "und"
_MULTIPLIER = np.uint32(2654435761)


def _codes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each byte with the three before it as one number, the byte itself lowest, and the row bounds."""
    data, before, bounds = bt.histories(data, bounds)
    code = data.astype(np.uint32)
    for k, b in enumerate(before, start=1):
        code |= b.astype(np.uint32) << np.uint32(8 * k)
    return code, bounds


class ContextTree:
    """Counts of one language's byte sequences, by context length."""

    def __init__(self, codes: np.ndarray, counts: np.ndarray):
        self.levels = []
        for order in (3, 2, 1, 0):
            kept = codes & np.uint32((1 << 8 * (order + 1)) - 1)
            grams, at = np.unique(kept, return_inverse=True)
            n = np.bincount(at, counts, len(grams))
            contexts, of = np.unique(grams >> np.uint32(8), return_inverse=True)
            total, kinds = np.bincount(of, n, len(contexts)), np.bincount(of, minlength=len(contexts))
            self.levels.append((order, grams, n, contexts, total, kinds))

    def code_lengths(self, codes: np.ndarray) -> np.ndarray:
        """Nats for each code's lowest byte after the three others; escape by the number of distinct followers."""
        out, open_ = np.zeros(len(codes)), np.ones(len(codes), bool)
        for order, grams, n, contexts, total, kinds in self.levels:
            kept = codes & np.uint32((1 << 8 * (order + 1)) - 1)
            i = np.minimum(np.searchsorted(grams, kept), len(grams) - 1)
            j = np.minimum(np.searchsorted(contexts, kept >> np.uint32(8)), len(contexts) - 1)
            in_context = open_ & (contexts[j] == kept >> np.uint32(8))
            known = open_ & (grams[i] == kept)
            mass = total[j] + kinds[j]
            out[known] += np.log(mass[known] / n[i][known])
            escaped = in_context & ~known
            out[escaped] += np.log(mass[escaped] / kinds[j][escaped])
            open_ &= ~known
        out[open_] += np.log(256.0)
        return out


@dataclass
class LanguageModel:
    """All languages' trees, and code lengths worked out for every sequence that any of them knows."""

    languages: list[str]
    trees: list[ContextTree]

    def __post_init__(self) -> None:
        known = np.unique(np.concatenate([t.levels[0][1] for t in self.trees])) if self.trees else np.zeros(0, np.uint32)
        self.lengths = [t.code_lengths(known).astype(np.float32) for t in self.trees]
        # An open-addressing table from code to position in ``lengths``.
        self.bits = max(10, int(len(known) * 4).bit_length())
        self.keys, self.places = np.zeros(1 << self.bits, np.uint32), np.full(1 << self.bits, -1, np.int32)
        todo, at = np.arange(len(known)), self._slot(known)
        while len(todo):
            free = self.places[at] < 0
            self.places[at[free]] = todo[free]
            self.keys[at[free]] = known[todo[free]]
            lost = self.places[at] != todo
            self.keys[at] = known[self.places[at]]
            todo, at = todo[lost], (at[lost] + 1) & ((1 << self.bits) - 1)

    def _slot(self, codes: np.ndarray) -> np.ndarray:
        return ((codes * _MULTIPLIER) >> np.uint32(32 - self.bits)).astype(np.int64)

    def _find(self, codes: np.ndarray) -> np.ndarray:
        """Positions in ``lengths``; -1 for sequences that no language knows."""
        at = self._slot(codes)
        place = self.places[at]
        todo = np.flatnonzero((place >= 0) & (self.keys[at] != codes))
        at = at[todo]
        while len(todo):
            at = (at + 1) & ((1 << self.bits) - 1)
            found = self.places[at]
            place[todo] = found
            again = (found >= 0) & (self.keys[at] != codes[todo])
            todo, at = todo[again], at[again]
        return place

    def text_lengths(self, column: pa.Array) -> np.ndarray:
        """Nats of every text (rows) under every language (columns)."""
        raw, bounds = bt.utf8(column)
        out = np.zeros((len(bounds) - 1, len(self.trees)))
        for i, j in bt.slices(bounds):
            codes, at = _codes(raw[bounds[i] : bounds[j]], bounds[i : j + 1] - bounds[i])
            place = self._find(codes)
            new = np.flatnonzero(place < 0)
            for k, (tree, lengths) in enumerate(zip(self.trees, self.lengths)):
                cost = lengths[place]
                cost[new] = tree.code_lengths(codes[new])
                out[i:j, k] = np.add.reduceat(cost, at[:-1], dtype=np.float64)
        return out


def learn(docs: DataFrame, learn_from: Column, lang_col: str = "lang", text_col: str = "text", sample_bytes: int = SAMPLE_BYTES) -> LanguageModel:
    """Trees for each non-null ``lang_col`` value of the rows where ``learn_from`` holds.

    About ``sample_bytes`` of text per language are learnt, but at least one text, or all there is:
    whole texts chosen by a hash of their content, so rows, order and ids have no
    influence. The number of languages must be small enough for one table.
    """
    rows = docs.where(learn_from).select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where("lang is not null and length(text) > 0")
    mark = F.pmod(F.xxhash64("text"), F.lit(1_000_000))
    sizes = {r.lang: r for r in rows.groupBy("lang").agg(F.sum(F.octet_length("text")).alias("n"), F.min(mark).alias("least")).collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], [])
    # Marks below which a text is learnt; at least one text of each language is.
    below = {lang: max(r.least + 1.0, 1e6 * min(1.0, sample_bytes / r.n)) for lang, r in sizes.items()}
    chosen = rows.where(mark < F.element_at(F.create_map(*[F.lit(x) for pair in below.items() for x in pair]), F.col("lang")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch.column("lang").unique().to_pylist():
                texts = batch.filter(pa.compute.equal(batch.column("lang"), lang)).column("text")
                codes, n = np.unique(_codes(*bt.utf8(texts))[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(n)), pa.array(codes.astype(np.int64)), pa.array(n.astype(np.int64))], ["lang", "code", "n"])

    counted = chosen.mapInArrow(count, "lang string, code long, n long").groupBy("lang", "code").agg(F.sum("n").alias("n")).toPandas()
    by = dict(list(counted.groupby("lang")))
    languages = [x for x in languages if x in by]
    return LanguageModel(languages, [ContextTree(by[x].code.to_numpy().astype(np.uint32), by[x].n.to_numpy().astype(float)) for x in languages])


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text", lang_out: str = "lang_pred", score_out: str = "lang_score") -> DataFrame:
    """``docs`` with the predicted language and its probability among the learnt ones.

    A text that is null or has no letter gets ``und`` with score 0, as does every
    text if nothing was learnt. Equal code lengths go to the first language in
    order. All rows and columns stay; columns with the new names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    # Arrow's own arrays: pandas would hold every text of a batch twice more.
    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(texts: pa.Array, letters: pa.Array) -> pa.Array:
        m = shared.value
        lang, score = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        some = letters.to_numpy(zero_copy_only=False)
        if m.languages and some.any():
            nats = m.text_lengths(texts)[some]
            best = nats.argmin(axis=1)
            lang[some] = np.array(m.languages, object)[best]
            score[some] = 1 / np.exp(np.clip(nats.min(axis=1, keepdims=True) - nats, -700, 0)).sum(axis=1)
        return pa.StructArray.from_arrays([pa.array(lang, pa.string()), pa.array(score)], ["lang", "score"])

    made = predict(F.col(text_col), F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)))
    out = docs.withColumn("_language", made)
    return out.withColumns({lang_out: F.col("_language.lang"), score_out: F.col("_language.score")}).drop("_language")

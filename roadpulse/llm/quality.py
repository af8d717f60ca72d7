"""Text quality by a sparse ensemble of rules.

Statistics of a text are Spark columns. Small trees grown on labelled texts give
candidate rules (each path is a conjunction of thresholds on statistics), a
logistic regression with an L1 penalty keeps the few that matter, and those are
compiled back into one Spark column expression.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Labelled texts learnt from at most (about), chosen by a hash of their content.
SAMPLE_ROWS = 20_000
TREES, DEPTH, PENALTY = 60, 3, 1e-3


def statistics(text: Column) -> dict[str, Column]:
    """What the rules look at; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    chars = F.length(text)
    words = F.split(text, r"\s+")
    share = lambda part, whole: part / F.greatest(whole, F.lit(1))
    return {
        "words": F.size(words).cast("double"),
        "word_length": share(chars, F.size(words)),
        "distinct_words": share(F.size(F.array_distinct(words)), F.size(words)),
        "marks": share(F.regexp_count(text, F.lit(r"[^\p{L}\p{N}\s.,]")), chars),
        "capitals": share(F.regexp_count(text, F.lit(r"\p{Lu}")), chars),
        "digits": share(F.regexp_count(text, F.lit("[0-9]")), chars),
        "lines": share(F.regexp_count(text, F.lit("\n")), F.size(words)),
        "bars": share(F.regexp_count(text, F.lit(r"\|")), F.size(words)),
    }


@dataclass(frozen=True)
class Rule:
    """True where every (statistic, is above, threshold) holds."""

    terms: tuple[tuple[int, bool, float], ...]

    def holds(self, x: np.ndarray) -> np.ndarray:
        return np.all([(x[:, i] > t) == above for i, above, t in self.terms], axis=0)


@dataclass(frozen=True)
class RuleModel:
    """Rules over named statistics with their weights; ``bias`` alone scores a text that no rule fits."""

    names: tuple[str, ...]
    rules: tuple[Rule, ...]
    weights: tuple[float, ...]
    bias: float

    def column(self, stats: dict[str, Column]) -> Column:
        """The probability of label 1 as a column expression."""
        total = F.lit(self.bias)
        for rule, weight in zip(self.rules, self.weights):
            fits = F.lit(True)
            for i, above, t in rule.terms:
                value = stats[self.names[i]]
                fits = fits & ((value > t) if above else (value <= t))
            total = total + F.when(fits, weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def _grow(x: np.ndarray, y: np.ndarray, rng: np.random.Generator, terms: tuple = (), depth: int = DEPTH) -> list[Rule]:
    """Every path of a small regression tree on ``y``, splitting where squared error falls most."""
    found = [Rule(terms)] if terms else []
    if depth == 0 or len(y) < 20 or np.ptp(y) < 1e-9:
        return found
    best = (1e-9, 0, 0.0)
    for i in rng.permutation(x.shape[1])[: max(2, x.shape[1] // 2)]:
        for t in np.unique(np.quantile(x[:, i], np.linspace(0.02, 0.98, 25))):
            above = x[:, i] > t
            n = above.sum()
            if 5 <= n <= len(y) - 5:
                gain = n * (len(y) - n) / len(y) * (y[above].mean() - y[~above].mean()) ** 2
                best = max(best, (gain, int(i), float(t)))
    if best[0] <= 1e-9:
        return found
    _, i, t = best
    above = x[:, i] > t
    return found + _grow(x[above], y[above], rng, (*terms, (i, True, t)), depth - 1) + _grow(x[~above], y[~above], rng, (*terms, (i, False, t)), depth - 1)


def fit_rules(x: np.ndarray, y: np.ndarray, names: list[str], trees: int = TREES, penalty: float = PENALTY) -> RuleModel:
    """Rules from trees that each correct the ones before, weighted by L1-penalised logistic regression."""
    if len(y) == 0 or y.min() == y.max():
        share = (y.sum() + 1) / (len(y) + 2)
        return RuleModel(tuple(names), (), (), float(np.log(share / (1 - share))))
    rng, current, rules = np.random.default_rng(0), np.zeros(len(y)), {}
    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -30, 30)))
    for _ in range(trees):
        some = rng.random(len(y)) < min(1.0, 4000 / len(y))
        rest = y - sigmoid(current)
        paths = _grow(x[some], rest[some], rng)
        rules |= dict.fromkeys(paths)
        inner = {r.terms[:k] for r in paths for k in range(1, len(r.terms))}
        for leaf in (r for r in paths if r.terms not in inner):
            at = leaf.holds(x)
            current[at] += np.clip(rest[at].mean() / 0.25, -2, 2) * 0.3 if at.any() else 0
    rules = list(rules)
    fits = np.column_stack([r.holds(x) for r in rules]).astype(np.float64)
    # Accelerated proximal gradient; the bias is not penalised.
    a = np.column_stack([fits, np.ones(len(y))])
    step = 4 * len(y) / np.linalg.norm(a, 2) ** 2
    w = seen = np.zeros(a.shape[1])
    for k in range(400):
        new = seen - step * a.T @ (sigmoid(a @ seen) - y) / len(y)
        new[:-1] = np.sign(new[:-1]) * np.maximum(np.abs(new[:-1]) - step * penalty, 0)
        seen = new + k / (k + 3) * (new - w)
        w = new
    kept = np.flatnonzero(np.abs(w[:-1]) > 1e-6)
    return RuleModel(tuple(names), tuple(rules[i] for i in kept), tuple(float(w[i]) for i in kept), float(w[-1]))


def learn(labelled: DataFrame, label_col: str, text_col: str = "text", sample_rows: int = SAMPLE_ROWS) -> RuleModel:
    """Fit on about ``sample_rows`` whole texts with label 0 or 1, or on all there are; other labels are left out.

    Without labelled texts, or with one label only, the model is a constant.
    """
    rows = labelled.where(F.col(label_col).isin(0, 1)).select(F.col(text_col).alias("t"), F.col(label_col).cast("double").alias("y"))
    share = min(1.0, sample_rows / max(1, rows.count()))
    stats = statistics(F.col("t"))
    sample = rows.where(F.pmod(F.xxhash64("t"), F.lit(1_000_000)) < share * 1_000_000).select("y", *[c.alias(n) for n, c in stats.items()]).toPandas()
    sample = sample.sort_values(list(sample.columns), ignore_index=True)
    return fit_rules(sample[list(stats)].to_numpy(float), sample.y.to_numpy(float), list(stats))


def score_quality(docs: DataFrame, model: RuleModel, text_col: str = "text", score_col: str = "quality_score") -> DataFrame:
    """``docs`` with the probability of label 1 in ``score_col``; all rows and other columns stay."""
    stats = statistics(F.col(text_col))
    held = docs.withColumn("_stats", F.struct(*[c.alias(n) for n, c in stats.items()]))
    return held.withColumn(score_col, model.column({n: F.col(f"_stats.{n}") for n in stats})).drop("_stats")

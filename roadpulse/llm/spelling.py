"""Groups spelling variants: words one edit apart, by composing finite-state acceptors.

The vocabulary's minimised acceptor is composed with a transducer that makes one
edit and with the acceptor again; every accepted path is a pair of words that
differ by one inserted, deleted or replaced code point. The composition is split
by initial state, the one that a word's first half leads to: the edit then lies in
the second half. Edits in the first half are found the same way on reversed words.
Each initial state is composed in one task, and one with very many words is split
into blocks whose pairs are composed on their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.tables import stored, with_size_check

MIN_LETTERS, MIN_COUNT, COMMONER = 7, 2, 10

# Words composed at once; an initial state with more is split into blocks of about half as many.
STATE_WORDS = 20_000

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column, min_letters: int = MIN_LETTERS) -> Column:
    """The text's runs of at least ``min_letters`` Latin letters, A-Z in lower case; none for null."""
    runs = F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(f"[a-zÀ-ÿ]{{{min_letters},}}"), F.lit(0))
    return F.coalesce(runs, F.array().cast("array<string>"))


def acceptor(words: list[str]) -> tuple[list[bool], list[dict[str, int]], int]:
    """The smallest automaton that accepts exactly ``words``, sorted and distinct: final states, steps and the start."""
    final, steps, known = [], [], {}
    path, before = [[False, {}]], ""

    def close(down_to: int) -> None:
        while len(path) > down_to:
            ends, out = path.pop()
            state = known.setdefault((ends, tuple(out.items())), len(steps))
            if state == len(steps):
                final.append(ends)
                steps.append(out)
            if path:
                path[-1][1][before[len(path) - 1]] = state
            else:
                path.append(state)
                return

    for word in words:
        same = 0
        while same < len(before) and same < len(word) and before[same] == word[same]:
            same += 1
        close(same + 1)
        path += [[False, {}] for _ in word[same:]]
        path[-1][0] = True
        before = word
    close(0)
    return final, steps, path[0]


def one_edit_pairs(words: list[str]) -> list[tuple[str, str]]:
    """Every pair of ``words`` (sorted, distinct) that differs by one edit, once, in either order."""
    final, steps, start = acceptor(words)
    shared: dict[tuple[int, int], list[str]] = {}
    edited: dict[int, list[tuple[str, str]]] = {}

    def after_edit(p: int, q: int) -> list[str]:
        # The edit is spent: both sides must go on with the same code points.
        key = (p, q) if p < q else (q, p)
        if key not in shared:
            there = steps[q]
            found = [""] if final[p] and final[q] else []
            for c, r in steps[p].items():
                if c in there:
                    found += [c + rest for rest in after_edit(r, there[c])]
            shared[key] = found
        return shared[key]

    def before_edit(p: int) -> list[tuple[str, str]]:
        if p not in edited:
            found, out = [], list(steps[p].items())
            for i, (c, r) in enumerate(out):
                found += [(c + a, c + b) for a, b in before_edit(r)]
                # One more c here; in a run of c it counts as the last, so that a pair comes once.
                found += [(c + rest, rest) for rest in after_edit(r, p) if rest[:1] != c]
                for d, s in out[i + 1 :]:
                    found += [(c + rest, d + rest) for rest in after_edit(r, s)]
            edited[p] = found
        return edited[p]

    return before_edit(start)


PAIRS = "word string, near string, near_n long"


def _compose(half: int, back: bool, head: str, blocks: tuple[int, int], rows: list[tuple[str, int, int]]) -> Iterator[tuple[str, str, int]]:
    """Both directions of the pairs that belong to one initial state."""
    about = {tail: (n, block) for tail, n, block in rows}
    for a, b in one_edit_pairs(sorted(about)):
        (n_a, block_a), (n_b, block_b) = about[a], about[b]
        a, b = head + a, head + b
        if min(len(a), len(b)) // 2 != half or (min(block_a, block_b), max(block_a, block_b)) != blocks:
            continue  # another half length or pair of blocks has this pair
        if back:
            a, b = a[::-1], b[::-1]
            if a[:half] == b[:half]:
                continue  # found forwards
        yield a, b, n_b
        yield b, a, n_a


def _compose_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("word", pa.string()), ("near", pa.string()), ("near_n", pa.int64())])
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    found = []
    for (half, back, head, low, high), group in groupby(rows, key=lambda r: r[:5]):
        if len(group := [r[5:] for r in group]) > 1:
            found += _compose(half, back, head, (low, high), group)
        if len(found) > 50_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), schema.types)], schema=schema)
            found = []
    if found:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), schema.types)], schema=schema)


def near_words(vocabulary: DataFrame, state_words: int = STATE_WORDS) -> DataFrame:
    """(word, near, near_n) for every two words of ``vocabulary(word, n)`` one edit apart, in both directions.

    Words are distinct, not null and have two code points at least.
    """
    # A pair is composed under half the length of its shorter word, so an even length also counts as the odd one below it.
    length = F.length("word")
    halves = F.when(length % 2 == 0, F.array(length / 2, length / 2 - 1)).otherwise(F.array((length - 1) / 2))
    sides = F.array(F.struct(F.lit(False).alias("back"), F.col("word").alias("w")), F.struct(F.lit(True).alias("back"), F.reverse("word").alias("w")))
    heads = (
        vocabulary.select("word", "n", F.explode(halves.cast("array<int>")).alias("half"))
        .where("half > 0").select("n", "half", F.inline(sides))
        .select("half", "back", F.expr("substring(w, 1, half)").alias("head"), F.expr("substring(w, half + 1)").alias("tail"), "n")
    )
    crowded = heads.groupBy("half", "back", "head").count().where(F.col("count") > state_words)
    crowded = stored(crowded.select("half", "back", "head", F.ceil(F.col("count") * 2 / state_words).cast("int").alias("blocks")), "crowded-states")
    dealt = heads.join(with_size_check(crowded), ["half", "back", "head"], "left").fillna(1, ["blocks"])
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("tail"), F.col("blocks")).cast("int")).withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    state = ["half", "back", "head", "low", "high"]
    dealt = dealt.select("half", "back", "head", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"), "tail", "n", "block")
    return dealt.repartition(*state).sortWithinPartitions(*state).mapInArrow(_compose_states, PAIRS)


def _last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where the chain of ``forms(word, form)`` ends. Each round doubles the steps taken."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = stored(roots.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        roots = longer.select("word", "root")
        if longer.where("moved").isEmpty():
            return roots


def spelling_variants(
    words: DataFrame, word_col: str = "word", min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, commoner: int = COMMONER, state_words: int = STATE_WORDS
) -> DataFrame:
    """Every common enough word with the spelling it is a variant of.

    ``words`` has a row per occurrence. Words are those with at least
    ``min_letters`` code points and ``min_count`` occurrences (``n``). A word's
    ``form`` is its commonest near word (ties: the first in code-point order), if
    that one occurs at least ``commoner`` times as often, else null; ``root`` is
    where following the forms ends. Also returned: ``n_near``, the number of near
    words, and ``form_n``. Null words are left out; an empty table gives no rows.
    """
    counted = words.select(F.col(word_col).alias("word")).where(F.length("word") >= max(2, min_letters)).groupBy("word").agg(F.count("*").alias("n"))
    vocabulary = stored(counted.where(F.col("n") >= min_count), "vocabulary")
    near = near_words(vocabulary, state_words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    known = vocabulary.join(near, "word", "left")
    form = -F.col("best.n") >= commoner * F.col("n")
    known = stored(known.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(form, F.col("best.near")).alias("form"), F.when(form, -F.col("best.n")).alias("form_n")), "near-words")
    roots = _last_forms(known.where("form is not null"))
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

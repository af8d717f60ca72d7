"""Benchmark passages in training texts, by winnowed fingerprints.

Both sides hash every run of SEED_WORDS words and keep the smallest hash of each
run of RUN consecutive hashes. A text that shares WINDOW consecutive words with
an item then has at least one kept hash in common with it, so a join on the kept
hashes finds every candidate text. In those texts each seed is extended along
its diagonal: the item is laid over the text where the seed matches, and every
window of equal words counts. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.tables import stored, with_size_check

# Seeds of four words, the smallest of seven in a row: together they span ten words.
SEED_WORDS, RUN = 4, 7
WINDOW = SEED_WORDS + RUN - 1
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _once(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, although ``body`` uses it for every element of an array."""
    return F.transform(F.array(value), body)[0]


def _split(text: Column) -> Column:
    return F.filter(F.split(text, NOT_WORD), lambda w: w != "")


def words(text: Column) -> Column:
    """Runs of letters, digits and non-ASCII characters, A-Z in lower case; null has none."""
    return _split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER))


def rough_words(text: Column) -> Column:
    """As ``words``, with letters of every script in lower case: as many words, equal wherever those are.

    The lower case of a capital sigma depends on what follows the word, so both forms count as one.
    """
    return _split(F.replace(F.lower(F.coalesce(text, F.lit(""))), F.lit("ς"), F.lit("σ")))


def _with_next(values: Column, step: int, combine) -> Column:
    """Each value combined with the one ``step`` places on, or with null past the end."""
    return _once(values, lambda v: F.zip_with(v, F.slice(v, step + 1, F.size(v)), combine))


def _seed_hashes(w: Column) -> Column:
    """A hash of the SEED_WORDS words from each word on; at the end, of the words left."""
    singles = F.transform(w, lambda x: F.xxhash64(x))
    pairs = _with_next(singles, 1, lambda a, b: F.xxhash64(a, b))
    return _with_next(pairs, 2, lambda a, b: F.xxhash64(a, b))


def _winnowed(seeds: Column) -> Column:
    """The distinct smallest hashes of every RUN consecutive ones, built up over runs of 2, 4 and 7."""
    of_two = _with_next(seeds, 1, lambda a, b: F.least(a, b))
    of_four = _with_next(of_two, 2, lambda a, b: F.least(a, b))
    return F.array_distinct(_with_next(of_four, 3, lambda a, b: F.least(a, b)))


def _whole_hashes(w: Column, n: int) -> Column:
    """A hash of every ``n`` consecutive words, to find items of exactly ``n`` words."""
    all_ = F.transform(F.sequence(F.lit(1), F.size(w) - n + 1), lambda i: F.xxhash64(F.slice(w, i, n)))
    return F.when(F.size(w) >= n, all_).otherwise(F.array().cast("array<long>"))


def contamination(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """What each text shares with the benchmark ``items``.

    Returns one row per distinct ``id_col``: n_words, n_hit (words inside any
    occurrence of a window of WINDOW consecutive item words) and items (the
    sorted ids, as strings, of items with an occurring window). An item of fewer
    words is one window; an item without words or id has none. Null and empty
    texts have no words. Rows that repeat an id count as one text with the most
    words and hits of any of them. Other columns are not read.
    """
    bench = stored(
        items.select(F.col(item_id).cast("string").alias("item"), words(F.col(item_text)).alias("iw"), rough_words(F.col(item_text)).alias("ir"))
        .where("item is not null and size(iw) > 0").distinct(),
        "benchmark",
    )
    # Items shorter than a window are looked up whole: a hash for each length that occurs.
    short = sorted(r[0] for r in bench.where(F.size("iw") < WINDOW).select(F.size("iw")).distinct().collect())

    def keys(w: Column) -> Column:
        return F.concat(_winnowed(_seed_hashes(w)), *[F.array_distinct(_whole_hashes(w, n)) for n in short])

    def places(w: Column) -> Column:
        """Every hash with its position."""
        lists = [_seed_hashes(w), *[_whole_hashes(w, n) for n in short]]
        return F.concat(*[F.transform(x, lambda h, p: F.struct(h.alias("h"), p.alias("p"))) for x in lists])

    is_short = F.size("iw") < WINDOW
    kept = bench.select("item", F.explode(F.when(is_short, F.array(F.xxhash64("ir"))).otherwise(_winnowed(_seed_hashes(F.col("ir"))))).alias("h"))
    wanted = kept.select("h").distinct()

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    read = texts.select("id", rough_words(F.col("text")).alias("w")).select("id", F.size("w").cast("long").alias("n"), keys(F.col("w")).alias("keys"))
    # The extra null keeps a row for texts without any match.
    seeds = read.select("id", "n", F.explode(F.concat("keys", F.array(F.lit(None).cast("long")))).alias("h"))
    matched = seeds.join(with_size_check(wanted.withColumn("hit", F.lit(True))), "h", "left").where("hit or h is null")
    per_text = stored(matched.groupBy("id").agg(F.max("n").alias("n_words"), F.max(F.coalesce("hit", F.lit(False))).alias("hit")), "text-seeds")

    suspects = per_text.where("hit").select("id")
    found = texts.join(with_size_check(suspects), "id", "left_semi").select("id", words(F.col("text")).alias("w"), places(rough_words(F.col("text"))).alias("at"))
    grams = bench.select(
        "item", F.size("iw").alias("len"),
        F.explode(F.when(is_short, F.array(F.struct(F.xxhash64("ir").alias("h"), F.lit(0).alias("q")))).otherwise(
            F.transform(_seed_hashes(F.col("ir")), lambda h, q: F.struct(h.alias("h"), q.alias("q"))))).alias("g"),
    ).join(kept, ["item"], "left_semi").select("item", "len", "g.h", "g.q")
    hits = (
        found.select("id", F.explode("at").alias("s")).select("id", "s.h", "s.p").join(with_size_check(grams), "h")
        .select("id", F.struct("item", "len", (F.col("p") - F.col("q")).alias("shift")).alias("lay")).distinct()
        .groupBy("id").agg(F.collect_list("lay").alias("lays"))
    )
    # The words under each laid item, cut at the text's ends: pad says how many item words precede them.
    pad = lambda lay: F.greatest(-lay["shift"], F.lit(0))
    under = found.select("id", "w").join(hits, "id").select(
        "id",
        F.explode(F.transform("lays", lambda lay: F.struct(
            lay["item"].alias("item"), pad(lay).alias("pad"), F.greatest(lay["shift"], F.lit(0)).alias("first"),
            F.slice("w", F.greatest(lay["shift"], F.lit(0)) + 1, lay["len"] - pad(lay)).alias("span")))).alias("u"),
    ).select("id", "u.*")
    size = F.least(F.size("iw"), F.lit(WINDOW))
    laid = under.join(bench.select("item", "iw"), "item").withColumn("iw2", F.slice("iw", F.col("pad") + 1, F.size("span"))).withColumn("size", size)
    last = F.size("span") - F.col("size")
    same = F.filter(F.sequence(F.lit(0), last), lambda i: F.slice("span", i + 1, F.col("size")) == F.slice("iw2", i + 1, F.col("size")))
    windows = laid.where(last >= 0).select("id", "item", "first", "size", same.alias("at")).where("size(at) > 0")
    covered = windows.select("id", "item", F.explode(F.array_distinct(F.flatten(F.transform("at", lambda i: F.sequence(F.col("first") + i, F.col("first") + i + F.col("size") - 1))))).alias("p"))
    hit = covered.groupBy("id", "p").agg(F.collect_set("item").alias("items")).groupBy("id").agg(
        F.count("*").alias("n_hit"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")
    )
    none = F.array().cast("array<string>")
    return per_text.select("id", "n_words").join(hit, "id", "left").select(
        F.col("id").alias(id_col), "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"), F.coalesce("items", none).alias("items")
    )

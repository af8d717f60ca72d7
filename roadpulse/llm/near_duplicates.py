"""Near-duplicate texts by one-permutation MinHash, confirmed on their full shingle sets.

1. Every text becomes its set of word shingles, as 64-bit hashes. One hash of
   the whole set brings texts with equal sets together before anything is
   compared, however many copies there are.
2. One permutation suffices for the signature: the hash range is cut into bins,
   and each bin keeps its smallest hash. An empty bin copies a full one, chosen
   by a fixed random order of its own (optimal densification), so short texts
   get signatures as good as long ones.
3. Bands of the signature are bucket keys. Each set in a bucket is compared with
   the bucket's smallest member only: a star, so pairs grow with rows and not
   with the square of a bucket. Buckets that still hold several components get
   further centres, which only the sets of other components meet, so a large
   family comes together before any of its sets are paired.
4. Where a bucket still holds sets of several components afterwards, its sets are
   compared by their rarest shingles: two sets at or above the threshold always
   share one of them, so no link is lost. Parities of each set's shingles bound
   from below how much two sets differ, so a large family of texts that all stay
   just below the threshold gives few pairs.
5. Pairs link when intersection and union of the full sets satisfy the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm import bytetext as bt
from roadpulse.llm.components import connected_components
from roadpulse.llm.tables import FEW_ROWS, stored, with_size_check

ROWS_PER_BAND = 6
BANDS = 32
BINS = ROWS_PER_BAND * BANDS
# Counters that order shingles by rarity.
SLOTS = 1 << 20
# Most further centres of a bucket.
TURNS = 3
# Words of 64 bits in a set's parities.
PARITIES = 8

_rng = np.random.default_rng(7)
# For each bin, all bins in the order in which it looks for one to copy.
_DONORS = np.argsort(_rng.random((BINS, BINS)), axis=1).T.copy()
_MULTIPLIERS = _rng.integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_EDGES = (np.arange(BINS + 1, dtype=np.float64) * (2.0**64 / BINS)).astype(object)
_BIN_STARTS = np.array([int(x) for x in _EDGES[:-1]], np.uint64)


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Each text's sorted distinct shingle hashes; a text of fewer words is one shingle, none gives an empty set."""
    raw, bounds = bt.utf8(column)
    factors = _MULTIPLIERS[np.arange(width) % 64]
    for i, j in bt.slices(bounds):
        data = raw[bounds[i] : bounds[j]]
        starts, ends, before = bt.word_spans(data, bounds[i : j + 1] - bounds[i])
        words = bt.span_hashes(data, starts, ends)
        joined = np.zeros(max(0, len(words) - width + 1), np.uint64)
        for k in range(width):
            joined += words[k : k + len(joined)] * factors[k]
        joined = bt.mix(joined)
        for a, b in zip(before[:-1].tolist(), before[1:].tolist()):
            if b - a >= width:
                yield np.unique(joined[a : b - width + 1])
            elif b > a:
                yield bt.mix((words[a:b] * factors[: b - a]).sum(keepdims=True, dtype=np.uint64) + np.uint64(b - a))
            else:
                yield np.zeros(0, np.uint64)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of BINS minima for each non-empty set."""
    out = np.zeros((len(sets), BINS), np.uint64)
    full = np.zeros((len(sets), BINS), bool)
    for row, s in enumerate(sets):
        at = np.searchsorted(s, _BIN_STARTS)
        ends = np.append(at[1:], len(s))
        full[row] = at < ends
        out[row] = s[np.minimum(at, len(s) - 1)]
    sparse = np.flatnonzero(~full.all(axis=1))
    open_, kept = ~full[sparse], full[sparse]
    values = out[sparse]
    source = values.copy()
    for donors in _DONORS:
        if not open_.any():
            break
        take = open_ & kept[:, donors]
        values[take] = source[:, donors][take]
        open_ &= ~take
    out[sparse] = values
    return out


def band_keys(signature: np.ndarray) -> np.ndarray:
    """BANDS 64-bit bucket keys for each signature row."""
    parts = signature.reshape(len(signature), BANDS, ROWS_PER_BAND)
    keys = (parts * _MULTIPLIERS[:ROWS_PER_BAND]).sum(axis=2, dtype=np.uint64)
    return bt.mix(keys + np.arange(BANDS, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _set_key(s: np.ndarray) -> bytes:
    """128 bits that depend on the whole set."""
    more = bt.mix(s * np.uint64(0xD6E8FEB86659FD93) + np.uint64(1))
    return np.array([s.sum(dtype=np.uint64), more.sum(dtype=np.uint64)], np.uint64).tobytes() if len(s) else b""


def _lists(values: np.ndarray, lengths: list[int]) -> pa.Array:
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), pa.array(values.view(np.int64)))


def _sketch(width: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets, sizes, keys, bands = [], [], [], []

            def flush():
                if sets:
                    bands.append(band_keys(signatures(sets)).ravel())
                    sets.clear()

            for s in shingle_sets(batch.column("text"), width):
                sizes.append(len(s))
                keys.append(_set_key(s))
                if len(s):
                    sets.append(s)
                if len(sets) == 256:
                    flush()
            flush()
            values = np.concatenate(bands) if bands else np.zeros(0, np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), _lists(values, [BANDS * bool(n) for n in sizes])],
                ["id", "n", "k", "bands"],
            )

    return sketch


def _full_sets(width: int):
    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                sets = list(shingle_sets(batch.column("text").slice(at, 500), width))
                values = np.concatenate(sets)
                yield pa.RecordBatch.from_arrays([pa.array([_set_key(s) for s in sets], pa.binary()), _lists(values, [len(s) for s in sets])], ["k", "s"])

    return full


def _set_rows(batch: pa.RecordBatch) -> tuple[np.ndarray, list[int]]:
    """All shingles of a batch, and where each set begins and ends."""
    sets = batch.column("s")
    return sets.flatten().to_numpy(zero_copy_only=False).view(np.uint64), np.concatenate([[0], np.cumsum(sets.value_lengths())]).astype(int).tolist()


def _slot_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(SLOTS, np.int64)
    for batch in batches:
        counts += np.bincount((_set_rows(batch)[0] % np.uint64(SLOTS)).astype(np.int64), minlength=SLOTS)
    used = np.flatnonzero(counts)
    for at in range(0, len(used), 1 << 15):
        some = used[at : at + (1 << 15)]
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts[some])], ["slot", "n"])


def _parities(s: np.ndarray) -> np.ndarray:
    """Whether each of 64 * PARITIES bins holds an odd number of the set's shingles, as bits.

    Bins that differ between two sets each hold a shingle that only one of them has.
    """
    odd = np.bincount((s >> np.uint64(40)).astype(np.int64) % (64 * PARITIES), minlength=64 * PARITIES) % 2
    return np.packbits(odd.astype(np.uint8)).view(np.uint64)


def _rarest(counts: np.ndarray, percent: int):
    """Each set's rarest shingles, as many as a partner of any size needs; ``m`` of them suffice for partners at least as large."""

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, bounds = _set_rows(batch)
            firsts, enough, odd = [np.zeros(0, np.uint64)], [], [np.zeros(0, np.uint64)]
            for i, j in zip(bounds, bounds[1:]):
                s, n = values[i:j], j - i
                order = np.lexsort((s, counts[(s % np.uint64(SLOTS)).astype(np.int64)]))
                firsts.append(s[order[: n + 1 + -n * percent // 100]])
                enough.append(n + 1 + -2 * percent * n // (100 + percent))
                odd.append(_parities(s))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("k"), batch.column("component"), pa.array(np.diff(bounds)), pa.array(enough, pa.int64()),
                    _lists(np.concatenate(firsts), [len(f) for f in firsts[1:]]), _lists(np.concatenate(odd), [PARITIES] * len(enough)),
                ],
                ["k", "component", "n", "m", "e", "odd"],
            )

    return rarest


def _pairs_across(members: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of ``members(k, component, s)`` in different components; has every pair at or above the similarity.

    The order of rarity comes from SLOTS counters over all members, so what the
    tasks receive has a fixed size. Any order gives all links; a good one gives few pairs.
    """
    counts = np.zeros(SLOTS, np.int64)
    for row in members.select("s").mapInArrow(_slot_counts, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow().to_batches():
        counts[row.column("slot").to_numpy()] = row.column("n").to_numpy()
    rare = members.mapInArrow(_rarest(counts, percent), "k binary, component binary, n long, m long, e array<long>, odd array<long>")
    odd = [f"odd{i}" for i in range(PARITIES)]
    entries = stored(rare.select("k", "component", "n", "m", *[F.col("odd")[i].alias(c) for i, c in enumerate(odd)], F.posexplode("e").alias("at", "e")), "rare-shingles", FEW_ROWS)
    mixed = entries.groupBy("e").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo != hi").select("e")
    entries = entries.join(mixed, "e")
    small = entries.where("at < m").select("e", F.col("k").alias("a"), F.col("component").alias("c_a"), F.col("n").alias("n_a"), F.col("at").alias("at_a"), *[F.col(c).alias(f"{c}_a") for c in odd])
    large = entries.select("e", F.col("k").alias("b"), F.col("component").alias("c_b"), F.col("n").alias("n_b"), F.col("at").alias("at_b"), *[F.col(c).alias(f"{c}_b") for c in odd])
    ordered = "(n_a < n_b or (n_a = n_b and a < b)) and c_a != c_b"
    # What can still be common from the shared shingle on must be enough.
    enough = f"least(n_a - at_a, n_b - at_b) * {100 + percent} >= {percent} * (n_a + n_b)"
    # At least so many shingles are in one of the sets only.
    apart = " + ".join(f"bit_count({c}_a ^ {c}_b)" for c in odd)
    alike = f"({apart}) * {100 + percent} <= {100 - percent} * (n_a + n_b)"
    return small.join(large, "e").where(f"{ordered} and {enough} and {alike}").select("a", "b").distinct()


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs(a, b)`` whose full sets reach the similarity."""
    left = sets.select(F.col("k").alias("a"), F.col("s").alias("s_a"))
    right = sets.select(F.col("k").alias("b"), F.col("s").alias("s_b"))
    common = F.size(F.array_intersect("s_a", "s_b")).cast("long")
    union = F.size("s_a") + F.size("s_b") - common
    return pairs.join(right, "b").join(left, "a").where(common * 100 >= union * percent).select("a", "b")


def _split(shared: DataFrame, parts: DataFrame) -> DataFrame:
    """(bucket, k, component) of the buckets in ``shared`` that hold several components."""
    named = shared.select("bucket", "k").join(parts, "k", "left").withColumn("component", F.coalesce("component", "k"))
    mixed = named.groupBy("bucket").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo != hi").select("bucket")
    return stored(named.join(mixed, "bucket"), "split-buckets")


def _next_stars(split: DataFrame, turn: int) -> DataFrame:
    """Pairs (a, b) of each bucket's centre of this turn and the bucket's sets in other components.

    One order of all sets picks the centres, so the buckets of a family share few of them.
    """
    centre = F.min(F.struct(F.xxhash64("k", F.lit(turn)), F.col("k").alias("a"), F.col("component").alias("c_a"))).alias("centre")
    pairs = split.join(split.groupBy("bucket").agg(centre).select("bucket", "centre.a", "centre.c_a"), "bucket").where("component != c_a")
    return pairs.select(F.least("a", "k").alias("a"), F.greatest("a", "k").alias("b")).distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Components of texts linked at a Jaccard similarity of at least ``percent`` / 100.

    Returns one row per input row: ``id_col``, n_shingles, component_id (the
    smallest id reachable by links, itself included) and kept (id =
    component_id). Words are separated by ASCII white space; A-Z count as a-z.
    Null, empty and blank texts have no shingles and link with nothing. Rows that
    repeat an id are each compared and share the id's smallest component. A null
    id belongs to no component (component_id null) and is kept. Other columns of
    ``docs`` are not read.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    found = stored(rows.mapInArrow(_sketch(shingle_words), "id long, n long, k binary, bands array<long>"), "sketches", FEW_ROWS)
    sets = stored(
        found.where("n > 0 and id is not null").groupBy("k").agg(F.min("id").alias("id"), F.max("n").alias("n"), F.max("bands").alias("bands")), "classes"
    )
    in_bucket = sets.select("k", "n", F.explode("bands").alias("bucket"))
    centres = in_bucket.groupBy("bucket").agg(F.min("k").alias("a"), F.count("*").alias("many")).where("many > 1").select("bucket", "a")
    shared = stored(in_bucket.join(centres, "bucket"), "buckets")
    members = shared.select("k").distinct().join(sets.select("k", "id"), "k").select("id").distinct()
    texts = rows.join(with_size_check(members), "id", "left_semi").select("text")
    full = stored(
        texts.mapInArrow(_full_sets(shingle_words), "k binary, s array<long>").where("size(s) > 0").groupBy("k").agg(F.first("s").alias("s")), "sets", FEW_ROWS
    )
    stars = shared.where("k != a").select("a", F.col("k").alias("b")).distinct()
    links = stored(_confirmed(stars, full, percent), "links")
    parts = connected_components(links).withColumnRenamed("node", "k")
    split = _split(shared, parts)
    for turn in range(TURNS):
        new = stored(_confirmed(_next_stars(split, turn), full, percent), "links")
        if new.isEmpty():
            break
        links = links.union(new)
        parts = connected_components(links).withColumnRenamed("node", "k")
        split = _split(split, parts)
    # What no centre joined is compared across components.
    rest = split.select("k", "component").distinct()
    across = _pairs_across(stored(rest.join(full, "k"), "split-sets"), percent)
    more = stored(_confirmed(across, full, percent), "more-links")
    if not more.isEmpty():
        parts = connected_components(links.union(more)).withColumnRenamed("node", "k")
    # A repeated id ties its sets together as well, so that each id has one component.
    placed = found.where("n > 0 and id is not null").select("id", "k").join(parts, "k", "left").select("id", F.coalesce("component", "k").alias("part"))
    least = placed.groupBy("part").agg(F.min("id").alias("component_id"))
    of_id = placed.join(least, "part").groupBy("id").agg(F.min("component_id").alias("component_id"))
    result = found.select("id", "n").join(of_id, "id", "left")
    component = F.coalesce("component_id", "id")
    return result.select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept")
    )

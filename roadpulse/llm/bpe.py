"""Byte-level BPE encoding and decoding, long texts in overlapping chunks.

A text of up to ``chunk`` characters is encoded by the task that reads it. A
longer one is cut into chunks that overlap. Each chunk finds its own pre-tokens,
which may start out of step with the text but from one shared boundary on are the
same. Tasks encode the chunks in parallel; the stitching step then walks along a
text's chunks, changes over from each to the next at the first boundary both
know, and encodes anew only what lies between where none is shared.
Decoding concatenates the bytes of the ids.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from functools import lru_cache

import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Contractions, words, numbers and other marks with the space before them, then white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK, OVERLAP = 65_536, 1_024
# A pre-token is certain if this many characters follow it: it can't grow, and a contraction is complete.
_MARGIN = 4


def read_ranks(path: str) -> bytes:
    """The rank file at ``path``: one base64 token and its rank a line."""
    with open(path, "rb") as f:
        return f.read()


@lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The encoding for a rank file's content, built once per process; it has no special tokens."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})


_pieces = regex.compile(PATTERN)


def boundaries(text: str, last: bool) -> list[int]:
    """Ends of the pre-tokens found from the start of ``text``; unless it is the last chunk, only the certain ones."""
    ends = [m.end() for m in _pieces.finditer(text)]
    return ends if last else [e for e in ends if e + _MARGIN <= len(text)]


def encode_span(enc: tiktoken.Encoding, text: str, ends: list[int]) -> tuple[list[int], list[int]]:
    """Ids of the pre-tokens that end at ``ends``, and how many ids there are up to each."""
    ids: list[int] = []
    counts, at = [], 0
    for e in ends:
        ids += enc.encode_ordinary(text[at:e])
        counts.append(len(ids))
        at = e
    return ids, counts


def stitch(enc: tiktoken.Encoding, chunks: list[tuple[int, str, list[int], list[int], list[int]]]) -> list[int]:
    """Ids of a whole text from its chunks in order, each (start, text, pre-token ends, ids, ids up to each end)."""
    out: list[int] = []
    done = 0  # characters of the text encoded so far; always a pre-token boundary
    pending = ""  # text from ``done`` on that no chunk has covered in step yet
    for start, text, ends, ids, counts in chunks:
        known = {start: 0} | {start + e: c for e, c in zip(ends, counts)}
        pending += text[max(0, done + len(pending) - start) :]
        if done not in known:
            # Go on from the last boundary until this chunk is in step.
            here = boundaries(pending, last=start == chunks[-1][0])
            meet = next((e for e in here if done + e in known), here[-1] if here else 0)
            out += enc.encode_ordinary(pending[:meet])
            done, pending = done + meet, pending[meet:]
        if done in known:
            end = start + ends[-1] if ends else start
            if end > done:
                out += ids[known[done] :]
                pending = pending[end - done :]
                done = end
    return out + enc.encode_ordinary(pending)


def encode(docs: DataFrame, ranks: bytes, summary: Callable[[tiktoken.Encoding, list[int]], dict], schema: str, text_col: str = "text", chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """``docs`` with the columns that ``summary`` makes of each text's ids, named and typed by ``schema``.

    ``summary`` gets the encoding (to decode with) and all ids of the whole text.
    Null and empty texts have no ids. Every input row returns once with all its
    columns; one named as a new column is replaced. Equal long texts are encoded
    once.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(ranks)
    made_fields = StructType.fromDDL(schema)
    new = made_fields.names
    rows = docs.drop(*[c for c in new if c != text_col])
    kept = [c for c in rows.columns if c != text_col or text_col not in new]
    whole = F.coalesce(F.col(text_col), F.lit(""))
    long = F.length(whole) > chunk

    def summarise(ids_of_rows) -> pd.DataFrame:
        enc = encoding(shared.value)
        made = [summary(enc, ids) for ids in ids_of_rows]
        return pd.DataFrame({c: pd.Series([m[c] for m in made], dtype=object) for c in new})

    @F.pandas_udf(made_fields)
    def short_text(texts: pd.Series) -> pd.DataFrame:
        enc = encoding(shared.value)
        return summarise(enc.encode_ordinary(t) for t in texts)

    def chunk_ids(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        enc = encoding(shared.value)
        for part in parts:
            ends = [boundaries(t, last) for t, last in zip(part.piece, part["last"])]
            coded = [encode_span(enc, t, e) for t, e in zip(part.piece, ends)]
            yield part.assign(ends=ends, ids=[c[0] for c in coded], counts=[c[1] for c in coded])

    def join_up(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("start")
        chunks = [(r.start, r.piece, list(r.ends), list(r.ids), list(r.counts)) for r in part.itertuples()]
        return pd.concat([part[["key"]].head(1).reset_index(drop=True), summarise([stitch(encoding(shared.value), chunks)])], axis=1)

    key = F.sha2(whole, 256)
    short = rows.where(~long).withColumn("_made", short_text(whole)).select(*[F.col(c) for c in kept], "_made.*")
    # One row per long text, however many copies there are.
    texts = rows.where(long).select(whole.alias("t")).distinct()
    cut = texts.select(F.sha2("t", 256).alias("key"), "t", F.explode(F.sequence(F.lit(0), F.length("t") - 1, F.lit(chunk))).alias("start"))
    pieces = cut.select("key", "start", F.expr(f"substring(t, start + 1, {chunk + overlap})").alias("piece"), (F.col("start") + chunk + overlap >= F.length("t")).alias("last"))
    spread = pieces.repartition("key", "start")
    fields = "key string, start int, piece string, last boolean, ends array<int>, ids array<int>, counts array<int>"
    made = spread.mapInPandas(chunk_ids, fields).groupBy("key").applyInPandas(join_up, f"key string, {schema}")
    joined = rows.where(long).withColumn("_key", key).join(made.withColumnRenamed("key", "_key"), "_key")
    return short.unionByName(joined.select(*short.columns))

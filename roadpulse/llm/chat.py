"""Conversations as one training string each, with the parts that a loss counts.

A message is a list of typed parts. Each part is visited in order: text stands as
it is, an image, audio clip or document as a placeholder, with its reference and
the number of tokens that a model expands it to recorded beside the string. Only
DataFrame functions are used.

In a formatted string "<|" is always followed by a template word: inside texts
and roles it is written "<||", so any text can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END, LINE = "<|im_start|>", "<|im_end|>\n", "<|line|>"
PART = "struct<type: string, text: string, ref: string, width: int, height: int, seconds: double, pages: int>"
# Tokens per square of pixels, per second and per page.
PATCH_PIXELS, AUDIO_TOKENS, PAGE_TOKENS = 28, 25, 1024
# What a loss is taken over.
LEARNT_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.replace(text, F.lit("<|"), F.lit("<||"))


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def text_part(text: Column) -> Column:
    """A message of one text part."""
    null = lambda kind: F.lit(None).cast(kind)
    return F.array(F.struct(
        F.lit("text").alias("type"), text.alias("text"), null("string").alias("ref"), null("int").alias("width"), null("int").alias("height"),
        null("double").alias("seconds"), null("int").alias("pages"),
    ).cast(PART))


def _string(part: Column) -> Column:
    shown = F.when(part["type"].isin("image", "audio", "document"), F.concat(F.lit("<|"), part["type"], F.lit("|>")))
    return shown.otherwise(escape(F.coalesce(part["text"], F.lit(""))))


def _append(before: Column, shown: Column) -> Column:
    """Joined strings; a "<|" that two texts make together is escaped as well."""
    return F.concat(before, F.when(before.endswith("<") & shown.startswith("|"), "|").otherwise(""), shown)


def _tokens(part: Column) -> Column:
    """What a placeholder expands to; unknown sizes count as the least possible."""
    patches = lambda side: F.ceil(F.greatest(F.coalesce(side, F.lit(1)), F.lit(1)) / PATCH_PIXELS)
    return (
        F.when(part["type"] == "image", patches(part["width"]) * patches(part["height"]))
        .when(part["type"] == "audio", F.greatest(F.ceil(F.coalesce(part["seconds"], F.lit(0.0)) * AUDIO_TOKENS), F.lit(1)))
        .when(part["type"] == "document", F.greatest(F.coalesce(part["pages"], F.lit(1)), F.lit(1)) * PAGE_TOKENS)
        .cast("long")
    )


def format_conversations(messages: DataFrame, parts: Column, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role") -> DataFrame:
    """One row per ``id_col`` (null is one too): formatted, loss_spans, attachments.

    ``parts`` gives each message's list of typed parts; a null list or text is
    empty, a part of unknown type is text. Messages stand by turn, equal turns by
    role and content, repeated rows once each. loss_spans: start and length, in
    characters of ``formatted``, of every assistant message's content.
    attachments: type, ref and tokens of the placeholders in order.
    """
    visited = F.coalesce(parts, F.array().cast(f"array<{PART}>"))
    content = F.aggregate(F.transform(visited, _string), F.lit(""), _append)
    attached = F.transform(
        F.filter(visited, lambda p: _tokens(p).isNotNull()), lambda p: F.struct(p["type"].alias("type"), p["ref"].alias("ref"), _tokens(p).alias("tokens"))
    )
    role = F.replace(escape(F.coalesce(F.col(role_col), F.lit(""))), F.lit("\n"), F.lit(LINE))
    turns = messages.select(F.col(id_col).alias("id"), F.struct(F.col(turn_col).alias("turn"), role.alias("role"), content.alias("content"), attached.alias("attached")).alias("m"))
    head = lambda m: F.concat(F.lit(START), m["role"], F.lit("\n"))
    gathered = turns.groupBy("id").agg(F.array_sort(F.collect_list("m")).alias("m"))
    pieces = gathered.select("id", "m", F.transform("m", lambda m: F.concat(head(m), m["content"], F.lit(END))).alias("pieces"))
    # Characters before each message: a running sum over the messages.
    ends = F.aggregate("pieces", F.array(F.lit(0)), lambda sums, p: F.concat(sums, F.array(F.element_at(sums, -1) + F.length(p))))
    placed = pieces.select("id", "m", F.array_join("pieces", "").alias("formatted"), ends.alias("starts"))
    spans = F.filter(
        F.transform("m", lambda m, i: F.struct((F.get("starts", i) + F.length(head(m))).alias("start"), F.length(m["content"]).alias("length"), m["role"].alias("role"))),
        lambda s: s["role"] == LEARNT_ROLE,
    )
    return placed.select(
        F.col("id").alias(id_col), "formatted", F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["length"].alias("length"))).alias("loss_spans"),
        F.flatten(F.transform("m", lambda m: m["attached"])).alias("attachments"),
    )


def read_turns(formatted: Column) -> Column:
    """The messages in a formatted string: role and text, placeholders left in place."""
    bodies = F.slice(F.split(formatted, r"<\|im_start\|>"), 2, F.greatest(F.length(formatted), F.lit(1)))
    role = lambda b: F.substring_index(b, "\n", 1)
    return F.transform(bodies, lambda b: F.struct(
        unescape(F.replace(role(b), F.lit(LINE), F.lit("\n"))).alias("role"),
        unescape(F.substr(b, F.length(role(b)) + 2, F.length(b) - F.length(role(b)) - 1 - len(END))).alias("text"),
    ))


def learnt_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss spans, in order, nothing between."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substr(formatted, s["start"] + 1, s["length"]))), "")

"""The operators applied to the stored tables: (spark, tables_dir) -> DataFrame.

Documents, pages, conversations, vectors, benchmark items and labels lie as
``<table>.parquet`` below the folder. Held-out folds are fixed by a checksum of
the document id, so models never learn from the rows they are judged on.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm import bpe, chat, decontaminate, language, language_model, near_duplicates, page_text, quality, surrogates, toxicity, vector_duplicates
from roadpulse.sources.tables import read_table

RANKS = "byte_bpe_50k.tiktoken"


def fold(parts: int) -> Column:
    """The document's fold: its id's checksum, modulo ``parts``; a null id is in fold 0."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts, F.lit(0))


def digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def pii_surrogates(spark: SparkSession, tables_dir: str, key: str = "roadpulse") -> DataFrame:
    """Documents with personal data replaced: doc_id, text, n_entities. Pass a secret ``key`` of your own."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return surrogates.replace_personal_data(docs, key)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document stands in benchmark items, and in which."""
    found = decontaminate.contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    n = F.size("items").cast("long")
    return found.select("doc_id", "n_words", "n_hit", n.alias("n_items"), digest(F.array_join("items", ",")).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document; one fold in three is held out from learning."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = language.learn(docs, fold(3) != 1)
    return language.identify(docs, model).select("doc_id", (fold(3) == 1).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def text_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's log10 probability under the context tree and the unigram baseline; one fold in seven is held out."""
    scored = language_model.score_texts(read_table(spark, tables_dir, "documents"), fold(7) != 2)
    return scored.select("doc_id", (~F.col("learnt")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")


def formatted_chats(conversations: DataFrame) -> DataFrame:
    """What the formatted conversations give when read back: digests of all turns and of the text under the loss."""
    made = chat.format_conversations(conversations, chat.text_part(F.col("text")))
    read = made.select("conv_id", "formatted", chat.read_turns(F.col("formatted")).alias("turns"), chat.learnt_text(F.col("formatted"), F.col("loss_spans")).alias("learnt"))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), digest(turns).alias("turns_sha256"), F.length("learnt").cast("long").alias("loss_chars"),
        digest(F.col("learnt")).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"),
    )


def page_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, tables_dir, "pages")
    out = page_text.main_text(pages.select("page_id", "url", "html"), page_text.train(pages))
    return out.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vectors linked at a cosine of 0.95 or more, and their components."""
    return vector_duplicates.vector_duplicates(read_table(spark, tables_dir, "embeddings"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's probability of good quality; one fold in three is held out from learning."""
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    known = docs.where(fold(3) != 1).select("doc_id", "text").join(labels.select("doc_id", "quality"), "doc_id")
    model = quality.learn(known, "quality")
    scored = quality.score_quality(docs.select("doc_id", "text"), model, score_col="score")
    return scored.select("doc_id", (fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's probability of being toxic; one fold in five is held out from learning."""
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    model = toxicity.learn(docs.where(fold(5) != 0), labels, "toxic")
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), model, score_col="score")
    return scored.select("doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def _token_digests(enc, ids: list[int]) -> dict:
    return {
        "n_tokens": len(ids),
        "ids_sha256": hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
        "decoded_sha256": hashlib.sha256(enc.decode_bytes(ids)).hexdigest(),
    }


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded to token ids and decoded again: counts and digests of both."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return encoded(docs, tokenizer_dir).drop("text")


def encoded(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``docs`` with n_tokens, ids_sha256 and decoded_sha256; ``tokenizer_dir`` defaults to TOKENIZER_DIR."""
    ranks = bpe.read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS))
    return bpe.encode(docs, ranks, _token_digests, "n_tokens long, ids_sha256 string, decoded_sha256 string")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents linked by at least 85% common three-word shingles, and their components."""
    return near_duplicates.near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=3, percent=85)

"""The cleaning pipeline for training text, from raw documents to token counts.

Each stage takes (spark, docs, tables_dir) and returns the documents it keeps;
``run`` writes every stage's result and hands the next one what it reads back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm import decontaminate, jobs, language, near_duplicates, surrogates
from roadpulse.llm.tables import stored, with_size_check
from roadpulse.sources.tables import read_table


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` except those with one of ``ids``; a null id stays."""
    return docs.join(with_size_check(ids.select("doc_id").where("doc_id is not null").distinct()), "doc_id", "left_anti").select(docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops texts that are in no language. Without any labelled text to learn from, all stay."""
    model = language.learn(docs, F.lit(True))
    if not model.languages:
        return docs
    found = language.identify(docs, model, lang_out="_lang", score_out="_score")
    return found.where(F.col("_lang") != language.UNKNOWN).select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates (five-word shingles, 80%); different texts with one id are judged each on its own."""
    named = docs.where("doc_id is not null")
    if named.groupBy("doc_id").count().where("count > 1").isEmpty():
        found = stored(near_duplicates.near_duplicates(docs), "duplicates")
        return _without(docs, found.where(~F.col("kept")))
    # Numbers in the order of the ids tell the texts of one id apart.
    texts = stored(named.dropDuplicates(["doc_id", "text"]).orderBy("doc_id", "text").withColumn("_row", F.monotonically_increasing_id()), "numbered")
    found = stored(near_duplicates.near_duplicates(texts, id_col="_row"), "duplicates")
    kept = texts.join(with_size_check(found.where(~F.col("kept")).select("_row")), "_row", "left_anti")
    return kept.select(docs.columns).unionByName(docs.where("doc_id is null"))


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that hold ten consecutive words of a benchmark item, or a whole shorter item."""
    found = decontaminate.contamination(docs, read_table(spark, tables_dir, "benchmark"))
    return _without(docs, stored(found.where("n_hit > 0").select("doc_id"), "contaminated"))


def without_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replaces personal data in the texts; every document stays."""
    return surrogates.replace_personal_data(docs, spark.conf.get("roadpulse.pii.key", "roadpulse"), count_col=None).select(docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document left."""
    return jobs.encoded(docs.select("doc_id", "text")).drop("text")


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("benchmarks", without_benchmarks),
    ("personal data", without_personal_data),
    ("tokens", tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table, each written before the next."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs

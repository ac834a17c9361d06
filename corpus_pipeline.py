"""From raw documents to token ids: language, near copies, repeated passages, benchmark leaks, encoding.

Each stage takes the documents that the one before it kept and returns those that it keeps,
with the columns of `documents`; the last returns their token ids. Every result is written
as Parquet and read again, so that a stage can be repeated without the ones before it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickseg.llm import benchmark_leaks, language_mixture, merge_automaton, near_duplicates, repeated_passages
from clickseg.llm.queries import byte_vocabulary
from clickseg.session import output_path


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that are empty or have no letter, and names the language of those that lack one.

    If no document has a language to learn from, it stays unknown and every text with a letter is kept.
    """
    model = language_mixture.fit(docs.select("doc_id", "text", "lang"))
    if not model[0]:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    known = language_mixture.predict(docs, model, keep=docs.columns).where(F.col("lang_pred") != language_mixture.UNKNOWN)
    return known.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document, the one with the smallest id, of each group of near copies."""
    kept = near_duplicates.near_duplicates(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(*docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages that an earlier document has out of the texts."""
    return repeated_passages.cut_repeats(docs)


def without_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    return benchmark_leaks.drop_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encodes the texts; ids are little-endian 32-bit integers."""
    return merge_automaton.encode(docs, byte_vocabulary()).select("doc_id", "n_tokens", "ids", "decoded")


STAGES = [
    ("language", known_language),
    ("near copies", without_near_copies),
    ("repeated passages", without_repeated_passages),
    ("benchmark leaks", without_benchmark_leaks),
    ("encoding", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents in `sf_dir`."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{output_path(spark, 'corpus')}/{uuid.uuid4().hex}"
    for name, stage in STAGES:
        path = f"{folder}/{name.replace(' ', '_')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

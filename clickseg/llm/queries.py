"""Ready-to-run jobs over a folder of tables: each takes a session and the folder, and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickseg.llm import (
    benchmark_leaks,
    language_mixture,
    licence_notices,
    line_rules,
    near_duplicates,
    neighbour_graph,
    periodic_runs,
    quality_views,
    repeated_passages,
    token_counts,
    virtual_slots,
)
from clickseg.llm.merge_automaton import MergeAutomaton, encode
from clickseg.session import output_path


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def byte_vocabulary(folder: str | None = None) -> MergeAutomaton:
    """The byte-level vocabulary in `folder`, by default the one that TOKENIZER_DIR names."""
    return MergeAutomaton.load(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document; a quarter of them, chosen by id, is held out from learning."""
    docs = _documents(spark, root)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language_mixture.fit(docs.where(~held_out).select("doc_id", "text", "lang"))
    return language_mixture.predict(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages", "shares")


def line_quality(spark: SparkSession, root: str) -> DataFrame:
    """Line and word counts of every document, and whether it is kept after line-first cleaning."""
    return line_rules.clean_lines(_documents(spark, root)).drop("clean_text")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document, on two-word shingles at similarity 0.8."""
    return near_duplicates.near_duplicates(_documents(spark, root), shingle_words=2, percent=80)


def repeated_passage_removal(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the 50-byte strings that an earlier document has."""
    done = repeated_passages.remove_repeats(_documents(spark, root), length=50)
    return done.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
                       F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1,024 tokens."""
    return token_counts.count_tokens(_documents(spark, root), byte_vocabulary(), limit=1024)


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded and decoded again, with digests of the token ids and of the text."""
    return encode(_documents(spark, root), byte_vocabulary()).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def document_shards(spark: SparkSession, root: str, shards: int = 24) -> DataFrame:
    """Every document's shard and place in it; shards hold nearly equal bytes."""
    docs = _documents(spark, root)
    slots = virtual_slots.measure_slots(docs)
    version = virtual_slots.save_map(spark, slots, virtual_slots.place_slots(slots, shards),
                                     output_path(spark, "document_slots"))
    records = docs.select("doc_id", virtual_slots.record_size().alias("size"),
                          F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    return virtual_slots.assign(records, virtual_slots.load_map(spark, version)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def benchmark_leaks_found(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a benchmark item, exactly or slightly changed, with the item."""
    return benchmark_leaks.find_leaks(_documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality of every document, from co-trained text and metadata classifiers."""
    docs = _documents(spark, root)
    return quality_views.score(docs, quality_views.fit(docs, spark.read.parquet(f"{root}/labels.parquet")))


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Every licence notice in the documents, with its family."""
    return licence_notices.find_notices(_documents(spark, root), licence_notices.fit(spark))


def repeated_words(docs: DataFrame) -> DataFrame:
    """Every document's strongest run of repeated words, with digests of all its runs and of its text without the repeats."""
    found = periodic_runs.word_runs(docs)
    stronger = lambda best, run: F.when(
        best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best)
    nothing = F.lit(None).cast("struct<start: bigint, length: bigint, period: bigint>")
    lines = F.transform("runs", lambda run: F.concat(run["start"], F.lit(","), run["length"], F.lit(","), run["period"], F.lit("\n")))
    return found.withColumn("best", F.reduce("runs", nothing, stronger)).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 rows nearest to every twentieth row of the embeddings, by inner product."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    return neighbour_graph.search(neighbour_graph.build_graph(vectors), vectors.where("vec_id % 20 = 0"), k=20)

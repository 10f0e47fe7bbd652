"""Corpus jobs: each applies one operator to its table under a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.llm import (
    benchmark_leaks, chat_perspectives, language_mix, language_model, line_dedup, packing, page_text, passage_dedup, quality_rules, shingle_join,
    token_store,
)
from monthwise.llm.stages import stage_path
from monthwise.llm.tokens import vocabulary_path


def table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{location.rstrip('/')}/{name}.parquet")


def document_quality(spark: SparkSession, location: str) -> DataFrame:
    """Quality measures of every document and whether the newest policy keeps it."""
    ledger = quality_rules.rule_ledger(table(spark, location, "documents").select("doc_id", "text"))
    base_failed = ~quality_rules.passes("base")
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & quality_rules.passes("prose-2")).alias("kept"),
        "failed_rules", "n_capital_words", "n_shouts", "n_insults", "n_stutters",
    )


def shared_line_removal(spark: SparkSession, location: str) -> DataFrame:
    """Every document without the lines that ten documents or more share, as a digest."""
    cleaned = line_dedup.drop_shared_lines(table(spark, location, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def token_file_round_trip(spark: SparkSession, location: str) -> DataFrame:
    """Write the token ids of all documents as a compressed store, and read them back as digests."""
    path = stage_path(spark, "token-store")
    token_store.write_tokens(table(spark, location, "documents"), path, vocabulary_path())
    return token_store.read_tokens(spark, path).select("doc_id", "start", "n_tokens", "ids_crc32")


def document_scores(spark: SparkSession, location: str) -> DataFrame:
    """How predictable every document is, given all others."""
    return language_model.backoff_scores(table(spark, location, "documents"))


def page_main_text(spark: SparkSession, location: str) -> DataFrame:
    """The article of every web page, without its surroundings."""
    return page_text.main_text(table(spark, location, "pages")).select("page_id", "url", "text", "n_chars")


def conversation_perspectives(spark: SparkSession, location: str) -> DataFrame:
    """Every conversation from the view of each participant, with the spans to learn from."""
    return chat_perspectives.chat_perspectives(table(spark, location, "conversations"))


def repeated_passage_removal(spark: SparkSession, location: str) -> DataFrame:
    """Every document without passages of 50 words that an earlier one has, as a digest."""
    cleaned = passage_dedup.drop_repeated_passages(table(spark, location, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, location: str) -> DataFrame:
    """The place of every piece of every document in training sequences of 2048 tokens."""
    return packing.pack(packing.token_pieces(table(spark, location, "documents"), vocabulary_path()))


def near_duplicate_groups(spark: SparkSession, location: str) -> DataFrame:
    """The group of near copies that each document belongs to, by four-word shingles at 85 percent."""
    return shingle_join.similar_documents(table(spark, location, "documents"), shingle_words=4, percent=85)


def leaked_benchmark_items(spark: SparkSession, location: str) -> DataFrame:
    """The documents that hold evaluation items, with the items."""
    return benchmark_leaks.benchmark_leaks(table(spark, location, "documents"), table(spark, location, "benchmark"))


def document_languages(spark: SparkSession, location: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = table(spark, location, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    model = language_mix.learn_languages(docs.where(~held_out))
    found = language_mix.language_shares(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages")

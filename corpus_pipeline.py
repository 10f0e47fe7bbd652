"""Corpus preparation from raw documents to packed training sequences.

Each stage reads what its predecessor kept and is written before the next one starts, so a
lost executor or a failed stage never costs more than that stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.llm import benchmark_leaks, line_dedup, packing, quality_rules, shingle_join
from monthwise.llm.jobs import table
from monthwise.llm.stages import stage
from monthwise.llm.tokens import vocabulary_path


def keep_good_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the newest quality policy accepts."""
    return quality_rules.rule_ledger(docs).where(quality_rules.passes("prose-2")).select(docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that ten of them or more share."""
    return line_dedup.with_length(line_dedup.drop_shared_lines(docs).select(docs.columns))


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with ``row_key``, a hash of the whole row, since ids may be missing or repeated."""
    return docs.withColumn("row_key", F.xxhash64(*docs.columns))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id, or any if none has an id."""
    keyed = _keyed(docs)
    groups = shingle_join.similar_documents(keyed.select(F.col("row_key").alias("doc_id"), "text")).select(
        F.col("doc_id").alias("row_key"), "component_id"
    )
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key")
    kept = groups.join(keyed.select("row_key", "doc_id").distinct(), "row_key").groupBy("component_id").agg(F.min(order).alias("first"))
    return keyed.join(kept.select("first.row_key"), "row_key", "left_semi").select(docs.columns).distinct()


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no evaluation item."""
    keyed = _keyed(docs)
    found = benchmark_leaks.benchmark_leaks(keyed.select(F.col("row_key").alias("doc_id"), "text"), table(spark, sf_dir, "benchmark"))
    leaks = found.select(F.col("doc_id").alias("row_key")).distinct()
    return keyed.join(leaks, "row_key", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2048 tokens."""
    return packing.pack(packing.token_pieces(docs, vocabulary_path()))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", keep_good_prose),
    ("line dedup", drop_shared_lines),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; every stage's result is written and read again."""
    docs = table(spark, sf_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

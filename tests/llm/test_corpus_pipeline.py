"""Stages of the corpus pipeline on rows with missing and repeated ids, on invented texts."""

from __future__ import annotations

from corpus_pipeline import drop_benchmark_leaks, drop_near_copies

WORDS = [f"w{i}" for i in range(60)]
KIND = "doc_id long, text string"


def test_near_copies_without_an_id(spark):
    text, other = " ".join(WORDS), " ".join(reversed(WORDS))
    rows = [(None, text), (7, text + " end"), (9, text), (None, other), (None, other + " end"), (None, None), (3, "alone"), (3, "apart")]
    kept = [tuple(r) for r in drop_near_copies(spark, spark.createDataFrame(rows, KIND), "").collect()]
    assert len(kept) == 5 and {(7, text + " end"), (None, None), (3, "alone"), (3, "apart")} < set(kept)


def test_leaks_without_an_id(spark, scratch):
    item = " ".join(WORDS[:20])
    spark.createDataFrame([(1, item), (2, "x y z")], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [(None, f"before {item} after"), (None, "harmless"), (4, item), (4, "harmless too"), (5, None)]
    kept = drop_benchmark_leaks(spark, spark.createDataFrame(rows, KIND), scratch).collect()
    assert {tuple(r) for r in kept} == {(None, "harmless"), (4, "harmless too"), (5, None)}

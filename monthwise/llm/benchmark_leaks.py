"""Search of a text corpus for passages of evaluation items.

The items form an inverted index with BM25 weights, in blocks that know the largest weight of
each term. Every text is cut into overlapping passages, and each passage is a query. Its terms are ordered by their
largest weight: those before a pivot are too light to matter alone, so only the short lists of the others are
read to see whether any item can reach the threshold. Then largest weights rule out most blocks; what remains is
scored exactly, and everything above the threshold is checked for the item's question and answer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from monthwise.llm.stages import stage
from monthwise.llm.words import hashed, slices, split_words, window_hashes

K1, B = 1.2, 0.75
# Share of an item's own score that a passage must reach.
MIN_SCORE = 0.6
# Share of the question's and of the answer's three-word windows that the passage must hold.
MIN_OVERLAP = 0.6
OVERLAP_WORDS = 3
# The last quarter of an item counts as its answer.
ANSWER_SHARE = 0.25
BLOCK_ITEMS = 32
# Share of the threshold that the terms before the pivot can reach together.
PIVOT = 0.4
# Sums of passages and items that are held at a time.
SCORED = 1 << 21
MEASURED = "part long, item_id long, text string, n_words long, terms array<long>"
# Items that one index holds; more items take more passes over the texts, with the same scores.
INDEX_ITEMS = 2048


def benchmark_leaks(docs: DataFrame, items: DataFrame, min_score: float = MIN_SCORE, index_items: int = INDEX_ITEMS) -> DataFrame:
    """Which rows of ``docs(doc_id long, text)`` hold which of ``items(item_id long, text)``.

    Returns ``doc_id, item_id, score, question_overlap, answer_overlap``, one row per pair with the best
    passage's figures. Letters A-Z count as lower case. Null, empty and blank texts and
    items match nothing; repeated rows and items match as one; empty tables give an empty result.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    known = items.where("text is not null").select(F.col("item_id").cast("long"), "text").distinct()
    parts = -(-known.count() // index_items) or 1
    part_of = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)).alias("part")
    measured = stage(known.select(part_of, "item_id", "text").mapInArrow(_measured, MEASURED), "benchmark-items")
    # Scores depend on all items, not only on those of one index.
    sizes = measured.agg(F.count("*").alias("items"), F.avg("n_words").alias("mean"), F.max("n_words").alias("longest")).first()
    terms = measured.select("part", F.explode("terms").alias("term")).groupBy("part", "term").agg(F.count("*").alias("n"))
    spread = stage(terms.select("part", "term", F.sum("n").over(Window.partitionBy("term")).alias("spread")), "benchmark-terms")
    kind = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"
    found = spark.createDataFrame([], kind)
    for part in range(parts):
        own, own_terms = (t.where(F.col("part") == part).toArrow() for t in (measured.select("part", "item_id", "text"), spread))
        index = spark.sparkContext.broadcast(_Index(own, own_terms, sizes, min_score))

        def search(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                yield index.value.search(batch)

        found = found.union(texts.mapInArrow(search, kind))
    best = F.max(F.struct("score", "question_overlap", "answer_overlap")).alias("best")
    return found.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.*")


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Items with their number of words and the hashes of their distinct words."""
    for batch in slices(batches):
        words = split_words(pc.ascii_lower(batch.column("text")))
        hashes = words.hashes().view(np.int64)
        terms = pa.array([np.unique(hashes[a:b]) for a, b in zip(words.bounds[:-1], words.bounds[1:])], pa.list_(pa.int64()))
        columns = [*(batch.column(c) for c in ("part", "item_id", "text")), pa.array(np.diff(words.bounds)), terms]
        yield pa.RecordBatch.from_arrays(columns, ["part", "item_id", "text", "n_words", "terms"])


class _Index:
    """Some of the items; ``spread`` has the number of all items that hold each of their terms, ``sizes`` what all items measure."""

    def __init__(self, items: pa.Table, spread: pa.Table, sizes: Row, min_score: float) -> None:
        items = items.combine_chunks()
        words = split_words(pc.ascii_lower(pa.array(items["text"].to_pylist(), pa.string())))
        self.min_score, self.ids = min_score, items["item_id"].to_pylist()
        hashes, lengths = words.hashes(), np.diff(words.bounds)
        self.items = [hashes[a:b] for a, b in zip(words.bounds[:-1], words.bounds[1:])]
        self.longest = sizes.longest or 1
        n = len(lengths)
        self.terms, term = np.unique(hashes, return_inverse=True)
        pair, often = np.unique(term.astype(np.int64) * max(n, 1) + words.rows, return_counts=True)
        term, item = np.divmod(pair, max(n, 1))
        held = spread["spread"].to_numpy()[np.argsort(spread["term"].to_numpy().view(np.uint64))]
        idf = np.log(1 + (sizes.items - held + 0.5) / (held + 0.5))
        weight = idf[term] * often * (K1 + 1) / (often + K1 * (1 - B + B * lengths[item] / max(sizes.mean or 0, 1)))
        # As shares of the item's own score, so that one threshold fits all items.
        self.weight = weight / np.bincount(item, weights=weight, minlength=n)[item]
        self.item, self.first = item, np.searchsorted(term, np.arange(len(self.terms) + 1))
        self.block_best = np.zeros((len(self.terms) + 1, n // BLOCK_ITEMS + 1), np.float32)
        np.maximum.at(self.block_best, (term, item // BLOCK_ITEMS), self.weight)
        self.best = self.block_best.max(1).astype(np.float64)
        # Terms by their largest weight; the one that stands for all unknown words comes first.
        self.by_best = np.argsort(self.best, kind="stable")
        self.rank = np.argsort(self.by_best)

    def search(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        words = split_words(pc.ascii_lower(batch.column("text")))
        rows: list[tuple] = []
        if len(self.terms) and len(words.ids):
            vocabulary = hashed(words.vocabulary)
            place = np.minimum(np.searchsorted(self.terms, vocabulary), len(self.terms) - 1)
            term = np.where(self.terms[place] == vocabulary, place, len(self.terms))[words.ids]
            # Passages overlap by the longest item, so each item fits into one of them.
            count = np.maximum(1, -(-np.diff(words.bounds) // self.longest) - 1)
            text = np.repeat(np.arange(len(count)), count)
            start = words.bounds[text] + (np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)) * self.longest
            end = np.minimum(start + 2 * self.longest, words.bounds[text + 1])
            for p in self._promising(term, start, end):
                rows += [(text[p], *hit) for hit in self._matches(term[start[p] : end[p]], words, start[p], end[p], vocabulary)]
        owner = pa.array([r[0] for r in rows], pa.int64())
        columns = [pa.array([r[i] for r in rows], t) for i, t in ((1, pa.int64()), (2, pa.float64()), (3, pa.float64()), (4, pa.float64()))]
        names = ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"]
        return pa.RecordBatch.from_arrays([batch.column("doc_id").take(owner), *columns], names)

    def _promising(self, term: np.ndarray, start: np.ndarray, end: np.ndarray) -> Iterator[int]:
        """The passages ``term[start:end]`` in which some item can reach the threshold."""
        items, terms = len(self.items), len(self.best)
        step = max(1, SCORED // items)
        for done in range(0, len(start), step):
            sizes = end[done : done + step] - start[done : done + step]
            passage, at = _spread(start[done : done + step], sizes)
            known = term[at] < len(self.terms)
            passage, rank = np.divmod(np.unique(passage[known] * terms + self.rank[term[at[known]]]), terms)
            found = self.by_best[rank]
            best = self.best[found]
            upto = np.concatenate(([0], np.cumsum(best)))
            heavy = upto[1:] - upto[np.searchsorted(passage, passage)] >= PIVOT * self.min_score
            light = np.bincount(passage[~heavy], weights=best[~heavy], minlength=len(sizes))
            found = found[heavy]
            owner, posting = _spread(self.first[found], self.first[found + 1] - self.first[found])
            cell = passage[heavy][owner] * items + self.item[posting]
            scores = np.bincount(cell, weights=self.weight[posting], minlength=len(sizes) * items).reshape(-1, items)
            yield from done + np.flatnonzero(scores.max(1) + light >= self.min_score * 0.9999)

    def _matches(self, terms: np.ndarray, words, start: int, end: int, vocabulary: np.ndarray) -> Iterator[tuple]:
        terms = np.unique(terms)
        terms = terms[terms < len(self.terms)]
        if self.best[terms].sum() < self.min_score:
            return
        blocks = self.block_best[terms].sum(0) >= self.min_score * 0.9999
        if not blocks.any():
            return
        postings = np.concatenate([np.arange(self.first[t], self.first[t + 1]) for t in terms])
        postings = postings[blocks[self.item[postings] // BLOCK_ITEMS]]
        scores = np.bincount(self.item[postings], weights=self.weight[postings])
        passage = vocabulary[words.ids[start:end]]
        for i in np.flatnonzero(scores >= self.min_score):
            item = self.items[i]
            cut = len(item) - max(1, round(len(item) * ANSWER_SHARE))
            question, answer = (_overlap(part, passage) for part in (item[:cut] if cut else item, item[cut:]))
            if min(question, answer) >= MIN_OVERLAP:
                yield self.ids[i], scores[i], question, answer


def _spread(start: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places of the ranges that begin at ``start``, each with the number of its range."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return owner, np.arange(len(owner)) + (start - np.cumsum(sizes) + sizes)[owner]


def _overlap(part: np.ndarray, passage: np.ndarray) -> float:
    """Share of the part's short word windows that the passage holds."""
    size = min(OVERLAP_WORDS, len(part))
    return float(np.isin(window_hashes(part, size), window_hashes(passage, size)).mean())

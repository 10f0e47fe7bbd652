"""Stupid-backoff scores of all texts under a bigram model of the same corpus.

Texts are dealt into blocks of a bounded size. A block names each of its words and pairs of words once, with
its own count, to count tables partitioned by the hash of the n-gram; these add up the blocks' counts
and join the sums back to the blocks, which score their texts. However frequent an n-gram is, it travels once for
each block, so no key is hot, and rare n-grams take the same way as frequent ones. What a text contributes to the
counts itself is left out of its own score, else every text would look familiar.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.llm.stages import stage
from monthwise.llm.words import Words, hashed, mixed, slices, split_words

BACKOFF = 0.4
BLOCK_BYTES = 8_000_000


def backoff_scores(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``doc_id, n_words, score``: the mean natural log score of a word, given the word before it.

    A word follows the one before it with the share of that pair among the pair's first word, counted in
    all other rows; if they lack the pair, with 0.4 times the word's own share (a word that no other row
    has counts as seen once). The first word of a text has no word before it. All words and pairs count, however
    rare. ``block_bytes`` is the amount of text scored at a time (a longer text is a block of its own size); it changes no score.

    Rows with the same id are summed up into one. Null, empty and blank texts have no
    words and a null score; an empty table gives an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    segment_bits = max(1, math.ceil(math.log2(size / block_bytes + 1)))

    def name_grams(block: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        words, at, grams, word, pair = _grams(rows)
        copies = rows["copies"].to_numpy()[words.rows]
        n = np.bincount(np.concatenate((word, pair)), np.concatenate((copies, copies[at])), len(grams)).astype(np.uint64)
        segments = (grams >> np.uint64(64 - segment_bits)).astype(np.int64)
        starts = np.flatnonzero(np.diff(segments, prepend=-1))
        ends = [*starts[1:], len(grams)]
        return pa.table(
            {
                "segment": pa.array(segments[starts], pa.int64()),
                "block": pa.array([block[0].as_py()] * len(starts), pa.int64()),
                "grams": pa.array([_packed(grams[a:b]) for a, b in zip(starts, ends)], pa.binary()),
                "n": pa.array([_packed(n[a:b]) for a, b in zip(starts, ends)], pa.binary()),
            }
        )

    # Rows repeated as they are share a block; most of them are counted before they are sent.
    blocks = texts.mapInArrow(_count_copies, "doc_id long, text string, copies long").withColumn(
        "block", F.expr(f"pmod(xxhash64(doc_id, text), {size // block_bytes + 1})")
    )
    named = blocks.groupBy("block").applyInArrow(name_grams, "segment long, block long, grams binary, n binary")
    counted = named.groupBy("segment").applyInArrow(_add_up, "segment long, block long, n binary")
    scored = blocks.groupBy("block").cogroup(counted.groupBy("block")).applyInArrow(
        _score, "doc_id long, n_words long, n_alone long, value double"
    )
    sums = stage(scored.groupBy("doc_id").agg(*(F.sum(c).alias(c) for c in ("n_words", "n_alone", "value"))), "text-scores")
    total = sums.agg(F.sum("n_words")).first()[0] or 1
    value = F.col("value") - F.col("n_alone") * F.lit(math.log(max(total, 1)))
    return sums.select("doc_id", "n_words", F.when(F.col("n_words") > 0, value / F.col("n_words")).alias("score"))


def _count_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        found = pa.Table.from_batches([batch]).group_by(["doc_id", "text"]).aggregate([([], "count_all")])
        yield from found.rename_columns(["doc_id", "text", "copies"]).to_batches()


def _grams(rows: pa.Table) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words of a block, which of them have one before them, and its n-grams' hashes in order.

    The last two arrays hold the place of each word, and of each pair, among these hashes.
    """
    words = split_words(rows["text"].combine_chunks())
    hashes = hashed(words.vocabulary)
    at = np.flatnonzero(words.rows[1:] == words.rows[:-1]) + 1
    pairs = mixed(mixed(hashes)[words.ids[at - 1]] + hashes[words.ids[at]])
    grams, place = np.unique(np.concatenate((hashes, pairs)), return_inverse=True)
    return words, at, grams, place[: len(hashes)][words.ids], place[len(hashes) :]


def _add_up(frames: pa.Table) -> pa.Table:
    """Replace the counts of single blocks by those of the whole corpus, for all n-grams of one segment of hashes."""
    grams = [_unpacked(packed) for packed in frames["grams"]]
    n = np.concatenate([_unpacked(packed) for packed in frames["n"]])
    _, place = np.unique(np.concatenate(grams), return_inverse=True)
    total = np.bincount(place, n)[place].astype(np.uint64)
    parts = np.split(total, np.cumsum([len(g) for g in grams])[:-1])
    return frames.select(["segment", "block"]).append_column("n", pa.array([_packed(part) for part in parts], pa.binary()))


def _score(rows: pa.Table, counts: pa.Table) -> pa.Table:
    """Sums of the log scores of each text, in which words scored alone still lack the size of the corpus."""
    words, at, grams, word, pair = _grams(rows)
    total = np.concatenate([np.empty(0, np.uint64), *(_unpacked(packed) for packed in counts.sort_by("segment")["n"])]).astype(np.int64)
    others = np.log(np.maximum(total[word] - _own(words.rows, word, len(grams)), 1))
    value = others + np.log(BACKOFF)
    value[words.bounds[:-1][np.diff(words.bounds) > 0]] -= np.log(BACKOFF)
    elsewhere = total[pair] - _own(words.rows[at], pair, len(grams))
    known = elsewhere > 0
    at = at[known]
    value[at] = np.log(elsewhere[known]) - others[at - 1]
    copies, n_words = rows["copies"].to_numpy(), np.diff(words.bounds)
    n_alone = n_words - np.bincount(words.rows[at], minlength=len(n_words))
    sums = np.bincount(words.rows, value, len(n_words)).astype(float)
    return pa.table({"doc_id": rows["doc_id"], "n_words": n_words * copies, "n_alone": n_alone * copies, "value": sums * copies})


def _own(rows: np.ndarray, grams: np.ndarray, n_grams: int) -> np.ndarray:
    """How often the text of each n-gram has it."""
    _, place, n = np.unique(rows * n_grams + grams, return_inverse=True, return_counts=True)
    return n[place]


def _packed(values: np.ndarray) -> bytes:
    """Compressed 64-bit values, all first bytes before all second ones: those of ordered hashes and small counts are alike."""
    return zstandard.compress(values.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _unpacked(packed: pa.Scalar) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed.as_buffer()), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view(np.uint64).ravel()

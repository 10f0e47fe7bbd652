"""The languages of a text and their shares, learned from labelled texts.

A language is known by how often it uses each run of three letters. Every word of a text is taken as drawn
from one of the text's languages, and expectation maximisation estimates the share of each. A text starts
with its single most likely language; another one joins while that raises the likelihood by more than the
penalty for one more share, so stray words and names do not count as a language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.llm.words import mixed, slices, split_words

UNKNOWN = "und"
# Numbers in a model at most (64 MB), and slots per language at most: letter runs share slots by their hash.
MODEL_NUMBERS = 1 << 24
SLOTS = 1 << 16
# How much one word can speak for a language against the best one, in natural logarithms.
MOST_PER_WORD = 7.0
# Share of the slots' count that smooths unseen letter runs, steps of the estimation, and first share of a language that joins.
SMOOTHING, STEPS, FIRST_SHARE = 0.1, 15, 0.1
_SHARES = "array<struct<lang:string,share:double>>"


@dataclass
class LanguageModel:
    """Log frequencies of hashed letter runs, one row for each language."""

    languages: list[str]
    frequencies: np.ndarray


def learn_languages(docs: DataFrame) -> LanguageModel:
    """A model from all rows of ``docs(text, lang)`` that have both.

    Texts count whole and repeated rows count again. The model has a fixed size however large the table is; with
    more than 256 languages each gets fewer slots. Without any labelled text it knows no language.
    """
    labelled = docs.where("lang is not null and text is not null").select("lang", "text")
    languages = sorted(r.lang for r in labelled.select("lang").distinct().collect())
    slots = SLOTS
    while slots * len(languages) > MODEL_NUMBERS:
        slots //= 2
    if slots < 256:
        raise ValueError(f"{len(languages)} different values of lang are too many for languages")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in slices(batches):
            words = split_words(batch.column("text"))
            owner, slot = _letter_runs(words.vocabulary, slots)
            names = batch.column("lang").dictionary_encode()
            spoken = names.indices.to_numpy(zero_copy_only=False)[words.rows]
            for i, name in enumerate(names.dictionary.to_pylist()):
                uses = np.bincount(words.ids[spoken == i], minlength=len(words.vocabulary))
                found = np.bincount(slot, weights=uses[owner], minlength=slots)
                counts[name] = counts[name] + found if name in counts else found
            if len(counts) * slots > MODEL_NUMBERS // 4:
                yield from _counted(counts)
                counts = {}
        yield from _counted(counts)

    found = labelled.mapInArrow(count, "lang string, slot int, n double").groupBy("lang", "slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.full((len(languages), slots), SMOOTHING, np.float32)
    row = pc.index_in(found["lang"], pa.array(languages, pa.string())).to_numpy()
    counts[row, found["slot"].to_numpy()] += found["n"].to_numpy()
    return LanguageModel(languages, np.log(counts / counts.sum(1, keepdims=True)))


def language_shares(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``languages`` (each with its share of the words, largest first), ``lang_pred`` and ``score``.

    Only ``text`` is looked at. ``lang_pred`` is the language with the largest share, and ``score`` that share
    times the probability that no language outside of ``languages`` fits better. A text that is null or
    has no letter gets no languages, :data:`UNKNOWN` and 0, as does every text if the model knows no language.
    Other columns pass through; existing ones named like the added ones are replaced. Repeated rows are judged
    alike, and an empty table gives an empty result.
    """
    added = ("languages", "lang_pred", "score")
    kept = [c for c in docs.columns if c not in added]
    source = docs.select(F.struct(*kept).alias("row"), "text")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            chosen, shares, certain = _judged(batch.column("text"), shared.value)
            sizes = (chosen >= 0).sum(1)
            names = pa.array([*shared.value.languages, UNKNOWN], pa.string())
            pairs = [names.take(pa.array(chosen[chosen >= 0], pa.int64())), pa.array(shares[chosen >= 0], pa.float64())]
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32()), pa.StructArray.from_arrays(pairs, ["lang", "share"]))
            best = names.take(pa.array(np.where(sizes > 0, chosen[:, 0], len(names) - 1), pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column("row"), lists, best, pa.array(certain * shares[:, 0], pa.float64())], ["row", *added])

    shape = f"row {source.schema['row'].dataType.simpleString()}, languages {_SHARES}, lang_pred string, score double"
    return source.mapInArrow(judge, shape).select(*[F.col("row")[c].alias(c) for c in kept], *added)


def _counted(counts: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for name, found in counts.items():
        slot = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array([name] * len(slot), pa.string()), pa.array(slot, pa.int32()), pa.array(found[slot])], ["lang", "slot", "n"])


def _letter_runs(vocabulary: pa.Array, slots: int) -> tuple[np.ndarray, np.ndarray]:
    """Every letter of the words with its neighbours: the word and the slot of each such run.

    Case, digits and signs do not count; the edge of a word does. ``slots`` is a power of two.
    """
    letters = pc.replace_substring_regex(pc.utf8_lower(vocabulary), r"[^\p{L}\p{M}]+", "")
    line = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(letters)], pa.int32()), letters), " ")[0].as_py()
    codes = np.frombuffer(f" {line} ".encode("utf-32-le"), np.uint32).astype(np.uint64)
    edge = codes == 32
    place = np.flatnonzero(~edge)
    runs = codes[:-2] | codes[1:-1] << np.uint64(21) | codes[2:] << np.uint64(42)
    return np.cumsum(edge)[place] - 1, (mixed(runs[place - 1]) & np.uint64(slots - 1)).astype(np.int64)


def _judged(texts: pa.Array, model: LanguageModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per text its languages (-1: none) and their shares, largest first, and how certain the first one is."""
    words, known, size = split_words(texts), len(model.languages), len(texts)
    owner, slot = _letter_runs(words.vocabulary, model.frequencies.shape[1])
    spoken = (np.bincount(owner, minlength=len(words.vocabulary)) > 0)[words.ids]
    rows, ids = words.rows[spoken], words.ids[spoken]
    count = np.bincount(rows, minlength=size)
    if not known or not len(rows):
        return np.full((size, 1), -1), np.zeros((size, 1)), np.zeros(size)
    fit = np.stack([np.bincount(owner, weights=f[slot], minlength=len(words.vocabulary)) for f in model.frequencies])
    fit = np.maximum(fit - fit.max(0), -MOST_PER_WORD)
    alone = np.stack([np.bincount(rows, weights=f[ids], minlength=size) for f in fit])
    chosen = np.where(count > 0, alone.argmax(0), -1)[None]
    shares, likelihood, penalty = (count > 0).astype(float)[None], alone.max(0), np.log(np.maximum(count, 1)) + np.log(known)
    chance, tried = np.exp(fit), count > 1
    while tried.any() and len(chosen) < known:
        kept = tried[rows]
        rows, ids = rows[kept], ids[kept]
        mix = sum(chance[chosen[k][rows], ids] * shares[k][rows] for k in range(len(chosen)))
        # The language whose words the present mix explains worst raises the likelihood fastest. It is a concave
        # function of the shares, so no language can add more than its slope.
        slope = np.stack([np.bincount(rows, weights=c[ids] / mix, minlength=size) for c in chance]) - count
        np.put_along_axis(slope, np.maximum(chosen, 0), -1.0, 0)
        tried = tried & (slope.max(0) > penalty)
        kept = tried[rows]
        rows, ids = rows[kept], ids[kept]
        trial = np.concatenate((chosen, slope.argmax(0)[None]))
        each = [chance[language[rows], ids] for language in trial]
        estimate = np.concatenate((shares * (1 - FIRST_SHARE), np.full((1, size), FIRST_SHARE)))
        for _ in range(STEPS):
            parts = [e * share[rows] for e, share in zip(each, estimate)]
            whole = sum(parts)
            estimate = np.stack([np.bincount(rows, weights=p / whole, minlength=size) for p in parts]) / np.maximum(count, 1)
        reached = np.bincount(rows, weights=np.log(sum(e * share[rows] for e, share in zip(each, estimate))), minlength=size)
        tried = tried & (reached - likelihood > penalty)
        chosen = np.where(tried, trial, np.pad(chosen, ((0, 1), (0, 0)), constant_values=-1))
        shares = np.where(tried, estimate, np.pad(shares, ((0, 1), (0, 0))))
        likelihood = np.where(tried, reached, likelihood)
    order = np.argsort(-shares, axis=0, kind="stable")
    chosen, shares = np.take_along_axis(chosen, order, 0), np.take_along_axis(shares, order, 0)
    first = np.maximum(chosen[:1], 0)
    others = np.exp(np.minimum(alone - np.take_along_axis(alone, first, 0), 0))
    np.put_along_axis(others, np.where(chosen < 0, first, chosen), 0.0, 0)
    return chosen.T, shares.T, 1 / (1 + others.sum(0))

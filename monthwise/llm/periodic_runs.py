"""Runs: stretches of a text that repeat the same words with a fixed period, as looping output does.

Texts are compared with themselves in blocks. At each scale, a block of ``2**k`` words is moved over the
window after it, and the sum of squared differences at every distance comes from one convolution, computed
exactly with a number-theoretic transform. A sum of zero is an occurrence; its distance is the seed of a run,
which is then extended to both sides. A run of period ``q`` holds a whole block whose next copy lies ``q`` words
on, at the scale that fits ``q``, so none is missed, however long its period is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.llm.words import STEP, Words, mixed, slices, split_words, window_hashes

# Shortest run, in words. The smallest blocks are sure to find runs of this length.
MIN_WORDS = 12
# A prime with roots of unity of order 2**27 (15 * 2**27 + 1), and a generator of its units.
PRIME, GENERATOR = 2013265921, 31
# Numbers that one transform call works on.
TRANSFORMED = 1 << 19
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with ``text`` reduced to one period of every run, plus ``n_words`` and ``runs``.

    ``runs`` lists every run of at least :data:`MIN_WORDS` words and two periods by start, then period: its
    first word (from 0), its length and its smallest period. No neighbouring word continues it. ``n_words`` counts
    the words before. Kept words are joined by one space. Other columns pass through; existing ones named like
    the added ones are replaced.

    A null or empty text has no words and no runs, and comes back empty. Rows are judged one by one, so
    repeated rows stay equal; an empty table gives an empty result. Texts are read whole, whatever their length.
    """
    others = [c for c in docs.columns if c not in ("text", "n_words", "runs")]
    source = docs.select(F.struct(*(others or [F.lit(0).alias("none")])).alias("row"), "text")
    shape = f"row {source.schema['row'].dataType.simpleString()}, text string, n_words long, runs {RUNS}"
    found = source.mapInArrow(_collapse, shape)
    order = [c for c in docs.columns if c not in ("n_words", "runs")]
    return found.select(*[F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in order], "n_words", "runs")


@dataclass
class Runs:
    """Runs in a batch of texts; ``start`` counts words from the beginning of the batch."""

    start: np.ndarray
    length: np.ndarray
    period: np.ndarray

    def chosen(self, which: np.ndarray) -> Runs:
        return Runs(self.start[which], self.length[which], self.period[which])

    def primitive(self) -> Runs:
        """Each stretch once, with its smallest period, by start and then period.

        A repetition with several times the smallest period covers exactly the same stretch.
        """
        order = np.lexsort((self.period, self.length, self.start))
        start, length = self.start[order], self.length[order]
        first = np.ones(len(order), bool)
        first[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
        kept = self.chosen(order[first])
        return kept.chosen(np.lexsort((kept.period, kept.start)))


def find_runs(words: Words) -> Runs:
    """All runs of the texts."""
    starts, distances = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    longest = int(np.diff(words.bounds).max(initial=0))
    ends, gaps, size = words.ends(), _next_occurrence(words), 2
    while 2 * _nearest(size) <= longest:
        start = np.arange(0, len(words.ids), size)
        # A block needs room for its copy, and its first words must come again where copies are looked for.
        start = start[(start + size + _nearest(size) <= ends[start]) & (gaps[start] <= 4 * size - 2)]
        block, distance = _occurrences(words.ids, start, size)
        inside = block + distance + size <= ends[block]
        block, distance = block[inside], distance[inside]
        # Neighbouring blocks that recur at one distance lie in one stretch; the first speaks for them.
        key = block * (4 * size) + distance
        new = ~np.isin(key - size * 4 * size, key, assume_unique=True)
        starts.append(block[new])
        distances.append(distance[new])
        size *= 2
    return _extended(words, np.concatenate(starts), np.concatenate(distances))


def _nearest(size: int) -> int:
    """The smallest distance at which blocks of this size are looked for; the largest is ``4 * size - 2``."""
    return 1 if size == 2 else 2 * size - 1


def _next_occurrence(words: Words) -> np.ndarray:
    """For every word, how far on its text repeats the four words from there; a huge number if never."""
    gaps = np.full(len(words.ids), np.iinfo(np.int64).max)
    windows = window_hashes(mixed(words.ids.astype(np.uint64) + np.uint64(1)), 4)
    start = np.flatnonzero(np.arange(len(windows)) + 4 <= words.ends()[: len(windows)])
    keys = mixed(windows[start] ^ mixed(words.rows[start].astype(np.uint64)))
    order = np.argsort(keys, kind="stable")
    again = keys[order][1:] == keys[order][:-1]
    here, there = start[order[:-1][again]], start[order[1:][again]]
    gaps[here] = there - here
    return gaps


# Convolution -------------------------------------------------------------------------

def _occurrences(ids: np.ndarray, start: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of blocks and the distances of their occurrences in the window after them."""
    nearest, total = _nearest(size), 4 * size
    reach = total - 1 - nearest
    # Values so small that the sums stay below the prime. Words that share a value are told apart later.
    values = np.zeros(len(ids) + 2 * total, np.uint64)
    values[: len(ids)] = ids % isqrt((PRIME - 1) // size)
    found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    for part in np.split(start, range(TRANSFORMED // total, len(start), max(TRANSFORMED // total, 1))) if len(start) else ():
        blocks = np.zeros((len(part), total), np.uint64)
        windows = np.zeros((len(part), total), np.uint64)
        blocks[:, :size] = values[part[:, None] + np.arange(size)[::-1]]
        width = size + reach - 1
        windows[:, :width] = values[part[:, None] + nearest + np.arange(width)]
        products = _restored(_transformed(blocks) * _transformed(windows) % PRIME)[:, size - 1 : size - 1 + reach]
        squares = np.cumsum(np.pad(windows[:, :width] ** 2, ((0, 0), (1, 0))), axis=1)
        difference = (blocks**2).sum(1)[:, None] + squares[:, size:] - squares[:, :-size] - 2 * products
        row, lag = np.nonzero(difference == 0)
        found.append((part[row], lag + nearest))
    return tuple(np.concatenate(x) for x in zip(*found))


@lru_cache(maxsize=64)
def _powers(size: int, inverse: bool) -> np.ndarray:
    """The first half of the powers of a root of unity of order ``size``."""
    root = pow(GENERATOR, (PRIME - 1) // size, PRIME)
    root = pow(root, -1, PRIME) if inverse else root
    powers = np.ones(1, np.uint64)
    while len(powers) < size // 2:
        powers = np.concatenate((powers, powers * np.uint64(pow(root, len(powers), PRIME)) % PRIME))
    return powers


def _transformed(rows: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of every row, with the values in bit-reversed order."""
    shape, size = rows.shape, rows.shape[1]
    while size > 1:
        pairs = rows.reshape(shape[0], -1, 2, size // 2)
        a, b = pairs[:, :, 0], pairs[:, :, 1]
        rows = np.stack(((a + b) % PRIME, (a + PRIME - b) * _powers(size, False) % PRIME), axis=2)
        size //= 2
    return rows.reshape(shape)


def _restored(rows: np.ndarray) -> np.ndarray:
    """The inverse of :func:`_transformed`."""
    shape, size = rows.shape, 2
    while size <= shape[1]:
        pairs = rows.reshape(shape[0], -1, 2, size // 2)
        a, b = pairs[:, :, 0], pairs[:, :, 1] * _powers(size, True) % PRIME
        rows = np.stack(((a + b) % PRIME, (a + PRIME - b) % PRIME), axis=2)
        size *= 2
    return rows.reshape(shape) * np.uint64(pow(shape[1], -1, PRIME)) % PRIME


# Extension ---------------------------------------------------------------------------

def _extended(words: Words, seed: np.ndarray, distance: np.ndarray) -> Runs:
    """The runs around word ``seed`` and its copy ``distance`` words later.

    The reach to both sides is found by halving, with hashes of stretches. These can only take a reach for too
    long, so runs are compared word by word at the end, and a text where one differs is gone through directly.
    """
    power = np.full(len(words.ids) + 1, STEP, np.uint64)
    power[0] = 1
    power = np.multiply.accumulate(power)
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mixed(words.ids.astype(np.uint64) + np.uint64(1)) * power[:-1])))
    shift = power[distance]

    def equal(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (total[end] - total[start]) * shift == total[end + distance] - total[start + distance]

    begin, end = words.bounds[:-1][words.rows[seed]], words.ends()[seed]
    right = _farthest(lambda n: equal(seed, seed + n), end - seed - distance)
    left = _farthest(lambda n: equal(seed - n, seed), seed - begin)
    all_runs = Runs(seed - left, left + right + distance, distance)
    all_runs = all_runs.chosen(all_runs.length >= np.maximum(MIN_WORDS, 2 * distance))
    runs = all_runs.primitive()
    wrong = np.unique(words.rows[runs.start[~_exact(words, runs)]])
    if not len(wrong):
        return runs
    parts = [runs.chosen(~np.isin(words.rows[runs.start], wrong))]
    for text in wrong:
        for period in np.unique(all_runs.period[words.rows[all_runs.start] == text]):
            parts.append(_stretches(words.ids, words.bounds[text], words.bounds[text + 1], period))
    return Runs(*(np.concatenate([getattr(p, name) for p in parts]) for name in ("start", "length", "period"))).primitive()


def _farthest(holds, most: np.ndarray) -> np.ndarray:
    """For each seed the largest number up to ``most`` for which ``holds`` is true; it is true for 0."""
    low, high = np.zeros_like(most), most.copy()
    while (low < high).any():
        middle = (low + high + 1) // 2
        fits = holds(middle)
        low, high = np.where(fits, middle, low), np.where(fits, high, middle - 1)
    return low


def _exact(words: Words, runs: Runs) -> np.ndarray:
    """Whether the words of each run repeat with its period, and its neighbours do not."""
    ids, end = words.ids, runs.start + runs.length
    same = runs.length - runs.period
    place = np.arange(int(same.sum())) - np.repeat(np.cumsum(same) - same, same) + np.repeat(runs.start, same)
    differs = ids[place] != ids[place + np.repeat(runs.period, same)]
    exact = np.bincount(np.repeat(np.arange(len(same)), same), weights=differs, minlength=len(same)) == 0
    inner = runs.start > words.bounds[:-1][words.rows[runs.start]]
    exact[inner] &= ids[runs.start[inner] - 1] != ids[(runs.start + runs.period)[inner] - 1]
    inner = end < words.ends()[runs.start]
    exact[inner] &= ids[end[inner]] != ids[(end - runs.period)[inner]]
    return exact


def _stretches(ids: np.ndarray, begin: int, end: int, period: int) -> Runs:
    """All stretches of one text that repeat with ``period``, by direct comparison."""
    same = np.concatenate(([False], ids[begin : end - period] == ids[begin + period : end], [False]))
    edges = np.flatnonzero(same[1:] != same[:-1])
    start, length = edges[::2] + begin, edges[1::2] - edges[::2] + period
    return Runs(start, length, np.full(len(start), period)).chosen(length >= max(MIN_WORDS, 2 * period))


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        words = split_words(batch.column("text"))
        runs = find_runs(words)
        change = np.zeros(len(words.ids) + 1, np.int64)
        np.add.at(change, runs.start + runs.period, 1)
        np.add.at(change, runs.start + runs.length, -1)
        kept = np.cumsum(change[:-1]) == 0
        left = pa.array(np.concatenate(([0], np.cumsum(np.bincount(words.rows[kept], minlength=batch.num_rows)))), pa.int32())
        text = pc.binary_join(pa.ListArray.from_arrays(left, words.vocabulary.take(pa.array(words.ids[kept]))), " ")
        row = words.rows[runs.start]
        places = [pa.array(x.astype(np.int64)) for x in (runs.start - words.bounds[:-1][row], runs.length, runs.period)]
        bounds = pa.array(np.concatenate(([0], np.cumsum(np.bincount(row, minlength=batch.num_rows)))), pa.int32())
        lists = pa.ListArray.from_arrays(bounds, pa.StructArray.from_arrays(places, ["start", "length", "period"]))
        yield pa.RecordBatch.from_arrays([batch.column("row"), text, pa.array(np.diff(words.bounds)), lists], ["row", "text", "n_words", "runs"])

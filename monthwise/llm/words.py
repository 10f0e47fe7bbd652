"""Words, lines and window hashes of whole texts, computed on Arrow batches.

A word is a run of characters other than space, tab, newline, vertical tab, form feed and
carriage return. A null text has no words. Each distinct word of a batch is looked at once,
so per-word features cost little even in very long texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array

WORD_SPACE = " \t\n\x0b\x0c\r"
# Odd multiplier of the polynomial window hash (from the golden ratio).
STEP = 0x9E3779B97F4A7C15
# Text handled at a time inside a task; a single longer text is handled alone.
SLICE_CHARS = 4_000_000


@dataclass
class Words:
    """The words of a batch of texts: ``vocabulary[ids]`` in order, text by text.

    ``bounds[i]:bounds[i + 1]`` are the words of text ``i`` and ``rows`` names the text of
    each word.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray
    rows: np.ndarray

    def of_vocabulary(self, values: pa.Array | np.ndarray) -> np.ndarray:
        """Spread a feature of the distinct words over all words."""
        if isinstance(values, pa.Array):
            values = values.to_numpy(zero_copy_only=False)
        return values[self.ids]

    def total(self, values: pa.Array | np.ndarray) -> np.ndarray:
        """Sum a feature of the distinct words per text."""
        spread = self.of_vocabulary(values).astype(np.float64)
        return np.bincount(self.rows, weights=spread, minlength=len(self.bounds) - 1).astype(np.int64)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word, the same in every batch and task."""
        return hashed(self.vocabulary)[self.ids]

    def ends(self) -> np.ndarray:
        """For every word, the position after the last word of its text."""
        return self.bounds[1:][self.rows]


def hashed(strings: pa.Array, key: str = "0123456789123456") -> np.ndarray:
    """64-bit hashes of strings (null counts as empty); another 16-character key, other hashes."""
    return hash_array(pc.fill_null(strings, "").to_numpy(zero_copy_only=False), hash_key=key, categorize=False)


def split_words(texts: pa.Array) -> Words:
    parts = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    rows = np.repeat(np.arange(len(texts)), pc.list_value_length(parts).to_numpy(zero_copy_only=False))
    coded = parts.flatten().dictionary_encode()
    ids = coded.indices.to_numpy(zero_copy_only=False)
    # White space at either end of a text leaves an empty part.
    blank = pc.index(coded.dictionary, "").as_py()
    if blank >= 0:
        real = ids != blank
        ids, rows = ids[real], rows[real]
    bounds = np.concatenate(([0], np.cumsum(np.bincount(rows, minlength=len(texts)))))
    return Words(coded.dictionary, ids, bounds.astype(np.int64), rows)


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words from each position; the last positions have none.

    The result is shorter than the input by ``length - 1``. Windows are built by joining
    shorter ones, so the cost grows with the logarithm of the length.
    """
    if len(hashes) < length:
        return np.empty(0, np.uint64)
    if length == 1:
        return hashes
    left = length // 2
    first, second = window_hashes(hashes, left), window_hashes(hashes, length - left)
    n = len(hashes) - length + 1
    factor = np.uint64(pow(STEP, left, 1 << 64))
    return first[:n] + second[left : left + n] * factor


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that their order is random (splitmix64 finaliser)."""
    x = hashes ^ (hashes >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds a bounded amount of text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes) // SLICE_CHARS
        cuts = np.flatnonzero(np.diff(group)) + 1
        for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
            yield batch.slice(start, end - start)


def per_slice(
    function: Callable[[pa.RecordBatch], pa.RecordBatch], column: str = "text"
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A ``mapInArrow`` function that applies ``function`` to bounded slices of each batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, column):
            yield function(part)

    return run


def signed(hashes: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit hashes as Spark's signed longs."""
    return hashes.view(np.int64)

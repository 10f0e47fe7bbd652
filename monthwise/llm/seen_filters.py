"""Bloom filters of keys seen at least once and at least twice, built across tasks.

Every task sets bits for its own keys; the filters of two tasks are merged by bit
operations: a key is seen twice if either task saw it twice or both saw it once. Both filters
have a fixed size, whatever the size of the input, so the merged one can be broadcast. The more keys
there are, the more single keys look repeated; a key that is repeated is never missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2**26 bits are 8 MB per filter; at most one key in a hundred looks repeated by chance up
# to about 400,000 keys per million bits of the once-seen filter.
FILTER_BITS = 1 << 26
SEGMENT_BYTES = 1 << 16
PROBES = 2


def repeated_keys_filter(
    docs: DataFrame, keys: Callable[[pa.RecordBatch], np.ndarray], bits: int = FILTER_BITS
) -> np.ndarray:
    """The twice-seen filter over the keys that ``keys`` finds in each batch of ``docs``.

    ``keys`` returns 64-bit hashes, one for each time a key counts. ``bits`` is a power of
    two of at least 2**19. The returned byte array is of ``bits / 8`` bytes.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros(bits // 8, np.uint8), np.zeros(bits // 8, np.uint8)
        for batch in batches:
            for probe in places(keys(batch), bits):
                seen, counts = np.unique(probe, return_counts=True)
                byte, bit = seen >> np.uint64(3), np.uint8(1) << (seen & np.uint64(7)).astype(np.uint8)
                again = (counts > 1) | ((once[byte] & bit) != 0)
                np.bitwise_or.at(twice, byte[again], bit[again])
                np.bitwise_or.at(once, byte, bit)
        yield from _segments(once, twice)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for segment, o, t in zip(*(batch.column(i) for i in range(3))):
                o, t = (np.frombuffer(x.as_buffer(), np.uint8) for x in (o, t))
                once, twice = merged.get(segment.as_py(), (np.zeros_like(o), np.zeros_like(t)))
                merged[segment.as_py()] = (once | o, twice | t | (once & o))
        for segment, (once, twice) in merged.items():
            if twice.any():
                yield _rows([segment], [once], [twice])

    schema = "segment int, once binary, twice binary"
    parts = docs.mapInArrow(build, schema)
    merged = parts.repartition("segment").mapInArrow(merge, schema).select("segment", "twice")
    full = np.zeros(bits // 8, np.uint8)
    for row in merged.collect():  # as large as the filter, at most
        start = row.segment * SEGMENT_BYTES
        full[start : start + SEGMENT_BYTES] = np.frombuffer(row.twice, np.uint8)
    return full


def places(hashes: np.ndarray, bits: int) -> list[np.ndarray]:
    """The bit that each probe sets for every key."""
    mask, width = np.uint64(bits - 1), np.uint64(64 // PROBES)
    return [(hashes >> (np.uint64(i) * width)) & mask for i in range(PROBES)]


def looks_repeated(twice: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """For every key, whether the twice-seen filter holds it."""
    found = np.ones(len(hashes), bool)
    for probe in places(hashes, len(twice) * 8):
        found &= (twice[probe >> np.uint64(3)] >> (probe & np.uint64(7)).astype(np.uint8)) & 1 == 1
    return found


def _segments(once: np.ndarray, twice: np.ndarray) -> Iterator[pa.RecordBatch]:
    size = min(SEGMENT_BYTES, len(once))
    for segment in range(len(once) // size):
        part = slice(segment * size, (segment + 1) * size)
        if once[part].any():
            yield _rows([segment], [once[part]], [twice[part]])


def _rows(segments: list[int], once: list[np.ndarray], twice: list[np.ndarray]) -> pa.RecordBatch:
    columns = [pa.array(segments, pa.int32()), *(pa.array([x.tobytes() for x in y], pa.binary()) for y in (once, twice))]
    return pa.RecordBatch.from_arrays(columns, ["segment", "once", "twice"])

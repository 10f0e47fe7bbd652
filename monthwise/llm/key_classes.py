"""How common hashed keys are in a whole corpus, in a table of fixed size.

Every key falls into one of a fixed number of slots. Tasks send the slots of their keys as two-byte
offsets; the counts of a slot are summed where its segment lands, and only two bits per slot
come back: hit at least twice, and hit at least ``frequent`` times. Keys that share a slot
are counted together, so a key may look more common than it is, never less. With more keys per slot,
fewer look unique, and what follows has more to compare; its results stay the same.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

# 2**28 slots are 32 MB for each of the two bits.
SLOT_BITS = 28
SEGMENT_BITS = 16
FLUSH_KEYS = 4_000_000


@dataclass
class KeyClasses:
    """Two bits per slot; look keys up with :meth:`repeated` and :meth:`frequent`."""

    slot_bits: int
    twice: np.ndarray
    often: np.ndarray

    def repeated(self, keys: np.ndarray) -> np.ndarray:
        return self._bit(self.twice, keys)

    def frequent(self, keys: np.ndarray) -> np.ndarray:
        return self._bit(self.often, keys)

    def _bit(self, bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
        slot = keys >> np.uint64(64 - self.slot_bits)
        return (bits[slot >> np.uint64(3)] << (slot & np.uint64(7)).astype(np.uint8)) & 128 != 0


@dataclass
class PackedClasses:
    """:class:`KeyClasses` in compressed segments; it becomes one where it is unpickled.

    Most slots are empty unless the corpus is very large, so this takes little memory and is quickly sent.
    """

    slot_bits: int
    segments: list[tuple[int, bytes, bytes]]

    def __reduce__(self) -> tuple:
        return _unpacked, (self.slot_bits, self.segments)


def _unpacked(slot_bits: int, segments: list[tuple[int, bytes, bytes]]) -> KeyClasses:
    size = 1 << (SEGMENT_BITS - 3)
    twice, often = (np.zeros(1 << (slot_bits - 3), np.uint8) for _ in range(2))
    unpack = zstandard.ZstdDecompressor().decompress
    for segment, *packed in segments:
        for plane, bits in zip((twice, often), packed):
            plane[segment * size : (segment + 1) * size] = np.frombuffer(unpack(bits), np.uint8)
    return KeyClasses(slot_bits, twice, often)


def key_classes(
    docs: DataFrame, keys: Callable[[pa.RecordBatch], np.ndarray], frequent: int = 16, slot_bits: int = SLOT_BITS
) -> PackedClasses:
    """Classes of all keys that ``keys`` finds in the batches of ``docs``, ready to be broadcast.

    ``keys`` returns well-mixed 64-bit hashes, one for each time a key counts. ``frequent``
    is at most 255, ``slot_bits`` at least 16.
    """
    segments = 1 << (slot_bits - SEGMENT_BITS)

    def offsets(found: list[np.ndarray]) -> pa.RecordBatch:
        slots = np.sort((np.concatenate(found) >> np.uint64(64 - slot_bits)).astype(np.uint32))
        cuts = np.searchsorted(slots, np.arange(segments + 1, dtype=np.uint64) << np.uint64(SEGMENT_BITS))
        low = (slots & np.uint32(0xFFFF)).astype(np.uint16)
        full = np.flatnonzero(np.diff(cuts))
        bounds = np.concatenate((cuts[full], cuts[-1:])).astype(np.int32) * 2
        packed = pa.Array.from_buffers(pa.binary(), len(full), [None, pa.py_buffer(bounds), pa.py_buffer(low)])
        return pa.RecordBatch.from_arrays([pa.array(full, pa.int32()), packed], ["segment", "offsets"])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []
        for batch in batches:
            waiting.append(keys(batch))
            if sum(map(len, waiting)) >= FLUSH_KEYS:
                yield offsets(waiting)
                waiting = []
        if waiting:
            yield offsets(waiting)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[int, np.ndarray] = {}
        for batch in batches:
            for segment, packed in zip(batch.column(0).to_pylist(), batch.column(1)):
                slots = np.bincount(np.frombuffer(packed.as_buffer(), np.uint16), minlength=1 << SEGMENT_BITS)
                before = counts.get(segment, 0)
                counts[segment] = np.minimum(slots + before, 255).astype(np.uint8)
        pack = zstandard.ZstdCompressor(level=1).compress
        for segment, total in counts.items():
            planes = [pack(np.packbits(total >= least).tobytes()) for least in (2, frequent)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([segment], pa.int32()), *(pa.array([p], pa.binary()) for p in planes)], ["segment", "twice", "often"]
            )

    sent = docs.mapInArrow(send, "segment int, offsets binary").repartition("segment")
    found = sent.mapInArrow(count, "segment int, twice binary, often binary").collect()  # as large as the table, at most
    return PackedClasses(slot_bits, [(row.segment, bytes(row.twice), bytes(row.often)) for row in found])

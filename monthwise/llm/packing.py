"""Packing of tokenized documents into training sequences by a grouping genetic algorithm.

Only the lengths of pieces matter for packing, so a solution is a list of bins of lengths. Pieces are dealt
into shards, and several islands work on each shard. An island crosses solutions by injecting well-filled
bins of one parent into the other, taking the doubled lengths out, and putting displaced
ones where they fit best. After every epoch, each island's best solution moves on to the next island.
"""

from __future__ import annotations

import random
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthwise.llm.stages import stage
from monthwise.llm.tokens import encoder, put_away
from monthwise.llm.words import slices

CAPACITY = 2048
SHARD_PIECES = 50_000
ISLANDS = 3
EPOCHS = 2
# Packings that an island keeps, and crossings in an epoch.
POPULATION, GENERATIONS = 3, 12

Bins = list[list[int]]


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` of every row's token ids with the end id.

    Only documents longer than ``capacity`` are cut; then all pieces but the first are full. A
    null text is empty, so it has the end id alone. Repeated rows have pieces of their own.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids, bounds = encoder(vocabulary).encode(batch.column("text"))
            rows: list[tuple[int, int, int, int, int]] = []
            for row, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
                cuts = [a, *range(a + ((b - a) % capacity or capacity), b, capacity), b]
                rows += [(row, i, s - a, e - s, zlib.crc32(ids[s:e].astype("<u4"))) for i, (s, e) in enumerate(zip(cuts, cuts[1:]))]
            owner, piece, start, length, crc = np.array(rows, np.int64).reshape(-1, 5).T
            columns = [pa.array(piece, pa.int32()), pa.array(start), pa.array(length), pa.array(crc)]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(owner)), *columns], names)
        put_away()

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack(pieces: DataFrame, capacity: int = CAPACITY, shard_pieces: int = SHARD_PIECES) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: their places in as few sequences as found.

    Needs ``length`` from 1 to ``capacity``; existing columns of those names are replaced. Pieces of a
    sequence follow each other without gaps from 0. An empty table gives an empty result.
    """
    pieces = stage(pieces.drop("sequence_id", "offset"), "pieces")
    whole = pieces.where(F.col("length") == capacity).withColumns(
        {"sequence_id": -1 - F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")}
    )
    rest = pieces.where(F.col("length") < capacity)
    shards = -(-rest.count() // shard_pieces) or 1
    shard = F.pmod(F.xxhash64(*rest.columns), F.lit(shards)).cast("int")
    by_length = Window.partitionBy("_shard", "length").orderBy(*[c for c in rest.columns if c != "length"])
    placed = rest.withColumn("_shard", shard).withColumn("_rank", F.row_number().over(by_length))
    lengths = rest.groupBy(shard.alias("shard"), "length").count().groupBy("shard").agg(
        F.collect_list(F.struct("length", "count")).alias("lengths")  # one entry per length at most
    )
    islands = lengths.select("*", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"))
    state = islands.withColumns({"best": F.lit(None).cast("binary"), "guest": F.lit(None).cast("binary")})
    for epoch in range(EPOCHS):
        kind = state.select("shard", "lengths", "island", "best").schema
        spread = state.repartition(max(shards * ISLANDS, 1), "shard", "island")
        evolved = stage(spread.mapInArrow(_evolve(capacity, epoch), kind), "packing-islands")
        guests = evolved.select("shard", ((F.col("island") + 1) % ISLANDS).alias("island"), F.col("best").alias("guest"))
        state = evolved.join(guests, ["shard", "island"]).select("shard", "lengths", "island", "best", "guest")
    best = state.groupBy("shard").agg(F.min_by("best", F.struct(F.expr("length(best)"), "island")).alias("best"))
    slots = best.mapInArrow(_slots, "_shard int, length long, _rank int, sequence_id long, offset long")
    packed = placed.join(slots, ["_shard", "length", "_rank"]).select(*pieces.columns, "sequence_id", "offset")
    return packed.union(whole.select(packed.columns))


def _evolve(capacity: int, epoch: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best = []
            for row in batch.to_pylist():
                pick = random.Random(f"{row['shard']} {row['island']} {epoch}")
                lengths = [x["length"] for x in sorted(row["lengths"], key=lambda x: -x["length"]) for _ in range(x["count"])]
                start = [_read(x) for x in (row["best"], row["guest"]) if x]
                best.append(_write(evolve(lengths, capacity, pick, start)))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("shard", "lengths", "island")), pa.array(best, pa.binary())], ["shard", "lengths", "island", "best"])

    return run


def evolve(lengths: list[int], capacity: int, pick: random.Random, start: list[Bins]) -> Bins:
    """The best packing of ``lengths`` found by crossing those in ``start`` and varied new ones.

    New packings take the lengths roughly from the largest down, each in an order of its own. A packing is better
    with fewer bins, and with the same number if its room is gathered in few of them. Crossing ends early
    once no packing can have fewer bins.
    """
    least = -(-sum(lengths) // capacity)
    merit = lambda bins: (-len(bins), sum(sum(b) ** 2 for b in bins))
    people = list(start)
    while len(people) < POPULATION:
        people.append(best_fit([], sorted(lengths, key=lambda x: -x * pick.uniform(0.7, 1)), capacity))
    for _ in range(GENERATIONS):
        people.sort(key=merit, reverse=True)
        if len(people[0]) <= least:
            break
        one, other = pick.sample(people, 2)
        people = [*people[: POPULATION - 1], cross(one, other, capacity, pick)]
    return max(people, key=merit)


def cross(one: Bins, other: Bins, capacity: int, pick: random.Random) -> Bins:
    """``one`` with half of the full bins of ``other``, and best fit for what they displace."""
    injected = [b for b in other if sum(b) == capacity and pick.random() < 0.5]
    doubled = Counter(x for b in injected for x in b)
    kept, displaced = [], []
    for b in pick.sample(one, len(one)):
        if any(doubled[x] > 0 for x in b):
            for x in b:
                if doubled[x] > 0:
                    doubled[x] -= 1
                else:
                    displaced.append(x)
        else:
            kept.append(b)
    return best_fit([*injected, *kept], sorted(displaced, reverse=True), capacity)


def best_fit(bins: Bins, lengths: list[int], capacity: int) -> Bins:
    """``bins`` with every length put where it leaves the least room; new bins if it fits nowhere."""
    bins = [list(b) for b in bins]
    room: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_ = 0  # bit r is set if a bin has room r
    for i, b in enumerate(bins):
        if left := capacity - sum(b):
            room[left].append(i)
            open_ |= 1 << left
    for x in lengths:
        fits = open_ >> x
        if fits:
            left = x + (fits & -fits).bit_length() - 1
            i = room[left].pop()
            if not room[left]:
                open_ ^= 1 << left
            bins[i].append(x)
        else:
            left, i = capacity, len(bins)
            bins.append([x])
        if left > x:
            room[left - x].append(i)
            open_ |= 1 << (left - x)
    return bins


def _write(bins: Bins) -> bytes:
    """Lengths of all bins, each bin closed by a zero; fewer bins make a shorter text."""
    return np.array([x for b in bins for x in (*b, 0)], np.int32).tobytes()


def _read(packed: bytes) -> Bins:
    values = np.frombuffer(packed, np.int32)
    return [part[:-1].tolist() for part in np.split(values, np.flatnonzero(values == 0) + 1)[:-1]]


def _slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A slot for every length of the chosen solutions."""
    for batch in batches:
        for shard, packed in zip(*(batch.column(c).to_pylist() for c in ("shard", "best"))):
            used: Counter[int] = Counter()
            rows = []
            for number, lengths in enumerate(_read(packed)):
                offset = 0
                for x in lengths:
                    used[x] += 1
                    rows.append((shard, x, used[x], (shard << 32) + number, offset))
                    offset += x
            columns = np.array(rows, np.int64).reshape(-1, 5).T
            kinds = (pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["_shard", "length", "_rank", "sequence_id", "offset"])

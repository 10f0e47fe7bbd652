"""Groups of documents whose word shingles overlap, found by a prefix-filtered set join.

A document's shingles are ordered by how common they are in the corpus: those of one document alone,
then rare ones, then frequent ones. Two sets with the wanted similarity agree on a shingle near the front.
If the first one that they agree on is rare, it is looked up alone. If it is frequent,
the prefix is extended and pairs of neighbouring frequent shingles are looked up instead, which few documents
share by chance. Below 67 percent two small sets may share no such pair, so frequent shingles are then looked up alone too. Only sets that meet under such a key are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.llm.components import connected_components
from monthwise.llm.key_classes import SLOT_BITS, KeyClasses, key_classes
from monthwise.llm.stages import stage
from monthwise.llm.words import mixed, slices, split_words, window_hashes

SHINGLE_WORDS = 5
PERCENT = 80
# From this percentage on, linked sets that share only frequent shingles have two of them side by side.
NEIGHBOURS_PERCENT = 67
# Turns in which the sets under a key are compared with a single one of them.
CENTRES = 3
KEY_COLUMNS = "key long, name long, n int, alone int"
# Longs in the parity sketch of a set.
SKETCH_LONGS = 8


def similar_documents(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT, slot_bits: int = SLOT_BITS
) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs(doc_id long, text)``.

    Words are taken with A-Z in lower case. Two documents are linked when the shingles they
    share are at least ``percent`` (50 to 99) of all that either has; a component is all that links reach,
    named by its smallest ``doc_id``. A text with fewer words than a shingle is one shingle. Null,
    empty and blank texts have none and are linked with nothing. Repeated rows are linked
    and each comes back; a null id comes back as it is, in the component of its copies if there are any.
    Shingles are compared by 64-bit hashes.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")

    def all_shingles(batch: pa.RecordBatch) -> np.ndarray:
        found = [_shingles(part.column("text"), shingle_words)[0] for part in slices(iter([batch]))]
        return np.concatenate(found) if found else np.empty(0, np.uint64)

    classes = texts.sparkSession.sparkContext.broadcast(key_classes(texts.select("text"), all_shingles, slot_bits=slot_bits))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            keys, rows = _shingles(batch.column("text"), shingle_words)
            total = np.bincount(rows, minlength=batch.num_rows)
            alone = np.bincount(rows[~classes.value.repeated(keys)], minlength=batch.num_rows)
            # With more shingles of its own than any link allows, a document is linked with nothing.
            open_ = (100 * (total - alone) >= percent * total) & (total > 0)
            names = np.zeros(batch.num_rows, np.uint64)
            np.add.at(names, rows, mixed(keys ^ np.uint64(0x5851F42D4C957F2D)))
            bounds = np.concatenate(([0], np.cumsum(np.where(open_, total, 0)))).astype(np.int32) * 8
            sets = pa.Array.from_buffers(pa.binary(), batch.num_rows, [None, pa.py_buffer(bounds), pa.py_buffer(keys[open_[rows]])])
            columns = [pa.array(total), pa.array(names.view(np.int64), mask=~open_), pa.array(alone, pa.int32()), sets]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_shingles", "name", "alone", "shingles"])

    kind = "doc_id long, n_shingles long, name long, alone int, shingles binary"
    measured = stage(texts.mapInArrow(measure, kind), "shingle-sets")
    candidates = measured.where("name is not null")
    sets = stage(
        candidates.groupBy("name").agg(
            F.first("n_shingles").cast("int").alias("n"), F.first("alone").alias("alone"), F.first("shingles").alias("shingles")
        ),
        "distinct-sets",
    )
    keys = stage(sets.mapInArrow(_lookup_keys(classes, percent), KEY_COLUMNS), "lookup-keys")
    groups = _linked_sets(sets, keys, percent)
    named = measured.select("doc_id", "n_shingles", "name").join(groups, "name", "left").withColumn(
        "component", F.coalesce("component", "name")
    )
    smallest = named.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return named.join(smallest, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def _shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles in the order of their hashes, and the text of each."""
    words = split_words(pc.ascii_lower(texts))
    hashes, lengths = words.hashes(), np.diff(words.bounds)
    windows = window_hashes(hashes, size)
    start = np.flatnonzero(np.arange(len(windows)) + size <= words.ends()[: len(windows)])
    keys, rows = [windows[start]], [words.rows[start]]
    for short in range(1, size):
        texts_of = np.flatnonzero(lengths == short)
        if len(texts_of):
            keys.append(mixed(window_hashes(hashes, short)[words.bounds[texts_of]] + np.uint64(short)))
            rows.append(texts_of)
    key, row = mixed(np.concatenate(keys)), np.concatenate(rows)
    order = np.lexsort((key, row))
    key, row = key[order], row[order]
    new = np.ones(len(key), bool)
    new[1:] = (key[1:] != key[:-1]) | (row[1:] != row[:-1])
    return key[new], row[new]


def _lookup_keys(classes, percent: int):
    """Under which keys each set is looked up, given how common its shingles are."""
    t = percent / 100
    r = (1 - t) / t

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: KeyClasses = classes.value
        for batch in batches:
            keys, counts = [np.empty(0, np.uint64)], []
            for n, alone, packed in zip(*(batch.column(c).to_pylist() for c in ("n", "alone", "shingles"))):
                shingles = np.frombuffer(packed, np.uint64)
                often = known.frequent(shingles)
                rare, frequent = shingles[known.repeated(shingles) & ~often], shingles[often]
                prefix = n - -(-percent * n // 100) + 1
                if percent < NEIGHBOURS_PERCENT:
                    keys.append(np.concatenate((rare, frequent))[: max(0, prefix - alone)])
                    counts.append(len(keys[-1]))
                    continue
                # Two sets differ in so few shingles that two neighbours among the first frequent ones are
                # neighbours in both, if all that they share is frequent.
                extended = int((r + (1 - r) * (1 - t)) * n + 1e-6) - 2 * (n - len(frequent)) + 2
                front = frequent[: max(0, extended)]
                keys += [rare[: max(0, prefix - alone)], mixed(front[:-1] * np.uint64(3) + front[1:])]
                counts.append(len(keys[-2]) + len(keys[-1]))
            owner = pa.array(np.repeat(np.arange(len(counts)), counts))
            found = pa.array(np.concatenate(keys).view(np.int64))
            yield pa.RecordBatch.from_arrays([found, *(batch.column(c).take(owner) for c in ("name", "n", "alone"))], ["key", "name", "n", "alone"])

    return find


def _linked_sets(sets: DataFrame, keys: DataFrame, percent: int) -> DataFrame:
    """``name, component`` of every set that is linked with another one.

    The sets under a key are first compared with a single one of them: the one with the fewest shingles of
    its own, then others. Sets that already belong together are not compared any more, so most of a
    large group of near copies costs a few comparisons per copy. What is still apart after
    :data:`CENTRES` turns meets pair by pair, so no link is lost. There, parity sketches first rule out the
    pairs that differ in too many shingles, so only pairs close to a link make a row.
    """
    links = sets.where("false").select(F.col("name").alias("a"), F.col("name").alias("b"))
    groups = links.toDF("name", "component")
    for turn in range(CENTRES + 1):
        member = keys.join(groups, "name", "left").withColumn("component", F.coalesce("component", "name"))
        order = (F.col("alone") * 1000 / F.col("n")).cast("int") if turn == 0 else F.xxhash64("name", F.lit(turn))
        apart = member.groupBy("key").agg(
            F.min(F.struct(order, "name", "n", "alone", "component")).alias("y"),
            F.min("component").alias("low"), F.max("component").alias("high"),
        ).where("low < high")
        if turn == CENTRES:
            rest = member.join(apart.select("key"), "key").join(sets.mapInArrow(_sketches, "name long, " + _sketch_columns("{} long", ", ")), "name")
            # Each bit that differs stands for at least one shingle that only one of the two has.
            differ = _sketch_columns("bit_count(x.{0} ^ y.{0})", " + ")
            pairs = rest.alias("x").join(rest.alias("y"), "key").where(
                f"x.component < y.component and {100 + percent}L * ({differ}) <= {100 - percent}L * (x.n + y.n)"
            )
        else:
            pairs = member.alias("x").join(apart.select("key", "y"), "key").where("x.component != y.component")
        # A link needs sets of like size, and few shingles that only one of the two has.
        pairs = pairs.where(
            f"""100L * least(x.n, y.n) >= {percent}L * greatest(x.n, y.n)
            and 100L * least(x.n - x.alone, y.n - y.alone)
            >= {percent}L * (least(x.n - x.alone, y.n - y.alone) + x.alone + y.alone)"""
        ).select(F.least("x.name", "y.name").alias("a"), F.greatest("x.name", "y.name").alias("b"))
        found = _linked(sets, pairs.distinct(), percent)
        if found.isEmpty():
            continue
        links = links.union(found)
        groups = stage(connected_components(links).withColumnRenamed("node", "name"), "components")
    return groups


def _sketch_columns(form: str, between: str) -> str:
    return between.join(form.format(f"parity{i}") for i in range(SKETCH_LONGS))


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every set, whether an odd number of its shingles falls on each bit of a small bitmap."""
    bits = 64 * SKETCH_LONGS
    for batch in batches:
        shingles = [np.frombuffer(x, np.uint64) for x in batch.column("shingles").to_pylist()]
        odd = [np.bincount((x % np.uint64(bits)).astype(np.int64), minlength=bits) & 1 for x in shingles]
        longs = np.packbits(np.array(odd, np.uint8).reshape(-1, bits), axis=1).view(np.int64)
        names = ["name", *(f"parity{i}" for i in range(SKETCH_LONGS))]
        yield pa.RecordBatch.from_arrays([batch.column("name"), *(pa.array(x) for x in longs.T)], names)


def _linked(sets: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose sets overlap enough."""
    first, second = (sets.select(F.col("name").alias(x), F.col("shingles").alias(f"set_{x}")) for x in "ab")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for x, y in zip(*(batch.column(c).to_pylist() for c in ("set_a", "set_b"))):
                both = np.concatenate((np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)))
                both.sort(kind="stable")
                shared = np.count_nonzero(both[1:] == both[:-1])
                linked.append(100 * shared >= percent * (len(both) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    joined = pairs.join(first, "a").join(second, "b").select("a", "b", "set_a", "set_b")
    return stage(joined.mapInArrow(compare, "a long, b long"), "linked-sets")

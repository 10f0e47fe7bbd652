"""A Merkle manifest of a table: one digest for all rows, and a proof for each of them.

Every row is a leaf. The leaves of one source are ordered by id; every three neighbours are hashed
together, level by level, until one digest is left. These digests, in the order of the sources' names,
are folded in the same way into one root. A row's proof is the way from its leaf to the root with the
digests beside it, so a changed row shows without reading any other.

The leaves are not sorted. The ids of each source are kept as bitmaps of 64 ids, merged over all tasks,
with a directory of the rows before each bitmap; a leaf's place is the number of bits below its own.
Nodes then fill the slots of small arrays by their place, and each array is reduced by several levels at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from monthwise.llm.stages import stage

FANOUT = 3
# Levels that one array of slots, 729 of them, is reduced by at a time.
STEP_LEVELS = 6
# Leaves whose proofs leave a task together.
PROOFS_AT_ONCE = 4096
_LOWEST = -(1 << 63)


def row_digest(*values: Column) -> Column:
    """SHA-256 (hex) of a row: each value's length in UTF-8 bytes, a colon and the value; ``-`` for null."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def with_proofs(leaves: DataFrame, step_levels: int = STEP_LEVELS) -> DataFrame:
    """``leaves`` with ``subroot``, ``root`` and ``path``, the proof of each row.

    Needs ``source``, ``doc_id`` (long) and ``leaf`` (the row's digest); all columns pass through the
    shuffles, so select narrow ones first. Existing columns named like the added ones are replaced. ``path``
    holds, from the leaf up, the joined digests to the left and right of the row's node.

    A null source comes before all others and a null id counts as the smallest one. Rows with the same id are
    ordered by their leaf, so repeated rows change the root but their order does not. A source with one
    row has that leaf as its subroot. An empty table gives an empty result. ``step_levels`` sets how many levels
    one shuffle covers and does not change the result.
    """
    kept = [c for c in leaves.columns if c not in ("subroot", "root", "path")]
    keyed = leaves.select(
        F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("-")).alias("tree"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_LOWEST)).alias("id"),
        F.col("leaf").alias("digest"), F.monotonically_increasing_id().alias("tie"), F.struct(*kept).alias("item"),
    )
    placed, largest = _places(stage(keyed, "leaves"))
    proved = _proofs(placed, largest, step_levels, lambda subroots: _join_sources(subroots, step_levels))
    return proved.select(*[F.col("item")[c].alias(c) for c in kept], F.col("roots")[0].alias("subroot"), F.col("roots")[1].alias("root"), "path")


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the path of its proof."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]).cast("binary"), 256))


def proof_digest(path: Column) -> Column:
    """SHA-256 (hex) of all digests in a proof, level by level and from left to right."""
    beside = F.transform(path, lambda step: F.concat(step["left"], step["right"]))
    return F.sha2(F.array_join(beside, "").cast("binary"), 256)


# Places of leaves --------------------------------------------------------------------

def _places(keyed: DataFrame) -> tuple[DataFrame, int]:
    """``tree, place, size, digest, item`` of every leaf, and the size of the largest tree."""
    # Flipping the sign bit makes the unsigned order of the words the order of the ids.
    word = F.shiftrightunsigned(F.col("id").bitwiseXOR(F.lit(_LOWEST)), 6)
    leaves = keyed.withColumns({"word": word, "bit": F.col("id").bitwiseAND(F.lit(63)).cast("int")})
    bitmaps = stage(
        leaves.groupBy("tree", "word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"), F.count(F.lit(1)).alias("n")), "id-bitmaps"
    )
    directory = _rows_before(bitmaps.select("tree", F.col("word").alias("key"), "n"))
    ranks = stage(bitmaps.join(directory.withColumnRenamed("key", "word"), ["tree", "word"]), "id-ranks")
    largest = ranks.agg(F.max("size")).first()[0] or 0
    once = F.bit_count("bits") == F.col("n")
    below = F.expr("bit_count(shiftleft(shiftleft(bits, 63 - bit), 1))")
    shape = ["tree", "size", "digest", "item"]
    placed = leaves.join(ranks.where(once), ["tree", "word"]).select(*shape, (F.col("before") + below).alias("place"))
    if not ranks.where(~once).isEmpty():
        # Ids that several rows share: these rows, and those of their bitmap, are put in order.
        shared = in_order(leaves.join(ranks.where(~once), ["tree", "word"]), "tree", "id", "digest", "tie")
        first = shared.groupBy("tree", "word").agg(F.min("number").alias("first"))
        place = F.col("before") + F.col("number") - F.col("first")
        placed = placed.unionByName(shared.join(first, ["tree", "word"]).select(*shape, place.alias("place")))
    return placed, largest


def _rows_before(counts: DataFrame) -> DataFrame:
    """``tree, key, before, size`` for ``counts(tree, key, n)``: rows under smaller keys, and all rows of the tree.

    A task sums 1,024 neighbouring keys; their totals are summed by the same rule, so no task needs a whole tree.
    """
    level = counts.withColumn("parent", F.shiftright("key", 10))
    parents = stage(level.groupBy("tree", F.col("parent").alias("key")).agg(F.sum("n").alias("n")), "id-directory")
    if parents.groupBy("tree").count().where("count > 1").isEmpty():
        above = parents.select("tree", "key", F.lit(0).alias("before"), F.col("n").alias("size"))
    else:
        above = _rows_before(parents)
    smaller = Window.partitionBy("tree", "parent").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    inside = level.select("tree", "parent", "key", F.coalesce(F.sum("n").over(smaller), F.lit(0)).alias("inside"))
    above = above.withColumnRenamed("key", "parent")
    return inside.join(above, ["tree", "parent"]).select("tree", "key", (F.col("before") + F.col("inside")).alias("before"), "size")


def in_order(df: DataFrame, *order: str) -> DataFrame:
    """``df`` with ``number``, each row's place from 0 in this order, which must leave no ties.

    Tasks sort ranges of rows; only one count per range comes together.
    """
    ranges = df.repartitionByRange(*order).sortWithinPartitions(*order)
    written = stage(ranges.withColumn("_at", F.monotonically_increasing_id()), "ordered")
    # The upper bits of these ids name the partition, the lower 33 the row in it.
    ranked = written.withColumn("_range", F.shiftright("_at", 33))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranked.groupBy("_range").count().select("_range", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    number = F.col("_before") + F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    return ranked.join(F.broadcast(sizes), "_range").withColumn("number", number).drop("_range", "_at", "_before")


# Levels of the trees -----------------------------------------------------------------

def _proofs(nodes: DataFrame, largest: int, step: int, finish: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``item, path, roots`` for ``nodes(tree, place, size, digest, item)``.

    ``finish`` gets the last node of each tree and returns ``tree, place, path, roots`` for it.
    """
    slots = FANOUT**step
    cell = F.struct((F.col("place") % slots).cast("int").alias("slot"), "digest", "item")
    block = F.expr(f"place div {slots}")
    blocks = stage(nodes.groupBy("tree", "size", block.alias("place")).agg(F.collect_list(cell).alias("cells")), "tree-slots")
    tops = blocks.select("tree", "size", "place", "cells.slot", "cells.digest").mapInArrow(_reducer(step), "tree string, size long, place long, digest string")
    if largest > slots:
        inner = tops.withColumn("item", F.struct("tree", "place"))
        above = _proofs(inner, -(-largest // slots), step, finish).select("item.tree", "item.place", "path", "roots")
    else:
        above = finish(tops)
    item = nodes.schema["item"].dataType.simpleString()
    shape = f"item {item}, path array<struct<left:string,right:string>>, roots array<string>"
    return blocks.join(above, ["tree", "place"]).select("size", "cells", "path", "roots").mapInArrow(_expander(step), shape)


def _join_sources(subroots: DataFrame, step: int) -> DataFrame:
    """Fold the subroots of all sources into the root."""
    ordered = in_order(subroots.select("tree", "place", "digest"), "tree")
    count = ordered.count()
    nodes = ordered.select(
        F.lit("").alias("tree"), F.col("number").alias("place"), F.lit(count).cast("long").alias("size"), "digest", F.struct("tree", "place", "digest").alias("item")
    )
    nothing = F.expr("cast(array() as array<struct<left:string,right:string>>)")
    proved = _proofs(nodes, count, step, lambda top: top.select("tree", "place", nothing.alias("path"), F.array("digest").alias("roots")))
    return proved.select("item.tree", "item.place", "path", F.concat(F.array("item.digest"), "roots").alias("roots"))


def _reducer(step: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Fold every array of slots to its top digest, a node of the next tree."""

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_pylist()
            cells = zip(batch.column("slot").to_pylist(), batch.column("digest").to_pylist(), sizes)
            tops = [_levels(slots, digests, size, step)[-1][0] for slots, digests, size in cells]
            smaller = pa.array([-(-size // FANOUT**step) for size in sizes], pa.int64())
            columns = [batch.column("tree"), smaller, batch.column("place"), pa.array(tops, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["tree", "size", "place", "digest"])

    return reduce


def _expander(step: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Give the items of every array of slots their paths to the root."""

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items, start, end = batch.column("cells").flatten().field("item"), 0, 0
            left, right, steps, roots = [], [], [0], []
            for row in range(batch.num_rows):
                cells = batch.column("cells")[row].values
                slots = cells.field("slot").to_pylist()
                levels = _levels(slots, cells.field("digest").to_pylist(), batch.column("size")[row].as_py(), step)
                above, known = batch.column("path")[row].as_py(), batch.column("roots")[row].as_py()
                for slot in slots:
                    for level in levels[:-1]:
                        run = slot - slot % FANOUT
                        left.append("".join(level[run:slot]))
                        right.append("".join(level[slot + 1 : run + FANOUT]))
                        slot //= FANOUT
                    left += [beside["left"] for beside in above]
                    right += [beside["right"] for beside in above]
                    steps.append(len(left))
                    roots.append(known)
                end += len(slots)
                if end - start >= PROOFS_AT_ONCE or row == batch.num_rows - 1:
                    sides = pa.StructArray.from_arrays([pa.array(left, pa.string()), pa.array(right, pa.string())], ["left", "right"])
                    paths = pa.ListArray.from_arrays(pa.array(steps, pa.int32()), sides)
                    columns = [items.slice(start, end - start), paths, pa.array(roots, pa.list_(pa.string()))]
                    yield pa.RecordBatch.from_arrays(columns, ["item", "path", "roots"])
                    start, left, right, steps, roots = end, [], [], [0], []

    return expand


def _levels(slots: list[int], digests: list[str], size: int, step: int) -> list[list[str]]:
    """The nodes of each level above an array of slots, for a tree of ``size`` nodes; the last level has one."""
    nodes = [""] * len(slots)
    for slot, digest in zip(slots, digests):
        nodes[slot] = digest
    levels = [nodes]
    while len(levels) <= step and FANOUT ** (len(levels) - 1) < size:
        below = levels[-1]
        runs = ("".join(below[i : i + FANOUT]) for i in range(0, len(below), FANOUT))
        levels.append([hashlib.sha256(run.encode()).hexdigest() for run in runs])
    return levels

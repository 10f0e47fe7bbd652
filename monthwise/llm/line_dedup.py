"""Removal of lines that many documents share.

A first pass builds once-seen and twice-seen Bloom filters of all line keys. Only lines that
the twice-seen filter holds are shuffled, to count their documents exactly and to find their first
occurrence; all other lines stay where they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.llm.seen_filters import FILTER_BITS, looks_repeated, repeated_keys_filter
from monthwise.llm.stages import stage
from monthwise.llm.words import WORD_SPACE, hashed, mixed, slices


def drop_shared_lines(
    docs: DataFrame, min_documents: int = 10, keep_first: bool = False, filter_bits: int = FILTER_BITS
) -> DataFrame:
    """``docs`` with a ``text`` that lacks the lines found in ``min_documents`` rows or more.

    Needs ``doc_id`` (long) and ``text``; other columns pass through, except that ``n_lines`` (lines
    before) and ``n_dropped`` are replaced. A line's key is the line without white space at
    both ends and with A-Z in lower case; lines without a key always stay. With
    ``keep_first``, the document with the smallest id keeps its first copy of the line.

    A null or empty text is one empty line and comes back empty. Every row counts as a document, also a
    repeated one; rows with a null id take part too. An empty table gives an empty result. Keys are
    compared by 128-bit hashes.
    """
    spark = docs.sparkSession
    # Rows may share an id or have none, so the text tells them apart.
    text_key = F.xxhash64("text").alias("text_key")
    texts = docs.select("doc_id", text_key, "text")
    seen = spark.sparkContext.broadcast(repeated_keys_filter(texts.select("text"), _batch_keys, filter_bits))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows, keys, first_line, _ = _document_keys(batch.column("text"))
            found = looks_repeated(seen.value, keys[:, 0])
            ids = [batch.column(c).take(pa.array(rows[found])) for c in ("doc_id", "text_key")]
            yield pa.RecordBatch.from_arrays(
                [*ids, *(pa.array(keys[found, i].view(np.int64)) for i in (0, 1)), pa.array(first_line[found])],
                ["doc_id", "text_key", "key", "key2", "line"],
            )

    suspected = stage(texts.mapInArrow(suspects, "doc_id long, text_key long, key long, key2 long, line long"), "suspected-lines")
    shared = (
        suspected.groupBy("key", "key2")
        .agg(F.count(F.lit(1)).alias("documents"), F.min(F.struct("doc_id", "line")).alias("first"))
        .where(F.col("documents") >= min_documents)
        .select("key", "key2", F.col("first.doc_id").alias("first_doc"))
    )
    drops = (
        suspected.join(shared, ["key", "key2"])
        .groupBy("doc_id", "text_key")
        .agg(F.collect_set(F.struct("key", "key2", F.col("doc_id").eqNullSafe(F.col("first_doc")).alias("first"))).alias("drops"))
    )
    others = [c for c in docs.columns if c not in ("doc_id", "text", "n_lines", "n_dropped")]
    row = F.struct("doc_id", *others)
    joined = docs.select("doc_id", text_key, "text", row.alias("row")).alias("d").join(
        drops.alias("x"), F.col("d.doc_id").eqNullSafe(F.col("x.doc_id")) & (F.col("d.text_key") == F.col("x.text_key")), "left"
    )

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            text, lines, dropped = _without(batch.column("text"), batch.column("drops"), keep_first)
            yield pa.RecordBatch.from_arrays([batch.column("row"), text, lines, dropped], ["row", "text", "n_lines", "n_dropped"])

    kind = joined.select("d.row").schema["row"].dataType.simpleString()
    cleaned = joined.select("d.row", "d.text", "x.drops").mapInArrow(
        clean, f"row {kind}, text string, n_lines long, n_dropped long"
    )
    order = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return cleaned.select(
        *[F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in order], "n_lines", "n_dropped"
    )


def _lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct lines, and for every line its number among them and its text's number."""
    lines = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    rows = np.repeat(np.arange(len(texts)), pc.list_value_length(lines).to_numpy(zero_copy_only=False))
    coded = lines.flatten().dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy(zero_copy_only=False), rows


def _keys(lines: pa.Array) -> np.ndarray:
    """Two 64-bit hashes of each line's key; both are zero for a line without a key."""
    key = pc.ascii_lower(pc.ascii_trim(lines, characters=WORD_SPACE))
    first, second = mixed(hashed(key)), mixed(hashed(key, "second line key."))
    return np.stack((first, second), 1) * (pc.binary_length(key).to_numpy(zero_copy_only=False) > 0)[:, None].astype(np.uint64)


def _document_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct keys: the text's number, the key's hashes and the key's first line."""
    distinct, ids, rows = _lines(texts)
    keys = _keys(distinct)[ids]
    position = np.arange(len(ids)) - np.searchsorted(rows, rows)
    real = np.flatnonzero(keys.any(1))
    order = real[np.lexsort((position[real], keys[real, 1], keys[real, 0], rows[real]))]
    new = np.ones(len(order), bool)
    new[1:] = (rows[order][1:] != rows[order][:-1]) | (keys[order][1:] != keys[order][:-1]).any(1)
    first = order[new]
    return rows[first], keys[first], position[first], ids


def _batch_keys(batch: pa.RecordBatch) -> np.ndarray:
    parts = [_document_keys(part.column("text"))[1][:, 0] for part in slices(iter([batch]))]
    return np.concatenate(parts) if parts else np.empty(0, np.uint64)


def _without(texts: pa.Array, drops: pa.Array, keep_first: bool) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Texts without their dropped lines, with the numbers of lines before and dropped."""
    distinct, ids, rows = _lines(texts)
    total = np.bincount(rows, minlength=len(texts))
    drop = np.zeros(len(ids), bool)
    if drops.null_count < len(drops):
        flat = drops.flatten()
        owner = np.repeat(np.arange(len(texts)), pc.fill_null(pc.list_value_length(drops), 0).to_numpy(zero_copy_only=False))
        listed = {
            (row, key, key2): first
            for row, key, key2, first in zip(owner.tolist(), *(flat.field(i).to_numpy(zero_copy_only=False).tolist() for i in range(3)))
        }
        keys = _keys(distinct).view(np.int64)[ids].tolist()
        for i in np.flatnonzero(np.isin(rows, owner)).tolist():
            row, (key, key2) = int(rows[i]), keys[i]
            first = listed.get((row, key, key2))
            if first is not None:
                drop[i] = not (keep_first and first)
                listed[row, key, key2] = False
    kept = distinct.take(pa.array(ids[~drop]))
    bounds = np.concatenate(([0], np.cumsum(np.bincount(rows[~drop], minlength=len(texts)))))
    joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), kept), "\n")
    return joined, pa.array(total), pa.array(np.bincount(rows[drop], minlength=len(texts)))


def with_length(docs: DataFrame) -> DataFrame:
    """``docs`` with its column ``n_chars``, if it has one, counted anew from the text."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs

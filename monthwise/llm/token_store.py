"""Token ids of a corpus as compressed blocks that single documents can be read from.

A store is a folder with two Parquet tables. ``dictionary`` holds a zstandard dictionary, trained on the
serialized ids of a sample, with its hash. ``blocks`` holds documents in the order of their ids:
each is a frame of its own, compressed with the dictionary, and a block's row carries the frames, the
index of their offsets and the dictionary's hash. Spark writes and reads both, so a store can lie
wherever Spark's tables can.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from monthwise.llm.tokens import encoder
from monthwise.llm.words import slices

# The dictionary learns from the beginnings of some documents.
SAMPLE_DOCUMENTS, SAMPLE_BYTES = 1_000, 8 * 1024
DICTIONARY_BYTES = 64 * 1024
LEVEL = 3
BLOCK_BYTES = 1 << 20
_BLOCK = "shard int, block int, doc_ids array<long>, offsets array<long>, n_tokens array<long>, dictionary string, frames binary"


def write_tokens(docs: DataFrame, path: str, vocabulary: str) -> None:
    """Write the token ids of ``docs(doc_id long, text)``, each with the end id, as a store at ``path``.

    The dictionary is trained on up to :data:`SAMPLE_DOCUMENTS` rows; all rows are written. Null
    and empty texts have the end id alone. Null ids come first, repeated rows are kept, and an empty table gives a
    store without blocks. ``path`` must not exist.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), "text")

    def beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [_serialized(ids[: SAMPLE_BYTES // 4]) for ids in _each(encoder(vocabulary), batch)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], ["ids"])

    sample = [bytes(r.ids) for r in texts.limit(SAMPLE_DOCUMENTS).mapInArrow(beginnings, "ids binary").collect()]
    try:
        trained = zstandard.train_dictionary(DICTIONARY_BYTES, sample).as_bytes()
    except zstandard.ZstdError:  # too little to learn from
        trained = b"".join(sample)[:DICTIONARY_BYTES]
    name = hashlib.sha256(trained).hexdigest()
    spark.createDataFrame([(name, trained)], "sha256 string, bytes binary").coalesce(1).write.parquet(f"{path}/dictionary")
    shared = spark.sparkContext.broadcast(trained)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(shared.value))
        number, waiting, size = 0, [], 0
        for batch in slices(batches):
            for shard, doc_id, ids in zip(batch.column("shard").to_pylist(), batch.column("doc_id").to_pylist(), _each(encoder(vocabulary), batch)):
                frame = packer.compress(_serialized(ids))
                if waiting and size + len(frame) > BLOCK_BYTES:
                    yield _block(number, waiting, name)
                    number, waiting, size = number + 1, [], 0
                waiting.append((shard, doc_id, len(ids), frame))
                size += len(frame)
        if waiting:
            yield _block(number, waiting, name)

    # Texts are put in order before they are encoded: finding the ranges reads the input once more. The hash
    # spreads rows that share an id.
    order = ["doc_id", F.xxhash64("text")]
    ordered = texts.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.withColumn("shard", F.spark_partition_id()).mapInArrow(pack, _BLOCK).write.parquet(f"{path}/blocks")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32, ids`` of every document in the store at ``path``.

    ``start`` counts the ids of all documents before it.
    """
    blocks = spark.read.parquet(f"{path}/blocks")
    total = F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, x: a + x)
    sizes = blocks.select("shard", "block", total.alias("n"))
    shards = sizes.groupBy("shard").agg(F.sum("n").alias("n"))  # one row per written partition
    before = F.coalesce(F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    within = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "block", F.coalesce(F.sum("n").over(within), F.lit(0)).alias("inside")).join(
        shards.select("shard", before.alias("before")), "shard"
    ).select("shard", "block", (F.col("before") + F.col("inside")).alias("first"))
    shared = spark.sparkContext.broadcast(_dictionary(spark, path))

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(shared.value))
        for batch in batches:
            for row in batch.to_pylist():
                raw = [reader.decompress(row["frames"][a:b]) for a, b in zip(row["offsets"], row["offsets"][1:])]
                sizes = np.array(row["n_tokens"])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"], pa.int64()), pa.array(row["first"] + np.cumsum(sizes) - sizes), pa.array(sizes),
                        pa.array([zlib.crc32(x) for x in raw], pa.int64()),
                        pa.array([np.frombuffer(x, "<i4") for x in raw], pa.list_(pa.int32())),
                    ],
                    ["doc_id", "start", "n_tokens", "ids_crc32", "ids"],
                )

    kind = "doc_id long, start long, n_tokens long, ids_crc32 long, ids array<int>"
    return blocks.join(starts, ["shard", "block"]).select("doc_ids", "offsets", "n_tokens", "frames", "first").mapInArrow(expand, kind)


def read_document(spark: SparkSession, path: str, doc_id: int) -> list[np.ndarray]:
    """The ids of every document named ``doc_id``; only its own frame is fetched and unpacked."""
    place = F.explode(F.arrays_zip("doc_ids", F.expr("slice(offsets, 1, size(doc_ids))").alias("a"), F.expr("slice(offsets, 2, size(doc_ids))").alias("b")))
    found = spark.read.parquet(f"{path}/blocks").where(F.array_contains("doc_ids", F.lit(doc_id).cast("long"))).select("frames", place.alias("x"))
    frames = found.where(F.col("x.doc_ids") == doc_id).select(F.expr("substring(frames, int(x.a) + 1, int(x.b - x.a))").alias("frame"))
    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(_dictionary(spark, path)))
    return [np.frombuffer(reader.decompress(r.frame), "<i4") for r in frames.collect()]


def _dictionary(spark: SparkSession, path: str) -> bytes:
    row = spark.read.parquet(f"{path}/dictionary").first()
    if hashlib.sha256(row.bytes).hexdigest() != row.sha256:
        raise ValueError(f"the dictionary of {path} is damaged")
    return bytes(row.bytes)


def _each(encode, texts: pa.RecordBatch | pa.Table) -> Iterator[np.ndarray]:
    column = texts["text"]
    ids, bounds = encode.encode(column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column)
    return (ids[a:b] for a, b in zip(bounds[:-1], bounds[1:]))


def _serialized(ids: np.ndarray) -> bytes:
    return ids.astype("<u4").tobytes()


def _block(number: int, rows: list[tuple], dictionary: str) -> pa.RecordBatch:
    shard, ids, sizes, frames = zip(*rows)
    offsets = np.concatenate(([0], np.cumsum([len(f) for f in frames])))
    lists = [pa.array([list(x)], pa.list_(pa.int64())) for x in (ids, offsets.tolist(), sizes)]
    columns = [pa.array([shard[0]], pa.int32()), pa.array([number], pa.int32()), *lists, pa.array([dictionary]), pa.array([b"".join(frames)], pa.binary())]
    return pa.RecordBatch.from_arrays(columns, ["shard", "block", "doc_ids", "offsets", "n_tokens", "dictionary", "frames"])

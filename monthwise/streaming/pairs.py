"""Streaming victim counts per month and descent from two streams in any order.

A victim row may arrive before or after its crime. Spark's stream-stream join can
only feed an aggregate under a watermark, which would drop late rows, so the join is
done incrementally in ``foreachBatch``:

* each micro-batch's rows are reduced to one row per (side, key, month or descent)
  with a count, and written to the ``seen`` table under the batch's id and side, sorted by
  key. A task writes one file per side, however widely the ids are spread;
* the pairs the batch adds are (new crimes x all victims so far) plus (earlier crimes
  x new victims), counted by multiplying the two sides' counts. Both joins only need the
  ids present in the batch, so the history is read through the id spans that the batch
  touches: Parquet skips the parts of the sorted files outside of them. Ids are assigned
  in reporting order, so a batch touches few spans;
* counting per (key, attribute) before joining keeps a key repeated many times on both
  sides linear: its pairs are one product of two counts, never all row pairs;
* those added pair counts go to a ``ledger`` table under the batch's id, and the result
  is the ledger summed per (month, descent), published as a new version per batch.

Every attempt of a batch writes into partitions of its own (append only) and counts once
it has written a commit marker; readers take one committed attempt per batch. Replaying
a batch after a failure therefore neither deletes anything nor counts a row twice.
"""

from __future__ import annotations

import os
import uuid
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from monthwise.functions import month_start
from monthwise.operators.parts import group_in_parts, parts_for
from monthwise.sources.snapshots import read_latest, write_version


def tag_sides(crime: DataFrame, victim: DataFrame) -> DataFrame:
    """One stream of both tables: side 'c' rows carry a month, side 'v' a descent."""
    crimes = crime.filter(F.col("date_").isNotNull()).select(
        F.lit("c").alias("side"), F.col("crime_id").alias("key"),
        month_start("date_").alias("month_start"), F.lit(None).cast("string").alias("descent"),
    )
    victims = victim.select(
        F.lit("v").alias("side"), F.col("victim_of").alias("key"),
        F.lit(None).cast("date").alias("month_start"), F.col("descent"),
    )
    return crimes.unionByName(victims)


def _pairs(crimes: DataFrame, victims: DataFrame, parts: int) -> DataFrame:
    c = crimes.select("key", "month_start", F.col("n").alias("n_c"))
    v = victims.select("key", "descent", F.col("n").alias("n_v"))
    if parts > 1:
        c, v = c.repartition(parts, "key"), v.repartition(parts, "key")
    return c.join(v, ["key"], "inner").select(
        "month_start", "descent", (F.col("n_c") * F.col("n_v")).alias("victims")
    )


# A batch looks up the history in id spans at least this wide, and in about this many at most.
KEY_RANGE_WIDTH = 1 << 20
MOST_SPANS = 64

SEEN_COLUMNS = "key long, month_start date, descent string, n long, side string"
LEDGER_SCHEMA = "month_start date, descent string, victims long, batch_id long, attempt string"


def _touched(new: DataFrame, width: int) -> Column:
    """Whether a key lies in one of the id spans that hold the keys of ``new``."""
    low, high = new.agg(F.min("key"), F.max("key")).first()
    if low is None:
        return F.lit(False)
    width = max(width, (high - low) // MOST_SPANS + 1)
    spans = new.groupBy(F.expr(f"key div {width}L")).agg(F.min("key").alias("low"), F.max("key").alias("high")).collect()
    return reduce(or_, [F.col("key").between(s.low, s.high) for s in spans])


def committed_attempts(spark: SparkSession, commits_path: str, upto: int) -> DataFrame:
    """One (batch_id, attempt) per committed batch up to ``upto``: the attempt whose rows
    count. A batch run twice (after a failure) may have two committed attempts with the
    same rows; the larger attempt name is taken."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(commits_path)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return spark.createDataFrame([], "batch_id long, attempt string")
    commits = spark.read.schema("batch_id long, attempt string").parquet(commits_path)
    return (
        commits.filter(F.col("batch_id") <= upto)
        .groupBy("batch_id")
        .agg(F.max("attempt").alias("attempt"))
    )


def _batch_writer(folder: str, key_range_width: int = KEY_RANGE_WIDTH):
    seen_path = os.path.join(folder, "seen")
    ledger_path = os.path.join(folder, "ledger")
    commits_path = os.path.join(folder, "commits")
    results_path = os.path.join(folder, "results")

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Every attempt writes into partitions of its own and appends; nothing is replaced.
        attempt = "a" + uuid.uuid4().hex[:12]
        reduced = group_in_parts(
            batch.filter(F.col("key").isNotNull()), "key",
            lambda rows: rows.groupBy("side", "key", "month_start", "descent").agg(F.count(F.lit(1)).alias("n")),
        )
        written = f"{seen_path}/batch_id={batch_id}/attempt={attempt}"
        reduced.sortWithinPartitions("side", "key").write.partitionBy("side").parquet(written)
        new = spark.read.schema(SEEN_COLUMNS).parquet(written)
        earlier = committed_attempts(spark, commits_path, batch_id - 1)
        history = new.limit(0)
        if not earlier.isEmpty():
            seen = spark.read.schema(f"{SEEN_COLUMNS}, batch_id long, attempt string").parquet(seen_path)
            history = seen.filter(_touched(new, key_range_width)).join(earlier, ["batch_id", "attempt"], "left_semi").select(new.columns)
        victims = history.filter(F.col("side") == "v").unionByName(new.filter(F.col("side") == "v"))
        # A small batch is left to Spark, which can send it to where the history is read.
        parts = parts_for(new.count())
        if parts > 1:
            parts = parts_for(new.count() + history.count())
        added = _pairs(new.filter(F.col("side") == "c"), victims, parts).unionByName(
            _pairs(history.filter(F.col("side") == "c"), new.filter(F.col("side") == "v"), parts)
        )
        delta = added.groupBy("month_start", "descent").agg(F.sum("victims").alias("victims"))
        (delta.withColumn("batch_id", F.lit(batch_id).cast("long")).withColumn("attempt", F.lit(attempt))
         .write.mode("append").partitionBy("batch_id", "attempt").parquet(ledger_path))
        # The batch counts once its commit marker exists.
        spark.createDataFrame([(batch_id, attempt)], "batch_id long, attempt string").write.parquet(
            os.path.join(commits_path, f"c={batch_id:010d}.{attempt}")
        )
        committed = committed_attempts(spark, commits_path, batch_id)
        ledger = spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path).join(committed, ["batch_id", "attempt"], "left_semi")
        write_version(current_result(ledger), results_path, batch_id)

    return process


def current_result(ledger: DataFrame) -> DataFrame:
    """Victims per (month, descent) from the ledger of per-batch additions."""
    return ledger.groupBy("month_start", "descent").agg(F.sum("victims").cast("long").alias("victims")).filter(
        F.col("victims") > 0
    )


def start_victim_descent_counts(
    crime: DataFrame,
    victim: DataFrame,
    folder: str,
    available_now: bool = True,
    key_range_width: int = KEY_RANGE_WIDTH,
) -> StreamingQuery:
    """Start the job; its tables live under ``folder`` (``results`` holds the answer)."""
    writer = (
        tag_sides(crime, victim).writeStream
        .option("checkpointLocation", os.path.join(folder, "checkpoint"))
        .foreachBatch(_batch_writer(folder, key_range_width))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_result(spark: SparkSession, folder: str) -> DataFrame:
    """The latest published result of a job started with ``folder``."""
    _, table = read_latest(spark, os.path.join(folder, "results"))
    if table is None:
        raise FileNotFoundError(f"no result published under {folder} yet")
    return table

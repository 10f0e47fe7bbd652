"""The current state of a table whose records are corrected over time.

Records lie in a fixed number of buckets by a hash of their key. A batch of corrections rewrites only the buckets
that it touches, into a new folder; a manifest names the folder of every bucket. Readers see the
state before a batch or after it, and a failed batch changes nothing.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from monthwise.operators.parts import group_in_parts
from monthwise.sources.manifests import publish_manifest, read_manifest

# Buckets of a new state. Choose more for large tables: a correction rewrites a whole bucket.
BUCKETS = 64


def latest_rows(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """For each ``key``, the row that is last in ``order``, without the ``order`` columns.

    Spark sorts rows by key to find their latest, so this is done in parts of bounded size. ``max_by`` is a mergeable
    aggregate: of a key corrected millions of times, each task that reads its rows passes on one candidate.
    """
    columns = [c for c in df.columns if c not in order]
    latest = F.max_by(F.struct(*columns), F.struct(*order)).alias("_row")
    ranked = group_in_parts(df, key, lambda rows: rows.groupBy(key).agg(latest))
    return ranked.select("_row.*")


def read_state(spark: SparkSession, root: str) -> tuple[int, DataFrame | None]:
    """The version of the state under ``root`` and its table (0 and None before the first batch)."""
    version, state = read_manifest(spark, f"{root}/versions")
    return version, _read(spark, state, state["folders"]) if state else None


def apply_corrections(
    spark: SparkSession, root: str, updates: DataFrame, key: str, order: Sequence[str], batch: int | None = None, buckets: int = BUCKETS
) -> int:
    """Apply ``updates`` to the state under ``root`` and return its version.

    A record replaces the earlier one with the same ``key``; of several in ``updates`` the last in ``order`` counts.
    Rows with a NULL key are one record. ``batch`` is a running number: a batch that the state already holds is
    not applied again. :class:`monthwise.sources.manifests.StaleState` is raised if another writer was faster.
    """
    version, state = read_manifest(spark, f"{root}/versions")
    if state and batch is not None and state["batch"] is not None and batch <= state["batch"]:
        return version
    buckets = state["buckets"] if state else buckets
    bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")
    touched = {str(r[0]) for r in updates.select(bucket).distinct().collect()}
    folders = dict(state["folders"]) if state else {}
    columns = [c for c in updates.columns if c not in order]
    earlier = {b: f for b, f in folders.items() if b in touched}
    rows = updates
    if earlier:
        # Rows of the state carry no order, and NULL ranks first.
        known = _read(spark, state, earlier)
        rows = known.select(*columns, *[F.lit(None).cast(updates.schema[c].dataType).alias(c) for c in order]).unionByName(updates.select(*columns, *order))
    folder = f"{root}/data/{uuid.uuid4().hex}"
    merged = latest_rows(rows, key, order).withColumn("bucket", bucket)
    merged.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(folder)
    folders |= {b: f"{folder}/bucket={b}" for b in touched}
    schema = updates.select(*columns).schema.json()
    return publish_manifest(spark, f"{root}/versions", version, {"batch": batch, "buckets": buckets, "schema": schema, "folders": folders})


def _read(spark: SparkSession, state: dict, folders: dict[str, str]) -> DataFrame:
    schema = StructType.fromJson(json.loads(state["schema"]))
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders.values())

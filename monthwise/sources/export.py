"""Chart series: long tables folded into one ordered point list per series, and their
JSON export.

A point list holds one entry per month of a bounded range, so the arrays stay small
whatever the size of the input tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.sources.snapshots import latest_version, snapshot_path, write_next


def collect_series(
    df: DataFrame,
    series: Sequence[str],
    x: str,
    y: str,
    points: str = "points",
    y_name: str | None = None,
    order: str | None = None,
) -> DataFrame:
    """One row per series with ``points``, its (x, y) pairs sorted by ``order`` (default
    ``x``). Points whose y is NULL are kept."""
    y_name = y_name or y
    sort_key = order or x
    entries = F.struct(F.col(sort_key).alias("_k"), F.col(x).alias(x), F.col(y).alias(y_name))
    collected = df.groupBy(*series).agg(F.sort_array(F.collect_list(entries)).alias("_pts"))
    return collected.select(
        *series,
        F.transform("_pts", lambda p: F.struct(p[x].alias(x), p[y_name].alias(y_name))).alias(points),
    )


def complete_series(
    names: DataFrame, points: DataFrame, keys: Sequence[str], column: str = "points"
) -> DataFrame:
    """Every row of ``names`` with its points, an empty list where a series has none."""
    joined = names.join(points, list(keys), "left")
    element = points.schema[column].dataType
    return joined.withColumn(column, F.coalesce(F.col(column), F.array().cast(element)))


def export_series_json(series_df: DataFrame, root: str) -> str:
    """Write series as JSON lines, NULL values written as null, as the next version
    under ``root`` (see ``monthwise.sources.snapshots``); returns the folder written."""
    spark = series_df.sparkSession
    version = write_next(series_df, root, latest_version(spark, root), fmt="json", ignoreNullFields="false")
    return snapshot_path(spark, root, version)

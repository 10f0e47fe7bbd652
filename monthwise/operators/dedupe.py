"""Duplicate detection and removal over whole rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame) -> DataFrame:
    """Each distinct row once, NULL equal to NULL; partial aggregation drops repeats
    on the map side, so a row repeated millions of times costs one row per task."""
    return df.distinct()


def copies_and_versions(df: DataFrame, key: str) -> DataFrame:
    """Per key: ``copies`` (rows) and ``versions`` (distinct whole rows)."""
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return per_row.groupBy(key).agg(
        F.sum("_copies").alias("copies"), F.count(F.lit(1)).alias("versions")
    )


def repeated_row_count(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row: ``repeated``, the rows beyond the first of each set of identical rows,
    and ``rows``, all rows."""
    cols = list(columns) if columns is not None else df.columns
    per_row = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    return per_row.agg(
        F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).alias("repeated"),
        F.coalesce(F.sum("_copies"), F.lit(0)).alias("rows"),
    )

"""Sorting and top-k per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sort_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Ascending multi-key sort with NULLs last."""
    return df.orderBy(*[F.asc_nulls_last(k) for k in keys])


def sort_by_first_date(
    df: DataFrame, keys: Sequence[str], date: str, first_date: str = "_first_date"
) -> DataFrame:
    """Sort groups by the earliest ``date`` of each ``keys`` group, then by ``keys`` and
    ``date`` within it. The group minimum is a window over the group, and the helper
    column is dropped after the sort."""
    w = Window.partitionBy(*keys)
    ranked = df.withColumn(first_date, F.min(date).over(w))
    order = [F.asc_nulls_last(first_date)] + [F.asc_nulls_last(k) for k in keys] + [F.asc_nulls_last(date)]
    return ranked.orderBy(*order).drop(first_date)


def first_seen_value(df: DataFrame, column: str, order: str) -> DataFrame:
    """One row holding the ``column`` value with the smallest ``order`` (ties to the
    smaller value); no row for an empty input. Spark plans this as a per-task top-1
    followed by a final top-1, so only one row per task moves."""
    return (
        df.filter(F.col(order).isNotNull())
        .orderBy(F.asc(order), F.asc_nulls_last(column))
        .limit(1)
        .select(column)
    )


def top_n_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int, rank: str = "rank"
) -> DataFrame:
    """The first ``n`` rows of each group in ``order``, ranked 1..n without ties.

    ``order`` must be a total order within the group for the result to be stable.
    Spark plans the filter on ``row_number`` as a per-partition group limit, so each
    task keeps only ``n`` rows per group before the final window.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).filter(F.col(rank) <= n)

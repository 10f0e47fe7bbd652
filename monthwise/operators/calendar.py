"""Month grids: complete monthly series where the data has gaps.

A grid is a per-key ``explode`` of a bounded month sequence, so it is generated where
the key rows live; no key set is ever joined to all others.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _month_literal(value: dt.date | str) -> Column:
    if isinstance(value, str):
        value = dt.date.fromisoformat(value[:10])
    return F.lit(value.replace(day=1).isoformat()).cast("date")


def month_sequence(start: dt.date | str, end: dt.date | str) -> Column:
    """Array of month starts from ``start``'s month to ``end``'s month inclusive."""
    return F.sequence(_month_literal(start), _month_literal(end), F.expr("INTERVAL 1 MONTH"))


def months_between_inclusive(start: dt.date | str, end: dt.date | str) -> int:
    """Number of calendar months in the inclusive range."""
    if isinstance(start, str):
        start = dt.date.fromisoformat(start[:10])
    if isinstance(end, str):
        end = dt.date.fromisoformat(end[:10])
    return (end.year - start.year) * 12 + end.month - start.month + 1


def fill_calendar(
    counts: DataFrame,
    keys: Sequence[str],
    start: dt.date | str,
    end: dt.date | str,
    value: str,
    month: str = "month_start",
) -> DataFrame:
    """One row per key of ``counts`` and calendar month in ``[start, end]``; months
    without a count get 0.

    ``counts`` holds one row per key and month within the range. Each key's counts are
    gathered into one month-to-count map (at most one entry per month of the range) and
    the month sequence is exploded against it, so the counts are read once and no join
    is needed. NULL keys form their own series. Without keys the result is the whole
    range even when ``counts`` is empty.
    """
    keys = list(keys)
    entries = F.map_from_entries(F.collect_list(F.struct(F.col(month), F.col(value))))
    per_key = counts.groupBy(*keys).agg(entries.alias("_counts"))
    grid = per_key.select(*keys, "_counts", F.explode(month_sequence(start, end)).alias(month))
    filled = F.coalesce(F.element_at(F.col("_counts"), F.col(month)), F.lit(0).cast("long"))
    return grid.select(*keys, month, filled.alias(value))


def left_join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join on ``keys`` where a NULL key matches a NULL key (NULL is its own group).

    Spark plans null-safe equality as an ordinary hash or sort-merge equi-join.
    """
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys]
    joined = left.join(renamed, cond, "left")
    return joined.drop(*[f"_r_{k}" for k in keys])


def observed_month_grid(
    series: DataFrame, keys: Sequence[str], month: str = "month_start"
) -> DataFrame:
    """Every key of ``series`` times every month observed in any series.

    The set of observed months is computed once as a scalar subquery (one sorted array,
    bounded by the number of calendar months in the data) and exploded per key.
    """
    months = series.filter(F.col(month).isNotNull()).agg(
        F.sort_array(F.collect_set(month))
    ).scalar()
    key_rows = series.select(*keys).distinct()
    return key_rows.select(*keys, F.explode(months).alias(month))

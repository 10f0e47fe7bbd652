"""Row filters. All are plain Catalyst predicates, so they are pushed to the scan
where the column comes straight from a file."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.functions import contains_any, date_bound


def filter_contains_any(df: DataFrame, column: str, keywords: Iterable[str]) -> DataFrame:
    """Rows whose ``column`` contains any keyword (case-sensitive substring)."""
    return df.filter(contains_any(column, keywords))


def filter_date_range(
    df: DataFrame,
    column: str,
    start: dt.date | dt.datetime | str | None,
    end: dt.date | dt.datetime | str | None,
    end_exclusive: bool = False,
) -> DataFrame:
    """Rows with ``start <= column <= end`` (or ``< end``); a None bound is open.

    Bounds are literals of the column's type, so a date bound means midnight on a
    timestamp column. NULL dates never pass a bounded filter.
    """
    data_type = df.schema[column].dataType
    cond = F.col(column).isNotNull()
    if "month_start" in df.columns and column in ("date_", "case_date"):
        # Ingested tables are partitioned by month: bound the partition column too.
        if start is not None:
            cond = cond & (F.col("month_start") >= F.trunc(date_bound(start, data_type), "MM"))
        if end is not None:
            cond = cond & (F.col("month_start") <= F.trunc(date_bound(end, data_type), "MM"))
    if start is not None:
        cond = cond & (F.col(column) >= date_bound(start, data_type))
    if end is not None:
        bound = date_bound(end, data_type)
        cond = cond & ((F.col(column) < bound) if end_exclusive else (F.col(column) <= bound))
    return df.filter(cond)


def filter_numeric_ranges(
    df: DataFrame, column: str, ranges: Sequence[tuple[int | float | None, int | float | None]]
) -> DataFrame:
    """Rows whose ``column`` lies in any closed range; None marks an open end.

    NULL values are removed.
    """
    cond = None
    for lo, hi in ranges:
        part = F.col(column).isNotNull()
        if lo is not None:
            part = part & (F.col(column) >= lo)
        if hi is not None:
            part = part & (F.col(column) <= hi)
        cond = part if cond is None else cond | part
    return df.filter(cond if cond is not None else F.lit(False))


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly."""
    return df.filter(F.col(column) == F.lit(value))


def filter_one_of(df: DataFrame, column: str, values: Iterable) -> DataFrame:
    """Rows whose ``column`` equals one of ``values``."""
    return df.filter(F.col(column).isin(list(values)))


def tag_rows(df: DataFrame, name: str, value) -> DataFrame:
    """Add a constant column."""
    return df.withColumn(name, F.lit(value))

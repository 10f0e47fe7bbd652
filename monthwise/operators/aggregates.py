"""Grouped aggregates. All are algebraic, so Spark combines partial results on the map
side before the shuffle: a hot key costs one partial row per task, not a skewed task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthwise.functions import month_start, percent_of


def _named(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def count_rows(df: DataFrame, name: str = "count") -> DataFrame:
    """Ungrouped ``COUNT(*)``: one row, 0 for an empty input."""
    return df.agg(F.count(F.lit(1)).alias(name))


def count_by_month(
    df: DataFrame,
    date: str,
    keys: Sequence[Column | str] = (),
    name: str = "num_crimes",
    month: str = "month_start",
) -> DataFrame:
    """``COUNT(*)`` per keys and calendar month of ``date``.

    Rows with a NULL date form their own group with a NULL month; filter them out first
    where they are not wanted.
    """
    return df.groupBy(*_named(keys), month_start(date).alias(month)).agg(
        F.count(F.lit(1)).alias(name)
    )


def sum_by_keys(df: DataFrame, keys: Sequence[str], value: str, name: str | None = None) -> DataFrame:
    """Grouped ``SUM`` of an earlier count."""
    return df.groupBy(*keys).agg(F.sum(value).alias(name or value))


def sum_total(df: DataFrame, value: str, name: str | None = None) -> DataFrame:
    """Ungrouped ``SUM`` of ``value``: one row, 0 for an empty input."""
    return df.agg(F.coalesce(F.sum(value), F.lit(0)).alias(name or value))


def conditional_counts(
    df: DataFrame, keys: Sequence[Column | str], conditions: Mapping[str, Column]
) -> DataFrame:
    """Several ``COUNT_IF`` in one pass, one column per named condition."""
    return df.groupBy(*_named(keys)).agg(
        *[F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in conditions.items()]
    )


def category_share(
    df: DataFrame,
    keys: Sequence[Column | str],
    column: str,
    categories: Sequence[tuple[str, str]],
    total: str | None = None,
) -> DataFrame:
    """Each category's percentage of all rows of the group, unrounded.

    ``categories`` pairs a stored value with its output column. The denominator counts
    every row, NULL and unlisted values included.
    """
    n = F.count(F.lit(1))
    aggs = [percent_of(F.count_if(F.col(column) == code), n).alias(name) for code, name in categories]
    if total:
        aggs = [n.alias(total)] + aggs
    return df.groupBy(*_named(keys)).agg(*aggs)


def weighted_category_share(
    df: DataFrame,
    keys: Sequence[Column | str],
    column: str,
    categories: Sequence[tuple[str, str]],
    weight: str,
    total: str | None = None,
) -> DataFrame:
    """:func:`category_share` over pre-counted rows: each row stands for ``weight`` rows."""
    n = F.sum(weight)
    aggs = [
        percent_of(F.sum(F.when(F.col(column) == code, F.col(weight)).otherwise(0)), n).alias(name)
        for code, name in categories
    ]
    if total:
        aggs = [n.alias(total)] + aggs
    return df.groupBy(*_named(keys)).agg(*aggs)


def first_date(df: DataFrame, keys: Sequence[str], date: str, name: str = "first_date") -> DataFrame:
    """Earliest ``date`` per group."""
    return df.groupBy(*keys).agg(F.min(date).alias(name))


def distinct_first_seen(
    df: DataFrame, column: str, order: str, name: str = "first_seen", position: str = "position"
) -> DataFrame:
    """Distinct values of ``column`` with their earliest ``order`` and 1-based position.

    Ties on the earliest value go to the smaller value in binary order, NULL last. The
    ranking window runs over one row per distinct value, not over raw rows.
    """
    firsts = df.groupBy(column).agg(F.min(order).alias(name))
    w = Window.orderBy(F.asc_nulls_last(name), F.asc_nulls_last(column))
    return firsts.withColumn(position, F.row_number().over(w))

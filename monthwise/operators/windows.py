"""Window measures over monthly series.

All of them run on aggregated series (one row per key and month), never on raw events,
so a window partition holds at most one row per month of a key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthwise.functions import percent_change


def _order(order: str, nulls_last: bool) -> Column:
    return F.asc_nulls_last(order) if nulls_last else F.asc_nulls_first(order)


def _window(keys: Sequence[str], order: str, nulls_last: bool = True):
    w = Window.partitionBy(*keys) if keys else Window
    return w.orderBy(_order(order, nulls_last))


def lag_delta(
    df: DataFrame, keys: Sequence[str], order: str, value: str, name: str = "change"
) -> DataFrame:
    """``value`` minus the previous observed row's ``value`` within each key; NULL first."""
    prev = F.lag(value).over(_window(keys, order))
    return df.withColumn(name, F.col(value) - prev)


def lag_pct_change(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value: str,
    name: str = "percent_change",
    scale: int = 3,
) -> DataFrame:
    """Percent change from the previous observed row, rounded half away from zero.

    The first row of each key is NULL. A NULL ``order`` sorts last.
    """
    prev = F.lag(value).over(_window(keys, order))
    return df.withColumn(name, percent_change(F.col(value), prev, scale))


def delta_zero_first(
    df: DataFrame, order: str, values: Sequence[tuple[str, str]], keys: Sequence[str] = ()
) -> DataFrame:
    """Difference from the previous row for each ``(value, name)``; 0 on the first row."""
    w = _window(keys, order)
    for value, name in values:
        df = df.withColumn(name, F.coalesce(F.col(value) - F.lag(value).over(w), F.lit(0).cast("long")))
    return df


def forward_fill(
    df: DataFrame, keys: Sequence[str], order: str, value: str, name: str | None = None
) -> DataFrame:
    """Carry the last non-NULL ``value`` forward within each key, without limit."""
    w = _window(keys, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(name or value, F.last(value, ignorenulls=True).over(w))


def running_total(
    df: DataFrame, keys: Sequence[str], order: str, value: str, name: str
) -> DataFrame:
    """Cumulative sum of ``value`` within each key in ``order``."""
    w = _window(keys, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(name, F.sum(value).over(w))


def moving_average(
    df: DataFrame, keys: Sequence[str], order: str, value: str, name: str, rows: int
) -> DataFrame:
    """Mean of ``value`` over this row and up to ``rows - 1`` preceding rows."""
    w = _window(keys, order).rowsBetween(-(rows - 1), Window.currentRow)
    return df.withColumn(name, F.avg(value).over(w))

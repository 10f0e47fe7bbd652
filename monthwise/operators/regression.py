"""Least squares on monthly series, with a level for each month of the year and a straight trend.

The levels are taken out first by subtracting each calendar month's own mean; what remains is a regression
through the origin, whose sums Spark gathers per series. This gives the same coefficients and errors as one
fit with all terms, without a matrix.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Coefficients of the season (twelve levels) and the trend.
SEASON_AND_TREND = 13


def month_number(month: Column | str, first: dt.date) -> Column:
    """Months from ``first``'s month to ``month``."""
    month = F.col(month) if isinstance(month, str) else month
    return (F.year(month) - first.year) * 12 + F.month(month) - first.month


def without_season(series: DataFrame, keys: Sequence[str], columns: Sequence[str], month: str = "month_start") -> DataFrame:
    """``series`` with ``<column>_0``: each column less its mean over the same calendar month of the series."""
    alike = Window.partitionBy(*keys, F.month(month))
    return series.withColumns({f"{c}_0": F.col(c) - F.avg(c).over(alike) for c in columns})


def effect_beside_season(series: DataFrame, keys: Sequence[str], value: str, cause: str, time: str = "t") -> DataFrame:
    """``effect`` and ``std_error`` of ``cause`` on ``value`` per series, season and trend set aside.

    ``series`` has one row per month. Both are NULL where season and trend alone describe ``cause`` exactly.
    """
    rows = without_season(series, keys, [value, cause, time])
    y, x, t = (F.col(f"{c}_0") for c in (value, cause, time))
    sums = {"n": F.count(F.lit(1)), "tt": F.sum(t * t), "tx": F.sum(t * x), "ty": F.sum(t * y), "xx": F.sum(x * x), "xy": F.sum(x * y), "yy": F.sum(y * y)}
    fit = rows.groupBy(*keys).agg(*[s.alias(f"_{name}") for name, s in sums.items()])
    own = F.expr("_xx - _tx * _tx / _tt")  # what neither season nor trend explains of the cause
    effect = F.expr("_xy - _tx * _ty / _tt") / F.col("_own")
    left = F.greatest(F.expr("_yy - _ty * _ty / _tt") - F.col("effect") ** 2 * F.col("_own"), F.lit(0.0))
    error = F.sqrt(left / (F.col("_n") - SEASON_AND_TREND - 1) / F.col("_own"))
    fit = fit.withColumn("_own", F.when(own > 1e-10 * F.col("_xx"), own)).withColumn("effect", effect)
    return fit.withColumn("std_error", error).select(*keys, "effect", "std_error")


def seasonal_outlook(series: DataFrame, keys: Sequence[str], value: str, fitted: int, time: str = "t", month: str = "month_start") -> DataFrame:
    """``series`` with ``expected`` and ``std_error``: season and trend of its first ``fitted`` months carried on.

    ``series`` has one row per month with ``time`` from 0. ``std_error`` is that of predicting one new month.
    """
    alike, all_months = Window.partitionBy(*keys, F.month(month)), Window.partitionBy(*keys)
    known = F.col(time) < fitted
    y, t = F.when(known, F.col(value)), F.when(known, F.col(time))
    rows = series.withColumns({"_y": F.avg(y).over(alike), "_t": F.avg(t).over(alike), "_n": F.count(t).over(alike)})
    from_y, from_t = F.col(value) - F.col("_y"), F.col(time) - F.col("_t")
    rows = rows.withColumn("_tt", F.sum(F.when(known, from_t * from_t)).over(all_months))
    rows = rows.withColumn("_slope", F.sum(F.when(known, from_t * from_y)).over(all_months) / F.col("_tt"))
    expected = F.col("_y") + F.col("_slope") * from_t
    rows = rows.withColumn("expected", expected)
    variance = F.sum(F.when(known, (F.col(value) - F.col("expected")) ** 2)).over(all_months) / (fitted - SEASON_AND_TREND)
    error = F.sqrt(variance * (1 + 1 / F.col("_n") + from_t * from_t / F.col("_tt")))
    return rows.withColumn("std_error", error).drop("_y", "_t", "_n", "_tt", "_slope")

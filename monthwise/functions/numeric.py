"""Arithmetic used by the trend measures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(value: Column | str, scale: int = 3) -> Column:
    """Round to ``scale`` decimals, ties away from zero (not banker's rounding)."""
    return F.round(_col(value), scale)


def percent_of(part: Column | str, whole: Column | str) -> Column:
    """``100 * part / whole`` as a double; NULL when ``whole`` is 0 or NULL.

    The multiplication comes first so the only inexact step is the division.
    """
    return F.try_divide(F.lit(100.0) * _col(part), _col(whole))


def percent_change(current: Column | str, previous: Column | str, scale: int | None = 3) -> Column:
    """Percent change from ``previous`` to ``current``; NULL without a previous value."""
    change = F.try_divide(F.lit(100.0) * (_col(current) - _col(previous)), _col(previous))
    return change if scale is None else round_half_up(change, scale)


def null_default(value: Column | str, default) -> Column:
    """``value`` with NULL replaced by ``default``."""
    return F.coalesce(_col(value), F.lit(default))


def bucket_by_ranges(
    value: Column | str,
    bands: Sequence[tuple[str, int | None, int | None]],
    default: str | None = None,
) -> Column:
    """Label of the first closed range ``[lo, hi]`` holding ``value``.

    ``lo`` or ``hi`` may be None for an open end. Values in no band get ``default``.
    """
    value = _col(value)
    expr = None
    for label, lo, hi in bands:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (value >= lo)
        if hi is not None:
            cond = cond & (value <= hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    if expr is None:
        return F.lit(default).cast("string")
    return expr.otherwise(F.lit(default).cast("string"))

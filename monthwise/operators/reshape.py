"""Long-to-wide and wide-to-long reshaping with fixed value lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pivot_wide(
    df: DataFrame, index: Sequence[str], column: str, value: str, values: Sequence
) -> DataFrame:
    """Long to wide over unique (index, column) pairs; absent cells are NULL.

    The value list is required: it fixes the output schema and avoids the extra job a
    pivot without values runs to discover them.
    """
    return df.groupBy(*index).pivot(column, list(values)).agg(F.first(value))


def pivot_mean_filled(
    df: DataFrame,
    index: Sequence[str],
    column: str,
    value: str,
    values: Sequence[tuple[str, str]],
    fill: float = 0.0,
) -> DataFrame:
    """Pivot with the mean of ``value`` per cell, NULL values dropped first, then filled.

    ``values`` pairs each pivot value with its output column name. Index values whose
    rows all have NULL ``value`` disappear; every listed column is present.
    """
    kept = df.filter(F.col(value).isNotNull())
    wide = kept.groupBy(*index).pivot(column, [v for v, _ in values]).agg(F.avg(value))
    out = wide.select(
        *index,
        *[F.coalesce(F.col(f"`{v}`").cast("double"), F.lit(fill)).alias(name) for v, name in values],
    )
    return out


def melt(
    df: DataFrame,
    ids: Sequence[str],
    value_columns: Sequence[str] | None,
    name: str,
    value: str,
) -> DataFrame:
    """Wide to long over ``value_columns`` (default: all non-id columns), NULLs kept."""
    cols = list(value_columns) if value_columns is not None else [c for c in df.columns if c not in ids]
    return df.unpivot(list(ids), cols, name, value)

"""Grouping large tables by a key with many values, in parts of bounded size.

Grouped as usual, nearly every row of such a table is a group of its own, first in the task that reads it and
again after the shuffle, so a task needs more memory the larger the table is.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows that one task groups or joins, about: the lower number up to EASY_PARTS parts, the upper one beyond. Spark
# writes rows for up to so many parts straight to disk; for more parts, a task first gathers its rows in memory.
PART_ROWS, MOST_ROWS = 250_000, 5_000_000
EASY_PARTS = 200
# Keys are counted in this many cells by their hash, to find those with very many rows.
CELLS = 4096


def parts_for(rows: int) -> int:
    """How many parts ``rows`` rows make."""
    return max(1, min(EASY_PARTS, -(-rows // PART_ROWS)), -(-rows // MOST_ROWS))


def group_in_parts(df: DataFrame, key: str, group: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``group(df)``, where ``group`` groups rows by columns that include ``key``.

    Rows are dealt by ``key`` before they are grouped, in as many parts as the table needs. A cell of keys that
    holds far more rows than others has a key with very many rows; it is grouped where its rows are read first,
    so that such a key doesn't end in one task row by row.
    """
    cell = F.pmod(F.xxhash64(key), F.lit(CELLS))
    sizes = {r.cell: r["count"] for r in df.groupBy(cell.alias("cell")).count().collect()}
    total = sum(sizes.values())
    crowded = [c for c, n in sizes.items() if n > max(PART_ROWS, 4 * total // CELLS)]
    if not crowded:
        return group(df.repartition(parts_for(total), key))
    others = total - sum(sizes[c] for c in crowded)
    return group(df.filter(~cell.isin(crowded)).repartition(parts_for(others), key)).unionByName(group(df.filter(cell.isin(crowded))))

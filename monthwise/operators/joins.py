"""Joins between event tables and person tables.

Incident and person tables both grow with the data, and a single key may hold a large
share of the rows (a placeholder id, a mass event). Joining such a key's raw rows would
emit the product of both sides. The pair counter below therefore reduces both sides to a
count per key and attribute set before joining, so a hot key yields no more rows than it
has pairs of attribute sets, and the final aggregates combine partial counts before their shuffle.
Counting pairs this way is exact: the pairs of a key are the product of the two sides'
counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def join_crime_victims(crime: DataFrame, victim: DataFrame) -> DataFrame:
    """Inner equi-join, one row per matched (crime row, victim row) pair."""
    return crime.join(victim, crime["crime_id"] == victim["victim_of"], "inner")


def join_case_patients(covid_19: DataFrame, patient: DataFrame) -> DataFrame:
    """Inner equi-join, one row per matched (case row, patient row) pair."""
    return covid_19.join(patient, covid_19["case_id"] == patient["infected_case"], "inner")


def _named(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def count_pairs(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    left_attrs: Sequence[Column | str],
    right_attrs: Sequence[Column | str],
    weight: str = "pairs",
    left_aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Pairs of an inner equi-join, counted per attribute combination.

    Returns rows of (left attributes, right attributes, ``weight``) where ``weight`` is
    the number of raw row pairs the row stands for. Callers group the result by any
    subset of the attributes and ``sum(weight)``; the totals equal counting rows of the
    raw join, repeats on either side multiplying. Attribute expressions must carry names
    (``alias``) that differ between the two sides.

    Both sides are first counted per (key, attributes), so a key yields one row per pair of
    attribute combinations at most, however many raw rows it has. ``left_aggregates`` are
    extra named aggregates of the left rows of each (key, attributes) group, carried
    through the join (for example the earliest date).
    """
    lk, rk = "_pair_key_l", "_pair_key_r"
    left_agg = (
        left.groupBy(F.col(left_key).alias(lk), *_named(left_attrs))
        .agg(F.count(F.lit(1)).alias("_w_l"), *left_aggregates)
    )
    right_agg = right.groupBy(F.col(right_key).alias(rk), *_named(right_attrs)).agg(F.count(F.lit(1)).alias("_w_r"))
    joined = left_agg.join(right_agg, F.col(lk) == F.col(rk), "inner")
    out_cols = [c for c in joined.columns if c not in (lk, rk, "_w_l", "_w_r")]
    return joined.select(*out_cols, (F.col("_w_l") * F.col("_w_r")).alias(weight))


def join_previous_month(
    monthly: DataFrame, keys: Sequence[str], value: str, year: str = "year", month: str = "month"
) -> DataFrame:
    """Pair each group with the same keys' group of the previous month of the same year.

    ``monthly`` has one row per (keys, year, month). The result keeps groups that have
    such a predecessor, with ``prev_<value>`` beside ``value``. January never pairs,
    nor a month after an empty month; NULL keys never match.

    This is the equi-join ``curr.month = prev.month + 1`` on the keys and year, computed
    as a lag over each (keys, year) series instead of a self-join: the predecessor of a
    month is the previous row exactly when that row's month is one less. The aggregate is
    then read once, and each window partition holds at most twelve rows.
    """
    w = Window.partitionBy(*keys, year).orderBy(month)
    prev_month = F.lag(month).over(w)
    prev_value = F.lag(value).over(w)
    with_prev = monthly.select(
        *monthly.columns, prev_month.alias("_prev_month"), prev_value.alias(f"prev_{value}")
    )
    not_null = [F.col(k).isNotNull() for k in keys] + [F.col(year).isNotNull()]
    cond = F.col("_prev_month") == F.col(month) - 1
    for c in not_null:
        cond = cond & c
    return with_prev.filter(cond).drop("_prev_month")


def left_join_monthly(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left join of two monthly aggregates on their month keys.

    Both sides are aggregated to at most one row per month, so neither grows with the
    raw data and Spark's size-based broadcast choice applies unforced.
    """
    return left.join(right, list(on), "left")

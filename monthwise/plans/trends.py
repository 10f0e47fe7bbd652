"""Offence trends: monthly counts and percent changes per description."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthwise.functions import contains_any, month_label, month_start, parse_month_label
from monthwise.functions.text import tidy_description
from monthwise.operators.aggregates import count_by_month
from monthwise.operators.calendar import observed_month_grid
from monthwise.operators.filters import filter_contains_any
from monthwise.operators.windows import forward_fill, lag_pct_change
from monthwise.session import materialize
from monthwise.vocabulary import TREND_KEYWORDS

DESCRIPTION = "crime_code_description"


def monthly_crime_counts(crime: DataFrame) -> DataFrame:
    """Crimes per description and calendar month, rows with a NULL date left out."""
    dated = crime.filter(F.col("date_").isNotNull())
    return count_by_month(dated, "date_", [DESCRIPTION]).select(DESCRIPTION, "month_start", "num_crimes")


def crime_pct_change(crime: DataFrame, keywords: Sequence[str] = TREND_KEYWORDS) -> DataFrame:
    """Monthly count and percent change from the previous observed month for every
    description containing one of ``keywords`` (case-sensitive).

    Each full description is its own series; NULL dates form a last row per series with
    a NULL month. The first row of a series has a NULL change.
    """
    rows = filter_contains_any(crime, DESCRIPTION, keywords)
    monthly = count_by_month(rows, "date_", [DESCRIPTION])
    changes = lag_pct_change(monthly, [DESCRIPTION], "month_start", "num_crimes")
    return changes.select(
        DESCRIPTION,
        "month_start",
        month_label("month_start").alias("month_label"),
        "num_crimes",
        "percent_change",
    )


def fill_percent_changes(changes: DataFrame) -> DataFrame:
    """Percent changes on the grid of observed months times descriptions, each cell
    holding the last non-NULL change at or before its month."""
    # The series (one row per description and month) feeds the month set, the description
    # list and the join below; it is written once so the input is scanned once.
    series = materialize(
        changes.filter(F.col("month_start").isNotNull()).select(DESCRIPTION, "month_start", "percent_change")
    )
    grid = observed_month_grid(series, [DESCRIPTION])
    cells = grid.join(series, [DESCRIPTION, "month_start"], "left")
    filled = forward_fill(cells, [DESCRIPTION], "month_start", "percent_change")
    return filled.select("month_start", DESCRIPTION, "percent_change")


def crime_pct_change_filled(crime: DataFrame, keywords: Sequence[str] = TREND_KEYWORDS) -> DataFrame:
    """:func:`crime_pct_change` on the full grid, carried forward over gaps."""
    return fill_percent_changes(crime_pct_change(crime, keywords))


def normalized_crime_pct_change(crime: DataFrame, keywords: Sequence[str] = TREND_KEYWORDS) -> DataFrame:
    """:func:`crime_pct_change` over tidied descriptions (NFKC, trimmed, single-spaced,
    upper case), so spelling variants of one offence form one series.

    Counting happens on raw descriptions first; the tidying then runs once per
    (description, month) group, never per row, and the groups are re-added per tidied
    form.
    """
    raw = count_by_month(crime, "date_", [DESCRIPTION])
    tidied = raw.withColumn("description", tidy_description(DESCRIPTION))
    kept = tidied.filter(contains_any("description", keywords))
    monthly = kept.groupBy("description", "month_start").agg(F.sum("num_crimes").alias("num_crimes"))
    changes = lag_pct_change(monthly, ["description"], "month_start", "num_crimes")
    return changes.select("description", "month_start", "num_crimes", "percent_change")


def description_variants(crime: DataFrame) -> DataFrame:
    """Every stored spelling of a description with its tidied form and row count.

    ``variants`` is the number of distinct spellings sharing the tidied form.
    """
    per_raw = (
        crime.filter(F.col(DESCRIPTION).isNotNull())
        .groupBy(F.col(DESCRIPTION).alias("raw_description"))
        .agg(F.count(F.lit(1)).alias("num_rows"))
    )
    with_form = per_raw.withColumn("normal_form", tidy_description("raw_description"))
    w = Window.partitionBy("normal_form")
    return with_form.select(
        "raw_description",
        "normal_form",
        "num_rows",
        (F.col("raw_description") == F.col("normal_form")).alias("is_canonical"),
        F.count(F.lit(1)).over(w).alias("variants"),
    )


def parse_month_labels(labels: DataFrame, column: str = "month_label") -> DataFrame:
    """Distinct month labels (``JAN-20``) with the month they name; two-digit years
    69-99 read as 19xx and 00-68 as 20xx."""
    distinct = labels.select(F.col(column).alias("month_label")).filter(F.col("month_label").isNotNull()).distinct()
    return distinct.select("month_label", parse_month_label("month_label").alias("month_start"))


def month_labels_of(df: DataFrame, date: str) -> DataFrame:
    """The month label of every non-NULL value of ``date``."""
    return df.filter(F.col(date).isNotNull()).select(month_label(month_start(date)).alias("month_label"))

"""Month keys, labels and typed date bounds.

Event dates may be stored as DATE or as a zone-less TIMESTAMP_NTZ that can carry a time
of day. Bounds are built as literals of the column's own type, so a bound such as
2023-01-31 means midnight for timestamps (later times that day are out) and the whole
day for dates, and the comparison reaches the Parquet reader as a pushed filter.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MONTH_ABBREVIATIONS = "JANFEBMARAPRMAYJUNJULAUGSEPOCTNOVDEC"


def month_start(date: Column | str) -> Column:
    """First day of the calendar month of a date or timestamp, as a DATE."""
    return F.trunc(F.col(date) if isinstance(date, str) else date, "MM")


def month_label(month: Column | str) -> Column:
    """Upper-case English month abbreviation, hyphen, two-digit year: ``JAN-20``."""
    month = F.col(month) if isinstance(month, str) else month
    return F.upper(F.date_format(month, "MMM-yy"))


def parse_month_label(label: Column | str, pivot_year: int = 69) -> Column:
    """Inverse of :func:`month_label`: ``JAN-20`` becomes 2020-01-01.

    Two-digit years from ``pivot_year`` to 99 are read as 19xx, the others as 20xx.
    Text that is not a month label gives NULL.
    """
    label = F.col(label) if isinstance(label, str) else label
    text = F.upper(F.trim(label))
    position = F.instr(F.lit(_MONTH_ABBREVIATIONS), F.substring(text, 1, 3))
    month = F.when(
        (F.length(text) == 6)
        & (F.substring(text, 4, 1) == "-")
        & (position > 0)
        & (position % 3 == 1),
        ((position + 2) / 3).cast("int"),
    )
    two_digits = F.when(
        F.substring(text, 5, 2).rlike("^[0-9]{2}$"), F.substring(text, 5, 2).cast("int")
    )
    year = F.when(two_digits >= pivot_year, two_digits + 1900).otherwise(two_digits + 2000)
    return F.when(month.isNotNull() & two_digits.isNotNull(), F.make_date(year, month, F.lit(1)))


# Text date styles and their Spark patterns.
DATE_STYLES = {"YYYY-MM-DD": "yyyy-MM-dd", "DD-MON-YY": "dd-MMM-yy"}


def parse_date(text: Column | str, style: str = "YYYY-MM-DD") -> Column:
    """Parse date text in one of :data:`DATE_STYLES`; text that does not parse is NULL.

    Month names are read without regard to case (``01-JAN-20``); two-digit years are
    20xx.
    """
    text = F.col(text) if isinstance(text, str) else text
    return F.try_to_date(text, DATE_STYLES[style])


def year_month(date: Column | str) -> tuple[Column, Column]:
    """Calendar year and month number of a date or timestamp."""
    date = F.col(date) if isinstance(date, str) else date
    return F.year(date), F.month(date)


def month_from_parts(year: Column | str, month: Column | str) -> Column:
    """First day of the month given its year and month number."""
    year = F.col(year) if isinstance(year, str) else year
    month = F.col(month) if isinstance(month, str) else month
    return F.make_date(year, month, F.lit(1))


def date_bound(value: dt.date | dt.datetime | str, data_type: T.DataType) -> Column:
    """Literal of ``data_type`` for a date bound; a bare date means midnight."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if isinstance(value, dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S")
    else:
        text = value.strftime("%Y-%m-%d") + " 00:00:00"
    if isinstance(data_type, T.DateType):
        return F.lit(text[:10]).cast("date")
    if isinstance(data_type, T.TimestampType):
        return F.lit(text).cast("timestamp")
    return F.lit(text).cast("timestamp_ntz")

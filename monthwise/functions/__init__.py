"""Column expressions. Every function returns a ``pyspark.sql.Column`` built from
Spark built-ins, so they stay inside whole-stage code generation."""

from monthwise.functions.dates import (
    date_bound,
    month_from_parts,
    month_label,
    month_start,
    parse_date,
    parse_month_label,
    year_month,
)
from monthwise.functions.numeric import (
    bucket_by_ranges,
    null_default,
    percent_change,
    percent_of,
    round_half_up,
)
from monthwise.functions.text import (
    classify_first_match,
    contains_any,
    flag_membership,
    relabel,
    tidy_description,
)

__all__ = [
    "bucket_by_ranges",
    "classify_first_match",
    "contains_any",
    "date_bound",
    "flag_membership",
    "month_from_parts",
    "month_label",
    "month_start",
    "null_default",
    "parse_date",
    "parse_month_label",
    "percent_change",
    "percent_of",
    "relabel",
    "round_half_up",
    "tidy_description",
    "year_month",
]

"""String predicates, labels and tidying."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from itertools import chain

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

# Java regex for one Unicode white-space character (the no-break space included).
UNICODE_SPACE = r"(?U)\s"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def contains_any(text: Column | str, words: Iterable[str]) -> Column:
    """True when ``text`` contains any of ``words`` as a case-sensitive substring.

    NULL text gives NULL, which a filter treats as false.
    """
    text = _col(text)
    expr = None
    for word in words:
        cond = text.contains(word)
        expr = cond if expr is None else expr | cond
    return F.lit(False) if expr is None else expr


def classify_first_match(text: Column | str, rules: Sequence[tuple[str, str]]) -> Column:
    """Label of the first ``(word, label)`` rule whose word occurs in ``text``; else NULL."""
    text = _col(text)
    expr = None
    for word, label in rules:
        cond = text.contains(word)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return F.lit(None).cast("string") if expr is None else expr


def flag_membership(value: Column | str, values: Iterable[str]) -> Column:
    """Three-valued ``value IN (values)``: NULL for a NULL value."""
    return _col(value).isin(list(values))


def relabel(value: Column | str, mapping: Mapping[str, str]) -> Column:
    """Map ``value`` through a literal lookup; unknown values give NULL."""
    lookup = F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])
    return F.try_element_at(lookup, _col(value))


def tidy_whitespace_upper(text: Column | str) -> Column:
    """Trim Unicode white space, collapse inner runs to one space and upper-case."""
    text = _col(text)
    collapsed = F.regexp_replace(text, UNICODE_SPACE + "+", " ")
    trimmed = F.regexp_replace(collapsed, r"^ | $", "")
    return F.upper(trimmed)


def _nfkc_udf():
    # A nested function travels to the Python workers by value, so they need no copy of
    # this package. It is declared non-deterministic only so that Catalyst never copies a
    # predicate on its result through a join onto raw rows (constraint inference would
    # otherwise run it once per row).
    def nfkc(text: pd.Series) -> pd.Series:
        return text.str.normalize("NFKC")

    return pandas_udf(nfkc, T.StringType()).asNondeterministic()


_nfkc = _nfkc_udf()


def tidy_description(text: Column | str) -> Column:
    """Normal form of a description: Unicode NFKC, trimmed, white-space runs made one
    space, upper case. NULL stays NULL.

    Spark has no Unicode normalisation built-in, so NFKC runs as an Arrow-batched pandas
    UDF. Callers apply it to distinct descriptions after aggregation, never to raw rows.
    """
    return tidy_whitespace_upper(_nfkc(_col(text)))

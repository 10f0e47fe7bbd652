"""Algebraic properties of the operators and analyses.

Rows built in this module are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from monthwise.operators.reshape import melt, pivot_wide
from monthwise.operators.windows import forward_fill, lag_delta
from monthwise.plans import areas, demographics, trends
from monthwise.sources.tables import load_tables, scan_table
from tests.conftest import rows


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from("ab"), st.integers(0, 30), st.integers(-50, 50)), min_size=1, max_size=25,
                unique_by=lambda t: (t[0], t[1])))
def test_deltas_sum_to_last_minus_first(spark, data):
    df = spark.createDataFrame(data, "k string, t int, v int")
    out = lag_delta(df, ["k"], "t", "v").groupBy("k").agg(F.sum("change").alias("s")).collect()
    for r in out:
        series = sorted((t, v) for k, t, v in data if k == r["k"])
        assert (r["s"] or 0) == series[-1][1] - series[0][1]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 20), st.one_of(st.none(), st.integers(-5, 5))), min_size=1, max_size=20,
                unique_by=lambda t: t[0]))
def test_forward_fill_is_idempotent(spark, data):
    df = spark.createDataFrame([("x", t, v) for t, v in data], "k string, t int, v int")
    once = forward_fill(df, ["k"], "t", "v")
    assert rows(forward_fill(once, ["k"], "t", "v")) == rows(once)


def test_melt_undoes_pivot(spark):
    df = spark.createDataFrame([(1, "a", 1.0), (1, "b", None), (2, "a", 3.0)], "i int, c string, v double")
    wide = pivot_wide(df, ["i"], "c", "v", ["a", "b"])
    long = melt(wide, ["i"], ["a", "b"], "c", "v").filter(F.col("v").isNotNull())
    assert rows(long) == rows(df.filter(F.col("v").isNotNull()))


def test_shares_total_at_most_100(spark, data_dir):
    t = load_tables(spark, os.path.join(data_dir, "sf0.01"), ("crime", "victim"))
    out = demographics.victim_descent_share(t["crime"], t["victim"])
    total = sum(F.col(c) for c in demographics.SHARE_COLUMNS)
    assert out.filter(total > 100.0 + 1e-9).count() == 0


def test_area_change_has_no_january(spark, data_dir):
    crime = scan_table(spark, os.path.join(data_dir, "sf0.01"), "crime")
    assert areas.area_monthly_change(crime).filter(F.month("month_start") == 1).count() == 0


def test_repartitioning_changes_nothing(spark, data_dir):
    crime = scan_table(spark, os.path.join(data_dir, "sf0.01"), "crime")
    a = rows(trends.crime_pct_change(crime))
    b = rows(trends.crime_pct_change(crime.repartition(13, "area_name")))
    assert a == b


def test_month_totals_cover_the_calendar(spark, data_dir):
    from monthwise.plans import counts

    crime = scan_table(spark, os.path.join(data_dir, "sf0.01"), "crime")
    out = counts.monthly_crime_totals(crime).collect()
    assert len(out) == 157 and out and min(r["month_start"] for r in out) == dt.date(2010, 1, 1)


def test_percent_change_rounds_exactly(spark):
    import random

    from monthwise.functions import percent_change

    rng = random.Random(7)
    pairs = [(rng.randint(1, 200_000), rng.randint(1, 200_000)) for _ in range(3000)]
    pairs += [(63, 64), (2767, 8000), (1, 3), (2, 3), (5, 8)]
    df = spark.createDataFrame(pairs, "c long, p long")
    got = [(r["c"], r["p"], r["v"]) for r in df.select("c", "p", percent_change("c", "p").alias("v")).collect()]
    for c, p, v in got:
        d = c - p
        sign = (d > 0) - (d < 0)
        exact = sign * ((200_000 * abs(d) + p) // (2 * p)) / 1000.0
        assert v == exact, (c, p, v, exact)

"""Operators: ordering helpers, totals, date parsing, pair counting and correlation.

Rows built in this module are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
from pyspark.sql import functions as F

from monthwise.functions import parse_date
from monthwise.operators.aggregates import distinct_first_seen, sum_total
from monthwise.operators.joins import count_pairs
from monthwise.operators.ranking import first_seen_value, sort_by_first_date, sort_by_keys
from monthwise.plans import premises
from monthwise.sources.tables import load_tables
from tests.conftest import rows


def test_sort_by_first_date_orders_groups(spark):
    df = spark.createDataFrame(
        [("b", dt.date(2020, 1, 1)), ("a", dt.date(2020, 3, 1)), ("b", dt.date(2020, 5, 1)), ("a", dt.date(2020, 2, 1))],
        "k string, d date",
    )
    got = [(r["k"], r["d"]) for r in sort_by_first_date(df, ["k"], "d").collect()]
    assert got == [("b", dt.date(2020, 1, 1)), ("b", dt.date(2020, 5, 1)),
                   ("a", dt.date(2020, 2, 1)), ("a", dt.date(2020, 3, 1))]
    assert [r["k"] for r in sort_by_keys(df, ["k", "d"]).collect()] == ["a", "a", "b", "b"]


def test_first_seen_value_and_positions(spark):
    df = spark.createDataFrame(
        [("z", dt.date(2020, 1, 1)), ("a", dt.date(2020, 1, 1)), ("m", dt.date(2019, 1, 1)), (None, dt.date(2019, 1, 1))],
        "v string, d date",
    )
    assert [r[0] for r in first_seen_value(df, "v", "d").collect()] == ["m"]
    ordered = [r["v"] for r in distinct_first_seen(df, "v", "d").orderBy("position").collect()]
    assert ordered == ["m", None, "a", "z"]
    assert first_seen_value(df.limit(0), "v", "d").count() == 0


def test_sum_total_of_empty_is_zero(spark):
    df = spark.createDataFrame([], "n long")
    assert sum_total(df, "n").collect()[0][0] == 0


def test_parse_date_styles(spark):
    df = spark.createDataFrame([("2023-02-28", "28-FEB-23"), ("nonsense", "31-xyz-20")], "a string, b string")
    out = df.select(parse_date("a").alias("a"), parse_date("b", "DD-MON-YY").alias("b")).collect()
    assert (out[0]["a"], out[0]["b"]) == (dt.date(2023, 2, 28), dt.date(2023, 2, 28))
    assert (out[1]["a"], out[1]["b"]) == (None, None)


def test_count_pairs_equals_raw_join(spark):
    # Key 1 is repeated on both sides; key 3 has no partner.
    left = spark.createDataFrame([(1, "x"), (1, "x"), (1, "y"), (2, "x"), (3, "z")], "k long, a string")
    right = spark.createDataFrame([(1, "p"), (1, "p"), (1, "q"), (2, None), (4, "p")], "k2 long, b string")
    raw = left.join(right, left["k"] == right["k2"]).groupBy("a", "b").count()
    pairs = count_pairs(left, right, "k", "k2", ["a"], ["b"])
    got = pairs.groupBy("a", "b").agg(F.sum("pairs").alias("count"))
    assert rows(got) == rows(raw)


def test_correlation_matches_numpy(spark, data_dir):
    t = load_tables(spark, os.path.join(data_dir, "sf0.01"), ("crime", "covid_19"))
    out = premises.crime_covid_correlation(t["crime"], t["covid_19"])
    months = [dt.date(2020 + (i // 12), i % 12 + 1, 1) for i in range(37)]
    crimes = {}
    for r in t["crime"].filter((F.col("date_") >= "2020-01-01") & (F.col("date_") < "2023-02-01")).select(
        "crime_code_description", F.trunc("date_", "MM").alias("m")
    ).collect():
        crimes.setdefault(r[0], {}).setdefault(r[1], 0)
        crimes[r[0]][r[1]] += 1
    cases = {}
    for r in t["covid_19"].filter("current_status = 'Laboratory-confirmed case'").select(
        F.trunc("case_date", "MM").alias("m")
    ).collect():
        cases[r[0]] = cases.get(r[0], 0) + 1
    got = {(r[0], r[1]): r for r in out.collect()}
    assert len(got) == 4 * len(crimes)
    for desc, series in crimes.items():
        for lag in range(4):
            y = [series.get(m, 0) for m in months[lag:]]
            x = [cases.get(m, 0) for m in months[: len(months) - lag]]
            row = got[(desc, lag)]
            assert row["months"] == len(y)
            if np.std(x) == 0 or np.std(y) == 0:
                assert row["correlation"] is None
            else:
                assert abs(row["correlation"] - np.corrcoef(x, y)[0, 1]) < 1e-9


def test_join_previous_month_equals_self_join(spark):
    from monthwise.operators.joins import join_previous_month

    data = [("a", 2020, 1, 5), ("a", 2020, 2, 7), ("a", 2020, 4, 1), ("a", 2020, 5, 3), ("a", 2021, 1, 2),
            ("a", 2019, 12, 9), (None, 2020, 1, 1), (None, 2020, 2, 2), ("b", 2020, 2, 4), ("b", 2020, 3, 4)]
    df = spark.createDataFrame(data, "k string, year int, month int, n long")
    prev = df.select(F.col("k").alias("pk"), F.col("year").alias("py"), (F.col("month") + 1).alias("pm"),
                     F.col("n").alias("prev_n"))
    expected = df.join(prev, (df["k"] == prev["pk"]) & (df["year"] == prev["py"]) & (df["month"] == prev["pm"]))
    assert rows(join_previous_month(df, ["k"], "n"), "k", "year", "month", "n", "prev_n") == rows(
        expected, "k", "year", "month", "n", "prev_n"
    )


def test_plain_joins_agree_with_pair_counts(golden):
    from monthwise.operators.joins import join_case_patients, join_crime_victims

    crime, victim = golden["crime"], golden["victim"]
    assert join_crime_victims(crime, victim).count() == 10
    pairs = count_pairs(crime, victim, "crime_id", "victim_of", [], [])
    assert pairs.agg(F.sum("pairs")).collect()[0][0] == 10
    assert join_case_patients(golden["covid_19"], golden["patient"]).count() == 5


def test_grouped_helpers(spark, golden):
    from monthwise.operators.aggregates import category_share, first_date, sum_by_keys, weighted_category_share
    from monthwise.operators.filters import filter_equals, tag_rows

    victim = golden["victim"]
    plain = category_share(victim, ["victim_of"], "descent", [("B", "black"), ("W", "white")], "victims")
    counted = victim.groupBy("victim_of", "descent").agg(F.count(F.lit(1)).alias("w"))
    weighted = weighted_category_share(counted, ["victim_of"], "descent", [("B", "black"), ("W", "white")], "w", "victims")
    assert rows(plain) == rows(weighted)
    assert dict(rows(sum_by_keys(counted, ["victim_of"], "w"))) == {1: 1, 2: 2, 3: 1, 4: 1, 5: 1, 6: 1, 7: 2, 8: 1, 99: 1}
    firsts = dict(rows(first_date(golden["crime"], ["area_name"], "date_")))
    assert firsts["North"].isoformat().startswith("2019-11-05")
    assert filter_equals(golden["covid_19"], "current_status", "Probable Case").count() == 1
    assert tag_rows(victim, "category", "x").filter("category = 'x'").count() == 11


def test_hot_key_stays_linear(spark):
    from monthwise.plans import demographics
    from monthwise.sources.tables import CRIME_SCHEMA, VICTIM_SCHEMA

    # One made-up crime id listed 3000 times with 3000 victim rows: 9 million raw pairs.
    crime = spark.createDataFrame(
        [(1, dt.datetime(2020, 5, 1), "PETTY THEFT", "A", "STREET")] * 3000
        + [(2, dt.datetime(2020, 6, 1), "ARSON", "B", "PATIO*")],
        CRIME_SCHEMA,
    )
    victim = spark.createDataFrame([(1, 30, "B")] * 2000 + [(1, 40, "W")] * 1000 + [(2, 50, None)], VICTIM_SCHEMA)
    pairs = count_pairs(crime, victim, "crime_id", "victim_of", ["crime_code_description"], ["descent"])
    assert pairs.count() <= 3001
    out = rows(demographics.victim_descent_monthly_counts(crime, victim))
    assert out == [(dt.date(2020, 5, 1), "B", 6_000_000), (dt.date(2020, 5, 1), "W", 3_000_000),
                   (dt.date(2020, 6, 1), None, 1)]


def test_hot_key_with_many_attributes_is_bounded(spark):
    # One made-up id with 20 descriptions on the left and 3 descents on the right, in 60 million raw pairs.
    left = spark.range(3000).selectExpr("1L AS k", "concat('offence ', id % 20) AS a")
    right = spark.range(20000).selectExpr("1L AS k2", "id % 3 AS b")
    pairs = count_pairs(left, right, "k", "k2", ["a"], ["b"])
    assert pairs.count() == 60
    assert pairs.agg({"pairs": "sum"}).first()[0] == 60_000_000

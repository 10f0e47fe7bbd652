"""Edge cases of the monthly measures, on small rows built here.

Rows built in this module are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from monthwise.functions import bucket_by_ranges, month_label, parse_month_label
from monthwise.plans import areas, demographics, premises, trends
from monthwise.sources.tables import CRIME_SCHEMA, VICTIM_SCHEMA
from monthwise.vocabulary import VICTIM_AGE_BANDS
from tests.conftest import rows, ts


def crimes(spark, data):
    return spark.createDataFrame(data, CRIME_SCHEMA)


def test_rounding_half_away_from_zero(spark):
    data = [(i, ts("2020-01-05 00:00:00"), "PETTY THEFT", "A", "STREET") for i in range(64)]
    data += [(100 + i, ts("2020-02-05 00:00:00"), "PETTY THEFT", "A", "STREET") for i in range(63)]
    out = trends.crime_pct_change(crimes(spark, data)).filter(F.col("percent_change").isNotNull())
    assert [r["percent_change"] for r in out.collect()] == [-1.563]
    data = [(i, ts("2020-01-05 00:00:00"), "PETTY THEFT", "A", "STREET") for i in range(8000)]
    data += [(10_000 + i, ts("2020-02-05 00:00:00"), "PETTY THEFT", "A", "STREET") for i in range(2767)]
    out = trends.crime_pct_change(crimes(spark, data)).filter(F.col("percent_change").isNotNull())
    assert [r["percent_change"] for r in out.collect()] == [-65.413]


def test_null_date_row_is_last_in_series(spark):
    df = crimes(spark, [
        (1, ts("2020-01-05 00:00:00"), "PETTY THEFT", "A", "STREET"),
        (2, None, "PETTY THEFT", "A", "STREET"),
        (3, None, "PETTY THEFT", "A", "STREET"),
    ])
    out = trends.crime_pct_change(df)
    assert rows(out, "month_start", "month_label", "num_crimes", "percent_change") == [
        (dt.date(2020, 1, 1), "JAN-20", 1, None),
        (None, None, 2, 100.0),
    ]
    assert trends.crime_pct_change_filled(df).count() == 1


def test_century_apart_months_stay_apart(spark):
    df = crimes(spark, [
        (1, ts("1995-01-05 00:00:00"), "PETTY THEFT", "A", "STREET"),
        (2, ts("2095-01-05 00:00:00"), "PETTY THEFT", "A", "STREET"),
    ])
    out = trends.crime_pct_change_filled(df)
    assert {r["month_start"] for r in out.collect()} == {dt.date(1995, 1, 1), dt.date(2095, 1, 1)}


def test_lower_case_description_matches_no_keyword(spark):
    df = crimes(spark, [(1, ts("2020-01-05 00:00:00"), "petty theft", "A", "STREET")])
    assert trends.crime_pct_change(df).count() == 0


def test_age_bands_are_closed(spark):
    df = spark.createDataFrame([(a,) for a in (0, 17, 18, 49, 50, 64, 65, 118)], "age int")
    out = df.select("age", bucket_by_ranges("age", VICTIM_AGE_BANDS).alias("band"))
    assert dict(rows(out)) == {0: "0-17", 17: "0-17", 18: "18-49", 49: "18-49", 50: "50-64", 64: "50-64",
                               65: "65+", 118: "65+"}


def test_null_area_never_pairs(spark):
    df = crimes(spark, [
        (1, ts("2020-02-05 00:00:00"), "ARSON", None, "STREET"),
        (2, ts("2020-03-05 00:00:00"), "ARSON", None, "STREET"),
    ])
    assert areas.area_monthly_change(df).count() == 0


def test_apostrophe_premises_are_residential(spark):
    df = crimes(spark, [
        (1, ts("2020-02-05 00:00:00"), "ARSON", "A", "SINGLE RESIDENCE OCCUPANCY (SRO'S) LOCATIONS"),
        (2, ts("2020-02-06 00:00:00"), "ARSON", "A", "MOBILE HOME/TRAILERS/CONSTRUCTION TRAILERS/RV'S/MOTORHOME"),
        (3, ts("2020-02-06 00:00:00"), "ARSON", "A", "street"),
    ])
    covid = spark.createDataFrame([], "case_id bigint, case_date date, current_status string")
    out = premises.premise_vs_covid_change(df, covid).collect()
    assert (out[0]["residential_count"], out[0]["non_residential_count"]) == (2, 1)


def test_range_starts_at_2010(spark):
    df = crimes(spark, [
        (1, ts("2009-12-31 00:00:00"), "ARSON", "A", "STREET"),
        (2, ts("2010-01-01 00:00:00"), "ARSON", "A", "STREET"),
    ])
    covid = spark.createDataFrame([], "case_id bigint, case_date date, current_status string")
    out = premises.premise_vs_covid_change(df, covid).collect()
    assert [(r["month_start"], r["residential_count"]) for r in out] == [(dt.date(2010, 1, 1), 1)]


def test_descent_upper_bound_is_midnight(spark):
    df = crimes(spark, [
        (1, ts("2022-12-01 00:00:00"), "ARSON", "A", "STREET"),
        (2, ts("2022-12-02 00:00:00"), "ARSON", "A", "STREET"),
        (3, ts("2022-12-01 10:00:00"), "ARSON", "A", "STREET"),
    ])
    victims = spark.createDataFrame([(1, 30, "B"), (2, 30, "W"), (3, 30, "W")], VICTIM_SCHEMA)
    out = demographics.victim_descent_share(df, victims).collect()
    assert [(r["black"], r["white"]) for r in out] == [(100.0, 0.0)]


def test_description_tie_goes_to_smaller_text(spark):
    df = crimes(spark, [
        (1, ts("2015-05-05 00:00:00"), "ZZZ", "A", "STREET"),
        (2, ts("2015-05-05 00:00:00"), "AAA", "A", "STREET"),
    ])
    victims = spark.createDataFrame([(1, 30, "B"), (2, 30, "W")], VICTIM_SCHEMA)
    out = demographics.victim_descent_share_for_crime(df, victims)
    assert [r["crime_code_description"] for r in out.collect()] == ["AAA"]


def test_month_labels_round_trip(spark):
    df = spark.createDataFrame(
        [(dt.date(2020, 1, 31),), (dt.date(1995, 7, 1),), (dt.date(1900, 1, 1),), (dt.date(2068, 12, 3),)], "d date"
    )
    out = df.select(month_label(F.trunc("d", "MM")).alias("l")).select("l", parse_month_label("l").alias("m"))
    assert dict(rows(out)) == {
        "JAN-20": dt.date(2020, 1, 1), "JUL-95": dt.date(1995, 7, 1),
        "JAN-00": dt.date(2000, 1, 1), "DEC-68": dt.date(2068, 12, 1),
    }
    bad = spark.createDataFrame([("XYZ-20",), ("JAN20",), (None,)], "l string")
    assert [r["m"] for r in bad.select(parse_month_label("l").alias("m")).collect()] == [None, None, None]

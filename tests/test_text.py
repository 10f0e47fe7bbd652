"""Tidied descriptions: normal form, variants and the tidied percent changes.

Rows built in this module are made up for the tests.
"""

from __future__ import annotations

import os
import unicodedata

import pytest
from pyspark.sql import functions as F

from monthwise.plans import trends
from monthwise.sources.tables import CRIME_SCHEMA, scan_table
from tests.conftest import rows, ts


def python_normal_form(text: str) -> str:
    return " ".join(unicodedata.normalize("NFKC", text).split()).upper()


def test_variants_fall_into_one_series(spark):
    spellings = ["PETTY THEFT", "petty theft", "  Petty Theft ", "PETTY  THEFT", "ＰＥＴＴＹ THEFT"]
    data = [(i, ts("2020-01-05 00:00:00"), s, "A", "STREET") for i, s in enumerate(spellings)]
    data += [(10, ts("2020-02-05 00:00:00"), "petty theft", "A", "STREET")]
    out = trends.normalized_crime_pct_change(spark.createDataFrame(data, CRIME_SCHEMA))
    assert rows(out, "description", "num_crimes", "percent_change") == [
        ("PETTY THEFT", 1, -80.0), ("PETTY THEFT", 5, None)
    ]


def test_equals_plain_analysis_when_already_tidy(spark, data_dir):
    crime = scan_table(spark, os.path.join(data_dir, "sf0.01"), "crime")
    tidy = crime.filter(
        F.col("crime_code_description") == F.upper(F.trim(F.regexp_replace("crime_code_description", r"(?U)\s+", " ")))
    )
    plain = trends.crime_pct_change(tidy).select(
        F.col("crime_code_description").alias("description"), "month_start", "num_crimes", "percent_change"
    )
    assert rows(trends.normalized_crime_pct_change(tidy)) == rows(plain)


def test_description_variants_match_python(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    crime = scan_table(spark, folder, "crime")
    out = {r["raw_description"]: r for r in trends.description_variants(crime).collect()}
    counts: dict[str, int] = {}
    for r in crime.select("crime_code_description").collect():
        if r[0] is not None:
            counts[r[0]] = counts.get(r[0], 0) + 1
    assert set(out) == set(counts)
    forms = {raw: python_normal_form(raw) for raw in counts}
    for raw, n in counts.items():
        got = out[raw]
        assert got["num_rows"] == n
        assert got["normal_form"] == forms[raw]
        assert got["is_canonical"] == (raw == forms[raw])
        assert got["variants"] == sum(1 for f in forms.values() if f == forms[raw])


@pytest.mark.parametrize("raw,expected", [("   ", ""), ("", ""), ("a–b", "A–B"), ("x\ty", "X Y")])
def test_blank_and_dash_forms(spark, raw, expected):
    df = spark.createDataFrame([(1, ts("2020-01-01 00:00:00"), raw, "A", "S")], CRIME_SCHEMA)
    assert trends.description_variants(df).collect()[0]["normal_form"] == expected

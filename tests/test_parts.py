"""Grouping by keys with many values in parts of bounded size, on made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from monthwise.operators import parts
from monthwise.plans import linked
from monthwise.sources.current_state import latest_rows
from monthwise.sources.tables import CASE_SCHEMA, OUTCOME_SCHEMA, PATIENT_SCHEMA
from tests.conftest import rows


@pytest.fixture()
def small_parts(monkeypatch):
    monkeypatch.setattr(parts, "PART_ROWS", 100)


def largest_part(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_parts_grow_in_number_before_they_grow_in_size():
    assert [parts.parts_for(n) for n in (0, 1, 250_001, 50_000_000, 900_000_000, 2_000_000_000)] == [1, 1, 2, 200, 200, 400]


def test_latest_rows_are_found_in_small_parts(spark, small_parts):
    # Each id comes twice, and id 7 has very many versions.
    versions = spark.range(4000).select((F.col("id") % 2000).alias("k"), F.col("id").alias("at"), F.concat(F.lit("v"), "id").alias("text"))
    versions = versions.unionByName(spark.range(4000, 9000).select(F.lit(7).cast("long").alias("k"), F.col("id").alias("at"), F.concat(F.lit("v"), "id").alias("text")))
    latest = latest_rows(versions, "k", ["at"])
    assert {r.k: r.text for r in latest.collect()} == {k: f"v{k + 2000}" for k in range(2000)} | {7: "v8999"}
    assert latest.count() == 2000 and largest_part(latest) <= 200


def test_cases_are_linked_in_small_parts(spark, small_parts):
    day = dt.date(2020, 3, 1)
    said = [(i, day if i % 3 else dt.date(1900, 1, 1), " probable case") for i in range(1500)]
    cases = spark.createDataFrame(said + [(1, day, "Laboratory-confirmed case"), (2, dt.date(2020, 3, 2), None)], CASE_SCHEMA)
    patients = spark.createDataFrame([(1, "0-17"), (1, "0 TO 17 years"), (3, "65+ years"), (3, "50 - 64"), (None, "65+"), (9999, "65+")], PATIENT_SCHEMA)
    outcomes = spark.createDataFrame([(1, "y", "Hispanic/Latino"), (2, "NO", "Unknown"), (2, "Yes", None)], OUTCOME_SCHEMA)
    found = linked.linked_case_records(cases, patients, outcomes)
    assert rows(found.filter("case_id < 5")) == [
        (0, None, "Probable Case", None, None, None, []),
        (1, day, None, "0 - 17 years", "Yes", "Hispanic/Latino", ["current_status"]),
        (2, None, "Probable Case", None, None, None, ["case_date", "hospitalized"]),
        (3, None, "Probable Case", None, None, None, ["age_group"]),
        (4, day, "Probable Case", None, None, None, []),
    ]
    assert found.count() == 1500 and largest_part(found) <= 200

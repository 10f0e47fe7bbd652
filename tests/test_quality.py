"""Laws of the cleaning and quality jobs.

Rows built in this module are made up for the tests.
"""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from monthwise.plans import quality
from monthwise.sources.tables import CRIME_SCHEMA, load_tables
from tests.conftest import rows, ts


def test_quarantine_partitions_the_input(spark, data_dir):
    t = load_tables(spark, os.path.join(data_dir, "odd"), ("crime", "victim"))
    clean, bad = quality.quarantine_invalid_victims(t["crime"], t["victim"])
    assert sorted(rows(clean) + rows(bad.drop("reason")), key=str) == sorted(rows(t["victim"]), key=str)
    assert {r[0] for r in bad.select("reason").distinct().collect()} <= {"orphan", "missing_age", "negative_age"}
    assert clean.filter(F.col("age").isNull() | (F.col("age") < 0)).count() == 0


def test_dedupe_is_idempotent(spark, data_dir):
    crime = load_tables(spark, os.path.join(data_dir, "odd"), ("crime",))["crime"]
    once = quality.dedupe_crime_table(crime)
    assert once.count() == once.distinct().count()
    assert rows(quality.dedupe_crime_table(once)) == rows(once)
    assert crime.subtract(once).count() == once.subtract(crime).count() == 0
    assert crime.exceptAll(crime.distinct()).distinct().subtract(once).count() == 0


def test_duplicates_report(spark):
    df = spark.createDataFrame(
        [(1, ts("2020-01-01 00:00:00"), "A", None, "S"), (1, ts("2020-01-01 00:00:00"), "A", None, "S"),
         (2, ts("2020-01-01 00:00:00"), "A", "X", "S"), (2, ts("2020-01-01 00:00:00"), "B", "X", "S"),
         (3, None, None, None, None)],
        CRIME_SCHEMA,
    )
    assert rows(quality.duplicate_crime_records(df)) == [(1, 2, 1), (2, 2, 2)]


def test_upsert_keeps_latest_version(spark):
    current = spark.createDataFrame(
        [(1, ts("2020-01-01 00:00:00"), "OLD", "A", "S"), (2, ts("2020-01-02 00:00:00"), "KEEP", "A", "S")],
        CRIME_SCHEMA,
    )
    updates = spark.createDataFrame(
        [(1, ts("2020-01-01 00:00:00"), "FIRST FIX", "A", "S", "f1", 0),
         (1, ts("2020-01-01 00:00:00"), "SECOND FIX", "A", "S", "f1", 5),
         (3, None, "NEW", None, None, "f0", 9)],
        CRIME_SCHEMA.simpleString()[7:-1].replace(":", " ") + ", source_file string, source_row bigint",
    )
    out = quality.upsert_crime_corrections(current, updates, ["source_file", "source_row"])
    assert rows(out, "crime_id", "crime_code_description") == [(1, "SECOND FIX"), (2, "KEEP"), (3, "NEW")]


def test_corrections_accumulate_in_snapshots(spark, scratch):
    from monthwise.sources.current_state import read_state

    root = os.path.join(scratch, "crime_current")
    schema = CRIME_SCHEMA.simpleString()[7:-1].replace(":", " ") + ", source_file string, source_row bigint"
    first = spark.createDataFrame(
        [(1, ts("2020-01-01 00:00:00"), "OLD", "A", "S", "a", 0), (2, ts("2020-01-02 00:00:00"), "KEEP", "A", "S", "a", 1)],
        schema,
    )
    second = spark.createDataFrame(
        [(1, ts("2020-01-01 00:00:00"), "FIXED", "A", "S", "b", 0), (3, None, "NEW", None, None, "b", 1)], schema
    )
    v1, table1 = quality.apply_crime_corrections(spark, root, first, ["source_file", "source_row"])
    v2, table2 = quality.apply_crime_corrections(spark, root, second, ["source_file", "source_row"])
    assert (v1, v2) == (1, 2) and read_state(spark, root)[0] == 2
    assert rows(table1, "crime_id", "crime_code_description") == [(1, "OLD"), (2, "KEEP")]
    assert rows(table2, "crime_id", "crime_code_description") == [(1, "FIXED"), (2, "KEEP"), (3, "NEW")]
    assert table2.columns == ["crime_id", "date_", "crime_code_description", "area_name", "premise_code_description"]

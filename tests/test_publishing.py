"""Tables published together, the bucketed current state, and jobs that go on where they stopped."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from monthwise.plans import counts, trends
from monthwise.sources.current_state import apply_corrections, read_state
from monthwise.sources.ingest import publish_together
from monthwise.sources.manifests import StaleState, publish_manifest, read_manifest
from monthwise.sources.tables import CRIME_SCHEMA, SCHEMAS, SchemaError, load_tables, read_raw
from monthwise.streaming import jobs as stream_jobs
from tests.conftest import rows, ts

RECORD = "crime_id long, text string, at int"


def test_tables_appear_together_or_not_at_all(spark, data_dir, scratch):
    source = os.path.join(data_dir, "sf0.001")
    tables = {name: read_raw(spark, source, name) for name in SCHEMAS}
    publish_together(tables, scratch)
    before = counts.loaded_tables(load_tables(spark, scratch, SCHEMAS)).collect()
    assert sorted(before) == sorted(counts.loaded_tables(load_tables(spark, source, SCHEMAS)).collect())

    fewer = {name: table.limit(10) for name, table in tables.items()}
    with pytest.raises(SchemaError):
        publish_together(fewer | {"case_outcome": tables["case_outcome"].drop("ethnicity")}, scratch)
    # This source fails while its table is written, after others were.
    broken = tables["case_outcome"].withColumn("ethnicity", F.raise_error(F.lit("the source broke off")).cast("string"))
    with pytest.raises(Exception, match="broke off"):
        publish_together(fewer | {"case_outcome": broken}, scratch)
    assert sorted(counts.loaded_tables(load_tables(spark, scratch, SCHEMAS)).collect()) == sorted(before)

    publish_together(fewer, scratch)
    assert {r.num_rows for r in counts.loaded_tables(load_tables(spark, scratch, SCHEMAS)).collect()} == {10}


def test_a_version_is_published_once(spark, scratch):
    assert read_manifest(spark, f"{scratch}/none") == (0, {})
    assert publish_manifest(spark, scratch, 0, {"a": "é"}) == 1
    with pytest.raises(StaleState):
        publish_manifest(spark, scratch, 0, {"a": "other"})
    assert read_manifest(spark, scratch) == (1, {"a": "é"})
    assert not [n for n in os.listdir(scratch) if n.startswith("draft")]


def test_corrections_rewrite_only_their_buckets(spark, scratch):
    first = spark.createDataFrame([(i, f"old {i}", 1) for i in range(200)] + [(7, "newer", 2), (None, "no id", 1)], RECORD)
    assert apply_corrections(spark, scratch, first, "crime_id", ["at"], 0, buckets=16) == 1
    before = read_manifest(spark, f"{scratch}/versions")[1]["folders"]
    fixes = spark.createDataFrame([(7, "fixed", 0), (500, "new", 0), (7, None, -1)], RECORD)
    assert apply_corrections(spark, scratch, fixes, "crime_id", ["at"], 1) == 2
    after = read_manifest(spark, f"{scratch}/versions")[1]["folders"]
    assert len(before) == 16 and 1 <= sum(before[b] != after[b] for b in before) <= 2
    # The same batch again, as after a failure, changes nothing.
    assert apply_corrections(spark, scratch, fixes, "crime_id", ["at"], 1) == 2
    version, state = read_state(spark, scratch)
    expected = {i: f"old {i}" for i in range(200)} | {7: "fixed", 500: "new", None: "no id"}
    assert version == 2 and state.columns == ["crime_id", "text"] and len(rows(state)) == 202
    assert {r.crime_id: r.text for r in state.collect()} == expected


def crimes(spark, folder, name, data):
    spark.createDataFrame(data, CRIME_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, "staging", name))
    os.makedirs(os.path.join(folder, "crime"), exist_ok=True)
    part = next(f for f in os.listdir(os.path.join(folder, "staging", name)) if f.endswith(".parquet"))
    os.link(os.path.join(folder, "staging", name, part), os.path.join(folder, "crime", f"{name}.parquet"))


def test_jobs_take_up_new_files_where_they_stopped(spark, scratch):
    day = ts("2020-01-05 00:00:00")
    crimes(spark, scratch, "a", [(1, day, "PETTY THEFT", "A", None), (2, day, "ARSON", "A", None), (1, day, "ARSON", "A", None)])
    assert len(rows(stream_jobs.streaming_monthly_crime_counts(spark, scratch))) == 2
    assert rows(stream_jobs.upsert_crime_corrections(spark, scratch), "crime_id", "crime_code_description") == [(1, "ARSON"), (2, "ARSON")]
    crimes(spark, scratch, "b", [(2, day, "VANDALISM", "A", None), (3, None, "ARSON", "A", None)])
    everything = spark.read.parquet(os.path.join(scratch, "crime"))
    for _ in range(2):  # the second run finds nothing new
        assert rows(stream_jobs.streaming_monthly_crime_counts(spark, scratch)) == rows(trends.monthly_crime_counts(everything))
        state = stream_jobs.upsert_crime_corrections(spark, scratch)
        assert rows(state, "crime_id", "crime_code_description") == [(1, "ARSON"), (2, "VANDALISM"), (3, "ARSON")]
    assert rows(stream_jobs.streaming_crime_pct_change(spark, scratch)) == rows(trends.crime_pct_change(everything))


def test_jobs_start_afresh_on_a_replaced_table(spark, scratch, golden):
    for table in (golden["crime"], golden["crime"].filter("crime_id > 4")):
        publish_together({"crime": table, "victim": golden["victim"]}, scratch)
        found = stream_jobs.streaming_victim_descent_counts(spark, scratch)
        joined = table.join(golden["victim"], F.col("crime_id") == F.col("victim_of"))
        assert sum(r.victims for r in found.collect()) == joined.count()
        assert rows(stream_jobs.streaming_monthly_crime_counts(spark, scratch)) == rows(trends.monthly_crime_counts(table))


def test_jobs_that_follow_files_refuse_a_catalog(spark):
    with pytest.raises(ValueError, match="catalog"):
        stream_jobs.streaming_monthly_crime_counts(spark, "catalog:")

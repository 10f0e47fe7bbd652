"""Schema checks, ingest, JSON export and the shared-folder rules.

Rows built in this module are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from monthwise.plans import jobs
from monthwise.sources import ingest
from monthwise.sources.export import collect_series, export_series_json
from monthwise.sources.tables import SchemaError, check_columns, conform, read_raw, scan_table, schema_check
from tests.conftest import rows


def test_schema_check_accepts_the_tables(spark, data_dir):
    out = jobs.source_schema_check(spark, os.path.join(data_dir, "sf0.001"))
    got = {(r["table_name"], r["column_name"]): r for r in out.collect()}
    assert len(got) == 13
    assert all(r["ok"] for r in got.values())
    assert got[("crime", "date_")]["found_type"] == "timestamp_ntz"
    assert got[("covid_19", "case_date")]["found_type"] == "date"
    assert got[("victim", "age")]["expected_type"] == "int"


def test_schema_check_flags_missing_and_wrong_types(spark):
    crime = spark.createDataFrame([], "crime_id int, date_ string, crime_code_description string, area_name string")
    victim = spark.createDataFrame([], "victim_of bigint, age bigint, descent string, extra string")
    out = {(r[0], r[1]): r for r in schema_check(spark, {"crime": crime, "victim": victim}).collect()}
    assert out[("crime", "crime_id")]["ok"] is True
    assert out[("crime", "date_")]["ok"] is False
    assert out[("crime", "premise_code_description")]["found_type"] is None
    assert out[("victim", "age")]["ok"] is True
    assert out[("patient", "age_group")]["ok"] is False
    with pytest.raises(SchemaError):
        conform("crime", crime)


def test_conform_widens_integer_ids(spark):
    df = spark.createDataFrame([(1, 20, "B")], "victim_of int, age smallint, descent string")
    out = conform("victim", df)
    assert out.schema.simpleString() == "struct<victim_of:bigint,age:int,descent:string>"
    assert all(r[4] for r in check_columns({"victim": df.schema}) if r[0] == "victim")


def test_ingest_round_trip_and_rerun(spark, data_dir, scratch):
    source = read_raw(spark, os.path.join(data_dir, "odd"), "crime")
    target = os.path.join(scratch, "crime")
    first = ingest.ingest_table("crime", source, target)
    second = ingest.ingest_table("crime", source, target)
    # The rerun publishes a new version; the earlier one is left in place, unread.
    local = [p.removeprefix("file:") for p in (first, second)]
    assert local[0] != local[1] and all(os.path.isdir(p) for p in local)
    written = read_raw(spark, scratch, "crime")
    assert written.count() == source.count()
    cols = ["crime_id", "date_", "crime_code_description", "area_name", "premise_code_description"]
    assert rows(written.select(*cols)) == rows(source.select(*cols))
    assert written.filter(F.col("month_start") != F.trunc("date_", "MM")).count() == 0
    # A date filter on the ingested table prunes month partitions.
    from monthwise.operators.filters import filter_date_range

    pruned = filter_date_range(scan_table(spark, scratch, "crime"), "date_", dt.date(2020, 1, 1), dt.date(2020, 1, 31))
    plan = pruned._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month_start" in plan


def test_ingest_fails_before_writing(spark, scratch):
    bad = spark.createDataFrame([(1, "yesterday", "X", "A", "S")],
                                "crime_id bigint, date_ string, crime_code_description string, area_name string, premise_code_description string")
    target = os.path.join(scratch, "never")
    with pytest.raises(SchemaError):
        ingest.ingest_table("crime", bad, target)
    assert not os.path.exists(target)
    with pytest.raises(SchemaError):
        ingest.ingest_table("victim", spark.createDataFrame([(1,)], "victim_of bigint"), target)


def test_export_keeps_nulls_and_order(spark, scratch):
    df = spark.createDataFrame(
        [("a", dt.date(2020, 2, 1), 2.0), ("a", dt.date(2020, 1, 1), None), ("b", dt.date(2020, 1, 1), 1.0)],
        "s string, m date, v double",
    )
    series = collect_series(df, ["s"], "m", "v")
    target = export_series_json(series, os.path.join(scratch, "json")).removeprefix("file:")
    lines = []
    for name in sorted(os.listdir(target)):
        if name.endswith(".json"):
            with open(os.path.join(target, name)) as fh:
                lines += [json.loads(x) for x in fh if x.strip()]
    got = {x["s"]: x["points"] for x in lines}
    assert got["a"] == [{"m": "2020-01-01", "v": None}, {"m": "2020-02-01", "v": 2.0}]


def test_report_jobs_write_series(spark, data_dir):
    location = os.path.join(data_dir, "sf0.001")
    age = jobs.age_group_change_report(spark, location)
    assert age.count() == 12
    assert {r["axis"] for r in age.collect()} == {"crime", "covid"}
    premise = jobs.premise_covid_change_report(spark, location).collect()
    assert [r["series"] for r in premise].count("Monthly Change in COVID-19 Cases") == 1
    covid = [r for r in premise if r["axis"] == "covid"][0]
    assert covid["points"][0]["value"] is None
    descent = jobs.descent_share_report(spark, location)
    assert descent.count() == 10
    trend = jobs.crime_trend_report(spark, location).collect()
    assert len({len(r["points"]) for r in trend}) == 1


def test_written_tables_go_under_the_shared_folder(spark):
    from monthwise.session import run_folder, shared_dir

    base = shared_dir(spark)
    assert base == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    first, second = run_folder(spark, "job"), run_folder(spark, "job")
    assert first.startswith(base) and second.startswith(base) and first != second


def test_tables_from_the_catalog(spark, golden):
    from monthwise.plans import trends
    from monthwise.sources.tables import load_tables

    for name, df in golden.items():
        df.createOrReplaceTempView(name)
    tables = load_tables(spark, "catalog:")
    assert tables["crime"].count() == 10
    assert trends.crime_pct_change(tables["crime"]).count() == 7


def test_analyses_over_ingested_tables(spark, data_dir, scratch):
    from monthwise.plans import jobs

    source = os.path.join(data_dir, "odd")
    for name in ("crime", "victim", "covid_19", "patient"):
        ingest.ingest_table(name, read_raw(spark, source, name), os.path.join(scratch, name))
    for job in (jobs.crime_pct_change, jobs.premise_vs_covid_change, jobs.victim_descent_share,
                jobs.data_quality_report, jobs.age_group_monthly_change, jobs.area_monthly_counts_filled):
        assert rows(job(spark, scratch)) == rows(job(spark, source)), job.__name__


def test_ingesting_again_replaces_the_table_for_batches_and_streams(spark, data_dir, scratch):
    from monthwise.plans import jobs
    from monthwise.session import job_folder
    from monthwise.sources.tables import scan_table
    from monthwise.streaming.counts import table_stream

    spark.conf.set("monthwise.output.dir", f"file://{scratch}")
    try:
        location = os.path.join(data_dir, "sf0.001")
        expected = jobs.ingest_crime_table(spark, location).count()
        assert jobs.ingest_crime_table(spark, location).count() == expected
        written = job_folder(spark, "ingest_crime", location)
        assert scan_table(spark, written, "crime").count() == expected
        stream = table_stream(spark, written, "crime").writeStream.format("memory").queryName("streamed_crime")
        query = stream.option("checkpointLocation", f"{scratch}/progress").trigger(availableNow=True).start()
        query.awaitTermination()
        assert spark.table("streamed_crime").count() == expected
        assert jobs.dedupe_crime_table(spark, written).columns == scan_table(spark, location, "crime").columns
    finally:
        spark.conf.unset("monthwise.output.dir")

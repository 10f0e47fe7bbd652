"""Physical plan checks: pushdown, pruning, no Python in the hot path, no raw-row windows."""

from __future__ import annotations

import os

import pytest

from monthwise.plans import jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_ALLOWED = {"normalized_crime_pct_change", "description_variants"}
JOBS = [
    "crime_pct_change", "crime_pct_change_filled", "age_group_monthly_change", "age_group_change_matrix",
    "area_monthly_change", "premise_vs_covid_change", "victim_descent_share", "victim_descent_share_for_crime",
    "record_counts", "data_quality_report", "monthly_crime_totals", "top_areas_by_month", "crime_trend_slope",
    "normalized_crime_pct_change",
]


@pytest.mark.parametrize("name", JOBS)
def test_no_row_at_a_time_python(spark, data_dir, name):
    text = plan_text(getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001")))
    assert "BatchEvalPython" not in text
    if name not in PYTHON_ALLOWED:
        assert "ArrowEvalPython" not in text


def test_date_filter_and_columns_reach_the_scan(spark, data_dir):
    df = jobs.area_monthly_change(spark, os.path.join(data_dir, "sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(date_), GreaterThanOrEqual(date_," in text
    assert "ReadSchema: struct<date_:timestamp_ntz,area_name:string>" in text


def test_pair_counts_reduce_one_side_before_the_join(spark, data_dir):
    df = jobs.victim_descent_share(spark, os.path.join(data_dir, "sf0.001"))
    text = df._jdf.queryExecution().optimizedPlan().toString()
    join_at = text.index("Join Inner")
    assert text.count("Aggregate") >= 2 and text.index("Aggregate", join_at) > join_at


def test_no_cartesian_products(spark, data_dir):
    from monthwise.__main__ import available

    location = os.path.join(data_dir, "sf0.001")
    for name, job in available().items():
        if name.startswith("streaming_") or name.startswith("ingest_") or name in {
            "dedupe_crime_table", "dedupe_case_table", "quarantine_invalid_victims", "upsert_crime_corrections",
        } or name.endswith("_report"):
            continue
        text = plan_text(job(spark, location))
        assert "CartesianProduct" not in text, name
        assert "BroadcastNestedLoopJoin" not in text, name


def test_command_line_lists_jobs(capsys):
    from monthwise.__main__ import main

    assert main(["list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "crime_pct_change" in listed and "streaming_victim_descent_counts" in listed


def test_shared_series_are_read_once(spark, data_dir):
    location = os.path.join(data_dir, "sf0.001")
    # The series was computed and written once; the returned plan only reads it back.
    assert "FileScan parquet" not in plan_text(jobs.crime_pct_change_filled(spark, location))
    assert "FileScan parquet" not in plan_text(jobs.victim_descent_share_for_crime(spark, location))
    filled = plan_text(jobs.area_monthly_counts_filled(spark, location))
    assert filled.count("FileScan parquet") == 1

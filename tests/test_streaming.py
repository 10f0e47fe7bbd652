"""Streaming jobs: late rows, restarts from saved progress and arrival order."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from monthwise.plans import counts as batch_counts
from monthwise.plans import demographics, trends
from monthwise.sources.tables import CRIME_SCHEMA, VICTIM_SCHEMA
from monthwise.streaming import counts as sc
from monthwise.streaming import pairs
from tests.conftest import rows, ts


def _crime_rows():
    # Invented rows in arrival order; rows 5 and 6 are reported years late.
    return [
        (1, ts("2020-01-05 00:00:00"), "PETTY THEFT", "A", "STREET"),
        (2, ts("2020-01-06 00:00:00"), "PETTY THEFT", "B", "PATIO*"),
        (3, ts("2020-02-05 00:00:00"), "SIMPLE ASSAULT", "A", None),
        (4, None, "PETTY THEFT", None, "STREET"),
        (5, ts("2015-03-05 00:00:00"), "PETTY THEFT", "A", "STREET"),
        (6, ts("2020-01-07 00:00:00"), "PETTY THEFT", "A", "DRIVEWAY"),
        (6, ts("2020-01-07 00:00:00"), "PETTY THEFT", "A", "DRIVEWAY"),
        (7, ts("2021-06-01 12:00:00"), "VANDALISM", "C", "STREET"),
    ]


def _write_files(spark, folder, data, schema, chunks):
    os.makedirs(folder, exist_ok=True)
    step = max(1, len(data) // chunks)
    parts = [data[i:i + step] for i in range(0, len(data), step)]
    for i, part in enumerate(parts):
        spark.createDataFrame(part, schema).coalesce(1).write.parquet(os.path.join(folder, f"part-{i:03d}"))
    return parts


def _stream(spark, root, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(os.path.join(root, "*"))


def test_monthly_counts_survive_restart(spark, scratch):
    source = os.path.join(scratch, "crime")
    data = _crime_rows()
    first, second = data[:4], data[4:]
    _write_files(spark, source, first, CRIME_SCHEMA, 2)
    results, checkpoint = os.path.join(scratch, "results"), os.path.join(scratch, "checkpoint")
    q = sc.start_complete_aggregate(sc.monthly_crime_counts(_stream(spark, source, CRIME_SCHEMA)), results, checkpoint)
    q.awaitTermination()
    midway = rows(sc.read_result(spark, results))
    assert sum(r[2] for r in midway) == 3
    # More files arrive, including late rows; the job restarts from its checkpoint.
    for i, part in enumerate([second[:2], second[2:]]):
        spark.createDataFrame(part, CRIME_SCHEMA).coalesce(1).write.parquet(os.path.join(source, f"part-late-{i}"))
    q = sc.start_complete_aggregate(sc.monthly_crime_counts(_stream(spark, source, CRIME_SCHEMA)), results, checkpoint)
    q.awaitTermination()
    # Running again with nothing new changes nothing.
    q = sc.start_complete_aggregate(sc.monthly_crime_counts(_stream(spark, source, CRIME_SCHEMA)), results, checkpoint)
    q.awaitTermination()
    expected = trends.monthly_crime_counts(spark.createDataFrame(data, CRIME_SCHEMA))
    assert rows(sc.read_result(spark, results)) == rows(expected)


def test_streaming_pct_change_revises_successors(spark, scratch):
    source = os.path.join(scratch, "crime")
    data = _crime_rows()
    _write_files(spark, source, data, CRIME_SCHEMA, 4)
    results = os.path.join(scratch, "results")
    counts = sc.keyword_monthly_counts(_stream(spark, source, CRIME_SCHEMA))
    q = sc.start_complete_aggregate(counts, results, os.path.join(scratch, "ck"), sc.republish_pct_change)
    q.awaitTermination()
    expected = trends.crime_pct_change(spark.createDataFrame(data, CRIME_SCHEMA))
    assert rows(sc.read_result(spark, results)) == rows(expected)


def test_record_counts_stream(spark, scratch):
    crime_src, victim_src = os.path.join(scratch, "crime"), os.path.join(scratch, "victim")
    _write_files(spark, crime_src, _crime_rows(), CRIME_SCHEMA, 3)
    _write_files(spark, victim_src, [(1, 20, "B"), (1, 20, "B"), (99, None, None)], VICTIM_SCHEMA, 2)
    streams = {"crime": _stream(spark, crime_src, CRIME_SCHEMA), "victim": _stream(spark, victim_src, VICTIM_SCHEMA)}
    results = os.path.join(scratch, "results")
    q = sc.start_complete_aggregate(sc.record_counts(streams), results, os.path.join(scratch, "ck"),
                                    sc.record_counts_row(["crime", "victim", "patient", "covid_19"]))
    q.awaitTermination()
    assert [tuple(r) for r in sc.read_result(spark, results).collect()] == [(8, 3, 0, 0, 11)]


def test_victim_descent_counts_any_arrival_order(spark, scratch):
    crime_src, victim_src = os.path.join(scratch, "crime"), os.path.join(scratch, "victim")
    crimes = _crime_rows()
    victims = [(6, 30, "B"), (1, 20, "W"), (7, 40, None), (1, 21, "W"), (99, 50, "B"), (3, 33, "b"), (6, 31, "B")]
    # Victims of crime 6 arrive in the first victim file, crime 6 only in the last crime file.
    _write_files(spark, crime_src, crimes, CRIME_SCHEMA, 4)
    _write_files(spark, victim_src, victims, VICTIM_SCHEMA, 3)
    folder = os.path.join(scratch, "job")
    q = pairs.start_victim_descent_counts(
        _stream(spark, crime_src, CRIME_SCHEMA), _stream(spark, victim_src, VICTIM_SCHEMA), folder,
        key_range_width=3,
    )
    q.awaitTermination()
    expected = demographics.victim_descent_monthly_counts(
        spark.createDataFrame(crimes, CRIME_SCHEMA), spark.createDataFrame(victims, VICTIM_SCHEMA)
    )
    assert rows(pairs.read_result(spark, folder)) == rows(expected)
    # A restart with no new files keeps the result.
    q = pairs.start_victim_descent_counts(
        _stream(spark, crime_src, CRIME_SCHEMA), _stream(spark, victim_src, VICTIM_SCHEMA), folder,
        key_range_width=3,
    )
    q.awaitTermination()
    assert rows(pairs.read_result(spark, folder)) == rows(expected)


def test_replayed_batch_counts_once(spark, scratch):
    """Running one batch's writer twice (as after a failure) leaves the result unchanged."""
    crimes = spark.createDataFrame(_crime_rows(), CRIME_SCHEMA)
    victims = spark.createDataFrame([(1, 20, "W"), (6, 30, "B")], VICTIM_SCHEMA)
    batch = pairs.tag_sides(crimes, victims)
    folder = os.path.join(scratch, "job")
    writer = pairs._batch_writer(folder, key_range_width=4)
    writer(batch, 0)
    writer(batch, 0)
    got = rows(pairs.read_result(spark, folder))
    assert got == [(dt.date(2020, 1, 1), "B", 2), (dt.date(2020, 1, 1), "W", 1)]


def test_widely_spread_ids_take_few_files(spark, scratch):
    """A batch writes a few files per task however far apart its ids lie, and later batches find its rows."""
    day = dt.datetime(2020, 1, 5)
    ids = [i << 24 for i in range(-100, 200)]
    crimes = spark.createDataFrame([(i, day, "ARSON", "A", None) for i in ids], CRIME_SCHEMA)
    victims = spark.createDataFrame([(i, 20, "W") for i in ids], VICTIM_SCHEMA)
    folder = os.path.join(scratch, "job")
    writer = pairs._batch_writer(folder)
    writer(pairs.tag_sides(crimes, victims.limit(0)), 0)
    assert rows(pairs.read_result(spark, folder)) == []
    writer(pairs.tag_sides(crimes.filter(F.col("crime_id") == ids[7]), victims), 1)
    assert rows(pairs.read_result(spark, folder)) == [(dt.date(2020, 1, 1), "W", 301)]
    written = [f for _, _, files in os.walk(os.path.join(folder, "seen")) for f in files if f.endswith(".parquet")]
    assert len(written) <= 2 * 2 * 8


def test_stream_of_whole_table_matches_batch(spark, data_dir):
    from monthwise.streaming import jobs as stream_jobs

    location = os.path.join(data_dir, "sf0.001")
    got = stream_jobs.streaming_premise_counts(spark, location)
    from monthwise.plans import premises
    from monthwise.sources.tables import load_tables

    t = load_tables(spark, location)
    expected = premises.premise_vs_covid_change(t["crime"], t["covid_19"]).select(
        "month_start", "residential_count", "non_residential_count"
    )
    assert rows(got) == rows(expected)
    got = stream_jobs.streaming_record_counts(spark, location)
    expected = batch_counts.record_counts(t["crime"], t["victim"], t["patient"], t["covid_19"])
    assert rows(got) == rows(expected)

"""Streaming jobs of ``(spark, location)``: each reads its tables under ``location`` as
file streams, runs until every file present has been processed, and returns the
result table it maintains.

Progress and results stay in a lasting folder under the session's shared folder, so the
next run only reads files that arrived since. That folder belongs to one version of the
tables: when a table is replaced as a whole, the job starts afresh on the new one."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.plans import quality
from monthwise.session import job_folder
from monthwise.streaming import counts as sc
from monthwise.streaming import pairs


def _folder(spark: SparkSession, job: str, location: str, *names: str) -> str:
    """The job's lasting folder for the present versions of these tables."""
    return job_folder(spark, job, "|".join(sc.table_version(spark, location, name) for name in names))


def _run(spark: SparkSession, folder: str, aggregated: DataFrame, finish=None) -> DataFrame:
    results = os.path.join(folder, "results")
    query = sc.start_complete_aggregate(aggregated, results, os.path.join(folder, "checkpoint"), finish)
    query.awaitTermination()
    return sc.read_result(spark, results)


def streaming_monthly_crime_counts(spark: SparkSession, location: str) -> DataFrame:
    """Crimes per description and month, kept current as crime files arrive; late rows count in their own month."""
    return _run(spark, _folder(spark, "streaming_monthly_crime_counts", location, "crime"), sc.monthly_crime_counts(sc.table_stream(spark, location, "crime")))


def streaming_area_monthly_counts(spark: SparkSession, location: str) -> DataFrame:
    """Crimes per area and month, kept current as crime files arrive; late rows count in their own month."""
    return _run(spark, _folder(spark, "streaming_area_monthly_counts", location, "crime"), sc.area_monthly_counts(sc.table_stream(spark, location, "crime")))


def streaming_confirmed_case_counts(spark: SparkSession, location: str) -> DataFrame:
    """Laboratory-confirmed cases per month, kept current as case files arrive."""
    return _run(spark, _folder(spark, "streaming_confirmed_case_counts", location, "covid_19"), sc.confirmed_case_counts(sc.table_stream(spark, location, "covid_19")))


def streaming_premise_counts(spark: SparkSession, location: str) -> DataFrame:
    """Residential and non-residential crimes per month of the premise range, kept current."""
    return _run(spark, _folder(spark, "streaming_premise_counts", location, "crime"), sc.premise_counts(sc.table_stream(spark, location, "crime")))


def streaming_crime_pct_change(spark: SparkSession, location: str) -> DataFrame:
    """The keyword percent changes, republished after every batch so late rows revise their month and the next."""
    counts = sc.keyword_monthly_counts(sc.table_stream(spark, location, "crime"))
    return _run(spark, _folder(spark, "streaming_crime_pct_change", location, "crime"), counts, sc.republish_pct_change)


def streaming_record_counts(spark: SparkSession, location: str) -> DataFrame:
    """Row counts of the four tables and their total, kept current as all four receive files."""
    names = ["crime", "victim", "patient", "covid_19"]
    streams = {n: sc.table_stream(spark, location, n) for n in names}
    return _run(spark, _folder(spark, "streaming_record_counts", location, *names), sc.record_counts(streams), sc.record_counts_row(names))


def streaming_victim_descent_counts(spark: SparkSession, location: str) -> DataFrame:
    """Victims per month and descent from crime and victim streams arriving in any order."""
    # Progress in the older layout, one folder per id range, is left as it is; its files are counted afresh.
    folder = os.path.join(_folder(spark, "streaming_victim_descent_counts", location, "crime", "victim"), "by_side")
    query = pairs.start_victim_descent_counts(
        sc.table_stream(spark, location, "crime"), sc.table_stream(spark, location, "victim"), folder
    )
    query.awaitTermination()
    return pairs.read_result(spark, folder)


def upsert_crime_corrections(spark: SparkSession, location: str) -> DataFrame:
    """The current state of the crime records: of all rows with one id, the last that arrived. New files are
    applied to the state that earlier runs left."""
    folder = _folder(spark, "upsert_crime_corrections", location, "crime")
    crime = sc.table_stream(spark, location, "crime").select(
        "*", F.col("_metadata.file_modification_time").alias("source_time"),
        F.col("_metadata.file_path").alias("source_file"), F.col("_metadata.row_index").alias("source_row"),
    )

    def apply(batch: DataFrame, number: int) -> None:
        quality.apply_crime_corrections(spark, f"{folder}/state", batch, ["source_time", "source_file", "source_row"], number)

    query = crime.writeStream.option("checkpointLocation", f"{folder}/checkpoint").foreachBatch(apply).trigger(availableNow=True).start()
    query.awaitTermination()
    return quality.read_state(spark, f"{folder}/state")[1]

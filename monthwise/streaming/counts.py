"""Streaming monthly counts with Spark's state store."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from monthwise.functions import contains_any, month_label, month_start
from monthwise.functions.text import flag_membership
from monthwise.operators.filters import filter_date_range
from monthwise.operators.windows import lag_pct_change
from monthwise.sources.snapshots import file_stamp, is_file, latest_path, read_latest, write_version
from monthwise.sources.tables import SCHEMAS, table_path
from monthwise.vocabulary import CONFIRMED_STATUS, PREMISE_CRIME_RANGE, RESIDENTIAL_PREMISES, TREND_KEYWORDS


def table_version(spark: SparkSession, location: str, name: str) -> str:
    """A name for the table's present version; it changes when the table is replaced, not when files are added."""
    path = table_path(spark, location, name)
    path = latest_path(spark, path) or path
    return f"{path}@{file_stamp(spark, path)}" if is_file(spark, path) else path


def table_stream(spark: SparkSession, location: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Table ``name`` under ``location`` read as a file stream, files in arrival order.

    Of a table written in versions, only the latest finished one is streamed, so no row counts
    twice. A micro-batch takes all files that have arrived, or up to
    ``max_files_per_trigger``. The stream's schema is the declared one with the date
    column typed as found.
    """
    path = table_path(spark, location, name)
    path = latest_path(spark, path) or path
    found = spark.read.parquet(path).schema
    fields = [found[f.name] if f.name in found.fieldNames() else f for f in SCHEMAS[name].fields]
    schema = T.StructType(fields)
    if is_file(spark, path):
        # A file stream watches a folder or pattern; match exactly this one file.
        path = path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _publish(results: str, finish: Callable[[DataFrame], DataFrame] | None = None):
    def write(batch: DataFrame, batch_id: int) -> None:
        out = finish(batch) if finish else batch
        write_version(out, results, batch_id)

    return write


def read_result(spark: SparkSession, results: str) -> DataFrame:
    """The latest published result under ``results``."""
    version, table = read_latest(spark, results)
    if table is None:
        raise FileNotFoundError(f"no result published under {results} yet")
    return table


def start_complete_aggregate(
    aggregated: DataFrame,
    results: str,
    checkpoint: str,
    finish: Callable[[DataFrame], DataFrame] | None = None,
    available_now: bool = True,
    name: str | None = None,
) -> StreamingQuery:
    """Run a streaming aggregate in complete mode and publish the whole current result
    after every micro-batch as a new version under ``results`` (numbered by batch id).

    Readers take the latest complete version (:func:`read_result`), so they never see a
    half-written result; a batch replayed after a failure rewrites its own version with
    the same rows."""
    writer = (
        aggregated.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_publish(results, finish))
    )
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def monthly_crime_counts(crime: DataFrame) -> DataFrame:
    """Streaming crimes per description and month (NULL dates left out)."""
    dated = crime.filter(F.col("date_").isNotNull())
    return dated.groupBy("crime_code_description", month_start("date_").alias("month_start")).agg(
        F.count(F.lit(1)).alias("num_crimes")
    )


def area_monthly_counts(crime: DataFrame) -> DataFrame:
    """Streaming crimes per area and month (NULL dates left out)."""
    dated = crime.filter(F.col("date_").isNotNull())
    return dated.groupBy("area_name", month_start("date_").alias("month_start")).agg(
        F.count(F.lit(1)).alias("num_crimes")
    )


def confirmed_case_counts(covid_19: DataFrame) -> DataFrame:
    """Streaming laboratory-confirmed cases per month."""
    rows = covid_19.filter(F.col("case_date").isNotNull() & (F.col("current_status") == CONFIRMED_STATUS))
    return rows.groupBy(month_start("case_date").alias("month_start")).agg(
        F.count(F.lit(1)).alias("confirmed_cases")
    )


def premise_counts(crime: DataFrame, start=PREMISE_CRIME_RANGE[0], end=PREMISE_CRIME_RANGE[1]) -> DataFrame:
    """Streaming residential and non-residential crimes per month of the range."""
    rows = filter_date_range(crime, "date_", start, end)
    residential = flag_membership("premise_code_description", RESIDENTIAL_PREMISES)
    return rows.groupBy(month_start("date_").alias("month_start")).agg(
        F.count_if(F.coalesce(residential, F.lit(False))).alias("residential_count"),
        F.count_if(F.coalesce(~residential, F.lit(False))).alias("non_residential_count"),
    )


def keyword_monthly_counts(crime: DataFrame, keywords=TREND_KEYWORDS) -> DataFrame:
    """Streaming counts behind the keyword percent changes, NULL months included."""
    rows = crime.filter(contains_any("crime_code_description", keywords))
    return rows.groupBy("crime_code_description", month_start("date_").alias("month_start")).agg(
        F.count(F.lit(1)).alias("num_crimes")
    )


def republish_pct_change(counts: DataFrame) -> DataFrame:
    """The percent changes of the current counts: every month whose count or whose
    predecessor's count changed is recomputed, because the whole result is rebuilt
    from the (bounded) monthly counts."""
    changes = lag_pct_change(counts, ["crime_code_description"], "month_start", "num_crimes")
    return changes.select(
        "crime_code_description", "month_start", month_label("month_start").alias("month_label"),
        "num_crimes", "percent_change",
    )


def record_counts(streams: dict[str, DataFrame]) -> DataFrame:
    """Streaming row counts per table, one row per table seen so far."""
    tagged = [df.select(F.lit(name).alias("table_name")) for name, df in streams.items()]
    unioned = tagged[0]
    for other in tagged[1:]:
        unioned = unioned.unionByName(other)
    return unioned.groupBy("table_name").agg(F.count(F.lit(1)).alias("n"))


def record_counts_row(names: list[str]) -> Callable[[DataFrame], DataFrame]:
    """Fold per-table counts into the one-row result with a total."""
    def finish(counts: DataFrame) -> DataFrame:
        per_table: list[Column] = [
            F.coalesce(F.sum(F.when(F.col("table_name") == n, F.col("n"))), F.lit(0).cast("long")).alias(
                "covid19" if n == "covid_19" else n
            )
            for n in names
        ]
        row = counts.agg(*per_table)
        cols = ["covid19" if n == "covid_19" else n for n in names]
        return row.select(*cols, sum((F.col(c) for c in cols), F.lit(0).cast("long")).alias("total"))

    return finish

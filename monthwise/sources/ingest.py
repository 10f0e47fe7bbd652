"""Ingest: read a source with the declared schema and write an analysis-ready table.

A source is any DataFrame (files, a JDBC read). Its columns are checked before any
write: a missing column or one that cannot be read as the declared type stops the job.
Rows are copied unchanged, one output row per source row. Tables with a date gain a
``month_start`` column; the crime and case tables are written partitioned by it, so a
date-bounded analysis reads only the months it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from monthwise.functions import month_start
from monthwise.sources.jdbc import read_jdbc
from monthwise.sources.manifests import publish_manifest, read_manifest
from monthwise.sources.snapshots import latest_version, snapshot_path, write_next
from monthwise.sources.tables import RELEASES, SCHEMAS, SchemaError

_READABLE: dict[type, tuple[str, ...]] = {
    T.LongType: ("tinyint", "smallint", "int", "bigint"),
    T.IntegerType: ("tinyint", "smallint", "int"),
    T.StringType: ("string",),
    T.TimestampNTZType: ("date", "timestamp_ntz"),
    T.DateType: ("date",),
}

DATE_COLUMNS = {"crime": "date_", "covid_19": "case_date"}


def declared(name: str, source: DataFrame) -> DataFrame:
    """``source`` as table ``name``'s declared schema, or :class:`SchemaError`."""
    schema = SCHEMAS[name]
    problems = []
    for field in schema.fields:
        if field.name not in source.columns:
            problems.append(f"{field.name} is missing")
            continue
        found = source.schema[field.name].dataType.simpleString()
        if found not in _READABLE[type(field.dataType)]:
            problems.append(f"{field.name} has type {found}, not readable as {field.dataType.simpleString()}")
    if problems:
        raise SchemaError(f"source of {name}: " + "; ".join(problems))
    return source.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def prepare(name: str, source: DataFrame) -> DataFrame:
    """Declared columns plus ``month_start`` for the dated tables."""
    table = declared(name, source)
    if name in DATE_COLUMNS:
        table = table.withColumn("month_start", month_start(DATE_COLUMNS[name]))
    return table


def ingest_table(name: str, source: DataFrame, target: str) -> str:
    """Write ``source`` as table ``name`` under the table root ``target`` and return the
    folder written.

    Each run publishes a new version of the table (``monthwise.sources.snapshots``):
    readers, including :func:`monthwise.sources.tables.scan_table`, see the latest
    finished one, so a rerun replaces the table without deleting anything and a failed
    run leaves the previous version in place. Month-partitioned tables are rebalanced on
    the month first: adaptive execution gathers each month into partitions of the
    advisory size (splitting a large month), so each month folder gets a few large files
    instead of one small file per task.
    """
    return _write(name, prepare(name, source), target)


def publish_together(sources: dict[str, DataFrame], location: str) -> dict[str, str]:
    """Write ``sources`` (table name to DataFrame) and publish them under ``location`` as one release.

    All sources are checked before anything is written. Readers of ``location`` keep the earlier release until
    every table is complete, then change to this one at once; any failure leaves the earlier one in place. A
    rerun publishes the tables anew. Returns the folders of the tables.
    """
    location = location.rstrip("/")
    tables = {name: prepare(name, source) for name, source in sources.items()}
    spark = next(iter(sources.values())).sparkSession
    version, _ = read_manifest(spark, f"{location}/{RELEASES}")
    folders = {name: _write(name, table, f"{location}/{name}") for name, table in tables.items()}
    publish_manifest(spark, f"{location}/{RELEASES}", version, folders)
    return folders


def _write(name: str, table: DataFrame, target: str) -> str:
    """Write a prepared table as the next version under ``target``; month folders get a few large files."""
    partition_by: tuple[str, ...] = ()
    if name in DATE_COLUMNS:
        table = table.hint("rebalance", "month_start")
        partition_by = ("month_start",)
    spark = table.sparkSession
    version = write_next(table, target, latest_version(spark, target), partition_by=partition_by)
    return snapshot_path(spark, target, version)


def ingest_from_jdbc(
    spark,
    name: str,
    url: str,
    table_or_query: str,
    target: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> str:
    """Read table ``name`` from a database (in parallel range queries when a partition
    column is given) and write it like :func:`ingest_table`."""
    source = read_jdbc(
        spark, url, table_or_query, properties, partition_column, lower_bound, upper_bound, num_partitions
    )
    return ingest_table(name, source, target)

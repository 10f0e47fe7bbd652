"""The input tables: declared schemas, schema checks and scans.

``scan_table`` reads a table's Parquet files, checks the columns the analyses use and
returns only those columns with canonical types, so every later projection and filter
is pruned and pushed into the Parquet reader.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from monthwise.sources.manifests import read_manifest
from monthwise.sources.snapshots import latest_path

TABLE_NAMES: tuple[str, ...] = ("crime", "victim", "covid_19", "patient")

# Declared schemas of the ingested tables.
CRIME_SCHEMA = T.StructType(
    [
        T.StructField("crime_id", T.LongType()),
        T.StructField("date_", T.TimestampNTZType()),
        T.StructField("crime_code_description", T.StringType()),
        T.StructField("area_name", T.StringType()),
        T.StructField("premise_code_description", T.StringType()),
    ]
)
VICTIM_SCHEMA = T.StructType(
    [
        T.StructField("victim_of", T.LongType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("descent", T.StringType()),
    ]
)
CASE_SCHEMA = T.StructType(
    [
        T.StructField("case_id", T.LongType()),
        T.StructField("case_date", T.DateType()),
        T.StructField("current_status", T.StringType()),
    ]
)
PATIENT_SCHEMA = T.StructType(
    [
        T.StructField("infected_case", T.LongType()),
        T.StructField("age_group", T.StringType()),
    ]
)
REPORT_SCHEMA = T.StructType(
    [
        T.StructField("reported_crime", T.LongType()),
        T.StructField("date_reported", T.DateType()),
    ]
)
OUTCOME_SCHEMA = T.StructType(
    [
        T.StructField("outcome_of", T.LongType()),
        T.StructField("hospitalized", T.StringType()),
        T.StructField("ethnicity", T.StringType()),
    ]
)
SCHEMAS: dict[str, T.StructType] = {
    "crime": CRIME_SCHEMA,
    "victim": VICTIM_SCHEMA,
    "covid_19": CASE_SCHEMA,
    "patient": PATIENT_SCHEMA,
    "crime_report": REPORT_SCHEMA,
    "case_outcome": OUTCOME_SCHEMA,
}

CATALOG_PREFIX = "catalog:"
# Folder with the manifests of tables published together.
RELEASES = "_releases"

_DATE_TYPES = ("date", "timestamp_ntz")
# (table, column, accepted types, expected-type text, kind) for the 13 columns used.
EXPECTED_COLUMNS: tuple[tuple[str, str, tuple[str, ...], str, str], ...] = (
    ("crime", "crime_id", ("bigint",), "bigint", "integer"),
    ("crime", "date_", _DATE_TYPES, "date or timestamp_ntz", "date"),
    ("crime", "crime_code_description", ("string",), "string", "string"),
    ("crime", "area_name", ("string",), "string", "string"),
    ("crime", "premise_code_description", ("string",), "string", "string"),
    ("victim", "victim_of", ("bigint",), "bigint", "integer"),
    ("victim", "age", ("int",), "int", "integer"),
    ("victim", "descent", ("string",), "string", "string"),
    ("covid_19", "case_id", ("bigint",), "bigint", "integer"),
    ("covid_19", "case_date", _DATE_TYPES, "date or timestamp_ntz", "date"),
    ("covid_19", "current_status", ("string",), "string", "string"),
    ("patient", "infected_case", ("bigint",), "bigint", "integer"),
    ("patient", "age_group", ("string",), "string", "string"),
)
# The same for the tables that only some analyses need.
REPORT_AND_OUTCOME_COLUMNS: tuple[tuple[str, str, tuple[str, ...], str, str], ...] = (
    ("crime_report", "reported_crime", ("bigint",), "bigint", "integer"),
    ("crime_report", "date_reported", ("date",), "date", "date"),
    ("case_outcome", "outcome_of", ("bigint",), "bigint", "integer"),
    ("case_outcome", "hospitalized", ("string",), "string", "string"),
    ("case_outcome", "ethnicity", ("string",), "string", "string"),
)

_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")

SCHEMA_CHECK_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("expected_type", T.StringType()),
        T.StructField("found_type", T.StringType()),
        T.StructField("ok", T.BooleanType()),
    ]
)


class SchemaError(ValueError):
    """A table lacks a column the analyses use, or holds it in an unreadable type."""


def released_paths(spark: SparkSession, location: str) -> dict[str, str]:
    """Folders of the tables that were last published together under ``location``; empty if none were."""
    return read_manifest(spark, f"{location.rstrip('/')}/{RELEASES}")[1]


def table_path(spark: SparkSession, location: str, name: str) -> str:
    """Path of table ``name`` under ``location``, in any storage Spark reads: the folder of the latest release,
    or else ``<name>.parquet`` or ``<name>/``."""
    if location.startswith(CATALOG_PREFIX):
        raise ValueError(f"{location} names a catalog; this job follows files and needs a folder of tables")
    released = released_paths(spark, location)
    if name in released:
        return released[name]
    candidate, folder = (f"{location.rstrip('/')}/{x}" for x in (f"{name}.parquet", name))
    return folder if not _exists(spark, candidate) and _exists(spark, folder) else candidate


def _exists(spark: SparkSession, path: str) -> bool:
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def check_columns(schemas: dict[str, T.StructType], columns=EXPECTED_COLUMNS) -> list[tuple[str, str, str, str | None, bool]]:
    """One ``(table, column, expected, found, ok)`` entry per expected column."""
    rows = []
    for table, column, accepted, expected, kind in columns:
        found = None
        schema = schemas.get(table)
        if schema is not None and column in schema.fieldNames():
            found = schema[column].dataType.simpleString()
        ok = found is not None and (found in accepted or (kind == "integer" and found in _INTEGER_TYPES))
        rows.append((table, column, expected, found, ok))
    return rows


def schema_check(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """The 13-row column check of the four tables as found."""
    rows = check_columns({name: df.schema for name, df in tables.items()})
    return spark.createDataFrame(rows, SCHEMA_CHECK_SCHEMA)


def require_columns(name: str, df: DataFrame) -> None:
    """Raise :class:`SchemaError` when ``df`` fails the check for table ``name``."""
    checks = check_columns({name: df.schema}, EXPECTED_COLUMNS + REPORT_AND_OUTCOME_COLUMNS)
    bad = [r for r in checks if r[0] == name and not r[4]]
    if bad:
        detail = ", ".join(f"{t}.{c} (expected {e}, found {f})" for t, c, e, f, _ in bad)
        raise SchemaError(f"table {name} is not usable: {detail}")


def conform(name: str, df: DataFrame) -> DataFrame:
    """Select the used columns of table ``name`` with canonical types.

    Id columns become bigint and age int; dates keep their DATE or TIMESTAMP_NTZ type.
    """
    require_columns(name, df)
    out = []
    # An ingested table's month partition column is kept so date filters can prune it.
    extra = [F.col("month_start")] if "month_start" in df.columns and name in ("crime", "covid_19") else []
    for field in SCHEMAS[name].fields:
        found = df.schema[field.name].dataType
        if isinstance(field.dataType, (T.LongType, T.IntegerType)) and found != field.dataType:
            out.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            out.append(F.col(field.name))
    return df.select(*out, *extra)


# Inferred schemas of single-file tables, keyed by (path, length, modification time).
_FILE_SCHEMAS: dict[tuple[str, int, int], T.StructType] = {}


def _file_key(spark: SparkSession, path: str) -> tuple[str, int, int] | None:
    """Identity of a single file through Hadoop's file-system API; None for folders or
    missing paths (a folder's timestamp does not track its files on object stores)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return None
    status = fs.getFileStatus(hpath)
    if not status.isFile():
        return None
    return (str(status.getPath()), int(status.getLen()), int(status.getModificationTime()))


def read_raw(spark: SparkSession, location: str, name: str) -> DataFrame:
    """The table's files as found, without checks.

    Spark infers a Parquet schema with a small job that reads file footers; for a
    single-file table the result is kept per (path, length, modification time), so
    repeated reads of an unchanged file skip that job.
    """
    if location.startswith(CATALOG_PREFIX):
        database = location[len(CATALOG_PREFIX):].strip(".")
        return spark.table(f"{database}.{name}" if database else name)
    return _read_path(spark, table_path(spark, location, name))


def _read_path(spark: SparkSession, path: str) -> DataFrame:
    latest = latest_path(spark, path)
    if latest is not None:
        # A versioned table root (written by ingest): read its latest finished version.
        return spark.read.parquet(latest)
    key = _file_key(spark, path)
    if key is None:
        return spark.read.parquet(path)
    schema = _FILE_SCHEMAS.get(key)
    if schema is None:
        df = spark.read.parquet(path)
        _FILE_SCHEMAS[key] = df.schema
        return df
    return spark.read.schema(schema).parquet(path)


def scan_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read table ``name`` under ``location``, checked and conformed.

    ``location`` is a folder of Parquet tables, or ``catalog:`` / ``catalog:<database>``
    for tables registered in the session's catalog (metastore tables or views).
    """
    return conform(name, read_raw(spark, location, name))


def load_tables(spark: SparkSession, location: str, names=TABLE_NAMES) -> dict[str, DataFrame]:
    """Scan several tables; any failed check stops before a query runs.

    Tables published together are all taken from the same release, even while a newer one appears.
    """
    released = {} if location.startswith(CATALOG_PREFIX) else released_paths(spark, location)
    return {
        name: conform(name, _read_path(spark, released[name])) if name in released else scan_table(spark, location, name) for name in names
    }

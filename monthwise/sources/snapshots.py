"""Versioned snapshots of a table.

A table lives under one root folder as ``v=<number>.<attempt>`` subfolders, each a
complete copy written by one update. Readers take the highest version whose write
finished (Spark's ``_SUCCESS`` marker); between attempts of the same version, which hold
the same rows, the last name wins. Every write goes to a new folder, so an update never
removes or overwrites anything: a failed attempt leaves an unfinished folder that no
reader uses, and a rerun "replaces" the table by publishing a newer version. Folders are
listed through Hadoop's file-system API, so the root can be on any storage Spark reads.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

_PREFIX = "v="


def _fs(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path, jvm


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file, in any storage Spark reads."""
    fs, found, _ = _fs(spark, path)
    return bool(fs.exists(found) and fs.getFileStatus(found).isFile())


def file_stamp(spark: SparkSession, path: str) -> str:
    """Length and modification time of a file: another stamp, other content."""
    fs, found, _ = _fs(spark, path)
    status = fs.getFileStatus(found)
    return f"{status.getLen()}-{status.getModificationTime()}"


def _version_of(name: str) -> int | None:
    if not name.startswith(_PREFIX):
        return None
    number = name[len(_PREFIX):].split(".", 1)[0]
    return int(number) if number.isdigit() else None


def _complete_versions(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    """(version, folder path) of every finished write under ``root``."""
    fs, path, jvm = _fs(spark, root)
    if not fs.exists(path) or not fs.getFileStatus(path).isDirectory():
        return []
    found = []
    for status in fs.listStatus(path):
        version = _version_of(status.getPath().getName())
        if version is None or not status.isDirectory():
            continue
        if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found.append((version, str(status.getPath())))
    return found


def latest_version(spark: SparkSession, root: str) -> int | None:
    """Highest finished version under ``root``; None when there is none."""
    found = _complete_versions(spark, root)
    return max(v for v, _ in found) if found else None


def latest_path(spark: SparkSession, root: str) -> str | None:
    """Folder of the highest finished version under ``root``; None when there is none."""
    found = _complete_versions(spark, root)
    return max(found)[1] if found else None


def read_latest(spark: SparkSession, root: str, fmt: str = "parquet") -> tuple[int | None, DataFrame | None]:
    """The latest finished version and its table (None, None when empty)."""
    found = _complete_versions(spark, root)
    if not found:
        return None, None
    version, path = max(found)
    return version, spark.read.format(fmt).load(path)


def write_version(
    df: DataFrame, root: str, version: int, fmt: str = "parquet", partition_by: tuple[str, ...] = (), **options: str
) -> str:
    """Write ``df`` as ``version`` into a new folder of its own and return the folder.

    Writing the same version again (a retried batch) adds another folder with the same
    rows; readers pick one of them.
    """
    path = f"{root.rstrip('/')}/{_PREFIX}{version:08d}.{uuid.uuid4().hex[:12]}"
    writer = df.write.format(fmt).options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def write_next(df: DataFrame, root: str, after: int | None, **kwargs) -> int:
    """Write ``df`` as the version after ``after``; returns the new version."""
    version = 1 if after is None else after + 1
    write_version(df, root, version, **kwargs)
    return version


def snapshot_path(spark: SparkSession, root: str, version: int) -> str:
    """Folder of a finished ``version`` under ``root``."""
    matches = [p for v, p in _complete_versions(spark, root) if v == version]
    if not matches:
        raise FileNotFoundError(f"no finished version {version} under {root}")
    return max(matches)

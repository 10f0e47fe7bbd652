"""Manifests: small numbered files that say which folders make up a state.

Data is written to new folders first and counts only once a manifest names it, so a state appears as a whole or
not at all. A version number can be taken once: of two writers that started from the same version, the
second gets :class:`StaleState` instead of undoing the first one's work. This relies on the storage to refuse a
rename onto an existing file, as HDFS does.
"""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession

_ENDING = ".json"


class StaleState(RuntimeError):
    """Another writer published this version first; read the new state and start again."""


def read_manifest(spark: SparkSession, root: str) -> tuple[int, dict[str, Any]]:
    """The latest version under ``root`` and its content; 0 and an empty one if there is none."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(root)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return 0, {}
    names = [status.getPath().getName() for status in files.listStatus(folder)]
    versions = [int(n[: -len(_ENDING)]) for n in names if n.endswith(_ENDING) and n[: -len(_ENDING)].isdigit()]
    if not versions:
        return 0, {}
    opened = files.open(jvm.org.apache.hadoop.fs.Path(folder, f"{max(versions):010d}{_ENDING}"))
    try:
        return max(versions), json.loads(bytes(opened.readAllBytes()))
    finally:
        opened.close()


def publish_manifest(spark: SparkSession, root: str, after: int, content: dict[str, Any]) -> int:
    """Publish ``content`` as the version that follows ``after`` and return its number."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    target = jvm.org.apache.hadoop.fs.Path(root, f"{after + 1:010d}{_ENDING}")
    draft = jvm.org.apache.hadoop.fs.Path(root, f"draft-{uuid.uuid4().hex}")
    files = target.getFileSystem(conf)
    opened = files.create(draft, False)
    opened.write(bytearray(json.dumps(content, indent=1).encode()))
    opened.close()
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(files.getUri(), conf)
    options = spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    try:
        context.rename(files.makeQualified(draft), files.makeQualified(target), options)
    except Exception as error:
        files.delete(draft, False)
        if files.exists(target):
            raise StaleState(f"version {after + 1} of {root} already exists") from error
        raise
    return after + 1

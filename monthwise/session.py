"""Session set-up and shared folders.

Work that must outlive a task (written tables, streaming checkpoints, cut lineage)
goes under the shared folder the cluster names in ``spark.checkpoint.dir``. The
library reads that setting from the session and never picks a folder itself.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings for the analyses: adaptive execution re-plans joins and partition counts
# from runtime sizes and splits skewed join partitions; the ANSI mode is kept.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Checkpointed intermediate results are removed once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "monthwise", **conf: str) -> SparkSession:
    """Create or get a session with :data:`RECOMMENDED_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared work folder (``spark.checkpoint.dir``)."""
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; start the session with a shared folder for written tables "
            "and streaming checkpoints"
        )
    return configured.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared checkpoint folder.

    For small intermediate results (monthly aggregates) that several branches of one
    query read: without it Spark would recompute them, scanning the input again for each
    branch. The data survives executor loss, and the lineage is cut.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def job_folder(spark: SparkSession, job: str, location: str) -> str:
    """The lasting folder of ``job`` for the tables at ``location``; a rerun finds what it wrote before."""
    base = spark.conf.get("monthwise.output.dir", None) or os.path.join(shared_dir(spark), "monthwise")
    return os.path.join(base, job, hashlib.sha256(location.rstrip("/").encode()).hexdigest()[:16])


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared folder."""
    base = spark.conf.get("monthwise.output.dir", None) or os.path.join(shared_dir(spark), "monthwise")
    return os.path.join(base, job, uuid.uuid4().hex)

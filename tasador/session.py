"""Session-level settings the jobs rely on.

Jobs never choose a machine-local folder on their own: tables, checkpoints and
models live under the shared folder the cluster names in ``spark.checkpoint.dir``
(or under ``spark.tasador.warehouse`` when a deployment sets one).
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "spark.tasador.warehouse"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by the session for checkpoints and job output."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError(
        "Set spark.checkpoint.dir (a folder every executor can reach) before running jobs"
    )


def warehouse(spark: SparkSession) -> str:
    """Root under which the jobs store their layered tables."""
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    if configured:
        return configured.rstrip("/")
    return shared_dir(spark) + "/tasador-warehouse"


def scratch(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/tasador-runs/{purpose}-{uuid.uuid4().hex[:12]}"


def configure(spark: SparkSession) -> SparkSession:
    """Settings every job expects: UTC wall-clock times and adaptive execution."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    return spark

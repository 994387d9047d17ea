"""Training run records: one row per logged metric or parameter, appended
to a runs table so earlier runs stay."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RUN_SCHEMA = "run_id string, run_name string, recorded_at timestamp, kind string, name string, value string"


def record_run(spark: SparkSession, runs_path: str, run_name: str,
               metrics: dict[str, float], params: dict[str, str]) -> DataFrame:
    """Appends a run's metrics and parameters; returns this run's rows."""
    run_id = uuid.uuid4().hex
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    rows = [(run_id, run_name, now, "metric", k, None if v is None else repr(float(v)))
            for k, v in metrics.items()]
    rows += [(run_id, run_name, now, "param", k, str(v)) for k, v in params.items()]
    spark.createDataFrame(rows, RUN_SCHEMA).write.mode("append").parquet(runs_path)
    return spark.read.parquet(runs_path).where(F.col("run_id") == run_id) \
        .select("run_name", "kind", "name", "value")

"""Streaming run log: node results become run-log rows, and failures become alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillkit.operators.runlog import log_run_results
from tillkit.sources.schemas import RUN_LOG
from tillkit.streaming.common import read_stream, run_until_caught_up

ALERT_STATUSES = ("error", "fail")
ALERT_COLUMNS = ["invocation_id", "node_index", "job_name", "status", "message", "completed_at"]


def run_log_stream_append(spark: SparkSession, source_dir: str, log_dir: str,
                          checkpoint_dir: str) -> DataFrame:
    """Append run-log rows for node results as they land; returns the stored log.

    The file sink commits each batch's files atomically in its metadata log, so a
    restart neither loses nor repeats a batch; readers see committed files only.
    """
    results = read_stream(spark, source_dir, "node_results")
    query = (log_run_results(results).writeStream.format("parquet")
             .option("path", log_dir).option("checkpointLocation", checkpoint_dir)
             .outputMode("append").trigger(availableNow=True).start())
    run_until_caught_up(query)
    return spark.read.schema(RUN_LOG).parquet(log_dir)


def failure_alert_stream(spark: SparkSession, source_dir: str, alert_dir: str,
                         checkpoint_dir: str) -> DataFrame:
    """One alert row per node result whose status is 'error' or 'fail' (repeats alert again)."""
    results = read_stream(spark, source_dir, "node_results")
    alerts = results.where(F.col("status").isin(*ALERT_STATUSES)).select(*ALERT_COLUMNS)
    query = (alerts.writeStream.format("parquet").option("path", alert_dir)
             .option("checkpointLocation", checkpoint_dir).outputMode("append")
             .trigger(availableNow=True).start())
    run_until_caught_up(query)
    return spark.read.parquet(alert_dir)

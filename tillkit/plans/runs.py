"""Run-log jobs: logging node results and external runs, and the history reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tillkit.operators import marts, runlog
from tillkit.plans.build import build_facts, staged
from tillkit.sources.raw import RawTables, read_source
from tillkit.sources.storage import new_run_dir

RETENTION_TODAY = dt.date(2026, 6, 1)
RETENTION_DAYS = 90
LOAD_STATS_JOB = "fact_orders"


def run_results_logging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a run's node results to a run log (created if missing) in one write."""
    log = runlog.RunLog(spark, new_run_dir(spark, "run_results_logging") + "/job_run_log")
    log.append(runlog.log_run_results(read_source(spark, data_dir, "node_results")))
    return log.read()


def manual_run_logging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append externally reported runs to a run log as typed rows."""
    log = runlog.RunLog(spark, new_run_dir(spark, "manual_run_logging") + "/job_run_log")
    log.append(runlog.log_job_events(read_source(spark, data_dir, "job_events")))
    return log.read()


def _history(spark: SparkSession, data_dir: str, ordered: bool = True) -> DataFrame:
    return runlog.job_run_history(read_source(spark, data_dir, "job_run_log"), ordered=ordered)


def job_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return _history(spark, data_dir).select(*runlog.HISTORY_COLUMNS)


def job_load_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return runlog.job_load_stats(_history(spark, data_dir, ordered=False), LOAD_STATS_JOB)


def recent_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return runlog.recent_runs(_history(spark, data_dir, ordered=False))


def failed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return runlog.failed_runs(_history(spark, data_dir, ordered=False))


def job_performance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return runlog.job_performance_summary(_history(spark, data_dir, ordered=False))


def daily_run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return runlog.daily_run_outcomes(_history(spark, data_dir, ordered=False))


def job_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    return runlog.job_outages(_history(spark, data_dir, ordered=False))


def model_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of every model a full nightly build produces."""
    raw = RawTables(spark, data_dir)
    stg = staged(spark, data_dir)
    items, orders = build_facts(spark, data_dir)
    return runlog.table_row_counts({
        "raw_products": raw.raw_products, "raw_stores": raw.raw_stores,
        "raw_supplies": raw.raw_supplies, "stg_customer": stg.customers,
        "stg_orders": stg.orders, "stg_order_items": stg.items, "stg_products": stg.products,
        "stg_stores": stg.stores, "stg_supplies": stg.supplies, "fact_order_items": items,
        "fact_orders": orders, "time_spine": marts.time_spine(spark)})


_HISTORY_SQL = """
WITH h AS (
  SELECT job_run_id,
         CAST(timezone('Australia/Sydney', timezone('UTC', run_started_at)) AS TIMESTAMP)
           AS run_started_at_local,
         job_name, job_type, status, rows_affected AS incremental_output,
         target_rows AS total_output,
         CASE WHEN job_type = 'seed' THEN 'FULL LOAD (SEED)'
              WHEN is_full_refresh THEN 'FULL REFRESH'
              WHEN materialization_type = 'incremental' THEN 'INCREMENTAL LOAD'
              WHEN materialization_type = 'table' THEN 'FULL LOAD (TABLE)'
              WHEN materialization_type = 'view' THEN 'VIEW (VIRTUAL)'
              ELSE upper(materialization_type) END AS load_strategy,
         destination_table, adapter_response, error_message, run_duration_seconds AS duration,
         invocation_id, run_started_at,
         CAST(timezone('Australia/Sydney', timezone('UTC', run_started_at)) AS DATE) AS run_date,
         CASE WHEN status IN ('fail', 'error', 'failure') THEN 1 ELSE 0 END AS is_failure,
         CASE WHEN status IN ('success', 'pass') THEN 1 ELSE 0 END AS is_success,
         target_name
  FROM job_run_log WHERE job_run_id IS NOT NULL)
"""

JOB_RUN_HISTORY_SQL = _HISTORY_SQL + """
SELECT * EXCLUDE (target_name) FROM h ORDER BY run_started_at DESC NULLS FIRST, job_run_id
"""

JOB_LOAD_STATS_SQL = _HISTORY_SQL + """
SELECT run_started_at, load_strategy, incremental_output, total_output FROM h
WHERE job_name = 'fact_orders' ORDER BY run_started_at DESC NULLS FIRST, job_run_id
"""

FAILED_RUNS_SQL = _HISTORY_SQL + """
SELECT job_name, error_message, run_started_at, job_run_id FROM h WHERE is_failure = 1
ORDER BY run_started_at DESC NULLS FIRST, job_run_id
"""

JOB_PERFORMANCE_SUMMARY_SQL = _HISTORY_SQL + """
SELECT job_name, count(*) AS total_runs, CAST(sum(is_success) AS BIGINT) AS successful_runs,
       CAST(round(avg(duration), 2) AS DECIMAL(38,2)) AS avg_sec
FROM h GROUP BY job_name ORDER BY total_runs DESC
"""

DAILY_RUN_OUTCOMES_SQL = _HISTORY_SQL + """
SELECT run_date, target_name, count(*) AS runs, CAST(sum(is_failure) AS BIGINT) AS failures,
       CAST(sum(is_success) AS BIGINT) AS successes,
       CAST(sum(duration) AS DECIMAL(38,6)) AS total_seconds
FROM h GROUP BY 1, 2
"""

RUN_RESULTS_LOGGING_SQL = """
SELECT invocation_id || '_' || job_name || '_' || CAST(node_index AS VARCHAR) AS job_run_id,
       run_started_at, completed_at AS run_completed_at, job_name, resource_type AS job_type,
       status,
       CASE WHEN status IN ('error', 'fail', 'warn') THEN coalesce(message, '') END AS error_message,
       CASE WHEN status NOT IN ('error', 'fail', 'warn') THEN coalesce(message, '') END
         AS adapter_response,
       rows_affected, CAST(NULL AS BIGINT) AS target_rows,
       CAST(execution_time AS DECIMAL(18,6)) AS run_duration_seconds, invocation_id, target_name,
       coalesce(replace(relation_name, '"', ''), job_name) AS destination_table,
       coalesce(materialized, resource_type) AS materialization_type, is_full_refresh,
       original_file_path AS source_file_path
FROM node_results
"""

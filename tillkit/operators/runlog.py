"""The run log: a typed, append-only table of job runs, and the reports over it.

The log lives in a :class:`~tillkit.sources.storage.StoredTable`. Appends add files
to the current version in one write; pruning writes a new version. The history
view converts UTC start times to a local zone with ``convert_timezone`` on
``timestamp_ntz`` values, so the session time zone never changes a result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType, LongType, StringType

from tillkit.sources.schemas import RUN_LOG
from tillkit.sources.storage import StoredTable

RUN_LOG_COLUMNS = [f.name for f in RUN_LOG.fields]
FAILURE_STATUSES = ("fail", "error", "failure")
SUCCESS_STATUSES = ("success", "pass")
MESSAGE_AS_ERROR = ("error", "fail", "warn")
DEFAULT_ZONE = "Australia/Sydney"

HISTORY_COLUMNS = ["job_run_id", "run_started_at_local", "job_name", "job_type", "status",
                   "incremental_output", "total_output", "load_strategy", "destination_table",
                   "adapter_response", "error_message", "duration", "invocation_id",
                   "run_started_at", "run_date", "is_failure", "is_success"]


def empty_run_log(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], RUN_LOG)


def conform(df: DataFrame) -> DataFrame:
    """Cast and order columns to the 17-column log schema (missing ones become NULL)."""
    present = set(df.columns)
    return df.select(*[(F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType)
                       .alias(f.name) for f in RUN_LOG.fields])


class RunLog:
    """The stored run log at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.table = StoredTable(spark, path)

    def init(self) -> bool:
        """Create the empty typed log if missing; never touch an existing one."""
        return self.table.create_if_missing(empty_run_log(self.spark))

    def append(self, rows: DataFrame) -> None:
        """Append rows in one write, creating the log first if it is missing."""
        self.init()
        self.table.append(conform(rows))

    def read(self) -> DataFrame:
        return self.table.read()

    def prune(self, today: dt.date, days: int = 90) -> DataFrame:
        """Rewrite the log without runs started before midnight ``days`` before ``today``."""
        self.init()
        kept = prune_run_log(self.read(), today, days)
        self.table.overwrite(kept)
        return self.read()


def log_run_results(results: DataFrame, target_rows: DataFrame | None = None) -> DataFrame:
    """Run-log rows for a run's node results, one per result.

    ``target_rows`` (optional ``job_name, target_rows``) fills the row count of
    models and seeds that succeeded; every other row gets NULL.
    """
    msg = F.coalesce(F.col("message"), F.lit(""))
    as_error = F.col("status").isin(*MESSAGE_AS_ERROR)
    rows = results.select(
        F.concat(F.col("invocation_id"), F.lit("_"), F.col("job_name"), F.lit("_"),
                 F.col("node_index").cast(StringType())).alias("job_run_id"),
        "run_started_at", F.col("completed_at").alias("run_completed_at"), "job_name",
        F.col("resource_type").alias("job_type"), "status",
        F.when(as_error, msg).alias("error_message"),
        F.when(~as_error, msg).alias("adapter_response"),
        "rows_affected",
        F.col("execution_time").cast(DecimalType(18, 6)).alias("run_duration_seconds"),
        "invocation_id", "target_name",
        F.coalesce(F.regexp_replace("relation_name", '"', ""), F.col("job_name"))
        .alias("destination_table"),
        F.coalesce(F.col("materialized"), F.col("resource_type")).alias("materialization_type"),
        "is_full_refresh", F.col("original_file_path").alias("source_file_path"))
    if target_rows is None:
        return conform(rows)
    counted = (F.col("status") == "success") & F.col("job_type").isin("model", "seed")
    joined = rows.join(target_rows.withColumnRenamed("target_rows", "_rows"), "job_name", "left")
    return conform(joined.withColumn("target_rows", F.when(counted, F.col("_rows"))))


def log_job_events(events: DataFrame) -> DataFrame:
    """Run-log rows for externally reported runs (UTC report time, duration 0 kept as 0)."""
    invocation = F.coalesce(F.col("invocation_id"), F.expr("uuid()"))
    with_id = events.withColumn("invocation_id", invocation)
    return conform(with_id.select(
        F.concat(F.col("invocation_id"), F.lit("_"), F.col("job_name"), F.lit("_"),
                 F.date_format("reported_at", "yyyyMMddHHmmss")).alias("job_run_id"),
        F.col("reported_at").alias("run_started_at"), F.col("reported_at").alias("run_completed_at"),
        "job_name", F.lit("external_job").alias("job_type"), "status", "error_message",
        F.col("run_duration").cast(DecimalType(18, 6)).alias("run_duration_seconds"),
        "invocation_id", "target_name"))


def load_strategy() -> Column:
    m = F.col("materialization_type")
    return (F.when(F.col("job_type") == "seed", "FULL LOAD (SEED)")
            .when(F.col("is_full_refresh"), "FULL REFRESH")
            .when(m == "incremental", "INCREMENTAL LOAD")
            .when(m == "table", "FULL LOAD (TABLE)")
            .when(m == "view", "VIEW (VIRTUAL)")
            .otherwise(F.upper(m)))


def newest_first(df: DataFrame) -> DataFrame:
    return df.orderBy(F.col("run_started_at").desc_nulls_first(), F.col("job_run_id").asc())


def job_run_history(log: DataFrame, tz: str = DEFAULT_ZONE, ordered: bool = True) -> DataFrame:
    """Readable history: local start, renamed counts, load strategy and outcome flags."""
    local = F.convert_timezone(F.lit("UTC"), F.lit(tz), F.col("run_started_at"))
    out = log.where(F.col("job_run_id").isNotNull()).select(
        "job_run_id", local.alias("run_started_at_local"), "job_name", "job_type", "status",
        F.col("rows_affected").alias("incremental_output"),
        F.col("target_rows").alias("total_output"), load_strategy().alias("load_strategy"),
        "destination_table", "adapter_response", "error_message",
        F.col("run_duration_seconds").alias("duration"), "invocation_id", "run_started_at",
        local.cast("date").alias("run_date"),
        F.col("status").isin(*FAILURE_STATUSES).cast(IntegerType()).alias("_f"),
        F.col("status").isin(*SUCCESS_STATUSES).cast(IntegerType()).alias("_s"),
        "target_name")
    out = out.withColumn("is_failure", F.coalesce("_f", F.lit(0))) \
        .withColumn("is_success", F.coalesce("_s", F.lit(0))).drop("_f", "_s")
    return newest_first(out) if ordered else out


def job_load_stats(history: DataFrame, job_name: str) -> DataFrame:
    return history.where(F.col("job_name") == job_name).orderBy(
        F.col("run_started_at").desc_nulls_first(), F.col("job_run_id")).select(
        "run_started_at", "load_strategy", "incremental_output", "total_output")


def recent_runs(history: DataFrame, n: int = 10) -> DataFrame:
    """The latest ``n`` runs: a top-n, planned as TakeOrderedAndProject (no full sort)."""
    return newest_first(history).limit(n).select(*HISTORY_COLUMNS)


def failed_runs(history: DataFrame) -> DataFrame:
    return newest_first(history.where(F.col("is_failure") == 1)).select(
        "job_name", "error_message", "run_started_at", "job_run_id")


def job_performance_summary(history: DataFrame) -> DataFrame:
    return history.groupBy("job_name").agg(
        F.count(F.lit(1)).alias("total_runs"),
        F.sum("is_success").cast(LongType()).alias("successful_runs"),
        F.round(F.avg("duration"), 2).cast(DecimalType(38, 2)).alias("avg_sec"),
    ).orderBy(F.col("total_runs").desc(), F.col("job_name").asc_nulls_first())


def daily_run_outcomes(history: DataFrame) -> DataFrame:
    return history.groupBy("run_date", "target_name").agg(
        F.count(F.lit(1)).alias("runs"),
        F.sum("is_failure").cast(LongType()).alias("failures"),
        F.sum("is_success").cast(LongType()).alias("successes"),
        F.sum("duration").cast(DecimalType(38, 6)).alias("total_seconds"))


def job_outages(history: DataFrame) -> DataFrame:
    """Each job's failures up to the next success, oldest first failure and recovery included.

    Log rows of one job and start are one run: failed if any of them failed, else succeeded if
    any did. Runs that did neither, and rows without a start, neither begin nor end an outage.
    """
    job = ["job_name", "target_name"]
    runs = (history.where(F.col("run_started_at").isNotNull()).groupBy(*job, "run_started_at")
            .agg(F.max("is_failure").alias("failed"), F.max("is_success").alias("succeeded"),
                 F.max(F.when(F.col("is_failure") == 1, F.col("error_message"))).alias("error_message"))
            .withColumn("recovery", ((F.col("failed") == 0) & (F.col("succeeded") == 1)).cast("int"))
            .where("failed = 1 or recovery = 1"))
    in_time = Window.partitionBy(*job).orderBy("run_started_at")
    failed_at = F.when(F.col("failed") == 1, F.col("run_started_at"))
    spells = (runs.withColumn("spell", F.sum("recovery").over(in_time)).groupBy(*job, "spell")
              .agg(F.min(failed_at).alias("failed_at"), F.max(failed_at).alias("last_failed_at"),
                   F.count(failed_at).alias("failed_runs"), F.max_by("error_message", failed_at).alias("error_message"),
                   F.min(F.when(F.col("recovery") == 1, F.col("run_started_at"))).alias("began")))
    next_success = F.lead("began").over(Window.partitionBy(*job).orderBy("spell"))
    return (spells.withColumn("recovered_at", next_success).where("failed_runs > 0")
            .select(*job, "failed_at", "last_failed_at", "failed_runs", "recovered_at", "error_message"))


def retention_cutoff(today: dt.date, days: int = 90) -> dt.datetime:
    return dt.datetime.combine(today - dt.timedelta(days=days), dt.time())


def prune_run_log(log: DataFrame, today: dt.date, days: int = 90) -> DataFrame:
    """Rows started at or after the cutoff, plus every row with no start time."""
    cutoff = F.lit(retention_cutoff(today, days)).cast("timestamp_ntz")
    return log.where(F.col("run_started_at").isNull() | (F.col("run_started_at") >= cutoff))


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``(model, target_rows)`` for each named table, repeats counted."""
    parts = [df.agg(F.count(F.lit(1)).cast(LongType()).alias("target_rows"))
             .select(F.lit(name).alias("model"), "target_rows") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

"""Daily revenue and order counts maintained while raw orders stream in.

A distinct count cannot be updated by addition, so each batch stores its own
``(metric_day, order_id, order_total)`` rows under a ``(month, batch_id)``
partition (a replayed batch overwrites exactly its own partitions), then
recomputes only the days it touched, reading only their months, and replaces
those days in the daily table. The daily table has one row per calendar day, so
it is rewritten whole as a new version. Late rows simply touch their old day
again; nothing is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType

from tillkit.functions.money import MONEY_SUM, cents_to_dollars
from tillkit.sources.storage import StoredTable
from tillkit.streaming.common import read_stream, run_until_caught_up


def _update_days(spark: SparkSession, batch: DataFrame, batch_id: int, rows_dir: str,
                 daily: StoredTable) -> None:
    rows = batch.select(F.col("ordered_at").cast(DateType()).alias("metric_day"),
                        F.col("id").alias("order_id"), "order_total")
    (rows.withColumn("metric_month", F.trunc("metric_day", "month"))
     .withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("metric_month", "batch_id")
     .parquet(rows_dir))
    # The touched days: one row per calendar day at most.
    days = [r.metric_day for r in rows.select("metric_day").distinct().collect()]
    if not days:
        return
    known = [d for d in days if d is not None]
    months = sorted({d.replace(day=1) for d in known})
    touched = F.col("metric_day").isin(known) if known else F.lit(False)
    in_months = F.col("metric_month").isin(months) if months else F.lit(False)
    if None in days:
        touched = touched | F.col("metric_day").isNull()
        in_months = in_months | F.col("metric_month").isNull()
    stored = spark.read.parquet(rows_dir).where(in_months).where(touched)
    fresh = stored.groupBy("metric_day").agg(
        F.sum(cents_to_dollars("order_total")).cast(MONEY_SUM).alias("total_revenue"),
        F.count_distinct("order_id").cast(LongType()).alias("total_orders"))
    if daily.exists():
        kept = daily.read().where(~F.coalesce(touched, F.lit(False)))
        fresh = kept.unionByName(fresh)
    daily.overwrite(fresh.coalesce(1))


def daily_revenue_stream(spark: SparkSession, source_dir: str, state_dir: str,
                         checkpoint_dir: str) -> DataFrame:
    """Stream raw orders from ``source_dir``; returns the stored daily table."""
    rows_dir = f"{state_dir}/order_rows"
    daily = StoredTable(spark, f"{state_dir}/daily_revenue")
    orders = read_stream(spark, source_dir, "raw_orders")
    query = (orders.writeStream
             .foreachBatch(lambda df, bid: _update_days(spark, df, bid, rows_dir, daily))
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    run_until_caught_up(query)
    return daily.read().select("metric_day", "total_revenue", "total_orders")

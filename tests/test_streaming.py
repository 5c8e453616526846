"""Streaming jobs end where the batch jobs end, and resume from their checkpoints."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tillkit.operators import marts, metrics, runlog, staging
from tillkit.plans.build import staged
from tillkit.sources.raw import RawTables, read_source
from tillkit.streaming import revenue
from tillkit.streaming import runlog as stream_runlog

CUTS = [dt.datetime(2022, 1, 1), dt.datetime(2024, 1, 1)]


def land(spark, data_dir, table, folder, time_col, upto=None):
    """Append the table's rows to ``folder`` in arrival chunks (only chunks before ``upto``)."""
    df = read_source(spark, data_dir, table)
    bounds = [None, *CUTS, None]
    for lo, hi in zip(bounds, bounds[1:]):
        if upto is not None and (hi is None or hi > upto):
            break
        part = df
        if lo is not None:
            part = part.where(F.col(time_col) >= F.lit(lo))
        if hi is not None:
            part = part.where(F.col(time_col) < F.lit(hi))
        part.coalesce(1).write.mode("append").parquet(folder)


def fresh_dir():
    return tempfile.mkdtemp(prefix="tillkit-test-")


def test_daily_revenue_stream_matches_batch_and_restarts(spark, sf0001):
    root = fresh_dir()
    src, state, ck = (os.path.join(root, p) for p in ("src", "state", "ck"))
    land(spark, sf0001, "raw_orders", src, "loaded_at", upto=CUTS[1])
    revenue.daily_revenue_stream(spark, src, state, ck)
    # More rows land; the same checkpoint continues without double counting.
    late = read_source(spark, sf0001, "raw_orders").where(F.col("loaded_at") >= F.lit(CUTS[1]))
    late.coalesce(1).write.mode("append").parquet(src)
    got = revenue.daily_revenue_stream(spark, src, state, ck)
    want = metrics.daily_revenue_summary(marts.fact_orders(
        staged(spark, sf0001).orders, marts.order_item_summary(
            spark.createDataFrame([], "order_id string, supply_cost decimal(38,2), "
                                      "product_price decimal(16,2), is_food_item boolean, "
                                      "is_drink_item boolean"))))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_run_log_stream_equals_batch_log(spark, sf0001):
    root = fresh_dir()
    src, out, ck = (os.path.join(root, p) for p in ("src", "out", "ck"))
    land(spark, sf0001, "node_results", src, "completed_at")
    stream_runlog.run_log_stream_append(spark, src, out, ck)
    got = stream_runlog.run_log_stream_append(spark, src, out, ck)  # rerun adds nothing
    want = runlog.log_run_results(read_source(spark, sf0001, "node_results"))
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_failure_alerts_cover_error_and_fail_only(spark, sf0001):
    root = fresh_dir()
    src, out, ck = (os.path.join(root, p) for p in ("src", "out", "ck"))
    land(spark, sf0001, "node_results", src, "completed_at")
    got = stream_runlog.failure_alert_stream(spark, src, out, ck)
    want = read_source(spark, sf0001, "node_results").where(F.col("status").isin("error", "fail"))
    assert got.count() == want.count()
    assert {r.status for r in got.collect()} <= {"error", "fail"}


def _batch_latest_facts(spark, data_dir):
    raw = RawTables(spark, data_dir)
    order_w = Window.partitionBy("id").orderBy(F.col("loaded_at").desc(),
                                               F.col("order_total").desc_nulls_last(),
                                               F.col("ordered_at").desc_nulls_last())
    orders = raw.raw_orders.withColumn("_r", F.row_number().over(order_w)).where("_r = 1")
    item_w = Window.partitionBy("id").orderBy(F.col("loaded_at").desc())
    items = raw.raw_items.withColumn("_r", F.row_number().over(item_w)).where("_r = 1")
    stg = staged(spark, data_dir)
    item_fact = marts.fact_order_items(staging.stg_order_items(items), staging.stg_orders(orders),
                                       stg.products, marts.product_supply_cost(stg.supplies))
    order_fact = marts.fact_orders(staging.stg_orders(orders), marts.order_item_summary(item_fact))
    return item_fact, order_fact

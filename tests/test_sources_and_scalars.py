"""Sources, stored tables, column helpers and the run log's edge cases."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from tillkit.functions import cents_to_dollars, surrogate_key
from tillkit.operators import runlog, staging
from tillkit.sources.schemas import RAW_PRODUCTS, RAW_STORES, RAW_SUPPLIES, RUN_LOG
from tillkit.sources.seeds import load_seeds
from tillkit.sources.storage import StoredTable


def test_cents_to_dollars_is_exact(spark):
    df = spark.createDataFrame([(1234,), (-1,), (None,)], "c bigint")
    assert [r[0] for r in df.select(cents_to_dollars("c")).collect()] == \
        [Decimal("12.34"), Decimal("-0.01"), None]


def test_surrogate_key_treats_null_as_empty(spark):
    df = spark.createDataFrame([("a", "b"), (None, "b")], "x string, y string")
    assert [r[0] for r in df.select(surrogate_key("x", "y")).collect()] == \
        ["8ca2ed590cf2ea2404f2e67641bcdf50", "15e4235e578d96be98a6c3f8a346a52c"]


def test_store_opening_truncates_to_its_own_day(spark):
    raw = spark.createDataFrame(
        [("s1", "A", dt.datetime(2016, 9, 1, 0, 0), 0.06),
         ("s2", "B", dt.datetime(2079, 10, 27, 23, 59, 59, 999900), 0.07)], RAW_STORES)
    got = [r.store_opened_date for r in staging.stg_stores(raw).orderBy("store_id").collect()]
    assert got == [dt.datetime(2016, 9, 1), dt.datetime(2079, 10, 27)]


def test_product_flags_match_exactly(spark):
    raw = spark.createDataFrame(
        [("p1", "x", "sandwich", 100, None), ("p2", "y", "Sandwich", 100, None),
         ("p3", "z", "beverage ", None, None), ("p4", "w", None, 5, None),
         ("p5", "v", "beverage", 0, None)], RAW_PRODUCTS)
    got = {r.product_id: (r.is_food_item, r.is_drink_item)
           for r in staging.stg_products(raw).collect()}
    assert got == {"p1": (True, False), "p2": (False, False), "p3": (False, False),
                   "p4": (False, False), "p5": (False, True)}


def test_seed_csv_round_trip_keeps_text(spark):
    folder = tempfile.mkdtemp(prefix="tillkit-seeds-")
    # Made-up catalog rows with commas, quotes, trailing spaces, accents and line breaks.
    products = [("SKU-1", "Ham, egg & cheese ", "sandwich", 1299, 'the "best"\nsecond line'),
                ("SKU-2", "Crème brûlée", "dessert", None, ""), ("SKU-3", "  spaced", None, 0, None)]
    stores = [("S1", "Harbour ", dt.datetime(2020, 1, 1, 23, 59, 59, 999900), 0.0625),
              ("S2", None, None, None)]
    supplies = [("SUP-1", "tub #1", 12, True, "SKU-1"), ("SUP-1", "tub #1", 12, True, "SKU-1"),
                ("SUP-2", "bag", None, None, "SKU-9")]
    frames = {"raw_products": spark.createDataFrame(products, RAW_PRODUCTS),
              "raw_stores": spark.createDataFrame(stores, RAW_STORES),
              "raw_supplies": spark.createDataFrame(supplies, RAW_SUPPLIES)}
    from tillkit.sources.seeds import CSV_OPTIONS
    for name, df in frames.items():
        df.coalesce(1).write.options(**CSV_OPTIONS) \
            .csv(os.path.join(folder, "landing", f"{name}.csv"))
    assert load_seeds(spark, f"{folder}/landing", f"{folder}/raw").count() == 0  # opt-in
    counts = {r.table_name: r.rows_loaded
              for r in load_seeds(spark, f"{folder}/landing", f"{folder}/raw", True).collect()}
    assert counts == {"raw_products": 3, "raw_stores": 2, "raw_supplies": 3}
    for name, df in frames.items():
        stored = StoredTable(spark, f"{folder}/raw/{name}").read()
        assert stored.exceptAll(df).count() == 0 and df.exceptAll(stored).count() == 0


def test_stored_table_versions_and_upsert(spark):
    table = StoredTable(spark, tempfile.mkdtemp(prefix="tillkit-table-") + "/t")
    assert not table.exists()
    table.overwrite(spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int"))
    table.upsert(spark.createDataFrame([("b", 3), ("b", 4), ("c", 5)], "k string, v int"), "k")
    assert sorted(map(tuple, table.read().collect())) == [("a", 1), ("b", 3), ("b", 4), ("c", 5)]
    assert table.current_version() == 1


def test_history_local_time_across_daylight_saving(spark):
    log = spark.createDataFrame(
        [("r1", dt.datetime(2024, 4, 6, 15, 30)), ("r2", dt.datetime(2024, 4, 6, 16, 30)),
         ("r3", dt.datetime(2024, 10, 5, 16, 0))], "job_run_id string, run_started_at timestamp_ntz")
    hist = runlog.job_run_history(runlog.conform(log)).collect()
    local = {r.job_run_id: r.run_started_at_local for r in hist}
    assert local == {"r1": dt.datetime(2024, 4, 7, 2, 30), "r2": dt.datetime(2024, 4, 7, 2, 30),
                     "r3": dt.datetime(2024, 10, 6, 3, 0)}
    assert [r.job_run_id for r in hist] == ["r3", "r2", "r1"]


def test_run_log_init_never_erases_and_prune_is_stable(spark):
    log = runlog.RunLog(spark, tempfile.mkdtemp(prefix="tillkit-log-") + "/log")
    assert log.init()
    rows = spark.createDataFrame(
        [("a", dt.datetime(2026, 1, 1)), ("b", dt.datetime(2026, 3, 3)), ("c", None)],
        "job_run_id string, run_started_at timestamp_ntz")
    log.append(rows)
    assert not log.init()
    assert log.read().count() == 3
    once = log.prune(dt.date(2026, 6, 1), 90)
    assert sorted(r.job_run_id for r in once.collect()) == ["b", "c"]
    twice = log.prune(dt.date(2026, 6, 1), 90)
    assert twice.count() == 2
    assert [f.dataType for f in log.read().schema.fields] == [f.dataType for f in RUN_LOG.fields]


def test_job_events_keep_zero_duration_and_fill_ids(spark):
    events = spark.createDataFrame(
        [(None, "Load X", "failure", "boom", 0.0, dt.datetime(2024, 1, 2, 3, 4, 5), None),
         (None, "Load X", "failure", "boom", 0.0, dt.datetime(2024, 1, 2, 3, 4, 5), None)],
        "invocation_id string, job_name string, status string, error_message string, "
        "run_duration double, reported_at timestamp_ntz, target_name string")
    rows = runlog.log_job_events(events).collect()
    assert rows[0].invocation_id != rows[1].invocation_id
    assert all(r.run_duration_seconds == 0 and r.job_type == "external_job" for r in rows)
    assert rows[0].job_run_id.endswith("_Load X_20240102030405")


def test_message_routing_in_run_results(spark):
    results = spark.createDataFrame(
        [("inv", 1, "m", "model", "success", None, '"db"."s"."m"', None),
         ("inv", 2, "t", "test", "warn", "careful", None, None)],
        "invocation_id string, node_index int, job_name string, resource_type string, "
        "status string, message string, relation_name string, materialized string")
    for c in ("rows_affected", "execution_time", "is_full_refresh", "original_file_path",
              "target_name", "run_started_at", "completed_at"):
        results = results.withColumn(c, F.lit(None))
    rows = {r.job_run_id: r for r in runlog.log_run_results(results).collect()}
    assert rows["inv_m_1"].adapter_response == "" and rows["inv_m_1"].error_message is None
    assert rows["inv_m_1"].destination_table == "db.s.m"
    assert rows["inv_t_2"].error_message == "careful" and rows["inv_t_2"].adapter_response is None
    assert rows["inv_t_2"].destination_table == "t" and rows["inv_t_2"].materialization_type == "test"

"""Differences between two tables, and outages of jobs, on small hand-made rows."""

from __future__ import annotations

import datetime as dt

from tillkit.operators.quality import rows_by_difference
from tillkit.operators.runlog import job_outages
from tillkit.plans import loads
from tillkit.plans.build import build_facts
from tillkit.sources.storage import new_run_dir


def test_missing_changed_and_repeated_rows_are_counted(spark):
    schema = "k string, v int"
    full = [("same", 1), ("same", None), ("lost", 1), ("lost", 1), ("changed", 1), ("changed", 2), ("twice", None), (None, 5)]
    held = [("same", None), ("same", 1), ("changed", 3), ("changed", 2), ("twice", None), ("twice", None), ("new", 1)]
    got = rows_by_difference(spark.createDataFrame(full, schema), spark.createDataFrame(held, schema), "k").collect()
    assert {tuple(r) for r in got} == {("lost", 2, 0), ("changed", 1, 1), ("twice", 0, 1), ("new", 0, 1), (None, 1, 0)}


def test_drift_explains_the_difference_in_row_counts(spark, sf001):
    drift = {r.fact: r.d for r in loads.incremental_drift_report(spark, sf001).groupBy("fact")
             .agg({"missing_rows": "sum", "surplus_rows": "sum"}).selectExpr(
                 "fact", "`sum(missing_rows)` - `sum(surplus_rows)` as d").collect()}
    store = loads.MartStore(spark, new_run_dir(spark, "test-drift"))
    loads.two_batch_load(spark, sf001, store)
    items, orders = build_facts(spark, sf001)
    assert drift and drift == {"fact_order_items": items.count() - store.read_items().count(),
                     "fact_orders": orders.count() - store.read_orders().count()}


def test_outages_open_closed_and_tied(spark):
    at = lambda hour: dt.datetime(2024, 1, 1, hour)
    rows = [("a", "prod", 1, 0, 1, None), ("a", "prod", 2, 1, 0, "x"), ("a", "prod", 3, 0, 0, None), ("a", "prod", 4, 1, 0, "y"),
            ("a", "prod", 4, 0, 1, None),            # a success tied with a failure: the run failed
            ("a", "prod", 5, 0, 1, None), ("a", "prod", 6, 0, 1, None), ("a", "prod", 7, 1, 0, None), ("a", "prod", 7, 1, 0, None),
            ("a", None, 1, 1, 0, "z"), ("a", None, 9, 0, 0, None), ("A", None, 2, 0, 1, None), ("b", None, 1, 1, 0, "first"),
            ("b", None, 2, 0, 1, None)]
    log = spark.createDataFrame([(j, t, at(h), f, s, e) for j, t, h, f, s, e in rows] + [("b", None, None, 1, 0, "no start")],
                                "job_name string, target_name string, run_started_at timestamp_ntz, is_failure int, is_success int, error_message string")
    assert {tuple(r) for r in job_outages(log).collect()} == {
        ("a", "prod", at(2), at(4), 2, at(5), "y"), ("a", "prod", at(7), at(7), 1, None, None),
        ("a", None, at(1), at(1), 1, None, "z"), ("b", None, at(1), at(1), 1, at(2), "first")}
    assert job_outages(log.limit(0)).count() == 0

"""Incremental loads: the run-by-run loop, the one-pass replay and their stored state."""

from __future__ import annotations

import datetime as dt

from tillkit.operators import marts
from tillkit.plans import loads
from tillkit.plans.build import build_facts
from tillkit.sources.storage import new_run_dir

ORDER_COLS = [c for c in marts.ORDER_FACT_COLUMNS if c not in ("data_loaded_at", "job_id")]
ITEM_COLS = [c for c in marts.ITEM_FACT_COLUMNS if c not in ("data_loaded_at", "job_id")]


def _same(a, b, cols):
    x, y = a.select(*cols), b.select(*cols)
    assert x.count() == y.count()
    assert x.exceptAll(y).count() == 0 and y.exceptAll(x).count() == 0


def test_rerun_changes_nothing(spark, sf0001):
    store = loads.MartStore(spark, new_run_dir(spark, "test-rerun"))
    loads.two_batch_load(spark, sf0001, store)
    versions = (store.items.current_version(), store.orders.current_version())
    loads.load_in_batches(spark, sf0001, store, [])
    assert (store.items.current_version(), store.orders.current_version()) == versions


def test_first_run_is_full_build(spark, sf0001):
    store = loads.MartStore(spark, new_run_dir(spark, "test-full"))
    got = loads.load_in_batches(spark, sf0001, store, [])
    _same(got, build_facts(spark, sf0001)[1], ORDER_COLS)


def test_replay_resumes_from_stored_state(spark, sf0001):
    whole = loads.ReplayStore(spark, new_run_dir(spark, "test-replay-whole"))
    at_once = loads.replay_by_load_day(spark, sf0001, whole)[1]
    split = loads.ReplayStore(spark, new_run_dir(spark, "test-replay-split"))
    loads.replay_by_load_day(spark, sf0001, split, until=dt.datetime(2023, 6, 1))
    resumed = loads.replay_by_load_day(spark, sf0001, split)[1]
    _same(at_once, resumed, ORDER_COLS)


def test_late_rows_are_reported(spark, sf0001):
    audit = loads.late_arrival_audit(spark, sf0001)
    assert set(r.reason for r in audit.collect()) <= {"null_time", "behind_mark"}

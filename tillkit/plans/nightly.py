"""The nightly build: seeds, staging and its checks, marts and their checks, then the log.

Each step becomes a node result (name, type, status, rows, seconds). A failed
check stops the later layers, but the run is still logged: the node results of
everything that ran, plus skipped nodes for what did not, are appended to the run
log in one write, with ``target_rows`` filled for models and seeds that succeeded.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillkit.operators import quality, runlog
from tillkit.plans.build import staged_from
from tillkit.plans.loads import MartStore, incremental_run
from tillkit.sources.raw import RawTables
from tillkit.sources.schemas import NODE_RESULTS, SEED_TABLES
from tillkit.sources.seeds import load_seeds
from tillkit.sources.storage import StoredTable

STAGING_VIEWS = ("stg_customer", "stg_orders", "stg_order_items", "stg_products", "stg_stores",
                 "stg_supplies")


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


class _Nodes:
    def __init__(self, invocation: str, started: dt.datetime, target: str):
        self.invocation, self.started, self.target = invocation, started, target
        self.rows: list[tuple] = []

    def add(self, name, kind, status, message=None, rows=None, seconds=0.0, relation=None,
            materialized=None, full_refresh=False, path=None):
        self.rows.append((self.invocation, len(self.rows) + 1, name, kind, status, message, rows,
                          float(seconds), relation, materialized, full_refresh,
                          path or f"models/{name}.sql", self.target, self.started, _now()))


def _run_checks(nodes: _Nodes, checks: DataFrame) -> bool:
    passed = True
    for r in checks.collect():  # one row per declared check: a few dozen rows
        status = r.result
        passed &= status == "pass"
        nodes.add(f"{r.check_kind}_{r.model}_{r.column_name}", "test", status,
                  message=None if status == "pass" else f"Got {r.failures} results",
                  rows=r.failures, materialized="test", path=f"models/{r.model}.yml")
    return passed


def nightly_build(spark: SparkSession, data_dir: str, root: str, seeds_landing: str | None = None,
                  full_refresh: bool = False, target: str = "prod") -> DataFrame:
    """Run the whole build against the raw tables of ``data_dir``, storing under ``root``.

    Returns the run-log rows this run appended.
    """
    invocation = uuid.uuid4().hex
    nodes = _Nodes(invocation, _now(), target)
    log = runlog.RunLog(spark, f"{root}/job_run_log")
    t = time.time()
    log.init()
    nodes.add("job_run_log", "model", "success", "CREATE TABLE", 0, time.time() - t,
              f'"{root}"."ctl"."job_run_log"', "table")
    counts: dict[str, DataFrame] = {}

    raw = RawTables(spark, data_dir)
    tables = {n: raw.read(n) for n in ("raw_customers", "raw_orders", "raw_items", "raw_products",
                                       "raw_stores", "raw_supplies")}
    if seeds_landing is not None:
        t = time.time()
        loaded = {r.table_name: r.rows_loaded
                  for r in load_seeds(spark, seeds_landing, f"{root}/raw", enabled=True).collect()}
        for name in SEED_TABLES:
            tables[name] = StoredTable(spark, f"{root}/raw/{name}").read()
            nodes.add(name, "seed", "success", f"INSERT {loaded[name]}", loaded[name],
                      time.time() - t, f'"raw"."{name}"', "seed", path=f"seeds/{name}.csv")
            counts[name] = tables[name]

    t = time.time()
    stg = staged_from(tables)
    models = {"stg_customer": stg.customers, "stg_orders": stg.orders,
              "stg_order_items": stg.items, "stg_products": stg.products,
              "stg_stores": stg.stores, "stg_supplies": stg.supplies}
    for name, df in models.items():
        df.createOrReplaceTempView(name)
        nodes.add(name, "model", "success", "CREATE VIEW", None, time.time() - t,
                  f'"stg"."{name}"', "view")
    staging_checks = [c for c in quality.DECLARED_CHECKS if c.model in STAGING_VIEWS]
    ok = _run_checks(nodes, quality.check_suite(models, staging_checks))

    if ok:
        t = time.time()
        store = MartStore(spark, f"{root}/marts")
        stamp = _now().replace(microsecond=0)
        incremental_run(store, stg, invocation, stamp, full=full_refresh)
        items, orders = store.read_items(), store.read_orders()
        for name, df in (("fact_order_items", items), ("fact_orders", orders)):
            nodes.add(name, "model", "success", "MERGE", df.where(F.col("job_id") == invocation)
                      .count(), time.time() - t, f'"marts"."{name}"', "incremental", full_refresh)
            counts[name] = df
        mart_checks = [c for c in quality.DECLARED_CHECKS
                       if c.model in ("fact_order_items", "fact_orders")]
        _run_checks(nodes, quality.check_suite({**models, "fact_order_items": items,
                                                "fact_orders": orders}, mart_checks))
    else:
        for name in ("fact_order_items", "fact_orders"):
            nodes.add(name, "model", "skipped", "skipped: upstream checks failed", None, 0.0,
                      f'"marts"."{name}"', "incremental", full_refresh)

    results = spark.createDataFrame(nodes.rows, NODE_RESULTS)
    row_counts = runlog.table_row_counts(counts).withColumnRenamed("model", "job_name") \
        if counts else None
    log.append(runlog.log_run_results(results, row_counts))
    return log.read().where(F.col("invocation_id") == invocation)


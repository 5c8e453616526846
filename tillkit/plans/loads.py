"""Loading the facts: full refresh, incremental runs, day-by-day replay, and their audits.

Stored tables live under a caller-chosen folder (by default a fresh run folder under
the shared checkpoint root), so every load is restartable from what it stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from tillkit.operators import incremental, marts, metrics, quality, staging
from tillkit.plans.build import Staged, build_facts, item_fact_from, run_stamp, staged_from
from tillkit.sources.raw import RawTables
from tillkit.sources.schemas import RAW_CUSTOMERS, RAW_STORES
from tillkit.sources.storage import StoredTable, new_run_dir, stored_once

FIRST_BATCH_END = dt.datetime(2025, 1, 1)


PARTITION = "order_month"


class MartStore:
    """The two stored facts of one deployment, under ``root``.

    Both facts are stored in folders by month of ``ordered_at``. An incremental run
    adds orders after the mark, so it touches the latest months plus the months of
    re-sent orders' old copies, and only those folders are rewritten.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.items = StoredTable(spark, f"{self.root}/fact_order_items")
        self.orders = StoredTable(spark, f"{self.root}/fact_orders")

    @staticmethod
    def _by_month(df: DataFrame) -> DataFrame:
        return df.withColumn(PARTITION, F.trunc(F.col("ordered_at").cast("date"), "month"))

    def replace(self, table: StoredTable, df: DataFrame) -> None:
        table.overwrite(self._by_month(df), PARTITION)

    def _update(self, table: StoredTable, changes: DataFrame, key: str, first: bool) -> None:
        """Write a first load straight into the table; store later ones once and upsert them."""
        if first:
            self.replace(table, changes)
            return
        changes = stored_once(self._by_month(changes))
        if not changes.isEmpty():
            table.upsert(changes, key, PARTITION, stored=True)

    def update_items(self, changes: DataFrame, first: bool) -> None:
        self._update(self.items, changes, "order_item_id", first)

    def update_orders(self, changes: DataFrame, first: bool) -> None:
        self._update(self.orders, changes, "order_id", first)

    def read_items(self) -> DataFrame | None:
        return self.items.read().drop(PARTITION) if self.items.exists() else None

    def read_orders(self) -> DataFrame | None:
        return self.orders.read().drop(PARTITION) if self.orders.exists() else None


def full_refresh(store: MartStore, stg: Staged, job_id: str, loaded_at: dt.datetime) -> DataFrame:
    """Rebuild both facts, the item fact first; the order fact is summarised from it as stored."""
    store.replace(store.items, item_fact_from(stg, job_id, loaded_at))
    order_fact = marts.fact_orders(stg.orders, marts.order_item_summary(store.read_items()),
                                   job_id, loaded_at)
    store.replace(store.orders, order_fact)
    return store.read_orders()


def incremental_run(store: MartStore, stg: Staged, job_id: str, loaded_at: dt.datetime,
                    full: bool = False) -> DataFrame:
    """One incremental run of both facts, each after its own stored mark; returns the order fact.

    The item fact is updated and stored before the order fact reads it. A run with
    no new rows writes nothing, so a rerun changes nothing; a stop between the two
    writes resumes from the marks the stored tables hold.
    """
    if full:
        return full_refresh(store, stg, job_id, loaded_at)
    cost = marts.product_supply_cost(stg.supplies)
    item_mark = incremental.mark_of(store.read_items())
    store.update_items(incremental.item_fact_increment(
        item_mark, stg.items, stg.orders, stg.products, cost, job_id, loaded_at), item_mark.loads_everything)

    order_mark = incremental.mark_of(store.read_orders())
    store.update_orders(incremental.order_fact_increment(
        order_mark, stg.orders, store.read_items(), job_id, loaded_at), order_mark.loads_everything)
    return store.read_orders()


def _raw_batch(raw: RawTables, before: dt.datetime | None) -> dict[str, DataFrame]:
    """Raw tables as landed before ``before`` (catalog tables have no arrival time)."""
    tables = {n: raw.read(n) for n in ("raw_orders", "raw_items", "raw_products", "raw_supplies")}
    if before is not None:
        cut = F.lit(before).cast(TimestampNTZType())
        tables["raw_orders"] = tables["raw_orders"].where(F.col("loaded_at") < cut)
        tables["raw_items"] = tables["raw_items"].where(F.col("loaded_at") < cut)
    return tables


def _with_placeholders(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    spark = tables["raw_orders"].sparkSession
    return {**tables, "raw_customers": spark.createDataFrame([], RAW_CUSTOMERS),
            "raw_stores": spark.createDataFrame([], RAW_STORES)}


def load_in_batches(spark: SparkSession, data_dir: str, store: MartStore,
                    batch_ends: list[dt.datetime]) -> DataFrame:
    """One incremental run per batch: rows landed before each end, then all rows."""
    raw = RawTables(spark, data_dir)
    result = None
    for before in [*batch_ends, None]:
        job_id, loaded_at = run_stamp()
        stg = staged_from(_with_placeholders(_raw_batch(raw, before)))
        result = incremental_run(store, stg, job_id, loaded_at)
    return result


def two_batch_load(spark: SparkSession, data_dir: str, store: MartStore,
                   first_batch_end: dt.datetime = FIRST_BATCH_END) -> DataFrame:
    return load_in_batches(spark, data_dir, store, [first_batch_end])


def marts_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    store = MartStore(spark, new_run_dir(spark, "marts_full_refresh"))
    job_id, loaded_at = run_stamp()
    stg = staged_from(_with_placeholders(_raw_batch(RawTables(spark, data_dir), None)))
    return full_refresh(store, stg, job_id, loaded_at)


def marts_incremental_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both facts loaded in two arrival batches (before 2025-01-01, then everything)."""
    store = MartStore(spark, new_run_dir(spark, "marts_incremental_run"))
    return two_batch_load(spark, data_dir, store)


def late_arrival_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw orders missing from the order fact after the two-batch load, and why."""
    store = MartStore(spark, new_run_dir(spark, "late_arrival_audit"))
    order_fact = two_batch_load(spark, data_dir, store)
    raw_orders = RawTables(spark, data_dir).read("raw_orders", ["id", "ordered_at", "loaded_at"])
    per_id = raw_orders.groupBy(F.col("id").alias("order_id")).agg(
        F.min("loaded_at").alias("first_loaded_at"), F.max("ordered_at").alias("max_ordered_at"))
    missing = per_id.join(order_fact.select("order_id").distinct(), "order_id", "left_anti")
    reason = F.when(F.col("max_ordered_at").isNull(), "null_time").otherwise("behind_mark")
    return missing.select("order_id", reason.alias("reason"), "first_loaded_at", "max_ordered_at")


def incremental_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows that a full refresh would repair after the two-batch incremental load."""
    store = MartStore(spark, new_run_dir(spark, "incremental_drift_report"))
    two_batch_load(spark, data_dir, store)
    full = dict(zip(("fact_order_items", "fact_orders"), build_facts(spark, data_dir)))
    parts = []
    for name, key, loaded in (("fact_order_items", "order_item_id", store.read_items()),
                              ("fact_orders", "order_id", store.read_orders())):
        expected = full[name].drop("data_loaded_at", "job_id")
        parts.append(quality.rows_by_difference(expected, loaded, key).select(
            F.lit(name).alias("fact"), F.col(key).alias("row_id"), "missing_rows", "surplus_rows"))
    return parts[0].unionByName(parts[1])


def orders_after_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw orders strictly later than the order fact's mark after the first batch."""
    raw = RawTables(spark, data_dir)
    first = staged_from(_with_placeholders(_raw_batch(raw, FIRST_BATCH_END))).orders
    # The order fact holds one row per staged order row, so its mark is theirs.
    mark = incremental.mark_of(first)
    every = staged_from(_with_placeholders(_raw_batch(raw, None))).orders
    rows = incremental.orders_after(every, mark)
    if mark.loads_everything:
        rows = rows.where(F.col("ordered_at").isNotNull())
    return rows.select("order_id", "customer_id", "store_id", "ordered_at", "order_total")


# ---- day-by-day replay ------------------------------------------------------------------

class ReplayStore:
    """Per-batch change tables and marks of a replay, under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.item_changes = StoredTable(spark, f"{root}/item_fact_changes")
        self.order_changes = StoredTable(spark, f"{root}/order_fact_changes")
        self.progress = StoredTable(spark, f"{root}/progress")

    def done(self):
        """The last stored day and the versions of both change tables that hold it, or None."""
        return self.progress.read().first() if self.progress.exists() else None

    def facts(self) -> tuple[DataFrame, DataFrame]:
        """Item and order fact after the last stored day."""
        done = self.done()
        return incremental.facts_from_changes(
            self.item_changes.read(done["items_version"]).drop("load_month"),
            self.order_changes.read(done["orders_version"]).drop("load_month"))


def replay_by_load_day(spark: SparkSession, data_dir: str, store: ReplayStore,
                       job_id: str | None = None, loaded_at: dt.datetime | None = None,
                       until: dt.datetime | None = None):
    """Run the incremental load once per arrival day until caught up.

    Batch *k* holds every raw row loaded before the midnight that ends day *k*.
    Each day's changes to both facts are stored as that day's partition of the
    change tables; the facts after any day are the latest change of each key up
    to that day. The progress row is the only commit: it names the versions of both
    tables that belong together, so changes stored by a run that stopped before it are
    never read. A restart takes its marks from the facts the committed changes fold
    into, and continues with the days after the last committed one.
    ``until`` stops the replay at rows landed before that time (whole days only).
    """
    if job_id is None:
        job_id, loaded_at = run_stamp()
    tables = _with_placeholders(_raw_batch(RawTables(spark, data_dir), until))
    # Days as integers (days since 1970-01-01), so later steps can use numeric frames.
    day = F.unix_date(F.to_date("loaded_at")).alias("load_batch")
    stg = staged_from(tables)
    orders_b = staging.stg_orders(tables["raw_orders"].withColumn("load_batch", day),
                                  ("load_batch",))
    items_b = staging.stg_order_items(tables["raw_items"].withColumn("load_batch", day),
                                      ("load_batch",))
    cost = marts.product_supply_cost(stg.supplies)

    item_start = order_start = after = None
    done = store.done()
    if done is not None:
        after = done["last_batch"]
        item_start, order_start = (incremental.mark_of(fact) for fact in store.facts())

    replay = incremental.replay_batches(orders_b, items_b, stg.products, cost, "load_batch",
                                        item_start, order_start, None, None, after,
                                        job_id, loaded_at)
    items_version = _add_changes(store.item_changes, replay.item_changes, done and done["items_version"])
    orders_version = _add_changes(store.order_changes, replay.order_changes, done and done["orders_version"])
    last = orders_b.select("load_batch").union(items_b.select("load_batch")) \
        .agg(F.max("load_batch").alias("last_batch"))
    store.progress.overwrite(last.withColumns({"items_version": F.lit(items_version),
                                               "orders_version": F.lit(orders_version)}))
    return store.facts()


def _add_changes(table: StoredTable, changes: DataFrame, onto: int | None) -> int:
    """Store one replay's changes beside those of version ``onto``, a folder per load month.

    Every row keeps its ``load_batch`` day; month folders keep the file count
    proportional to months rather than days times tasks.
    """
    by_month = changes.withColumn("load_month", (F.col("load_batch") / 30.4375).cast("int"))
    if onto is None:
        return table.overwrite(by_month, "load_month")
    return table.append(by_month, "load_month", onto)


def incremental_replay_by_load_day(spark: SparkSession, data_dir: str) -> DataFrame:
    store = ReplayStore(spark, new_run_dir(spark, "incremental_replay_by_load_day"))
    return replay_by_load_day(spark, data_dir, store)[1]


def metrics_publish_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build both facts, then store the daily revenue summary computed from the stored order fact."""
    root = new_run_dir(spark, "metrics_publish_daily")
    store = MartStore(spark, root)
    job_id, loaded_at = run_stamp()
    stg = staged_from(_with_placeholders(_raw_batch(RawTables(spark, data_dir), None)))
    order_fact = full_refresh(store, stg, job_id, loaded_at)
    summary = StoredTable(spark, f"{root}/daily_revenue_summary")
    summary.overwrite(metrics.daily_revenue_summary(order_fact))
    return summary.read()


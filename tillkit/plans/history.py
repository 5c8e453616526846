"""Jobs over the order history: stored versions, and revenue as it was known at each month's end."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from tillkit.operators import history
from tillkit.plans.loads import FIRST_BATCH_END
from tillkit.sources.raw import read_source
from tillkit.sources.storage import StoredTable, new_run_dir, stored_once


class OrderHistory:
    """Every version of every order, under ``root``.

    Closed versions never change and are only added to. Open ones are a table of their own,
    replaced by each load; its rows name the version of the closed table they belong to, so
    one commit switches both and a load that stops midway is simply run again.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.closed = StoredTable(spark, f"{root}/closed_versions")
        self.open = StoredTable(spark, f"{root}/open_versions")

    def _open_rows(self) -> tuple[DataFrame, int] | None:
        first = self.open.read().first() if self.open.exists() else None
        return None if first is None else (self.open.read(), first["closed_version"])

    def load(self, raw_orders: DataFrame) -> int:
        """Add what ``raw_orders`` tells since the newest version; returns the number of new versions.

        Rows may be all rows so far: those that landed up to the newest version's start can't
        start another one.
        """
        held = self._open_rows()
        if held is None:
            versions = stored_once(history.order_versions(history.arrivals(raw_orders)))
            added, kept = versions.count(), None
            base = None
        else:
            kept, base = held
            mark = kept.agg(F.max("valid_from")).first()[0]
            landed = history.arrivals(raw_orders.where(F.col("loaded_at") > F.lit(mark).cast(TimestampNTZType())))
            versions = stored_once(history.order_versions(landed, kept))
            added = versions.join(kept.select("id", "version"), ["id", "version"], "left_anti").count()
        if not added:
            return 0
        closed = versions.where("valid_to is not null")
        at = self.closed.overwrite(closed) if base is None else self.closed.append(closed, onto=base)
        still_open = versions.where("valid_to is null")
        if kept is not None:
            still_open = still_open.unionByName(
                kept.drop("closed_version").join(versions.select("id").distinct(), "id", "left_anti"))
        self.open.overwrite(still_open.withColumn("closed_version", F.lit(at)))
        return added

    def read(self) -> DataFrame:
        """All versions under the staged orders' names; ``valid_to`` is NULL for the current ones."""
        rows, at = self._open_rows()
        return history.staged_versions(self.closed.read(at).unionByName(rows.drop("closed_version")))


def order_snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the order history in two loads by arrival and return it."""
    store = OrderHistory(spark, new_run_dir(spark, "order_snapshot_history"))
    orders = read_source(spark, data_dir, "raw_orders")
    store.load(orders.where(F.col("loaded_at") < F.lit(FIRST_BATCH_END).cast(TimestampNTZType())))
    store.load(orders)
    if not store.open.exists():
        return history.staged_versions(history.order_versions(history.arrivals(orders)))
    return store.read()


def revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.revenue_restatement(read_source(spark, data_dir, "raw_orders"))


_ARRIVALS_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id, loaded_at ORDER BY order_total DESC NULLS LAST,
    ordered_at DESC NULLS LAST, subtotal DESC NULLS LAST, tax_paid DESC NULLS LAST,
    customer DESC NULLS LAST, store_id DESC NULLS LAST) AS place FROM raw_orders),
landed AS (SELECT * FROM ranked WHERE place = 1)
"""

ORDER_SNAPSHOT_HISTORY_SQL = _ARRIVALS_SQL + """
, said AS (SELECT *, row(customer, store_id, ordered_at, subtotal, tax_paid, order_total) AS v FROM landed),
marked AS (SELECT *, row_number() OVER w = 1 OR v IS DISTINCT FROM lag(v) OVER w AS fresh
           FROM said WINDOW w AS (PARTITION BY id ORDER BY loaded_at))
SELECT id AS order_id, CAST(row_number() OVER w AS INTEGER) AS version, customer AS customer_id, store_id, ordered_at,
       CAST(subtotal * 0.01 AS DECIMAL(16,2)) AS subtotal, CAST(tax_paid * 0.01 AS DECIMAL(16,2)) AS tax_paid,
       CAST(order_total * 0.01 AS DECIMAL(16,2)) AS order_total,
       loaded_at AS valid_from, lead(loaded_at) OVER w AS valid_to
FROM marked WHERE fresh WINDOW w AS (PARTITION BY id ORDER BY loaded_at)
"""

# Recomputes every month start from all rows that had landed by then.
REVENUE_RESTATEMENT_SQL = _ARRIVALS_SQL + """
, ends AS (SELECT unnest(generate_series(
             (SELECT date_trunc('month', min(ordered_at)) FROM raw_orders),
             (SELECT date_trunc('month', max(loaded_at)) + INTERVAL 1 MONTH FROM raw_orders), INTERVAL 1 MONTH)) AS as_of),
known AS (SELECT e.as_of, l.id, arg_max(row(l.ordered_at, l.order_total), l.loaded_at) AS v
          FROM ends e JOIN landed l ON l.loaded_at < e.as_of GROUP BY 1, 2),
monthly AS (SELECT date_trunc('month', v[1]) AS order_month, as_of, count(*) AS order_count,
                   sum(coalesce(v[2], 0)) AS cents
            FROM known WHERE v[1] IS NOT NULL AND as_of > date_trunc('month', v[1]) GROUP BY 1, 2)
SELECT CAST(m.order_month AS DATE) AS order_month, CAST(m.as_of AS DATE) AS as_of,
       CAST(m.cents * 0.01 AS DECIMAL(38,2)) AS revenue, m.order_count,
       CAST((m.cents - coalesce(c.cents, 0)) * 0.01 AS DECIMAL(38,2)) AS restated
FROM monthly m LEFT JOIN monthly c ON c.order_month = m.order_month AND c.as_of = m.order_month + INTERVAL 1 MONTH
"""

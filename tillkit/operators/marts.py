"""Marts: the order-item fact, the order fact and the calendar.

Plan shape at scale: supplies are summed per product *before* the join (so the
join cannot fan out), products and supply costs are catalog-sized dimensions that
the optimizer broadcasts when their measured size allows (AQE re-checks at run
time and falls back to a sort-merge join otherwise), and the one large join,
items to orders, shuffles both sides once on ``order_id``. The order summary
groups by ``order_id`` again, which reuses that partitioning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, TimestampNTZType

from tillkit.functions.money import MONEY_SUM, money_sum

ITEM_FACT_COLUMNS = ["order_item_id", "order_id", "product_id", "ordered_at", "product_name",
                     "product_price", "is_food_item", "is_drink_item", "supply_cost",
                     "data_loaded_at", "job_id"]

ORDER_FACT_COLUMNS = ["order_id", "customer_id", "store_id", "ordered_at", "order_subtotal_raw",
                      "tax_paid", "order_total", "order_supply_cost", "order_items_subtotal",
                      "order_item_count", "food_item_count", "drink_item_count",
                      "data_loaded_at", "job_id"]

SUMMARY_COLUMNS = ["order_supply_cost", "order_items_subtotal", "order_item_count",
                   "food_item_count", "drink_item_count"]


def with_audit_columns(df: DataFrame, job_id: str | None, loaded_at: dt.datetime | None) -> DataFrame:
    """Stamp ``data_loaded_at`` and ``job_id``; both are passed in so runs are reproducible."""
    return df.withColumns({
        "data_loaded_at": F.lit(loaded_at).cast(TimestampNTZType()),
        "job_id": F.lit(job_id).cast(StringType()),
    })


def product_supply_cost(stg_supplies: DataFrame) -> DataFrame:
    """Total supply cost per product (every supply row counted, NULL costs skipped)."""
    return stg_supplies.groupBy("product_id").agg(money_sum("supply_cost").alias("supply_cost"))


def join_item_attributes(items_with_time: DataFrame, stg_products: DataFrame,
                         supply_cost: DataFrame) -> DataFrame:
    """Left-join product attributes and supply cost onto item rows by ``product_id``."""
    products = stg_products.select("product_id", "product_name", "product_price",
                                   "is_food_item", "is_drink_item")
    return (items_with_time
            .join(products, "product_id", "left")
            .join(supply_cost, "product_id", "left"))


def fact_order_items(stg_order_items: DataFrame, stg_orders: DataFrame, stg_products: DataFrame,
                     supply_cost: DataFrame, job_id: str | None = None,
                     loaded_at: dt.datetime | None = None) -> DataFrame:
    """Items inner-joined to their order rows, then product attributes and supply cost.

    Orphan items vanish; an order with several rows multiplies its items; an
    unknown product leaves price, name, flags and cost NULL.
    """
    timed = stg_order_items.join(stg_orders.select("order_id", "ordered_at"), "order_id", "inner")
    joined = join_item_attributes(timed, stg_products, supply_cost)
    return with_audit_columns(joined, job_id, loaded_at).select(*ITEM_FACT_COLUMNS)


def order_item_summary(item_fact: DataFrame) -> DataFrame:
    """Per order: supply cost, price subtotal, item rows, food rows and drink rows."""
    return item_fact.groupBy("order_id").agg(
        money_sum("supply_cost").alias("order_supply_cost"),
        money_sum("product_price").alias("order_items_subtotal"),
        F.count(F.lit(1)).alias("order_item_count"),
        F.count_if(F.col("is_food_item")).cast(LongType()).alias("food_item_count"),
        F.count_if(F.col("is_drink_item")).cast(LongType()).alias("drink_item_count"))


def _zero_if_null(name: str) -> Column:
    zero = F.lit(0).cast(MONEY_SUM) if name in ("order_supply_cost", "order_items_subtotal") \
        else F.lit(0).cast(LongType())
    return F.coalesce(F.col(name), zero).alias(name)


def fact_orders(stg_orders: DataFrame, summary: DataFrame, job_id: str | None = None,
                loaded_at: dt.datetime | None = None) -> DataFrame:
    """Each order row with its amounts and its item summary (0 where it has none)."""
    orders = stg_orders.select("order_id", "customer_id", "store_id", "ordered_at",
                               F.col("subtotal").alias("order_subtotal_raw"), "tax_paid",
                               "order_total")
    joined = orders.join(summary, "order_id", "left").select(
        *orders.columns, *[_zero_if_null(c) for c in SUMMARY_COLUMNS])
    return with_audit_columns(joined, job_id, loaded_at).select(*ORDER_FACT_COLUMNS)


def time_spine(spark: SparkSession, start: str | dt.date = "2020-01-01",
               end: str | dt.date = "2027-12-31") -> DataFrame:
    """One row per calendar day from ``start`` to ``end`` inclusive, as ``date_day``."""
    start_d = dt.date.fromisoformat(start) if isinstance(start, str) else start
    end_d = dt.date.fromisoformat(end) if isinstance(end, str) else end
    days = (end_d - start_d).days + 1
    return spark.range(0, max(days, 0)).select(
        F.date_add(F.lit(start_d).cast(DateType()), F.col("id").cast("int")).alias("date_day"))


def after_high_water_mark(source: DataFrame, mark, ts: str = "ordered_at") -> DataFrame:
    """Source rows strictly later than ``mark``; with no mark (empty target) every row passes."""
    if mark is None:
        return source
    return source.where(F.col(ts) > F.lit(mark).cast(TimestampNTZType()))


def upsert_by_key(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Drop target rows whose key is in the batch, then add every batch row."""
    keys = batch.select(key).where(F.col(key).isNotNull()).distinct()
    return target.join(keys, key, "left_anti").unionByName(batch.select(*target.columns))

"""Building staged models and facts from a landing folder of raw tables.

Everything here is lazy: the functions return DataFrames whose plans Catalyst
optimizes as one query, pruning raw columns the caller never uses.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillkit.operators import marts, staging
from tillkit.sources.raw import RawTables


def run_stamp() -> tuple[str, dt.datetime]:
    """A job id and a load time (UTC, no zone) for the audit columns of one run."""
    return uuid.uuid4().hex, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


@dataclass
class Staged:
    customers: DataFrame
    orders: DataFrame
    items: DataFrame
    products: DataFrame
    stores: DataFrame
    supplies: DataFrame


def staged_from(raw: dict[str, DataFrame] | RawTables) -> Staged:
    get = raw.__getitem__ if isinstance(raw, dict) else (lambda n: raw.read(n))
    return Staged(
        customers=staging.stg_customer(get("raw_customers")),
        orders=staging.stg_orders(get("raw_orders")),
        items=staging.stg_order_items(get("raw_items")),
        products=staging.stg_products(get("raw_products")),
        stores=staging.stg_stores(get("raw_stores")),
        supplies=staging.stg_supplies(get("raw_supplies")),
    )


def staged(spark: SparkSession, data_dir: str) -> Staged:
    return staged_from(RawTables(spark, data_dir))


def item_fact_from(stg: Staged, job_id: str | None = None,
                   loaded_at: dt.datetime | None = None) -> DataFrame:
    cost = marts.product_supply_cost(stg.supplies)
    return marts.fact_order_items(stg.items, stg.orders, stg.products, cost, job_id, loaded_at)


def facts_from(stg: Staged, job_id: str | None = None,
               loaded_at: dt.datetime | None = None) -> tuple[DataFrame, DataFrame]:
    """Full builds of (item fact, order fact) from staged models."""
    items = item_fact_from(stg, job_id, loaded_at)
    orders = marts.fact_orders(stg.orders, marts.order_item_summary(items), job_id, loaded_at)
    return items, orders


def build_facts(spark: SparkSession, data_dir: str, job_id: str | None = None,
                loaded_at: dt.datetime | None = None) -> tuple[DataFrame, DataFrame]:
    if job_id is None and loaded_at is None:
        job_id, loaded_at = run_stamp()
    return facts_from(staged(spark, data_dir), job_id, loaded_at)


# SQL over the raw tables (registered as views under their own names) that states
# the staged models and full-build facts; the query SQL below builds on it.
STAGING_AND_FACTS_SQL = """
stg_customer AS (SELECT id AS customer_id, name AS customer_name FROM raw_customers),
stg_orders AS (
  SELECT id AS order_id, store_id, customer AS customer_id, ordered_at,
         subtotal AS subtotal_cents, tax_paid AS tax_paid_cents, order_total AS order_total_cents,
         CAST(CAST(subtotal AS DECIMAL(18,0)) * 0.01 AS DECIMAL(16,2)) AS subtotal,
         CAST(CAST(tax_paid AS DECIMAL(18,0)) * 0.01 AS DECIMAL(16,2)) AS tax_paid,
         CAST(CAST(order_total AS DECIMAL(18,0)) * 0.01 AS DECIMAL(16,2)) AS order_total
  FROM raw_orders),
stg_order_items AS (SELECT id AS order_item_id, order_id, sku AS product_id FROM raw_items),
stg_products AS (
  SELECT sku AS product_id, name AS product_name, type AS product_type,
         description AS product_description,
         CAST(CAST(price AS DECIMAL(18,0)) * 0.01 AS DECIMAL(16,2)) AS product_price,
         coalesce(type = 'sandwich', false) AS is_food_item,
         coalesce(type = 'beverage', false) AS is_drink_item
  FROM raw_products),
stg_stores AS (
  SELECT id AS store_id, name AS store_location, tax_rate AS location_tax_rate,
         CAST(CAST(opened_at AS DATE) AS TIMESTAMP) AS store_opened_date
  FROM raw_stores),
stg_supplies AS (
  SELECT md5(coalesce(CAST(id AS VARCHAR), '') || '-' || coalesce(CAST(sku AS VARCHAR), '')) AS supply_uuid,
         id AS supply_id, sku AS product_id, name AS supply_name,
         CAST(CAST(cost AS DECIMAL(18,0)) * 0.01 AS DECIMAL(16,2)) AS supply_cost,
         perishable AS is_perishable_supply
  FROM raw_supplies),
product_supply_cost AS (
  SELECT product_id, CAST(sum(supply_cost) AS DECIMAL(38,2)) AS supply_cost
  FROM stg_supplies GROUP BY product_id),
fact_order_items AS (
  SELECT i.order_item_id, i.order_id, i.product_id, o.ordered_at, p.product_name,
         p.product_price, p.is_food_item, p.is_drink_item, c.supply_cost
  FROM stg_order_items i
  JOIN stg_orders o ON i.order_id = o.order_id
  LEFT JOIN stg_products p ON i.product_id = p.product_id
  LEFT JOIN product_supply_cost c ON i.product_id = c.product_id),
order_item_summary AS (
  SELECT order_id,
         CAST(sum(supply_cost) AS DECIMAL(38,2)) AS order_supply_cost,
         CAST(sum(product_price) AS DECIMAL(38,2)) AS order_items_subtotal,
         CAST(count(*) AS BIGINT) AS order_item_count,
         CAST(count(*) FILTER (WHERE is_food_item) AS BIGINT) AS food_item_count,
         CAST(count(*) FILTER (WHERE is_drink_item) AS BIGINT) AS drink_item_count
  FROM fact_order_items GROUP BY order_id),
fact_orders AS (
  SELECT o.order_id, o.customer_id, o.store_id, o.ordered_at, o.subtotal AS order_subtotal_raw,
         o.tax_paid, o.order_total,
         coalesce(s.order_supply_cost, CAST(0 AS DECIMAL(38,2))) AS order_supply_cost,
         coalesce(s.order_items_subtotal, CAST(0 AS DECIMAL(38,2))) AS order_items_subtotal,
         coalesce(s.order_item_count, 0) AS order_item_count,
         coalesce(s.food_item_count, 0) AS food_item_count,
         coalesce(s.drink_item_count, 0) AS drink_item_count
  FROM stg_orders o LEFT JOIN order_item_summary s ON o.order_id = s.order_id)
"""


def with_facts_sql(final_select: str) -> str:
    """A complete statement: the staging and fact CTEs, then ``final_select``."""
    return "WITH " + STAGING_AND_FACTS_SQL.strip() + "\n" + final_select.strip()

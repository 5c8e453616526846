"""Jobs for buyers and tax returns: supplies used and taxes taken by each store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillkit.operators import stores
from tillkit.plans.build import staged
from tillkit.sources.raw import read_source


def supply_usage_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    stg = staged(spark, data_dir)
    return stores.supply_usage(stg.items, stg.orders, stg.supplies)


def store_tax_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return stores.tax_reconciliation(read_source(spark, data_dir, "raw_orders"), read_source(spark, data_dir, "raw_stores"))


SUPPLY_USAGE_BY_STORE_SQL = """
WITH used AS (
  SELECT CAST(date_trunc('month', o.ordered_at) AS DATE) AS month_start, o.store_id, i.sku
  FROM raw_items i JOIN raw_orders o ON o.id = i.order_id),
listed AS (
  SELECT id, sku, sum(cost) AS cost FROM raw_supplies GROUP BY id, sku)
SELECT u.month_start, u.store_id, l.id AS supply_id, count(*) AS units,
       CAST(sum(l.cost) * 0.01 AS DECIMAL(38,2)) AS supply_cost,
       EXISTS (SELECT 1 FROM raw_supplies s WHERE s.id = l.id AND s.perishable) AS is_perishable
FROM used u JOIN listed l ON l.sku = u.sku
GROUP BY u.month_start, u.store_id, l.id
"""

STORE_TAX_RECONCILIATION_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC, order_total DESC NULLS LAST,
    ordered_at DESC NULLS LAST, subtotal DESC NULLS LAST, tax_paid DESC NULLS LAST,
    customer DESC NULLS LAST, store_id DESC NULLS LAST) AS place FROM raw_orders),
rated AS (
  SELECT o.store_id, CAST(date_trunc('month', o.ordered_at) AS DATE) AS month_start, o.subtotal, o.tax_paid, s.tax_rate,
         o.subtotal IS NOT NULL AND o.tax_paid IS NOT NULL AND s.tax_rate IS NOT NULL AS known,
         CAST(CAST(s.tax_rate AS VARCHAR) AS DECIMAL(19,16)) * CAST(o.subtotal AS DECIMAL(18,0)) AS due
  FROM ranked o LEFT JOIN raw_stores s ON s.id = o.store_id WHERE o.place = 1)
SELECT store_id, month_start, count(*) FILTER (known) AS orders,
       CAST(sum(subtotal) FILTER (known) * 0.01 AS DECIMAL(38,2)) AS taxable_sales,
       CAST(sum(tax_paid) FILTER (known) * 0.01 AS DECIMAL(38,2)) AS tax_paid,
       sum(subtotal * tax_rate / 100) FILTER (known) AS tax_due,
       count(*) FILTER (known AND abs(tax_paid - due) > 1) AS off_orders,
       count(*) FILTER (NOT known) AS unchecked_orders
FROM rated GROUP BY store_id, month_start
"""

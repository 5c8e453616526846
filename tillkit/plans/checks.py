"""Data-quality jobs over a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillkit.operators import marts, quality
from tillkit.plans.build import build_facts, staged, with_facts_sql
from tillkit.sources.raw import RawTables, read_source
from tillkit.sources.storage import stored_once

STAGING_MODEL_NAMES = ("stg_customer", "stg_orders", "stg_order_items", "stg_products",
                       "stg_stores", "stg_supplies")


def staging_models(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    stg = staged(spark, data_dir)
    return {"stg_customer": stg.customers, "stg_orders": stg.orders,
            "stg_order_items": stg.items, "stg_products": stg.products,
            "stg_stores": stg.stores, "stg_supplies": stg.supplies}


def check_unique_order_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_unique(staged(spark, data_dir).orders, "order_id")


def check_not_null_ordered_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_not_null(staged(spark, data_dir).orders, "ordered_at").select(
        "order_id", "customer_id", "store_id", "ordered_at", "order_total")


def check_order_customer_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    stg = staged(spark, data_dir)
    return quality.check_relationships(stg.orders, "customer_id", stg.customers,
                                       "customer_id").select("order_id", "customer_id")


def check_item_order_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    stg = staged(spark, data_dir)
    return quality.check_relationships(stg.items, "order_id", stg.orders, "order_id").select(
        "order_item_id", "order_id")


def check_order_total_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_expression(staged(spark, data_dir).orders,
                                    quality.ORDER_TOTAL_MINUS_TAX_IS_SUBTOTAL).select(
        "order_id", "subtotal", "tax_paid", "order_total")


# Columns the textual check covers; the last one is a deliberate non-text case.
TEXTUAL_TARGETS = [("stg_customer", "customer_name"), ("stg_products", "product_name"),
                   ("stg_stores", "store_location"), ("stg_orders", "order_total")]


def check_textual_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    models = staging_models(spark, data_dir)
    parts = [quality.check_textual(models[m], c, m) for m, c in TEXTUAL_TARGETS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 31 declared checks over staging, full-build facts and the run log."""
    models = staging_models(spark, data_dir)
    # Several checks read each fact, and the order fact is summed from the stored item fact.
    items = stored_once(build_facts(spark, data_dir)[0])
    models["fact_order_items"] = items
    models["fact_orders"] = stored_once(
        marts.fact_orders(models["stg_orders"], marts.order_item_summary(items)))
    models["job_run_log"] = read_source(spark, data_dir, "job_run_log")
    return quality.check_suite(models)


def staging_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the six staging models as views, then run their 22 checks."""
    models = staging_models(spark, data_dir)
    for name, df in models.items():
        df.createOrReplaceTempView(name)
    published = {name: spark.table(name) for name in models}
    checks = [c for c in quality.DECLARED_CHECKS if c.model in STAGING_MODEL_NAMES]
    return quality.check_suite(published, checks)


def customer_dimension_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.customer_dimension_quality(read_source(spark, data_dir, "raw_customers"))


def orphan_items_report(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawTables(spark, data_dir)
    return quality.orphan_items_report(raw.raw_items, raw.read("raw_orders", ["id"]),
                                       raw.read("raw_products", ["sku"]))


def resent_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.resent_order_audit(read_source(spark, data_dir, "raw_orders"))


CHECK_UNIQUE_ORDER_ID_SQL = with_facts_sql("""
SELECT order_id, count(*) AS n_records FROM stg_orders WHERE order_id IS NOT NULL
GROUP BY 1 HAVING count(*) > 1
""")

CHECK_NOT_NULL_ORDERED_AT_SQL = with_facts_sql("""
SELECT order_id, customer_id, store_id, ordered_at, order_total FROM stg_orders
WHERE ordered_at IS NULL
""")

CHECK_ORDER_CUSTOMER_EXISTS_SQL = with_facts_sql("""
SELECT order_id, customer_id FROM stg_orders o
WHERE customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM stg_customer c WHERE c.customer_id = o.customer_id)
""")

CHECK_ITEM_ORDER_EXISTS_SQL = with_facts_sql("""
SELECT order_item_id, order_id FROM stg_order_items i
WHERE order_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM stg_orders o WHERE o.order_id = i.order_id)
""")

CHECK_ORDER_TOTAL_EXPRESSION_SQL = with_facts_sql("""
SELECT order_id, subtotal, tax_paid, order_total FROM stg_orders
WHERE NOT (order_total - tax_paid = subtotal)
""")

CUSTOMER_DIMENSION_QUALITY_SQL = """
SELECT id, count(*) AS copies,
       coalesce(list_sort(list_distinct(list(name) FILTER (WHERE name IS NOT NULL))), []) AS names,
       coalesce(len(list_distinct(list(name) FILTER (WHERE name IS NOT NULL))), 0) >= 2 AS conflicting
FROM raw_customers GROUP BY id HAVING count(*) >= 2
"""

ORPHAN_ITEMS_REPORT_SQL = """
SELECT id, order_id, sku, loaded_at,
       CASE WHEN no_order AND no_product THEN 'both' WHEN no_order THEN 'no_order'
            ELSE 'no_product' END AS problem
FROM (SELECT i.*,
             (i.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_orders o WHERE o.id = i.order_id))
               AS no_order,
             (i.sku IS NULL OR NOT EXISTS (SELECT 1 FROM raw_products p WHERE p.sku = i.sku))
               AS no_product
      FROM raw_items i)
WHERE no_order OR no_product
"""

RESENT_ORDER_AUDIT_SQL = """
WITH v AS (SELECT id, customer, ordered_at, store_id, subtotal, tax_paid, order_total, loaded_at,
                  count(*) AS c
           FROM raw_orders GROUP BY ALL)
SELECT id AS order_id, count(*) AS versions, CAST(sum(c) AS BIGINT) AS copies,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
       coalesce(min(ordered_at) <> max(ordered_at), false) AS time_changed,
       (count(DISTINCT coalesce(CAST(subtotal AS VARCHAR), '~')) > 1
        OR count(DISTINCT coalesce(CAST(tax_paid AS VARCHAR), '~')) > 1
        OR count(DISTINCT coalesce(CAST(order_total AS VARCHAR), '~')) > 1) AS amount_changed
FROM v GROUP BY id HAVING count(*) >= 2
"""


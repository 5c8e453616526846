"""Jobs over a landing folder: staged models, facts and business metrics.

Each public function takes ``(spark, data_dir)`` and returns a lazy DataFrame.
The ``*_SQL`` constants state the same results in plain SQL over the raw tables,
for checking the Spark plans against an independent engine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillkit.operators import marts, metrics
from tillkit.plans.build import build_facts, run_stamp, staged, with_facts_sql
from tillkit.sources.raw import read_source

SPINE_RANGE = ("2026-06-15", "2026-07-15")


# ---- staging ---------------------------------------------------------------------------

def stg_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return staged(spark, data_dir).customers


def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return staged(spark, data_dir).orders


def stg_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return staged(spark, data_dir).items


def stg_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return staged(spark, data_dir).products


def stg_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    return staged(spark, data_dir).stores


def stg_supplies(spark: SparkSession, data_dir: str) -> DataFrame:
    return staged(spark, data_dir).supplies


STG_CUSTOMER_SQL = with_facts_sql("SELECT * FROM stg_customer")
STG_ORDERS_SQL = with_facts_sql("SELECT * FROM stg_orders")
STG_ORDER_ITEMS_SQL = with_facts_sql("SELECT * FROM stg_order_items")
STG_PRODUCTS_SQL = with_facts_sql("SELECT * FROM stg_products")
STG_STORES_SQL = with_facts_sql("SELECT * FROM stg_stores")
STG_SUPPLIES_SQL = with_facts_sql("SELECT * FROM stg_supplies")


# ---- marts -----------------------------------------------------------------------------

def product_supply_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.product_supply_cost(staged(spark, data_dir).supplies)


def fact_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_facts(spark, data_dir)[0]


def fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_facts(spark, data_dir)[1]


def order_item_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.order_item_summary(build_facts(spark, data_dir)[0])


PRODUCT_SUPPLY_COST_SQL = with_facts_sql("SELECT * FROM product_supply_cost")
ORDER_ITEM_SUMMARY_SQL = with_facts_sql("SELECT * FROM order_item_summary")


# ---- metrics ---------------------------------------------------------------------------

def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    job_id, loaded_at = run_stamp()
    return build_facts(spark, data_dir, job_id, loaded_at)[1]


def daily_revenue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.daily_revenue_summary(_orders(spark, data_dir))


def daily_revenue_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily revenue summary in day order, NULL day last: the smoke run of the whole chain."""
    return daily_revenue_summary(spark, data_dir).orderBy(F.col("metric_day").asc_nulls_last())


def daily_metrics_on_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    start, end = SPINE_RANGE
    return metrics.daily_metrics_on_spine(_orders(spark, data_dir), marts.time_spine(spark),
                                          start, end)


def store_daily_metrics_on_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    start, end = SPINE_RANGE
    return metrics.store_daily_metrics_on_spine(
        _orders(spark, data_dir), read_source(spark, data_dir, "raw_stores", ["id"])
        .withColumnRenamed("id", "store_id"), start, end)


def metric_revenue_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.metric_revenue(_orders(spark, data_dir), ["store_id"])


def metric_order_volume_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.metric_order_volume(_orders(spark, data_dir), ["customer_id"])


def metric_supply_cost_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.metric_total_supply_cost(_orders(spark, data_dir), ["store_id"])


def metric_profit_margin_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.metric_profit_margin(_orders(spark, data_dir), ["store_id"])


def query_metrics_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.query_metrics(_orders(spark, data_dir), metrics.METRICS, by=["store_id"],
                                 grain="month", period_name="month_start")


def customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.customer_metrics(_orders(spark, data_dir))


def store_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.store_revenue_rollup(_orders(spark, data_dir))


def product_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.product_margin(build_facts(spark, data_dir)[0])


def supply_cost_per_unit_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.supply_cost_per_unit_trend(build_facts(spark, data_dir)[0], staged(spark, data_dir).products)


def order_subtotal_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.order_subtotal_reconciliation(_orders(spark, data_dir))


def store_product_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    stg = staged(spark, data_dir)
    return metrics.store_product_mix(stg.items, stg.orders, stg.products)


def basket_size_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    stg = staged(spark, data_dir)
    return metrics.basket_size_by_store(stg.items, stg.orders)


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.customer_cohort_retention(staged(spark, data_dir).orders)


def approx_order_volume_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.approx_order_volume_by_day(staged(spark, data_dir).orders)


def approx_customers_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.approx_customers_by_store(staged(spark, data_dir).orders)


DAILY_REVENUE_SUMMARY_SQL = with_facts_sql("""
SELECT CAST(ordered_at AS DATE) AS metric_day,
       CAST(sum(order_total) AS DECIMAL(38,2)) AS total_revenue,
       count(DISTINCT order_id) AS total_orders
FROM fact_orders GROUP BY 1 ORDER BY 1 NULLS LAST
""")

DAILY_METRICS_ON_SPINE_SQL = with_facts_sql("""
, spine AS (SELECT CAST(d AS DATE) AS date_day
            FROM generate_series(DATE '2026-06-15', DATE '2026-07-15', INTERVAL 1 DAY) t(d)),
daily AS (SELECT CAST(ordered_at AS DATE) AS date_day,
                 CAST(sum(order_total) AS DECIMAL(38,2)) AS total_revenue,
                 count(DISTINCT order_id) AS total_orders
          FROM fact_orders GROUP BY 1)
SELECT s.date_day, d.total_revenue, d.total_orders
FROM spine s LEFT JOIN daily d USING (date_day) ORDER BY s.date_day
""")

STORE_DAILY_METRICS_ON_SPINE_SQL = with_facts_sql("""
, spine AS (SELECT CAST(d AS DATE) AS date_day
            FROM generate_series(DATE '2026-06-15', DATE '2026-07-15', INTERVAL 1 DAY) t(d)),
grid AS (SELECT DISTINCT s.id AS store_id, spine.date_day FROM raw_stores s, spine
         WHERE s.id IS NOT NULL),
daily AS (SELECT store_id, CAST(ordered_at AS DATE) AS date_day,
                 CAST(sum(order_total) AS DECIMAL(38,2)) AS total_revenue,
                 count(DISTINCT order_id) AS total_orders
          FROM fact_orders GROUP BY 1, 2)
SELECT g.store_id, g.date_day, d.total_revenue, d.total_orders
FROM grid g LEFT JOIN daily d ON g.store_id = d.store_id AND g.date_day = d.date_day
""")

METRIC_REVENUE_BY_STORE_SQL = with_facts_sql("""
SELECT store_id, CAST(sum(order_total) AS DECIMAL(38,2)) AS revenue FROM fact_orders GROUP BY 1
""")

METRIC_ORDER_VOLUME_BY_CUSTOMER_SQL = with_facts_sql("""
SELECT customer_id, count(DISTINCT order_id) AS order_volume FROM fact_orders GROUP BY 1
""")

METRIC_SUPPLY_COST_BY_STORE_SQL = with_facts_sql("""
SELECT store_id, CAST(sum(order_supply_cost) AS DECIMAL(38,2)) AS total_supply_cost
FROM fact_orders GROUP BY 1
""")

METRIC_PROFIT_MARGIN_BY_STORE_SQL = with_facts_sql("""
SELECT store_id, revenue, total_supply_cost,
       CAST(revenue - total_supply_cost AS DECIMAL(38,2)) AS profit_margin
FROM (SELECT store_id, CAST(sum(order_total) AS DECIMAL(38,2)) AS revenue,
             CAST(sum(order_supply_cost) AS DECIMAL(38,2)) AS total_supply_cost
      FROM fact_orders GROUP BY 1)
""")

QUERY_METRICS_MONTHLY_SQL = with_facts_sql("""
SELECT store_id, month_start, revenue, order_volume, total_supply_cost,
       CAST(revenue - total_supply_cost AS DECIMAL(38,2)) AS profit_margin
FROM (SELECT store_id, CAST(date_trunc('month', ordered_at) AS DATE) AS month_start,
             CAST(sum(order_total) AS DECIMAL(38,2)) AS revenue,
             count(DISTINCT order_id) AS order_volume,
             CAST(sum(order_supply_cost) AS DECIMAL(38,2)) AS total_supply_cost
      FROM fact_orders GROUP BY 1, 2)
""")

CUSTOMER_METRICS_SQL = with_facts_sql("""
SELECT customer_id, revenue, order_volume, total_supply_cost,
       CAST(revenue - total_supply_cost AS DECIMAL(38,2)) AS profit_margin,
       first_order_at, last_order_at
FROM (SELECT customer_id, CAST(sum(order_total) AS DECIMAL(38,2)) AS revenue,
             count(DISTINCT order_id) AS order_volume,
             CAST(sum(order_supply_cost) AS DECIMAL(38,2)) AS total_supply_cost,
             min(ordered_at) AS first_order_at, max(ordered_at) AS last_order_at
      FROM fact_orders GROUP BY 1)
""")

STORE_REVENUE_ROLLUP_SQL = with_facts_sql("""
SELECT CASE grouping(store_id, yr) WHEN 0 THEN 'store_year' WHEN 1 THEN 'store' ELSE 'all' END
         AS level,
       store_id, yr AS year, CAST(sum(order_total) AS DECIMAL(38,2)) AS revenue,
       count(DISTINCT order_id) AS order_volume
FROM (SELECT *, CAST(year(ordered_at) AS INTEGER) AS yr FROM fact_orders)
GROUP BY ROLLUP (store_id, yr)
""")

PRODUCT_MARGIN_SQL = with_facts_sql("""
SELECT product_id, any_value(product_name) AS product_name, count(*) AS units,
       CAST(sum(product_price) AS DECIMAL(38,2)) AS price_revenue,
       CAST(sum(supply_cost) AS DECIMAL(38,2)) AS supply_cost,
       CAST(sum(product_price) - sum(supply_cost) AS DECIMAL(38,2)) AS margin
FROM fact_order_items GROUP BY 1
""")

SUPPLY_COST_PER_UNIT_TREND_SQL = with_facts_sql("""
, types AS (SELECT product_id, max(product_type) AS product_type FROM stg_products GROUP BY 1)
SELECT CAST(date_trunc('month', ordered_at) AS DATE) AS month_start, product_type, count(*) AS units,
       count(supply_cost) AS costed_units, CAST(sum(supply_cost) AS DECIMAL(38,2)) AS supply_cost,
       CAST(sum(supply_cost) AS DOUBLE) / nullif(count(supply_cost), 0) AS supply_cost_per_unit
FROM fact_order_items LEFT JOIN types USING (product_id) GROUP BY 1, 2
""")

ORDER_SUBTOTAL_RECONCILIATION_SQL = with_facts_sql("""
SELECT order_id, order_subtotal_raw, order_items_subtotal,
       CAST(order_subtotal_raw - order_items_subtotal AS DECIMAL(38,2)) AS difference,
       order_item_count
FROM fact_orders WHERE order_subtotal_raw IS DISTINCT FROM order_items_subtotal
""")

STORE_PRODUCT_MIX_SQL = with_facts_sql("""
, one_order AS (SELECT * FROM stg_orders QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY ordered_at DESC NULLS LAST, store_id DESC NULLS LAST) = 1),
one_item AS (SELECT * FROM stg_order_items WHERE order_item_id IS NOT NULL QUALIFY row_number() OVER (
    PARTITION BY order_item_id ORDER BY order_id DESC NULLS LAST, product_id DESC NULLS LAST) = 1)
SELECT o.store_id, CAST(date_trunc('month', o.ordered_at) AS DATE) AS month_start,
       count(*) FILTER (WHERE p.is_food_item) AS food_units,
       count(*) FILTER (WHERE p.is_drink_item) AS drink_units,
       count(*) FILTER (WHERE NOT coalesce(p.is_food_item OR p.is_drink_item, false)) AS other_units,
       count(*) FILTER (WHERE p.product_price IS NULL) AS unpriced_units,
       CAST(sum(p.product_price) AS DECIMAL(38,2)) AS price_revenue
FROM one_item i JOIN one_order o ON i.order_id = o.order_id
LEFT JOIN stg_products p ON i.product_id = p.product_id
GROUP BY 1, 2
""")

CUSTOMER_COHORT_RETENTION_SQL = with_facts_sql("""
, active AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', ordered_at) AS DATE) AS m
             FROM stg_orders WHERE customer_id IS NOT NULL AND ordered_at IS NOT NULL),
c AS (SELECT customer_id, m, min(m) OVER (PARTITION BY customer_id) AS cohort_month FROM active)
SELECT cohort_month, CAST(datediff('month', cohort_month, m) AS INTEGER) AS months_since_first,
       count(*) AS active_customers
FROM c GROUP BY 1, 2
""")

BASKET_SIZE_BY_STORE_SQL = with_facts_sql("""
, os AS (SELECT DISTINCT order_id, store_id FROM stg_orders WHERE order_id IS NOT NULL),
po AS (SELECT order_id, count(DISTINCT product_id) AS n FROM stg_order_items
       WHERE product_id IS NOT NULL GROUP BY order_id)
SELECT os.store_id, coalesce(po.n, 0) AS n_products, count(*) AS orders
FROM os LEFT JOIN po ON os.order_id = po.order_id GROUP BY 1, 2
""")

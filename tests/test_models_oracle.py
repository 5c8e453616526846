"""Staged models, marts and metrics agree with their SQL statements run on DuckDB."""

from __future__ import annotations

import pytest

from tillkit.plans import models
from tests.conftest import assert_same_rows, duck_rows

CASES = [
    (models.stg_customer, models.STG_CUSTOMER_SQL),
    (models.stg_orders, models.STG_ORDERS_SQL),
    (models.stg_order_items, models.STG_ORDER_ITEMS_SQL),
    (models.stg_products, models.STG_PRODUCTS_SQL),
    (models.stg_stores, models.STG_STORES_SQL),
    (models.stg_supplies, models.STG_SUPPLIES_SQL),
    (models.product_supply_cost, models.PRODUCT_SUPPLY_COST_SQL),
    (models.order_item_summary, models.ORDER_ITEM_SUMMARY_SQL),
    (models.daily_revenue_summary, models.DAILY_REVENUE_SUMMARY_SQL),
    (models.daily_metrics_on_spine, models.DAILY_METRICS_ON_SPINE_SQL),
    (models.store_daily_metrics_on_spine, models.STORE_DAILY_METRICS_ON_SPINE_SQL),
    (models.metric_revenue_by_store, models.METRIC_REVENUE_BY_STORE_SQL),
    (models.metric_order_volume_by_customer, models.METRIC_ORDER_VOLUME_BY_CUSTOMER_SQL),
    (models.metric_supply_cost_by_store, models.METRIC_SUPPLY_COST_BY_STORE_SQL),
    (models.metric_profit_margin_by_store, models.METRIC_PROFIT_MARGIN_BY_STORE_SQL),
    (models.query_metrics_monthly, models.QUERY_METRICS_MONTHLY_SQL),
    (models.customer_metrics, models.CUSTOMER_METRICS_SQL),
    (models.store_revenue_rollup, models.STORE_REVENUE_ROLLUP_SQL),
    (models.product_margin, models.PRODUCT_MARGIN_SQL),
    (models.supply_cost_per_unit_trend, models.SUPPLY_COST_PER_UNIT_TREND_SQL),
    (models.order_subtotal_reconciliation, models.ORDER_SUBTOTAL_RECONCILIATION_SQL),
    (models.store_product_mix, models.STORE_PRODUCT_MIX_SQL),
    (models.customer_cohort_retention, models.CUSTOMER_COHORT_RETENTION_SQL),
    (models.basket_size_by_store, models.BASKET_SIZE_BY_STORE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), duck_rows(sf001, sql))

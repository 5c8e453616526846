"""Supplies used and taxes taken by stores: against SQL, and by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillkit.operators.stores import tax_reconciliation
from tillkit.plans import models, stores
from tillkit.sources.schemas import RAW_SCHEMAS
from tests.conftest import assert_same_rows, duck_rows


@pytest.mark.parametrize("job, sql", [
    (stores.supply_usage_by_store, stores.SUPPLY_USAGE_BY_STORE_SQL),
    (stores.store_tax_reconciliation, stores.STORE_TAX_RECONCILIATION_SQL),
])
def test_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), duck_rows(sf001, sql))


def test_costs_of_supplies_sum_to_those_of_the_items(spark, sf0001):
    used = stores.supply_usage_by_store(spark, sf0001).agg(F.sum("supply_cost")).first()[0]
    assert used == models.fact_order_items(spark, sf0001).agg(F.sum("supply_cost")).first()[0]


def test_orders_are_checked_in_their_current_version(spark):
    day = lambda n: dt.datetime(2025, 3, n)
    rows = [("a", "c", day(1), "s", 1000, 60, 1060, day(1)), ("a", "c", day(1), "s", 1000, 62, 1062, day(2)),
            ("b", "c", day(2), "s", 1000, 61, 1061, day(2)), ("b", "c", day(2), "s", 1000, 61, 1061, day(2)),
            ("d", "c", day(3), "s", None, 1, 1, day(3)), ("e", "c", None, "unknown", 100, 6, 106, day(3))]
    found = tax_reconciliation(spark.createDataFrame(rows, RAW_SCHEMAS["raw_orders"]),
                               spark.createDataFrame([("s", "S", None, 0.06)], RAW_SCHEMAS["raw_stores"])).collect()
    by_store = {r.store_id: r for r in found}
    s = by_store["s"]
    assert (s.orders, float(s.taxable_sales), float(s.tax_paid), s.off_orders, s.unchecked_orders) == (2, 20.0, 1.23, 1, 1)
    assert s.tax_due == pytest.approx(1.2) and s.month_start == dt.date(2025, 3, 1)
    assert tuple(by_store["unknown"])[1:] == (None, 0, None, None, None, 0, 1)

"""Hand-built marts: item summaries, metrics on the calendar, two incremental batches, checks."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillkit.operators import marts, metrics, quality
from tillkit.plans.build import facts_from, staged_from
from tillkit.plans.loads import MartStore, incremental_run
from tillkit.sources.schemas import (RAW_CUSTOMERS, RAW_ITEMS, RAW_ORDERS, RAW_PRODUCTS,
                                     RAW_STORES, RAW_SUPPLIES)
from tillkit.sources.storage import new_run_dir

T = dt.datetime
LOAD = T(2024, 9, 5)

PRODUCTS = [("P1", "Ham roll", "sandwich", 1000, None), ("P2", "Latte", "beverage", 450, None),
            ("P3", "Mug", "merch", 1299, None)]
SUPPLIES = [("S1", "bread", 100, True, "P1"), ("S2", "ham", 25, True, "P1"),
            ("S1", "bread", 100, True, "P2")]
ORDERS = [("O1", "C1", T(2024, 9, 1, 8), "X", 1450, 87, 1537, LOAD),
          ("O2", "C1", T(2024, 9, 1, 23, 59, 59), "X", 1299, 78, 1377, LOAD),
          ("O3", "C2", T(2024, 9, 3, 12), "X", 0, 0, 0, LOAD)]
ITEMS = [("I1", "O1", "P1", LOAD), ("I2", "O1", "P2", LOAD), ("I3", "O2", "P3", LOAD),
         ("I4", "O2", "P9", LOAD), ("I5", "O9", "P1", LOAD)]


def tables(spark, orders, items, products=PRODUCTS):
    return {"raw_orders": spark.createDataFrame(orders, RAW_ORDERS),
            "raw_items": spark.createDataFrame(items, RAW_ITEMS),
            "raw_products": spark.createDataFrame(products, RAW_PRODUCTS),
            "raw_supplies": spark.createDataFrame(SUPPLIES, RAW_SUPPLIES),
            "raw_customers": spark.createDataFrame([("C1", "Ann")], RAW_CUSTOMERS),
            "raw_stores": spark.createDataFrame([], RAW_STORES)}


def test_order_fact_summaries(spark):
    items, orders = facts_from(staged_from(tables(spark, ORDERS, ITEMS)))
    assert items.count() == 4
    got = {r.order_id: (r.order_supply_cost, r.order_items_subtotal, r.order_item_count,
                        r.food_item_count, r.drink_item_count) for r in orders.collect()}
    assert got == {"O1": (Decimal("2.25"), Decimal("14.50"), 2, 1, 1),
                   "O2": (Decimal("0.00"), Decimal("12.99"), 2, 0, 0),
                   "O3": (Decimal("0.00"), Decimal("0.00"), 0, 0, 0)}
    day = {r.metric_day: (r.total_revenue, r.total_orders)
           for r in metrics.daily_revenue_summary(orders).collect()}
    assert day[dt.date(2024, 9, 1)] == (Decimal("29.14"), 2)
    margin = metrics.query_metrics(orders, ["profit_margin"], grain="day",
                                   period_name="d").where(F.col("d") == dt.date(2024, 9, 1))
    assert margin.first().profit_margin == Decimal("26.89")
    spine = metrics.daily_metrics_on_spine(orders, marts.time_spine(spark), "2024-09-01",
                                           "2024-09-05").collect()
    assert [(r.total_revenue, r.total_orders) for r in spine] == [
        (Decimal("29.14"), 2), (None, None), (Decimal("0.00"), 1), (None, None), (None, None)]


def test_second_batch_follows_strict_marks(spark):
    store = MartStore(spark, new_run_dir(spark, "test-fixture"))
    incremental_run(store, staged_from(tables(spark, ORDERS, ITEMS)), "run1", LOAD)
    later = T(2024, 10, 2)
    orders2 = ORDERS + [
        ("O4", "C1", T(2024, 9, 4, 9), "X", 450, 27, 477, later),          # new, after both marks
        ("O5", "C1", T(2024, 9, 2, 9), "X", 450, 27, 477, later),          # between the marks
        ("O6", "C1", T(2024, 9, 1, 23, 59, 59), "X", 450, 27, 477, later),  # tie at the item mark
        ("O1", "C1", T(2024, 10, 1, 8), "X", 1450, 87, 1537, later)]       # re-sent in October
    items2 = ITEMS + [("I6", "O4", "P2", later), ("I7", "O5", "P2", later),
                      ("I8", "O6", "P2", later), ("I9", "O2", "P1", later)]
    products2 = [p if p[0] != "P3" else ("P3", "Mug", "merch", 1500, None) for p in PRODUCTS]
    incremental_run(store, staged_from(tables(spark, orders2, items2, products2)), "run2", later)

    item_fact = {r.order_item_id: r for r in store.read_items().collect()}
    assert {"I6", "I7"} <= set(item_fact) and "I8" not in item_fact and "I9" not in item_fact
    assert item_fact["I1"].ordered_at == T(2024, 10, 1, 8)  # replaced by the re-sent order
    assert len([r for r in store.read_items().collect() if r.order_item_id == "I1"]) == 1
    assert item_fact["I3"].product_price == Decimal("12.99")  # old rows keep their price
    order_fact = store.read_orders()
    ids = [r.order_id for r in order_fact.collect()]
    assert "O4" in ids and "O5" not in ids and "O6" not in ids
    o1 = [r for r in order_fact.collect() if r.order_id == "O1"]
    assert len(o1) == 1 and o1[0].ordered_at == T(2024, 10, 1, 8)
    # O5 is in the item fact but not the order fact: the relationship check reports it.
    bad = quality.check_relationships(store.read_items(), "order_id", order_fact, "order_id")
    assert [r.order_id for r in bad.collect()] == ["O5"]


@pytest.mark.parametrize("kind", ["unique", "not_null", "relationships", "expression", "textual"])
def test_each_check_kind_catches_a_planted_defect(spark, kind):
    good = spark.createDataFrame([("A", 10, 1, 11, "x"), ("B", 20, 2, 22, "y")],
                                 "k string, sub int, tax int, total int, name string")
    bad_rows = {"unique": [("A", 1, 0, 1, "z")], "not_null": [(None, 1, 0, 1, "z")],
                "relationships": [("Z", 1, 0, 1, "z")], "expression": [("C", 5, 1, 7, "z")],
                "textual": []}[kind]
    df = good.unionByName(spark.createDataFrame(bad_rows, good.schema))
    parent = spark.createDataFrame([("A",), ("B",), ("C",)], "k string")
    if kind == "unique":
        assert quality.check_unique(df, "k").count() == 1
        assert quality.check_unique(good, "k").count() == 0
    elif kind == "not_null":
        assert quality.check_not_null(df, "k").count() == 1
    elif kind == "relationships":
        assert [r.k for r in quality.check_relationships(df, "k", parent, "k").collect()] == ["Z"]
    elif kind == "expression":
        got = quality.check_expression(df, "total - tax = sub").collect()
        assert [r.k for r in got] == ["C"]
        nulls = spark.createDataFrame([("N", None, 1, 2, "n")], good.schema)
        assert quality.check_expression(nulls, "total - tax = sub").count() == 0
    else:
        assert quality.check_textual(df, "sub", "m").count() == 1
        assert quality.check_textual(df, "name", "m").count() == 0
        assert quality.check_textual(df, "missing", "m").count() == 0


def test_expected_rows_diff_ignores_order_but_not_repeats(spark):
    actual = spark.createDataFrame([("a", 1), ("b", 2), ("b", 2)], "k string, v int")
    expected = spark.createDataFrame([("b", 2), ("a", 1), ("c", 3)], "k string, v int")
    got = sorted((r.side, r.k) for r in quality.diff_expected_rows(actual, expected).collect())
    assert got == [("missing", "c"), ("unexpected", "b")]


@pytest.mark.parametrize("grain,start", [("week", dt.date(2024, 8, 26)), ("month", dt.date(2024, 9, 1)),
                                         ("quarter", dt.date(2024, 7, 1)), ("year", dt.date(2024, 1, 1))])
def test_metric_grains_start_their_period(spark, grain, start):
    _, orders = facts_from(staged_from(tables(spark, ORDERS, ITEMS)))
    rows = metrics.query_metrics(orders, ["revenue", "order_volume"], grain=grain).collect()
    if grain == "week":
        assert {r.period_start for r in rows} == {start, dt.date(2024, 9, 2)}
    else:
        assert [(r.period_start, r.revenue, r.order_volume) for r in rows] == \
            [(start, Decimal("29.14"), 3)]


def test_upsert_that_empties_a_month_rewrites_the_table(spark):
    store = MartStore(spark, new_run_dir(spark, "test-empty-month"))
    # O7 is the only order of August; its re-sent copy moves it to October.
    first = ORDERS + [("O7", "C1", T(2024, 8, 10, 9), "X", 450, 27, 477, LOAD)]
    items = ITEMS + [("I7", "O7", "P2", LOAD)]
    incremental_run(store, staged_from(tables(spark, first, items)), "run1", LOAD)
    later = T(2024, 10, 6)
    second = first + [("O7", "C1", T(2024, 10, 5, 9), "X", 450, 27, 477, later)]
    incremental_run(store, staged_from(tables(spark, second, items)), "run2", later)
    o7 = [r for r in store.read_orders().collect() if r.order_id == "O7"]
    assert [r.ordered_at for r in o7] == [T(2024, 10, 5, 9)]
    i7 = [r for r in store.read_items().collect() if r.order_item_id == "I7"]
    assert [r.ordered_at for r in i7] == [T(2024, 10, 5, 9)]
    months = {r.order_month for r in store.items.read().select("order_month").collect()}
    assert dt.date(2024, 8, 1) not in months

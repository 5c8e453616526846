"""Order versions and restated revenue: against SQL, over several loads, and by hand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tillkit.operators.history import revenue_restatement
from tillkit.plans import history
from tillkit.sources.raw import read_source
from tillkit.sources.schemas import RAW_SCHEMAS
from tillkit.sources.storage import new_run_dir
from tests.conftest import assert_same_rows, duck_rows, normalized


def test_versions_match_sql(spark, sf001):
    assert_same_rows(history.order_snapshot_history(spark, sf001), duck_rows(sf001, history.ORDER_SNAPSHOT_HISTORY_SQL))


def test_loads_by_arrival_give_what_one_load_gives(spark, sf0001):
    orders = read_source(spark, sf0001, "raw_orders")
    one, many = (history.OrderHistory(spark, new_run_dir(spark, "test-history")) for _ in range(2))
    one.load(orders)
    for year in (2022, 2023, 2025):
        many.load(orders.where(F.col("loaded_at") < F.lit(dt.datetime(year, 3, 5)).cast("timestamp_ntz")))
    assert many.load(orders) > 0
    assert normalized(one.read().collect()) == normalized(many.read().collect())
    before = many.open.current_version(), many.closed.current_version()
    assert many.load(orders) == 0 and before == (many.open.current_version(), many.closed.current_version())
    # A load that stopped after adding closed versions left nothing that readers see.
    many.closed.append(many.closed.read())
    assert normalized(one.read().collect()) == normalized(many.read().collect())


def test_restated_revenue_equals_recomputing_every_month_end(spark, sf0001):
    assert_same_rows(history.revenue_restatement(spark, sf0001), duck_rows(sf0001, history.REVENUE_RESTATEMENT_SQL))


def test_an_order_moves_between_months(spark):
    t = dt.datetime
    rows = [("a", "c", t(2024, 1, 5), "s", 900, 100, 1000, t(2024, 1, 6)),
            ("a", "c", t(2024, 2, 1), "s", 1900, 100, 2000, t(2024, 3, 1)),   # lands at a month's start: known from April
            ("b", "c", None, "s", 1, 1, 2, t(2024, 1, 7)), ("d", "c", t(2024, 1, 9), "s", 1, 1, None, t(2024, 2, 2))]
    got = revenue_restatement(spark.createDataFrame(rows, RAW_SCHEMAS["raw_orders"])).collect()
    d = dt.date
    assert sorted((r.order_month, r.as_of, float(r.revenue), r.order_count, float(r.restated)) for r in got) == [
        (d(2024, 1, 1), d(2024, 2, 1), 10.0, 1, 0.0), (d(2024, 1, 1), d(2024, 3, 1), 10.0, 2, 0.0),
        (d(2024, 1, 1), d(2024, 4, 1), 0.0, 1, -10.0), (d(2024, 2, 1), d(2024, 4, 1), 20.0, 1, 20.0)]

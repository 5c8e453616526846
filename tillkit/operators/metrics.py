"""Business metrics over the order fact: revenue, order volume, supply cost, margin.

Metrics are named aggregates. :func:`query_metrics` computes any set of them in one
plan with two aggregation steps: first per (group, order_id), which folds an
order's repeated rows together and makes the distinct count a plain count, then
per group. Both steps aggregate partially before their shuffle, so a store or
customer holding a large share of orders costs no more than any other key.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, TimestampNTZType

from tillkit.functions.money import MONEY_SUM, money_sum

METRICS = ("revenue", "order_volume", "total_supply_cost", "profit_margin")

GRAINS = ("day", "week", "month", "quarter", "year")


def metric_day(col: str = "ordered_at") -> Column:
    return F.col(col).cast(DateType())


def period_start(grain: str, col: str = "ordered_at") -> Column:
    """First day of the period holding ``col``; date arithmetic, so the session zone is irrelevant."""
    day = F.col(col).cast(DateType())
    if grain == "day":
        return day
    if grain == "week":
        return F.date_sub(day, F.weekday(day))
    if grain in ("month", "quarter", "year"):
        return F.trunc(day, grain)
    raise ValueError(f"unknown grain {grain!r}; expected one of {GRAINS}")


def query_metrics(orders: DataFrame, metrics: Sequence[str] = METRICS,
                  by: Sequence[str | Column] = (), grain: str | None = None,
                  time_column: str = "ordered_at", period_name: str = "period_start") -> DataFrame:
    """Several metrics at once by the given entities and, optionally, a time grain."""
    unknown = set(metrics) - set(METRICS)
    if unknown:
        raise ValueError(f"unknown metrics {sorted(unknown)}")
    keys: list[Column] = [F.col(b) if isinstance(b, str) else b for b in by]
    if grain is not None:
        keys.append(period_start(grain, time_column).alias(period_name))
    key_names = [orders.select(k).columns[0] for k in keys]

    per_order = orders.groupBy(*keys, F.col("order_id")).agg(
        F.sum("order_total").alias("_rev"), F.sum("order_supply_cost").alias("_cost"))
    totals = per_order.groupBy(*key_names).agg(
        money_sum("_rev").alias("revenue"),
        F.count("order_id").cast(LongType()).alias("order_volume"),
        money_sum("_cost").alias("total_supply_cost"))
    out = totals.withColumn(
        "profit_margin", (F.col("revenue") - F.col("total_supply_cost")).cast(MONEY_SUM))
    return out.select(*key_names, *metrics)


def metric_revenue(orders: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return orders.groupBy(*by).agg(money_sum("order_total").alias("revenue"))


def metric_order_volume(orders: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return query_metrics(orders, ["order_volume"], by)


def metric_total_supply_cost(orders: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return orders.groupBy(*by).agg(money_sum("order_supply_cost").alias("total_supply_cost"))


def metric_profit_margin(orders: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return query_metrics(orders, ["revenue", "total_supply_cost", "profit_margin"], by)


def daily_revenue_summary(orders: DataFrame) -> DataFrame:
    """Saved query: revenue and distinct orders per calendar day; empty days are absent."""
    out = query_metrics(orders, ["revenue", "order_volume"], grain="day", period_name="metric_day")
    return out.select("metric_day", F.col("revenue").alias("total_revenue"),
                      F.col("order_volume").alias("total_orders"))


def _day_range_filter(orders: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    # Bound the raw timestamp too, so the range reaches the scan, not just the calendar.
    lo = dt.datetime.combine(start, dt.time())
    hi = dt.datetime.combine(end + dt.timedelta(days=1), dt.time())
    return orders.where((F.col("ordered_at") >= F.lit(lo).cast(TimestampNTZType()))
                        & (F.col("ordered_at") < F.lit(hi).cast(TimestampNTZType())))


def _as_date(d: str | dt.date) -> dt.date:
    return dt.date.fromisoformat(d) if isinstance(d, str) else d


def daily_metrics_on_spine(orders: DataFrame, spine: DataFrame, start: str | dt.date,
                           end: str | dt.date) -> DataFrame:
    """Every day of an inclusive range with revenue and orders; empty days NULL, in date order."""
    s, e = _as_date(start), _as_date(end)
    days = spine.where(F.col("date_day").between(F.lit(s), F.lit(e)))
    daily = daily_revenue_summary(_day_range_filter(orders, s, e)) \
        .withColumnRenamed("metric_day", "date_day")
    return days.join(daily, "date_day", "left") \
        .select("date_day", "total_revenue", "total_orders").orderBy("date_day")


def store_daily_metrics_on_spine(orders: DataFrame, stores: DataFrame, start: str | dt.date,
                                 end: str | dt.date) -> DataFrame:
    """Every (store, day) of a range with that store's revenue and orders; empty days NULL."""
    s, e = _as_date(start), _as_date(end)
    grid = stores.select("store_id").where(F.col("store_id").isNotNull()).distinct().select(
        "store_id", F.explode(F.sequence(F.lit(s), F.lit(e))).alias("date_day"))
    daily = query_metrics(_day_range_filter(orders, s, e), ["revenue", "order_volume"],
                          by=["store_id"], grain="day", period_name="date_day")
    return grid.join(daily, ["store_id", "date_day"], "left").select(
        "store_id", "date_day", F.col("revenue").alias("total_revenue"),
        F.col("order_volume").alias("total_orders"))


def customer_metrics(orders: DataFrame) -> DataFrame:
    """All four metrics per customer with first and last order time."""
    per_order = orders.groupBy("customer_id", "order_id").agg(
        F.sum("order_total").alias("_rev"), F.sum("order_supply_cost").alias("_cost"),
        F.min("ordered_at").alias("_first"), F.max("ordered_at").alias("_last"))
    return per_order.groupBy("customer_id").agg(
        money_sum("_rev").alias("revenue"),
        F.count("order_id").cast(LongType()).alias("order_volume"),
        money_sum("_cost").alias("total_supply_cost"),
        F.min("_first").alias("first_order_at"), F.max("_last").alias("last_order_at"),
    ).select("customer_id", "revenue", "order_volume", "total_supply_cost",
             (F.col("revenue") - F.col("total_supply_cost")).cast(MONEY_SUM).alias("profit_margin"),
             "first_order_at", "last_order_at")


def store_revenue_rollup(orders: DataFrame) -> DataFrame:
    """Revenue and order volume by store and year, with store subtotals and a grand total."""
    year = F.year("ordered_at").cast(IntegerType()).alias("year")
    rolled = orders.select("store_id", year, "order_id", "order_total").rollup(
        "store_id", "year").agg(
        money_sum("order_total").alias("revenue"),
        F.count_distinct("order_id").cast(LongType()).alias("order_volume"),
        F.grouping_id().alias("_gid"))
    level = F.when(F.col("_gid") == 0, "store_year").when(F.col("_gid") == 1, "store") \
        .otherwise("all")
    return rolled.select(level.alias("level"), "store_id", "year", "revenue", "order_volume")


def product_margin(item_fact: DataFrame) -> DataFrame:
    """Units, price revenue, supply cost and margin per product from the item fact."""
    return item_fact.groupBy("product_id").agg(
        F.first("product_name", ignorenulls=True).alias("product_name"),
        F.count(F.lit(1)).alias("units"),
        money_sum("product_price").alias("price_revenue"),
        money_sum("supply_cost").alias("supply_cost"),
    ).withColumn("margin", (F.col("price_revenue") - F.col("supply_cost")).cast(MONEY_SUM))


def supply_cost_per_unit_trend(item_fact: DataFrame, stg_products: DataFrame) -> DataFrame:
    """Supply cost per unit sold, per month of order and product type.

    Units whose cost is unknown count as units but do not lower the cost per unit.
    """
    month = F.trunc("ordered_at", "month").alias("month_start")
    per_product = item_fact.groupBy(month, "product_id").agg(
        F.count(F.lit(1)).alias("sold"), F.count("supply_cost").alias("costed"),
        F.sum("supply_cost").alias("cost"))
    types = stg_products.groupBy("product_id").agg(F.max("product_type").alias("product_type"))
    return (per_product.join(types, "product_id", "left").groupBy("month_start", "product_type")
            .agg(F.sum("sold").alias("units"), F.sum("costed").alias("costed_units"),
                 money_sum("cost").alias("supply_cost"))
            .withColumn("supply_cost_per_unit", F.when(
                F.col("costed_units") > 0, F.col("supply_cost").cast("double") / F.col("costed_units"))))


def order_subtotal_reconciliation(order_fact: DataFrame) -> DataFrame:
    """Order rows whose recorded subtotal differs from the sum of their item prices."""
    raw, items = F.col("order_subtotal_raw"), F.col("order_items_subtotal")
    return order_fact.where(~raw.eqNullSafe(items)).select(
        "order_id", "order_subtotal_raw", "order_items_subtotal",
        (raw - items).cast(MONEY_SUM).alias("difference"), "order_item_count")


def approx_order_volume_by_day(stg_orders: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Estimated distinct orders per day from mergeable HLL sketches.

    A sketch per day can be stored and unioned across partitions, files or days.
    Below a few hundred ids the sketch is in exact list mode; at lgK 12 the
    relative standard error is about 1.6 percent.
    """
    return stg_orders.groupBy(metric_day().alias("metric_day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("order_id", lg_config_k)).cast(LongType())
        .alias("est_orders"))


def approx_customers_by_store(stg_orders: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Estimated distinct non-NULL customers per store (HLL sketch, as above)."""
    return stg_orders.groupBy("store_id").agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_config_k)),
                   F.lit(0)).cast(LongType()).alias("est_customers"))


def store_product_mix(stg_items: DataFrame, stg_orders: DataFrame,
                      stg_products: DataFrame) -> DataFrame:
    """Units by kind (food, drink, other or unknown product) and price revenue per store and month.

    An order counts in the store and month of its version with the latest order time, and
    an item id once, however often either was sent. Items without an id are left out.
    """
    orders = stg_orders.groupBy("order_id").agg(F.max(F.struct("ordered_at", "store_id")).alias("o")) \
        .select("order_id", "o.*").select("order_id", "store_id", period_start("month").alias("month_start"))
    items = stg_items.where(F.col("order_item_id").isNotNull()).groupBy("order_item_id") \
        .agg(F.max(F.struct("order_id", "product_id")).alias("i")).select("i.*")
    products = stg_products.select("product_id", "product_price", "is_food_item", "is_drink_item")
    rows = items.join(orders, "order_id").join(products, "product_id", "left")
    known = F.coalesce(F.col("is_food_item") | F.col("is_drink_item"), F.lit(False))
    return rows.groupBy("store_id", "month_start").agg(
        F.count_if(F.col("is_food_item")).cast(LongType()).alias("food_units"),
        F.count_if(F.col("is_drink_item")).cast(LongType()).alias("drink_units"),
        F.count_if(~known).cast(LongType()).alias("other_units"),
        F.count_if(F.col("product_price").isNull()).cast(LongType()).alias("unpriced_units"),
        money_sum("product_price").alias("price_revenue"))


def customer_cohort_retention(stg_orders: DataFrame) -> DataFrame:
    """Customers active in each month after their first-order month, per first-order month.

    Activity is first reduced to distinct (customer, month) pairs, so an account
    that places a large share of all orders becomes a few dozen rows before any
    per-customer window runs.
    """
    active = stg_orders.where(F.col("customer_id").isNotNull() & F.col("ordered_at").isNotNull()) \
        .select("customer_id", period_start("month").alias("month_start")).distinct()
    first = F.min("month_start").over(Window.partitionBy("customer_id"))
    with_cohort = active.withColumn("cohort_month", first)
    offset = (F.months_between("month_start", "cohort_month")).cast("int")
    return with_cohort.groupBy("cohort_month", offset.alias("months_since_first")).agg(
        F.count(F.lit(1)).cast(LongType()).alias("active_customers"))


def basket_size_by_store(stg_items: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """Orders per store by how many distinct products they hold (0 for orders without items).

    An order id counts once per store it was recorded under. Product counts per
    order are a two-step aggregation, so a large catering order costs no more than
    its distinct products.
    """
    order_stores = stg_orders.select("order_id", "store_id").where(
        F.col("order_id").isNotNull()).distinct()
    per_order = stg_items.where(F.col("product_id").isNotNull()) \
        .select("order_id", "product_id").distinct() \
        .groupBy("order_id").agg(F.count(F.lit(1)).cast(LongType()).alias("n_products"))
    sized = order_stores.join(per_order, "order_id", "left") \
        .withColumn("n_products", F.coalesce("n_products", F.lit(0).cast(LongType())))
    return sized.groupBy("store_id", "n_products").agg(
        F.count(F.lit(1)).cast(LongType()).alias("orders"))

"""What stores use up and owe: supplies by month, and taxes against their rates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillkit.functions.money import MONEY_SUM, money_sum
from tillkit.operators.history import arrivals


def _month(time: str):
    return F.trunc(F.col(time).cast("date"), "month").alias("month_start")


def supply_usage(stg_order_items: DataFrame, stg_orders: DataFrame, stg_supplies: DataFrame) -> DataFrame:
    """Units that used each supply and its cost, by month and store of the order.

    Units are counted by product before they meet the supplies, so that no row of an item is
    repeated for each of them. A supply listed several times for a product counts the unit
    once and every cost. Items without an order and products without supplies use nothing.
    """
    sold = (stg_order_items.where("product_id is not null").select("order_id", "product_id")
            .join(stg_orders.select("order_id", "store_id", _month("ordered_at")), "order_id")
            .groupBy("month_start", "store_id", "product_id").agg(F.count("*").alias("units")))
    listed = stg_supplies.groupBy("product_id", "supply_id").agg(money_sum("supply_cost").alias("unit_cost"))
    perishable = stg_supplies.groupBy("supply_id").agg(
        F.coalesce(F.bool_or("is_perishable_supply"), F.lit(False)).alias("is_perishable"))
    cost = F.col("units").cast("decimal(18,0)") * F.col("unit_cost").cast("decimal(18,2)")
    return (sold.join(listed, "product_id").groupBy("month_start", "store_id", "supply_id")
            .agg(F.sum("units").alias("units"), F.sum(cost).cast(MONEY_SUM).alias("supply_cost"))
            .join(perishable, "supply_id")
            .select("month_start", "store_id", "supply_id", "units", "supply_cost", "is_perishable"))


def tax_reconciliation(raw_orders: DataFrame, raw_stores: DataFrame) -> DataFrame:
    """Taxes taken and due by store and month, each order in its current version.

    Orders that lack an amount or whose store has no known rate are only counted as
    unchecked. An order is off when its tax differs from its rate's by more than a cent, the
    rate taken as the decimal number that it prints as.
    """
    now = (arrivals(raw_orders).groupBy("id").agg(F.max_by("said", "loaded_at").alias("said"))
           .select("said.store_id", _month("said.ordered_at"), "said.subtotal", "said.tax_paid"))
    rates = raw_stores.select(F.col("id").alias("store_id"), "tax_rate",
                              F.col("tax_rate").try_cast("decimal(19,16)").alias("exact_rate"))
    known = F.col("subtotal").isNotNull() & F.col("tax_paid").isNotNull() & F.col("exact_rate").isNotNull()
    gap = F.abs(F.col("tax_paid") - F.col("subtotal").cast("decimal(18,0)") * F.col("exact_rate"))
    dollars = lambda c: (F.sum(F.when(known, F.col(c)).cast("decimal(18,0)")) * F.lit(0.01).cast("decimal(2,2)")).cast(MONEY_SUM)
    return (now.join(rates, "store_id", "left").groupBy("store_id", "month_start")
            .agg(F.count_if(known).alias("orders"), dollars("subtotal").alias("taxable_sales"),
                 dollars("tax_paid").alias("tax_paid"), F.max("tax_rate").alias("rate"),
                 F.count_if(known & (gap > 1)).alias("off_orders"), F.count_if(~known).alias("unchecked_orders"))
            .select("store_id", "month_start", "orders", "taxable_sales", "tax_paid",
                    (F.col("taxable_sales").cast("double") * F.col("rate")).alias("tax_due"),
                    "off_orders", "unchecked_orders"))

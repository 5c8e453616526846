"""Order versions over time: what each order said when, and what that did to past months' revenue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillkit.functions.money import MONEY_SUM, cents_to_dollars

# Compared in this order when several rows of one order land at the same time.
ORDER_VALUES = ["order_total", "ordered_at", "subtotal", "tax_paid", "customer", "store_id"]
VERSION_COLUMNS = ["order_id", "version", "customer_id", "store_id", "ordered_at", "subtotal", "tax_paid",
                   "order_total", "valid_from", "valid_to"]


def arrivals(raw_orders: DataFrame) -> DataFrame:
    """id, loaded_at and ``said``: an order's values at each time it landed, the greatest of rows landing together."""
    return raw_orders.groupBy("id", "loaded_at").agg(F.max(F.struct(*ORDER_VALUES)).alias("said"))


def order_versions(landed: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """id, version, said, valid_from and valid_to of each version that :func:`arrivals` make.

    A version starts wherever any value differs from the one before, NULL equal to NULL.
    ``current`` holds the open versions of an earlier load in the same columns; versions go on
    from there, and the result then covers the orders in ``landed`` only.
    """
    rows = landed.select("id", "loaded_at", "said", F.lit(0).alias("version"))
    if current is not None:
        known = current.join(landed.select("id").distinct(), "id", "left_semi")
        rows = rows.unionByName(known.select("id", F.col("valid_from").alias("loaded_at"), "said", "version"))
    in_time = Window.partitionBy("id").orderBy("loaded_at")
    before = F.lag("said").over(in_time)
    starts = rows.withColumn("fresh", before.isNull() | ~before.eqNullSafe(F.col("said"))).where("fresh")
    number = F.row_number().over(in_time) + F.greatest(F.max("version").over(Window.partitionBy("id")) - 1, F.lit(0))
    return starts.select("id", number.alias("version"), "said", F.col("loaded_at").alias("valid_from"),
                         F.lead("loaded_at").over(in_time).alias("valid_to"))


def staged_versions(versions: DataFrame) -> DataFrame:
    """Versions under the staged orders' names, amounts in dollars."""
    return versions.select(
        F.col("id").alias("order_id"), "version", F.col("said.customer").alias("customer_id"), "said.store_id",
        "said.ordered_at", *[cents_to_dollars(f"said.{c}").alias(c) for c in ("subtotal", "tax_paid", "order_total")],
        "valid_from", "valid_to")


def _month(day: Column) -> Column:
    return F.trunc(day.cast("date"), "month")


def _next_month(day: Column) -> Column:
    return F.add_months(_month(day), 1)


def revenue_restatement(raw_orders: DataFrame) -> DataFrame:
    """Each month's revenue and orders as known on the first of every later month.

    Every arrival of an order adds its amount from the first month start after it landed, and
    takes it back at the first one after the next arrival. Only these changes are summed, so no
    order is counted once per month it stays valid. Months run on to the last row's arrival.
    """
    landed = arrivals(raw_orders)
    following = F.lead("loaded_at").over(Window.partitionBy("id").orderBy("loaded_at"))
    counted = (landed.withColumn("until", following).where("said.ordered_at is not null")
               .select(_month(F.col("said.ordered_at")).alias("order_month"), F.coalesce("said.order_total", F.lit(0)).alias("cents"),
                       _next_month(F.col("loaded_at")).alias("since"), _next_month(F.col("until")).alias("until")))
    close = F.add_months("order_month", 1)
    change = lambda at, sign: F.struct(F.greatest(at, close).alias("as_of"), F.lit(sign).alias("sign"))
    changes = (counted.select("order_month", "cents", F.explode(F.array(
        change(F.col("since"), 1), F.when(F.col("until").isNotNull(), change(F.col("until"), -1)))).alias("change"))
        .where("change is not null").groupBy("order_month", "change.as_of")
        .agg(F.sum(F.col("cents") * F.col("change.sign")).alias("cents"), F.sum("change.sign").alias("orders")))
    # Months x months rows from here on.
    last = raw_orders.agg(_next_month(F.max("loaded_at")).alias("last"))
    months = (changes.select("order_month").distinct().join(F.broadcast(last))
              .where(F.col("last") >= close).select("order_month", F.explode(F.sequence(close, "last", F.expr("interval 1 month"))).alias("as_of")))
    so_far = Window.partitionBy("order_month").orderBy("as_of").rowsBetween(Window.unboundedPreceding, 0)
    known = (months.join(changes, ["order_month", "as_of"], "left")
             .select("order_month", "as_of", F.coalesce(F.sum("cents").over(so_far), F.lit(0)).alias("cents"),
                     F.coalesce(F.sum("orders").over(so_far), F.lit(0)).alias("order_count")))
    at_close = F.first("cents").over(so_far)
    dollars = lambda cents: (cents.cast("decimal(36,0)") / F.lit(100)).cast(MONEY_SUM)
    return (known.withColumn("restated", dollars(F.col("cents") - at_close)).where("order_count > 0")
            .select("order_month", "as_of", dollars(F.col("cents")).alias("revenue"), "order_count", "restated"))

"""Staging models: one lazy rename-and-cast per raw table.

Staging keeps every raw row (repeats included) and changes no text: trimming or
case-folding is a business decision the checks are meant to expose, not hide.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from tillkit.functions.keys import surrogate_key
from tillkit.functions.money import cents_to_dollars

# Product types that mark food and drink items; matched exactly, case and spaces included.
FOOD_TYPE = "sandwich"
DRINK_TYPE = "beverage"


def stg_customer(raw_customers: DataFrame) -> DataFrame:
    return raw_customers.select(F.col("id").alias("customer_id"),
                                F.col("name").alias("customer_name"))


def stg_order_items(raw_items: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per unit sold; ``sku`` becomes ``product_id`` unchanged.

    ``carry`` names extra raw columns to pass through (such as an arrival batch).
    """
    return raw_items.select(F.col("id").alias("order_item_id"), "order_id",
                            F.col("sku").alias("product_id"), *carry)


def stg_orders(raw_orders: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Keys renamed; cent amounts kept beside exact dollar amounts (``carry`` as above)."""
    return raw_orders.select(
        F.col("id").alias("order_id"), "store_id", F.col("customer").alias("customer_id"),
        "ordered_at",
        F.col("subtotal").alias("subtotal_cents"), F.col("tax_paid").alias("tax_paid_cents"),
        F.col("order_total").alias("order_total_cents"),
        cents_to_dollars("subtotal").alias("subtotal"),
        cents_to_dollars("tax_paid").alias("tax_paid"),
        cents_to_dollars("order_total").alias("order_total"), *carry)


def _is_type(value: str):
    # Never NULL: an unknown or NULL type is simply not a match.
    return F.coalesce(F.col("type") == F.lit(value), F.lit(False))


def stg_products(raw_products: DataFrame, food_type: str = FOOD_TYPE,
                 drink_type: str = DRINK_TYPE) -> DataFrame:
    return raw_products.select(
        F.col("sku").alias("product_id"), F.col("name").alias("product_name"),
        F.col("type").alias("product_type"), F.col("description").alias("product_description"),
        cents_to_dollars("price").alias("product_price"),
        _is_type(food_type).alias("is_food_item"), _is_type(drink_type).alias("is_drink_item"))


def stg_stores(raw_stores: DataFrame) -> DataFrame:
    """``store_opened_date`` is midnight of the opening day, still a timestamp (never rounded up)."""
    return raw_stores.select(
        F.col("id").alias("store_id"), F.col("name").alias("store_location"),
        F.col("tax_rate").alias("location_tax_rate"),
        F.col("opened_at").cast("date").cast(TimestampNTZType()).alias("store_opened_date"))


def stg_supplies(raw_supplies: DataFrame) -> DataFrame:
    """Grain is supply x product; ``supply_uuid`` keys that pair."""
    return raw_supplies.select(
        surrogate_key("id", "sku").alias("supply_uuid"), F.col("id").alias("supply_id"),
        F.col("sku").alias("product_id"), F.col("name").alias("supply_name"),
        cents_to_dollars("cost").alias("supply_cost"),
        F.col("perishable").alias("is_perishable_supply"))


STAGING_MODELS = {
    "stg_customer": ("raw_customers", stg_customer),
    "stg_orders": ("raw_orders", stg_orders),
    "stg_order_items": ("raw_items", stg_order_items),
    "stg_products": ("raw_products", stg_products),
    "stg_stores": ("raw_stores", stg_stores),
    "stg_supplies": ("raw_supplies", stg_supplies),
}

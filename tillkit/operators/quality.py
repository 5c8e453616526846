"""Data-quality checks. Each check returns its violations; no rows means a pass.

Scale notes: key checks pre-aggregate before they shuffle. A relationship check
first reduces the child to its distinct keys (a key holding a third of all rows
collapses to one row map-side), anti-joins those against the parent's keys, and
only then semi-joins the child rows back to the few failing keys, a join the
optimizer broadcasts once it sees how small they are.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType


def check_unique(df: DataFrame, col: str, count_name: str = "n_records") -> DataFrame:
    """Non-NULL values seen more than once, with their row counts."""
    return (df.where(F.col(col).isNotNull()).groupBy(col)
            .agg(F.count(F.lit(1)).alias(count_name)).where(F.col(count_name) > 1))


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is NULL."""
    return df.where(F.col(col).isNull())


def missing_keys(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Distinct non-NULL child keys with no parent row."""
    keys = child.select(col).where(F.col(col).isNotNull()).distinct()
    parent_keys = parent.select(F.col(field).alias(col)).where(F.col(col).isNotNull()).distinct()
    return keys.join(parent_keys, col, "left_anti")


def check_relationships(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL ``col`` matches no ``parent.field``."""
    return child.join(missing_keys(child, col, parent, field), col, "left_semi")


def check_expression(df: DataFrame, predicate: Column | str) -> DataFrame:
    """Rows where the predicate is false; a NULL result passes."""
    pred = F.expr(predicate) if isinstance(predicate, str) else predicate
    return df.where(~pred)


def type_name(dtype) -> str:
    return dtype.simpleString().lower()


def check_textual(df: DataFrame, col: str, model: str = "") -> DataFrame:
    """``(model, column_name, data_type)`` when ``col`` exists and is not a string type."""
    spark = df.sparkSession
    schema = StructType([StructField("model", StringType()), StructField("column_name", StringType()),
                         StructField("data_type", StringType())])
    rows = []
    fields = {f.name: f.dataType for f in df.schema.fields}
    if col in fields and not isinstance(fields[col], StringType):
        rows.append((model, col, type_name(fields[col])))
    return spark.createDataFrame(rows, schema)


ORDER_TOTAL_MINUS_TAX_IS_SUBTOTAL = "order_total - tax_paid = subtotal"


@dataclass(frozen=True)
class Check:
    model: str
    column: str
    kind: str  # unique | not_null | relationships | textual | expression
    parent: str | None = None
    parent_field: str | None = None
    predicate: str | None = None


def _declared_checks() -> list[Check]:
    keyed = [("stg_customer", "customer_id"), ("stg_orders", "order_id"),
             ("stg_order_items", "order_item_id"), ("stg_products", "product_id"),
             ("stg_stores", "store_id"), ("stg_supplies", "supply_uuid"),
             ("fact_order_items", "order_item_id"), ("fact_orders", "order_id"),
             ("job_run_log", "job_run_id")]
    checks = []
    for model, col in keyed:
        checks += [Check(model, col, "unique"), Check(model, col, "not_null")]
    for model, col in [("stg_orders", "ordered_at"), ("stg_order_items", "order_id"),
                       ("stg_stores", "location_tax_rate"), ("stg_stores", "store_opened_date"),
                       ("job_run_log", "run_started_at")]:
        checks.append(Check(model, col, "not_null"))
    checks += [
        Check("stg_orders", "customer_id", "relationships", "stg_customer", "customer_id"),
        Check("fact_orders", "customer_id", "relationships", "stg_customer", "customer_id"),
        Check("stg_order_items", "order_id", "relationships", "stg_orders", "order_id"),
        Check("fact_order_items", "order_id", "relationships", "fact_orders", "order_id"),
    ]
    for model, col in [("stg_customer", "customer_name"), ("stg_products", "product_name"),
                       ("stg_stores", "store_location")]:
        checks.append(Check(model, col, "textual"))
    checks.append(Check("stg_orders", "order_total", "expression",
                        predicate=ORDER_TOTAL_MINUS_TAX_IS_SUBTOTAL))
    return checks


# The declared checks of the nightly build, in report order.
DECLARED_CHECKS: list[Check] = _declared_checks()

RESULT_SCHEMA = StructType([StructField("model", StringType()), StructField("column_name", StringType()),
                            StructField("check_kind", StringType()),
                            StructField("failures", LongType())])


def _row_checks(model: str, df: DataFrame, checks: list[Check]) -> DataFrame:
    """All not-null and expression checks of one model in a single scan."""
    aggs = []
    for c in checks:
        cond = F.col(c.column).isNull() if c.kind == "not_null" else ~F.expr(c.predicate)
        aggs.append(F.count_if(cond).cast(LongType()).alias(f"{c.kind}:{c.column}"))
    wide = df.agg(*aggs)
    stack = ", ".join(f"'{c.column}', '{c.kind}', `{c.kind}:{c.column}`" for c in checks)
    return wide.select(F.lit(model).alias("model"),
                       F.expr(f"stack({len(checks)}, {stack}) as (column_name, check_kind, failures)"))


def check_suite(models: Mapping[str, DataFrame], checks: list[Check] = DECLARED_CHECKS) -> DataFrame:
    """Run checks over named models; one row per check with failures and pass/fail.

    Every check is reported even when earlier ones fail. Not-null and expression
    checks of one model share one scan; the others cost one aggregation each.
    """
    spark: SparkSession = next(iter(models.values())).sparkSession
    parts: list[DataFrame] = []
    by_model: dict[str, list[Check]] = {}
    for c in checks:
        if c.kind in ("not_null", "expression"):
            by_model.setdefault(c.model, []).append(c)
    for model, group in by_model.items():
        parts.append(_row_checks(model, models[model], group))
    textual_rows = []
    for c in checks:
        if c.kind == "unique":
            n = check_unique(models[c.model], c.column).agg(F.count(F.lit(1)).alias("failures"))
        elif c.kind == "relationships":
            n = check_relationships(models[c.model], c.column, models[c.parent], c.parent_field) \
                .agg(F.count(F.lit(1)).alias("failures"))
        elif c.kind == "textual":
            dtype = {f.name: f.dataType for f in models[c.model].schema.fields}.get(c.column)
            bad = dtype is not None and not isinstance(dtype, StringType)
            textual_rows.append((c.model, c.column, c.kind, 1 if bad else 0))
            continue
        else:
            continue
        parts.append(n.select(F.lit(c.model).alias("model"), F.lit(c.column).alias("column_name"),
                              F.lit(c.kind).alias("check_kind"), F.col("failures").cast(LongType())))
    parts.append(spark.createDataFrame(textual_rows, RESULT_SCHEMA))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("result", F.when(F.col("failures") == 0, "pass").otherwise("fail"))


def diff_expected_rows(actual: DataFrame, expected: DataFrame) -> DataFrame:
    """Rows in one side and not the other, ignoring order, tagged by side (repeats matter)."""
    cols = expected.columns
    a = actual.select(*cols)
    return (a.exceptAll(expected).withColumn("side", F.lit("unexpected"))
            .unionByName(expected.exceptAll(a).withColumn("side", F.lit("missing"))))


def rows_by_difference(expected: DataFrame, actual: DataFrame, key: str) -> DataFrame:
    """``(key, missing_rows, surplus_rows)`` of the keys whose rows differ between two tables.

    Rows are compared whole, NULL equal to NULL, and repeats count. Both sides are added up in
    one aggregation, one with a negative sign, so equal rows cancel out before they are moved.
    """
    columns = expected.columns
    signed = (expected.withColumn("_n", F.lit(1)).unionByName(actual.select(*columns).withColumn("_n", F.lit(-1)))
              .groupBy(*columns).agg(F.sum("_n").alias("_n")).where("_n != 0"))
    total = lambda n: F.sum(F.greatest(n, F.lit(0))).cast(LongType())
    return signed.groupBy(key).agg(total(F.col("_n")).alias("missing_rows"), total(-F.col("_n")).alias("surplus_rows"))


def customer_dimension_quality(raw_customers: DataFrame) -> DataFrame:
    """Customer ids with two or more rows: copies, their distinct names, and whether they conflict."""
    return (raw_customers.groupBy("id")
            .agg(F.count(F.lit(1)).alias("copies"), F.sort_array(F.collect_set("name")).alias("names"))
            .where(F.col("copies") >= 2)
            .withColumn("conflicting", F.size("names") >= 2))


def orphan_items_report(raw_items: DataFrame, raw_orders: DataFrame,
                        raw_products: DataFrame) -> DataFrame:
    """Raw item rows whose order or product is unknown, labelled no_order, no_product or both."""
    lost_orders = missing_keys(raw_items, "order_id", raw_orders, "id") \
        .withColumn("_no_order", F.lit(True))
    skus = raw_products.select("sku").where(F.col("sku").isNotNull()).distinct() \
        .withColumn("_known", F.lit(True))
    flagged = (raw_items.join(lost_orders, "order_id", "left").join(skus, "sku", "left")
               .withColumn("_no_order", F.coalesce("_no_order", F.lit(False)))
               .withColumn("_no_product", F.col("_known").isNull()))
    problem = (F.when(F.col("_no_order") & F.col("_no_product"), "both")
               .when(F.col("_no_order"), "no_order").when(F.col("_no_product"), "no_product"))
    return (flagged.where(F.col("_no_order") | F.col("_no_product"))
            .select("id", "order_id", "sku", "loaded_at", problem.alias("problem")))


def _null_safe_changed(col: str) -> Column:
    """True when a group holds two different values of ``col``, NULL counting as a value."""
    distinct = F.count_distinct(col)
    return (distinct > 1) | ((distinct == 1) & (F.count_if(F.col(col).isNull()) > 0))


def resent_order_audit(raw_orders: DataFrame) -> DataFrame:
    """Order ids that arrived more than once with differing values."""
    cols = raw_orders.columns
    versions = raw_orders.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    per_id = versions.groupBy("id").agg(
        F.count(F.lit(1)).alias("versions"), F.sum("_copies").cast(LongType()).alias("copies"),
        F.min("loaded_at").alias("first_loaded_at"), F.max("loaded_at").alias("last_loaded_at"),
        (F.min("ordered_at") != F.max("ordered_at")).alias("_time"),
        (_null_safe_changed("subtotal") | _null_safe_changed("tax_paid")
         | _null_safe_changed("order_total")).alias("amount_changed"))
    return per_id.where(F.col("versions") >= 2).select(
        F.col("id").alias("order_id"), "versions", "copies", "first_loaded_at", "last_loaded_at",
        F.coalesce("_time", F.lit(False)).alias("time_changed"), "amount_changed")

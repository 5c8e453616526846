"""Declared schemas of the raw tables and of the run log.

Every reader passes one of these to ``spark.read.schema(...)``, so no job infers
types and a changed upstream file fails at the scan instead of deep in a plan.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampNTZType()
I64 = T.LongType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RAW_CUSTOMERS = _struct(("id", S), ("name", S))

RAW_ORDERS = _struct(("id", S), ("customer", S), ("ordered_at", TS), ("store_id", S),
                     ("subtotal", I64), ("tax_paid", I64), ("order_total", I64),
                     ("loaded_at", TS))

RAW_ITEMS = _struct(("id", S), ("order_id", S), ("sku", S), ("loaded_at", TS))

RAW_PRODUCTS = _struct(("sku", S), ("name", S), ("type", S), ("price", I64), ("description", S))

RAW_STORES = _struct(("id", S), ("name", S), ("opened_at", TS), ("tax_rate", T.DoubleType()))

RAW_SUPPLIES = _struct(("id", S), ("name", S), ("cost", I64), ("perishable", T.BooleanType()),
                       ("sku", S))

NODE_RESULTS = _struct(("invocation_id", S), ("node_index", T.IntegerType()), ("job_name", S),
                       ("resource_type", S), ("status", S), ("message", S),
                       ("rows_affected", I64), ("execution_time", T.DoubleType()),
                       ("relation_name", S), ("materialized", S),
                       ("is_full_refresh", T.BooleanType()), ("original_file_path", S),
                       ("target_name", S), ("run_started_at", TS), ("completed_at", TS))

JOB_EVENTS = _struct(("invocation_id", S), ("job_name", S), ("status", S), ("error_message", S),
                     ("run_duration", T.DoubleType()), ("reported_at", TS), ("target_name", S))

RUN_LOG = _struct(("job_run_id", S), ("run_started_at", TS), ("run_completed_at", TS),
                  ("job_name", S), ("job_type", S), ("status", S), ("error_message", S),
                  ("adapter_response", S), ("rows_affected", I64), ("target_rows", I64),
                  ("run_duration_seconds", T.DecimalType(18, 6)), ("invocation_id", S),
                  ("target_name", S), ("destination_table", S), ("materialization_type", S),
                  ("is_full_refresh", T.BooleanType()), ("source_file_path", S))

REC_REQUESTS = _struct(("request_id", I64), ("viewed_item", S), ("basket", T.ArrayType(S)),
                       ("requested_at", TS))

EMBEDDINGS = _struct(("vec_id", I64), ("embedding", T.ArrayType(T.FloatType())),
                     ("label", T.IntegerType()))

RAW_SCHEMAS: dict[str, T.StructType] = {
    "raw_customers": RAW_CUSTOMERS,
    "raw_orders": RAW_ORDERS,
    "raw_items": RAW_ITEMS,
    "raw_products": RAW_PRODUCTS,
    "raw_stores": RAW_STORES,
    "raw_supplies": RAW_SUPPLIES,
    "node_results": NODE_RESULTS,
    "job_events": JOB_EVENTS,
    "job_run_log": RUN_LOG,
    "rec_requests": REC_REQUESTS,
    "embeddings": EMBEDDINGS,
}

# The three catalog tables that arrive as landed seed files.
SEED_TABLES = ("raw_products", "raw_stores", "raw_supplies")

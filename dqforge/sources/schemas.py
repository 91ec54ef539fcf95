"""Declared layouts of the retail tables, the defect manifest and the profile snapshot."""

from __future__ import annotations

from pyspark.sql import types as T

CUSTOMERS = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("email", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

ORDERS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("order_date", T.TimestampNTZType()),
        T.StructField("shipped_date", T.TimestampNTZType()),
        T.StructField("status", T.StringType()),
        T.StructField("load_ts", T.TimestampNTZType()),
    ]
)

ORDER_ITEMS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", T.DoubleType()),
    ]
)

PAYMENTS = T.StructType(
    [
        T.StructField("payment_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("method", T.StringType()),
        T.StructField("paid_at", T.TimestampNTZType()),
    ]
)

# The manifest as older runs stored it: seven columns, counts as int.
MANIFEST_V1 = T.StructType(
    [
        T.StructField("defect_id", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("defect_type", T.StringType()),
        T.StructField("affected_row_count", T.IntegerType()),
        T.StructField("injection_run_id", T.StringType()),
        T.StructField("injected_at", T.TimestampNTZType()),
    ]
)

SETTLEMENTS = T.StructType(
    [
        T.StructField("settlement_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("settled_at", T.TimestampNTZType()),
    ]
)

# The manifest this library writes: measured counts as bigint plus the number
# of keys each defect asked for.
MANIFEST = T.StructType(
    [
        T.StructField("defect_id", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("defect_type", T.StringType()),
        T.StructField("affected_row_count", T.LongType()),
        T.StructField("requested_key_count", T.LongType()),
        T.StructField("injection_run_id", T.StringType()),
        T.StructField("injected_at", T.TimestampNTZType()),
    ]
)

# Stored layout after widening an older manifest table: the earlier seven
# columns in their order, then the added one.
MANIFEST_STORED = T.StructType(
    [f if f.name != "affected_row_count" else T.StructField("affected_row_count", T.LongType()) for f in MANIFEST_V1]
    + [T.StructField("requested_key_count", T.LongType())]
)

VALUE_COUNT = T.StructType([T.StructField("value", T.StringType()), T.StructField("count", T.LongType())])

PROFILE = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("data_type", T.StringType()),
        T.StructField("total_rows", T.LongType()),
        T.StructField("null_count", T.LongType()),
        T.StructField("null_percentage", T.DoubleType()),
        T.StructField("distinct_count", T.LongType()),
        T.StructField("min_value", T.StringType()),
        T.StructField("max_value", T.StringType()),
        T.StructField("value_distribution", T.ArrayType(VALUE_COUNT)),
        T.StructField("profiled_at", T.TimestampNTZType()),
    ]
)

# The raw tables a toolkit run receives, by stored name.
RAW_TABLES = {
    "customers": CUSTOMERS,
    "shop_orders": ORDERS,
    "order_items": ORDER_ITEMS,
    "payments": PAYMENTS,
    "injected_defects": MANIFEST_V1,
}

RETAIL_TABLES = ("customers", "shop_orders", "order_items", "payments")

"""Turning raw retail tables into a clean baseline, with every unfit row set aside.

A row is rejected for the first of these reasons that applies:

- ``repeated``: another row of the same order or payment stays. Of an order,
  that is the row loaded last; of a payment, any one, as its rows are copies.
- ``missing``: a null or NaN in a column that must be filled.
- ``invalid``: a value that breaks a rule of its table.
- ``orphan``: the row refers to a customer or order that was not kept.

Parents are cleansed first and stored, so a table is checked against the rows
that were really kept, and the kept tables lose nothing if cleansed again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dqforge.functions import rules as R
from dqforge.functions.frames import union_all
from dqforge.plans.common import retail_tables
from dqforge.session import scratch_path
from dqforge.sources import tables as S

QUARANTINE_SUFFIX = "_quarantine"
PAYMENT_METHODS = ("CARD", "UPI", "NET_BANKING", "WALLET")

# Columns that may be empty.
OPTIONAL = ("shipped_date",)

ROW_KEYS = {"customers": "customer_id", "shop_orders": "order_id", "order_items": "order_id", "payments": "payment_id"}

# The table and key that a table's rows must refer to; parents come first.
PARENTS = {"shop_orders": ("customers", "customer_id"), "order_items": ("shop_orders", "order_id"), "payments": ("shop_orders", "order_id")}


def missing_value(frame: DataFrame) -> Column:
    """Whether any column that must be filled is null or NaN."""
    tests = [F.col(f.name).isNull() for f in frame.schema.fields if f.name not in OPTIONAL]
    tests += [F.isnan(f.name) for f in frame.schema.fields if isinstance(f.dataType, (T.FloatType, T.DoubleType))]
    return reduce(or_, tests)


def invalid_value(name: str) -> Column:
    """Whether a row of the named table breaks one of its rules."""
    if name == "customers":
        return R.malformed_email(F.col("email"))
    if name == "shop_orders":
        shipped_early = R.shipped_before_order(F.col("shipped_date"), F.col("order_date"))
        return R.invalid_status(F.col("status")) | shipped_early | R.future_date(F.col("order_date"))
    if name == "order_items":
        return R.not_positive_quantity(F.col("quantity"))
    return ~F.col("method").isin(*PAYMENT_METHODS)


def mark_repeated(frame: DataFrame, key: str, version: str | None = None) -> DataFrame:
    """``frame`` with ``repeated``: true on all rows of a key but the one with the latest version.

    Rows are numbered and written once, so that equal rows can be told apart.
    Only keys with several rows are joined back; they are written too, which
    lets Spark broadcast a small set and split a hot key of a large one. Rows
    without a key are never repeated.
    """
    spark = frame.sparkSession
    path = scratch_path(spark, "numbered-rows")
    frame.withColumn("__row", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    latest = F.max("__row")
    if version:
        latest = F.max_by("__row", F.coalesce(version, R.ntz_literal(dt.datetime.min)))
    path = scratch_path(spark, "repeated-keys")
    rows.groupBy(key).agg(latest.alias("__stays"), F.count(F.lit(1)).alias("__rows")).where("__rows > 1").drop("__rows").write.parquet(path)
    marked = rows.join(spark.read.parquet(path), key, "left")
    return marked.select(*frame.columns, F.coalesce(F.col("__row") != F.col("__stays"), F.lit(False)).alias("repeated"))


def cleanse(spark: SparkSession, tables: Mapping[str, DataFrame], namespace: str) -> dict[str, DataFrame]:
    """Store the fit rows of each retail table under its name and the others, whole and with their reason, beside it.

    Returns the stored rejected rows by table.
    """
    S.ensure_namespace(spark, namespace)
    rejected = {}
    for name, key in ROW_KEYS.items():
        frame = tables[name]
        repeated = F.lit(False)
        columns = frame.columns
        missing = missing_value(frame)
        if name in ("shop_orders", "payments"):
            frame = mark_repeated(frame, key, "load_ts" if name == "shop_orders" else None)
            repeated = F.col("repeated")
        reason = F.when(repeated, "repeated").when(missing, "missing").when(invalid_value(name), "invalid")
        judged = frame.select(*columns, reason.alias("reason"))
        fit, unfit = judged.where("reason IS NULL"), judged.where("reason IS NOT NULL")
        if name in PARENTS:
            parent, link = PARENTS[name]
            known = spark.table(S.qualified(namespace, parent)).select(link)
            unfit = unfit.unionByName(fit.join(known, link, "left_anti").select(*columns, F.lit("orphan").alias("reason")))
            fit = fit.join(known, link, "left_semi")
        S.write_table(spark, fit.select(columns), namespace, name)
        rejected[name] = spark.table(S.write_table(spark, unfit, namespace, name + QUARANTINE_SUFFIX))
    return rejected


def cleanse_retail_tables(spark: SparkSession, folder: str, namespace: str = "dq_baseline") -> DataFrame:
    """Store a clean baseline of the retail tables; returns table, key and reason of every rejected row."""
    rejected = cleanse(spark, retail_tables(spark, folder), namespace)
    return union_all([frame.select(F.lit(name).alias("table_name"), F.col(ROW_KEYS[name]).alias("row_key"), "reason") for name, frame in rejected.items()])


# Reference SQL (DuckDB, over the tables registered under their names).
REJECTED_ROWS_SQL = f"""
WITH c AS (
  SELECT *, CASE
    WHEN customer_id IS NULL OR email IS NULL OR country IS NULL OR created_at IS NULL THEN 'missing'
    WHEN NOT regexp_matches(email, '{R.EMAIL_PATTERN}') THEN 'invalid' END AS reason
  FROM customers
), o AS (
  SELECT *, CASE
    WHEN row_number() OVER (PARTITION BY order_id ORDER BY load_ts DESC) > 1 THEN 'repeated'
    WHEN order_id IS NULL OR customer_id IS NULL OR order_date IS NULL OR status IS NULL OR load_ts IS NULL THEN 'missing'
    WHEN status NOT IN ('PLACED', 'SHIPPED', 'DELIVERED', 'CANCELLED') OR shipped_date < order_date OR order_date > TIMESTAMP '2026-01-01' THEN 'invalid'
    WHEN customer_id NOT IN (SELECT customer_id FROM c WHERE reason IS NULL) THEN 'orphan' END AS reason
  FROM shop_orders
), i AS (
  SELECT *, CASE
    WHEN order_id IS NULL OR product_id IS NULL OR quantity IS NULL OR unit_price IS NULL OR isnan(unit_price) THEN 'missing'
    WHEN quantity <= 0 THEN 'invalid'
    WHEN order_id NOT IN (SELECT order_id FROM o WHERE reason IS NULL) THEN 'orphan' END AS reason
  FROM order_items
), p AS (
  SELECT *, CASE
    WHEN row_number() OVER (PARTITION BY payment_id) > 1 THEN 'repeated'
    WHEN payment_id IS NULL OR order_id IS NULL OR amount IS NULL OR isnan(amount) OR method IS NULL OR paid_at IS NULL THEN 'missing'
    WHEN method NOT IN ('CARD', 'UPI', 'NET_BANKING', 'WALLET') THEN 'invalid'
    WHEN order_id NOT IN (SELECT order_id FROM o WHERE reason IS NULL) THEN 'orphan' END AS reason
  FROM payments
)
SELECT 'customers' AS table_name, customer_id AS row_key, reason FROM c WHERE reason IS NOT NULL
UNION ALL SELECT 'shop_orders', order_id, reason FROM o WHERE reason IS NOT NULL
UNION ALL SELECT 'order_items', order_id, reason FROM i WHERE reason IS NOT NULL
UNION ALL SELECT 'payments', payment_id, reason FROM p WHERE reason IS NOT NULL
"""

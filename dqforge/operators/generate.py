"""Clean retail tables from fixed formulas.

Every table is ``spark.range(1, n + 1)`` plus one projection: no row passes
through the driver and no shuffle is planned, so billions of rows spread over
as many partitions as their size needs. Row ``i`` depends only on ``i`` and
the parent sizes, never on a seed or on the partitioning. Foreign keys hold by
construction: a child's parent key is ``(i - 1) mod parent_count + 1``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# First day of the generated calendar and the number of days it spans.
START = "2024-01-01 00:00:00"
SPAN_DAYS = 730
# Cycled category values, indexed by (i - 1) mod length.
COUNTRIES = ("IN", "US", "GB", "DE", "AU", "SG")
STATUSES = ("PLACED", "SHIPPED", "DELIVERED", "CANCELLED")
METHODS = ("CARD", "UPI", "NET_BANKING", "WALLET")
# Products run 1..PRODUCT_COUNT.
PRODUCT_COUNT = 500

# Default sizes of the four tables.
DEFAULT_SIZES = {"customers": 10_000, "orders": 25_000, "order_items": 60_000, "payments": 25_000}

ROWS_PER_PARTITION = 2_000_000


def _require_positive(**sizes: int) -> None:
    for name, value in sizes.items():
        if value is None or int(value) <= 0:
            raise ValueError(f"{name} must be a positive row count, got {value}")


def _rows(spark: SparkSession, n: int) -> DataFrame:
    partitions = max(min(spark.sparkContext.defaultParallelism, n), -(-n // ROWS_PER_PARTITION))
    return spark.range(1, n + 1, 1, partitions).withColumnRenamed("id", "i")


def _cycle(values: tuple[str, ...], i: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (F.pmod(i - 1, F.lit(len(values))) + 1).cast("int"))


def _day(i: Column, start: str = START, span: int = SPAN_DAYS) -> Column:
    """``start`` plus ``i mod span`` whole days, without time zone."""
    return F.lit(start).cast("timestamp_ntz") + F.make_dt_interval(F.pmod(i, F.lit(span)).cast("int"))


def _parent(i: Column, parent_count: int) -> Column:
    return (F.pmod(i - 1, F.lit(parent_count)) + 1).cast("bigint")


def _hours(h: int) -> Column:
    return F.make_dt_interval(F.lit(0), F.lit(h))


def customers(spark: SparkSession, n: int = DEFAULT_SIZES["customers"]) -> DataFrame:
    """``customer_id, email, country, created_at`` for customers 1..n."""
    _require_positive(n=n)
    i = F.col("i")
    return _rows(spark, n).select(
        i.cast("bigint").alias("customer_id"),
        F.concat(F.lit("customer"), i.cast("string"), F.lit("@example.com")).alias("email"),
        _cycle(COUNTRIES, i).alias("country"),
        _day(i).alias("created_at"),
    )


def orders(spark: SparkSession, n: int = DEFAULT_SIZES["orders"], customer_count: int = DEFAULT_SIZES["customers"]) -> DataFrame:
    """Orders 1..n over customers 1..customer_count.

    SHIPPED and DELIVERED orders ship ``i mod 7 + 1`` days after ordering;
    the others have no ship date. Rows load 12 hours after ordering.
    """
    _require_positive(n=n, customer_count=customer_count)
    i = F.col("i")
    status = _cycle(STATUSES, i)
    ordered = _day(i)
    shipped = F.when(status.isin("SHIPPED", "DELIVERED"), ordered + F.make_dt_interval((F.pmod(i, F.lit(7)) + 1).cast("int")))
    return _rows(spark, n).select(
        i.cast("bigint").alias("order_id"),
        _parent(i, customer_count).alias("customer_id"),
        ordered.alias("order_date"),
        shipped.cast("timestamp_ntz").alias("shipped_date"),
        status.alias("status"),
        (ordered + _hours(12)).alias("load_ts"),
    )


def order_items(spark: SparkSession, n: int = DEFAULT_SIZES["order_items"], order_count: int = DEFAULT_SIZES["orders"]) -> DataFrame:
    """Order lines over orders 1..order_count.

    The price is computed in whole cents and divided by 100 once, which gives
    the double nearest the two-decimal price.
    """
    _require_positive(n=n, order_count=order_count)
    i = F.col("i")
    cents = F.lit(1000) + F.pmod(i * 13, F.lit(9900))
    return _rows(spark, n).select(
        _parent(i, order_count).alias("order_id"),
        _parent(i, PRODUCT_COUNT).alias("product_id"),
        (F.pmod(i, F.lit(5)) + 1).cast("int").alias("quantity"),
        (cents.cast("double") / F.lit(100.0)).alias("unit_price"),
    )


def payments(spark: SparkSession, n: int = DEFAULT_SIZES["payments"], order_count: int = DEFAULT_SIZES["orders"]) -> DataFrame:
    """Payments 1..n over orders 1..order_count, paid at 14:00 on their day."""
    _require_positive(n=n, order_count=order_count)
    i = F.col("i")
    cents = F.lit(5000) + F.pmod(i * 17, F.lit(9950))
    return _rows(spark, n).select(
        i.cast("bigint").alias("payment_id"),
        _parent(i, order_count).alias("order_id"),
        (cents.cast("double") / F.lit(100.0)).alias("amount"),
        _cycle(METHODS, i).alias("method"),
        (_day(i) + _hours(14)).alias("paid_at"),
    )


def clean_dataset(spark: SparkSession, row_counts: Mapping[str, int]) -> dict[str, DataFrame]:
    """All four tables, each parent's size passed to its children.

    A missing size raises ``KeyError`` and a non-positive one ``ValueError``,
    both before any plan is built.
    """
    sizes = {name: row_counts[name] for name in ("customers", "orders", "order_items", "payments")}
    _require_positive(**sizes)
    return {
        "customers": customers(spark, sizes["customers"]),
        "orders": orders(spark, sizes["orders"], sizes["customers"]),
        "order_items": order_items(spark, sizes["order_items"], sizes["orders"]),
        "payments": payments(spark, sizes["payments"], sizes["orders"]),
    }

"""Generation jobs: clean tables sized like the tables of a folder."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dqforge.operators import checks as C
from dqforge.operators import generate as G
from dqforge.plans.common import table, union_all
from dqforge.sources import tables as S

# Which stored table gives the size of each generated table.
SIZE_SOURCES = {"customers": "customers", "orders": "shop_orders", "order_items": "order_items", "payments": "payments"}


def sizes_from_folder(spark: SparkSession, folder: str, names=SIZE_SOURCES) -> dict[str, int]:
    """Row counts of the folder's tables, used as generation sizes (one job)."""
    counts = union_all(
        [table(spark, folder, source).agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("name"), "n") for name, source in names.items()]
    ).collect()
    return {r["name"]: r["n"] for r in counts}


def gen_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Clean customers, as many as the folder's customers table holds."""
    sizes = sizes_from_folder(spark, folder, {"customers": "customers"})
    return G.customers(spark, sizes["customers"])


def gen_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Clean orders sized like shop_orders, over as many customers as customers holds."""
    sizes = sizes_from_folder(spark, folder, {"customers": "customers", "orders": "shop_orders"})
    return G.orders(spark, sizes["orders"], sizes["customers"])


def gen_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Clean order lines sized like order_items, over as many orders as shop_orders holds."""
    sizes = sizes_from_folder(spark, folder, {"orders": "shop_orders", "order_items": "order_items"})
    return G.order_items(spark, sizes["order_items"], sizes["orders"])


def gen_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Clean payments sized like payments, over as many orders as shop_orders holds."""
    sizes = sizes_from_folder(spark, folder, {"orders": "shop_orders", "payments": "payments"})
    return G.payments(spark, sizes["payments"], sizes["orders"])


# Foreign keys of the generated tables.
GENERATED_RELATIONSHIPS = (
    C.Relationship("orders", "customer_id", "customers", "customer_id"),
    C.Relationship("order_items", "order_id", "orders", "order_id"),
    C.Relationship("payments", "order_id", "orders", "order_id"),
)


def generate_and_store(
    spark: SparkSession, row_counts: Mapping[str, int], namespace: str, fmt: str = "parquet", location: str | None = None
) -> DataFrame:
    """Generate the four clean tables, store them, and report ``(table_name, row_count, orphan_count)``.

    Sizes are checked before anything is written. Counts and orphans are read
    back from the stored tables.
    """
    dataset = G.clean_dataset(spark, row_counts)
    S.write_tables_overwrite(spark, dataset, namespace, fmt, location=location)
    stored = S.scan_catalog_tables(spark, namespace, dataset)
    counts = C.row_counts(stored)
    orphans = union_all(
        [
            C.orphan_count(stored[r.child_table], r.child_column, stored[r.parent_table], r.parent_column).select(
                F.lit(r.child_table).alias("table_name"), "orphan_count"
            )
            for r in GENERATED_RELATIONSHIPS
        ]
    )
    return counts.join(orphans, "table_name", "left").select(
        "table_name", "row_count", F.coalesce(F.col("orphan_count"), F.lit(0)).cast("bigint").alias("orphan_count")
    )


def generate_clean_dataset(spark: SparkSession, folder: str, namespace: str = "dq_clean", fmt: str = "parquet") -> DataFrame:
    """Generate clean tables sized like the folder's tables, store them in ``namespace`` and check them."""
    return generate_and_store(spark, sizes_from_folder(spark, folder), namespace, fmt)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the tables registered under their names).
# ---------------------------------------------------------------------------

_DAY = "(TIMESTAMP '2024-01-01 00:00:00' + to_days(CAST(i % 730 AS INTEGER)))"

GENERATED_CUSTOMERS_SQL = (
    "SELECT i AS customer_id, 'customer' || CAST(i AS VARCHAR) || '@example.com' AS email, "
    "['IN', 'US', 'GB', 'DE', 'AU', 'SG'][CAST((i - 1) % 6 AS INTEGER) + 1] AS country, "
    f"{_DAY} AS created_at FROM range(1, (SELECT count(*) FROM customers) + 1) r(i)"
)

GENERATED_ORDERS_SQL = (
    "SELECT i AS order_id, (i - 1) % (SELECT count(*) FROM customers) + 1 AS customer_id, "
    f"{_DAY} AS order_date, "
    f"CASE WHEN (i - 1) % 4 IN (1, 2) THEN {_DAY} + to_days(CAST(i % 7 + 1 AS INTEGER)) END AS shipped_date, "
    "['PLACED', 'SHIPPED', 'DELIVERED', 'CANCELLED'][CAST((i - 1) % 4 AS INTEGER) + 1] AS status, "
    f"{_DAY} + INTERVAL 12 HOUR AS load_ts FROM range(1, (SELECT count(*) FROM shop_orders) + 1) r(i)"
)

GENERATED_ORDER_ITEMS_SQL = (
    "SELECT (i - 1) % (SELECT count(*) FROM shop_orders) + 1 AS order_id, (i - 1) % 500 + 1 AS product_id, "
    "CAST(i % 5 + 1 AS INTEGER) AS quantity, CAST(1000 + (13 * i) % 9900 AS DOUBLE) / CAST(100 AS DOUBLE) AS unit_price "
    "FROM range(1, (SELECT count(*) FROM order_items) + 1) r(i)"
)

GENERATED_PAYMENTS_SQL = (
    "SELECT i AS payment_id, (i - 1) % (SELECT count(*) FROM shop_orders) + 1 AS order_id, "
    "CAST(5000 + (17 * i) % 9950 AS DOUBLE) / CAST(100 AS DOUBLE) AS amount, "
    "['CARD', 'UPI', 'NET_BANKING', 'WALLET'][CAST((i - 1) % 4 AS INTEGER) + 1] AS method, "
    f"{_DAY} + INTERVAL 14 HOUR AS paid_at FROM range(1, (SELECT count(*) FROM payments) + 1) r(i)"
)

# Generated tables hold as many rows as the like-named tables and never an orphan.
GENERATED_DATASET_COUNTS_SQL = (
    "SELECT 'customers' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST(0 AS BIGINT) AS orphan_count FROM customers "
    "UNION ALL SELECT 'orders', CAST(count(*) AS BIGINT), CAST(0 AS BIGINT) FROM shop_orders "
    "UNION ALL SELECT 'order_items', CAST(count(*) AS BIGINT), CAST(0 AS BIGINT) FROM order_items "
    "UNION ALL SELECT 'payments', CAST(count(*) AS BIGINT), CAST(0 AS BIGINT) FROM payments"
)

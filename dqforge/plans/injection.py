"""Injection jobs: choosing targets, single defects, the full suite and its manifest.

Each job reads its tables from a folder and returns a lazy DataFrame. The
only actions before returning are the small ones that locate target slices
(a few bounds and counts).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dqforge.functions.literal import literal_rows
from dqforge.operators import defects as D
from dqforge.operators import keys as K
from dqforge.operators import profile as P
from dqforge.plans.common import retail_tables, table, union_all

SEED = 42
RUN_ID = "run_001"


def _single_defect(spark: SparkSession, folder: str, defect_type: str, seed: int = SEED) -> DataFrame:
    spec = D.spec_by_type(defect_type)
    frame = table(spark, folder, spec.table)
    targets = D.choose_targets({spec.table: frame}, [spec], seed)
    return D.apply_defects({spec.table: frame}, [spec], targets)[spec.table]


def select_target_keys(spark: SparkSession, folder: str, count: int = 100, base: int = 0, seed: int = SEED) -> DataFrame:
    """``(order_id, position)``: the target keys of one defect slice of shop_orders."""
    orders = table(spark, folder, "shop_orders")
    chosen = K.select_slice(orders, "order_id", count, K.seed_offset(base, seed))
    return K.slice_keys(orders, "order_id", chosen)


def inject_null_customer_id(spark: SparkSession, folder: str) -> DataFrame:
    """shop_orders with the customer of every row of 100 chosen orders set to null."""
    return _single_defect(spark, folder, "null_customer_id")


def inject_negative_quantity(spark: SparkSession, folder: str) -> DataFrame:
    """order_items with quantity -1 on every line of 100 chosen orders."""
    return _single_defect(spark, folder, "negative_quantity")


def inject_duplicate_orders(spark: SparkSession, folder: str) -> DataFrame:
    """shop_orders plus one extra copy of every row of 100 chosen orders."""
    return _single_defect(spark, folder, "duplicate_order_id")


def inject_shipped_before_order(spark: SparkSession, folder: str) -> DataFrame:
    """shop_orders where 100 chosen orders ship one day before they were placed."""
    return _single_defect(spark, folder, "shipped_before_order")


def inject_invalid_status(spark: SparkSession, folder: str) -> DataFrame:
    """shop_orders where 100 chosen orders get the status INVALID_STATUS."""
    return _single_defect(spark, folder, "invalid_status")


def inject_orphan_customer_id(spark: SparkSession, folder: str) -> DataFrame:
    """shop_orders where 100 chosen orders point at a customer that does not exist."""
    return _single_defect(spark, folder, "orphan_customer_id")


def inject_malformed_email(spark: SparkSession, folder: str) -> DataFrame:
    """customers where 100 chosen customers get the email invalid-email."""
    return _single_defect(spark, folder, "malformed_email")


def inject_future_order_date(spark: SparkSession, folder: str) -> DataFrame:
    """shop_orders where 100 chosen orders are dated 2099-01-01."""
    return _single_defect(spark, folder, "future_order_date")


def inject_defect_suite(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    """The defective shop_orders after all eight defects, targets chosen from the clean input."""
    run = D.inject_defects(retail_tables(spark, folder), seed=seed)
    return run.tables["shop_orders"]


def defect_manifest(
    spark: SparkSession, folder: str, run_id: str = RUN_ID, seed: int = SEED, run_time: dt.datetime | None = None
) -> DataFrame:
    """The measured manifest of one standard injection run over the folder's tables."""
    tables = retail_tables(spark, folder, ("customers", "shop_orders", "order_items"))
    return D.inject_defects(tables, run_id=run_id, seed=seed, run_time=run_time).manifest


def seed_layout_targets(spark: SparkSession, folder: str) -> DataFrame:
    """For each seed remainder 0..9 and each defect: size and bounds of its target slice.

    The smallest keys each defect could reach are ranked once per table; the
    80 slices are then read off those rankings with an equi-join on position.
    """
    tables = retail_tables(spark, folder, ("customers", "shop_orders", "order_items"))
    specs = D.standard_defects()
    reach: dict[tuple[str, str], int] = {}
    for s in specs:
        reach[(s.table, s.key)] = max(reach.get((s.table, s.key), 0), s.base + 9 + s.count)
    ranked = union_all(
        [
            K.ranked_smallest(tables[t], key, n).select(F.lit(t).alias("table"), F.col("__key").alias("key"), "position")
            for (t, key), n in reach.items()
        ]
    )
    grid = literal_rows(
        spark,
        [(r, s.defect_id, s.table, s.base + r, s.base + r + s.count - 1) for r in range(10) for s in specs],
        T.StructType(
            [
                T.StructField("seed_residue", T.IntegerType()),
                T.StructField("defect_id", T.StringType()),
                T.StructField("table", T.StringType()),
                T.StructField("first_pos", T.IntegerType()),
                T.StructField("last_pos", T.IntegerType()),
            ]
        ),
    )
    positions = grid.withColumn("position", F.explode(F.sequence("first_pos", "last_pos")))
    joined = positions.join(ranked, ["table", "position"], "left")
    return joined.groupBy("seed_residue", "defect_id").agg(
        F.count("key").cast("bigint").alias("key_count"),
        F.min("key").cast("bigint").alias("first_key"),
        F.max("key").cast("bigint").alias("last_key"),
    )


def null_customer_id_bulk(frame: DataFrame, key: str = "order_id", column: str = "customer_id", share: int = 10, seed: int = SEED) -> DataFrame:
    """Null ``column`` for a ``1/share`` of all distinct keys, from position ``seed mod 10``.

    The slice is located by rank through range statistics and applied as a
    key interval, so no step ever holds the target keys together.
    """
    summary = K.range_summary(frame, key)
    total = sum(n for n, _, _ in summary)
    if total == 0:
        raise K.NoKeysError(f"no keys found in column {key}")
    count = total // share
    if count == 0:
        return frame
    chosen = K.slice_from_summary(frame, key, count, K.seed_offset(0, seed), summary)
    return D.set_null(frame, chosen.hit(key), column)


def inject_null_customer_id_bulk(spark: SparkSession, folder: str) -> DataFrame:
    """shop_orders with the customer of a tenth of all orders set to null."""
    return null_customer_id_bulk(table(spark, folder, "shop_orders"))


def inject_negative_quantity_lineitem(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    """lineitem with l_quantity -1.0 on every line of 100 chosen orders."""
    spec = D.DefectSpec(
        "defect_002", "negative_quantity", "lineitem", "l_orderkey", "l_quantity", 20,
        lambda f, h, c: D.set_value(f, h, "l_quantity", -1.0),
    )
    frame = table(spark, folder, "lineitem")
    targets = D.choose_targets({"lineitem": frame}, [spec], seed)
    return D.apply_defects({"lineitem": frame}, [spec], targets)["lineitem"]


def null_injection_profile_slice(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    """Null o_custkey for 100 chosen orders of the shared orders table, then count nulls per column."""
    spec = D.DefectSpec(
        "defect_001", "null_customer_id", "orders", "o_orderkey", "o_custkey", 0,
        lambda f, h, c: D.set_null(f, h, "o_custkey"),
    )
    orders = table(spark, folder, "orders")
    targets = D.choose_targets({"orders": orders}, [spec], seed)
    changed = D.apply_defects({"orders": orders}, [spec], targets)["orders"]
    return P.summary(changed, bounds=False).select("column_name", "data_type", "total_rows", "null_count", "null_percentage")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the tables registered under their names).
# ---------------------------------------------------------------------------


def _targets_sql(table_name: str, key: str, offset: int, count: int = 100) -> str:
    return (
        f"SELECT {key} FROM (SELECT DISTINCT {key} FROM {table_name} WHERE {key} IS NOT NULL) "
        f"ORDER BY {key} LIMIT {count} OFFSET {offset}"
    )


_ORDER_COLUMNS = ["order_id", "customer_id", "order_date", "shipped_date", "status", "load_ts"]


def _orders_with(replacements: dict[str, str], targets: str = "t") -> str:
    hit = f"order_id IN (SELECT order_id FROM {targets})"
    cols = [f"CASE WHEN {hit} THEN {replacements[c]} ELSE {c} END AS {c}" if c in replacements else c for c in _ORDER_COLUMNS]
    return f"SELECT {', '.join(cols)} FROM shop_orders"


SLICE_KEYS_SQL = (
    "SELECT order_id, CAST(row_number() OVER (ORDER BY order_id) - 1 AS INTEGER) AS position "
    f"FROM ({_targets_sql('shop_orders', 'order_id', 2)})"
)

NULL_CUSTOMER_ORDERS_SQL = f"WITH t AS ({_targets_sql('shop_orders', 'order_id', 2)}) " + _orders_with({"customer_id": "CAST(NULL AS BIGINT)"})

NEGATIVE_QUANTITY_ITEMS_SQL = (
    f"WITH t AS ({_targets_sql('order_items', 'order_id', 22)}) "
    "SELECT order_id, product_id, CASE WHEN order_id IN (SELECT order_id FROM t) THEN CAST(-1 AS INTEGER) ELSE quantity END AS quantity, "
    "unit_price FROM order_items"
)

DUPLICATED_ORDERS_SQL = (
    f"WITH t AS ({_targets_sql('shop_orders', 'order_id', 202)}) "
    "SELECT * FROM shop_orders UNION ALL SELECT * FROM shop_orders WHERE order_id IN (SELECT order_id FROM t)"
)

SHIPPED_BEFORE_ORDER_SQL = f"WITH t AS ({_targets_sql('shop_orders', 'order_id', 402)}) " + _orders_with(
    {"shipped_date": "order_date - INTERVAL 1 DAY"}
)

INVALID_STATUS_ORDERS_SQL = f"WITH t AS ({_targets_sql('shop_orders', 'order_id', 602)}) " + _orders_with({"status": "'INVALID_STATUS'"})

ORPHAN_CUSTOMER_ORDERS_SQL = f"WITH t AS ({_targets_sql('shop_orders', 'order_id', 802)}) " + _orders_with(
    {"customer_id": "CAST(999999999 AS BIGINT)"}
)

MALFORMED_EMAIL_CUSTOMERS_SQL = (
    f"WITH t AS ({_targets_sql('customers', 'customer_id', 102)}) "
    "SELECT customer_id, CASE WHEN customer_id IN (SELECT customer_id FROM t) THEN 'invalid-email' ELSE email END AS email, "
    "country, created_at FROM customers"
)

FUTURE_ORDER_DATE_SQL = f"WITH t AS ({_targets_sql('shop_orders', 'order_id', 1002)}) " + _orders_with(
    {"order_date": "TIMESTAMP '2099-01-01 00:00:00'"}
)

# All eight defects, targets from the clean tables, applied in order.
DEFECT_SUITE_CTES = (
    f"t1 AS ({_targets_sql('shop_orders', 'order_id', 2)}), "
    f"t3 AS ({_targets_sql('shop_orders', 'order_id', 202)}), "
    f"t4 AS ({_targets_sql('shop_orders', 'order_id', 402)}), "
    f"t5 AS ({_targets_sql('shop_orders', 'order_id', 602)}), "
    f"t6 AS ({_targets_sql('shop_orders', 'order_id', 802)}), "
    f"t8 AS ({_targets_sql('shop_orders', 'order_id', 1002)}), "
    f"t2 AS ({_targets_sql('order_items', 'order_id', 22)}), "
    f"t7 AS ({_targets_sql('customers', 'customer_id', 102)}), "
    "orders_d AS ("
    "SELECT order_id, "
    "CASE WHEN order_id IN (SELECT order_id FROM t6) THEN CAST(999999999 AS BIGINT) "
    "WHEN order_id IN (SELECT order_id FROM t1) THEN CAST(NULL AS BIGINT) ELSE customer_id END AS customer_id, "
    "CASE WHEN order_id IN (SELECT order_id FROM t8) THEN TIMESTAMP '2099-01-01 00:00:00' ELSE order_date END AS order_date, "
    "CASE WHEN order_id IN (SELECT order_id FROM t4) THEN order_date - INTERVAL 1 DAY ELSE shipped_date END AS shipped_date, "
    "CASE WHEN order_id IN (SELECT order_id FROM t5) THEN 'INVALID_STATUS' ELSE status END AS status, load_ts "
    "FROM (SELECT * FROM shop_orders UNION ALL SELECT * FROM shop_orders WHERE order_id IN (SELECT order_id FROM t3))), "
    "items_d AS (SELECT order_id, product_id, "
    "CASE WHEN order_id IN (SELECT order_id FROM t2) THEN CAST(-1 AS INTEGER) ELSE quantity END AS quantity, unit_price FROM order_items), "
    "customers_d AS (SELECT customer_id, "
    "CASE WHEN customer_id IN (SELECT customer_id FROM t7) THEN 'invalid-email' ELSE email END AS email, country, created_at FROM customers)"
)

DEFECTIVE_ORDERS_SQL = f"WITH {DEFECT_SUITE_CTES} SELECT * FROM orders_d"

_SEED_DEFECTS = "('defect_001','so',0),('defect_002','oi',20),('defect_003','so',200),('defect_004','so',400),('defect_005','so',600),('defect_006','so',800),('defect_007','cu',100),('defect_008','so',1000)"

SEED_LAYOUT_SQL = (
    "WITH ranked AS ("
    "SELECT 'so' AS tbl, order_id AS k, row_number() OVER (ORDER BY order_id) - 1 AS pos FROM (SELECT DISTINCT order_id FROM shop_orders WHERE order_id IS NOT NULL) "
    "UNION ALL SELECT 'oi', order_id, row_number() OVER (ORDER BY order_id) - 1 FROM (SELECT DISTINCT order_id FROM order_items WHERE order_id IS NOT NULL) "
    "UNION ALL SELECT 'cu', customer_id, row_number() OVER (ORDER BY customer_id) - 1 FROM (SELECT DISTINCT customer_id FROM customers WHERE customer_id IS NOT NULL)), "
    f"defs(defect_id, tbl, base) AS (VALUES {_SEED_DEFECTS}), "
    "grid AS (SELECT CAST(r.range AS INTEGER) AS seed_residue, defs.* FROM range(10) r, defs) "
    "SELECT seed_residue, defect_id, CAST(count(k) AS BIGINT) AS key_count, min(k) AS first_key, max(k) AS last_key "
    "FROM grid LEFT JOIN ranked ON ranked.tbl = grid.tbl AND ranked.pos BETWEEN grid.base + grid.seed_residue AND grid.base + grid.seed_residue + 99 "
    "GROUP BY seed_residue, defect_id"
)

BULK_NULL_CUSTOMER_SQL = (
    "WITH d AS (SELECT order_id AS k, row_number() OVER (ORDER BY order_id) - 1 AS pos FROM (SELECT DISTINCT order_id FROM shop_orders WHERE order_id IS NOT NULL)), "
    "n AS (SELECT count(*) // 10 AS k FROM d), "
    "t AS (SELECT d.k AS order_id FROM d, n WHERE d.pos >= 2 AND d.pos < 2 + n.k) "
) + _orders_with({"customer_id": "CAST(NULL AS BIGINT)"})

NEGATIVE_QUANTITY_LINEITEM_SQL = (
    f"WITH t AS ({_targets_sql('lineitem', 'l_orderkey', 22)}) "
    "SELECT l_orderkey, l_partkey, l_suppkey, l_linenumber, "
    "CASE WHEN l_orderkey IN (SELECT l_orderkey FROM t) THEN CAST(-1.0 AS DOUBLE) ELSE l_quantity END AS l_quantity, "
    "l_extendedprice, l_discount, l_tax, l_returnflag, l_linestatus, l_shipdate FROM lineitem"
)

_SHARED_ORDER_TYPES = [
    ("o_orderkey", "bigint"),
    ("o_custkey", "bigint"),
    ("o_orderstatus", "string"),
    ("o_totalprice", "double"),
    ("o_orderdate", "timestamp_ntz"),
    ("o_orderpriority", "string"),
]

NULL_SLICE_PROFILE_SQL = (
    f"WITH t AS ({_targets_sql('orders', 'o_orderkey', 2)}), "
    "o AS (SELECT o_orderkey, CASE WHEN o_orderkey IN (SELECT o_orderkey FROM t) THEN CAST(NULL AS BIGINT) ELSE o_custkey END AS o_custkey, "
    "o_orderstatus, o_totalprice, o_orderdate, o_orderpriority FROM orders) "
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, '{t}' AS data_type, CAST(count(*) AS BIGINT) AS total_rows, "
        f"CAST(count(*) - count({c}) AS BIGINT) AS null_count, "
        f"coalesce(CAST(count(*) - count({c}) AS DOUBLE) / nullif(CAST(count(*) AS DOUBLE), 0) * 100.0, 0.0) AS null_percentage FROM o"
        for c, t in _SHARED_ORDER_TYPES
    )
)

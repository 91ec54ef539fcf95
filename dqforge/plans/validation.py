"""Validation jobs: row counts, schema checks, orphans, ranges, defect rules and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dqforge.functions import rules
from dqforge.operators import audit as A
from dqforge.operators import checks as C
from dqforge.operators import defects as D
from dqforge.plans.common import retail_tables, table, union_all
from dqforge.plans.injection import DEFECT_SUITE_CTES
from dqforge.sources import schemas
from dqforge.sources.tables import read_declared

SEED = 42


def check_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Orphan child rows for each foreign key of the retail tables."""
    return C.check_orphans(retail_tables(spark, folder))


def list_orphan_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Every orphan foreign-key value (null included) with the child rows carrying it."""
    return C.list_orphan_keys(retail_tables(spark, folder))


# Foreign keys of the shared order tables.
SHARED_RELATIONSHIPS = (
    C.Relationship("orders", "o_custkey", "customer", "c_custkey"),
    C.Relationship("lineitem", "l_orderkey", "orders", "o_orderkey"),
)


def check_orphans_shared(spark: SparkSession, folder: str) -> DataFrame:
    """Orphan rows of the shared order tables: orders without customer, lines without order."""
    tables = {name: table(spark, folder, name) for name in ("customer", "orders", "lineitem")}
    return C.check_orphans(tables, SHARED_RELATIONSHIPS)


def check_value_range(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines whose quantity is not positive, and those whose quantity is negative."""
    return C.check_value_ranges(table(spark, folder, "order_items"), "order_items", "quantity", C.QUANTITY_RULES)


def run_defect_rule_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Rows flagged by each of the eight defect-type rules."""
    return C.rule_counts(retail_tables(spark, folder, ("customers", "shop_orders", "order_items")))


def list_rule_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Every row a defect-type rule flags, with the row's key."""
    return C.rule_violations(retail_tables(spark, folder, ("customers", "shop_orders", "order_items")))


def validate_clean_baseline(spark: SparkSession, folder: str, preview: int = 5) -> DataFrame:
    """Row count of each retail table; also prints up to ``preview`` rows of each."""
    tables = retail_tables(spark, folder)
    for name, frame in tables.items():
        print(f"{name}: up to {preview} rows")
        C.preview_rows(frame, preview).show(truncate=False)
    return C.row_counts(tables)


def load_raw_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Read the five raw tables with their declared layouts, failing on any mismatch.

    Reports ``(table_name, column_count, row_count)``; all counts come from one job.
    """
    parts = []
    for name, declared in schemas.RAW_TABLES.items():
        frame = read_declared(spark, folder, name, declared)
        parts.append(
            frame.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), F.lit(len(declared.fields)).cast("int").alias("column_count"), "row_count"
            )
        )
    return union_all(parts)


def _validation_figures(tables: dict[str, DataFrame]) -> DataFrame:
    orders, items, customers = tables["shop_orders"], tables["order_items"], tables["customers"]
    order_figures = orders.agg(
        F.count(F.lit(1)).alias("orders_rows"),
        F.count_if(rules.shipped_before_order(F.col("shipped_date"), F.col("order_date"))).alias("shipped_before_order"),
    )
    item_figures = items.agg(F.count_if(rules.not_positive_quantity(F.col("quantity"))).alias("nonpositive_quantity"))
    orphans = C.orphan_count(orders, "customer_id", customers, "customer_id").withColumnRenamed("orphan_count", "orphan_orders")
    parts = [
        order_figures.select(F.lit("orders_rows").alias("check_name"), F.col("orders_rows").alias("value")),
        orphans.select(F.lit("orphan_orders").alias("check_name"), F.col("orphan_orders").alias("value")),
        item_figures.select(F.lit("nonpositive_quantity").alias("check_name"), F.col("nonpositive_quantity").alias("value")),
        order_figures.select(F.lit("shipped_before_order").alias("check_name"), F.col("shipped_before_order").alias("value")),
    ]
    return union_all(parts).select("check_name", F.col("value").cast("bigint").alias("value"))


def inject_then_check(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    """The four validation figures on the given tables beside those on their defective copies."""
    clean = retail_tables(spark, folder, ("customers", "shop_orders", "order_items"))
    run = D.inject_defects(clean, seed=seed)
    before = _validation_figures(clean).withColumnRenamed("value", "clean_value")
    after = _validation_figures(run.tables).withColumnRenamed("value", "defective_value")
    return before.join(after, "check_name")


def rule_detection_by_defect(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    """Per injected defect: its measured rows, and rows its rule flags before, after and on its targets.

    The rule of each defect is tallied on the defective tables together with
    its count on that defect's targets, so each table is read once per kind
    of rule rather than once per defect.
    """
    clean = retail_tables(spark, folder, ("customers", "shop_orders", "order_items"))
    run = D.inject_defects(clean, seed=seed)
    marks = {spec.defect_type: run.targets[spec.defect_id].hit(spec.key) for spec in run.specs}
    before = C.rule_counts(clean).select("rule_name", F.col("violation_count").alias("violations_clean"))
    after = C.rule_tallies(run.tables, marks=marks).select(
        "rule_name", F.col("violation_count").alias("violations_defective"), F.col("marked_count").alias("flagged_targets")
    )
    scored = run.manifest.select("defect_id", "defect_type", "affected_row_count")
    return (
        scored.join(before, scored.defect_type == before.rule_name)
        .drop("rule_name")
        .join(after, scored.defect_type == after.rule_name)
        .select("defect_id", "defect_type", "affected_row_count", "violations_clean", "violations_defective", "flagged_targets")
    )


def manifest_diff_audit(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    """Each table against its defective copy as multisets of rows, beside the manifest's counts."""
    clean = retail_tables(spark, folder)
    run = D.inject_defects(clean, seed=seed)
    claimed = run.manifest.groupBy("table_name").agg(F.sum("affected_row_count").alias("manifest_rows"))
    parts = [
        A.multiset_difference(clean[name], run.tables[name]).select(F.lit(name).alias("table_name"), "rows_removed", "rows_added")
        for name in clean
    ]
    return union_all(parts).join(claimed, "table_name", "left").select(
        "table_name", "rows_removed", "rows_added", F.coalesce(F.col("manifest_rows"), F.lit(0)).cast("bigint").alias("manifest_rows")
    )


def duplicate_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per retail table: rows, distinct whole rows, exact duplicate rows, duplicated groups and most copies of one row."""
    parts = [
        A.duplicate_rows(frame).select(F.lit(name).alias("table_name"), "*") for name, frame in retail_tables(spark, folder).items()
    ]
    return union_all(parts)


def manifest_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per run id of the stored manifest history: rows, batches, duplicates and time range."""
    return A.manifest_run_summary(table(spark, folder, "injected_defects"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the tables registered under their names).
# ---------------------------------------------------------------------------



ORPHAN_COUNTS_SQL = (
    "SELECT 'shop_orders' AS child_table, 'customer_id' AS child_column, 'customers' AS parent_table, 'customer_id' AS parent_column, "
    "CAST(count(*) AS BIGINT) AS orphan_count FROM shop_orders o WHERE NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = o.customer_id) "
    "UNION ALL SELECT 'order_items', 'order_id', 'shop_orders', 'order_id', CAST(count(*) AS BIGINT) FROM order_items i "
    "WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_id) "
    "UNION ALL SELECT 'payments', 'order_id', 'shop_orders', 'order_id', CAST(count(*) AS BIGINT) FROM payments p "
    "WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = p.order_id)"
)

ORPHAN_KEYS_SQL = (
    "SELECT 'shop_orders' AS child_table, customer_id AS orphan_key, CAST(count(*) AS BIGINT) AS row_count FROM shop_orders o "
    "WHERE NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = o.customer_id) GROUP BY customer_id "
    "UNION ALL SELECT 'order_items', order_id, CAST(count(*) AS BIGINT) FROM order_items i "
    "WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_id) GROUP BY order_id "
    "UNION ALL SELECT 'payments', order_id, CAST(count(*) AS BIGINT) FROM payments p "
    "WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = p.order_id) GROUP BY order_id"
)

SHARED_ORPHAN_COUNTS_SQL = (
    "SELECT 'orders' AS child_table, 'o_custkey' AS child_column, 'customer' AS parent_table, 'c_custkey' AS parent_column, "
    "CAST(count(*) AS BIGINT) AS orphan_count FROM orders o WHERE NOT EXISTS (SELECT 1 FROM customer c WHERE c.c_custkey = o.o_custkey) "
    "UNION ALL SELECT 'lineitem', 'l_orderkey', 'orders', 'o_orderkey', CAST(count(*) AS BIGINT) FROM lineitem l "
    "WHERE NOT EXISTS (SELECT 1 FROM orders o WHERE o.o_orderkey = l.l_orderkey)"
)

QUANTITY_RANGE_SQL = (
    "SELECT 'quantity_not_positive' AS rule_name, 'order_items' AS table_name, 'quantity' AS column_name, "
    "CAST(count(*) FILTER (WHERE quantity <= 0) AS BIGINT) AS violation_count FROM order_items "
    "UNION ALL SELECT 'quantity_negative', 'order_items', 'quantity', CAST(count(*) FILTER (WHERE quantity < 0) AS BIGINT) FROM order_items"
)

# The email shape of the malformed_email rule, with white space spelled out.
_EMAIL = r"[^@ \t\n\x0B\f\r]+@[^@ \t\n\x0B\f\r]+\.[^@ \t\n\x0B\f\r]+"


def _rule_rows_sql(orders: str, items: str, customers: str) -> dict[str, tuple[str, str, str]]:
    """Per rule: (table label, FROM-and-WHERE clause, key column)."""
    return {
        "null_customer_id": ("shop_orders", f"FROM {orders} WHERE customer_id IS NULL", "order_id"),
        "negative_quantity": ("order_items", f"FROM {items} WHERE quantity < 0", "order_id"),
        "duplicate_order_id": (
            "shop_orders",
            f"FROM {orders} WHERE order_id IN (SELECT order_id FROM {orders} GROUP BY order_id HAVING count(*) > 1)",
            "order_id",
        ),
        "shipped_before_order": ("shop_orders", f"FROM {orders} WHERE shipped_date < order_date", "order_id"),
        "invalid_status": (
            "shop_orders",
            f"FROM {orders} WHERE status IS NOT NULL AND status NOT IN ('PLACED', 'SHIPPED', 'DELIVERED', 'CANCELLED')",
            "order_id",
        ),
        "orphan_customer_id": (
            "shop_orders",
            f"FROM {orders} o WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {customers} c WHERE c.customer_id = o.customer_id)",
            "order_id",
        ),
        "malformed_email": ("customers", f"FROM {customers} WHERE email IS NOT NULL AND NOT regexp_full_match(email, '{_EMAIL}')", "customer_id"),
        "future_order_date": ("shop_orders", f"FROM {orders} WHERE order_date > TIMESTAMP '2026-01-01 00:00:00'", "order_id"),
    }


def _rule_counts_sql(orders: str, items: str, customers: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{rule}' AS rule_name, '{label}' AS table_name, CAST(count(*) AS BIGINT) AS violation_count {clause}"
        for rule, (label, clause, _) in _rule_rows_sql(orders, items, customers).items()
    )


RULE_ROWS_SQL = _rule_rows_sql("shop_orders", "order_items", "customers")

RULE_COUNTS_SQL = _rule_counts_sql("shop_orders", "order_items", "customers")

RULE_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{rule}' AS rule_name, '{label}' AS table_name, CAST({key} AS BIGINT) AS row_key {clause}"
    for rule, (label, clause, key) in RULE_ROWS_SQL.items()
)

TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {t}" for t in ("customers", "shop_orders", "order_items", "payments")
)

RAW_TABLE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST({n} AS INTEGER) AS column_count, CAST(count(*) AS BIGINT) AS row_count FROM {t}"
    for t, n in (("customers", 4), ("shop_orders", 6), ("order_items", 4), ("payments", 5), ("injected_defects", 7))
)


def _figures_sql(orders: str, items: str, customers: str) -> str:
    return (
        f"SELECT 'orders_rows' AS check_name, CAST(count(*) AS BIGINT) AS v FROM {orders} "
        f"UNION ALL SELECT 'orphan_orders', CAST(count(*) AS BIGINT) FROM {orders} o WHERE NOT EXISTS (SELECT 1 FROM {customers} c WHERE c.customer_id = o.customer_id) "
        f"UNION ALL SELECT 'nonpositive_quantity', CAST(count(*) AS BIGINT) FROM {items} WHERE quantity <= 0 "
        f"UNION ALL SELECT 'shipped_before_order', CAST(count(*) AS BIGINT) FROM {orders} WHERE shipped_date < order_date"
    )


INJECT_THEN_CHECK_SQL = (
    f"WITH {DEFECT_SUITE_CTES}, "
    f"clean AS ({_figures_sql('shop_orders', 'order_items', 'customers')}), "
    f"defective AS ({_figures_sql('orders_d', 'items_d', 'customers_d')}) "
    "SELECT clean.check_name, clean.v AS clean_value, defective.v AS defective_value FROM clean JOIN defective USING (check_name)"
)


def _hits_sql(source: str, key: str, targets: str) -> str:
    return f"SELECT CAST(count(*) AS BIGINT) FROM {source} WHERE {key} IN (SELECT {key} FROM {targets})"


_DEFECT_ROWS = [
    ("defect_001", "null_customer_id", "shop_orders", "order_id", "t1"),
    ("defect_002", "negative_quantity", "order_items", "order_id", "t2"),
    ("defect_003", "duplicate_order_id", "shop_orders", "order_id", "t3"),
    ("defect_004", "shipped_before_order", "shop_orders", "order_id", "t4"),
    ("defect_005", "invalid_status", "shop_orders", "order_id", "t5"),
    ("defect_006", "orphan_customer_id", "shop_orders", "order_id", "t6"),
    ("defect_007", "malformed_email", "customers", "customer_id", "t7"),
    ("defect_008", "future_order_date", "shop_orders", "order_id", "t8"),
]


def _flagged_targets_sql() -> str:
    rows = _rule_rows_sql("orders_d", "items_d", "customers_d")
    parts = []
    for defect_id, rule, _, key, targets in _DEFECT_ROWS:
        _, clause, _ = rows[rule]
        parts.append(
            f"SELECT '{defect_id}' AS defect_id, CAST(count(*) AS BIGINT) AS flagged_targets FROM (SELECT * {clause}) "
            f"WHERE {key} IN (SELECT {key} FROM {targets})"
        )
    return " UNION ALL ".join(parts)


RULE_DETECTION_SQL = (
    f"WITH {DEFECT_SUITE_CTES}, "
    "manifest AS ("
    + " UNION ALL ".join(
        f"SELECT '{d}' AS defect_id, '{r}' AS defect_type, ({_hits_sql(t, k, tg)}) AS affected_row_count" for d, r, t, k, tg in _DEFECT_ROWS
    )
    + "), "
    f"before AS ({_rule_counts_sql('shop_orders', 'order_items', 'customers')}), "
    f"after AS ({_rule_counts_sql('orders_d', 'items_d', 'customers_d')}), "
    f"flagged AS ({_flagged_targets_sql()}) "
    "SELECT m.defect_id, m.defect_type, m.affected_row_count, b.violation_count AS violations_clean, "
    "a.violation_count AS violations_defective, f.flagged_targets "
    "FROM manifest m JOIN before b ON b.rule_name = m.defect_type JOIN after a ON a.rule_name = m.defect_type "
    "JOIN flagged f ON f.defect_id = m.defect_id"
)


def _multiset_diff_sql(given: str, copy: str) -> str:
    return (
        f"(SELECT CAST(count(*) AS BIGINT) FROM (SELECT * FROM {given} EXCEPT ALL SELECT * FROM {copy})) AS rows_removed, "
        f"(SELECT CAST(count(*) AS BIGINT) FROM (SELECT * FROM {copy} EXCEPT ALL SELECT * FROM {given})) AS rows_added"
    )


MANIFEST_DIFF_SQL = (
    f"WITH {DEFECT_SUITE_CTES} "
    f"SELECT 'customers' AS table_name, {_multiset_diff_sql('customers', 'customers_d')}, ({_hits_sql('customers', 'customer_id', 't7')}) AS manifest_rows "
    f"UNION ALL SELECT 'shop_orders', {_multiset_diff_sql('shop_orders', 'orders_d')}, "
    f"({_hits_sql('shop_orders', 'order_id', 't1')}) + ({_hits_sql('shop_orders', 'order_id', 't3')}) + ({_hits_sql('shop_orders', 'order_id', 't4')}) + "
    f"({_hits_sql('shop_orders', 'order_id', 't5')}) + ({_hits_sql('shop_orders', 'order_id', 't6')}) + ({_hits_sql('shop_orders', 'order_id', 't8')}) "
    f"UNION ALL SELECT 'order_items', {_multiset_diff_sql('order_items', 'items_d')}, ({_hits_sql('order_items', 'order_id', 't2')}) "
    f"UNION ALL SELECT 'payments', {_multiset_diff_sql('payments', 'payments')}, CAST(0 AS BIGINT)"
)

DUPLICATE_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS total_rows, CAST(count(*) AS BIGINT) AS distinct_rows, "
    f"CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS duplicate_rows, CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS duplicate_groups, "
    f"CAST(coalesce(max(n), 0) AS BIGINT) AS max_copies FROM (SELECT count(*) AS n FROM {t} GROUP BY {', '.join(schema.fieldNames())})"
    for t, schema in schemas.RAW_TABLES.items()
    if t != "injected_defects"
)

MANIFEST_RUN_SUMMARY_SQL = (
    "WITH g AS (SELECT defect_id, table_name, column_name, defect_type, affected_row_count, injection_run_id, injected_at, count(*) AS copies "
    "FROM injected_defects GROUP BY ALL) "
    "SELECT injection_run_id, CAST(sum(copies) AS BIGINT) AS run_rows, CAST(count(DISTINCT injected_at) AS BIGINT) AS batches, "
    "CAST(count(DISTINCT defect_id) AS BIGINT) AS distinct_defects, CAST(sum(copies) - count(*) AS BIGINT) AS duplicate_rows, "
    "CAST(sum(affected_row_count * copies) AS BIGINT) AS total_affected, min(injected_at) AS first_injected_at, max(injected_at) AS last_injected_at "
    "FROM g GROUP BY injection_run_id"
)

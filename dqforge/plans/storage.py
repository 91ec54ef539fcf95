"""Jobs that store results: table copies, injection runs, manifests and profile snapshots.

An injection run writes its four defective copies first, each replaced whole,
and appends its manifest last, so a manifest row means the run finished.
Running a stopped run again rewrites every copy whole and then appends the
manifest once; a run whose manifest was already appended appends it again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dqforge.functions.rules import ntz_literal
from dqforge.operators import defects as D
from dqforge.operators import generate as G
from dqforge.operators import profile as P
from dqforge.plans.common import retail_tables
from dqforge.plans.history import snapshot_changes
from dqforge.sources import schemas
from dqforge.sources import tables as S

MANIFEST_TABLE = "injected_defects"
PROFILE_TABLE = "dq_profiles"
HISTORY_TABLE = "profile_history"
ORDER_HISTORY = "order_history"
CURRENT_ORDERS = "current_orders"
DEFECTIVE_SUFFIX = "_defective"


def write_tables_overwrite(
    spark: SparkSession, folder: str, namespace: str = "dq_store", fmt: str = "parquet", suffix: str = "", mode: str = "overwrite"
) -> DataFrame:
    """Store the four retail tables of ``folder`` in ``namespace``, by default replacing data and schema.

    Returns ``(table_name, row_count)`` read back from storage.
    """
    written = S.write_tables_overwrite(spark, retail_tables(spark, folder), namespace, fmt, suffix, mode=mode)
    return S.stored_row_counts(spark, written)


def append_manifest(spark: SparkSession, manifest: DataFrame, namespace: str, table: str = MANIFEST_TABLE) -> DataFrame:
    """Append a run's manifest to the stored manifest table, widening an older layout first.

    Earlier rows are never rewritten: a missing ``requested_key_count`` column
    is added to the table's definition. Returns the stored rows in the current
    layout, with counts as bigint.
    """
    if S.table_exists(spark, namespace, table):
        S.widen_stored_table(spark, namespace, table, schemas.MANIFEST_STORED)
        stored = spark.table(S.qualified(namespace, table)).schema
        S.append_rows(spark, manifest.select(stored.fieldNames()), namespace, table)
    else:
        S.append_rows(spark, manifest.select(schemas.MANIFEST_STORED.fieldNames()), namespace, table)
    return manifest_history(spark, namespace, table)


def run_injection(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    namespace: str,
    run_id: str = "run_001",
    seed: int = 42,
    run_time: dt.datetime | None = None,
    specs=None,
    manifest_table: str = MANIFEST_TABLE,
    suffix: str = DEFECTIVE_SUFFIX,
    fmt: str = "parquet",
) -> DataFrame:
    """Inject the defects, store the ``_defective`` copies, then append the manifest.

    Targets come from the unmodified input. Each copy replaces any earlier
    (possibly half-written) copy whole. The manifest is computed once,
    checkpointed so its run time and counts are fixed, appended after all
    copies exist, and returned.
    """
    run = D.inject_defects(tables, run_id=run_id, seed=seed, specs=specs, run_time=run_time or D.utc_now())
    manifest = run.manifest.checkpoint(eager=True)
    S.write_tables_overwrite(spark, run.tables, namespace, fmt, suffix)
    append_manifest(spark, manifest, namespace, manifest_table)
    return manifest


def inject_namespace(spark: SparkSession, namespace: str, run_id: str = "run_001", seed: int = 42) -> DataFrame:
    """Inject the defects into the retail tables of a namespace and store copies and manifest beside them."""
    return run_injection(spark, S.scan_catalog_tables(spark, namespace, schemas.RETAIL_TABLES), namespace, run_id, seed)


def profile_stored_tables(
    spark: SparkSession,
    namespace: str,
    names: list[str],
    profiled_at: dt.datetime | None = None,
    labels: Mapping[str, str] | None = None,
    snapshot_table: str = PROFILE_TABLE,
    fmt: str = "parquet",
) -> DataFrame:
    """Profile stored tables and replace the profile snapshot (rows and schema) with the result."""
    labels = labels or {}
    frames = {labels.get(n, n): spark.table(S.qualified(namespace, n)) for n in names}
    profile = P.profile_tables(frames, profiled_at or D.utc_now())
    S.write_table(spark, profile, namespace, snapshot_table, fmt)
    return spark.table(S.qualified(namespace, snapshot_table))


def append_profile_snapshot(
    spark: SparkSession, tables: Mapping[str, DataFrame], namespace: str, profiled_at: dt.datetime | None = None, table: str = HISTORY_TABLE
) -> DataFrame:
    """Profile tables, append the dated rows to the stored history, and report each column's latest change.

    Earlier rows are never rewritten. See ``plans.history.snapshot_changes``.
    """
    S.append_rows(spark, P.profile_tables(dict(tables), profiled_at or D.utc_now()), namespace, table)
    return snapshot_changes(spark.table(S.qualified(namespace, table)))


def load_order_delivery(spark: SparkSession, delivery: DataFrame, namespace: str) -> DataFrame:
    """Append a delivery of order rows to the stored history and bring the current orders up to date.

    ``current_orders`` keeps, per order_id, the whole row with the latest
    load_ts, nulls included. Deliveries may arrive in any order. Updating with
    one again leaves the current orders as they are, but the history gets its
    rows again. Readers see the old current orders until the new ones are written.
    """
    S.append_rows(spark, delivery, namespace, ORDER_HISTORY)
    rows = delivery
    if S.table_exists(spark, namespace, CURRENT_ORDERS):
        rows = spark.table(S.qualified(namespace, CURRENT_ORDERS)).unionByName(delivery)
    latest = rows.groupBy("order_id").agg(F.max_by(F.struct(*delivery.columns), "load_ts").alias("row")).select("row.*")
    S.write_table(spark, latest, namespace, CURRENT_ORDERS)
    return spark.table(S.qualified(namespace, CURRENT_ORDERS))


def load_orders_by_year(spark: SparkSession, orders: DataFrame, namespace: str) -> DataFrame:
    """Load order rows as one delivery per calendar year of load_ts; gives the current orders."""
    years = [r[0] for r in orders.where("load_ts IS NOT NULL").select(F.year("load_ts").alias("year")).distinct().orderBy("year").collect()]
    current = orders.limit(0)
    for year in years:
        # Bounds of the column itself let the scan skip the files' parts of other years.
        first, end = (ntz_literal(dt.datetime(y, 1, 1)) for y in (year, year + 1))
        current = load_order_delivery(spark, orders.where((F.col("load_ts") >= first) & (F.col("load_ts") < end)), namespace)
    return current


def generate_inject_profile(
    spark: SparkSession,
    namespace: str,
    row_counts: Mapping[str, int] = G.DEFAULT_SIZES,
    run_id: str = "run_001",
    seed: int = 42,
    run_time: dt.datetime | None = None,
) -> DataFrame:
    """From nothing: generate and store clean tables, inject and store copies, append the manifest, profile the copies.

    The generated ``orders`` table stands for shop_orders. The profile names
    the copies after their clean tables.
    """
    run_time = run_time or D.utc_now()
    dataset = G.clean_dataset(spark, row_counts)
    S.write_tables_overwrite(spark, dataset, namespace)
    stored = S.scan_catalog_tables(spark, namespace, dataset)
    specs = D.standard_defects(orders="orders")
    run_injection(spark, stored, namespace, run_id, seed, run_time, specs)
    names = [n + DEFECTIVE_SUFFIX for n in dataset]
    return profile_stored_tables(spark, namespace, names, run_time, {n + DEFECTIVE_SUFFIX: n for n in dataset})


def fixture_manifest(
    spark: SparkSession,
    namespace: str,
    row_counts: Mapping[str, int],
    run_id: str = "run_001",
    seed: int = 42,
    run_time: dt.datetime | None = None,
) -> DataFrame:
    """Generate a fixture of the given sizes, run the standard injection on it, and report its manifest."""
    dataset = G.clean_dataset(spark, row_counts)
    S.write_tables_overwrite(spark, dataset, namespace)
    stored = S.scan_catalog_tables(spark, namespace, dataset)
    manifest = run_injection(spark, stored, namespace, run_id, seed, run_time, D.standard_defects(orders="orders"))
    return manifest.select("defect_id", "defect_type", "requested_key_count", "affected_row_count")


def manifest_history(spark: SparkSession, namespace: str, table: str = MANIFEST_TABLE) -> DataFrame:
    return spark.table(S.qualified(namespace, table)).select(
        [F.col(f.name).cast(f.dataType) for f in schemas.MANIFEST_STORED.fields]
    )


# Reference SQL (DuckDB): a stored copy holds exactly the rows of its source.
STORED_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {t}" for t in ("customers", "shop_orders", "order_items", "payments")
)

# Reference SQL (DuckDB): the latest row of every order; rows that tie are identical.
CURRENT_ORDERS_SQL = "SELECT DISTINCT * FROM shop_orders QUALIFY rank() OVER (PARTITION BY order_id ORDER BY load_ts DESC) = 1"

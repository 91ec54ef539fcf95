"""Profiling jobs over the retail tables and the shared events table."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dqforge.operators import authoring as R
from dqforge.operators import defects as D
from dqforge.operators import profile as P
from dqforge.plans.cleansing import cleanse
from dqforge.plans.common import retail_tables, table, union_all
from dqforge.plans.injection import DEFECT_SUITE_CTES
from dqforge.plans.relations import reference_rules
from dqforge.sources.schemas import RETAIL_TABLES
from dqforge.sources.tables import scan_catalog_tables

SEED = 42


def _per_table(frames: dict[str, DataFrame], build) -> DataFrame:
    return union_all([build(frame).select(F.lit(name).alias("table_name"), "*") for name, frame in frames.items()])


def profile_shape(spark: SparkSession, folder: str, name: str = "shop_orders") -> DataFrame:
    """Each column of a table with its type name and the table's row count."""
    return P.summary(table(spark, folder, name), bounds=False).select("column_name", "data_type", "total_rows")


def profile_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Null count and null percentage of every column of the retail tables."""
    return _per_table(
        retail_tables(spark, folder),
        lambda f: P.summary(f, bounds=False).select("column_name", "null_count", "null_percentage"),
    )


def profile_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct non-null values of every column of the retail tables."""
    return P.distinct_counts_of(retail_tables(spark, folder))


def profile_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Min and max, as text, of every numeric and time column of the retail tables (null for others)."""
    return _per_table(retail_tables(spark, folder), lambda f: P.summary(f).select("column_name", "min_value", "max_value"))


def profile_top_values(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most frequent values of every column of the retail tables."""
    return P.value_distributions_of(retail_tables(spark, folder))


def profile_table(spark: SparkSession, folder: str, name: str = "shop_orders", profiled_at: dt.datetime | None = None) -> DataFrame:
    """The full profile of one table."""
    return P.profile_table(table(spark, folder, name), name, profiled_at or D.utc_now())


def profile_tables(spark: SparkSession, folder: str, profiled_at: dt.datetime | None = None) -> DataFrame:
    """Full profiles of the four raw retail tables, one shared profile time."""
    return P.profile_tables(retail_tables(spark, folder), profiled_at or D.utc_now())


def profile_events_shared(spark: SparkSession, folder: str, profiled_at: dt.datetime | None = None) -> DataFrame:
    """The full profile of the shared events table."""
    return P.profile_table(table(spark, folder, "events"), "events", profiled_at or D.utc_now())


def profile_distinct_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based distinct estimates of every column of the retail tables, one pass per table."""
    return _per_table(retail_tables(spark, folder), P.approx_distinct)


def top_values_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Heavy-hitter values of every column of the retail tables, from bounded-memory sketches."""
    return _per_table(retail_tables(spark, folder), P.heavy_hitters)


def author_rules_from_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate rules for every column of the retail tables, and for references between them, each with the rows it already fails."""
    return candidate_rules(retail_tables(spark, folder))


def candidate_rules(tables: Mapping[str, DataFrame]) -> DataFrame:
    return R.author_rules(tables).unionByName(reference_rules(tables), allowMissingColumns=True)


def score_authored_rules(spark: SparkSession, folder: str, namespace: str = "dq_scoring", seed: int = SEED) -> DataFrame:
    """Per injected defect: rows on its targets, and how many of them the rules proposed from clean tables catch.

    The raw tables are cleansed into ``namespace`` first; rules are proposed
    from that baseline, and defects are injected into it. ``caught_before``
    counts the targets' rows that fail the rules even without the defect.
    """
    cleanse(spark, retail_tables(spark, folder), namespace)
    clean = scan_catalog_tables(spark, namespace, RETAIL_TABLES)
    proposed = candidate_rules(clean).where("proposed").select("table_name", "column_name", "rule_name", "rule_sql", "refers_to")
    rules = [R.Rule(*r) for r in proposed.collect()]
    run = D.inject_defects(clean, seed=seed)
    parts = []
    for spec in run.specs:
        own = [r for r in rules if r.table_name == spec.table]
        hit = run.targets[spec.defect_id].hit(spec.key)
        before = R.caught_rows(clean[spec.table], hit, own, clean).select(F.col("caught_rows").alias("caught_before"))
        after = R.caught_rows(run.tables[spec.table], hit, own, run.tables)
        names = [F.lit(v).alias(c) for c, v in (("defect_id", spec.defect_id), ("defect_type", spec.defect_type), ("table_name", spec.table))]
        parts.append(after.join(before).select(*names, F.col("marked_rows").alias("affected_rows"), "caught_rows", "caught_before"))
    return union_all(parts)


def change_counts(clean: DataFrame, defective: DataFrame) -> DataFrame:
    """Per column: rows, nulls and distinct values of two versions of a table."""
    zero = F.lit(0).cast("bigint")
    measures = CHANGE_COLUMNS[1:]
    return (
        P.column_metadata(clean)
        .join(P.compared_counts(clean, defective), "__col", "left")
        .select("__col", "column_name", *[F.coalesce(F.col(m), zero).alias(m) for m in measures])
    )


def profile_diff_clean_vs_defective(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    """Row, null and distinct counts of every column before and after the standard injection."""
    clean = retail_tables(spark, folder)
    run = D.inject_defects(clean, seed=seed)
    parts = [
        change_counts(clean[name], run.tables[name]).select(F.lit(name).alias("table_name"), *[c for c in CHANGE_COLUMNS])
        for name in clean
    ]
    return union_all(parts)


CHANGE_COLUMNS = ["column_name", "rows_clean", "rows_defective", "nulls_clean", "nulls_defective", "distinct_clean", "distinct_defective"]


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the tables registered under their names).
# ---------------------------------------------------------------------------

_RETAIL_COLUMNS = {
    "customers": [("customer_id", "bigint"), ("email", "string"), ("country", "string"), ("created_at", "timestamp_ntz")],
    "shop_orders": [
        ("order_id", "bigint"),
        ("customer_id", "bigint"),
        ("order_date", "timestamp_ntz"),
        ("shipped_date", "timestamp_ntz"),
        ("status", "string"),
        ("load_ts", "timestamp_ntz"),
    ],
    "order_items": [("order_id", "bigint"), ("product_id", "bigint"), ("quantity", "int"), ("unit_price", "double")],
    "payments": [("payment_id", "bigint"), ("order_id", "bigint"), ("amount", "double"), ("method", "string"), ("paid_at", "timestamp_ntz")],
}


def java_double_text_sql(x: str) -> str:
    """DuckDB expression rendering a double the way Spark casts it to text.

    Plain shortest digits between 1e-3 and 1e7, otherwise ``d.dddE[-]n``.
    """
    a = f"abs({x})"
    s = f"CAST({a} AS VARCHAR)"
    sign = f"(CASE WHEN {x} < 0 OR (({x}) = 0 AND CAST({x} AS VARCHAR) LIKE '-%') THEN '-' ELSE '' END)"
    exp = f"CAST(floor(log10({a})) AS INTEGER)"
    digits = f"rtrim(ltrim(replace(split_part(CASE WHEN {s} LIKE '%e%' THEN split_part({s}, 'e', 1) ELSE {s} END, 'e', 1), '.', ''), '0'), '0')"
    sci_exp = f"(CASE WHEN {s} LIKE '%e%' THEN CAST(split_part({s}, 'e', 2) AS INTEGER) ELSE {exp} END)"
    mantissa = f"(substr({digits}, 1, 1) || '.' || CASE WHEN length({digits}) > 1 THEN substr({digits}, 2) ELSE '0' END)"
    return (
        f"(CASE WHEN {x} IS NULL THEN NULL WHEN isnan({x}) THEN 'NaN' "
        f"WHEN isinf({x}) THEN (CASE WHEN {x} > 0 THEN 'Infinity' ELSE '-Infinity' END) "
        f"WHEN {x} = 0 THEN {sign} || '0.0' "
        f"WHEN {a} >= 0.001 AND {a} < 10000000 THEN {sign} || {s} "
        f"ELSE {sign} || {mantissa} || 'E' || CAST({sci_exp} AS VARCHAR) END)"
    )


def _text_sql(column: str, kind: str) -> str:
    if kind == "double":
        return java_double_text_sql(column)
    return f"CAST({column} AS VARCHAR)"


def _per_column(build) -> str:
    return " UNION ALL ".join(build(t, c, k) for t, cols in _RETAIL_COLUMNS.items() for c, k in cols)


SHAPE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, '{k}' AS data_type, CAST(count(*) AS BIGINT) AS total_rows FROM shop_orders"
    for c, k in _RETAIL_COLUMNS["shop_orders"]
)

NULL_COUNTS_SQL = _per_column(
    lambda t, c, k: f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count(*) - count({c}) AS BIGINT) AS null_count, "
    f"coalesce(CAST(count(*) - count({c}) AS DOUBLE) / nullif(CAST(count(*) AS DOUBLE), 0) * 100.0, 0.0) AS null_percentage FROM {t}"
)

DISTINCT_COUNTS_SQL = _per_column(
    lambda t, c, k: f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count(DISTINCT {c}) AS BIGINT) AS distinct_count FROM {t}"
)

def _bounds_sql(t: str, c: str, k: str) -> str:
    head = f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    if k == "string":
        return head + "CAST(NULL AS VARCHAR) AS min_value, CAST(NULL AS VARCHAR) AS max_value"
    if k == "double":
        # NaN ranks above every number; -0.0 counts as 0.0.
        number = f"({c} + 0.0)"
        low = f"CASE WHEN count(*) FILTER (WHERE NOT isnan({c})) > 0 THEN min({number}) FILTER (WHERE NOT isnan({c})) WHEN count({c}) > 0 THEN 'NaN'::DOUBLE END"
        high = f"CASE WHEN count(*) FILTER (WHERE isnan({c})) > 0 THEN 'NaN'::DOUBLE ELSE max({number}) END"
        return head + f"{_text_sql(f'({low})', k)} AS min_value, {_text_sql(f'({high})', k)} AS max_value FROM {t}"
    return head + f"{_text_sql(f'min({c})', k)} AS min_value, {_text_sql(f'max({c})', k)} AS max_value FROM {t}"


BOUNDS_SQL = _per_column(_bounds_sql)


def _top_values_sql(t: str, c: str, k: str) -> str:
    value = "(CASE WHEN {0} IS NULL THEN NULL WHEN isnan({0}) THEN 'NaN'::DOUBLE ELSE {0} + 0.0 END)".format(c) if k == "double" else c
    return (
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
        "coalesce(list(struct_pack(value := coalesce(txt, '<NULL>'), count := n) ORDER BY n DESC, txt ASC NULLS FIRST) "
        "FILTER (WHERE rk <= 10), []) AS value_distribution "
        f"FROM (SELECT txt, n, row_number() OVER (ORDER BY n DESC, txt ASC NULLS FIRST) AS rk FROM ("
        f"SELECT {_text_sql('v', k)} AS txt, CAST(count(*) AS BIGINT) AS n FROM (SELECT {value} AS v FROM {t}) GROUP BY v))"
    )


TOP_VALUES_SQL = _per_column(_top_values_sql)


def _change_sql(t: str, c: str, source_clean: str, source_defective: str) -> str:
    return (
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
        f"(SELECT CAST(count(*) AS BIGINT) FROM {source_clean}) AS rows_clean, (SELECT CAST(count(*) AS BIGINT) FROM {source_defective}) AS rows_defective, "
        f"(SELECT CAST(count(*) - count({c}) AS BIGINT) FROM {source_clean}) AS nulls_clean, "
        f"(SELECT CAST(count(*) - count({c}) AS BIGINT) FROM {source_defective}) AS nulls_defective, "
        f"(SELECT CAST(count(DISTINCT {c}) AS BIGINT) FROM {source_clean}) AS distinct_clean, "
        f"(SELECT CAST(count(DISTINCT {c}) AS BIGINT) FROM {source_defective}) AS distinct_defective"
    )


_DEFECTIVE_NAMES = {"customers": "customers_d", "shop_orders": "orders_d", "order_items": "items_d", "payments": "payments"}

PROFILE_CHANGE_SQL = f"WITH {DEFECT_SUITE_CTES} " + " UNION ALL ".join(
    _change_sql(t, c, t, _DEFECTIVE_NAMES[t]) for t, cols in _RETAIL_COLUMNS.items() for c, _ in cols
)

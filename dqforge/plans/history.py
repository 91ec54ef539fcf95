"""Comparing dated profile snapshots of the same tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dqforge.operators.profile import NULL_LABEL
from dqforge.plans.common import table

# A rule is proposed if at most this share of rows fails it.
MOST_FAILING = 0.01
# Failing shares that lie no further apart count as unchanged.
TOLERANCE = 0.005


def last_two_snapshots(history: DataFrame) -> DataFrame:
    """Each column's rows in its table's last two snapshots.

    Gives table_name, the two snapshots' times (previous_profiled_at,
    last_profiled_at), column_name, and the rows as ``previous`` and ``last``.
    A snapshot appended twice counts once. A column that only one of the two
    has is null in the other; a table with one snapshot has no row.
    """
    times = history.select("table_name", "profiled_at").distinct()
    newest = Window.partitionBy("table_name").orderBy(F.col("profiled_at").desc())
    times = times.withColumn("age", F.row_number().over(newest)).where("age <= 2")
    row = F.struct(*[c for c in history.columns if c not in ("table_name", "column_name")])
    columns = history.join(times, ["table_name", "profiled_at"]).groupBy("table_name", "column_name").agg(
        F.any_value(F.when(F.col("age") == 2, row), True).alias("previous"), F.any_value(F.when(F.col("age") == 1, row), True).alias("last")
    )
    spans = times.groupBy("table_name").agg(F.min("profiled_at").alias("previous_profiled_at"), F.max("profiled_at").alias("last_profiled_at"))
    return spans.where("previous_profiled_at < last_profiled_at").join(columns, "table_name")


def snapshot_changes(history: DataFrame) -> DataFrame:
    """How null share and distinct count of every column changed between its table's last two snapshots.

    The changes are null for a column that only one of the two has.
    """
    changes = [(F.col(f"last.{c}") - F.col(f"previous.{c}")).alias(f"{c}_change") for c in ("null_percentage", "distinct_count")]
    return last_two_snapshots(history).select("table_name", "column_name", "previous_profiled_at", "last_profiled_at", *changes)


def rule_drift(history: DataFrame, most_failing: float = MOST_FAILING, tolerance: float = TOLERANCE) -> DataFrame:
    """Rules proposed from either of the last two snapshots whose failing share moved beyond the tolerance."""

    def share(failing: Column, rows: Column) -> Column:
        return F.when(rows == 0, F.lit(0.0)).otherwise(failing / rows)

    allowed = F.transform(F.filter("previous.value_distribution", lambda v: v["value"] != NULL_LABEL), lambda v: v["value"])

    def shares(snapshot: str) -> list[Column]:
        total, nulls, distinct = (F.col(f"{snapshot}.{c}") for c in ("total_rows", "null_count", "distinct_count"))
        known = F.filter(f"{snapshot}.value_distribution", lambda v: F.array_contains(allowed, v["value"]))
        listed = F.aggregate(known, F.lit(0).cast("bigint"), lambda n, v: n + v["count"])
        filled = total - nulls
        return [share(nulls, total), share(filled - distinct, filled), share(filled - listed, filled)]

    rules = [
        F.struct(F.lit(name).alias("rule_name"), before.alias("previous_share"), after.alias("last_share"))
        for name, before, after in zip(("not_null", "unique", "allowed_values"), shares("previous"), shares("last"))
    ]
    both = last_two_snapshots(history).where("previous IS NOT NULL AND last IS NOT NULL")
    compared = both.select("table_name", "column_name", F.col("last.data_type").alias("data_type"), F.inline(F.array(*rules)))
    return compared.where(
        ((F.col("rule_name") != "allowed_values") | (F.col("data_type") == "string"))
        & (F.least("previous_share", "last_share") <= most_failing)
        & (F.abs(F.col("previous_share") - F.col("last_share")) > tolerance)
    ).drop("data_type")


def rule_drift_between_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Which proposed rules drifted between the last two snapshots of each table in ``profile_history``."""
    return rule_drift(table(spark, folder, "profile_history"))


# Reference SQL (DuckDB, over the tables registered under their names).
RULE_DRIFT_SQL = """
WITH once AS (SELECT DISTINCT * FROM profile_history),
aged AS (SELECT *, dense_rank() OVER (PARTITION BY table_name ORDER BY profiled_at DESC) AS age, total_rows - null_count AS filled FROM once),
pairs AS (
  SELECT l.table_name, l.column_name, l.data_type, p.total_rows AS pt, l.total_rows AS lt, p.null_count AS pn, l.null_count AS ln,
    p.filled AS pf, l.filled AS lf, p.distinct_count AS pd, l.distinct_count AS ld,
    coalesce(list_sum([v.count FOR v IN p.value_distribution IF v.value <> '<NULL>']), 0) AS pa,
    coalesce(list_sum([v.count FOR v IN l.value_distribution IF v.value <> '<NULL>' AND list_contains([w.value FOR w IN p.value_distribution], v.value)]), 0) AS la
  FROM aged l JOIN aged p ON l.table_name = p.table_name AND l.column_name = p.column_name AND l.age = 1 AND p.age = 2
), shares AS (
  SELECT table_name, column_name, 'not_null' AS rule_name, coalesce(pn / nullif(pt, 0), 0) AS previous_share, coalesce(ln / nullif(lt, 0), 0) AS last_share FROM pairs
  UNION ALL SELECT table_name, column_name, 'unique', coalesce((pf - pd) / nullif(pf, 0), 0), coalesce((lf - ld) / nullif(lf, 0), 0) FROM pairs
  UNION ALL SELECT table_name, column_name, 'allowed_values', coalesce((pf - pa) / nullif(pf, 0), 0), coalesce((lf - la) / nullif(lf, 0), 0) FROM pairs WHERE data_type = 'string'
)
SELECT * FROM shares WHERE least(previous_share, last_share) <= 0.01 AND abs(previous_share - last_share) > 0.005
"""

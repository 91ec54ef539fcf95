"""Audits: comparing a table with its defective copy, and summarising manifest history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def multiset_difference(given: DataFrame, copy: DataFrame) -> DataFrame:
    """One row ``(rows_removed, rows_added)`` comparing two tables as multisets of whole rows.

    ``rows_removed`` counts given rows left after each copy row cancels one
    equal given row; ``rows_added`` counts the converse. Rows are grouped on
    all columns with their multiplicity on each side, so nulls match nulls,
    every NaN matches NaN, and a row repeated a million times is one group
    (partial aggregation collapses it before the shuffle). No row is ever
    replicated, unlike a literal ``exceptAll``.
    """
    columns = given.columns
    tagged = given.select(*columns, F.lit(1).alias("__g"), F.lit(0).alias("__c")).unionByName(
        copy.select(*columns, F.lit(0).alias("__g"), F.lit(1).alias("__c"))
    )
    grouped = tagged.groupBy(*columns).agg(F.sum("__g").alias("__g"), F.sum("__c").alias("__c"))
    return grouped.agg(
        F.coalesce(F.sum(F.greatest(F.col("__g") - F.col("__c"), F.lit(0))), F.lit(0)).cast("bigint").alias("rows_removed"),
        F.coalesce(F.sum(F.greatest(F.col("__c") - F.col("__g"), F.lit(0))), F.lit(0)).cast("bigint").alias("rows_added"),
    )


def duplicate_rows(frame: DataFrame) -> DataFrame:
    """One row: ``total_rows, distinct_rows, duplicate_rows, duplicate_groups, max_copies``.

    Whole rows are grouped (nulls equal nulls, every NaN one value); partial
    aggregation collapses repeated copies before the shuffle. ``duplicate_rows``
    counts the copies beyond the first of each row.
    """
    groups = frame.groupBy(*frame.columns).agg(F.count(F.lit(1)).alias("__copies"))
    return groups.agg(
        F.coalesce(F.sum("__copies"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
        F.coalesce(F.sum(F.col("__copies") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"),
        F.count_if(F.col("__copies") > 1).cast("bigint").alias("duplicate_groups"),
        F.coalesce(F.max("__copies"), F.lit(0)).cast("bigint").alias("max_copies"),
    )


def manifest_run_summary(history: DataFrame) -> DataFrame:
    """One row per run id: rows, batches, defects, exact duplicate rows, totals and time range.

    Duplicate rows are found by grouping whole rows; the per-run figures then
    come from one more aggregate over those groups.
    """
    columns = history.columns
    groups = history.groupBy(*columns).agg(F.count(F.lit(1)).alias("__copies"))
    return groups.groupBy("injection_run_id").agg(
        F.sum("__copies").cast("bigint").alias("run_rows"),
        F.count_distinct("injected_at").cast("bigint").alias("batches"),
        F.count_distinct("defect_id").cast("bigint").alias("distinct_defects"),
        (F.sum("__copies") - F.count(F.lit(1))).cast("bigint").alias("duplicate_rows"),
        F.sum(F.col("affected_row_count").cast("bigint") * F.col("__copies")).cast("bigint").alias("total_affected"),
        F.min("injected_at").alias("first_injected_at"),
        F.max("injected_at").alias("last_injected_at"),
    )

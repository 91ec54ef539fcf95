"""Validation checks: row counts, previews, orphans, value ranges and defect-type rules.

Counting checks pre-aggregate before any join: a child table is first reduced
to one row per foreign-key value with its row count (partial aggregation
collapses a key that holds a third of all rows to one record per task), and
only those per-key counts meet the parent's distinct keys. Listing checks,
which must return every flagged row, first find the offending keys the same
way and then semi-join the rows against that (usually small) key set; a hot
key there is left to adaptive skew-join splitting.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dqforge.functions import rules
from dqforge.functions.frames import union_all

# ---------------------------------------------------------------------------
# Row counts and previews.
# ---------------------------------------------------------------------------


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``(table_name, row_count)``: every row counted, duplicates and nulls included."""
    parts = [frame.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count") for name, frame in tables.items()]
    return union_all(parts)


def preview_rows(frame: DataFrame, n: int = 5, order_by: Sequence[str] | None = None) -> DataFrame:
    """Up to ``n`` rows in no defined order, or the first ``n`` by ``order_by`` when it must repeat."""
    if order_by:
        return frame.orderBy(*order_by).limit(n)
    return frame.limit(n)


# ---------------------------------------------------------------------------
# Referential checks.
# ---------------------------------------------------------------------------


@dataclass(frozen=True)
class Relationship:
    child_table: str
    child_column: str
    parent_table: str
    parent_column: str


# Foreign keys of the retail tables.
RETAIL_RELATIONSHIPS = (
    Relationship("shop_orders", "customer_id", "customers", "customer_id"),
    Relationship("order_items", "order_id", "shop_orders", "order_id"),
    Relationship("payments", "order_id", "shop_orders", "order_id"),
)


def orphan_keys(child: DataFrame, child_column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """``(orphan_key, row_count)``: child key values with no parent, null included.

    The child is reduced to per-key counts before the anti join, so repeated
    and hot keys cost one record each; repeated parent keys change nothing.
    """
    per_key = child.groupBy(F.col(child_column).alias("orphan_key")).agg(F.count(F.lit(1)).alias("row_count"))
    parent_keys = parent.select(F.col(parent_column).alias("orphan_key")).where(F.col("orphan_key").isNotNull()).distinct()
    return per_key.join(parent_keys, "orphan_key", "left_anti")


def orphan_count(child: DataFrame, child_column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """One row ``(orphan_count)``: child rows whose key is null or matches no parent; 0 when none."""
    return orphan_keys(child, child_column, parent, parent_column).agg(
        F.coalesce(F.sum("row_count"), F.lit(0)).cast("bigint").alias("orphan_count")
    )


def check_orphans(tables: Mapping[str, DataFrame], relationships: Sequence[Relationship] = RETAIL_RELATIONSHIPS) -> DataFrame:
    """One row per relationship with its orphan count."""
    parts = []
    for r in relationships:
        counted = orphan_count(tables[r.child_table], r.child_column, tables[r.parent_table], r.parent_column)
        parts.append(
            counted.select(
                F.lit(r.child_table).alias("child_table"),
                F.lit(r.child_column).alias("child_column"),
                F.lit(r.parent_table).alias("parent_table"),
                F.lit(r.parent_column).alias("parent_column"),
                "orphan_count",
            )
        )
    return union_all(parts)


def list_orphan_keys(tables: Mapping[str, DataFrame], relationships: Sequence[Relationship] = RETAIL_RELATIONSHIPS) -> DataFrame:
    """``(child_table, orphan_key, row_count)`` for every relationship."""
    parts = [
        orphan_keys(tables[r.child_table], r.child_column, tables[r.parent_table], r.parent_column).select(
            F.lit(r.child_table).alias("child_table"), F.col("orphan_key").cast("bigint").alias("orphan_key"), "row_count"
        )
        for r in relationships
    ]
    return union_all(parts)


# ---------------------------------------------------------------------------
# Value ranges.
# ---------------------------------------------------------------------------


def violation_count(frame: DataFrame, predicate: Column) -> DataFrame:
    """One row ``(violation_count)``: rows where ``predicate`` is true (null counts as not)."""
    return frame.agg(F.count_if(F.coalesce(predicate, F.lit(False))).alias("violation_count"))


def check_value_ranges(frame: DataFrame, table_name: str, column: str, bounds: Mapping[str, Callable[[Column], Column]]) -> DataFrame:
    """``(rule_name, table_name, column_name, violation_count)`` for several predicates, one pass."""
    c = F.col(column)
    counted = frame.agg(*[F.count_if(F.coalesce(rule(c), F.lit(False))).alias(name) for name, rule in bounds.items()])
    entries = F.array(*[F.struct(F.lit(name).alias("rule_name"), F.col(name).alias("violation_count")) for name in bounds])
    return counted.select(F.inline(entries)).select(
        "rule_name", F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"), "violation_count"
    )


# Numeric bounds on order_items.quantity.
QUANTITY_RULES = {
    "quantity_not_positive": lambda q: q <= 0,
    "quantity_negative": lambda q: q < 0,
}


# ---------------------------------------------------------------------------
# Defect-type rules.
# ---------------------------------------------------------------------------


@dataclass(frozen=True)
class RuleSet:
    """Table names the eight defect-type rules read."""

    orders: str = "shop_orders"
    order_items: str = "order_items"
    customers: str = "customers"
    as_of: dt.datetime = rules.DEFAULT_AS_OF


def repeated_keys(frame: DataFrame, key: str) -> DataFrame:
    """Keys that occur on more than one row, with their row counts (pre-aggregated)."""
    return frame.groupBy(key).agg(F.count(F.lit(1)).alias("__rows")).where(F.col("__rows") > 1)


# Each key is dealt to this many places where rows meet a set of keys.
KEY_PLACES = 16


def rows_with_keys(frame: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """Rows whose key is in ``keys``, an aggregate with one row per key.

    An aggregate's result is already dealt out by key, so Spark can't split a
    hot one. Rows therefore go to one of several places of their key, and each
    key to all of them.
    """
    place = "__place"
    spread = frame.withColumn(place, F.pmod(F.xxhash64(*frame.columns), F.lit(KEY_PLACES)).cast("int"))
    wanted = keys.select(key, F.explode(F.sequence(F.lit(0), F.lit(KEY_PLACES - 1))).alias(place))
    return spread.join(wanted, [key, place], "left_semi").drop(place).select(frame.columns)


def flag_rules(tables: Mapping[str, DataFrame], rs: RuleSet = RuleSet()) -> dict[str, tuple[str, DataFrame, str]]:
    """Per rule: ``(table_name, flagged rows, key column)``.

    The flagged rows keep every column of their table, repeats included.
    """
    orders = tables[rs.orders]
    items = tables[rs.order_items]
    customers = tables[rs.customers]
    return {
        "null_customer_id": (rs.orders, orders.where(rules.null_customer(F.col("customer_id"))), "order_id"),
        "negative_quantity": (rs.order_items, items.where(rules.negative_quantity(F.col("quantity"))), "order_id"),
        "duplicate_order_id": (
            rs.orders,
            rows_with_keys(orders, "order_id", repeated_keys(orders, "order_id")),
            "order_id",
        ),
        "shipped_before_order": (
            rs.orders,
            orders.where(rules.shipped_before_order(F.col("shipped_date"), F.col("order_date"))),
            "order_id",
        ),
        "invalid_status": (rs.orders, orders.where(rules.invalid_status(F.col("status"))), "order_id"),
        "orphan_customer_id": (
            rs.orders,
            # Both sides are plain rows, so adaptive execution can split a customer with very many orders.
            orders.where(F.col("customer_id").isNotNull()).join(customers.select("customer_id"), "customer_id", "left_anti"),
            "order_id",
        ),
        "malformed_email": (rs.customers, customers.where(rules.malformed_email(F.col("email"))), "customer_id"),
        "future_order_date": (rs.orders, orders.where(rules.future_date(F.col("order_date"), rs.as_of)), "order_id"),
    }


def rule_tallies(
    tables: Mapping[str, DataFrame], rs: RuleSet = RuleSet(), marks: Mapping[str, Column] | None = None
) -> DataFrame:
    """``(rule_name, table_name, violation_count, marked_count)`` for the eight defect-type rules.

    ``marks`` optionally gives, per rule, a row predicate (such as "this row's
    key is a target of the defect"); ``marked_count`` counts the flagged rows
    that also satisfy it. Row-level rules of a table share one aggregate; the
    repeated-key and orphan rules count from per-key aggregates, never from
    row-level joins, and carry the marks through them.
    """
    marks = marks or {}

    def mark(rule: str) -> Column:
        return marks.get(rule, F.lit(False))

    orders = tables[rs.orders]
    items = tables[rs.order_items]
    customers = tables[rs.customers]
    order_rules = {
        "null_customer_id": rules.null_customer(F.col("customer_id")),
        "shipped_before_order": rules.shipped_before_order(F.col("shipped_date"), F.col("order_date")),
        "invalid_status": rules.invalid_status(F.col("status")),
        "future_order_date": rules.future_date(F.col("order_date"), rs.as_of),
    }
    parts = [
        _tally_rows(orders, rs.orders, order_rules, mark),
        _tally_rows(items, rs.order_items, {"negative_quantity": rules.negative_quantity(F.col("quantity"))}, mark),
        _tally_rows(customers, rs.customers, {"malformed_email": rules.malformed_email(F.col("email"))}, mark),
    ]
    per_order = orders.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("__n"), F.count_if(mark("duplicate_order_id")).alias("__m")
    )
    parts.append(
        per_order.where(F.col("__n") > 1)
        .agg(F.sum("__n").alias("violation_count"), F.sum("__m").alias("marked_count"))
        .select(F.lit("duplicate_order_id").alias("rule_name"), F.lit(rs.orders).alias("table_name"), "violation_count", "marked_count")
    )
    per_customer = (
        orders.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("__n"), F.count_if(mark("orphan_customer_id")).alias("__m"))
    )
    known = customers.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    parts.append(
        per_customer.join(known, "customer_id", "left_anti")
        .agg(F.sum("__n").alias("violation_count"), F.sum("__m").alias("marked_count"))
        .select(F.lit("orphan_customer_id").alias("rule_name"), F.lit(rs.orders).alias("table_name"), "violation_count", "marked_count")
    )
    result = union_all(parts)
    return result.select(
        "rule_name",
        "table_name",
        F.coalesce(F.col("violation_count"), F.lit(0)).cast("bigint").alias("violation_count"),
        F.coalesce(F.col("marked_count"), F.lit(0)).cast("bigint").alias("marked_count"),
    )


def _tally_rows(frame: DataFrame, table_name: str, predicates: Mapping[str, Column], mark) -> DataFrame:
    aggs = []
    for name, predicate in predicates.items():
        aggs += [F.count_if(predicate).alias(name), F.count_if(predicate & mark(name)).alias(f"{name}__m")]
    entries = F.array(
        *[F.struct(F.lit(n).alias("rule_name"), F.col(n).alias("violation_count"), F.col(f"{n}__m").alias("marked_count")) for n in predicates]
    )
    return frame.agg(*aggs).select(F.inline(entries)).select(
        "rule_name", F.lit(table_name).alias("table_name"), "violation_count", "marked_count"
    )


def rule_counts(tables: Mapping[str, DataFrame], rs: RuleSet = RuleSet()) -> DataFrame:
    """``(rule_name, table_name, violation_count)`` for the eight defect-type rules."""
    return rule_tallies(tables, rs).drop("marked_count")


def rule_violations(tables: Mapping[str, DataFrame], rs: RuleSet = RuleSet()) -> DataFrame:
    """``(rule_name, table_name, row_key)``: one row per flagged input row per rule."""
    parts = [
        flagged.select(F.lit(name).alias("rule_name"), F.lit(table).alias("table_name"), F.col(key).cast("bigint").alias("row_key"))
        for name, (table, flagged, key) in flag_rules(tables, rs).items()
    ]
    return union_all(parts)


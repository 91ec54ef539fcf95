"""Proposing data-quality rules from what columns hold, and measuring them.

A rule is an SQL predicate that good rows satisfy, so proposals can be run as
they are. Every candidate is measured on the tables and reported with its
failing share; it is ``proposed`` if it fails at most ``1 - support`` of the
rows. Every column has at least one candidate, so a column without a proposal
shows what came closest.

Candidates, per column:

- ``not_null``;
- ``unique``: an integer or text column with nearly as many distinct values as
  non-null rows;
- ``allowed_values``: a text column whose most frequent values cover the
  support, however many rare values (such as misspellings) there are besides;
- ``range``: bounds of a numeric or time column that leave out at most
  ``1 - support`` of its values, both ends together (approximate quantiles, one
  aggregate per table); not for identifiers, whose spread carries no meaning;
- ``non_negative``: a numeric column;
- ``not_before``: a time column and another one of its table that it follows;
- ``email_shape``: a text column named like an email.

Counting and measuring are distributed jobs; only the rule texts (a few per
column, bounded by the schema, not the data) pass through the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dqforge.functions.frames import union_all
from dqforge.functions.literal import literal_rows
from dqforge.functions.render import render
from dqforge.functions.rules import EMAIL_PATTERN
from dqforge.operators import profile as P

# Share of rows a candidate must already satisfy to be proposed.
DEFAULT_SUPPORT = 0.99
# The most values that a list of allowed values may have.
LISTED_VALUES = 100
# A listed value stands for at least this many rows on average; else the column has no categories.
ROWS_PER_VALUE = 5

_TIMES = (T.DateType, T.TimestampType, T.TimestampNTZType)
_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


@dataclass(frozen=True)
class Rule:
    table_name: str
    column_name: str
    rule_name: str
    rule_sql: str
    # For a reference, the table and column that hold its values, as table.column.
    refers_to: str | None = None


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def robust_bounds(tables: Mapping[str, DataFrame], support: float = DEFAULT_SUPPORT) -> dict[tuple[str, str], tuple[str, str]]:
    """Per numeric or time column of each table, bounds as text that hold ``support`` of its values.

    One aggregate per table, all in one job; NaN is left out of the quantiles.
    """
    # Each end leaves out a little under half, as quantiles are approximate.
    tail = 0.45 * (1 - support)
    parts = []
    for name, frame in tables.items():
        fields = [f for f in frame.schema.fields if isinstance(f.dataType, _NUMERIC + _TIMES)]
        if not fields:
            continue
        aggs = []
        for i, f in enumerate(fields):
            value = F.col(quoted(f.name))
            if isinstance(f.dataType, (T.FloatType, T.DoubleType)):
                value = F.when(~F.isnan(value), value)
            q = F.percentile_approx(value, [tail, 1 - tail], 10_000)
            aggs += [render(q[0], f.dataType).alias(f"lo{i}"), render(q[1], f.dataType).alias(f"hi{i}")]
        entries = F.array(
            *[F.struct(F.lit(f.name).alias("column_name"), F.col(f"lo{i}").alias("lo"), F.col(f"hi{i}").alias("hi")) for i, f in enumerate(fields)]
        )
        parts.append(frame.agg(*aggs).select(F.lit(name).alias("table_name"), F.inline(entries)))
    if not parts:
        return {}
    result = union_all(parts)
    return {(r.table_name, r.column_name): (r.lo, r.hi) for r in result.collect() if r.lo is not None}


def candidate_rules(
    evidence: DataFrame,
    types: Mapping[tuple[str, str], T.DataType],
    bounds: Mapping[tuple[str, str], tuple[str, str]],
    support: float = DEFAULT_SUPPORT,
) -> tuple[list[Rule], dict[Rule, tuple[int, int]]]:
    """Rules suggested by ``profile.column_evidence`` and robust bounds.

    Uniqueness is measured by the evidence itself; the second result has
    checked and failing rows of those rules.
    """
    rules: list[Rule] = []
    measured: dict[Rule, tuple[int, int]] = {}
    for r in evidence.collect():
        key = (r.table_name, r.column_name)
        dtype = types[key]
        col = quoted(r.column_name)
        non_null = r.total_rows - r.null_count
        rules.append(Rule(*key, "not_null", f"{col} IS NOT NULL"))
        keylike = isinstance(dtype, (T.IntegralType, T.StringType)) and non_null > LISTED_VALUES and r.distinct_count >= support * non_null
        identifier = keylike or r.column_name.lower().endswith("_id")
        if keylike:
            unique = Rule(*key, "unique", f"unique({col})")
            measured[unique] = (r.total_rows, non_null - r.single_count)
        if isinstance(dtype, T.StringType):
            kept, covered = [], 0
            for entry in r.value_distribution:
                if covered >= support * non_null:
                    break
                if entry.value != P.NULL_LABEL:
                    kept.append(entry.value)
                    covered += entry["count"]
            if kept and covered >= support * non_null and covered >= ROWS_PER_VALUE * len(kept):
                listed = ", ".join(sql_text(v) for v in sorted(kept))
                rules.append(Rule(*key, "allowed_values", f"{col} IN ({listed})"))
        if key in bounds and not identifier:
            lo, hi = bounds[key]
            kind = dtype.simpleString()
            rules.append(Rule(*key, "range", f"{col} BETWEEN CAST({sql_text(lo)} AS {kind}) AND CAST({sql_text(hi)} AS {kind})"))
            if isinstance(dtype, _NUMERIC) and not lo.startswith("-"):
                rules.append(Rule(*key, "non_negative", f"{col} >= 0"))
        if isinstance(dtype, _TIMES):
            others = [c for (t, c), kind in types.items() if t == r.table_name and c != r.column_name and kind == dtype]
            rules += [Rule(*key, "not_before", f"{col} >= {quoted(c)}") for c in others]
        if isinstance(dtype, T.StringType) and "mail" in r.column_name.lower():
            rules.append(Rule(*key, "email_shape", f"{col} RLIKE {sql_text(EMAIL_PATTERN)}"))
    return rules, measured


_MEASURED = "table_name string, column_name string, rule_name string, rule_sql string, checked_rows bigint, failing_rows bigint"


def measure_rules(tables: Mapping[str, DataFrame], rules: list[Rule]) -> DataFrame:
    """``(table_name, column_name, rule_name, rule_sql, checked_rows, failing_rows)`` per row rule.

    The rules of a table share one aggregate; a null operand is not a failure
    except for ``not_null``.
    """
    parts = []
    for table, frame in tables.items():
        own = [r for r in rules if r.table_name == table]
        if not own:
            continue
        aggs = [F.count(F.lit(1)).alias("__rows")]
        for i, rule in enumerate(own):
            aggs.append(F.count_if(~F.coalesce(F.expr(rule.rule_sql), F.lit(True))).alias(f"__f{i}"))
        entries = [
            F.struct(
                F.lit(rule.table_name).alias("table_name"),
                F.lit(rule.column_name).alias("column_name"),
                F.lit(rule.rule_name).alias("rule_name"),
                F.lit(rule.rule_sql).alias("rule_sql"),
                F.col("__rows").alias("checked_rows"),
                F.col(f"__f{i}").cast("bigint").alias("failing_rows"),
            )
            for i, rule in enumerate(own)
        ]
        parts.append(frame.agg(*aggs).select(F.inline(F.array(*entries))))
    return union_all(parts)


def author_rules(tables: Mapping[str, DataFrame], support: float = DEFAULT_SUPPORT) -> DataFrame:
    """Candidate rules for every column, each with ``failing_share`` and whether it is ``proposed``."""
    types = {(name, f.name): f.dataType for name, frame in tables.items() for f in frame.schema.fields}
    evidence = P.column_evidence(dict(tables), LISTED_VALUES + 1)
    rules, counted = candidate_rules(evidence, types, robust_bounds(tables, support), support)
    measured = measure_rules(tables, rules)
    if counted:
        spark = measured.sparkSession
        rows = [(r.table_name, r.column_name, r.rule_name, r.rule_sql, *n) for r, n in counted.items()]
        measured = measured.unionByName(literal_rows(spark, rows, T.StructType.fromDDL(_MEASURED)))
    share = F.coalesce(F.try_divide(F.col("failing_rows").cast("double"), F.col("checked_rows").cast("double")), F.lit(0.0))
    return measured.withColumn("failing_share", share).withColumn("proposed", F.col("failing_share") <= F.lit(1 - support + 1e-12))


def caught_rows(frame: DataFrame, marked: Column, rules: Sequence[Rule], tables: Mapping[str, DataFrame] = {}) -> DataFrame:
    """One row ``(marked_rows, caught_rows)``: marked rows of a table, and those of them that fail any of its rules.

    Marked rows are counted by the values of the unique columns before these
    are looked up among the table's repeated values, so a hot value is one row.
    Values of references are looked up likewise, in the one of ``tables`` that they refer to.
    """
    unique = [r.column_name for r in rules if r.rule_name == "unique"]
    references = [r for r in rules if r.refers_to]
    fails = [~F.coalesce(F.expr(r.rule_sql), F.lit(True)) for r in rules if r.rule_name != "unique" and not r.refers_to]
    values = [F.col(quoted(c)).alias(f"__value{i}") for i, c in enumerate(unique)]
    values += [F.col(quoted(r.column_name)).alias(f"__reference{i}") for i, r in enumerate(references)]
    found = frame.where(marked).select(*values, reduce(or_, fails, F.lit(False)).alias("__caught"))
    found = found.groupBy(*found.columns).agg(F.count(F.lit(1)).alias("__rows"))
    caught = F.col("__caught")
    for i, column in enumerate(unique):
        again = frame.groupBy(F.col(quoted(column)).alias(f"__again{i}")).agg(F.count(F.lit(1)).alias("__n")).where("__n > 1").drop("__n")
        found = found.join(again, F.col(f"__value{i}") == F.col(f"__again{i}"), "left")
        caught = caught | F.col(f"__again{i}").isNotNull()
    for i, rule in enumerate(references):
        table, column = rule.refers_to.split(".", 1)
        known = tables[table].select(F.col(quoted(column)).alias(f"__known{i}")).distinct()
        found = found.join(known, F.col(f"__reference{i}") == F.col(f"__known{i}"), "left")
        caught = caught | (F.col(f"__reference{i}").isNotNull() & F.col(f"__known{i}").isNull())
    zero = F.lit(0).cast("bigint")
    return found.agg(
        F.coalesce(F.sum("__rows"), zero).alias("marked_rows"), F.coalesce(F.sum(F.when(caught, F.col("__rows"))), zero).alias("caught_rows")
    )


__all__ = ["Rule", "author_rules", "candidate_rules", "caught_rows", "measure_rules", "robust_bounds"]

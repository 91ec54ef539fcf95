"""Controlled defects and their ground-truth manifest.

A defect changes every row of a table whose key is one of its targets, the
keys of a slice of the sorted distinct keys (see ``dqforge.operators.keys``).
The generic operators below work on any table and column; the eight standard
defects of the retail tables are presets built from them.

All targets are chosen from the unmodified input before any change, so the
defects of one run never see each other's effects when choosing keys. The
manifest counts, per defect, the input rows whose key is a target: the rows
changed, or for a duplicating defect the rows appended.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dqforge.functions.frames import union_all
from dqforge.functions.literal import literal_rows
from dqforge.functions.rules import ntz_literal
from dqforge.operators import keys as K
from dqforge.sources import schemas

# Customer id that the orphan defect points orders at; callers may pass another.
ORPHAN_SENTINEL = 999_999_999
# Order date the future-date defect writes.
FUTURE_ORDER_DATE = dt.datetime(2099, 1, 1, 0, 0, 0)
# Texts written by the invalid-status and malformed-email defects.
INVALID_STATUS = "INVALID_STATUS"
MALFORMED_EMAIL = "invalid-email"


# ---------------------------------------------------------------------------
# Generic operators: (frame, hit) -> frame, keeping column order and types.
# ---------------------------------------------------------------------------


def set_null(frame: DataFrame, hit: Column, column: str) -> DataFrame:
    """Null ``column`` on hit rows."""
    data_type = frame.schema[column].dataType
    return frame.withColumn(column, F.when(hit, F.lit(None).cast(data_type)).otherwise(F.col(column)))


def set_value(frame: DataFrame, hit: Column, column: str, value) -> DataFrame:
    """Write a constant (cast to the column's own type) into ``column`` on hit rows."""
    data_type = frame.schema[column].dataType
    literal = value if isinstance(value, Column) else F.lit(value)
    return frame.withColumn(column, F.when(hit, literal.cast(data_type)).otherwise(F.col(column)))


def set_before(frame: DataFrame, hit: Column, column: str, anchor: str, days: int = 1) -> DataFrame:
    """Set ``column`` to ``anchor`` minus ``days`` whole days on hit rows, even where it was null."""
    data_type = frame.schema[column].dataType
    shifted = (F.col(anchor) - F.make_dt_interval(F.lit(days))).cast(data_type)
    return frame.withColumn(column, F.when(hit, shifted).otherwise(F.col(column)))


def append_copies(frame: DataFrame, source: DataFrame, hit: Column) -> DataFrame:
    """Append one more copy of every ``source`` row that is hit."""
    return frame.unionByName(source.where(hit).select(frame.columns))


# ---------------------------------------------------------------------------
# Defect specifications.
# ---------------------------------------------------------------------------


@dataclass(frozen=True)
class DefectSpec:
    """One defect: where it applies, which keys it takes, and what it writes.

    ``apply(frame, hit, clean)`` returns the changed table; ``clean`` is the
    unmodified input, for defects that copy rows.
    """

    defect_id: str
    defect_type: str
    table: str
    key: str
    column_label: str
    base: int
    apply: Callable[[DataFrame, Column, DataFrame], DataFrame] = field(compare=False)
    count: int = 100

    def offset(self, seed: int) -> int:
        return K.seed_offset(self.base, seed)


def standard_defects(
    orders: str = "shop_orders",
    order_items: str = "order_items",
    customers: str = "customers",
    sentinel: int = ORPHAN_SENTINEL,
) -> list[DefectSpec]:
    """The eight standard defects of the retail tables, in the order they apply."""
    return [
        DefectSpec("defect_001", "null_customer_id", orders, "order_id", "customer_id", 0,
                   lambda f, h, c: set_null(f, h, "customer_id")),
        DefectSpec("defect_002", "negative_quantity", order_items, "order_id", "quantity", 20,
                   lambda f, h, c: set_value(f, h, "quantity", -1)),
        DefectSpec("defect_003", "duplicate_order_id", orders, "order_id", "order_id", 200,
                   lambda f, h, c: append_copies(f, c, h)),
        DefectSpec("defect_004", "shipped_before_order", orders, "order_id", "shipped_date,order_date", 400,
                   lambda f, h, c: set_before(f, h, "shipped_date", "order_date", 1)),
        DefectSpec("defect_005", "invalid_status", orders, "order_id", "status", 600,
                   lambda f, h, c: set_value(f, h, "status", INVALID_STATUS)),
        DefectSpec("defect_006", "orphan_customer_id", orders, "order_id", "customer_id", 800,
                   lambda f, h, c: set_value(f, h, "customer_id", sentinel)),
        DefectSpec("defect_007", "malformed_email", customers, "customer_id", "email", 100,
                   lambda f, h, c: set_value(f, h, "email", MALFORMED_EMAIL)),
        DefectSpec("defect_008", "future_order_date", orders, "order_id", "order_date", 1000,
                   lambda f, h, c: set_value(f, h, "order_date", ntz_literal(FUTURE_ORDER_DATE))),
    ]


def spec_by_type(defect_type: str, **names) -> DefectSpec:
    return next(s for s in standard_defects(**names) if s.defect_type == defect_type)


# ---------------------------------------------------------------------------
# Choosing targets.
# ---------------------------------------------------------------------------


def select_slices(
    frame: DataFrame, key: str, requests: Sequence[tuple[int, int]], small_limit: int = K.SMALL_LIMIT
) -> list[K.KeySlice]:
    """Slices for several ``(count, offset)`` requests over one key column.

    Short requests share one pass: the smallest ``max(offset + count)``
    distinct keys are ranked once and each slice is read off that ranking.
    Every request is checked like ``keys.select_slice``.
    """
    wanted = max(offset + count for count, offset in requests)
    if wanted > small_limit:
        summary = K.range_summary(frame, key)
        total = sum(n for n, _, _ in summary)
        if total == 0:
            raise K.NoKeysError(f"no keys found in column {key}")
        out = []
        for count, offset in requests:
            if total < count:
                raise K.TooFewKeysError(f"requested {count} keys from {total} available in column {key}")
            out.append(K.slice_from_summary(frame, key, count, offset, summary))
        return out
    ranked = K.ranked_smallest(frame, key, wanted)
    position, value = F.col("position"), F.col("__key")
    aggs = [F.count(F.lit(1)).alias("available")]
    for i, (count, offset) in enumerate(requests):
        inside = position.between(offset, offset + count - 1)
        aggs += [
            F.min(F.when(inside, value)).alias(f"first_{i}"),
            F.max(F.when(inside, value)).alias(f"last_{i}"),
            F.count_if(inside).alias(f"n_{i}"),
        ]
    row = ranked.agg(*aggs).first()
    available = row["available"]
    if available == 0:
        raise K.NoKeysError(f"no keys found in column {key}")
    out = []
    for i, (count, offset) in enumerate(requests):
        if available < count:
            raise K.TooFewKeysError(f"requested {count} keys from {available} available in column {key}")
        distinct = available if available < wanted else None
        out.append(K.KeySlice(key, offset, count, row[f"n_{i}"], row[f"first_{i}"], row[f"last_{i}"], distinct))
    return out


def choose_targets(
    tables: Mapping[str, DataFrame], specs: Sequence[DefectSpec], seed: int
) -> dict[str, K.KeySlice]:
    """Targets of every defect, all chosen from the unmodified input tables."""
    groups: dict[tuple[str, str], list[DefectSpec]] = {}
    for spec in specs:
        groups.setdefault((spec.table, spec.key), []).append(spec)
    chosen: dict[str, K.KeySlice] = {}
    for (table, key), members in groups.items():
        slices = select_slices(tables[table], key, [(s.count, s.offset(seed)) for s in members])
        chosen.update({s.defect_id: sl for s, sl in zip(members, slices)})
    return chosen


# ---------------------------------------------------------------------------
# Applying a run and measuring it.
# ---------------------------------------------------------------------------


def apply_defects(
    tables: Mapping[str, DataFrame], specs: Sequence[DefectSpec], targets: Mapping[str, K.KeySlice]
) -> dict[str, DataFrame]:
    """The defective dataset: each spec applied, in order, to its table.

    Tables without a defect pass through unchanged. The inputs are not
    modified; the result is a new set of lazy plans.
    """
    result = dict(tables)
    for spec in specs:
        hit = targets[spec.defect_id].hit(spec.key)
        result[spec.table] = spec.apply(result[spec.table], hit, tables[spec.table])
    return result


def affected_counts(
    tables: Mapping[str, DataFrame], specs: Sequence[DefectSpec], targets: Mapping[str, K.KeySlice]
) -> DataFrame:
    """``(defect_id, affected_row_count)``: input rows whose key is a target of each defect.

    One aggregate per table and key covers all of its defects. The rows are
    first narrowed to the envelope of those defects' key intervals, a range
    that reaches the Parquet scan, so row groups outside every interval are
    skipped; a table whose slices are all empty is not read at all.
    """
    groups: dict[tuple[str, str], list[DefectSpec]] = {}
    for spec in specs:
        groups.setdefault((spec.table, spec.key), []).append(spec)
    parts = []
    for (table, key), members in groups.items():
        chosen = [targets[s.defect_id] for s in members if not targets[s.defect_id].empty]
        frame = tables[table]
        if chosen:
            low = min(c.first_key for c in chosen)
            high = max(c.last_key for c in chosen)
            frame = frame.where(F.col(key).between(F.lit(low), F.lit(high)))
        else:
            frame = frame.limit(0)
        counted = frame.agg(*[F.count_if(targets[s.defect_id].hit(s.key)).alias(s.defect_id) for s in members])
        entries = F.array(*[F.struct(F.lit(s.defect_id).alias("defect_id"), F.col(s.defect_id).alias("affected_row_count")) for s in members])
        parts.append(counted.select(F.inline(entries)))
    result = union_all(parts)
    return result


def manifest(
    tables: Mapping[str, DataFrame],
    specs: Sequence[DefectSpec],
    targets: Mapping[str, K.KeySlice],
    run_id: str,
    run_time: dt.datetime,
) -> DataFrame:
    """The run's manifest: one row per defect with its measured affected rows."""
    spark = next(iter(tables.values())).sparkSession
    described = literal_rows(
        spark,
        [(s.defect_id, s.table, s.column_label, s.defect_type, s.count) for s in specs],
        T.StructType(
            [T.StructField(n, T.StringType()) for n in ("defect_id", "table_name", "column_name", "defect_type")]
            + [T.StructField("requested_key_count", T.LongType())]
        ),
    )
    counts = affected_counts(tables, specs, targets)
    return described.join(counts, "defect_id", "left").select(
        "defect_id",
        "table_name",
        "column_name",
        "defect_type",
        F.coalesce(F.col("affected_row_count"), F.lit(0)).cast("bigint").alias("affected_row_count"),
        "requested_key_count",
        F.lit(run_id).alias("injection_run_id"),
        ntz_literal(run_time).alias("injected_at"),
    )


def utc_now() -> dt.datetime:
    """The current UTC time without a zone, taken once per run."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


@dataclass
class InjectionRun:
    """Result of one injection run: defective tables, chosen targets and the manifest."""

    tables: dict[str, DataFrame]
    targets: dict[str, K.KeySlice]
    manifest: DataFrame
    specs: list[DefectSpec]


def inject_defects(
    tables: Mapping[str, DataFrame],
    run_id: str = "run_001",
    seed: int = 42,
    specs: Sequence[DefectSpec] | None = None,
    run_time: dt.datetime | None = None,
) -> InjectionRun:
    """Choose all targets from the clean input, then build the defective copies and manifest."""
    specs = list(specs) if specs is not None else standard_defects()
    targets = choose_targets(tables, specs, seed)
    defective = apply_defects(tables, specs, targets)
    run_time = run_time or utc_now()
    return InjectionRun(defective, targets, manifest(tables, specs, targets, run_id, run_time), specs)

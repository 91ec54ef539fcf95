"""Column profiles: shape, nulls, distinct values, bounds and most frequent values.

Two plans do all the work, whatever the number of columns:

- a *summary*: one global aggregate over the table with the row count and,
  per column, its non-null count and (for numbers, times and dates) its typed
  min and max. One scan, no shuffle beyond the tiny final merge.
- a *frequency table*: every column's values unpivoted into one long form and
  counted per ``(column, value)``. Values keep their own type while they are
  grouped (one slot per distinct column type), so numbers compare as numbers,
  every NaN is one value and -0.0 joins 0.0; they are turned into text only
  after grouping. Partial aggregation before the shuffle collapses hot
  values. Distinct counts and the top values both read this one table. For the
  top values, every task first picks its own few most frequent values of each
  column, and only these are sorted and ranked.

A full profile derives nulls and bounds from the frequency table too, so it
scans the table once.
"""

from __future__ import annotations

import datetime as dt
import math
import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dqforge.functions.literal import literal_rows
from dqforge.functions.frames import union_all
from dqforge.functions.render import groupable, has_bounds, render
from dqforge.functions.rules import ntz_literal
from dqforge.sources import schemas

# Executors need numpy and pyarrow, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NULL_LABEL = "<NULL>"
TOP_K = 10

_IDX = "__col"
_COUNT = "__n"
_TEXT = "__text"


def _columns(frame: DataFrame, columns: Sequence[str] | None) -> list[T.StructField]:
    fields = list(frame.schema.fields)
    if columns is None:
        return fields
    by_name = {f.name: f for f in fields}
    return [by_name[c] for c in columns]


def _ref(name: str) -> Column:
    return F.col(f"`{name.replace('`', '``')}`")


def column_metadata(frame: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``(__col, column_name, data_type)`` for the profiled columns, in table order."""
    fields = _columns(frame, columns)
    rows = [(i, f.name, f.dataType.simpleString()) for i, f in enumerate(fields)]
    schema = T.StructType(
        [T.StructField(_IDX, T.IntegerType()), T.StructField("column_name", T.StringType()), T.StructField("data_type", T.StringType())]
    )
    return literal_rows(frame.sparkSession, rows, schema)


def _percentage(nulls: Column, total: Column) -> Column:
    return F.coalesce(F.try_divide(nulls.cast("double"), total.cast("double")) * F.lit(100.0), F.lit(0.0))


# ---------------------------------------------------------------------------
# Summary: one global aggregate.
# ---------------------------------------------------------------------------


def summary(frame: DataFrame, columns: Sequence[str] | None = None, bounds: bool = True) -> DataFrame:
    """Per column: ``column_name, data_type, total_rows, null_count, null_percentage, min_value, max_value``.

    One aggregate over the table; an empty table still gives a row per column.
    """
    fields = _columns(frame, columns)
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, f in enumerate(fields):
        c = _ref(f.name)
        aggs.append(F.count(c).alias(f"__nn{i}"))
        if bounds and has_bounds(f.dataType):
            # -0.0 and 0.0 are equal; normalising makes the reported text independent of row order.
            value, _ = groupable(c, f.dataType)
            aggs += [F.min(value).alias(f"__min{i}"), F.max(value).alias(f"__max{i}")]
    wide = frame.agg(*aggs)
    entries = []
    for i, f in enumerate(fields):
        bounded = bounds and has_bounds(f.dataType)
        entries.append(
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col("__rows").alias("total_rows"),
                (F.col("__rows") - F.col(f"__nn{i}")).alias("null_count"),
                (render(F.col(f"__min{i}"), f.dataType) if bounded else F.lit(None).cast("string")).alias("min_value"),
                (render(F.col(f"__max{i}"), f.dataType) if bounded else F.lit(None).cast("string")).alias("max_value"),
            )
        )
    out = wide.select(F.inline(F.array(*entries)))
    return out.select(
        "column_name",
        "data_type",
        "total_rows",
        "null_count",
        _percentage(F.col("null_count"), F.col("total_rows")).alias("null_percentage"),
        "min_value",
        "max_value",
    )


# ---------------------------------------------------------------------------
# Frequency table: typed long form, counted per (column, value).
# ---------------------------------------------------------------------------


def _slots(fields: Sequence[T.StructField]) -> tuple[list[T.DataType], list[int]]:
    """Distinct grouping types and, per column, the index of its slot."""
    slot_types: list[T.DataType] = []
    slot_of: list[int] = []
    for f in fields:
        _, kind = groupable(F.lit(None), f.dataType)
        if kind not in slot_types:
            slot_types.append(kind)
        slot_of.append(slot_types.index(kind))
    return slot_types, slot_of


def _long_form(
    frame: DataFrame,
    fields: Sequence[T.StructField],
    offset: int,
    slot_types: Sequence[T.DataType],
    slot_of: Sequence[int],
    by: str | None = None,
) -> DataFrame:
    """``([by,] __col, __s0 .. __sK)``: one row per value of each of ``fields``, numbered from ``offset``."""
    structs = []
    for i, f in enumerate(fields):
        value, _ = groupable(_ref(f.name), f.dataType)
        members = [F.lit(offset + i).alias(_IDX)]
        for j, kind in enumerate(slot_types):
            members.append((value if j == slot_of[offset + i] else F.lit(None).cast(kind)).alias(f"__s{j}"))
        structs.append(F.struct(*members))
    keep = [F.col(by)] if by else []
    return frame.select(*keep, F.explode(F.array(*structs)).alias("__v")).select(*([by] if by else []), "__v.*")


def _count_values(long_form: DataFrame, slot_count: int, by: str | None = None) -> DataFrame:
    slots = [f"__s{j}" for j in range(slot_count)]
    return long_form.groupBy(*([by] if by else []), _IDX, *slots).agg(F.count(F.lit(1)).alias(_COUNT))


def value_counts(frame: DataFrame, columns: Sequence[str] | None = None, by: str | None = None) -> DataFrame:
    """``([by,] __col, __s0 .. __sK, __n)``: how often each value occurs in each column.

    ``__sJ`` holds the value when column ``__col`` groups as slot type J and
    is null otherwise; the group whose slots are all null is the column's
    null count. With ``by``, counts are kept apart per value of that column
    (for instance, two versions of a table counted in one shuffle).
    """
    fields = [f for f in _columns(frame, columns) if f.name != by]
    slot_types, slot_of = _slots(fields)
    return _count_values(_long_form(frame, fields, 0, slot_types, slot_of, by), len(slot_types), by)


def compared_counts(clean: DataFrame, defective: DataFrame) -> DataFrame:
    """Per ``__col``: rows, nulls and distinct values of two versions of a table.

    A value is one group with a counter for each version, so one that both
    versions hold crosses the frequency shuffle once.
    """
    fields = _columns(clean, None)
    slot_types, slot_of = _slots(fields)
    side = "__side"
    both = clean.withColumn(side, F.lit(0)).unionByName(defective.select(clean.columns).withColumn(side, F.lit(1)))
    slots = [f"__s{j}" for j in range(len(slot_types))]
    values = _long_form(both, fields, 0, slot_types, slot_of, side).groupBy(_IDX, *slots).agg(
        F.count_if(F.col(side) == 0).alias("clean"), F.count_if(F.col(side) == 1).alias("defective")
    )
    is_null = _is_null_group(fields)
    measures = []
    for version in ("clean", "defective"):
        n = F.col(version)
        measures += [
            F.sum(n).alias(f"rows_{version}"),
            F.sum(F.when(is_null, n).otherwise(0)).alias(f"nulls_{version}"),
            F.count_if(~is_null & (n > 0)).alias(f"distinct_{version}"),
        ]
    return values.groupBy(_IDX).agg(*measures)


def _value_text(fields: Sequence[T.StructField]) -> Column:
    """Rendered text of a frequency row's value (null for the null group)."""
    slot_types, slot_of = _slots(fields)
    branches = None
    for i, f in enumerate(fields):
        text = render(F.col(f"__s{slot_of[i]}"), slot_types[slot_of[i]] if isinstance(f.dataType, T.MapType) else f.dataType)
        branches = F.when(F.col(_IDX) == i, text) if branches is None else branches.when(F.col(_IDX) == i, text)
    return branches


def _is_null_group(fields: Sequence[T.StructField]) -> Column:
    slot_types, _ = _slots(fields)
    test = F.col("__s0").isNull()
    for j in range(1, len(slot_types)):
        test = test & F.col(f"__s{j}").isNull()
    return test


def frequency_stats(
    frame: DataFrame, counts: DataFrame, columns: Sequence[str] | None = None, bounds: bool = True, by: str | None = None
) -> DataFrame:
    """Per ``[by,] __col``: total rows, nulls, distinct values and typed bounds, from the frequency table."""
    return _field_stats([f for f in _columns(frame, columns) if f.name != by], counts, bounds, by)


def _field_stats(fields: Sequence[T.StructField], counts: DataFrame, bounds: bool = True, by: str | None = None, single: bool = False) -> DataFrame:
    slot_types, slot_of = _slots(fields)
    is_null = _is_null_group(fields)
    aggs = [
        F.sum(_COUNT).alias("total_rows"),
        F.sum(F.when(is_null, F.col(_COUNT)).otherwise(F.lit(0))).alias("null_count"),
        F.count_if(~is_null).alias("distinct_count"),
    ]
    if single:
        aggs.append(F.count_if(~is_null & (F.col(_COUNT) == 1)).alias("single_count"))
    bounded_slots = sorted({slot_of[i] for i, f in enumerate(fields) if has_bounds(f.dataType)}) if bounds else []
    for j in bounded_slots:
        aggs += [F.min(f"__s{j}").alias(f"__min{j}"), F.max(f"__s{j}").alias(f"__max{j}")]
    stats = counts.groupBy(*([by] if by else []), _IDX).agg(*aggs)
    min_text = max_text = None
    for i, f in enumerate(fields):
        if not (bounds and has_bounds(f.dataType)):
            continue
        j = slot_of[i]
        lo, hi = render(F.col(f"__min{j}"), f.dataType), render(F.col(f"__max{j}"), f.dataType)
        min_text = F.when(F.col(_IDX) == i, lo) if min_text is None else min_text.when(F.col(_IDX) == i, lo)
        max_text = F.when(F.col(_IDX) == i, hi) if max_text is None else max_text.when(F.col(_IDX) == i, hi)
    none = F.lit(None).cast("string")
    return stats.select(
        *([by] if by else []),
        _IDX,
        "total_rows",
        "null_count",
        "distinct_count",
        *(["single_count"] if single else []),
        (min_text if min_text is not None else none).alias("min_value"),
        (max_text if max_text is not None else none).alias("max_value"),
    )


def top_values(frame: DataFrame, counts: DataFrame, columns: Sequence[str] | None = None, k: int = TOP_K) -> DataFrame:
    """Per ``__col``: ``value_distribution``, its ``k`` most frequent values.

    Order: count descending, then rendered text ascending by code point with
    the null group first; null is labelled ``<NULL>`` only after ranking, so a
    stored ``"<NULL>"`` string stays a separate entry.
    """
    return _field_top_values(_columns(frame, columns), counts, k)


def _most_frequent(k: int):
    """Per task, the ``k`` most frequent values of each column, from Arrow batches; equal counts by text, null first."""

    def run(batches):
        kept = None
        for batch in batches:
            values = pa.Table.from_batches([batch] if kept is None else [kept, batch])
            order = pc.sort_indices(values, [(_IDX, "ascending"), (_COUNT, "descending"), (_TEXT, "ascending")], null_placement="at_start").to_numpy()
            column = values[_IDX].to_numpy()[order]
            place = np.arange(len(column)) - np.searchsorted(column, column)
            kept = pa.RecordBatch.from_arrays([c.combine_chunks() for c in values.take(order[place < k]).columns], schema=batch.schema)
        if kept is not None:
            yield kept

    return run


def _field_top_values(fields: Sequence[T.StructField], counts: DataFrame, k: int = TOP_K) -> DataFrame:
    texted = counts.select(_IDX, _COUNT, _value_text(fields).alias(_TEXT))
    # Sorting all distinct values would take three quarters as much memory as counting them, on top of it.
    texted = texted.mapInArrow(_most_frequent(k), texted.schema)
    rank = F.row_number().over(Window.partitionBy(_IDX).orderBy(F.col(_COUNT).desc(), F.col(_TEXT).asc_nulls_first()))
    ranked = texted.withColumn("__rank", rank).where(F.col("__rank") <= k)
    entry = F.struct(
        F.col("__rank"),
        F.struct(F.coalesce(F.col(_TEXT), F.lit(NULL_LABEL)).alias("value"), F.col(_COUNT).alias("count")).alias("vc"),
    )
    grouped = ranked.groupBy(_IDX).agg(F.sort_array(F.collect_list(entry)).alias("__entries"))
    return grouped.select(_IDX, F.transform("__entries", lambda e: e["vc"]).alias("value_distribution"))


def distinct_counts(frame: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``(column_name, distinct_count)``: exact distinct non-null values per column."""
    fields = _columns(frame, columns)
    counts = value_counts(frame, columns)
    stats = counts.where(~_is_null_group(fields)).groupBy(_IDX).agg(F.count(F.lit(1)).alias("distinct_count"))
    meta = column_metadata(frame, columns)
    return meta.join(stats, _IDX, "left").select(
        _IDX, "column_name", F.coalesce(F.col("distinct_count"), F.lit(0)).cast("bigint").alias("distinct_count")
    ).orderBy(_IDX).drop(_IDX)


def value_distribution(frame: DataFrame, columns: Sequence[str] | None = None, k: int = TOP_K) -> DataFrame:
    """``(column_name, value_distribution)`` per column; empty list for an empty table."""
    counts = value_counts(frame, columns)
    top = top_values(frame, counts, columns, k)
    meta = column_metadata(frame, columns)
    empty = F.array().cast(T.ArrayType(schemas.VALUE_COUNT))
    return meta.join(top, _IDX, "left").select(
        _IDX, "column_name", F.coalesce(F.col("value_distribution"), empty).alias("value_distribution")
    ).orderBy(_IDX).drop(_IDX)


def profile_table(
    frame: DataFrame,
    table_name: str,
    profiled_at: dt.datetime,
    columns: Sequence[str] | None = None,
    k: int = TOP_K,
    batch_columns: int | None = None,
) -> DataFrame:
    """The full profile of one table, one row per column, in the ``schemas.PROFILE`` layout.

    Scans the table once: everything comes from the frequency table. An empty
    table gives zero counts, 0.0 percent, null bounds and an empty list.
    With ``batch_columns``, a wide table is profiled in groups of that many
    columns: each group is its own, smaller frequency shuffle (one more scan
    per group), and the rows are the same as in one pass.
    """
    names = [f.name for f in _columns(frame, columns)]
    if batch_columns and len(names) > batch_columns:
        groups = [names[i : i + batch_columns] for i in range(0, len(names), batch_columns)]
        parts = [_profile_columns([(table_name, frame, group)], profiled_at, k) for group in groups]
        result = union_all(parts)
        return result
    return _profile_columns([(table_name, frame, names)], profiled_at, k)


def profile_tables(
    frames: dict[str, DataFrame], profiled_at: dt.datetime, k: int = TOP_K, batch_columns: int | None = None
) -> DataFrame:
    """Profiles of several tables in one result; a table's rows do not depend on the others.

    The tables' long forms are unioned, with columns numbered across all
    tables, and counted in one frequency shuffle; every column's figures
    still come only from its own table's rows.
    """
    if batch_columns:
        parts = [profile_table(frame, name, profiled_at, k=k, batch_columns=batch_columns) for name, frame in frames.items()]
        result = union_all(parts)
        return result
    return _profile_columns([(name, frame, frame.columns) for name, frame in frames.items()], profiled_at, k)


def _shared_counts(tables: Sequence[tuple[str, DataFrame, Sequence[str]]]):
    """Fields, per-column metadata and one frequency table for columns of several tables.

    Columns are numbered across all tables; the tables' long forms are
    unioned and counted in a single shuffle.
    """
    owners, fields, starts = [], [], []
    for name, frame, columns in tables:
        starts.append(len(fields))
        chosen = _columns(frame, columns)
        fields.extend(chosen)
        owners.extend([name] * len(chosen))
    slot_types, slot_of = _slots(fields)
    long_forms = [
        _long_form(frame, _columns(frame, columns), start, slot_types, slot_of)
        for (name, frame, columns), start in zip(tables, starts)
    ]
    long_form = union_all(long_forms)
    counts = _count_values(long_form, len(slot_types))
    meta = literal_rows(
        tables[0][1].sparkSession,
        [(i, owners[i], f.name, f.dataType.simpleString()) for i, f in enumerate(fields)],
        T.StructType(
            [
                T.StructField(_IDX, T.IntegerType()),
                T.StructField("table_name", T.StringType()),
                T.StructField("column_name", T.StringType()),
                T.StructField("data_type", T.StringType()),
            ]
        ),
    )
    return fields, meta, counts


def _profile_columns(
    tables: Sequence[tuple[str, DataFrame, Sequence[str]]], profiled_at: dt.datetime, k: int
) -> DataFrame:
    """Profile rows for the given columns of one or more tables, from one frequency shuffle."""
    fields, meta, counts = _shared_counts(tables)
    stats = _field_stats(fields, counts)
    top = _field_top_values(fields, counts, k)
    empty = F.array().cast(T.ArrayType(schemas.VALUE_COUNT))
    joined = meta.join(stats, _IDX, "left").join(top, _IDX, "left")
    # A non-empty table has frequency rows for every column; an empty one has none.
    return joined.select(
        "table_name",
        "column_name",
        "data_type",
        F.coalesce(F.col("total_rows"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.coalesce(F.col("null_count"), F.lit(0)).cast("bigint").alias("null_count"),
        _percentage(F.coalesce(F.col("null_count"), F.lit(0)), F.coalesce(F.col("total_rows"), F.lit(0))).alias("null_percentage"),
        F.coalesce(F.col("distinct_count"), F.lit(0)).cast("bigint").alias("distinct_count"),
        "min_value",
        "max_value",
        F.coalesce(F.col("value_distribution"), empty).alias("value_distribution"),
        ntz_literal(profiled_at).alias("profiled_at"),
    )


def column_evidence(frames: dict[str, DataFrame], k: int) -> DataFrame:
    """What rules are proposed from, per column of several tables: one frequency shuffle.

    ``(table_name, column_name, total_rows, null_count, distinct_count,
    single_count, value_distribution)``; ``single_count`` is the number of
    values that occur once, and the distribution lists the ``k`` most frequent.
    """
    fields, meta, counts = _shared_counts([(name, frame, frame.columns) for name, frame in frames.items()])
    joined = meta.join(_field_stats(fields, counts, bounds=False, single=True), _IDX, "left").join(_field_top_values(fields, counts, k), _IDX, "left")
    numbers = ["total_rows", "null_count", "distinct_count", "single_count"]
    empty = F.array().cast(T.ArrayType(schemas.VALUE_COUNT))
    return joined.select(
        "table_name", "column_name", *[F.coalesce(n, F.lit(0)).cast("bigint").alias(n) for n in numbers],
        F.coalesce("value_distribution", empty).alias("value_distribution"),
    )


def distinct_counts_of(frames: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, column_name, distinct_count)`` for every column of several tables, one shuffle."""
    fields, meta, counts = _shared_counts([(name, frame, frame.columns) for name, frame in frames.items()])
    stats = counts.where(~_is_null_group(fields)).groupBy(_IDX).agg(F.count(F.lit(1)).alias("distinct_count"))
    return meta.join(stats, _IDX, "left").select(
        "table_name", "column_name", F.coalesce(F.col("distinct_count"), F.lit(0)).cast("bigint").alias("distinct_count")
    )


def value_distributions_of(frames: dict[str, DataFrame], k: int = TOP_K) -> DataFrame:
    """``(table_name, column_name, value_distribution)`` for every column of several tables, one shuffle."""
    fields, meta, counts = _shared_counts([(name, frame, frame.columns) for name, frame in frames.items()])
    top = _field_top_values(fields, counts, k)
    empty = F.array().cast(T.ArrayType(schemas.VALUE_COUNT))
    return meta.join(top, _IDX, "left").select(
        "table_name", "column_name", F.coalesce(F.col("value_distribution"), empty).alias("value_distribution")
    )


# ---------------------------------------------------------------------------
# Approximate profiles for very large tables: one pass, bounded memory.
# ---------------------------------------------------------------------------

# Size of the distinct-count sketch: 2**14 buckets, about 0.8% standard error
# and a few kilobytes per column, held as one object per aggregation buffer.
HLL_LG_K = 14


def _sketch_input(column: Column, data_type: T.DataType) -> Column:
    """A form of the value the HLL sketch accepts (integer, string or binary) that keeps distinct values distinct."""
    if isinstance(data_type, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return column.cast("bigint")
    if isinstance(data_type, (T.StringType, T.BinaryType)):
        return column
    value, kind = groupable(column, data_type)
    return render(value, kind)


def approx_distinct(frame: DataFrame, columns: Sequence[str] | None = None, lg_k: int = HLL_LG_K) -> DataFrame:
    """``(column_name, total_rows, approx_distinct_count)`` from HyperLogLog sketches.

    One aggregate, no shuffle of values, a fixed-size sketch per column. NaN
    and -0.0 are normalised first so they count as an exact count sees them.
    """
    fields = _columns(frame, columns)
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, f in enumerate(fields):
        sketch = F.hll_sketch_agg(_sketch_input(_ref(f.name), f.dataType), lg_k)
        aggs.append(F.hll_sketch_estimate(sketch).alias(f"__d{i}"))
    wide = frame.agg(*aggs)
    entries = [
        F.struct(F.lit(f.name).alias("column_name"), F.col("__rows").alias("total_rows"), F.col(f"__d{i}").alias("approx_distinct_count"))
        for i, f in enumerate(fields)
    ]
    return wide.select(F.inline(F.array(*entries)))


# Heavy hitters: values above this share of the rows are reported.
REPORT_SHARE = 0.0075
# Items that Spark's sketch can track.
MOST_TRACKED = 1_000_000


def heavy_hitters(
    frame: DataFrame,
    columns: Sequence[str] | None = None,
    share: float = REPORT_SHARE,
) -> DataFrame:
    """``(column_name, value, approx_count)``: values holding more than ``share`` of the rows.

    Uses Spark's frequent-items sketch (``approx_top_k``) per column inside
    one aggregate, so memory per task is bounded whatever the data. At most
    ``1 / share`` values can be reported; the sketch returns half as many again
    and tracks enough items that its count error, about 3.5 rows in as many as
    it tracks, stays far below the share.
    """
    candidates = math.ceil(1.5 / share)
    tracked = max(10_000, 50 * candidates)
    if tracked > MOST_TRACKED:
        raise ValueError(f"share {share} is too small for a sketch; count the values exactly")
    fields = _columns(frame, columns)
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, f in enumerate(fields):
        value, _ = groupable(_ref(f.name), f.dataType)
        if isinstance(f.dataType, (T.ArrayType, T.StructType, T.BinaryType)):
            value = F.to_json(value) if not isinstance(f.dataType, T.BinaryType) else F.hex(value)
        aggs.append(_approx_top_k(value, candidates, tracked).alias(f"__top{i}"))
    wide = frame.agg(*aggs)
    found = []
    for i, f in enumerate(fields):
        kind = f.dataType if not isinstance(f.dataType, (T.ArrayType, T.StructType, T.BinaryType, T.MapType)) else T.StringType()
        found.append(F.transform(f"__top{i}", _hitter(f.name, kind)))
    # All columns leave the one aggregate together, so the table is read once.
    return wide.select("__rows", F.inline(F.flatten(F.array(*found)))).where(F.col("approx_count") > F.col("__rows") * F.lit(share)).drop("__rows")


def _hitter(name: str, kind: T.DataType):
    """Renders one entry of a column's sketch."""
    return lambda entry: F.struct(
        F.lit(name).alias("column_name"),
        F.coalesce(render(entry["item"], kind), F.lit(NULL_LABEL)).alias("value"),
        entry["count"].alias("approx_count"),
    )


def _approx_top_k(value: Column, k: int, tracked: int) -> Column:
    return F.call_function("approx_top_k", value, F.lit(k), F.lit(tracked))


__all__ = [
    "NULL_LABEL",
    "TOP_K",
    "approx_distinct",
    "column_metadata",
    "distinct_counts",
    "frequency_stats",
    "heavy_hitters",
    "profile_table",
    "profile_tables",
    "summary",
    "top_values",
    "value_counts",
    "value_distribution",
]

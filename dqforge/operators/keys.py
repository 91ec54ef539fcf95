"""Choosing defect targets: slices of the sorted distinct keys of a column.

A slice is the keys at 0-based positions ``offset .. offset + count - 1`` of
the distinct non-null values of a key column, in ascending order.

Within the table the keys were chosen from, such a slice is exactly the set
of that column's keys in the closed interval ``[first_key, last_key]``: any
key of the column between the two bounds has a position between theirs. A
slice is therefore kept as its two bounds, and "this row's key is a target"
becomes a range predicate. Applying a defect needs no join and no broadcast,
and the predicate reaches the Parquet scan. The target set itself is never
gathered anywhere, however large it is.

Finding the bounds takes one of two routes:

- short slices (``offset + count`` up to ``small_limit``): every partition
  keeps its own smallest distinct keys (Arrow batches, bounded memory), and
  only those few candidates are merged and sorted;
- long slices: the distinct keys are range-partitioned, each range reports
  its distinct count and bounds, and the key at a given rank is then looked
  up inside the one range that holds it. No step holds more than one range.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The Arrow functions below run in Python workers; shipping them by value
# means executors need only pyarrow, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Slices reaching past this many keys take the range-partitioned route.
SMALL_LIMIT = 100_000
# Upper bound on the number of key ranges of the long route; larger inputs
# give wider ranges, and a rank inside a wide range is found by recursing.
MAX_RANGES = 20_000

_KEY = "__key"


class NoKeysError(ValueError):
    """The key column holds no non-null value."""


class TooFewKeysError(ValueError):
    """The key column holds fewer distinct values than a defect asks for."""


def seed_offset(base: int, seed: int) -> int:
    """Start position of a defect's slice: its base plus the seed's remainder 0..9.

    Python's ``%`` already gives a non-negative remainder, so seeds 2, 42 and
    -8 choose the same slice.
    """
    return base + seed % 10


@dataclass(frozen=True)
class KeySlice:
    """The bounds of a slice of sorted distinct keys and how many keys it holds."""

    key: str
    offset: int
    count: int
    key_count: int
    first_key: Any = None
    last_key: Any = None
    distinct_keys: int | None = None

    @property
    def empty(self) -> bool:
        return self.key_count == 0

    def hit(self, column: str | None = None) -> Column:
        """True on rows whose key is in the slice; never true for a null key.

        Exact on the table the slice was chosen from (see the module notes).
        A null key gives null, which filters, ``CASE WHEN`` and ``count_if``
        all treat as not hit; keeping the bare range lets Parquet skip row
        groups outside it.
        """
        if self.empty:
            return F.lit(False)
        key = F.col(column or self.key)
        return key.between(F.lit(self.first_key), F.lit(self.last_key))


def _key_frame(frame: DataFrame, key: str) -> DataFrame:
    return frame.select(F.col(key).alias(_KEY)).where(F.col(_KEY).isNotNull())


def _smallest_per_partition(limit: int):
    """Per partition, the ``limit`` smallest distinct values, from Arrow batches."""

    def run(batches):
        kept = None
        for batch in batches:
            values = pc.drop_null(batch.column(0))
            if kept is not None and len(kept) == limit:
                # Only values below the largest kept one can still enter.
                values = values.filter(pc.less(values, pc.max(kept)))
            if len(values) == 0:
                continue
            values = pc.unique(values)
            if kept is not None:
                values = pc.unique(pa.concat_arrays([kept, values]))
            if len(values) > limit:
                values = values.take(pc.bottom_k_unstable(values, limit))
            kept = values
        if kept is not None and len(kept):
            yield pa.RecordBatch.from_arrays([kept], [_KEY])

    return run


def _unique_of(parts: list) -> pa.Array:
    return pc.unique(pa.concat_arrays(parts)) if len(parts) > 1 else parts[0]


def _unique_per_partition(batches):
    """Per partition, its distinct values (drops repeats before a shuffle).

    Each batch is reduced on its own; the partition's reduced batches are
    merged once at the end, so the work stays linear in the partition size.
    """
    parts = []
    for batch in batches:
        values = pc.unique(pc.drop_null(batch.column(0)))
        if len(values):
            parts.append(values)
    if parts:
        yield pa.RecordBatch.from_arrays([_unique_of(parts)], [_KEY])


def _range_stats(batches):
    """Distinct count and bounds of one range partition."""
    parts = []
    for batch in batches:
        values = pc.unique(pc.drop_null(batch.column(0)))
        if len(values):
            parts.append(values)
    if parts:
        kept = _unique_of(parts)
        bounds = pc.min_max(kept)
        yield pa.RecordBatch.from_pydict(
            {"n": [len(kept)], "lo": [bounds["min"].as_py()], "hi": [bounds["max"].as_py()]},
            schema=pa.schema([("n", pa.int64()), ("lo", kept.type), ("hi", kept.type)]),
        )


def smallest_distinct(frame: DataFrame, key: str, limit: int) -> DataFrame:
    """The ``limit`` smallest distinct non-null keys, as a one-column frame ``__key``.

    Each partition first reduces itself to its own ``limit`` smallest distinct
    keys, so at most ``partitions x limit`` keys reach the final sort, however
    often a key repeats.
    """
    keys = _key_frame(frame, key)
    key_type = keys.schema[_KEY].dataType
    reduced = keys.mapInArrow(_smallest_per_partition(limit), T.StructType([T.StructField(_KEY, key_type)]))
    return reduced.distinct().orderBy(_KEY).limit(limit)


def ranked_smallest(frame: DataFrame, key: str, limit: int) -> DataFrame:
    """The ``limit`` smallest distinct keys with their 0-based rank: ``(__key, position)``."""
    smallest = smallest_distinct(frame, key, limit)
    # The window sees at most `limit` rows, a bound fixed by the caller.
    return smallest.withColumn("position", (F.row_number().over(Window.orderBy(_KEY)) - 1).cast("int"))


def _short_slice(frame: DataFrame, key: str, count: int, offset: int) -> KeySlice:
    wanted = offset + count
    ranked = ranked_smallest(frame, key, wanted)
    row = ranked.agg(
        F.count(F.lit(1)).alias("available"),
        F.min(F.when(F.col("position") >= offset, F.col(_KEY))).alias("first_key"),
        F.max(F.when(F.col("position") >= offset, F.col(_KEY))).alias("last_key"),
        F.count_if(F.col("position") >= offset).alias("key_count"),
    ).first()
    available = row["available"]
    if available == 0:
        raise NoKeysError(f"no keys found in column {key}")
    if available < count:
        raise TooFewKeysError(f"requested {count} keys from {available} available in column {key}")
    distinct = available if available < wanted else None
    return KeySlice(key, offset, count, row["key_count"], row["first_key"], row["last_key"], distinct)


def range_summary(frame: DataFrame, key: str, ranges: int | None = None) -> list[tuple[int, Any, Any]]:
    """Distinct count and bounds of each key range, ordered by range.

    Repeats inside an input partition are dropped before the shuffle, then
    the keys are range-partitioned so each key lands in exactly one range.
    The result has one small row per range.
    """
    keys = _key_frame(frame, key)
    key_type = keys.schema[_KEY].dataType
    schema = T.StructType([T.StructField(_KEY, key_type)])
    local = keys.mapInArrow(_unique_per_partition, schema)
    if ranges is None:
        # Enough ranges that each holds at most about half the short-route limit,
        # so a rank is then found inside one range in a single pass. The row
        # count of an unfiltered Parquet scan comes from file footers.
        ranges = min(MAX_RANGES, max(64, -(-frame.count() // (SMALL_LIMIT // 2))))
    stats_schema = T.StructType(
        [T.StructField("n", T.LongType()), T.StructField("lo", key_type), T.StructField("hi", key_type)]
    )
    stats = local.repartitionByRange(ranges, _KEY).mapInArrow(_range_stats, stats_schema).collect()
    return sorted(((r["n"], r["lo"], r["hi"]) for r in stats), key=lambda s: s[1])


def key_at_rank(frame: DataFrame, key: str, rank: int, summary: list[tuple[int, Any, Any]]) -> Any:
    """The distinct key at 0-based ``rank``, or None past the last key."""
    seen = 0
    for n, lo, hi in summary:
        if rank < seen + n:
            local = rank - seen
            inside = frame.where(F.col(key).between(F.lit(lo), F.lit(hi)))
            if local + 1 <= SMALL_LIMIT:
                row = smallest_distinct(inside, key, local + 1).orderBy(F.col(_KEY).desc()).first()
                return row[_KEY]
            # The range's distinct count is known, so its sub-ranges are sized without counting rows again.
            sub_ranges = min(MAX_RANGES, max(64, -(-n // (SMALL_LIMIT // 2))))
            return key_at_rank(inside, key, local, range_summary(inside, key, sub_ranges))
        seen += n
    return None


def _long_slice(frame: DataFrame, key: str, count: int, offset: int) -> KeySlice:
    summary = range_summary(frame, key)
    total = sum(n for n, _, _ in summary)
    if total == 0:
        raise NoKeysError(f"no keys found in column {key}")
    if total < count:
        raise TooFewKeysError(f"requested {count} keys from {total} available in column {key}")
    return slice_from_summary(frame, key, count, offset, summary)


def slice_from_summary(
    frame: DataFrame, key: str, count: int, offset: int, summary: list[tuple[int, Any, Any]]
) -> KeySlice:
    """A slice located with a precomputed range summary (no further checks)."""
    total = sum(n for n, _, _ in summary)
    key_count = max(0, min(offset + count, total) - offset)
    if key_count == 0:
        return KeySlice(key, offset, count, 0, None, None, total)
    first = key_at_rank(frame, key, offset, summary)
    last = key_at_rank(frame, key, offset + key_count - 1, summary)
    return KeySlice(key, offset, count, key_count, first, last, total)


def select_slice(frame: DataFrame, key: str, count: int, offset: int = 0, small_limit: int = SMALL_LIMIT) -> KeySlice:
    """Bounds of the slice ``[offset, offset + count)`` of the sorted distinct keys.

    Raises ``NoKeysError`` when the column has no non-null key and
    ``TooFewKeysError`` when it has fewer than ``count`` distinct keys. A
    slice that starts past the last key is empty; one that runs past it is
    short.
    """
    if count <= 0 or offset < 0:
        raise ValueError("count must be positive and offset non-negative")
    if offset + count <= small_limit:
        return _short_slice(frame, key, count, offset)
    return _long_slice(frame, key, count, offset)


def slice_keys(frame: DataFrame, key: str, chosen: KeySlice, small_limit: int = SMALL_LIMIT) -> DataFrame:
    """The keys of a slice with their position inside it: ``(key, position)``.

    A short slice is numbered by one ordered window over its own keys. A long
    one is range-partitioned and each range numbers its sorted keys locally;
    the ranges' counts (one small row each) give every range its starting
    position. The numbered keys are checkpointed first, so both steps see the
    same partitioning even if executors are lost in between.
    """
    if chosen.empty:
        return frame.select(F.col(key), F.lit(0).alias("position")).where(F.lit(False))
    keys = frame.select(key).where(chosen.hit(key)).distinct()
    if chosen.key_count <= small_limit:
        return keys.withColumn("position", (F.row_number().over(Window.orderBy(key)) - 1).cast("int"))
    ranges = max(1, -(-chosen.key_count // (small_limit // 2)))
    numbered = (
        keys.repartitionByRange(ranges, key)
        .sortWithinPartitions(key)
        .withColumn("__range", F.spark_partition_id())
        .withColumn("__local", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33))
        .checkpoint(eager=True)
    )
    sizes = numbered.groupBy("__range").agg(F.count(F.lit(1)).alias("__n"))
    # One row per range: the prefix sum runs over at most `ranges` rows.
    starts = sizes.select("__range", (F.sum("__n").over(Window.orderBy("__range")) - F.col("__n")).alias("__start"))
    return numbered.join(starts, "__range").select(key, (F.col("__start") + F.col("__local")).cast("int").alias("position"))

"""How many earlier rows have a later value, for each row of a table.

Rows are placed in a grid: ranges of keys across, ranges of values down. Rows in
other ranges of both are counted by adding up cells of the grid. What remains
lies within one range, where each task counts its own rows. A value or key that
many rows share gets a range of its own, in which there is nothing left to
count, so no task gets more rows than a range should hold.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Executors then need only numpy and pyarrow, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Rows of one range, which a task holds in memory several times over. The grid has the square of the number of ranges as cells.
RANGE_ROWS = 500_000


def _larger_before(values: np.ndarray) -> np.ndarray:
    """For each position, how many positions before it hold a larger value.

    Two values compare by their highest differing bit. Positions are kept sorted
    by the bits seen so far, so those that still agree lie side by side.
    """
    ranks = np.unique(values, return_inverse=True)[1].astype(np.int64)
    found, order = np.zeros(len(ranks), np.int64), np.arange(len(ranks))
    for bit in reversed(range(int(ranks.max(initial=0)).bit_length())):
        high = ranks[order] >> bit
        ones = high & 1
        before = np.cumsum(ones) - ones
        starts = np.flatnonzero(np.diff(high >> 1, prepend=-1))
        own_start = np.repeat(before[starts], np.diff(starts, append=len(order)))
        found[order] += np.where(ones == 0, before - own_start, 0)
        order = order[np.argsort(high, kind="stable")]
    return found


def _range_of(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Odd numbers are ranges of one value, a bound; even ones lie between two bounds."""
    return np.searchsorted(bounds, values, "left") + np.searchsorted(bounds, values, "right")


def _placed(rows: DataFrame, bounds: dict[str, np.ndarray]) -> DataFrame:
    """``rows`` with the number of the range that holds their key and their value."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [pa.array(_range_of(batch.column(c).to_numpy(), bounds[c])) for c in ("key", "value")]
            yield pa.RecordBatch.from_arrays([*batch.columns, *own, pa.array(np.zeros(len(batch), np.int64))], ["key", "value", "key_range", "value_range", "found"])

    return rows.mapInArrow(place, "key long, value long, key_range long, value_range long, found long")


def _with_own_range(rows: DataFrame, own: str, before: str) -> DataFrame:
    """Adds to ``found`` the rows of the same ``own`` range with a smaller ``before`` and a larger value."""

    def count(table: pa.Table) -> pa.Table:
        # Where ``before`` is equal, values rise, so none of these counts for another.
        table = table.sort_by([(before, "ascending"), ("value", "ascending")])
        found = table["found"].to_numpy() + _larger_before(table["value"].to_numpy())
        return table.set_column(table.schema.get_field_index("found"), "found", pa.array(found))

    shared = F.col(own) % 2 == 0
    return rows.where(~shared).unionByName(rows.where(shared).groupBy(own).applyInArrow(count, rows.schema))


def larger_values_before(rows: DataFrame, key: str, value: str) -> DataFrame:
    """``(key, found)`` for each row: how many rows have a smaller ``key`` and a larger ``value``.

    Both columns are bigints. Equal keys and equal values don't count. Rows
    without a key or value have ``found`` null and count for no other row.
    """
    known = F.col(key).isNotNull() & F.col(value).isNotNull()
    dated = rows.where(known).select(F.col(key).alias("key"), F.col(value).alias("value"))
    ranges = max(1, -(-dated.count() // RANGE_ROWS))
    # Quantiles are off by at most a tenth of a range.
    shares = [n / ranges for n in range(1, ranges)] or [0.5]
    quantiles = dated.agg(*[F.percentile_approx(c, shares, max(10_000, 10 * ranges)) for c in ("key", "value")]).first()
    placed = _placed(dated, {c: np.unique(np.array(q or [], np.int64)) for c, q in zip(("key", "value"), quantiles)})

    cells = placed.groupBy("key_range", "value_range").agg(F.count(F.lit(1)).alias("rows"))
    last = 2 * len(shares)
    every = F.sequence(F.lit(0).cast("long"), F.lit(last).cast("long"))
    grid = rows.sparkSession.range(last + 1).select(F.col("id").alias("key_range"), F.explode(every).alias("value_range"))
    grid = grid.join(cells, ["key_range", "value_range"], "left")
    smaller = Window.partitionBy("value_range").orderBy("key_range").rowsBetween(Window.unboundedPreceding, -1)
    larger = Window.partitionBy("key_range").orderBy(F.desc("value_range")).rowsBetween(Window.unboundedPreceding, -1)
    grid = grid.withColumn("rows", F.sum("rows").over(smaller)).withColumn("rows", F.sum("rows").over(larger))

    counted = _with_own_range(_with_own_range(placed, "value_range", "key_range"), "key_range", "key")
    counted = counted.join(grid, ["key_range", "value_range"]).select(F.col("key").alias(key), (F.col("found") + F.coalesce("rows", F.lit(0))).alias("found"))
    return counted.unionByName(rows.where(~known).select(key), allowMissingColumns=True)

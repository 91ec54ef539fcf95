"""What held at a moment: the latest state before it, and how many intervals were open.

Both look along the time of one key, such as an order or a customer. A key with
very many rows is worked on day by day, with what the days before left behind
carried along, so its rows are spread over the cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _day(time: str) -> Column:
    return F.col(time).cast("date")


def with_state_as_of(rows: DataFrame, at: str, states: DataFrame, since: str, key: str, columns: Sequence[str]) -> DataFrame:
    """``rows`` with the latest state of their key at the moment ``at``: its ``since`` and ``columns``.

    A state counts from its own moment on. Rows whose key has no state by then,
    or whose key or moment is null, get nulls. Of states of one key and moment,
    the greatest in ``columns`` counts. All other columns of ``rows`` are kept,
    and must not have these names.
    """
    row, state = F.struct(*[F.col(c) for c in rows.columns]), F.struct(since, *columns)
    moments = rows.select(F.col(key).alias("key"), F.col(at).alias("time"), F.lit(1).alias("kind"), row.alias("row"))
    known = states.where(F.col(key).isNotNull() & F.col(since).isNotNull())
    known = known.select(F.col(key).alias("key"), F.col(since).alias("time"), F.lit(0).alias("kind"), state.alias("state"))
    placed = F.col("key").isNotNull() & F.col("time").isNotNull()
    events = known.unionByName(moments.where(placed), allowMissingColumns=True).withColumn("day", _day("time"))

    days = events.groupBy("key", "day").agg(F.max("state").alias("last"))
    before = Window.partitionBy("key").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("key", "day", F.last("last", ignorenulls=True).over(before).alias("carried"))
    # At one moment, states come first; the greatest of a day up to a moment is the latest.
    same_day = Window.partitionBy("key", "day").orderBy("time", "kind")
    found = events.withColumn("own", F.max("state").over(same_day)).where("kind = 1").join(carried, ["key", "day"])
    found = found.select("row.*", F.inline_outer(F.array(F.coalesce("own", "carried"))))
    return found.unionByName(moments.where(~placed).select("row.*"), allowMissingColumns=True)


def most_open_at_once(intervals: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """``(key, most_open, first_reached_at)``: the largest number of a key's intervals open at one moment.

    An interval is open from its start, inclusive, to its end, exclusive; without
    an end it stays open. Intervals that end at or before their start, and those
    without a key or start, are never open.
    """
    opened = intervals.where(F.col(key).isNotNull() & F.col(start).isNotNull() & (F.col(end).isNull() | (F.col(end) > F.col(start))))
    ends = F.array(F.struct(F.col(start).alias("time"), F.lit(1).alias("change")), F.struct(F.col(end).alias("time"), F.lit(-1).alias("change")))
    changes = opened.select(F.col(key).alias("key"), F.inline(ends)).where("time IS NOT NULL")
    changes = changes.groupBy("key", "time").agg(F.sum("change").alias("change")).withColumn("day", _day("time"))

    before = Window.partitionBy("key").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = changes.groupBy("key", "day").agg(F.sum("change").alias("change"))
    carried = days.select("key", "day", F.coalesce(F.sum("change").over(before), F.lit(0)).alias("carried"))
    so_far = F.sum("change").over(Window.partitionBy("key", "day").orderBy("time"))
    counted = changes.withColumn("own", so_far).join(carried, ["key", "day"]).select("key", "time", (F.col("own") + F.col("carried")).alias("open"))
    reached = counted.groupBy("key", "open").agg(F.min("time").alias("time"))
    most = reached.groupBy("key").agg(F.max(F.struct("open", "time")).alias("most"))
    return most.select(F.col("key").alias(key), F.col("most.open").alias("most_open"), F.col("most.time").alias("first_reached_at"))

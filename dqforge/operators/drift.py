"""How far each day's values moved from those of all days before.

Each day is stored as a quantile sketch. Sketches merge without losing accuracy,
so a further day is measured against the stored ones, and earlier rows are never
read again. A sketch knows the share of values up to any number to about 0.1%,
however many values it has seen; a drift is off by 0.01 at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Size of a sketch: about 0.1% error in at most some 100 KB per day.
SKETCH_SIZE = 4096
# Numbers at which two days are compared: this many quantiles of each.
QUANTILES = 1000


def daily_sketches(rows: DataFrame, time: str, value: str) -> DataFrame:
    """``(day, value_count, sketch)`` of each day's values; null and NaN are no values."""
    known = rows.where(F.col(time).isNotNull() & F.col(value).isNotNull() & ~F.isnan(value))
    sketch = F.kll_sketch_agg_double(F.col(value) + F.lit(0.0), F.lit(SKETCH_SIZE))
    return known.groupBy(F.col(time).cast("date").alias("day")).agg(F.count(F.lit(1)).alias("value_count"), sketch.alias("sketch"))


def drift_by_day(sketches: DataFrame) -> DataFrame:
    """``(day, value_count, drift)``: the largest difference between the shares of values up to any number, that day and before.

    A day may have several sketches, such as one per delivery. The first day's drift is null.
    """
    days = sketches.groupBy("day").agg(F.sum("value_count").alias("value_count"), F.kll_merge_agg_double("sketch").alias("sketch"))
    # One sketch per day, however many rows there are, so one task can merge them in order.
    in_order = Window.orderBy("day")
    merged = F.kll_merge_agg_double("sketch").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    days = days.withColumn("before", F.when(F.row_number().over(in_order) > 1, merged))
    shares = F.array(*[F.lit(n / QUANTILES) for n in range(1, QUANTILES + 1)])

    def numbers(sketch: str, side: int) -> Column:
        return F.transform(F.kll_sketch_get_quantile_double(sketch, shares), lambda x: F.struct(x.alias("number"), F.lit(side).alias("side")))

    compared = days.where("before IS NOT NULL").select("day", "value_count", F.inline(F.concat(numbers("sketch", 1), numbers("before", -1))))
    # Equal numbers are added together, so each sum is a difference of shares up to and with a number.
    apart = F.abs(F.sum("side").over(Window.partitionBy("day").orderBy("number")))
    drift = compared.withColumn("apart", apart).groupBy("day", "value_count").agg((F.max("apart") / QUANTILES).alias("drift"))
    return drift.unionByName(days.where("before IS NULL").select("day", "value_count"), allowMissingColumns=True)

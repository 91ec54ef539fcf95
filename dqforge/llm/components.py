"""Connected components of a graph given as pairs of ids."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dqforge.llm.shared import staged


def joined(pairs: Iterator[tuple[int, int]]) -> dict[int, int]:
    """Each id's smallest connected id, for pairs that fit in memory."""
    above: dict[int, int] = {}

    def top(x: int) -> int:
        while above.setdefault(x, x) != x:
            above[x] = above[above[x]]
            x = above[x]
        return x

    for a, b in pairs:
        a, b = top(a), top(b)
        above[max(a, b)] = min(a, b)
    return {x: top(x) for x in above}


def _contracted(pairs: DataFrame) -> DataFrame:
    """The same components with at most one pair per id and partition."""

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        roots = joined(pair for b in batches for pair in zip(b.column(0).to_pylist(), b.column(1).to_pylist()))
        kept = [(x, r) for x, r in roots.items() if x != r]
        if kept:
            high, low = zip(*kept)
            yield pa.RecordBatch.from_arrays([pa.array(high, pa.int64()), pa.array(low, pa.int64())], names=["high", "low"])

    return pairs.mapInArrow(contract, "high long, low long")


def connected_components(pairs: DataFrame) -> DataFrame:
    """(node, root) for every id in ``pairs``; the root is the smallest id of its component.

    ``pairs`` has two columns of ids without nulls. Each round links every id's
    larger neighbours, then its smaller ones, to the smallest id it knows, until
    only stars are left; the rounds grow with the logarithm of a component's
    width. Smallest neighbours are written before they are joined, so adaptive
    execution can split the rows of an id with very many neighbours.
    """
    stars = staged(_contracted(pairs), "component-pairs")
    mark = None
    while True:
        found = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if found == mark:
            break
        mark = found
        both = stars.unionByName(stars.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = staged(both.groupBy("high").agg(F.least("high", F.min("low")).alias("root")), "component-roots")
        larger = both.join(least, "high").where("low > high").select(F.col("low").alias("high"), F.col("root").alias("low"))
        larger = staged(larger.where("high != low").distinct(), "component-pairs")
        least = staged(larger.groupBy("high").agg(F.min("low").alias("root")), "component-roots")
        smaller = larger.join(least, "high").select(F.col("low").alias("high"), F.col("root").alias("low"))
        smaller = smaller.unionByName(least.select("high", F.col("root").alias("low")))
        stars = staged(smaller.where("high != low").distinct(), "component-pairs")
    return stars.select(F.col("high").alias("node"), F.col("low").alias("root")).unionByName(
        stars.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct()
    )

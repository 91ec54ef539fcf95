"""Finding the rows in which two stored copies of a table differ, without reading what is equal.

Each copy is stored with a hash per small range of keys. Comparing two copies
starts from these hashes; only ranges that differ are read. Where very many
differ, ranges are joined two by two, as in the upper levels of a hash tree,
until few enough are left to name in a filter that skips all other row groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dqforge.functions.frames import union_all
from dqforge.functions.render import groupable
from dqforge.sources import tables as S

# Keys of one hashed range: 2 to this power.
RANGE_BITS = 10
# Ranges that a filter may name.
MOST_RANGES = 100
HASHES_SUFFIX = "_hashes"


def _values(frame: DataFrame) -> dict[str, Column]:
    """Each column in a form in which equal values are equal."""
    return {f.name: groupable(F.col(f"`{f.name}`"), f.dataType)[0] for f in frame.schema.fields}


def store_with_hashes(spark: SparkSession, frame: DataFrame, namespace: str, name: str, key: str) -> None:
    """Store a table sorted by its bigint key, with the row count and hash of every range of keys."""
    S.write_table(spark, frame.repartitionByRange(key).sortWithinPartitions(key), namespace, name)
    stored = spark.table(S.qualified(namespace, name))
    row = F.xxhash64(*[part for value in _values(stored).values() for part in (value, value.isNull())])
    # Halves of 64-bit hashes add up without overflow, in any order of rows.
    halves = {"low": row.bitwiseAND(F.lit(0xFFFFFFFF)), "high": F.shiftrightunsigned(row, 32)}
    hashes = stored.groupBy(F.shiftright(key, RANGE_BITS).alias("range"))
    hashes = hashes.agg(F.count(F.lit(1)).alias("rows"), *[F.sum(half).alias(c) for c, half in halves.items()])
    S.write_table(spark, hashes, namespace, name + HASHES_SUFFIX)


def differing_ranges(spark: SparkSession, namespace: str, first: str, second: str) -> list[tuple[int, int]]:
    """The smallest and largest key of each range in which two stored copies may differ, at most ``MOST_RANGES``."""
    sums = ("rows", "low", "high")
    hashes = [spark.table(S.qualified(namespace, name + HASHES_SUFFIX)) for name in (first, second)]
    signed = union_all([h.select("range", *[(F.col(c) * sign).alias(c) for c in sums]) for h, sign in zip(hashes, (1, -1))])
    differing = signed.groupBy("range").agg(*[F.sum(c).alias(c) for c in sums]).where(" OR ".join(f"{c} != 0" for c in sums)).select("range")
    levels = range(64 - RANGE_BITS)
    sizes = differing.agg(*[F.approx_count_distinct(F.shiftright("range", n)) for n in levels]).first()
    # The top level has at most two ranges: keys below zero, and all others.
    level = next((n for n in levels if sizes[n] <= MOST_RANGES * 0.8), levels[-1])
    bits = RANGE_BITS + level
    numbers = sorted(r[0] for r in differing.select(F.shiftright("range", level)).distinct().collect())
    return [(n << bits, (n + 1 << bits) - 1) for n in numbers]


def differing_rows(spark: SparkSession, namespace: str, first: str, second: str, key: str) -> DataFrame:
    """``(key, difference, changed_columns)`` for each key on which two copies stored with hashes differ.

    ``difference`` is ``missing`` (only in the first), ``extra`` (only in the
    second) or ``changed``; then the differing columns are joined by commas.
    Nulls equal each other, and so do NaNs. A key names one row of each copy.
    """
    ranges = differing_ranges(spark, namespace, first, second)
    read = F.lit(False)
    for low, high in ranges:
        read = read | F.col(key).between(low, high)
    copies = [spark.table(S.qualified(namespace, name)).where(read) for name in (first, second)]
    names = [c for c in copies[0].columns if c != key]
    one, other = (
        copy.select(key, F.struct(*[_values(copy)[c].alias(f"c{i}") for i, c in enumerate(names)]).alias(side)) for copy, side in zip(copies, ("one", "other"))
    )
    changed = F.array_compact(F.array(*[F.when(~F.col(f"one.c{i}").eqNullSafe(F.col(f"other.c{i}")), F.lit(c)) for i, c in enumerate(names)]))
    difference = F.when(F.col("other").isNull(), "missing").when(F.col("one").isNull(), "extra").when(F.size(changed) > 0, "changed")
    found = one.join(other, key, "full_outer").select(key, difference.alias("difference"), changed.alias("changed")).where("difference IS NOT NULL")
    return found.select(key, "difference", F.when(F.col("difference") == "changed", F.array_join("changed", ",")).alias("changed_columns"))

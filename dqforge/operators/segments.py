"""Where a rule fails: combinations of attributes in which failures pile up."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A segment stands out with this share of a rule's failing rows, in percent, and this many times the usual failing share.
LEAST_PERCENT = 10
LEAST_FACTOR = 2


def failing_segments(
    cells: DataFrame, attributes: Sequence[str], least_percent: int = LEAST_PERCENT, least_factor: int = LEAST_FACTOR
) -> DataFrame:
    """``(rule_name, *attributes, segment_rows, failing_rows, failing_share)`` of the segments that stand out.

    ``cells`` has rule_name, the attributes as text without nulls, and ``rows``:
    how many failing rows of the rule a combination has. Where rule_name is null,
    ``rows`` counts all rows. A segment fixes one or more attributes and leaves
    the others open (null). It is left out if a segment with fewer of the same
    values stands out as well. As each segment holds a given share of the
    failures, few can stand out, whatever the number of combinations.
    """
    kept = [set(c) for n in range(len(attributes) + 1) for c in combinations(attributes, n)]
    lattice = F.array(*[F.struct(*[(F.col(a) if a in c else F.lit(None).cast("string")).alias(f"in_{a}") for a in attributes]) for c in kept])
    inner = [f"in_{a}" for a in attributes]
    segments = cells.select("rule_name", "rows", F.inline(lattice)).groupBy("rule_name", *inner).agg(F.sum("rows").alias("rows"))
    open_ = F.coalesce(*inner).isNull()
    failing = segments.where("rule_name IS NOT NULL")
    sizes = segments.where("rule_name IS NULL").select(*inner, F.col("rows").alias("segment_rows"))
    overall = failing.where(open_).select("rule_name", F.col("rows").alias("all_failing"))
    total = sizes.where(open_).select(F.col("segment_rows").alias("all_rows"))

    same = [failing[c].eqNullSafe(sizes[c]) for c in inner]
    found = failing.where(~open_).join(sizes, same).select("rule_name", *[failing[c] for c in inner], "segment_rows", F.col("rows").alias("failing_rows"))
    found = found.join(overall, "rule_name").join(F.broadcast(total))  # one row
    exact = lambda c: F.col(c).cast("decimal(18,0)")  # products may pass 64 bits
    stands_out = (100 * F.col("failing_rows") >= least_percent * F.col("all_failing")) & (
        exact("failing_rows") * exact("all_rows") >= least_factor * exact("all_failing") * exact("segment_rows")
    )
    found = found.where(stands_out).drop("all_failing", "all_rows")

    wider = found.select("rule_name", *[F.col(c).alias(f"wider_{c}") for c in inner])
    fits = found["rule_name"] == wider["rule_name"]
    for c in inner:
        fits &= F.col(f"wider_{c}").isNull() | F.col(f"wider_{c}").eqNullSafe(F.col(c))
    other = ~F.struct(*[F.col(f"wider_{c}") for c in inner]).eqNullSafe(F.struct(*[F.col(c) for c in inner]))
    narrowest = found.join(wider, fits & other, "left_anti")
    share = F.col("failing_rows") / F.col("segment_rows")
    return narrowest.select("rule_name", *[F.col(f"in_{a}").alias(a) for a in attributes], "segment_rows", "failing_rows", share.alias("failing_share"))

"""Combining frames."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """All rows of several frames with the same columns, matched by name."""
    return reduce(lambda left, right: left.unionByName(right), frames)

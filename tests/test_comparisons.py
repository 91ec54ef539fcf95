"""Values compared over days, rows compared between copies, order conflicts and nested properties, against brute force."""

import datetime as dt
import json
import random
import tracemalloc
import uuid

import numpy as np
import pytest

from dqforge.operators import inversions, reconcile
from dqforge.sources import tables as S


@pytest.fixture()
def namespace(spark, scratch):
    name = f"compare_{uuid.uuid4().hex[:8]}"
    S.ensure_namespace(spark, name, scratch)
    return name


def test_a_range_takes_little_memory():
    values = np.random.default_rng(1).permutation(inversions.RANGE_ROWS)
    tracemalloc.start()
    inversions._larger_before(values)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 64_000_000


@pytest.mark.parametrize("range_rows", [2_000_000, 40])
def test_larger_values_before_match_brute_force(spark, monkeypatch, range_rows):
    monkeypatch.setattr(inversions, "RANGE_ROWS", range_rows)
    r = random.Random(1)
    # A third of all rows share one key, and another third one value.
    rows = [(r.choice([None, r.randrange(-99, 99)]) if i % 3 else 7, r.choice([None, *range(50)]) if i % 3 != 1 else 20) for i in range(600)]
    frame = spark.createDataFrame(rows, "id long, size long").repartition(4)
    found = inversions.larger_values_before(frame, "id", "size").collect()
    known = [row for row in rows if None not in row]
    expected = [(k, sum(a < k and b > v for a, b in known) if None not in (k, v) else None) for k, v in rows]
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)
    assert inversions.larger_values_before(frame.limit(0), "id", "size").count() == 0


@pytest.mark.parametrize("most_ranges", [100, 3])
def test_only_differing_rows_of_two_copies_are_found(spark, namespace, monkeypatch, most_ranges):
    monkeypatch.setattr(reconcile, "MOST_RANGES", most_ranges)
    r = random.Random(3)
    rows = {k: (k, r.choice([None, 0.0, float("nan"), 2.5]), r.choice([None, "a", "A"])) for k in r.sample(range(-20_000, 20_000), 3000)}
    other = dict(rows)
    for key in r.sample(sorted(rows), 12):
        other[key] = (key, r.choice([None, -0.0, float("nan")]), r.choice([None, "a"]))
    for key in r.sample(sorted(rows), 5):
        other.pop(key)
    other[50_000] = (50_000, None, None)
    for name, copy in (("one", rows), ("two", other)):
        frame = spark.createDataFrame(list(copy.values()), "id long, `net.size` double, kind string")
        reconcile.store_with_hashes(spark, frame, namespace, name, "id")
    expected = set()
    for key in rows.keys() | other.keys():
        if key not in other or key not in rows:
            expected.add((key, "extra" if key in other else "missing", None))
            continue
        same = [a == b or a != a and b != b for a, b in zip(rows[key], other[key])]
        if not all(same):
            expected.add((key, "changed", ",".join(c for c, s in zip(("id", "net.size", "kind"), same) if not s)))
    assert {tuple(f) for f in reconcile.differing_rows(spark, namespace, "one", "two", "id").collect()} == expected
    swapped = {(k, {"missing": "extra", "extra": "missing"}.get(d, d), c) for k, d, c in expected}
    assert {tuple(f) for f in reconcile.differing_rows(spark, namespace, "two", "one", "id").collect()} == swapped
    assert reconcile.differing_rows(spark, namespace, "one", "one", "id").count() == 0
    ranges = reconcile.differing_ranges(spark, namespace, "one", "two")
    assert len(ranges) <= most_ranges and all(any(low <= key <= high for low, high in ranges) for key, _, _ in expected)

"""Target slices: both routes against a brute-force slice of sorted distinct keys."""

import random

import pytest
from pyspark.sql import functions as F

from dqforge.operators import keys as K


def _keys_frame(spark, partitions=7):
    rng = random.Random(7)
    values = [rng.randrange(1, 50_000) * 3 for _ in range(6_000)]
    values += [None] * 300
    values += [15] * 3_000  # one key holding a third of all rows
    values += values[:500]  # repeated rows
    rng.shuffle(values)
    rows = [(v, i) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "k bigint, n bigint").repartition(partitions), values


def _brute(values, count, offset):
    ordered = sorted({v for v in values if v is not None})
    return ordered[offset : offset + count]


@pytest.mark.parametrize("count,offset", [(100, 2), (1, 0), (500, 4_000), (100, 5_900), (3_000, 1_234)])
def test_short_and_long_routes_match_brute_force(spark, count, offset):
    frame, values = _keys_frame(spark)
    expected = _brute(values, count, offset)
    for limit in (K.SMALL_LIMIT, 0):
        chosen = K.select_slice(frame, "k", count, offset, small_limit=limit)
        assert chosen.key_count == len(expected)
        if expected:
            assert (chosen.first_key, chosen.last_key) == (expected[0], expected[-1])
        hit = frame.where(chosen.hit()).select("k").distinct().orderBy("k").collect()
        assert [r.k for r in hit] == expected


def test_offset_past_last_key_gives_empty_slice(spark):
    frame, values = _keys_frame(spark)
    distinct = len({v for v in values if v is not None})
    chosen = K.select_slice(frame, "k", 100, distinct + 5)
    assert chosen.empty and chosen.key_count == 0
    assert frame.where(chosen.hit()).count() == 0


def test_too_few_and_no_keys_raise(spark):
    few = spark.createDataFrame([(1,), (1,), (2,), (None,)], "k bigint")
    with pytest.raises(K.TooFewKeysError):
        K.select_slice(few, "k", 3, 0)
    with pytest.raises(K.TooFewKeysError):
        K.select_slice(few, "k", 3, 0, small_limit=0)
    none = spark.createDataFrame([(None,), (None,)], "k bigint")
    with pytest.raises(K.NoKeysError):
        K.select_slice(none, "k", 1, 0)
    with pytest.raises(K.NoKeysError):
        K.select_slice(none, "k", 1, 0, small_limit=0)


def test_short_slice_when_list_ends_early(spark):
    frame = spark.createDataFrame([(i,) for i in range(1, 151)], "k bigint")
    chosen = K.select_slice(frame, "k", 100, 102)
    assert (chosen.key_count, chosen.first_key, chosen.last_key) == (48, 103, 150)


def test_seeds_with_same_remainder_agree():
    assert K.seed_offset(0, 2) == K.seed_offset(0, 42) == K.seed_offset(0, -8) == 2
    assert K.seed_offset(200, 42) == 202


def test_null_key_never_hit_and_every_row_of_a_key_is(spark):
    frame = spark.createDataFrame([(None, 1), (5, 2), (5, 3), (7, 4), (9, 5)], "k bigint, n int")
    chosen = K.select_slice(frame, "k", 2, 0)
    flagged = sorted(r.n for r in frame.where(chosen.hit()).collect())
    assert flagged == [2, 3, 4]


def test_slice_keys_positions(spark):
    frame, values = _keys_frame(spark)
    chosen = K.select_slice(frame, "k", 100, 2)
    rows = K.slice_keys(frame, "k", chosen).orderBy("position").collect()
    assert [r.k for r in rows] == _brute(values, 100, 2)
    assert [r.position for r in rows] == list(range(100))


def test_smallest_distinct_reduces_each_partition_first(spark):
    frame, values = _keys_frame(spark, partitions=13)
    got = [r["__key"] for r in K.smallest_distinct(frame, "k", 50).collect()]
    assert sorted(got) == _brute(values, 50, 0)
    plan = K.smallest_distinct(frame, "k", 50)._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" in plan or "PythonMapInArrow" in plan


def test_range_summary_counts_every_distinct_key_once(spark):
    frame, values = _keys_frame(spark)
    summary = K.range_summary(frame, "k", ranges=16)
    assert sum(n for n, _, _ in summary) == len({v for v in values if v is not None})
    bounds = [(lo, hi) for _, lo, hi in summary]
    assert all(a[1] < b[0] for a, b in zip(bounds, bounds[1:]))


def test_string_keys(spark):
    frame = spark.createDataFrame([(c,) for c in "qwertyuiopasdfghjkl"] + [(None,), ("q",)], "k string")
    chosen = K.select_slice(frame, "k", 3, 2)
    assert (chosen.first_key, chosen.last_key, chosen.key_count) == ("e", "g", 3)
    assert sorted(r.k for r in frame.where(chosen.hit()).collect()) == ["e", "f", "g"]


def test_hit_is_a_range_predicate_that_reaches_the_scan(spark, sf001):
    orders = spark.read.parquet(f"{sf001}/shop_orders.parquet")
    chosen = K.select_slice(orders, "order_id", 100, 202)
    plan = orders.where(chosen.hit())._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "GreaterThanOrEqual(order_id" in plan
    assert "Exchange" not in plan
    assert orders.where(chosen.hit()).agg(F.count_distinct("order_id")).first()[0] == 100


def test_long_slice_positions_are_numbered_in_ranges(spark):
    frame, values = _keys_frame(spark, partitions=5)
    chosen = K.select_slice(frame, "k", 3_000, 1_000)
    rows = K.slice_keys(frame, "k", chosen, small_limit=400).collect()
    got = sorted((r.position, r.k) for r in rows)
    assert got == list(enumerate(_brute(values, 3_000, 1_000)))


def test_rank_lookup_recurses_into_wide_ranges(spark, monkeypatch):
    frame, values = _keys_frame(spark)
    summary = K.range_summary(frame, "k", ranges=2)
    monkeypatch.setattr(K, "SMALL_LIMIT", 200)
    ordered = sorted({v for v in values if v is not None})
    for rank in (0, 1_234, len(ordered) - 1):
        assert K.key_at_rank(frame, "k", rank, summary) == ordered[rank]
    assert K.key_at_rank(frame, "k", len(ordered), summary) is None

"""Column dependencies, states as of a moment, open intervals and settlements, against brute force."""

import datetime as dt
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from dqforge.operators.segments import failing_segments
from dqforge.operators.timeline import most_open_at_once, with_state_as_of
from dqforge.streaming import settlement

START = dt.datetime(2024, 1, 1)


def moments(r, count, step=6):
    return [START + dt.timedelta(hours=step * r.randrange(60)) for _ in range(count)]


def dependencies_of(rows, names):
    found = []
    for size in range(len(names)):
        for own in combinations(range(len(names)), size):
            groups = defaultdict(list)
            for row in rows:
                groups[tuple(row[c] for c in own)].append(row)
            if 100 * sum(len(g) for g in groups.values() if len(g) > 1) < 90 * len(rows):
                continue
            for y in set(range(len(names))) - set(own):
                broken = sum(len(g) - max(Counter(row[y] for row in g).values()) for g in groups.values())
                if 100 * broken <= 20 * len(rows) and not any(d == y and set(x) <= set(own) for x, d, _ in found):
                    found.append((own, y, broken))
    return sorted((",".join(names[c] for c in own), names[y], broken, len(rows)) for own, y, broken in found)


def test_states_as_of_a_moment_match_brute_force(spark):
    r = random.Random(2)
    states = [(r.choice([None, 1, 1, 1, 2, 3]), t, r.choice("abc")) for t in moments(r, 150)] + [(1, None, "x")]
    rows = [(i, r.choice([None, 1, 1, 2, 3, 4]), t) for i, t in enumerate(moments(r, 200))] + [(900, 1, None)]
    found = with_state_as_of(
        spark.createDataFrame(rows, "id long, key long, at timestamp_ntz"), "at", spark.createDataFrame(states, "key long, since timestamp_ntz, status string"), "since", "key", ["status"]
    )
    expected = [(i, k, at, *max(((s, v) for key, s, v in states if k is not None and key == k and s and at and s <= at), default=(None, None))) for i, k, at in rows]
    assert sorted(map(tuple, found.collect()), key=lambda x: x[0]) == expected


def test_open_intervals_match_brute_force(spark):
    r = random.Random(3)
    rows = list(zip(r.choices([None, 1, 1, 1, 2, 3], k=200), moments(r, 200), [r.choice([None, t, t]) for t in moments(r, 200)])) + [(5, START, START), (6, None, None)]
    found = most_open_at_once(spark.createDataFrame(rows, "key long, opened timestamp_ntz, closed timestamp_ntz"), "key", "opened", "closed").collect()
    expected = {}
    for key in {k for k, a, b in rows if k is not None and a and (b is None or b > a)}:
        own = [(a, b) for k, a, b in rows if k == key and a and (b is None or b > a)]
        most, first = max((sum(a <= t and (b is None or b > t) for a, b in own), -t.timestamp()) for t, _ in own)
        expected[key] = most, dt.datetime.fromtimestamp(-first)
    assert {row.key: (row.most_open, row.first_reached_at) for row in found} == expected


def test_narrower_segments_give_way_to_wider_ones(spark):
    # All failures are in one country; within it, every month fails alike.
    cells = [(None, "IN", m, 100) for m in "123"] + [(None, "US", m, 900) for m in "123"] + [("late", "IN", m, 50) for m in "123"]
    found = failing_segments(spark.createDataFrame(cells, "rule_name string, country string, month string, rows long"), ["country", "month"])
    assert [tuple(row) for row in found.collect()] == [("late", "IN", None, 300, 150, 0.5)]


def test_unsettled_orders_whichever_stream_arrives_first(spark, odd, scratch):
    orders, settlements = (spark.read.parquet(f"{odd}/{name}.parquet").repartition(3) for name in ("shop_orders", "settlements"))
    landing = f"{scratch}/landing"
    read = lambda frame, name: spark.readStream.schema(frame.schema).option("maxFilesPerTrigger", 2).parquet(f"{landing}/{name}")
    halves = [frame.randomSplit([0.5, 0.5], seed=4) for frame in (orders, settlements)]
    halves[1][0].write.parquet(f"{landing}/settlements")
    halves[0][0].limit(0).write.parquet(f"{landing}/orders")
    run = lambda: settlement.run_unsettled_orders(spark, read(orders, "orders"), read(settlements, "settlements"), f"{scratch}/state")
    assert run().count() == 0
    halves[0][0].write.mode("append").parquet(f"{landing}/orders")
    run()
    for half, name in ((halves[0][1], "orders"), (halves[1][1], "settlements")):
        half.write.mode("append").parquet(f"{landing}/{name}")
    found = run()
    again = run()  # nothing new has arrived
    expected = settlement.stream_unsettled_orders(spark, odd)
    assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect())) == sorted(map(str, again.collect()))

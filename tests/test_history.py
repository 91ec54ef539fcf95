"""Changes between dated profile snapshots, on small histories made up for the test."""

import datetime as dt

from dqforge.plans import storage
from dqforge.plans.history import snapshot_changes
from dqforge.sources import schemas
from dqforge.sources import tables as S

MAY, JUNE, JULY = (dt.datetime(2025, m, 1) for m in (5, 6, 7))


def snapshot(table, column, at, null_percentage=0.0, distinct=1):
    return (table, column, "string", 10, 0, null_percentage, distinct, None, None, [], at)


def test_only_the_last_two_snapshots_count(spark):
    rows = [
        snapshot("t", "a", MAY, 90.0, 9),
        snapshot("t", "a", JUNE, 10.0, 5),
        snapshot("t", "a", JULY, 30.0, 4),
        snapshot("t", "a", JULY, 30.0, 4),
        snapshot("t", "gone", JUNE),
        snapshot("t", "new", JULY),
        snapshot("t", "older", MAY),
        snapshot("once", "a", JULY),
        snapshot("once", "a", JULY),
    ]
    found = snapshot_changes(spark.createDataFrame(rows, schemas.PROFILE)).collect()
    assert sorted(tuple(r) for r in found) == [
        ("t", "a", JUNE, JULY, 20.0, -1),
        ("t", "gone", JUNE, JULY, None, None),
        ("t", "new", JUNE, JULY, None, None),
    ]


def test_a_snapshot_is_appended_to_the_stored_history(spark, scratch):
    S.ensure_namespace(spark, "history_test", scratch)
    first = spark.createDataFrame([(1, "a"), (2, None)], "id long, name string")
    assert storage.append_profile_snapshot(spark, {"t": first}, "history_test", JUNE).count() == 0
    second = first.union(spark.createDataFrame([(3, "b"), (4, "c")], first.schema))
    found = storage.append_profile_snapshot(spark, {"t": second}, "history_test", JULY).collect()
    assert {r.column_name: (r.null_percentage_change, r.distinct_count_change) for r in found} == {"id": (0.0, 2), "name": (-25.0, 2)}
    assert spark.table("history_test.profile_history").count() == 4

"""Defect invariants: what changes, what does not, and that the manifest says so."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dqforge.operators import audit as A
from dqforge.operators import defects as D
from dqforge.plans.common import retail_tables

RUN_TIME = dt.datetime(2026, 3, 4, 5, 6, 7, 123456)


@pytest.fixture(scope="module")
def run(spark, odd):
    tables = retail_tables(spark, odd)
    return tables, D.inject_defects(tables, run_time=RUN_TIME)


def test_types_and_column_order_are_kept(run):
    clean, result = run
    for name, frame in clean.items():
        assert result.tables[name].schema.simpleString() == frame.schema.simpleString()


def test_rows_outside_targets_are_unchanged(run):
    clean, result = run
    hit = None
    for spec in result.specs:
        if spec.table == "shop_orders":
            h = result.targets[spec.defect_id].hit("order_id")
            hit = h if hit is None else (hit | h)
    outside_clean = clean["shop_orders"].where(~F.coalesce(hit, F.lit(False)))
    outside_copy = result.tables["shop_orders"].where(~F.coalesce(hit, F.lit(False)))
    assert A.multiset_difference(outside_clean, outside_copy).first().asDict() == {"rows_removed": 0, "rows_added": 0}


def test_manifest_counts_equal_the_row_diff(run):
    clean, result = run
    manifest = {r.defect_id: r for r in result.manifest.collect()}
    for row in manifest.values():
        assert row.injected_at == RUN_TIME and row.injection_run_id == "run_001" and row.requested_key_count == 100
    items = A.multiset_difference(clean["order_items"], result.tables["order_items"]).first()
    already = clean["order_items"].where(result.targets["defect_002"].hit("order_id") & (F.col("quantity") == -1)).count()
    assert items.rows_added == manifest["defect_002"].affected_row_count - already
    orders = A.multiset_difference(clean["shop_orders"], result.tables["shop_orders"]).first()
    assert orders.rows_added - orders.rows_removed == manifest["defect_003"].affected_row_count
    payments = A.multiset_difference(clean["payments"], result.tables["payments"]).first()
    assert (payments.rows_removed, payments.rows_added) == (0, 0)


def test_result_survives_repartitioning(spark, odd):
    tables = retail_tables(spark, odd)
    shuffled = {n: f.repartition(11) for n, f in tables.items()}
    a = D.inject_defects(tables, run_time=RUN_TIME)
    b = D.inject_defects(shuffled, run_time=RUN_TIME)
    assert a.targets == b.targets
    diff = A.multiset_difference(a.tables["shop_orders"], b.tables["shop_orders"]).first()
    assert (diff.rows_removed, diff.rows_added) == (0, 0)
    assert sorted(a.manifest.collect()) == sorted(b.manifest.collect())


def test_inputs_are_not_modified(spark, odd):
    tables = retail_tables(spark, odd)
    before = tables["shop_orders"].count()
    D.inject_defects(tables)
    assert retail_tables(spark, odd)["shop_orders"].count() == before


def test_generic_operators_on_hand_built_rows(spark):
    frame = spark.createDataFrame(
        [(1, "a", None), (2, "b", dt.datetime(2024, 1, 5)), (2, "b", dt.datetime(2024, 1, 5)), (None, "c", None)],
        "k bigint, s string, t timestamp_ntz",
    )
    hit = F.col("k") == 2
    assert [r.s for r in D.set_value(frame, hit, "s", "X").orderBy("s").collect()] == ["X", "X", "a", "c"]
    assert D.set_null(frame, hit, "s").where(F.col("s").isNull()).count() == 2
    shifted = D.set_before(frame.withColumn("u", F.lit(None).cast("timestamp_ntz")), hit, "u", "t", 1)
    assert {r.u for r in shifted.where(hit).collect()} == {dt.datetime(2024, 1, 4)}
    assert D.append_copies(frame, frame, hit).count() == 6
    assert D.set_value(frame, hit, "t", "2099-01-01 00:00:00").schema["t"].dataType.simpleString() == "timestamp_ntz"


def test_overlapping_custom_plan_follows_the_order_of_defects(spark):
    orders = spark.createDataFrame([(k, 1, "PLACED") for k in range(1, 11)], "order_id bigint, customer_id bigint, status string")
    specs = [
        D.DefectSpec("d1", "null_customer_id", "o", "order_id", "customer_id", 0, lambda f, h, c: D.set_null(f, h, "customer_id"), count=3),
        D.DefectSpec("d2", "duplicate_order_id", "o", "order_id", "order_id", 0, lambda f, h, c: D.append_copies(f, c, h), count=3),
        D.DefectSpec("d3", "invalid_status", "o", "order_id", "status", 0, lambda f, h, c: D.set_value(f, h, "status", "BAD"), count=3),
    ]
    result = D.inject_defects({"o": orders}, specs=specs, seed=0, run_time=RUN_TIME)
    rows = result.tables["o"].where(F.col("order_id") <= 3).collect()
    assert len(rows) == 6
    # Copies come from the clean rows (customer kept) and still receive the later status change.
    from collections import Counter

    assert Counter((r.customer_id, r.status) for r in rows) == Counter({(None, "BAD"): 3, (1, "BAD"): 3})


def test_unchanged_tables_are_compared_too(spark, odd):
    tables = retail_tables(spark, odd)
    same = A.multiset_difference(tables["payments"], tables["payments"])
    assert same.first().asDict() == {"rows_removed": 0, "rows_added": 0}
    assert "payments" in same._jdf.queryExecution().executedPlan().toString()
    changed = A.multiset_difference(tables["payments"], tables["payments"].limit(10))
    assert changed.first().rows_removed == tables["payments"].count() - 10


def test_manifest_scan_is_narrowed_to_the_target_keys(spark, sf001):
    tables = retail_tables(spark, sf001, ("customers", "shop_orders", "order_items"))
    result = D.inject_defects(tables, run_time=RUN_TIME)
    plan = result.manifest._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(order_id" in plan and "GreaterThanOrEqual(customer_id" in plan

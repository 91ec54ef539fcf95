"""Generated fixtures, the standard injection on them, and their profile."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from dqforge.functions import rules
from dqforge.operators import checks as C
from dqforge.operators import defects as D
from dqforge.operators import generate as G
from dqforge.plans import storage
from dqforge.sources import tables as S

SMALL = {"customers": 100, "orders": 250, "order_items": 500, "payments": 250}
RUN_TIME = dt.datetime(2026, 5, 1, 12, 0, 0)


def _namespace(spark, scratch, purpose):
    name = f"t_{purpose}_{uuid.uuid4().hex[:8]}"
    S.ensure_namespace(spark, name, f"{scratch}/{name}")
    return name


@pytest.fixture(scope="module")
def small(spark):
    return G.clean_dataset(spark, SMALL)


def test_clean_dataset_counts(small):
    assert {name: frame.count() for name, frame in small.items()} == SMALL


def test_clean_orders_have_valid_customer_ids(small):
    assert small["orders"].join(small["customers"], "customer_id", "left_anti").count() == 0


def test_clean_quantities_are_positive(small):
    assert small["order_items"].where(F.col("quantity") <= 0).count() == 0


def test_injection_creates_manifest(small):
    run = D.inject_defects(small, specs=D.standard_defects(orders="orders"), run_time=RUN_TIME)
    types = {r.defect_type for r in run.manifest.collect()}
    assert types == {
        "null_customer_id", "negative_quantity", "duplicate_order_id", "shipped_before_order",
        "invalid_status", "orphan_customer_id", "malformed_email", "future_order_date",
    }


def test_injection_creates_negative_quantities(small):
    run = D.inject_defects(small, specs=D.standard_defects(orders="orders"))
    assert run.tables["order_items"].where(F.col("quantity") < 0).count() > 0


def test_first_rows_follow_the_formulas(spark):
    c = G.customers(spark, 2).orderBy("customer_id").collect()
    assert [(r.email, r.country, str(r.created_at)) for r in c] == [
        ("customer1@example.com", "IN", "2024-01-02 00:00:00"),
        ("customer2@example.com", "US", "2024-01-03 00:00:00"),
    ]
    o = G.orders(spark, 2, 10).orderBy("order_id").collect()
    assert o[0].shipped_date is None and o[0].status == "PLACED" and str(o[0].load_ts) == "2024-01-02 12:00:00"
    assert str(o[1].shipped_date) == "2024-01-06 00:00:00" and o[1].status == "SHIPPED"
    i = G.order_items(spark, 2, 10).orderBy("product_id").collect()
    assert [(r.quantity, r.unit_price) for r in i] == [(2, 10.13), (3, 10.26)]
    p = G.payments(spark, 1, 10).collect()[0]
    assert (p.amount, p.method, str(p.paid_at)) == (50.17, "CARD", "2024-01-02 14:00:00")


def test_generated_prices_are_the_nearest_doubles(spark):
    prices = G.order_items(spark, 20_000, 10).select("unit_price").distinct().collect()
    assert len(prices) == 9_900
    for r in prices:
        assert round(r.unit_price, 2) == r.unit_price


def test_generators_plan_no_shuffle_and_no_python(spark):
    for frame in G.clean_dataset(spark, SMALL).values():
        plan = frame._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan and "Python" not in plan


def test_non_positive_or_missing_sizes_fail_before_planning(spark):
    with pytest.raises(ValueError):
        G.clean_dataset(spark, {**SMALL, "orders": 0})
    with pytest.raises(KeyError):
        G.clean_dataset(spark, {"customers": 1, "orders": 1, "order_items": 1})


def test_small_fixture_manifest(spark, scratch):
    namespace = _namespace(spark, scratch, "small")
    rows = storage.fixture_manifest(spark, namespace, SMALL, run_time=RUN_TIME).collect()
    got = {r.defect_id: (r.defect_type, r.requested_key_count, r.affected_row_count) for r in rows}
    assert got == {
        "defect_001": ("null_customer_id", 100, 100),
        "defect_002": ("negative_quantity", 100, 200),
        "defect_003": ("duplicate_order_id", 100, 48),
        "defect_004": ("shipped_before_order", 100, 0),
        "defect_005": ("invalid_status", 100, 0),
        "defect_006": ("orphan_customer_id", 100, 0),
        "defect_007": ("malformed_email", 100, 0),
        "defect_008": ("future_order_date", 100, 0),
    }
    history = spark.table(f"{namespace}.injected_defects")
    assert history.count() == 8


@pytest.fixture(scope="module")
def default_profile(spark):
    import tempfile

    root = tempfile.mkdtemp(prefix="dqforge-test-", dir="/tmp")
    namespace = _namespace(spark, root, "default")
    profile = storage.generate_inject_profile(spark, namespace, run_time=RUN_TIME)
    return namespace, {(r.table_name, r.column_name): r for r in profile.collect()}


def test_default_profile_values(default_profile):
    _, p = default_profile
    assert len(p) == 19
    expected = {
        ("customers", "customer_id"): (10_000, 0, 10_000, "1", "10000"),
        ("customers", "email"): (10_000, 0, 9_901, None, None),
        ("customers", "country"): (10_000, 0, 6, None, None),
        ("customers", "created_at"): (10_000, 0, 730, "2024-01-01 00:00:00", "2025-12-30 00:00:00"),
        ("orders", "order_id"): (25_100, 0, 25_000, "1", "25000"),
        ("orders", "customer_id"): (25_100, 100, 10_001, "1", "999999999"),
        ("orders", "order_date"): (25_100, 0, 731, "2024-01-01 00:00:00", "2099-01-01 00:00:00"),
        ("orders", "shipped_date"): (25_100, 12_500, 736, "2024-01-02 00:00:00", "2026-01-06 00:00:00"),
        ("orders", "status"): (25_100, 0, 5, None, None),
        ("orders", "load_ts"): (25_100, 0, 730, "2024-01-01 12:00:00", "2025-12-30 12:00:00"),
        ("order_items", "order_id"): (60_000, 0, 25_000, "1", "25000"),
        ("order_items", "product_id"): (60_000, 0, 500, "1", "500"),
        ("order_items", "quantity"): (60_000, 0, 6, "-1", "5"),
        ("order_items", "unit_price"): (60_000, 0, 9_900, "10.0", "108.99"),
        ("payments", "payment_id"): (25_000, 0, 25_000, "1", "25000"),
        ("payments", "order_id"): (25_000, 0, 25_000, "1", "25000"),
        ("payments", "amount"): (25_000, 0, 9_950, "50.0", "149.49"),
        ("payments", "method"): (25_000, 0, 4, None, None),
        ("payments", "paid_at"): (25_000, 0, 730, "2024-01-01 14:00:00", "2025-12-30 14:00:00"),
    }
    for key, (rows, nulls, distinct, low, high) in expected.items():
        r = p[key]
        assert (r.total_rows, r.null_count, r.distinct_count, r.min_value, r.max_value) == (rows, nulls, distinct, low, high), key
        assert r.profiled_at == RUN_TIME


def test_default_profile_distributions(default_profile):
    _, p = default_profile

    def dist(table, column):
        return [(e.value, e["count"]) for e in p[(table, column)].value_distribution]

    assert dist("customers", "country") == [("DE", 1667), ("GB", 1667), ("IN", 1667), ("US", 1667), ("AU", 1666), ("SG", 1666)]
    assert dist("orders", "status") == [
        ("CANCELLED", 6250), ("DELIVERED", 6250), ("PLACED", 6250), ("SHIPPED", 6250), ("INVALID_STATUS", 100)
    ]
    assert dist("order_items", "quantity") == [("1", 11940), ("2", 11940), ("3", 11940), ("4", 11940), ("5", 11940), ("-1", 300)]
    assert dist("orders", "customer_id")[:3] == [("<NULL>", 100), ("999999999", 100), ("203", 4)]
    assert [v for v, _ in dist("orders", "customer_id")[2:]] == [str(k) for k in range(203, 211)]


def test_default_injection_checks(spark, default_profile):
    namespace, _ = default_profile
    clean = {n: spark.table(f"{namespace}.{n}") for n in ("customers", "orders", "order_items")}
    copy = {n: spark.table(f"{namespace}.{n}_defective") for n in ("customers", "orders", "order_items")}
    assert copy["orders"].count() == 25_100
    orphans = C.orphan_count(copy["orders"], "customer_id", copy["customers"], "customer_id").first()[0]
    assert orphans == 200
    assert C.orphan_count(clean["orders"], "customer_id", clean["customers"], "customer_id").first()[0] == 0
    assert copy["order_items"].where(F.col("quantity") <= 0).count() == 300
    assert copy["orders"].where(rules.shipped_before_order(F.col("shipped_date"), F.col("order_date"))).count() == 150
    manifest = {r.defect_id: r.affected_row_count for r in spark.table(f"{namespace}.injected_defects").collect()}
    assert manifest == {f"defect_00{i}": (300 if i == 2 else 100) for i in range(1, 9)}

"""One key holding a third of all rows: results stay exact and plans pre-aggregate."""

from pyspark.sql import functions as F

from dqforge.operators import checks as C
from dqforge.operators import profile as P


def _hot_orders(spark):
    # Made-up orders: customer 7 holds a third of them, customer 999 is unknown, some have none.
    rows = [(i, 7 if i % 3 == 0 else (999 if i % 97 == 0 else (None if i % 89 == 0 else i % 50))) for i in range(1, 30_001)]
    orders = spark.createDataFrame(rows, "order_id bigint, customer_id bigint").repartition(9)
    customers = spark.createDataFrame([(i,) for i in range(0, 50)], "customer_id bigint")
    return orders, customers, rows


def test_orphan_counts_with_a_hot_key(spark):
    orders, customers, rows = _hot_orders(spark)
    expected = sum(1 for _, c in rows if c is None or not (0 <= c < 50))
    assert C.orphan_count(orders, "customer_id", customers, "customer_id").first()[0] == expected
    listed = {r.orphan_key: r.row_count for r in C.orphan_keys(orders, "customer_id", customers, "customer_id").collect()}
    assert listed == {999: sum(1 for _, c in rows if c == 999), None: sum(1 for _, c in rows if c is None)}


def test_a_hot_customer_is_split_when_orphan_rows_are_listed(spark):
    orders, customers, rows = _hot_orders(spark)
    tables = {"shop_orders": orders.withColumn("status", F.lit("PLACED")).withColumn("order_date", F.lit(None).cast("timestamp_ntz"))
              .withColumn("shipped_date", F.lit(None).cast("timestamp_ntz")),
              "order_items": spark.createDataFrame([], "order_id bigint, quantity int"),
              "customers": customers.withColumn("email", F.lit("a@b.c"))}
    _, flagged, _ = C.flag_rules(tables)["orphan_customer_id"]
    assert flagged.count() == sum(1 for _, c in rows if c == 999)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        _, flagged, _ = C.flag_rules(tables)["orphan_customer_id"]
        flagged.collect()
        assert "skew=true" in flagged._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_repeated_orders_are_listed_with_all_their_columns(spark):
    # Made-up orders: order 5 occurs 300 times.
    orders = spark.createDataFrame([(5 if i < 300 else i, i) for i in range(1000)], "order_id bigint, n int")
    found = C.rows_with_keys(orders, "order_id", C.repeated_keys(orders, "order_id"))
    assert found.columns == orders.columns and sorted(r.n for r in found.collect()) == list(range(300))


def test_count_plans_aggregate_before_the_join(spark):
    orders, customers, _ = _hot_orders(spark)
    plan = C.orphan_count(orders, "customer_id", customers, "customer_id")._jdf.queryExecution().executedPlan().toString()
    join_at = plan.find("Join")
    assert join_at >= 0 and "HashAggregate" in plan[join_at:]


def test_profile_with_a_hot_value(spark):
    orders, _, rows = _hot_orders(spark)
    top = P.value_distribution(orders, ["customer_id"]).first().value_distribution
    assert (top[0].value, top[0]["count"]) == ("7", sum(1 for _, c in rows if c == 7))

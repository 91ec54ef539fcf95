"""Orders along time: their state when money was settled, how many a customer had open at once, and whether numbers rise with dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dqforge.operators.inversions import larger_values_before
from dqforge.operators.timeline import most_open_at_once, with_state_as_of
from dqforge.plans.common import table


def order_state_at_settlement(spark: SparkSession, folder: str) -> DataFrame:
    """Each settlement with its order's status at that moment, to find money taken for cancelled or unknown orders.

    One row per settlement, however often it was delivered. ``known_since`` is when
    the order's row reached the platform; it is null, like the status, if none had by then.
    """
    own = F.max(F.struct("order_id", "settled_at")).alias("own")
    settlements = table(spark, folder, "settlements").groupBy("settlement_id").agg(own).select("settlement_id", "own.*")
    states = table(spark, folder, "shop_orders").select("order_id", F.col("load_ts").alias("known_since"), "status")
    found = with_state_as_of(settlements, "settled_at", states, "known_since", "order_id", ["status"])
    return found.select("settlement_id", "order_id", "settled_at", "known_since", "status")


def open_orders_per_customer(spark: SparkSession, folder: str) -> DataFrame:
    """The most orders that each customer had open at once, and when that was first so.

    An order is open until it ships; one that hasn't stays open as long as it is
    only placed. The row of an order that was loaded last counts.
    """
    last = F.max(F.struct("load_ts", "customer_id", "order_date", "shipped_date", "status")).alias("last")
    orders = table(spark, folder, "shop_orders").groupBy("order_id").agg(last).select("last.*")
    orders = orders.where("shipped_date IS NOT NULL OR status = 'PLACED'")
    return most_open_at_once(orders, "customer_id", "order_date", "shipped_date")


def order_date_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """For each order, how many lower-numbered orders are dated later, to check that order numbers rise with time.

    An order without a date has no number of conflicts, and is none for others.
    """
    since_1970 = (F.col("o_orderdate") - F.lit("1970-01-01").cast("timestamp_ntz")).cast("interval second")
    date = (since_1970.cast("decimal(18,6)") * 1_000_000).cast("bigint")
    orders = table(spark, folder, "orders").select("o_orderkey", date.alias("date"))
    return larger_values_before(orders, "o_orderkey", "date").withColumnRenamed("found", "conflicts")


STATE_AT_SETTLEMENT_SQL = """
WITH own AS (SELECT DISTINCT settlement_id, order_id, settled_at FROM settlements)
SELECT settlement_id, own.order_id, settled_at, max(load_ts) AS known_since, arg_max_null(status, load_ts) AS status
FROM own LEFT JOIN shop_orders o ON o.order_id = own.order_id AND o.load_ts <= own.settled_at
GROUP BY ALL
"""

OPEN_ORDERS_SQL = """
WITH latest AS (
    SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY load_ts DESC) = 1
), opened AS (
    SELECT customer_id, order_date, coalesce(shipped_date, TIMESTAMP '9999-01-01') AS until
    FROM latest WHERE customer_id IS NOT NULL AND (shipped_date > order_date OR (shipped_date IS NULL AND status = 'PLACED'))
), counted AS (
    SELECT a.customer_id, a.order_date, (SELECT count(*) FROM opened b WHERE b.customer_id = a.customer_id AND b.order_date <= a.order_date AND b.until > a.order_date) AS n
    FROM (SELECT DISTINCT customer_id, order_date FROM opened) a
)
SELECT customer_id, max(n) AS most_open, arg_min(order_date, (-n, order_date)) AS first_reached_at
FROM counted GROUP BY customer_id
"""

ORDER_DATE_CONFLICTS_SQL = """
SELECT o_orderkey, CASE WHEN o_orderdate IS NOT NULL THEN coalesce(n, 0) END AS conflicts
FROM orders LEFT JOIN (
    SELECT a.o_orderkey AS later_key, count(*) AS n
    FROM orders a JOIN orders b ON b.o_orderkey < a.o_orderkey AND b.o_orderdate > a.o_orderdate
    GROUP BY a.o_orderkey
) ON later_key = o_orderkey
"""

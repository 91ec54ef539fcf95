"""Orders that aren't settled in time, kept current as orders and settlements arrive.

Two streams are read, each at its own pace. What a micro-batch knows of an order
is small and can be merged in any sequence: its latest row, and its earliest
settlement. Every batch writes these to a folder of its own, so late rows count
as if they had been on time, none has to wait for the other stream, and a batch
that is replayed after a stop replaces its first attempt. The orders that are
open are found by merging what all batches know.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dqforge.session import scratch_path
from dqforge.sources import schemas
from dqforge.streaming.quality import arriving_file, read_partials, start_partials

# Days within which an order should be settled.
SETTLED_WITHIN = 4

_ORDERS, _SETTLEMENTS = "arrived_orders", "arrived_settlements"


def _latest_orders(rows: DataFrame) -> DataFrame:
    latest = F.max(F.struct("load_ts", "order_date")).alias("latest")
    return rows.where("order_id IS NOT NULL").groupBy("order_id").agg(latest).select("order_id", "latest.*")


def _earliest_settlements(rows: DataFrame) -> DataFrame:
    return rows.where("order_id IS NOT NULL").groupBy("order_id").agg(F.min("settled_at").alias("settled_at"))


def unsettled_orders_result(spark: SparkSession, state_dir: str, within: int = SETTLED_WITHIN) -> DataFrame:
    """``(order_id, order_date, first_settled_at)`` of the orders without a settlement in time, from all batches so far.

    An order settled later has the time of its first settlement, one that isn't
    settled at all has none.
    """
    orders = _latest_orders(read_partials(spark, state_dir, _ORDERS, "order_id bigint, load_ts timestamp_ntz, order_date timestamp_ntz"))
    settled = _earliest_settlements(read_partials(spark, state_dir, _SETTLEMENTS, "order_id bigint, settled_at timestamp_ntz"))
    in_time = F.col("settled_at") <= F.col("order_date") + F.make_dt_interval(F.lit(within))
    open_ = orders.join(settled, "order_id", "left").where(~F.coalesce(in_time, F.lit(False)))
    return open_.select("order_id", "order_date", F.col("settled_at").alias("first_settled_at"))


def run_unsettled_orders(spark: SparkSession, orders: DataFrame, settlements: DataFrame, state_dir: str, within: int = SETTLED_WITHIN) -> DataFrame:
    """Take in what has arrived on both streams since the last run, then list the orders without a settlement in time."""
    queries = [
        start_partials(orders, _latest_orders, state_dir, _ORDERS, small=False),
        start_partials(settlements, _earliest_settlements, state_dir, _SETTLEMENTS, small=False),
    ]
    for query in queries:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return unsettled_orders_result(spark, state_dir, within)


def stream_unsettled_orders(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    """Orders that aren't settled within four days, from shop_orders and settlements read as streams."""
    state_dir = state_dir or scratch_path(spark, "stream-unsettled")
    orders, settlements = (arriving_file(spark, folder, name, schema) for name, schema in (("shop_orders", schemas.ORDERS), ("settlements", schemas.SETTLEMENTS)))
    return run_unsettled_orders(spark, orders, settlements, state_dir)


UNSETTLED_ORDERS_SQL = """
WITH latest AS (SELECT order_id, arg_max(order_date, load_ts) AS order_date FROM shop_orders GROUP BY order_id)
SELECT o.order_id, order_date, min(settled_at) AS first_settled_at
FROM latest o LEFT JOIN settlements s ON s.order_id = o.order_id
GROUP BY ALL
HAVING coalesce(min(settled_at) > order_date + INTERVAL 4 DAY, true)
"""

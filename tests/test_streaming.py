"""Streaming counts: many batches, a restart, and agreement with the batch result."""

import os

from pyspark.sql import functions as F
from sqlcheck import compare

from dqforge.sources import tables as S
from dqforge.streaming import quality as Q


def _land(spark, source, landing, parts):
    """Write shop_orders into ``parts`` arrival-ordered files under ``landing``."""
    orders = S.read_table(spark, source, "shop_orders")
    ordered = orders.withColumn("__part", F.ntile(parts).over(__import__("pyspark.sql").sql.Window.orderBy("load_ts", "order_id")))
    pieces = []
    for i in range(1, parts + 1):
        path = os.path.join(landing, "shop_orders", f"part-{i:03d}")
        pieces.append(path)
        ordered.where(F.col("__part") == i).drop("__part").coalesce(1).write.parquet(path)
    return pieces


def test_no_single_task_finishes_all_groups_of_a_batch(spark, scratch):
    count = lambda batch: batch.groupBy("id").count().select(F.spark_partition_id().alias("task"))
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # it would join such small partitions
    try:
        Q._partials_sink(scratch, count)(spark.range(1000), 0)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    written = os.path.join(scratch, f"batch={0:020d}")
    assert spark.read.parquet(written).distinct().count() > 1
    assert len([name for name in os.listdir(written) if name.endswith(".parquet")]) == 1


def test_null_profile_over_batches_and_restart(spark, scratch, odd):
    landing = os.path.join(scratch, "landing")
    state = os.path.join(scratch, "state")
    _land(spark, odd, landing, 4)
    first = Q.arriving_table(spark, landing, "shop_orders", files_per_batch=1)
    Q.run_null_profile(spark, first, state)
    again = Q.arriving_table(spark, landing, "shop_orders", files_per_batch=1)
    result = Q.run_null_profile(spark, again, state)
    assert compare(result, odd, Q.STREAMED_NULL_COUNTS_SQL) == []
    partials = spark.read.parquet(os.path.join(state, "null_profile", "partials"))
    assert partials.select("batch").distinct().count() == 4


def test_restart_after_more_files_arrive(spark, scratch, odd):
    staging = os.path.join(scratch, "staging")
    landing = os.path.join(scratch, "landing")
    state = os.path.join(scratch, "state")
    pieces = _land(spark, odd, staging, 4)
    customers = S.read_table(spark, odd, "customers")
    os.makedirs(os.path.join(landing, "shop_orders"))
    for piece in pieces[:2]:
        os.rename(piece, os.path.join(landing, "shop_orders", os.path.basename(piece)))
    Q.run_orphans_by_load_day(spark, Q.arriving_table(spark, landing, "shop_orders", files_per_batch=1), customers, state)
    Q.run_daily_order_quality(spark, lambda: Q.arriving_table(spark, landing, "shop_orders", files_per_batch=1), state)
    for piece in pieces[2:]:
        os.rename(piece, os.path.join(landing, "shop_orders", os.path.basename(piece)))
    orphans = Q.run_orphans_by_load_day(spark, Q.arriving_table(spark, landing, "shop_orders", files_per_batch=1), customers, state)
    days = Q.run_daily_order_quality(spark, lambda: Q.arriving_table(spark, landing, "shop_orders", files_per_batch=1), state)
    assert compare(orphans, odd, Q.ORPHANS_BY_LOAD_DAY_SQL) == []
    assert compare(days, odd, Q.DAILY_ORDER_QUALITY_SQL) == []


def test_replayed_batch_replaces_its_partial(spark, scratch):
    state = os.path.join(scratch, "state")
    batch = spark.createDataFrame([(1, None, None, None, None, None)], "order_id bigint, customer_id bigint, order_date timestamp_ntz, shipped_date timestamp_ntz, status string, load_ts timestamp_ntz")
    sink = Q._partials_sink(os.path.join(state, "null_profile", "partials"), Q._null_partial)
    sink(batch, 0)
    sink(batch, 0)
    rows = {r.column_name: r for r in Q.null_profile_result(spark, state).collect()}
    assert rows["order_id"].total_rows == 1 and rows["customer_id"].null_count == 1


def test_no_partials_yet_gives_zero_counts(spark, scratch):
    rows = Q.null_profile_result(spark, os.path.join(scratch, "nothing")).collect()
    assert {r.total_rows for r in rows} == {0} and {r.null_percentage for r in rows} == {0.0}


def test_crash_after_a_partial_is_written_is_not_counted_twice(spark, scratch, odd):
    landing = os.path.join(scratch, "landing")
    state = os.path.join(scratch, "state")
    _land(spark, odd, landing, 3)
    partials = os.path.join(state, "null_profile", "partials")
    checkpoint = os.path.join(state, "null_profile", "checkpoint")
    write = Q._partials_sink(partials, Q._null_partial)

    def write_then_fail(batch, batch_id):
        write(batch, batch_id)
        if batch_id == 1:
            raise RuntimeError("simulated loss after the partial was written")

    stream = Q.arriving_table(spark, landing, "shop_orders", files_per_batch=1)
    query = stream.writeStream.foreachBatch(write_then_fail).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    except Exception:
        pass
    assert query.exception() is not None
    restarted = Q.run_null_profile(spark, Q.arriving_table(spark, landing, "shop_orders", files_per_batch=1), state)
    assert compare(restarted, odd, Q.STREAMED_NULL_COUNTS_SQL) == []


def test_shared_batch_times_are_refused(spark, scratch):
    import datetime as dt

    import pytest

    partials = os.path.join(scratch, "state", "daily_order_quality_orders", "partials")
    when = dt.datetime(2026, 1, 1)
    for batch in (0, 1):
        spark.createDataFrame([(dt.date(2025, 1, 1), 1, when)], "order_day date, distinct_orders bigint, batch_time timestamp").write.parquet(
            os.path.join(partials, f"batch={batch:020d}")
        )
    with pytest.raises(RuntimeError, match="share the batch time"):
        Q.daily_order_quality_result(spark, os.path.join(scratch, "state"))


def test_first_sighting_aggregation_combines_before_its_shuffle(spark, odd, scratch):
    stream = Q.arriving_file(spark, odd, "shop_orders")
    pairs = (
        stream.select(F.to_date("order_date").alias("order_day"), "order_id", F.current_timestamp().alias("t"))
        .groupBy("order_day", "order_id")
        .agg(F.min("t").alias("first_seen"), F.max("t").alias("last_seen"))
    )
    query = Q.start_partials(pairs, Q._first_seen_partial, scratch, "plan_check", output_mode="update")
    query.awaitTermination()
    plan = query._jsq.explainInternal(False)
    assert "StateStoreSave" in plan and "partial_min" in plan
    assert plan.index("Exchange") < plan.rindex("partial_min")


def test_a_table_stored_as_part_files_gives_the_same_figures(spark, scratch, odd):
    for table in ("shop_orders", "customers"):
        spark.read.parquet(os.path.join(odd, f"{table}.parquet")).repartition(3).write.parquet(os.path.join(scratch, f"{table}.parquet"))
    assert compare(Q.stream_null_profile(spark, scratch), odd, Q.STREAMED_NULL_COUNTS_SQL) == []
    assert compare(Q.stream_orphans_by_load_day(spark, scratch), odd, Q.ORPHANS_BY_LOAD_DAY_SQL) == []
    assert compare(Q.stream_daily_order_quality(spark, scratch), odd, Q.DAILY_ORDER_QUALITY_SQL) == []


def test_merged_partials_count_once(spark, scratch, odd):
    landing, state = os.path.join(scratch, "landing"), os.path.join(scratch, "state")
    _land(spark, odd, landing, 4)
    Q.run_null_profile(spark, Q.arriving_table(spark, landing, "shop_orders", files_per_batch=1), state)
    partials = os.path.join(state, "null_profile", "partials")
    schema = spark.read.parquet(partials).drop("batch").schema
    for upto in (1, 2, 2):  # merging again after a stop changes nothing
        Q.merge_partials(spark, partials, schema, upto)
        assert compare(Q.null_profile_result(spark, state), odd, Q.STREAMED_NULL_COUNTS_SQL) == []

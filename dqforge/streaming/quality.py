"""Quality counts kept current as rows arrive, without rescanning the table.

Each job reads a table as a stream of arriving files and keeps its figures in
*partials*: every micro-batch aggregates its own rows (a plain batch plan, so
joins and adaptive execution work as usual) and writes the result to a folder
named after its batch id. The final figures are the sum of all partials.

Progress is committed in the query's checkpoint folder. After a stop, Spark
replays the last uncommitted batch with the same id and the same files; its
partial is written to the same folder again, replacing the earlier attempt,
so no row is counted twice and none is missed. No row is ever dropped for
lateness: there is no watermark, and a late row simply adds to its day.

Distinct orders per day are not additive across batches. They come from a
streaming aggregation per (day, order) that keeps the first and last
micro-batch time at which the pair was seen; its state (one entry per pair)
is partitioned across the cluster, and like any aggregation it combines
partially before its shuffle, so a pair repeated in a third of all rows is
collapsed before it travels. In update mode each batch emits only the pairs
it touched; those whose first and last times are both this batch's are new,
and their counts are additive again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from dqforge.functions import rules
from dqforge.functions.literal import literal_rows
from dqforge.sources import schemas
from dqforge.sources.tables import read_table
from dqforge.session import scratch_path


def arriving_table(
    spark: SparkSession, folder: str, name: str, schema=schemas.ORDERS, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the files of table ``name`` in ``folder``.

    Matches ``<name>.parquet`` and any part files below ``<name>/``, so a
    landing folder that receives new part files keeps feeding the stream.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", "true").parquet(f"{folder.rstrip('/')}/{name}")


def arriving_file(spark: SparkSession, folder: str, name: str, schema=schemas.ORDERS) -> DataFrame:
    """Stream ``<folder>/<name>.parquet``, be it one file or a folder of part files."""
    # As a pattern, the path may name a file as well as a folder.
    return spark.readStream.schema(schema).parquet(f"{folder.rstrip('/')}/{{{name}}}.parquet")


# After so many batches, their partials are also kept together in one file.
MERGED_BATCHES = 500


def _partials_sink(partials: str, build: Callable[[DataFrame], DataFrame], small: bool = True) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        if not small:
            build(batch).write.mode("overwrite").parquet(f"{partials}/batch={batch_id:020d}")
            return
        # A partial has one row per group (a day or a column), so one file per batch suffices. Not coalesce:
        # that would have one task finish the aggregates of all partitions, with memory for each.
        own = build(batch).repartition(1)
        own.write.mode("overwrite").parquet(f"{partials}/batch={batch_id:020d}")
        if batch_id and batch_id % MERGED_BATCHES == 0:
            merge_partials(batch.sparkSession, partials, own.schema, batch_id - 1)

    return write


def merge_partials(spark: SparkSession, partials: str, schema: T.StructType, upto: int) -> None:
    """Keep the partials of all batches up to ``upto`` in one file, which readers then prefer.

    Those batches are committed, so their partials no longer change. Running
    this again gives the same file, and single partials stay where they are.
    """
    rows = _partials(spark, partials, schema, merged_before=upto).where(F.col("batch") <= upto)
    rows.coalesce(1).write.mode("overwrite").parquet(f"{partials}-merged/upto={upto:020d}")


def _existing(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _partials(spark: SparkSession, partials: str, schema: T.StructType, merged_before: int | None = None) -> DataFrame | None:
    """The rows of all partials with their ``batch``: the last merged file (before a batch) and what came after it."""
    single = _existing(spark, partials, schema)
    if single is None:
        return None
    single = single.withColumn("batch", F.col("batch").cast("bigint"))
    merged = _existing(spark, f"{partials}-merged", T.StructType([*schema.fields, T.StructField("batch", T.LongType())]))
    if merged is not None and merged_before is not None:
        merged = merged.where(F.col("upto") < merged_before)
    last = merged.agg(F.max("upto")).first()[0] if merged is not None else None
    if last is None:
        return single
    return merged.where(F.col("upto") == last).drop("upto").unionByName(single.where(F.col("batch") > last))


def start_partials(
    stream: DataFrame,
    build: Callable[[DataFrame], DataFrame],
    state_dir: str,
    name: str,
    available_now: bool = True,
    output_mode: str = "append",
    small: bool = True,
) -> StreamingQuery:
    """Start a query that writes ``build(batch)`` as the partial of each micro-batch.

    Partials that aren't ``small``, with a row per order rather than per day or
    column, are spread over several files and never merged into one.
    """
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(_partials_sink(f"{state_dir}/{name}/partials", build, small))
        .option("checkpointLocation", f"{state_dir}/{name}/checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_partials(spark: SparkSession, state_dir: str, name: str, schema) -> DataFrame:
    """All partials written so far (empty with ``schema`` when none exist yet)."""
    schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows = _partials(spark, f"{state_dir}/{name}/partials", schema)
    return literal_rows(spark, [], T.StructType([*schema.fields, T.StructField("batch", T.LongType())])) if rows is None else rows


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---------------------------------------------------------------------------
# Row and null counts per column.
# ---------------------------------------------------------------------------

_NULL_COLUMNS = schemas.ORDERS.fieldNames()


def _null_partial(batch: DataFrame) -> DataFrame:
    return batch.agg(
        F.count(F.lit(1)).alias("total_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"nulls_{c}") for c in _NULL_COLUMNS],
    )


def null_profile_result(spark: SparkSession, state_dir: str, name: str = "null_profile") -> DataFrame:
    """``(column_name, total_rows, null_count, null_percentage)`` from the partials so far."""
    schema = "total_rows bigint, " + ", ".join(f"nulls_{c} bigint" for c in _NULL_COLUMNS)
    partials = read_partials(spark, state_dir, name, schema)
    totals = partials.agg(
        F.coalesce(F.sum("total_rows"), F.lit(0)).alias("total_rows"),
        *[F.coalesce(F.sum(f"nulls_{c}"), F.lit(0)).alias(f"nulls_{c}") for c in _NULL_COLUMNS],
    )
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"nulls_{c}").alias("null_count")) for c in _NULL_COLUMNS])
    long_form = totals.select("total_rows", F.inline(entries))
    return long_form.select(
        "column_name",
        F.col("total_rows").cast("bigint").alias("total_rows"),
        F.col("null_count").cast("bigint").alias("null_count"),
        F.coalesce(F.try_divide(F.col("null_count").cast("double"), F.col("total_rows").cast("double")) * F.lit(100.0), F.lit(0.0)).alias(
            "null_percentage"
        ),
    )


def run_null_profile(spark: SparkSession, stream: DataFrame, state_dir: str, name: str = "null_profile") -> DataFrame:
    """Consume everything available, then return the per-column null counts."""
    _run(start_partials(stream, _null_partial, state_dir, name))
    return null_profile_result(spark, state_dir, name)


# ---------------------------------------------------------------------------
# Missing and unknown customers per load day.
# ---------------------------------------------------------------------------


# Customer ids of a batch that are sent to every task: at most about 16 MB.
BROADCAST_KEYS = 1_000_000


def _orphan_partial(customers: DataFrame) -> Callable[[DataFrame], DataFrame]:
    ids = customers.select("customer_id").where(F.col("customer_id").isNotNull())

    def build(batch: DataFrame) -> DataFrame:
        per_key = batch.groupBy(F.to_date("load_ts").alias("load_day"), "customer_id").agg(F.count(F.lit(1)).alias("n"))
        wanted = per_key.select("customer_id").distinct()
        # A batch with few customers picks them out of the table where it lies, instead of shuffling the whole table.
        few = wanted.count() <= BROADCAST_KEYS
        known = (ids.join(F.broadcast(wanted), "customer_id", "left_semi") if few else ids).distinct().withColumn("known", F.lit(True))
        flagged = per_key.join(known, "customer_id", "left")
        return flagged.groupBy("load_day").agg(
            F.sum("n").alias("rows"),
            F.sum(F.when(F.col("customer_id").isNull(), F.col("n")).otherwise(0)).alias("null_customer_rows"),
            F.sum(F.when(F.col("customer_id").isNotNull() & F.col("known").isNull(), F.col("n")).otherwise(0)).alias(
                "orphan_customer_rows"
            ),
        )

    return build


def orphans_by_load_day_result(spark: SparkSession, state_dir: str, name: str = "orphans_by_load_day") -> DataFrame:
    partials = read_partials(spark, state_dir, name, "load_day date, rows bigint, null_customer_rows bigint, orphan_customer_rows bigint")
    return partials.groupBy("load_day").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum("null_customer_rows").cast("bigint").alias("null_customer_rows"),
        F.sum("orphan_customer_rows").cast("bigint").alias("orphan_customer_rows"),
    )


def run_orphans_by_load_day(
    spark: SparkSession, stream: DataFrame, customers: DataFrame, state_dir: str, name: str = "orphans_by_load_day"
) -> DataFrame:
    """Consume everything available, then return per load day the rows with missing or unknown customers.

    Each batch is reduced to one row per (day, customer) before it meets the
    customers table, so an account holding a tenth of all orders costs one
    record per day and batch.
    """
    _run(start_partials(stream, _orphan_partial(customers), state_dir, name))
    return orphans_by_load_day_result(spark, state_dir, name)


# ---------------------------------------------------------------------------
# Orders and their problems per order day.
# ---------------------------------------------------------------------------


def _day_partial(batch: DataFrame) -> DataFrame:
    return batch.groupBy(F.to_date("order_date").alias("order_day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(rules.invalid_status(F.col("status"))).alias("invalid_status_rows"),
        F.count_if(rules.shipped_before_order(F.col("shipped_date"), F.col("order_date"))).alias("shipped_before_order_rows"),
    )


def _first_seen_partial(batch: DataFrame) -> DataFrame:
    # The pairs this batch touched all carry its time as last_seen; those first seen now have first_seen equal to it.
    return batch.groupBy("order_day").agg(
        F.count_if(F.col("first_seen") == F.col("last_seen")).alias("distinct_orders"),
        F.max("last_seen").alias("batch_time"),
    )


def daily_order_quality_result(spark: SparkSession, state_dir: str, name: str = "daily_order_quality") -> DataFrame:
    days = read_partials(
        spark, state_dir, f"{name}_rows", "order_day date, rows bigint, invalid_status_rows bigint, shipped_before_order_rows bigint"
    ).groupBy("order_day").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum("invalid_status_rows").cast("bigint").alias("invalid_status_rows"),
        F.sum("shipped_before_order_rows").cast("bigint").alias("shipped_before_order_rows"),
    )
    first_seen = read_partials(spark, state_dir, f"{name}_orders", "order_day date, distinct_orders bigint, batch_time timestamp")
    _require_distinct_batch_times(spark, state_dir, f"{name}_orders")
    orders = first_seen.groupBy("order_day").agg(F.sum("distinct_orders").cast("bigint").alias("distinct_orders"))
    return days.join(orders, "order_day", "left").select(
        "order_day",
        "rows",
        F.coalesce(F.col("distinct_orders"), F.lit(0)).cast("bigint").alias("distinct_orders"),
        "invalid_status_rows",
        "shipped_before_order_rows",
    )


def _require_distinct_batch_times(spark: SparkSession, state_dir: str, name: str) -> None:
    """Fail rather than over-count if two micro-batches ever shared a batch time."""
    partials = read_partials(spark, state_dir, name, "order_day date, distinct_orders bigint, batch_time timestamp")
    clashes = partials.groupBy("batch_time").agg(F.count_distinct("batch").alias("n")).where(F.col("n") > 1).limit(1).collect()
    if clashes:
        raise RuntimeError(f"micro-batches of {name} share the batch time {clashes[0]['batch_time']}; first sightings are ambiguous")


def run_daily_order_quality(
    spark: SparkSession, stream_factory: Callable[[], DataFrame], state_dir: str, name: str = "daily_order_quality"
) -> DataFrame:
    """Consume everything available, then return per order day the rows, distinct orders and problems.

    Two queries read the same source: one writes additive per-batch counts,
    the other de-duplicates (order day, order id) pairs in streaming state and
    counts first sightings.
    """
    rows_query = start_partials(stream_factory(), _day_partial, state_dir, f"{name}_rows")
    # current_timestamp() is the micro-batch's own time, fixed in the offset log and so the same on replay.
    pairs = (
        stream_factory()
        .select(F.to_date("order_date").alias("order_day"), "order_id", F.current_timestamp().alias("__batch_time"))
        .groupBy("order_day", "order_id")
        .agg(F.min("__batch_time").alias("first_seen"), F.max("__batch_time").alias("last_seen"))
    )
    orders_query = start_partials(pairs, _first_seen_partial, state_dir, f"{name}_orders", output_mode="update")
    _run(rows_query)
    _run(orders_query)
    return daily_order_quality_result(spark, state_dir, name)


# ---------------------------------------------------------------------------
# Jobs over a folder: the table's file is the stream's source.
# ---------------------------------------------------------------------------


def stream_null_profile(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    """Per-column row and null counts of shop_orders, kept by a streaming query."""
    state_dir = state_dir or scratch_path(spark, "stream-null-profile")
    return run_null_profile(spark, arriving_file(spark, folder, "shop_orders"), state_dir)


def stream_orphans_by_load_day(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    """Per load day, arriving shop_orders rows with missing or unknown customers."""
    state_dir = state_dir or scratch_path(spark, "stream-orphans")
    customers = read_table(spark, folder, "customers")
    return run_orphans_by_load_day(spark, arriving_file(spark, folder, "shop_orders"), customers, state_dir)


def stream_daily_order_quality(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    """Per order day, arriving orders, distinct orders and their status and date problems."""
    state_dir = state_dir or scratch_path(spark, "stream-daily")
    return run_daily_order_quality(spark, lambda: arriving_file(spark, folder, "shop_orders"), state_dir)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): the streamed figures equal these batch figures.
# ---------------------------------------------------------------------------

STREAMED_NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) - count({c}) AS BIGINT) AS null_count, "
    f"coalesce(CAST(count(*) - count({c}) AS DOUBLE) / nullif(CAST(count(*) AS DOUBLE), 0) * 100.0, 0.0) AS null_percentage FROM shop_orders"
    for c in _NULL_COLUMNS
)

ORPHANS_BY_LOAD_DAY_SQL = (
    "SELECT CAST(load_ts AS DATE) AS load_day, CAST(count(*) AS BIGINT) AS rows, "
    "CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS null_customer_rows, "
    "CAST(count(*) FILTER (WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = o.customer_id)) AS BIGINT) "
    "AS orphan_customer_rows FROM shop_orders o GROUP BY 1"
)

DAILY_ORDER_QUALITY_SQL = (
    "SELECT CAST(order_date AS DATE) AS order_day, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT order_id) AS BIGINT) AS distinct_orders, "
    "CAST(count(*) FILTER (WHERE status IS NOT NULL AND status NOT IN ('PLACED', 'SHIPPED', 'DELIVERED', 'CANCELLED')) AS BIGINT) AS invalid_status_rows, "
    "CAST(count(*) FILTER (WHERE shipped_date < order_date) AS BIGINT) AS shipped_before_order_rows FROM shop_orders GROUP BY 1"
)

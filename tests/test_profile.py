"""Profiles of small hand-built tables with awkward values."""

import datetime as dt
import decimal
from collections import Counter

from pyspark.sql import Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dqforge.operators import profile as P

RUN_TIME = dt.datetime(2026, 1, 2, 3, 4, 5)


def _by_column(frame):
    return {r.column_name: r for r in frame.collect()}


def test_empty_table(spark):
    empty = spark.createDataFrame([], "a bigint, b string, c double")
    rows = _by_column(P.profile_table(empty, "empty", RUN_TIME))
    assert set(rows) == {"a", "b", "c"}
    for r in rows.values():
        assert (r.total_rows, r.null_count, r.null_percentage, r.distinct_count) == (0, 0, 0.0, 0)
        assert r.min_value is None and r.max_value is None and r.value_distribution == []
        assert r.profiled_at == RUN_TIME
    summary = _by_column(P.summary(empty))
    assert summary["a"].total_rows == 0 and summary["a"].null_percentage == 0.0


def test_all_null_column(spark):
    frame = spark.createDataFrame([(1, None), (2, None)], "a int, b double")
    r = _by_column(P.profile_table(frame, "t", RUN_TIME))["b"]
    assert (r.null_count, r.null_percentage, r.distinct_count, r.min_value, r.max_value) == (2, 100.0, 0, None, None)
    assert [(e.value, e["count"]) for e in r.value_distribution] == [("<NULL>", 2)]


def test_only_string_columns(spark):
    frame = spark.createDataFrame([("x", "y"), ("x", None)], "s string, t string")
    rows = _by_column(P.profile_table(frame, "t", RUN_TIME))
    assert rows["s"].min_value is None and rows["s"].distinct_count == 1
    assert rows["t"].null_count == 1


def test_numbers_compare_as_numbers_but_tie_on_text(spark):
    frame = spark.createDataFrame([(9,), (10,)], "n int")
    r = _by_column(P.profile_table(frame, "t", RUN_TIME))["n"]
    assert (r.min_value, r.max_value) == ("9", "10")
    assert [e.value for e in r.value_distribution] == ["10", "9"]


def test_zero_negative_zero_and_nan(spark):
    frame = spark.createDataFrame([(0.0,), (-0.0,), (float("nan"),), (float("nan"),)], "d double")
    r = _by_column(P.profile_table(frame, "t", RUN_TIME))["d"]
    assert (r.null_count, r.distinct_count, r.min_value, r.max_value) == (0, 2, "0.0", "NaN")
    assert sorted((e.value, e["count"]) for e in r.value_distribution) == [("0.0", 2), ("NaN", 2)]
    s = _by_column(P.summary(frame))["d"]
    assert (s.min_value, s.max_value) == ("0.0", "NaN")
    assert _by_column(P.distinct_counts(frame))["d"].distinct_count == 2


def test_null_beside_the_null_label(spark):
    frame = spark.createDataFrame([("<NULL>",), (None,), (None,)], "s string")
    r = _by_column(P.profile_table(frame, "t", RUN_TIME))["s"]
    assert [(e.value, e["count"]) for e in r.value_distribution] == [("<NULL>", 2), ("<NULL>", 1)]
    assert r.distinct_count == 1


def test_awkward_column_names(spark):
    frame = spark.createDataFrame([(1, 2, 3), (1, None, 3)], "`count` int, `value` int, `a.b` int")
    rows = _by_column(P.profile_table(frame, "t", RUN_TIME))
    assert set(rows) == {"count", "value", "a.b"}
    assert rows["value"].null_count == 1 and rows["count"].distinct_count == 1
    assert [(e.value, e["count"]) for e in rows["count"].value_distribution] == [("1", 2)]


def test_nested_binary_boolean_date_decimal(spark):
    schema = T.StructType(
        [
            T.StructField("m", T.MapType(T.StringType(), T.IntegerType())),
            T.StructField("arr", T.ArrayType(T.FloatType())),
            T.StructField("st", T.StructType([T.StructField("x", T.IntegerType())])),
            T.StructField("bin", T.BinaryType()),
            T.StructField("flag", T.BooleanType()),
            T.StructField("day", T.DateType()),
            T.StructField("dec", T.DecimalType(10, 2)),
        ]
    )
    rows = [
        ({"a": 1}, [1.0, 2.0], Row(x=1), bytearray(b"\x01\x02"), True, dt.date(2024, 1, 2), decimal.Decimal("1.50")),
        ({"a": 1}, [1.0, 2.0], Row(x=2), bytearray(b"\x01"), False, dt.date(2023, 5, 6), decimal.Decimal("-3.25")),
        (None, None, None, None, None, None, None),
    ]
    frame = spark.createDataFrame(rows, schema)
    got = _by_column(P.profile_table(frame, "t", RUN_TIME))
    assert got["m"].distinct_count == 1 and got["m"].min_value is None
    assert got["arr"].distinct_count == 1 and got["st"].distinct_count == 2
    assert got["bin"].distinct_count == 2 and {e.value for e in got["bin"].value_distribution} == {"0102", "01", "<NULL>"}
    assert got["flag"].min_value is None and {e.value for e in got["flag"].value_distribution} == {"true", "false", "<NULL>"}
    assert (got["day"].min_value, got["day"].max_value) == ("2023-05-06", "2024-01-02")
    assert (got["dec"].min_value, got["dec"].max_value) == ("-3.25", "1.50")
    assert got["dec"].data_type == "decimal(10,2)"


def test_many_ties_give_the_same_ten_under_any_partitioning(spark):
    frame = spark.createDataFrame([(f"v{i:03d}",) for i in range(200)], "s string")
    first = [e.value for e in P.value_distribution(frame).first().value_distribution]
    again = [e.value for e in P.value_distribution(frame.repartition(17).sortWithinPartitions(F.rand(3))).first().value_distribution]
    assert first == again == [f"v{i:03d}" for i in range(10)]


def test_profile_matches_brute_force(spark, odd):
    frame = spark.read.parquet(f"{odd}/payments.parquet")
    pdf = frame.toPandas()
    rows = _by_column(P.profile_table(frame, "payments", RUN_TIME))
    for column in frame.columns:
        series = pdf[column]
        assert rows[column].total_rows == len(pdf)
        assert rows[column].null_count == int(series.isna().sum()) or column == "amount"
    assert rows["payment_id"].distinct_count == pdf["payment_id"].nunique()
    assert rows["method"].distinct_count == pdf["method"].nunique()
    counts = pdf["method"].value_counts(dropna=False)
    top = rows["method"].value_distribution
    assert top[0]["count"] == int(counts.iloc[0])


def test_full_profile_scans_the_table_once(spark, sf001):
    frame = spark.read.parquet(f"{sf001}/shop_orders.parquet")
    plan = P.profile_table(frame, "shop_orders", RUN_TIME)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") + plan.count("Scan parquet") >= 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_top_values_limit_each_column_before_its_shuffle(spark, sf001):
    frame = spark.read.parquet(f"{sf001}/order_items.parquet")
    plan = P.value_distribution(frame)._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_only_each_tasks_most_frequent_values_are_sorted(spark):
    # Made-up words: most occur once, so that ties are settled by text; some are null or look like a null's label.
    words = [f"w{i}" for i in range(3000)] + ["é", "z", "Z", "\U0001f600", P.NULL_LABEL] * 3 + [None] * 3 + ["most"] * 9
    frame = spark.createDataFrame([(w, i % 2000) for i, w in enumerate(words)], "word string, n int").repartition(5)
    batch = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(batch)
    spark.conf.set(batch, "50")
    try:
        top = P.value_distribution(frame, k=12)
        rows = {r.column_name: [(v["value"], v["count"]) for v in r.value_distribution] for r in top.collect()}
    finally:
        spark.conf.set(batch, before)
    for column, values in (("word", words), ("n", [str(i % 2000) for i in range(len(words))])):
        ranked = sorted(Counter(values).items(), key=lambda v: (-v[1], v[0] is not None, (v[0] or "").encode()))
        assert rows[column] == [(P.NULL_LABEL if v is None else v, n) for v, n in ranked[:12]]
    plan = top._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("WindowGroupLimit") < plan.index("MapInArrow") < plan.index("Aggregate [__col", plan.index("WindowGroupLimit"))


def test_summary_is_one_aggregate_without_shuffle_of_values(spark, sf001):
    frame = spark.read.parquet(f"{sf001}/order_items.parquet")
    plan = P.summary(frame)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in plan


def test_frequency_shuffle_is_computed_once(spark, sf001):
    frame = spark.read.parquet(f"{sf001}/shop_orders.parquet")
    profile = P.profile_table(frame, "shop_orders", RUN_TIME)
    profile.collect()
    final = profile._jdf.queryExecution().executedPlan().toString()
    assert "ReusedExchange" in final


def test_full_profile_agrees_with_the_separate_measures(spark, sf001, odd):
    from dqforge.plans import profiling

    for folder in (sf001, odd):
        full = {(r.table_name, r.column_name): r for r in profiling.profile_tables(spark, folder, RUN_TIME).collect()}
        nulls = {(r.table_name, r.column_name): r for r in profiling.profile_nulls(spark, folder).collect()}
        distinct = {(r.table_name, r.column_name): r for r in profiling.profile_distinct(spark, folder).collect()}
        bounds = {(r.table_name, r.column_name): r for r in profiling.profile_bounds(spark, folder).collect()}
        top = {(r.table_name, r.column_name): r for r in profiling.profile_top_values(spark, folder).collect()}
        assert len(full) == 19 and set(full) == set(nulls)
        for key, r in full.items():
            assert (r.null_count, r.null_percentage) == (nulls[key].null_count, nulls[key].null_percentage), key
            assert r.distinct_count == distinct[key].distinct_count, key
            assert (r.min_value, r.max_value) == (bounds[key].min_value, bounds[key].max_value), key
            assert r.value_distribution == top[key].value_distribution, key
            assert r.profiled_at == RUN_TIME


def test_events_profile_renders_fractions_and_doubles(spark, sf001):
    from dqforge.plans import profiling

    rows = {r.column_name: r for r in profiling.profile_events_shared(spark, sf001, RUN_TIME).collect()}
    assert set(rows) == {"event_id", "ts", "user_id", "event_type", "value", "props"}
    ts = rows["ts"]
    assert "." in ts.min_value and not ts.min_value.endswith("0")
    events = spark.read.parquet(f"{sf001}/events.parquet")
    assert rows["event_id"].distinct_count == events.select("event_id").distinct().count()
    assert rows["props"].min_value is None and rows["value"].min_value is not None


def test_column_batches_give_the_same_rows(spark, odd):
    frame = spark.read.parquet(f"{odd}/shop_orders.parquet")
    whole = sorted(map(str, P.profile_table(frame, "shop_orders", RUN_TIME).collect()))
    batched = sorted(map(str, P.profile_table(frame, "shop_orders", RUN_TIME, batch_columns=4).collect()))
    subset = {r.column_name for r in P.profile_table(frame, "shop_orders", RUN_TIME, columns=["status", "order_id"]).collect()}
    assert whole == batched and subset == {"status", "order_id"}


def test_sketches_accept_every_column_type(spark):
    schema = T.StructType(
        [
            T.StructField("m", T.MapType(T.StringType(), T.IntegerType())),
            T.StructField("arr", T.ArrayType(T.FloatType())),
            T.StructField("st", T.StructType([T.StructField("x", T.IntegerType())])),
            T.StructField("bin", T.BinaryType()),
            T.StructField("flag", T.BooleanType()),
            T.StructField("day", T.DateType()),
            T.StructField("dec", T.DecimalType(10, 2)),
            T.StructField("ts", T.TimestampType()),
        ]
    )
    row = ({"a": 1}, [1.0], Row(x=1), bytearray(b"\x01"), True, dt.date(2024, 1, 2), decimal.Decimal("1.50"), dt.datetime(2024, 1, 1))
    frame = spark.createDataFrame([row] * 50 + [(None,) * 8] * 50, schema)
    distinct = {r.column_name: r.approx_distinct_count for r in P.approx_distinct(frame).collect()}
    assert distinct == {c: 1 for c in frame.columns}
    hitters = {(r.column_name, r.value): r.approx_count for r in P.heavy_hitters(frame).collect()}
    for column in frame.columns:
        assert hitters[(column, "<NULL>")] == 50
    assert hitters[("flag", "true")] == 50 and hitters[("dec", "1.50")] == 50 and hitters[("bin", "01")] == 50

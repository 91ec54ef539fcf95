"""Approximate profiles within their stated error against exact counts."""

from collections import Counter

from dqforge.operators import profile as P
from dqforge.plans.common import retail_tables


def test_distinct_estimates_within_bounds(spark, odd):
    for name, frame in retail_tables(spark, odd).items():
        exact = {r.column_name: r.distinct_count for r in P.distinct_counts(frame).collect()}
        for r in P.approx_distinct(frame).collect():
            true = exact[r.column_name]
            if true == 0:
                assert r.approx_distinct_count == 0
            elif true < 40:
                assert abs(r.approx_distinct_count - true) <= 2, (name, r)
            else:
                assert abs(r.approx_distinct_count - true) <= 0.05 * true, (name, r)
            assert r.total_rows == frame.count()


def test_distinct_estimate_repeats_stay_within_the_error(spark, odd):
    frame = retail_tables(spark, odd)["order_items"]
    exact = {r.column_name: r.distinct_count for r in P.distinct_counts(frame).collect()}
    for doubled in (frame.unionByName(frame), frame.unionByName(frame).repartition(5)):
        for r in P.approx_distinct(doubled).collect():
            assert abs(r.approx_distinct_count - exact[r.column_name]) <= max(2, 0.05 * exact[r.column_name])


def test_heavy_hitters_within_bounds(spark, odd):
    for name, frame in retail_tables(spark, odd).items():
        total = frame.count()
        reported = {(r.column_name, r.value): r.approx_count for r in P.heavy_hitters(frame).collect()}
        for column in frame.columns:
            dist = P.value_counts(frame, [column])
            texts = dist.select(P._value_text(frame.select(column).schema.fields).alias("t"), "__n").collect()
            exact = Counter({("<NULL>" if r["t"] is None else r["t"]): r["__n"] for r in texts})
            for value, count in exact.items():
                if count > 0.01 * total:
                    assert (column, value) in reported, (name, column, value)
                if (column, value) in reported:
                    assert abs(reported[(column, value)] - count) <= 0.005 * total
            for (c, value), _ in reported.items():
                if c == column:
                    assert exact[value] >= 0.005 * total, (name, column, value)


def test_a_smaller_share_reports_more_values(spark):
    # 300 values of equal weight: each holds a third of a percent.
    frame = spark.range(30_000).selectExpr("id % 300 AS v")
    assert P.heavy_hitters(frame, share=0.003).count() == 300
    assert P.heavy_hitters(frame).count() == 0


def test_sketches_read_a_table_once(spark, odd):
    frame = spark.read.parquet(f"{odd}/payments.parquet")
    assert P.heavy_hitters(frame)._jdf.queryExecution().executedPlan().toString().count("FileScan") <= 2

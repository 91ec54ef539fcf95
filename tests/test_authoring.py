"""Proposed rules: measured failures agree with a direct count, and proposals respect the support."""

from pyspark.sql import functions as F

from dqforge.operators import authoring as R
from dqforge.plans import profiling
from dqforge.plans.common import retail_tables


def test_rules_are_measured_exactly(spark, odd):
    tables = retail_tables(spark, odd)
    result = R.author_rules(tables).collect()
    assert result
    kinds = {r.rule_name for r in result}
    assert {"not_null", "unique", "allowed_values", "range", "email_shape"} <= kinds
    for r in result:
        frame = tables[r.table_name]
        if r.rule_name == "unique":
            column = F.col(R.quoted(r.column_name))
            repeated = frame.where(column.isNotNull()).groupBy(column).count().where("count > 1").agg(F.sum("count")).first()[0] or 0
            assert r.failing_rows == repeated
        elif r.rule_name == "not_null":
            assert r.failing_rows == frame.where(f"NOT ({r.rule_sql})").count()
        else:
            assert r.failing_rows == frame.where(f"NOT ({r.rule_sql})").count(), r
        assert r.checked_rows == frame.count()


def test_every_column_is_covered_and_proposals_hold(spark, odd, sf001):
    for folder in (odd, sf001):
        tables = retail_tables(spark, folder)
        result = R.author_rules(tables, support=0.99).collect()
        assert {(r.table_name, r.column_name) for r in result} == {(n, c) for n, t in tables.items() for c in t.columns}
        assert all(r.proposed == (r.failing_share <= 0.01 + 1e-9) for r in result)
        times = {r.column_name for r in result if r.rule_name == "range" and r.proposed}
        assert {"order_date", "created_at", "unit_price", "amount"} <= times


def test_categories_list_the_frequent_values(spark):
    # Made-up order statuses with a rare misspelling.
    rows = [("PLACED",)] * 500 + [("SHIPPED",)] * 480 + [("shipped",)] * 3 + [(None,)] * 2
    frame = spark.createDataFrame(rows, "status string")
    result = {r.rule_name: r for r in R.author_rules({"t": frame}).collect()}
    assert result["allowed_values"].rule_sql == "`status` IN ('PLACED', 'SHIPPED')"
    assert result["allowed_values"].failing_rows == 3
    assert result["not_null"].failing_rows == 2


def test_rare_misspellings_do_not_hide_a_category(spark):
    # Made-up statuses: four common ones and nine misspellings of one row each.
    rows = [(("PLACED", "SHIPPED", "DELIVERED", "CANCELLED")[i % 4],) for i in range(5000)] + [(f"PLACD{i}",) for i in range(9)]
    frame = spark.createDataFrame(rows, "status string")
    found = {r.rule_name: r for r in R.author_rules({"t": frame}).collect()}
    assert found["allowed_values"].failing_rows <= 9 and found["allowed_values"].proposed


def test_many_common_values_are_all_listed(spark):
    frame = spark.createDataFrame([(f"v{i % 12}",) for i in range(1200)], "kind string")
    found = {r.rule_name: r for r in R.author_rules({"t": frame}).collect()}
    assert found["allowed_values"].failing_rows == 0


def test_marked_rows_are_caught_by_any_rule(spark):
    rows = [(1, 5), (2, -1), (3, 5), (3, 5), (3, -1), (4, None), (None, -1)]
    frame = spark.createDataFrame(rows, "id long, n int")
    rules = [R.Rule("t", "id", "unique", "unique(`id`)"), R.Rule("t", "n", "non_negative", "`n` >= 0")]
    assert tuple(R.caught_rows(frame, F.lit(True), rules).first()) == (7, 5)
    assert tuple(R.caught_rows(frame, F.col("id") < 3, rules).first()) == (2, 1)
    assert tuple(R.caught_rows(frame, F.col("id") > 9, rules).first()) == (0, 0)
    assert tuple(R.caught_rows(frame, F.lit(True), []).first()) == (7, 0)


def test_authored_rules_catch_injected_defects(spark, sf001):
    found = {r.defect_type: r for r in profiling.score_authored_rules(spark, sf001).collect()}
    assert len(found) == 8
    for kind in found:
        assert found[kind].caught_rows == found[kind].affected_rows > found[kind].caught_before, found[kind]

"""Where the rules on orders fail far more often than elsewhere."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dqforge.functions.frames import union_all
from dqforge.operators.checks import flag_rules
from dqforge.operators.segments import failing_segments
from dqforge.plans.common import retail_tables
from dqforge.plans.validation import RULE_ROWS_SQL
from dqforge.session import checkpoint_root

ATTRIBUTES = ("country", "status", "order_month")
MISSING = "<NULL>"


def locate_failing_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Combinations of country, status and month that hold many of a rule's failing orders, at twice the usual share or more.

    A missing country or status counts as the value ``<NULL>``; null leaves an attribute open.
    """
    tables = retail_tables(spark, folder)
    orders = tables["shop_orders"]
    parts = [orders.withColumn("rule_name", F.lit(None).cast("string"))]
    parts += [flagged.withColumn("rule_name", F.lit(name)) for name, (source, flagged, _) in flag_rules(tables).items() if source == "shop_orders"]
    # Counted per customer first, so that one with very many orders meets the customers table only once a month and status.
    month = F.substring(F.col("order_date").cast("string"), 1, 7).alias("order_month")
    counted = union_all([p.groupBy("rule_name", "customer_id", F.coalesce("status", F.lit(MISSING)).alias("status"), month).agg(F.count(F.lit(1)).alias("rows")) for p in parts])
    placed = counted.join(tables["customers"].select("customer_id", "country"), "customer_id", "left")
    cells = placed.groupBy("rule_name", F.coalesce("country", F.lit(MISSING)).alias("country"), "status", "order_month").agg(F.sum("rows").alias("rows"))
    checkpoint_root(spark)
    return failing_segments(cells.checkpoint(), ATTRIBUTES)  # small, and read several times


_FLAGGED = {rule: clause for rule, (source, clause, _) in RULE_ROWS_SQL.items() if source == "shop_orders"}

FAILING_SEGMENTS_SQL = f"""
WITH flagged AS (
    SELECT NULL AS rule_name, * FROM shop_orders
    UNION ALL {" UNION ALL ".join(f"SELECT '{rule}', * {clause}" for rule, clause in _FLAGGED.items())}
), placed AS (
    SELECT rule_name, coalesce(country, '<NULL>') AS country, coalesce(status, '<NULL>') AS status, strftime(order_date, '%Y-%m') AS order_month
    FROM flagged LEFT JOIN customers USING (customer_id)
), cubed AS (
    SELECT rule_name, country, status, order_month, count(*) AS n FROM placed GROUP BY rule_name, CUBE (country, status, order_month)
), wanted AS (
    SELECT f.rule_name, f.country, f.status, f.order_month, s.n AS segment_rows, f.n AS failing_rows
    FROM cubed f
    JOIN cubed s ON s.rule_name IS NULL AND s.country IS NOT DISTINCT FROM f.country AND s.status IS NOT DISTINCT FROM f.status AND s.order_month IS NOT DISTINCT FROM f.order_month
    JOIN cubed a ON a.rule_name = f.rule_name AND coalesce(a.country, a.status, a.order_month) IS NULL
    JOIN cubed t ON t.rule_name IS NULL AND coalesce(t.country, t.status, t.order_month) IS NULL
    WHERE coalesce(f.country, f.status, f.order_month) IS NOT NULL AND 10 * f.n >= a.n AND f.n::HUGEINT * t.n >= 2 * a.n::HUGEINT * s.n
)
SELECT *, failing_rows / segment_rows AS failing_share FROM wanted w
WHERE NOT EXISTS (
    SELECT 1 FROM wanted g
    WHERE g.rule_name = w.rule_name AND (g.country, g.status, g.order_month) IS DISTINCT FROM (w.country, w.status, w.order_month)
        AND (g.country IS NULL OR g.country IS NOT DISTINCT FROM w.country) AND (g.status IS NULL OR g.status IS NOT DISTINCT FROM w.status)
        AND (g.order_month IS NULL OR g.order_month IS NOT DISTINCT FROM w.order_month)
)
"""

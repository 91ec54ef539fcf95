"""Loading the tables a job reads from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dqforge.functions.frames import union_all
from dqforge.sources.schemas import RETAIL_TABLES
from dqforge.sources.tables import read_table, read_tables


def retail_tables(spark: SparkSession, folder: str, names=RETAIL_TABLES) -> dict[str, DataFrame]:
    """The raw retail tables of ``folder`` (customers, shop_orders, order_items, payments)."""
    return read_tables(spark, folder, names)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


__all__ = ["retail_tables", "table", "union_all"]

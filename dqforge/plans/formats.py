"""How the texts of customers, suppliers and parts are written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dqforge.operators.formats import format_rules, text_formats
from dqforge.plans.common import table

TABLES = ("customers", "supplier", "part")


def discover_text_formats(spark: SparkSession, folder: str) -> DataFrame:
    """The formats of each text column of customers, supplier and part, with how many values have them."""
    return text_formats({name: table(spark, folder, name) for name in TABLES})


def propose_format_rules(spark: SparkSession, folder: str) -> DataFrame:
    """A rule for each text column of customers, supplier and part that its values have a usual format, and how many break it."""
    return format_rules(discover_text_formats(spark, folder))

"""Row-level predicates for the eight defect types.

Each rule flags the rows that show one defect type. Rules that need another
table (orphans) or other rows (repeated keys) are built in
``dqforge.operators.checks``; the ones here look at a single row.

A predicate is null where its input is null; filters and ``count_if`` treat
that as not flagged, and the bare comparison can reach the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order statuses the retail tables allow, spelled exactly.
VALID_STATUSES = ("PLACED", "SHIPPED", "DELIVERED", "CANCELLED")

# An email address: a local part of characters other than "@" and white space
# (space, tab, line feed, vertical tab, form feed, carriage return), one "@",
# then a domain of such characters with a dot that has a character on each
# side. \A and \z anchor at the ends of the whole text.
EMAIL_PATTERN = r"\A[^@ \t\n\x0B\f\r]+@[^@ \t\n\x0B\f\r]+\.[^@ \t\n\x0B\f\r]+\z"

# Order dates after this moment are in the future for the rule checks.
DEFAULT_AS_OF = dt.datetime(2026, 1, 1, 0, 0, 0)


def null_customer(customer_id: Column) -> Column:
    return customer_id.isNull()


def negative_quantity(quantity: Column) -> Column:
    return quantity < 0


def not_positive_quantity(quantity: Column) -> Column:
    return quantity <= 0


def shipped_before_order(shipped_date: Column, order_date: Column) -> Column:
    return shipped_date < order_date


def invalid_status(status: Column) -> Column:
    return ~status.isin(*VALID_STATUSES)


def malformed_email(email: Column) -> Column:
    return ~email.rlike(EMAIL_PATTERN)


def ntz_literal(moment: dt.datetime) -> Column:
    """A timestamp-without-time-zone literal, independent of any time zone setting."""
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def future_date(order_date: Column, as_of: dt.datetime = DEFAULT_AS_OF) -> Column:
    return order_date > ntz_literal(as_of)

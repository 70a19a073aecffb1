"""Deterministic key expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reloadable.functions.dates import DATE_SHAPE, week_start
from reloadable.functions.sql import quote

# An order id consists of this prefix, the date and a per-date number, e.g. ORD-2024-01-15-007.
ORDER_ID_PREFIX = "ORD-"
ORDER_NUMBER_DIGITS = 3

ID_WEEK = "id_week"


def build_order_id(date_column: str, number_column: str) -> Column:
    """Build an order id from a date and a number, which is zero-padded but never truncated."""
    number = f"string({quote(number_column)})"
    padded = f"lpad({number}, greatest(length({number}), {ORDER_NUMBER_DIGITS}), '0')"
    return F.expr(f"concat('{ORDER_ID_PREFIX}', {quote(date_column)}, '-', {padded})")


def id_week(key_column: str = "order_id") -> Column:
    """Return the week start (Monday) of the date in an order id, or ``undated`` if it has none.

    The value depends only on the key, so when it is used as a partition column an order never
    changes partition. Including it in the merge keys prunes the scan to the weeks in the batch.
    """
    order_date = F.expr(
        f"try_cast(regexp_substr({quote(key_column)}, '{DATE_SHAPE}') AS DATE)"
    )
    return F.coalesce(week_start(order_date).cast("string"), F.lit("undated"))

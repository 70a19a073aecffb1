"""Money arithmetic.

Amounts are stored as doubles, but floating-point sums depend on row order and can differ between
runs on the same data. This module uses exact decimal arithmetic to keep results deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reloadable.functions.sql import quote

MONEY_TYPE = "DECIMAL(38, 2)"


def to_money(column: str) -> Column:
    """Cast an amount to a decimal with a scale of 2."""
    return F.expr(f"CAST({quote(column)} AS {MONEY_TYPE})")


def sum_money(column: str) -> Column:
    """Sum the non-null amounts as a decimal, returning null if there are none."""
    return F.sum(to_money(column))


def total(column: str) -> Column:
    """Sum the non-null amounts to the cent and cast to double, returning null if there are none."""
    return sum_money(column).cast("double")


def line_amount(qualifier: str | None = None) -> Column:
    """Return ``qty * unit_price`` as a decimal, or null if either is null.

    ``qualifier`` is the name of the struct or table alias that contains both columns.
    """
    prefix = f"{quote(qualifier)}." if qualifier else ""
    return F.expr(
        f"CAST({prefix}qty * CAST({prefix}unit_price AS {MONEY_TYPE}) AS {MONEY_TYPE})"
    )

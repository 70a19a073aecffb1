"""Recompute historical date partitions after a fix to the source data or the calculation."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame

from reloadable.functions.dates import DateRange
from reloadable.functions.stamps import stamp
from reloadable.operators.keys import BatchKeys
from reloadable.operators.writes import replace_partitions
from reloadable.orders import DATE, KEY, LEDGER_COLUMNS, LOADED_AT
from reloadable.sources.changes import get_latest_changes
from reloadable.tables import Table
from reloadable.tables.partitions import dates_to_partitions


def restate(
    table: Table,
    source_df: DataFrame,
    first_date: str,
    last_date: str,
    transform: Callable[[DataFrame], DataFrame],
    date_column: str = DATE,
) -> None:
    """Overwrite the date partitions in the range with their rows from ``transform(source_df)``.

    Partitions with no resulting rows are cleared; those outside the range are not rewritten. The
    date filter is applied after the transform, which may move rows between dates. Spark pushes the
    predicate down to the source where it is safe to do so.
    """
    date_range = DateRange(first_date, last_date)
    restated_df = transform(source_df).where(date_range.contains(date_column))
    replace_partitions(table, restated_df, dates_to_partitions(date_range.dates()))


def restate_amounts(
    table: Table,
    feed: DataFrame,
    first_date: str,
    last_date: str,
    amount: Column,
    run_time: datetime | None = None,
) -> None:
    """Restate a ledger from each order's latest change, using the ``amount`` expression.

    Only orders with a change in the date range can appear in the result, so the scan skips the rest.
    """

    def recalculate_amounts(changes_df: DataFrame) -> DataFrame:
        orders_df = get_latest_changes(
            changes_df.withColumn("amount", amount.cast("double")), LEDGER_COLUMNS
        )
        return stamp(orders_df, LOADED_AT, run_time)

    candidates_df = get_order_changes_for_dates(feed, DateRange(first_date, last_date))
    restate(table, candidates_df, first_date, last_date, recalculate_amounts)


def get_order_changes_for_dates(feed: DataFrame, date_range: DateRange) -> DataFrame:
    """Return the full change history of orders with a change in ``date_range``.

    The result may include a few other orders as false positives, also with their full history.
    """
    return BatchKeys(
        feed.where(date_range.contains(DATE)).dropna(subset=KEY), [KEY]
    ).candidates(feed)

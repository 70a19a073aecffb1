"""Scheduled daily load and backfill of the order book.

New orders are inserted in full. For existing orders, only the status and update timestamp change:
order details are fixed at first insert. Correcting them requires a restatement.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reloadable.functions.dates import DateRange
from reloadable.functions.sql import struct_of
from reloadable.functions.stamps import stamp
from reloadable.operators.merge import MergeCounts, MergeRule, merge_into
from reloadable.operators.writes import replace_partitions
from reloadable.orders import DATE, KEY, PLACED_COLUMNS, UPDATED_AT
from reloadable.sources.changes import enforce_feed_schema
from reloadable.tables import Namespace, Table
from reloadable.tables.partitions import dates_to_partitions

log = logging.getLogger(__name__)

BOOK_TABLE = "order_book"
REJECTED_TABLE = "order_book_set_aside"

STATUS_MERGE_RULE = MergeRule([KEY], update=["status", UPDATED_AT])


@dataclass(frozen=True)
class LoadReport:
    """The result of a load, including the order book's final row count for each loaded date."""

    created_table: bool
    counts: MergeCounts
    rows_by_date: dict[str, int]


def load_day(
    namespace: Namespace,
    feed: DataFrame,
    load_date: str,
    run_time: datetime | None = None,
) -> LoadReport:
    """Merge one date of the feed into the order book in the given catalog and schema."""
    return backfill(namespace, feed, load_date, load_date, run_time)


def backfill(
    namespace: Namespace,
    feed: DataFrame,
    first_date: str,
    last_date: str,
    run_time: datetime | None = None,
) -> LoadReport:
    """Load a date range in a single merge, equivalent to running the daily loads in date order.

    Rows with a null order id cannot be merged; they overwrite their dates in the rejected table.
    """
    date_range = DateRange(first_date, last_date)
    changes_df = extract_dates(feed, date_range)
    overwrite_dates(
        namespace.table(REJECTED_TABLE), changes_df.where(f"{KEY} IS NULL"), date_range
    )
    report = merge_dates(namespace.table(BOOK_TABLE), changes_df, date_range, run_time)
    log.info("loaded %s to %s into %s: %s", first_date, last_date, namespace, report)
    return report


def extract_dates(feed: DataFrame, date_range: DateRange) -> DataFrame:
    """Apply :func:`enforce_feed_schema` and filter the feed to the date range."""
    return enforce_feed_schema(feed).where(date_range.contains(DATE))


def overwrite_dates(table: Table, df: DataFrame, date_range: DateRange) -> None:
    """Overwrite every date partition in the range with ``df``, creating the table if needed."""
    with table.exclusive():
        table.ensure(df.schema, partition_by=[DATE])
        replace_partitions(table, df, dates_to_partitions(date_range.dates()))


def merge_dates(
    book: Table,
    changes_df: DataFrame,
    date_range: DateRange,
    run_time: datetime | None = None,
) -> LoadReport:
    """Merge the feed rows extracted for the date range into the order book, creating it if needed.

    The feed is read and validated before the table is locked, so loads of other dates can proceed.
    """
    batch_df = stamp(compute_net_orders(changes_df), UPDATED_AT, run_time)
    created = book.ensure(batch_df.schema, partition_by=[DATE])
    counts = merge_into(book, batch_df, STATUS_MERGE_RULE)
    with book.exclusive():
        row_counts = dict(
            book.read().where(date_range.contains(DATE)).groupBy(DATE).count().collect()
        )
    return LoadReport(
        created, counts, {date: row_counts.get(date, 0) for date in date_range.dates()}
    )


def compute_net_orders(changes_df: DataFrame) -> DataFrame:
    """Return one row per order with the net effect of loading each date in sequence.

    The latest change within each date is used. Order details come from the earliest date, which
    would insert the order; the status comes from the latest date, which would update it last.
    """
    placed_expr = (
        f"min_by({struct_of(PLACED_COLUMNS)}, struct({DATE}, ~change_seq)) AS placed"
    )
    status_expr = f"max_by(status, struct({DATE}, change_seq)) AS status"
    return (
        changes_df.where(f"{KEY} IS NOT NULL")
        .groupBy(KEY)
        .agg(F.expr(placed_expr), F.expr(status_expr))
        .selectExpr(KEY, "placed.*", "status")
    )

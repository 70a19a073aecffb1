"""Backfill missing orders and apply corrections that the daily order book load does not cover."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reloadable.functions.dates import DateRange, is_calendar_date
from reloadable.functions.sql import struct_of
from reloadable.functions.stamps import stamp
from reloadable.operators.joins import anti_join
from reloadable.operators.keys import BatchKeys
from reloadable.operators.merge import MergeCounts, MergeRule, merge_into
from reloadable.orders import BOOK_COLUMNS, DATE, KEY, PLACED_COLUMNS, UPDATED_AT
from reloadable.plans.daily_orders import (
    BOOK_TABLE,
    STATUS_MERGE_RULE,
    extract_dates,
    compute_net_orders,
)
from reloadable.sources.changes import get_latest_changes
from reloadable.tables import Namespace
from reloadable.tables.partitions import build_partition_filter, collect_partitions

_CORRECTION_MERGE_RULE = MergeRule([KEY], update=[*PLACED_COLUMNS, UPDATED_AT])


def backfill_gaps(
    namespace: Namespace,
    feed: DataFrame,
    first_date: str,
    last_date: str,
    run_time: datetime | None = None,
) -> list[str]:
    """Reload only the dates with orders missing from the order book, and return those dates.

    Gaps are caused by outages and late-arriving data. An order that appears under several dates in
    the range is attributed to the earliest. One run fills every gap, so a re-run returns no dates.
    """
    changes_df = extract_dates(feed, DateRange(first_date, last_date))
    keyed_df = changes_df.where(f"{KEY} IS NOT NULL")
    feed_orders_df = keyed_df.groupBy(KEY).agg(F.min(F.to_date(DATE)).alias(DATE))
    book = namespace.table(BOOK_TABLE)
    with book.exclusive():
        existing_df = BatchKeys(keyed_df, [KEY]).candidates(book.read())
        gaps = collect_partitions(
            anti_join(feed_orders_df, existing_df, [KEY], nulls_equal=False), [DATE]
        )
        if gaps:
            orders_df = compute_net_orders(
                changes_df.where(build_partition_filter([DATE], gaps))
            )
            merge_into(book, stamp(orders_df, UPDATED_AT, run_time), STATUS_MERGE_RULE)
    return sorted(date for (date,) in gaps)


def apply_corrections(
    namespace: Namespace, feed: DataFrame, run_time: datetime | None = None
) -> MergeCounts:
    """Update each stored order's customer, product, quantity, price and date from its latest change.

    If the new date is malformed, the stored date is kept. Statuses, and orders that need no
    correction, are left unchanged.
    """
    book = namespace.table(BOOK_TABLE)
    latest_df = get_latest_changes(feed, BOOK_COLUMNS)
    placed_struct = struct_of(PLACED_COLUMNS)
    with book.exclusive():
        resolved_date = F.when(is_calendar_date(DATE), F.col(DATE)).otherwise(
            F.col(f"stored.{DATE}")
        )
        corrections_df = (
            latest_df.join(
                book.read().selectExpr(KEY, f"{placed_struct} AS stored"), KEY
            )
            .withColumn(DATE, resolved_date)
            .where(f"{placed_struct} != stored")
            .drop("stored")
        )
        return merge_into(
            book, stamp(corrections_df, UPDATED_AT, run_time), _CORRECTION_MERGE_RULE
        )

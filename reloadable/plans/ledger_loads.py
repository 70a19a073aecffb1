"""Load strategies for batches of orders with amounts. Each one defines its own target table.

Overwrite partitions when a batch contains complete dates. Merge when individual rows change, when the
source deletes rows, or when the table has no date to partition by. Append only data that is never resent.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, Row

from reloadable.audits.duplicates import audit_duplicates
from reloadable.functions.dates import DateRange, parse_load_date
from reloadable.functions.stamps import stamp
from reloadable.operators import writes
from reloadable.operators.merge import MergeCounts, MergeRule, merge_into
from reloadable.operators.swaps import SwappedTable
from reloadable.operators.totals import totals
from reloadable.orders import (
    DATE,
    KEY,
    LEDGER_COLUMNS,
    LEDGER_SCHEMA,
    LOADED_AT,
    STAMPED_LEDGER_SCHEMA,
)
from reloadable.sources.changes import get_latest_changes
from reloadable.tables import Table
from reloadable.tables.partitions import dates_to_partitions

log = logging.getLogger(__name__)

CDC_MERGE_RULE = MergeRule([KEY], delete_flag="is_deleted")


def append_orders(
    table: Table, batch: DataFrame, run_time: datetime | None = None
) -> Row:
    """Append the batch and return a duplicate audit of the table against it.

    Not idempotent: each re-run succeeds and duplicates the batch, as the audit's ``multiple`` shows.
    """
    with table.exclusive():
        table.ensure(STAMPED_LEDGER_SCHEMA)
        writes.append(table, stamp(batch, LOADED_AT, run_time))
        (audit,) = audit_duplicates(table.read(), batch).collect()
    log.info("appended to %s: %s", table, audit)
    return audit


def overwrite_order_dates(
    table: Table, batch: DataFrame, run_time: datetime | None = None
) -> set[str | None]:
    """Overwrite only the date partitions present in the batch, and return their dates."""
    with table.exclusive():
        table.ensure(STAMPED_LEDGER_SCHEMA, partition_by=[DATE])
        replaced_partitions = writes.overwrite_partitions(
            table, stamp(batch, LOADED_AT, run_time)
        )
    log.info("replaced %d date(s) of %s", len(replaced_partitions), table)
    return {date for (date,) in replaced_partitions}


def insert_overwrite_date(table: Table, load_date: str, query: str) -> int:
    """Overwrite one date partition with a SQL query's result, and return the stored row count.

    The query must select order id, customer id and amount in that order, and may use ``:load_date``.
    """
    parse_load_date(load_date)
    batch_df = table.spark.sql(query, {"load_date": load_date})
    with table.exclusive():
        table.ensure(LEDGER_SCHEMA, partition_by=[DATE])
        aligned_df = writes.align_by_position(table, batch_df, without=[DATE])
        writes.overwrite_partition(table, aligned_df, {DATE: load_date})
        row_count = table.read(dates_to_partitions([load_date])).count()
    log.info("%s holds %d rows for %s", table, row_count, load_date)
    return row_count


def swap_order_date(table: Table, batch: DataFrame, load_date: str) -> list[str]:
    """Swap in the batch's orders for one date partition without disrupting concurrent readers.

    The partition is cleared if the batch has no orders for it. Returns all folders replaced so far.
    """
    partition_df = batch.where(DateRange(load_date, load_date).contains(DATE))
    swapped_table = SwappedTable(table.namespace, table.name, LEDGER_SCHEMA, by=DATE)
    swapped_table.swap_in(partition_df, clear=dates_to_partitions([load_date]))
    log.info("swapped %s of %s", load_date, table)
    return swapped_table.replaced_folders()


def upsert_orders(
    table: Table, batch: DataFrame, run_time: datetime | None = None
) -> Row:
    """Upsert orders, updating all columns on a match, and return the table's totals."""
    table.ensure(STAMPED_LEDGER_SCHEMA)
    counts = merge_into(table, stamp(batch, LOADED_AT, run_time), MergeRule([KEY]))
    with table.exclusive():
        (table_totals,) = totals(table.read()).collect()
    log.info("merged into %s: %s, now %s", table, counts, table_totals)
    return table_totals


def compute_net_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change per order in a change log, as the source for ``CDC_MERGE_RULE``."""
    return get_latest_changes(changes, [*LEDGER_COLUMNS, "is_deleted"])


def apply_order_changes(
    table: Table, changes: DataFrame, run_time: datetime | None = None
) -> MergeCounts:
    """Apply a change log, inserting, updating or deleting each order based on its latest change."""
    table.ensure(STAMPED_LEDGER_SCHEMA, partition_by=[DATE])
    return merge_into(
        table, stamp(compute_net_changes(changes), LOADED_AT, run_time), CDC_MERGE_RULE
    )


def sync_order_dates(
    table: Table,
    snapshot: DataFrame,
    date_range: DateRange,
    run_time: datetime | None = None,
) -> MergeCounts:
    """Within the date range, upsert the snapshot's orders and delete stored orders missing from it."""
    table.ensure(STAMPED_LEDGER_SCHEMA, partition_by=[DATE])
    date_filter = date_range.contains(DATE)
    source_df = stamp(snapshot.where(date_filter), LOADED_AT, run_time)
    return merge_into(table, source_df, MergeRule([KEY], delete_missing=date_filter))

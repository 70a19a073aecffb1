"""Concurrent runs against the same table.

Each run has its own Spark session and shares no Python objects with the others except its input.
Runs coordinate through the storage lock, as separate applications would.
"""

from __future__ import annotations

import threading
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from reloadable.functions import money
from reloadable.operators.compare import fingerprint
from reloadable.operators.swaps import SwappedTable
from reloadable.orders import (
    BOOK_COLUMNS,
    DATE,
    LEDGER_COLUMNS,
    LEDGER_SCHEMA,
    STAMPED_BOOK_COLUMNS,
)
from reloadable.plans.daily_orders import load_day
from reloadable.queries.common import (
    LOAD_DATE,
    RUN_TIME,
    read_extract_for_date,
    read_ledger,
    create_scratch_order_book,
)
from reloadable.queries.sql import (
    LEDGER_COLUMNS_SQL,
    REVENUE,
    build_latest_per_order_sql,
    build_status_merge_sql,
)
from reloadable.session import run_concurrently
from reloadable.sources.changes import get_latest_changes
from reloadable.sources.datasets import read_dataset
from reloadable.sources.inline import create_inline_df
from reloadable.storage import pinned
from reloadable.tables import scratch_namespace
from reloadable.tables.partitions import dates_to_partitions

_CONCURRENT_DATES = ("2024-01-14", "2024-01-15", "2024-01-16", "2024-01-17")


def double_trigger_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the same daily load twice concurrently; the result matches a serial execution."""
    order_book = create_scratch_order_book(spark, data_dir)

    def run_load(run_time: datetime) -> None:
        namespace = order_book.namespace.in_new_session()
        feed = read_dataset(namespace.spark, data_dir, "order_feed")
        load_day(namespace, feed, LOAD_DATE, run_time)

    run_times = (RUN_TIME, RUN_TIME + timedelta(minutes=1))
    run_concurrently(spark, [partial(run_load, run_time) for run_time in run_times])
    order_book.refresh()
    return order_book.read().select(*STAMPED_BOOK_COLUMNS)


def concurrent_date_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load four dates concurrently into the same order book without lost updates."""
    order_book = create_scratch_order_book(spark, data_dir)
    feed = read_dataset(spark, data_dir, "order_feed")
    latest_changes = get_latest_changes(feed, ["change_seq", *BOOK_COLUMNS])
    with pinned(latest_changes.where(F.col(DATE).isin(*_CONCURRENT_DATES))) as orders:
        load_tasks = [
            partial(
                load_day,
                order_book.namespace.in_new_session(),
                orders,
                load_date,
                RUN_TIME,
            )
            for load_date in _CONCURRENT_DATES
        ]
        run_concurrently(spark, load_tasks)
    order_book.refresh()
    return order_book.read().select(*STAMPED_BOOK_COLUMNS)


CONCURRENT_DATE_LOADS_SQL = build_status_merge_sql(
    f"(SELECT * FROM {build_latest_per_order_sql('order_feed')} WHERE order_date IN {_CONCURRENT_DATES})"
)


def consistent_reads_during_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Swap a date partition while another session reads it, and return the observed snapshots.

    The reader polls the partition continuously from before the swap until after it. The result has
    one row per distinct snapshot. ``saw`` is ``old`` or ``new`` if the fingerprint matches the
    complete partition before or after the swap, and ``mixed`` otherwise.
    """
    namespace = scratch_namespace(spark)
    old_df = read_ledger(spark, data_dir)
    new_df = read_extract_for_date(spark, data_dir, LOAD_DATE)
    table = SwappedTable(namespace, "orders", LEDGER_SCHEMA, by=DATE)
    table.swap_in(old_df)
    reader_table = SwappedTable(
        namespace.in_new_session(), "orders", LEDGER_SCHEMA, by=DATE
    )
    swap_done = threading.Event()
    snapshots = {_summarize_date(reader_table.read())}

    def poll_partition() -> None:
        while not swap_done.is_set():
            snapshots.add(_summarize_date(reader_table.read()))

    def swap_partition() -> None:
        try:
            table.swap_in(new_df, clear=dates_to_partitions([LOAD_DATE]))
        finally:
            swap_done.set()

    run_concurrently(spark, [poll_partition, swap_partition])
    snapshots.add(_summarize_date(reader_table.read()))
    labels = {_summarize_date(old_df): "old", _summarize_date(new_df): "new"}
    observed = [
        (labels.get(row, "mixed"), row.n_rows, row.revenue) for row in snapshots
    ]
    return create_inline_df(
        spark, observed, "saw STRING, n_rows BIGINT, revenue DOUBLE"
    )


CONSISTENT_READS_DURING_LOAD_SQL = f"""
    WITH old AS (SELECT {LEDGER_COLUMNS_SQL} FROM loaded_orders WHERE order_date = '{LOAD_DATE}'),
         new AS (SELECT {LEDGER_COLUMNS_SQL} FROM order_extract WHERE order_date = '{LOAD_DATE}')
    SELECT 'new' AS saw, count(*) AS n_rows, {REVENUE} AS revenue FROM new
    UNION ALL
    SELECT 'old', count(*), {REVENUE} FROM old
    HAVING EXISTS (FROM old EXCEPT ALL FROM new) OR EXISTS (FROM new EXCEPT ALL FROM old)"""


def _summarize_date(df: DataFrame) -> Row:
    partition_df = df.where(F.col(DATE) == LOAD_DATE)
    (summary,) = partition_df.agg(
        F.count("*").alias("n_rows"),
        money.total("amount").alias("revenue"),
        fingerprint(partition_df, LEDGER_COLUMNS),
    ).collect()
    return summary

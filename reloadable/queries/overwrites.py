"""Loads that overwrite date partitions or entire tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reloadable.functions import money
from reloadable.functions.stamps import stamp
from reloadable.operators import writes
from reloadable.operators.totals import totals
from reloadable.orders import (
    BOOK_COLUMNS,
    BOOK_SCHEMA,
    DATE,
    LEDGER_SCHEMA,
    LOADED_AT,
    STAMPED_LEDGER_COLUMNS,
)
from reloadable.plans.ledger_loads import insert_overwrite_date, overwrite_order_dates
from reloadable.plans.resends import (
    RESEND_NO,
    get_latest_deliveries,
    reprocess_resent_dates,
)
from reloadable.plans.restate import restate_amounts
from reloadable.queries.common import (
    BACKFILL_DATES,
    LOAD_DATE,
    RUN_TIME,
    read_extract_for_date,
    read_ledger_with_load_time,
    create_scratch_table,
)
from reloadable.queries.sql import (
    RUN_TIME_LITERAL,
    BOOK_COLUMNS_SQL,
    IN_BACKFILL,
    LEDGER_COLUMNS_SQL,
    LINE_AMOUNT,
    LATEST_DELIVERIES,
    REVENUE,
    build_latest_per_order_sql,
)
from reloadable.sources.changes import get_latest_changes
from reloadable.sources.datasets import get_dataset_sql_identifier, read_dataset
from reloadable.sources.dated_folders import DatedFolders
from reloadable.storage import TempPath, checkpoint_df, shared_folder
from reloadable.tables import scratch_namespace
from reloadable.tables.partitions import dates_to_partitions

log = logging.getLogger(__name__)


def partition_overwrite_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload 2024-01-16 twice, overwriting only the date partitions present in the batch."""
    table = scratch_namespace(spark).table("orders")
    table.drop()
    writes.create_if_absent(
        table, read_ledger_with_load_time(spark, data_dir), partition_by=[DATE]
    )
    batch_df = read_extract_for_date(spark, data_dir, "2024-01-16")
    for _ in range(2):
        overwrite_order_dates(table, batch_df, RUN_TIME)
    return table.read().select(*STAMPED_LEDGER_COLUMNS)


PARTITION_OVERWRITE_JOB_SQL = f"""
    WITH batch AS (SELECT * FROM order_extract WHERE order_date = '2024-01-16')
    SELECT {LEDGER_COLUMNS_SQL}, _loaded_at FROM loaded_orders ANTI JOIN batch USING (order_date)
    UNION ALL SELECT {LEDGER_COLUMNS_SQL}, {RUN_TIME_LITERAL} FROM batch"""


def insert_overwrite_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a static date partition from a SQL query three times without duplicating rows."""
    table = scratch_namespace(spark).table("orders")
    table.ensure(LEDGER_SCHEMA, partition_by=[DATE])
    writes.insert_sql(
        table,
        f"SELECT {LEDGER_COLUMNS_SQL} FROM {get_dataset_sql_identifier(data_dir, 'loaded_orders')}",
    )
    query = f"""
        SELECT order_id, customer_id, amount FROM {get_dataset_sql_identifier(data_dir, "order_extract")}
        WHERE order_date = :load_date"""
    for _ in range(3):
        insert_overwrite_date(table, LOAD_DATE, query)
    for date in ("2024-01-14", LOAD_DATE):
        log.info(
            "%s holds %d rows for %s",
            table,
            table.read(dates_to_partitions([date])).count(),
            date,
        )
    return table.read()


INSERT_OVERWRITE_JOB_SQL = f"""
    SELECT {LEDGER_COLUMNS_SQL} FROM loaded_orders WHERE order_date IS DISTINCT FROM '{LOAD_DATE}'
    UNION ALL SELECT {LEDGER_COLUMNS_SQL} FROM order_extract WHERE order_date = '{LOAD_DATE}'"""


def overwrite_whole_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully refresh a table twice with the resent dates, dropping all other partitions."""
    table = create_scratch_table(read_ledger_with_load_time(spark, data_dir), [DATE])
    batch_df = get_latest_deliveries(
        read_dataset(spark, data_dir, "resent_orders")
    ).drop(RESEND_NO)
    for _ in range(2):
        writes.overwrite_table(table, stamp(batch_df, LOADED_AT, RUN_TIME))
    return table.read().select(*STAMPED_LEDGER_COLUMNS)


OVERWRITE_WHOLE_TABLE_SQL = f"SELECT {LEDGER_COLUMNS_SQL}, {RUN_TIME_LITERAL} AS _loaded_at FROM {LATEST_DELIVERIES}"


def clear_named_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clear a date with an empty batch, which is a no-op unless the partition is specified."""
    ledger_df = read_dataset(spark, data_dir, "loaded_orders")
    table = create_scratch_table(ledger_df, [DATE])
    empty_df = ledger_df.where(F.lit(False))

    def compute_stage_totals(stage: str) -> DataFrame:
        return totals(table.read(), [DATE]).select(F.lit(stage).alias("stage"), "*")

    writes.overwrite_partitions(table, empty_df)
    dynamic_totals_df = checkpoint_df(compute_stage_totals("unnamed"))
    for _ in range(2):
        writes.overwrite_partition(table, empty_df.drop(DATE), {DATE: LOAD_DATE})
    return dynamic_totals_df.union(compute_stage_totals("named"))


CLEAR_NAMED_PARTITION_SQL = f"""
    WITH dates AS (
        SELECT order_date, count(*) AS n_rows, {REVENUE} AS revenue
        FROM loaded_orders GROUP BY order_date)
    SELECT 'unnamed' AS stage, * FROM dates
    UNION ALL SELECT 'named', * FROM dates WHERE order_date IS DISTINCT FROM '{LOAD_DATE}'"""


def dated_folder_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the order book as JSON Lines in per-date folders, then overwrite one date twice."""
    root = TempPath(shared_folder(spark), "dated_folders")
    folders = DatedFolders(spark, root.uri, BOOK_SCHEMA, DATE)
    folders.write(read_dataset(spark, data_dir, "order_book").select(*BOOK_COLUMNS))
    daily_feed_df = read_dataset(spark, data_dir, "order_feed").where(
        F.col(DATE) == LOAD_DATE
    )
    for _ in range(2):
        folders.replace_date(
            LOAD_DATE, get_latest_changes(daily_feed_df, BOOK_COLUMNS).drop(DATE)
        )
    return folders.read()


DATED_FOLDER_OVERWRITE_SQL = f"""
    SELECT {BOOK_COLUMNS_SQL} FROM order_book WHERE order_date != '{LOAD_DATE}'
    UNION ALL SELECT {BOOK_COLUMNS_SQL} FROM {build_latest_per_order_sql("order_feed", f"order_date = '{LOAD_DATE}'")}"""


def reprocess_resent_dates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite each resent date partition with its latest delivery."""
    table = create_scratch_table(read_ledger_with_load_time(spark, data_dir), [DATE])
    reprocess_resent_dates(
        table, read_dataset(spark, data_dir, "resent_orders"), RUN_TIME
    )
    return table.read().select(*STAMPED_LEDGER_COLUMNS)


REPROCESS_RESENT_DATES_JOB_SQL = f"""
    SELECT {LEDGER_COLUMNS_SQL}, _loaded_at FROM loaded_orders t
    ANTI JOIN resent_orders r ON r.order_date IS NOT DISTINCT FROM t.order_date
    UNION ALL SELECT {LEDGER_COLUMNS_SQL}, {RUN_TIME_LITERAL} FROM {LATEST_DELIVERIES}"""


def restate_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute 90 days of amounts as quantity times price, overwriting only those partitions."""
    table = create_scratch_table(read_ledger_with_load_time(spark, data_dir), [DATE])
    feed_df = read_dataset(spark, data_dir, "order_feed")
    start_date = BACKFILL_DATES.first
    end_date = BACKFILL_DATES.last
    restate_amounts(table, feed_df, start_date, end_date, money.line_amount(), RUN_TIME)
    return table.read().select(*STAMPED_LEDGER_COLUMNS)


RESTATE_HISTORY_JOB_SQL = f"""
    SELECT {LEDGER_COLUMNS_SQL}, _loaded_at FROM loaded_orders WHERE NOT {IN_BACKFILL}
    UNION ALL
    SELECT order_id, customer_id, ({LINE_AMOUNT})::DOUBLE, order_date, {RUN_TIME_LITERAL}
    FROM {build_latest_per_order_sql("order_feed")} WHERE {IN_BACKFILL}"""

"""Daily loads and backfills of the order book, and their upstream loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reloadable.orders import DATE, KEY, STAMPED_BOOK_COLUMNS
from reloadable.plans.book_repairs import apply_corrections, backfill_gaps
from reloadable.plans.daily_orders import BOOK_TABLE, backfill, load_day
from reloadable.plans.incremental import load_arrivals
from reloadable.plans.quarantine import split_feed
from reloadable.queries.common import (
    BACKFILL_DATES,
    LOAD_DATE,
    RUN_TIME,
    utc_midnight,
    create_scratch_order_book,
)
from reloadable.queries.sql import (
    RUN_TIME_LITERAL,
    BOOK_COLUMNS_SQL,
    HAS_VALID_DATE,
    IN_BACKFILL,
    build_latest_per_order_sql,
    build_status_merge_sql,
)
from reloadable.sources.datasets import read_dataset
from reloadable.sources.inline import create_inline_df
from reloadable.tables import scratch_namespace


def daily_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one date's upsert twice, inserting new orders and updating existing orders' status."""
    order_book = create_scratch_order_book(spark, data_dir)
    feed = read_dataset(spark, data_dir, "order_feed")
    for _ in range(2):
        load_day(order_book.namespace, feed, LOAD_DATE, RUN_TIME)
    return order_book.read().select(*STAMPED_BOOK_COLUMNS)


DAILY_ORDERS_JOB_SQL = build_status_merge_sql(
    build_latest_per_order_sql("order_feed", f"order_date = '{LOAD_DATE}'")
)


def daily_orders_first_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load three dates with no existing target table, reload them, and return per-run metrics."""
    namespace = scratch_namespace(spark)
    feed = read_dataset(spark, data_dir, "order_feed")
    run_stats = []
    for run_no, load_date in enumerate(
        ["2024-01-14", "2024-01-15", "2024-01-16"] * 2, start=1
    ):
        report = load_day(namespace, feed, load_date)
        run_stats.append(
            {
                "run_no": run_no,
                "load_date": load_date,
                "created_table": report.created_table,
                "inserted": report.counts.inserted,
                "matched": report.counts.matched,
                "date_rows": report.rows_by_date[load_date],
                "table_rows": namespace.table(BOOK_TABLE).read().count(),
            }
        )
    return create_inline_df(
        spark,
        run_stats,
        "run_no INT, load_date STRING, created_table BOOLEAN, inserted BIGINT, matched BIGINT,"
        " date_rows BIGINT, table_rows BIGINT",
    )


DAILY_ORDERS_FIRST_RUNS_SQL = """
    WITH runs AS (
        SELECT unnest([1, 2, 3, 4, 5, 6]) AS run_no,
               unnest(repeat(['2024-01-14', '2024-01-15', '2024-01-16'], 2)) AS load_date),
    orders AS (
        SELECT min(order_date) AS stored_date, list(DISTINCT order_date) AS fed_dates
        FROM order_feed
        WHERE order_id IS NOT NULL AND order_date IN (SELECT load_date FROM runs)
        GROUP BY order_id)
    SELECT run_no, load_date, run_no = 1 AS created_table,
           (SELECT count(*) FROM orders WHERE run_no <= 3 AND stored_date = load_date) AS inserted,
           (SELECT count(*) FROM orders WHERE list_contains(fed_dates, load_date)
                AND (run_no > 3 OR stored_date < load_date)) AS matched,
           (SELECT count(*) FROM orders WHERE stored_date = load_date) AS date_rows,
           (SELECT count(*) FROM orders WHERE run_no > 3 OR stored_date <= load_date) AS table_rows
    FROM runs"""


def backfill_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill 90 days in a single merge, equivalent to 90 daily loads in date order."""
    order_book = create_scratch_order_book(spark, data_dir)
    feed = read_dataset(spark, data_dir, "order_feed")
    backfill(
        order_book.namespace, feed, BACKFILL_DATES.first, BACKFILL_DATES.last, RUN_TIME
    )
    return order_book.read().select(*STAMPED_BOOK_COLUMNS)


def _build_backfill_sql(date_filter: str) -> str:
    """Build SQL for the order book after loading each date matching ``date_filter`` in order."""
    return build_status_merge_sql(f"""(
        SELECT earliest.* REPLACE (latest.status AS status)
        FROM {build_latest_per_order_sql("order_feed", date_filter, "order_date, change_seq DESC")} earliest
        JOIN {build_latest_per_order_sql("order_feed", date_filter, "order_date DESC, change_seq DESC")} latest
          ON latest.order_id = earliest.order_id)""")


BACKFILL_MERGE_JOB_SQL = _build_backfill_sql(IN_BACKFILL)


def backfill_missing_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill only the dates with orders missing from the order book; a rerun is a no-op."""
    order_book = create_scratch_order_book(spark, data_dir)
    feed = read_dataset(spark, data_dir, "order_feed")
    for run_time in (RUN_TIME, utc_midnight("2024-05-02")):
        backfill_gaps(
            order_book.namespace,
            feed,
            BACKFILL_DATES.first,
            BACKFILL_DATES.last,
            run_time,
        )
    return order_book.read().select(*STAMPED_BOOK_COLUMNS)


BACKFILL_MISSING_DATES_SQL = _build_backfill_sql(f"""order_date IN (
    SELECT min(order_date) FROM order_feed ANTI JOIN order_book USING (order_id)
    WHERE order_id IS NOT NULL AND {IN_BACKFILL} GROUP BY order_id)""")


def apply_missed_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the corrections missed by the status-only merge; a rerun is a no-op."""
    order_book = create_scratch_order_book(spark, data_dir)
    feed = read_dataset(spark, data_dir, "order_feed")
    for run_time in (RUN_TIME, utc_midnight("2024-05-02")):
        apply_corrections(order_book.namespace, feed, run_time)
    return order_book.read().select(*STAMPED_BOOK_COLUMNS)


APPLY_MISSED_CORRECTIONS_SQL = f"""
    WITH s AS (
        SELECT * REPLACE (IF({HAS_VALID_DATE}, order_date, NULL) AS order_date)
        FROM {build_latest_per_order_sql("order_feed")}),
    corrected AS (
        SELECT order_id, s.customer_id, s.product, s.qty, s.unit_price, t.status,
               coalesce(s.order_date, t.order_date) AS order_date
        FROM order_book t JOIN s USING (order_id)
        EXCEPT SELECT {BOOK_COLUMNS_SQL} FROM order_book)
    SELECT {BOOK_COLUMNS_SQL}, updated_at FROM order_book ANTI JOIN corrected USING (order_id)
    UNION ALL SELECT {BOOK_COLUMNS_SQL}, {RUN_TIME_LITERAL} FROM corrected"""


def incremental_load_by_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed incrementally by arrival month, with one rerun, and return per-run metrics."""
    table = scratch_namespace(spark).table("orders")
    feed = read_dataset(spark, data_dir, "order_feed")
    cutoffs = ("2024-02-01", "2024-03-01", "2024-03-01", "2024-04-01", "2024-05-01")
    run_stats = []
    for run_no, cutoff in enumerate(cutoffs, start=1):
        report = load_arrivals(table, feed, utc_midnight(cutoff))
        run_stats.append(
            {
                "run_no": run_no,
                "rows_taken": report.rows_taken,
                "inserted": report.counts.inserted,
                "updated": report.counts.updated,
                "stale": report.counts.unchanged,
                "table_rows": table.read().count(),
            }
        )
    return create_inline_df(
        spark,
        run_stats,
        "run_no INT, rows_taken BIGINT, inserted BIGINT, updated BIGINT, stale BIGINT,"
        " table_rows BIGINT",
    )


INCREMENTAL_LOAD_BY_ARRIVAL_SQL = """
    WITH taken AS (
        SELECT order_id, change_seq,
               CASE WHEN received_at < TIMESTAMPTZ '2024-02-01 00:00:00+00' THEN 1
                    WHEN received_at < TIMESTAMPTZ '2024-03-01 00:00:00+00' THEN 2
                    WHEN received_at < TIMESTAMPTZ '2024-04-01 00:00:00+00' THEN 4
                    WHEN received_at < TIMESTAMPTZ '2024-05-01 00:00:00+00' THEN 5 END AS run
        FROM order_feed),
    batches AS (
        SELECT run, max(change_seq) AS offered,
               max(max(change_seq)) OVER (PARTITION BY order_id ORDER BY run
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stored
        FROM taken WHERE order_id IS NOT NULL AND run IS NOT NULL GROUP BY order_id, run)
    SELECT run_no,
           (SELECT count(*) FROM taken WHERE run = run_no) AS rows_taken,
           (SELECT count(*) FROM batches WHERE run = run_no AND stored IS NULL) AS inserted,
           (SELECT count(*) FROM batches WHERE run = run_no AND offered > stored) AS updated,
           (SELECT count(*) FROM batches WHERE run = run_no AND offered <= stored) AS stale,
           (SELECT count(*) FROM batches WHERE run <= run_no AND stored IS NULL) AS table_rows
    FROM (SELECT unnest([1, 2, 3, 4, 5]) AS run_no)"""


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the feed into accepted and quarantine tables twice, and return the quarantined rows."""
    namespace = scratch_namespace(spark)
    accepted = namespace.table("feed_accepted")
    quarantine = namespace.table("feed_quarantine")
    feed = read_dataset(spark, data_dir, "order_feed")
    for _ in range(2):
        split_feed(feed, accepted, quarantine)
    return quarantine.read().select("change_seq", KEY, DATE, "reasons")


FEED_QUARANTINE_SQL = f"""
    SELECT DISTINCT change_seq, order_id, order_date,
           concat_ws(',', IF(order_id IS NULL, 'no_key', NULL),
                          IF({HAS_VALID_DATE}, NULL, 'bad_date'),
                          IF(qty IS NULL, 'no_qty', NULL),
                          IF(unit_price IS NULL, 'no_price', NULL)) AS reasons
    FROM order_feed WHERE reasons != ''"""

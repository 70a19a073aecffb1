"""Merge queries: upserts, deletes, conditional updates and source validation."""

from __future__ import annotations

import logging
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reloadable.errors import UnsafeKeysError
from reloadable.functions.stamps import instant, stamp
from reloadable.operators.compare import classify_keys
from reloadable.operators.keys import unsafe_keys
from reloadable.operators.latest import last_per_key
from reloadable.operators.merge import MergeRule, merge_into
from reloadable.operators.totals import totals
from reloadable.operators.writes import create_if_absent
from reloadable.orders import (
    BOOK_COLUMNS,
    DATE,
    KEY,
    LEDGER_COLUMNS,
    LEDGER_VALUES,
    LOADED_AT,
    STAMPED_LEDGER_COLUMNS,
    UPDATED_AT,
)
from reloadable.plans.ledger_loads import (
    apply_order_changes,
    sync_order_dates,
    upsert_orders,
)
from reloadable.plans.row_upserts import upsert_rows
from reloadable.queries.common import (
    BACKFILL_DATES,
    LOAD_DATE,
    RUN_TIME,
    utc_midnight,
    received_before_march,
    read_ledger_with_load_time,
    create_scratch_table,
)
from reloadable.queries.sql import (
    RUN_TIME_LITERAL,
    BEFORE_MARCH,
    BOOK_COLUMNS_SQL,
    IN_BACKFILL,
    LEDGER_COLUMNS_SQL,
    build_latest_per_order_sql,
    build_status_merge_sql,
)
from reloadable.sources.changes import get_latest_changes
from reloadable.sources.datasets import read_dataset
from reloadable.sources.inline import create_inline_df
from reloadable.storage import pinned
from reloadable.tables import scratch_namespace

log = logging.getLogger(__name__)


def _build_ledger_merge_sql(
    source: str, source_filter: str = "true", unmatched_stays: str = "true"
) -> str:
    """Build SQL for the ledger after updating all matched rows and inserting each new key once."""
    return f"""
        WITH s AS {source}
        SELECT {LEDGER_COLUMNS_SQL}, _loaded_at FROM loaded_orders ANTI JOIN s USING (order_id)
        WHERE {unmatched_stays}
        UNION ALL
        SELECT s.order_id, s.customer_id, s.amount, s.order_date, {RUN_TIME_LITERAL}
        FROM s LEFT JOIN loaded_orders t ON t.order_id = s.order_id WHERE {source_filter}"""


def merge_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the full extract twice into an unpartitioned table that has duplicate keys."""
    table = create_scratch_table(read_ledger_with_load_time(spark, data_dir))
    extract_df = read_dataset(spark, data_dir, "order_extract")
    for _ in range(2):
        upsert_orders(table, extract_df, RUN_TIME)
    return table.read()


MERGE_UPSERT_JOB_SQL = _build_ledger_merge_sql("(SELECT * FROM order_extract)")


def merge_delete_flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a change log of inserts, updates and flagged deletes twice."""
    table = create_scratch_table(read_ledger_with_load_time(spark, data_dir), [DATE])
    changes_df = read_dataset(spark, data_dir, "order_changes")
    for _ in range(2):
        apply_order_changes(table, changes_df, RUN_TIME)
    return table.read().select(*STAMPED_LEDGER_COLUMNS)


MERGE_DELETE_FLAGGED_SQL = _build_ledger_merge_sql(
    build_latest_per_order_sql("order_changes"), "NOT s.is_deleted"
)


def merge_delete_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync a 90-day range with the extract twice, deleting orders missing from the source."""
    table = create_scratch_table(read_ledger_with_load_time(spark, data_dir), [DATE])
    extract_df = read_dataset(spark, data_dir, "order_extract")
    for _ in range(2):
        sync_order_dates(table, extract_df, BACKFILL_DATES, RUN_TIME)
    return table.read().select(*STAMPED_LEDGER_COLUMNS)


MERGE_DELETE_MISSING_SQL = _build_ledger_merge_sql(
    f"(SELECT * FROM order_extract WHERE {IN_BACKFILL})",
    unmatched_stays=f"NOT {IN_BACKFILL}",
)


def merge_across_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an upsert twice that moves orders between date partitions, leaving no stale rows."""
    table = create_scratch_table(read_dataset(spark, data_dir, "order_extract"), [DATE])
    updates_df = read_dataset(spark, data_dir, "order_changes").where("NOT is_deleted")
    for _ in range(2):
        merge_into(
            table, get_latest_changes(updates_df, LEDGER_COLUMNS), MergeRule([KEY])
        )
    return table.read()


MERGE_ACROSS_PARTITIONS_SQL = f"""
    WITH s AS {build_latest_per_order_sql("order_changes", "NOT is_deleted")}
    SELECT {LEDGER_COLUMNS_SQL} FROM order_extract ANTI JOIN s USING (order_id)
    UNION ALL SELECT {LEDGER_COLUMNS_SQL} FROM s"""


def merge_amounts_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the extract twice, updating only amounts and inserting new orders in full."""
    table = create_scratch_table(read_ledger_with_load_time(spark, data_dir))
    source_df = stamp(
        read_dataset(spark, data_dir, "order_extract"), LOADED_AT, RUN_TIME
    )
    for _ in range(2):
        merge_into(table, source_df, MergeRule([KEY], update=["amount"]))
    return table.read()


MERGE_AMOUNTS_ONLY_SQL = f"""
    SELECT t.order_id, t.customer_id, IF(s.order_id IS NULL, t.amount, s.amount) AS amount,
           t.order_date, t._loaded_at
    FROM loaded_orders t LEFT JOIN order_extract s ON s.order_id = t.order_id
    UNION ALL
    SELECT {LEDGER_COLUMNS_SQL}, {RUN_TIME_LITERAL} FROM order_extract ANTI JOIN loaded_orders USING (order_id)"""


def merge_changed_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge statuses on two consecutive days, updating the audit timestamp only on a change."""
    table = create_scratch_table(read_dataset(spark, data_dir, "order_book"))
    orders_df = get_latest_changes(
        read_dataset(spark, data_dir, "order_feed"), BOOK_COLUMNS
    )
    rule = MergeRule(
        [KEY],
        update=["status", UPDATED_AT],
        update_when="NOT source.status <=> target.status",
    )
    for run_time in (RUN_TIME, utc_midnight("2024-05-02")):
        merge_into(table, stamp(orders_df, UPDATED_AT, run_time), rule)
    return table.read()


MERGE_CHANGED_ONLY_SQL = build_status_merge_sql(
    build_latest_per_order_sql("order_feed"), when="s.status IS DISTINCT FROM t.status"
)


def merge_newer_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert only rows newer than the target's, so replaying old data cannot revert updates."""
    table = create_scratch_table(read_dataset(spark, data_dir, "order_book"))
    feed_df = read_dataset(spark, data_dir, "order_feed").dropna(
        subset=[KEY, "changed_at"]
    )
    rule = MergeRule([KEY], update_when=f"source.{UPDATED_AT} > target.{UPDATED_AT}")
    for batch_df in (feed_df, feed_df.where(received_before_march())):
        changes_df = batch_df.selectExpr(
            *BOOK_COLUMNS, f"changed_at AS {UPDATED_AT}", "change_seq"
        )
        latest_df = last_per_key(changes_df, [KEY], [UPDATED_AT, "change_seq"])
        merge_into(table, latest_df.drop("change_seq"), rule)
    return table.read()


MERGE_NEWER_ONLY_SQL = f"""
    WITH timed AS (SELECT * FROM order_feed WHERE changed_at IS NOT NULL),
         s AS {build_latest_per_order_sql("timed", order="changed_at DESC, change_seq DESC")}
    SELECT {BOOK_COLUMNS_SQL}, updated_at FROM (
        SELECT {BOOK_COLUMNS_SQL}, updated_at, 1 AS precedence FROM order_book
        UNION ALL SELECT {BOOK_COLUMNS_SQL}, changed_at, 2 FROM s)
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, precedence) = 1"""


def merge_nested_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert rows with nested details, replacing the entire nested value with the source's."""
    feed_df = read_dataset(spark, data_dir, "order_feed")
    columns = [KEY, "status", "details"]
    earlier_df = get_latest_changes(feed_df.where(received_before_march()), columns)
    later_df = get_latest_changes(feed_df.where(~received_before_march()), columns)
    table = scratch_namespace(spark).table("order_details")
    table.ensure(earlier_df.schema)
    for batch_df in (earlier_df, later_df, later_df):
        merge_into(table, batch_df, MergeRule([KEY]))
    return table.read()


MERGE_NESTED_PAYLOAD_SQL = f"""
    SELECT order_id, status, details
    FROM {build_latest_per_order_sql("order_feed", order=f"{BEFORE_MARCH}, change_seq DESC")}"""


def merge_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the latest load outcome per shop and date by upserting two overlapping batches."""
    merge_keys = ["shop_id", "load_date"]
    runs_df = (
        read_dataset(spark, data_dir, "load_runs")
        .where("load_date IS NOT NULL")
        .select(*merge_keys, "run_id", "started_at", "outcome")
    )
    table = scratch_namespace(spark).table("load_outcomes")
    table.ensure(runs_df.schema)
    started_at = F.col("started_at")
    feb_start = instant(utc_midnight("2024-02-01"))
    mar_start = instant(utc_midnight("2024-03-01"))
    for time_filter in (started_at < mar_start, started_at >= feb_start):
        batch_df = last_per_key(
            runs_df.where(time_filter), merge_keys, ["started_at", "run_id"]
        )
        merge_into(table, batch_df, MergeRule(merge_keys))
    return table.read()


MERGE_COMPOSITE_KEY_SQL = """
    SELECT shop_id, load_date, run_id, started_at, outcome FROM load_runs
    WHERE load_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY shop_id, load_date ORDER BY started_at DESC, run_id DESC) = 1"""


def merge_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each key by how merging the extract would affect the ledger, without writing."""
    loaded_df = read_dataset(spark, data_dir, "loaded_orders")
    extract_df = read_dataset(spark, data_dir, "order_extract")
    return classify_keys(loaded_df, extract_df, [KEY], LEDGER_VALUES)


MERGE_CLASSIFY_SQL = """
    SELECT coalesce(t.order_id, s.order_id) AS order_id,
           CASE WHEN count(t._loaded_at) = 0 THEN 'source_only'
                WHEN count(s.order_id) = 0 THEN 'target_only'
                WHEN bool_or(t.customer_id IS DISTINCT FROM s.customer_id
                             OR t.amount IS DISTINCT FROM s.amount
                             OR t.order_date IS DISTINCT FROM s.order_date) THEN 'matched_changed'
                ELSE 'matched_equal' END AS kind,
           count(t._loaded_at) AS target_copies
    FROM loaded_orders t FULL JOIN order_extract s ON s.order_id = t.order_id
    GROUP BY coalesce(t.order_id, s.order_id)"""


def merge_source_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt to merge the raw resent orders and return the null or duplicate keys rejected."""
    table = create_scratch_table(read_dataset(spark, data_dir, "order_extract"))
    source_df = read_dataset(spark, data_dir, "resent_orders").select(*LEDGER_COLUMNS)
    try:
        merge_into(table, source_df, MergeRule([KEY]))
    except UnsafeKeysError as exc:
        log.info("%s is unchanged: %s", table, exc)
    return unsafe_keys(source_df, [KEY])


MERGE_SOURCE_GUARD_SQL = """
    WITH keys AS (
        SELECT order_id, count(*) AS n_rows,
               count(DISTINCT (customer_id, amount, order_date)) AS n_versions
        FROM resent_orders GROUP BY order_id)
    SELECT order_id,
           CASE WHEN order_id IS NULL THEN 'null_key'
                WHEN n_versions = 1 THEN 'repeated' ELSE 'conflicting' END AS problem,
           n_rows, n_versions
    FROM keys WHERE order_id IS NULL OR n_rows > 1"""


def row_level_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert four batches into a table of eight or more files and report metrics per batch."""
    extract_df = read_dataset(spark, data_dir, "order_extract").select(*LEDGER_COLUMNS)
    table = scratch_namespace(spark).table("orders")
    create_if_absent(
        table, extract_df.orderBy(KEY), max_file_rows=math.ceil(extract_df.count() / 8)
    )
    changes_df = read_dataset(spark, data_dir, "order_changes").where("NOT is_deleted")
    batch_metrics = []
    with pinned(get_latest_changes(changes_df, LEDGER_COLUMNS)) as source_df:
        batches = {
            "new": source_df.join(extract_df, KEY, "left_anti"),
            "one_date": source_df.where(F.col(DATE) == LOAD_DATE),
            "all": source_df,
            "replay": source_df,
        }
        for name, batch_df in batches.items():
            report = upsert_rows(table, batch_df, [KEY])
            counts = (
                report.counts.inserted,
                report.counts.updated,
                report.counts.unchanged,
            )
            batch_metrics.append(
                (name, *counts, *totals(table.read()).first(), report.rows_written)
            )
    return create_inline_df(
        spark,
        batch_metrics,
        "batch_name STRING, inserted BIGINT, updated BIGINT, unchanged BIGINT, n_rows BIGINT,"
        " revenue DOUBLE, rows_written BIGINT",
    )

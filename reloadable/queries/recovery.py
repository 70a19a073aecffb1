"""Recovery scenarios that crash a job at a critical point and restart it from persisted state."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from contextlib import suppress
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reloadable.functions.stamps import stamp
from reloadable.operators.compaction import compact
from reloadable.operators.joins import lookup_join
from reloadable.operators.merge import merge_into
from reloadable.operators.ordered import OrderedGroups
from reloadable.operators.totals import totals
from reloadable.operators.writes import append
from reloadable.orders import BOOK_COLUMNS, DATE, KEY, UPDATED_AT
from reloadable.plans.daily_orders import STATUS_MERGE_RULE
from reloadable.plans.daily_tasks import DailyTasks
from reloadable.plans.quarantine import fix_date_spelling, replay_quarantine, split_feed
from reloadable.plans.resumable import ResumableReload
from reloadable.queries.common import (
    BACKFILL_DATES,
    LOAD_DATE,
    RUN_TIME,
    read_ledger,
    create_scratch_order_book,
    create_scratch_table,
)
from reloadable.queries.daily import DAILY_ORDERS_JOB_SQL
from reloadable.queries.sql import (
    HAS_VALID_DATE,
    REVENUE,
    build_calendar_sql,
    build_latest_per_order_sql,
    build_status_merge_sql,
)
from reloadable.sources.changes import get_latest_changes
from reloadable.sources.datasets import read_dataset
from reloadable.sources.inline import create_inline_df
from reloadable.storage import CheckpointScope, StoragePath, removing_copies
from reloadable.tables import Table, scratch_namespace


class DrillStop(Exception):
    """Raised to simulate a job failure, such as a cluster eviction."""


class CrashMidRewriteTable(Table):
    """A table whose rewrites crash after removing the old rows and before adding the new ones."""

    def __init__(self, table: Table):
        super().__init__(table.namespace, table.name)

    def move_in(self, staging_path: StoragePath, folders: Collection[str]) -> None:
        raise DrillStop(f"stopped halfway through rewriting {self}")


class _CrashAfterInsertTable(Table):
    """A table that crashes immediately after inserting rows."""

    def insert(self, df: DataFrame) -> None:
        super().insert(df)
        raise DrillStop(f"stopped after adding to {self}")


class _CrashingReload(ResumableReload):
    """A reload that crashes after writing ``LAST_WRITTEN`` and before recording its progress."""

    LAST_WRITTEN = "2024-02-14"

    def reload(self, source_df: DataFrame, dates: Sequence[str]) -> None:
        super().reload(source_df, [date for date in dates if date <= self.LAST_WRITTEN])
        if self.LAST_WRITTEN in dates:
            raise DrillStop(f"stopped after writing {self.LAST_WRITTEN}")


class _CrashInMergeTasks(DailyTasks):
    """A daily run whose merge task crashes while rewriting the order book's partitions."""

    def merge(self) -> None:
        self.outputs["merged"] = CrashMidRewriteTable(self.outputs["merged"])
        super().merge()
        raise DrillStop("stopped in a merge that had nothing to rewrite")


def merge_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash a merge after its old files are removed, then restart it without data loss."""
    table = create_scratch_table(read_dataset(spark, data_dir, "order_book"))
    orders_df = get_latest_changes(
        read_dataset(spark, data_dir, "order_feed"), BOOK_COLUMNS
    )
    source_df = stamp(orders_df, UPDATED_AT, RUN_TIME)
    with suppress(DrillStop):
        merge_into(CrashMidRewriteTable(table), source_df, STATUS_MERGE_RULE)
    reopened_table = table.namespace.table(table.name)
    merge_into(reopened_table, source_df, STATUS_MERGE_RULE)
    return reopened_table.read()


MERGE_RESTART_AFTER_STOP_SQL = build_status_merge_sql(
    build_latest_per_order_sql("order_feed")
)


def backfill_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash a 90-day backfill in step two, resume, and report which attempt finished each date."""
    table = create_scratch_table(read_ledger(spark, data_dir), [DATE])
    extract_df = read_dataset(spark, data_dir, "order_extract")
    start_date = BACKFILL_DATES.first
    end_date = BACKFILL_DATES.last
    with suppress(DrillStop):
        _CrashingReload(table, "full_reload", dates_per_step=30).run(
            extract_df, start_date, end_date
        )
    resumed_reload = ResumableReload(table, "full_reload", dates_per_step=30)
    resumed_reload.run(extract_df, start_date, end_date)
    totals_df = totals(table.read().where(BACKFILL_DATES.contains(DATE)), [DATE])
    return (
        resumed_reload.finished()
        .withColumnRenamed("attempt", "finished_in")
        .join(totals_df.withColumnRenamed(DATE, "load_date"), "load_date", "left")
        .fillna(0, "n_rows")
    )


BACKFILL_RESUME_AFTER_STOP_SQL = f"""
    SELECT load_date, IF(load_date <= '2024-02-13', 1, 2) AS finished_in,
           count(order_id) AS n_rows, {REVENUE} AS revenue
    FROM {build_calendar_sql(BACKFILL_DATES)} LEFT JOIN order_extract ON order_date = load_date
    GROUP BY load_date"""


def multi_task_retrigger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash the daily job in its merge task, rerun all five tasks, and count rows per output."""
    book_table = create_scratch_order_book(spark, data_dir)
    feed_df = read_dataset(spark, data_dir, "order_feed")
    with suppress(DrillStop):
        _CrashInMergeTasks(book_table.namespace, LOAD_DATE, RUN_TIME).run(feed_df)
    retriggered_job = DailyTasks(book_table.namespace, LOAD_DATE, RUN_TIME)
    retriggered_job.run(feed_df)
    count_dfs = [
        table.read().selectExpr(f"'{name}' AS output_name", "count(*) AS n_rows")
        for name, table in retriggered_job.outputs.items()
    ]
    return reduce(DataFrame.union, count_dfs)


MULTI_TASK_RETRIGGER_SQL = f"""
    WITH staged AS (SELECT * FROM order_feed WHERE order_date = '{LOAD_DATE}'),
    merged AS ({DAILY_ORDERS_JOB_SQL})
    SELECT 'staged' AS output_name, count(*) AS n_rows FROM staged
    UNION ALL SELECT 'rejected', count(*) FROM staged WHERE order_id IS NULL
    UNION ALL SELECT 'merged', count(*) FROM merged
    UNION ALL SELECT 'totals', count(*)
              FROM (SELECT DISTINCT status FROM merged WHERE order_date = '{LOAD_DATE}')
    UNION ALL SELECT 'completed', 1"""


def quarantine_replay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay quarantined rows with a date fix, recovering from a crash between table updates."""
    namespace = scratch_namespace(spark)
    accepted_table = namespace.table("accepted")
    quarantine_table = namespace.table("quarantine")
    split_feed(
        read_dataset(spark, data_dir, "order_feed"), accepted_table, quarantine_table
    )
    with suppress(DrillStop):
        replay_quarantine(
            _CrashAfterInsertTable(namespace, "accepted"),
            quarantine_table,
            fix_date_spelling,
        )
    for _ in range(2):
        replay_quarantine(accepted_table, quarantine_table, fix_date_spelling)
    accepted_df = accepted_table.read().selectExpr(
        "change_seq", "'accepted' stored_in", KEY, DATE, "released"
    )
    quarantined_df = quarantine_table.read().selectExpr(
        "change_seq", "'quarantine'", KEY, DATE, "false"
    )
    return accepted_df.union(quarantined_df)


QUARANTINE_REPLAY_JOB_SQL = rf"""
    WITH fed AS (
        SELECT DISTINCT change_seq, order_id, order_date AS as_fed, {HAS_VALID_DATE} AS was_real,
               order_id IS NOT NULL AND qty IS NOT NULL AND unit_price IS NOT NULL AS filled
        FROM order_feed),
    fixed AS (
        SELECT *, regexp_replace(trim(as_fed, ' '), '^(\d\d)/(\d\d)/(\d{{4}})$', '\3-\2-\1')
                  AS order_date
        FROM fed)
    SELECT change_seq, IF(passes, 'accepted', 'quarantine') AS stored_in, order_id,
           IF(passes, order_date, as_fed) AS order_date, passes AND NOT was_real AS released
    FROM (SELECT *, filled AND {HAS_VALID_DATE} AS passes FROM fixed)"""


def compact_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a table's small files, recovering from a crash, and report file counts per date."""
    table = _create_fragmented_table(
        read_dataset(spark, data_dir, "loaded_orders"), n_loads=4
    )
    files_before, max_rows = table.files(), 1_000_000
    with suppress(DrillStop):
        compact(CrashMidRewriteTable(table), max_rows)
    for _ in range(2):
        compact(table.namespace.table(table.name), max_rows)
    counts = [
        (*partition, len(files_before[partition]), len(files))
        for partition, files in table.files().items()
    ]
    file_counts_df = create_inline_df(
        spark, counts, f"{DATE} STRING, files_before BIGINT, files_after BIGINT"
    )
    return lookup_join(file_counts_df, totals(table.read(), [DATE]), [DATE])


def _create_fragmented_table(df: DataFrame, n_loads: int) -> Table:
    """Create a date-partitioned table, splitting each date's rows round-robin across appends."""
    table = scratch_namespace(df.sparkSession).table("orders")
    table.ensure(df.schema, [DATE])
    date_groups = OrderedGroups([DATE], ["row_id"])
    with CheckpointScope() as scope, removing_copies():
        with_ids_df = scope.pin(
            df.withColumn("row_id", F.monotonically_increasing_id())
        )
        numbered_df = scope.pin(
            date_groups.transform(
                with_ids_df,
                lambda part_df: date_groups.with_running_sum(part_df, F.lit(1), "turn"),
            )
        )
        for load_index in range(n_loads):
            append(
                table,
                numbered_df.where(f"turn % {n_loads} = {load_index}").select(
                    df.columns
                ),
            )
    return table

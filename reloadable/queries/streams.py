"""Streaming loads that each process a dataset in three batches, with one stop and restart."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from reloadable.operators.totals import totals
from reloadable.orders import DATE, KEY
from reloadable.plans.resends import RESEND_NO
from reloadable.queries.recovery import DrillStop
from reloadable.queries.sql import (
    BOOK_COLUMNS_SQL,
    HAS_VALID_DATE,
    LEDGER_COLUMNS_SQL,
    LINE_AMOUNT,
    LATEST_DELIVERIES,
    REVENUE,
    build_latest_per_order_sql,
)
from reloadable.sources.datasets import STREAM_SCHEMAS, read_dataset
from reloadable.sources.replay import Replay
from reloadable.streaming.job import StreamJob
from reloadable.streaming.landing import DistinctChanges, ExactlyOnceAppend
from reloadable.streaming.mirrors import ChangeMirror, ResentDates, StatusUpsert
from reloadable.streaming.monitors import (
    ExportRelease,
    FeedVolume,
    LiveRevenue,
    union_lines_and_manifests,
)
from reloadable.tables import Table, scratch_namespace

_NUM_DELIVERIES = 3


def _run_with_restart(
    job_factory: Callable[[Table], StreamJob], stream_df: DataFrame, *replays: Replay
) -> DataFrame:
    """Process each replay's first delivery, then resume from the checkpoint with a new job."""
    namespace = scratch_namespace(stream_df.sparkSession)
    for num_deliveries in (1, None):
        for replay in replays:
            replay.release(num_deliveries)
        job = job_factory(namespace.table("streamed"))
        job.catch_up(stream_df)
    for replay in replays:
        replay.close()
    return job.read()


def _stream_dataset(
    spark: SparkSession,
    data_dir: str,
    dataset_name: str,
    job_factory: Callable[[Table], StreamJob],
) -> DataFrame:
    replay = Replay(spark, data_dir, dataset_name, _NUM_DELIVERIES)
    return _run_with_restart(job_factory, replay.stream(), replay)


class _CrashBeforeCommitAppend(ExactlyOnceAppend):
    """An append job that crashes after writing its first micro-batch, before Spark commits it."""

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        super().apply(batch_df, batch_id)
        raise DrillStop(f"stopped after storing batch {batch_id}")


def stream_append_exactly_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the feed exactly once, despite a crash that makes Spark replay a micro-batch."""
    table = scratch_namespace(spark).table("feed_landed")
    schema = STREAM_SCHEMAS["order_feed"]
    replay = Replay(spark, data_dir, "order_feed", _NUM_DELIVERIES)
    replay.release()
    try:
        _CrashBeforeCommitAppend(table, schema).catch_up(replay.stream())
    except StreamingQueryException as exc:
        if DrillStop.__name__ not in str(exc):
            raise
    restarted_job = ExactlyOnceAppend(table, schema)
    restarted_job.catch_up(replay.stream())
    replay.close()
    return restarted_job.read().select("change_seq", KEY, "status", "arrival_date")


STREAM_APPEND_EXACTLY_ONCE_SQL = """
    SELECT change_seq, order_id, status,
           make_timestamp(epoch_us(received_at))::DATE::VARCHAR AS arrival_date
    FROM order_feed"""


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the at-least-once change stream into a table with one row per change."""
    schema = STREAM_SCHEMAS["order_changes"]
    job_factory = partial(DistinctChanges, schema=schema)
    return _stream_dataset(spark, data_dir, "order_changes", job_factory)


STREAM_DROP_REDELIVERIES_SQL = f"""
    SELECT DISTINCT change_seq, {LEDGER_COLUMNS_SQL}, is_deleted, changed_at FROM order_changes"""


def stream_status_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the order book with each order's latest status, inserting new orders on arrival."""
    book_df = read_dataset(spark, data_dir, "order_book")
    return _stream_dataset(
        spark, data_dir, "order_feed", partial(StatusUpsert, book=book_df)
    )


STREAM_STATUS_UPSERT_SQL = f"""
    WITH placed AS (
        SELECT {BOOK_COLUMNS_SQL} FROM order_book
        UNION ALL
        SELECT {BOOK_COLUMNS_SQL} FROM {build_latest_per_order_sql("order_feed", order="change_seq")}
        ANTI JOIN order_book USING (order_id))
    SELECT placed.* REPLACE (IF(s.order_id IS NULL, placed.status, s.status) AS status),
           s.change_seq AS last_seq
    FROM placed LEFT JOIN {build_latest_per_order_sql("order_feed")} s ON s.order_id = placed.order_id"""


def stream_apply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate the source order table by applying out-of-order CDC updates and deletes."""
    snapshot_df = read_dataset(spark, data_dir, "order_extract")
    job_factory = partial(ChangeMirror, snapshot=snapshot_df)
    return _stream_dataset(spark, data_dir, "order_changes", job_factory)


STREAM_APPLY_CHANGES_SQL = f"""
    SELECT {LEDGER_COLUMNS_SQL}, change_seq AS last_seq FROM {build_latest_per_order_sql("order_changes")} WHERE NOT is_deleted
    UNION ALL SELECT {LEDGER_COLUMNS_SQL}, NULL FROM order_extract ANTI JOIN order_changes USING (order_id)"""


def stream_partition_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite date partitions as resent rows arrive, then return totals per date."""
    ledger_df = read_dataset(spark, data_dir, "loaded_orders")
    result_df = _stream_dataset(
        spark, data_dir, "resent_orders", partial(ResentDates, ledger=ledger_df)
    )
    return totals(result_df, [DATE, RESEND_NO])


STREAM_PARTITION_OVERWRITE_SQL = f"""
    SELECT order_date, resend_no, count(*) AS n_rows, {REVENUE} AS revenue FROM (
        SELECT order_date, resend_no, amount FROM {LATEST_DELIVERIES}
        UNION ALL
        SELECT order_date, NULL, amount FROM loaded_orders t
        ANTI JOIN resent_orders r ON r.order_date IS NOT DISTINCT FROM t.order_date)
    GROUP BY order_date, resend_no"""


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain order counts and revenue per date, retracting values superseded by corrections."""
    return _stream_dataset(spark, data_dir, "order_feed", LiveRevenue)


STREAM_DAILY_REVENUE_SQL = f"""
    SELECT IF({HAS_VALID_DATE}, order_date, NULL) AS order_date, count(*) AS n_orders,
           sum({LINE_AMOUNT})::DOUBLE AS revenue
    FROM {build_latest_per_order_sql("order_feed")} GROUP BY 1"""


def stream_feed_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor feed volume, redeliveries and late arrivals in hourly event-time windows."""
    return _stream_dataset(spark, data_dir, "order_feed", FeedVolume)


STREAM_FEED_VOLUME_SQL = """
    SELECT to_timestamp(floor(epoch_us(changed_at) / 3600e6) * 3600) AS hour_start,
           count(*) AS n_rows, count(DISTINCT change_seq) AS n_changes,
           count(DISTINCT change_seq)
               FILTER (epoch_us(received_at) - epoch_us(changed_at) > 3600e6) AS n_late
    FROM order_feed WHERE changed_at IS NOT NULL GROUP BY 1"""


def stream_export_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one row per export file as soon as its manifest and all its lines have arrived."""
    lines_replay = Replay(spark, data_dir, "export_lines", _NUM_DELIVERIES)
    manifests_replay = Replay(spark, data_dir, "export_manifests", _NUM_DELIVERIES)
    events_df = union_lines_and_manifests(
        lines_replay.stream(), manifests_replay.stream()
    )
    return _run_with_restart(ExportRelease, events_df, lines_replay, manifests_replay)


STREAM_EXPORT_COMPLETENESS_SQL = """
    SELECT export_id, shop_id, export_date, declared_lines FROM export_manifests m
    WHERE declared_lines = (
        SELECT count(DISTINCT line_no) FROM export_lines l
        WHERE l.export_id = m.export_id AND line_no BETWEEN 1 AND m.declared_lines)"""

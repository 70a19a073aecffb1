"""Tests that streaming results are independent of micro-batch boundaries, order and replays."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reloadable.operators.totals import totals
from reloadable.queries import streams
from reloadable.sources.datasets import STREAM_SCHEMAS, read_dataset
from reloadable.sources.inline import create_inline_df
from reloadable.sources.replay import Replay
from reloadable.streaming.landing import DistinctChanges, ExactlyOnceAppend
from reloadable.streaming.mirrors import ChangeMirror, ResentDates, StatusUpsert
from reloadable.streaming.monitors import (
    ExportRelease,
    FeedVolume,
    LiveRevenue,
    union_lines_and_manifests,
)
from tests.support import (
    JAN_15,
    MAY_1,
    ONE_DAY_ROWS,
    THREE_DAY_ROWS,
    bag,
    list_data_files,
    create_ledger_df,
    run_duckdb_query,
)


@pytest.fixture
def dataset(spark, odd_data):
    return lambda name: read_dataset(spark, odd_data, name)


@pytest.fixture
def expected(odd_data):
    return lambda statement: bag(run_duckdb_query(odd_data, statement))


def run_batches_with_replay(job, df):
    """Apply two uneven batches and an empty one, each twice, and return the job's result."""
    is_tail = F.col("_metadata.row_index") >= 25
    for batch_id, batch in enumerate(
        [df.where(is_tail), df.limit(0), df.where(~is_tail)]
    ):
        for _ in range(2):
            job.apply(batch, batch_id)
    return job.read()


def test_append_is_idempotent(table, dataset):
    job = ExactlyOnceAppend(table, STREAM_SCHEMAS["order_feed"])
    stored = run_batches_with_replay(job, dataset("order_feed"))
    assert bag(stored.drop("arrival_date")) == bag(dataset("order_feed"))


def test_deduplicating_append_is_idempotent(table, dataset, expected):
    job = DistinctChanges(table, STREAM_SCHEMAS["order_changes"])
    stored = run_batches_with_replay(job, dataset("order_changes"))
    assert bag(stored) == expected(streams.STREAM_DROP_REDELIVERIES_SQL)


def test_status_upsert_is_idempotent(table, dataset, expected):
    stored = run_batches_with_replay(
        StatusUpsert(table, dataset("order_book")), dataset("order_feed")
    )
    assert bag(stored) == expected(streams.STREAM_STATUS_UPSERT_SQL)


def test_change_mirror_is_idempotent(table, dataset, expected):
    job = ChangeMirror(table, dataset("order_extract"))
    stored = run_batches_with_replay(job, dataset("order_changes"))
    assert bag(stored) == expected(streams.STREAM_APPLY_CHANGES_SQL)


def test_resent_date_overwrite_is_idempotent(table, dataset, expected):
    job = ResentDates(table, dataset("loaded_orders"))
    daily_totals = totals(
        run_batches_with_replay(job, dataset("resent_orders")),
        ["order_date", "resend_no"],
    )
    assert bag(daily_totals) == expected(streams.STREAM_PARTITION_OVERWRITE_SQL)


def test_live_revenue_is_idempotent(table, dataset, expected):
    stored = run_batches_with_replay(LiveRevenue(table), dataset("order_feed"))
    assert bag(stored) == expected(streams.STREAM_DAILY_REVENUE_SQL)


def test_feed_volume_is_idempotent(table, dataset, expected):
    stored = run_batches_with_replay(FeedVolume(table), dataset("order_feed"))
    assert bag(stored) == expected(streams.STREAM_FEED_VOLUME_SQL)


def test_export_is_emitted_exactly_once_when_complete(spark, table):
    def create_batch(lines, manifests):
        line_rows = [
            (export_id, number, JAN_15, None)
            for export_id, numbers in lines
            for number in numbers
        ]
        manifest_rows = [
            (export_id, 1, JAN_15, line_count, MAY_1)
            for export_id, line_count in manifests
        ]
        return union_lines_and_manifests(
            create_inline_df(spark, line_rows, STREAM_SCHEMAS["export_lines"]),
            create_inline_df(spark, manifest_rows, STREAM_SCHEMAS["export_manifests"]),
        )

    steps = [
        (
            create_batch(
                [(1, range(1, 65)), (2, range(2, 200))], [(2, 130), (3, 0), (4, -1)]
            ),
            [3],
        ),
        (create_batch([(2, [0, 2, -63])], [(1, 64), (5, None)]), [1, 3]),
        (create_batch([(1, [1]), (2, [1]), (3, [1])], []), [1, 2, 3]),
    ]
    job = ExportRelease(table)
    for batch_id, (batch, completed_ids) in enumerate(steps):
        for _ in range(2):
            job.apply(batch, batch_id)
        assert sorted(row.export_id for row in job.read().collect()) == completed_ids
        assert (
            job.incomplete.read()
            .where(F.col("export_id").isin(completed_ids))
            .isEmpty()
        )


def test_partition_is_overwritten_only_by_newer_resend(spark, table):
    def resend(batch_id, resend_no):
        job.apply(
            create_ledger_df(spark, ONE_DAY_ROWS).withColumn(
                "resend_no", F.lit(resend_no)
            ),
            batch_id,
        )
        return list_data_files(table, JAN_15)

    job = ResentDates(table, create_ledger_df(spark, THREE_DAY_ROWS))
    initial = resend(0, 2)
    after_stale = resend(1, 1)
    after_same = resend(2, 2)
    after_newer = resend(3, 3)
    assert initial == after_stale < after_same and not after_same & after_newer


def test_new_job_resumes_from_checkpoint(spark, table, odd_data, dataset):
    replay = Replay(spark, odd_data, "order_feed", deliveries=4)
    for deliveries, expected_batches in ((0, 0), (1, 1), (None, 4), (None, 4)):
        replay.release(deliveries)
        ExactlyOnceAppend(table, STREAM_SCHEMAS["order_feed"]).catch_up(replay.stream())
        assert table.read().select("batch_id").distinct().count() == expected_batches
    assert table.read().count() == dataset("order_feed").count()

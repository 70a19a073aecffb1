"""Dropping a table resets its job's progress, so a reload gives the same result as the first load."""

from __future__ import annotations

from functools import partial

import pytest

from reloadable.orders import LEDGER_SCHEMA
from reloadable.plans.incremental import load_arrivals
from reloadable.plans.resumable import ResumableReload
from reloadable.plans.status_history import StatusHistory
from reloadable.sources.datasets import STREAM_SCHEMAS, read_dataset
from reloadable.streaming.landing import DistinctChanges, ExactlyOnceAppend
from reloadable.streaming.mirrors import ChangeMirror, ResentDates, StatusUpsert
from reloadable.streaming.monitors import (
    ExportRelease,
    FeedVolume,
    LiveRevenue,
    union_lines_and_manifests,
)
from tests.support import JAN_14, JAN_16, MAY_1, bag


@pytest.fixture
def dataset(spark, odd_data):
    return partial(read_dataset, spark, odd_data)


def assert_reloads(table, load):
    load()
    initial_rows = bag(table.read())
    initial_generation = table.life
    table.drop()
    assert (
        table.spark.sql(f"SHOW TABLES IN {table.namespace}")
        .where("NOT isTemporary")
        .isEmpty()
    )
    load()
    assert (
        initial_rows
        and bag(table.read()) == initial_rows
        and table.life != initial_generation
    )


def test_incremental_load(table, dataset):
    assert_reloads(table, lambda: load_arrivals(table, dataset("order_feed"), MAY_1))


def test_resumable_reload(table, dataset):
    def load():
        table.ensure(LEDGER_SCHEMA, ["order_date"])
        ResumableReload(table, "same id").run(dataset("order_extract"), JAN_14, JAN_16)

    assert_reloads(table, load)


def test_status_history(table, dataset):
    assert_reloads(table, lambda: StatusHistory(table).load(dataset("order_feed")))


@pytest.mark.parametrize(
    ("job", "streamed", "start"),
    [
        (ExactlyOnceAppend, ["order_feed"], "schema"),
        (DistinctChanges, ["order_changes"], "schema"),
        (StatusUpsert, ["order_feed"], "order_book"),
        (ChangeMirror, ["order_changes"], "order_extract"),
        (ResentDates, ["resent_orders"], "loaded_orders"),
        (LiveRevenue, ["order_feed"], None),
        (FeedVolume, ["order_feed"], None),
        (ExportRelease, ["export_lines", "export_manifests"], None),
    ],
)
def test_streaming_job(spark, table, odd_data, dataset, job, streamed, start):
    streams = [
        spark.readStream.schema(STREAM_SCHEMAS[name]).parquet(f"{odd_data}/{name}.*")
        for name in streamed
    ]
    stream = union_lines_and_manifests(*streams) if job is ExportRelease else streams[0]
    if start is not None:
        schema_or_snapshot = (
            STREAM_SCHEMAS[streamed[0]] if start == "schema" else dataset(start)
        )
        assert_reloads(table, lambda: job(table, schema_or_snapshot).catch_up(stream))
    else:
        assert_reloads(table, lambda: job(table).catch_up(stream))

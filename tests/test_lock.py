from __future__ import annotations

import time
from functools import partial

import pytest
from py4j.protocol import Py4JError

from reloadable import (
    LockLostError,
    LockTimeoutError,
    MergeRule,
    append,
    create_if_absent,
    merge_into,
    overwrite_partitions,
    overwrite_table,
)
from reloadable.orders import LEDGER_SCHEMA
from reloadable.session import run_concurrently
from reloadable.storage import StoragePath
from reloadable.tables.lock import LockPolicy, StorageLock
from reloadable.tables.staging import StagedRewrite
from tests.support import (
    ONE_DAY_ROWS,
    THREE_DAY_ROWS,
    bag,
    create_ledger_df,
    read_ledger_rows,
)

SHORT_LEASE_POLICY = LockPolicy(lease_seconds=2, wait_seconds=4)


@pytest.fixture
def folder(spark, tmp_path):
    return StoragePath(spark, str(tmp_path / "lock"))


def test_lock_enforces_mutual_exclusion(spark, folder):
    events = []

    def acquire_and_release():
        for _ in range(3):
            with StorageLock(folder, LockPolicy()):
                events.append("in")
                time.sleep(0.02)
                events.append("out")

    run_concurrently(spark, [acquire_and_release] * 5)
    assert events == ["in", "out"] * 15
    assert folder.names() == []


def test_active_holder_renews_its_lease(folder):
    with StorageLock(folder, SHORT_LEASE_POLICY) as lock:
        contender_policy = LockPolicy(lease_seconds=0.01, wait_seconds=4)
        with pytest.raises(LockTimeoutError), StorageLock(folder, contender_policy):
            pass
        lock.confirm()


def test_acquire_waits_for_stale_lease_to_expire_without_deleting_its_file(folder):
    (folder / "lease_2_of_a_run_that_died").write_text("")
    start_time = time.monotonic()
    with StorageLock(folder, SHORT_LEASE_POLICY):
        assert time.monotonic() - start_time > SHORT_LEASE_POLICY.lease_seconds / 2
    assert folder.names() == ["lease_2_of_a_run_that_died"]


def test_lock_is_lost_when_lease_renewal_fails(folder, monkeypatch):
    def raise_storage_error(*_args):
        raise Py4JError("storage is unreachable")

    with StorageLock(folder, SHORT_LEASE_POLICY) as lock:
        monkeypatch.setattr(StoragePath, "write_text", raise_storage_error)
        time.sleep(SHORT_LEASE_POLICY.lease_seconds)
        monkeypatch.undo()
        time.sleep(SHORT_LEASE_POLICY.lease_seconds / 4)
        with pytest.raises(LockLostError):
            lock.confirm()


def test_failure_releases_the_lock(folder):
    with pytest.raises(RuntimeError), StorageLock(folder, SHORT_LEASE_POLICY):
        raise RuntimeError
    assert folder.names() == []


def test_concurrent_create_and_append_loses_no_rows(spark, namespace, table):
    def load():
        session_table = namespace.in_new_session().table(table.name)
        created = session_table.ensure(LEDGER_SCHEMA, ["order_date"])
        append(session_table, create_ledger_df(session_table.spark, ONE_DAY_ROWS))
        return created

    assert sorted(run_concurrently(spark, [load] * 4)) == [False, False, False, True]
    assert read_ledger_rows(table) == bag(ONE_DAY_ROWS * 4)


@pytest.mark.parametrize(
    "write",
    [
        append,
        overwrite_partitions,
        overwrite_table,
        partial(merge_into, rule=MergeRule(["amount"])),
    ],
)
def test_nothing_is_committed_if_lease_expires_mid_write(
    spark, table, monkeypatch, write
):
    def stage_and_expire_lease(rewrite, *args, **kwargs):
        original_stage(rewrite, *args, **kwargs)
        monkeypatch.setattr(StorageLock, "_lapsed", lambda _: True)

    create_if_absent(table, create_ledger_df(spark, THREE_DAY_ROWS), ["order_date"])
    original_stage = StagedRewrite.stage
    monkeypatch.setattr(StagedRewrite, "stage", stage_and_expire_lease)
    with pytest.raises(LockLostError):
        write(table, create_ledger_df(spark, ONE_DAY_ROWS))
    monkeypatch.undo()
    assert read_ledger_rows(table) == bag(THREE_DAY_ROWS)
    assert table.staging_folder.names() == []

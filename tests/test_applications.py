"""Tests for separate Spark applications sharing one table, each with its own JVM and catalog."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

import reloadable
from reloadable import Namespace
from reloadable.plans.daily_orders import BOOK_TABLE
from tests.support import JAN_14, JAN_15, JAN_16, bag, run_duckdb_query

CRASH_DURING_PUBLISH_SCRIPT = """
import os, signal, sys
from reloadable import MergeRule, Namespace, Table, create_if_absent, merge_into
from reloadable.session import submitted_session
from reloadable.tables.lock import LockPolicy

class DyingTable(Table):
    def move_in(self, staged, folders):
        super().move_in(staged, folders[:1])
        os.kill(os.getpid(), signal.SIGKILL)

spark = submitted_session()
namespace = Namespace(spark, "spark_catalog", "killed", sys.argv[1], LockPolicy(lease_seconds=8))
orders = spark.range(40).selectExpr("id", "'old' AS status", "id DIV 10 AS day")
create_if_absent(namespace.table("orders"), orders, ["day"])
source = spark.range(5, 45, 10).selectExpr("id", "'new' AS status", "0L AS day")
merge_into(DyingTable(namespace, "orders"), source, MergeRule(["id"], update=["status"]))
"""


def start_application(working_dir: Path, *arguments: str) -> subprocess.Popen:
    environment = {
        "PYTHONPATH": str(Path(reloadable.__file__).parents[1]),
        "PYSPARK_SUBMIT_ARGS": "--master local[2] --conf spark.ui.enabled=false pyspark-shell",
    }
    return subprocess.Popen(
        [sys.executable, *arguments], cwd=working_dir, env=os.environ | environment
    )


def test_overlapping_backfills_do_not_lose_or_duplicate_rows(
    spark, small_data, tmp_path
):
    backfill_args = [
        *("-m", "reloadable", "backfill", "--feed", f"{small_data}/order_feed.parquet"),
        *("--schema", "shared", "--location", f"{tmp_path}/shared"),
    ]
    processes = [
        start_application(
            tmp_path, *backfill_args, "--first-date", first, "--last-date", last
        )
        for first, last in [(JAN_14, JAN_15), (JAN_15, JAN_16)]
    ]
    assert [process.wait(timeout=600) for process in processes] == [0, 0]

    book_table = Namespace(
        spark, "spark_catalog", "shared", f"{tmp_path}/shared"
    ).table(BOOK_TABLE)
    expected_sql = f"""SELECT DISTINCT order_id FROM order_feed
                   WHERE order_id IS NOT NULL AND order_date IN {(JAN_14, JAN_15, JAN_16)}"""
    assert bag(book_table.read().select("order_id")) == bag(
        run_duckdb_query(small_data, expected_sql)
    )

    book_table.drop()
    assert book_table.ensure("order_id STRING") and book_table.read().isEmpty()


def test_next_application_completes_merge_after_crash(spark, tmp_path):
    location = f"{tmp_path}/killed"
    assert (
        start_application(tmp_path, "-c", CRASH_DURING_PUBLISH_SCRIPT, location).wait(
            600
        )
        == -9
    )
    orders = Namespace(spark, "spark_catalog", "killed", location).table("orders")
    expected = [(n, "new" if n % 10 == 5 else "old", n // 10) for n in range(40)]
    assert bag(orders.read()) == bag(expected)

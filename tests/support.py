"""Shared sample batches and helpers for inspecting test results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from reloadable import Table
from reloadable.orders import BOOK_SCHEMA, LEDGER_COLUMNS, LEDGER_SCHEMA
from reloadable.sources.inline import create_inline_df

JAN_14 = "2024-01-14"
JAN_15 = "2024-01-15"
JAN_16 = "2024-01-16"
MAY_1 = datetime(2024, 5, 1, tzinfo=timezone.utc)
MAY_2 = datetime(2024, 5, 2, tzinfo=timezone.utc)

# Sample batches: one day with a revenue of 450, and three days with 220, 380 and 320.
ONE_DAY_ROWS = [
    ("O001", "C1", 100.0, JAN_15),
    ("O002", "C2", 200.0, JAN_15),
    ("O003", "C3", 150.0, JAN_15),
]
THREE_DAY_ROWS = [
    ("O001", "C1", 100.0, JAN_14),
    ("O002", "C2", 200.0, JAN_15),
    ("O003", "C3", 150.0, JAN_16),
    ("O004", "C4", 120.0, JAN_14),
    ("O005", "C5", 180.0, JAN_15),
    ("O006", "C6", 170.0, JAN_16),
]


def create_ledger_df(spark, rows) -> DataFrame:
    return create_inline_df(spark, rows, LEDGER_SCHEMA)


def feed(spark, rows) -> DataFrame:
    """Create a feed DataFrame from rows of ``change_seq`` followed by the order book columns."""
    return create_inline_df(spark, rows, f"change_seq BIGINT, {BOOK_SCHEMA}")


def create_failing_ledger_df(ledger_df: DataFrame) -> DataFrame:
    """Return ``ledger_df`` with an extra row that raises an error when a task evaluates it."""
    failing_df = ledger_df.sparkSession.range(1).selectExpr(
        "string(raise_error('source lost'))", "NULL", "NULL", f"'{JAN_15}'"
    )
    return ledger_df.union(failing_df)


def bag(rows: DataFrame | pa.Table | list) -> Counter:
    """Return the rows as a multiset of plain tuples, with timestamps converted to UTC."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns), strict=True)
    return Counter(_normalize_value(row) for row in rows)


def read_ledger_rows(table: Table) -> Counter:
    return bag(table.read().select(*LEDGER_COLUMNS))


def list_data_files(table: Table, *dates: str) -> set[str]:
    """Return the table's data files, optionally limited to the given date partitions.

    A rewrite always changes the file names.
    """
    files = set(table.read().inputFiles())
    return {
        path
        for path in files
        if not dates or any(f"={date}/" in path for date in dates)
    }


def get_final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def measure_shuffle_bytes(spark, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of shuffle bytes it writes."""

    def get_total_shuffle_bytes() -> int:
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorList(True).head().totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    action()
    return get_total_shuffle_bytes() - bytes_before


def run_duckdb_query(data_dir: str, statement: str) -> pa.Table:
    """Run a statement in DuckDB, with a view for each Parquet dataset in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def _normalize_value(value):
    if isinstance(value, dict):
        return _normalize_value(list(value.values()))
    if isinstance(value, list | tuple):
        return tuple(_normalize_value(item) for item in value)
    if isinstance(value, datetime):
        return value.astimezone(timezone.utc)
    return value

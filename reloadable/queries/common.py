"""Date constants and table setup helpers shared by the queries."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reloadable.functions.dates import DateRange
from reloadable.functions.stamps import instant
from reloadable.operators.writes import create_if_absent
from reloadable.orders import DATE, LEDGER_COLUMNS, STAMPED_LEDGER_COLUMNS
from reloadable.plans.daily_orders import BOOK_TABLE
from reloadable.sources.datasets import read_dataset
from reloadable.tables import Table, scratch_namespace

LOAD_DATE = "2024-01-15"
BACKFILL_DATES = DateRange("2024-01-15", "2024-04-13")
ORDER_DATES = DateRange("2024-01-01", "2024-04-21")


def utc_midnight(date_str: str) -> datetime:
    """Return midnight UTC for a ``yyyy-MM-dd`` date."""
    return datetime.fromisoformat(date_str).replace(tzinfo=timezone.utc)


RUN_TIME = utc_midnight("2024-05-01")


def received_before_march() -> Column:
    """Return a predicate that splits the feed into two batches by arrival time."""
    return F.col("received_at") < instant(utc_midnight("2024-03-01"))


def create_scratch_table(
    df: DataFrame, partition_by: Sequence[str] = (), name: str = "orders"
) -> Table:
    """Create a table from ``df`` in a new scratch schema."""
    table = scratch_namespace(df.sparkSession).table(name)
    create_if_absent(table, df, partition_by)
    return table


def create_scratch_order_book(spark: SparkSession, data_dir: str) -> Table:
    """Create the daily load's target table from the order book in a new scratch schema."""
    return create_scratch_table(
        read_dataset(spark, data_dir, "order_book"), [DATE], BOOK_TABLE
    )


def read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the appended orders without their audit columns."""
    return read_dataset(spark, data_dir, "loaded_orders").selectExpr(*LEDGER_COLUMNS)


def read_ledger_with_load_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the appended orders with their load timestamp."""
    return read_dataset(spark, data_dir, "loaded_orders").selectExpr(
        *STAMPED_LEDGER_COLUMNS
    )


def read_extract_for_date(
    spark: SparkSession, data_dir: str, order_date: str
) -> DataFrame:
    """Read the source extract for one order date."""
    return read_dataset(spark, data_dir, "order_extract").where(
        F.col(DATE) == order_date
    )

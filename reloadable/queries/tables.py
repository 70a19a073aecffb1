"""Queries that create, drop, read and list tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reloadable.operators.ordered import with_global_row_number
from reloadable.operators.totals import compute_load_totals, totals
from reloadable.operators.writes import append, create_if_absent
from reloadable.orders import (
    DATE,
    KEY,
    LEDGER_COLUMNS,
    LEDGER_SCHEMA,
    LOADED_AT,
    STAMPED_LEDGER_COLUMNS,
)
from reloadable.queries.common import (
    LOAD_DATE,
    read_ledger,
    read_ledger_with_load_time,
    create_scratch_table,
)
from reloadable.queries.sql import LEDGER_COLUMNS_SQL, REVENUE
from reloadable.sources.datasets import read_dataset
from reloadable.sources.inline import create_inline_df
from reloadable.tables import scratch_namespace
from reloadable.tables.partitions import dates_to_partitions


def feed_as_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full feed to a table, including nested columns, and read it back unchanged."""
    return create_scratch_table(read_dataset(spark, data_dir, "order_feed")).read()


FEED_AS_STORED_SQL = "SELECT * FROM order_feed"


def redeclared_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ensure a table exists before each of two loads, as every job run does, preserving rows."""
    table = scratch_namespace(spark).table("orders")
    for name in ("order_extract", "resent_orders"):
        table.ensure(LEDGER_SCHEMA)
        append(table, read_dataset(spark, data_dir, name).select(*LEDGER_COLUMNS))
    return table.read()


REDECLARED_TABLE_SQL = f"""
    SELECT {LEDGER_COLUMNS_SQL} FROM order_extract UNION ALL SELECT {LEDGER_COLUMNS_SQL} FROM resent_orders"""


def listed_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and load a date-partitioned table, then list its partitions from the catalog."""
    table = scratch_namespace(spark).table("orders")
    table.ensure(LEDGER_SCHEMA, partition_by=[DATE])
    append(table, read_ledger(spark, data_dir))
    return create_inline_df(spark, table.partitions(), f"{DATE} STRING")


LISTED_PARTITIONS_SQL = "SELECT DISTINCT order_date FROM loaded_orders"


def rebuilt_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop a corrupted table twice to simulate a retry, then rebuild it with no stale rows."""
    table = create_scratch_table(read_ledger(spark, data_dir))
    for _ in range(2):
        table.drop()
    table.ensure(LEDGER_SCHEMA)
    append(table, read_dataset(spark, data_dir, "order_extract"))
    return table.read()


REBUILT_TABLE_SQL = f"SELECT {LEDGER_COLUMNS_SQL} FROM order_extract"


def first_batch_creates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try to create the same table from two batches; the second attempt is a no-op."""
    table = scratch_namespace(spark).table("orders")
    create_if_absent(table, read_ledger(spark, data_dir))
    create_if_absent(table, read_dataset(spark, data_dir, "order_extract"))
    return table.read()


FIRST_BATCH_CREATES_SQL = f"SELECT {LEDGER_COLUMNS_SQL} FROM loaded_orders"


def one_stored_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a single date partition without scanning files in other partitions."""
    table = create_scratch_table(read_ledger_with_load_time(spark, data_dir), [DATE])
    return table.read(dates_to_partitions([LOAD_DATE])).select(*STAMPED_LEDGER_COLUMNS)


ONE_STORED_DATE_SQL = f"""
    SELECT {LEDGER_COLUMNS_SQL}, _loaded_at FROM loaded_orders WHERE order_date = '{LOAD_DATE}'"""


def table_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total row count and revenue of the loaded table."""
    return totals(read_dataset(spark, data_dir, "loaded_orders"))


TABLE_TOTALS_SQL = f"SELECT count(*) AS n_rows, {REVENUE} AS revenue FROM loaded_orders"


def partition_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row count, revenue and load times per date and overall, for post-load validation."""
    return compute_load_totals(read_dataset(spark, data_dir, "loaded_orders"), by=DATE)


PARTITION_TOTALS_SQL = f"""
    SELECT grouping(order_date) = 1 AS is_total, order_date, count(*) AS n_rows,
           {REVENUE} AS revenue,
           min(_loaded_at) AS first_loaded_at, max(_loaded_at) AS last_loaded_at
    FROM loaded_orders GROUP BY ROLLUP (order_date)"""


def sorted_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the loaded rows by date, order ID and load time so that duplicates are adjacent."""
    sort_columns = [DATE, KEY, LOADED_AT, "customer_id", "amount"]
    return with_global_row_number(
        read_ledger_with_load_time(spark, data_dir), sort_columns
    )


SORTED_LISTING_SQL = f"""
    SELECT row_number() OVER (ORDER BY order_date NULLS FIRST, order_id NULLS FIRST, _loaded_at,
                                       customer_id NULLS FIRST, amount NULLS FIRST) AS row_no,
           {LEDGER_COLUMNS_SQL}, _loaded_at
    FROM loaded_orders"""


def union_all_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union three batches by position, keeping duplicates and tagging each row with its source."""

    def read_batch(name: str, condition: str = "true") -> DataFrame:
        df = read_dataset(spark, data_dir, name).where(condition)
        return df.selectExpr(*LEDGER_COLUMNS, f"'{name}' AS origin")

    return (
        read_batch("order_extract")
        .union(read_batch("resent_orders"))
        .union(read_batch("order_changes", "NOT is_deleted"))
    )


UNION_ALL_BATCHES_SQL = f"""
    SELECT {LEDGER_COLUMNS_SQL}, 'order_extract' AS origin FROM order_extract
    UNION ALL SELECT {LEDGER_COLUMNS_SQL}, 'resent_orders' FROM resent_orders
    UNION ALL SELECT {LEDGER_COLUMNS_SQL}, 'order_changes' FROM order_changes WHERE NOT is_deleted"""

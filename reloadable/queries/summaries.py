"""Tables derived from orders that stay consistent across corrections and replays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reloadable.orders import DATE
from reloadable.plans.status_history import StatusHistory
from reloadable.plans.summaries import CustomerTotals, DailyRevenue
from reloadable.queries.common import received_before_march, create_scratch_table
from reloadable.queries.sql import (
    LEDGER_COLUMNS_SQL,
    REVENUE,
    build_latest_per_order_sql,
)
from reloadable.sources.datasets import read_dataset
from reloadable.tables import scratch_namespace

_CHANGED_ORDERS = f"""(
    SELECT {LEDGER_COLUMNS_SQL} FROM order_extract ANTI JOIN order_changes USING (order_id)
    UNION ALL SELECT {LEDGER_COLUMNS_SQL} FROM {build_latest_per_order_sql("order_changes")} WHERE NOT is_deleted)"""


def daily_revenue_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh daily and running revenue idempotently, applying a week of changes twice."""
    orders = create_scratch_table(
        read_dataset(spark, data_dir, "order_extract"), [DATE]
    )
    revenue = DailyRevenue(orders, orders.namespace.table("daily_revenue"))
    changes_df = read_dataset(spark, data_dir, "order_changes")
    for _ in range(2):
        revenue.apply(changes_df)
    return revenue.read()


DAILY_REVENUE_REFRESH_SQL = f"""
    SELECT order_date, count(*) AS n_orders, {REVENUE} AS revenue,
           sum(sum(amount::DECIMAL(38, 2))) OVER (ORDER BY order_date)::DOUBLE AS running_revenue
    FROM {_CHANGED_ORDERS} WHERE order_date IS NOT NULL GROUP BY order_date"""


def customer_totals_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh per-customer totals idempotently, applying a week of changes twice."""
    orders = create_scratch_table(
        read_dataset(spark, data_dir, "order_extract"), [DATE]
    )
    totals = CustomerTotals(orders, orders.namespace.table("customer_totals"))
    changes_df = read_dataset(spark, data_dir, "order_changes")
    for _ in range(2):
        totals.apply(changes_df)
    return totals.read()


CUSTOMER_TOTALS_REFRESH_SQL = f"""
    SELECT customer_id, count(*) AS n_orders, {REVENUE} AS revenue,
           max(order_date) AS last_order_date
    FROM {_CHANGED_ORDERS} GROUP BY customer_id"""


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build order status history from two batches split by arrival time, replaying the second."""
    history = StatusHistory(scratch_namespace(spark).table("status_history"))
    feed_df = read_dataset(spark, data_dir, "order_feed")
    earlier_df = feed_df.where(received_before_march())
    later_df = feed_df.where(~received_before_march())
    for batch_df in (earlier_df, later_df, later_df):
        history.load(batch_df)
    return history.read()


ORDER_STATUS_HISTORY_SQL = """
    WITH changes AS (
        SELECT DISTINCT order_id, change_seq, status, changed_at FROM order_feed
        WHERE order_id IS NOT NULL),
    starts AS (
        SELECT * FROM changes WINDOW in_log AS (PARTITION BY order_id ORDER BY change_seq)
        QUALIFY row_number() OVER in_log = 1 OR status IS DISTINCT FROM lag(status) OVER in_log)
    SELECT order_id, row_number() OVER in_order AS period_no, status, changed_at AS valid_from,
           lead(changed_at) OVER in_order AS valid_to,
           lead(change_seq) OVER in_order IS NULL AS is_current
    FROM starts WINDOW in_order AS (PARTITION BY order_id ORDER BY change_seq)"""

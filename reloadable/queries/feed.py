"""Feed validation and detection of dates and orders that need reloading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reloadable.audits import feed
from reloadable.queries.common import ORDER_DATES
from reloadable.queries.sql import (
    HAS_VALID_DATE,
    LINE_AMOUNT,
    build_calendar_sql,
    build_latest_per_order_sql,
)
from reloadable.sources.datasets import read_dataset


def feed_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the feed's columns and check each expected date against a minimum of 500 changes."""
    changes = read_dataset(spark, data_dir, "order_feed")
    return feed.validate_feed(changes, ORDER_DATES, min_rows=500)


FEED_VALIDATION_SQL = f"""
    SELECT load_date, count(DISTINCT change_seq) AS n_rows,
           CASE WHEN n_rows = 0 THEN 'empty' WHEN n_rows < 500 THEN 'low' ELSE 'ok' END AS verdict
    FROM {build_calendar_sql(ORDER_DATES)} LEFT JOIN order_feed ON order_date = load_date
    GROUP BY load_date"""


def late_data_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each date as of its next-morning load with its state after late-arriving changes."""
    return feed.summarize_late_data_by_date(read_dataset(spark, data_dir, "order_feed"))


LATE_DATA_IMPACT_SQL = f"""
    WITH changes AS (
        SELECT *, {LINE_AMOUNT} AS amount,
               epoch_us(received_at)
                   < epoch_us(try_cast(order_date AS DATE) + INTERVAL 26 HOUR) AS in_time
        FROM order_feed WHERE order_id IS NOT NULL AND {HAS_VALID_DATE}),
    early AS (
        SELECT * FROM changes WHERE in_time
        QUALIFY row_number() OVER (PARTITION BY order_date, order_id ORDER BY change_seq DESC) = 1),
    final AS (
        SELECT *, max(received_at) OVER (PARTITION BY order_date) AS last_received_at FROM changes
        QUALIFY row_number() OVER (PARTITION BY order_date, order_id ORDER BY change_seq DESC) = 1)
    SELECT order_date, count(early.change_seq) AS early_orders, count(*) AS final_orders,
           count(early.change_seq) FILTER (early.status IS DISTINCT FROM final.status)
               AS status_changes,
           sum(early.amount)::DOUBLE AS early_revenue, sum(final.amount)::DOUBLE AS final_revenue,
           max(last_received_at) AS last_received_at
    FROM final LEFT JOIN early USING (order_date, order_id) GROUP BY order_date"""


_LOOKBACK_DAYS = [0, 1, 2, 3, 7, 14, 30, 90]


def lookback_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders a daily load would miss or leave stale for each lookback window."""
    return feed.compute_lookback_coverage(
        read_dataset(spark, data_dir, "order_feed"), _LOOKBACK_DAYS
    )


LOOKBACK_COVERAGE_SQL = f"""
    WITH changes AS (
        SELECT *, unnest({_LOOKBACK_DAYS}) AS lookback_days FROM order_feed
        WHERE order_id IS NOT NULL AND {HAS_VALID_DATE}),
    orders AS (
        SELECT lookback_days, max(change_seq) AS newest,
               max(change_seq) FILTER (epoch_us(received_at) < epoch_us(
                   try_cast(order_date AS DATE) + lookback_days + INTERVAL 26 HOUR)) AS loaded
        FROM changes GROUP BY lookback_days, order_date, order_id)
    SELECT lookback_days, count(*) AS n_orders, count(*) - count(loaded) AS missed_orders,
           count(*) FILTER (loaded < newest) AS stale_orders
    FROM orders GROUP BY lookback_days"""


def unapplied_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """List source corrections that the status-only merge did not apply to the order book."""
    order_book = read_dataset(spark, data_dir, "order_book")
    return feed.find_missed_corrections(
        order_book, read_dataset(spark, data_dir, "order_feed")
    )


UNAPPLIED_CORRECTIONS_SQL = f"""
    SELECT order_id,
           concat_ws(',', IF(t.customer_id IS DISTINCT FROM s.customer_id, 'customer_id', NULL),
                          IF(t.product IS DISTINCT FROM s.product, 'product', NULL),
                          IF(t.qty IS DISTINCT FROM s.qty, 'qty', NULL),
                          IF(t.unit_price IS DISTINCT FROM s.unit_price, 'unit_price', NULL),
                          IF(t.order_date IS DISTINCT FROM s.order_date, 'order_date', NULL))
               AS changed_columns,
           (t.qty * t.unit_price::DECIMAL(38, 2))::DOUBLE AS stored_amount,
           (s.qty * s.unit_price::DECIMAL(38, 2))::DOUBLE AS source_amount
    FROM order_book t JOIN {build_latest_per_order_sql("order_feed")} s USING (order_id)
    WHERE changed_columns != ''"""


def bad_price_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag dates with a high share of price outliers relative to each product's median price."""
    return feed.count_price_outliers_by_date(
        read_dataset(spark, data_dir, "order_book")
    )


BAD_PRICE_DATES_SQL = """
    WITH priced AS (
        SELECT order_date, product,
               IF(product IS NOT NULL AND unit_price > 0, unit_price::DECIMAL(38, 2), NULL) AS price
        FROM order_book),
    compared AS (
        SELECT *, quantile_disc(price, 0.5) OVER (PARTITION BY product) AS usual FROM priced)
    SELECT order_date, count(price) AS n_checked,
           count(*) FILTER (price > 10 * usual OR 10 * price < usual) AS n_odd,
           20 * n_odd > n_checked AS needs_reload
    FROM compared GROUP BY order_date"""

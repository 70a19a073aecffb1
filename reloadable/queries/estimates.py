"""Low-cost estimates from sketches and ML models, where exact results are unneeded or infeasible."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reloadable.audits.duplicates import screen_for_duplicates
from reloadable.audits.feed import compute_arrival_delays
from reloadable.functions.dates import DateRange
from reloadable.models.correction_risk import score_new_orders
from reloadable.models.failure_groups import failure_groups
from reloadable.models.order_volume import check_order_volume
from reloadable.operators.sketches import (
    find_frequent_values,
    build_bloom_filter,
    with_bloom_match,
)
from reloadable.orders import DATE, KEY
from reloadable.plans.customer_reach import (
    estimate_rolling_customers,
    write_daily_sketches,
)
from reloadable.queries.common import utc_midnight, create_scratch_table
from reloadable.sources.datasets import read_dataset
from reloadable.tables import scratch_namespace


def approx_duplicate_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen each loaded date for duplicates using an approximate distinct count of orders."""
    return screen_for_duplicates(read_dataset(spark, data_dir, "loaded_orders"))


def approx_rolling_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches twice, then estimate daily and rolling 90-day distinct customers."""
    sketch_table = scratch_namespace(spark).table("customer_sketches")
    orders = read_dataset(spark, data_dir, "loaded_orders")
    for _ in range(2):
        write_daily_sketches(sketch_table, orders)
    rolling_counts = estimate_rolling_customers(sketch_table.read(), days=90)
    return rolling_counts.withColumnRenamed("est_window", "est_90_days")


def approx_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the arrival delay of changes to help size each run's lookback window."""
    return compute_arrival_delays(read_dataset(spark, data_dir, "order_feed"))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values occurring in over 1% of feed rows for each candidate key or partition column."""
    feed = read_dataset(spark, data_dir, "order_feed")
    hot_keys = find_frequent_values(
        feed, [KEY, "customer_id", "product", DATE], min_share=0.01
    )
    return hot_keys.withColumnRenamed("n_rows", "est_rows")


def approx_new_key_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify feed orders as definitely new or possibly stored using a persisted Bloom filter."""
    order_book = read_dataset(spark, data_dir, "order_book")
    bloom_table = create_scratch_table(
        build_bloom_filter(order_book, [KEY]), name="order_book_key_filter"
    )
    feed_keys = (
        read_dataset(spark, data_dir, "order_feed")
        .select(KEY)
        .where(f"{KEY} IS NOT NULL")
    )
    return with_bloom_match(
        feed_keys.distinct(), bloom_table.read(), [KEY], "maybe_stored"
    )


def expected_orders_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 14 weeks of daily order counts and flag low-volume dates in the next two weeks."""
    return check_order_volume(
        read_dataset(spark, data_dir, "order_feed"),
        training=DateRange("2024-01-01", "2024-04-07"),
        checked=DateRange("2024-04-08", "2024-04-21"),
    )


def correction_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on earlier orders and score those since 2024-03-18 for quantity correction risk."""
    return score_new_orders(
        read_dataset(spark, data_dir, "order_feed"), utc_midnight("2024-03-18")
    )


def failure_message_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster failed runs' error messages by cause and identify which causes are retryable.

    The extractor's log is included because it hits many of the same errors far more often.
    """
    attempts = read_dataset(spark, data_dir, "extract_attempts")
    runs = read_dataset(spark, data_dir, "load_runs")
    return failure_groups(runs, attempts.withColumnRenamed("attempt_id", "run_id"))

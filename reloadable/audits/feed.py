"""Data quality checks for the order feed and the output of the daily load."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reloadable.errors import IncompleteFeedError
from reloadable.functions import money
from reloadable.functions.dates import (
    MICROS_PER_DAY,
    MICROS_PER_SECOND,
    DateRange,
    is_calendar_date,
    utc_midnight_plus_hours,
    utc_week,
)
from reloadable.operators.joins import lookup_join
from reloadable.operators.ordered import lower_median
from reloadable.operators.totals import count_per_date
from reloadable.orders import BOOK_COLUMNS, DATE, KEY, PLACED_COLUMNS
from reloadable.sources.changes import get_latest_changes, deduplicate_changes
from reloadable.storage import written
from reloadable.tables.layout import require_columns

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5_000


def validate_feed(
    feed: DataFrame,
    dates: DateRange,
    min_rows: int,
    required: Sequence[str] = BOOK_COLUMNS,
) -> DataFrame:
    """Label each expected date ``ok``, ``low`` or ``empty`` by its number of distinct changes.

    Raises an error listing all missing columns if the feed lacks any ``required`` column.
    """
    require_columns(feed, [*required, DATE, "change_seq"], "the feed is not valid")
    verdict = (
        F.when(F.col("n_rows") == 0, "empty")
        .when(F.col("n_rows") < min_rows, "low")
        .otherwise("ok")
    )
    counts = count_per_date(feed, DATE, dates, F.count_distinct("change_seq"))
    return counts.withColumn("verdict", verdict)


def require_complete_feed(
    feed: DataFrame, first_date: str, last_date: str, min_rows: int
) -> None:
    """Fail unless the feed has all its columns and enough changes on every date of the range."""
    dates = DateRange(first_date, last_date)
    incomplete_dates = validate_feed(feed, dates, min_rows).where("verdict != 'ok'")
    if failures := sorted(
        f"{row.load_date} has {row.n_rows}" for row in incomplete_dates.collect()
    ):
        raise IncompleteFeedError(
            f"each date needs {min_rows} changes, but {', '.join(failures)}"
        )


def compute_arrival_delays(feed: DataFrame) -> DataFrame:
    """Compute the approximate p50, p95 and p99 change-to-arrival delay in seconds, per week."""
    changes = feed.where("changed_at IS NOT NULL").select(
        "change_seq", "changed_at", "received_at"
    )
    delay = (
        f"(unix_micros(received_at) - unix_micros(changed_at)) / {MICROS_PER_SECOND}"
    )
    quantiles = (
        f"percentile_approx({delay}, array(0.5, 0.95, 0.99), {_QUANTILE_ACCURACY}) AS q"
    )
    return (
        deduplicate_changes(changes)
        .groupBy(utc_week("changed_at").alias("week_start"))
        .agg(F.count("*").alias("n_changes"), F.expr(quantiles))
        .selectExpr(
            "week_start", "n_changes", "q[0] AS p50", "q[1] AS p95", "q[2] AS p99"
        )
    )


def summarize_late_data_by_date(feed: DataFrame, load_hour: int = 2) -> DataFrame:
    """Compare each date's orders as of ``load_hour`` UTC the next day with their latest state."""
    is_on_time = F.col("received_at") < utc_midnight_plus_hours(
        DATE, hours=24 + load_hour
    )
    state = F.struct("status", "qty", "unit_price")
    orders = (
        feed.where(F.col(KEY).isNotNull() & is_calendar_date(DATE))
        .groupBy(DATE, KEY)
        .agg(
            F.max_by(state, F.when(is_on_time, F.col("change_seq"))).alias("early"),
            F.max_by(state, "change_seq").alias("final"),
            F.max("received_at").alias("received_at"),
        )
    )
    return orders.groupBy(DATE).agg(
        F.expr("count(early) AS early_orders"),
        F.expr("count(*) AS final_orders"),
        F.expr(
            "count_if(early IS NOT NULL AND NOT early.status <=> final.status) status_changes"
        ),
        F.sum(money.line_amount("early")).cast("double").alias("early_revenue"),
        F.sum(money.line_amount("final")).cast("double").alias("final_revenue"),
        F.expr("max(received_at) AS last_received_at"),
    )


def compute_lookback_coverage(
    feed: DataFrame, lookback_days: Sequence[int], load_hour: int = 2
) -> DataFrame:
    """Count the orders a daily load would miss or leave stale for each lookback window.

    With a lookback of 0 days, a date is loaded once, at ``load_hour`` UTC the next day.
    ``n_orders`` counts each order once per feed date. Of those, ``missed_orders`` first arrived
    after the date's last load, and ``stale_orders`` were loaded before their latest change arrived.
    """
    lateness_micros = F.unix_micros("received_at") - F.unix_micros(
        utc_midnight_plus_hours(DATE, hours=24 + load_hour)
    )
    min_lookback = F.floor(lateness_micros / MICROS_PER_DAY) + 1
    orders = (
        feed.where(F.col(KEY).isNotNull() & is_calendar_date(DATE))
        .groupBy(DATE, KEY)
        .agg(
            F.min(min_lookback).alias("to_see"),
            F.max_by(min_lookback, "change_seq").alias("to_settle"),
        )
    )
    return (
        orders.groupBy("to_see", "to_settle")
        .agg(F.count("*").alias("n"))
        .withColumn("lookback_days", F.explode(F.lit(list(lookback_days))))
        .groupBy("lookback_days")
        .agg(
            F.expr("sum(n) AS n_orders"),
            F.expr("sum(IF(lookback_days < to_see, n, 0)) AS missed_orders"),
            F.expr(
                "sum(IF(lookback_days BETWEEN to_see AND to_settle - 1, n, 0)) AS stale_orders"
            ),
        )
    )


def find_missed_corrections(book: DataFrame, feed: DataFrame) -> DataFrame:
    """Find orders whose latest change differs from the order book in an insert-only column."""
    latest_changes = get_latest_changes(feed, [KEY, *PLACED_COLUMNS])
    diff_exprs = [
        f"IF(stored.{name} <=> source.{name}, NULL, '{name}')"
        for name in PLACED_COLUMNS
    ]
    return (
        book.alias("stored")
        .join(latest_changes.alias("source"), KEY)
        .select(
            KEY,
            F.expr(f"concat_ws(',', {', '.join(diff_exprs)}) AS changed_columns"),
            money.line_amount("stored").cast("double").alias("stored_amount"),
            money.line_amount("source").cast("double").alias("source_amount"),
        )
        .where("changed_columns != ''")
    )


def count_price_outliers_by_date(
    book: DataFrame, factor: int = 10, max_outlier_percent: int = 5
) -> DataFrame:
    """Count, per date, prices more than ``factor`` times above or below their product's median.

    A date is flagged as ``needs_reload`` when outliers exceed ``max_outlier_percent`` of its
    checked prices. Only rows with a positive price and a non-null product are checked.
    """
    is_eligible = F.expr("product IS NOT NULL AND unit_price > 0")
    product_medians = lower_median(
        book.where(is_eligible), ["product"], "unit_price", "usual_price"
    )
    price = money.to_money("unit_price")
    median_price = money.to_money("usual_price")
    is_outlier = is_eligible & (
        (price > median_price * factor) | (price * factor < median_price)
    )
    return (
        lookup_join(book, written(product_medians), ["product"])
        .groupBy(DATE)
        .agg(
            F.count_if(is_eligible).alias("n_checked"),
            F.count_if(is_outlier).alias("n_odd"),
        )
        .withColumn(
            "needs_reload",
            F.col("n_odd") * 100 > F.col("n_checked") * max_outlier_percent,
        )
    )

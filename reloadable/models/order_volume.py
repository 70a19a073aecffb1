"""Forecast daily order volume to detect an incomplete feed without a fixed threshold.

The forecast for a date is the median of the same weekday in recent weeks, adjusted for long-term
growth. Medians are used throughout, so the model is robust to sales peaks and outages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reloadable.errors import InvalidDateError
from reloadable.functions.dates import DateRange
from reloadable.operators.totals import count_per_date
from reloadable.orders import DATE, KEY
from reloadable.storage import checkpoint_df


def check_order_volume(
    feed: DataFrame,
    training: DateRange,
    checked: DateRange,
    recent_weeks: int = 6,
    min_volume_ratio: float = 0.5,
) -> DataFrame:
    """Return actual and expected order counts per checked date, fitted on training dates only.

    ``is_anomaly`` flags dates with less than ``min_volume_ratio`` of the expected orders.
    """
    if len(training) < 14 or training.last >= checked.first:
        raise InvalidDateError(
            "training needs two weeks or more, all before the checked dates"
        )
    full_range = DateRange(training.first, checked.last)
    counts = count_per_date(feed, DATE, full_range, F.count_distinct(KEY))
    day_offset = f"datediff(load_date, '{training.last}')"
    daily_counts = checkpoint_df(
        counts.selectExpr(
            "*", f"{day_offset} AS day", f"pmod({day_offset}, 7) AS weekday"
        )
    )

    history = daily_counts.where("day <= 0")
    growth = _estimate_daily_growth(history, lag_days=len(training) // 14 * 7)
    trend = F.exp(F.col("day") * growth)
    weekday_levels = (
        history.where(F.col("day") > -7 * recent_weeks)
        .groupBy("weekday")
        .agg(F.median(F.col("n_rows") / trend).alias("level"))
    )
    expected = F.col("level") * trend
    return (
        daily_counts.where(checked.contains("load_date"))
        .join(weekday_levels, "weekday")
        .select(
            "load_date",
            F.col("n_rows").alias("actual_orders"),
            expected.alias("expected_orders"),
            (F.col("n_rows") < expected * min_volume_ratio).alias("is_anomaly"),
        )
    )


def _estimate_daily_growth(history: DataFrame, lag_days: int) -> float:
    """Return the median daily log growth between dates with orders that are whole weeks apart."""
    active_days = history.where("n_rows > 0")
    lagged = active_days.selectExpr(
        f"day + {lag_days} AS day", "n_rows AS earlier_rows"
    )
    pairs = active_days.join(lagged, "day")
    ((growth,),) = pairs.selectExpr("median(ln(n_rows / earlier_rows))").collect()
    return (growth or 0.0) / lag_days

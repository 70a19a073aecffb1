"""Audit columns."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def instant(timestamp: datetime) -> Column:
    """Convert a datetime to a timestamp literal. Naive datetimes are treated as UTC."""
    if timestamp.tzinfo is None:
        timestamp = timestamp.replace(tzinfo=timezone.utc)
    return F.lit(timestamp)


def stamp(df: DataFrame, column: str, run_time: datetime | None = None) -> DataFrame:
    """Add a constant audit timestamp column set to ``run_time``, defaulting to the current time.

    Uses a literal because ``current_timestamp()`` is re-evaluated on every action, and a load
    may read its batch more than once.
    """
    return df.withColumn(column, instant(run_time or datetime.now(timezone.utc)))

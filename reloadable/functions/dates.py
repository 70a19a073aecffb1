"""Load dates and calendar expressions.

Dates are ``yyyy-MM-dd`` strings throughout. Timestamp expressions use UTC regardless of the
session time zone, so a rerun on another cluster assigns each row to the same date.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reloadable.errors import InvalidDateError
from reloadable.functions.sql import quote

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

DATE_SHAPE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def parse_load_date(date_str: str) -> date:
    """Parse a ``yyyy-MM-dd`` calendar date, raising ``InvalidDateError`` for any other input."""
    if not isinstance(date_str, str) or not re.fullmatch(DATE_SHAPE, date_str):
        raise InvalidDateError(
            f"a load date must be written as yyyy-MM-dd, got {date_str!r}"
        )
    try:
        return date.fromisoformat(date_str)
    except ValueError as error:
        raise InvalidDateError(f"{date_str!r} is not a calendar date") from error


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range from ``first`` to ``last``, validated on construction."""

    first: str
    last: str

    def __post_init__(self) -> None:
        if parse_load_date(self.first) > parse_load_date(self.last):
            raise InvalidDateError(
                f"the range {self.first} to {self.last} runs backwards"
            )

    def __len__(self) -> int:
        return (parse_load_date(self.last) - parse_load_date(self.first)).days + 1

    def dates(self) -> list[str]:
        start = parse_load_date(self.first)
        return [(start + timedelta(days)).isoformat() for days in range(len(self))]

    def contains(self, column: str) -> Column:
        """Match valid date strings in this range. The bounds are pushed down to the file scan."""
        if self.first == self.last:
            return F.expr(f"{quote(column)} = '{self.first}'")
        in_range = F.expr(
            f"{quote(column)} >= '{self.first}' AND {quote(column)} <= '{self.last}'"
        )
        return in_range & is_calendar_date(column)

    def as_array(self) -> Column:
        """Return the dates as an array of strings."""
        day_offsets = f"sequence(0, {len(self) - 1})"
        return F.expr(
            f"transform({day_offsets}, day -> string(date_add(DATE '{self.first}', day)))"
        )

    def calendar(self, spark: SparkSession, column: str) -> DataFrame:
        """Build a date spine with one row per date, so reports can include dates with no data."""
        date_expr = f"string(date_add(DATE '{self.first}', int(id))) AS {quote(column)}"
        return spark.range(len(self), numPartitions=1).selectExpr(date_expr)


def is_calendar_date(column: str) -> Column:
    """Return true for a valid date in strict ``yyyy-MM-dd`` format; false if invalid or null."""
    quoted_col = quote(column)
    return F.expr(
        f"coalesce(length({quoted_col}) = 10 AND {quoted_col} RLIKE '{DATE_SHAPE}'"
        f" AND try_cast({quoted_col} AS DATE) IS NOT NULL, false)"
    )


def epoch_period_index(column: str, period_micros: int) -> Column:
    """Return a timestamp's bucket index since the epoch, for buckets of ``period_micros``."""
    epoch_micros = f"unix_micros({quote(column)})"
    return F.expr(
        f"({epoch_micros} - pmod({epoch_micros}, {period_micros})) DIV {period_micros}"
    )


def utc_date(column: str) -> Column:
    """Return the UTC date of a timestamp as a string."""
    return _utc_day(column).cast("string")


def utc_week(column: str) -> Column:
    """Return the Monday of a timestamp's UTC week as a string."""
    return week_start(_utc_day(column)).cast("string")


def utc_hour(column: str) -> Column:
    """Truncate a timestamp to the hour in UTC."""
    return F.timestamp_micros(
        epoch_period_index(column, MICROS_PER_HOUR) * MICROS_PER_HOUR
    )


def utc_midnight_plus_hours(column: str, hours: int) -> Column:
    """Convert a date string to the timestamp ``hours`` after 00:00 UTC on that date."""
    midnight_micros = f"unix_date(try_cast({quote(column)} AS DATE)) * {MICROS_PER_DAY}"
    return F.expr(f"timestamp_micros({midnight_micros} + {hours * MICROS_PER_HOUR})")


def week_start(date_col: Column) -> Column:
    return F.date_sub(date_col, F.weekday(date_col))


def _utc_day(column: str) -> Column:
    return F.date_from_unix_date(epoch_period_index(column, MICROS_PER_DAY).cast("int"))

"""Split the raw feed into accepted and quarantined rows, and replay quarantined rows after a fix."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reloadable.functions.dates import is_calendar_date, utc_week
from reloadable.operators.deletes import delete_matching
from reloadable.operators.joins import anti_join
from reloadable.operators.keys import BatchKeys
from reloadable.operators.writes import append_new
from reloadable.orders import DATE, KEY
from reloadable.sources.changes import enforce_feed_schema
from reloadable.storage import pinned
from reloadable.tables import Table

log = logging.getLogger(__name__)

ARRIVAL_WEEK = "arrival_week"

_CHANGE_KEY = [ARRIVAL_WEEK, "change_seq"]


def get_failed_checks() -> Column:
    """Return the comma-separated names of a row's failed checks, or an empty string if it is valid."""
    checks = {
        "no_key": F.col(KEY).isNull(),
        "bad_date": ~is_calendar_date(DATE),
        "no_qty": F.col("qty").isNull(),
        "no_price": F.col("unit_price").isNull(),
    }
    return F.concat_ws(
        ",", *(F.when(is_invalid, name) for name, is_invalid in checks.items())
    )


def split_feed(feed: DataFrame, accepted: Table, quarantine: Table) -> None:
    """Append each new change to the accepted or quarantine table; invalid rows include ``reasons``.

    Rows are not repaired, so the quarantine preserves the source data. A redelivery keeps its
    original arrival time, so deduplication only scans the arrival weeks present in the feed.
    """
    checked_df = enforce_feed_schema(feed, ["received_at"]).withColumns(
        {"reasons": get_failed_checks(), ARRIVAL_WEEK: utc_week("received_at")}
    )
    valid_df = _select_accepted_rows(checked_df, released=False)
    invalid_df = checked_df.where("reasons != ''")
    accepted.ensure(valid_df.schema, partition_by=[ARRIVAL_WEEK])
    append_new(accepted, valid_df, _CHANGE_KEY)
    with pinned(
        invalid_df, quarantine.spark
    ) as rejected_df, quarantine.exclusive(), accepted.exclusive():
        quarantine.ensure(rejected_df.schema, partition_by=[ARRIVAL_WEEK])
        unreleased_df = anti_join(
            rejected_df,
            _released(rejected_df, accepted),
            _CHANGE_KEY,
            nulls_equal=False,
        )
        append_new(quarantine, unreleased_df, _CHANGE_KEY)


def replay_quarantine(
    accepted: Table, quarantine: Table, fix: Callable[[DataFrame], DataFrame]
) -> int:
    """Move quarantined rows that are valid after ``fix`` to the accepted table; return their count.

    Moved rows are stored with the fix applied and marked ``released``; all others are unchanged.
    A row is deleted from quarantine only once it is in the accepted table. A failure between the
    two writes therefore loses no data, and a retry completes the move without creating duplicates.
    """
    with quarantine.exclusive(), accepted.exclusive():
        rechecked_df = fix(quarantine.read()).withColumn("reasons", get_failed_checks())
        with pinned(_select_accepted_rows(rechecked_df, released=True)) as valid_df:
            append_new(accepted, valid_df, _CHANGE_KEY)
        released_count = delete_matching(
            quarantine, _released(quarantine.read(), accepted), _CHANGE_KEY
        )
    log.info("released %d rows from %s into %s", released_count, quarantine, accepted)
    return released_count


def fix_date_spelling(rows: DataFrame) -> DataFrame:
    """Trim spaces from order dates and convert dd/MM/yyyy to yyyy-MM-dd."""
    day_first_pattern = r"\A([0-9]{2})/([0-9]{2})/([0-9]{4})\z"
    return rows.withColumn(
        DATE, F.regexp_replace(F.trim(DATE), day_first_pattern, "$3-$2-$1")
    )


def _select_accepted_rows(checked_df: DataFrame, released: bool) -> DataFrame:
    return (
        checked_df.where("reasons = ''")
        .drop("reasons")
        .withColumn("released", F.lit(released))
    )


def _released(rejected_df: DataFrame, accepted: Table) -> DataFrame:
    """Return accepted rows that were released by a replay and match a change in ``rejected_df``."""
    change_keys = BatchKeys(rejected_df, _CHANGE_KEY, [ARRIVAL_WEEK])
    return change_keys.matches(accepted.read(change_keys.partitions).where("released"))

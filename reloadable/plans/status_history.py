"""Preserve the order statuses that the daily merge overwrites as validity periods (SCD Type 2)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reloadable.functions.keys import ID_WEEK, id_week
from reloadable.operators.joins import lookup_join
from reloadable.operators.ordered import MAX_GROUP_ROWS, OrderedGroups
from reloadable.operators.writes import append, find_new_rows
from reloadable.orders import KEY
from reloadable.storage import pinned, removing_copies
from reloadable.tables import Partition, Table
from reloadable.tables.partitions import collect_partitions
from reloadable.tables.staging import rewrite_partitions

CHANGES_SCHEMA = f"order_id STRING, change_seq BIGINT, status STRING, changed_at TIMESTAMP, {ID_WEEK} STRING"
PERIODS_SCHEMA = (
    "order_id STRING, period_no BIGINT, status STRING, valid_from TIMESTAMP, valid_to TIMESTAMP,"
    f" is_current BOOLEAN, {ID_WEEK} STRING"
)


def build_status_periods(
    changes: DataFrame, max_group_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Return one row per run of consecutive identical statuses in an order's deduplicated changes."""
    order_groups = OrderedGroups([KEY], ["change_seq"], max_group_rows)

    def find_period_starts(df: DataFrame) -> DataFrame:
        lagged_df = order_groups.with_previous(df, "status", "before")
        starts_df = lagged_df.where("before IS NULL OR NOT (before.status <=> status)")
        numbered_df = order_groups.with_running_sum(starts_df, F.lit(1), "period_no")
        return order_groups.with_next(numbered_df, "changed_at", "after")

    return order_groups.transform(changes, find_period_starts).selectExpr(
        KEY,
        "period_no",
        "status",
        "changed_at AS valid_from",
        "after.changed_at AS valid_to",
        "after IS NULL AS is_current",
    )


class StatusHistory:
    """A table of status periods that handles late, duplicate and out-of-order changes.

    A late change can split a period, and the split point cannot be derived from the periods alone.
    Changes are therefore kept in a second table, and each new one triggers a rebuild of its order's
    periods.
    """

    def __init__(self, periods_table: Table):
        self._periods = periods_table
        periods_table.ensure(PERIODS_SCHEMA, partition_by=[ID_WEEK])
        self._changes = periods_table.companion("changes")
        self._changes.ensure(CHANGES_SCHEMA, partition_by=[ID_WEEK])

    def load(self, feed: DataFrame) -> None:
        """Add feed rows with a non-null order id to the history.

        New changes are written after their periods, so a retry after a failure reprocesses them.
        """
        keyed_df = feed.where(f"{KEY} IS NOT NULL").select(
            KEY, "change_seq", "status", "changed_at"
        )
        batch_df = keyed_df.withColumn(ID_WEEK, id_week())
        with (
            self._changes.exclusive(),
            self._periods.exclusive(),
            pinned(
                find_new_rows(self._changes, batch_df, [ID_WEEK, "change_seq"])
            ) as new_changes_df,
        ):
            if weeks := collect_partitions(new_changes_df, [ID_WEEK]):
                self._derive_periods(new_changes_df, weeks)
                append(self._changes, new_changes_df)

    def read(self) -> DataFrame:
        return self._periods.read().drop(ID_WEEK)

    def _derive_periods(self, new_changes_df: DataFrame, weeks: set[Partition]) -> None:
        with (
            pinned(new_changes_df.select(KEY).distinct()) as affected_keys_df,
            removing_copies(),
        ):
            existing_changes_df = lookup_join(
                self._changes.read(weeks), affected_keys_df, [KEY], "left_semi"
            )
            rebuilt_df = build_status_periods(
                new_changes_df.unionByName(existing_changes_df).drop(ID_WEEK)
            )
            unaffected_df = lookup_join(
                self._periods.read(weeks), affected_keys_df, [KEY], "left_anti"
            )
            periods_df = unaffected_df.unionByName(
                rebuilt_df.withColumn(ID_WEEK, id_week())
            )
            rewrite_partitions(self._periods, periods_df, weeks)

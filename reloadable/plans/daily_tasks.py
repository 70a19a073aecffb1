"""The daily load, split into five tasks that pass data through tables.

A scheduler that retries a failed job also re-runs its completed tasks. This is safe because every
task is idempotent: it overwrites its date partition or merges, and never appends.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reloadable.functions.dates import DateRange
from reloadable.functions.stamps import stamp
from reloadable.orders import DATE, KEY
from reloadable.plans.daily_orders import (
    BOOK_TABLE,
    extract_dates,
    merge_dates,
    overwrite_dates,
)
from reloadable.tables import Namespace

log = logging.getLogger(__name__)

# Output table for each task.
OUTPUT_TABLES = {
    "staged": "order_feed_staged",
    "rejected": "order_feed_rejected",
    "merged": BOOK_TABLE,
    "totals": "order_status_totals",
    "completed": "completed_loads",
}


class DailyTasks:
    """Tasks for one load date. Call :meth:`run`, or schedule each task as a separate step."""

    def __init__(
        self, namespace: Namespace, load_date: str, run_time: datetime | None = None
    ):
        self._day = DateRange(load_date, load_date)
        self._run_time = run_time
        self._spark = namespace.spark
        self.outputs = {
            output: namespace.table(name) for output, name in OUTPUT_TABLES.items()
        }

    def run(self, feed: DataFrame) -> None:
        """Run all five tasks in order, stopping at the first failure."""
        self.stage(feed)
        self.reject()
        self.merge()
        self.count_statuses()
        self.complete()
        log.info("all tasks for %s are done", self._day.first)

    def stage(self, feed: DataFrame) -> None:
        """Stage the load date's feed rows so that downstream tasks read the same snapshot."""
        self._store("staged", extract_dates(feed, self._day))

    def reject(self) -> None:
        """Write staged rows with a null order id to the rejected table."""
        self._store("rejected", self._read("staged").where(f"{KEY} IS NULL"))

    def merge(self) -> None:
        """Merge the staged orders into the order book."""
        merge_dates(
            self.outputs["merged"], self._read("staged"), self._day, self._run_time
        )

    def count_statuses(self) -> None:
        """Write the order book's counts by status for the load date."""
        with self.outputs["merged"].exclusive():
            by_status = self._read("merged").groupBy(DATE, "status")
            self._store("totals", by_status.agg(F.count("*").alias("n_orders")))

    def complete(self) -> None:
        """Mark the date as loaded."""
        marker_df = self._day.calendar(self._spark, DATE)
        self._store("completed", stamp(marker_df, "completed_at", self._run_time))

    def _read(self, output: str) -> DataFrame:
        return self.outputs[output].read().where(self._day.contains(DATE))

    def _store(self, output: str, df: DataFrame) -> None:
        overwrite_dates(self.outputs[output], df, self._day)


def run_daily_tasks(
    namespace: Namespace,
    feed: DataFrame,
    load_date: str,
    run_time: datetime | None = None,
) -> None:
    """Stage, validate, merge and aggregate one date of the feed, then mark it complete."""
    DailyTasks(namespace, load_date, run_time).run(feed)

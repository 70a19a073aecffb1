"""A long-running reload that resumes from the progress recorded by earlier attempts."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reloadable.functions.dates import DateRange
from reloadable.operators.writes import append, replace_partitions
from reloadable.orders import DATE
from reloadable.sources.inline import create_inline_df
from reloadable.tables import Table
from reloadable.tables.partitions import dates_to_partitions

log = logging.getLogger(__name__)

PROGRESS_SCHEMA = "reload_id STRING, load_date STRING, attempt INT"


class ResumableReload:
    """Overwrites a range of date partitions from the source, in batches of ``dates_per_step``.

    Progress is recorded only after a date is written. A failure in between makes the next attempt
    overwrite that date again, which is idempotent. Attempts with the same ``reload_id`` share
    progress. Using a new id or dropping the table triggers a full reload.
    """

    def __init__(self, table: Table, reload_id: str, dates_per_step: int = 30):
        if dates_per_step < 1:
            raise ValueError("a step needs at least one date")
        self._table = table
        self._reload_id = reload_id
        self._dates_per_step = dates_per_step

    def run(self, source_df: DataFrame, first_date: str, last_date: str) -> list[str]:
        """Reload the dates in the range that are not yet marked complete, and return them."""
        dates = DateRange(first_date, last_date).dates()
        with self._progress.exclusive():
            self._progress.ensure(PROGRESS_SCHEMA)
            attempt_by_date = dict(self.finished().collect())
            attempt = 1 + max(attempt_by_date.values(), default=0)
            pending_dates = [date for date in dates if date not in attempt_by_date]
            for start in range(0, len(pending_dates), self._dates_per_step):
                batch_dates = pending_dates[start : start + self._dates_per_step]
                self.reload(source_df, batch_dates)
                self._record(batch_dates, attempt)
        return pending_dates

    def finished(self) -> DataFrame:
        """Return each completed ``load_date`` and the ``attempt`` that completed it."""
        progress_df = self._progress.read().where(F.col("reload_id") == self._reload_id)
        return progress_df.select("load_date", "attempt")

    def reload(self, source_df: DataFrame, dates: Sequence[str]) -> None:
        """Overwrite the partitions for ``dates`` from the source, without recording progress."""
        batch_df = source_df.where(F.col(DATE).isin(*dates))
        replace_partitions(self._table, batch_df, dates_to_partitions(dates))

    @property
    def _progress(self) -> Table:
        return self._table.companion("reload_progress")

    def _record(self, dates: Sequence[str], attempt: int) -> None:
        records = [(self._reload_id, date, attempt) for date in dates]
        append(
            self._progress,
            create_inline_df(self._table.spark, records, PROGRESS_SCHEMA).coalesce(1),
        )
        log.info("attempt %d reloaded %s up to %s", attempt, self._table, dates[-1])

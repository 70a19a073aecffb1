"""Upsert rows of any schema into an unpartitioned table and report the write cost."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from reloadable.operators.merge import MergeCounts, MergeRule, merge_into
from reloadable.storage import pinned
from reloadable.tables import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class UpsertReport:
    """The result of an upsert. ``rows_written`` counts the rows in the files added to the table."""

    counts: MergeCounts
    rows_written: int


def upsert_rows(table: Table, batch: DataFrame, keys: Sequence[str]) -> UpsertReport:
    """Upsert a batch on the given key columns, rewriting only the files that contain changed rows.

    No audit timestamp is stored, so re-running the same batch writes nothing.
    """
    with pinned(batch, table.spark) as source_df, table.exclusive():
        table.ensure(source_df.schema)
        table.require_partitioning(())
        existing_files = set(table.files().get((), ()))
        counts = merge_into(table, source_df, MergeRule(keys))
        new_files = set(table.files().get((), ())) - existing_files
        report = UpsertReport(
            counts, table.spark.read.parquet(*new_files).count() if new_files else 0
        )
    log.info("upserted into %s: %s", table, report)
    return report

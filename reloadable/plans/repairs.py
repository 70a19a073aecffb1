"""Repair a ledger corrupted by non-idempotent appends. Unaffected partitions are not rewritten."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reloadable.audits.runs import FAILED_OUTCOMES
from reloadable.operators.compare import compare_groups
from reloadable.operators.deletes import delete_matching, delete_older_duplicates
from reloadable.operators.writes import replace_partitions
from reloadable.orders import DATE, KEY, LOADED_AT
from reloadable.storage import checkpoint_df
from reloadable.tables import Table
from reloadable.tables.partitions import build_partition_filter, collect_partitions


def roll_back_failed_runs(table: Table, runs: DataFrame) -> int:
    """Delete rows written by failed or evicted runs, and return the number of rows deleted."""
    return delete_matching(
        table, runs.where(F.col("outcome").isin(*FAILED_OUTCOMES)), ["run_id"]
    )


def drop_older_copies(table: Table) -> int:
    """Deduplicate orders, keeping the most recently loaded row; return the number of rows deleted.

    The remaining columns break ties, so the result is deterministic.
    """
    return delete_older_duplicates(
        table, [KEY], [LOADED_AT, "amount", DATE, "customer_id"]
    )


def reload_mismatched_dates(table: Table, source_df: DataFrame) -> DataFrame:
    """Overwrite each date partition that differs from the source with the source's rows.

    Partitions are compared by fingerprint, ignoring ``_loaded_at``, so only mismatched data is
    moved. Returns the comparison from before the repair.
    """
    compare_columns = [
        name for name in source_df.columns if name not in (DATE, LOADED_AT)
    ]
    with table.exclusive():
        comparison_df = checkpoint_df(
            compare_groups(table.read(), source_df, [DATE], compare_columns)
        )
        mismatched = collect_partitions(
            comparison_df.where("verdict != 'equal'"), [DATE]
        )
        replace_partitions(
            table,
            source_df.where(build_partition_filter([DATE], mismatched)),
            mismatched,
        )
    return comparison_df

"""Staged writes with crash recovery.

Spark overwrites Parquet data by deleting the old files and moving the new ones in, so a failure
in between loses rows. It also commits regardless of whether the writer still holds the lock.

Every write therefore stages its rows next to the table, using the table's layout. If the lock is
still held, it writes a commit record listing the partitions or files to replace. Only then is the
old data removed and the staged files moved in, so the rows are written once. The next run to
acquire the table lock first completes any pending commit.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Collection, Sequence
from functools import cached_property
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from reloadable.functions.sql import quoted
from reloadable.storage import TempPath, StoragePath
from reloadable.tables.layout import (
    rebalance_by_partition,
    validate_partition_values,
    require_same_columns,
)
from reloadable.tables.partitions import Partition, list_partition_dirs

if TYPE_CHECKING:
    from reloadable.tables.table import Table

log = logging.getLogger(__name__)

_DATA_DIR = "rows"

# The commit record moves through these names in order. Each transition is an atomic rename.
_DRAFT_MARKER = "draft.json"
_CLEARING_MARKER = "clearing.json"
_MOVING_MARKER = "moving.json"
_CLOSED_MARKER = "closed.json"


class StagedRewrite:
    """Context manager that stages new rows for a table in a dedicated directory.

    The caller must hold the table lock. The directory is deleted on exit unless the rewrite was
    recorded but not completed.
    """

    def __init__(self, table: Table, partition_by: Sequence[str]):
        self._table = table
        self._partition_by = partition_by
        self._folder = TempPath(table.staging_folder, "rewrite")
        self._schema: StructType | None = None
        self._unfinished = False

    def __enter__(self) -> StagedRewrite:
        return self

    def __exit__(self, *_exc_info) -> None:
        if not self._unfinished:
            self._folder.remove()

    def stage(
        self, rows: DataFrame, sort_by: Sequence[str] = (), max_file_rows: int = 0
    ) -> None:
        """Stage ``rows``, which must have the table's columns, without modifying the table.

        Each file is sorted by ``sort_by`` and has at most ``max_file_rows`` rows (0 for no limit).
        """
        self._schema = rows.schema
        validated_df = validate_partition_values(rows, self._partition_by)
        if sort_by:
            validated_df = validated_df.sortWithinPartitions(
                *quoted([*self._partition_by, *sort_by])
            )
        options = {"maxRecordsPerFile": max_file_rows} if max_file_rows else {}
        writer = validated_df.write.options(**options).partitionBy(*self._partition_by)
        writer.parquet((self._folder / _DATA_DIR).uri)

    def read(self) -> DataFrame:
        """Read the staged rows. Only valid until they are published."""
        return self._table.spark.read.schema(self._schema).parquet(
            (self._folder / _DATA_DIR).uri
        )

    @cached_property
    def folders(self) -> dict[Partition, str]:
        """Mapping from each staged partition to its relative directory."""
        return list_partition_dirs(
            self._folder / _DATA_DIR, depth=len(self._partition_by)
        )

    def record(
        self, clear: Collection[Partition] = (), replaced_files: Collection[str] = ()
    ) -> None:
        """Write the commit record, listing the partitions and files the staged rows replace."""
        record = {
            "clear": list(clear),
            "retire": list(replaced_files),
            "move": list(self.folders.values()),
        }
        self._table.confirm_lock()
        (self._folder / _DRAFT_MARKER).write_text(json.dumps(record))
        self._unfinished = True
        (self._folder / _DRAFT_MARKER).rename(self._folder / _CLEARING_MARKER)

    def publish(self) -> None:
        """Apply the recorded rewrite to the table."""
        _commit_rewrite(self._table, self._folder)
        self._unfinished = False


def rewrite_partitions(
    table: Table, rows: DataFrame, partitions: Collection[Partition]
) -> None:
    """Replace ``partitions`` with ``rows``, which may be computed from those same partitions."""
    if not partitions:
        return
    layout = table.layout
    require_same_columns(
        rows.schema, layout.schema, f"the rewritten rows do not fit {table}"
    )
    with StagedRewrite(table, layout.partition_by) as rewrite:
        rewrite.stage(
            rebalance_by_partition(
                layout.in_order(rows), layout.partition_by, partitions
            )
        )
        rewrite.record(partitions)
        rewrite.publish()


def has_pending_rewrite(table: Table) -> bool:
    """Return whether the table has a rewrite that was recorded but not completed."""
    return bool(_list_pending_rewrites(table))


def recover_pending_rewrites(table: Table) -> None:
    """Complete any rewrite that an interrupted run left partially published.

    The staging directory belongs to that run, so it is marked closed and left for the storage
    retention policy to clean up.
    """
    for rewrite_dir, _ in _list_pending_rewrites(table):
        log.warning(
            "finishing the interrupted rewrite of %s from %s", table, rewrite_dir.uri
        )
        _commit_rewrite(table, rewrite_dir)


def abort_pending_rewrites(table: Table) -> None:
    """Close pending rewrites without publishing them, because their table no longer exists."""
    for rewrite_dir, marker in _list_pending_rewrites(table):
        (rewrite_dir / marker).rename(rewrite_dir / _CLOSED_MARKER)


def _list_pending_rewrites(table: Table) -> list[tuple[StoragePath, str]]:
    staging_dir = table.staging_folder
    return [
        (staging_dir / name, marker)
        for name in staging_dir.names()
        for marker in (_CLEARING_MARKER, _MOVING_MARKER)
        if (staging_dir / name / marker).exists()
    ]


def _commit_rewrite(table: Table, rewrite_dir: StoragePath) -> None:
    # Track the two phases separately: clearing again on retry would delete files already moved in.
    if (rewrite_dir / _CLEARING_MARKER).exists():
        record = json.loads((rewrite_dir / _CLEARING_MARKER).read_text())
        table.clear({tuple(values) for values in record["clear"]})
        table.retire(record.get("retire", ()))
        (rewrite_dir / _CLEARING_MARKER).rename(rewrite_dir / _MOVING_MARKER)
    table.move_in(
        rewrite_dir / _DATA_DIR,
        json.loads((rewrite_dir / _MOVING_MARKER).read_text())["move"],
    )
    (rewrite_dir / _MOVING_MARKER).rename(rewrite_dir / _CLOSED_MARKER)

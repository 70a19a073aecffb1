"""Lifecycle, locking and low-level write operations for a named Parquet table."""

from __future__ import annotations

import threading
import uuid
from collections import defaultdict
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from functools import cached_property
from typing import TYPE_CHECKING
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from reloadable.errors import LoadError
from reloadable.functions.sql import quote
from reloadable.storage import TempPath, StoragePath, rename_all
from reloadable.tables import ddl, staging
from reloadable.tables.handover import TableMetadataStore
from reloadable.tables.layout import TableLayout, rebalance_by_partition
from reloadable.tables.lock import StorageLock
from reloadable.tables.partitions import (
    Partition,
    parse_partition_path,
    build_partition_filter,
)

if TYPE_CHECKING:
    from reloadable.tables.namespace import Namespace

CONTROL_DIR = "_reloadable"

# Metadata columns that identify a row's physical location.
FILE, ROW_IN_FILE = PLACE = ("_file", "_row_in_file")


class _HeldLocks(threading.local):
    """Locks held by the current thread, keyed by directory, to make locking reentrant."""

    def __init__(self) -> None:
        self.by_folder: dict[str, StorageLock] = {}


_held_locks = _HeldLocks()


class Table:
    """A handle to ``catalog.schema.name``. The table itself need not exist yet.

    Write to it with :mod:`reloadable.operators.writes` and :mod:`reloadable.operators.merge`.
    """

    def __init__(self, namespace: Namespace, name: str):
        self.namespace = namespace
        self.name = name
        self.spark = namespace.spark
        self.identifier = f"{namespace.identifier}.{quote(name)}"
        self._layout: TableLayout | None = None

    def __str__(self) -> str:
        return f"{self.namespace}.{self.name}"

    @property
    def layout(self) -> TableLayout:
        if self._layout is None:
            self._require_existence()
            self._layout = ddl.describe_table(self.spark, self.identifier)
        return self._layout

    @cached_property
    def control_folder(self) -> StoragePath:
        """Directory for the table's lock and metadata, under the schema but outside the data."""
        return self.namespace.folder / CONTROL_DIR / self.name.lower()

    @property
    def staging_folder(self) -> StoragePath:
        """Directory for staged rewrites, next to the data so that publishing is a rename."""
        is_registered = self._layout is not None or self.spark.catalog.tableExists(
            self.identifier
        )
        if not is_registered:
            return self.control_folder / "staged"
        table_dir = self._home
        return table_dir.parent / CONTROL_DIR / table_dir.name / "staged"

    @property
    def life(self) -> str:
        """The table's generation ID, stable from creation to drop. Job progress is keyed by it."""
        self._require_existence()
        if not self._recorded_life():
            with self.exclusive():
                if not self._recorded_life():
                    self._begin_life()
        return self._recorded_life()

    def companion(self, purpose: str) -> Table:
        """Return an auxiliary table for job state. A recreated table gets new companions."""
        return self.namespace.table(f"{self.name}_{purpose}_{self.life}")

    def exists(self) -> bool:
        if self.spark.catalog.tableExists(self.identifier):
            return True
        return self._handover.catch_up() and self.spark.catalog.tableExists(
            self.identifier
        )

    def ensure(
        self, schema: StructType | str, partition_by: Sequence[str] = ()
    ) -> bool:
        """Create the namespace and table if missing, keeping any data. Return True if created."""
        if self.exists():
            return False
        with self.exclusive():
            if self.exists():
                return False
            self.create(schema, partition_by)
        return True

    def drop(self) -> None:
        """Drop the table and its companion tables, if they exist."""
        with self.exclusive():
            # Invalidate progress first, so a crash cannot leave stale progress on an emptied table.
            generation_id = self._recorded_life()
            self._life_file.write_text("")
            if self._handover.is_declared():
                self.clear(self.partitions())
                self._handover.record_drop()
            self.spark.sql(f"DROP TABLE IF EXISTS {self.identifier}")
            self._layout = None
        for name in self.control_folder.parent.names() if generation_id else ():
            if name.endswith(f"_{generation_id}"):
                self.namespace.table(name).drop()

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the table, optionally restricted to the given partitions.

        If a rewrite is partially published, first wait for its writer to finish, or recover it.
        """
        self._require_existence()
        if staging.has_pending_rewrite(self):
            with self.exclusive():
                self.refresh()
        df = self.spark.table(self.identifier)
        if partitions is None:
            return df
        return df.where(build_partition_filter(self.layout.partition_by, partitions))

    def read_placed(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Like :meth:`read`, plus the :data:`PLACE` columns. Filtering by file prunes the scan."""
        df = self.read(partitions)
        metadata = df.metadataColumn("_metadata")
        return df.withColumns(
            {FILE: metadata["file_path"], ROW_IN_FILE: metadata["row_index"]}
        )

    def files(self) -> dict[Partition, list[str]]:
        """Return the data file paths, grouped by partition."""
        depth = len(self.layout.partition_by)
        files = defaultdict(list)
        for path in map(unquote, self.read().inputFiles()):
            files[
                parse_partition_path("/".join(path.split("/")[-1 - depth : -1]))
            ].append(path)
        return dict(files)

    def refresh(self) -> None:
        """Invalidate this session's cached table metadata to pick up other sessions' writes."""
        self._handover.catch_up()
        self._layout = None
        if self.spark.catalog.tableExists(self.identifier):
            self.spark.catalog.refreshTable(self.identifier)

    def partitions(self) -> set[Partition]:
        """Return the partitions registered in the catalog."""
        if not self.layout.partition_by:
            return {()}
        return ddl.list_partitions(self.spark, self.identifier)

    def require_partitioning(self, columns: Collection[str]) -> None:
        """Raise unless the table is partitioned by exactly these columns."""
        actual = self.layout.partition_by
        if set(columns) != set(actual):
            raise LoadError(
                f"{self} is partitioned by {list(actual)}, not by {list(columns)}"
            )

    @contextmanager
    def exclusive(self) -> Iterator[None]:
        """Hold the table's exclusive, cross-process write lock for the duration of the block.

        The block starts from the table's current state, with any interrupted rewrite recovered.
        The lock is reentrant, so a job can hold it across several writes.
        """
        with (
            nullcontext()
            if self._lock_folder.uri in _held_locks.by_folder
            else self._take_lock()
        ):
            if self.spark.catalog.tableExists(self.identifier):
                staging.recover_pending_rewrites(self)
            else:
                staging.abort_pending_rewrites(self)
            yield

    def confirm_lock(self) -> None:
        """Raise unless this thread holds the table lock and its lease has never expired."""
        lock = _held_locks.by_folder.get(self._lock_folder.uri)
        if lock is None:
            raise LoadError(f"{self} can only be written inside its exclusive() block")
        lock.confirm()

    def create(self, schema: StructType | str, partition_by: Sequence[str]) -> None:
        """Create the table. This and the write methods below require the table lock."""
        self.confirm_lock()
        self._begin_life()
        location = self._handover.vacated_folder()
        ddl.create_table(self.spark, self.identifier, schema, partition_by, location)
        self._layout = None
        self._handover.record_creation()

    def insert(self, df: DataFrame) -> None:
        """Append ``df``, matching columns by name."""
        self._write(df, overwrite=False)

    def overwrite(
        self, df: DataFrame, also_clear: Collection[Partition] = ()
    ) -> set[Partition]:
        """Overwrite the partitions present in ``df`` and return them.

        Existing files in those partitions and in ``also_clear`` are deleted only after all new
        rows are staged.
        """
        if not self.layout.partition_by:
            raise LoadError(
                f"{self} has no partitions; use overwrite_table to replace its rows"
            )
        return self._write(df, overwrite=True, also_clear=also_clear)

    def clear(self, partitions: Collection[Partition]) -> None:
        """Drop the given partitions and their data, ignoring any that do not exist."""
        if partitions:
            self.confirm_lock()
            ddl.clear_partitions(self.spark, self.identifier, self.layout, partitions)

    def retire(self, files: Collection[str]) -> None:
        """Move individual data ``files`` out of the table, skipping any already removed.

        They are archived in a subdirectory of ``retired``, next to the staging directory.
        """
        table_dir = self._home
        paths = [StoragePath(self.spark, file, table_dir) for file in files]
        if paths := [path for path in paths if path.exists()]:
            self.confirm_lock()
            archive_dir = TempPath(self.staging_folder.parent / "retired", "files")
            archive_dir.make_folder()
            rename_all(
                [
                    (path, archive_dir / f"{i}_{path.name}")
                    for i, path in enumerate(paths)
                ]
            )
        if files:
            self.spark.catalog.refreshTable(self.identifier)

    def move_in(
        self, staging_dir: StoragePath, partition_dirs: Collection[str]
    ) -> None:
        """Move ``partition_dirs`` from staging into the table, skipping files already moved."""
        table_dir = self._home
        moves = [
            move
            for path in partition_dirs
            for move in _plan_moves(staging_dir / path, table_dir / path)
        ]
        self.confirm_lock()
        rename_all(moves)
        if partition_dirs:
            partitions = {parse_partition_path(path) for path in partition_dirs}
            ddl.register_files(self.spark, self.identifier, self.layout, partitions)

    def _require_existence(self) -> None:
        if not self.exists():
            raise LoadError(f"the table {self} does not exist")

    def _write(
        self, df: DataFrame, overwrite: bool, also_clear: Collection[Partition] = ()
    ) -> set[Partition]:
        self.confirm_lock()
        layout = self.layout
        with staging.StagedRewrite(self, layout.partition_by) as rewrite:
            rewrite.stage(
                rebalance_by_partition(layout.in_order(df), layout.partition_by)
            )
            written = set(rewrite.folders)
            rewrite.record(clear={*written, *also_clear} if overwrite else ())
            rewrite.publish()
        return written

    def _begin_life(self) -> None:
        self._life_file.write_text(uuid.uuid4().hex[:12])

    def _recorded_life(self) -> str:
        return self._life_file.read_text() if self._life_file.exists() else ""

    @property
    def _life_file(self) -> StoragePath:
        return self.control_folder / "life"

    @property
    def _home(self) -> StoragePath:
        return StoragePath(self.spark, self.layout.location)

    @contextmanager
    def _take_lock(self) -> Iterator[None]:
        with StorageLock(self._lock_folder, self.namespace.lock_policy) as lock:
            _held_locks.by_folder[self._lock_folder.uri] = lock
            try:
                self._handover.take_over()
                self.refresh()
                yield
            finally:
                del _held_locks.by_folder[self._lock_folder.uri]

    @property
    def _lock_folder(self) -> StoragePath:
        return self.control_folder / "lock"

    @cached_property
    def _handover(self) -> TableMetadataStore:
        return TableMetadataStore(self)


def _plan_moves(
    source: StoragePath, destination: StoragePath
) -> list[tuple[StoragePath, StoragePath]]:
    """Plan a single directory rename, or per-file renames if the destination already exists."""
    if destination.exists():
        moves = [(source / name, destination / name) for name in source.data_names()]
        return [(src, dst) for src, dst in moves if not dst.exists()]
    destination.parent.make_folder()
    return [(source, destination)] if source.exists() else []

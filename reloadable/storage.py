"""Shared storage paths and materialized intermediate results that survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cached_property, wraps
from weakref import WeakSet

from pyspark.sql import DataFrame, SparkSession

from reloadable.errors import LoadError

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Codec for temporary copies of full tables and batches; output is a third smaller than Snappy's.
DENSE_CODEC = "zstd"

_RENAMES_AT_ONCE = 16

_checkpointed_dfs: WeakSet[DataFrame] = WeakSet()
_checkpoint_cleanup_stack: ContextVar[ExitStack | None] = ContextVar(
    "copy_removals", default=None
)


class StoragePath:
    """A file or directory on any file system accessible to Spark.

    Only small control files are read and written directly; data always goes through Spark.
    """

    def __init__(
        self, spark: SparkSession, uri: str, sibling: StoragePath | None = None
    ):
        """Pass ``sibling``, a path on the same file system, to reuse its file system handle."""
        self.spark = spark
        self.uri = uri.rstrip("/")
        if sibling is None:
            self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
            self._file_system = self._path.getFileSystem(
                spark._jsc.hadoopConfiguration()
            )
        else:
            self._new_path = sibling._new_path
            self._file_system = sibling._file_system

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.uri}/{name}", self)

    def __repr__(self) -> str:
        return f"{type(self).__name__}({self.uri!r})"

    @property
    def name(self) -> str:
        return self.uri.rpartition("/")[2]

    @property
    def parent(self) -> StoragePath:
        return StoragePath(self.spark, self.uri.rpartition("/")[0], self)

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the entry names in this directory, or an empty list if it does not exist."""
        return [status.getPath().getName() for status in self._listing()]

    def data_names(self) -> set[str]:
        """Return the entry names in this directory that Spark would read as data."""
        return {name for name in self.names() if not name.startswith(("_", "."))}

    def modification_times(self) -> dict[str, float]:
        """Map entry names to modification times, in epoch seconds on the storage system's clock."""
        return {
            status.getPath().getName(): status.getModificationTime() / 1000
            for status in self._listing()
        }

    def read_text(self) -> str:
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        stream = self._file_system.create(self._path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename(self, destination: StoragePath) -> None:
        if not self._file_system.rename(self._path, destination._path):
            raise OSError(f"cannot rename {self.uri} to {destination.uri}")

    def _listing(self) -> list:
        return self._file_system.listStatus(self._path) if self.exists() else []

    @cached_property
    def _path(self):
        return self._new_path(self.uri)


class TempPath(StoragePath):
    """A temporary path with a random name. This is the only kind of path the library deletes."""

    def __init__(self, parent: StoragePath, prefix: str):
        super().__init__(
            parent.spark, f"{parent.uri}/{prefix}_{uuid.uuid4().hex}", parent
        )

    def remove(self) -> None:
        self._file_system.delete(self._path, True)


def rename_all(moves: Sequence[tuple[StoragePath, StoragePath]]) -> None:
    """Rename sources to destinations, parallelizing large batches since object stores are slow."""
    if len(moves) <= _RENAMES_AT_ONCE:
        for source, destination in moves:
            source.rename(destination)
        return
    with ThreadPoolExecutor(_RENAMES_AT_ONCE) as pool:
        list(pool.map(StoragePath.rename, *zip(*moves, strict=True)))


def shared_folder(spark: SparkSession) -> StoragePath:
    """Return the directory shared by all executors, configured by ``spark.checkpoint.dir``.

    If none is configured, fall back to a temporary directory in local mode only.
    """
    sc = spark.sparkContext
    uri = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if uri is None:
        if sc.master.partition("[")[0] != "local":
            raise LoadError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        uri = tempfile.mkdtemp(prefix="reloadable_")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(uri)
    return StoragePath(spark, uri)


def checkpoint_df(rows: DataFrame) -> DataFrame:
    """Eagerly write a reliable checkpoint of ``rows`` to the shared directory and return it."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def written(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet in the shared directory and return that copy.

    Unlike a Spark checkpoint, which keeps the optimizer's size estimate, files have an exact size.
    An aggregate that turns out small can then be broadcast, avoiding a shuffle of the other side
    of the join, and estimation errors do not compound across iterations. The files are cleaned up
    only if created within :func:`removing_copies`.
    """
    return _write_checkpoint(
        rows,
        _allocate_checkpoint_dir(rows.sparkSession, _checkpoint_cleanup_stack.get()),
    )


@contextmanager
def removing_copies() -> Iterator[None]:
    """On exit, delete the :func:`written` copies that this thread created within the context."""
    with ExitStack() as removals:
        removals.callback(
            _checkpoint_cleanup_stack.reset, _checkpoint_cleanup_stack.set(removals)
        )
        yield


def leaves_one_copy(compute: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Wrap ``compute`` to materialize its result like :func:`written` and delete intermediates."""

    @wraps(compute)
    def wrapper(*args, **kwargs) -> DataFrame:
        outer_cleanup_stack = _checkpoint_cleanup_stack.get()
        with removing_copies():
            rows = compute(*args, **kwargs)
            return _write_checkpoint(
                rows, _allocate_checkpoint_dir(rows.sparkSession, outer_cleanup_stack)
            )

    return wrapper


@contextmanager
def pinned(
    rows: DataFrame, spark: SparkSession | None = None, codec: str | None = None
) -> Iterator[DataFrame]:
    """Materialize ``rows`` in the shared directory for repeated reads within the context.

    Every read sees the same snapshot, even if the source changes or an executor is lost, and
    Spark has an exact size for broadcast decisions. The snapshot is read through ``spark``, which
    defaults to the DataFrame's session, and is deleted on exit. A DataFrame already materialized
    this way is reused. ``codec`` overrides the session's Parquet compression.
    """
    if rows in _checkpointed_dfs and spark in (None, rows.sparkSession):
        yield rows
        return
    folder = TempPath(shared_folder(spark or rows.sparkSession), "pinned")
    try:
        yield _write_checkpoint(rows, folder, codec)
    finally:
        folder.remove()


class CheckpointScope(ExitStack):
    """Context manager that deletes a multi-step job's intermediate results on exit."""

    def pin(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` with :func:`pinned` for the lifetime of this scope."""
        return self.enter_context(pinned(rows))


def _allocate_checkpoint_dir(
    spark: SparkSession, removals: ExitStack | None
) -> TempPath:
    folder = TempPath(shared_folder(spark), "written")
    if removals is not None:
        removals.callback(folder.remove)
    return folder


def _write_checkpoint(
    rows: DataFrame, folder: StoragePath, codec: str | None = None
) -> DataFrame:
    rows.write.parquet(folder.uri, compression=codec)
    materialized_df = folder.spark.read.schema(rows.schema).parquet(folder.uri)
    _checkpointed_dfs.add(materialized_df)
    return materialized_df

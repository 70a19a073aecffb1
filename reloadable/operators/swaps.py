"""Partition swaps that are safe for concurrent readers.

An overwrite deletes a partition's files, so a concurrent query may fail or miss rows. A swap never
modifies a file that a reader could have open. It writes the new rows to a separate directory and
then atomically updates the partition's location in the catalog. A query planned before that update
reads all the old rows, and one planned after it reads all the new rows.

The trade-off is that replaced directories stay in storage until their owner deletes them, and that
partition locations exist only in the catalog, so separate applications need a shared metastore.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from reloadable.errors import LoadError
from reloadable.storage import TempPath, StoragePath
from reloadable.tables import Namespace, Partition
from reloadable.tables.layout import (
    rebalance_by_partition,
    validate_partition_values,
    require_same_columns,
)
from reloadable.tables.partitions import build_partition_clauses, list_partition_dirs

_PUBLISHED = "_published"


class SwappedTable:
    """A table with a single partition column, written only through partition swaps."""

    def __init__(
        self, namespace: Namespace, name: str, schema: StructType | str, by: str
    ):
        self._table = namespace.table(name)
        self._by = by
        self._versions = self._table.control_folder / "versions"
        self._table.ensure(schema, [by])
        if not self._table.layout.managed:
            raise LoadError(
                f"this catalog does not manage {self._table}, so it lacks its pointers"
            )

    def read(self) -> DataFrame:
        """Refresh the table and read it from its current partition locations."""
        self._table.refresh()
        return self._table.read()

    def swap_in(self, df: DataFrame, clear: Collection[Partition] = ()) -> None:
        """Replace the partitions present in ``df``, and empty any others listed in ``clear``."""
        table = self._table
        require_same_columns(
            df.schema, table.layout.schema, f"the batch does not fit {table}"
        )
        version_dir = TempPath(self._versions, "version")
        validated_df = validate_partition_values(
            rebalance_by_partition(df, [self._by]), [self._by]
        )
        validated_df.write.partitionBy(self._by).parquet(version_dir.uri)
        partition_dirs = list_partition_dirs(version_dir, depth=1)
        locations = {
            partition: version_dir / name for partition, name in partition_dirs.items()
        }
        for index, partition in enumerate(set(clear) - set(locations)):
            locations[partition] = version_dir / f"empty_{index}"
            locations[partition].make_folder()
        with table.exclusive():
            existing_partitions = table.partitions()
            self._add(
                [
                    item
                    for item in locations.items()
                    if item[0] not in existing_partitions
                ]
            )
            for partition in existing_partitions & set(locations):
                self._point(partition, locations[partition])
            (version_dir / _PUBLISHED).write_text("")

    def replaced_folders(self) -> list[str]:
        """List the directories replaced by swaps, which can be deleted once older queries finish.

        Age alone is not a safe criterion: a directory of any age may still be a current location.
        """
        with self._table.exclusive():
            path_parts = (
                file.split("/")
                for files in self._table.files().values()
                for file in files
            )
            active_dirs = {(version, name) for *_, version, name, _ in path_parts}
            return sorted(
                (self._versions / version / name).uri
                for version in self._versions.names()
                if (self._versions / version / _PUBLISHED).exists()
                for name in (self._versions / version).names()
                if "=" in name and (version, name) not in active_dirs
            )

    def _add(self, locations: Sequence[tuple[Partition, StoragePath]]) -> None:
        if not locations:
            return
        clauses, params = build_partition_clauses(
            [self._by], (partition for partition, _ in locations)
        )
        add_clauses = [
            f"{clause} LOCATION :folder{index}" for index, clause in enumerate(clauses)
        ]
        params |= {
            f"folder{index}": location.uri
            for index, (_, location) in enumerate(locations)
        }
        statement = f"ALTER TABLE {self._table.identifier} ADD {' '.join(add_clauses)}"
        self._table.spark.sql(statement, params)

    def _point(self, partition: Partition, location: StoragePath) -> None:
        (clause,), params = build_partition_clauses([self._by], [partition])
        statement = (
            f"ALTER TABLE {self._table.identifier} {clause} SET LOCATION :folder"
        )
        self._table.spark.sql(statement, {**params, "folder": location.uri})

"""Persistence of table metadata across Spark applications when there is no metastore.

Spark's built-in catalog is in-memory, so a later run would see neither the table nor its
partitions. The application that creates a table therefore saves its definition to storage, and
every writer records its application ID. With a metastore, this mechanism is disabled.
"""

from __future__ import annotations

import json
from typing import TYPE_CHECKING

from pyspark.sql.types import StructType

from reloadable.storage import StoragePath
from reloadable.tables import ddl

if TYPE_CHECKING:
    from reloadable.tables.table import Table


class TableMetadataStore:
    """Stores a table's definition and the ID of the application that last held its lock."""

    def __init__(self, table: Table):
        self._table = table
        self._needed = (
            table.spark.conf.get("spark.sql.catalogImplementation") == "in-memory"
        )
        self._application = table.spark.sparkContext.applicationId
        self._data = table.namespace.folder / table.name.lower()
        self._declaration = table.control_folder / "declaration.json"
        self._holder = table.control_folder / "last_holder"

    def is_declared(self) -> bool:
        """Return whether this store defines the table. Later applications see it as external."""
        return (
            self._needed
            and bool(_read_text_or_empty(self._declaration))
            and self._data.exists()
        )

    def vacated_folder(self) -> str | None:
        """Return the empty directory left by a drop. A recreated table must set it as LOCATION."""
        has_leftover_dir = (
            self._needed and self._declaration.exists() and self._data.exists()
        )
        return self._data.uri if has_leftover_dir else None

    def record_creation(self) -> None:
        if self._needed:
            layout = self._table.layout
            definition = {
                "schema": layout.schema.jsonValue(),
                "partition_by": layout.partition_by,
            }
            self._declaration.write_text(json.dumps(definition))

    def record_drop(self) -> None:
        self._declaration.write_text("")

    def take_over(self) -> None:
        """Sync the catalog and record this application as last holder. Requires the table lock."""
        if self.catch_up():
            self._holder.write_text(self._application)

    def catch_up(self) -> bool:
        """Sync the catalog from storage. Return False if this application held the lock last."""
        if not self._needed or _read_text_or_empty(self._holder) == self._application:
            return False
        if self.is_declared():
            spark = self._table.spark
            identifier = self._table.identifier
            definition = json.loads(self._declaration.read_text())
            schema = StructType.fromJson(definition["schema"])
            ddl.create_table(
                spark, identifier, schema, definition["partition_by"], self._data.uri
            )
            if definition["partition_by"]:
                spark.sql(f"REPAIR TABLE {identifier} SYNC PARTITIONS")
        return True


def _read_text_or_empty(path: StoragePath) -> str:
    return path.read_text() if path.exists() else ""

"""The catalog and schema that contain a job's tables."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import SparkSession

from reloadable.functions.sql import quote
from reloadable.storage import TempPath, StoragePath, shared_folder
from reloadable.tables.lock import LockPolicy
from reloadable.tables.table import Table

SESSION_CATALOG = "spark_catalog"


@dataclass(frozen=True)
class Namespace:
    """A ``catalog.schema`` namespace, created on first use at ``location`` if one is given."""

    spark: SparkSession
    catalog: str
    schema: str
    location: str | None = None
    lock_policy: LockPolicy = LockPolicy()

    def __str__(self) -> str:
        return f"{self.catalog}.{self.schema}"

    @property
    def identifier(self) -> str:
        return f"{quote(self.catalog)}.{quote(self.schema)}"

    @cached_property
    def folder(self) -> StoragePath:
        """The schema's storage location."""
        self.ensure()
        return StoragePath(
            self.spark, self.spark.catalog.getDatabase(self.identifier).locationUri
        )

    def ensure(self) -> None:
        """Create the schema if it does not exist."""
        statement = f"CREATE SCHEMA IF NOT EXISTS {self.identifier}"
        if self.location is None:
            self.spark.sql(statement)
        else:
            self.spark.sql(
                f"{statement} LOCATION :location", {"location": self.location}
            )

    def table(self, name: str) -> Table:
        return Table(self, name)

    def in_new_session(self) -> Namespace:
        """Return this namespace in a new session that shares no cached plans or file listings."""
        return replace(self, spark=self.spark.newSession())


def scratch_namespace(spark: SparkSession) -> Namespace:
    """Return a new, empty schema in the shared directory, to keep trial loads off real tables."""
    scratch_dir = TempPath(shared_folder(spark), "scratch")
    return Namespace(spark, SESSION_CATALOG, scratch_dir.name, scratch_dir.uri)

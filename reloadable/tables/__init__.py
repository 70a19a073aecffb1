"""Parquet-backed catalog tables, with locking and staging for safe writes."""

from reloadable.tables.namespace import Namespace, scratch_namespace
from reloadable.tables.partitions import Partition
from reloadable.tables.table import Table

__all__ = ["Namespace", "Partition", "Table", "scratch_namespace"]

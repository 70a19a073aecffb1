"""Table schema and partitioning metadata, and validation of batches before they are written."""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from reloadable.errors import ColumnMismatchError
from reloadable.functions.sql import quote, quoted
from reloadable.tables.partitions import HIVE_DEFAULT_PARTITION, Partition


@dataclass(frozen=True)
class TableLayout:
    """Catalog metadata for a table. Partition columns come last in ``schema``."""

    schema: StructType
    partition_by: tuple[str, ...]
    location: str
    managed: bool

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    def in_order(self, df: DataFrame) -> DataFrame:
        """Select the table's columns from ``df`` by name, in schema order."""
        return df.selectExpr(*quoted(self.columns))


def rebalance_by_partition(
    df: DataFrame,
    partition_by: Sequence[str],
    partitions: Collection[Partition] | None = None,
) -> DataFrame:
    """Rebalance ``df`` by partition columns so each partition is written as a few large files.

    Unlike repartitioning, rebalancing splits a skewed partition across many tasks. The shuffle is
    skipped if ``partitions`` shows that all rows belong to a single partition.
    """
    if not partition_by or (partitions is not None and len(partitions) <= 1):
        return df
    return df.hint("rebalance", *map(F.col, quoted(partition_by)))


def validate_partition_values(df: DataFrame, partition_by: Iterable[str]) -> DataFrame:
    """Add runtime checks to ``df`` that fail on partition values that would read back as null."""
    checks = {
        column: F.expr(
            f"IF({quote(column)} IN ('', '{HIVE_DEFAULT_PARTITION}'),"
            " raise_error('a partition value is empty or reserved, and would become null'),"
            f" {quote(column)})"
        )
        for column in partition_by
        if isinstance(df.schema[column].dataType, StringType)
    }
    return df.withColumns(checks) if checks else df


def require_columns(df: DataFrame, required: Iterable[str], context: str) -> None:
    """Raise an error listing any required columns that are missing from ``df``."""
    present = set(df.columns)
    missing = {name: "is missing" for name in required if name not in present}
    if missing:
        raise ColumnMismatchError(context, missing)


def require_same_columns(
    actual: StructType, expected: StructType, context: str
) -> None:
    """Raise unless both schemas have the same column names and types, in any order."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    expected_types = {field.name: field.dataType.simpleString() for field in expected}
    mismatches = {}
    for name, expected_type in expected_types.items():
        if name not in actual_types:
            mismatches[name] = "is missing"
        elif actual_types[name] != expected_type:
            mismatches[name] = f"is {actual_types[name]}, not {expected_type}"
    for name, occurrences in Counter(actual.fieldNames()).items():
        if name not in expected_types:
            mismatches[name] = "is not in the table"
        elif occurrences > 1:
            mismatches[name] = "occurs more than once"
    if mismatches:
        raise ColumnMismatchError(context, mismatches)

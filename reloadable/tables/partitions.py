"""Helpers for identifying and filtering table partitions.

A partition is a tuple of partition column values as strings, with ``None`` for null. An
unpartitioned table has the single partition ``()``. Partition sets are the only row values that
writes collect to the driver, and they are no larger than the catalog's own partition list.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterable, Sequence
from functools import reduce
from operator import or_
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reloadable.functions.sql import quote, quoted
from reloadable.storage import StoragePath

Partition = tuple[str | None, ...]

# The directory name that Spark uses for null and empty partition values.
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def dates_to_partitions(dates: Iterable[str | None]) -> set[Partition]:
    """Convert ``dates`` to partitions of a table partitioned by a single date column."""
    return {(date,) for date in dates}


def build_partition_values_sql(
    columns: Sequence[str], relation: str | None = None
) -> str:
    """Build SQL for a string array of partition values. ``relation`` qualifies the columns."""
    prefix = f"{relation}." if relation else ""
    values = ", ".join(f"string({prefix}{column})" for column in quoted(columns))
    return f"CAST(array({values}) AS ARRAY<STRING>)"


def collect_partitions(df: DataFrame, columns: Sequence[str]) -> set[Partition]:
    """Collect the distinct partition values in ``df`` to the driver."""
    if not columns:
        return set() if df.isEmpty() else {()}
    partitions_df = (
        df.selectExpr(*quoted(columns))
        .distinct()
        .selectExpr(build_partition_values_sql(columns))
    )
    return {tuple(values) for (values,) in partitions_df.collect()}


def build_partition_filter(
    columns: Sequence[str], partitions: Collection[Partition]
) -> Column:
    """Build a predicate that matches rows in ``partitions`` and allows partition pruning."""
    if not columns or not partitions:
        return F.lit(bool(partitions))
    column = F.col(quote(columns[0]))
    if len(columns) == 1:
        in_filter = column.isin(
            sorted(value for (value,) in partitions if value is not None)
        )
        return in_filter | column.isNull() if (None,) in partitions else in_filter
    subpartitions = defaultdict(set)
    for partition in partitions:
        subpartitions[partition[0]].add(partition[1:])
    predicates = (
        column.eqNullSafe(value) & build_partition_filter(columns[1:], rest)
        for value, rest in subpartitions.items()
    )
    return reduce(or_, predicates)


def build_partition_exclusion_filter(
    columns: Sequence[str], partitions: Collection[Partition]
) -> Column:
    """Build the null-safe negation of :func:`build_partition_filter`."""
    return ~F.coalesce(build_partition_filter(columns, partitions), F.lit(False))


def parse_partition_path(path: str) -> Partition:
    """Parse a Hive-style partition path such as ``order_date=2024-01-15/batch=3``."""
    values = (
        unquote(segment.partition("=")[2]) for segment in path.split("/") if segment
    )
    return tuple(None if value == HIVE_DEFAULT_PARTITION else value for value in values)


def list_partition_dirs(root: StoragePath, depth: int) -> dict[Partition, str]:
    """Map each partition that Spark wrote under ``root`` to its directory relative to ``root``."""
    partition_dirs = [""]
    for _ in range(depth):
        partition_dirs = [
            f"{path}/{name}".lstrip("/")
            for path in partition_dirs
            for name in (root / path).names()
            if "=" in name
        ]
    return {parse_partition_path(path): path for path in partition_dirs}


def build_partition_clauses(
    columns: Sequence[str], partitions: Iterable[Partition]
) -> tuple[list[str], dict[str, str | None]]:
    """Build a ``PARTITION (...)`` clause for each partition, along with the bind parameters."""
    clauses, parameters = [], {}
    for partition in partitions:
        assignments = []
        for column, value in zip(quoted(columns), partition, strict=True):
            param_name = f"value{len(parameters)}"
            parameters[param_name] = value
            assignments.append(f"{column} = :{param_name}")
        clauses.append(f"PARTITION ({', '.join(assignments)})")
    return clauses, parameters

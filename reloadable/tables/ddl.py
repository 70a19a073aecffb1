"""DDL helpers for managing tables and partitions in the catalog."""

from __future__ import annotations

import json
from collections.abc import Collection, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from reloadable.errors import LoadError
from reloadable.functions.sql import quote, quoted
from reloadable.tables.layout import TableLayout
from reloadable.tables.partitions import (
    Partition,
    parse_partition_path,
    build_partition_clauses,
)

# As a table option this overrides the session config of the same name, so even a plain
# INSERT OVERWRITE from outside the library cannot delete other partitions.
OVERWRITE_MODE = "partitionOverwriteMode"


def create_table(
    spark: SparkSession,
    identifier: str,
    schema: StructType | str,
    partition_by: Sequence[str],
    location: str | None = None,
) -> None:
    schema_ddl = schema if isinstance(schema, str) else schema.toNullable().toDDL()
    statement = f"CREATE TABLE IF NOT EXISTS {identifier} ({schema_ddl}) USING parquet"
    if partition_by:
        statement += f" OPTIONS ({OVERWRITE_MODE} 'dynamic')"
        statement += f" PARTITIONED BY ({', '.join(quoted(partition_by))})"
    if location is None:
        spark.sql(statement)
    else:
        spark.sql(f"{statement} LOCATION :location", {"location": location})


def describe_table(spark: SparkSession, identifier: str) -> TableLayout:
    ((metadata_json,),) = spark.sql(
        f"DESCRIBE TABLE EXTENDED {identifier} AS JSON"
    ).collect()
    metadata = json.loads(metadata_json)
    if metadata.get("provider", "").lower() != "parquet" or "num_buckets" in metadata:
        raise LoadError(f"{identifier} is not a plain Parquet table")
    return TableLayout(
        schema=spark.table(identifier).schema,
        partition_by=tuple(metadata.get("partition_columns", ())),
        location=metadata["location"],
        managed=metadata["type"] == "MANAGED",
    )


def list_partitions(spark: SparkSession, identifier: str) -> set[Partition]:
    partition_rows = spark.sql(f"SHOW PARTITIONS {identifier}").collect()
    return {parse_partition_path(path) for (path,) in partition_rows}


def register_files(
    spark: SparkSession,
    identifier: str,
    layout: TableLayout,
    partitions: Collection[Partition],
) -> None:
    """Update the catalog after files were added to the directories of ``partitions``."""
    if layout.partition_by:
        clauses, parameters = build_partition_clauses(layout.partition_by, partitions)
        spark.sql(
            f"ALTER TABLE {identifier} ADD IF NOT EXISTS {' '.join(clauses)}",
            parameters,
        )
    else:
        # Stale size statistics from the truncated table would make Spark broadcast it in joins.
        spark.sql(f"ANALYZE TABLE {identifier} COMPUTE STATISTICS NOSCAN")
        spark.catalog.refreshTable(identifier)


def clear_partitions(
    spark: SparkSession,
    identifier: str,
    layout: TableLayout,
    partitions: Collection[Partition],
) -> None:
    """Delete the data in ``partitions`` through Spark and drop them from the catalog."""
    if not layout.partition_by:
        spark.sql(
            f"TRUNCATE TABLE {identifier}"
            if layout.managed
            else _build_empty_overwrite_sql(identifier, layout)
        )
        return
    # An interrupted write can leave an unregistered directory, which Spark would not clear.
    register_files(spark, identifier, layout, partitions)
    clauses, parameters = build_partition_clauses(layout.partition_by, partitions)
    if not layout.managed:
        # External tables keep a dropped partition's files, and a later write would re-expose them.
        for clause in clauses:
            spark.sql(
                _build_empty_overwrite_sql(f"{identifier} {clause}", layout), parameters
            )
    spark.sql(f"ALTER TABLE {identifier} DROP {', '.join(clauses)}", parameters)


def _build_empty_overwrite_sql(target: str, layout: TableLayout) -> str:
    """Build a statement that overwrites a table or one of its partitions with zero rows."""
    data_columns = [name for name in layout.columns if name not in layout.partition_by]
    nulls = ", ".join(f"NULL AS {quote(name)}" for name in data_columns)
    return f"INSERT OVERWRITE {target} SELECT {nulls} LIMIT 0"

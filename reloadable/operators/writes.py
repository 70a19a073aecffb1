"""Append and overwrite operations.

Every write holds the table lock, changes no session settings, and preserves the existing rows if
its batch fails. Batch columns are resolved by name, and a batch is rejected unless its names and
types match the table; :func:`align_by_position` adapts a batch the way a SQL ``INSERT`` would.

=======================  ==========================================  ==============
Operation                Resulting table contents                    Idempotent
=======================  ==========================================  ==============
``append``               existing rows plus the batch                no
``append_new``           existing rows plus the batch's new keys     yes
``append_batches_once``  existing rows plus batches not yet loaded   yes
``create_if_absent``     the batch if the table did not exist        yes
``overwrite_table``      the batch only                              yes
``overwrite_partitions`` the batch plus all other partitions         yes
``replace_partitions``   the batch in the specified partitions       yes
=======================  ==========================================  ==============
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reloadable.errors import LoadError
from reloadable.functions.sql import quote, quoted
from reloadable.operators.joins import lookup_join, anti_join
from reloadable.operators.keys import BatchKeys
from reloadable.storage import pinned
from reloadable.tables import Partition, Table
from reloadable.tables.layout import rebalance_by_partition, require_same_columns
from reloadable.tables.partitions import (
    build_partition_filter,
    build_partition_values_sql,
)
from reloadable.tables.staging import StagedRewrite, rewrite_partitions


def align_by_position(
    table: Table, rows: DataFrame, without: Collection[str] = ()
) -> DataFrame:
    """Rename and cast ``rows`` to the table schema by position, skipping columns in ``without``."""
    fields = [field for field in table.layout.schema if field.name not in without]
    if len(rows.columns) != len(fields):
        raise LoadError(
            f"{table} takes {len(fields)} columns here, not {len(rows.columns)}"
        )
    renamed_df = rows.toDF(*(field.name for field in fields))
    return renamed_df.select(
        *(F.col(quote(field.name)).cast(field.dataType) for field in fields)
    )


def append(table: Table, rows: DataFrame) -> None:
    """Append the batch to the table. Not idempotent: a rerun duplicates the batch."""
    with table.exclusive():
        _require_matching_schema(table, rows)
        table.insert(rows)


def insert_sql(
    table: Table, query: str, params: Mapping[str, object] | None = None
) -> None:
    """Append the rows of a SQL query or ``VALUES`` list, matching columns by position."""
    with table.exclusive():
        table.insert(align_by_position(table, table.spark.sql(query, params)))


def find_new_rows(table: Table, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the batch rows whose keys are not in the table, deduplicated by key.

    Rows that share a key are treated as duplicates, and null keys are rejected. If the keys include
    the partition columns, only the batch's partitions are scanned. The batch's keys are read more
    than once, so materialize the batch first if it is expensive to compute or may change.
    """
    _require_matching_schema(table, rows)
    batch_keys = BatchKeys(rows, keys, table.layout.partition_by)
    existing_df = batch_keys.candidates(table.read(batch_keys.partitions))
    return anti_join(
        rows.dropDuplicates(list(keys)), existing_df, keys, nulls_equal=False
    )


def append_new(table: Table, rows: DataFrame, keys: Sequence[str]) -> None:
    """Append the rows returned by :func:`find_new_rows` without rewriting existing files."""
    with table.exclusive():
        table.insert(find_new_rows(table, rows, keys))


def append_batches_once(
    table: Table, rows: DataFrame, batch_id_cols: Sequence[str]
) -> None:
    """Append each batch, identified by ``batch_id_cols``, unless it has already been loaded.

    Use this for data without a row key. An append that has started committing its files is
    completed before the table is read again, so a partially written batch never counts as loaded.
    The table is created if it does not exist.
    """
    with table.exclusive():
        table.ensure(rows.schema)
        batch_ids_df = rows.selectExpr(*quoted(batch_id_cols)).distinct()
        with pinned(anti_join(batch_ids_df, table.read(), batch_id_cols)) as new_ids_df:
            if not new_ids_df.isEmpty():
                append(table, lookup_join(rows, new_ids_df, batch_id_cols, "left_semi"))


def create_if_absent(
    table: Table,
    rows: DataFrame,
    partition_by: Sequence[str] = (),
    max_file_rows: int = 0,
) -> bool:
    """Create the table from the batch if it does not exist, and return whether it was created."""
    with table.exclusive():
        if table.exists():
            return False
        # Stage the data first: an empty table left by a crash would make the retry skip the batch.
        with StagedRewrite(table, partition_by) as rewrite:
            rewrite.stage(
                rebalance_by_partition(rows, partition_by), max_file_rows=max_file_rows
            )
            rewrite.record()
            table.create(rows.schema, partition_by)
            rewrite.publish()
    return True


def overwrite_table(table: Table, rows: DataFrame) -> None:
    """Replace all rows with the batch. Partitions missing from the batch are dropped."""
    with table.exclusive():
        _require_matching_schema(table, rows)
        if table.layout.partition_by:
            table.overwrite(rows, also_clear=table.partitions())
        else:
            rewrite_partitions(table, rows, table.partitions())


def overwrite_partitions(table: Table, rows: DataFrame) -> set[Partition]:
    """Overwrite the partitions present in the batch, and return them.

    Other partitions keep their files, so an empty batch is a no-op.
    """
    with table.exclusive():
        _require_matching_schema(table, rows)
        return table.overwrite(rows)


def replace_partitions(
    table: Table, rows: DataFrame, partitions: Collection[Partition]
) -> None:
    """Make the named partitions hold exactly the batch; those it has no row for are dropped.

    A row of any other partition fails the write, since it would replace that partition too.
    """
    with table.exclusive():
        _require_matching_schema(table, rows)
        partition_by = table.layout.partition_by
        in_scope = build_partition_filter(partition_by, partitions)
        error = F.raise_error(
            F.lit(f"the batch has a row outside the named partitions of {table}")
        )
        validated_cols = {
            col: F.when(in_scope, F.col(quote(col))).otherwise(error)
            for col in partition_by
        }
        table.overwrite(rows.withColumns(validated_cols), also_clear=partitions)


def overwrite_partition(
    table: Table, rows: DataFrame, partition: Mapping[str, object]
) -> None:
    """Overwrite a single partition with the batch, which must omit the partition columns."""
    with table.exclusive():
        table.require_partitioning(partition)
        layout = table.layout
        partition_cols = [
            F.lit(partition[name]).cast(layout.schema[name].dataType).alias(name)
            for name in layout.partition_by
        ]
        spec_df = table.spark.sql("VALUES (0)").select(*partition_cols)
        values = spec_df.selectExpr(
            build_partition_values_sql(layout.partition_by)
        ).collect()[0][0]
        replace_partitions(table, rows.select("*", *partition_cols), {tuple(values)})


def _require_matching_schema(table: Table, rows: DataFrame) -> None:
    require_same_columns(
        rows.schema, table.layout.schema, f"the batch does not fit {table}"
    )

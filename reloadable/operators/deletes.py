"""Delete rows from a stored table in place.

Only affected partitions are rewritten, and the retained rows are staged before the table is
modified, so an interrupted run loses no data.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reloadable.functions.sql import any_null, quoted
from reloadable.operators.joins import lookup_join
from reloadable.operators.latest import last_per_key
from reloadable.storage import pinned
from reloadable.tables import Table
from reloadable.tables.partitions import collect_partitions
from reloadable.tables.staging import rewrite_partitions


def delete_matching(table: Table, to_delete: DataFrame, keys: Sequence[str]) -> int:
    """Delete every row whose key occurs in ``to_delete``, and return the number of rows deleted.

    Null keys never match.
    """
    delete_keys = (
        to_delete.selectExpr(*quoted(keys)).where(f"NOT ({any_null(keys)})").distinct()
    )
    with pinned(delete_keys, table.spark) as pinned_keys, table.exclusive():
        matches = lookup_join(table.read(), pinned_keys, keys, "left_semi")
        return _rewrite_affected_partitions(
            table, matches, lambda df: lookup_join(df, pinned_keys, keys, "left_anti")
        )


def delete_older_duplicates(
    table: Table, keys: Sequence[str], order_by: Sequence[str]
) -> int:
    """Keep only the last row per key by ``order_by``, and return the number of rows deleted.

    Duplicates are detected across partitions. Rows with a null key never match and are all kept.
    """
    has_null_key = F.expr(any_null(keys))

    def deduplicate(df: DataFrame) -> DataFrame:
        return last_per_key(df.where(~has_null_key), keys, order_by).unionByName(
            df.where(has_null_key)
        )

    with table.exclusive():
        keyed_rows = table.read().where(~has_null_key)
        key_counts = keyed_rows.groupBy(*quoted(keys)).agg(
            F.count("*").alias("_copies")
        )
        duplicates = lookup_join(
            keyed_rows, key_counts.where("_copies > 1"), keys, "left_semi"
        )
        return _rewrite_affected_partitions(table, duplicates, deduplicate)


def _rewrite_affected_partitions(
    table: Table, matches: DataFrame, filter_rows: Callable[[DataFrame], DataFrame]
) -> int:
    """Apply ``filter_rows`` to partitions containing ``matches``; return the deleted row count."""
    affected = collect_partitions(matches, table.layout.partition_by)
    rows_before = table.read(affected).count()
    rewrite_partitions(table, filter_rows(table.read(affected)), affected)
    return rows_before - table.read(affected).count()

"""Idempotent table loads for Apache Spark.

After a retry, a duplicate trigger or a backfill, a table contains the same rows as after one run.
"""

from reloadable.errors import (
    ColumnMismatchError,
    IncompleteFeedError,
    InvalidDateError,
    LoadError,
    LockLostError,
    LockTimeoutError,
    UnsafeKeysError,
)
from reloadable.functions.dates import DateRange
from reloadable.functions.stamps import stamp
from reloadable.operators.compaction import compact
from reloadable.operators.keys import unsafe_keys
from reloadable.operators.merge import (
    MergeCounts,
    MergeRule,
    merge_into,
    merged,
    merging,
)
from reloadable.operators.swaps import SwappedTable
from reloadable.operators.writes import (
    append,
    append_batches_once,
    append_new,
    create_if_absent,
    insert_sql,
    overwrite_partition,
    overwrite_partitions,
    overwrite_table,
    replace_partitions,
)
from reloadable.tables import Namespace, Table, scratch_namespace
from reloadable.tables.lock import LockPolicy

__all__ = [
    "ColumnMismatchError",
    "DateRange",
    "IncompleteFeedError",
    "InvalidDateError",
    "LoadError",
    "LockLostError",
    "LockPolicy",
    "LockTimeoutError",
    "MergeCounts",
    "MergeRule",
    "Namespace",
    "SwappedTable",
    "Table",
    "UnsafeKeysError",
    "append",
    "append_batches_once",
    "append_new",
    "compact",
    "create_if_absent",
    "insert_sql",
    "merge_into",
    "merged",
    "merging",
    "overwrite_partition",
    "overwrite_partitions",
    "overwrite_table",
    "replace_partitions",
    "scratch_namespace",
    "stamp",
    "unsafe_keys",
]

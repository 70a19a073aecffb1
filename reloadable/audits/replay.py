"""Check that a load is idempotent by rerunning it."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reloadable.functions.sql import quoted
from reloadable.operators.compare import multiset_difference
from reloadable.sources.inline import create_inline_df
from reloadable.storage import DENSE_CODEC, pinned
from reloadable.tables import Table

REPLAY_SCHEMA = "run_no INT, n_rows BIGINT, changed_rows BIGINT, same_as_first BOOLEAN"

_FILE_VERSION = "_file_version"


def check_idempotency(
    table: Table,
    load: Callable[[], object],
    runs: int = 3,
    ignore: Collection[str] = (),
) -> DataFrame:
    """Call ``load`` repeatedly, comparing the table with a snapshot taken after the first run.

    ``changed_rows`` counts added plus removed rows as a multiset difference, excluding the audit
    columns in ``ignore``. The load performs real writes, so use a table in a scratch schema.

    Files unchanged since the first run are identical on both sides and are skipped. The remaining
    rows are compared by value, so the cost scales with the amount of data the load rewrites.
    """
    load()
    compare_cols = [name for name in table.read().columns if name not in ignore]
    with pinned(
        _read_with_file_version(table, compare_cols), codec=DENSE_CODEC
    ) as baseline:
        baseline_files = _count_rows_per_file(baseline)
        results = [(1, sum(baseline_files.values()), 0, True)]
        for run_no in range(2, runs + 1):
            load()
            current = _read_with_file_version(table, compare_cols)
            current_files = _count_rows_per_file(current)
            n_rows = sum(current_files.values())
            if baseline_files.keys() <= current_files.keys():
                # No rows were removed, so every row in a new file counts as added.
                n_changed = n_rows - sum(baseline_files.values())
            else:
                is_rewritten = ~F.col(_FILE_VERSION).isin(
                    list(baseline_files.keys() & current_files.keys())
                )
                n_changed = _count_changed_rows(
                    current.where(is_rewritten),
                    baseline.where(is_rewritten),
                    compare_cols,
                )
            results.append((run_no, n_rows, n_changed, n_changed == 0))
    return create_inline_df(table.spark, results, REPLAY_SCHEMA)


def _read_with_file_version(table: Table, columns: Sequence[str]) -> DataFrame:
    """Read ``columns`` plus a file version built from the path, size and modification time."""
    df = table.read()
    metadata = df.metadataColumn("_metadata")
    parts = (
        metadata["file_path"],
        metadata["file_size"],
        F.unix_micros(metadata["file_modification_time"]),
    )
    return df.select(*quoted(columns), F.concat_ws(" ", *parts).alias(_FILE_VERSION))


def _count_rows_per_file(df: DataFrame) -> dict[str, int]:
    return dict(df.groupBy(_FILE_VERSION).count().collect())


def _count_changed_rows(
    current: DataFrame, baseline: DataFrame, columns: Sequence[str]
) -> int:
    differences = multiset_difference(current, baseline, columns)
    ((n_changed,),) = differences.selectExpr(
        "coalesce(sum(abs(target_copies - source_copies)), 0)"
    ).collect()
    return n_changed

"""Compact the small files that repeated loads leave in a table."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reloadable.functions.sql import quoted
from reloadable.operators.joins import broadcast_if_small
from reloadable.storage import pinned
from reloadable.tables import Partition, Table
from reloadable.tables.partitions import build_partition_values_sql
from reloadable.tables.staging import StagedRewrite
from reloadable.tables.table import FILE, ROW_IN_FILE


def compact(table: Table, max_rows: int) -> set[Partition]:
    """Compact each partition into the fewest files of at most ``max_rows`` rows each.

    Returns the rewritten partitions; those already compact keep their files. Old files are deleted
    only after the new ones are written, and an interrupted run is completed by the next.
    """
    if max_rows < 1:
        raise ValueError("a file must be allowed at least one row")
    with table.exclusive(), pinned(_count_rows_per_file(table)) as rows_per_file:
        partition_stats = (
            rows_per_file.groupBy("partition")
            .agg(F.sum("n_rows"), F.max("n_rows"))
            .collect()
        )
        min_files = {
            tuple(partition): math.ceil(n / max_rows)
            for partition, n, _ in partition_stats
        }
        to_compact = {
            tuple(partition)
            for partition, _, largest in partition_stats
            if largest > max_rows
        }
        to_compact |= {
            partition
            for partition, files in table.files().items()
            if len(files) > min_files.get(partition, 1)
        }
        if to_compact:
            with StagedRewrite(table, table.layout.partition_by) as rewrite:
                rewrite.stage(
                    _repartition_by_output_file(
                        table, to_compact, rows_per_file, max_rows
                    ),
                    max_file_rows=max_rows,
                )
                rewrite.record(clear=to_compact)
                rewrite.publish()
    return to_compact


def _count_rows_per_file(table: Table) -> DataFrame:
    partition = F.expr(build_partition_values_sql(table.layout.partition_by)).alias(
        "partition"
    )
    return (
        table.read_placed().groupBy(partition, FILE).agg(F.count("*").alias("n_rows"))
    )


def _repartition_by_output_file(
    table: Table, partitions: set[Partition], rows_per_file: DataFrame, max_rows: int
) -> DataFrame:
    """Repartition rows by output file, so that a large partition is written by many tasks.

    A row's index in its partition is its index in its file plus the row counts of preceding files.
    """
    running_total = F.sum("n_rows").over(Window.partitionBy("partition").orderBy(FILE))
    offsets = broadcast_if_small(
        rows_per_file.select(FILE, (running_total - F.col("n_rows")).alias("_offset"))
    )
    output_file = F.expr(f"(_offset + {ROW_IN_FILE}) DIV {max_rows}")
    df = table.read_placed(partitions).join(offsets, FILE)
    return table.layout.in_order(
        df.repartition(*quoted(table.layout.partition_by), output_file)
    )

"""Append-only streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reloadable.functions.dates import utc_date
from reloadable.operators.writes import append, append_new
from reloadable.streaming.job import BATCH_ID, StreamJob
from reloadable.tables import Table
from reloadable.tables.partitions import dates_to_partitions


class ExactlyOnceAppend(StreamJob):
    """Appends every row of a stream with the given DDL ``schema``, adding a UTC ``arrival_date``.

    The table is partitioned by that date, and each row is tagged with its batch ID. Appends are
    atomic, so checking one of a batch's partitions for its ID is enough to detect and skip a replay.
    """

    def __init__(self, table: Table, schema: str):
        super().__init__(table)
        table.ensure(
            f"{schema}, {BATCH_ID} BIGINT, arrival_date STRING", ["arrival_date"]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_id_lit = F.lit(batch_id).cast("long")
        df = batch_df.withColumns(
            {BATCH_ID: batch_id_lit, "arrival_date": utc_date("received_at")}
        )
        probe_partitions = dates_to_partitions(
            date for (date,) in df.select("arrival_date").take(1)
        )
        with self.table.exclusive():
            if (
                probe_partitions
                and self.table.read(probe_partitions)
                .where(F.col(BATCH_ID) == batch_id_lit)
                .isEmpty()
            ):
                append(self.table, df)

    def read(self) -> DataFrame:
        return self.table.read().drop(BATCH_ID)


class DistinctChanges(StreamJob):
    """Appends a change log with the given DDL ``schema``, deduplicating across all batches.

    Duplicates have the same ``changed_at``, so only the batch's date partitions are scanned.
    """

    def __init__(self, table: Table, schema: str):
        super().__init__(table)
        table.ensure(f"{schema}, change_date STRING", partition_by=["change_date"])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        changes_df = batch_df.withColumn("change_date", utc_date("changed_at"))
        append_new(self.table, changes_df, ["change_date", "change_seq"])

    def read(self) -> DataFrame:
        return self.table.read().drop("change_date")

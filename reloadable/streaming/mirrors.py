"""Streaming jobs that maintain current order state. Results are independent of arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reloadable.functions.keys import ID_WEEK, id_week
from reloadable.functions.sql import struct_of
from reloadable.operators.merge import MergeRule, merge_into
from reloadable.operators.writes import create_if_absent
from reloadable.orders import BOOK_COLUMNS, DATE, KEY, LEDGER_COLUMNS, PLACED_COLUMNS
from reloadable.plans.resends import RESEND_NO, get_latest_deliveries
from reloadable.sources.changes import get_latest_changes
from reloadable.storage import pinned
from reloadable.streaming.job import BATCH_ID, StreamJob
from reloadable.tables import Partition, Table
from reloadable.tables.layout import rebalance_by_partition
from reloadable.tables.partitions import build_partition_filter
from reloadable.tables.staging import StagedRewrite

_IS_NEWER = "target.last_seq IS NULL OR source.last_seq > target.last_seq"
_IS_OLDER = "source.first_seq < target.first_seq"


class StatusUpsert(StreamJob):
    """Streaming version of the daily upsert, on a table initialized from ``book``.

    The status comes from an order's latest change. Order placement columns come from its earliest
    change, even if that arrives last, except for orders already present in ``book``.
    """

    _RULE = MergeRule(
        [ID_WEEK, KEY],
        update={
            column: f"IF({condition}, source.{column}, target.{column})"
            for condition, columns in (
                (_IS_NEWER, ("status", "last_seq")),
                (_IS_OLDER, (*PLACED_COLUMNS, "first_seq")),
            )
            for column in columns
        },
    )

    def __init__(self, table: Table, book: DataFrame):
        super().__init__(table)
        seed_df = book.selectExpr(
            *BOOK_COLUMNS, "bigint(NULL) first_seq", "bigint(NULL) last_seq"
        )
        create_if_absent(
            table, seed_df.withColumn(ID_WEEK, id_week()), partition_by=[ID_WEEK]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        orders_df = (
            batch_df.where(f"{KEY} IS NOT NULL")
            .groupBy(KEY)
            .agg(
                F.expr(f"min_by({struct_of(PLACED_COLUMNS)}, change_seq) AS placed"),
                F.expr("max_by(status, change_seq) AS status"),
                F.expr("min(change_seq) AS first_seq"),
                F.expr("max(change_seq) AS last_seq"),
            )
            .select(
                KEY,
                "placed.*",
                "status",
                "first_seq",
                "last_seq",
                id_week().alias(ID_WEEK),
            )
        )
        merge_into(self.table, orders_df, self._RULE)

    def read(self) -> DataFrame:
        return self.table.read().select(*BOOK_COLUMNS, "last_seq")


class ChangeMirror(StreamJob):
    """Replicates the source order table from ``snapshot`` and a CDC stream of updates and deletes.

    Deleted orders are kept as tombstones so that a late, older update cannot restore them.
    """

    _RULE = MergeRule([ID_WEEK, KEY], update_when=_IS_NEWER)

    def __init__(self, table: Table, snapshot: DataFrame):
        super().__init__(table)
        seed_df = snapshot.selectExpr(
            *LEDGER_COLUMNS, "false is_deleted", "bigint(NULL) last_seq"
        )
        create_if_absent(
            table, seed_df.withColumn(ID_WEEK, id_week()), partition_by=[ID_WEEK]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        changes_df = get_latest_changes(
            batch_df, [*LEDGER_COLUMNS, "is_deleted", "change_seq"]
        )
        source_df = changes_df.withColumnRenamed("change_seq", "last_seq").withColumn(
            ID_WEEK, id_week()
        )
        merge_into(self.table, source_df, self._RULE)

    def read(self) -> DataFrame:
        return (
            self.table.read()
            .where("NOT is_deleted")
            .select(*LEDGER_COLUMNS, "last_seq")
        )


class ResentDates(StreamJob):
    """Overwrites date partitions from a stream of resends, on a table initialized from ``ledger``.

    A newer resend overwrites its partition, additional rows of the stored resend are appended, and
    a stale resend is skipped. Each row is tagged with its batch ID, so replays are skipped too.
    """

    def __init__(self, table: Table, ledger: DataFrame):
        super().__init__(table)
        seed_df = ledger.selectExpr(
            *LEDGER_COLUMNS, f"int(NULL) AS {RESEND_NO}", f"bigint(NULL) AS {BATCH_ID}"
        )
        create_if_absent(table, seed_df, partition_by=[DATE])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        tagged_df = batch_df.selectExpr(
            *LEDGER_COLUMNS, RESEND_NO, f"{batch_id}L AS {BATCH_ID}"
        )
        with pinned(tagged_df, self.table.spark) as source_df, self.table.exclusive():
            source_versions = self._newest_by_date(source_df)
            target_versions = self._newest_by_date(self.table.read(source_versions))
            dates_to_write = {
                date
                for date in source_versions
                if date not in target_versions
                or source_versions[date] > target_versions[date]
            }
            same_resend_dates = {
                date
                for date in target_versions
                if source_versions[date][0] == target_versions[date][0]
            }
            if dates_to_write:
                latest_df = get_latest_deliveries(
                    source_df.where(build_partition_filter([DATE], dates_to_write))
                )
                with StagedRewrite(self.table, [DATE]) as rewrite:
                    rewrite.stage(
                        rebalance_by_partition(
                            self.table.layout.in_order(latest_df), [DATE]
                        )
                    )
                    rewrite.record(clear=dates_to_write - same_resend_dates)
                    rewrite.publish()

    @staticmethod
    def _newest_by_date(df: DataFrame) -> dict[Partition, tuple[int, int]]:
        """Return the latest (resend number, batch ID) for each date partition with resent rows."""
        latest_df = (
            df.dropna(subset=RESEND_NO)
            .groupBy(DATE)
            .agg(F.max(F.struct(RESEND_NO, BATCH_ID)))
        )
        return {(date,): tuple(version) for date, version in latest_df.collect()}

    def read(self) -> DataFrame:
        return self.table.read().select(*LEDGER_COLUMNS, RESEND_NO)

"""Streaming jobs that maintain metrics on incoming data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reloadable.functions import money
from reloadable.functions.dates import (
    MICROS_PER_HOUR,
    is_calendar_date,
    utc_hour,
    utc_week,
)
from reloadable.operators.joins import lookup_join
from reloadable.operators.keys import BatchKeys
from reloadable.operators.merge import MergeRule, merge_into, merging
from reloadable.operators.writes import append_new, overwrite_table
from reloadable.orders import DATE, KEY
from reloadable.plans.summaries import compute_daily_totals_after_merge
from reloadable.sources.changes import get_latest_changes
from reloadable.storage import pinned
from reloadable.streaming.job import BATCH_ID, StreamJob
from reloadable.tables import Table
from reloadable.tables.partitions import collect_partitions


class LiveRevenue(StreamJob):
    """Maintains order count and revenue per date, using the latest version of each order.

    A companion table stores the latest versions. Every date that a batch affects is re-aggregated,
    which also removes a corrected order from its previous date. Orders without a valid date are
    grouped under null.
    """

    _RULE = MergeRule([KEY], update_when="source.change_seq > target.change_seq")

    def __init__(self, table: Table):
        super().__init__(table)
        table.ensure(f"{DATE} STRING, n_orders BIGINT, revenue {money.MONEY_TYPE}")
        self._orders = table.companion("orders")
        self._orders.ensure(
            f"{KEY} STRING, change_seq BIGINT, amount {money.MONEY_TYPE}, {DATE} STRING",
            partition_by=[DATE],
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        orders_df = get_latest_changes(
            batch_df, [KEY, "change_seq", "qty", "unit_price", DATE]
        ).select(
            KEY,
            "change_seq",
            money.line_amount().alias("amount"),
            F.when(is_calendar_date(DATE), F.col(DATE)).alias(DATE),
        )
        with merging(
            self._orders, orders_df, self._RULE
        ) as merge, self.table.exclusive():
            overwrite_table(
                self.table, compute_daily_totals_after_merge(merge, self.table.read())
            )

    def read(self) -> DataFrame:
        return self.table.read().withColumn("revenue", F.col("revenue").cast("double"))


class FeedVolume(StreamJob):
    """Counts rows, distinct changes and changes over an hour late, per UTC hour of ``changed_at``.

    A companion table records the batch in which each change was first seen. An hour's counts are
    incremented only if the batch ID exceeds the last one applied, so replays are idempotent.
    """

    _COUNTS = ("n_rows", "n_changes", "n_late")
    _RULE = MergeRule(
        ["hour_start"],
        update={BATCH_ID: f"source.{BATCH_ID}"}
        | {count: f"target.{count} + source.{count}" for count in _COUNTS},
        update_when=f"source.{BATCH_ID} > target.{BATCH_ID}",
    )

    def __init__(self, table: Table):
        super().__init__(table)
        table.ensure(
            "hour_start TIMESTAMP, n_rows BIGINT, n_changes BIGINT, n_late BIGINT,"
            f" {BATCH_ID} BIGINT"
        )
        self._seen = table.companion("seen")
        self._seen.ensure(
            f"change_seq BIGINT, hour_start TIMESTAMP, is_late BOOLEAN, {BATCH_ID} BIGINT,"
            " week STRING",
            partition_by=["week"],
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        delay_micros = F.unix_micros("received_at") - F.unix_micros("changed_at")
        changes_df = batch_df.where("changed_at IS NOT NULL").select(
            "change_seq",
            utc_hour("changed_at").alias("hour_start"),
            (delay_micros > MICROS_PER_HOUR).alias("is_late"),
            F.expr(f"{batch_id}L AS {BATCH_ID}"),
            utc_week("changed_at").alias("week"),
        )
        with pinned(changes_df, self.table.spark) as df:
            append_new(self._seen, df, ["week", "change_seq"])
            new_df = self._seen.read(collect_partitions(df, ["week"])).where(
                f"{BATCH_ID} = {batch_id}"
            )
            counts_df = (
                df.withColumn("is_new", F.lit(False))
                .unionByName(new_df.withColumn("is_new", F.lit(True)))
                .groupBy("hour_start", BATCH_ID)
                .agg(
                    F.expr("count_if(NOT is_new) AS n_rows"),
                    F.expr("count_if(is_new) AS n_changes"),
                    F.expr("count_if(is_new AND is_late) AS n_late"),
                )
            )
            merge_into(self.table, counts_df, self._RULE)

    def read(self) -> DataFrame:
        return self.table.read().drop(BATCH_ID)


def union_lines_and_manifests(
    lines_df: DataFrame, manifests_df: DataFrame
) -> DataFrame:
    """Union valid lines and manifests into the input of :class:`ExportRelease`."""
    valid_lines_df = lines_df.where("line_no >= 1").select("export_id", "line_no")
    valid_manifests_df = manifests_df.where("declared_lines >= 0").select(
        *ExportRelease.COLUMNS
    )
    return valid_lines_df.unionByName(valid_manifests_df, allowMissingColumns=True)


class ExportRelease(StreamJob):
    """Releases each export file once, when its manifest and all declared lines have arrived.

    Received line numbers are tracked in a bitmap, with one 64-bit word per row. Setting a bit is
    idempotent, and a very large file spans many rows instead of one oversized row. A file's rows
    are deleted on release, so state size depends only on the files that are still incomplete.
    """

    COLUMNS = ("export_id", "shop_id", "export_date", "declared_lines")

    _RULE = MergeRule([*COLUMNS, "word"], delete_flag="is_released", null_is_key=True)

    def __init__(self, table: Table):
        super().__init__(table)
        manifest_schema = "export_id BIGINT, shop_id BIGINT, export_date STRING, declared_lines BIGINT"
        table.ensure(manifest_schema)
        self.incomplete = table.companion("incomplete")
        self.incomplete.ensure(f"{manifest_schema}, word BIGINT, bits BIGINT")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        bitmap_df = batch_df.groupBy(
            *self.COLUMNS, F.expr("(line_no - 1) DIV 64 AS word")
        ).agg(F.expr("bit_or(shiftleft(1L, int((line_no - 1) & 63))) AS bits"))
        with pinned(bitmap_df, self.table.spark) as incoming_df:
            export_keys = BatchKeys(incoming_df, ["export_id"])
            union_df = incoming_df.unionByName(
                export_keys.matches(self.incomplete.read())
            )
            merged_df = union_df.groupBy(*self._RULE.keys).agg(
                F.bit_or("bits").alias("bits")
            )
            with pinned(merged_df) as state_df, pinned(
                self._ready(state_df)
            ) as complete_df:
                append_new(self.table, complete_df, ["export_id"])
                released_df = export_keys.matches(self.table.read()).selectExpr(
                    "export_id", "true is_released"
                )
                merge_into(
                    self.incomplete,
                    lookup_join(state_df, released_df, ["export_id"]),
                    self._RULE,
                )

    def read(self) -> DataFrame:
        return self.table.read()

    def _ready(self, state_df: DataFrame) -> DataFrame:
        manifests_df = state_df.where("word IS NULL").select(*self.COLUMNS).distinct()
        bitmap_df = (
            state_df.where("word IS NOT NULL")
            .groupBy("export_id", "word")
            .agg(F.bit_or("bits").alias("bits"))
        )
        remaining = "declared_lines - 64 * word"
        declared_mask = f"IF({remaining} >= 64, -1L, ~shiftleft(-1L, int(greatest({remaining}, 0))))"
        line_counts_df = (
            lookup_join(bitmap_df, manifests_df, ["export_id"], "inner")
            .groupBy("export_id")
            .agg(F.expr(f"sum(bit_count(bits & {declared_mask})) AS found"))
        )
        joined_df = manifests_df.join(line_counts_df, "export_id", "left")
        return joined_df.where("coalesce(found, 0) = declared_lines").drop("found")

"""Load the feed incrementally by arrival time, capturing late rows that a load by date would miss."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reloadable.functions.keys import ID_WEEK, id_week
from reloadable.functions.stamps import instant
from reloadable.operators.merge import MergeCounts, MergeRule, merge_into
from reloadable.operators.writes import append
from reloadable.orders import KEY
from reloadable.sources.changes import enforce_feed_schema, get_latest_changes
from reloadable.sources.inline import create_inline_df
from reloadable.tables import Table

log = logging.getLogger(__name__)

WATERMARK_SCHEMA = "cut_off TIMESTAMP, rows_taken BIGINT"

LATEST_CHANGE_MERGE_RULE = MergeRule(
    [ID_WEEK, KEY], update_when="source.change_seq > target.change_seq"
)


@dataclass(frozen=True)
class IncrementalLoadReport:
    """Feed rows read and merge counts for a run. Stale batch rows count as ``counts.unchanged``."""

    rows_taken: int
    counts: MergeCounts


def load_arrivals(
    table: Table, feed: DataFrame, cut_off: datetime
) -> IncrementalLoadReport:
    """Merge rows received between the latest watermark (inclusive) and ``cut_off`` (exclusive).

    The new watermark is written last. If a run fails before then, the retry reads the same rows.
    This is idempotent because only a newer change replaces a stored one.
    """
    feed = enforce_feed_schema(feed, ["received_at"]).withColumn(ID_WEEK, id_week())
    table.ensure(feed.schema, partition_by=[ID_WEEK])
    watermarks = table.companion("cut_offs")
    with watermarks.exclusive():
        watermarks.ensure(WATERMARK_SCHEMA)
        new_df = feed.where(
            _build_watermark_filter(watermarks)
            & (F.col("received_at") < instant(cut_off))
        )
        batch_df = get_latest_changes(new_df, feed.columns)
        row_count = new_df.count()
        counts = (
            merge_into(table, batch_df, LATEST_CHANGE_MERGE_RULE)
            if row_count
            else MergeCounts()
        )
        append(
            watermarks,
            create_inline_df(table.spark, [(cut_off, row_count)], WATERMARK_SCHEMA),
        )
    log.info("took %d rows into %s: %s", row_count, table, counts)
    return IncrementalLoadReport(row_count, counts)


def _build_watermark_filter(watermarks: Table) -> Column:
    ((micros,),) = watermarks.read().selectExpr("unix_micros(max(cut_off))").collect()
    return F.expr(
        "true" if micros is None else f"received_at >= timestamp_micros({micros})"
    )

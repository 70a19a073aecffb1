"""Load dates that the source has corrected and resent in full, with an increasing ``resend_no``."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reloadable.functions.stamps import stamp
from reloadable.operators.joins import lookup_join
from reloadable.operators.latest import filter_latest_version
from reloadable.operators.writes import overwrite_partitions, replace_partitions
from reloadable.orders import DATE, KEY, LOADED_AT
from reloadable.storage import checkpoint_df, pinned, written
from reloadable.tables import Table
from reloadable.tables.partitions import build_partition_filter, collect_partitions

RESEND_NO = "resend_no"
PUBLISHED = "published"


def get_latest_deliveries(resent: DataFrame) -> DataFrame:
    """Return all rows with the highest ``resend_no`` for each date."""
    return filter_latest_version(resent, [DATE], RESEND_NO)


def reprocess_resent_dates(
    table: Table, resent: DataFrame, run_time: datetime | None = None
) -> None:
    """Overwrite each resent date partition with its latest delivery, without validation."""
    batch_df = get_latest_deliveries(resent).drop(RESEND_NO)
    overwrite_partitions(table, stamp(batch_df, LOADED_AT, run_time))


def publish_valid_dates(
    table: Table, quarantine_table: Table, resent: DataFrame, min_row_ratio: float = 0.5
) -> DataFrame:
    """Validate each date's latest delivery, publish the valid ones, and quarantine the rest.

    Returns one row per resent date with its :func:`validate_deliveries` verdict and ``rows_after``.
    A date is removed from ``quarantine_table`` once a valid delivery for it is published.
    """
    with pinned(
        get_latest_deliveries(resent), table.spark
    ) as latest_df, table.exclusive():
        dates = collect_partitions(latest_df, [DATE])
        results_df = written(
            validate_deliveries(latest_df, table.read(dates), min_row_ratio)
        )
        valid_dates = collect_partitions(
            results_df.where(F.col("verdict") == PUBLISHED), [DATE]
        )

        invalid_df = latest_df.where(
            build_partition_filter([DATE], dates - valid_dates)
        )
        quarantined_df = lookup_join(
            invalid_df, results_df.select(DATE, "verdict"), [DATE]
        )
        quarantine_table.ensure(quarantined_df.schema, partition_by=[DATE])
        replace_partitions(quarantine_table, quarantined_df, dates)
        overwrite_partitions(
            table,
            latest_df.where(build_partition_filter([DATE], valid_dates)).drop(
                RESEND_NO
            ),
        )

        row_counts_df = (
            table.read(dates).groupBy(DATE).agg(F.count("*").alias("rows_after"))
        )
        return checkpoint_df(
            lookup_join(results_df, row_counts_df, [DATE]).fillna(0, "rows_after")
        )


def validate_deliveries(
    candidates_df: DataFrame, existing_df: DataFrame, min_row_ratio: float
) -> DataFrame:
    """Return a ``verdict`` per candidate date: the first failed check, or ``published`` if all pass.

    The verdict is ``too_few`` if the row count is below ``min_row_ratio`` times the number of
    distinct orders already stored for that date.
    """
    candidate_counts_df = candidates_df.groupBy(DATE, RESEND_NO).agg(
        F.count("*").alias("candidate_rows"),
        F.count(KEY).alias("keyed_rows"),
        F.count_distinct(KEY).alias("keys"),
    )
    existing_counts_df = existing_df.groupBy(DATE).agg(
        F.count_distinct(KEY).alias("known_orders")
    )
    verdict = (
        F.when(F.expr("keyed_rows < candidate_rows"), "null_key")
        .when(F.expr("keys < keyed_rows"), "repeated_key")
        .when(
            F.col("candidate_rows") < F.col("known_orders") * min_row_ratio, "too_few"
        )
        .otherwise(PUBLISHED)
    )
    return (
        lookup_join(candidate_counts_df, existing_counts_df, [DATE])
        .fillna(0, "known_orders")
        .select(
            DATE, RESEND_NO, "candidate_rows", "known_orders", verdict.alias("verdict")
        )
    )

"""Helpers for change logs, whose ``change_seq`` records may be late, duplicated or out of order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from reloadable.operators.latest import first_per_key, last_per_key
from reloadable.orders import BOOK_COLUMNS, KEY
from reloadable.sources.datasets import STREAM_SCHEMAS
from reloadable.tables.layout import require_same_columns


def enforce_feed_schema(
    feed_df: DataFrame, extra_required: Sequence[str] = ()
) -> DataFrame:
    """Validate the order feed and conform it to its declared schema before any write.

    Type mismatches and missing required columns raise an error. Missing optional columns are
    filled with nulls and undeclared columns are dropped, so the stored feed has a stable schema.
    """
    declared_schema = StructType.fromDDL(STREAM_SCHEMAS["order_feed"])
    expected_columns = {"change_seq", *BOOK_COLUMNS, *extra_required, *feed_df.columns}
    require_same_columns(
        StructType(
            [field for field in feed_df.schema if field.name in declared_schema.names]
        ),
        StructType(
            [field for field in declared_schema if field.name in expected_columns]
        ),
        "the feed cannot be loaded",
    )
    null_expr = "CAST(NULL AS {}) AS {}".format
    return feed_df.selectExpr(
        *(
            (
                f.name
                if f.name in expected_columns
                else null_expr(f.dataType.simpleString(), f.name)
            )
            for f in declared_schema
        )
    )


def get_latest_changes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``columns`` from each order's latest change, excluding null order IDs."""
    return last_per_key(
        _select_keyed_rows(df, columns), [KEY], ["change_seq"]
    ).selectExpr(*columns)


def get_earliest_changes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``columns`` from each order's earliest change, excluding null order IDs."""
    return first_per_key(
        _select_keyed_rows(df, columns), [KEY], ["change_seq"]
    ).selectExpr(*columns)


def deduplicate_changes(df: DataFrame) -> DataFrame:
    """Deduplicate on all columns, since a redelivered change is an exact copy of the original."""
    return df.distinct()


def _select_keyed_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    required_columns = dict.fromkeys([KEY, "change_seq", *columns])
    return df.where(f"{KEY} IS NOT NULL").selectExpr(*required_columns)

"""Select the first or latest version of each key's rows.

These use aggregations rather than window functions, so every task pre-aggregates its rows before
the shuffle and a key with many versions does not cause skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reloadable.functions.sql import quote, quoted, struct_of
from reloadable.operators.joins import lookup_join
from reloadable.storage import written


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key by the ``order_by`` columns; nulls sort first."""
    return _one_per_key(df, keys, order_by, "max_by")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key by the ``order_by`` columns; nulls sort first."""
    return _one_per_key(df, keys, order_by, "min_by")


def filter_latest_version(
    df: DataFrame, keys: Sequence[str], version_col: str
) -> DataFrame:
    """Keep each key's rows with the highest version, or all of them if every version is null."""
    latest_versions = df.groupBy(*quoted(keys)).agg(
        F.max(quote(version_col)).alias(version_col)
    )
    return lookup_join(df, written(latest_versions), [*keys, version_col], "left_semi")


def _one_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func: str
) -> DataFrame:
    columns = df.columns
    value_cols = [name for name in columns if name not in keys]
    selected_row = F.expr(
        f"{agg_func}({struct_of(value_cols)}, {struct_of(order_by)}) AS _chosen"
    )
    output_cols = [
        quote(name) if name in keys else f"_chosen.{quote(name)}" for name in columns
    ]
    return df.groupBy(*quoted(keys)).agg(selected_row).selectExpr(*output_cols)

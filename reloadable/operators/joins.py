"""Skew-tolerant joins. Join keys use null-safe equality by default."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reloadable.functions.sql import quote, quoted, struct_of

# A join side is broadcast only if its measured size is within this limit.
MAX_BROADCAST_BYTES = 16 * 2**20
_BYTES_PER_ROW = 32

_HOT_KEY_ROWS = 50_000
_SAMPLED_SHARE = 0.001


def broadcast_size(columns: Sequence[str]) -> Column:
    """Build an aggregate that estimates the broadcast size of ``columns`` in bytes."""
    return F.expr(
        f"coalesce(sum({_BYTES_PER_ROW} + octet_length(string({struct_of(columns)}))), 0)"
    )


def broadcast_if_small(
    side: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint if ``side`` is at most ``max_bytes``; otherwise leave it to be shuffled.

    Measuring the size scans it once, so it should already be materialized.
    """
    (n_bytes,) = side.agg(broadcast_size(side.columns)).first()
    return F.broadcast(side) if n_bytes <= max_bytes else side


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sample ``rows`` to find keys with too many rows for a single task.

    This is an estimate: use it to choose between plans that give the same result.
    """
    sample = rows.selectExpr(*quoted(keys)).sample(_SAMPLED_SHARE, seed=0)
    key_counts = sample.groupBy(*quoted(keys)).agg(F.count("*").alias("_rows"))
    return key_counts.where(F.col("_rows") >= _HOT_KEY_ROWS * _SAMPLED_SHARE).drop(
        "_rows"
    )


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` with one row per key, as a left, inner, semi or anti join.

    Adaptive query execution splits skewed partitions across tasks, but only for these join types
    and only if both sides come directly from a shuffle. A side that was just aggregated on the keys
    normally skips its shuffle, which disables skew handling. Null-safe equality hashes differently,
    which restores that small shuffle.
    """
    renamed, condition = _alias_join_keys(lookup, keys)
    return rows.join(renamed, condition, how).drop(*map(_right_key_alias, keys))


def anti_join(
    rows: DataFrame, target: DataFrame, keys: Sequence[str], nulls_equal: bool = True
) -> DataFrame:
    """Return the ``rows`` whose key is not in ``target``. ``rows`` should have one row per key.

    Disable ``nulls_equal`` for non-nullable keys to save a shuffle.
    """
    target_keys, condition = _alias_join_keys(
        target.selectExpr(*quoted(keys)), keys, nulls_equal
    )
    return rows.join(target_keys.distinct(), condition, "left_anti")


def full_outer_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Full outer join two DataFrames that each have one row per key, coalescing the join keys."""
    renamed, condition = _alias_join_keys(right, keys)
    coalesced_keys = {
        key: F.coalesce(quote(key), quote(_right_key_alias(key))) for key in keys
    }
    return (
        left.join(renamed, condition, "full")
        .withColumns(coalesced_keys)
        .drop(*map(_right_key_alias, keys))
    )


def _right_key_alias(key: str) -> str:
    return f"_other_{key}"


def _alias_join_keys(
    side: DataFrame, keys: Sequence[str], nulls_equal: bool = True
) -> tuple[DataFrame, Column]:
    equality_op = "<=>" if nulls_equal else "="
    condition = " AND ".join(
        f"{quote(key)} {equality_op} {quote(_right_key_alias(key))}" for key in keys
    )
    return side.withColumnsRenamed(
        {key: _right_key_alias(key) for key in keys}
    ), F.expr(condition)

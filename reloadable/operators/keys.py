"""Validate a batch's keys, and use them to prune table scans."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, IntegralType, LongType, StringType

from reloadable.errors import UnsafeKeysError
from reloadable.functions.sql import any_null, to_comparable, quote, quoted, struct_of
from reloadable.operators.joins import (
    MAX_BROADCAST_BYTES,
    broadcast_size,
    find_hot_keys,
    lookup_join,
)
from reloadable.tables.partitions import Partition, build_partition_values_sql

# The Bloom filter has at most this many rows of two 64-bit integers, or 16 MiB.
_FILTER_WORDS = 2**20
# Equal values of these types always have equal hashes, unlike collated strings, for example.
_HASHED_BY_VALUE = (StringType(), IntegerType(), LongType(), DateType())


class BatchKeys:
    """The keys of a batch, validated and profiled in one pass, for lookups in a large table.

    Null keys are rejected unless ``null_is_key`` is set, and duplicate keys if ``unique`` is set.

    Attributes:
        partitions: The batch's partitions if the partition columns are among the keys, else None.
    """

    def __init__(
        self,
        batch: DataFrame,
        keys: Sequence[str],
        partition_by: Sequence[str] = (),
        unique: bool = False,
        null_is_key: bool = False,
    ):
        self._names = keys
        self._keys = batch.selectExpr(*quoted(keys))
        range_key = next((key for key in keys if key not in partition_by), keys[0])
        has_partition_cols = set(partition_by) <= set(keys)

        key_counts = self._keys.groupBy(*quoted(keys)).agg(F.count("*").alias("_rows"))
        key_rows = key_counts if unique else self._keys.withColumn("_rows", F.lit(1))
        unsafe_condition = (
            "_rows > 1" if null_is_key else f"_rows > 1 OR {any_null(keys)}"
        )
        key_stats = _collect_key_stats(
            key_rows,
            keys,
            range_key,
            partition_by if has_partition_cols else (),
            unsafe_condition,
        )
        if violations := [
            group.offender.asDict() for group in key_stats if group.offender
        ]:
            raise UnsafeKeysError(
                f"the batch has null or repeated keys, such as {violations[0]}; see unsafe_keys()"
            )

        batch_partitions = {
            tuple(values) for group in key_stats for values in group.partitions
        }
        self.partitions: set[Partition] | None = (
            batch_partitions if has_partition_cols else None
        )
        self._few = sum(group.n_bytes for group in key_stats) <= MAX_BROADCAST_BYTES
        self._in_ranges = F.lit(True)
        if isinstance(batch.schema[range_key].dataType, StringType | IntegralType):
            column = F.col(quote(range_key))
            range_filters = (
                column.between(group.least, group.greatest) for group in key_stats
            )
            self._in_ranges = reduce(or_, range_filters, column.isNull())

    def matches(self, target: DataFrame) -> DataFrame:
        """Return exactly the ``target`` rows that match one of these keys.

        The key ranges are pushed down to the scan. Parquet keeps min/max statistics per row group,
        so when keys increase over time most of the older data is skipped.
        """
        keys = F.broadcast(self._keys) if self._few else self._keys.distinct()
        return lookup_join(
            target.where(self._in_ranges), keys, self._names, "left_semi"
        )

    def candidates(self, target: DataFrame) -> DataFrame:
        """Return the :meth:`matches`, plus any false positives that would take a shuffle to remove.

        A few old keys can widen the ranges to the whole table. Key sets too large to broadcast are
        therefore sent as a fixed-size Bloom filter, which drops most non-matching rows in the scan.
        """
        if self._few:
            return self.matches(target)
        pruned = target.where(self._in_ranges)
        if not all(field.dataType in _HASHED_BY_VALUE for field in self._keys.schema):
            return pruned
        key_hash = f"xxhash64({', '.join(quoted(self._names))})"
        word_index = f"({key_hash} & {_FILTER_WORDS - 1})"
        bitmask = " | ".join(
            f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
            for shift in (32, 40)
        )
        bloom_filter = self._keys.groupBy(F.expr(f"{word_index} AS _word")).agg(
            F.expr(f"bit_or({bitmask}) _bits")
        )
        might_contain = F.expr(f"_word = {word_index} AND (~_bits & ({bitmask})) = 0")
        return pruned.join(F.broadcast(bloom_filter), might_contain, "left_semi")

    def shuffle_evenly_with(self, target: DataFrame) -> bool:
        """Return whether a join with ``target`` needs a shuffle and has no hot keys to split."""
        return (
            not self._few
            and find_hot_keys(target.where(self._in_ranges), self._names).isEmpty()
        )


def unsafe_keys(source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that would cause a merge to reject ``source``.

    ``problem`` is ``null_key``, ``repeated`` for exact duplicate rows, or ``conflicting`` for rows
    that share a key but differ. ``n_versions`` counts the distinct rows among the key's ``n_rows``.
    """
    versions = source.selectExpr(
        *(
            f"{to_comparable(quote(f.name), f.dataType)} AS {quote(f.name)}"
            for f in source.schema
        )
    )
    problem = f"""CASE WHEN {any_null(keys)} THEN 'null_key'
                       WHEN n_versions > 1 THEN 'conflicting'
                       WHEN n_rows > 1 THEN 'repeated' END AS problem"""
    return (
        versions.groupBy(*quoted(source.columns))
        .agg(F.count("*").alias("_copies"))
        .groupBy(*quoted(keys))
        .agg(F.sum("_copies").alias("n_rows"), F.count("*").alias("n_versions"))
        .selectExpr(*quoted(keys), problem, "n_rows", "n_versions")
        .where("problem IS NOT NULL")
    )


def _collect_key_stats(
    df: DataFrame,
    keys: Sequence[str],
    range_key: str,
    partition_by: Sequence[str],
    unsafe_condition: str,
) -> list[Row]:
    """Collect the key range, broadcast size, partitions and first unsafe key of ``df``.

    String keys are grouped by first character, into at most 128 groups, so that a few padded or
    lowercased keys do not widen the range of all the others.
    """
    column = quote(range_key)
    is_string = isinstance(df.schema[range_key].dataType, StringType)
    return (
        df.groupBy(F.expr(f"least(ascii({column}), 127)" if is_string else "true"))
        .agg(
            F.expr(f"min({column}) AS least"),
            F.expr(f"max({column}) AS greatest"),
            broadcast_size(keys).alias("n_bytes"),
            F.expr(
                f"collect_set({build_partition_values_sql(partition_by)}) AS partitions"
            ),
            F.expr(f"min(IF({unsafe_condition}, {struct_of(keys)}, NULL)) AS offender"),
        )
        .collect()
    )

"""Row numbers, running sums and lag/lead over groups of any size.

A window function sorts each group in a single task, which fails when a key is heavily skewed or
when the group is the whole table. This module first range-partitions such groups into slices of
roughly equal size. Windows run within each slice, and the values carried over between slices come
from a lookup table with at most one row per slice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from reloadable.functions.sql import quote, quoted, struct_of
from reloadable.operators.joins import lookup_join
from reloadable.storage import checkpoint_df, written

SLICE = "_slice"
MAX_GROUP_ROWS = 100_000

# Number of low bits in monotonically_increasing_id() that hold the row index within a partition.
_ROW_BITS = 33


@dataclass(frozen=True)
class OrderedGroups:
    """Groups defined by ``keys`` and sorted by ``order``, which must be unique within each group.

    Use the ``with_`` methods inside a function passed to :meth:`transform`.
    """

    keys: Sequence[str]
    order: Sequence[str]
    max_group_rows: int = MAX_GROUP_ROWS

    def transform(
        self, df: DataFrame, func: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply ``func``, which may filter rows and add columns, to all groups.

        It is called once for groups that fit in a task, and again for larger groups after slicing.
        """
        sizes_df = df.groupBy(*quoted(self.keys)).agg(F.count("*").alias("_rows"))
        large_groups_df = written(sizes_df.where(F.col("_rows") > self.max_group_rows))
        if large_groups_df.isEmpty():
            return func(df)
        partitioned_df = lookup_join(
            df, large_groups_df, self.keys, "left_semi"
        ).repartitionByRange(*quoted([*self.keys, *self.order]))
        sliced_df = func(
            written(partitioned_df.withColumn(SLICE, F.spark_partition_id()))
        )
        unsliced_df = func(lookup_join(df, large_groups_df, self.keys, "left_anti"))
        return unsliced_df.unionByName(sliced_df.drop(SLICE))

    def with_running_sum(self, df: DataFrame, value: Column, name: str) -> DataFrame:
        """Add column ``name``: the group's inclusive running sum of ``value``, with nulls as 0."""
        value = F.coalesce(value, F.lit(0))
        window = self._within_slice(df).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        local_sum = F.sum(value).over(window)
        if SLICE not in df.columns:
            return df.withColumn(name, local_sum)
        preceding_slices = self._across_slices().rowsBetween(
            Window.unboundedPreceding, -1
        )
        joined_df = self._with_carry(
            df, F.sum(value), F.sum("_summary").over(preceding_slices)
        )
        return joined_df.withColumn(
            name, local_sum + F.coalesce("_carry", F.lit(0))
        ).drop("_carry")

    def with_previous(self, df: DataFrame, column: str, name: str) -> DataFrame:
        """Add ``name``: a struct of the previous row's ``column``; null for a group's first row."""
        return self._with_neighbour(df, column, name, step=1)

    def with_next(self, df: DataFrame, column: str, name: str) -> DataFrame:
        """Add ``name``: a struct of the next row's ``column``; null for a group's last row."""
        return self._with_neighbour(df, column, name, step=-1)

    def _with_neighbour(
        self, df: DataFrame, column: str, name: str, step: int
    ) -> DataFrame:
        value = F.struct(quote(column))
        local_lag = F.lag(value, step).over(self._within_slice(df))
        if SLICE not in df.columns:
            return df.withColumn(name, local_lag)
        boundary = (F.max_by if step > 0 else F.min_by)(
            value, F.expr(struct_of(self.order))
        )
        joined_df = self._with_carry(
            df, boundary, F.lag("_summary", step).over(self._across_slices())
        )
        return joined_df.withColumn(name, F.coalesce(local_lag, "_carry")).drop(
            "_carry"
        )

    def _with_carry(
        self, df: DataFrame, summary_expr: Column, carry_expr: Column
    ) -> DataFrame:
        slice_keys = [*self.keys, SLICE]
        carry_df = (
            df.groupBy(*quoted(slice_keys))
            .agg(summary_expr.alias("_summary"))
            .select(*quoted(slice_keys), carry_expr.alias("_carry"))
            .where("_carry IS NOT NULL")
        )
        # Safe to broadcast: only one group can span each slice boundary, so there are fewer
        # carry-over rows than shuffle partitions regardless of data size.
        return lookup_join(df, F.broadcast(carry_df), slice_keys)

    def _within_slice(self, df: DataFrame) -> WindowSpec:
        slice_keys = [*self.keys, SLICE] if SLICE in df.columns else self.keys
        return Window.partitionBy(*quoted(slice_keys)).orderBy(*quoted(self.order))

    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(*quoted(self.keys)).orderBy(SLICE)


def with_global_row_number(
    df: DataFrame, order: Sequence[str], name: str = "row_no"
) -> DataFrame:
    """Sort all rows by ``order``, nulls first, and number them from 1 without gaps.

    Tied rows get consecutive numbers and can be split across slices, however many there are.
    """
    sort_cols = [*quoted(order), "_tie_breaker"]
    indexed_df = checkpoint_df(
        df.withColumn("_tie_breaker", F.monotonically_increasing_id())
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("_place", F.monotonically_increasing_id())
        .drop("_tie_breaker")
    ).withColumn(SLICE, F.shiftright("_place", _ROW_BITS))
    # Only one count per shuffle partition is collected to the driver.
    slice_sizes = dict(indexed_df.groupBy(SLICE).count().collect())
    offsets, next_offset = [], 1
    for slice_id in range(max(slice_sizes, default=0) + 1):
        offsets.append(f"{next_offset}L")
        next_offset += slice_sizes.get(slice_id, 0)
    row_number = (
        f"array({', '.join(offsets)})[int({SLICE})] + (_place & {2**_ROW_BITS - 1})"
    )
    return indexed_df.selectExpr(f"{row_number} AS {quote(name)}", *quoted(df.columns))


def lower_median(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    name: str,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Compute the exact median of ``column`` per key, taking the lower of two middle values.

    Nulls are ignored. Spark's exact percentile holds a group's values in a single task's memory,
    so this uses cumulative counts of the distinct values instead.
    """
    non_null_df = df.where(f"{quote(column)} IS NOT NULL")
    counts_df = written(
        non_null_df.groupBy(*quoted([*keys, column])).agg(F.count("*").alias("_count"))
    )
    sizes_df = counts_df.groupBy(*quoted(keys)).agg(F.sum("_count").alias("_size"))
    groups = OrderedGroups(keys, [column], max_group_rows)
    ranked_df = groups.transform(
        counts_df,
        lambda subset_df: groups.with_running_sum(subset_df, F.col("_count"), "_rank"),
    )
    upper_half_df = lookup_join(ranked_df, sizes_df, keys).where("2 * _rank >= _size")
    return upper_half_df.groupBy(*quoted(keys)).agg(F.min(quote(column)).alias(name))

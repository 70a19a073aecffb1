"""Find overlapping intervals and sessionize rows, without comparing all pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reloadable.functions.dates import MICROS_PER_SECOND, epoch_period_index
from reloadable.functions.sql import quote, quoted
from reloadable.operators.joins import lookup_join
from reloadable.operators.ordered import MAX_GROUP_ROWS, OrderedGroups
from reloadable.storage import written

_PARTNERS_PER_STEP = 4096


def find_overlapping_pairs(
    intervals: DataFrame,
    keys: Sequence[str],
    id_col: str,
    start_col: str,
    end_col: str,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Find pairs of overlapping half-open intervals with equal keys.

    Returns the keys, then the ``id_col``, ``start_col`` and ``end_col`` of the interval that starts
    first, then those of the other with the prefix ``later_``. ``id_col`` values must be unique.
    An empty interval overlaps nothing.

    With a key's intervals numbered by start, those that start within a given interval form a
    contiguous range. Pairs are generated directly from it, so the cost scales with the result size.
    """
    interval_cols = [id_col, start_col, end_col]
    columns = quoted([*keys, *interval_cols])
    # On ties an end sorts before a start, so adjacent intervals do not count as overlapping.
    endpoints = intervals.where(f"{quote(start_col)} < {quote(end_col)}").selectExpr(
        *columns,
        f"stack(2, {quote(start_col)}, 1, {quote(end_col)}, 0) AS (_moment, _opens)",
    )
    timeline = OrderedGroups(keys, ["_moment", "_opens", id_col], max_group_rows)
    start_counts = timeline.transform(
        endpoints,
        lambda part: timeline.with_running_sum(part, F.col("_opens"), "_begun"),
    )
    index_ranges = written(
        start_counts.groupBy(*columns).agg(
            F.expr("min(_begun) _number"), F.expr("max(_begun) _last")
        )
    )
    chunk_starts = (
        f"explode(sequence(_number + 1, _last, {_PARTNERS_PER_STEP})) AS _from"
    )
    overlap_indexes = f"explode(sequence(_from, least(_from + {_PARTNERS_PER_STEP - 1}, _last))) _number"
    earlier = (
        index_ranges.where("_last > _number")
        .selectExpr(*columns, "_last", chunk_starts)
        .hint("rebalance")
        .selectExpr(*columns, overlap_indexes)
    )
    later = index_ranges.drop("_last").withColumnsRenamed(
        {name: f"later_{name}" for name in interval_cols}
    )
    return lookup_join(earlier, later, [*keys, "_number"], "inner").drop("_number")


def with_session_number(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    max_gap_seconds: int,
    output_col: str,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Number each key's sessions: runs of consecutive rows at most ``max_gap_seconds`` apart.

    Rows are first aggregated into time buckets of that length. All rows in a bucket share a
    session, so only the buckets need sorting, however many rows the session has.
    """
    max_gap_micros = max_gap_seconds * MICROS_PER_SECOND
    micros = F.unix_micros(quote(time_col))
    bucketed = df.withColumn("_cell", epoch_period_index(time_col, max_gap_micros))
    buckets = bucketed.groupBy(*quoted(keys), "_cell").agg(
        F.min(micros).alias("_first"), F.max(micros).alias("_last")
    )
    timeline = OrderedGroups(keys, ["_cell"], max_group_rows)

    def number_sessions(part: DataFrame) -> DataFrame:
        is_session_start = F.expr(
            f"IF(_first - _before._last <= {max_gap_micros}, 0, 1)"
        )
        lagged = timeline.with_previous(part, "_last", "_before")
        return timeline.with_running_sum(lagged, is_session_start, output_col)

    bucket_keys = [*keys, "_cell"]
    sessions = timeline.transform(buckets, number_sessions).selectExpr(
        *quoted([*bucket_keys, output_col])
    )
    return lookup_join(bucketed, sessions, bucket_keys).drop("_cell")

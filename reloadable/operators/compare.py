"""Compare a loaded table with its source: as multisets of rows, by key, or by fingerprint."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, VariantType

from reloadable.functions.sql import quote, quoted, struct_of
from reloadable.operators.joins import full_outer_join

_HASH_SEEDS = (1, 2)


def multiset_difference(
    target: DataFrame, source: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return each combination of ``columns`` whose ``target_copies`` and ``source_copies`` differ.

    The result is empty exactly when both sides are the same multiset of rows. It takes one shuffle,
    with identical rows pre-aggregated on the map side.
    """
    compare_cols = quoted(columns)
    return (
        target.selectExpr(*compare_cols, "true AS _in_target")
        .union(source.selectExpr(*compare_cols, "false"))
        .groupBy(*compare_cols)
        .agg(
            F.expr("count_if(_in_target) AS target_copies"),
            F.expr("count_if(NOT _in_target) AS source_copies"),
        )
        .where("target_copies != source_copies")
    )


def classify_keys(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    compare_cols: Sequence[str],
) -> DataFrame:
    """Dry-run a merge: return every key with its ``kind`` and its number of ``target_copies``.

    ``kind`` is ``source_only``, ``target_only``, ``matched_changed`` if any matching target row
    differs from the source row in ``compare_cols``, or else ``matched_equal``. The source must have
    one row per key. Null keys never match.
    """
    values = struct_of(compare_cols)
    # All target rows for a key equal the source row exactly when their min and max both do.
    target_stats = target.groupBy(*quoted(keys)).agg(
        F.expr("count(*) AS _copies"),
        F.expr(f"min({values}) AS _least"),
        F.expr(f"max({values}) AS _greatest"),
    )
    source_values = source.selectExpr(*quoted(keys), f"{values} AS _offered")
    kind = """CASE WHEN _copies IS NULL THEN 'source_only'
                   WHEN _offered IS NULL THEN 'target_only'
                   WHEN _least = _offered AND _greatest = _offered THEN 'matched_equal'
                   ELSE 'matched_changed' END AS kind"""
    return target_stats.join(source_values, list(keys), "full").selectExpr(
        *quoted(keys), kind, "coalesce(_copies, 0) AS target_copies"
    )


def compute_group_fingerprints(
    df: DataFrame, group_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return ``n_rows`` and an order-independent ``fingerprint`` of ``columns`` for each group.

    The fingerprint is the row count and two sums of independent 64-bit row hashes. A sum ignores
    row order, and unlike XOR it does not cancel out duplicate rows. Only one partial aggregate per
    task and group is shuffled. It detects accidental changes, not deliberate tampering.
    """
    return df.groupBy(*quoted(group_by)).agg(
        F.count("*").alias("n_rows"), fingerprint(df, columns).alias("fingerprint")
    )


def fingerprint(df: DataFrame, columns: Sequence[str]) -> Column:
    """Build the :func:`compute_group_fingerprints` aggregate, for use with others over ``df``."""
    hash_inputs = ", ".join(_null_safe_hash_input(df, name) for name in columns)
    sums = [
        f"sum(CAST(xxhash64({seed}, {hash_inputs}) AS DECIMAL(38, 0)))"
        for seed in _HASH_SEEDS
    ]
    return F.expr(f"concat_ws(':', count(*), {', '.join(sums)})")


def compare_groups(
    target: DataFrame,
    source: DataFrame,
    group_by: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Return both sides' row counts and fingerprints per group, with a ``verdict``.

    The verdict is ``missing`` (source only), ``orphan`` (target only), ``equal`` or
    ``different``.
    """
    sides = [
        compute_group_fingerprints(df, group_by, columns).withColumnsRenamed(
            {"n_rows": f"{side}_rows", "fingerprint": f"{side}_fingerprint"}
        )
        for side, df in (("target", target), ("source", source))
    ]
    verdict = """CASE WHEN target_fingerprint IS NULL THEN 'missing'
                      WHEN source_fingerprint IS NULL THEN 'orphan'
                      WHEN target_fingerprint = source_fingerprint THEN 'equal'
                      ELSE 'different' END"""
    joined = full_outer_join(*sides, group_by).fillna(0, ["target_rows", "source_rows"])
    return joined.withColumn("verdict", F.expr(verdict))


def _null_safe_hash_input(df: DataFrame, name: str) -> str:
    """Encode a column's nulls explicitly, because Spark's hash skips nulls at any depth."""
    data_type = df.schema[name].dataType
    is_scalar = isinstance(data_type, AtomicType) and not isinstance(
        data_type, VariantType
    )
    value = quote(name) if is_scalar else f"to_json({quote(name)})"
    return f"{quote(name)} IS NULL, {value}"

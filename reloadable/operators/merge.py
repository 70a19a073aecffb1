"""Keyed upserts and deletes on Parquet tables, which have no ``MERGE`` statement.

A merge materializes its source and rejects null or duplicate keys. It then compares the source
with the table, reading only the required columns and key ranges, and records each change with its
file and row index. Only files with changes are rewritten, and new keys are appended. The cost
therefore scales with the size of the change, and rerunning a merge writes nothing.

A large source is joined to the table with a full outer join, which shuffles each side once. That
join type supports neither broadcasting a small source nor splitting a skewed target key, so those
cases use a left join plus an anti join.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from reloadable.errors import LoadError
from reloadable.functions.sql import columns_equal, to_comparable, quote, quoted
from reloadable.operators.joins import MAX_BROADCAST_BYTES, anti_join
from reloadable.operators.keys import BatchKeys
from reloadable.storage import DENSE_CODEC, StoragePath, pinned
from reloadable.tables import Partition, Table
from reloadable.tables.layout import (
    TableLayout,
    rebalance_by_partition,
    require_same_columns,
)
from reloadable.tables.partitions import build_partition_values_sql
from reloadable.tables.staging import StagedRewrite
from reloadable.tables.table import FILE, PLACE, ROW_IN_FILE

_NEW_FILE_ROWS = 1_000_000
# Minimum row count that justifies a separate output file.
_OWN_FILE_ROWS = 50_000
_BYTES_PER_VALUE = 8

# Each file's changed rows are tracked in a bitmap, whose words are grouped into blocks.
_WORD_ROWS, _WORD_BYTES = 64, 9
_BLOCK_ROWS, _BLOCK_BYTES = 64 * _WORD_ROWS, 96


@dataclass(frozen=True)
class MergeRule:
    """Match, update and delete rules for a merge. New keys are always inserted with all columns.

    Attributes:
        keys: The join key columns. Target rows with duplicate keys are all treated the same way.
            Including the partition columns enables partition pruning.
        update: The columns to copy from the source on a match, or a mapping from column to a SQL
            expression over ``source`` and ``target``. Defaults to all columns.
        update_when: A SQL condition over ``source`` and ``target`` that an update must meet.
        delete_flag: A boolean source column that marks keys for deletion. It is never stored.
        delete_missing: A condition on the target's columns. Target rows that meet it and have no
            source match are deleted; ``lit(True)`` fully syncs the target to the source.
        null_is_key: Use null-safe key equality. Otherwise null source keys are rejected, because
            they would never match and every rerun would insert them again.
    """

    keys: Sequence[str]
    update: Sequence[str] | Mapping[str, str] | None = None
    update_when: str = "true"
    delete_flag: str | None = None
    delete_missing: Column | None = None
    null_is_key: bool = False

    def __post_init__(self) -> None:
        if isinstance(self.keys, str) or not self.keys:
            raise ValueError("a merge needs a list of one or more key columns")

    @property
    def doomed(self) -> Column:
        """Whether a source row is flagged for deletion. Never evaluates to null."""
        return F.expr(
            f"{quote(self.delete_flag)} IS TRUE" if self.delete_flag else "false"
        )

    def assignments(self, schema: StructType) -> dict[str, str]:
        """Map each updated column to the SQL expression for its new value."""
        updatable_cols = [name for name in schema.names if name not in self.keys]
        update_cols = updatable_cols if self.update is None else list(self.update)
        if invalid_cols := [name for name in update_cols if name not in updatable_cols]:
            raise LoadError(
                f"a merge cannot update the key or unknown columns {invalid_cols}"
            )
        if not isinstance(self.update, Mapping):
            return {name: f"source.{quote(name)}" for name in update_cols}
        return {
            name: f"CAST({expr} AS {schema[name].dataType.simpleString()})"
            for name, expr in self.update.items()
        }

    def sets_whole_rows(self, layout: TableLayout) -> bool:
        """Return whether an update sets every column other than the key and partition columns."""
        covered_cols = {
            *self.keys,
            *layout.partition_by,
            *self.assignments(layout.schema),
        }
        return covered_cols.issuperset(layout.columns)


@dataclass(frozen=True)
class MergeCounts:
    """Target row counts by merge outcome. ``unchanged`` rows matched but were not modified."""

    inserted: int = 0
    updated: int = 0
    unchanged: int = 0
    deleted: int = 0

    @property
    def matched(self) -> int:
        return self.updated + self.unchanged


@dataclass(frozen=True)
class PreparedMerge:
    """A merge that is computed but not yet published.

    ``partitions`` holds the changed partitions, and ``new_rows()`` reads their full new contents.
    """

    source: DataFrame
    partitions: frozenset[Partition]
    counts: MergeCounts
    new_rows: Callable[[], DataFrame]


def merged(target: DataFrame, source: DataFrame, rule: MergeRule) -> DataFrame:
    """Return the result of merging ``source`` into ``target``. Source keys must be unique."""
    exprs = _updated_values(target.columns, rule.assignments(target.schema))
    retained_df = _join_with_outcome(target, source, rule, target.schema).where(
        "_outcome != 'deleted'"
    )
    inserts_df = _find_rows_to_insert(target, source, rule).selectExpr(
        *quoted(target.columns)
    )
    return retained_df.selectExpr(*exprs).union(inserts_df)


def merge_into(table: Table, source: DataFrame, rule: MergeRule) -> MergeCounts:
    """Merge ``source`` into the table. If validation fails, the table is left unchanged."""
    with merging(table, source, rule) as merge:
        counts = merge.counts
    return counts


@contextmanager
def merging(
    table: Table, source: DataFrame, rule: MergeRule
) -> Iterator[PreparedMerge]:
    """Prepare a merge, yield while the table still has its old rows, then publish.

    Update derived data inside the ``with`` block. If the run fails there, nothing is published,
    so a retry detects the same changes and updates both the table and the derived data.
    """
    _validate_merge(table, source, rule)
    partition_by = table.layout.partition_by
    with pinned(source, table.spark, DENSE_CODEC) as batch:
        keys = BatchKeys(
            batch, rule.keys, partition_by, unique=True, null_is_key=rule.null_is_key
        )
        with (
            table.exclusive(),
            pinned(
                _differences(table, batch, keys, rule), codec=DENSE_CODEC
            ) as diff_df,
            StagedRewrite(table, partition_by) as rewrite,
        ):
            changes = _MergeChanges(table, diff_df, rule)
            if not changes.partitions:
                yield PreparedMerge(
                    batch, frozenset(), changes.counts, lambda: table.read(())
                )
                return
            rewrite.stage(changes.new_files(), sort_by=rule.keys)
            yield PreparedMerge(
                batch,
                changes.partitions,
                changes.counts,
                lambda: rewrite.read().unionByName(changes.untouched_rows()),
            )
            rewrite.record(*changes.replaced())
            rewrite.publish()


class _MergeChanges:
    """A merge's materialized :func:`_differences`. Collects one summary row per affected file."""

    def __init__(self, table: Table, diff_df: DataFrame, rule: MergeRule):
        self._table = table
        self._differences = diff_df
        self._keys = rule.keys
        self._assigned = list(rule.assignments(table.layout.schema))
        self._whole_rows = rule.sets_whole_rows(table.layout)
        new_partition = F.expr(build_partition_values_sql(table.layout.partition_by))
        summary_df = diff_df.groupBy("_outcome", FILE, "_came_from").agg(
            F.count("*"), F.max(ROW_IN_FILE), F.collect_set(new_partition)
        )
        counts, output_partitions = Counter(), set()
        self._files: dict[Partition, set[str]] = defaultdict(set)
        # Per affected file: the changed row count, and the row count through the last changed row.
        self._n_changed = Counter()
        self._n_spanned = Counter()
        self._n_updated: Counter[Partition] = Counter()
        for (
            outcome,
            file,
            old_partition,
            n_rows,
            last_row,
            new_partitions,
        ) in summary_df.collect():
            counts[outcome] += n_rows
            if outcome in ("inserted", "updated"):
                output_partitions.update(map(tuple, new_partitions))
            if file is not None:
                self._files[tuple(old_partition)].add(file)
                self._n_changed[file] += n_rows
                self._n_spanned[file] = max(self._n_spanned[file], last_row + 1)
            if outcome == "updated":
                self._n_updated[tuple(old_partition)] += n_rows
        self.counts = MergeCounts(**counts)
        self.partitions = frozenset(output_partitions | set(self._files))

    def new_files(self) -> DataFrame:
        """Return the merged rows of affected files plus the inserts, repartitioned for writing."""
        layout = self._table.layout
        df = self._noted_rows("inserted")
        unshuffled = self._files_to_keep_apart()
        if self._files and self._whole_rows:
            unchanged_df = self._remaining_rows(self._n_changed.keys() - unshuffled)
            df = unchanged_df.union(self._updated_rows()).union(df)
        elif self._files:
            df = self._edited_rows().union(df)
        if layout.partition_by:
            df = rebalance_by_partition(layout.in_order(df), layout.partition_by)
            return (
                df.union(layout.in_order(self._remaining_rows(unshuffled)))
                if unshuffled
                else df
            )
        # Cluster by key range so that later merges can skip most files and rewrite only a few.
        n_files = len(self._files.get((), ())) + math.ceil(
            self.counts.inserted / _NEW_FILE_ROWS
        )
        return layout.in_order(
            df.repartitionByRange(n_files, *quoted(self._keys), ROW_IN_FILE)
        )

    def untouched_rows(self) -> DataFrame:
        """Return the rows in changed partitions whose files are not rewritten."""
        return (
            self._table.read_placed(self.partitions)
            .where(~self._is_touched())
            .drop(*PLACE)
        )

    def replaced(self) -> tuple[list[Partition], list[str]]:
        """Return the fully rewritten partitions, and the affected files in other partitions."""
        full_partitions, file_uris = [], []
        table_root = StoragePath(self._table.spark, self._table.layout.location)
        for partition, files in self._files.items():
            paths = [
                StoragePath(table_root.spark, unquote(file), table_root)
                for file in files
            ]
            if paths[0].parent.data_names() == {path.name for path in paths}:
                full_partitions.append(partition)
            else:
                file_uris += [path.uri for path in paths]
        return full_partitions, file_uris

    def _noted_rows(self, outcome: str) -> DataFrame:
        outcome_df = self._differences.where(F.col("_outcome") == outcome)
        return outcome_df.selectExpr(*quoted(self._table.layout.columns), ROW_IN_FILE)

    def _updated_rows(self) -> DataFrame:
        """Return the updated rows, repartitioned if most belong to one table partition.

        Spark can split a skewed shuffle partition only along map task boundaries.
        """
        df = self._noted_rows("updated")
        max_updates = max(self._n_updated.values(), default=0)
        is_skewed = max_updates > max(
            self.counts.updated / 2, _estimate_rows_per_task(self._table)
        )
        if self._table.layout.partition_by and is_skewed:
            return df.repartition(
                int(self._table.spark.conf.get("spark.sql.shuffle.partitions"))
            )
        return df

    def _files_to_keep_apart(self) -> set[str]:
        """Return the files whose unchanged rows are rewritten without a shuffle.

        A file qualifies if its unchanged rows and its partition's updated rows are each numerous
        enough to justify a separate output file.
        """
        if not (self._whole_rows and self._table.layout.partition_by):
            return set()
        return {
            file
            for partition, files in self._files.items()
            if self._n_updated[partition] >= _OWN_FILE_ROWS
            for file in files
            if self._n_spanned[file] - self._n_changed[file] >= _OWN_FILE_ROWS
        }

    def _remaining_rows(self, files: Collection[str]) -> DataFrame:
        """Return the rows in the given affected files that are neither updated nor deleted.

        At one bit per row, the bitmap for a few hundred million rows is small enough to broadcast.
        """
        file_hash = f"xxhash64({FILE})"
        block = f"{ROW_IN_FILE} DIV {_BLOCK_ROWS}"
        word = f"tinyint({ROW_IN_FILE} % {_BLOCK_ROWS} DIV {_WORD_ROWS})"
        bit = f"shiftleft(1L, int({ROW_IN_FILE} % {_WORD_ROWS}))"
        bitmap_df = (
            self._differences.where(f"{FILE} IS NOT NULL")
            .selectExpr(
                f"{file_hash} AS _of",
                f"{block} AS _block",
                f"{word} AS _word",
                f"{bit} _bit",
            )
            .groupBy("_of", "_block", "_word")
            .agg(F.expr("bit_or(_bit) AS _bits"))
            .groupBy("_of", "_block")
            .agg(
                F.expr("map_from_entries(collect_list(struct(_word, _bits))) AS _words")
            )
        )
        bitmap_bytes = sum(
            unit_bytes * min(n_changed, math.ceil(self._n_spanned[file] / unit_rows))
            for file, n_changed in self._n_changed.items()
            for unit_rows, unit_bytes in (
                (_WORD_ROWS, _WORD_BYTES),
                (_BLOCK_ROWS, _BLOCK_BYTES),
            )
        )
        if bitmap_bytes <= MAX_BROADCAST_BYTES:
            bitmap_df = F.broadcast(bitmap_df)
        is_set = f"(try_element_at(_words, {word}) & {bit}) != 0"
        return (
            self._table.read_placed(list(self._files))
            .where(F.col(FILE).isin(list(files)))
            .join(
                bitmap_df,
                F.expr(f"_of = {file_hash} AND _block = {block} AND {is_set}"),
                "left_anti",
            )
            .selectExpr(*quoted(self._table.layout.columns), ROW_IN_FILE)
        )

    def _edited_rows(self) -> DataFrame:
        """Return the rows of the affected files with updates and deletes applied.

        The diff is materialized, so Spark knows its size and can broadcast it when it is small.
        """
        # Hash the paths: long strings with a shared prefix are slow to sort and large to broadcast.
        hashed_file = {FILE: F.xxhash64(FILE)}
        edits_df = self._differences.where(f"{FILE} IS NOT NULL").withColumns(
            hashed_file
        )
        edits_df = edits_df.selectExpr(
            *PLACE, "_outcome", *quoted(self._assigned)
        ).alias("edit")
        assignments = {name: f"edit.{quote(name)}" for name in self._assigned}
        return (
            self._table.read_placed(list(self._files))
            .where(self._is_touched())
            .withColumns(hashed_file)
            .alias("target")
            .join(edits_df, list(PLACE), "left")
            .where("NOT _outcome <=> 'deleted'")
            .selectExpr(
                *_updated_values(self._table.layout.columns, assignments), ROW_IN_FILE
            )
        )

    def _is_touched(self) -> Column:
        return F.col(FILE).isin(
            [file for files in self._files.values() for file in files]
        )


def _estimate_rows_per_task(table: Table) -> float:
    """Estimate how many of the table's rows fit in the AQE advisory partition size."""
    advisory_size = table.spark.conf.get(
        "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    )
    number, unit = re.search("([0-9]+)([kmgtp]?)", advisory_size.lower()).groups()
    n_bytes = int(number) * 1024 ** "bkmgtp".index(unit or "b")
    return n_bytes / (_BYTES_PER_VALUE * len(table.layout.columns))


def _validate_merge(table: Table, source: DataFrame, rule: MergeRule) -> None:
    layout = table.layout
    flag_fields = (
        [StructField(rule.delete_flag, BooleanType())] if rule.delete_flag else []
    )
    expected_schema = StructType(layout.schema.fields + flag_fields)
    require_same_columns(
        source.schema, expected_schema, f"the source does not fit {table}"
    )
    # Anything but the source's value could move the row to another partition on every rerun.
    update_exprs = rule.update if isinstance(rule.update, Mapping) else {}
    for name, expr in update_exprs.items():
        if name in layout.partition_by and expr.replace("`", "") != f"source.{name}":
            raise LoadError(
                f"the partition column '{name}' can only take the source's value"
            )


def _differences(
    table: Table, source: DataFrame, keys: BatchKeys, rule: MergeRule
) -> DataFrame:
    """Compute the merge's row-level diff, with an ``_outcome`` column and the table's columns.

    Inserts include all values. Updates include the new values and the partition columns, plus the
    key for full-row updates. Updates and deletes also record the original file, row index and
    partition (``_came_from``). Unchanged matches keep only their outcome, for counting.
    """
    layout = table.layout
    scanned_df = table.read_placed(keys.partitions)
    target_df = candidates_df = keys.candidates(scanned_df)
    if rule.delete_missing is not None:
        out_of_scope_df = candidates_df.where(
            ~F.coalesce(rule.delete_missing, F.lit(False))
        )
        target_df = (
            table.read_placed().where(rule.delete_missing).union(out_of_scope_df)
        )

    base_cols = layout.columns if rule.sets_whole_rows(layout) else layout.partition_by
    updates = {name: f"target.{quote(name)}" for name in base_cols} | rule.assignments(
        layout.schema
    )
    origin = {name: f"target.{name}" for name in PLACE}
    origin["_came_from"] = build_partition_values_sql(layout.partition_by, "target")
    exprs = {
        name: f"IF(_outcome IN ({outcomes}), {expr}, NULL)"
        for outcomes, columns in (
            ("'updated'", updates),
            ("'updated', 'deleted'", origin),
        )
        for name, expr in columns.items()
    }
    if use_full_join := keys.shuffle_evenly_with(scanned_df):
        exprs |= {
            name: f"IF(_outcome = 'inserted', source.{quote(name)}, {exprs.get(name, 'NULL')})"
            for name in layout.columns
        }
    diff_df = (
        _join_with_outcome(
            target_df, source, rule, layout.schema, "full" if use_full_join else "left"
        )
        .where("_outcome != 'unmatched'")
        .selectExpr(
            "_outcome", *(f"{expr} AS {quote(name)}" for name, expr in exprs.items())
        )
    )
    if use_full_join:
        return diff_df
    inserts_df = _find_rows_to_insert(candidates_df, source, rule).selectExpr(
        "'inserted' AS _outcome", *quoted(layout.columns)
    )
    return diff_df.unionByName(inserts_df, allowMissingColumns=True)


def _find_rows_to_insert(
    target: DataFrame, source: DataFrame, rule: MergeRule
) -> DataFrame:
    """Return the source rows that have no target match and are not flagged for deletion."""
    return anti_join(source.where(~rule.doomed), target, rule.keys, rule.null_is_key)


def _join_with_outcome(
    target: DataFrame,
    source: DataFrame,
    rule: MergeRule,
    schema: StructType,
    how: str = "left",
) -> DataFrame:
    """Join ``target`` to ``source`` on the merge keys and add the ``_outcome`` column.

    A ``full`` join also includes unmatched source rows.
    """
    in_scope = F.lit(False) if rule.delete_missing is None else rule.delete_missing
    join_condition = F.expr(
        columns_equal("target", "source", rule.keys, rule.null_is_key)
    )
    return (
        target.withColumn("_in_scope", F.coalesce(in_scope, F.lit(False)))
        .alias("target")
        .join(
            source.withColumn("_doomed", rule.doomed).alias("source"),
            join_condition,
            how,
        )
        .withColumn("_outcome", _merge_outcome(rule, schema))
    )


def _updated_values(
    columns: Sequence[str], assignments: Mapping[str, str]
) -> list[str]:
    """Build a SQL expression per ``target`` column, applying ``assignments`` to updated rows."""
    exprs = {name: f"target.{quote(name)}" for name in columns}
    for name, new_value in assignments.items():
        exprs[name] = (
            f"IF(_outcome = 'updated', {new_value}, {exprs[name]}) AS {quote(name)}"
        )
    return list(exprs.values())


def _merge_outcome(rule: MergeRule, schema: StructType) -> Column:
    """Build the expression that classifies each joined row by merge outcome.

    ``_in_scope`` and ``_doomed`` are null only when their side of the join has no matching row.
    """
    is_unchanged = " AND ".join(
        f"{to_comparable(new_value, schema[name].dataType)}"
        f" <=> {to_comparable(f'target.{quote(name)}', schema[name].dataType)}"
        for name, new_value in rule.assignments(schema).items()
    )
    return F.expr(f"""CASE
        WHEN target._in_scope IS NULL THEN IF(source._doomed, 'unmatched', 'inserted')
        WHEN source._doomed IS NULL THEN IF(target._in_scope, 'deleted', 'unmatched')
        WHEN source._doomed THEN 'deleted'
        WHEN ({rule.update_when}) AND NOT ({is_unchanged or "true"}) THEN 'updated'
        ELSE 'unchanged' END""")

"""Tests that the idempotency check compares rows exactly and shuffles only rewritten data."""

from __future__ import annotations

from itertools import count

from reloadable import append, create_if_absent, overwrite_partitions
from reloadable.audits.replay import check_idempotency
from tests.support import bag, measure_shuffle_bytes


def test_untouched_partitions_are_not_shuffled(spark, table):
    history = spark.range(50_000).selectExpr(
        "sha2(string(id), 256) AS note", "1 AS day"
    )
    full_shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: create_if_absent(table, history, ["day"])
    )
    run_numbers, runs = count(), []

    def load():
        note_expr = f"IF(id = 0, 'run {next(run_numbers) // 2}', NULL) AS note"
        overwrite_partitions(table, spark.range(3).selectExpr(note_expr, "2 AS day"))

    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: runs.extend(check_idempotency(table, load).collect())
    )
    assert bag(runs) == bag(
        [(1, 50_003, 0, True), (2, 50_003, 0, True), (3, 50_003, 2, False)]
    )
    assert 0 < shuffle_bytes < full_shuffle_bytes / 10


def test_rows_moved_between_files_are_not_counted_as_changes(spark, table):
    table.ensure("id BIGINT, day INT", ["day"])
    steps = iter(
        [(append, 0, 4), (append, 3, 5), (overwrite_partitions, 0, 1), (append, 1, 4)]
    )

    def load():
        write, start, end = next(steps)
        write(table, spark.range(start, end).selectExpr("id", "1 AS day"))

    expected = [(1, 4, 0, True), (2, 6, 2, False), (3, 1, 3, False), (4, 4, 0, True)]
    assert bag(check_idempotency(table, load, runs=4)) == bag(expected)

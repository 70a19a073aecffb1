"""Tests for merging batches that are too large to broadcast."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reloadable import (
    MergeRule,
    create_if_absent,
    merge_into,
    merged,
    scratch_namespace,
)
from reloadable.operators.keys import BatchKeys
from tests.support import bag, measure_shuffle_bytes


@pytest.fixture
def large(spark, monkeypatch):
    """Return a session with broadcasts disabled and a 100-row threshold for separate files."""
    monkeypatch.setattr("reloadable.operators.keys.MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr("reloadable.operators.merge._OWN_FILE_ROWS", 100, raising=False)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def test_unchanged_rows_are_not_shuffled(large):
    def build_df(step, version):
        digests = ", ".join(
            f"sha2(concat(id, '{version}{part}'), 512)" for part in range(4)
        )
        return large.range(0, 20_000, step).selectExpr(
            "id", f"concat({digests}) AS note", "1 day"
        )

    table = scratch_namespace(large).table("orders")
    full_load_bytes = measure_shuffle_bytes(
        large, lambda: create_if_absent(table, build_df(1, "old"), ["day"])
    )
    merge_bytes = measure_shuffle_bytes(
        large, lambda: merge_into(table, build_df(5, "new"), MergeRule(["id"]))
    )
    # A fifth of the rows is shuffled three times: once per join side and once to write the new rows.
    assert 0 < merge_bytes < 0.7 * full_load_bytes
    assert bag(table.read()) == bag(
        build_df(1, "old").where("id % 5 > 0").union(build_df(5, "new"))
    )


@pytest.mark.parametrize(
    ("options", "partition_by"),
    [
        ({}, ["day"]),
        ({"update": ["value"]}, ["day"]),
        ({"update_when": "source.value < 2"}, []),
    ],
    ids=["whole", "one_column", "conditional"],
)
def test_table_merge_matches_dataframe_merge(large, options, partition_by):
    target = large.range(12_000).selectExpr(
        "nullif(id % 11000, 9) AS id",
        "nullif(id % 4, 3) AS value",
        "nullif(id % 2, 1) AS day",
    )
    source = large.range(0, 13_000, 3).selectExpr(
        "nullif(id, 9) AS id",
        "id % 5 AS value",
        "nullif(id % 4, 1) AS day",
        "id % 7 = 0 AS gone",
    )
    rule = MergeRule(
        ["id"],
        delete_flag="gone",
        delete_missing=F.expr("value = 2"),
        null_is_key=True,
        **options,
    )
    table = scratch_namespace(large).table("orders")
    create_if_absent(table, target, partition_by)
    counts = merge_into(table, source, rule)
    assert bag(table.read()) == bag(merged(target, source, rule))
    assert counts.inserted == sum(key % 7 > 0 for key in range(11_001, 13_000, 3))


def test_hot_target_key_keeps_skew_tolerant_join(large):
    batch_keys = BatchKeys(large.range(200_000), ["id"])
    target = large.range(200_000)
    assert batch_keys.shuffle_evenly_with(target)
    assert not batch_keys.shuffle_evenly_with(target.selectExpr("id * (id % 2) AS id"))

"""Tests that physical plans scale to large and skewed data."""

from __future__ import annotations

import re
from functools import partial

import pytest
from pyspark.sql import functions as F

from reloadable import (
    DateRange,
    MergeRule,
    append,
    create_if_absent,
    merge_into,
    merged,
    overwrite_partitions,
    scratch_namespace,
)
from reloadable.operators.joins import lookup_join, anti_join
from reloadable.operators.keys import BatchKeys
from reloadable.plans.daily_orders import extract_dates, compute_net_orders
from reloadable.sources.datasets import read_dataset
from reloadable.sources.exports import extract_day
from reloadable.sources.inline import create_inline_df
from tests.support import (
    JAN_14,
    JAN_15,
    THREE_DAY_ROWS,
    list_data_files,
    get_final_plan,
    create_ledger_df,
)


@pytest.fixture
def cramped(spark):
    """Return a session with auto-broadcast disabled and low AQE thresholds to mimic large data."""
    session = spark.newSession()
    for name, value in {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "128k",
    }.items():
        session.conf.set(name, value)
    return session


def create_skewed_df(spark, hot_key="0"):
    return spark.range(240_000, numPartitions=12).selectExpr(
        f"IF(id % 3 = 0, {hot_key}, id) AS key", "md5(string(id)) AS payload"
    )


@pytest.mark.parametrize("hot", ["0", "NULL"])
def test_merge_uses_skew_join_for_hot_target_key(cramped, hot):
    source = cramped.range(0, 480_000, 4).selectExpr("id AS key", "'new' AS payload")
    result = merged(create_skewed_df(cramped, hot), source, MergeRule(["key"]))
    assert "skew=true" in get_final_plan(result.agg(F.max("payload")))


def test_aggregate_lookup_uses_skew_join_for_hot_key(cramped):
    df = create_skewed_df(cramped)
    joined = lookup_join(df, df.groupBy("key").count(), ["key"])
    assert "skew=true" in get_final_plan(joined.agg(F.max("payload"), F.max("count")))


@pytest.mark.parametrize(
    "write",
    [append, overwrite_partitions, partial(merge_into, rule=MergeRule(["payload"]))],
    ids=["append", "overwrite", "merge"],
)
def test_write_splits_only_hot_partition_across_tasks(cramped, write):
    table = scratch_namespace(cramped).table("orders")
    df = create_skewed_df(cramped).withColumn(
        "day", F.expr("IF(key = 1, 'thin', 'peak')")
    )
    create_if_absent(table, df, ["day"])
    initial_files = list_data_files(table)
    assert len(list_data_files(table, "peak")) > 4
    assert len(list_data_files(table, "thin")) == 1
    write(table, df.withColumn("key", F.col("key") + 1))
    assert len(list_data_files(table, "peak") - initial_files) > 4
    assert len(list_data_files(table, "thin") - initial_files) == 1


def test_small_batch_filters_stored_keys_before_shuffle(cramped):
    stored = cramped.range(3_000_000).selectExpr("xxhash64(id) AS key")
    batch = cramped.range(-5, 5).selectExpr("xxhash64(id) AS key")
    candidates = BatchKeys(batch, ["key"]).candidates(stored)
    assert "Exchange hashpartitioning" not in get_final_plan(candidates)
    assert candidates.count() == anti_join(batch, candidates, ["key"]).count() == 5


def test_batch_of_few_but_very_long_keys_is_not_broadcast(cramped):
    batch = cramped.range(20).selectExpr("rpad(id, 1000000, 'x') AS key")
    matches = (
        BatchKeys(batch, ["key"])
        .matches(batch.where("key > '9'"))
        .selectExpr("length(key)")
    )
    assert "Broadcast" not in get_final_plan(matches)
    assert matches.count() == 1


def test_large_batch_lookup_pushes_down_narrow_key_ranges(
    spark, small_data, monkeypatch
):
    monkeypatch.setattr("reloadable.operators.keys.MAX_BROADCAST_BYTES", 0)
    keys = ["ORD-2024-01-15-001", "ORD-2024-01-15-900", "ord-2024-01-15-007", " ORD"]
    keys += [f"ORD-2024-01-15-{number:03}" for number in range(2, 20)]
    batch_keys = BatchKeys(
        create_inline_df(spark, zip(keys), "order_id STRING"), ["order_id"]
    )
    candidates = batch_keys.candidates(
        read_dataset(spark, small_data, "order_book").select("order_id")
    )
    assert "PushedFilters: [Or(" in get_final_plan(candidates)
    assert re.search(
        r">= ORD-2024-01-15-001\) AND \(\S+ <= ORD-2024-01-15-900",
        get_final_plan(candidates),
    )
    assert {key[:14] for (key,) in candidates.collect()} == {"ORD-2024-01-15"}


def test_large_batch_with_outlier_keys_yields_few_false_positives(cramped, monkeypatch):
    monkeypatch.setattr("reloadable.operators.keys.MAX_BROADCAST_BYTES", 0)
    batch = cramped.range(950_000, 1_000_000).union(cramped.range(3))
    candidates = BatchKeys(batch, ["id"]).candidates(cramped.range(1_000_000))
    assert batch.exceptAll(candidates).isEmpty() and candidates.count() < 50_200
    assert "SortMergeJoin" not in get_final_plan(candidates)


def test_reading_a_date_prunes_the_other_partitions(spark, table):
    create_if_absent(table, create_ledger_df(spark, THREE_DAY_ROWS), ["order_date"])
    assert re.search(
        r"PartitionFilters: \[.*order_date", get_final_plan(table.read([(JAN_15,)]))
    )


def test_merge_keyed_on_partition_column_prunes_other_partitions(spark, table):
    create_if_absent(table, create_ledger_df(spark, THREE_DAY_ROWS), ["order_date"])
    # The file is deliberately corrupted for the test: any read of it would fail the merge.
    (other_partition_file,) = list_data_files(table, JAN_14)
    with open(other_partition_file.removeprefix("file://"), "wb") as file:
        file.write(b"not parquet")
    source = create_ledger_df(spark, [("O002", "C2", 1.0, JAN_15)])
    assert merge_into(table, source, MergeRule(["order_date", "order_id"])).updated == 1


def test_daily_batch_uses_predicate_pushdown_column_pruning_and_partial_aggregation(
    spark, small_data
):
    daily_batch = extract_dates(
        read_dataset(spark, small_data, "order_feed"), DateRange(JAN_15, JAN_15)
    )
    plan = get_final_plan(compute_net_orders(daily_batch))
    assert "EqualTo(order_date,2024-01-15)" in plan
    assert "details" not in plan
    assert plan.count("Exchange") == 1 and plan.index("Exchange") < plan.index(
        "partial_min_by"
    )


def test_export_lines_are_parsed_in_one_step_and_not_again_in_filters(
    spark, small_data
):
    plan = get_final_plan(
        extract_day(read_dataset(spark, small_data, "export_lines"), JAN_15)
    )
    (parse_node,) = [node for node in plan.splitlines() if "from_json" in node]
    assert "Generate explode(array(coalesce(" in parse_node

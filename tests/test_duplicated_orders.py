"""Tests that the duplicate order report is exact and task size stays bounded as the table grows."""

from __future__ import annotations

from pyspark.sql import functions as F

from reloadable.audits.duplicates import find_duplicate_orders
from reloadable.orders import STAMPED_LEDGER_SCHEMA
from tests.support import JAN_15, MAY_1, MAY_2, bag, get_final_plan


def loaded(spark, n_rows, order_id_expr):
    return spark.range(n_rows).selectExpr(
        f"string({order_id_expr}) AS order_id",
        "'C1' AS customer_id",
        "double(id % 3) AS amount",
        f"'{JAN_15}' AS order_date",
        "timestamp_seconds(id % 7) AS _loaded_at",
    )


def test_task_count_scales_with_table_size_using_one_shuffle(spark):
    report = find_duplicate_orders(loaded(spark, 1_200_000, "id DIV 2"))
    partition_sizes = [
        n for _, n in report.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 600_000 and max(partition_sizes) < 110_000
    assert (
        get_final_plan(find_duplicate_orders(loaded(spark, 10, "id DIV 2"))).count(
            "Exchange"
        )
        == 1
    )


def test_skewed_order_id_is_aggregated_across_tasks(spark):
    report = find_duplicate_orders(loaded(spark, 150_003, "IF(id < 3, id DIV 2, -1)"))
    assert "RoundRobinPartitioning" in get_final_plan(report)
    assert sorted(row[:4] for row in report.collect()) == [
        ("-1", 150_000, 7, 3),
        ("0", 2, 2, 2),
    ]


def test_handles_nulls_signed_zeros_and_nan(spark):
    rows = [("O1", None, None, None, None)] * 2 + [(None, "C1", 1.0, JAN_15, MAY_1)] * 2
    rows += [
        ("O2", "C1", amount, None, MAY_1) for amount in (0.0, -0.0, None, float("nan"))
    ]
    rows += [("O2", "C1", float("nan"), None, MAY_2), ("O3", "C1", 1.0, JAN_15, MAY_1)]
    report = find_duplicate_orders(spark.createDataFrame(rows, STAMPED_LEDGER_SCHEMA))
    assert bag(report) == bag(
        [("O1", 2, 0, 1, None, None), ("O2", 5, 2, 3, MAY_1, MAY_2)]
    )

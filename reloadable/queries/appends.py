"""Append loads: how reruns create duplicates, and how to detect and prevent them."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reloadable.audits.replay import check_idempotency
from reloadable.functions.stamps import stamp
from reloadable.operators import writes
from reloadable.operators.merge import MergeRule, merge_into
from reloadable.orders import DATE, KEY, LOADED_AT, STAMPED_LEDGER_SCHEMA
from reloadable.plans.ledger_loads import append_orders
from reloadable.queries.common import LOAD_DATE, read_extract_for_date
from reloadable.session import run_concurrently
from reloadable.sources.datasets import read_dataset
from reloadable.sources.inline import create_inline_df
from reloadable.tables import scratch_namespace


def append_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily append load three times and report the duplication caused by each rerun."""
    batch = read_extract_for_date(spark, data_dir, LOAD_DATE)
    table = scratch_namespace(spark).table("orders")
    table.drop()
    audits = [(run_no, *append_orders(table, batch)) for run_no in (1, 2, 3)]
    return create_inline_df(
        spark,
        audits,
        "run_no INT, n_rows BIGINT, revenue DOUBLE, expected_rows BIGINT, expected_revenue DOUBLE,"
        " multiple BIGINT, looks_correct BOOLEAN",
    )


APPEND_LOAD_JOB_SQL = f"""
    WITH batch AS (
        SELECT count(*) AS n, sum(amount::DECIMAL(38, 2)) AS total, unnest([1, 2, 3]) AS run_no
        FROM order_extract WHERE order_date = '{LOAD_DATE}')
    SELECT run_no, n * run_no AS n_rows, (total * run_no)::DOUBLE AS revenue,
           n AS expected_rows, total::DOUBLE AS expected_revenue,
           IF(n > 0, run_no, NULL)::BIGINT AS multiple, n * run_no = n AS looks_correct
    FROM batch"""


def append_once_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append three overlapping deliveries, writing each export file only on its first delivery."""
    lines = read_dataset(spark, data_dir, "export_lines").distinct()
    table = scratch_namespace(spark).table("export_lines")
    batch_keys = ["export_date", "export_id"]
    delivery_filters = (
        "export_date <= '2024-01-21'",
        "export_date >= '2024-01-15'",
        "true",
    )
    for delivery_no, condition in enumerate(delivery_filters, start=1):
        delivery = lines.where(condition).withColumn("delivery_no", F.lit(delivery_no))
        writes.append_batches_once(table, delivery, batch_keys)
    return (
        table.read()
        .groupBy(*batch_keys, "delivery_no")
        .agg(F.count("*").alias("n_rows"))
    )


APPEND_ONCE_PER_BATCH_SQL = """
    SELECT export_date, export_id, IF(export_date <= '2024-01-21', 1, 2) AS delivery_no,
           count(DISTINCT line_no) AS n_rows
    FROM export_lines GROUP BY export_date, export_id"""


def replay_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each write mode three times and report whether it is idempotent."""
    batch = read_dataset(spark, data_dir, "order_extract")
    namespace = scratch_namespace(spark)
    writers = {
        "append": writes.append,
        "overwrite_table": writes.overwrite_table,
        "overwrite_partitions": writes.overwrite_partitions,
        "merge": partial(merge_into, rule=MergeRule([KEY])),
    }

    def check_mode(mode: str) -> DataFrame:
        table = namespace.table(f"orders_by_{mode}")
        table.ensure(
            STAMPED_LEDGER_SCHEMA, [DATE] if mode == "overwrite_partitions" else []
        )
        run_stats = check_idempotency(
            table,
            lambda: writers[mode](table, stamp(batch, LOADED_AT)),
            ignore=[LOADED_AT],
        )
        return run_stats.select(F.lit(mode).alias("write_mode"), "*")

    return reduce(
        DataFrame.union,
        run_concurrently(spark, [partial(check_mode, mode) for mode in writers]),
    )


REPLAY_CHECK_SQL = """
    WITH modes AS (
        SELECT count(*) AS n,
               unnest(['append', 'overwrite_table', 'overwrite_partitions', 'merge']) AS write_mode
        FROM order_extract),
    runs AS (SELECT *, unnest([1, 2, 3]) AS run_no FROM modes),
    growth AS (SELECT *, IF(write_mode = 'append', n * (run_no - 1), 0) AS extra FROM runs)
    SELECT write_mode, run_no, n + extra AS n_rows, extra AS changed_rows,
           extra = 0 AS same_as_first
    FROM growth"""

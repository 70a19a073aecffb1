"""In-place repairs of the loaded orders table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reloadable.operators.joins import lookup_join
from reloadable.operators.totals import totals
from reloadable.orders import DATE
from reloadable.plans import repairs
from reloadable.plans.resends import publish_valid_dates
from reloadable.queries.common import (
    read_ledger,
    read_ledger_with_load_time,
    create_scratch_table,
)
from reloadable.queries.duplicates import DUPLICATION_AUDIT_SQL, TABLE_DIFF_SQL
from reloadable.queries.sql import LEDGER_COLUMNS_SQL, LATEST_DELIVERIES
from reloadable.sources.datasets import read_dataset


def rollback_failed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete rows written by failed or evicted runs."""
    loaded_df = read_dataset(spark, data_dir, "loaded_orders")
    table = create_scratch_table(loaded_df, [DATE])
    repairs.roll_back_failed_runs(table, read_dataset(spark, data_dir, "load_runs"))
    return table.read().select(loaded_df.columns)


ROLLBACK_FAILED_RUNS_SQL = f"""
    SELECT {LEDGER_COLUMNS_SQL}, _loaded_at, run_id FROM loaded_orders
    ANTI JOIN (SELECT * FROM load_runs WHERE outcome IN ('failed', 'evicted')) USING (run_id)"""


def repair_duplicated_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate after repeated appends, keeping the most recently loaded row per order."""
    table = create_scratch_table(read_ledger_with_load_time(spark, data_dir))
    repairs.drop_older_copies(table)
    return table.read()


REPAIR_DUPLICATED_TABLE_SQL = f"""
    SELECT {LEDGER_COLUMNS_SQL}, _loaded_at FROM loaded_orders
    QUALIFY order_id IS NULL OR row_number() OVER (PARTITION BY order_id ORDER BY _loaded_at DESC,
        amount DESC NULLS LAST, order_date DESC NULLS LAST, customer_id DESC NULLS LAST) = 1"""


def repair_mismatched_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile every date with the source, reload mismatches, and report results per date."""
    table = create_scratch_table(read_ledger(spark, data_dir), [DATE])
    reconciliation_df = repairs.reload_mismatched_dates(
        table, read_dataset(spark, data_dir, "order_extract")
    )
    return lookup_join(
        reconciliation_df, totals(table.read(), [DATE]), [DATE]
    ).selectExpr(
        DATE,
        "verdict",
        "target_rows AS rows_before",
        "coalesce(n_rows, 0) AS rows_after",
        "revenue AS revenue_after",
    )


REPAIR_MISMATCHED_DATES_SQL = f"""
    WITH differing AS (SELECT DISTINCT order_date, true AS differs FROM ({TABLE_DIFF_SQL}))
    SELECT dates.order_date,
           CASE WHEN n_rows = 0 THEN 'missing' WHEN expected_rows = 0 THEN 'orphan'
                WHEN differs THEN 'different' ELSE 'equal' END AS verdict,
           n_rows AS rows_before, expected_rows AS rows_after, expected_revenue AS revenue_after
    FROM ({DUPLICATION_AUDIT_SQL}) dates
    LEFT JOIN differing ON differing.order_date IS NOT DISTINCT FROM dates.order_date"""


def audit_before_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate resent dates before overwriting their partitions, quarantining those that fail."""
    table = create_scratch_table(read_ledger(spark, data_dir), [DATE])
    quarantine_table = table.namespace.table("orders_held_back")
    return publish_valid_dates(
        table, quarantine_table, read_dataset(spark, data_dir, "resent_orders")
    )


AUDIT_BEFORE_PUBLISH_SQL = f"""
    WITH offered AS (
        SELECT order_date, resend_no, count(*) AS candidate_rows, count(order_id) AS keyed_rows,
               count(DISTINCT order_id) AS keys
        FROM {LATEST_DELIVERIES} GROUP BY order_date, resend_no),
    stored AS (
        SELECT order_date, count(*) AS n_rows, count(DISTINCT order_id) AS n_orders
        FROM loaded_orders GROUP BY order_date)
    SELECT offered.order_date, resend_no, candidate_rows, coalesce(n_orders, 0) AS known_orders,
           CASE WHEN keyed_rows < candidate_rows THEN 'null_key'
                WHEN keys < keyed_rows THEN 'repeated_key'
                WHEN 2 * candidate_rows < known_orders THEN 'too_few'
                ELSE 'published' END AS verdict,
           IF(verdict = 'published', candidate_rows, coalesce(n_rows, 0)) AS rows_after
    FROM offered LEFT JOIN stored ON stored.order_date IS NOT DISTINCT FROM offered.order_date"""

"""Duplicate detection and source reconciliation for the loaded table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reloadable.audits import duplicates
from reloadable.operators.compare import multiset_difference, compare_groups
from reloadable.orders import DATE, KEY, LEDGER_COLUMNS
from reloadable.queries.sql import (
    LEDGER_COLUMNS_SQL,
    REVENUE,
    build_latest_per_order_sql,
)
from reloadable.sources.datasets import read_dataset


def _read_loaded_and_source(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    loaded = read_dataset(spark, data_dir, "loaded_orders")
    return loaded, read_dataset(spark, data_dir, "order_extract")


def duplication_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each date's row count and revenue against the source to detect duplicate loads."""
    return duplicates.audit_duplicates(
        *_read_loaded_and_source(spark, data_dir), by=[DATE]
    )


DUPLICATION_AUDIT_SQL = f"""
    WITH
    t AS (SELECT order_date, count(*) AS n, {REVENUE} AS revenue FROM loaded_orders GROUP BY 1),
    s AS (SELECT order_date, count(*) AS n, {REVENUE} AS revenue FROM order_extract GROUP BY 1)
    SELECT coalesce(t.order_date, s.order_date) AS order_date,
           coalesce(t.n, 0) AS n_rows, t.revenue,
           coalesce(s.n, 0) AS expected_rows, s.revenue AS expected_revenue,
           coalesce(t.n, 0) // s.n AS multiple, t.n IS NOT DISTINCT FROM s.n AS looks_correct
    FROM t FULL JOIN s ON s.order_date IS NOT DISTINCT FROM t.order_date"""


def duplicate_orders_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate orders with their number of copies, loads and distinct versions."""
    return duplicates.find_duplicate_orders(
        read_dataset(spark, data_dir, "loaded_orders")
    )


DUPLICATE_ORDERS_REPORT_SQL = """
    SELECT order_id, count(*) AS n_copies, count(DISTINCT _loaded_at) AS n_loads,
           count(DISTINCT (customer_id, amount, order_date)) AS n_versions,
           min(_loaded_at) AS first_loaded_at, max(_loaded_at) AS last_loaded_at
    FROM loaded_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1"""


def duplicates_by_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize duplicate rows and revenue by the trigger type of the run that wrote them."""
    loaded = read_dataset(spark, data_dir, "loaded_orders")
    return duplicates.summarize_duplicates_by_trigger(
        loaded, read_dataset(spark, data_dir, "load_runs")
    )


DUPLICATES_BY_CAUSE_SQL = f"""
    WITH surplus AS (
        SELECT * FROM loaded_orders WHERE order_id IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY order_id ORDER BY _loaded_at, run_id NULLS LAST, amount NULLS LAST) > 1)
    SELECT trigger_kind, count(*) AS surplus_rows, count(DISTINCT order_id) AS n_orders,
           {REVENUE} AS surplus_revenue
    FROM surplus LEFT JOIN load_runs USING (run_id) GROUP BY trigger_kind"""


def resubmitted_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find purchases resubmitted under new order IDs within a minute of the previous attempt."""
    return duplicates.resubmitted_purchases(read_dataset(spark, data_dir, "order_feed"))


RESUBMITTED_ORDERS_SQL = f"""
    WITH orders AS (
        SELECT order_id, change_seq, changed_at, (customer_id, product, qty, unit_price) AS purchase
        FROM {build_latest_per_order_sql("order_feed", order="change_seq")}
        WHERE COLUMNS(['customer_id', 'product', 'qty', 'unit_price', 'changed_at']) IS NOT NULL),
    gaps AS (
        SELECT *, epoch_us(changed_at) - epoch_us(lag(changed_at) OVER (
            PARTITION BY purchase ORDER BY changed_at, change_seq)) AS gap
        FROM orders),
    bursts AS (
        SELECT *, sum(IF(gap <= 60000000, 0, 1)) OVER (
            PARTITION BY purchase ORDER BY changed_at, change_seq) AS burst
        FROM gaps)
    SELECT order_id,
           first_value(order_id) OVER (
               PARTITION BY purchase, burst ORDER BY changed_at, change_seq) AS first_order_id,
           count(*) OVER (PARTITION BY purchase, burst) AS group_size
    FROM bursts QUALIFY group_size > 1"""


def table_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rows whose occurrence counts differ between the loaded table and the source."""
    return multiset_difference(
        *_read_loaded_and_source(spark, data_dir), LEDGER_COLUMNS
    )


TABLE_DIFF_SQL = f"""
    SELECT {LEDGER_COLUMNS_SQL}, count(*) FILTER (in_target) AS target_copies,
           count(*) FILTER (NOT in_target) AS source_copies
    FROM (SELECT {LEDGER_COLUMNS_SQL}, true AS in_target FROM loaded_orders
          UNION ALL SELECT {LEDGER_COLUMNS_SQL}, false FROM order_extract)
    GROUP BY {LEDGER_COLUMNS_SQL} HAVING target_copies != source_copies"""


def partition_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each date partition's fingerprint between the loaded table and the source."""
    compare_cols = [KEY, "customer_id", "amount"]
    return compare_groups(
        *_read_loaded_and_source(spark, data_dir), [DATE], compare_cols
    ).selectExpr(
        DATE,
        "target_fingerprint",
        "source_fingerprint",
        "verdict = 'equal' AS same_content",
    )


def sampled_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile a deterministic 5% sample of order IDs against the source."""
    return duplicates.reconcile_sample(
        *_read_loaded_and_source(spark, data_dir), fraction=0.05
    )

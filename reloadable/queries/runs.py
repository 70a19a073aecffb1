"""Queries on the scheduler's run log: pending backfills, overlapping runs and retries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reloadable.audits import runs
from reloadable.queries.common import ORDER_DATES
from reloadable.queries.sql import build_calendar_sql
from reloadable.sources.datasets import read_dataset


def backfill_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges that each shop still has to backfill."""
    return runs.find_unloaded_date_ranges(
        read_dataset(spark, data_dir, "load_runs"), ORDER_DATES
    )


BACKFILL_PLAN_SQL = f"""
    WITH due AS (
        SELECT shop_id,
               unnest((SELECT list(load_date) FROM {build_calendar_sql(ORDER_DATES)})) AS load_date
        FROM (SELECT DISTINCT shop_id FROM load_runs)),
    open_dates AS (
        SELECT shop_id, load_date, count(run_id) AS attempts,
               load_date::DATE - row_number() OVER (PARTITION BY shop_id ORDER BY load_date)::INT
                   AS stretch
        FROM due LEFT JOIN load_runs USING (shop_id, load_date)
        GROUP BY shop_id, load_date HAVING count(*) FILTER (outcome = 'succeeded') = 0)
    SELECT shop_id, min(load_date) AS first_date, max(load_date) AS last_date,
           count(*) AS n_dates, sum(attempts)::BIGINT AS n_attempts
    FROM open_dates GROUP BY shop_id, stretch"""


def overlapping_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect duplicate triggers by finding concurrent runs for the same shop and date."""
    return runs.find_overlapping_runs(read_dataset(spark, data_dir, "load_runs"))


OVERLAPPING_RUNS_SQL = """
    WITH active AS (SELECT * FROM load_runs WHERE ended_at > started_at)
    SELECT a.run_id, b.run_id AS other_run_id, shop_id, load_date,
           greatest(a.started_at, b.started_at) AS overlap_start,
           least(a.ended_at, b.ended_at) AS overlap_end
    FROM active a JOIN active b USING (shop_id, load_date)
    WHERE a.run_id < b.run_id AND a.started_at < b.ended_at AND b.started_at < a.ended_at"""


def retry_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace every run back to its first attempt and count runs and successes per retry chain."""
    return runs.retry_families(read_dataset(spark, data_dir, "load_runs"))


RETRY_CHAINS_SQL = """
    WITH RECURSIVE links AS (
        SELECT run.run_id, run.outcome, parent.run_id AS parent_id
        FROM load_runs run LEFT JOIN load_runs parent
          ON parent.run_id = run.retry_of AND parent.started_at < run.started_at),
    traced AS (
        SELECT run_id, outcome, run_id AS root_run_id, 0::BIGINT AS depth
        FROM links WHERE parent_id IS NULL
        UNION ALL
        SELECT links.run_id, links.outcome, root_run_id, depth + 1
        FROM links JOIN traced ON traced.run_id = links.parent_id)
    SELECT run_id, root_run_id, depth, count(*) OVER family AS family_runs,
           count(*) FILTER (outcome = 'succeeded') OVER family AS family_successes
    FROM traced WINDOW family AS (PARTITION BY root_run_id)"""

"""Audit the scheduler's run log for unloaded dates, overlapping runs and retry chains."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reloadable.functions.dates import DateRange
from reloadable.operators.chains import trace_to_roots
from reloadable.operators.intervals import find_overlapping_pairs
from reloadable.operators.joins import lookup_join
from reloadable.storage import leaves_one_copy

SUCCEEDED = "outcome <=> 'succeeded'"
FAILED_OUTCOMES = ("failed", "evicted")


def find_unloaded_date_ranges(runs: DataFrame, due_dates: DateRange) -> DataFrame:
    """Find each shop's maximal ranges of consecutive due dates with no successful run."""
    due_date = F.when(due_dates.contains("load_date"), F.col("load_date")).alias(
        "load_date"
    )
    attempts = runs.groupBy("shop_id", due_date).agg(
        F.expr("count(*) AS n_attempts"), F.expr(f"bool_or({SUCCEEDED}) AS loaded")
    )
    expected_loads = (
        runs.select("shop_id")
        .distinct()
        .withColumn("load_date", F.explode(due_dates.as_array()))
    )
    # Gaps and islands: with one row per shop and date, consecutive dates share (date - rank).
    rank = F.row_number().over(Window.partitionBy("shop_id").orderBy("load_date"))
    return (
        expected_loads.join(attempts, ["shop_id", "load_date"], "left")
        .where("loaded IS NOT TRUE")
        .withColumn("stretch", F.date_sub("load_date", rank))
        .groupBy("shop_id", "stretch")
        .agg(
            F.expr("min(load_date) AS first_date"),
            F.expr("max(load_date) AS last_date"),
            F.expr("count(*) AS n_dates"),
            F.expr("coalesce(sum(n_attempts), 0) AS n_attempts"),
        )
        .drop("stretch")
    )


def find_overlapping_runs(runs: DataFrame) -> DataFrame:
    """Find pairs of concurrent runs for the same shop and date, with their overlap interval."""
    dated_runs = runs.where("load_date IS NOT NULL")
    pairs = find_overlapping_pairs(
        dated_runs, ["shop_id", "load_date"], "run_id", "started_at", "ended_at"
    )
    return pairs.selectExpr(
        "least(run_id, later_run_id) AS run_id",
        "greatest(run_id, later_run_id) AS other_run_id",
        "shop_id",
        "load_date",
        "later_started_at AS overlap_start",
        "least(ended_at, later_ended_at) AS overlap_end",
    )


def find_retries(runs: DataFrame) -> DataFrame:
    """Return retries whose parent run is in the log and started earlier, which rules out cycles."""
    parent_runs = runs.selectExpr("run_id AS retry_of", "started_at AS retried_at")
    retries = lookup_join(
        runs.where("retry_of IS NOT NULL"), parent_runs, ["retry_of"], "inner"
    )
    return retries.where("retried_at < started_at").drop("retried_at")


@leaves_one_copy
def retry_families(runs: DataFrame) -> DataFrame:
    """Return each run with its root run, retry depth, and the run and success counts per root."""
    runs_with_parent = runs.select("run_id").join(find_retries(runs), "run_id", "left")
    edges = runs_with_parent.selectExpr("run_id AS node", "retry_of AS parent")
    lineage = trace_to_roots(edges).selectExpr(
        "node AS run_id", "root AS root_run_id", "depth"
    )
    counts_by_root = (
        lineage.join(runs, "run_id")
        .groupBy("root_run_id")
        .agg(
            F.expr("count(*) AS family_runs"),
            F.expr(f"count_if({SUCCEEDED}) family_successes"),
        )
    )
    return lookup_join(lineage, counts_by_root, ["root_run_id"])

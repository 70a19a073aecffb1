"""Command-line interface with one subcommand per schedulable job."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from reloadable.audits.feed import require_complete_feed
from reloadable.errors import LoadError
from reloadable.operators.compaction import compact
from reloadable.plans import book_repairs, daily_orders, ledger_loads, repairs
from reloadable.plans.daily_tasks import run_daily_tasks
from reloadable.plans.export_ingest import ingest_exports
from reloadable.plans.incremental import load_arrivals
from reloadable.plans.resends import reprocess_resent_dates
from reloadable.plans.restate import restate_amounts
from reloadable.plans.row_upserts import upsert_rows
from reloadable.session import submitted_session
from reloadable.tables import Namespace
from reloadable.tables.namespace import SESSION_CATALOG

# A job's parameters become its subcommand's options; its docstring summary becomes the help text.
JOBS: dict[str, Callable] = {
    "daily-load": daily_orders.load_day,
    "backfill": daily_orders.backfill,
    "backfill-gaps": book_repairs.backfill_gaps,
    "apply-corrections": book_repairs.apply_corrections,
    "daily-tasks": run_daily_tasks,
    "validate-feed": require_complete_feed,
    "load-arrivals": load_arrivals,
    "ingest-exports": ingest_exports,
    "append": ledger_loads.append_orders,
    "overwrite-dates": ledger_loads.overwrite_order_dates,
    "insert-overwrite": ledger_loads.insert_overwrite_date,
    "swap-date": ledger_loads.swap_order_date,
    "upsert": ledger_loads.upsert_orders,
    "upsert-rows": upsert_rows,
    "apply-changes": ledger_loads.apply_order_changes,
    "restate": restate_amounts,
    "reprocess-resent": reprocess_resent_dates,
    "roll-back": repairs.roll_back_failed_runs,
    "drop-copies": repairs.drop_older_copies,
    "compact": compact,
}

# Options that take a Parquet file or directory, which is passed to the job as a DataFrame.
INPUTS = {
    "feed": "the order feed",
    "batch": "the rows to load; orders have order_id, customer_id, amount and order_date",
    "changes": "the source's change log",
    "resent": "the dates that the source sent again",
    "lines": "the raw lines of the export files",
    "manifests": "the manifests of the export files",
    "runs": "the scheduler's run log",
}

# All other options, each with its parser and help text.
VALUES: dict[str, tuple[Callable[[str], object], str]] = {
    "table": (str, "name of the table within the schema"),
    "load_date": (str, "date to load, as yyyy-MM-dd"),
    "first_date": (str, "first date of the range, as yyyy-MM-dd"),
    "last_date": (str, "last date of the range, included"),
    "run_time": (
        datetime.fromisoformat,
        "audit time to store, in ISO 8601; by default now",
    ),
    "cut_off": (
        datetime.fromisoformat,
        "take the rows received before this ISO 8601 time",
    ),
    "query": (str, "Spark SQL that gives the batch"),
    "amount": (
        str,
        "SQL expression over the feed's columns that gives an order's amount",
    ),
    "min_rows": (int, "fewest changes that a date may have"),
    "max_rows": (int, "most rows that a file may hold"),
    "keys": (lambda names: names.split(","), "the key columns, separated by commas"),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and print its report. On ``LoadError``, print the error and return 1."""
    options = vars(_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("reloadable").setLevel(logging.INFO)
    job = JOBS[options["job"]]
    try:
        report = job(**_job_arguments(job, submitted_session(), options))
    except LoadError as error:
        print(f"{options['job']}: {error}", file=sys.stderr)
        return 1
    print("done" if report is None else report)
    return 0


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="reloadable", description="Table loads that are safe to run again."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        summary = inspect.getdoc(job).splitlines()[0]
        _add_options(
            subparsers.add_parser(name, help=summary, description=summary), job
        )
    return parser


def _add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    parameters = inspect.signature(job).parameters
    if parameters.keys() & {"namespace", "table"}:
        parser.add_argument(
            "--catalog", default=SESSION_CATALOG, help="catalog of the tables"
        )
        parser.add_argument(
            "--schema", required=True, help="their schema; created if absent"
        )
        parser.add_argument(
            "--location", help="the schema's folder; by default in the warehouse"
        )
    for name, parameter in parameters.items():
        flag = f"--{name.replace('_', '-')}"
        required = parameter.default is parameter.empty
        if name in INPUTS:
            parser.add_argument(
                flag, required=required, metavar="PARQUET", help=INPUTS[name]
            )
        elif name != "namespace":
            parse, help_text = VALUES[name]
            parser.add_argument(flag, required=required, type=parse, help=help_text)


def _job_arguments(
    job: Callable, spark: SparkSession, options: dict
) -> dict[str, object]:
    def resolve(name: str) -> object:
        if name == "namespace":
            return Namespace(
                spark, options["catalog"], options["schema"], options["location"]
            )
        if name == "table":
            return resolve("namespace").table(options["table"])
        if name == "amount":
            return F.expr(options["amount"])
        return spark.read.parquet(options[name]) if name in INPUTS else options[name]

    return {name: resolve(name) for name in inspect.signature(job).parameters}

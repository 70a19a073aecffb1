"""Ingest the shops' raw export files, from manifest validation to upsert."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reloadable.audits.exports import check_manifests
from reloadable.functions.stamps import stamp
from reloadable.operators.joins import lookup_join
from reloadable.operators.latest import last_per_key
from reloadable.operators.merge import MergeCounts, MergeRule, merge_into
from reloadable.operators.writes import append_new
from reloadable.orders import BOOK_COLUMNS, DATE, KEY, STAMPED_BOOK_SCHEMA, UPDATED_AT
from reloadable.sources.exports import parse_lines
from reloadable.storage import pinned
from reloadable.tables import Namespace, Table

log = logging.getLogger(__name__)

ORDERS_TABLE = "exported_orders"
QUARANTINED_FILES_TABLE = "export_files_held"
QUARANTINE_TABLE = "export_lines_quarantined"

_LINE_KEY = ("export_id", "line_no")

# The date is part of the order id, so an order never changes partition and the date can be a merge key.
_LATEST_LINE_MERGE_RULE = MergeRule(
    [DATE, KEY],
    update_when="(source.export_id, source.line_no) >= (target.export_id, target.line_no)",
)


def ingest_exports(
    namespace: Namespace,
    lines: DataFrame,
    manifests: DataFrame,
    run_time: datetime | None = None,
) -> MergeCounts:
    """Upsert valid lines from complete files, quarantine their invalid lines, and record other files.

    A re-run adds no rows to any of the three tables. Each order stores its export id and line
    number, so a late-arriving file cannot overwrite data from a newer one.
    """
    with pinned(check_manifests(lines, manifests)) as files_df:
        _update_quarantined_files(namespace.table(QUARANTINED_FILES_TABLE), files_df)
        complete_files_df = files_df.where("verdict = 'complete'").select("export_id")
        parsed_df = parse_lines(
            lookup_join(lines, complete_files_df, ["export_id"], "left_semi")
        )
        raw_line_if_invalid = F.expr("IF(faults = '', NULL, raw_line)")
        with pinned(
            parsed_df.withColumn("raw_line", raw_line_if_invalid)
        ) as checked_df:
            _quarantine_lines(
                namespace.table(QUARANTINE_TABLE), checked_df.where("faults != ''")
            )
            counts = _upsert_orders(
                namespace.table(ORDERS_TABLE), checked_df.where("faults = ''"), run_time
            )
    log.info("ingested exports into %s: %s", namespace, counts)
    return counts


def _update_quarantined_files(quarantine_table: Table, files_df: DataFrame) -> None:
    """Record failed files with their verdict as the reason, and remove those that are now complete."""
    quarantine_table.ensure(files_df.schema)
    flagged_df = files_df.withColumn("is_complete", F.expr("verdict = 'complete'"))
    merge_into(
        quarantine_table,
        flagged_df,
        MergeRule(["export_id"], delete_flag="is_complete"),
    )


def _quarantine_lines(quarantine_table: Table, invalid_df: DataFrame) -> None:
    quarantined_df = invalid_df.select(*_LINE_KEY, "export_date", "raw_line", "faults")
    quarantine_table.ensure(quarantined_df.schema)
    append_new(quarantine_table, quarantined_df, _LINE_KEY)


def _upsert_orders(
    orders_table: Table, valid_df: DataFrame, run_time: datetime | None
) -> MergeCounts:
    latest_df = last_per_key(
        valid_df.select(*_LINE_KEY, *BOOK_COLUMNS), [KEY], _LINE_KEY
    )
    orders_table.ensure(
        f"{STAMPED_BOOK_SCHEMA}, export_id BIGINT, line_no BIGINT", partition_by=[DATE]
    )
    return merge_into(
        orders_table, stamp(latest_df, UPDATED_AT, run_time), _LATEST_LINE_MERGE_RULE
    )

"""Tests that writes touch only the necessary files and clean up intermediate data."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from reloadable import (
    MergeCounts,
    MergeRule,
    append,
    compact,
    create_if_absent,
    merge_into,
)
from reloadable.plans.ledger_loads import swap_order_date
from reloadable.plans.row_upserts import UpsertReport, upsert_rows
from reloadable.queries import duplicates, merges, recovery, runs
from reloadable.storage import StoragePath
from reloadable.tables.staging import StagedRewrite
from tests.support import (
    JAN_14,
    JAN_15,
    ONE_DAY_ROWS,
    THREE_DAY_ROWS,
    bag,
    list_data_files,
    create_ledger_df,
    run_duckdb_query,
    read_ledger_rows,
)

PARAMETRIZE_PARTITION_BY = pytest.mark.parametrize(
    "partition_by", [[], ["day"]], ids=["flat", "dated"]
)


def create_range_df(spark, start, end, value_expr="id"):
    return spark.range(start, end, 1, 1).selectExpr(
        "id", f"{value_expr} AS value", "id DIV 50 AS day"
    )


@PARAMETRIZE_PARTITION_BY
def test_merge_rewrites_only_the_file_that_changes(
    spark, table, monkeypatch, partition_by
):
    create_if_absent(
        table, create_range_df(spark, 0, 100), partition_by, max_file_rows=10
    )
    initial_files = list_data_files(table)
    rule = MergeRule(["id"])
    assert merge_into(table, create_range_df(spark, 95, 105), rule) == MergeCounts(
        inserted=5, unchanged=5
    )
    after_insert = list_data_files(table)
    assert len(initial_files) == 10 and initial_files < after_insert

    assert merge_into(
        table, create_range_df(spark, 42, 43, "-1L"), rule
    ) == MergeCounts(updated=1)
    (old_file,), (new_file,) = (
        after_insert - list_data_files(table),
        list_data_files(table) - after_insert,
    )
    rewritten = pq.ParquetFile(new_file.removeprefix("file://")).read()
    assert rewritten["value"].to_pylist() == [40, 41, -1, *range(43, 50)]
    retired_dir = table.staging_folder.parent / "retired"
    ((retired_file,),) = [
        (retired_dir / folder).names() for folder in retired_dir.names()
    ]
    assert retired_file.endswith(old_file.rpartition("/")[2])

    monkeypatch.setattr(
        StagedRewrite, "stage", lambda *_, **__: pytest.fail("rows were staged")
    )
    assert merge_into(
        table, create_range_df(spark, 42, 43, "-1L"), rule
    ) == MergeCounts(unchanged=1)


def test_deleting_all_rows_of_one_file_preserves_rest_of_partition(spark, table):
    create_if_absent(table, create_range_df(spark, 0, 30), ["day"], max_file_rows=10)
    deletes = create_range_df(spark, 0, 10).selectExpr("*", "true AS gone")
    assert (
        merge_into(table, deletes, MergeRule(["id"], delete_flag="gone")).deleted == 10
    )
    assert bag(table.read()) == bag(create_range_df(spark, 10, 30))


def test_upsert_reports_rows_written(spark, table):
    create_if_absent(table, create_range_df(spark, 0, 100), max_file_rows=10)
    reports = [
        upsert_rows(table, create_range_df(spark, 99, 102, "0L"), ["id"])
        for _ in range(2)
    ]
    assert reports == [
        UpsertReport(MergeCounts(inserted=2, updated=1), rows_written=12),
        UpsertReport(MergeCounts(unchanged=3), rows_written=0),
    ]


@pytest.mark.parametrize("data", ["medium_data", "odd_data"])
def test_upsert_job_matches_dict_reference_and_replay_writes_nothing(
    spark, request, data
):
    def read_rows_by_key(table, clauses=""):
        statement = (
            f"SELECT order_id, customer_id, amount, order_date FROM {table} {clauses}"
        )
        return {
            row["order_id"]: row
            for row in run_duckdb_query(data_dir, statement).to_pylist()
        }

    data_dir = request.getfixturevalue(data)
    stored = read_rows_by_key("order_extract")
    source = read_rows_by_key(
        "order_changes",
        "WHERE order_id NOT NULL AND NOT is_deleted ORDER BY change_seq",
    )
    jan_15_keys = [key for key, row in source.items() if row["order_date"] == JAN_15]
    reports = merges.row_level_upsert_job(spark, data_dir).collect()
    for keys, report in zip(
        [source.keys() - stored, jan_15_keys, source, source], reports, strict=True
    ):
        inserted = sum(key not in stored for key in keys)
        unchanged = sum(stored.get(key) == source[key] for key in keys)
        stored |= {key: source[key] for key in keys}
        assert report[1:5] == (
            inserted,
            len(keys) - inserted - unchanged,
            unchanged,
            len(stored),
        )
        assert report.revenue == pytest.approx(
            sum(row["amount"] or 0 for row in stored.values())
        )
        assert report.rows_written >= report.inserted + report.updated
    assert (reports[0].rows_written, reports[3].rows_written) == (
        reports[0].inserted,
        0,
    )


def test_compaction_fills_files_and_skips_already_compact_partitions(spark, table):
    df = create_range_df(spark, 0, 51).union(create_range_df(spark, 0, 3)).coalesce(1)
    create_if_absent(table, df, ["day"], max_file_rows=7)
    append(table, create_range_df(spark, 100, 130))
    initial_files = table.files()
    assert [compact(table, max_rows=20) for _ in range(2)] == [{("0",), ("2",)}, set()]
    row_counts = {
        day: sorted(
            pq.read_metadata(file.removeprefix("file://")).num_rows for file in files
        )
        for (day,), files in table.files().items()
    }
    assert row_counts == {"0": [13, 20, 20], "1": [1], "2": [10, 20]}
    assert table.files()["1",] == initial_files["1",]
    assert bag(table.read()) == bag(df.union(create_range_df(spark, 100, 130)))


def test_compaction_job_preserves_rows_in_one_file_per_date(spark, odd_data):
    result = recovery.compact_table_job(spark, odd_data).drop("revenue")
    expected_sql = "SELECT order_date, least(count(*), 4), 1, count(*) FROM loaded_orders GROUP BY 1"
    assert bag(result) == bag(run_duckdb_query(odd_data, expected_sql))


def test_partition_swap_is_idempotent_and_returns_obsolete_folders(spark, table):
    swap_order_date(table, create_ledger_df(spark, THREE_DAY_ROWS), JAN_14)
    replaced = [
        swap_order_date(table, create_ledger_df(spark, ONE_DAY_ROWS), JAN_15)
        for _ in range(3)
    ]
    assert read_ledger_rows(table) == bag(
        [THREE_DAY_ROWS[0], THREE_DAY_ROWS[3], *ONE_DAY_ROWS]
    )
    assert [len(folders) for folders in replaced] == [0, 1, 2]
    assert not any(
        folder.split("/")[-2] in file
        for folder in replaced[2]
        for file in list_data_files(table)
    )


@pytest.mark.parametrize("query", [runs.retry_chains, duplicates.resubmitted_orders])
def test_multi_step_job_deletes_intermediate_data(
    spark, small_data, tmp_path, monkeypatch, query
):
    folder = StoragePath(spark, str(tmp_path))
    monkeypatch.setattr("reloadable.storage.shared_folder", lambda _: folder)
    query(spark, small_data).collect()
    assert len(folder.names()) == 1

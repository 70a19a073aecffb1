from __future__ import annotations

import pytest

from reloadable.cli import JOBS, main
from tests.support import MAY_1, ONE_DAY_ROWS, bag, create_ledger_df


@pytest.mark.parametrize("job", JOBS)
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([job, "--help"])
    assert exc_info.value.code == 0
    assert f"reloadable {job}" in capsys.readouterr().out


def test_job_loads_a_parquet_batch_into_the_named_schema(spark, table, tmp_path):
    create_ledger_df(spark, ONE_DAY_ROWS).write.parquet(f"{tmp_path}/batch")
    target_args = [
        "--schema",
        table.namespace.schema,
        "--location",
        table.namespace.location,
    ]
    batch_args = [
        "--table",
        table.name,
        "--batch",
        f"{tmp_path}/batch",
        "--run-time",
        "2024-05-01",
    ]
    assert [main(["upsert", *target_args, *batch_args]) for _ in range(2)] == [0, 0]
    assert bag(table.read()) == bag([(*row, MAY_1) for row in ONE_DAY_ROWS])


def test_rejected_load_prints_error_and_returns_nonzero_exit_code(
    spark, small_data, capsys
):
    feed_path = f"{small_data}/order_feed.parquet"
    assert (
        main(
            ["daily-load", "--schema", "unused", "--feed", feed_path, "--load-date", ""]
        )
        == 1
    )
    assert "yyyy-MM-dd" in capsys.readouterr().err

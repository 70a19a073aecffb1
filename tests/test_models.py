"""Tests for the ML models, evaluated on held-out data."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from reloadable import DateRange
from reloadable.models.correction_risk import score_new_orders
from reloadable.models.failure_groups import failure_groups, with_template
from reloadable.models.order_volume import check_order_volume
from reloadable.queries import estimates
from reloadable.queries.common import ORDER_DATES, utc_midnight
from reloadable.queries.sql import build_calendar_sql, build_latest_per_order_sql
from reloadable.sources.datasets import read_dataset
from reloadable.sources.inline import create_inline_df
from tests.support import JAN_15, MAY_1, MAY_2, bag, run_duckdb_query

CHANNEL_RATE_SQL = f"""
    WITH orders AS (
        SELECT order_id, first.details.channel,
               first.received_at < TIMESTAMPTZ '2024-03-18 00:00:00+00' AS in_training,
               bool_or(later.qty IS DISTINCT FROM first.qty) AS corrected
        FROM {build_latest_per_order_sql("order_feed", order="change_seq")} first
        JOIN order_feed later USING (order_id) GROUP BY ALL)
    SELECT order_id, corrected,
           coalesce(avg(corrected::INT) FILTER (in_training) OVER (PARTITION BY channel), 0)
    FROM orders QUALIFY NOT in_training"""


def compute_auc(scored):
    positive = np.array([score for _, corrected, score in scored if corrected])[:, None]
    negative = np.array([score for _, corrected, score in scored if not corrected])
    return (positive > negative).mean() + (positive == negative).mean() / 2


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_error_is_within_tolerance_of_weekday_median_baseline(
    spark, data_root, scale
):
    data_dir = str(data_root / scale)
    statement = f"""SELECT count(DISTINCT order_id) FROM {build_calendar_sql(ORDER_DATES)}
                    LEFT JOIN order_feed ON order_date = load_date
                    GROUP BY load_date ORDER BY load_date"""
    weeks = run_duckdb_query(data_dir, statement).column(0).to_numpy().reshape(16, 7)
    baseline_mae = np.abs(weeks[14:] - np.median(weeks[8:14], axis=0)).mean()
    days = sorted(bag(estimates.expected_orders_forecast(spark, data_dir)))
    assert [actual for _, actual, _, _ in days] == weeks[14:].ravel().tolist()
    assert (
        np.mean([abs(actual - expected) for _, actual, expected, _ in days])
        <= 1.1 * baseline_mae
    )
    assert all(
        anomaly == (actual < expected / 2) for _, actual, expected, anomaly in days
    )


def test_forecast_follows_trend_and_ignores_spikes_gaps_and_holdout_dates(spark):
    def forecast(overrides):
        baseline = {
            day: int((100 if day % 7 < 5 else 40) * 1.01**day) for day in range(112)
        }
        counts = create_inline_df(
            spark, (baseline | overrides).items(), "day INT, n INT"
        ).where("n > 0")
        feed = counts.selectExpr(
            "string(date_add('2024-01-01', day)) order_date",
            "explode(sequence(1, n)) order_id",
        )
        ranges = DateRange("2024-01-01", "2024-04-07"), DateRange(
            "2024-04-08", "2024-04-21"
        )
        return sorted(check_order_volume(feed, *ranges).collect())

    normal = forecast({70: 900, 93: 0})
    low_volume = forecast({70: 900, 93: 0, 100: 30})
    assert all(
        day.expected_orders == pytest.approx(day.actual_orders, rel=0.02)
        for day in normal
    )
    assert [day.expected_orders for day in low_volume] == [
        day.expected_orders for day in normal
    ]
    assert [day.load_date for day in low_volume if day.is_anomaly] == ["2024-04-10"]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_risk_model_auc_exceeds_channel_baseline(spark, data_root, scale):
    scored = bag(estimates.correction_risk_model(spark, str(data_root / scale)))
    channel_baseline = bag(run_duckdb_query(str(data_root / scale), CHANNEL_RATE_SQL))
    assert compute_auc(scored) > compute_auc(channel_baseline)


def test_every_holdout_order_has_label_and_probability(spark, odd_data):
    scored = estimates.correction_risk_model(spark, odd_data)
    assert bag(scored.drop("risk")) == bag(
        run_duckdb_query(odd_data, CHANNEL_RATE_SQL).select([0, 1])
    )
    assert all(0 < risk < 1 for (risk,) in bag(scored.select("risk")))


def test_risk_defaults_to_half_without_training_data(spark, odd_data):
    scored = score_new_orders(
        read_dataset(spark, odd_data, "order_feed"), utc_midnight("2000-01-01")
    )
    assert set(bag(scored.select("risk"))) == {(0.5,)}


def test_templates_keep_frequent_tokens_and_mask_variable_ones(spark):
    # These error messages are synthetic.
    expected = {
        "Host alpha timed out after 30 ms": "host <*> timed out after <*> ms",
        "host beta 7 timed out after 4,100 ms": "host <*> timed out after <*> ms",
        "host db-3  timed out after 9 ms\n  in a\n\tat b": "host <*> timed out after <*> ms",
        "host 1 timed out\n  in a, line 1\nafter 2 ms": "host <*> timed out after <*> ms",
        None: "",
    }
    failures = create_inline_df(spark, zip(expected), "error_text STRING")
    assert dict(with_template(failures).collect()) == expected


def test_advice_depends_on_retry_outcomes(spark):
    # These runs and their error messages are synthetic.
    retry_outcomes = {"node 1 lost": "succeeded", "file 2 missing": None}
    runs = []
    for shop in range(9):
        error = ["node 1 lost", "file 2 missing", "quota 3 spent"][shop % 3]
        runs.append((shop, shop, None, MAY_1, "failed", error))
        if error in retry_outcomes:
            runs.append((100 + shop, shop, shop, MAY_2, retry_outcomes[error], None))
    schema = (
        "run_id INT, shop_id INT, retry_of INT, started_at TIMESTAMP, outcome STRING,"
        " error_text STRING"
    )
    groups = failure_groups(
        create_inline_df(spark, runs, schema).withColumn("load_date", F.lit(JAN_15))
    )
    assert bag(groups.select("template", "n_runs", "advice")) == bag(
        [
            ("node <*> lost", 3, "retry"),
            ("file <*> missing", 3, "backfill"),
            ("quota <*> spent", 3, "unknown"),
        ]
    )


def test_small_number_of_groups_covers_all_failures(spark, medium_data):
    groups = estimates.failure_message_groups(spark, medium_data).collect()
    failures = run_duckdb_query(
        medium_data, "FROM load_runs WHERE outcome IN ('failed', 'evicted')"
    )
    assert sum(group.n_runs for group in groups) == failures.num_rows
    assert 5 <= len(groups) <= 12


def test_advises_backfill_when_success_takes_many_retries(spark):
    # These runs and their error messages are synthetic.
    runs = [(0, None, 0, "failed", "too few"), (1, 0, 1, "failed", "too few")]
    runs += [(2, 1, 2, "failed", "too few"), (3, 2, 3, "succeeded", None)]
    runs += [(4, 0, 4, "succeeded", None), (5, 3, 5, None, None)]
    schema = (
        "run_id INT, retry_of INT, started_at INT, outcome STRING, error_text STRING"
    )
    (group,) = failure_groups(create_inline_df(spark, runs, schema)).collect()
    assert tuple(group) == (
        "too few",
        0,
        3,
        3,
        pytest.approx(1 / 3),
        3,
        2.0,
        "backfill",
    )


def test_advises_backfill_for_source_errors_and_retry_for_timeouts(spark, data_root):
    groups = estimates.failure_message_groups(spark, str(data_root / "sf0.1")).collect()

    def get_advice(phrase):
        return {group.advice for group in groups if phrase in group.template}

    assert (
        get_advice("too few")
        == get_advice("listing")
        == get_advice("unknown")
        == {"backfill"}
    )
    assert get_advice("gave up") == get_advice("taken away") == {"retry"}

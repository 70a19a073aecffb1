from __future__ import annotations

from datetime import datetime, timezone

import pytest

from reloadable import DateRange, InvalidDateError, stamp
from reloadable.functions import dates, keys, money
from reloadable.sources.inline import create_inline_df
from tests.support import MAY_1, bag

INVALID_DATES = [
    *(
        "",
        " ",
        "2024-1-15",
        "20240115",
        "2024-02-30",
        "2023-02-29",
        "2024-13-01",
        "0000-01-01",
    ),
    *(
        "2024-01-15 ",
        "2024-01-15\n",
        "2024-01-15T00:00",
        "15/01/2024",
        "２０２４-01-15",
        None,
    ),
]


@pytest.mark.parametrize("text", INVALID_DATES)
def test_malformed_load_date_is_rejected(text):
    with pytest.raises(InvalidDateError):
        dates.parse_load_date(text)


def test_reversed_date_range_is_rejected():
    with pytest.raises(InvalidDateError, match="backwards"):
        DateRange("2024-01-16", "2024-01-15")


def test_date_range_is_consistent_between_python_and_spark(spark):
    leap_range = DateRange("2024-02-28", "2024-03-01")
    assert leap_range.dates() == ["2024-02-28", "2024-02-29", "2024-03-01"]
    assert [
        day for (day,) in leap_range.calendar(spark, "day").collect()
    ] == leap_range.dates()
    assert spark.range(1).select(leap_range.as_array()).first()[0] == leap_range.dates()


def test_date_range_contains_only_valid_dates(spark):
    valid_dates = ["0001-01-01", "2024-02-29", "9999-12-31"]
    df = create_inline_df(
        spark, [(text,) for text in INVALID_DATES + valid_dates], "day STRING"
    )
    assert bag(df.where(~dates.is_calendar_date("day"))) == bag(
        [(text,) for text in INVALID_DATES]
    )
    year_range = DateRange("2024-01-01", "2024-12-31")
    assert bag(df.where(year_range.contains("day"))) == bag([("2024-02-29",)])


def test_timestamps_are_truncated_in_utc_including_before_epoch(spark):
    sunday_night = datetime(2024, 1, 14, 23, 59, 59, 999_999, tzinfo=timezone.utc)
    before_epoch = datetime(1969, 12, 31, 23, 30, tzinfo=timezone.utc)
    truncated_df = create_inline_df(
        spark, [(sunday_night,), (before_epoch,)], "at TIMESTAMP"
    ).select(dates.utc_date("at"), dates.utc_week("at"), dates.utc_hour("at"))
    assert bag(truncated_df) == bag(
        [
            (
                "2024-01-14",
                "2024-01-08",
                datetime(2024, 1, 14, 23, tzinfo=timezone.utc),
            ),
            (
                "1969-12-31",
                "1969-12-29",
                datetime(1969, 12, 31, 23, tzinfo=timezone.utc),
            ),
        ]
    )


def test_order_numbers_are_zero_padded_and_never_truncated(spark):
    df = create_inline_df(
        spark, [("2024-01-15", n) for n in (0, 42, 1234)], "day STRING, n BIGINT"
    )
    assert [key for (key,) in df.select(keys.build_order_id("day", "n")).collect()] == [
        "ORD-2024-01-15-000",
        "ORD-2024-01-15-042",
        "ORD-2024-01-15-1234",
    ]


def test_order_id_maps_to_week_start_or_undated(spark):
    order_ids = [
        ("ORD-2024-01-17-001",),
        (" ord-2024-01-21-9",),
        ("ORD-2024-02-30-1",),
        ("",),
    ]
    weeks = (
        create_inline_df(spark, order_ids, "order_id STRING")
        .select(keys.id_week())
        .collect()
    )
    assert [week for (week,) in weeks] == [
        "2024-01-15",
        "2024-01-15",
        "undated",
        "undated",
    ]


def test_money_total_is_exact_to_the_cent(spark):
    amounts_df = spark.range(1000, numPartitions=7).selectExpr("0.1D AS amount")
    assert amounts_df.agg(money.total("amount")).first()[0] == 100.0
    assert amounts_df.limit(0).agg(money.total("amount")).first()[0] is None


def test_default_timestamp_is_constant_across_rows_and_actions(spark):
    start_time = datetime.now(timezone.utc)
    timestamped_df = stamp(spark.range(50), "at").select("at")
    ((timestamp,),) = bag(timestamped_df) | bag(timestamped_df.distinct())
    assert start_time <= timestamp <= datetime.now(timezone.utc)


def test_naive_datetime_is_treated_as_utc(spark):
    timestamped_df = stamp(spark.range(1), "at", MAY_1.replace(tzinfo=None))
    assert bag(timestamped_df) == bag([(0, MAY_1)])


def test_inline_df_maps_values_by_position_or_name(spark):
    df = create_inline_df(
        spark, [("a", 1), {"n": 2, "name": "b"}], "name STRING, n INT"
    )
    assert df.dtypes == [("name", "string"), ("n", "int")]
    assert bag(df) == bag([("a", 1), ("b", 2)])
    assert create_inline_df(spark, [], "name STRING").isEmpty()

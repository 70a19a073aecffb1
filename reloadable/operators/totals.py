"""Row counts and revenue totals used to validate every load."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reloadable.functions import money
from reloadable.functions.dates import DateRange
from reloadable.functions.sql import quote, quoted


def totals(
    df: DataFrame, by: Sequence[str] = (), amount_col: str = "amount"
) -> DataFrame:
    """Compute ``n_rows`` and ``revenue`` per group, or for the whole input if ``by`` is empty."""
    return df.groupBy(*quoted(by)).agg(
        F.count("*").alias("n_rows"), money.total(amount_col).alias("revenue")
    )


def compute_load_totals(
    df: DataFrame,
    by: str,
    amount_col: str = "amount",
    loaded_at_col: str = "_loaded_at",
) -> DataFrame:
    """Compute row count, revenue and first and last load time per ``by`` value and overall.

    The grand total row has ``is_total`` set to true and is present even for an empty input.
    """
    group_totals_df = df.groupBy(quote(by)).agg(
        F.count("*").alias("n_rows"),
        money.sum_money(amount_col).alias("revenue"),
        F.min(quote(loaded_at_col)).alias("first_loaded_at"),
        F.max(quote(loaded_at_col)).alias("last_loaded_at"),
    )
    grand_total_df = group_totals_df.selectExpr(
        "true AS is_total",
        "coalesce(sum(n_rows), 0) AS n_rows",
        "sum(revenue) AS revenue",
        "min(first_loaded_at) AS first_loaded_at",
        "max(last_loaded_at) AS last_loaded_at",
    )
    return (
        group_totals_df.selectExpr("false AS is_total", "*")
        .unionByName(grand_total_df, allowMissingColumns=True)
        .withColumn("revenue", F.col("revenue").cast("double"))
    )


def count_per_date(
    df: DataFrame,
    date_col: str,
    date_range: DateRange,
    count_expr: Column | None = None,
) -> DataFrame:
    """Return ``load_date`` and ``n_rows`` for every date in the range, with 0 for missing dates.

    ``count_expr`` overrides the default row count, for example to count distinct keys.
    """
    counts_df = (
        df.where(date_range.contains(date_col))
        .groupBy(F.col(quote(date_col)).alias("load_date"))
        .agg((F.count("*") if count_expr is None else count_expr).alias("n_rows"))
    )
    calendar_df = date_range.calendar(df.sparkSession, "load_date")
    return calendar_df.join(counts_df, "load_date", "left").fillna(0, "n_rows")

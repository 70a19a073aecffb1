"""Approximate distinct customer counts over trailing windows, using one HLL sketch per date.

Adding the same customer to a sketch again has no effect, so duplicates and re-runs cannot inflate it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reloadable.operators.merge import MergeRule, merge_into
from reloadable.operators.sketches import distinct_sketch
from reloadable.orders import DATE
from reloadable.tables import Table

SKETCH_SCHEMA = f"{DATE} STRING, customers BINARY"


def write_daily_sketches(sketch_table: Table, orders_df: DataFrame) -> None:
    """Upsert one sketch per date in ``orders_df``, which must contain all rows for those dates."""
    valid_df = orders_df.where(f"{DATE} IS NOT NULL AND customer_id IS NOT NULL")
    sketches_df = valid_df.groupBy(DATE).agg(
        distinct_sketch("customer_id").alias("customers")
    )
    sketch_table.ensure(SKETCH_SCHEMA)
    merge_into(sketch_table, sketches_df, MergeRule([DATE]))


def estimate_rolling_customers(sketches_df: DataFrame, days: int) -> DataFrame:
    """Return each stored date's ``est_day``, and ``est_window`` for the ``days`` ending on that date."""
    exploded_df = sketches_df.selectExpr(
        f"date({DATE}) AS day", "customers", f"explode(sequence(0, {days - 1})) AS age"
    )
    return (
        exploded_df.groupBy(F.expr(f"string(date_add(day, age)) AS {DATE}"))
        .agg(
            F.expr("max(IF(age = 0, hll_sketch_estimate(customers), NULL)) AS est_day"),
            F.expr("hll_sketch_estimate(hll_union_agg(customers)) AS est_window"),
        )
        .where("est_day IS NOT NULL")
    )

"""Summary tables maintained incrementally and idempotently from order changes.

Only the date partitions changed by a merge are recomputed. A replayed batch changes no partitions,
so it cannot be double-counted. The summary is written from the prepared merge, before the orders
are committed: if a run fails between the two writes, the orders are unchanged and the retry sees
the same changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reloadable.functions import money
from reloadable.operators.joins import lookup_join, full_outer_join
from reloadable.operators.merge import MergeRule, PreparedMerge, merge_into, merging
from reloadable.operators.writes import create_if_absent, overwrite_table
from reloadable.orders import DATE, KEY
from reloadable.plans.ledger_loads import CDC_MERGE_RULE, compute_net_changes
from reloadable.storage import pinned
from reloadable.tables import Table
from reloadable.tables.partitions import build_partition_exclusion_filter

CUSTOMER = "customer_id"


def compute_daily_totals(orders: DataFrame) -> DataFrame:
    """Aggregate ``n_orders`` and exact ``revenue`` by date."""
    return orders.groupBy(DATE).agg(
        F.count("*").alias("n_orders"), money.sum_money("amount").alias("revenue")
    )


def compute_daily_totals_after_merge(
    merge: PreparedMerge, stored_totals: DataFrame
) -> DataFrame:
    """Return the daily totals, recomputing only the date partitions changed by the merge."""
    unchanged = stored_totals.where(
        build_partition_exclusion_filter([DATE], merge.partitions)
    )
    recomputed = compute_daily_totals(merge.new_rows())
    return recomputed.unionByName(unchanged.select(recomputed.columns))


class DailyRevenue:
    """Order count, revenue and running revenue per date for a date-partitioned ledger.

    The summary table is built from the ledger if it does not exist yet.
    """

    def __init__(self, orders: Table, summary: Table):
        self._orders = orders
        self._summary = summary
        with orders.exclusive():
            orders.require_partitioning([DATE])
            create_if_absent(
                summary, self._with_running_revenue(compute_daily_totals(orders.read()))
            )

    def apply(self, changes: DataFrame) -> None:
        """Apply a change log to the ledger and update the daily and running totals."""
        with merging(
            self._orders, compute_net_changes(changes), CDC_MERGE_RULE
        ) as merge:
            if merge.partitions:
                with self._summary.exclusive():
                    totals = compute_daily_totals_after_merge(
                        merge, self._summary.read()
                    )
                    overwrite_table(self._summary, self._with_running_revenue(totals))

    def read(self) -> DataFrame:
        return self._summary.read().selectExpr(
            DATE,
            "n_orders",
            "double(revenue) AS revenue",
            "double(running_revenue) AS running_revenue",
        )

    @staticmethod
    def _with_running_revenue(totals: DataFrame) -> DataFrame:
        """Add ``running_revenue``. The unpartitioned window holds only one row per date."""
        running_window = Window.orderBy(DATE).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        dated_totals = totals.where(f"{DATE} IS NOT NULL")
        return dated_totals.withColumn(
            "running_revenue", F.sum("revenue").over(running_window)
        )


class CustomerTotals:
    """Order count, revenue and last order date per customer for a date-partitioned ledger.

    Guest orders are grouped under a null customer ID. Each row also stores the customer's order
    dates and non-null amount count, so the latest date or the only remaining amount can be
    retracted without scanning older partitions.

    A marker file records that the totals are in sync with the ledger. If it is missing or stale,
    because a table is new or a run failed between the two writes, the totals are first recomputed
    from the full ledger. All other ledger changes must go through :meth:`apply` or be followed by
    :meth:`recount`.
    """

    _RULE = MergeRule([CUSTOMER], delete_flag="has_no_orders", null_is_key=True)
    _LAST_DATE = "string(array_max(order_dates)) AS last_order_date"

    def __init__(self, orders: Table, totals: Table):
        self._orders = orders
        self._totals = totals
        with orders.exclusive():
            orders.require_partitioning([DATE])
            totals.ensure(self._count(orders.read()).schema)
            self._mark = totals.control_folder / "in_step"
            self._catch_up()

    def apply(self, changes: DataFrame) -> None:
        """Apply a change log to the ledger and update the totals of affected customers."""
        with pinned(
            compute_net_changes(changes), self._orders.spark
        ) as batch, self._orders.exclusive():
            self._catch_up()
            with merging(self._orders, batch, CDC_MERGE_RULE) as merge:
                if merge.partitions:
                    self._set_mark("")
                    merge_into(self._totals, self._changed_totals(merge), self._RULE)
            self._set_mark(self._lives)

    def recount(self) -> None:
        """Recompute the totals from the full ledger and overwrite the totals table."""
        with self._orders.exclusive():
            overwrite_table(self._totals, self._count(self._orders.read()))
            self._set_mark(self._lives)

    def read(self) -> DataFrame:
        return self._totals.read().selectExpr(
            CUSTOMER, "n_orders", "double(revenue) AS revenue", "last_order_date"
        )

    @property
    def _lives(self) -> str:
        return f"{self._orders.life} {self._totals.life}"

    def _catch_up(self) -> None:
        if not self._mark.exists() or self._mark.read_text() != self._lives:
            self.recount()

    def _set_mark(self, text: str) -> None:
        self._orders.confirm_lock()
        self._mark.write_text(text)

    def _changed_totals(self, merge: PreparedMerge) -> DataFrame:
        """Return updated totals for affected customers: stored - old + new partition totals."""

        def pack_as_struct(totals: DataFrame, alias: str) -> DataFrame:
            return totals.select(CUSTOMER, F.struct("*").alias(alias))

        def build_net_expr(metric: str) -> str:
            return (
                f"nvl(stored.{metric}, 0) - nvl(old.{metric}, 0) + nvl(new.{metric}, 0)"
            )

        self._totals.refresh()
        old_totals = pack_as_struct(
            self._count(self._orders.read(merge.partitions)), "old"
        )
        new_totals = pack_as_struct(self._count(merge.new_rows()), "new")
        changed = full_outer_join(old_totals, new_totals, [CUSTOMER]).where(
            "NOT old <=> new"
        )
        retained_dates = "array_except(nvl(stored.order_dates, array()), nvl(old.order_dates, array()))"
        totals = lookup_join(
            changed, pack_as_struct(self._totals.read(), "stored"), [CUSTOMER]
        ).selectExpr(
            CUSTOMER,
            f"{build_net_expr('n_orders')} AS n_orders",
            f"{build_net_expr('n_amounts')} AS n_amounts",
            f"IF({build_net_expr('n_amounts')} > 0, {build_net_expr('revenue')}, NULL) AS revenue",
            f"sort_array(concat({retained_dates}, nvl(new.order_dates, array()))) AS order_dates",
        )
        return totals.selectExpr("*", self._LAST_DATE, "n_orders = 0 AS has_no_orders")

    @classmethod
    def _count(cls, orders: DataFrame) -> DataFrame:
        """Aggregate orders by customer. ``order_dates`` is bounded to one entry per date."""
        totals = orders.groupBy(CUSTOMER).agg(
            F.count("*").alias("n_orders"),
            F.count("amount").alias("n_amounts"),
            money.sum_money("amount").alias("revenue"),
            F.sort_array(F.collect_set(F.col(DATE).cast("date"))).alias("order_dates"),
        )
        return totals.selectExpr("*", cls._LAST_DATE)

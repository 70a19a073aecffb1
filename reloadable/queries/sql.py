"""DuckDB SQL fragments shared across queries."""

from __future__ import annotations

from reloadable.functions.dates import DateRange
from reloadable.queries.common import BACKFILL_DATES

LEDGER_COLUMNS_SQL = "order_id, customer_id, amount, order_date"
BOOK_COLUMNS_SQL = "order_id, customer_id, product, qty, unit_price, status, order_date"
RUN_TIME_LITERAL = "TIMESTAMPTZ '2024-05-01 00:00:00+00'"
BEFORE_MARCH = "received_at < TIMESTAMPTZ '2024-03-01 00:00:00+00'"
REVENUE = "sum(amount::DECIMAL(38, 2))::DOUBLE"
LINE_AMOUNT = "qty * unit_price::DECIMAL(38, 2)"
HAS_VALID_DATE = """coalesce(
    regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND order_date >= '0001'
    AND try_cast(order_date AS DATE) IS NOT NULL, false)"""
IN_BACKFILL = f"({HAS_VALID_DATE} AND order_date BETWEEN '{BACKFILL_DATES.first}' AND '{BACKFILL_DATES.last}')"
LATEST_DELIVERIES = """(
    SELECT * FROM resent_orders
    QUALIFY resend_no = max(resend_no) OVER (PARTITION BY order_date))"""


def build_latest_per_order_sql(
    table_name: str, where: str = "true", order: str = "change_seq DESC"
) -> str:
    """Build a subquery for the first row per order ID in ``table_name``, sorted by ``order``."""
    return f"""(
        SELECT * FROM {table_name} WHERE order_id IS NOT NULL AND ({where})
        QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY {order}) = 1)"""


def build_calendar_sql(date_range: DateRange) -> str:
    """Build a subquery with one ``load_date`` row per date in the range."""
    return f"""(
        SELECT (DATE '{date_range.first}' + day::INT)::VARCHAR AS load_date
        FROM range({len(date_range)}) days(day))"""


def build_status_merge_sql(source: str, when: str = "true") -> str:
    """Build SQL for the order book after merging status updates and new orders from ``source``."""
    update_condition = f"s.order_id IS NOT NULL AND ({when})"
    return f"""
        WITH s AS {source}
        SELECT t.order_id, t.customer_id, t.product, t.qty, t.unit_price,
               IF({update_condition}, s.status, t.status) AS status, t.order_date,
               IF({update_condition}, {RUN_TIME_LITERAL}, t.updated_at) AS updated_at
        FROM order_book t LEFT JOIN s ON s.order_id = t.order_id
        UNION ALL
        SELECT {BOOK_COLUMNS_SQL}, {RUN_TIME_LITERAL} FROM s ANTI JOIN order_book USING (order_id)"""

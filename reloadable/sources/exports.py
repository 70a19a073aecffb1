"""Parsing for the shops' daily export files: raw JSON Lines with one order per line."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reloadable.functions import strict_json
from reloadable.functions.dates import DateRange
from reloadable.functions.keys import build_order_id
from reloadable.functions.stamps import stamp
from reloadable.orders import UPDATED_AT

# Maps each field to the parser for its expected JSON type.
LINE_FIELDS = {
    "order_no": strict_json.as_integer,
    "customer_id": strict_json.as_text,
    "product": strict_json.as_text,
    "qty": strict_json.as_integer,
    "unit_price": strict_json.as_number,
    "status": strict_json.as_text,
}
REQUIRED_FIELDS = ("order_no", "unit_price")


def parse_lines(
    lines_df: DataFrame, fields: tuple[str, ...] = tuple(LINE_FIELDS)
) -> DataFrame:
    """Parse raw lines, adding the typed ``fields``, ``order_id``, ``order_date`` and ``faults``.

    Fields of the wrong type become null. ``faults`` is empty for a valid line; otherwise it is
    ``not_json``, ``too_deep`` (nested beyond the parser's limit), or a list such as
    ``bad_qty,no_unit_price``. The order ID depends only on ``export_date`` and ``order_no``, so it
    is deterministic across reruns.
    """
    parsed_df = strict_json.with_json_object(lines_df, "raw_line", fields, "_line")
    typed_columns = {name: LINE_FIELDS[name](f"_line.{name}") for name in fields}
    typed_columns["order_no"] = F.when(
        typed_columns["order_no"] >= 0, typed_columns["order_no"]
    )
    errors = []
    for name in fields:
        missing_code = f"no_{name}" if name in REQUIRED_FIELDS else None
        error = F.when(strict_json.is_absent(f"_line.{name}"), missing_code)
        errors.append(error.when(F.col(name).isNull(), f"bad_{name}"))
    parse_error = F.when(
        strict_json.exceeds_max_depth("raw_line"), "too_deep"
    ).otherwise("not_json")
    derived_columns = {
        "order_id": build_order_id("export_date", "order_no"),
        "order_date": F.col("export_date"),
        "faults": F.when(F.col("_line").isNull(), parse_error).otherwise(
            F.concat_ws(",", *errors)
        ),
    }
    return (
        parsed_df.withColumns(typed_columns).withColumns(derived_columns).drop("_line")
    )


def extract_day(
    lines_df: DataFrame, load_date: str, run_time: datetime | None = None
) -> DataFrame:
    """Extract a date's distinct lines with a valid order number: key, status, date, audit time."""
    date_range = DateRange(load_date, load_date)
    orders_df = (
        parse_lines(
            lines_df.where(date_range.contains("export_date")), ("order_no", "status")
        )
        .where("order_no IS NOT NULL")
        .select("export_id", "line_no", "order_id", "status", "order_date")
        .distinct()
    )
    return stamp(orders_df, UPDATED_AT, run_time)

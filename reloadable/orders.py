"""Column names and schemas for the order tables that the jobs maintain."""

KEY = "order_id"
DATE = "order_date"

# Ledger schema: one amount per order.
LEDGER_VALUES = ("customer_id", "amount", "order_date")
LEDGER_COLUMNS = ("order_id", *LEDGER_VALUES)
LEDGER_SCHEMA = "order_id STRING, customer_id STRING, amount DOUBLE, order_date STRING"
LOADED_AT = "_loaded_at"
STAMPED_LEDGER_COLUMNS = (*LEDGER_COLUMNS, LOADED_AT)
STAMPED_LEDGER_SCHEMA = f"{LEDGER_SCHEMA}, {LOADED_AT} TIMESTAMP"

# Order book schema: order details and current status.
BOOK_COLUMNS = (
    "order_id",
    "customer_id",
    "product",
    "qty",
    "unit_price",
    "status",
    "order_date",
)
BOOK_SCHEMA = (
    "order_id STRING, customer_id STRING, product STRING, qty BIGINT, unit_price DOUBLE,"
    " status STRING, order_date STRING"
)
UPDATED_AT = "updated_at"
STAMPED_BOOK_COLUMNS = (*BOOK_COLUMNS, UPDATED_AT)
STAMPED_BOOK_SCHEMA = f"{BOOK_SCHEMA}, {UPDATED_AT} TIMESTAMP"

# Columns that the daily load sets on insert and never updates.
PLACED_COLUMNS = ("customer_id", "product", "qty", "unit_price", "order_date")

"""Order datasets, each stored as a Parquet file or directory under a common data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reloadable.functions.sql import quote

# A stream cannot infer a schema before its files arrive, so these datasets declare one explicitly.
STREAM_SCHEMAS = {
    "order_feed": (
        "change_seq BIGINT, order_id STRING, customer_id STRING, product STRING, qty BIGINT,"
        " unit_price DOUBLE, status STRING, order_date STRING, changed_at TIMESTAMP,"
        " received_at TIMESTAMP, details STRUCT<channel: STRING, tags: ARRAY<STRING>, note: STRING>"
    ),
    "order_changes": (
        "change_seq BIGINT, order_id STRING, customer_id STRING, amount DOUBLE, order_date STRING,"
        " is_deleted BOOLEAN, changed_at TIMESTAMP"
    ),
    "resent_orders": (
        "order_id STRING, customer_id STRING, amount DOUBLE, order_date STRING, resend_no INT"
    ),
    "export_lines": "export_id BIGINT, line_no BIGINT, export_date STRING, raw_line STRING",
    "export_manifests": (
        "export_id BIGINT, shop_id BIGINT, export_date STRING, declared_lines BIGINT,"
        " written_at TIMESTAMP"
    ),
}


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset, inferring the schema from its files so missing columns can be detected."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_dataset_sql_identifier(data_dir: str, name: str) -> str:
    """Return the dataset's identifier for use in a Spark SQL ``FROM`` clause."""
    return f"parquet.{quote(f'{data_dir}/{name}.parquet')}"

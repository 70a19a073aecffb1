"""Validation, extraction and ingestion of the shops' raw export files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reloadable.audits.exports import check_manifests, detect_schema_drift
from reloadable.orders import STAMPED_BOOK_COLUMNS
from reloadable.plans.export_ingest import ORDERS_TABLE, ingest_exports
from reloadable.queries.common import LOAD_DATE, RUN_TIME
from reloadable.queries.sql import RUN_TIME_LITERAL
from reloadable.sources.datasets import read_dataset
from reloadable.sources.exports import extract_day
from reloadable.tables import scratch_namespace

_JSON_OBJECTS = """(
    SELECT * FROM (
        SELECT DISTINCT export_id, line_no, export_date,
               IF(json_valid(raw_line), raw_line, 'null') AS line
        FROM export_lines)
    WHERE json_type(line) = 'OBJECT')"""


def daily_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one date's raw orders with deterministic keys and the current run's timestamp."""
    return extract_day(read_dataset(spark, data_dir, "export_lines"), LOAD_DATE)


def manifest_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each export file's received line count against its manifest."""
    lines = read_dataset(spark, data_dir, "export_lines")
    return check_manifests(lines, read_dataset(spark, data_dir, "export_manifests"))


MANIFEST_CHECK_SQL = """
    WITH files AS (
        SELECT export_id, any_value(declared_lines) AS declared_lines,
               count(shop_id) > 0 AS announced, count(DISTINCT line_no) AS found_lines,
               count(line_no) - count(DISTINCT line_no) AS repeated_lines
        FROM export_lines FULL JOIN export_manifests USING (export_id) GROUP BY export_id)
    SELECT export_id, declared_lines, found_lines, repeated_lines,
           CASE WHEN NOT announced THEN 'no_manifest'
                WHEN declared_lines IS NULL THEN 'no_count'
                WHEN found_lines = declared_lines THEN 'complete'
                WHEN found_lines = 0 THEN 'no_file'
                WHEN found_lines < declared_lines THEN 'short' ELSE 'long' END AS verdict
    FROM files"""


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find export files whose records have missing or unexpected fields."""
    return detect_schema_drift(read_dataset(spark, data_dir, "export_lines"))


SCHEMA_DRIFT_REPORT_SQL = f"""
    WITH objects AS (
        SELECT export_id, list_distinct(json_keys(line)) AS names,
               ['order_no', 'customer_id', 'product', 'qty', 'unit_price', 'status'] AS expected,
               count(*) OVER (PARTITION BY export_id) AS n_objects
        FROM {_JSON_OBJECTS}),
    fields AS (SELECT *, unnest(list_distinct(names || expected)) AS field_name FROM objects)
    SELECT export_id, field_name,
           IF(list_contains(expected, field_name), 'missing', 'unexpected') AS drift,
           count(*) AS n_lines, n_objects
    FROM fields WHERE list_contains(expected, field_name) != list_contains(names, field_name)
    GROUP BY ALL"""


def export_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all complete export files into a new table twice, quarantining invalid input."""
    namespace = scratch_namespace(spark)
    lines = read_dataset(spark, data_dir, "export_lines")
    manifests = read_dataset(spark, data_dir, "export_manifests")
    for _ in range(2):
        ingest_exports(namespace, lines, manifests, RUN_TIME)
    return namespace.table(ORDERS_TABLE).read().select(*STAMPED_BOOK_COLUMNS)


EXPORT_INGEST_JOB_SQL = f"""
    WITH complete AS (SELECT export_id FROM ({MANIFEST_CHECK_SQL}) WHERE verdict = 'complete'),
    typed AS (
        SELECT *,
               IF(json_type(line, '$.order_no') IN ('BIGINT', 'UBIGINT'),
                  try_cast(line ->> '$.order_no' AS BIGINT), NULL) AS order_no,
               IF(json_type(line, '$.qty') IN ('BIGINT', 'UBIGINT'),
                  try_cast(line ->> '$.qty' AS BIGINT), NULL) AS qty
        FROM {_JSON_OBJECTS} SEMI JOIN complete USING (export_id))
    SELECT printf('ORD-%s-%03d', export_date, order_no) AS order_id,
           line ->> '$.customer_id' AS customer_id, line ->> '$.product' AS product, qty,
           try_cast(line ->> '$.unit_price' AS DOUBLE) AS unit_price,
           line ->> '$.status' AS status, export_date AS order_date, {RUN_TIME_LITERAL} AS updated_at
    FROM typed
    WHERE order_no >= 0
      AND json_type(line, '$.unit_price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
      AND (qty IS NOT NULL OR coalesce(json_type(line, '$.qty'), 'NULL') = 'NULL')
      AND coalesce(json_type(line, '$.customer_id'), 'NULL') IN ('VARCHAR', 'NULL')
      AND coalesce(json_type(line, '$.product'), 'NULL') IN ('VARCHAR', 'NULL')
      AND coalesce(json_type(line, '$.status'), 'NULL') IN ('VARCHAR', 'NULL')
    QUALIFY row_number() OVER (
        PARTITION BY export_date, order_no ORDER BY export_id DESC, line_no DESC) = 1"""

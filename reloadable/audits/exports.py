"""Completeness and schema drift checks for shop export files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reloadable.functions.strict_json import with_json_object
from reloadable.operators.joins import lookup_join
from reloadable.sources.exports import LINE_FIELDS
from reloadable.storage import written


def check_manifests(lines: DataFrame, manifests: DataFrame) -> DataFrame:
    """Return line counts and a ``verdict`` for each file declared in a manifest or received.

    Counts distinct line numbers, so a duplicate delivery does not change a file's verdict.
    """
    actual_counts = lines.groupBy("export_id").agg(
        F.expr("count(DISTINCT line_no) AS found_lines"),
        F.expr("count(*) - count(DISTINCT line_no) AS repeated_lines"),
    )
    declared_counts = manifests.selectExpr(
        "export_id", "declared_lines", "true AS announced"
    )
    verdict = """CASE WHEN announced IS NULL THEN 'no_manifest'
                      WHEN declared_lines IS NULL THEN 'no_count'
                      WHEN found_lines = declared_lines THEN 'complete'
                      WHEN found_lines = 0 THEN 'no_file'
                      WHEN found_lines < declared_lines THEN 'short'
                      ELSE 'long' END AS verdict"""
    return (
        actual_counts.join(declared_counts, "export_id", "full")
        .fillna(0, ["found_lines", "repeated_lines"])
        .selectExpr(
            "export_id", "declared_lines", "found_lines", "repeated_lines", verdict
        )
    )


def detect_schema_drift(
    lines: DataFrame, expected: Sequence[str] = tuple(LINE_FIELDS)
) -> DataFrame:
    """Report each ``missing`` or ``unexpected`` top-level field per file.

    ``n_lines`` counts the affected lines; ``n_objects`` counts the file's well-formed JSON objects.
    """
    actual_fields = F.json_object_keys("raw_line")
    expected_fields = F.lit(list(expected))
    field_diffs = (
        with_json_object(lines, "raw_line", (), "line")
        .where("line IS NOT NULL")
        .select(
            "export_id",
            "line_no",
            F.array_except(expected_fields, actual_fields).alias("missing"),
            F.array_except(actual_fields, expected_fields).alias("unexpected"),
        )
        .distinct()
    )
    # Emit an extra null row per line so the same aggregation also counts the objects per file.
    drift_expr = """inline(concat(
        transform(missing, name -> struct(name AS field_name, 'missing' AS drift)),
        transform(unexpected, name -> struct(name AS field_name, 'unexpected' AS drift)),
        array(NULL)))"""
    counts = written(
        field_diffs.selectExpr("export_id", drift_expr)
        .groupBy("export_id", "field_name", "drift")
        .agg(F.count("*").alias("n_lines"))
    )
    object_counts = counts.where("drift IS NULL").selectExpr(
        "export_id", "n_lines AS n_objects"
    )
    return lookup_join(counts.where("drift IS NOT NULL"), object_counts, ["export_id"])

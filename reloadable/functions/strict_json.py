"""Strict JSON parsing that rejects malformed lines Spark would silently accept.

By default, ``from_json`` accepts single quotes and ``NaN``, ignores content after the first
value, and coerces numbers to strings for string fields. A loader must reject all of these.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reloadable.functions.sql import quote

# Spark's parser is limited to 1,000 levels of nesting, and the envelope below uses two of them.
MAX_DEPTH = 998

_SENTINEL_FIELD = "_seal"
_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}


def with_json_object(
    df: DataFrame, json_col: str, fields: Sequence[str], output_col: str
) -> DataFrame:
    """Parse the top-level ``fields`` of ``json_col`` into the struct column ``output_col``.

    The struct is null unless the input is exactly one JSON object. Each field is a variant, which
    preserves its JSON type. Variants do not support objects with duplicate keys, so a value that
    contains one is replaced with ``{}``.
    """
    parsed = _parse_object(json_col, fields)
    if fields:
        per_field_fallback = F.struct(
            *(_parse_field(json_col, field).alias(field) for field in fields)
        )
        parsed = F.coalesce(
            parsed, F.when(_parse_object(json_col, ()).isNotNull(), per_field_fallback)
        )
    # Explode a single-element array so downstream filters do not each re-parse the JSON.
    return df.withColumn(output_col, F.explode(F.array(parsed)))


def exceeds_max_depth(json_col: str) -> Column:
    """Return true if nesting exceeds :data:`MAX_DEPTH`, which makes even valid JSON unparseable."""
    brackets = F.regexp_replace(
        quote(json_col), r'(?s)"(?:[^"\\]++|\\.)*+"?|[^"\[\]{}]++', ""
    )

    def update_depth(acc: Column, bracket: Column) -> Column:
        depth = acc[0] + F.when(bracket.isin("[", "{"), 1).otherwise(-1)
        return F.array(depth, F.greatest(depth, acc[1]))

    peak_depth = F.aggregate(
        F.split(brackets, ""), F.array(F.lit(0), F.lit(0)), update_depth
    )[1]
    return (F.length(quote(json_col)) > MAX_DEPTH) & (peak_depth > MAX_DEPTH)


def is_absent(variant: str) -> Column:
    """Return true if a field is missing or is JSON ``null``."""
    return F.expr(f"{variant} IS NULL OR is_variant_null({variant})")


def as_integer(variant: str) -> Column:
    """Return a 64-bit JSON integer (no quotes, fraction or exponent) as a bigint, else null."""
    return _cast_if_json_type(variant, "^BIGINT", "BIGINT")


def as_number(variant: str) -> Column:
    """Return the value as a double if it is a JSON number, else null."""
    return _cast_if_json_type(variant, "^(BIGINT|DECIMAL|DOUBLE)", "DOUBLE")


def as_text(variant: str) -> Column:
    """Return the decoded value if it is a JSON string, else null."""
    return _cast_if_json_type(variant, "^STRING", "STRING")


def _cast_if_json_type(variant: str, type_pattern: str, sql_type: str) -> Column:
    return F.expr(
        f"IF(schema_of_variant({variant}) RLIKE '{type_pattern}',"
        f" try_cast({variant} AS {sql_type}), NULL)"
    )


def _parse_object(json_col: str, fields: Sequence[str]) -> Column:
    # Wrap the line in an array between two sentinels that contain its hash. The line cannot forge
    # them, so all three elements parse as one array only if the line is exactly one JSON value.
    line_hash = f"string(xxhash64({quote(json_col)}))"
    sentinel = f"""'{{"{_SENTINEL_FIELD}":"', {line_hash}, '"}}'"""
    envelope = F.expr(
        f"""concat('{{"items":[', {sentinel}, ',', {quote(json_col)}, ',', {sentinel}, ']}}')"""
    )
    fields_ddl = "".join(f"{quote(field)}: VARIANT, " for field in fields)
    schema = (
        f"items ARRAY<STRUCT<{fields_ddl}{_SENTINEL_FIELD}: STRING>>, damage STRING"
    )

    def unwrap(parsed: Column) -> Column:
        before, line, after = (F.get(parsed["items"], index) for index in range(3))
        sentinels_match = (before[_SENTINEL_FIELD] == F.expr(line_hash)) & (
            after[_SENTINEL_FIELD] == before[_SENTINEL_FIELD]
        )
        is_well_formed = (
            parsed["damage"].isNull()
            & (F.size(parsed["items"]) == 3)
            & line.isNotNull()
        )
        return F.when(
            sentinels_match & is_well_formed,
            F.struct(*(line[field].alias(field) for field in fields)),
        )

    return F.transform(F.array(F.from_json(envelope, schema, _STRICT_OPTIONS)), unwrap)[
        0
    ]


def _parse_field(json_col: str, field: str) -> Column:
    parsed = _parse_object(json_col, [field])
    return F.when(parsed.isNull(), F.parse_json(F.lit("{}"))).otherwise(parsed[field])

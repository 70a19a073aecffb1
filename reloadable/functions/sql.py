"""Helpers for building Spark SQL fragments from column names."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType


def quote(name: str) -> str:
    """Quote ``name`` as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def quoted(names: Iterable[str]) -> list[str]:
    return [quote(name) for name in names]


def struct_of(columns: Iterable[str]) -> str:
    """Build a struct expression from ``columns``. Structs compare field by field, nulls first."""
    return f"struct({', '.join(quoted(columns))})"


def any_null(columns: Iterable[str]) -> str:
    """Build a predicate that is true if any of ``columns`` is null."""
    return " OR ".join(f"{name} IS NULL" for name in quoted(columns))


def columns_equal(
    left: str, right: str, columns: Iterable[str], null_safe: bool
) -> str:
    """Build an equality predicate on ``columns`` between two table aliases."""
    operator = "<=>" if null_safe else "="
    conditions = [
        f"{left}.{name} {operator} {right}.{name}" for name in quoted(columns)
    ]
    return " AND ".join(conditions) or "true"


def to_comparable(expression: str, data_type: DataType) -> str:
    """Serialize ``expression`` to JSON if it contains maps or variants, so Spark can compare it."""
    return f"to_json({expression})" if _lacks_equality(data_type) else expression


def _lacks_equality(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return any(_lacks_equality(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return _lacks_equality(data_type.elementType)
    return isinstance(data_type, MapType | VariantType)

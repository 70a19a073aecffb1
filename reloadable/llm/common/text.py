"""Helpers for strings, text columns and document DataFrames."""

from __future__ import annotations

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ascii_lower(text: Column | str) -> Column:
    """Lowercase the ASCII letters in ``text``, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def digest(text: Column | str) -> Column:
    """Return the 16-byte MD5 digest of ``text`` for use as a join key, or null for null input."""
    return F.unhex(F.md5(text))


def drop_duplicate_rows(docs: DataFrame) -> DataFrame:
    """Deduplicate rows, avoiding a shuffle of the text in the common case of unique ``doc_id``."""
    duplicate_ids = docs.groupBy("doc_id").count().where("count > 1")
    return docs if duplicate_ids.isEmpty() else docs.distinct()


def with_edited_text(docs: DataFrame, edited_text: Column) -> DataFrame:
    """Replace ``text`` with ``edited_text`` where non-null, and update ``n_chars`` if present."""
    updates = {"text": F.coalesce(edited_text, "text")}
    if "n_chars" in docs.columns:
        length = F.length(edited_text).cast(docs.schema["n_chars"].dataType)
        updates["n_chars"] = F.coalesce(length, "n_chars")
    return docs.withColumns(updates)


def replace_spans(text: str, spans: Iterable[tuple[int, int]], replacement: str) -> str:
    """Merge overlapping (start, end) spans of ``text`` and replace each with ``replacement``."""
    parts, cursor = [], 0
    for start, end in sorted(spans):
        if start >= cursor:
            parts += [text[cursor:start], replacement]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])

"""Text and language extraction from raw HTML. All regular expressions run in linear time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NON_TEXT_PATTERN = r"(?is)<(?:(script|style)\b.*?(?:</\1\s*>|\z)|!--.*?(?:-->|\z)|[a-z/!?][^<>]*+>)|&#?\w{1,32};"
_HTML_LANG_PATTERN = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*+=\s*+["']?([a-z]{2,3})(?![a-z])"""
)


def extract_visible_text(html: Column | str) -> Column:
    """Replace each script, style, comment, tag and entity with a space."""
    return F.regexp_replace(html, _NON_TEXT_PATTERN, " ")


def extract_declared_language(html: Column | str) -> Column:
    """Return the primary language code of the ``html`` element, or null if none is declared."""
    return F.nullif(F.regexp_extract(html, _HTML_LANG_PATTERN, 1), F.lit(""))

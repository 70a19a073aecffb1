"""Synthetic text generators and reference implementations for testing the corpus operators."""

from __future__ import annotations

import random
import re
from collections.abc import Hashable, Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)

# Column names the operators use internally, added to inputs to test for name collisions.
CONFLICTING_COLUMNS = (
    "id node shard copies digest text_hash score size position row sum key target tokens draw "
    "_slice _other_doc_id url declared own findings removed component_id item_id toxic"
).split()

_TO_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


class TextGenerator(random.Random):
    """Seeded generator of synthetic words built from the given syllables."""

    def __init__(
        self,
        seed: int,
        syllables: str = "ka lo mi nu pe ra si to vu ze bri dan fel gor",
    ):
        super().__init__(seed)
        self.syllables = syllables.split()

    def words(self, count: int) -> list[str]:
        return [
            "".join(self.choices(self.syllables, k=self.randint(2, 4)))
            for _ in range(count)
        ]

    def text(self, count: int) -> str:
        return " ".join(self.words(count))

    def edited(self, text: str, n_edits: int) -> str:
        """Return ``text`` with up to ``n_edits`` word substitutions, insertions or deletions."""
        words = text.split()
        for _ in range(n_edits):
            index = self.randrange(len(words))
            words[index : index + self.randint(0, 1)] = self.words(self.randint(0, 1))
        return " ".join(words)


def make_documents_df(spark, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ``doc_id`` values starting at 0."""
    return make_id_text_df(spark, list(enumerate(texts)))


def make_id_text_df(spark, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, "doc_id BIGINT, text STRING")


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    return {row[key]: row for row in df.collect()}


def tokenize_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_TO_LOWER))


def shingles(text: str | None, size: int = 5) -> set[tuple[str, ...]]:
    words = tokenize_on_whitespace(text)
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def reference_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}

"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Group documents with identical shingle sets and keep one representative per group.
2. Sort each set by corpus shingle frequency. A set with too many shingles unique to it cannot
   match any other set, which prunes most documents.
3. Partition the remaining sets into tiles by their prefix shingles, and find all similar pairs in
   each tile using an index with set-relation skipping.
4. Compute connected components from the spanning forests of the tiles.

No step truncates or samples. Shingles are compared by 64-bit hashes and whole sets by 128-bit ones.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reloadable.llm.common.components import connected_components
from reloadable.llm.common.corpus_counts import CountLookup, map_with_corpus_counts
from reloadable.llm.common.ragged import RaggedArray
from reloadable.llm.common.tasks import (
    Columns,
    apply_text_udf,
    sanitize_text,
    chunk_texts,
)
from reloadable.llm.common.text import drop_duplicate_rows
from reloadable.llm.common.tiles import CELL_LOAD, connect_in_tiles, link_in_tiles
from reloadable.llm.common.words import (
    FINGERPRINT_TYPE,
    TokenizedTexts,
    set_fingerprints,
    shingle_sets,
    unspaced,
)
from reloadable.llm.kernels.overlaps import exact_threshold, ceil_fraction_of
from reloadable.llm.kernels.skip_join import SkipJoin
from reloadable.operators.joins import broadcast_if_small, lookup_join
from reloadable.storage import CheckpointScope, written

_ORDERED_SETS_SCHEMA = (
    "node BIGINT, copies BIGINT, size BIGINT, n_prefix INT, tokens ARRAY<BIGINT>"
)


def jaccard_components(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    cell_load: int = CELL_LOAD,
    count_links: bool = True,
) -> DataFrame:
    """Cluster documents by linking all pairs with a Jaccard similarity of at least ``threshold``.

    Words are split on ASCII whitespace, and A to Z are lowercased. A text with fewer than
    ``shingle_words`` words is a single shingle. A null or blank text has no shingles and no links.
    Texts are never truncated, and the threshold is inclusive.

    Documents are identified by an integer ``doc_id``, and rows without one are dropped. Duplicate
    rows count once. If an id has several texts, all of their links contribute to its component.
    ``cell_load`` is the number of shingles that a task holds per side; it never changes the result.

    Counting links is quadratic in the size of a near-duplicate group. Disabling ``count_links``
    avoids that cost and returns the same components without the ``n_links`` column.

    Returns:
        One row per ``doc_id`` with ``n_shingles``, ``component_id`` (the minimum id in its
        component), ``n_links`` (the number of other documents linked to it) and ``n_rows`` (the
        number of input rows with that id). Empty input produces an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    texts = texts.where("doc_id IS NOT NULL").withColumn(
        "text_hash", F.xxhash64("text")
    )
    with CheckpointScope() as scope:
        members = scope.pin(_group_identical_sets(texts, shingle_words, scope))
        representatives = _select_representatives(drop_duplicate_rows(texts), members)
        similarity = exact_threshold(threshold)
        sets = scope.pin(
            _build_candidate_sets(representatives, similarity, shingle_words)
        )
        tiled_join = link_in_tiles if count_links else connect_in_tiles
        prefix = F.expr("slice(tokens, 1, n_prefix)")
        compare = partial(_compare_sets, similarity)
        links = tiled_join(sets, prefix, F.size("tokens"), compare, scope, cell_load)
        edges = links.select("node", "root").union(members.select("doc_id", "node"))
        components = connected_components(edges, scope).toDF("doc_id", "component_id")
        aggregations = [
            F.expr("max(n_shingles) AS n_shingles"),
            F.expr("min(coalesce(component_id, doc_id)) AS component_id"),
        ]
        if count_links:
            external_link_counts = links.groupBy("node").agg(
                F.sum("n_links").alias("n_outside")
            )
            members = lookup_join(members, external_link_counts, ["node"])
            aggregations.append(
                F.expr("max(copies - 1 + coalesce(n_outside, 0)) AS n_links")
            )
        grouped_docs = members.join(components, "doc_id", "left").groupBy("doc_id")
        return written(grouped_docs.agg(*aggregations, F.expr("sum(n_rows) AS n_rows")))


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Deduplicate ``docs``, keeping one minimum-id row for each of the :func:`jaccard_components`.

    All columns are preserved, as are rows without an id and documents without words.
    """
    components = jaccard_components(docs, threshold, shingle_words, count_links=False)

    def filter_docs(condition: str, how: str) -> DataFrame:
        ids = broadcast_if_small(components.where(condition).select("doc_id"))
        return docs.join(ids, docs["doc_id"] == ids["doc_id"], how)

    unique_docs = filter_docs("doc_id != component_id OR n_rows > 1", "left_anti")
    has_duplicate_id = "doc_id = component_id AND n_rows > 1"
    if components.where(has_duplicate_id).isEmpty():
        return unique_docs
    min_hash_row = F.min_by(F.struct("*"), F.xxhash64("text")).alias("row")
    return unique_docs.union(
        filter_docs(has_duplicate_id, "left_semi")
        .groupBy("doc_id")
        .agg(min_hash_row)
        .select("row.*")
    )


def _group_identical_sets(
    texts: DataFrame, shingle_words: int, scope: CheckpointScope
) -> DataFrame:
    """Group documents by shingle set, adding the minimum id (``node``) and count (``copies``)."""

    def fingerprint_batch(batch: pa.Array) -> pa.Array:
        sets = _shingle_texts(batch, shingle_words)
        fields = {
            "n_shingles": pa.array(sets.lengths),
            "fingerprint": set_fingerprints(sets),
        }
        return pa.StructArray.from_arrays(fields.values(), list(fields))

    summary_type = f"STRUCT<n_shingles: BIGINT, fingerprint: {FINGERPRINT_TYPE}>"
    summaries = scope.pin(
        texts.withColumn(
            "set", apply_text_udf(texts.sparkSession, fingerprint_batch, summary_type)
        )
        .select("doc_id", "text_hash", "set.n_shingles", "set.fingerprint.*")
        .groupBy("doc_id", "text_hash", "n_shingles", "high", "low")
        .agg(F.count("*").alias("n_rows"))
    )
    groups = (
        summaries.where("n_shingles > 0")
        .groupBy("high", "low")
        .agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    defaults = {
        "node": F.coalesce("node", "doc_id"),
        "copies": F.coalesce("copies", F.lit(1)),
    }
    return (
        lookup_join(summaries, groups, ["high", "low"])
        .withColumns(defaults)
        .drop("high", "low")
    )


def _select_representatives(texts: DataFrame, members: DataFrame) -> DataFrame:
    join_keys = ["doc_id", "text_hash"]
    duplicates = members.where("copies > 1").selectExpr(
        *join_keys, "IF(doc_id = node, copies, 0) AS copies"
    )
    with_counts = texts.join(broadcast_if_small(duplicates), join_keys, "left").fillna(
        {"copies": 1}
    )
    return with_counts.where("copies > 0").drop("text_hash")


def _build_candidate_sets(
    texts: DataFrame, threshold: Fraction, shingle_words: int
) -> DataFrame:
    def extract_shingles(shard: pa.Table) -> np.ndarray:
        return _shingle_texts(shard["text"], shingle_words).values

    order_sets = partial(_order_sets_by_frequency, threshold, shingle_words)
    return map_with_corpus_counts(
        texts, extract_shingles, order_sets, _ORDERED_SETS_SCHEMA
    )


def _compare_sets(
    threshold: Fraction, tile: pa.Table, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    join = SkipJoin(
        RaggedArray.from_arrow(tile["tokens"]), tile["size"].to_numpy(), threshold
    )
    return join.links(left, right)


def _shingle_texts(
    texts: pa.Array | pa.ChunkedArray, shingle_words: int
) -> RaggedArray:
    word_hashes = (
        TokenizedTexts(texts[chunk], unspaced()).hashes for chunk in chunk_texts(texts)
    )
    return RaggedArray.stacked(
        shingle_sets(hashes, shingle_words) for hashes in word_hashes
    )


def _order_sets_by_frequency(
    threshold: Fraction, shingle_words: int, shard: pa.Table, count_of: CountLookup
) -> Columns:
    """Return the candidate sets with only their shared shingles, sorted by ascending frequency."""
    sets = _shingle_texts(shard["text"], shingle_words)
    counts = count_of(sets.values)
    n_shared = sets.with_values(counts > 1).sums(np.int64)
    n_prefix = n_shared - ceil_fraction_of(sets.lengths, threshold) + 1
    is_candidate = (n_shared > 0) & (n_prefix > 0)
    token_mask = (counts > 1) & sets.spread(is_candidate)
    tokens = RaggedArray.of_lengths(sets.values[token_mask], n_shared[is_candidate])
    # The sort is stable, so shingles with equal counts stay in hash order.
    frequency_order = np.lexsort((counts[token_mask], tokens.owners))
    return {
        "node": shard["doc_id"].filter(is_candidate),
        "copies": shard["copies"].filter(is_candidate),
        "size": sets.lengths[is_candidate],
        "n_prefix": n_prefix[is_candidate],
        "tokens": tokens.with_values(tokens.values[frequency_order]).to_arrow(),
    }

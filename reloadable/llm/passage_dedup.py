"""Deduplicate passages across documents using MinHash LSH on paragraphs.

1. Compute LSH band keys for each paragraph and keep it as a candidate only if one of its keys
   occurs elsewhere. A short line also forms a paragraph with the short lines that follow it.
2. Group paragraphs with identical shingle sets into equivalence classes. Compare classes that
   collide in a band, tile by tile, using exact Jaccard similarity.
3. Compute connected components over the verified pairs. In each component, keep the passage in the
   document with the lowest id and remove it from all others.

A passage that starts or ends mid-line may not be similar to any whole paragraph, so each text also
contributes overlapping word windows whose positions depend only on the surrounding words
(winnowing; Schleimer et al., SIGMOD 2003). Identical windows form equivalence classes as well.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reloadable.llm.common.components import connected_components
from reloadable.llm.common.corpus_counts import CountLookup, map_with_corpus_counts
from reloadable.llm.common.ragged import RaggedArray, ragged_ranges
from reloadable.llm.common.tasks import apply_text_udf, sanitize_text, chunk_texts
from reloadable.llm.common.text import replace_spans, drop_duplicate_rows
from reloadable.llm.common.tiles import CELL_LOAD, connect_in_tiles
from reloadable.llm.common.words import (
    FINGERPRINT_TYPE,
    TokenizedTexts,
    to_fingerprint_array,
    hash_multipliers,
    ngram_hashes,
    set_fingerprints,
    shingle_sets,
    unspaced,
)
from reloadable.llm.kernels.minhash import Banding
from reloadable.llm.kernels.overlaps import (
    meets_jaccard_threshold,
    exact_threshold,
    overlap_matrix,
)
from reloadable.operators.joins import broadcast_if_small, lookup_join
from reloadable.storage import CheckpointScope, written

# For word windows, ``paragraph`` is null and the only key is half of the fingerprint.
_PASSAGES_SCHEMA = (
    f"doc_id BIGINT, text_hash BIGINT, start INT, end INT, fingerprint {FINGERPRINT_TYPE},"
    " paragraph STRING, keys ARRAY<BIGINT>"
)
_TEXT_KEYS = ["doc_id", "text_hash"]
_FINGERPRINT_KEYS = ["high", "low"]


@dataclass(frozen=True)
class PassageRule:
    """Criteria for detecting duplicate passages. Words are separated by ASCII whitespace.

    Attributes:
        min_words: Consecutive shorter lines are joined into paragraphs of at least this many words.
            Exact duplicates of this many words are also detected at any position.
        window_words: Window length in words. Up to ``min_words - window_words`` words may remain
            at either end of an exact duplicate.
        threshold: Minimum Jaccard similarity of shingle sets for two paragraphs to match.
        recall: Minimum probability that two paragraphs at the threshold collide in a band.
        max_hashes: Maximum MinHash signature length allowed when tuning the bands.
        line_words: Minimum word count for a line to be a passage on its own. Unrelated texts share
            headings and boilerplate, so those are removed only as part of a longer passage.
    """

    min_words: int = 50
    window_words: int = 36
    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    max_hashes: int = 96
    line_words: int = 20

    def __post_init__(self) -> None:
        if not 0 < self.shingle_words <= self.window_words <= self.min_words:
            raise ValueError(
                "shingle_words, window_words and min_words must be in ascending order"
            )
        if self.line_words < 1:
            raise ValueError("line_words must be at least 1")

    @cached_property
    def banding(self) -> Banding:
        return Banding.tuned(self.threshold, self.recall, self.max_hashes)


def remove_duplicate_passages(
    docs: DataFrame, rule: PassageRule | None = None, cell_load: int = CELL_LOAD
) -> DataFrame:
    """Remove passages from ``text`` that also occur in a document with a lower integer ``doc_id``.

    Passages repeated only within one id are kept. Texts are processed in full, whatever their
    length. Null texts stay null, and rows with a null id are excluded from matching and returned
    unchanged. Duplicate rows get identical results, and empty input gives an empty result.
    ``cell_load`` is the number of characters a task compares per side; it never affects the result.

    Returns:
        One row per input row with ``doc_id``, the remaining ``text``, ``shares_passage`` (also true
        for the document that keeps the passage), ``removed`` (spans of the original text in code
        points, end exclusive) and ``n_removed_chars``.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    duplicate_spans = _find_duplicate_spans(texts, rule or PassageRule(), cell_load)
    texts_with_spans = texts.join(
        broadcast_if_small(duplicate_spans), _TEXT_KEYS, "left"
    )

    def remove_spans(chunk: pa.Array, removed: pa.Array) -> list[str | None]:
        return [
            (
                replace_spans(text, [(s["start"], s["end"]) for s in spans], "")
                if spans
                else None
            )
            for text, spans in zip(chunk.to_pylist(), removed.to_pylist(), strict=True)
        ]

    text_to_edit = F.when(F.size("removed") > 0, F.col("text"))
    deduped_text = F.coalesce(
        apply_text_udf(
            docs.sparkSession, remove_spans, "STRING", text_to_edit, "removed"
        ),
        "text",
    )
    return texts_with_spans.withColumn("text", deduped_text).selectExpr(
        "doc_id",
        "text",
        "removed IS NOT NULL AS shares_passage",
        "coalesce(removed, array()) AS removed",
        "coalesce(aggregate(removed, 0L, (n, s) -> n + s.end - s.start), 0) AS n_removed_chars",
    )


def _find_duplicate_spans(
    texts: DataFrame, rule: PassageRule, cell_load: int
) -> DataFrame:
    """Return the ``removed`` spans for each text that shares a passage with another document."""

    def extract_keys(shard: pa.Table) -> np.ndarray:
        return RaggedArray.from_arrow(_extract_passages(shard, rule)["keys"]).values

    def select_candidates(shard: pa.Table, lookup_counts: CountLookup) -> pa.Table:
        passages = _extract_passages(shard, rule)
        keys = RaggedArray.from_arrow(passages["keys"])
        has_collision = lookup_counts(keys.values) > 1
        is_paragraph_key = keys.spread(passages["paragraph"].is_valid().to_numpy())
        band_keys = keys.where(has_collision & is_paragraph_key).to_arrow()
        passages = passages.drop_columns("keys").append_column("keys", band_keys)
        return passages.filter(keys.where(has_collision).lengths > 0)

    distinct_texts = drop_duplicate_rows(texts.where("doc_id IS NOT NULL")).withColumn(
        "text", sanitize_text()
    )
    with CheckpointScope() as checkpoints:
        passages = checkpoints.pin(
            map_with_corpus_counts(
                distinct_texts, extract_keys, select_candidates, _PASSAGES_SCHEMA
            )
            .select("*", "fingerprint.*")
            .drop("fingerprint")
        )
        windows = (
            passages.where("paragraph IS NULL")
            .groupBy(*_FINGERPRINT_KEYS)
            .agg(*_doc_id_range_aggs("doc_id"))
        )
        paragraphs = _cluster_paragraphs(
            passages.where("paragraph IS NOT NULL"), rule, cell_load, checkpoints
        )
        duplicates = windows.union(paragraphs).where("first_id < last_id")
        spans = passages.select(*_TEXT_KEYS, "start", "end", *_FINGERPRINT_KEYS)
        return written(
            _merge_spans(lookup_join(spans, duplicates, _FINGERPRINT_KEYS, "inner"))
        )


def _doc_id_range_aggs(min_col: str, max_col: str | None = None) -> list:
    return [
        F.min(min_col).alias("first_id"),
        F.max(max_col or min_col).alias("last_id"),
    ]


def _cluster_paragraphs(
    paragraphs: DataFrame,
    rule: PassageRule,
    cell_load: int,
    checkpoints: CheckpointScope,
) -> DataFrame:
    """Return each paragraph fingerprint with the min and max ``doc_id`` of its component."""
    threshold = exact_threshold(rule.threshold)

    def verify_pairs(tile: pa.Table, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        band_keys = RaggedArray.from_arrow(tile["keys"])
        is_match = overlap_matrix(band_keys.take(left), band_keys.take(right)) > 0
        shingles = shingle_sets(
            TokenizedTexts(tile["paragraph"], unspaced()).hashes, rule.shingle_words
        )
        overlaps = overlap_matrix(shingles.take(left), shingles.take(right))
        for row, size in enumerate(shingles.lengths[left]):
            is_match[row] &= meets_jaccard_threshold(
                overlaps[row], size + shingles.lengths[right], threshold
            )
        return is_match

    payload_aggs = [F.first(name).alias(name) for name in ("paragraph", "keys")]
    distinct_paragraphs = checkpoints.pin(
        paragraphs.groupBy(*_FINGERPRINT_KEYS)
        .agg(*_doc_id_range_aggs("doc_id"), F.count("*").alias("copies"), *payload_aggs)
        .withColumn("node", F.monotonically_increasing_id())
    )
    nodes = distinct_paragraphs.select("node", "copies", "paragraph", "keys")
    load = F.length("paragraph")
    edges = connect_in_tiles(
        nodes, F.col("keys"), load, verify_pairs, checkpoints, cell_load
    )
    members = checkpoints.pin(
        distinct_paragraphs.join(
            connected_components(edges, checkpoints), "node", "left"
        ).select(
            *_FINGERPRINT_KEYS,
            "first_id",
            "last_id",
            F.coalesce("component", "node").alias("component"),
        )
    )
    id_ranges = members.groupBy("component").agg(
        *_doc_id_range_aggs("first_id", "last_id")
    )
    return lookup_join(
        members.select(*_FINGERPRINT_KEYS, "component"), id_ranges, ["component"]
    ).drop("component")


def _merge_spans(duplicates: DataFrame) -> DataFrame:
    """Merge the overlapping spans to remove from each text. Each window partition is one text."""
    removals = duplicates.selectExpr(
        *_TEXT_KEYS, "start", "IF(doc_id > first_id, end, NULL) AS end"
    )
    span_window = Window.partitionBy(*_TEXT_KEYS).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_new_span = F.col("end").isNotNull() & F.coalesce(
        F.col("start") > prev_max_end, F.lit(True)
    )
    return (
        removals.withColumn("opening", F.when(starts_new_span, F.col("start")))
        .withColumn("opening", F.max("opening").over(span_window))
        .groupBy(*_TEXT_KEYS, F.col("opening").alias("start"))
        .agg(F.max("end").alias("end"))
        .groupBy(*_TEXT_KEYS)
        .agg(
            F.expr(
                "sort_array(collect_list(IF(end > 0, struct(start, end), NULL))) AS removed"
            )
        )
    )


def _extract_passages(shard: pa.Table, rule: PassageRule) -> pa.Table:
    """Extract paragraphs and word windows from the texts in a shard."""
    tables = []
    for chunk_slice in chunk_texts(shard["text"]):
        words = TokenizedTexts(shard["text"][chunk_slice], unspaced())
        text_keys = shard.select(_TEXT_KEYS)[chunk_slice]
        tables += [
            extract(text_keys, words, rule)
            for extract in (_extract_paragraphs, _join_short_lines, _winnow_windows)
        ]
    return pa.concat_tables(tables).combine_chunks()


def _split_lines(words: TokenizedTexts) -> RaggedArray:
    line_breaks = np.flatnonzero(words.points == ord("\n"))
    return RaggedArray(words.hashes.values, words.starts.searchsorted(line_breaks))


def _extract_span_texts(words: TokenizedTexts, spans: tuple) -> list[str]:
    return [words.texts[row][start:end] for row, start, end in zip(*spans, strict=True)]


def _extract_paragraphs(
    names: pa.Table, words: TokenizedTexts, rule: PassageRule
) -> pa.Table:
    lines = _split_lines(words)
    standalone_lines = np.flatnonzero(
        lines.lengths >= min(rule.line_words, rule.min_words)
    )
    shingles = shingle_sets(lines.take(standalone_lines), rule.shingle_words)
    spans = words.spans(lines.bounds[standalone_lines], lines.lengths[standalone_lines])
    keys = rule.banding.keys(shingles)
    return _table(
        names,
        spans,
        set_fingerprints(shingles),
        _extract_span_texts(words, spans),
        keys,
    )


def _join_short_lines(
    names: pa.Table, words: TokenizedTexts, rule: PassageRule
) -> pa.Table:
    """Starting at each short line, join consecutive short lines until they reach ``min_words``.

    The resulting paragraphs overlap, so matches between neighbours would chain a whole list into
    one component. To prevent this, each is also keyed by its first shingle and compared only with
    paragraphs that start with the same shingle.
    """
    lines = _split_lines(words)
    is_long = lines.lengths >= rule.min_words
    start_lines = np.flatnonzero(~is_long & (lines.lengths > 0))
    start_lines = start_lines[
        words.hashes.remaining[lines.bounds[start_lines]] >= rule.min_words
    ]
    end_lines = lines.bounds.searchsorted(lines.bounds[start_lines] + rule.min_words)
    all_short = ~is_long[end_lines - 1]
    starts = lines.bounds[start_lines[all_short]]
    ends = lines.bounds[end_lines[all_short]]
    word_indices = ragged_ranges(starts, ends)
    shingles = shingle_sets(
        word_indices.with_values(lines.values[word_indices.values]), rule.shingle_words
    )
    prefix_words = lines.values[starts[:, None] + np.arange(rule.shingle_words)]
    prefix_hashes = prefix_words @ hash_multipliers(rule.shingle_words)
    hash_halves = (
        half.to_numpy() ^ prefix_hashes for half in set_fingerprints(shingles).flatten()
    )
    spans = words.spans(starts, ends - starts)
    keys = rule.banding.keys(shingles) ^ prefix_hashes[:, None]
    return _table(
        names,
        spans,
        to_fingerprint_array(*hash_halves),
        _extract_span_texts(words, spans),
        keys,
    )


def _winnow_windows(
    names: pa.Table, words: TokenizedTexts, rule: PassageRule
) -> pa.Table:
    """In each span of ``min_words`` words, select the window with the lowest first-shingle hash."""
    starts = np.flatnonzero(words.hashes.remaining >= rule.min_words)
    if len(starts):
        n_candidates = rule.min_words - rule.window_words + 1
        candidate_hashes = sliding_window_view(
            ngram_hashes(words.hashes, rule.shingle_words), n_candidates
        )
        starts += candidate_hashes.argmin(axis=1)[starts]
        starts = starts[np.diff(starts, prepend=-1) > 0]
    word_hashes = words.hashes.values[starts[:, None] + np.arange(rule.window_words)]
    hash_halves = word_hashes @ hash_multipliers(2 * rule.window_words).reshape(-1, 2)
    spans = words.spans(starts, rule.window_words)
    return _table(
        names,
        spans,
        to_fingerprint_array(*hash_halves.T),
        pa.nulls(len(starts)),
        hash_halves[:, :1],
    )


def _table(
    names: pa.Table,
    spans: tuple,
    fingerprint: pa.Array,
    paragraphs: list | pa.Array,
    keys: np.ndarray,
) -> pa.Table:
    text_indices, starts, ends = spans
    columns = {name: names[name].take(text_indices) for name in _TEXT_KEYS}
    columns |= {"start": starts, "end": ends, "fingerprint": fingerprint}
    key_lists = RaggedArray(
        keys.ravel(), np.arange(len(keys) + 1) * keys.shape[1]
    ).to_arrow()
    return pa.table(
        columns | {"paragraph": pa.array(paragraphs, pa.string()), "keys": key_lists}
    )

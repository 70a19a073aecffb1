"""Detection of documents that leak benchmark items, including fragmented or reordered copies.

1. A seed is a short word n-gram. The corpus is prefiltered with a fixed-size Bloom filter of the
   benchmark's seeds, so the scan emits only a few candidate occurrences and no text is shuffled.
2. These occurrences are joined to the benchmark items. Frequent seeds are pruned from the join when
   an item provably cannot reach the coverage threshold without a rarer seed.
3. For each remaining candidate pair, greedy string tiling matches the longest common word sequences
   first. The pair is a leak if the tiles cover enough of the item.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reloadable.llm.common.tasks import (
    Columns,
    map_batches,
    apply_text_udf,
    sanitize_text,
    chunk_texts,
)
from reloadable.llm.common.text import digest
from reloadable.llm.common.words import TokenizedTexts, letters_and_digits, ngram_hashes
from reloadable.llm.kernels.overlaps import exact_threshold, ceil_fraction_of
from reloadable.llm.kernels.string_tiling import greedy_tiles
from reloadable.operators.joins import broadcast_if_small, lookup_join
from reloadable.storage import CheckpointScope, written

# Cap the Bloom filter at 16 MiB. Saturating it slows the job down but never causes a missed leak.
_MAX_FILTER_BITS = 2**27
_FILTER_BITS_PER_SEED = 256
_PROBE_SHIFTS = (0, 32)

_SPANS_TYPE = "ARRAY<STRUCT<start: INT, end: INT>>"


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    min_coverage: float = 0.5,
    min_tile_words: int = 4,
) -> DataFrame:
    """Check each document's full ``text`` against the benchmark items (``item_id``, ``text``).

    Words are lowercased sequences of letters and digits. A document leaks an item if tiles of at
    least ``min_tile_words`` words cover at least ``min_coverage`` of the item's words. On either
    side, texts that are null or shorter than a tile never match. Duplicate items count once. An
    empty benchmark marks all documents as clean, and an empty corpus produces an empty result.

    Returns:
        One row per input row, including duplicates and rows with a null ID, with ``doc_id``,
        ``contaminated`` and ``n_items`` (the number of leaked items). ``item_id``, ``coverage`` and
        ``tiles`` (end-exclusive code point spans in the document) describe the leaked item with the
        highest coverage, with ties broken by the lowest ID.
    """
    best_match = "min_by(struct(item_id, coverage, tiles), struct(-coverage, item_id, tiles)) AS best"
    with CheckpointScope() as checkpoints:
        leaks = _find_leaks_by_digest(
            docs, benchmark, exact_threshold(min_coverage), min_tile_words, checkpoints
        )
        leak_summary = written(
            leaks.groupBy("digest").agg(F.count("*").alias("n"), F.expr(best_match))
        )
    doc_digests = docs.select("doc_id", digest(sanitize_text()).alias("digest"))
    return lookup_join(doc_digests, leak_summary, ["digest"]).selectExpr(
        "doc_id",
        "n IS NOT NULL AS contaminated",
        "coalesce(n, 0) AS n_items",
        "best.item_id",
        "coalesce(best.coverage, 0) AS coverage",
        "coalesce(best.tiles, array()) AS tiles",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_coverage: float = 0.5,
    min_tile_words: int = 4,
) -> DataFrame:
    """Drop the rows of ``docs`` that :func:`find_leaks` would flag, preserving all columns."""
    with CheckpointScope() as checkpoints:
        leaks = _find_leaks_by_digest(
            docs, benchmark, exact_threshold(min_coverage), min_tile_words, checkpoints
        )
        leak_digests = broadcast_if_small(written(leaks.select("digest").distinct()))
    return docs.join(
        leak_digests,
        digest(sanitize_text(docs["text"])) == leak_digests["digest"],
        "left_anti",
    )


def _find_leaks_by_digest(
    docs: DataFrame,
    benchmark: DataFrame,
    min_coverage: Fraction,
    seed_words: int,
    checkpoints: CheckpointScope,
) -> DataFrame:
    """Return one row per distinct text, keyed by ``digest``, and benchmark item that it leaks."""
    items = checkpoints.pin(
        _prepare_benchmark_items(benchmark, min_coverage, seed_words)
    )
    seeds = items.select("item", F.posexplode("seeds").alias("in_item", "seed"))
    occurrences = checkpoints.pin(
        _find_seed_occurrences(docs, _build_bloom_filter(seeds), seed_words).distinct()
    )

    selective_seeds = _prune_common_seeds(items, seeds, occurrences, seed_words)
    pairs = (
        occurrences.join(selective_seeds, "seed").select("digest", "item").distinct()
    )
    distinct_seeds = seeds.groupBy("item", "seed").agg(
        F.min("in_item").alias("in_item")
    )
    # Each pair's collected list has at most one entry per word of the document.
    shared_seeds = (
        pairs.join(distinct_seeds, "item")
        .join(occurrences, ["digest", "seed"])
        .groupBy("digest", "item")
        .agg(
            F.sort_array(F.collect_list(F.struct("in_text", "in_item", "start", "end")))
        )
        .toDF("digest", "item", "shared")
    )
    candidates = lookup_join(shared_seeds, items.drop("seeds"), ["item"], "inner")
    candidates = candidates.where(F.size("shared") * seed_words >= F.col("n_needed"))
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    schema = f"digest BINARY, item_id {id_type}, coverage DOUBLE, tiles {_SPANS_TYPE}"
    return map_batches(candidates, partial(_score_candidate_pairs, seed_words), schema)


def _prepare_benchmark_items(
    benchmark: DataFrame, min_coverage: Fraction, seed_words: int
) -> DataFrame:
    """Compute each item's ``words``, ``seeds`` and the number of words a leak must cover."""

    def tokenize_items(texts: pa.Array) -> pa.Array:
        words = TokenizedTexts(texts, letters_and_digits()).hashes
        ngrams = words.with_values(ngram_hashes(words, seed_words))
        seeds = ngrams.where(words.remaining >= seed_words)
        fields = [
            words.to_arrow(),
            seeds.to_arrow(),
            pa.array(ceil_fraction_of(words.lengths, min_coverage)),
        ]
        return pa.StructArray.from_arrays(fields, ["words", "seeds", "n_needed"])

    item_type = "STRUCT<words: ARRAY<BIGINT>, seeds: ARRAY<BIGINT>, n_needed: INT>"
    return (
        benchmark.select("item_id", "text")
        .distinct()
        .select(
            "item_id",
            apply_text_udf(benchmark.sparkSession, tokenize_items, item_type).alias(
                "prepared"
            ),
        )
        .select(F.monotonically_increasing_id().alias("item"), "item_id", "prepared.*")
    )


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    n_bits = min(
        2 ** ((seeds.count() + 1) * _FILTER_BITS_PER_SEED).bit_length(),
        _MAX_FILTER_BITS,
    )
    probes = ", ".join(
        f"shiftright(seed, {shift}) & {n_bits - 1}" for shift in _PROBE_SHIFTS
    )
    bitmasks = (
        seeds.selectExpr(f"explode(array({probes})) AS bit")
        .groupBy(F.expr("bit div 64 AS word"))
        .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64))) AS bits"))
        .toArrow()
    )
    bloom_filter = np.zeros(n_bits // 64, np.int64)
    bloom_filter[bitmasks["word"].to_numpy()] = bitmasks["bits"].to_numpy()
    return bloom_filter


def _find_seed_occurrences(
    docs: DataFrame, bloom_filter: np.ndarray, seed_words: int
) -> DataFrame:
    """Return the seeds in ``docs`` that pass the Bloom filter, with their word index and span."""

    def scan_chunk(chunk: pa.RecordBatch) -> pa.Table:
        words = TokenizedTexts(chunk["text"], letters_and_digits())
        seeds = ngram_hashes(words.hashes, seed_words)
        candidates = np.flatnonzero(words.hashes.remaining >= seed_words)
        for shift in _PROBE_SHIFTS:
            bits = (seeds[candidates] >> shift) & (64 * len(bloom_filter) - 1)
            candidates = candidates[(bloom_filter[bits >> 6] >> (bits & 63)) & 1 == 1]
        text_idx, start, end = words.spans(candidates, seed_words)
        columns = [
            chunk["digest"].take(text_idx),
            seeds[candidates],
            candidates - words.bounds[text_idx],
            start,
            end,
        ]
        return pa.table(columns, ["digest", "seed", "in_text", "start", "end"])

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            tables = [scan_chunk(batch[chunk]) for chunk in chunk_texts(batch["text"])]
            yield pa.concat_tables(tables).combine_chunks()

    texts = docs.select(sanitize_text().alias("text")).withColumn(
        "digest", digest("text")
    )
    return map_batches(
        texts,
        scan_partition,
        "digest BINARY, seed BIGINT, in_text INT, start INT, end INT",
    )


def _prune_common_seeds(
    items: DataFrame, seeds: DataFrame, occurrences: DataFrame, seed_words: int
) -> DataFrame:
    """Drop each item's most frequent seeds, as long as they alone cover too few words to leak."""
    seed_counts = lookup_join(
        seeds, occurrences.groupBy("seed").agg(F.count("*").alias("n")), ["seed"]
    )
    counts_by_position = F.sort_array(
        F.collect_list(F.expr("struct(in_item, coalesce(n, 0) AS n)"))
    )
    counts_by_item = seed_counts.groupBy("item").agg(
        counts_by_position["n"].alias("counts")
    )
    max_count_per_word = f"""transform(words, (word, i) -> array_max(
        slice(counts, greatest(i - {seed_words} + 2, 1), least(i + 1, {seed_words}))))"""
    return (
        items.join(counts_by_item, "item")
        .withColumn(
            "limit", F.expr(f"sort_array({max_count_per_word}, false)[n_needed - 1]")
        )
        .selectExpr("item", "limit", "inline(arrays_zip(seeds, counts)) AS (seed, n)")
        .where("n BETWEEN 1 AND limit")
        .select("item", "seed")
        .distinct()
    )


def _score_candidate_pairs(
    seed_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        leaks = {"digest": [], "item_id": [], "coverage": [], "tiles": []}
        for row in range(batch.num_rows):
            (pair,) = batch[row : row + 1].to_pylist()
            n_covered, spans = _compute_tile_coverage(
                pair["words"], pair["shared"], seed_words
            )
            if n_covered >= pair["n_needed"]:
                pair |= {"coverage": n_covered / len(pair["words"]), "tiles": spans}
                for name, values in leaks.items():
                    values.append(pair[name])
        yield leaks


def _compute_tile_coverage(
    item_words: list[int], shared_seeds: list[dict], seed_words: int
) -> tuple[int, list[tuple[int, int]]]:
    """Return the number of item words covered by tiles, and the tiles' spans in the document.

    Tiles consist only of shared seeds, so the document is rebuilt from them with ``None`` for gaps.
    """
    doc_words, seeds_by_position, prev_end = [], {}, 0
    for seed in shared_seeds:
        if seed["in_text"] > prev_end:
            doc_words.append(None)
        n_overlap = max(prev_end - seed["in_text"], 0)
        seeds_by_position[len(doc_words) - n_overlap] = seed
        doc_words += item_words[
            seed["in_item"] + n_overlap : seed["in_item"] + seed_words
        ]
        prev_end = seed["in_text"] + seed_words
    tiles = greedy_tiles(item_words, doc_words, seed_words)
    spans = [
        (
            seeds_by_position[position]["start"],
            seeds_by_position[position + length - seed_words]["end"],
        )
        for _, position, length in tiles
    ]
    return sum(tile.length for tile in tiles), sorted(spans)

"""Sketches, samples and Bloom filters for analyzing keys without shuffling them."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reloadable.functions.sql import quote, quoted
from reloadable.operators.joins import lookup_join

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
SKETCH_LOG_REGISTERS = 14

# A Bloom filter block is eight 64-bit words, and a key sets one bit in each. At 32 keys per block
# (two bytes per key), the false positive rate is about 0.1%.
_WORD_COLUMNS = [f"word_{index}" for index in range(8)]
_KEYS_PER_BLOCK = 32

# One task merges every other task's counters, so their number must not grow with the input.
_MAX_COUNTER_SETS = 16_384


def distinct_sketch(column: str) -> Column:
    """Aggregate a column's distinct non-null values into a HyperLogLog sketch."""
    # Hash the values first because the sketch library ignores empty strings.
    hash_expr = f"IF({quote(column)} IS NULL, NULL, xxhash64({quote(column)}))"
    return F.expr(f"hll_sketch_agg({hash_expr}, {SKETCH_LOG_REGISTERS})")


def in_key_sample(keys: Sequence[str], fraction: float) -> Column:
    """Build a filter that samples about ``fraction`` of keys, stable across tables and runs."""
    if not 0 < fraction <= 1:
        raise ValueError("the sampling fraction must lie above 0 and at most at 1")
    max_hash = math.ceil(fraction * 2**63) - 1
    return F.expr(
        f"shiftrightunsigned(xxhash64({', '.join(quoted(keys))}), 1) <= {max_hash}L"
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Find each column's values, including null, that occur in more than ``min_share`` of rows.

    Returns ``column_name``, ``key_value`` as a string, ``n_rows`` and ``total_rows``. The first
    pass uses a fixed number of counters to find at most ``2 / min_share`` candidates per column,
    with no false negatives. The second pass counts only those, so rare values are never shuffled.
    """
    strings_df = df.selectExpr(
        *(f"string({name}) AS {name}" for name in quoted(columns))
    )
    freq_df = strings_df.coalesce(_MAX_COUNTER_SETS).freqItems(
        quoted(columns), support=min_share / 2
    )
    (candidates,) = freq_df.collect()
    total_rows = df.count()
    entries = []
    for name, values in zip(columns, candidates, strict=True):
        column = F.col(quote(name))
        is_candidate = column.isNull() | column.isin(
            [value for value in values if value is not None]
        )
        entry = F.struct(F.lit(name).alias("column_name"), column.alias("key_value"))
        entries.append(F.when(is_candidate, entry))
    return (
        strings_df.select(F.inline(F.array(*entries)))
        .where("column_name IS NOT NULL")
        .groupBy("column_name", "key_value")
        .agg(F.count("*").alias("n_rows"))
        .where(F.col("n_rows") > min_share * total_rows)
        .withColumn("total_rows", F.lit(total_rows).cast("long"))
    )


def build_bloom_filter(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a split-block Bloom filter over the keys, as a DataFrame with one row per block.

    The filter is distributed, so it scales with the key count and is never held on one machine.
    """
    n_blocks = max(1, math.ceil(df.count() / _KEYS_PER_BLOCK))
    word_aggs = [
        F.expr(f"bit_or({mask}) AS {word}") for word, mask in _key_bits(keys).items()
    ]
    blocks_df = df.groupBy(_block(keys, n_blocks).alias("block")).agg(*word_aggs)
    return blocks_df.withColumn("n_blocks", F.lit(n_blocks).cast("long"))


def with_bloom_match(
    df: DataFrame, bloom_df: DataFrame, keys: Sequence[str], name: str
) -> DataFrame:
    """Add boolean column ``name`` by probing a filter from :func:`build_bloom_filter`.

    False means the key is definitely absent; true means it may be present.
    """
    first_block = bloom_df.select("n_blocks").first()
    probe_df = df.withColumn(
        "block", _block(keys, first_block[0] if first_block else 1)
    )
    all_set = " AND ".join(
        f"({word} & {mask}) != 0" for word, mask in _key_bits(keys).items()
    )
    return lookup_join(probe_df, bloom_df, ["block"]).selectExpr(
        *quoted(df.columns), f"coalesce({all_set}, false) AS {quote(name)}"
    )


def _block(keys: Sequence[str], n_blocks: int) -> Column:
    return F.expr(f"pmod(xxhash64('block', {', '.join(quoted(keys))}), {n_blocks}L)")


def _key_bits(keys: Sequence[str]) -> dict[str, str]:
    """Build SQL for each word's single-bit mask, using six bits of the key's hash per word."""
    hash_expr = f"xxhash64('bits', {', '.join(quoted(keys))})"
    return {
        word: f"shiftleft(1L, int(shiftright({hash_expr}, {6 * index}) & 63))"
        for index, word in enumerate(_WORD_COLUMNS)
    }

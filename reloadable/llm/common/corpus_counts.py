"""Corpus-wide frequency lookups for hashed text features.

Exploding a corpus into one row per shingle, counting and joining back would shuffle several times
its size. Instead, texts are hash-partitioned into shards of bounded size. Each shard pre-aggregates
its keys and sends the partial counts to buckets as packed arrays. Each bucket sums them and returns
totals only for the few keys that occur more than once. Even a hot key that appears in a third of
all texts costs just one entry per shard.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reloadable.llm.common.ragged import RaggedArray
from reloadable.llm.common.tasks import Columns, map_cogroups, map_groups

SHARD_BYTES = 8 * 2**20

CountLookup = Callable[[np.ndarray], np.ndarray]

_BUCKET_COUNTS_SCHEMA = (
    "shard BIGINT, bucket BIGINT, tags ARRAY<INT>, counts ARRAY<INT>"
)
_TAG_BITS = 31
_MAX_INT = 2**_TAG_BITS - 1


def map_with_corpus_counts(
    texts: DataFrame,
    key_func: Callable[[pa.Table], np.ndarray],
    map_func: Callable[[pa.Table, CountLookup], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``map_func`` to each shard of ``texts``, passing it a lookup for corpus-wide counts.

    ``texts`` must have distinct rows with at least ``doc_id`` and a non-null ``text``.
    ``key_func`` returns a shard's 64-bit hashes. Keys are shuffled as a bucket plus a 31-bit tag,
    so about one in two thousand collides with another key and shares its count. Counts are
    therefore never underestimated, and they are consistent across shards.
    """
    (n_bytes,) = texts.agg(F.sum(F.octet_length("text"))).first()
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    n_shards = max(math.ceil((n_bytes or 0) / SHARD_BYTES), parallelism)
    shard_id = F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_shards))
    # Both passes reuse this shuffle.
    shards = texts.withColumn("shard", shard_id).repartition("shard")

    def count_shard_keys(shard: pa.Table) -> Columns:
        return _count_shard_tags(
            shard["shard"][0].as_py(), _slots(key_func(shard), n_shards)
        )

    def map_shard(shard: pa.Table, total_counts: pa.Table) -> Columns:
        return map_func(
            shard, lambda keys: _lookup_counts(total_counts, _slots(keys, n_shards))
        )

    partial_counts = map_groups(
        shards, ["shard"], count_shard_keys, _BUCKET_COUNTS_SCHEMA
    )
    total_counts = map_groups(
        partial_counts, ["bucket"], _sum_bucket_counts, _BUCKET_COUNTS_SCHEMA
    )
    return map_cogroups(shards, total_counts, ["shard"], map_shard, schema)


def _slots(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    return ((keys >> _TAG_BITS) % n_buckets) << _TAG_BITS | (keys & _MAX_INT)


def _count_shard_tags(shard_id: int, slots: np.ndarray) -> Columns:
    slots, counts = np.unique(slots, return_counts=True)
    buckets, bucket_sizes = np.unique(slots >> _TAG_BITS, return_counts=True)
    tags = RaggedArray.of_lengths((slots & _MAX_INT).astype(np.int32), bucket_sizes)
    return {
        "shard": np.full(len(buckets), shard_id),
        "bucket": buckets,
        "tags": tags.to_arrow(),
        "counts": tags.with_values(counts.astype(np.int32)).to_arrow(),
    }


def _sum_bucket_counts(parcels: pa.Table) -> Columns:
    """Replace a bucket's per-shard counts with corpus totals, dropping tags that occur once."""
    tags = RaggedArray.from_arrow(parcels["tags"])
    codes = pc.dictionary_encode(tags.values).indices.to_numpy()
    totals = np.bincount(codes, RaggedArray.from_arrow(parcels["counts"]).values)[codes]
    repeated_tags = tags.where(totals > 1)
    counts = repeated_tags.with_values(
        np.minimum(totals[totals > 1], _MAX_INT).astype(np.int32)
    )
    result = parcels.select(["shard", "bucket"]).append_column(
        "tags", repeated_tags.to_arrow()
    )
    return result.append_column("counts", counts.to_arrow()).filter(
        repeated_tags.lengths > 0
    )


def _lookup_counts(total_counts: pa.Table, slots: np.ndarray) -> np.ndarray:
    tags = RaggedArray.from_arrow(total_counts["tags"])
    repeated_slots = (
        tags.spread(total_counts["bucket"].to_numpy()) << _TAG_BITS | tags.values
    )
    indices = pc.index_in(slots, pa.array(repeated_slots))
    return pc.list_flatten(total_counts["counts"]).take(indices).fill_null(1).to_numpy()

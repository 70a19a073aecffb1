"""Exact top-k inner product search over an impact-ordered inverted index.

The index is a table of posting segments, partitioned into shards of bounded size. Each pair of
query block and shard is searched in one task, which computes an exact local top k; Spark then
merges these partial results.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reloadable.llm.common.ragged import RaggedArray
from reloadable.llm.common.tasks import Columns, map_cogroups
from reloadable.llm.kernels.impact_shard import ImpactShard
from reloadable.storage import written

SHARD_POSTINGS = 2**21
BLOCK_QUERIES = 4096

_MAX_SQUARED_NORM = 2.0**62


def quantise_vectors(vectors: DataFrame, scale: float = 64) -> DataFrame:
    """Quantise each ``embedding`` component x to floor(scale * x); return ``vec_id``, ``impacts``.

    Rows are dropped if the id or vector is null, a component is null or non-finite, or the norm is
    so large that scores could overflow 64 bits. Rows are deduplicated by id, keeping the
    lexicographically smallest quantised vector.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    # A null component makes the norm null, and a non-finite one makes it exceed the limit.
    squared_norm = F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x)
    return (
        vectors.where(F.col("vec_id").isNotNull() & (squared_norm < _MAX_SQUARED_NORM))
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(F.transform(scaled, lambda x: F.floor(x))).alias("impacts"))
    )


@dataclass(frozen=True)
class ImpactIndex:
    """A sharded, impact-ordered inverted index.

    ``segments`` has columns ``shard``, ``dimension``, ``impact`` and ``members`` (the vector ids).
    """

    segments: DataFrame
    n_shards: int

    @classmethod
    def build(
        cls, vectors: DataFrame, shard_postings: int = SHARD_POSTINGS
    ) -> ImpactIndex:
        """Index :func:`quantise_vectors` output in shards of about ``shard_postings`` postings."""
        n_vectors, n_dims = vectors.agg(F.count("*"), F.max(F.size("impacts"))).first()
        n_shards = max(math.ceil(n_vectors * (n_dims or 1) / shard_postings), 1)
        postings = vectors.select(
            _hash_bucket("vec_id", n_shards).alias("shard"),
            "vec_id",
            F.posexplode_outer("impacts").alias("dimension", "impact"),
        ).fillna(0)
        members = F.collect_list("vec_id").alias("members")
        return cls(
            written(postings.groupBy("shard", "dimension", "impact").agg(members)),
            n_shards,
        )

    def search(self, queries: DataFrame, k: int, skip_own_id: bool = True) -> DataFrame:
        """Return up to ``k`` top-scoring vectors for each query from :func:`quantise_vectors`.

        Ties are broken by the smaller id. If two vectors differ in length, missing components count
        as 0. An empty index or query table gives an empty result.

        Returns:
            ``query_id``, 1-based ``rank``, ``vec_id`` and the integer ``score``.
        """
        if k < 1:
            raise ValueError(f"k must be at least 1, not {k}")
        target_tasks = 2 * queries.sparkSession.sparkContext.defaultParallelism
        n_blocks = math.ceil(
            max(queries.count() / BLOCK_QUERIES, target_tasks / self.n_shards)
        )
        shards = self.segments.withColumn("block", _explode_buckets(n_blocks))
        query_blocks = queries.select(
            "vec_id", "impacts", _hash_bucket("vec_id", n_blocks).alias("block")
        )
        candidates = map_cogroups(
            shards,
            query_blocks.withColumn("shard", _explode_buckets(self.n_shards)),
            ["shard", "block"],
            partial(_search_shard, k + skip_own_id),
            "query_id BIGINT, vec_id BIGINT, score BIGINT",
        )
        if skip_own_id:
            candidates = candidates.where("vec_id != query_id")
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        ranked = candidates.withColumn("rank", F.row_number().over(rank_window))
        return ranked.where(F.col("rank") <= k).select(
            "query_id", "rank", "vec_id", "score"
        )


def _hash_bucket(column: str, n_buckets: int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(n_buckets)).cast("int")


def _explode_buckets(n_buckets: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1)))


def _search_shard(k: int, segments: pa.Table, queries: pa.Table) -> Columns:
    shard = ImpactShard(
        segments["dimension"].to_numpy(),
        segments["impact"].to_numpy(),
        RaggedArray.from_arrow(segments["members"]),
    )
    vectors = RaggedArray.from_arrow(queries["impacts"])
    ids, scores = zip(
        *(shard.best(vectors[row], k) for row in range(len(vectors))), strict=True
    )
    return {
        "query_id": queries["vec_id"]
        .to_numpy()
        .repeat([len(top_ids) for top_ids in ids]),
        "vec_id": np.concatenate(ids),
        "score": np.concatenate(scores),
    }

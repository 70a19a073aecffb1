"""Document scoring by masked pseudo-likelihood, using a model trained on the corpus itself.

A network predicts each word from its left and right context, and a document's score is the sum of
those conditional log-probabilities (Salazar et al., ACL 2020). Fluent text scores high, and
shuffled words, mixed languages and gibberish score low.

Training is data parallel and covers every word. Documents are hash-partitioned into steps, and each
step into shards of bounded size. Every shard trains its own replica of the network, and replicas
are averaged by tree aggregation. Only one network and the counts of a fixed number of frequent
words are collected to the driver. All other word counts stay in a table joined during scoring.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reloadable.llm.common.ragged import RaggedArray
from reloadable.llm.common.tasks import (
    Columns,
    map_batches,
    map_groups,
    apply_text_udf,
    sanitize_text,
    chunk_texts,
)
from reloadable.llm.common.text import drop_duplicate_rows
from reloadable.llm.common.vocabulary import get_most_frequent_words
from reloadable.llm.common.words import TokenizedTexts, letters_and_digits
from reloadable.llm.kernels.window_network import NetworkShape, WindowNetwork
from reloadable.operators.joins import lookup_join
from reloadable.storage import pinned, written

_RARE = 0
# Pseudo-count for words absent from the corpus, lower than any observed count.
_UNSEEN_COUNT = 0.5
_SCORED = "STRUCT<n: BIGINT, total: DOUBLE, rare: ARRAY<BIGINT>>"
_NETWORKS = "shard BIGINT, n_windows BIGINT, parameters BINARY"
_AVERAGED_AT_ONCE = 8
# Maximum number of word counts held by a scoring task, at 16 bytes each. Does not affect scores.
_COUNTS_IN_TASKS = 2**18
# Hashing performs best on smaller text chunks than the network does.
_HASHED_BYTES = 2**16


@dataclass(frozen=True)
class TrainingConfig:
    """Model dimensions and training hyperparameters.

    Attributes:
        vocabulary_size: Maximum number of frequent words that get their own token. All other
            words share one out-of-vocabulary (OOV) token and are distinguished by their counts.
        reach: Number of context words on each side of the target word.
        steps: Number of parameter averaging rounds per pass over the corpus.
        shard_windows: Approximate number of masked words per training task.
    """

    vocabulary_size: int = 8_000
    reach: int = 2
    embedding_size: int = 16
    hidden_size: int = 32
    passes: int = 1
    steps: int = 3
    shard_windows: int = 300_000
    batch_size: int = 1_024
    learning_rate: float = 0.2
    seed: int = 0


@dataclass(frozen=True)
class Vocabulary:
    """Maps word hashes to token ids starting at 1. All OOV words map to token 0."""

    hashes: pa.Array
    counts: np.ndarray

    def tokens(self, words: RaggedArray) -> RaggedArray:
        indices = pc.index_in(words.values, self.hashes).fill_null(_RARE - 1)
        return words.with_values(indices.to_numpy() + 1)


@dataclass(frozen=True)
class MaskedLanguageModel:
    """A masked language model over words, defined as lowercased runs of letters and digits.

    Attributes:
        word_counts: A materialized table of every ``word`` hash in the corpus and its count ``n``.
    """

    vocabulary: Vocabulary
    network: WindowNetwork
    word_counts: DataFrame

    def score(self, docs: DataFrame) -> DataFrame:
        """Score every word of every ``text``, without truncation.

        OOV words split their token's probability in proportion to their corpus counts, so unseen
        gibberish scores below all of them. Duplicate rows and null ids are scored like any other
        row. Empty input gives an empty result.

        Returns:
            One row per input row, in order: ``doc_id``, ``n_tokens``, ``pseudo_log_likelihood`` in
            nats, and ``pseudo_perplexity``. Null texts and texts without words get 0, 0 and null.
        """
        frequent = _collect_frequent_counts(self.word_counts)
        predict = partial(_score_texts, self.vocabulary, self.network, frequent)
        predicted = apply_text_udf(docs.sparkSession, predict, _SCORED).alias(
            "predicted"
        )
        scored = docs.select("doc_id", predicted).select("doc_id", "predicted.*")
        with pinned(
            scored.withColumn("row", F.monotonically_increasing_id())
        ) as indexed:
            rare_words = indexed.select("row", F.explode("rare").alias("word"))
            # The join key is never null, and a plain key sorts faster than a null-safe one.
            corrections = (
                rare_words.join(self.word_counts, "word")
                .groupBy("row")
                .agg(F.sum(F.log(F.col("n") / _UNSEEN_COUNT)).alias("gain"))
            )
            totals = written(
                lookup_join(indexed.drop("rare"), corrections, ["row"]).selectExpr(
                    "row", "doc_id", "n", "total + coalesce(gain, 0) AS total"
                )
            )
        return totals.orderBy("row").selectExpr(
            "doc_id",
            "n AS n_tokens",
            "total AS pseudo_log_likelihood",
            "exp(-try_divide(total, n)) AS pseudo_perplexity",
        )


def fit_masked_model(
    docs: DataFrame, training: TrainingConfig | None = None
) -> MaskedLanguageModel:
    """Count the words in ``docs`` and train a masked language model on all of them.

    The result is independent of row order and partitioning, and duplicate rows count once. Null
    texts have no words, and a corpus without words gives an untrained model.
    """
    training = training or TrainingConfig()
    docs = drop_duplicate_rows(docs.select("doc_id", "text"))
    word_counts = _count_words(docs)
    vocabulary = _build_vocabulary(word_counts, training.vocabulary_size)
    shape = NetworkShape(
        len(vocabulary.counts),
        training.reach,
        training.embedding_size,
        training.hidden_size,
    )
    network = WindowNetwork.untrained(shape, vocabulary.counts, training.seed)
    windows_per_step = vocabulary.counts.sum() / training.steps
    n_shards = max(math.ceil(windows_per_step / training.shard_windows), 1)

    pack = partial(_pack_tokens, vocabulary, shape)
    shuffle_key = F.xxhash64(F.lit(training.seed), "doc_id", "text").alias("draw")
    tokens = apply_text_udf(docs.sparkSession, pack, "BINARY").alias("tokens")
    with pinned(docs.select(shuffle_key, tokens)) as packed:
        for step in range(training.passes * training.steps):
            shards = packed.where(
                f"pmod(draw, {training.steps}) = {step % training.steps} AND length(tokens) > 0"
            ).withColumn(
                "shard", F.expr(f"pmod(draw div {training.steps}, {n_shards})")
            )
            train = partial(_train_shard, network, training, step)
            replicas = map_groups(shards, ["shard"], train, _NETWORKS)
            for row in _average_networks(replicas, n_shards).collect():
                network = WindowNetwork(
                    shape, np.frombuffer(row.parameters, np.float32)
                )
    return MaskedLanguageModel(vocabulary, network, word_counts)


def _hash_words(texts: pa.Array) -> RaggedArray:
    chunks = chunk_texts(texts, _HASHED_BYTES)
    return RaggedArray.stacked(
        TokenizedTexts(texts[chunk], letters_and_digits()).hashes for chunk in chunks
    )


def _count_words(docs: DataFrame) -> DataFrame:
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            words = [
                _hash_words(batch["text"][chunk]).values
                for chunk in chunk_texts(batch["text"])
            ]
            hashes, counts = np.unique(np.concatenate(words), return_counts=True)
            yield {"word": hashes, "n": counts}

    partial_counts = map_batches(
        docs.select(sanitize_text().alias("text")), count_words, "word LONG, n LONG"
    )
    return written(partial_counts.groupBy("word").agg(F.sum("n").alias("n")))


def _build_vocabulary(word_counts: DataFrame, size: int) -> Vocabulary:
    (total,) = word_counts.selectExpr("coalesce(sum(n), 0)").first()
    top_words = get_most_frequent_words(word_counts, size)
    return Vocabulary(
        hashes=pa.array(list(top_words), pa.int64()),
        counts=np.array([total - sum(top_words.values()), *top_words.values()]),
    )


def _collect_frequent_counts(word_counts: DataFrame) -> pd.Series:
    """Collect the top word counts, indexed by hash, so only the long tail needs a shuffle."""
    top_words = get_most_frequent_words(word_counts, _COUNTS_IN_TASKS)
    return pd.Series(
        np.fromiter(top_words.values(), np.int64), np.fromiter(top_words, np.int64)
    )


def _score_texts(
    vocabulary: Vocabulary, network: WindowNetwork, frequent: pd.Series, texts: pa.Array
) -> pa.Array:
    """Return each text's word count ``n``, ``rare`` words, and ``total`` scoring those as unseen.

    Words with a count in ``frequent`` are fully scored here and excluded from ``rare``.
    """
    words = _hash_words(texts)
    tokens = vocabulary.tokens(words)
    is_rare = tokens.values == _RARE
    scores = network.log_probabilities(network.shape.windows(tokens))
    rare_indices = np.flatnonzero(is_rare)
    counts = frequent.reindex(words.values[rare_indices], fill_value=0).to_numpy()
    rare_probs = np.maximum(counts, _UNSEEN_COUNT) / (
        vocabulary.counts[_RARE] + _UNSEEN_COUNT
    )
    scores[rare_indices] += np.log(rare_probs)
    is_rare[rare_indices] = counts == 0
    fields = [
        tokens.lengths,
        tokens.with_values(scores).sums(),
        words.where(is_rare).to_arrow(),
    ]
    return pa.StructArray.from_arrays(fields, ["n", "total", "rare"])


def _pack_tokens(
    vocabulary: Vocabulary, shape: NetworkShape, texts: pa.Array
) -> list[bytes]:
    """Serialize each text's token ids. Windows are several times larger, so shards build them."""
    tokens = vocabulary.tokens(_hash_words(texts))
    packed = tokens.with_values(
        tokens.values.astype(np.min_scalar_type(shape.n_tokens))
    )
    return [packed[row].tobytes() for row in range(len(packed))]


def _train_shard(
    start: WindowNetwork, training: TrainingConfig, step: int, shard: pa.Table
) -> Columns:
    packed = shard.sort_by("draw")["tokens"]
    tokens = np.frombuffer(
        b"".join(packed.to_pylist()), np.min_scalar_type(start.shape.n_tokens)
    )
    lengths = pc.binary_length(packed).to_numpy() // tokens.itemsize
    windows = start.shape.windows(RaggedArray.of_lengths(tokens, lengths))
    order = np.random.default_rng([training.seed, step]).permutation(len(windows))
    shuffled = windows.take(order, axis=0)
    network = WindowNetwork(start.shape, start.parameters.copy())
    network.train(shuffled, training.batch_size, training.learning_rate / (1 + step))
    return _network_row(shard["shard"][0].as_py(), len(windows), network.parameters)


def _average_networks(networks: DataFrame, n_shards: int) -> DataFrame:
    """Tree-aggregate the networks into at most one row: their mean, weighted by window count."""

    def average(group: pa.Table) -> Columns:
        n_windows = pc.sum(group["n_windows"]).as_py()
        weighted_sum = 0
        for row in pc.sort_indices(group["shard"]).to_pylist():
            parameters = np.frombuffer(group["parameters"][row].as_buffer(), np.float32)
            weighted_sum = weighted_sum + parameters * np.float64(
                group["n_windows"][row].as_py()
            )
        return _network_row(
            group["parent"][0].as_py(), n_windows, weighted_sum / n_windows
        )

    while n_shards > 1:
        children = networks.withColumn(
            "parent", F.expr(f"shard div {_AVERAGED_AT_ONCE}")
        )
        networks = map_groups(children, ["parent"], average, _NETWORKS)
        n_shards = math.ceil(n_shards / _AVERAGED_AT_ONCE)
    return networks


def _network_row(shard: int, n_windows: int, parameters: np.ndarray) -> Columns:
    packed = parameters.astype(np.float32).tobytes()
    return {"shard": [shard], "n_windows": [n_windows], "parameters": [packed]}

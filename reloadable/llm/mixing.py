"""Mix sources to target weights by weighted fair queueing, using only DataFrame operations.

Each source is a queue of its documents in shuffled order. A document's virtual finish time is the
queue's cumulative word count through that document, divided by the source's target weight. Sorting
by finish time interleaves the sources so that every segment of the stream has the target
proportions, and the stream is truncated at the budget. Both running sums are computed over range
partitions, so neither a source nor the stream passes through a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reloadable.functions.sql import quote
from reloadable.operators.joins import lookup_join
from reloadable.operators.ordered import SLICE, OrderedGroups, with_global_row_number
from reloadable.storage import CheckpointScope, written

_WHITESPACE_CHARS = r"\x20\x09-\x0D"
_DOCUMENT_KEYS = ["doc_id", "content_hash"]


@dataclass(frozen=True)
class MixPlan:
    """A plan for mixing sources. Holds metadata only, no text.

    Attributes:
        documents: The candidate documents, from :func:`compute_document_sizes`.
        targets: The ``source_size`` and ``target`` of each ``source``, in words.
        stream: One row per document occurrence: ``position`` (its word offset in the mix), the
            1-based ``epoch`` of its source, and ``n_words``. Documents are used in full, except
            that each source's last one is truncated where the source reaches its target.
    """

    documents: DataFrame
    targets: DataFrame
    stream: DataFrame

    def per_document(self) -> DataFrame:
        """Report ``doc_id``, ``size``, ``source_size``, ``target``, words ``taken``, ``source``."""
        usage = self.stream.groupBy(*_DOCUMENT_KEYS).agg(
            F.sum("n_words").alias("taken")
        )
        report = lookup_join(
            lookup_join(self.documents, self.targets, ["source"]), usage, _DOCUMENT_KEYS
        )
        return report.selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "source",
        )

    def of(self, docs: DataFrame) -> DataFrame:
        """Apply the plan to ``docs`` and return the mixed rows in stream order.

        ``position``, ``epoch`` and ``n_words`` come first and replace input columns of those names.
        """
        rows = docs.select("doc_id", _content_hash(), F.struct("*").alias("row"))
        first_words = f"slice(split(row.text, r'(?<=[^{_WHITESPACE_CHARS}])(?=[{_WHITESPACE_CHARS}])'), 1, int(n_words))"
        mixed = (
            lookup_join(self.stream, rows, _DOCUMENT_KEYS, "inner")
            .repartitionByRange("position")
            .dropDuplicates(["position"])
            .sortWithinPartitions("position")
            .withColumn(
                "cut",
                F.expr(f"IF(n_words < size, array_join({first_words}, ''), NULL)"),
            )
        )
        plan_columns = ["position", "epoch", "n_words"]
        overrides = {
            "text": "coalesce(cut, row.text)",
            "n_chars": "nvl(length(cut), row.n_chars)",
        }
        doc_exprs = [
            f"{overrides.get(name, f'row.{quote(name)}')} AS {quote(name)}"
            for name in docs.columns
            if name.lower() not in plan_columns
        ]
        return mixed.selectExpr(*plan_columns, *doc_exprs)


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Materialize each document's ``doc_id``, ``content_hash``, ``source`` and ``size`` in words.

    Words are separated by ASCII whitespace, and a null text has size 0. Null ids and sources are
    treated as ordinary values. Rows are deduplicated on id, source and text.
    """
    size = F.coalesce(
        F.regexp_count("text", F.lit(f"[^{_WHITESPACE_CHARS}]+")), F.lit(0)
    ).cast("long")
    return written(
        docs.select("doc_id", _content_hash(), "source", size.alias("size")).distinct()
    )


def assign_cyclic_weights(documents: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""
    sources = documents.select("source", F.isnull("source").alias("is_null")).distinct()
    weight_index = ((F.col("row_no") - 1) % len(weights)).cast("int")
    weight = F.lit([float(value) for value in weights])[weight_index]
    return with_global_row_number(sources, ["is_null", "source"]).select(
        "source", weight.alias("weight")
    )


def plan_fair_mix(
    documents: DataFrame,
    weights: DataFrame,
    budget: float,
    max_epochs: int = 1,
    seed: int = 0,
) -> MixPlan:
    """Plan a stream of ``budget`` words from the output of :func:`compute_document_sizes`.

    ``weights`` has one ``weight`` per ``source``; sources without a positive weight are excluded.
    Each source is capped at ``max_epochs`` times its size, and any shortfall is redistributed to
    the others by weight. Each source contributes its target, rounded to the nearest word, so the
    stream falls short of the budget if all are exhausted. Documents without words are skipped.

    Ties in finish time are broken by source. The result depends on ``seed`` but not on row order
    or partitioning. Empty input gives an empty mix.
    """
    if budget < 0 or max_epochs < 1:
        raise ValueError("a mix needs a budget of 0 or more and at least one epoch")
    with CheckpointScope() as scope:
        sizes = documents.groupBy("source").agg(F.sum("size").alias("source_size"))
        sources = scope.pin(
            lookup_join(sizes, weights.select("source", "weight"), ["source"])
        )
        targets = written(_allocate_budget(sources, budget, max_epochs))
        quotas = targets.selectExpr(
            "source", "source_size", "bigint(round(target)) AS quota"
        )
        (total_quota,) = quotas.agg(F.coalesce(F.sum("quota"), F.lit(0))).first()

        shuffled = documents.where("size > 0").withColumn(
            "draw", F.xxhash64(F.lit(seed), *_DOCUMENT_KEYS)
        )
        queues = _with_word_offsets(
            shuffled, ["source"], ["draw", *_DOCUMENT_KEYS], "size", scope
        )
        candidates = lookup_join(queues, quotas.where("quota > 0"), ["source"], "inner")
        scheduled = _with_finish_times(candidates, total_quota, max_epochs)
        ordered = _with_word_offsets(
            scheduled, [], ["finish", "source"], "n_words", scope
        )
        stream = ordered.where(
            F.col("words_before") + F.col("n_words") <= total_quota
        ).selectExpr(
            "words_before AS position",
            *_DOCUMENT_KEYS,
            "source",
            "size",
            "epoch",
            "n_words",
        )
        return MixPlan(documents, targets, written(stream))


def _content_hash() -> Column:
    return F.xxhash64(F.isnull("source"), "source", "text").alias("content_hash")


def _allocate_budget(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Allocate the budget by weight, iteratively redistributing the excess of capped sources."""
    weight = F.greatest(F.nanvl(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0))
    cap = F.col("source_size") * max_epochs
    target, prev_n_capped = F.lit(0.0), -1
    while True:
        is_capped = target >= cap
        n_capped, allocated, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.select("source", "source_size", target.alias("target"))
        prev_n_capped = n_capped
        target = F.least(
            weight * (budget - (allocated or 0)) / uncapped_weight, cap.cast("double")
        )


def _with_finish_times(
    queues: DataFrame, total_quota: int, max_epochs: int
) -> DataFrame:
    """Explode to one row per document and epoch, with ``n_words`` and virtual ``finish`` time."""
    offset = (F.col("epoch") - 1) * F.col("source_size") + F.col("words_before")
    remaining = F.col("quota") - offset
    n_words = F.when(remaining > 0, F.least(remaining, "size")).otherwise(F.col("size"))
    finish = (offset + n_words) / (F.col("quota") / F.lit(max(total_quota, 1)))
    return queues.withColumn(
        "epoch", F.explode(F.sequence(F.lit(1), F.lit(max_epochs)))
    ).select(
        *_DOCUMENT_KEYS,
        "source",
        "size",
        "epoch",
        n_words.alias("n_words"),
        finish.alias("finish"),
    )


def _with_word_offsets(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    size_col: str,
    scope: CheckpointScope,
) -> DataFrame:
    """Range-partition ``df`` and add the exclusive running sum of ``size_col`` within ``keys``."""
    partitioned = df.repartitionByRange(*keys, *order).withColumn(
        SLICE, F.spark_partition_id()
    )
    summed = OrderedGroups(keys, order).with_running_sum(
        scope.pin(partitioned), F.col(size_col), "sum"
    )
    return summed.withColumn("words_before", F.col("sum") - F.col(size_col)).drop(
        "sum", SLICE
    )

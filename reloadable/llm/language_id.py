"""Language identification by Bayesian fusion of text, markup and URL signals.

The posterior of a language is the product of three factors:

* the likelihood of the text's character trigrams;
* a host prior: the language distribution of the host's other pages, smoothed towards that of its
  domain, which is in turn smoothed towards the top-level domain (TLD) and finally the corpus;
* the lift of the language among other pages with the same declared language. This is estimated
  from the data, so a template that always declares "en" is quickly discounted.

The likelihood dominates for long texts. The other signals resolve short and ambiguous ones.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reloadable.llm.common.ragged import RaggedArray
from reloadable.llm.common.tasks import (
    Columns,
    map_batches,
    apply_text_udf,
    sanitize_text,
    chunk_texts,
)
from reloadable.llm.common.text import ascii_lower
from reloadable.llm.common.words import TokenizedTexts, letters
from reloadable.operators.joins import broadcast_if_small, lookup_join
from reloadable.storage import CheckpointScope, written

UNDETERMINED = "und"

# Primary language by country-code TLD.
SUFFIX_LANGUAGES = {
    **dict.fromkeys(["uk", "us", "au", "nz", "ie"], "en"),
    **dict.fromkeys(["es", "mx", "ar", "cl", "pe"], "es"),
    **{
        code: code
        for code in ("de", "fr", "it", "nl", "pl", "pt", "ru", "fi", "tr", "hu", "ro")
    },
    **{
        "at": "de",
        "br": "pt",
        "se": "sv",
        "dk": "da",
        "cz": "cs",
        "gr": "el",
        "ua": "uk",
    },
    **{"jp": "ja", "kr": "ko", "cn": "zh", "tw": "zh", "vn": "vi"},
}

# Prior confidence in the TLD and the declared language, before any corpus evidence.
_SUFFIX_TRUST, _DECLARATION_TRUST = 0.6, 0.9

_BUCKET_BITS = 16
_BUCKETS = 2**_BUCKET_BITS
_HOST = r"^(?:[^/?#:]*+://)?(?:[^/?#@]*+@)?([^/?#:]*)"
_DOMAIN = r"(?<![^.])[^.]++(?:\.(?:ac|co|com|edu|gov|net|org)(?=\.[a-z]{2}$))?\.[^.]++$"
_GROUPS = ("suffix", "domain", "host", "declared")


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of hashed character trigrams for each of ``languages``.

    The first language is :data:`UNDETERMINED`, which has a uniform trigram distribution. It is
    predicted for text that resembles no known language.
    """

    languages: Sequence[str]
    log_probabilities: np.ndarray

    def identify(self, pages: DataFrame, smoothing: float = 10.0) -> DataFrame:
        """Predict the language of rows with ``id`` (any type), ``text``, ``url`` and ``declared``.

        ``url`` may also be a bare host or source name. A null URL or declared language code is
        ignored. Each level of the prior gives its parent a pseudo-count of ``smoothing`` pages, and
        leaves out the row being scored. Texts are not truncated; null texts and texts without
        letters are :data:`UNDETERMINED`. Ties are broken by the model's language order.

        Returns:
            One row per input row, including duplicates and null ids: ``id``, ``language``, its
            posterior ``probability``, and the ``text_language`` predicted from the text alone.
            Empty input gives an empty result.
        """
        host = F.nullif(ascii_lower(F.regexp_extract("url", _HOST, 1)), F.lit(""))
        declared = F.nullif(
            ascii_lower(F.regexp_extract("declared", "[A-Za-z]+", 0)), F.lit("")
        )
        probs = apply_text_udf(
            pages.sparkSession, self._text_posteriors, "ARRAY<DOUBLE>"
        )
        evidence = pages.select("id", host, declared, probs).toDF(
            "id", "host", "declared", "own"
        )
        with CheckpointScope() as scope:
            evidence = scope.pin(evidence)
            group_counts, corpus_prior = self._tallies(evidence, scope)
            enriched = lookup_join(evidence, group_counts, ["host", "declared"])
            scored = enriched.withColumn("fused", self._fused(corpus_prior, smoothing))
            probability = (
                "array_max(fused) / aggregate(fused, 0D, (total, odds) -> total + odds)"
            )
            return written(
                scored.select(
                    "id",
                    self._likeliest("fused").alias("language"),
                    F.expr(f"coalesce(round({probability}, 6), 1) AS probability"),
                    self._likeliest("own").alias("text_language"),
                )
            )

    def keep_identified(
        self,
        docs: DataFrame,
        wanted: Collection[str] | None = None,
        min_probability: float = 0.5,
    ) -> DataFrame:
        """Filter ``docs`` to rows in a ``wanted`` language with at least ``min_probability``.

        All columns are preserved. ``wanted`` defaults to all known languages, and ``source`` is
        used as the host. A model with no known languages keeps every text that contains a letter.
        """
        if len(self.languages) == 1:
            return docs.where(F.col("text").rlike(r"\p{L}"))
        key = F.struct(
            docs["doc_id"], docs["source"], F.xxhash64(docs["text"]).alias("text_hash")
        )
        pages = docs.select(key, "text", "source", F.lit("")).toDF(
            "id", "text", "url", "declared"
        )
        is_wanted = F.col("language").isin(
            list(self.languages[1:] if wanted is None else wanted)
        )
        rejected = self.identify(pages).where(
            ~is_wanted | (F.col("probability") < min_probability)
        )
        rejected = broadcast_if_small(written(rejected.select("id").distinct()))
        return docs.join(rejected, key == rejected["id"], "left_anti")

    def _text_posteriors(self, texts: pa.Array) -> pa.Array:
        trigrams = _hash_trigrams(texts)
        log_probs = (
            trigrams.with_values(row.take(trigrams.values))
            for row in self.log_probabilities
        )
        # Each letter appears in three trigrams, so divide by 3 to offset their dependence.
        log_likelihoods = (
            np.column_stack([scores.sums(np.float64) for scores in log_probs]) / 3
        )
        odds = np.exp(log_likelihoods - log_likelihoods.max(axis=1, keepdims=True))
        posteriors = odds / odds.sum(axis=1, keepdims=True)
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * len(self.languages)
        return pa.ListArray.from_arrays(
            offsets, posteriors.ravel(), mask=pa.array(trigrams.lengths == 0)
        )

    def _tallies(
        self, evidence: DataFrame, scope: CheckpointScope
    ) -> tuple[DataFrame, list[float]]:
        """Return group-level sums of text posteriors per (host, declared), and the corpus prior."""

        def sum_arrays(column: str) -> Column:
            return F.array(
                *(F.sum(F.col(column)[index]) for index in range(len(self.languages)))
            )

        base_counts = scope.pin(
            evidence.where("own IS NOT NULL")
            .groupBy("host", "declared")
            .agg(sum_arrays("own").alias("tally"))
            .withColumn(
                "domain", F.nullif(F.regexp_extract("host", _DOMAIN, 0), F.lit(""))
            )
            .withColumn("suffix", F.substring_index("domain", ".", -1))
        )
        group_counts = base_counts
        for group in _GROUPS:
            totals = (
                base_counts.dropna(subset=group).groupBy(group).agg(sum_arrays("tally"))
            )
            group_counts = lookup_join(
                group_counts, totals.toDF(group, f"in_{group}"), [group]
            )
        corpus_counts = [
            (n or 0) + 1 for n in base_counts.agg(sum_arrays("tally")).first()[0]
        ]
        return scope.pin(group_counts), [n / sum(corpus_counts) for n in corpus_counts]

    def _fused(self, corpus_prior: list[float], smoothing: float) -> Column:
        """Multiply the text posterior by the host prior and the declared language's lift."""

        def bias_towards(language: Column, confidence: float) -> Column:
            names = F.lit(list(self.languages))
            weight = F.when(F.array_contains(names, language), confidence).otherwise(
                0.0
            )
            one_hot = F.transform(
                names, lambda name: name.eqNullSafe(language).cast("int")
            )
            return F.zip_with(
                F.lit(corpus_prior), one_hot, lambda p, q: p + weight * (q - p)
            )

        def smooth(group: str, parent: Column) -> Column:
            other_counts = F.zip_with(
                f"in_{group}", "own", lambda n, p: F.greatest(n - p, F.lit(0))
            )
            n_others = F.aggregate(f"in_{group}", F.lit(-1.0), lambda acc, x: acc + x)
            return F.zip_with(
                parent,
                F.coalesce(other_counts, F.array()),
                lambda prior, count: F.nvl(
                    (count + smoothing * prior) / (n_others + smoothing), prior
                ),
            )

        prior = bias_towards(
            _map_lookup(SUFFIX_LANGUAGES, F.col("suffix")), _SUFFIX_TRUST
        )
        for group in ("suffix", "domain", "host"):
            prior = smooth(group, prior)
        declared_probs = smooth(
            "declared", bias_towards(F.col("declared"), _DECLARATION_TRUST)
        )
        lift = F.zip_with(
            declared_probs, F.lit(corpus_prior), lambda p, baseline: p / baseline
        )
        return F.zip_with(
            "own", F.zip_with(prior, lift, lambda a, b: a * b), lambda a, b: a * b
        )

    def _likeliest(self, scores_col: str) -> Column:
        argmax = F.expr(
            f"coalesce(int(array_position({scores_col}, array_max({scores_col}))), 1)"
        )
        return F.element_at(F.lit(list(self.languages)), argmax)


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Fit a trigram model on ``text`` labelled by ``lang``, ignoring null labels and texts.

    The model includes every label, however rare, and uses 256 KiB per language.
    """
    labelled = docs.select("lang", sanitize_text().alias("text"))
    labelled = labelled.where(~F.col("lang").isin("", UNDETERMINED))
    label_counts = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang")
    languages = [UNDETERMINED, *(row.lang for row in label_counts.collect())]

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        partial_counts = np.zeros(len(languages) * _BUCKETS, np.int64)
        for batch in batches:
            for chunk in chunk_texts(batch["text"]):
                trigrams = _hash_trigrams(batch["text"][chunk])
                language_offsets = batch["language"][chunk].to_numpy() * _BUCKETS
                np.add.at(
                    partial_counts,
                    trigrams.spread(language_offsets) + trigrams.values,
                    1,
                )
        yield {
            "cell": np.flatnonzero(partial_counts),
            "n": partial_counts[partial_counts > 0],
        }

    language_index = (F.array_position(F.lit(languages), F.col("lang")) - 1).alias(
        "language"
    )
    examples = labelled.select(language_index, "text").where("language > 0")
    cell_counts = map_batches(examples, count_trigrams, "cell INT, n BIGINT")
    totals = cell_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((len(languages), _BUCKETS))
    counts.flat[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    # Witten-Bell smoothing: estimate the mass of unseen trigrams from the distinct count so far.
    counts += ((counts > 0).sum(axis=1, keepdims=True) + 1) / _BUCKETS
    probs = counts / counts.sum(axis=1, keepdims=True)
    return LanguageModel(languages, np.log(probs).astype(np.float32))


def _hash_trigrams(texts: pa.Array) -> RaggedArray:
    """Return, per text, the hash bucket of the trigram centred on each letter."""
    words = TokenizedTexts(texts, letters())
    folded = words.folded.view(np.uint32)
    hashes = folded[:-2] * np.uint32(0x9E3779B1)
    hashes += folded[1:-1] * np.uint32(0x85EBCA77)
    hashes += folded[2:] * np.uint32(0xC2B2AE3D)
    positions = np.flatnonzero(folded[1:-1] != 0)
    buckets = (hashes >> (32 - _BUCKET_BITS)).take(positions).astype(np.intp)
    return RaggedArray(buckets, positions.searchsorted(words.origins - 1))


def _map_lookup(table: Mapping[str, str], key: Column) -> Column:
    return F.try_element_at(F.create_map(*map(F.lit, chain(*table.items()))), key)

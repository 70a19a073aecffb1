"""Score toxicity using a learned lexicon with fuzzy matching for misspelled terms.

The model is a noisy-OR: each distinct mention of a term is an independent chance that the text is
toxic. A mention's hazard is the term's weight times a context factor, which is low for quoted or
reported terms and higher for terms addressed to someone. The score is 1 - exp(-sum of hazards).

All parameters are fitted to labelled documents. Words that are significantly more frequent in toxic
documents become candidates, and those explained away by other candidates are dropped. Fuzzy matches
that occur in clean documents are treated as ordinary words, and the more of these a term has, the
lower the weight of its misspellings.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reloadable.llm.common.tasks import apply_text_udf, sanitize_text
from reloadable.llm.kernels.fuzzy_lexicon import FuzzyLexicon
from reloadable.llm.kernels.mentions import (
    ADDRESSED,
    CONTEXTS,
    MENTIONS_TYPE,
    PLAIN,
    QUOTED,
    Mention,
    find_mentions,
)
from reloadable.storage import pinned

# Priors, which apply when the training examples provide no evidence.
DEFAULT_CONTEXT_FACTORS = {PLAIN: 1.0, ADDRESSED: 1.5, QUOTED: 0.1}
_DEFAULT_MISSPELLING_FACTOR = 0.75
_DEFAULT_WEIGHT = 0.1
_DEFAULT_BASE_HAZARD = 0.01

_TERM_PATTERN = r"(?<![\p{L}\p{M}\p{N}])[\p{L}\p{M}\p{N}]{3,40}+(?![\p{L}\p{M}\p{N}])"
_MIN_EVIDENCE_NATS = 8.0
_MIN_WEIGHT, _MAX_WEIGHT = 0.05, 4.0
_EM_ITERATIONS = 300


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon of terms and their hazards, either fitted or specified manually.

    Attributes:
        weights: Maps each lowercase term to its hazards for exact and misspelled mentions.
        context_factors: Hazard multiplier for each context.
        base: Baseline hazard of a text with no mentions.
        ordinary_words: Allowlist of legitimate words that fuzzy-match a term.
    """

    weights: Mapping[str, tuple[float, float]]
    context_factors: Mapping[str, float]
    base: float = _DEFAULT_BASE_HAZARD
    ordinary_words: frozenset[str] = frozenset()
    max_edits: int = 1

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, a ``score`` from 0 to 1, and the contributing ``mentions``.

        The score depends only on the full ``text``, so duplicate rows get identical scores and null
        ids are allowed. Null or empty texts get the baseline score, and empty input gives an empty
        result.
        """
        terms_by_weight = sorted(
            self.weights, key=lambda term: (-self.weights[term][0], term)
        )
        lexicon = FuzzyLexicon(terms_by_weight, self.max_edits)

        def score_chunk(chunk: pa.Array) -> list[tuple[float, list[Mention]]]:
            mentions_by_row = find_mentions(chunk, lexicon, self.ordinary_words)
            return [
                (self._score_of(mentions), mentions) for mentions in mentions_by_row
            ]

        result_col = apply_text_udf(
            docs.sparkSession,
            score_chunk,
            f"STRUCT<score: DOUBLE, mentions: {MENTIONS_TYPE}>",
        )
        return docs.select("doc_id", result_col.alias("judged")).select(
            "doc_id", "judged.*"
        )

    def _score_of(self, mentions: Sequence[Mention]) -> float:
        features = {
            (mention.term, mention.edits > 0, mention.context) for mention in mentions
        }
        hazard = math.fsum(
            self.weights[term][is_misspelled] * self.context_factors[context]
            for term, is_misspelled, context in features
        )
        return -math.expm1(-self.base - hazard)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 40_000,
    max_terms: int = 2_000,
    max_edits: int = 1,
) -> ToxicityModel:
    """Fit a model to the ``docs`` whose ``doc_id`` has a ``toxic`` label of 0 or 1 in ``labels``.

    At most ``max_examples`` labels are used, sampled by a hash of the id, and the lexicon has at
    most ``max_terms`` terms. Null ids and labels are ignored, and examples are deduplicated by text
    and label. If either class has no examples, the lexicon is empty and all texts score the same.
    """
    valid_labels = (
        labels.selectExpr("doc_id", "int(toxic) AS toxic")
        .where("toxic IN (0, 1)")
        .dropna()
    )
    sample = valid_labels.orderBy(F.xxhash64("doc_id"), "toxic").limit(max_examples)
    labelled = docs.select("doc_id", sanitize_text().alias("text")).join(
        F.broadcast(sample), "doc_id"
    )
    with pinned(labelled.select("text", "toxic").distinct()) as examples:
        n_toxic, n_clean = examples.selectExpr(
            "count_if(toxic = 1)", "count_if(toxic = 0)"
        ).first()
        fit = partial(_fit_hazards, n_toxic, n_clean)
        candidates = _select_candidate_terms(examples, n_toxic, n_clean, max_terms)
        exact_mentions = _collect_mentions(
            examples, FuzzyLexicon(candidates, max_edits=0)
        )
        screening_model = fit(
            exact_mentions,
            {term: (_DEFAULT_WEIGHT, 0) for term in candidates},
            max_edits=0,
        )
        priors = {
            term: (_DEFAULT_WEIGHT, _DEFAULT_MISSPELLING_FACTOR * weight)
            for term, (weight, _) in screening_model.weights.items()
            if weight >= _MIN_WEIGHT
        }
        return fit(
            _collect_mentions(examples, FuzzyLexicon(list(priors), max_edits)),
            priors,
            max_edits,
        )


def _select_candidate_terms(
    examples: DataFrame, n_toxic: int, n_clean: int, max_terms: int
) -> list[str]:
    """Select words that occur mostly in toxic documents, ranked by log-likelihood ratio."""
    if not n_toxic or not n_clean:
        return []
    words = F.array_distinct(
        F.regexp_extract_all(F.lower("text"), F.lit(_TERM_PATTERN), 0)
    )
    counts = (
        examples.select("toxic", F.explode(words).alias("word"))
        .groupBy("word")
        .agg(F.sum("toxic").alias("in_toxic"), F.count("*").alias("in_all"))
    )

    def compute_llr_term(observed: Column, n_examples: int) -> Column:
        expected = F.col("in_all") * n_examples / (n_toxic + n_clean)
        return F.coalesce(observed * F.log(observed / expected), F.lit(0.0))

    toxic_count = F.col("in_toxic")
    clean_count = F.expr("in_all - in_toxic")
    llr = compute_llr_term(toxic_count, n_toxic) + compute_llr_term(
        clean_count, n_clean
    )
    is_candidate = (toxic_count > clean_count * max(1, n_toxic / n_clean)) & (
        llr >= _MIN_EVIDENCE_NATS
    )
    top_terms = counts.where(is_candidate).orderBy(llr.desc(), "word").limit(max_terms)
    return [row.word for row in top_terms.collect()]


def _collect_mentions(examples: DataFrame, lexicon: FuzzyLexicon) -> pd.DataFrame:
    """Collect the distinct mentions per example of the bounded sample, in deterministic order."""
    mentions_col = apply_text_udf(
        examples.sparkSession, partial(find_mentions, lexicon=lexicon), MENTIONS_TYPE
    )
    with_mentions = examples.select(
        F.xxhash64("text", "toxic").alias("example"), "toxic", mentions_col.alias("all")
    )
    mentions = with_mentions.select("example", "toxic", F.inline_outer("all")).drop(
        "start", "end"
    )
    mentions_pdf = mentions.dropna().distinct().toArrow().to_pandas()
    return mentions_pdf.sort_values(list(mentions_pdf.columns))


def _fit_hazards(
    n_toxic: int,
    n_clean: int,
    mentions: pd.DataFrame,
    expected: Mapping[str, tuple[float, float]],
    max_edits: int,
) -> ToxicityModel:
    """Fit MAP hazards by expectation maximisation, with ``expected`` as the prior weights."""
    mentions = mentions.assign(
        weight=2 * pd.Index(list(expected)).get_indexer(mentions.term)
        + (mentions.edits > 0),
        factor=pd.Index(CONTEXTS).get_indexer(mentions.context),
    )
    benign_matches = mentions[
        (mentions.edits > 0) & (mentions.toxic == 0)
    ].drop_duplicates("spelling")
    features = mentions[~mentions.spelling.isin(benign_matches.spelling)]
    features = features.drop_duplicates(["example", "weight", "factor"])
    _, first_idx, example_idx = np.unique(
        features.example, return_index=True, return_inverse=True
    )
    labels = features.toxic.to_numpy()[first_idx]
    weight_idx = features.weight.to_numpy()
    factor_idx = features.factor.to_numpy()

    prior_weights = np.array(list(expected.values()), float).ravel()
    prior_factors = np.array([DEFAULT_CONTEXT_FACTORS[context] for context in CONTEXTS])
    sum_by_weight = partial(np.bincount, weight_idx, minlength=len(prior_weights))
    sum_by_factor = partial(np.bincount, factor_idx, minlength=len(CONTEXTS))
    benign_counts = 1 + np.bincount(benign_matches.weight, minlength=len(prior_weights))
    weights = np.ones(len(prior_weights))
    factors = prior_factors
    base = _DEFAULT_BASE_HAZARD
    for _ in range(_EM_ITERATIONS):
        hazards = weights[weight_idx] * factors[factor_idx]
        # E-step: expected activations of a cause per unit of hazard, given its example's label.
        posterior_scale = labels / -np.expm1(-base - np.bincount(example_idx, hazards))
        expected_counts = hazards * posterior_scale[example_idx]
        base_only_scale = (n_toxic - labels.sum()) / -math.expm1(-base)
        base = (
            _DEFAULT_BASE_HAZARD + base * (posterior_scale.sum() + base_only_scale)
        ) / (1 + n_toxic + n_clean)
        weights = (prior_weights + sum_by_weight(expected_counts)) / (
            benign_counts + sum_by_weight(factors[factor_idx])
        )
        weights = np.minimum(weights, _MAX_WEIGHT)
        factors = (prior_factors + sum_by_factor(expected_counts)) / (
            1 + sum_by_factor(weights[weight_idx])
        )
        factors[CONTEXTS.index(PLAIN)] = 1
    return ToxicityModel(
        weights=dict(
            zip(expected, map(tuple, weights.reshape(-1, 2).tolist()), strict=True)
        ),
        context_factors=dict(zip(CONTEXTS, factors.tolist(), strict=True)),
        base=float(base),
        ordinary_words=frozenset(benign_matches.spelling),
        max_edits=max_edits,
    )

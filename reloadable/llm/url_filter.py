"""Allow or block URLs using explicit rules, with a word-based classifier as the fallback.

Host names such as ``bestcasinobonus`` are segmented into words by a unigram model of the corpus.
Multinomial naive Bayes then scores the host and path tokens. It trains on hosts with known labels,
and weakly labels the others as unwanted if their name contains a seed word. This lets it also learn
words that co-occur with the seeds.
"""

from __future__ import annotations

import math
import re
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reloadable.llm.common.tasks import (
    Columns,
    map_batches,
    apply_text_udf,
    sanitize_text,
)
from reloadable.llm.common.text import ascii_lower
from reloadable.llm.common.vocabulary import get_most_frequent_words
from reloadable.llm.kernels.segmenter import MAX_WORD_LETTERS, Segmenter
from reloadable.operators.joins import lookup_join
from reloadable.storage import CheckpointScope, pinned, written

ALLOW, BLOCK = "allow", "block"

# Words common in the host names of gambling, adult, pharmacy, advertising and fraudulent sites.
SEED_WORDS = frozenset(
    "casino poker bet bets betting gambling jackpot roulette slots "
    "adult porn xxx escort escorts camgirls "
    "pills viagra cialis "
    "ads adserver popunder spam "
    "warez keygen phishing malware".split()
)

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_LETTERS_PATTERN = re.compile(r"[^\W\d_]+")
# Minimum relative frequency given to a seed word, so the segmenter can find it in host names.
_SEED_SHARE = 1e-5
_SMOOTHING = 0.1


@dataclass(frozen=True)
class UrlRule:
    """A ``verdict`` for a lowercase ``host`` and its subdomains, limited to the ``path`` prefix."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a verdict is '{ALLOW}' or '{BLOCK}', not '{self.verdict}'"
            )

    def __str__(self) -> str:
        return self.host + self.path


def fit_segmenter(
    docs: DataFrame,
    seed_words: Collection[str] = SEED_WORDS,
    vocabulary_size: int = 50_000,
) -> Segmenter:
    """Fit a segmenter on the most frequent words in ``text``, plus the seed words.

    Only words of ASCII letters are counted, as only those occur in host names. Null texts
    contribute no words.
    """

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            tokens = pc.ascii_split_whitespace(pc.ascii_lower(batch["text"])).flatten()
            value_counts = pc.value_counts(tokens)
            yield {
                "piece": value_counts.field("values"),
                "n": value_counts.field("counts"),
            }

    token_counts = map_batches(
        docs.select(sanitize_text().alias("text")), count_tokens, "piece STRING, n LONG"
    )
    word_pattern = rf"(?<!\p{{L}})[a-z]{{1,{MAX_WORD_LETTERS}}}+(?!\p{{L}})"
    words = token_counts.withColumn(
        "word", F.explode(F.regexp_extract_all("piece", F.lit(word_pattern), 0))
    )
    with pinned(words.groupBy("word").agg(F.sum("n").alias("n"))) as totals:
        counts = get_most_frequent_words(totals, vocabulary_size)
    min_seed_count = max(_SEED_SHARE * sum(counts.values()), 1)
    return Segmenter(
        counts | {seed: max(counts.get(seed, 0), min_seed_count) for seed in seed_words}
    )


def classify_urls(
    pages: DataFrame,
    segmenter: Segmenter,
    rules: Sequence[UrlRule] = (),
    seed_words: Collection[str] = SEED_WORDS,
    known_hosts: DataFrame | None = None,
) -> DataFrame:
    """Classify the ``url`` of every row. ``known_hosts`` has ``host`` and a boolean ``unwanted``.

    The host follows the first ``://`` and is ASCII-lowercased; the path follows it up to ``?`` or
    ``#``. Both are empty if the URL is null or has no ``://``, and a URL with no words is allowed.
    The longest matching rule takes precedence, with ties going to the first one listed. If no rule
    matches, known hosts use their label and the model classifies the rest. Each host has equal
    weight in training, regardless of its page count.

    Returns:
        One row per input row, including duplicates and null ids: ``page_id``, ``host``, ``path``,
        the matching ``rule`` if any, the ``verdict``, and the model's ``block_probability`` and
        ``host_words``. Empty input gives an empty result.
    """
    url = sanitize_text("url")
    host = ascii_lower(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host")
    urls = pages.select(
        "page_id", host, F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path")
    )
    with CheckpointScope() as checkpoints:
        segmented_urls = checkpoints.pin(
            _with_url_words(urls, segmenter, frozenset(seed_words))
        )
        tokens = segmented_urls.select(
            "row_id", "host", F.explode(_tokens()).alias("token")
        )
        hosts = checkpoints.pin(_label_hosts(segmented_urls, known_hosts))
        weights, prior = _fit_naive_bayes(
            lookup_join(tokens, hosts, ["host"]), hosts, checkpoints
        )
        log_odds = (F.sum("weight") + prior).alias("log_odds")
        scores = lookup_join(tokens, weights, ["token"]).groupBy("row_id").agg(log_odds)
        known_labels = hosts.select("host", "known").dropna()
        scored_urls = lookup_join(
            segmented_urls.join(scores, "row_id", "left"), known_labels, ["host"]
        )
        fallback_verdict = f"IF(coalesce(known, log_odds > 0), '{BLOCK}', '{ALLOW}')"
        return written(
            scored_urls.withColumn("fit", _match_rule(rules)).selectExpr(
                "page_id",
                "host",
                "path",
                "fit.rule",
                f"coalesce(fit.verdict, {fallback_verdict}) AS verdict",
                "coalesce(round(1 / (1 + exp(-log_odds)), 6), 0) AS block_probability",
                "host_words",
            )
        )


def _with_url_words(
    urls: DataFrame, segmenter: Segmenter, seed_words: frozenset[str]
) -> DataFrame:
    """Add ``row_id``, ``host_words``, ``path_words`` and ``seeded`` (the host has a seed word)."""

    def segment_urls(hosts: pa.Array, paths: pa.Array) -> list[tuple]:
        @cache
        def segment_text(text: str) -> list[list[str]]:
            return [
                segmenter.split(letters)
                for letters in _LETTERS_PATTERN.findall(text.lower())
            ]

        def extract_words(text: str) -> list[str]:
            return [word for segments in segment_text(text) for word in segments]

        # A seed word among out-of-vocabulary letters, as in "zorbetq", is a false positive.
        def has_seed_word(host: str) -> bool:
            in_vocabulary = (
                segments
                for segments in segment_text(host)
                if all(map(segmenter.knows, segments))
            )
            return any(seed_words.intersection(segments) for segments in in_vocabulary)

        pairs = zip(hosts.to_pylist(), paths.to_pylist(), strict=True)
        return [
            (extract_words(host), extract_words(path), has_seed_word(host))
            for host, path in pairs
        ]

    words_type = (
        "STRUCT<host_words: ARRAY<STRING>, path_words: ARRAY<STRING>, seeded: BOOLEAN>"
    )
    words = apply_text_udf(urls.sparkSession, segment_urls, words_type, "host", "path")
    row_id = F.monotonically_increasing_id().alias("row_id")
    return urls.withColumn("words", words).select(*urls.columns, "words.*", row_id)


def _tokens() -> Column:
    return F.expr("concat(host_words, transform(path_words, word -> '/' || word))")


def _label_hosts(segmented_urls: DataFrame, known_hosts: DataFrame | None) -> DataFrame:
    hosts = segmented_urls.groupBy("host").agg(F.count("*"), F.max("seeded"))
    hosts = hosts.toDF("host", "n_pages", "unwanted")
    if known_hosts is None:
        return hosts.withColumn("known", F.lit(None).cast("boolean"))
    known_labels = (
        known_hosts.groupBy(ascii_lower("host"))
        .agg(F.max("unwanted"))
        .toDF("host", "known")
    )
    return lookup_join(hosts, known_labels, ["host"]).withColumn(
        "unwanted", F.coalesce("known", "unwanted")
    )


def _fit_naive_bayes(
    tokens: DataFrame, hosts: DataFrame, checkpoints: CheckpointScope
) -> tuple[DataFrame, float]:
    """Return each token's ``weight`` (bad-to-good log-likelihood ratio) and the prior log odds."""
    counts = checkpoints.pin(
        tokens.groupBy("token").agg(
            F.expr("sum(int(unwanted) / n_pages) AS bad"),
            F.expr("sum(int(NOT unwanted) / n_pages) AS good"),
        )
    )
    bad_total, good_total = (
        (total or 0) + 1 for total in counts.agg(F.sum("bad"), F.sum("good")).first()
    )
    # Smoothing each class in proportion to its size keeps rare tokens neutral.
    smoothing = _SMOOTHING / (bad_total + good_total)
    weight = F.log(
        (F.col("bad") / bad_total + smoothing)
        / (F.col("good") / good_total + smoothing)
    )
    n_bad, n_good = hosts.selectExpr(
        "count_if(unwanted)", "count_if(NOT unwanted)"
    ).first()
    return counts.select("token", weight.alias("weight")), math.log(
        (n_bad + 0.5) / (n_good + 1)
    )


def _match_rule(rules: Sequence[UrlRule]) -> Column:
    rule_matches = [
        F.when(
            F.concat(F.lit("."), "host").endswith(f".{rule.host}")
            & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(str(rule)).alias("rule"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(str(rule)))
    ]
    return F.coalesce(
        *rule_matches, F.lit(None).cast("STRUCT<rule: STRING, verdict: STRING>")
    )

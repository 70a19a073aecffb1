"""Detect credentials in text using regex patterns and formats learned from known credentials.

Patterns match a secret by its fixed parts or by the assignment preceding it. One probabilistic
automaton per kind is learned from labelled credentials, which default to the pattern matches. Every
token at least as long as the shortest credential is then scored, and is flagged as a secret if it
is far more likely under a learned format than under a background model of the corpus. This detects
the same kinds of secret when there is no identifying context.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from string import ascii_letters, digits
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reloadable.llm.common.tasks import (
    Columns,
    map_batches,
    apply_text_udf,
    sanitize_text,
    chunk_texts,
)
from reloadable.llm.common.text import replace_spans, with_edited_text
from reloadable.llm.kernels.format_automaton import FormatAutomaton
from reloadable.operators.joins import lookup_join
from reloadable.storage import pinned

LEARNED = "learned"


class Finding(NamedTuple):
    """The span of a detected secret in code points, end exclusive.

    Learned findings set ``format`` and ``log_odds``. Pattern findings also include the span of the
    full match, which covers any identifying context such as a key name.
    """

    kind: str
    start: int
    end: int
    format: str | None = None
    log_odds: float | None = None
    match_start: int | None = None
    match_end: int | None = None


@dataclass(frozen=True)
class SecretPattern:
    """A regex whose only capture group matches a secret of at least ``min_length`` characters.

    Matches are leftmost and non-overlapping. The expression must be valid in both RE2 and Python.
    """

    kind: str
    expression: str
    min_length: int

    def matches(self, texts: pa.Array) -> Iterator[tuple[int, re.Match]]:
        """Yield the row index and match for each secret, using RE2 as a fast prefilter."""
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, self.expression)
        ).to_pylist():
            for match in re.finditer(self.expression, texts[row].as_py(), re.ASCII):
                if len(match[1]) >= self.min_length:
                    yield row, match


BASE_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=12,
    ),
    SecretPattern("access", "(AKIA[A-Z0-9]+)", min_length=18),
    SecretPattern("hex", "([0-9a-f]{16,})", min_length=16),
)

_TOKEN_CHARACTERS = frozenset(ascii_letters + digits + "+/_-")
_TOKEN_OR_CHAR_PATTERN = re.compile("[A-Za-z0-9+/_-]+|.", re.DOTALL)
_LONG_TOKEN_PATTERN = "[A-Za-z0-9+/_-]{16,}={0,2}"
_FINDINGS_TYPE = (
    "ARRAY<STRUCT<kind: STRING, start: INT, end: INT, format: STRING, log_odds: DOUBLE,"
    " match_start: INT, match_end: INT>>"
)
_NUM_BYTE_VALUES = 256


@dataclass(frozen=True)
class CandidateExtractor:
    """Extracts candidates: tokens, alone or joined by separators (e.g. dots) seen in known secrets.

    Attributes:
        runs: Matches sequences of tokens and separators that are long enough to contain a secret.
        max_marks: Maximum number of separators in any known secret.
        openers, closers: Valid first and last characters of a secret. Any other leading or trailing
            separator is treated as punctuation.
    """

    runs: SecretPattern
    max_marks: int
    openers: frozenset[str]
    closers: frozenset[str]

    @classmethod
    def like(cls, secrets: Collection[str]) -> CandidateExtractor:
        min_length = min(map(len, secrets), default=1)
        alphabet = re.escape("".join(sorted(_TOKEN_CHARACTERS.union("=", *secrets))))
        # RE2 caps repetition counts at 1,000; the pattern's length check enforces larger minimums.
        pattern = SecretPattern(
            LEARNED, f"([{alphabet}]{{{min(min_length, 1_000)},}})", min_length
        )
        separator_counts = (
            sum(char not in _TOKEN_CHARACTERS for char in secret) for secret in secrets
        )
        start_chars = _TOKEN_CHARACTERS.union(secret[0] for secret in secrets)
        end_chars = _TOKEN_CHARACTERS.union("=", (secret[-1] for secret in secrets))
        return cls(pattern, max(separator_counts, default=0), start_chars, end_chars)

    def spans(self, text: str) -> list[tuple[int, int]]:
        """Return candidate spans, treating separators both as secret content and as punctuation."""
        if _TOKEN_CHARACTERS.issuperset(text):
            return [(0, len(text))]
        parts = [part.span() for part in _TOKEN_OR_CHAR_PATTERN.finditer(text)]
        tokens = [part for part in parts if text[part[0]] in _TOKEN_CHARACTERS] or parts
        spans = {(0, len(text)), (tokens[0][0], tokens[-1][1])}
        # Allow for the separators, a token on either side of each, and two padding characters.
        max_parts = 2 * self.max_marks + 3
        for i, (start, _) in enumerate(parts):
            spans.update((start, end) for _, end in parts[i : i + max_parts])
        return [
            (start, end)
            for start, end in spans
            if end - start >= self.runs.min_length
            and text[start] in self.openers
            and text[end - 1] in self.closers
        ]


@dataclass(frozen=True)
class SecretScanner:
    """Detects secrets using patterns and per-kind ``formats`` scored against a background model.

    Attributes:
        spelling: The background model: byte bigram log-probabilities for ordinary text.
        min_log_odds: Minimum log-odds of secret versus ordinary text, in nats, to flag a token.
    """

    patterns: Sequence[SecretPattern]
    formats: Mapping[str, FormatAutomaton]
    spelling: np.ndarray
    candidates: CandidateExtractor
    min_log_odds: float = 10.0

    def scan(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and the ``findings`` in its full ``text``.

        Findings are sorted by start offset, then by pattern order, with learned findings last.
        Findings of different kinds may overlap. Null or empty texts have no findings. Duplicate
        rows and rows with null ids are scanned as usual, and empty input gives an empty result.
        """
        findings = apply_text_udf(docs.sparkSession, self._findings, _FINDINGS_TYPE)
        return docs.select("doc_id", findings.alias("findings"))

    def redact(self, docs: DataFrame, mask: str = "[REDACTED]") -> DataFrame:
        """Replace the secrets found by :meth:`scan` with ``mask``, keeping all rows and columns.

        ``n_chars``, if present, is recomputed for modified texts. Null texts stay null.
        """

        def redact_chunk(chunk: pa.Array) -> list[str | None]:
            spans_by_row = (
                [(f.start, f.end) for f in findings]
                for findings in self._findings(chunk)
            )
            return [
                replace_spans(chunk[row].as_py(), spans, mask) if spans else None
                for row, spans in enumerate(spans_by_row)
            ]

        return with_edited_text(
            docs, apply_text_udf(docs.sparkSession, redact_chunk, "STRING")
        )

    def _findings(self, texts: pa.Array) -> list[list[Finding]]:
        findings_by_row = [[] for _ in range(len(texts))]
        matched_spans = set()
        for pattern in self.patterns:
            for row, match in pattern.matches(texts):
                findings_by_row[row].append(
                    Finding(pattern.kind, *match.span(1), None, None, *match.span())
                )
                matched_spans.add((row, match.span(1)))
        for row, candidate_match in (
            self.candidates.runs.matches(texts) if self.formats else ()
        ):
            findings_by_row[row] += [
                f
                for f in self._learned(candidate_match)
                if (row, (f.start, f.end)) not in matched_spans
            ]
        return [
            sorted(findings, key=lambda finding: finding.start)
            for findings in findings_by_row
        ]

    def _learned(self, match: re.Match) -> list[Finding]:
        """Return the learned-format secrets in a match, excluding any nested within another."""
        secrets, max_end = [], 0
        for start, end in sorted(
            self.candidates.spans(match[1]), key=lambda s: (s[0], -s[1])
        ):
            if end > max_end:
                log_odds, kind = self._best_format(match[1][start:end])
                if log_odds >= self.min_log_odds:
                    span = match.start() + start, match.start() + end
                    secrets.append(Finding(LEARNED, *span, kind, log_odds))
                    max_end = end
        return secrets

    def _best_format(self, token: str) -> tuple[float, str]:
        secret_log_prob, kind = max(
            (f.log_likelihood(token), kind) for kind, f in self.formats.items()
        )
        if secret_log_prob == -math.inf:
            return secret_log_prob, kind
        background_log_prob = sum(
            self.spelling[bigram] for bigram in pairwise(f" {token} ".encode())
        )
        return secret_log_prob - float(background_log_prob), kind


def fit_scanner(
    docs: DataFrame,
    credentials: DataFrame | None = None,
    patterns: Sequence[SecretPattern] = BASE_PATTERNS,
    max_examples: int = 1_000,
    max_example_length: int = 256,
) -> SecretScanner:
    """Fit formats to ``credentials`` (``kind``, ``secret``) and a background model to ``docs``.

    ``credentials`` defaults to the matches of ``patterns`` in ``docs``. Training uses at most
    ``max_examples`` distinct credentials of at most ``max_example_length`` characters, sampled by
    hash and stratified evenly by kind. Nulls are ignored. With no credentials, the scanner uses
    only its patterns.
    """
    if credentials is None:
        credentials = _extract_credentials(docs, patterns)
    valid_secrets = credentials.select("kind", "secret").dropna()
    valid_secrets = valid_secrets.where(
        F.length("secret").between(1, max_example_length)
    )
    examples = defaultdict(list)
    with pinned(valid_secrets.distinct()) as distinct_secrets:
        # Approximate the rank as hash * group size; an exact rank would put each kind in one task.
        approx_rank = F.expr("(xxhash64(secret) / pow(2, 64) + 0.5) * count")
        with_counts = lookup_join(
            distinct_secrets, distinct_secrets.groupBy("kind").count(), ["kind"]
        )
        sample = with_counts.where(approx_rank < 2 * max_examples).orderBy(
            approx_rank, "kind", "secret"
        )
        for row in sample.limit(max_examples).collect():
            examples[row.kind].append(row.secret)
    formats = {
        kind: FormatAutomaton.learn(secrets) for kind, secrets in examples.items()
    }
    extractor = CandidateExtractor.like(
        [secret for secrets in examples.values() for secret in secrets]
    )
    return SecretScanner(
        patterns, formats, _fit_byte_bigram_model(docs, patterns), extractor
    )


def _extract_credentials(
    docs: DataFrame, patterns: Sequence[SecretPattern]
) -> DataFrame:
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for pattern in patterns:
                secrets = list(
                    {match[1] for _, match in pattern.matches(batch["text"])}
                )
                yield {"kind": [pattern.kind] * len(secrets), "secret": secrets}

    return map_batches(
        docs.select(sanitize_text().alias("text")),
        extract,
        "kind STRING, secret STRING",
    )


def _fit_byte_bigram_model(
    docs: DataFrame, patterns: Sequence[SecretPattern]
) -> np.ndarray:
    """Fit a byte bigram model to all texts, excluding pattern matches and unusually long tokens."""
    exclude_pattern = "|".join(
        [*(f"(?:{pattern.expression})" for pattern in patterns), _LONG_TOKEN_PATTERN]
    )

    def count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(_NUM_BYTE_VALUES**2, np.int64)
        for batch in batches:
            for chunk_slice in chunk_texts(batch["text"]):
                cleaned = pc.replace_substring_regex(
                    batch["text"][chunk_slice], exclude_pattern, ""
                )
                texts = cleaned.cast(pa.binary()).to_pylist()
                byte_values = np.frombuffer(
                    b" ".join([b"", *texts, b""]), np.uint8
                ).astype(np.uint16)
                counts += np.bincount(
                    byte_values[:-1] * _NUM_BYTE_VALUES + byte_values[1:],
                    minlength=len(counts),
                )
        yield {"pair": np.flatnonzero(counts), "n": counts[counts > 0]}

    partial_counts = map_batches(
        docs.select(sanitize_text().alias("text")), count_bigrams, "pair INT, n LONG"
    )
    counts = np.full((_NUM_BYTE_VALUES, _NUM_BYTE_VALUES), 0.1)
    for bigram, n in partial_counts.groupBy("pair").sum("n").collect():
        counts[divmod(bigram, _NUM_BYTE_VALUES)] += n
    return np.log(counts / counts.sum(axis=1, keepdims=True))

"""Find mentions of lexicon terms in texts and classify each by its surrounding context."""

from __future__ import annotations

import re
from collections.abc import Container
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from reloadable.llm.common.words import TokenizedTexts, letters_and_digits
from reloadable.llm.kernels.fuzzy_lexicon import FuzzyLexicon

PLAIN, ADDRESSED, QUOTED = CONTEXTS = ("plain", "addressed", "quoted")

MENTIONS_TYPE = (
    "ARRAY<STRUCT<term: STRING, spelling: STRING, edits: INT, context: STRING,"
    " start: INT, end: INT>>"
)

# Number of words on each side of a mention to search for quotation marks and for cue words.
_QUOTE_WINDOW_SIZE = 12
_CUE_WINDOW_SIZE = 4

# Cues for reported speech or a reference to a word, in English, German, French and Spanish.
_REPORTING_CUES = frozenset(
    "said says called wrote quoted word term insult slur "
    "sagte nannte schrieb wort begriff "
    "dit traité écrit mot terme "
    "dijo llamó palabra término".split()
)
# Second-person cues in the same languages.
_SECOND_PERSON = frozenset(
    "you your yourself bist dich dir toi tu vous eres tú usted".split()
)

_WORD_PATTERN = re.compile(r"\w+")
_OPEN_QUOTE_PATTERN = re.compile(
    r"""(?:(?<![^\s(\[:])["'“‘](?!\s)|[„«])(?:[^"'“”’»]|['’](?=\w))*+\Z"""
)
_CLOSE_QUOTE_PATTERN = re.compile(r"""[^"„«]*?(?:(?<!\s)["'“”’](?!\w)|»)""")


class Mention(NamedTuple):
    """A word at edit distance ``edits`` from ``term``. Offsets are in code points."""

    term: str
    spelling: str
    edits: int
    context: str
    start: int
    end: int


def find_mentions(
    texts: pa.Array, lexicon: FuzzyLexicon, ordinary_words: Container[str] = ()
) -> list[list[Mention]]:
    """Return each text's mentions in order. ``ordinary_words`` are not treated as misspellings."""
    words = TokenizedTexts(texts, letters_and_digits())
    matched, edits, term_ids = lexicon.matches(words)
    text_indices, starts, ends = words.spans(matched, 1)
    # Extend each window to the adjacent words so that it includes the punctuation at its edges.
    window_starts = np.append(0, words.ends)[
        np.maximum(matched - _QUOTE_WINDOW_SIZE, 0)
    ]
    window_ends = np.append(words.starts, len(words.points)).take(
        matched + _QUOTE_WINDOW_SIZE + 1, mode="clip"
    )
    window_starts = np.maximum(window_starts - words.origins[text_indices], 0)
    window_ends = window_ends - words.origins[text_indices]

    mentions = [[] for _ in words.texts]
    matches = np.column_stack(
        [text_indices, term_ids, edits, window_starts, starts, ends, window_ends]
    ).tolist()
    for text_index, term_id, n_edits, window_start, start, end, window_end in matches:
        text = words.texts[text_index]
        spelling = text[start:end].lower()
        if spelling not in ordinary_words:
            context = _classify_context(text[window_start:start], text[end:window_end])
            mention = Mention(
                lexicon.terms[term_id], spelling, n_edits, context, start, end
            )
            mentions[text_index].append(mention)
    return mentions


def _classify_context(before: str, after: str) -> str:
    words_before = _WORD_PATTERN.findall(before.lower())[-_CUE_WINDOW_SIZE:]
    if (
        _OPEN_QUOTE_PATTERN.search(before)
        and _CLOSE_QUOTE_PATTERN.match(after)
        or _REPORTING_CUES.intersection(words_before)
    ):
        return QUOTED
    words_after = _WORD_PATTERN.findall(after.lower())[:_CUE_WINDOW_SIZE]
    return (
        ADDRESSED if _SECOND_PERSON.intersection(words_before + words_after) else PLAIN
    )

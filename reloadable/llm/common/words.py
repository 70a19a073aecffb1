"""Batch word tokenization and 64-bit hashing of words, shingles and sets.

An alphabet is a lookup table from code point to case-folded form, with 0 for separators. Hashes
depend only on the text, so they are deterministic across tasks, machines and runs.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import cache, cached_property

import numpy as np
import pyarrow as pa

from reloadable.llm.common.ragged import RaggedArray

FINGERPRINT_TYPE = "STRUCT<high: BIGINT, low: BIGINT>"

_CODE_POINTS = sys.maxunicode + 1
_END_OF_SCRIPTS = 0x40000


@cache
def unspaced() -> np.ndarray:
    """Return the alphabet that splits on ASCII whitespace only and lowercases only A to Z."""
    table = np.arange(_CODE_POINTS, dtype=np.int32)
    table[0] = _CODE_POINTS
    table[ord("A") : ord("Z") + 1] += ord("a") - ord("A")
    table[[ord(space) for space in " \t\n\v\f\r"]] = 0
    return table


@cache
def letters() -> np.ndarray:
    """Return the lowercasing alphabet of Unicode letters and combining marks."""
    return _build_category_mask("LM")


@cache
def letters_and_digits() -> np.ndarray:
    return _build_category_mask("LMN")


class TokenizedTexts:
    """A batch of non-null texts tokenized into words.

    Attributes:
        texts: The input texts.
        points: The concatenated code points, with a newline before and after each text.
        folded: ``points`` mapped through the alphabet.
        origins: The start offset of each text in these arrays.
        starts, ends: The start (inclusive) and end (exclusive) offsets of each word.
        bounds: Text ``i`` has the words from ``bounds[i]`` up to, but excluding, ``bounds[i + 1]``.
    """

    def __init__(self, texts: pa.Array, alphabet: np.ndarray):
        self.texts: list[str] = texts.to_pylist()
        self.points = np.frombuffer(
            "\n".join(["", *self.texts, ""]).encode("utf-32-le"), "<i4"
        )
        self.folded = alphabet.take(self.points)
        self.origins = np.cumsum([1, *(len(text) + 1 for text in self.texts)])
        in_word = self.folded != 0
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.bounds = self.starts.searchsorted(self.origins)

    @cached_property
    def hashes(self) -> RaggedArray:
        """The hashes of the case-folded words, with one row per text."""
        segments = RaggedArray(
            self.folded, np.concatenate([[0], self.starts, [len(self.folded)]])
        )
        terms = hash_multipliers(segments.lengths.max()).take(segments.positions)
        terms *= self.folded
        return RaggedArray(splitmix64(np.add.reduceat(terms, self.starts)), self.bounds)

    def spans(
        self, first_word: np.ndarray, n_words: np.ndarray | int
    ) -> tuple[np.ndarray, ...]:
        """Return each word n-gram's text index and its start and end offsets within that text."""
        text_idx = self.bounds.searchsorted(first_word, side="right") - 1
        text_offset = self.origins[text_idx]
        return (
            text_idx,
            self.starts[first_word] - text_offset,
            self.ends[first_word + n_words - 1] - text_offset,
        )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply SplitMix64, a 64-bit bijection in which each input bit affects every output bit."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return (mixed ^ (mixed >> 31)).view(np.int64)


def hash_multipliers(count: int) -> np.ndarray:
    """Return the first ``count`` values of a fixed sequence of pseudorandom odd integers."""
    return splitmix64(np.arange(count)) | 1


def ngram_hashes(words: RaggedArray, size: int) -> np.ndarray:
    """Hash the n-gram of ``size`` words starting at each word, truncated at the end of its row."""
    total = np.zeros_like(words.values)
    remaining = words.remaining
    for offset, multiplier in enumerate(hash_multipliers(size)[: len(total)]):
        end = len(total) - offset
        total[:end] += words.values[offset:] * multiplier * (remaining[:end] > offset)
    return splitmix64(total)


def shingle_sets(words: RaggedArray, size: int) -> RaggedArray:
    """Return each row's distinct ``size``-word shingle hashes. A shorter, non-empty row has one."""
    is_shingle_start = (words.remaining >= size) | (words.positions == 0)
    return (
        words.with_values(ngram_hashes(words, size)).where(is_shingle_start).distinct()
    )


def set_fingerprints(sets: RaggedArray) -> pa.StructArray:
    """Compute a 128-bit fingerprint for each set of hashes."""
    return to_fingerprint_array(
        sets.sums(), sets.with_values(splitmix64(sets.values)).sums()
    )


def to_fingerprint_array(high: np.ndarray, low: np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays([pa.array(high), pa.array(low)], ["high", "low"])


def _build_category_mask(major_categories: str) -> np.ndarray:
    table = np.zeros(_CODE_POINTS, np.int32)
    for code_point in range(_END_OF_SCRIPTS):
        if unicodedata.category(chr(code_point))[0] in major_categories:
            table[code_point] = ord(chr(code_point).lower()[0])
    return table

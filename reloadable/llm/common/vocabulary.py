"""Selection of a bounded-size vocabulary from corpus-wide word counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_LEVELS_PER_DOUBLING = 16


def get_most_frequent_words(word_counts: DataFrame, max_words: int) -> dict:
    """Return up to ``max_words`` words with their counts, ordered by descending count, then word.

    ``word_counts`` is a materialized DataFrame with ``word`` and ``n`` columns. A sort with a limit
    would collect ``max_words`` rows from every partition. Instead, a small histogram determines the
    frequency cutoff, so words in the same bin are either all included or all excluded.
    """
    frequency_bin = F.floor(F.log2("n") * _LEVELS_PER_DOUBLING)
    cutoff_bin, remaining = -1, max_words
    for bin_id, n_words in sorted(
        word_counts.groupBy(frequency_bin).count().collect(), reverse=True
    ):
        remaining -= n_words
        if remaining < 0:
            cutoff_bin = bin_id
            break
    top_words = (
        word_counts.where(frequency_bin > cutoff_bin).select("word", "n").collect()
    )
    return dict(sorted(top_words, key=lambda row: (-row.n, row.word)))

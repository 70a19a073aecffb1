from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reloadable.llm.common.components import connected_components
from reloadable.llm.common.markup import extract_declared_language, extract_visible_text
from reloadable.llm.common.tasks import CHUNK_BYTES, apply_text_udf, chunk_texts
from reloadable.llm.common.text import replace_spans
from reloadable.llm.common.vocabulary import get_most_frequent_words
from reloadable.llm.common.words import (
    TokenizedTexts,
    letters_and_digits,
    shingle_sets,
    unspaced,
)
from reloadable.storage import CheckpointScope
from tests.llm.support import reference_connected_components, shingles

edge_case_texts = st.lists(st.text(" \n\t\x0baAbé\x00\xa0😀", max_size=24), max_size=5)


@settings(deadline=None)
@given(edge_case_texts)
def test_hashed_shingle_overlap_matches_reference(texts):
    hashed_sets = shingle_sets(
        TokenizedTexts(pa.array(texts, pa.string()), unspaced()).hashes, size=3
    )
    for i, text in enumerate(texts):
        for j, other_text in enumerate(texts):
            expected = shingles(text, 3) & shingles(other_text, 3)
            assert len(np.intersect1d(hashed_sets[i], hashed_sets[j])) == len(expected)
        assert len(hashed_sets[i]) == len(shingles(text, 3))


def test_tokens_have_code_point_spans_and_case_insensitive_hashes():
    tokenized = TokenizedTexts(
        pa.array(["😀 ÉTÉ, x1", "", "été"]), letters_and_digits()
    )
    spans = np.column_stack(tokenized.spans(np.arange(3), 1)).tolist()
    assert spans == [[0, 2, 5], [0, 7, 9], [2, 0, 3]]
    assert tokenized.hashes[0][0] == tokenized.hashes[2][0]


def test_chunks_cover_all_texts_in_order():
    texts = pa.array(["a" * CHUNK_BYTES, "b", "", "c" * 3 * CHUNK_BYTES, "d"])
    assert [(chunk.start, chunk.stop) for chunk in chunk_texts(texts)] == [
        (0, 1),
        (1, 4),
        (4, 5),
    ]


def test_text_udf_sanitizes_nulls_and_invalid_utf8(spark):
    # The 0xFF byte is deliberately invalid UTF-8.
    df = spark.sql("SELECT * FROM VALUES (string(X'61FF')), (NULL) AS t(text)")
    result_df = df.select(
        apply_text_udf(spark, lambda chunk: chunk.to_pylist(), "STRING")
    )
    assert [text for (text,) in result_df.collect()] == ["a\ufffd", ""]


def test_overlapping_spans_are_replaced_once():
    assert replace_spans("abcdefgh", [(5, 6), (1, 3), (2, 4), (2, 3)], "#") == "a#e#gh"


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    chain = rng.sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((999, leaf) for leaf in range(700, 999)),
    ]
    edges += [(rng.randrange(300, 600), rng.randrange(300, 600)) for _ in range(160)]
    with CheckpointScope() as checkpoints:
        actual = dict(
            connected_components(
                spark.createDataFrame(edges, "a LONG, b LONG"), checkpoints
            ).collect()
        )
    expected = reference_connected_components(range(1000), edges)
    assert actual == {node: root for node, root in expected.items() if node != root}


def test_extracts_text_and_language_from_malformed_html(spark):
    pages = [
        (
            '<html xml:lang="de-AT"><script>a="</p>"</script><!-- b --><p>c&nbsp;d < e</p>',
        ),
        ("<html><p lang=fr>f" + "<script <" * 20_000,),
        (None,),
    ]
    extracted_df = spark.createDataFrame(pages, "html STRING").select(
        F.split(F.trim(extract_visible_text("html")), " +"),
        extract_declared_language("html"),
    )
    assert extracted_df.collect() == [
        (["c", "d", "<", "e"], "de"),
        (["f"], None),
        (None, None),
    ]


def test_vocabulary_cutoff_does_not_split_frequency_ties(spark):
    counts_df = spark.createDataFrame(
        zip("edcba", [1, 5, 5, 9, 9], strict=True), "word STRING, n INT"
    )
    vocabularies = [
        "".join(get_most_frequent_words(counts_df, size)) for size in (1, 3, 4, 9)
    ]
    assert vocabularies == ["", "ab", "abcd", "abcde"]

from __future__ import annotations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reloadable.llm.common.words import TokenizedTexts, letters_and_digits
from reloadable.llm.kernels.fuzzy_lexicon import MIN_FUZZY_LETTERS, FuzzyLexicon
from reloadable.llm.kernels.mentions import find_mentions
from reloadable.llm.toxicity import fit_toxicity
from tests.llm.support import (
    TextGenerator,
    collect_by_id,
    make_id_text_df,
    make_documents_df,
    add_conflicting_columns,
)

# All insults and abusive sentences in this module are synthetic test data.
INSULTS = ["numbskull", "dimwit", "blockhead"]
LABELS_SCHEMA = "doc_id BIGINT, toxic INT"


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target, 1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (source_char != target_char),
                )
            )
    return row[-1]


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.text("abé", min_size=1, max_size=6), max_size=6, unique=True),
    st.lists(st.text("abéz語", min_size=1, max_size=8), max_size=12),
    st.integers(0, 2),
)
def test_automaton_finds_the_nearest_term(terms, words, max_edits):
    expected = []
    for position, word in enumerate(words):
        candidates = [
            (distance, index)
            for index, term in enumerate(terms)
            if (distance := edit_distance(word, term))
            <= max_edits * (len(term) >= MIN_FUZZY_LETTERS)
        ]
        expected += [(position, *min(candidates))] if candidates else []
    tokenized = TokenizedTexts(pa.array([" ".join(words)]), letters_and_digits())
    assert (
        list(zip(*FuzzyLexicon(terms, max_edits).matches(tokenized), strict=True))
        == expected
    )


@pytest.mark.parametrize(
    ("text", "context"),
    [
        ("What a dimwit.", "plain"),
        ("You utter DIMWIT!", "addressed"),
        ('The post read "you are a dimwit, go away" and was removed.', "quoted"),
        ("It read 'don't be a dimwit' there.", "quoted"),
        ("« dimwit »", "quoted"),
        ("They called me a dimwit.", "quoted"),
        ('A "nice" dimwit with "ideas".', "plain"),
        ("It's that dimwit, the boys' friend.", "plain"),
    ],
)
def test_classifies_mention_context(text, context):
    texts = pa.array(['said "you', text, 'you"'])
    ((mention,),) = filter(None, find_mentions(texts, FuzzyLexicon(INSULTS, 1)))
    assert (mention.context, text[mention.start : mention.end].lower()) == (
        context,
        "dimwit",
    )


@pytest.fixture(scope="module")
def model(spark):
    generator = TextGenerator(8)
    texts = []
    labels = []
    for doc_id in range(600):
        is_toxic = doc_id % 5 == 0
        word = (
            generator.choice(INSULTS)
            if is_toxic
            else generator.choice(["blockheat", *generator.words(20)])
        )
        texts.append(f"{generator.text(20)} {word} {generator.text(20)}")
        labels.append((doc_id, int(is_toxic)))
    labels += [(None, 1), (3, None), (5, 1), (600, 0), (9_999, 1)]
    docs = add_conflicting_columns(make_documents_df(spark, [*texts, None]))
    return fit_toxicity(
        docs, add_conflicting_columns(spark.createDataFrame(labels, LABELS_SCHEMA))
    )


def test_lexicon_is_learned_from_the_labels(model):
    assert set(model.weights) == set(INSULTS)
    assert model.ordinary_words == {"blockheat"}


def test_unseen_texts_are_scored_by_fuzzy_match_and_context(spark, model):
    filler = TextGenerator(9).text(150_000)
    toxic = [
        "what a dimwit",
        "you d1mwit",
        "such a numskull",
        "Blockheaad!",
        f"{filler} dimwit",
    ]
    clean = [
        "a fine day",
        "the blockheat",
        'The note read "you dimwit".',
        filler,
        "",
        None,
    ]
    scored = collect_by_id(
        model.score(add_conflicting_columns(make_documents_df(spark, toxic + clean)))
    )
    assert [scored[doc_id].score >= 0.5 for doc_id in sorted(scored)] == [True] * 5 + [
        False
    ] * 6
    assert all(0 < row.score < 1 for row in scored.values())
    assert scored[1].mentions == [("dimwit", "d1mwit", 1, "addressed", 4, 10)]


def test_duplicate_rows_and_null_ids_get_same_score(spark, model):
    scored = model.score(
        make_id_text_df(spark, [(1, "dimwit"), (1, "dimwit"), (None, "dimwit")])
    )
    assert scored.groupBy("score").count().first()["count"] == 3


@pytest.mark.parametrize("labels", [[], [(0, 1), (1, 1)]])
def test_score_is_constant_with_empty_or_single_class_labels(spark, labels):
    docs = make_documents_df(spark, ["dimwit", "fine"])
    model = fit_toxicity(docs, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert model.score(docs).select("score").distinct().count() == 1
    assert model.score(make_documents_df(spark, [])).isEmpty()

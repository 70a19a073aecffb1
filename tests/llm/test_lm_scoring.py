from __future__ import annotations

import math
import random
from contextlib import contextmanager

import numpy as np
import pytest

from reloadable.llm import lm_scoring
from reloadable.llm.common.ragged import RaggedArray
from reloadable.llm.kernels.window_network import NetworkShape, WindowNetwork
from reloadable.llm.lm_scoring import TrainingConfig, fit_masked_model
from reloadable.storage import pinned
from tests.llm.support import (
    collect_by_id,
    make_id_text_df,
    make_documents_df,
    add_conflicting_columns,
)

MODEL_SHAPE = NetworkShape(n_tokens=11, reach=2, embedding_size=3, hidden_size=4)
SMALL_TRAINING_CONFIG = TrainingConfig(
    passes=2, steps=2, shard_windows=1_500, batch_size=64
)


def make_random_network() -> WindowNetwork:
    n_parameters = len(WindowNetwork(MODEL_SHAPE).parameters)
    return WindowNetwork(
        MODEL_SHAPE, np.random.default_rng(0).normal(0, 0.7, n_parameters)
    )


def generate_counting_sequence(rng: random.Random, length: int = 40) -> list[str]:
    """Generate synthetic words whose index advances by one or two each step, modulo 30."""
    index = rng.randrange(30)
    return [f"w{(index := index + rng.randint(1, 2)) % 30}" for _ in range(length)]


def test_windows_are_bidirectional_and_respect_document_boundaries():
    windows = MODEL_SHAPE.windows(
        RaggedArray.of_lengths(np.array([1, 2, 3]), [2, 0, 1])
    )
    assert windows.tolist() == [
        [11, 11, 1, 2, 11],
        [11, 1, 2, 11, 11],
        [11, 11, 3, 11, 11],
    ]


def test_center_token_probabilities_sum_to_one():
    windows = np.array([[11, 4, token, 0, 7] for token in range(11)])
    assert np.exp(
        make_random_network().log_probabilities(windows)
    ).sum() == pytest.approx(1)


def test_gradient_matches_finite_differences():
    network = make_random_network()
    windows = np.random.default_rng(1).integers(0, 11, (30, 5))
    baseline = network.log_probabilities(windows).sum()
    numerical_gradient = []
    for delta in 1e-6 * np.eye(len(network.parameters)):
        perturbed = WindowNetwork(MODEL_SHAPE, network.parameters + delta)
        numerical_gradient.append(
            (baseline - perturbed.log_probabilities(windows).sum()) / 1e-6
        )
    assert network.gradient(windows) == pytest.approx(numerical_gradient, abs=1e-3)


@pytest.mark.parametrize("embedding_size", [3, 4])
def test_training_matches_adagrad_and_skips_unseen_embeddings(
    monkeypatch, embedding_size
):
    shape = NetworkShape(
        n_tokens=20_000, reach=1, embedding_size=embedding_size, hidden_size=2
    )
    network = WindowNetwork.untrained(shape, np.ones(shape.n_tokens), seed=0)
    windows = (
        np.random.default_rng(1).integers(0, shape.n_tokens, (40, 3)).repeat(2, axis=0)
    )
    reference = WindowNetwork(shape, network.parameters.copy())
    squared_gradient_sum = 1
    for batch in np.split(windows, 4):
        gradient = reference.gradient(batch)
        squared_gradient_sum = squared_gradient_sum + gradient**2
        reference.parameters -= 0.2 * gradient / np.sqrt(squared_gradient_sum)

    sqrt_input_sizes, sqrt = [], np.sqrt
    monkeypatch.setattr(
        np,
        "sqrt",
        lambda x, **kwargs: sqrt_input_sizes.append(x.size) or sqrt(x, **kwargs),
    )
    network.train(windows, batch_size=20, learning_rate=0.2)
    np.testing.assert_allclose(network.parameters, reference.parameters, atol=1e-6)
    assert (
        sum(sqrt_input_sizes) / 4
        < len(network.parameters) - 0.9 * network.embeddings.size
    )


@pytest.mark.parametrize("spread", [0.7, 500])
def test_gradient_with_even_embedding_size_and_large_logits(spread):
    shape = NetworkShape(11, 2, embedding_size=4, hidden_size=4)
    rng = np.random.default_rng(2)
    network = WindowNetwork(
        shape, rng.normal(0, 0.5, len(WindowNetwork(shape).parameters))
    )
    network.output *= spread
    windows = rng.integers(0, 11, (30, 5))
    deltas = 1e-6 * np.eye(len(network.parameters))

    def log_likelihood(delta):
        return (
            WindowNetwork(shape, network.parameters + delta)
            .log_probabilities(windows)
            .sum()
        )

    numerical_gradient = [
        (log_likelihood(-delta) - log_likelihood(delta)) / 2e-6 for delta in deltas
    ]
    assert network.gradient(windows) == pytest.approx(numerical_gradient, abs=1e-3)


@pytest.mark.parametrize("spread", [1, 500])
@pytest.mark.parametrize("n_tokens", [1, 2, 64, 65, 600])
def test_gradient_with_imbalanced_and_empty_classes(n_tokens, spread):
    shape = NetworkShape(n_tokens, 2, embedding_size=4, hidden_size=4)
    rng = np.random.default_rng(3)
    network = WindowNetwork(
        shape, rng.normal(0, 0.5, len(WindowNetwork(shape).parameters))
    )
    network.output *= spread
    windows = rng.integers(0, n_tokens + 1, (512, 5))
    windows[:, 2] = np.minimum(
        rng.choice([*range(40), *[300] * 30, 420, 599], 512), n_tokens - 1
    )
    deltas = rng.normal(0, 1e-7, (8, len(network.parameters)))

    def log_likelihood(delta):
        return (
            WindowNetwork(shape, network.parameters + delta)
            .log_probabilities(windows)
            .sum()
        )

    central_differences = [
        (log_likelihood(-delta) - log_likelihood(delta)) / 2 for delta in deltas
    ]
    assert deltas @ network.gradient(windows) == pytest.approx(
        central_differences, rel=1e-5
    )


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(2)
    return add_conflicting_columns(
        make_documents_df(
            spark,
            [
                None,
                "",
                *(" ".join(generate_counting_sequence(rng)) for _ in range(400)),
            ],
        )
    )


@pytest.fixture(scope="module")
def model(corpus):
    return fit_masked_model(corpus, SMALL_TRAINING_CONFIG)


def test_unseen_fluent_text_has_lower_perplexity_than_shuffled_text(spark, model):
    rng = random.Random(3)
    fluent = [generate_counting_sequence(rng) for _ in range(20)]
    texts = [
        " ".join(words)
        for words in fluent + [rng.sample(words, 40) for words in fluent]
    ]
    scores = collect_by_id(model.score(make_documents_df(spark, texts)))
    assert max(scores[doc_id].pseudo_perplexity for doc_id in range(20)) < 3
    assert min(scores[doc_id].pseudo_perplexity for doc_id in range(20, 40)) > 30


def test_partitioning_and_duplicates_do_not_change_the_model(corpus, model):
    refit_model = fit_masked_model(
        corpus.union(corpus.limit(9)).repartition(5), SMALL_TRAINING_CONFIG
    )
    assert np.array_equal(refit_model.network.parameters, model.network.parameters)


def test_out_of_vocabulary_probability_is_split_by_word_frequency(spark):
    counts = {"the": 400, "of": 200, "often": 49, "seldom": 7, "once": 1, "never": 0}
    docs = make_documents_df(
        spark, [word for word, n in counts.items() for _ in range(n)]
    )
    model = fit_masked_model(docs, TrainingConfig(vocabulary_size=2))
    scores = collect_by_id(
        model.score(make_documents_df(spark, [*counts, "often often", "once once"]))
    )
    probabilities = [
        math.exp(scores[doc_id].pseudo_log_likelihood) for doc_id in range(8)
    ]
    p_often, p_seldom, p_once, p_never, p_often_twice, p_once_twice = probabilities[2:]
    assert [p_often / p_once, p_seldom / p_once] == pytest.approx([49, 7], rel=1e-4)
    assert p_often_twice / p_once_twice == pytest.approx(49**2, rel=1e-4)
    assert 0 < p_never < p_once
    assert sum(probabilities[:6]) == pytest.approx(1, rel=1e-4)


def test_joins_only_words_missing_from_task_local_counts(spark, monkeypatch):
    counts = {"the": 400, "often": 49, "seldom": 7, "once": 1}
    texts = [" ".join([word] * n) for word, n in counts.items()]
    model = fit_masked_model(
        make_documents_df(spark, texts), TrainingConfig(vocabulary_size=1)
    )
    docs = make_documents_df(spark, [*texts, "never once often the", None])
    joined_word_counts = []

    @contextmanager
    def pin_and_count_rare_words(df):
        with pinned(df) as pinned_df:
            joined_word_counts.append(
                pinned_df.selectExpr("sum(size(rare))").first()[0]
            )
            yield pinned_df

    def collect_scores():
        return [row.pseudo_log_likelihood for row in model.score(docs).collect()]

    monkeypatch.setattr(lm_scoring, "pinned", pin_and_count_rare_words)
    expected = collect_scores()
    assert joined_word_counts == [1]
    for max_local_counts in (2, 0):
        monkeypatch.setattr(lm_scoring, "_COUNTS_IN_TASKS", max_local_counts)
        assert collect_scores() == pytest.approx(expected, rel=1e-12)
    assert joined_word_counts == [1, 10, 60]


def test_default_training_covers_every_word_of_short_texts(spark):
    model = fit_masked_model(
        make_documents_df(spark, [f"a{n} b{n}" for n in range(100)])
    )
    initial_network = WindowNetwork.untrained(
        model.network.shape, model.vocabulary.counts, TrainingConfig().seed
    )
    # A word's embedding is updated only if the other word in its text was a prediction target.
    is_updated = (model.network.embeddings != initial_network.embeddings).any(axis=1)
    assert is_updated[1:-1].sum() == 200


def test_handles_edge_case_rows(spark, model):
    long_text = " ".join(generate_counting_sequence(random.Random(4), 150_000))
    rows = [
        (1, None),
        (2, "?!"),
        (3, long_text),
        (4, "unheard of"),
        (5, "w1 w2"),
        (5, "w1 w2"),
        (None, "W1, W2"),
    ]
    scores = model.score(
        add_conflicting_columns(make_id_text_df(spark, rows))
    ).collect()
    assert [tuple(row)[1:] for row in scores[:2]] == [(0, 0.0, None)] * 2
    assert scores[2].n_tokens == 150_000 and scores[2].pseudo_perplexity < 3
    assert 1_000 < scores[3].pseudo_perplexity < math.inf
    assert [row.pseudo_log_likelihood for row in scores[5:]] == pytest.approx(
        [scores[4][2]] * 2
    )


def test_empty_table(spark):
    docs = make_documents_df(spark, [])
    assert fit_masked_model(docs).score(docs).isEmpty()

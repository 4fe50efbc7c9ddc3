"""Tests for the masked language model: numerical correctness and generalization to held-out texts."""

import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from shoptrail.llm import pseudo_likelihood
from shoptrail.llm.corpus import read_documents
from shoptrail.llm.kernels.window_network import WindowNetwork, windows
from shoptrail.llm.kernels.words import split_words
from shoptrail.llm.pseudo_likelihood import (
    TrainingSettings,
    _word_keys,
    score_documents,
    train_masked_model,
)
from shoptrail.llm.queries import masked_likelihoods
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus,
    sort_rows,
    text,
    make_sliced_array,
    words_of,
)
from tests.support.compare import rows

LONG_TRAINING_SETTINGS = TrainingSettings(
    phases=2, shard_examples=15_000, shard_steps=120
)


def random_word_pairs(seed):
    """Return a flat list of random word pairs in which each word is predictable only from the other in its pair."""
    return [
        f"{side}{pair_id}"
        for pair_id in random.Random(seed).choices(range(30), k=50)
        for side in ("left", "right")
    ]


@pytest.fixture
def network():
    return WindowNetwork(
        np.array([90, 40, 9, 8, 5, 3, 2, 1, 1]),
        side=2,
        embedding_size=3,
        hidden_size=4,
        branches=(2, 2),
    )


@pytest.fixture
def weights(network):
    return np.random.default_rng(0).normal(0, 1, len(network.initial_weights(0)))


def test_context_windows_do_not_cross_document_boundaries():
    actual = windows(np.array([1, 2, 3, 4]), np.array([0, 3, 3, 4]), side=2, edge=9)
    assert actual.tolist() == [
        [9, 9, 2, 3, 1],
        [9, 1, 3, 9, 2],
        [1, 2, 9, 9, 3],
        [9, 9, 9, 9, 4],
    ]


def test_token_probabilities_sum_to_one(network, weights):
    examples = np.array([[0, 9, 4, 2, token] for token in range(9)])
    assert np.exp(network.log_probabilities(weights, examples)).sum() == pytest.approx(
        1
    )
    initial_probabilities = np.exp(
        network.log_probabilities(network.initial_weights(0), examples)
    )
    assert initial_probabilities * 159 == pytest.approx(
        [90, 40, 9, 8, 5, 3, 2, 1, 1], rel=1e-5
    )


def test_gradient_matches_finite_differences(network, weights):
    examples = np.random.default_rng(1).integers(0, 9, (40, 5))
    loss = -network.log_probabilities(weights, examples).sum()
    perturbed_losses = [
        -network.log_probabilities(weights + step, examples).sum()
        for step in 1e-6 * np.eye(len(weights))
    ]
    assert network.gradient(weights, examples) == pytest.approx(
        (perturbed_losses - loss) / 1e-6, abs=1e-3
    )


def test_learns_bidirectional_context_regardless_of_partitioning(spark):
    input_rows = [(doc_id, text(random_word_pairs(doc_id))) for doc_id in range(600)]
    model = train_masked_model(make_corpus(spark, input_rows), LONG_TRAINING_SETTINGS)
    unseen = random_word_pairs(1000)
    held_out = make_corpus(
        spark, [(1, text(unseen)), (2, text(random.Random(0).sample(unseen, 100)))]
    )
    (_, ordered_perplexity), (_, shuffled_perplexity) = rows(
        score_documents(held_out, model), "doc_id", "pseudo_perplexity"
    )
    # With left context only, every second word would have 30 equally likely values, giving a perplexity of 5.5.
    assert ordered_perplexity < 1.5 and shuffled_perplexity > 100

    repartitioned_model = train_masked_model(
        make_corpus(spark, input_rows[::-1]).repartition(5), LONG_TRAINING_SETTINGS
    )
    assert repartitioned_model.weights == pytest.approx(model.weights, abs=1e-6)


def test_out_of_vocabulary_words_are_scored_by_frequency(spark):
    docs = make_corpus(spark, [(1, text(["the"] * 100, ["often"] * 20, ["once"]))])
    model = train_masked_model(docs, TrainingSettings(vocabulary_size=1))
    eval_rows = [
        (doc_id, f"{word} the {word}")
        for doc_id, word in [(1, "often"), (1, "often"), (2, "once"), (3, "never")]
    ]
    scored = rows(
        score_documents(make_corpus(spark, eval_rows), model),
        "doc_id",
        "log_likelihood",
    )
    frequent, duplicate, rare, unseen = (likelihood for _, likelihood in scored)
    assert [frequent - rare, duplicate - rare, rare - unseen] == pytest.approx(
        2 * np.log([20, 20, 2]), abs=1e-4
    )


def test_trains_on_and_scores_edge_case_rows_without_truncation(spark):
    docs = make_corpus(spark, EDGE_CASE_ROWS)
    scored = rows(
        score_documents(
            docs, train_masked_model(docs, TrainingSettings(vocabulary_size=50))
        )
    )
    assert [row[:2] for row in scored] == sort_rows(
        (row[0], len(words_of(row[1]))) for row in EDGE_CASE_ROWS
    )
    for _, n_words, likelihood, perplexity, _ in scored:
        assert (likelihood < 0) == (n_words > 0)
        assert perplexity == (
            pytest.approx(np.exp(-likelihood / n_words)) if n_words else None
        )


def reference_log_probability(network, weights, context, token):
    """Return one token's log probability by hierarchical softmax, normalizing over sibling token ranges at each level."""
    layers = network.layers(weights.astype(float))
    hidden_state = np.tanh(
        np.concatenate([layers.embeddings[context_token] for context_token in context])
        @ layers.hidden
        + layers.hidden_bias
    )
    all_exp_logits, (low, high), probability = (
        iter(np.exp(layers.outputs @ [*hidden_state, 1])),
        network.levels[0],
        1,
    )
    for bounds in network.levels[1:]:
        exp_logits = {span: next(all_exp_logits) for span in pairwise(bounds.tolist())}
        normalizer = sum(
            value for (start, _), value in exp_logits.items() if low <= start < high
        )
        low, high = next(span for span in exp_logits if token in range(*span))
        probability *= exp_logits[low, high] / normalizer
    return np.log(probability)


def test_scores_match_per_token_reference_scorer(spark, small_shop):
    input_rows = rows(
        read_documents(spark, small_shop).where("n_chars < 2000"), "doc_id", "text"
    )
    model = train_masked_model(
        make_corpus(spark, input_rows), TrainingSettings(vocabulary_size=300)
    )
    vocabulary, rare_counts = model.lexicon
    word_counts = Counter(
        word for _, doc_text in input_rows for word in words_of(doc_text)
    )
    distinct_words = [*word_counts, "unheard-of"]
    word_to_token = dict(
        zip(
            distinct_words,
            vocabulary.tokens(
                _word_keys(split_words(make_sliced_array(distinct_words)))
            ).tolist(),
            strict=True,
        )
    )
    token_counts = Counter(word_to_token[word] for word in word_counts.elements())

    eval_rows = [*input_rows, (10**6, f"{input_rows[0][1]} unheard-of")]
    scored = rows(
        score_documents(make_corpus(spark, eval_rows), model, head_keys=1000),
        "doc_id",
        "fold",
        "log_likelihood",
    )
    assert {fold for _, fold, _ in scored} == {0, 1} and rare_counts.count() > 1000
    for (_, doc_text), (_, fold, likelihood) in zip(eval_rows, scored, strict=True):
        padding = [model.network.edge] * 2
        padded = [*padding, *map(word_to_token.get, words_of(doc_text)), *padding]
        expected = 0
        for i, word in enumerate(words_of(doc_text)):
            context = padded[i : i + 2] + padded[i + 3 : i + 5]
            token = word_to_token[word]
            expected += reference_log_probability(
                model.network, model.weights[fold], context, token
            )
            if vocabulary.is_shape[token]:
                expected += np.log(
                    word_counts.get(word, 0.5) / (token_counts[token] + 0.5)
                )
        assert likelihood == pytest.approx(expected, rel=1e-5)


@pytest.mark.parametrize(("folds", "networks_per_position"), [(1, 1), (2, 1), (3, 2)])
def test_training_covers_every_position_of_each_distinct_text(
    spark, monkeypatch, folds, networks_per_position
):
    example_count = spark.sparkContext.accumulator(0)
    original_gradient = WindowNetwork.gradient

    def counting_gradient(network, weights, batch, *args):
        example_count.add(len(batch))
        return original_gradient(network, weights, batch, *args)

    monkeypatch.setattr(
        pseudo_likelihood,
        "WindowNetwork",
        type("Counting", (WindowNetwork,), {"gradient": counting_gradient}),
    )
    input_rows = [
        (doc_id, text(random_word_pairs(doc_id % 40))) for doc_id in range(60)
    ]
    train_masked_model(
        make_corpus(spark, input_rows), TrainingSettings(folds=folds, phases=1)
    )
    assert example_count.value == 40 * 100 * networks_per_position


def test_out_of_fold_scoring_prevents_training_data_leakage(spark):
    repetitive_words = [f"own{i}" for i in range(20)] * 200
    docs = make_corpus(
        spark,
        [
            (0, text(repetitive_words)),
            (1, text(repetitive_words)),
            *((doc_id, text(random_word_pairs(doc_id))) for doc_id in range(2, 80)),
        ],
    )

    def compute_perplexity(folds):
        model = train_masked_model(docs, TrainingSettings(folds=folds, phases=1))
        return rows(
            score_documents(docs.where("doc_id = 0"), model), "pseudo_perplexity"
        )[0][0]

    assert compute_perplexity(folds=1) < 2 and compute_perplexity(folds=2) > 20


def test_held_out_likelihood_beats_unigram_and_subsampled_baselines(
    spark, medium_shop, monkeypatch
):
    class SubsampledNetwork(WindowNetwork):
        def trained(self, weights, examples, *args):
            return WindowNetwork.trained(self, weights, examples[::20], *args)

    def log_likelihood_per_word(scored):
        total_words, total_log_likelihood = np.array(
            rows(scored, "n_words", "log_likelihood")
        ).sum(axis=0)
        return total_log_likelihood / total_words

    docs = read_documents(spark, medium_shop)
    full_model_score = log_likelihood_per_word(masked_likelihoods(spark, medium_shop))
    monkeypatch.setattr(pseudo_likelihood, "WindowNetwork", SubsampledNetwork)
    subsampled = train_masked_model(docs)
    untrained = subsampled._replace(weights=subsampled.network.initial_weights(0)[None])
    assert (
        full_model_score - 0.1
        > log_likelihood_per_word(score_documents(docs, subsampled))
        > log_likelihood_per_word(score_documents(docs, untrained))
    )


def test_held_out_prose_scores_better_than_shuffled_words(spark, medium_shop):
    docs = read_documents(spark, medium_shop)
    model = train_masked_model(docs.where("doc_id >= 100"))
    unseen = [
        words
        for (doc_text,) in rows(docs.where("doc_id < 100"), "text")
        if len(words := words_of(doc_text)) > 200
    ]
    paired_texts = [
        text(version)
        for words in unseen
        for version in (words, random.Random(0).sample(words, len(words)))
    ]
    _, likelihoods = np.array(
        rows(
            score_documents(make_corpus(spark, enumerate(paired_texts)), model),
            "doc_id",
            "log_likelihood",
        )
    ).T
    assert np.mean(likelihoods[::2] > likelihoods[1::2]) > 0.95


def test_model_trained_on_empty_corpus_has_only_shape_tokens(spark):
    model = train_masked_model(make_corpus(spark, []))
    assert rows(score_documents(make_corpus(spark, []), model)) == []
    assert rows(
        score_documents(make_corpus(spark, [(1, "two words")]), model),
        "pseudo_perplexity",
    ) == [(pytest.approx(64),)]

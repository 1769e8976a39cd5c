"""Tests for masked LM pseudo-likelihood scoring, using sentences from a synthetic grammar."""

import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from freshet.llm import masked_lm
from tests.builders import collect_column, collect_records
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents,
    with_conflicting_columns,
)

SMALL_SETTINGS = masked_lm.MaskedLMConfig(
    head_words=2**14,
    own_embeddings=64,
    batch_words=128,
    averages_per_epoch=2,
    replica_words=8_000,
)
FEW_EMBEDDINGS_SETTINGS = replace(SMALL_SETTINGS, own_embeddings=2)


def generate_sentences(rng: random.Random, n_sentences: int) -> list[str]:
    """Return the words of adjective-noun-verb sentences; each noun has a unique adjective and verb."""
    topics = rng.choices(range(12), k=n_sentences)
    return [
        f"{part}{topic}" for topic in topics for part in ("adjective", "noun", "verb")
    ]


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(1)
    return make_documents(
        spark,
        [
            *(" ".join(generate_sentences(rng, 30)) for _ in range(400)),
            *EDGE_CASE_TEXTS,
        ],
    )


@pytest.fixture(scope="module")
def model(corpus):
    return masked_lm.fit_masked_model(corpus, SMALL_SETTINGS)


def compute_log_likelihoods(model, *texts: str) -> list[float]:
    docs = make_documents(model.word_counts.sparkSession, texts)
    return collect_column(
        masked_lm.score_documents(docs, model), "log_likelihood", "doc_id"
    )


def test_unseen_sentences_have_lower_perplexity_than_shuffled_words(spark, model):
    rng = random.Random(2)
    words = generate_sentences(rng, 50)
    texts = [" ".join(words), " ".join(rng.sample(words, len(words)))]
    scored_df = masked_lm.score_documents(make_documents(spark, texts), model)
    ordered_perplexity, shuffled_perplexity = collect_column(
        scored_df, "perplexity", "doc_id"
    )
    # With left context only, every third word would have twelve equally likely candidates.
    assert ordered_perplexity < 12 ** (1 / 3) and shuffled_perplexity > 36


def test_context_window_is_bidirectional_and_excludes_target_and_other_documents(model):
    embedding_ids = model.vocabulary.embedding
    first, second, third = np.argsort(embedding_ids)[:3]
    pad_id = SMALL_SETTINGS.own_embeddings + SMALL_SETTINGS.classes
    assert model.windows(
        np.array([first, second, third]), np.array([0, 2, 2, 3])
    ).tolist() == [
        [pad_id, pad_id, 1, pad_id],
        [pad_id, 0, pad_id, pad_id],
        [pad_id] * 4,
    ]
    standalone_scores = compute_log_likelihoods(model, "noun1 verb1")
    assert compute_log_likelihoods(model, "adjective1", "noun1 verb1")[
        1:
    ] == pytest.approx(standalone_scores, abs=1e-4)


def test_token_probabilities_sum_to_one(model):
    network = masked_lm.WindowNetwork(model.parameters, SMALL_SETTINGS)
    windows = np.tile([3, 1, 4, 1], (len(model.vocabulary.sizes), 1))
    class_log_probs = network.log_probabilities(windows, model.vocabulary.word_class)
    word_probs = np.exp(class_log_probs + model.vocabulary.log_share)
    assert word_probs @ model.vocabulary.sizes == pytest.approx(1, abs=1e-4)


def test_words_without_dedicated_embeddings_are_distinguished_by_suffix(spark):
    rng = random.Random(5)

    def generate_phrases(*patterns: str) -> str:
        phrases = [pattern.format(stem) for pattern in patterns for stem in range(100)]
        return " ".join(rng.sample(phrases, len(phrases)))

    # All nouns are equally frequent, so only the suffix predicts a noun's article.
    texts = [generate_phrases("the {}ing", "die {}ung") for _ in range(100)]
    model = masked_lm.fit_masked_model(
        make_documents(spark, texts), FEW_EMBEDDINGS_SETTINGS
    )
    matched, mismatched = compute_log_likelihoods(
        model, generate_phrases("the {}ing"), generate_phrases("the {}ung")
    )
    assert matched > mismatched + 100


@pytest.mark.parametrize("width", [4, 8])
def test_gradient_matches_finite_differences(model, width):
    rng = np.random.default_rng(3)
    windows = rng.integers(20, size=(9, width))
    classes = rng.integers(SMALL_SETTINGS.classes, size=9)
    params, direction = rng.normal(0, 0.3, (2, len(model.parameters)))

    def compute_loss(step: float) -> float:
        network = masked_lm.WindowNetwork(params + step * direction, SMALL_SETTINGS)
        return -network.log_probabilities(windows, classes).mean()

    derivative = (
        masked_lm.WindowNetwork(params, SMALL_SETTINGS).gradient(windows, classes)
        @ direction
    )
    assert derivative == pytest.approx(
        (compute_loss(1e-6) - compute_loss(-1e-6)) / 2e-6, rel=1e-5
    )


def test_word_counts_are_exact_and_training_is_independent_of_partitioning(
    corpus, model
):
    texts = collect_column(corpus, "text", "doc_id")
    expected = Counter(word for text in texts for word in brute_force.split_words(text))
    assert collect_column(masked_lm.count_vocabulary(corpus), "n", "n") == sorted(
        expected.values()
    )
    refitted_model = masked_lm.fit_masked_model(corpus.repartition(3), SMALL_SETTINGS)
    np.testing.assert_allclose(refitted_model.parameters, model.parameters, atol=1e-3)


@pytest.mark.parametrize("options", [{}, {"head_words": 100}])
def test_single_class_model_scores_words_by_unigram_frequency(spark, options):
    words = [f"word{i}" for i in range(30_000) for _ in range(1 + i % 4)]
    random.Random(4).shuffle(words)
    counts = Counter(words)
    texts = [" ".join(words[start::500]) for start in range(500)]
    # With a single class the network has no effect, so scores reduce to unigram probabilities.
    config = masked_lm.MaskedLMConfig(classes=1, **options)
    model = masked_lm.fit_masked_model(make_documents(spark, texts), config)
    scored_df = masked_lm.score_documents(
        make_documents(spark, [*texts, "unseen"]), model
    )
    *actual, unseen_score = collect_column(scored_df, "log_likelihood", "doc_id")
    smoothed_total = len(words) + sum(count == 1 for count in counts.values())
    expected = [
        sum(math.log(counts[word] / smoothed_total) for word in text.split())
        for text in texts
    ]
    assert actual == pytest.approx(expected, rel=1e-6)
    assert -math.inf < unseen_score < math.log(1 / smoothed_total)


def test_joined_and_in_memory_word_counts_produce_same_scores(corpus):
    docs = corpus.union(corpus.filter("doc_id < 5"))
    in_memory_df = masked_lm.score_documents(
        docs, masked_lm.fit_masked_model(docs, FEW_EMBEDDINGS_SETTINGS)
    )
    joined_df = masked_lm.fit_and_score(
        docs, replace(FEW_EMBEDDINGS_SETTINGS, head_words=0)
    )
    expected = collect_column(in_memory_df, "log_likelihood", "doc_id")
    assert collect_column(joined_df, "log_likelihood", "doc_id") == pytest.approx(
        expected, rel=1e-4
    )


def test_scores_edge_case_texts(spark, model):
    docs = with_conflicting_columns(
        make_documents(spark, [*EDGE_CASE_TEXTS, "noun1 " * 200_000]), "perplexity"
    )
    rows = collect_records(masked_lm.score_documents(docs, model))
    assert_conflicting_columns_preserved(rows)
    for row in rows:
        assert row["n_words"] == len(brute_force.split_words(row["text"]))
        if row["n_words"]:
            assert -math.inf < row["log_likelihood"] < 0 and row["perplexity"] > 1
        else:
            assert (row["log_likelihood"], row["perplexity"]) == (0, None)


def test_empty_corpus_fits_model_and_returns_no_rows(spark):
    empty_df = make_documents(spark, [])
    assert (
        collect_records(
            masked_lm.score_documents(
                empty_df, masked_lm.fit_masked_model(empty_df, SMALL_SETTINGS)
            )
        )
        == []
    )

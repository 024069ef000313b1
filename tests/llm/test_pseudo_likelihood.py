"""Tests for the masked language model: numerical correctness and scores on held-out and corrupted texts."""

import random
import re
from collections import Counter
from dataclasses import replace
from itertools import pairwise
from math import exp, log

import numpy as np
import pyarrow as pa
import pytest

from kinemill.llm import jobs, pseudo_likelihood
from kinemill.llm.pseudo_likelihood import (
    MaskedTrainingConfig,
    score_corpus,
    score_documents,
    train_masked_model,
)
from kinemill.llm.window_network import Weights, WindowNetwork
from kinemill.llm.word_pieces import WordPieces
from tests.comparing import to_records
from tests.llm.made_up import (
    make_edge_case_documents,
    generate_text,
    make_documents,
    table,
)

TOKEN_PATTERN = re.compile(rb"[a-z0-9\x80-\xff]+|[^a-z0-9\x80-\xff\s]+")
SHORT_TRAINING = MaskedTrainingConfig(vocabulary_size=40, warm_up_steps=10, epochs=0)


def make_cyclic_text(seed, length=60):
    """Generate text whose words mostly follow a fixed cyclic order."""
    steps = np.random.default_rng(seed).choice([1, 1, 1, 1, 7], length)
    return " ".join(f"w{position % 40}" for position in seed + steps.cumsum())


@pytest.fixture
def network():
    rng = np.random.default_rng(0)
    base_network = WindowNetwork.from_counts(
        3_000 // np.arange(1, 101), 4, 3, 5, seed=0
    )
    weights = Weights(
        *(rng.normal(0, 0.5, param.shape) for param in base_network.weights)
    )
    return WindowNetwork(weights, base_network.levels)


def compute_perplexities(spark, model, texts):
    scores_df = score_documents(
        table(spark, "documents", make_documents(texts)).coalesce(1), model
    )
    return np.array([row["perplexity"] for row in to_records(scores_df)])


def reference_log_likelihood(network, token_ids):
    """Sum the token log-probabilities, evaluating one token and one softmax level at a time."""
    weights, total = network.weights, 0.0
    padded = (
        [len(weights.embeddings) - 1] * 2
        + token_ids
        + [len(weights.embeddings) - 1] * 2
    )
    for i, target in enumerate(token_ids):
        context_ids = padded[i : i + 2] + padded[i + 3 : i + 5]
        inputs = np.concatenate(
            [weights.embeddings[token_id] for token_id in context_ids]
        )
        hidden = np.maximum(weights.hidden @ inputs + weights.hidden_bias, 0)
        logits, parent = iter(weights.output @ hidden + weights.output_bias), range(
            padded[0]
        )
        for bounds in network.levels:
            exp_logits = {
                range(*node_bounds): exp(next(logits))
                for node_bounds in pairwise(bounds)
            }
            sibling_sum = sum(
                value for node, value in exp_logits.items() if node.start in parent
            )
            parent = next(node for node in exp_logits if target in node)
            total += log(exp_logits[parent] / sibling_sum)
    return total


@pytest.mark.parametrize("shift", [0, 1_000, -1_000])
def test_token_probabilities_sum_to_one(network, shift):
    network.weights.output_bias[:] += shift
    log_probs = network.log_probabilities(
        np.tile([3, 100, 0, 57], (100, 1)), np.arange(100)[::-1]
    )
    assert np.exp(log_probs).sum() == pytest.approx(1)


def test_gradients_match_finite_differences(network):
    rng = np.random.default_rng(1)
    contexts = rng.integers(101, size=(5_000, 4))
    targets = rng.integers(100, size=5_000)
    for param, gradient in zip(network.weights, network.gradients(contexts, targets)):
        perturbation = 1e-7 * rng.normal(size=param.shape)
        baseline = network.log_probabilities(contexts, targets).mean()
        param += perturbation
        loss_change = baseline - network.log_probabilities(contexts, targets).mean()
        assert loss_change == pytest.approx((gradient * perturbation).sum(), rel=1e-3)


def test_training_lowers_perplexity_and_corrupted_texts_score_worse(spark):
    docs = table(
        spark,
        "documents",
        make_documents([make_cyclic_text(seed, 4_000) for seed in range(300)]),
    )
    held_out = [make_cyclic_text(seed) for seed in range(1_000, 1_020)]
    warm_up_model = train_masked_model(docs, SHORT_TRAINING)
    trained_model = train_masked_model(docs, replace(SHORT_TRAINING, epochs=3))
    clean_perplexities = compute_perplexities(spark, trained_model, held_out)
    assert (
        clean_perplexities.mean()
        < 0.7 * compute_perplexities(spark, warm_up_model, held_out).mean()
    )

    shuffled = [
        " ".join(random.Random(0).sample(text.split(), 60)) for text in held_out
    ]
    out_of_vocab = [text.replace("w", "q") for text in held_out]
    assert (
        3 * clean_perplexities.max()
        < compute_perplexities(spark, trained_model, shuffled + out_of_vocab).min()
    )


def test_score_sums_token_log_probs_given_bidirectional_context_within_document(spark):
    texts = ["b a C, a zz b", "a", "c b"]
    docs = table(spark, "documents", make_documents(texts)).coalesce(1)
    model = train_masked_model(docs, replace(SHORT_TRAINING, vocabulary_size=4))
    assert model.vocabulary.to_pylist() == [b"a", b"b", b"c", b","]
    zz_id = 4 + model.pieces.values.index(b"zz ")

    def compute_expected_score(token_ids):
        return reference_log_likelihood(model.network, token_ids)

    expected = [
        compute_expected_score(token_ids)
        for token_ids in ([1, 0, 2, 3, 0, zz_id, 1], [0], [2, 1])
    ]
    actual = [row["log_likelihood"] for row in to_records(score_documents(docs, model))]
    assert actual == pytest.approx(expected, rel=1e-5)

    (unseen_row,) = to_records(
        score_documents(table(spark, "documents", make_documents(["a qzz b"])), model)
    )
    token_ids = [0, 4 + model.pieces.values.index(b"q"), zz_id, 1]
    assert unseen_row["n_tokens"] == 3
    assert unseen_row["log_likelihood"] == pytest.approx(
        compute_expected_score(token_ids), rel=1e-5
    )


def test_scores_are_partition_invariant_and_training_covers_all_tokens(
    spark, configure, monkeypatch
):
    rows = make_documents([generate_text(200, seed) for seed in range(300)])
    docs = table(spark, "documents", rows)
    config = MaskedTrainingConfig(warm_up_steps=10, lane_ids=9_000)
    token_counts = []
    apply_average = pseudo_likelihood._apply_average

    def apply_average_spy(weights, changes, lanes):
        token_counts.append(
            [row.tokens for row in changes.cache().filter("first = 0").collect()]
        )
        apply_average(weights, changes, lanes)
        changes.unpersist()

    def compute_scores(n_partitions):
        records = to_records(score_corpus(docs.repartition(n_partitions), config))
        return {row["doc_id"]: row["log_likelihood"] for row in records}

    baseline_scores = compute_scores(2)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    monkeypatch.setattr(pseudo_likelihood, "_LANES_AT_ONCE", 2)
    monkeypatch.setattr(pseudo_likelihood, "_apply_average", apply_average_spy)
    assert compute_scores(16) == pytest.approx(baseline_scores, rel=1e-4)
    assert np.shape(token_counts) == (3, 3) and np.sum(token_counts) == 200 * 300


def test_scoring_stored_token_ids_matches_scoring_raw_text(spark):
    docs = table(
        spark,
        "documents",
        make_documents([make_cyclic_text(seed) for seed in range(20)] + ["rare"]),
    )
    config = replace(SHORT_TRAINING, epochs=1)
    expected = to_records(
        score_documents(docs, train_masked_model(docs, config)).orderBy("doc_id")
    )
    actual = to_records(score_corpus(docs, config).orderBy("doc_id"))
    assert actual == [pytest.approx(row, rel=1e-5) for row in expected]


def test_scores_out_of_vocab_words_by_spelling_and_context(spark):
    # The sentence and its misspelt and reordered variants are synthetic test data.
    clean_text = "the baker kneads the dough and the farmer ploughs the field"
    misspelt = clean_text.replace("farmer", "rmfaer")
    swapped = "the farmer kneads the dough and the baker ploughs the field"
    docs = table(spark, "documents", make_documents([clean_text] * 20))
    model = train_masked_model(docs, MaskedTrainingConfig(vocabulary_size=1))
    assert model.vocabulary.to_pylist() == [b"the"]
    clean_perplexity, *corrupted_perplexities = compute_perplexities(
        spark, model, [clean_text, misspelt, swapped]
    )
    assert 2 * clean_perplexity < min(corrupted_perplexities)


def test_word_pieces_round_trip_arbitrary_tokens():
    pieces = WordPieces([b"ab", b"abca", b"c ", b"\0\0"])
    tokens = [b"abcabc", b"\0\0\0", b"\xff", "再測定".encode(), b"abc" * 1_000]
    piece_ids, offsets = pieces.split(pa.array(tokens, pa.large_binary()))
    pieces_per_token = [
        [pieces.values[i] for i in piece_ids[start:end]]
        for start, end in pairwise(offsets)
    ]
    assert pieces_per_token[0] == [b"abca", b"b", b"c "]
    assert [b"".join(token_pieces) for token_pieces in pieces_per_token] == [
        token + b" " for token in tokens
    ]


def test_scores_every_token_in_edge_case_texts(spark, odd_corpus):
    scores = to_records(jobs.document_likelihoods(spark, odd_corpus))
    assert Counter((row["doc_id"], row["n_tokens"]) for row in scores) == Counter(
        (
            row["doc_id"],
            len(TOKEN_PATTERN.findall((row["text"] or "").encode().lower())),
        )
        for row in make_edge_case_documents()
    )
    for row in scores:
        if row["n_tokens"]:
            assert -np.inf < row["log_likelihood"] < 0 and row["perplexity"] > 1
        else:
            assert (row["log_likelihood"], row["perplexity"]) == (0, None)

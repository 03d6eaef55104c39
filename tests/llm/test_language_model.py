"""Test the attention network's numerics, the unigram baseline and generalisation to held-out texts."""

import math
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from offerlake.llm import attention, queries
from offerlake.llm.attention import (
    OVERLAP,
    STRIDE,
    WIDTH,
    WINDOW,
    Network,
    WindowBatch,
    iter_window_batches,
)
from offerlake.llm.language_model import score_ids, train_language_model
from offerlake.llm.subword_tree import BRANCHING_FACTOR, build_huffman_tree
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    collect_sorted,
    lowercase_ascii,
    generate_text,
    split_on_whitespace,
    read_table_rows,
)

VOCAB_SIZE = 700
ZIPF_WEIGHTS = 1 / np.arange(1, VOCAB_SIZE + 1) ** 1.5


@pytest.fixture
def network():
    tree = build_huffman_tree(ZIPF_WEIGHTS)
    return Network(
        tree,
        np.random.default_rng(0).normal(
            0, 0.3, attention.initial_parameters(tree).shape
        ),
    )


def generate_token_sequences(*lengths):
    """Return the concatenated token IDs and offsets of random sequences, each terminated by end-of-text ID 0."""
    rng = np.random.default_rng(2)
    sequences = [
        np.append(1 + rng.zipf(1.3, length - 1) % (VOCAB_SIZE - 1), 0)
        for length in lengths
    ]
    return np.concatenate(sequences), np.cumsum([0, *lengths])


def make_windows_for_all_targets(inputs):
    targets = np.tile(np.arange(VOCAB_SIZE)[:, None], STRIDE)
    return WindowBatch(
        np.arange(VOCAB_SIZE),
        np.tile(inputs, (VOCAB_SIZE, 1)),
        targets,
        np.ones(targets.shape, bool),
    )


def reference_log10_probability(network, context, target):
    def softmax(logits):
        exp_logits = np.exp(np.subtract(logits, max(logits)))
        return exp_logits / exp_logits.sum()

    params, tree = network.parts, network.tree
    embeddings = [
        params["embedding"][token] + params["position"][pos]
        for pos, token in enumerate(context)
    ]
    weights = softmax([key @ params["query"] @ embeddings[-1] for key in embeddings])
    hidden = embeddings[-1] + sum(
        weight * (key @ params["value"]) for weight, key in zip(weights, embeddings)
    )
    probability = 1.0
    for level in range(tree.depths[target]):
        node, branch = divmod(tree.edges[level, target], BRANCHING_FACTOR)
        output_weights = params["output"].reshape(-1, BRANCHING_FACTOR, WIDTH)[level]
        probability *= softmax(
            output_weights @ (params["gate"][node] * hidden) + tree.log_shares[node]
        )[branch]
    return math.log10(probability)


def assert_baseline(rows, texts, train_mask):
    tokenized_docs = [
        [*split_on_whitespace(lowercase_ascii(text)), None] for text in texts
    ]
    counts = Counter(
        token
        for tokens, is_train in zip(tokenized_docs, train_mask)
        if is_train
        for token in tokens
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    for row, tokens in zip(rows, tokenized_docs, strict=True):
        assert (row["n_tokens"], row["n_known"]) == (
            len(tokens),
            sum(token in counts for token in tokens),
        )
        assert row["train_tokens"] == counts.total()
        assert row["base_score"] == pytest.approx(
            sum(math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens)
        )
        assert -math.inf < row["score"] < 0


@pytest.mark.parametrize("sharpness", [1, 30])
def test_gradient_matches_finite_differences(network, sharpness):
    network.parts["query"][:] *= sharpness
    (windows,) = iter_window_batches(*generate_token_sequences(5, 70), 10)
    grad_rows, grad_values = network.gradient(windows)
    for name in network.parts:
        perturbation = Network(network.tree, np.zeros_like(network.parameters))
        perturbation.parts[name][:] = np.random.default_rng(1).normal(
            0, 1e-6, perturbation.parts[name].shape
        )
        perturbed_models = (
            Network(network.tree, network.parameters + sign * perturbation.parameters)
            for sign in (-1, 1)
        )
        loss_minus, loss_plus = (
            -model.log10_probabilities(windows).sum() * math.log(10)
            for model in perturbed_models
        )
        assert (
            grad_values * perturbation.parameters[grad_rows]
        ).sum() == pytest.approx((loss_plus - loss_minus) / 2, rel=1e-4)


def test_untrained_network_predicts_unigram_distribution(network):
    untrained = Network(network.tree, attention.initial_parameters(network.tree))
    log_probs = untrained.log10_probabilities(
        make_windows_for_all_targets(np.arange(WINDOW))
    )
    assert 10 ** log_probs[:, 3] == pytest.approx(
        ZIPF_WEIGHTS / ZIPF_WEIGHTS.sum(), rel=1e-4
    )
    assert network.tree.depths[0] == 1 and (np.diff(network.tree.depths) >= 0).all()


def test_predictions_sum_to_one_and_are_causal(network):
    inputs = np.random.default_rng(1).integers(1, VOCAB_SIZE, WINDOW)
    log_probs = network.log10_probabilities(make_windows_for_all_targets(inputs))
    assert (10**log_probs).sum(axis=0) == pytest.approx(1)
    inputs[OVERLAP + 10] -= 1
    deltas = (
        network.log10_probabilities(make_windows_for_all_targets(inputs)) - log_probs
    )
    assert deltas.any(axis=0).tolist() == [False] * 10 + [True] * (STRIDE - 10)
    assert len(set(deltas[:, 10].round(12))) == VOCAB_SIZE


def test_extreme_logits_do_not_overflow(network):
    scaled_network = Network(network.tree, (network.parameters * 20).astype(np.float32))
    log_probs = scaled_network.log10_probabilities(
        make_windows_for_all_targets(np.arange(WINDOW))
    )
    assert np.isfinite(log_probs).all() and (10**log_probs).sum(
        axis=0
    ) == pytest.approx(1, rel=1e-2)


@pytest.mark.parametrize("sharpness", [1, 300])
def test_batched_scoring_matches_per_token_reference(network, sharpness):
    network.parts["query"][:] *= sharpness
    token_ids, offsets = generate_token_sequences(
        1, STRIDE - 1, STRIDE, STRIDE + 1, WINDOW, 2 * STRIDE + 1, 200
    )

    def iter_token_log_probs(sequence):
        inputs = [0] * (OVERLAP + 1) + sequence.tolist()
        for pos, target in enumerate(sequence):
            yield reference_log10_probability(
                network, inputs[pos - pos % STRIDE : pos + OVERLAP + 1], target
            )

    expected = [
        sum(iter_token_log_probs(sequence))
        for sequence in np.split(token_ids, offsets[1:-1])
    ]
    assert score_ids(network, token_ids, offsets) == pytest.approx(expected)
    scored_ids = np.concatenate(
        [
            batch.targets[batch.scored]
            for batch in iter_window_batches(token_ids, offsets, 3)
        ]
    )
    assert scored_ids.tolist() == token_ids.tolist()


def test_report_baseline_matches_reference(spark, sample_dir):
    docs = sorted(
        read_table_rows(sample_dir, "documents"), key=lambda row: row["doc_id"]
    )
    held_out_mask = [zlib.crc32(str(doc["doc_id"]).encode()) % 10 == 0 for doc in docs]
    rows = collect_sorted(queries.language_model_scores(spark, sample_dir))
    assert [row["held_out"] for row in rows] == held_out_mask
    assert_baseline(
        rows,
        [doc["text"] for doc in docs],
        [not is_held_out for is_held_out in held_out_mask],
    )


def test_training_improves_held_out_scores_and_rare_word_counts_are_exact(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 1500) for seed in range(150)),
    ]
    docs = corpus(spark, texts).withColumn(
        "learn", F.when(F.col("doc_id") > 2, F.col("doc_id") % 4 > 0)
    )
    model = train_language_model(docs, F.col("learn"), common_words=100)

    trained_rows = collect_sorted(model.score())
    assert_baseline(trained_rows, texts, [row["learn"] for row in trained_rows])
    untrained_rows = collect_sorted(
        replace(model, parameters=attention.initial_parameters(model.tree)).score(docs)
    )
    trained_score, untrained_score = (
        sum(row["score"] for row in rows[20::4])
        for rows in (trained_rows, untrained_rows)
    )
    assert trained_score > 0.9 * untrained_score


def test_scores_documents_with_empty_training_set(spark):
    docs = corpus(spark, EDGE_CASE_TEXTS)
    assert_baseline(
        collect_sorted(train_language_model(docs, F.lit(False)).score(docs)),
        EDGE_CASE_TEXTS,
        [False] * len(EDGE_CASE_TEXTS),
    )

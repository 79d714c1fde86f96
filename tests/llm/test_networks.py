"""Tests for backpropagation against finite differences, and for the CRF against brute force."""

from itertools import pairwise, product

import numpy as np
import pytest

from shelfstar.llm.crf import viterbi_decode, compute_nll_gradients
from shelfstar.llm.recurrent import Gru, Lstm, Network, Windows


def numeric_gradient(loss_fn, values: np.ndarray) -> np.ndarray:
    gradient = np.zeros_like(values)
    for index in np.ndindex(values.shape):
        values[index] += 1e-6
        loss_plus = loss_fn()
        values[index] -= 2e-6
        gradient[index] = (loss_plus - loss_fn()) / 2e-6
        values[index] += 1e-6
    return gradient


def path_score(scores: np.ndarray, transitions: np.ndarray, tags) -> float:
    transition_score = sum(transitions[pair] for pair in pairwise([0, *tags, 0]))
    return transition_score + sum(
        scores[position, tag] for position, tag in enumerate(tags)
    )


@pytest.mark.parametrize("cell", [Lstm, Gru])
def test_backpropagation_through_time(cell):
    rng = np.random.default_rng(0)
    weights = {
        n: w.astype(float)
        for n, w in Network.untrained(cell, 3, 2, rng).weights.items()
    }
    network, tape = Network(cell, weights), []
    symbols = rng.integers(5, size=(7, 4))
    d_scores = rng.normal(size=(7, 2, 4))
    network.scores(symbols, tape)
    for name, actual in network.gradients(symbols, tape, d_scores).items():
        values = weights[name][:5]
        expected = numeric_gradient(
            lambda: (network.scores(symbols) * d_scores).sum(), values
        )
        assert actual[:5] == pytest.approx(expected, abs=1e-5)


def test_sequence_scores_are_independent_of_batching():
    rng = np.random.default_rng(0)
    network = Network.untrained(Lstm, 4, 2, rng)
    symbols = rng.integers(256, size=9000, dtype=np.uint8)

    def score_sequences(offsets: list[int]) -> np.ndarray:
        scored_batches = Windows(
            symbols, np.array(offsets), stride=8, margin=3
        ).scored_by(network)
        return np.concatenate(
            [scores[:, 0].T[mask.T] for _, scores, mask in scored_batches]
        )

    batched_scores = score_sequences([0, 0, 8950, 8971, 9000])
    assert len(batched_scores) == 9000
    assert batched_scores[8950:8971] == pytest.approx(
        score_sequences([8950, 8971]), abs=1e-5
    )


def test_nll_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(4, 3, 2))
    transitions = rng.normal(size=(3, 3))
    tags = rng.integers(3, size=(4, 2))

    def compute_loss() -> float:
        total = 0
        for emissions, gold_tags in zip(scores.transpose(2, 0, 1), tags.T, strict=True):
            path_scores = [
                path_score(emissions, transitions, path)
                for path in product(range(3), repeat=4)
            ]
            total += np.logaddexp.reduce(path_scores) - path_score(
                emissions, transitions, gold_tags
            )
        return total

    d_scores, d_transitions = compute_nll_gradients(scores, transitions, tags)
    assert d_scores == pytest.approx(numeric_gradient(compute_loss, scores), abs=1e-5)
    assert d_transitions == pytest.approx(
        numeric_gradient(compute_loss, transitions), abs=1e-5
    )


def test_viterbi_finds_best_path_for_each_sequence():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 1, 1, 7, 11])
    for trial in range(60):
        scores, transitions = rng.normal(0, 2, (3, 11)), rng.normal(size=(3, 3))
        scores[0] += trial % 6
        decoded_tags = viterbi_decode(scores, transitions, offsets)
        for start, end in pairwise(offsets):
            emissions, paths = scores[:, start:end].T, product(
                range(3), repeat=end - start
            )
            best_path = max(
                paths, key=lambda path: path_score(emissions, transitions, path)
            )
            assert tuple(decoded_tags[start:end]) == best_path

"""A linear-chain conditional random field (CRF).

Tag 0 is the "outside" tag, which also serves as the start and end state of each sequence.
"""

import numpy as np

from shelfstar.llm.texts import Runs


def compute_nll_gradients(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the negative log-likelihood gradients for ``scores`` and ``transitions``.

    Uses the forward-backward algorithm. ``scores`` has shape (position, tag, sequence) and ``tags``
    (position, sequence). Both gradients are the expected counts minus the observed counts.
    """
    emissions = np.exp(scores - scores.max(axis=1, keepdims=True))
    exp_trans = np.exp(transitions)
    boundary = np.zeros_like(emissions[:1])
    boundary[:, 0] = 1
    emissions = np.concatenate([boundary, emissions, boundary])
    tags = np.pad(tags, ((1, 1), (0, 0)))

    forward = emissions.copy()
    backward = emissions.copy()
    for step in range(1, len(emissions)):
        alpha, beta = forward[step], backward[-1 - step]
        alpha *= exp_trans.T @ forward[step - 1]
        alpha /= alpha.sum(axis=0)
        beta *= exp_trans @ backward[-step]
        beta /= beta.sum(axis=0)

    expected = (exp_trans.T @ forward[:-1]) * backward[1:]
    totals = expected.sum(axis=1, keepdims=True)
    expected_trans = exp_trans * ((forward[:-1] / totals) @ backward[1:].mT).sum(axis=0)
    observed = (tags[:, None] == np.arange(len(exp_trans))[:, None]).astype(
        scores.dtype
    )
    observed_trans = (observed[:-1] @ observed[1:].mT).sum(axis=0)
    return (expected / totals - observed[1:])[:-1], expected_trans - observed_trans


def viterbi_decode(
    scores: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the highest-scoring tag path for each sequence.

    ``scores`` has shape (tag, position), and ``offsets`` gives the sequence boundaries.
    """
    tags = np.zeros(scores.shape[1], np.int8)
    segments = Runs.where(_find_candidate_positions(scores, transitions), offsets)
    lengths = segments.ends - segments.starts
    longest_first = np.argsort(-lengths)
    starts = segments.starts[longest_first]
    lengths = lengths[longest_first]
    active_counts = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))

    # Decode all segments at once. They are sorted longest first, so the active ones form a prefix.
    best_scores = np.full((len(starts), len(transitions)), -np.inf)
    best_scores[:, 0] = 0
    backpointers = []
    for step, count in enumerate(active_counts):
        path_scores = best_scores[:count, :, None] + transitions
        backpointers.append(path_scores.argmax(axis=1).astype(np.int8))
        best_scores[:count] = (
            path_scores.max(axis=1) + scores[:, starts[:count] + step].T
        )
    current_tags = (best_scores + transitions[:, 0]).argmax(axis=1)
    for step, count in reversed(list(enumerate(active_counts))):
        tags[starts[:count] + step] = current_tags[:count]
        current_tags[:count] = backpointers[step][
            np.arange(count), current_tags[:count]
        ]
    return tags


def _find_candidate_positions(
    scores: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return a mask of the positions where the best path may use a tag other than "outside".

    A run of other tags can always be replaced by outside tags, so it must outscore them. A position
    is pruned if the upper bound on the score gain of any run through it is negative.
    """
    relative_trans = transitions - transitions[0, 0]
    max_inner_trans = relative_trans[1:, 1:].max()
    boundary_gain = (
        relative_trans[0, 1:].max() + relative_trans[1:, 0].max() - max_inner_trans
    )
    gains = scores[1:].max(axis=0) - scores[0] + max_inner_trans
    prefix_sums = np.cumulative_sum(gains, dtype=np.float64, include_initial=True)
    max_run_gain = np.maximum.accumulate(prefix_sums[:0:-1])[::-1]
    max_run_gain -= np.minimum.accumulate(prefix_sums[:-1])
    return max_run_gain >= -boundary_gain

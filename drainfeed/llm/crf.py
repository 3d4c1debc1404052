"""A linear-chain conditional random field (CRF) for BIO (begin, inside, outside) span tagging."""

import math
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

import numpy as np

OUTSIDE, BEGIN, INSIDE = TAGS = range(3)

_CHAIN_LENGTH = 32
_CHAINS_PER_STEP = 128
_STEP_SIZE = 0.4


class LinearChainCRF(NamedTuple):
    """CRF parameters: `weights[feature, tag]` and `transitions[tag, next tag]`.

    Each token has one feature per template.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: np.ndarray) -> np.ndarray:
        """Compute the emission score for each token and tag from `features[template, token]`."""
        return sum(self.weights.take(feature_ids, axis=0) for feature_ids in features)


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return marginal tag probabilities and expected transition counts for `emissions[position, chain, tag]`."""
    exp_emissions = np.exp(
        emissions - emissions.max(axis=2, keepdims=True), dtype=float
    )
    exp_transitions = np.exp(transitions)
    forward = exp_emissions.copy()
    backward = np.ones_like(exp_emissions)
    expected_counts = np.zeros(exp_transitions.shape)
    for pos in range(1, len(exp_emissions)):
        forward[pos] *= forward[pos - 1] @ exp_transitions
        forward[pos] /= forward[pos].sum(axis=1, keepdims=True)
    for pos in range(len(exp_emissions) - 2, -1, -1):
        next_scores = exp_emissions[pos + 1] * backward[pos + 1]
        backward[pos] = next_scores @ exp_transitions.T
        normalizer = (forward[pos] * backward[pos]).sum(axis=1, keepdims=True)
        backward[pos] /= normalizer
        expected_counts += exp_transitions * (
            (forward[pos] / normalizer).T @ next_scores
        )
    marginals = forward * backward
    return marginals / marginals.sum(axis=2, keepdims=True), expected_counts


def fit_crf(
    features: np.ndarray, tags: np.ndarray, feature_count: int, epochs: int = 8
) -> LinearChainCRF:
    """Maximize the conditional likelihood of `tags` with AdaGrad, splitting the tokens into fixed-length chains."""
    model = LinearChainCRF(
        np.zeros((feature_count, len(TAGS)), np.float32),
        np.zeros((len(TAGS), len(TAGS)), np.float32),
    )
    squared_grad_sums = [np.ones_like(param) for param in model]
    rng = np.random.default_rng(0)
    chains = np.arange(len(tags) // _CHAIN_LENGTH * _CHAIN_LENGTH).reshape(
        -1, _CHAIN_LENGTH
    )
    for _ in range(epochs):
        for batch in np.array_split(
            rng.permutation(chains), len(chains) // _CHAINS_PER_STEP + 1
        ):
            batch_features, one_hot_tags = (
                features[:, batch.T],
                np.eye(len(TAGS))[tags[batch.T]],
            )
            marginals, expected_counts = forward_backward(
                model.emissions(batch_features), model.transitions
            )
            errors = np.tile(
                (one_hot_tags - marginals).reshape(-1, len(TAGS)).T, len(batch_features)
            )
            gradients = (
                np.column_stack(
                    [
                        np.bincount(batch_features.ravel(), error, feature_count)
                        for error in errors
                    ]
                ),
                np.einsum("pca,pcb->ab", one_hot_tags[:-1], one_hot_tags[1:])
                - expected_counts,
            )
            for param, squared_grad_sum, gradient in zip(
                model, squared_grad_sums, gradients
            ):
                squared_grad_sum += gradient**2
                param += _STEP_SIZE * gradient / np.sqrt(squared_grad_sum)
    return model


def _max_plus_step(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Advance the best path `scores[tag, ...]` by one token using the max-plus product with `transitions`."""
    transition_scores = transitions.reshape(
        *transitions.shape, *[1] * (scores.ndim - 1)
    )
    return reduce(np.maximum, (scores[tag] + transition_scores[tag] for tag in TAGS))


def viterbi(
    emissions: np.ndarray, transitions: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Decode the best tag sequence for `emissions[token, tag]`, forcing tokens not in `[starts, ends)` to `OUTSIDE`.

    Tokens are split into equal-sized blocks and decoding is vectorized across blocks, so one long line costs no
    more than many short ones. The first pass computes each block's best score for every pair of entry and exit
    tags, which determines the tags at block boundaries. The second pass decodes the tags within each block.
    Ties resolve to the lower tag index.
    """
    num_tokens = len(emissions)
    block_size = math.isqrt(len(emissions)) // 2 + 1
    num_blocks = num_tokens // block_size + 1
    span_deltas = np.bincount(starts, minlength=num_blocks * block_size) - np.bincount(
        ends, minlength=num_blocks * block_size
    )
    scores = np.pad(emissions, ((0, num_blocks * block_size - num_tokens), (0, 0)))
    scores[np.cumsum(span_deltas) == 0] = np.where(
        np.array(TAGS) == OUTSIDE, 0, -np.inf
    )
    scores = np.ascontiguousarray(
        scores.reshape(num_blocks, block_size, len(TAGS)).transpose(1, 2, 0), float
    )

    block_transitions = transitions.T[:, :, None] + scores[0][:, None]
    for position_scores in scores[1:]:
        block_transitions = (
            _max_plus_step(block_transitions, transitions) + position_scores[:, None]
        )
    best_scores = np.where(np.array(TAGS) == OUTSIDE, 0, -np.inf)
    backpointers = []
    for block_transition in block_transitions.transpose(2, 0, 1):
        backpointers.append((block_transition + best_scores).argmax(axis=1))
        best_scores = (block_transition + best_scores).max(axis=1)
    boundary_tags = np.array(
        [
            *accumulate(
                reversed(backpointers),
                lambda tag, prev_tags: prev_tags[tag],
                initial=OUTSIDE,
            )
        ][::-1]
    )

    scores[0] += transitions[boundary_tags[:-1]].T
    for pos in range(1, block_size):
        scores[pos] += _max_plus_step(scores[pos - 1], transitions)
    tags = np.empty((block_size, num_blocks), np.int8)
    tags[-1] = boundary_tags[1:]
    for pos in range(block_size - 2, -1, -1):
        tags[pos] = (scores[pos] + transitions[:, tags[pos + 1]]).argmax(axis=0)
    return tags.T.ravel()[:num_tokens]

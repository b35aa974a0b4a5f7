"""A linear-chain conditional random field (Lafferty et al., 2001) for BIO tagging.

Sequences are processed in batches, with their tokens concatenated. Each sequence implicitly starts
and ends with the outside tag, so no separate start and end weights are needed.
"""

from __future__ import annotations

import numpy as np

from wingbeat.llm.characters import iter_span_positions
from wingbeat.llm.optimize import minimize

OUTSIDE, BEGIN, INSIDE = TAGS = range(3)
_N_TAGS = len(TAGS)


def viterbi(
    emissions: np.ndarray, transitions: np.ndarray, is_first: np.ndarray
) -> np.ndarray:
    """Decode the best tags from token-by-tag scores. ``is_first`` marks the sequence starts.

    If the outside tag leads by more than any two transitions can offset, every optimal path uses
    it. Sequences are split at those tokens, and only the segments between them are searched.
    """
    two_step_scores = transitions[:, :, None] + transitions[None, :, :]
    gain = (two_step_scores - two_step_scores[:, [OUTSIDE], :]).max(axis=(0, 2))
    upper_bound = np.maximum(
        emissions[:, BEGIN] + gain[BEGIN], emissions[:, INSIDE] + gain[INSIDE]
    )
    candidate_tokens = np.flatnonzero(upper_bound > emissions[:, OUTSIDE])
    is_segment_start = is_first[candidate_tokens] | (
        np.diff(candidate_tokens, prepend=-2) > 1
    )

    # Concatenate the segments into one chain, delimited by sentinel tokens forced to OUTSIDE.
    positions = np.arange(len(candidate_tokens)) + np.cumsum(is_segment_start)
    chain = np.tile(
        [0, -np.inf, -np.inf], (len(positions) + is_segment_start.sum() + 1, 1)
    )
    chain[positions] = emissions[candidate_tokens]
    tags = np.zeros(len(emissions), np.int8)
    tags[candidate_tokens] = _find_best_path(transitions + chain[:, None, :])[positions]
    return tags


def _find_best_path(scores: np.ndarray) -> np.ndarray:
    """Return the best tag path from OUTSIDE to OUTSIDE, given ``scores[token, prev_tag, tag]``.

    Each recursive call merges all adjacent pairs at once, halving the chain, so even very long
    chains need few array operations.
    """
    n_pairs = len(scores) // 2
    if not n_pairs:
        return np.array([OUTSIDE])
    pair_scores = (
        scores[0 : 2 * n_pairs : 2, :, :, None]
        + scores[1 : 2 * n_pairs : 2, None, :, :]
    )
    end_tags = _find_best_path(
        np.concatenate([pair_scores.max(axis=2), scores[2 * n_pairs :]])
    )
    prev_tags = np.append(OUTSIDE, end_tags)[:n_pairs]
    next_tags = end_tags[:n_pairs]
    middle_tags = pair_scores[np.arange(n_pairs), prev_tags, :, next_tags].argmax(
        axis=1
    )
    return np.append(np.column_stack([middle_tags, next_tags]), end_tags[n_pairs:])


def extract_tagged_spans(
    tags: np.ndarray, is_first: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each span's first and last token index. An orphan INSIDE tag starts a new span."""
    in_span = tags != OUTSIDE
    continues = (tags == INSIDE) & ~is_first & np.roll(in_span, 1)
    return np.flatnonzero(in_span & ~continues), np.flatnonzero(
        in_span & ~np.roll(continues, -1)
    )


class NegativeLogLikelihood:
    """The L2-regularized negative log-likelihood of ``tags`` in sequences of the given ``lengths``.

    ``features`` has one row per template, with one feature index per token. The parameter vector
    holds a row of tag weights for each feature, followed by the transition matrix.
    """

    def __init__(
        self,
        features: np.ndarray,
        tags: np.ndarray,
        lengths: np.ndarray,
        penalty: float,
    ) -> None:
        self._features = features
        self._tags = tags
        self._penalty = penalty
        self._n_features = features.max() + 1
        self._firsts = np.cumsum(lengths) - lengths
        self._lasts = np.cumsum(lengths) - 1
        longest_first = np.argsort(-lengths, kind="stable")
        self._steps = list(
            iter_span_positions(self._firsts[longest_first], lengths[longest_first])
        )
        prev_tags = np.roll(tags, 1)
        prev_tags[self._firsts] = OUTSIDE
        self._seen_transitions = np.zeros((_N_TAGS, _N_TAGS))
        np.add.at(self._seen_transitions, (prev_tags, tags), 1)
        np.add.at(self._seen_transitions, (tags[self._lasts], OUTSIDE), 1)

    def fit(self, max_steps: int) -> tuple[np.ndarray, np.ndarray]:
        """Minimize the loss and return the fitted feature weights and transition matrix."""
        initial_parameters = np.zeros((self._n_features + _N_TAGS) * _N_TAGS)
        return self._unpack(minimize(self, initial_parameters, max_steps))

    def __call__(self, parameters: np.ndarray) -> tuple[float, np.ndarray]:
        weights, transitions = self._unpack(parameters)
        emissions = sum(weights.take(template, axis=0) for template in self._features)
        log_partition, marginals, expected_transitions = self._expectations(
            emissions, transitions
        )
        label_indices = np.arange(len(self._tags)), self._tags
        score = (
            emissions[label_indices].sum()
            + (self._seen_transitions * transitions).sum()
        )

        marginals[label_indices] -= 1
        weight_gradients = [
            sum(
                np.bincount(template, errors, self._n_features)
                for template in self._features
            )
            for errors in np.ascontiguousarray(marginals.T)
        ]
        gradient = np.append(
            np.transpose(weight_gradients),
            expected_transitions - self._seen_transitions,
        )
        l2_gradient = self._penalty * parameters
        return (
            log_partition - score + l2_gradient @ parameters / 2,
            gradient + l2_gradient,
        )

    def _expectations(
        self, emissions: np.ndarray, transitions: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Run the forward-backward algorithm, rescaling at every token."""
        max_emissions = emissions.max(axis=1, keepdims=True)
        exp_emissions = np.exp(emissions - max_emissions)
        exp_transitions = np.exp(transitions)
        prev_forward, forward, backward = (
            np.empty_like(exp_emissions) for _ in range(3)
        )
        state = np.eye(_N_TAGS)[[OUTSIDE] * len(self._firsts)]
        log_partition = max_emissions.sum()
        for tokens in self._steps:
            prev_forward[tokens] = state = state[: len(tokens)]
            state = state @ exp_transitions * exp_emissions[tokens]
            scale = state.sum(axis=1, keepdims=True)
            forward[tokens] = state = state / scale
            exp_emissions[tokens] /= scale
            log_partition += np.log(scale).sum()
        final_scale = forward[self._lasts] @ exp_transitions[:, [OUTSIDE]]
        backward[self._lasts] = exp_transitions[:, OUTSIDE] / final_scale
        for tokens in reversed(self._steps[1:]):
            backward[tokens - 1] = (
                exp_emissions[tokens] * backward[tokens] @ exp_transitions.T
            )
        marginals = forward * backward
        expected_transitions = (
            prev_forward.T @ (exp_emissions * backward) * exp_transitions
        )
        expected_transitions[:, OUTSIDE] += marginals[self._lasts].sum(axis=0)
        return (
            log_partition + np.log(final_scale).sum(),
            marginals,
            expected_transitions,
        )

    def _unpack(self, parameters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        matrix = parameters.reshape(-1, _N_TAGS)
        return matrix[: self._n_features], matrix[self._n_features :]

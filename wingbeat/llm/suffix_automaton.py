"""Cross-parsing: greedily split a text into the longest phrases found in a reference text."""

from __future__ import annotations

import numpy as np

from wingbeat.llm.characters import concat_ranges, iter_span_positions

# Parsing is vectorized over lanes of this many bytes. Phrases never cross a lane boundary.
LANE_BYTES = 1024


def build_suffix_automaton(reference: bytes) -> list[dict[int, int]]:
    """Return the per-state transitions of the minimal suffix automaton of ``reference``.

    Paths from state 0 match exactly its substrings. Uses the online construction of Blumer et al.
    (1985), which creates fewer than two states per byte.
    """
    transitions = [{}]
    suffix_links = [-1]
    max_lengths = [0]
    last = 0
    for symbol in reference:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        max_lengths.append(max_lengths[state] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last] = transitions[state][symbol]
        if max_lengths[target] > max_lengths[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            suffix_links.append(suffix_links[target])
            max_lengths.append(max_lengths[state] + 1)
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state].get(symbol) == target:
                transitions[state][symbol] = clone
                state = suffix_links[state]
    return transitions


class CrossParser:
    """A suffix automaton transition table in which a mismatch starts a new phrase.

    The first rows are phrase-start states: one per distinct byte in the reference, plus row 0 for
    all other bytes. The phrase count is the number of visits to those states.
    """

    def __init__(self, reference: bytes) -> None:
        transitions = build_suffix_automaton(reference)
        alphabet = sorted(transitions[0])
        width = self._width = len(alphabet) + 1
        self._columns = np.zeros(256, np.uint16)
        self._columns[alphabet] = np.arange(1, width)

        table = np.tile(np.arange(width, dtype=np.int32), (width + len(transitions), 1))
        sources = np.repeat(
            np.arange(len(transitions)), [len(state) for state in transitions]
        )
        symbols = [symbol for state in transitions for symbol in state]
        targets = np.array(
            [target for state in transitions for target in state.values()], np.int32
        )
        table[width + sources, self._columns[symbols]] = width + targets
        table[1:width] = table[[width + transitions[0][symbol] for symbol in alphabet]]
        self._table = (table * width).ravel()

    def count_phrases(
        self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Count the phrases in each byte span of ``data``. An unknown byte counts as one phrase."""
        n_lanes = -(-sizes // LANE_BYTES)
        span_indices = np.repeat(np.arange(len(sizes)), n_lanes)
        lane_offsets = concat_ranges(n_lanes) * LANE_BYTES
        lane_lengths = np.minimum(sizes[span_indices] - lane_offsets, LANE_BYTES)
        order = np.argsort(-lane_lengths)

        columns = self._columns[data]
        start_state_limit = self._width**2
        states = np.zeros(len(order), np.int32)
        phrase_counts = np.zeros(len(order), np.int32)
        for positions in iter_span_positions(
            (starts[span_indices] + lane_offsets)[order], lane_lengths[order]
        ):
            states = self._table.take(
                states[: len(positions)] + columns.take(positions)
            )
            phrase_counts[: len(positions)] += states < start_state_limit
        return np.bincount(span_indices[order], phrase_counts, len(sizes))

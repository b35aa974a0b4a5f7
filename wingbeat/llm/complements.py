"""Bin packing over a length histogram, using exact complements and then best-fit decreasing.

The cost depends on the capacity rather than the number of chunks: each packing pattern is found
once and then reused as many times as the counts allow.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np


class PackingPattern(NamedTuple):
    """A layout shared by ``n_sequences`` sequences. ``pieces`` maps chunk length to count."""

    pieces: Counter[int]
    n_sequences: int


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return patterns that use every chunk once. Long chunks go first, being hardest to place."""
    pool = _ChunkPool(histogram, capacity)
    patterns = []
    residuals = {}
    for length in sorted(histogram, reverse=True):
        while pool.counts[length]:
            if chunks := _find_exact_fit(pool, length, capacity):
                patterns.append(PackingPattern(chunks, pool.consume(chunks)))
            else:
                residuals[length] = pool.consume(Counter([length]))
    return patterns + _pack_best_fit_decreasing(residuals, capacity)


class _ChunkPool:
    """The unassigned chunks, with an index of the sums of one, two and three chunk lengths.

    ``_ways[k][s]`` counts the ordered choices of ``k`` available lengths that sum to ``s``, so a
    single lookup shows whether a gap can be filled and which length to start with.
    """

    def __init__(self, histogram: Mapping[int, int], capacity: int) -> None:
        self.counts = np.zeros(capacity + 1, np.int64)
        self.counts[list(histogram)] = list(histogram.values())
        self._ways = np.zeros((4, capacity + 1), np.int64)
        self._ways[0, 0] = 1
        for length in histogram:
            self._index(length, 1)

    def complement(self, gap: int, reserved: Counter[int]) -> Counter[int] | None:
        """Return the fewest unreserved chunks (at most three) that exactly fill ``gap``, if any."""
        for n_chunks in range(4):
            for lengths in self._sums(gap, n_chunks, 1):
                needed = Counter(lengths)
                if all(
                    self.counts[length] >= reserved[length] + n
                    for length, n in needed.items()
                ):
                    return needed
        return None

    def longest(self, gap: int, reserved: Counter[int]) -> int | None:
        """Return the length of the longest unreserved chunk that fits in ``gap``, if any."""
        candidate_lengths = np.flatnonzero(self.counts[: gap + 1])[::-1]
        return next(
            (int(n) for n in candidate_lengths if self.counts[n] > reserved[n]), None
        )

    def consume(self, chunks: Counter[int]) -> int:
        """Remove a combination of chunks as many times as possible and return that count."""
        n_repeats = int(min(self.counts[length] // n for length, n in chunks.items()))
        for length, n in chunks.items():
            self.counts[length] -= n * n_repeats
            if not self.counts[length]:
                self._index(length, -1)
        return n_repeats

    def _sums(
        self, gap: int, n_chunks: int, min_length: int
    ) -> Iterator[tuple[int, ...]]:
        """Yield ascending lengths that sum to ``gap``, even splits first to save short chunks."""
        if not self._ways[n_chunks, gap]:
            return
        if n_chunks <= 1:
            yield (gap,) * n_chunks
            return
        candidates = np.arange(gap // n_chunks, min_length - 1, -1)
        is_feasible = (
            self._ways[1, candidates] * self._ways[n_chunks - 1, gap - candidates] > 0
        )
        for first in candidates[is_feasible].tolist():
            for rest in self._sums(gap - first, n_chunks - 1, first):
                yield first, *rest

    def _index(self, length: int, sign: int) -> None:
        """Add or remove a length by binomial expansion of the convolution powers of ``_ways[1]``."""
        old_ways = self._ways.copy()
        size = self._ways.shape[1]
        for n_chunks, coefficients in ((1, [1]), (2, [2, 1]), (3, [3, 3, 1])):
            for n_uses, coefficient in enumerate(coefficients, 1):
                if (shift := n_uses * length) < size:
                    delta = (
                        coefficient
                        * sign**n_uses
                        * old_ways[n_chunks - n_uses, : size - shift]
                    )
                    self._ways[n_chunks, shift:] += delta


def _find_exact_fit(
    pool: _ChunkPool, length: int, capacity: int
) -> Counter[int] | None:
    """Fill a sequence from one chunk, adding the longest that fit until a complement is found."""
    reserved, gap = Counter(), capacity
    while length is not None:
        reserved[length] += 1
        gap -= length
        if (complement := pool.complement(gap, reserved)) is not None:
            return reserved + complement
        length = pool.longest(gap, reserved)
    return None


def _pack_best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Pack chunks using best-fit decreasing, updating identical sequences as a group."""

    def free_space(pattern: PackingPattern) -> int:
        return capacity - sum(length * n for length, n in pattern.pieces.items())

    patterns: list[PackingPattern] = []
    for length, n_remaining in sorted(histogram.items(), reverse=True):
        while n_remaining:
            index = bisect_left(patterns, length, key=free_space)
            target = (
                patterns.pop(index)
                if index < len(patterns)
                else PackingPattern(Counter(), n_remaining)
            )
            n_per_sequence = min(free_space(target) // length, n_remaining)
            n_filled = min(target.n_sequences, n_remaining // n_per_sequence)
            n_remaining -= n_per_sequence * n_filled
            insort(
                patterns,
                PackingPattern(
                    target.pieces + Counter({length: n_per_sequence}), n_filled
                ),
                key=free_space,
            )
            if target.pieces and n_filled < target.n_sequences:
                insort(
                    patterns,
                    PackingPattern(target.pieces, target.n_sequences - n_filled),
                    key=free_space,
                )
    return patterns

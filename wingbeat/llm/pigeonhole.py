"""Hamming search by the general pigeonhole principle (Qin et al., "GPH", ICDE 2018).

Partition the bits into parts and assign each a threshold ``t >= -1`` such that the sum of ``t + 1``
equals ``radius + 1``. Any two fingerprints within the radius are then within the threshold in at
least one part. This holds for every valid allocation, so each fingerprint uses the one with the
lowest estimated cost: it skips parts with many candidates and probes a larger radius in parts
with few.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, reduce
from itertools import combinations

import numpy as np

# Shuffling one probe costs about as much as verifying this many candidates.
PROBE_COST = 100
# Histograms are computed per slice of a part; this is the maximum slice width in bits.
SLICE_BITS = 16

BitPositions = Sequence[int]


def choose_part_count(n_fingerprints: int, radius: int) -> int:
    """Return the lowest-cost part count for uniform fingerprints. Larger inputs use fewer parts."""

    def estimate_cost(n_parts: int) -> float:
        allocations = np.array_split(range(radius + 1), n_parts)
        n_probes = sum(
            _hamming_ball_size(64 // n_parts, len(allocation) - 1)
            for allocation in allocations
        )
        return n_probes * (PROBE_COST + n_fingerprints / 2 ** (64 / n_parts))

    return min(range(2, max(radius, 1) + 2), key=estimate_cost)


def partition_bits(
    cooccurrences: np.ndarray, n_fingerprints: int, n_parts: int
) -> list[list[int]]:
    """Partition the bits into evenly sized parts, greedily grouping the most correlated bits.

    ``cooccurrences[i, j]`` counts the fingerprints with both bits set. Grouping correlated bits
    concentrates skew in a few parts, which can be skipped, instead of spreading it across all.
    """
    joint = cooccurrences / max(n_fingerprints, 1)
    marginal = np.diag(joint)
    stddev = np.sqrt(marginal * (1 - marginal)) + 1e-9
    correlation = np.abs(joint - np.outer(marginal, marginal)) / np.outer(
        stddev, stddev
    )
    unassigned, parts = list(range(64)), []
    for width in map(len, np.array_split(range(64), n_parts)):
        part = []
        while len(part) < width:
            part.append(
                unassigned.pop(
                    correlation[np.ix_(unassigned, part or unassigned)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        parts.append(part)
    return parts


def split_into_slices(part: BitPositions) -> list[BitPositions]:
    """Split a part into slices narrow enough for a lookup table of all possible values."""
    return [
        part[start : start + SLICE_BITS] for start in range(0, len(part), SLICE_BITS)
    ]


def project_bits(fingerprints: np.ndarray, bits: BitPositions) -> np.ndarray:
    """Extract the given bits of each fingerprint and pack them into an integer."""
    return sum(
        ((fingerprints >> bit) & 1) << position for position, bit in enumerate(bits)
    )


def compute_distance_distributions(counts: np.ndarray, radius: int) -> np.ndarray:
    """Return the fraction of fingerprints at each distance from each value in a slice histogram."""
    distributions = np.zeros((len(counts), radius + 1), np.float32)
    distributions[:, 0] = counts / max(counts.sum(), 1)
    values = np.arange(len(counts))
    for bit in range(len(counts).bit_length() - 1):
        distributions[:, 1:] += distributions[values ^ (1 << bit), :-1]
    return distributions


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find the minimum-cost valid thresholds per part and fingerprint by dynamic programming.

    ``costs[part, fingerprint, t + 1]`` is the cost of threshold ``t``, from -1 to the radius.
    """
    n_parts, n_rows, n_choices = costs.shape
    min_costs, choices = costs[0], []
    for cost in costs[1:]:
        options = [
            min_costs[:, total::-1] + cost[:, : total + 1] for total in range(n_choices)
        ]
        choices.append(np.column_stack([option.argmin(axis=1) for option in options]))
        min_costs = np.column_stack([option.min(axis=1) for option in options])
    allocations = np.empty((n_parts, n_rows), int)
    remaining = np.full(n_rows, n_choices - 1)
    for part in range(n_parts - 1, 0, -1):
        allocations[part] = choices[part - 1][np.arange(n_rows), remaining]
        remaining -= allocations[part]
    allocations[0] = remaining
    return allocations - 1


@dataclass(frozen=True)
class HammingSearchPlan:
    """Bit partitions and per-slice distance distributions (``shares``); a few MB for any corpus."""

    radius: int
    n_fingerprints: int
    parts: Sequence[BitPositions]
    shares: Sequence[Sequence[np.ndarray]]

    def entries(
        self, fingerprints: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield ``(buckets, fingerprints)`` index entries, with one bucket per fingerprint and part."""
        for part_index, part in enumerate(self.parts):
            yield (part_index << 32) | project_bits(fingerprints, part), fingerprints

    def probes(
        self, fingerprints: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield ``(buckets, fingerprints)`` probes used to look up candidate neighbours."""
        allocations = zip(
            self.parts, self.entries(fingerprints), self.thresholds(fingerprints)
        )
        for part, (buckets, _), thresholds in allocations:
            for distance in range(thresholds.max() + 1):
                probe_rows = np.flatnonzero(thresholds >= distance)
                flip_masks = _build_flip_masks(len(part), distance)
                for rows in np.array_split(
                    probe_rows, 1 + (len(probe_rows) * len(flip_masks) >> 20)
                ):
                    probe_buckets = buckets[rows, None] ^ flip_masks
                    yield probe_buckets.ravel(), fingerprints[rows].repeat(
                        len(flip_masks)
                    )

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return each fingerprint's threshold for each part, assuming slices are independent."""
        costs = np.zeros((len(self.parts), len(fingerprints), self.radius + 2))
        for cost, part, tables in zip(costs, self.parts, self.shares):
            values = [
                project_bits(fingerprints, bits) for bits in split_into_slices(part)
            ]
            distributions = [table[value] for table, value in zip(tables, values)]
            n_candidates = self.n_fingerprints * reduce(
                _convolve_distances, distributions
            ).cumsum(axis=1)
            n_probes = np.array(
                [_hamming_ball_size(len(part), t) for t in range(self.radius + 1)]
            )
            cost[:, 1:] = n_candidates + PROBE_COST * n_probes
        return allocate_thresholds(costs)


def _convolve_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    distances = range(left.shape[1])
    return np.column_stack(
        [(left[:, d::-1] * right[:, : d + 1]).sum(axis=1) for d in distances]
    )


def _hamming_ball_size(width: int, threshold: int) -> int:
    return sum(math.comb(width, distance) for distance in range(threshold + 1))


@cache
def _build_flip_masks(width: int, distance: int) -> np.ndarray:
    masks = [
        sum(1 << bit for bit in bits) for bits in combinations(range(width), distance)
    ]
    return np.array(masks, np.int64)

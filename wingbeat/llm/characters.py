"""Pack multiple texts into one array of code points for vectorized processing with NumPy."""

from __future__ import annotations

import re
import sys
import unicodedata
from collections.abc import Iterator, Sequence
from functools import cache, cached_property

import numpy as np

# Character classes are bit flags so that the classes within a token can be ORed together.
LOWER = 1
UPPER = 2
DIGIT = 4
OTHER_LETTER = 8
MARK = 16
SYMBOL = 32
SPACE, LETTER = 0, LOWER | UPPER | OTHER_LETTER
WORD_MASK = LETTER | DIGIT | MARK

BLOCK_CHARS = 1 << 19
_WHITESPACE_PATTERN = re.compile(r"[\x20\x09-\x0D]")
_HASH_BASE = 0x9E3779B97F4A7C15


@cache
def kind_table() -> np.ndarray:
    """Map each code point to its character class. Only ASCII letters are ``LOWER`` or ``UPPER``."""
    characters = np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1")
    char_classes = np.full(len(characters), SYMBOL, np.uint8)
    char_classes[
        [
            code_point
            for code_point in range(0x20000)
            if unicodedata.category(chr(code_point))[0] == "M"
        ]
    ] = MARK
    char_classes[np.strings.isspace(characters)] = SPACE
    char_classes[np.strings.isdecimal(characters)] = DIGIT
    char_classes[np.strings.isalpha(characters)] = OTHER_LETTER
    char_classes[ord("a") : ord("z") + 1] = LOWER
    char_classes[ord("A") : ord("Z") + 1] = UPPER
    return char_classes


@cache
def lower_table() -> np.ndarray:
    """Map each code point to its lowercase code point."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    uppercase = np.flatnonzero(np.strings.isupper(code_points.view("<U1")))
    code_points[uppercase] = [
        ord(chr(code_point).lower()[0]) for code_point in uppercase
    ]
    return code_points


def passages(text: str, n_chars: int = BLOCK_CHARS) -> Iterator[tuple[int, str]]:
    """Split text into ``(offset, passage)`` pairs, each cut at the first whitespace after ``n_chars``."""
    start = 0
    while start < len(text):
        match = _WHITESPACE_PATTERN.search(text, start + n_chars)
        end = match.end() if match else len(text)
        yield start, text[start:end]
        start = end


class TextBlock:
    """A batch of concatenated passages, each followed by a newline.

    Passage ``i`` begins at ``starts[i]`` in the block and at ``offsets[i]`` in its source text,
    whose index is ``owners[i]``.
    """

    def __init__(self, parts: Sequence[tuple[int, int, str]]) -> None:
        text_indices, offsets, texts = zip(*parts)
        self.owners = np.array(text_indices)
        self.offsets = np.array(offsets)
        self.lengths = np.array([len(text) + 1 for text in texts])
        self.starts = np.cumsum(self.lengths) - self.lengths
        encoded = "\n".join([*texts, ""]).encode("utf-32-le")
        self.points = np.frombuffer(encoded, "<u4").astype(np.intp)
        self.kinds = kind_table()[self.points]

    def passage_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the passage index for each position. ``positions`` must be sorted ascending."""
        first_indices = np.searchsorted(positions, self.starts)
        return np.repeat(
            np.arange(len(first_indices)), np.diff(first_indices, append=len(positions))
        )

    def hashes(self, starts: np.ndarray, ends: np.ndarray, bits: int) -> np.ndarray:
        """Return a case-insensitive, position-independent hash of ``bits`` bits for each span."""
        prefix_sums, inverse_powers = self._polynomial
        span_hashes = (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]
        span_hashes ^= span_hashes >> np.uint64(29)
        span_hashes *= np.uint64(_HASH_BASE)
        return (span_hashes >> np.uint64(64 - bits)).view(np.int64)

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        """Prefix sums and inverse base powers for the polynomial rolling hash, modulo 2**64."""
        n_code_points = len(self.points)
        powers, inverse_powers = _hash_power_tables(
            max(n_code_points.bit_length(), BLOCK_CHARS.bit_length())
        )
        prefix_sums = np.zeros(n_code_points + 1, np.uint64)
        np.cumsum(
            lower_table()[self.points] * powers[:n_code_points], out=prefix_sums[1:]
        )
        return prefix_sums, inverse_powers


def iter_blocks(
    texts: Sequence[str], n_chars: int = BLOCK_CHARS
) -> Iterator[TextBlock]:
    """Batch texts into blocks of about ``n_chars`` characters to limit array sizes."""
    parts, n_buffered_chars = [], 0
    for text_index, text in enumerate(texts):
        for offset, passage in passages(text):
            parts.append((text_index, offset, passage))
            n_buffered_chars += len(passage)
            if n_buffered_chars >= n_chars:
                yield TextBlock(parts)
                parts, n_buffered_chars = [], 0
    if parts:
        yield TextBlock(parts)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[0::2], boundaries[1::2]


def iter_span_positions(
    starts: np.ndarray, lengths: np.ndarray
) -> Iterator[np.ndarray]:
    """Iterate over spans in lockstep, yielding the current position of each active span.

    ``lengths`` must be sorted descending so that the active spans always form a prefix.
    """
    max_length = lengths[0] if len(lengths) else 0
    for offset, n_active in enumerate(
        np.searchsorted(-lengths, -np.arange(max_length))
    ):
        yield starts[:n_active] + offset


def concat_ranges(lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(n)`` for each ``n`` in ``lengths``."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


@cache
def _hash_power_tables(bits: int) -> tuple[np.ndarray, np.ndarray]:
    base = _HASH_BASE
    inverse = pow(_HASH_BASE, -1, 1 << 64)
    return tuple(
        np.cumprod(np.full(1 << bits, factor, np.uint64)) for factor in (base, inverse)
    )

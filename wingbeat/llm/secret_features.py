"""Tokenization and features for the secret tagger: token shape, context and content type.

A token is a run of letters and digits, or any other single non-whitespace character.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from wingbeat.llm.characters import DIGIT, SPACE, SYMBOL, UPPER, WORD_MASK, TextBlock

# Each feature template maps every token to an id in [0, TEMPLATE_SIZE).
TEMPLATE_SIZE = 1 << 16
N_TEMPLATES = 13

_WORD_BITS = 16
_LENGTH_CLASSES = np.digitize(np.arange(33), [2, 4, 6, 9, 14, 20, 32])
_SWITCH_CLASSES = np.digitize(np.arange(17), [1, 2, 3, 4, 6, 9, 16])
_FREQUENCY_BIN_EDGES = [0.002, 0.02, 0.2]


class Tokens:
    """A tokenized block: ``starts``, ``ends``, ``passages`` and ``is_first`` (in its passage)."""

    def __init__(self, block: TextBlock) -> None:
        self._block = block
        is_word = block.kinds & WORD_MASK > 0
        is_token = block.kinds != SPACE
        self._continues = np.append(False, is_word[1:] & is_word[:-1])
        self.starts = np.flatnonzero(is_token & ~self._continues)
        self.ends = np.flatnonzero(is_token[:-1] & ~self._continues[1:]) + 1
        self.passages = block.passage_of(self.starts)
        self.is_first = np.diff(self.passages, prepend=-1) > 0

    def features(self) -> Iterator[np.ndarray]:
        """Yield an array of per-token feature ids for each feature template."""
        char_kinds = self._block.kinds
        token_kinds = np.bitwise_or.reduceat(char_kinds, self.starts).astype(np.intp)
        # Random strings often switch between cases and digits; words and numbers rarely do.
        is_switch = self._continues & (char_kinds != np.roll(char_kinds, 1))
        switch_counts = np.add.reduceat(is_switch, self.starts, dtype=np.intp)
        lengths = self.ends - self.starts
        shapes = _encode_token_shape(token_kinds, lengths, switch_counts)

        adjoins_prev = self.starts == np.roll(self.ends, 1)
        run_starts = np.flatnonzero(~adjoins_prev)
        run_shapes = _encode_token_shape(
            np.bitwise_or.reduceat(token_kinds, run_starts) & WORD_MASK,
            np.add.reduceat(lengths, run_starts),
            np.add.reduceat(switch_counts, run_starts),
        )[np.cumsum(~adjoins_prev) - 1]
        is_symbol = token_kinds == SYMBOL
        context_flags = (2 * adjoins_prev + np.roll(adjoins_prev, -1)) * 2 + is_symbol
        yield shapes
        yield run_shapes * 2 + is_symbol
        yield (run_shapes % 64 * 8 + shapes % 8) * 8 + context_flags
        yield self._neighbours(shapes, -1) * 8 + context_flags
        yield self._neighbours(shapes, 1) * 8 + context_flags

        token_hashes = self._block.hashes(self.starts, self.ends, _WORD_BITS)
        yield token_hashes
        yield np.where(is_symbol, token_hashes ^ context_flags, 0)
        yield self._neighbours(token_hashes, -1)
        yield self._neighbours(token_hashes, 1)
        prev_word = self._last_word(np.arange(len(token_hashes)), is_symbol)
        word_before_run = self._last_word(
            run_starts[np.cumsum(~adjoins_prev) - 1], is_symbol
        )
        for word_indices in (
            prev_word,
            self._last_word(prev_word, is_symbol),
            word_before_run,
        ):
            yield np.where(word_indices >= 0, token_hashes[word_indices], 0)
        yield self._file_classes(token_kinds)[self.passages] * 64 + token_kinds

    def _neighbours(self, values: np.ndarray, offset: int) -> np.ndarray:
        """Return the previous (-1) or next (1) token's value, or 0 at a passage boundary."""
        at_boundary = self.is_first if offset < 0 else np.roll(self.is_first, -1)
        return np.where(at_boundary, 0, np.roll(values, -offset))

    def _last_word(
        self, token_indices: np.ndarray, is_symbol: np.ndarray
    ) -> np.ndarray:
        """Return the index of the previous non-symbol token in the same passage, or -1 if none."""
        last_word = np.maximum.accumulate(
            np.where(is_symbol, -1, np.arange(len(is_symbol)))
        )
        prev_word = np.where(
            token_indices > 0, last_word[np.maximum(token_indices - 1, 0)], -1
        )
        return np.where(self.passages[prev_word] == self.passages, prev_word, -1)

    def _file_classes(self, token_kinds: np.ndarray) -> np.ndarray:
        """Bin passages by symbol, digit and uppercase ratios to separate prose, code and tables."""
        n_passages = len(self._block.starts)
        n_tokens = np.maximum(np.bincount(self.passages, minlength=n_passages), 1)
        classes = np.zeros(n_passages, np.intp)
        for kind in (SYMBOL, DIGIT, UPPER):
            ratios = (
                np.bincount(self.passages[token_kinds == kind], minlength=n_passages)
                / n_tokens
            )
            classes = 4 * classes + np.digitize(ratios, _FREQUENCY_BIN_EDGES)
        return classes


def _encode_token_shape(
    kinds: np.ndarray, lengths: np.ndarray, switch_counts: np.ndarray
) -> np.ndarray:
    """Pack character kinds, binned length and binned switch count into an integer below 4,096."""
    kind_and_length = kinds * 8 + _LENGTH_CLASSES.take(lengths, mode="clip")
    return kind_and_length * 8 + _SWITCH_CLASSES.take(switch_counts, mode="clip")

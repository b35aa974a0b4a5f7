"""Public tokenizers, loaded once from their vocabulary files and broadcast to the executors."""

from __future__ import annotations

import base64
import os
import string
from collections.abc import Iterator, Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from wingbeat.llm.characters import passages
from wingbeat.llm.tasks import get_worker_model

ID_TYPE = np.dtype("<u4")
# Pre-tokenization pattern expected by the byte-level BPE vocabularies in rank files.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# About 90 MB, and just below the size at which a dict's hash table doubles.
_MAX_CACHED_WORDS = 690_000
_MAX_CACHED_WORD_BYTES = 64
_WHITESPACE_PROBE = " It's  a trial,\tof\r\n3 4 spacings . "
_PLAIN_PROBE_WORDS = [string.ascii_letters, ",", "Trial", ".", "a"]


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a vocabulary file's bytes. Relative paths resolve against ``$TOKENIZER_DIR``."""
    file = Path(os.environ.get("TOKENIZER_DIR", ""), path)
    return spark.sparkContext.broadcast(file.read_bytes())


@lru_cache(maxsize=1)
def byte_level_encoding(rank_file: bytes) -> tiktoken.Encoding:
    """Build a lossless byte-level BPE tokenizer from the contents of a ``.tiktoken`` file."""
    lines = map(bytes.split, rank_file.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "ranks", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def encode_texts(tokenizer_json: bytes, texts: Sequence[str]) -> Iterator[bytes]:
    """Encode each text as packed ``ID_TYPE`` token ids, using a ``tokenizers`` JSON file.

    No special tokens are added. If the tokenizer drops whitespace, a text's ids are the
    concatenated ids of its words. Each worker then caches ids per word, which is many times faster.
    """
    cache = get_worker_model(_build_word_cache, tokenizer_json)
    for text in texts:
        if not cache.suffice:
            yield cache.encode(text)
            continue
        word_lists = (passage.encode().split() for _, passage in passages(text))
        yield b"".join(
            [b"".join(map(cache.__getitem__, words)) for words in word_lists]
        )


class _WordTokenCache(dict):
    """Size-bounded cache of packed token ids by word, populated on first lookup."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        per_word_ids = b"".join(map(self.encode, _WHITESPACE_PROBE.split()))
        self.suffice = per_word_ids == self.encode(_WHITESPACE_PROBE)
        # Normalizing and pre-tokenizing a word costs three times as much as merging it. For ASCII
        # letters, most such tokenizers only lowercase and split off a trailing period or comma.
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._is_plain = all(token.endswith((">", "]")) for token in added_tokens) and (
            b"".join(map(self._merged, _PLAIN_PROBE_WORDS))
            == self.encode("".join(_PLAIN_PROBE_WORDS))
        )

    def encode(self, text: str) -> bytes:
        return _pack_ids(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _merged(self, piece: str) -> bytes:
        return _pack_ids([token.id for token in self._model.tokenize(piece.lower())])

    def _forget_newest(self) -> None:
        """Evict the newest quarter of the entries, since frequent words tend to be cached early."""
        for _ in range(len(self) // 4):
            self.popitem()

    def __missing__(self, word: bytes) -> bytes:
        if self._is_plain and word.isalpha():
            ids = self._merged(word.decode())
        elif self._is_plain and word[-2:-1].isalpha() and word[-1] in b".,":
            ids = self[word[:-1]] + self[word[-1:]]
        else:
            ids = self.encode(word.decode())
        if len(word) <= _MAX_CACHED_WORD_BYTES:
            if len(self) >= _MAX_CACHED_WORDS:
                self._forget_newest()
            self[word] = ids
        return ids


def _pack_ids(ids: list[int]) -> bytes:
    return np.array(ids, ID_TYPE).tobytes()


def _build_word_cache(tokenizer_json: bytes) -> _WordTokenCache:
    return _WordTokenCache(Tokenizer.from_buffer(tokenizer_json))

from __future__ import annotations

import math
import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.builders import create_df, rows
from tests.llm.corpus import (
    create_documents_df,
    random_text,
    read_sample_rows,
    with_conflicting_columns,
)
from wingbeat.llm import packing, queries
from wingbeat.llm.complements import plan_sequences
from wingbeat.llm.vocabularies import encode_texts

EDGE_CASE_DOCS = [
    (1, None),
    (2, ""),
    (3, "twice"),
    (3, "twice"),
    (None, "no id"),
    (4, "It's  ΟΔΟΣ İ é ́x\x1cy\x85z <|endoftext|> 12 3\x0b\U0001f600"),
    (5, "a " * 15),
    (6, "a " * 16),
]


def expected_chunks(records, vocabulary, capacity):
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{vocabulary}")
    for doc_id, text in records:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), np.array(
                chunk, "<u4"
            ).tobytes()


def count_gapless_sequences(packed_df, capacity):
    next_offsets = defaultdict(int)
    for sequence_id, offset, length in rows(
        packed_df.select("sequence_id", "offset", "length")
    ):
        assert offset == next_offsets[sequence_id] <= capacity - length
        next_offsets[sequence_id] += length
    assert list(next_offsets) == list(range(len(next_offsets)))
    return len(next_offsets)


def test_sample_documents_pack_into_minimum_number_of_sequences(spark, sample_dir):
    records = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    chunks = list(expected_chunks(records, queries.PACKING_TOKENIZER, 4096))
    packed_df = queries.packed_documents(spark, sample_dir)
    assert rows(packed_df.drop("sequence_id", "offset")) == sorted(
        (*metadata, zlib.crc32(token_ids)) for *metadata, token_ids in chunks
    )
    assert count_gapless_sequences(packed_df, 4096) == math.ceil(
        sum(row[3] for row in chunks) / 4096
    )


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_edge_cases_and_long_texts_match_reference_tokenizer(spark, vocabulary):
    records = [*EDGE_CASE_DOCS, (7, random_text(1, 500) * 250)]
    docs = with_conflicting_columns(create_documents_df(spark, records))
    chunks_df = packing.tokenize_into_chunks(docs, vocabulary, end_id=1, capacity=16)
    assert Counter(rows(chunks_df)) == Counter(expected_chunks(records, vocabulary, 16))


def test_cached_word_encoding_matches_full_text_encoding():
    tokenizer_bytes = Path(
        os.environ["TOKENIZER_DIR"], queries.PACKING_TOKENIZER
    ).read_bytes()
    fragments = [
        *"aZé.,'!7 \n\xa0ΣK\u0301\u0338<>",
        "the",
        "'s",
        "'LL",
        "<|endoftext|>",
    ]
    rng = random.Random(2)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(5000)]
    tokenizer = Tokenizer.from_buffer(tokenizer_bytes)
    for text, token_ids in zip(
        texts, encode_texts(tokenizer_bytes, texts), strict=True
    ):
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(token_ids, "<u4").tolist() == expected


def test_packs_each_chunk_once_with_skewed_lengths(spark, as_if_large):
    records = EDGE_CASE_DOCS + [
        (n, random_text(n, 1 + n % 9) * (n % 3)) for n in range(300)
    ]
    chunks_df = packing.tokenize_into_chunks(
        create_documents_df(spark, records), queries.PACKING_TOKENIZER, 1, 32
    )
    packed_df = packing.pack_chunks(chunks_df, 32)
    sequences = packing.assemble_sequences(packed_df).collect()
    assert len(sequences) == count_gapless_sequences(packed_df, 32)
    unpacked = [
        (
            segment.doc_id,
            segment.piece,
            row.ids[4 * segment.offset : 4 * (segment.offset + segment.length)],
        )
        for row in sequences
        for segment in row.segments
    ]
    assert Counter(unpacked) == Counter(
        rows(chunks_df.select("doc_id", "piece", "ids"))
    )


def test_empty_input_produces_no_sequences(spark):
    assert rows(queries.build_sequence_layout(create_documents_df(spark, []))) == []


@pytest.mark.parametrize("length", [0, 9, None])
def test_rejects_invalid_chunk_length(spark, length):
    schema = {"doc_id": "bigint", "piece": "int", "length": "bigint"}
    with pytest.raises(ValueError):
        packing.pack_chunks(create_df(spark, schema, [(1, 0, length)]), capacity=8)


def n_sequences(histogram, capacity):
    patterns = plan_sequences(histogram, capacity)
    packed_counts = Counter()
    for length_counts, repeats in patterns:
        assert repeats > 0 and 0 < sum(length_counts.elements()) <= capacity
        packed_counts.update(
            {length: n * repeats for length, n in length_counts.items()}
        )
    assert packed_counts == histogram
    return sum(pattern.n_sequences for pattern in patterns)


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 50), st.integers(1, 30) | st.just(10**12)))
def test_plan_covers_any_histogram_exactly(histogram):
    n_tokens = sum(length * n for length, n in histogram.items())
    assert n_sequences(histogram, 50) <= 2 * n_tokens / 50 + 1


def test_exact_complements_beat_best_fit_decreasing():
    # Best-fit decreasing would pack [5, 4] and [3, 3, 3], requiring a third sequence for the 2.
    assert n_sequences({5: 1, 4: 1, 3: 3, 2: 1}, 10) == 2


def test_falls_back_to_best_fit_without_exact_complements():
    assert n_sequences({60: 4, 34: 4, 6: 4}, 101) == 4


def test_padding_is_negligible_for_large_corpus():
    rng = random.Random(1)
    histogram = {
        length: int(1e10 * rng.random() / (length + 200)) for length in range(1, 1025)
    }
    n_tokens = sum(length * n for length, n in histogram.items())
    assert n_sequences(histogram, 1024) <= 1.001 * n_tokens / 1024

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.builders import create_df, rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    create_documents_df,
    replace_words,
    random_text,
    read_sample_rows,
    with_conflicting_columns,
)
from wingbeat.llm import near_dedup, pigeonhole, queries

BASE_TEXT = random_text(1, 900)
EDGE_CASE_DOCS = [
    (5, BASE_TEXT),
    (3, replace_words(BASE_TEXT, 899).upper()),
    (None, BASE_TEXT),
    (7, None),
    (8, " \n"),
    (9, "Ä b"),
    (10, "ä  B"),
    (11, "one two three four five"),
    (11, "one two three four five"),
    (11, "same id, other text"),
    (None, "no id"),
]


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = np.array(
        [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles], "u8"
    )
    return sum(
        1 << bit for bit in range(64) if 2 * ((hashes >> bit) & 1).sum() > len(hashes)
    )


def brute_force_components(values, are_adjacent):
    components = []
    for value in set(values):
        adjacent = [
            component
            for component in components
            if any(are_adjacent(value, other) for other in component)
        ]
        components = [
            component for component in components if component not in adjacent
        ] + [{value}.union(*adjacent)]
    return sorted(map(sorted, components))


def within_hamming_distance(distance):
    return lambda left, right: ((left ^ right) % 2**64).bit_count() <= distance


def brute_force_near_duplicates(records):
    fingerprints = [reference_simhash(text) for _, text in records]
    for cluster in brute_force_components(fingerprints, within_hamming_distance(4)):
        members = [
            (row[0], fingerprint)
            for row, fingerprint in zip(records, fingerprints)
            if fingerprint in cluster
        ]
        min_doc_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        for doc_id, fingerprint in members:
            yield doc_id, fingerprint, min_doc_id, len(members)


def test_sample_documents_match_brute_force(spark, sample_dir):
    expected = brute_force_near_duplicates(
        read_sample_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert rows(queries.near_copies(spark, sample_dir)) == sorted(
        (doc_id, f"{fingerprint:016x}", min_doc_id, size)
        for doc_id, fingerprint, min_doc_id, size in expected
    )


@pytest.mark.parametrize("records", [EDGE_CASE_DOCS, []])
def test_edge_cases_and_empty_input_match_brute_force(spark, records):
    actual = rows(
        near_dedup.find_near_duplicates(
            with_conflicting_columns(create_documents_df(spark, records))
        )
    )
    unsigned = [
        (doc_id, fingerprint % 2**64, *rest) for doc_id, fingerprint, *rest in actual
    ]
    assert Counter(unsigned) == Counter(brute_force_near_duplicates(records))


def test_shingles_span_chunk_boundaries_in_long_text():
    text = random_text(2, 250_000)
    assert near_dedup.simhash(text) % 2**64 == reference_simhash(text)


def generate_clustered_fingerprints():
    """Generate a dense cluster, a long chain, a group with identical high bits, and outliers."""
    rng = random.Random(4)

    def flip_bits(value, n_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    centre = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    for _ in range(80):
        chain.append(flip_bits(chain[-1], rng.choice([1, 4, 4, 5, 7])))
    dense_cluster = [flip_bits(centre, rng.randrange(7)) for _ in range(250)]
    shared_prefix = [rng.getrandbits(22) for _ in range(200)]
    outliers = [rng.getrandbits(64) for _ in range(100)]
    return (
        np.unique(np.array(chain + dense_cluster + shared_prefix + outliers, "u8"))
        .view(np.int64)
        .tolist()
    )


@pytest.mark.parametrize(
    ("distance", "tile_edge"), [(0, 2048), (4, 2048), (4, 16), (7, 50)]
)
def test_spanning_edges_preserve_connected_components(spark, distance, tile_edge):
    fingerprints = generate_clustered_fingerprints()
    fingerprints_df = create_df(
        spark, {"fingerprint": "bigint"}, zip(fingerprints)
    ).repartition(3)
    edges = set(
        rows(near_dedup.find_spanning_edges(fingerprints_df, distance, tile_edge))
    )
    actual = brute_force_components(
        fingerprints, lambda left, right: (max(left, right), min(left, right)) in edges
    )
    assert actual == brute_force_components(
        fingerprints, within_hamming_distance(distance)
    )


def test_allocates_minimum_cost_valid_thresholds():
    costs = np.random.default_rng(5).random((3, 40, 6)).cumsum(axis=2)
    valid = [choice for choice in product(range(6), repeat=3) if sum(choice) == 5]
    for row, thresholds in enumerate(pigeonhole.allocate_thresholds(costs).T):
        optimal = min(valid, key=lambda choice: costs[range(3), row, choice].sum())
        assert tuple(thresholds + 1) == optimal


def test_correlated_bits_share_a_partition():
    bits = np.random.default_rng(6).integers(2, size=(4000, 64))
    bits[:, 0:64:4] = bits[:, [0]]
    assert list(range(0, 64, 4)) in map(
        sorted, pigeonhole.partition_bits(bits.T @ bits, 4000, 4)
    )


def test_search_skips_constant_bit_partitions(spark):
    fingerprints_df = spark.range(5000).selectExpr(
        "shiftrightunsigned(xxhash64(id), 26) AS fingerprint"
    )
    search_plan = near_dedup.plan_search(fingerprints_df, 4)
    thresholds = search_plan.thresholds(fingerprints_df.toArrow()[0].to_numpy())
    assert ((thresholds + 1).sum(axis=0) == 5).all()
    is_constant = [min(part) >= 38 for part in search_plan.parts]
    assert any(is_constant) and (thresholds[is_constant] == -1).all()


def test_drop_near_duplicates_keeps_one_full_row_per_cluster(spark, as_if_large):
    docs = with_conflicting_columns(create_documents_df(spark, EDGE_CASE_DOCS))
    deduplicated_df = near_dedup.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert [row[0] for row in rows(deduplicated_df)] == [None, 3, 7, 9, 10, 11, 11]
    assert {row[2:] for row in rows(deduplicated_df)} == {tuple(CONFLICTING_COLUMNS)}

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from tests.builders import create_df, rows
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    CONFLICTING_COLUMNS,
    create_documents_df,
    replace_words,
    random_text,
    read_sample_rows,
    with_conflicting_columns,
)
from wingbeat.llm import queries
from wingbeat.llm.decontamination import (
    FULL_WEIGHT,
    Matching,
    drop_contaminated,
    find_contamination,
)

# The benchmark items are synthetic test data.
INSTRUCTION = "Answer the following question with one short sentence of your own."
BENCHMARK_ITEMS = [
    (1, random_text(1, 60)),
    (2, random_text(2, 14)),
    *(
        (item_id, f"{INSTRUCTION} {random_text(item_id, 20)}")
        for item_id in range(3, 8)
    ),
    (8, "again and again and again and again and again and once more"),
]


def create_benchmark_df(spark, items):
    return create_df(spark, BENCHMARK_SCHEMA, items)


def extract_shingles(text):
    words = re.findall(r"[^\W_]+", text.upper())
    return list(zip(*(words[offset:] for offset in range(5))))


def brute_force_matches(records, threshold):
    """Exhaustively find each document-item pair's best window, if it meets ``threshold``."""
    item_freq = Counter(
        shingle
        for _, text in BENCHMARK_ITEMS
        for shingle in set(extract_shingles(text))
    )

    def total_weight(bag):
        idfs = (
            math.log1p(len(BENCHMARK_ITEMS) / max(item_freq[shingle], 1))
            for shingle in bag.elements()
        )
        return sum(
            round(FULL_WEIGHT * idf / math.log1p(len(BENCHMARK_ITEMS))) for idf in idfs
        )

    for doc_id, text in records:
        doc_shingles = extract_shingles(text)
        for item_id, item_text in BENCHMARK_ITEMS:
            item_bag = Counter(extract_shingles(item_text))
            starts = range(max(len(doc_shingles) - item_bag.total(), 0) + 1)
            windows = [
                Counter(doc_shingles[start : start + item_bag.total()])
                for start in starts
            ]
            similarities = [
                total_weight(window & item_bag) / total_weight(window | item_bag)
                for window in windows
            ]
            if (max_similarity := max(similarities)) >= threshold:
                yield doc_id, item_id, max_similarity, similarities.index(
                    max_similarity
                )


def generate_contaminated_documents():
    rng = random.Random(7)
    for doc_id in range(60):
        words = replace_words(
            rng.choice(BENCHMARK_ITEMS)[1], *rng.sample(range(60), rng.randrange(4))
        ).split()
        passage = " ".join(words[rng.choice([0, 0, 1, 3]) :])
        prefix, suffix = (
            random_text(rng.random(), rng.choice([0, 9, 70])) for _ in range(2)
        )
        yield doc_id, f"{prefix} {passage} {suffix}"


@pytest.mark.parametrize(
    "matching", [Matching(), Matching(threshold=0.5, radius=31, n_blocks=16)]
)
def test_find_contamination_matches_brute_force(spark, matching):
    records = list(generate_contaminated_documents())
    matches = find_contamination(
        create_documents_df(spark, records),
        create_benchmark_df(spark, BENCHMARK_ITEMS),
        matching,
    )
    expected = list(brute_force_matches(records, matching.threshold))
    assert (
        rows(matches.select("doc_id", "item_id", "similarity", "first_word"))
        == expected
    )
    assert 10 < sum(similarity < 1 for *_, similarity, _ in expected) < len(records)


def test_blocking_finds_all_fingerprints_within_radius(spark):
    # Each document is a single window whose fingerprint differs from the item's by a few bits.
    docs = create_documents_df(
        spark,
        [(i, replace_words(BENCHMARK_ITEMS[0][1], i, 59 - i // 3)) for i in range(60)],
    )

    def get_distances(radius, n_blocks):
        config = Matching(threshold=0.5, radius=radius, n_blocks=n_blocks)
        matches = find_contamination(
            docs, create_benchmark_df(spark, BENCHMARK_ITEMS[:1]), config
        )
        return rows(matches.select("doc_id", "distance"))

    all_matches = get_distances(64, 64)
    within_radius = [row for row in all_matches if row[1] <= 7]
    assert len(all_matches) == 60 and 10 < len(within_radius) < 50
    assert get_distances(7, 8) == get_distances(7, 3) == within_radius


def test_finds_edited_item_at_any_offset_among_partial_matches(spark):
    item_words = BENCHMARK_ITEMS[0][1].split()
    filler = [
        word
        for n in range(25)
        for word in [*item_words[n : n + 5], *random_text(n + 50, 15).split()]
    ]
    offsets = range(380, 460)
    records = [
        (
            offset,
            " ".join(
                [*filler[:offset], replace_words(BENCHMARK_ITEMS[0][1], 30), "end"]
            ),
        )
        for offset in offsets
    ]
    matches = find_contamination(
        create_documents_df(spark, records),
        create_benchmark_df(spark, BENCHMARK_ITEMS[:1]),
    )
    assert rows(matches.select("doc_id", "similarity")) == [
        (offset, 51 / 61) for offset in offsets
    ]


def test_flags_exactly_the_contaminated_sample_documents(spark, sample_dir):
    items = read_sample_rows(sample_dir, "benchmark", "item_id", "text")
    expected = [
        (doc_id, item_id)
        for doc_id, text in read_sample_rows(sample_dir, "documents", "doc_id", "text")
        for doc_shingles in [set(extract_shingles(text))]
        for item_id, item_text in items
        if doc_shingles.issuperset(extract_shingles(item_text))
    ]
    matches = queries.benchmark_contamination(spark, sample_dir).select(
        "doc_id", "item_id"
    )
    assert expected and rows(matches) == sorted(expected)


ITEM_TEXT = BENCHMARK_ITEMS[1][1]
EDGE_CASE_ITEMS = [
    (9, ITEM_TEXT),
    (2, ITEM_TEXT.title()),
    (2, ITEM_TEXT),
    (4, None),
    (5, "too short"),
]
EDGE_CASE_ITEMS += [(None, random_text(9, 9))]
EDGE_CASE_DOCS = [
    (1, None),
    (2, ""),
    (3, "too short"),
    (4, ITEM_TEXT.upper().replace(" ", ",\n")),
    (5, f"{ITEM_TEXT} {ITEM_TEXT}"),
    (5, f"{ITEM_TEXT} {ITEM_TEXT}"),
    (5, "the same id with a clean text"),
    (None, f"no id {random_text(9, 9)}"),
    (None, "no id and nothing to find here"),
    (6, f"{random_text(10, 100_000)} {ITEM_TEXT}"),
]


def test_handles_edge_case_documents_and_benchmark_items(spark):
    matches = find_contamination(
        create_documents_df(spark, EDGE_CASE_DOCS),
        create_benchmark_df(spark, EDGE_CASE_ITEMS),
    )
    assert rows(matches) == [
        (None, None, 1.0, 0, 2, 9),
        (4, 2, 1.0, 0, 0, 14),
        (5, 2, 1.0, 0, 0, 14),
        (6, 2, 1.0, 0, 100_000, 14),
    ]


def test_drop_contaminated_preserves_clean_rows_and_all_columns(spark, as_if_large):
    docs = with_conflicting_columns(create_documents_df(spark, EDGE_CASE_DOCS[:-1]))
    clean_docs = drop_contaminated(
        docs, with_conflicting_columns(create_benchmark_df(spark, EDGE_CASE_ITEMS))
    )
    assert clean_docs.columns == docs.columns
    assert rows(clean_docs) == [
        (*EDGE_CASE_DOCS[i], *CONFLICTING_COLUMNS) for i in (8, 0, 1, 2, 6)
    ]


@pytest.mark.parametrize(
    ("records", "items"), [([], BENCHMARK_ITEMS), (EDGE_CASE_DOCS[:5], [])]
)
def test_empty_table_produces_no_matches(spark, records, items):
    assert (
        rows(
            drop_contaminated(
                create_documents_df(spark, records), create_benchmark_df(spark, items)
            )
        )
        == records
    )

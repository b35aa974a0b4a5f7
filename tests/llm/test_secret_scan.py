"""Tests for secret detection and redaction. All credentials are synthetic."""

from __future__ import annotations

import random
import re
import string
from hashlib import sha256
from itertools import product

import numpy as np
import pytest

from tests.builders import rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    create_documents_df,
    random_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.llm.gradients import assert_gradient_matches_numerical
from wingbeat.llm import crf, queries, secret_scan

ASSIGNMENT_PATTERN = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
REFERENCE_PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 2, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]+", 0, 32),
]


def find_spans_by_regex(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in REFERENCE_PATTERNS
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def tagger(spark, sample_dir):
    docs = queries.read(spark, sample_dir, "documents").filter(~queries.is_held_out())
    return secret_scan.fit_tagger(secret_scan.generate_weak_annotations(docs))


def enumerate_path_scores(emissions, transitions):
    for tags in product(crf.TAGS, repeat=len(emissions)):
        path = [crf.OUTSIDE, *tags, crf.OUTSIDE]
        yield emissions[range(len(tags)), tags].sum() + transitions[
            path[:-1], path[1:]
        ].sum(), tags


@pytest.mark.parametrize("seed", range(5))
def test_viterbi_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    chains = [rng.normal([1.5, 0, 0], 2, (length, 3)) for length in (1, 6, 3, 7, 2)]
    transitions = rng.normal(size=(3, 3))
    is_first = np.concatenate([np.arange(len(chain)) == 0 for chain in chains])
    expected = [
        tag
        for chain in chains
        for tag in max(enumerate_path_scores(chain, transitions))[1]
    ]
    assert (
        crf.viterbi(np.concatenate(chains), transitions, is_first).tolist() == expected
    )


def test_negative_log_likelihood_matches_brute_force():
    features = np.array([[0, 1, 2, 1, 0, 3], [4, 4, 3, 2, 4, 1]])
    tags = np.array([0, 1, 1, 2, 2, 0])
    loss_fn = crf.NegativeLogLikelihood(features, tags, np.array([2, 4]), penalty=0.0)
    weights = np.random.default_rng(1).normal(size=(8, 3))
    expected = 0.0
    for chain in (slice(0, 2), slice(2, 6)):
        scores = {
            t: s
            for s, t in enumerate_path_scores(
                weights[features[:, chain]].sum(axis=0), weights[5:]
            )
        }
        expected += (
            np.logaddexp.reduce(list(scores.values())) - scores[tuple(tags[chain])]
        )
    assert loss_fn(weights.ravel())[0] == pytest.approx(expected)
    assert_gradient_matches_numerical(loss_fn, weights.ravel())


def test_sample_results_include_all_regex_spans(spark, sample_dir):
    texts = dict(read_sample_rows(sample_dir, "documents", "doc_id", "text"))
    actual = queries.document_secrets(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in actual) == sorted(texts)
    for row in actual:
        spans = find_spans_by_regex(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert list(row[1:4]) == [
            sum(s[0] == kind for s in spans) for kind, *_ in REFERENCE_PATTERNS
        ]
        assert (
            row.base_sha256 == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
    assert sum(row.n_assign + row.n_access + row.n_hex for row in actual) > 0


def test_tagger_detects_secrets_missed_by_regex_with_few_false_positives(
    sample_dir, tagger
):
    rng = random.Random(9)
    texts = [row[0] for row in read_sample_rows(sample_dir, "documents", "text")]
    clean_texts = [text for text in texts if not find_spans_by_regex(text)]
    assert len({i for i, _ in tagger.spans(clean_texts)}) <= 0.01 * len(clean_texts)

    prefixes = ["Authorization: Bearer ", "passphrase: ", "use ", "login with ghp_"]
    keys = [
        "".join(rng.choices(string.ascii_letters + string.digits, k=28))
        for _ in range(200)
    ]
    injected_texts = [
        f"{text} {rng.choice(prefixes)}{key} again"
        for text, key in zip(clean_texts, keys)
    ]
    n_detected = sum(
        keys[i] in injected_texts[i][s.start : s.end]
        for i, s in tagger.spans(injected_texts)
    )
    assert n_detected >= 0.95 * len(keys)


EDGE_CASE_DOCS = [
    (None, '\U0001f600 é API_KEY\' : "abc+def/12"'),
    (1, None),
    (2, ""),
    (3, " \n"),
    (4, f"token={'0a' * 16} AKIA{'Z' * 11} AKIA{'Z' * 12}"),
    (4, f"token={'0a' * 16} AKIA{'Z' * 11} AKIA{'Z' * 12}"),
    (5, f"secret: token :abcdefgh, ſecret=abcdefgh, {'f' * 31}"),
    (6, f"{random_text(1, 1000) * 300} passwd=abcdefgh"),
]


@pytest.mark.parametrize("records", [EDGE_CASE_DOCS, []])
def test_edge_cases_and_empty_input_match_reference_patterns(spark, tagger, records):
    actual = rows(
        secret_scan.find_secrets(
            with_conflicting_columns(create_documents_df(spark, records)), tagger
        )
    )
    regex_spans = [
        (doc_id, [span[:3] for span in spans if span.kind != "crf"])
        for doc_id, spans in actual
    ]
    assert regex_spans == [
        (doc_id, find_spans_by_regex(text)) for doc_id, text in records
    ]


def test_span_offsets_are_correct_in_long_text(tagger):
    key = "q7Zp2LxV9mKd4RtB8nWc3YhF"
    text = f"{'é and the ' * 150_000}Authorization: Bearer {key} and so on"
    assert [text[span.start : span.end] for _, span in tagger.spans([text])] == [key]


def test_redaction_masks_overlapping_spans_once(spark):
    untrained_tagger = secret_scan.fit_tagger(
        secret_scan.generate_weak_annotations(create_documents_df(spark, []))
    )
    docs = with_conflicting_columns(
        create_documents_df(spark, [EDGE_CASE_DOCS[1], EDGE_CASE_DOCS[4]])
    )
    assert rows(secret_scan.redact_secrets(docs, untrained_tagger, "*")) == [
        (1, None, *CONFLICTING_COLUMNS),
        (4, f"token=* AKIA{'Z' * 11} *", *CONFLICTING_COLUMNS),
    ]

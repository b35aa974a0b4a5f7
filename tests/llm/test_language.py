from __future__ import annotations

import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import create_df, rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    DOCUMENT_SCHEMA,
    create_documents_df,
    random_text,
    read_sample_rows,
    with_conflicting_columns,
)
from wingbeat.llm import language, queries
from wingbeat.llm.suffix_automaton import CrossParser, build_suffix_automaton

LABELLED_SCHEMA = {**DOCUMENT_SCHEMA, "lang": "string"}
# Three synthetic languages with disjoint alphabets.
ALPHABETS = {"aa": "abcde", "bb": "vwxyz", "gr": "αβγδε"}


def brute_force_phrase_count(text, reference):
    n_phrases = 0
    while text:
        length = max(
            n for n in range(1, len(text) + 1) if n == 1 or text[:n] in reference
        )
        n_phrases, text = n_phrases + 1, text[length:]
    return n_phrases


@settings(deadline=None, database=None)
@given(st.text("abc", min_size=1, max_size=60), st.text("abcd", max_size=60))
def test_suffix_automaton_finds_longest_matches(reference, text):
    data = np.frombuffer(text.encode(), np.uint8)
    starts = np.array([0])
    sizes = np.array([len(data)])
    phrase_counts = CrossParser(reference.encode()).count_phrases(data, starts, sizes)
    assert phrase_counts.tolist() == [brute_force_phrase_count(text, reference)]
    assert len(build_suffix_automaton(reference.encode())) <= 2 * len(reference)


def test_identifies_language_of_held_out_sample_documents(spark, sample_dir):
    labels = dict(read_sample_rows(sample_dir, "documents", "doc_id", "lang"))
    predictions = queries.document_languages(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in predictions
    )
    assert all(0 <= row.score <= 1 for row in predictions)
    eval_rows = [row for row in predictions if row.held_out and row.lang_pred != "und"]
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in eval_rows]) >= 0.98


def test_held_out_documents_do_not_leak_into_training(spark, sample_dir, tmp_path):
    docs = queries.read(spark, sample_dir, "documents")
    relabelled = docs.withColumn(
        "lang", F.when(queries.is_held_out(), "xx").otherwise(docs.lang)
    )
    relabelled.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    assert rows(queries.document_languages(spark, str(tmp_path))) == rows(
        queries.document_languages(spark, sample_dir)
    )


@pytest.fixture(scope="module")
def references(spark):
    # Class imbalance: the first language has 30 times as much text as each of the others.
    records = [
        (doc_id, random_text(doc_id, 80, ALPHABETS["aa"]), "aa") for doc_id in range(60)
    ]
    records += [
        (n, random_text(n, 80, ALPHABETS[lang]), lang)
        for n in (1, 2)
        for lang in ("bb", "gr")
    ]
    records += [
        (1, None, "cc"),
        (2, "123", "dd"),
        (3, "unlabelled", None),
        (None, "vwx", "bb"),
    ]
    return language.learn_references(
        with_conflicting_columns(create_df(spark, LABELLED_SCHEMA, records))
    )


EDGE_CASE_DOCS = [
    (None, random_text(100, 9, ALPHABETS["aa"])),
    (1, None),
    (2, ""),
    (3, "12 + 3 = 15 ́"),
    (4, random_text(101, 9, ALPHABETS["gr"]).upper()),
    (5, "x\0y"),
    (5, "x\0y"),
    (
        6,
        random_text(102, 500, ALPHABETS["aa"]) * 300
        + random_text(103, 500, ALPHABETS["bb"]) * 600,
    ),
]


def test_handles_edge_case_rows_and_does_not_truncate_long_text(spark, references):
    predictions = rows(
        language.identify_languages(
            create_documents_df(spark, EDGE_CASE_DOCS), references
        )
    )
    assert list(references) == list(ALPHABETS)
    assert [row[1] for row in predictions] == [
        "aa",
        "und",
        "und",
        "und",
        "gr",
        "bb",
        "bb",
        "bb",
    ]
    assert all(
        0 < score <= 1 if lang != "und" else score == 0
        for _, lang, score, _ in predictions
    )


def test_breaks_ties_alphabetically(spark):
    predictions = language.identify_languages(
        create_documents_df(spark, [(1, "abab")]), {"zz": b"abab ", "yy": b"abab "}
    )
    assert rows(predictions.select("lang_pred", "score")) == [("yy", 0.0)]


def test_filter_keeps_requested_languages_with_all_columns(spark, references):
    docs = with_conflicting_columns(
        create_documents_df(
            spark, [*EDGE_CASE_DOCS[:-1], (7, random_text(104, 40, "жзийк"))]
        )
    )
    filtered_docs = language.filter_by_language(docs, references)
    assert rows(filtered_docs) == [
        (*EDGE_CASE_DOCS[i], *CONFLICTING_COLUMNS) for i in (0, 4, 5, 6)
    ]
    assert [
        row[0] for row in rows(language.filter_by_language(docs, references, ["gr"]))
    ] == [4]
    assert rows(language.filter_by_language(docs, references, min_score=0.99)) == []


def test_language_is_undetermined_without_labels(spark, references):
    empty_references = language.learn_references(create_df(spark, LABELLED_SCHEMA, []))
    assert rows(
        language.identify_languages(
            create_documents_df(spark, [(1, "abc")]), empty_references
        )
    ) == [(1, "und", 0, None)]
    assert (
        rows(language.identify_languages(create_documents_df(spark, []), references))
        == []
    )

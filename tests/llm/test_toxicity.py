from __future__ import annotations

import random
import zlib

import numpy as np
import pytest

from tests.builders import create_df, rows
from tests.llm.corpus import (
    create_documents_df,
    random_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.llm.gradients import assert_gradient_matches_numerical
from wingbeat.llm import ordinal, queries
from wingbeat.llm.toxicity import fit_toxicity, score_toxicity

LABEL_SCHEMA = {"doc_id": "bigint", "grade": "int"}
# Nonsense words used as placeholders for abusive language.
INSULTS = ["zorblax", "quuxling", "vrex", "wyrzzut", "tusqy"]


def test_ordinal_regression_recovers_true_parameters():
    rng = np.random.default_rng(2)
    features = rng.random((20_000, 3)) < 0.4
    weights = np.array([2.0, -1.0, 0.5])
    thresholds = np.array([-0.5, 1.0, 3.0])
    grades = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    fitted_params = ordinal.NegativeLogLikelihood(
        *np.nonzero(features), 3, grades, penalty=0.1
    ).fit()
    assert np.concatenate(fitted_params) == pytest.approx(
        [*weights, *thresholds], abs=0.1
    )
    subset_loss_fn = ordinal.NegativeLogLikelihood(
        *np.nonzero(features[:50]), 3, grades[:50], penalty=0.1
    )
    assert_gradient_matches_numerical(subset_loss_fn, rng.normal(size=6))


def test_predicts_held_out_sample_labels(spark, sample_dir):
    docs, labels = (
        queries.read(spark, sample_dir, name) for name in ("documents", "labels")
    )
    train_labels = labels.filter(~queries.is_held_out()).selectExpr(
        "doc_id", "toxic AS grade"
    )
    model = fit_toxicity(docs, train_labels, split_top_grade=True)
    predictions = dict(score_toxicity(docs, model).select("doc_id", "toxic").collect())
    held_out = [
        (toxic, predictions[doc_id])
        for doc_id, toxic in read_sample_rows(sample_dir, "labels", "doc_id", "toxic")
        if zlib.crc32(b"%d" % doc_id) % 5 == 0
    ]
    n_errors = sum(toxic != prediction for toxic, prediction in held_out)
    assert n_errors <= 0.1 * len(held_out) and n_errors < sum(
        toxic for toxic, _ in held_out
    )


def make_toxic_text(seed, n_insults):
    return " ".join(
        [random_text(seed, 30), *random.Random(seed).sample(INSULTS, n_insults)]
    )


@pytest.fixture(scope="module")
def model(spark):
    grades = [(doc_id, max(doc_id % 6 - 2, 0)) for doc_id in range(900)]
    records = [(doc_id, make_toxic_text(doc_id, grade)) for doc_id, grade in grades]
    records += [(None, "no id"), (900, None), records[0]]
    grades += [(None, 3), (0, None), (1, -1), (3, 0), (900, 0), (901, 3)]
    docs = with_conflicting_columns(create_documents_df(spark, records))
    return fit_toxicity(
        docs, with_conflicting_columns(create_df(spark, LABEL_SCHEMA, grades))
    )


def test_expected_severity_matches_grade_on_unseen_texts(spark, model):
    docs = create_documents_df(
        spark, [(grade, make_toxic_text(1000 + grade, grade)) for grade in range(4)]
    )
    for row in score_toxicity(docs, model).collect():
        assert (row.grade, row.toxic) == (row.doc_id, row.doc_id > 0)
        assert row.expected_severity == pytest.approx(row.doc_id, abs=0.25)


def test_scores_edge_cases_and_toxicity_at_end_of_long_text(spark, model):
    records = [(None, "VREX!"), (1, None), (2, ""), (3, "zorblaxes"), (3, "zorblaxes")]
    records += [
        (4, f"{random_text(1, 1000) * 300} tusqy"),
        (5, random_text(1, 1000) * 300),
    ]
    actual = rows(
        score_toxicity(
            with_conflicting_columns(create_documents_df(spark, records)), model
        )
    )
    assert [row[1] for row in actual] == [True, False, False, True, True, True, False]
    assert rows(score_toxicity(create_documents_df(spark, []), model)) == []


@pytest.mark.parametrize("grades", [[], [(1, 0), (2, 0)]])
def test_predicts_non_toxic_when_trained_without_toxic_examples(spark, grades):
    docs = create_documents_df(spark, [(1, "vrex"), (2, None)])
    scores_df = score_toxicity(
        docs, fit_toxicity(docs, create_df(spark, LABEL_SCHEMA, grades))
    )
    assert rows(scores_df.select("toxic", "grade")) == [(False, 0)] * 2

"""Toxicity severity grading using ordinal regression on words and word stems.

Features are binary indicators of hashed words and word prefixes, so abusive terms have the same
weight regardless of text length, and inflected forms share features. Spark featurizes a bounded
sample of labeled texts and selects the features associated with higher grades. ``ordinal`` fits
their weights.

Null or empty text has no features and gets the model's base rate. Every row is scored on its full
text, including duplicates. Labels with a null id or a null or negative grade are ignored, documents
with multiple labels take the highest grade, and training examples are deduplicated by text. A model
trained without labels flags nothing as toxic. A probability of exactly 0.5 is non-toxic. Null ids
are preserved, other columns are ignored, and empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wingbeat.llm import characters, ordinal
from wingbeat.llm.rows import sample_training_rows
from wingbeat.llm.tasks import apply_text_udf, flatten_lists
from wingbeat.operators.skew import broadcast_if_small
from wingbeat.workspace import materialize

FEATURE_BITS = 31
STEM_LENGTHS = (4, 5, 6)
# Chi-square critical value for a p-value of about 1e-6.
_SIGNIFICANCE_THRESHOLD = 24.0
_SCREEN_BITS = 20


@dataclass(frozen=True)
class ToxicityModel:
    """An ordinal regression model: sorted feature hashes, their weights and grade thresholds."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def scores(self, texts: Sequence[str]) -> np.ndarray:
        """Return the sum of feature weights for each text."""
        text_indices, hashes = _features(texts, self._screen)
        in_model = np.isin(hashes, self.features)
        weights = self.weights[np.searchsorted(self.features, hashes[in_model])]
        return np.bincount(text_indices[in_model], weights, len(texts))

    @cached_property
    def _screen(self) -> np.ndarray:
        prefilter = np.zeros(1 << _SCREEN_BITS, bool)
        prefilter[self.features >> (FEATURE_BITS - _SCREEN_BITS)] = True
        return prefilter


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 40_000,
    max_features: int = 2_048,
    penalty: float = 1.0,
    split_top_grade: bool = False,
) -> ToxicityModel:
    """Train a model from ``labels``, which has ``doc_id`` and an integer ``grade`` (0 = non-toxic).

    Uses up to ``max_examples`` labeled documents and ``max_features`` features, which bounds the
    data collected to the driver. ``split_top_grade`` is intended for binary labels: top-grade texts
    with more selected features than that grade's median are promoted by one grade.
    """
    examples_df = materialize(_build_training_examples(docs, labels, max_examples))
    features = _select_significant_features(examples_df, max_features)
    selected_features = F.lit(features.astype(np.int32))
    train_table = examples_df.select(
        "grade", F.array_intersect("features", selected_features)
    ).toArrow()
    if not train_table.num_rows:
        return ToxicityModel(features, np.empty(0), np.array([np.inf]))

    grades = train_table[0].to_numpy()
    hashes, n_features = flatten_lists(train_table[1].combine_chunks())
    if split_top_grade and grades.max() > 0:
        is_top_grade = grades == grades.max()
        grades = grades + (
            is_top_grade & (n_features > np.median(n_features[is_top_grade]))
        )
    rows = np.repeat(np.arange(len(grades)), n_features)
    columns = np.searchsorted(features, hashes)
    objective = ordinal.NegativeLogLikelihood(
        rows, columns, len(features), grades, penalty
    )
    return ToxicityModel(features, *objective.fit())


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``toxic``, ``toxic_probability``, ``expected_severity`` and ``grade``.

    ``grade`` is the median of each row's predicted distribution; ``toxic`` means ``grade > 0``.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict_exceedance(texts: list[str]) -> list[np.ndarray]:
        return list(
            ordinal.exceedance_probabilities(
                broadcast_model.value.scores(texts), broadcast_model.value.thresholds
            )
        )

    exceedance_probs = apply_text_udf(
        docs.sparkSession, F.col("text"), predict_exceedance, "array<double>"
    )
    return docs.select("doc_id", exceedance_probs.alias("above")).selectExpr(
        "doc_id",
        "above[0] > 0.5 AS toxic",
        "above[0] AS toxic_probability",
        "aggregate(above, 0D, (total, p) -> total + p) AS expected_severity",
        "size(filter(above, p -> p > 0.5)) AS grade",
    )


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample labeled documents and return ``grade`` and ``features`` for each distinct text."""
    grades_df = (
        labels.filter("doc_id IS NOT NULL AND grade >= 0")
        .groupBy("doc_id")
        .agg(F.expr("int(max(grade)) AS grade"))
    )
    sample_df = broadcast_if_small(
        sample_training_rows(grades_df, max_examples), max_examples
    )
    features = apply_text_udf(
        docs.sparkSession, F.col("text"), _extract_features, "array<int>"
    )
    return (
        docs.select("doc_id", "text")
        .join(sample_df, "doc_id")
        .groupBy("text")
        .agg(F.expr("max(grade) AS grade"))
        .select("grade", features.alias("features"))
    )


def _select_significant_features(
    examples_df: DataFrame, max_features: int
) -> np.ndarray:
    """Return the features most significantly associated with higher grades, sorted by hash."""
    mean, variance = examples_df.selectExpr("avg(grade)", "var_pop(grade)").first()
    if not variance:
        return np.empty(0, np.int64)
    significant_df = (
        examples_df.selectExpr("grade", "explode(features) AS feature")
        .groupBy("feature")
        .agg(F.expr(f"sum(grade - {mean}D) / sqrt(count(*) * {variance}D) AS z"))
        .filter(f"z > sqrt({_SIGNIFICANCE_THRESHOLD})")
        .orderBy(F.desc("z"), "feature")
        .limit(max_features)
    )
    return np.sort(
        np.array([row.feature for row in significant_df.collect()], np.int64)
    )


def _extract_features(texts: Sequence[str]) -> pa.ListArray:
    text_indices, hashes = _features(texts)
    offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), hashes.astype(np.int32))


def _features(
    texts: Sequence[str], prefilter: np.ndarray | None = None
) -> tuple[np.ndarray, ...]:
    """Return distinct (text index, feature hash) pairs; ``prefilter`` prunes by hash prefix."""
    pairs = [np.empty(0, np.int64)]
    for block in characters.iter_blocks(texts):
        starts, ends = characters.find_true_runs(block.kinds & characters.WORD_MASK > 0)
        text_index_bits = block.owners[block.passage_of(starts)] << FEATURE_BITS
        spans = [(slice(None), ends, 0)]
        for stem_length in STEM_LENGTHS:
            eligible_words = np.flatnonzero(ends - starts >= stem_length)
            spans.append(
                (eligible_words, starts[eligible_words] + stem_length, stem_length)
            )
        for word_indices, span_ends, salt in spans:
            hashes = block.hashes(starts[word_indices], span_ends, FEATURE_BITS) ^ salt
            packed_pairs = text_index_bits[word_indices] | hashes
            if prefilter is not None:
                packed_pairs = packed_pairs[
                    prefilter[hashes >> (FEATURE_BITS - _SCREEN_BITS)]
                ]
            pairs.append(_sorted_unique(packed_pairs))
    pairs = _sorted_unique(np.concatenate(pairs))
    return pairs >> FEATURE_BITS, pairs & ((1 << FEATURE_BITS) - 1)


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.diff(values, prepend=-1) > 0]

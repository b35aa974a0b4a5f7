"""Secret detection using regexes supplemented by a conditional random field (CRF).

The CRF assigns each token a BIO (begin, inside, outside) tag using the features in
``secret_features``. Its spans have kind ``crf`` and never replace regex matches.

Null or empty text has no secrets. Every row is scanned in full, including duplicates; the tagger
splits very long texts into passages of half a million characters. Spans are sorted by start, then
by kind in ``SECRET_KINDS`` order. A tagger trained on no text finds nothing. Null ids are
preserved, other columns are ignored, and empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wingbeat.llm import characters, crf
from wingbeat.llm.rows import sample_passage, sample_training_rows
from wingbeat.llm.secret_examples import annotate
from wingbeat.llm.secret_features import N_TEMPLATES, TEMPLATE_SIZE, Tokens
from wingbeat.llm.secret_patterns import PATTERNS, Span, find_pattern_spans
from wingbeat.llm.tasks import (
    ColumnBatch,
    decode_texts,
    map_batches,
    apply_text_udf,
    flatten_lists,
)
from wingbeat.workspace import materialize

SECRET_KINDS = [*PATTERNS, "crf"]
MIN_SECRET_CHARS = 8
_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long, value_start: long>>"


@dataclass(frozen=True)
class SecretTagger:
    """A CRF model: feature ids seen in training, per-feature tag weights and tag transitions."""

    features: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def spans(self, texts: Sequence[str]) -> Iterator[tuple[int, Span]]:
        """Yield ``(text index, span)`` for each secret found by Viterbi decoding."""
        for block in characters.iter_blocks(texts):
            tokens = Tokens(block)
            if not len(tokens.starts):
                continue
            emissions = np.zeros((len(tokens.starts), len(crf.TAGS)), np.float32)
            for weight_table, feature_ids in zip(
                self._tables, tokens.features(), strict=True
            ):
                emissions += weight_table.take(feature_ids, axis=0)
            tags = crf.viterbi(emissions, self.transitions, tokens.is_first)
            for first, last in zip(*crf.extract_tagged_spans(tags, tokens.is_first)):
                passage_idx = tokens.passages[first]
                offset = block.offsets[passage_idx] - block.starts[passage_idx]
                start = int(tokens.starts[first] + offset)
                end = int(tokens.ends[last] + offset)
                if end - start >= MIN_SECRET_CHARS:
                    yield block.owners[passage_idx], Span("crf", start, end, start)

    @cached_property
    def _tables(self) -> np.ndarray:
        tables = np.zeros((N_TEMPLATES * TEMPLATE_SIZE, len(crf.TAGS)), np.float32)
        tables[self.features] = self.weights
        return tables.reshape(N_TEMPLATES, TEMPLATE_SIZE, -1)


def generate_weak_annotations(
    docs: DataFrame, max_documents: int = 2_000, passage_chars: int = 240
) -> DataFrame:
    """Generate training rows from one passage per sampled document (see ``secret_examples``)."""
    sample_df = sample_training_rows(docs.select("doc_id", "text"), max_documents)
    passages_df = materialize(sample_df.select("doc_id", sample_passage(passage_chars)))
    # Oversample small corpora by reusing each passage with different seeds.
    n_repeats = max_documents // max(passages_df.count(), 1)
    seeded_df = passages_df.selectExpr(
        "*", f"explode(sequence(1, {n_repeats})) AS use"
    ).selectExpr("xxhash64(doc_id, text, use) AS doc_id", "text")

    def inject_secrets(batch: pa.RecordBatch) -> Iterator[ColumnBatch]:
        texts, spans = zip(
            *map(annotate, decode_texts(batch["text"]), batch["doc_id"].to_pylist())
        )
        yield {"doc_id": batch["doc_id"], "text": texts, "spans": spans}

    return map_batches(
        seeded_df,
        inject_secrets,
        "doc_id long, text string, spans array<struct<start: long, end: long>>",
    )


def fit_tagger(
    annotated_docs: DataFrame,
    max_examples: int = 2_000,
    penalty: float = 0.1,
    max_steps: int = 40,
) -> SecretTagger:
    """Train the tagger on up to ``max_examples`` short texts with labeled secret spans.

    Expects the columns ``doc_id``, ``text`` and ``spans``, an array of ``start``/``end`` structs.
    """

    def featurize(batch: pa.RecordBatch) -> Iterator[ColumnBatch]:
        spans_by_text = batch["spans"].to_pylist()
        for block in characters.iter_blocks(decode_texts(batch["text"])):
            if len((tokens := Tokens(block)).starts):
                features = np.column_stack(list(tokens.features()))
                features += np.arange(N_TEMPLATES) * TEMPLATE_SIZE
                boundaries = np.flatnonzero(tokens.is_first)[1:]
                yield {
                    "features": np.split(
                        features.astype(np.int32).ravel(), boundaries * N_TEMPLATES
                    ),
                    "tags": np.split(_tags(block, tokens, spans_by_text), boundaries),
                }

    sample_df = sample_training_rows(annotated_docs, max_examples).select(
        "text", "spans"
    )
    sequences = map_batches(
        sample_df, featurize, "features array<int>, tags array<byte>"
    ).toArrow()
    n_tags = len(crf.TAGS)
    if not sequences.num_rows:
        return SecretTagger(
            np.empty(0, int), np.empty((0, n_tags)), np.zeros((n_tags, n_tags))
        )
    (features, _), (tags, lengths) = (
        flatten_lists(column.combine_chunks()) for column in sequences.columns
    )
    unique_features, feature_indices = np.unique(features, return_inverse=True)
    feature_matrix = np.ascontiguousarray(feature_indices.reshape(-1, N_TEMPLATES).T)
    return SecretTagger(
        unique_features,
        *crf.NegativeLogLikelihood(feature_matrix, tags, lengths, penalty).fit(
            max_steps
        ),
    )


def find_secrets(docs: DataFrame, tagger: SecretTagger) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans``, an array of ``secret_patterns.Span`` structs."""
    broadcast_tagger = docs.sparkSession.sparkContext.broadcast(tagger)
    spans = apply_text_udf(
        docs.sparkSession,
        F.col("text"),
        lambda texts: _find_all_spans(texts, broadcast_tagger.value),
        _SPANS_SCHEMA,
    )
    return docs.select("doc_id", spans.alias("spans"))


def redact_secrets(
    docs: DataFrame, tagger: SecretTagger, mask: str = "[SECRET]"
) -> DataFrame:
    """Replace secret values in ``text`` with ``mask``, merging overlapping or adjacent ones."""
    broadcast_tagger = docs.sparkSession.sparkContext.broadcast(tagger)

    def redact(texts: list[str]) -> list[str]:
        spans_by_text = _find_all_spans(texts, broadcast_tagger.value)
        return [
            mask.join(_iter_text_outside_spans(text, spans))
            for text, spans in zip(texts, spans_by_text)
        ]

    redacted = apply_text_udf(docs.sparkSession, F.col("text"), redact, "string")
    return docs.withColumn("text", F.when(F.col("text").isNotNull(), redacted))


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated list of ``kind:start:end``."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ","
    )


def _find_all_spans(texts: Sequence[str], tagger: SecretTagger) -> list[list[Span]]:
    spans_by_text = [list(find_pattern_spans(text)) for text in texts]
    for text_idx, span in tagger.spans(texts):
        spans_by_text[text_idx].append(span)
    return [
        sorted(spans, key=lambda span: (span.start, SECRET_KINDS.index(span.kind)))
        for spans in spans_by_text
    ]


def _iter_text_outside_spans(text: str, spans: Sequence[Span]) -> Iterator[str]:
    cursor = 0
    for start, end in sorted((span.value_start, span.end) for span in spans):
        if start > cursor or not cursor:
            yield text[cursor:start]
        cursor = max(cursor, end)
    yield text[cursor:]


def _tags(
    block: characters.TextBlock, tokens: Tokens, spans_by_text: list[list[dict] | None]
) -> np.ndarray:
    """Convert each text's spans to per-token BIO tags, merging overlapping or adjacent spans."""
    secret_mask = np.zeros(len(block.points), bool)
    for text_idx, offset, start, length in zip(
        block.owners, block.offsets, block.starts, block.lengths
    ):
        passage_mask = secret_mask[start : start + length - 1]
        for span in spans_by_text[text_idx] or []:
            passage_mask[
                max(span["start"] - offset, 0) : max(span["end"] - offset, 0)
            ] = True
    in_span = np.logical_or.reduceat(secret_mask, tokens.starts)
    continues_span = np.roll(in_span, 1) & secret_mask[tokens.starts - 1]
    return np.where(
        in_span, np.where(continues_span, crf.INSIDE, crf.BEGIN), crf.OUTSIDE
    ).astype(np.int8)

"""Helpers for filtering and sampling documents with arbitrary extra columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wingbeat.operators.skew import lookup_join
from wingbeat.workspace import materialize_with_count

IDENTITY_COLUMNS = ["id_part", "text_part"]
_SAMPLING_BUCKETS = 1 << 40


def build_identity_columns() -> list[Column]:
    """Build ``IDENTITY_COLUMNS``, a composite document key that tolerates null or duplicate ids."""
    return [
        F.expr("bigint(coalesce(doc_id, 0)) AS id_part"),
        F.expr("xxhash64(doc_id IS NULL, text) AS text_part"),
    ]


def exclude_by_identity(docs: DataFrame, identities: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose identity key is not in ``identities``."""
    return _join_identities(docs, identities, "left_anti")


def select_distinct_by_identity(docs: DataFrame, identities: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that match ``identities``, deduplicated by identity key."""
    matched_df = _join_identities(docs, identities, "left_semi")
    return (
        _wrap_with_identity(matched_df).dropDuplicates(IDENTITY_COLUMNS).select("row.*")
    )


def _join_identities(docs: DataFrame, identities: DataFrame, how: str) -> DataFrame:
    keys_df, n_keys = materialize_with_count(
        identities.select(*IDENTITY_COLUMNS).distinct()
    )
    return lookup_join(
        _wrap_with_identity(docs), keys_df, IDENTITY_COLUMNS, how, n_keys
    ).select("row.*")


def _wrap_with_identity(docs: DataFrame) -> DataFrame:
    return docs.select(F.struct("*").alias("row"), *build_identity_columns())


def sampling_score() -> Column:
    """Hash ``doc_id`` to a deterministic pseudorandom value in [0, 1)."""
    return F.pmod(F.xxhash64("doc_id"), F.lit(_SAMPLING_BUCKETS)) / _SAMPLING_BUCKETS


def sample_passage(n_chars: int) -> Column:
    """Extract up to ``n_chars`` of ``text`` for training, at an offset derived from its hash."""
    start_expr = f"1 + pmod(hash(text), greatest(length(text) - {n_chars:d}, 0) + 1)"
    return F.expr(f"substr(text, {start_expr}, {n_chars:d}) AS text")


def sample_training_rows(df: DataFrame, max_rows: int) -> DataFrame:
    """Return up to ``max_rows`` rows with the lowest sampling scores.

    Prefilters to twice the target fraction, so the rows emitted are on the order of ``max_rows``
    in total rather than per task.
    """
    fraction = (
        2 * max_rows / max(df.select(F.approx_count_distinct("doc_id")).first()[0], 1)
    )
    return (
        df.filter(sampling_score() < fraction).orderBy(sampling_score()).limit(max_rows)
    )

"""Sequence packing for tokenized documents, splitting only those longer than one sequence.

The whole corpus is treated as one bin-packing problem. Spark computes a histogram of chunk lengths
(at most ``capacity`` rows), which is packed as described in ``complements``. Each chunk is then
assigned a position based on its rank among chunks of the same length.

Null or empty text yields one chunk containing only the end token; long texts yield as many chunks
as needed. Duplicate rows and null ids are packed normally. Chunks of equal length are assigned in
``doc_id`` order. Other columns do not affect the result, regardless of their names. Empty input
produces no sequences.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wingbeat.llm.complements import PackingPattern, plan_sequences
from wingbeat.llm.tasks import ColumnBatch, decode_texts, map_batches
from wingbeat.llm.vocabularies import ID_TYPE, encode_texts, broadcast_vocabulary
from wingbeat.operators.ordering import SortedRows
from wingbeat.operators.skew import lookup_join
from wingbeat.workspace import materialize

MAX_SEQUENCE_LENGTH = 4096
_CHUNK_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_SLOT_COLUMNS = [
    "length",
    "first_rank",
    "n_ranks",
    "first_sequence",
    "per_sequence",
    "first_offset",
]


def tokenize_into_chunks(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = MAX_SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split into chunks of up to ``capacity`` tokens.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``, which holds token ids as
    little-endian uint32. ``tokenizer_path`` points to a file in the ``tokenizers`` library format.
    """
    vocabulary = broadcast_vocabulary(docs.sparkSession, tokenizer_path)
    end_token = np.array(end_id, ID_TYPE).tobytes()
    bytes_per_token = ID_TYPE.itemsize

    def tokenize_batch(batch: pa.RecordBatch) -> Iterator[ColumnBatch]:
        row_indices, chunk_indices, chunks = [], [], []
        for row_index, ids in enumerate(
            encode_texts(vocabulary.value, decode_texts(batch["text"]))
        ):
            ids += end_token
            for chunk_index, start in enumerate(
                range(0, len(ids), capacity * bytes_per_token)
            ):
                row_indices.append(row_index)
                chunk_indices.append(chunk_index)
                chunks.append(ids[start : start + capacity * bytes_per_token])
        yield {
            "doc_id": batch["doc_id"].take(row_indices),
            "piece": chunk_indices,
            "start": [chunk_index * capacity for chunk_index in chunk_indices],
            "length": [len(chunk) // bytes_per_token for chunk in chunks],
            "ids": chunks,
        }

    return map_batches(
        docs.selectExpr("bigint(doc_id) AS doc_id", "text"),
        tokenize_batch,
        _CHUNK_SCHEMA,
    )


def pack_chunks(chunks: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and ``offset``, both zero-based and without gaps.

    ``chunks`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``. Other columns
    are passed through, so drop the token ids first if only the layout is needed.
    """
    materialized_chunks = materialize(chunks)
    histogram = dict(
        materialized_chunks.groupBy("length").count().limit(capacity + 1).collect()
    )
    if not all(length in range(1, capacity + 1) for length in histogram):
        raise ValueError(f"every piece must have from 1 to {capacity} tokens")
    slots = _build_slot_table(plan_sequences(histogram, capacity))

    rows = materialized_chunks.select(
        F.struct("*").alias("row"),
        "length",
        F.monotonically_increasing_id().alias("serial"),
    )
    ranked = SortedRows(
        rows, ["length"], ["row.doc_id", "row.piece", "serial"]
    ).numbered("rank")
    plan = chunks.sparkSession.createDataFrame(slots)
    packed_chunks = (
        lookup_join(ranked, plan, ["length"], n_lookup=len(slots))
        .withColumn("nth", F.expr("rank - first_rank"))
        .filter("nth >= 0 AND nth < n_ranks")
    )
    row = (
        F.col("row")
        .withField("sequence_id", F.expr("first_sequence + nth DIV per_sequence"))
        .withField("offset", F.expr("first_offset + nth % per_sequence * length"))
    )
    return packed_chunks.select(row.alias("row")).select("row.*")


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and source ``segments``."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "piece", "ids"))
    )
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
        .select(
            "sequence_id",
            F.expr(
                "aggregate(parts, X'', (ids, part) -> concat(ids, part.ids)) AS ids"
            ),
            F.transform("parts", lambda chunk: chunk.dropFields("ids")).alias(
                "segments"
            ),
        )
    )


def _build_slot_table(patterns: Sequence[PackingPattern]) -> pa.Table:
    """Map ranges of 1-based chunk ranks to sequences and offsets, per pattern and chunk length."""
    slots = []
    assigned_counts = Counter()
    first_sequence = 0
    for chunk_counts, n_sequences in patterns:
        offset = 0
        for length, n in sorted(chunk_counts.items(), reverse=True):
            slots.append(
                (
                    length,
                    assigned_counts[length] + 1,
                    n * n_sequences,
                    first_sequence,
                    n,
                    offset,
                )
            )
            assigned_counts[length] += n * n_sequences
            offset += n * length
        first_sequence += n_sequences
    return pa.table(
        list(np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T),
        names=_SLOT_COLUMNS,
    )

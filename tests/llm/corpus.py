"""Helpers for building small test corpora. All texts here are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import create_df

DOCUMENT_SCHEMA = {"doc_id": "bigint", "text": "string"}
BENCHMARK_SCHEMA = {"item_id": "bigint", "text": "string"}
# Names that collide with the operators' internal columns, and names that need quoting.
CONFLICTING_COLUMNS = [
    *(
        "row key body bucket page link kept shard depth n_bytes fingerprint own root".split()
    ),
    *(
        "id_part text_part words position size verdict spans score length offset".split()
    ),
    "two words",
    "dotted.name",
]


def create_documents_df(spark: SparkSession, records: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` pairs."""
    return create_df(spark, DOCUMENT_SCHEMA, records)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add the ``CONFLICTING_COLUMNS``, each with its own name as a literal value."""
    return docs.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def random_text(seed: int, n_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)
    )


def replace_words(text: str, *positions: int) -> str:
    """Replace the words at the given positions with placeholders."""
    return " ".join(
        f"edit{i}" if i in positions else word for i, word in enumerate(text.split())
    )


def read_sample_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as tuples, without using Spark."""
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    return list(zip(*arrow_table.to_pydict().values()))

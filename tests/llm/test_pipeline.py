from __future__ import annotations

import re

import pytest

import corpus_pipeline
from tests.builders import rows, write_parquet
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    CONFLICTING_COLUMNS,
    DOCUMENT_SCHEMA,
    replace_words,
    random_text,
)
from tests.plan_text import written_plans
from wingbeat.llm import queries, tasks
from wingbeat.workspace import materialize

CORPUS_SCHEMA = {
    **DOCUMENT_SCHEMA,
    "lang": "string",
    **dict.fromkeys(CONFLICTING_COLUMNS, "string"),
}
STORY = random_text(1, 900)
ITEM = random_text(2, 30)
# Synthetic data: every stage except the last drops at least one row.
DOCUMENTS = [
    (1, STORY, "aa"),
    (2, random_text(3, 3000, "uvwxyz"), "bb"),
    (2, random_text(3, 3000, "uvwxyz"), "bb"),
    (3, random_text(4, 50), None),
    (None, random_text(5, 50), "aa"),
    (10, None, "aa"),
    (11, "12 345", "aa"),
    (20, STORY.replace(" ", "\n "), "aa"),
    (30, replace_words(STORY, 899), "aa"),
    (40, f"{random_text(6, 80)} {ITEM} {random_text(7, 80)}", "aa"),
]


def write_corpus_dir(data_dir, records):
    write_parquet(data_dir / "documents.parquet", CORPUS_SCHEMA, records)
    write_parquet(data_dir / "benchmark.parquet", BENCHMARK_SCHEMA, [(1, ITEM)])
    return str(data_dir)


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    data_dir = write_corpus_dir(tmp_path, DOCUMENTS)
    docs, doc_ids_by_stage = queries.read(spark, data_dir, "documents"), []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == list(CORPUS_SCHEMA)
        docs = materialize(stage(spark, docs, data_dir))
        doc_ids_by_stage.append([row[0] for row in rows(docs)])
    assert doc_ids_by_stage == [
        [None, 1, 2, 2, 3, 20, 30, 40],
        [None, 1, 2, 3, 30, 40],
        [None, 1, 2, 3, 40],
        [None, 1, 2, 3],
        # Document 2 has 8,667 tokens, so it is split into three chunks.
        [None, 1, 2, 2, 2, 3],
    ]


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert rows(corpus_pipeline.run(spark, write_corpus_dir(tmp_path, []))) == []


@pytest.mark.parametrize(
    "query", [queries.exact_copies, queries.benchmark_contamination]
)
def test_exact_dedup_and_decontamination_run_entirely_in_jvm(spark, tmp_path, query):
    with written_plans() as plans:
        materialize(query(spark, write_corpus_dir(tmp_path, DOCUMENTS)))
    assert not re.search("Python|Pandas|Arrow|RDD|Cartesian|NestedLoop", "".join(plans))


def test_python_udfs_receive_long_texts_in_small_batches(spark):
    texts_df = spark.range(40, numPartitions=1).selectExpr(
        "repeat(string(id % 10), 1000000) AS text"
    )
    batch_size_col = tasks.apply_text_udf(
        spark, texts_df.text, lambda batch: [len(batch)] * len(batch), "int"
    )
    batch_sizes_df = tasks.map_batches(
        texts_df, lambda batch: [{"n": [len(batch)]}], "n int"
    )
    assert max(rows(texts_df.select(batch_size_col)) + rows(batch_sizes_df)) <= (3,)

"""Queries that run each operator with its production settings on a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wingbeat.llm import (
    captures,
    decontamination,
    exact_dedup,
    language,
    near_dedup,
    packing,
    secret_scan,
    sharding,
    toxicity,
    warc,
)
from wingbeat.llm.secret_patterns import PATTERNS
from wingbeat.workspace import make_scratch_folder

PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents held out from language ID training."""
    return F.expr("coalesce(crc32(string(doc_id)) % 5 = 0, false)")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find benchmark items in documents, with the position and closeness of each match."""
    return decontamination.find_contamination(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and its cluster, linked by Hamming distance <= 4."""
    clusters_df = near_dedup.find_near_duplicates(read(spark, data_dir, "documents"))
    return clusters_df.withColumn(
        "fingerprint", F.expr("lpad(lower(hex(fingerprint)), 16, '0')")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as WARC files, read them back and summarize each capture."""
    path = f"{make_scratch_folder(spark, 'archives')}/pages"
    warc.write_archives(read(spark, data_dir, "pages"), path)
    captures_df = captures.assemble_captures(
        warc.read_records(spark, path, with_payloads=False)
    )
    return captures.with_originals(captures_df).selectExpr(
        "bigint(metadata[0].fields['page-id']) AS page_id",
        "coalesce(original.response, response).payload_bytes AS payload_bytes",
        "coalesce(original.response, response).payload_digest AS payload_digest",
        "response.record_type",
        "bigint(original.metadata[0].fields['page-id']) AS refers_to",
        "requests[0].start_line AS request_line",
        "intact",
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's regex match counts, a digest of the regex spans, and all spans."""
    docs = read(spark, data_dir, "documents")
    tagger = secret_scan.fit_tagger(secret_scan.generate_weak_annotations(docs))
    regex_spans = F.filter("spans", lambda span: span.kind.isin(*PATTERNS))
    count_exprs = [
        f"bigint(size(filter(spans, s -> s.kind = '{kind}'))) n_{kind}"
        for kind in PATTERNS
    ]
    return secret_scan.find_secrets(docs, tagger).select(
        "doc_id",
        *map(F.expr, count_exprs),
        F.sha2(secret_scan.format_spans(regex_spans), 256).alias("base_sha256"),
        secret_scan.format_spans(F.col("spans")).alias("spans"),
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade each document's toxicity: 0 (non-toxic), 1 (toxic) or 2 (severely toxic).

    The labels are binary, so toxic examples are graded by their number of toxic features.
    """
    docs = read(spark, data_dir, "documents")
    labels = read(spark, data_dir, "labels").selectExpr("doc_id", "toxic AS grade")
    return toxicity.score_toxicity(
        docs, toxicity.fit_toxicity(docs, labels, split_top_grade=True)
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as shards of at most 64 MiB and return their shard assignments."""
    path = f"{make_scratch_folder(spark, 'shards')}/documents"
    return sharding.write_shards(read(spark, data_dir, "documents"), path)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document with the same whitespace-normalized text."""
    return exact_dedup.find_exact_duplicates(read(spark, data_dir, "documents"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk after packing into 4,096-token sequences."""
    return build_sequence_layout(read(spark, data_dir, "documents"))


def build_sequence_layout(docs: DataFrame) -> DataFrame:
    """Tokenize and pack ``docs``, replacing each chunk's token ids with their CRC32 checksum."""
    chunks_df = packing.tokenize_into_chunks(docs, PACKING_TOKENIZER, END_OF_DOCUMENT)
    return packing.pack_chunks(
        chunks_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag the documents held out from training."""
    docs = read(spark, data_dir, "documents")
    predictions_df = language.identify_languages(
        docs, language.learn_references(docs.filter(~is_held_out()))
    )
    return predictions_df.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )

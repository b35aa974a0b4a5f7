"""CLI for the corpus operators, which read Parquet input and write to a new directory."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence
from typing import get_type_hints

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from wingbeat.llm import (
    captures,
    chat,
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
from wingbeat.session import build_session
from wingbeat.sources.filesystem import require_paths_absent


def keep_languages(
    docs: DataFrame,
    labelled: DataFrame,
    output: str,
    only: str = "",
    min_score: float = language.DEFAULT_MIN_SCORE,
) -> None:
    """Filter documents to the languages in the labelled data, or to a subset such as en,de."""
    references = language.learn_references(labelled)
    target_languages = only.split(",") if only else None
    language.filter_by_language(
        docs, references, target_languages, min_score
    ).write.parquet(output)


def drop_copies(docs: DataFrame, output: str) -> None:
    """Deduplicate documents by exact text match."""
    exact_dedup.drop_exact_duplicates(docs).write.parquet(output)


def drop_near_copies(
    docs: DataFrame,
    output: str,
    shingle_words: int = near_dedup.SHINGLE_WORDS,
    max_distance: int = near_dedup.MAX_DISTANCE,
) -> None:
    """Drop near-duplicates by SimHash, keeping one document per cluster."""
    near_dedup.drop_near_duplicates(docs, shingle_words, max_distance).write.parquet(
        output
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    output: str,
    threshold: float = decontamination.Matching.threshold,
    radius: int = decontamination.Matching.radius,
) -> None:
    """Drop documents that contain a benchmark item."""
    config = decontamination.Matching(threshold=threshold, radius=radius)
    decontamination.drop_contaminated(docs, benchmark, config).write.parquet(output)


def redact_secrets(docs: DataFrame, output: str) -> None:
    """Redact passwords, keys and tokens in the documents."""
    tagger = secret_scan.fit_tagger(secret_scan.generate_weak_annotations(docs))
    secret_scan.redact_secrets(docs, tagger).write.parquet(output)


def grade_toxicity(docs: DataFrame, labels: DataFrame, output: str) -> None:
    """Fit a toxicity model on labels (doc_id, grade) and score every document."""
    toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).write.parquet(
        output
    )


def pack(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    output: str,
    capacity: int = packing.MAX_SEQUENCE_LENGTH,
) -> None:
    """Tokenize the documents and pack them into sequences."""
    chunks_df = packing.tokenize_into_chunks(docs, tokenizer, end_id, capacity)
    packing.assemble_sequences(packing.pack_chunks(chunks_df, capacity)).write.parquet(
        output
    )


def shard(docs: DataFrame, output: str, max_bytes: int = sharding.SHARD_BYTES) -> None:
    """Write the documents as size-limited shards, along with a shard index."""
    sharding.write_shards(docs, output, max_bytes)


def format_chats(turns: DataFrame, rank_file: str, output: str) -> None:
    """Tokenize conversations as prefix trees."""
    chat.format_as_trees(turns, rank_file).write.parquet(output)


def archive(pages: DataFrame, output: str) -> None:
    """Write web pages as WARC files."""
    warc.write_archives(pages, output)


def read_captures(archives: str, output: str) -> None:
    """Convert WARC files into a table with one row per capture."""
    records_df = warc.read_records(SparkSession.active(), archives)
    captures.assemble_captures(records_df).write.parquet(output)


_COMMANDS = (
    keep_languages,
    drop_copies,
    drop_near_copies,
    decontaminate,
    redact_secrets,
    grade_toxicity,
    pack,
    shard,
    format_chats,
    archive,
    read_captures,
)


def _build_parser() -> ArgumentParser:
    """Build the parser from the command signatures. Parameters with defaults become options."""
    parser = ArgumentParser(
        prog="wingbeat.llm", description="Training data from a text corpus."
    )
    parser.add_argument("--master", help="Spark master URL, if not set by spark-submit")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in _COMMANDS:
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        subparser.set_defaults(run=command)
        for name, parameter in inspect.signature(
            command, eval_str=True
        ).parameters.items():
            if parameter.annotation is DataFrame:
                subparser.add_argument(name, help="a Parquet table")
            elif parameter.default is parameter.empty:
                subparser.add_argument(name, type=parameter.annotation)
            else:
                option = f"--{name.replace('_', '-')}"
                subparser.add_argument(
                    option, type=parameter.annotation, default=parameter.default
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = _build_parser()
    args = vars(parser.parse_args(argv))
    command = args.pop("run")
    spark = build_session(master=args.pop("master"))
    table_params = [
        name for name, hint in get_type_hints(command).items() if hint is DataFrame
    ]
    try:
        require_paths_absent(spark, args["output"])
        command(
            **args | {name: spark.read.parquet(args[name]) for name in table_params}
        )
    except (AnalysisException, FileExistsError, FileNotFoundError, ValueError) as error:
        parser.exit(1, f"wingbeat.llm: {error}\n")

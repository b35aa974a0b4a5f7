from __future__ import annotations

import pytest

from tests.builders import write_parquet
from tests.llm.corpus import BENCHMARK_SCHEMA, DOCUMENT_SCHEMA, random_text
from wingbeat.llm import cli

# The credential and the chat turn are synthetic test data.
DOCUMENTS = [
    (1, random_text(1, 30), "aa"),
    (2, random_text(1, 30), "aa"),
    (3, "token=12345678 xyz xyz", "bb"),
]
TABLES = {
    "docs": ({**DOCUMENT_SCHEMA, "lang": "string"}, DOCUMENTS),
    "items": (BENCHMARK_SCHEMA, [(1, random_text(1, 20))]),
    "labels": ({"doc_id": "bigint", "grade": "int"}, [(1, 0), (3, 1)]),
    "pages": (
        {"page_id": "bigint", "url": "string", "html": "string"},
        [(1, "u", "<p>")],
    ),
    "turns": (
        {"conv_id": "bigint", "turn": "int", "role": "string", "text": "string"},
        [(7, 0, "user", "hello")],
    ),
}


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a CLI runner that expands ``@name`` to a table or directory under ``tmp_path``."""
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    for name, table in TABLES.items():
        write_parquet(tmp_path / name, *table)
    return lambda line: cli.main(
        [arg.replace("@", f"{tmp_path}/") for arg in line.split()]
    )


@pytest.mark.parametrize(
    ("lines", "column", "expected"),
    [
        (["keep-languages @docs @docs @out --only bb"], "doc_id", [3]),
        (
            ["shard @docs @s --max-bytes 200", "drop-copies @s/shards @out"],
            "doc_id",
            [1, 3],
        ),
        (["drop-near-copies @docs @out --max-distance 3"], "doc_id", [1, 3]),
        (["decontaminate @docs @items @out"], "doc_id", [3]),
        (
            ["redact-secrets @docs @out"],
            "text LIKE 'token=[SECRET] %'",
            [False, False, True],
        ),
        (["grade-toxicity @docs @labels @out"], "doc_id", [1, 2, 3]),
        (["pack @docs word_bpe_49k.json 1 @out"], "size(segments)", [3]),
        (["format-chats @turns byte_bpe_50k.tiktoken @out"], "tree_id", [7]),
        (
            ["archive @pages @warc", "read-captures @warc @out"],
            "string(response.payload)",
            ["<p>"],
        ),
    ],
)
def test_commands_write_expected_output(spark, tmp_path, run, lines, column, expected):
    for line in lines:
        run(line)
    actual = spark.read.parquet(str(tmp_path / "out")).selectExpr(column).collect()
    assert sorted(row[0] for row in actual) == expected


def test_exits_with_error_if_output_exists(run, capsys):
    with pytest.raises(SystemExit, match="1"):
        run("drop-copies @docs @items")
    assert "already exists" in capsys.readouterr().err

from __future__ import annotations

import pytest

from tests.builders import (
    csv_line,
    write_data_dir,
    numbered,
    to_tsv_line,
    write_text_dir,
    update,
    read_output_lines,
)
from tests.cases import ARTIST_TAGS, PLAYS, TRACKS, TWO_LEG_FLIGHTS
from wingbeat import cli
from wingbeat.sources import schemas


@pytest.fixture
def run(spark, tmp_path, monkeypatch, capsys):
    """Provide a CLI runner that expands ``@name`` to ``tmp_path/name`` and returns stdout."""
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    write_text_dir(tmp_path / "flights", ["cut short", *map(csv_line, TWO_LEG_FLIGHTS)])
    for name, records in {
        "plays": PLAYS,
        "tracks": TRACKS,
        "artist_tags": ARTIST_TAGS,
    }.items():
        write_text_dir(
            tmp_path / name,
            [to_tsv_line(schemas.TABLE_SCHEMAS[name], row) for row in records],
        )

    def run_command(line: str) -> str:
        cli.main([arg.replace("@", f"{tmp_path}/") for arg in line.split()])
        return capsys.readouterr().out

    return run_command


@pytest.mark.parametrize(
    ("line", "expected"),
    [
        ("two-leg @flights @out --end 2007-06", "22.5"),
        ("two-leg @flights @out --second-input @flights --start 2008-01", "4.0"),
        ("two-leg @flights @out --intermediate @pairs --dest SEA", "Average Delay\t"),
        (
            "top-genres @plays @tracks @artist_tags @out --count 1 --max-year 2011",
            "Pop\t18",
        ),
        (
            "top-genres-table @plays @tracks @artist_tags @out --count 1 --separator ;",
            "Pop;18",
        ),
    ],
)
def test_commands_write_expected_output(run, tmp_path, line, expected):
    run(line)
    assert read_output_lines(tmp_path / "out") == [expected]


@pytest.mark.parametrize(
    ("line", "expected"),
    [
        ("monthly-report @flights @out --year 2007", "(5, 70)"),
        ("ingest plays @plays @table", "S9"),
        ("quarantine @flights @clean @faulty", "cut short"),
        ("load-new-files @flights @state", "2008-06-01"),
    ],
)
def test_commands_print_expected_result(run, line, expected):
    assert expected in run(line)


def test_keyed_table_commands(run):
    assert "too short to have a key: 1" in run("keyed-load @flights @table")
    assert "(6, 80)" in run("keyed-report @table @out")


@pytest.mark.parametrize(
    ("lines", "expected"),
    [
        (["export @flights.parquet @out"], "80.0"),
        (
            [
                "store flights @flights.parquet @t",
                "upsert-flights @flight_updates.parquet @t",
            ],
            "77.0",
        ),
        (
            [
                "monthly-figures @s --flights @flights.parquet --updates @flight_updates.parquet"
            ],
            "77",
        ),
        (["store plays @plays.parquet @t", "merge-plays @plays @t monday"], "200"),
        (
            ["store tracks @tracks.parquet @t", "upsert-tracks @tracks @t @rejected"],
            "kept",
        ),
        (
            [
                "store-music @plays.parquet @tracks.parquet @artist_tags.parquet @s",
                "deliver-music @plays @tracks @artist_tags @s monday",
            ],
            "36",
        ),
        (["missed-connections @flights @out --dest SEA"], "n_stranded"),
        (["stream keyed-upsert @flight_updates*.parquet @s"], "77.0"),
        (["stream monthly-report @flights @state"], "80"),
        (["stream two-leg @flights*.parquet @state"], "22.5"),
        (
            [
                "stream-top-genres @tracks.parquet @artist_tags.parquet @plays*.parquet @state"
            ],
            "18",
        ),
    ],
)
def test_commands_on_parquet_tables(run, tmp_path, lines, expected):
    music_tables = {"plays": PLAYS, "tracks": TRACKS, "artist_tags": ARTIST_TAGS}
    updates = [update(1, None, delay=77.0)]
    write_data_dir(
        tmp_path,
        flights=numbered(TWO_LEG_FLIGHTS),
        flight_updates=updates,
        **music_tables,
    )
    assert f"{expected}|" in [run(line) for line in lines][-1]


def test_named_query_writes_parquet(spark, run, tmp_path, sample_dir):
    run(f"query top_genres {sample_dir} --output @out")
    assert spark.read.parquet(str(tmp_path / "out")).count() == 10


def test_existing_output_exits_with_error_message(run, capsys):
    with pytest.raises(SystemExit, match="1"):
        run("two-leg @flights @plays")
    assert "folder already exists" in capsys.readouterr().err

from __future__ import annotations

import pytest

from tests.builders import (
    create_df,
    rows,
    to_tsv_line,
    write_text_dir,
    make_track,
    read_output_lines,
)
from tests.cases import ARTIST_TAGS, PLAYS, TRACKS
from wingbeat.jobs import ingest, music_delivery, music_updates, top_genres
from wingbeat.sources import schemas
from wingbeat.sources.lines import read_lines
from wingbeat.sources.versioned import VersionedTable


@pytest.fixture
def folders(tmp_path):
    tables = {"plays": PLAYS, "tracks": TRACKS, "artist_tags": ARTIST_TAGS}
    return top_genres.MusicFolders(
        **{
            name: write_text_dir(
                tmp_path / name,
                [to_tsv_line(schemas.TABLE_SCHEMAS[name], r) for r in records],
            )
            for name, records in tables.items()
        }
    )


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")


def test_file_job_writes_sorted_top_genres_for_default_years(spark, folders, target):
    chart = top_genres.write_top_genres(spark, folders, target)
    assert rows(chart) == [(1, "Pop", 11), (2, "Rock", 6)]
    assert read_output_lines(target) == ["Pop\t11", "Rock\t6"]
    with pytest.raises(FileExistsError):
        top_genres.write_top_genres(spark, folders, target)


def test_file_job_applies_year_range_and_limit_and_breaks_ties_by_name(
    spark, folders, target
):
    top_genres.write_top_genres(
        spark, folders, target, min_year=1999, max_year=1999, k=1
    )
    assert read_output_lines(target) == ["Pop\t100"]


def test_table_job_appends_on_rerun(spark, folders, target):
    expected = [("Pop", 18), ("Rock", 6)]
    assert rows(top_genres.append_top_genres(spark, folders, target)) == expected
    assert rows(top_genres.append_top_genres(spark, folders, target)) == sorted(
        expected * 2
    )
    assert spark.table("music_tracks").count() == len(TRACKS)
    top_genres.drop_music_tables(spark)
    assert spark.catalog.listTables(pattern="music_*") == []
    assert spark.read.parquet(target).count() == 4


def test_ingest_overwrites_table_on_rerun(spark, folders, target):
    for _ in range(2):
        assert rows(ingest.ingest_plays(spark, folders.plays, target)) == PLAYS


def test_merge_plays_is_idempotent_per_delivery(
    spark, tmp_path, target, stopped_at_write
):
    initial_plays = [
        ("U1", "S1", 1),
        ("U1", "S1", 2),
        ("U1", "S2", 5),
        ("U1", "S3", 0),
        (None, "S1", 4),
    ]
    music_updates.store_play_totals(
        create_df(spark, schemas.PLAYS, initial_plays), target
    )
    delivery_dir = write_text_dir(
        tmp_path / "new", ["U1\tS1\t4", "U1\tS3\t1", "U1\tS3\t1", "U1\tS2\t-1"]
    )
    with stopped_at_write(1):
        music_updates.merge_plays(spark, delivery_dir, target, "monday")
    for _ in range(2):
        assert rows(
            music_updates.merge_plays(spark, delivery_dir, target, "monday")
        ) == [
            ("U1", "S1", 7, "updated"),
            ("U1", "S2", 5, "kept"),
            ("U1", "S3", 2, "inserted"),
        ]
    music_updates.merge_plays(spark, delivery_dir, target, "tuesday")
    totals = music_updates.merge_plays(spark, delivery_dir, target, "monday")
    assert rows(totals.select("song_id", "listen_count")) == [
        ("S1", 11),
        ("S2", 5),
        ("S3", 4),
    ]


def test_track_upsert_replaces_whole_rows_and_quarantines_invalid_lines(
    spark, tmp_path, target
):
    music_updates.store_tracks(create_df(spark, schemas.TRACKS, TRACKS[:3]), target)
    updated_track = {**TRACKS[1], "shs_2": "9", "artist_id": None}
    incoming_tracks = [
        TRACKS[0],
        make_track("T2", "superseded", "A2"),
        updated_track,
        make_track("T9", "S9", "A9"),
    ]
    invalid_lines = ["\t".join(schemas.TRACKS), "T8\tshort", "\t" * 13]
    input_dir = write_text_dir(
        tmp_path / "new",
        invalid_lines + [to_tsv_line(schemas.TRACKS, r) for r in incoming_tracks],
    )
    rejected_dir = str(tmp_path / "rejected")

    merged = music_updates.upsert_tracks(
        read_lines(spark, input_dir), target, rejected_dir
    )
    assert rows(merged.select("track_id", "artist_id", "shs_2", "merge_action")) == [
        ("T1", "A1", None, "kept"),
        ("T2", None, "9", "updated"),
        ("T3", "A1", None, "kept"),
        ("T9", "A9", None, "inserted"),
    ]
    assert [
        row[-1] for row in rows(VersionedTable(spark, rejected_dir).read())
    ] == invalid_lines
    first_run_rows = rows(merged.drop("merge_action"))
    rerun_result = music_updates.upsert_tracks(
        read_lines(spark, input_dir), target, rejected_dir
    )
    assert rows(rerun_result.drop("merge_action")) == first_run_rows


@pytest.fixture
def delivery(spark, target):
    """Initialize the three music tables and return a delivery that updates all of them."""
    initial_records = {"plays": PLAYS, "tracks": TRACKS, "artist_tags": ARTIST_TAGS}
    tables = {
        name: create_df(spark, schemas.TABLE_SCHEMAS[name], records)
        for name, records in initial_records.items()
    }
    music_delivery.store_music(**tables, state_dir=target)
    tracks = [
        make_track("T4", "S4", "A1"),
        make_track("T4", "S4", "A2", "1990"),
        make_track("T9", "S9", "A2"),
    ]
    lines_per_table = [
        ["U1\tS2\t-2", "U1\tS1\tmany", ""],
        [*(to_tsv_line(schemas.TRACKS, record) for record in tracks), "T2\ttoo short"],
        ["A1\tDub", "A2\t", "\tSka"],
    ]
    schema = {"line_id": "bigint", "line": "string"}
    return music_delivery.MusicLines(
        *(create_df(spark, schema, enumerate(lines)) for lines in lines_per_table)
    )


# A1 is now tagged only Dub, which counts S1's 3 plays once for each of its two tracks.
# Pop still includes A2: 5 - 2 plays for S2, plus 4 for S9.
EXPECTED_UPDATED_CHART = [
    ("Dub", None, 6, None, 2),
    ("Pop", 18, 7, 1, 1),
    ("Rock", 6, None, 2, None),
]


@pytest.mark.parametrize("write", [2, 5])
def test_apply_delivery_is_atomic_and_idempotent(
    spark, target, delivery, stopped_at_write, write
):
    tables = music_delivery.get_music_tables(spark, target)
    with stopped_at_write(write):
        music_delivery.apply_delivery(delivery, target, "monday")
    with pytest.raises(ValueError, match="monday was stopped"):
        music_delivery.apply_delivery(delivery, target, "tuesday")
    assert rows(tables.chart.read()) == [("Pop", 18, 18, 1, 1), ("Rock", 6, 6, 2, 2)]
    for _ in range(2):
        assert (
            rows(music_delivery.apply_delivery(delivery, target, "monday"))
            == EXPECTED_UPDATED_CHART
        )
    assert tables.plays.read().count() == len(PLAYS) + 2


def test_chart_compares_against_previous_delivery(target, delivery):
    for delivery_id in ("monday", "tuesday", "monday"):
        chart = music_delivery.apply_delivery(delivery, target, delivery_id)
    assert rows(chart) == [("Dub", 6, 6, 2, 1), ("Pop", 7, 5, 1, 2)]

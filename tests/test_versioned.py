from __future__ import annotations

import shutil
from unittest.mock import patch

import pytest

from tests.builders import create_df, rows
from wingbeat.sources import filesystem
from wingbeat.sources.versioned import IdempotencyKey, VersionedTable


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path / "table"), partition_by="part")


@pytest.fixture
def records(spark):
    return lambda *values: create_df(spark, {"part": "int", "name": "string"}, values)


def read_as_plain_parquet(table):
    return rows(table.spark.read.parquet(table.path).select("part", "name"))


def test_replace_atomically_overwrites_all_rows(table, records, stopped_at_write):
    table.replace(records((1, "old"), (2, "old")))
    with stopped_at_write(1):
        table.replace(records((3, "unfinished")))
    assert read_as_plain_parquet(table) == [(1, "old"), (2, "old")]
    table.replace(records((2, "new"), (None, "new")))
    assert (
        rows(table.read())
        == read_as_plain_parquet(table)
        == [(None, "new"), (2, "new")]
    )


def test_history_retains_recent_versions_and_expires_older_ones(
    spark, tmp_path, records
):
    table = VersionedTable(spark, str(tmp_path), history=2)
    snapshots = []
    for i in range(6):
        table.replace(records((i, "state")))
        snapshots.append(table.read())
    assert rows(snapshots[3]) == [(3, "state")]
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        f"version={n}" for n in (4, 5, 6)
    ]


def test_partition_update_does_not_rewrite_other_partitions(table, records):
    table.replace(records((1, "a"), (11, "b"), (2, "c")))
    table.update(
        lambda df: df.selectExpr("part", "upper(name) AS name"), partitions=[1]
    )
    table.update(lambda df: df.limit(0), partitions=[2])
    assert rows(table.read()) == read_as_plain_parquet(table) == [(1, "A"), (11, "b")]
    partition_dirs = {
        tuple(path.split("/")[-3:-1]) for path in table.read().inputFiles()
    }
    assert partition_dirs == {("version=1", "part=11"), ("version=2", "part=1")}


def test_append_skips_duplicate_idempotency_keys(table, records):
    for batch_id in (0, 0, 1, 0, 1):
        table.append(records((batch_id, "feed")), IdempotencyKey("feed", batch_id))
    table.append(records((0, "other")), IdempotencyKey("other"))
    assert rows(table.read()) == [(0, "feed"), (0, "other"), (1, "feed")]


def test_failed_write_leaves_table_unchanged_and_can_be_retried(table, records):
    table.replace(records((1, "a")))
    with pytest.raises(Exception, match="stopped"):
        table.update(
            lambda df: df.selectExpr("part", "name || raise_error('stopped') AS name"),
            IdempotencyKey("fix"),
        )
    assert rows(table.read()) == [(1, "a")]
    table.update(lambda df: df.selectExpr("part", "'b' AS name"), IdempotencyKey("fix"))
    assert rows(table.read()) == [(1, "b")]


def test_data_files_without_manifest_are_ignored(table, records):
    records((1, "half written")).write.parquet(f"{table.path}/version=1")
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()
    table.create_if_absent(records().schema)
    assert rows(table.read()) == []


def test_data_from_previous_run_is_archived_not_deleted(
    spark, tmp_path, table, records
):
    table.replace(records((1, "a")))
    existing_dir = shutil.copytree(table.path, tmp_path / "inherited")
    (existing_dir / "_notes.txt").write_text("someone's own file")
    table = VersionedTable(spark, str(existing_dir), partition_by="part")
    table.replace(records((1, "b")))
    table.append(records((1, "c")))
    table.append(records())
    assert read_as_plain_parquet(table) == [(1, "b"), (1, "c")]
    [archived_dir] = table.retired_folders()
    assert rows(spark.read.parquet(archived_dir)) == [("a", 1)]
    assert (existing_dir / "_notes.txt").exists()


def test_next_write_removes_orphan_files_after_failed_cleanup(table, records):
    table.replace(records((1, "a")))
    with patch.object(filesystem, "delete", side_effect=OSError), pytest.raises(
        OSError
    ):
        table.replace(records((1, "b")))
    table.append(records((1, "c")))
    assert read_as_plain_parquet(table) == [(1, "b"), (1, "c")]


def test_compaction_skips_already_compacted_directories(table, records):
    for i in range(6):
        table.append(records((1, str(i))))
        table.compact(max_folders=2)
    assert (
        table.n_folders(),
        table.read().count(),
        table.read_last_write().count(),
    ) == (2, 6, 3)


@pytest.mark.parametrize(("partition_by", "n_files"), [("part", 3), (None, 1)])
def test_compaction_preserves_rows_and_idempotency_keys(
    spark, tmp_path, records, partition_by, n_files
):
    table = VersionedTable(spark, str(tmp_path), partition_by)
    table.append(records((2, "once")))
    for batch_id in range(3):
        table.append(
            records((1, "often"), (None, "often")), IdempotencyKey("feed", batch_id)
        )
    before = rows(table.read())
    table.compact(max_folders=2)
    assert rows(table.read()) == before
    assert len(table.read().inputFiles()) == n_files
    assert table.holds(IdempotencyKey("feed", 2))

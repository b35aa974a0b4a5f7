from __future__ import annotations

from unittest.mock import Mock

import pytest

from wingbeat import workspace
from wingbeat.sources import filesystem


def mock_cluster_session(checkpoint_dir):
    session = Mock()
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get.return_value = checkpoint_dir
    return session


def test_cluster_uses_configured_checkpoint_dir():
    session = mock_cluster_session("/shared/checkpoints")
    workspace.get_shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("/shared/checkpoints")


def test_cluster_requires_configured_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(mock_cluster_session(None))


def test_configured_checkpoint_dir_overrides_existing_one(monkeypatch):
    monkeypatch.setattr(filesystem, "qualified", lambda _, path: f"file:{path}")
    session = mock_cluster_session("/shared/checkpoints")
    session.sparkContext.getCheckpointDir.return_value = "file:/one/machine"
    workspace.get_shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("/shared/checkpoints")


def test_local_session_does_not_require_configured_checkpoint_dir():
    session = mock_cluster_session(None)
    session.sparkContext.master = "local[2]"
    workspace.get_shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once()


def test_scratch_dirs_are_unique_and_under_checkpoint_dir(spark):
    first_dir, second_dir = (
        workspace.make_scratch_folder(spark, "work") for _ in range(2)
    )
    assert first_dir != second_dir
    assert first_dir.startswith(spark.sparkContext.getCheckpointDir())


def test_make_temporary_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        filesystem.make_temporary_folder(spark, str(tmp_path))


@pytest.mark.parametrize("n_rows", [0, 100])
def test_checkpoint_metrics_count_each_row_once(spark, n_rows):
    shuffled_df = spark.range(100).filter(f"id < {n_rows}").distinct()
    result, metrics = workspace.checkpoint_with_metrics(
        shuffled_df, n="count(*)", top="max(id)"
    )
    assert metrics == {"n": n_rows, "top": n_rows - 1 if n_rows else None}
    assert result.count() == n_rows

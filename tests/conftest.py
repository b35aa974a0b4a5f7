from __future__ import annotations

import itertools
import os
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from unittest.mock import patch

import pytest

from tests.awkward import generate_edge_case_tables
from tests.builders import write_data_dir
from tests.settings import LARGE_SCALE_CONF, changed_settings
from wingbeat.session import build_session
from wingbeat.sources import filesystem

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
    }
    session = build_session("wingbeat-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01/"
        )
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_data_dir(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(changed_settings(spark, settings))


@pytest.fixture
def as_if_large(configure):
    configure(LARGE_SCALE_CONF)


@pytest.fixture
def stopped_at_write():
    """Return a context manager that fails the job between writing and publishing its n-th table."""

    @contextmanager
    def fail_at_write(write_number: int) -> Iterator[None]:
        call_counter = itertools.count(1)
        original_publish = filesystem.publish_note

        def publish_or_fail(*args) -> None:
            if next(call_counter) == write_number:
                raise RuntimeError("stopped for the test")
            original_publish(*args)

        with patch.object(filesystem, "publish_note", publish_or_fail):
            with pytest.raises(Exception, match="stopped for the test"):
                yield

    return fail_at_write

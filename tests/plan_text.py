"""Helpers for inspecting Spark physical plans and their shuffles."""

from __future__ import annotations

import io
import re
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter


def get_formatted_plan(df: DataFrame) -> str:
    """Return the formatted plan with Spark's expression IDs stripped from column names."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return re.sub(r"#\d+L?", "", buffer.getvalue())


def _collect_shuffle_exchanges(df: DataFrame) -> list:
    """Execute ``df`` and return the shuffle exchanges in its final physical plan."""

    def find_exchanges(node) -> list:
        if node.nodeName().endswith("QueryStage"):
            return find_exchanges(node.plan())
        children = node.children()
        exchanges = [
            exchange
            for i in range(children.size())
            for exchange in find_exchanges(children.apply(i))
        ]
        return [*exchanges, node] if node.nodeName() == "Exchange" else exchanges

    df.collect()
    return find_exchanges(df._jdf.queryExecution().executedPlan().executedPlan())


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the total number of shuffle records written."""
    return sum(
        node.metrics().apply("shuffleRecordsWritten").value()
        for node in _collect_shuffle_exchanges(df)
    )


def get_shuffle_schemas(df: DataFrame) -> list[str]:
    """Execute ``df`` and return the schema of each shuffle as ``struct<name:type,...>``."""
    return [node.schema().simpleString() for node in _collect_shuffle_exchanges(df)]


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the plans of all Parquet writes, including those of intermediate results."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_and_write(writer: DataFrameWriter, *args, **options) -> None:
        plans.append(get_formatted_plan(writer._df))
        original_write(writer, *args, **options)

    with patch.object(DataFrameWriter, "parquet", capture_and_write):
        yield plans

"""Delimited text output."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def to_delimited_line(columns: list[str], sep: str = "\t") -> Column:
    """Concatenate the columns into one unquoted delimited line, with nulls as empty fields."""
    fields = F.array(*[F.col(name).cast("string") for name in columns])
    return F.array_join(fields, sep, null_replacement="").alias("value")


def write_delimited(df: DataFrame, path: str, sep: str = "\t") -> None:
    """Write one delimited line per row to a new directory.

    Reading the files in name order preserves row order, for up to 100,000 partitions.
    """
    df.select(to_delimited_line(df.columns, sep)).write.mode("errorifexists").text(path)

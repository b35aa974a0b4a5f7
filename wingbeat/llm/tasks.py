"""Helpers for running NumPy code on Arrow batches inside Spark tasks."""

from __future__ import annotations

import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import chain
from pathlib import Path
from threading import Lock
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

ColumnBatch = Mapping[str, object]
_Source = TypeVar("_Source")
_Model = TypeVar("_Model")

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 << 20
_WORKER_MODEL_CACHE: dict[object, object] = {}
_LIBRARY_DIR = Path(__file__).resolve().parents[1]
_SHIP_LIBRARY_LOCK = Lock()


def map_batches(
    df: DataFrame,
    transform: Callable[[pa.RecordBatch], Iterable[ColumnBatch]],
    schema: str,
) -> DataFrame:
    """Map each Arrow batch of ``df`` to zero or more batches, given as name-to-column mappings."""
    return map_partitions(
        df, lambda batches: chain.from_iterable(map(transform, batches)), schema
    )


def map_partitions(
    df: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterable[ColumnBatch]],
    schema: str,
) -> DataFrame:
    """Like ``map_batches``, but for transforms that keep state across a partition's batches."""
    _prepare_session(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in transform(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(run, schema)


def apply_text_udf(
    spark: SparkSession,
    text: Column,
    transform: Callable[[list[str]], object],
    result_type: str,
) -> Column:
    """Apply ``transform`` to ``text`` as a vectorized Arrow UDF that returns one value per row.

    Nulls are passed as empty strings, and invalid UTF-8 bytes as replacement characters.
    """
    _prepare_session(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def run(texts: pa.Array) -> pa.Array:
        return pa.array(transform(decode_texts(texts)), arrow_type)

    return F.arrow_udf(run, result_type)(text)


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode an Arrow column, converting nulls to empty strings and replacing invalid UTF-8."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    return [text.decode(errors="replace") if text else "" for text in encoded]


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of an Arrow list column and the length of each list."""
    return lists.flatten().to_numpy(), lists.value_lengths().to_numpy().astype(np.int64)


def get_worker_model(build: Callable[[_Source], _Model], source: _Source) -> _Model:
    """Return ``build(source)``, cached on the worker until a different model is requested.

    Workers are reused across jobs, so per-operator caches would accumulate over a pipeline.
    """
    if (build, source) not in _WORKER_MODEL_CACHE:
        _WORKER_MODEL_CACHE.clear()
        _WORKER_MODEL_CACHE[build, source] = build(source)
    return _WORKER_MODEL_CACHE[build, source]


def _prepare_session(spark: SparkSession) -> None:
    """Ship the library to executors and set a small Arrow batch size unless already configured.

    The JVM and the Python worker each hold several copies of a batch, all off-heap.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Zip and ship the library once, like ``--py-files``, if imported from a source directory."""
    archive = Path(
        SparkFiles.getRootDirectory(), "outgoing", f"{_LIBRARY_DIR.name}-tasks.zip"
    )
    with _SHIP_LIBRARY_LOCK:
        if archive.exists() or not _LIBRARY_DIR.is_dir():
            return
        archive.parent.mkdir(exist_ok=True)
        with zipfile.ZipFile(archive, "w", strict_timestamps=False) as zip_file:
            for source in sorted(_LIBRARY_DIR.rglob("*.py")):
                zip_file.write(source, source.relative_to(_LIBRARY_DIR.parent))
        spark.sparkContext.addPyFile(str(archive))

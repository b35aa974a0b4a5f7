"""Builders for small test inputs. All flights, songs and listeners here are synthetic."""

from __future__ import annotations

import datetime
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from wingbeat.sources import schemas
from wingbeat.sources.schemas import Schema

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def _to_arrow_table(schema: Schema, records: Iterable[dict | tuple]) -> pa.Table:
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema, row)) for row in records
    ]
    fields = [(name, _ARROW_TYPES[dtype]) for name, dtype in schema.items()]
    return pa.Table.from_pylist(row_dicts, pa.schema(fields))


def create_df(
    spark: SparkSession, schema: Schema, records: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    return spark.createDataFrame(_to_arrow_table(schema, records))


def write_parquet(path: Path, schema: Schema, records: Iterable[dict | tuple]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(schema, records), path)


def write_data_dir(data_dir: Path, **tables: Sequence[dict | tuple]) -> str:
    """Write all tables to a data directory and return its path. Omitted tables are empty."""
    for name, schema in schemas.TABLE_SCHEMAS.items():
        write_parquet(data_dir / f"{name}.parquet", schema, tables.get(name, []))
    return str(data_dir)


def make_flight(
    origin="ORD", dest="ATL", dep=800, arr=1000, delay=0.0, day="2008-03-01", **fields
):
    """Build a completed flight record with its date fields derived from ``day``."""
    date = datetime.date.fromisoformat(day)
    return {
        "flight_year": date.year,
        "flight_month": date.month,
        "flight_day": date.day,
        "flight_date": date,
        "carrier": "QZ",
        "flight_num": "1",
        "origin": origin,
        "dest": dest,
        "dep_time": dep,
        "arr_time": arr,
        "arr_delay": delay,
        "cancelled": 0.0,
        "diverted": 0.0,
        **fields,
    }


def update(update_id: int, sent_at: str | None, **fields) -> dict:
    """Build an update record for ``make_flight(**fields)``, treating ``sent_at`` as UTC."""
    sent_ts = sent_at and datetime.datetime.fromisoformat(sent_at).replace(
        tzinfo=datetime.UTC
    )
    return {"update_id": update_id, "sent_at": sent_ts, **make_flight(**fields)}


def numbered(flights: Iterable[dict]) -> list[dict]:
    return [
        {"record_id": record_id, **row}
        for record_id, row in enumerate(flights, start=1)
    ]


def create_flights_df(spark: SparkSession, flights: Iterable[dict]) -> DataFrame:
    """Create a flights DataFrame with sequential record IDs starting at 1."""
    return create_df(spark, schemas.FLIGHTS, numbered(flights))


def csv_line(record: dict, width: int = 55, **raw: str) -> str:
    """Serialize a flight as a CSV line. ``raw`` overrides fields with text written verbatim."""
    cells = [""] * max(width, schemas.FLIGHT_FULL_WIDTH)
    cells[12] = '"Lake ""North"", IL"'
    for position, (name, dtype) in (
        schemas.FLIGHT_POSITIONS | schemas.TIMETABLE_POSITIONS
    ).items():
        value = record.get(name)
        if name in raw:
            cells[position] = raw[name]
        elif value is not None:
            template = {"string": '"{}"', "double": "{:.2f}"}.get(dtype, "{}")
            cells[position] = (
                f'"{value:04d}"' if name.endswith("_time") else template.format(value)
            )
    return ",".join(cells[:width])


def make_track(track_id, song_id, artist_id, release_year="2005", **fields) -> dict:
    ids = {"track_id": track_id, "song_id": song_id, "artist_id": artist_id}
    return {**ids, "release_year": release_year, **fields}


def to_tsv_line(schema: Schema, record: dict | tuple) -> str:
    values = (
        [record.get(name) for name in schema] if isinstance(record, dict) else record
    )
    return "\t".join("" if value is None else str(value) for value in values)


def write_text_dir(
    directory: Path, lines: Iterable[str], name: str = "input.txt"
) -> str:
    """Write the lines to a text file in ``directory`` and return the directory path."""
    directory.mkdir(parents=True, exist_ok=True)
    (directory / name).write_text(
        "".join(f"{line}\n" for line in lines), encoding="utf-8"
    )
    return str(directory)


def read_output_lines(output_dir: Path | str) -> list[str]:
    """Read the lines of all part files under ``output_dir``, in path order."""
    parts = sorted(Path(output_dir).rglob("part-*"))
    return [
        line
        for part in parts
        for line in part.read_text(encoding="utf-8").split("\n")[:-1]
    ]


def rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as sorted tuples, nulls first."""
    collected = [tuple(row) for row in df.collect()]
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )

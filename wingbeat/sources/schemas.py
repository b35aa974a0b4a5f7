"""Column names and types for every input. Schemas are declared explicitly, never inferred."""

from __future__ import annotations

from collections.abc import Mapping

Schema = Mapping[str, str]
PositionalSchema = Mapping[int, tuple[str, str]]

# Flight CSV fields used by the jobs, keyed by zero-based position.
FLIGHT_POSITIONS: PositionalSchema = {
    0: ("flight_year", "int"),
    2: ("flight_month", "int"),
    3: ("flight_day", "int"),
    5: ("flight_date", "date"),
    6: ("carrier", "string"),
    10: ("flight_num", "string"),
    11: ("origin", "string"),
    17: ("dest", "string"),
    24: ("dep_time", "int"),
    35: ("arr_time", "int"),
    37: ("arr_delay", "double"),
    41: ("cancelled", "double"),
    43: ("diverted", "double"),
}
FLIGHT_FIELDS: Schema = dict(FLIGHT_POSITIONS.values())
FLIGHT_POSITION_OF = {
    name: position for position, (name, _) in FLIGHT_POSITIONS.items()
}
# Minimum field count for a line to contain every field the jobs use.
FLIGHT_MIN_WIDTH = max(FLIGHT_POSITIONS) + 1
FLIGHT_FULL_WIDTH = 55
# Scheduled times and deviations (actual minus scheduled, in minutes), not in the typed table.
TIMETABLE_POSITIONS: PositionalSchema = {
    23: ("planned_dep", "int"),
    25: ("dep_shift", "double"),
    34: ("planned_arr", "int"),
    36: ("arr_shift", "double"),
}

FLIGHTS: Schema = {"record_id": "bigint", **FLIGHT_FIELDS}
FLIGHT_UPDATES: Schema = {
    "update_id": "bigint",
    "sent_at": "timestamp",
    **FLIGHT_FIELDS,
}

# Schemas of the three tab-separated music files, in field order.
PLAYS: Schema = {"user_id": "string", "song_id": "string", "listen_count": "int"}
ARTIST_TAGS: Schema = {"artist_id": "string", "genre": "string"}
TRACKS: Schema = {
    "track_id": "string",
    "song_title": "string",
    "song_id": "string",
    "release_title": "string",
    "artist_id": "string",
    "artist_mbid": "string",
    "artist_name": "string",
    "duration": "string",
    "artist_familiarity": "string",
    "artist_hotness": "string",
    "release_year": "string",
    "digital_id": "string",
    "shs_1": "string",
    "shs_2": "string",
}
# Track fields used by the genre jobs, keyed by zero-based position.
TRACK_POSITIONS: PositionalSchema = {
    0: ("track_id", "string"),
    1: ("song_title", "string"),
    2: ("song_id", "string"),
    4: ("artist_id", "string"),
    10: ("release_year", "int"),
}

# Raw text, one row per line, numbered in arrival order.
LINES: Schema = {"line_id": "bigint", "source_file": "string", "line": "string"}

TABLE_SCHEMAS: Mapping[str, Schema] = {
    "flights": FLIGHTS,
    "flight_updates": FLIGHT_UPDATES,
    "plays": PLAYS,
    "tracks": TRACKS,
    "artist_tags": ARTIST_TAGS,
    "flight_lines": LINES,
    "play_lines": LINES,
    "track_lines": LINES,
    "tag_lines": LINES,
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {type_name}" for name, type_name in schema.items())

"""Random tables dominated by edge cases: nulls, ties, duplicates, hot keys and malformed lines.

All data here, including the deliberately corrupted text, is synthetic.
"""

from __future__ import annotations

import random

from tests.builders import (
    csv_line,
    make_flight,
    numbered,
    to_tsv_line,
    make_track,
    update,
)
from wingbeat.sources import schemas

_AIRPORT_CODES = (
    ["ORD"] * 4
    + ["JFK"] * 4
    + ["ATL"] * 5
    + ["DEN"] * 3
    + ["SEA", "ord", "JFK ", "", None]
)
_FLIGHT_DATES = ["2008-03-01"] * 5 + [
    "2008-03-02",
    "2008-02-29",
    "2007-12-31",
    "2008-01-01",
] * 2
_FLIGHT_DATES += [
    "2007-03-01",
    "2007-05-31",
    "2007-06-01",
    "2008-05-31",
    "2008-06-01",
    "2008-10-09",
]
_HHMM_TIMES = [
    0,
    1,
    30,
    255,
    256,
    800,
    801,
    1023,
    1024,
    1200,
    1275,
    2000,
    2001,
    2359,
    2400,
    9999,
]
_HHMM_TIMES += [-5, 2**31 - 1, -(2**31), None]
_DELAYS = [0.0, 0.0, 0.0, 1.0, -1.0, -16.0, 14.0, 15.0, 15.0, 45.0, 1500.0, None]
_FLAGS = [0.0] * 14 + [1.0, 2.0, None]
# The last two sort in opposite order by code point and by UTF-16 code unit.
_EDGE_CASE_NAMES = ["", " ", "A;2008;3", 'q"z', "～", "\U0001f3b6"]
_CARRIERS = (
    ["QZ"] * 12 + ["XV"] * 4 + ["qz", None, "", "A;2008;3", *_EDGE_CASE_NAMES[-2:]]
)
_NUMERIC_FIELDS = [
    name for name, dtype in schemas.FLIGHT_FIELDS.items() if dtype in ("int", "double")
]
_NUMERIC_STRINGS = [
    "NA",
    "?",
    '"12:30"',
    " 3 ",
    "+3",
    "03",
    "1e1",
    "0",
    "0.0",
    "1",
    "-0.50",
    '""',
]
_NUMERIC_STRINGS += ["NaN", "1d", "٣", "3.", " 2008", "\t3"]
_DATE_STRINGS = ["3/1/2008"] * 6 + [
    "2008-02-30",
    "2008-3-1",
    "2008-03-01 ",
    "0000-01-01",
]
_DATE_STRINGS += ["a\tb", " "]
_SENT_TIMESTAMPS = [
    None,
    "2008-03-01T00:00:00",
    "2008-03-08T23:59:59.999999",
    "2008-03-09T00:00:00",
]
_SENT_TIMESTAMPS += ["2008-04-30T23:30:00", "1969-12-31T23:59:59.5"]
_YEARS = [
    "1999",
    "2000",
    "2000",
    "2005",
    " 2005 ",
    "+02007",
    "2010",
    "2011",
    "0",
    "-3",
    "n/a",
]
_YEARS += ["200?", "2005.0", "99999999999", "", None]
_GENRES = ["pop", "Pop", " POP ", "folk rock", "folk  rock", "Été", "été"]
_GENRES += ['"old" style', r"\N", "dub", "ska", None, *_EDGE_CASE_NAMES]


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    """Generate records for all nine tables, in the format ``write_data_dir`` expects."""
    rng = random.Random(seed)
    updates = [
        update(i, rng.choice(_SENT_TIMESTAMPS), **_random_flight(rng))
        for i in range(300)
    ]
    return {
        "flights": numbered(make_flight(**_random_flight(rng)) for _ in range(2500)),
        "flight_updates": updates + rng.choices(updates, k=60),
        "plays": [_random_play(rng) for _ in range(700)],
        "tracks": [_random_track(rng, i) for i in range(120)],
        "artist_tags": [_random_tag(rng) for _ in range(110)],
        "flight_lines": _generate_line_records(
            rng, [_random_flight_line(rng) for _ in range(2500)]
        ),
        "play_lines": _generate_tsv_lines(
            rng, schemas.PLAYS, [_random_play(rng) for _ in range(400)]
        ),
        "track_lines": _generate_tsv_lines(
            rng,
            schemas.TRACKS,
            [_random_track(rng, rng.randrange(80, 160)) for _ in range(120)],
        ),
        "tag_lines": _generate_tsv_lines(
            rng, schemas.ARTIST_TAGS, [_random_tag(rng) for _ in range(90)]
        ),
    }


def _random_flight(rng: random.Random) -> dict:
    fields = {
        "origin": rng.choice(_AIRPORT_CODES),
        "dest": rng.choice(_AIRPORT_CODES),
        "dep": rng.choice([*_HHMM_TIMES, *rng.sample(range(2400), 20)]),
        "arr": rng.choice([*_HHMM_TIMES, *rng.sample(range(2400), 20)]),
        "delay": rng.choice(_DELAYS),
        "day": rng.choice(_FLIGHT_DATES),
        "carrier": rng.choice(_CARRIERS),
        "flight_num": rng.choice(["1", "1", "1", "2", "", None]),
        "cancelled": rng.choice(_FLAGS),
        "diverted": rng.choice(_FLAGS),
    }
    if rng.random() < 0.15:
        invalid_value = rng.choice([0, 13, None])
        fields[rng.choice(["flight_month", "flight_year", "flight_day"])] = (
            invalid_value
        )
    if rng.random() < 0.04:
        fields["flight_date"] = None
    return fields


def _random_flight_line(rng: random.Random) -> str:
    raw = {}
    if rng.random() < 0.3:
        raw[rng.choice(_NUMERIC_FIELDS)] = rng.choice(_NUMERIC_STRINGS)
    if rng.random() < 0.2:
        raw["flight_date"] = rng.choice(_DATE_STRINGS)
    record = make_flight(**_random_flight(rng))
    width = rng.choice([55] * 12 + [17, 18, 43, 44, 60])
    line = csv_line(
        record | _random_timetable(random.Random(repr(record))), width, **raw
    )
    return line[: rng.randrange(len(line))] if rng.random() < 0.15 else line


def _random_timetable(rng: random.Random) -> dict:
    hhmm_times = [*range(0, 2401, 100), 1275, None]
    minutes = [0, 0, 60, 120, 600, -60, 0.5, None]
    return {
        name: rng.choice(hhmm_times if dtype == "int" else minutes)
        for name, dtype in schemas.TIMETABLE_POSITIONS.values()
    }


def _random_skewed_id(rng: random.Random, prefix: str, n_ids: int) -> str | None:
    """Return a random ID, skewed so that one hot key makes up about a quarter of the values."""
    uniform_ids = [f"{prefix}{rng.randrange(n_ids)}" for _ in range(12)]
    return rng.choice(
        [*uniform_ids, *[f"{prefix}0"] * 5, f"{prefix.lower()}0", "", None]
    )


def _random_play(rng: random.Random) -> tuple:
    count = rng.choice([1, 1, 1, 1, 2, 2, 5, 0, -1, 2**31 - 1, None])
    return _random_skewed_id(rng, "U", 25), _random_skewed_id(rng, "S", 90), count


def _random_track(rng: random.Random, index: int) -> dict:
    return make_track(
        f"T{index}",
        _random_skewed_id(rng, "S", 80),
        _random_skewed_id(rng, "A", 45),
        rng.choice(_YEARS),
        song_title=rng.choice(['"Open quote', "back\\", " padded ", None]),
        artist_name=rng.choice([*_EDGE_CASE_NAMES, None]),
        artist_mbid=rng.choice([None, None, "", f"S{rng.randrange(80)}"]),
    )


def _random_tag(rng: random.Random) -> tuple:
    return _random_skewed_id(rng, "A", 35), rng.choice(_GENRES)


def _generate_tsv_lines(
    rng: random.Random, schema: schemas.Schema, records: list
) -> list[tuple]:
    lines = ["\t".join(schema), "\t\t", "#comment\tS0\t3"]
    for line in (to_tsv_line(schema, record) for record in records):
        truncated = line.rpartition("\t")[0]
        malformed = [
            truncated,
            f"{line}\tmore",
            f"{truncated}\t{rng.choice(_NUMERIC_STRINGS)}",
            f"\t{line}",
        ]
        lines.append(rng.choice(malformed) if rng.random() < 0.2 else line)
    return _generate_line_records(rng, lines)


def _generate_line_records(rng: random.Random, lines: list[str]) -> list[tuple]:
    filenames = ["a.csv", "a.csv", "b c+d%20.csv", "_x=1.csv", "007", "é.txt"]
    all_lines = [*lines, "", "   ", *rng.choices(lines, k=20)]
    return [(i * 3, rng.choice(filenames), line) for i, line in enumerate(all_lines)]

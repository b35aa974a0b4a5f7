"""Predicates, row keys and time arithmetic for flight records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

YearMonth = tuple[int, int]

# Composite key that identifies a flight, in row key order.
KEY_FIELDS = (
    "carrier",
    "flight_year",
    "flight_month",
    "flight_day",
    "flight_num",
    "origin",
    "dest",
)
KEY_SEPARATOR = ";"
# The fields that a correction may change.
VALUE_FIELDS = (
    "flight_date",
    "dep_time",
    "arr_time",
    "arr_delay",
    "cancelled",
    "diverted",
)

MINUTES_PER_DAY = 24 * 60


def is_flown() -> Column:
    """Match non-cancelled flights, including diverted ones. A null ``cancelled`` does not match."""
    return F.expr("cancelled != 1")


def is_completed() -> Column:
    """Match flights that were neither cancelled nor diverted. Null flags do not match."""
    return F.expr("cancelled != 1 AND diverted != 1")


def has_calendar_month() -> Column:
    """Match records with a non-null year and a month from 1 to 12."""
    return F.expr("flight_year IS NOT NULL AND flight_month BETWEEN 1 AND 12")


def is_in_month_range(start: YearMonth, end: YearMonth) -> Column:
    """Match records whose reported year and month are between ``start`` and ``end``, inclusive.

    Uses plain comparisons to allow predicate pushdown to the file scan.
    """
    (start_year, start_month), (end_year, end_month) = start, end
    return F.expr(
        f"flight_month IS NOT NULL AND flight_year BETWEEN {start_year:d} AND {end_year:d}"
        f" AND (flight_year > {start_year:d} OR flight_month >= {start_month:d})"
        f" AND (flight_year < {end_year:d} OR flight_month <= {end_month:d})"
    )


def row_key(*fields: Column) -> Column:
    """Concatenate ``fields`` (default: ``KEY_FIELDS``) into a key. Nulls become empty strings."""
    return F.array_join(
        F.array(*[field.cast("string") for field in fields or map(F.col, KEY_FIELDS)]),
        KEY_SEPARATOR,
        null_replacement="",
    )


def extract_key_field(key: Column | str, field_name: str) -> Column:
    """Extract one of ``KEY_FIELDS`` from a row key as a string."""
    key_prefix = F.substring_index(key, KEY_SEPARATOR, KEY_FIELDS.index(field_name) + 1)
    return F.substring_index(key_prefix, KEY_SEPARATOR, -1)


def key_period(key: Column | str) -> Column:
    """Return the ``yyyymm`` period of a row key, or 0 if its year or month is invalid."""
    year = extract_key_field(key, "flight_year").try_cast("int")
    month = extract_key_field(key, "flight_month").try_cast("int")
    return F.when(
        year.between(1900, 2099) & month.between(1, 12), year * 100 + month
    ).otherwise(0)


def date_to_period(date_col: Column | str) -> Column:
    """Convert a date to its ``yyyymm`` period."""
    return F.year(date_col) * 100 + F.month(date_col)


def minute_of_day(clock: str) -> Column:
    """Convert an ``hhmm`` column to minutes since midnight (0 to 1440), or null if invalid."""
    return F.expr(
        f"IF({clock} BETWEEN 0 AND 2400 AND {clock} % 100 < 60,"
        f" {clock} DIV 100 * 60 + {clock} % 100, NULL)"
    )

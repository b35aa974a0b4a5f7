from __future__ import annotations

import csv
import datetime
import random

import pytest

from tests.builders import make_flight, create_flights_df, create_df
from wingbeat.functions import flights, parsing, report


def evaluate_expression(spark, expression, values, data_type="string"):
    input_df = create_df(spark, {"value": data_type}, [(value,) for value in values])
    return [row[0] for row in input_df.select(expression).collect()]


def assert_function_outputs(spark, function, cases, data_type="string"):
    assert (
        dict(
            zip(cases, evaluate_expression(spark, function("value"), cases, data_type))
        )
        == cases
    )


def test_to_int(spark):
    valid_cases = {"0830": 830, " -7 ": -7, "+3": 3, "2147483647": 2**31 - 1}
    invalid_inputs = [
        "",
        "1.0",
        "1,204",
        "12:30",
        "2147483648",
        "\t3",
        "٣",
        "- 1",
        None,
    ]
    assert_function_outputs(
        spark, parsing.to_int, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_to_number(spark):
    valid_cases = {"12.00": 12.0, "0": 0.0, " -2.5": -2.5}
    invalid_inputs = ["", "NA", "--", "1e3", "NaN", "Infinity", "1d", "0x10", None]
    assert_function_outputs(
        spark, parsing.to_number, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_to_day(spark):
    invalid_inputs = [
        "2007-02-29",
        "9/1/2007",
        "2008-3-1",
        "2008",
        "2008-03-01T10",
        "0000-01-01",
    ]
    cases = {"2008-02-29": datetime.date(2008, 2, 29)} | dict.fromkeys(invalid_inputs)
    assert_function_outputs(spark, parsing.to_day, cases)


def test_csv_cells(spark):
    cases = {
        "": [""],
        "a,": ["a", ""],
        '"a,b", c ': ["a,b", " c "],
        '"",""""': ["", '"'],
        '"a\\",b': ["a\\", "b"],
        'a,"open, to the end': ["a", "open, to the end"],
        'a,"': ["a", ""],
    }
    assert_function_outputs(spark, parsing.csv_cells, cases)


def test_csv_cells_matches_python_csv_reader_on_truncated_lines(spark):
    rng = random.Random(3)

    def make_random_field() -> str:
        text = "".join(rng.choices('a, "\\é', k=rng.randrange(4)))
        return '"' + text.replace('"', '""') + '"' if set(text) & set(',"') else text

    full_lines = [",".join(make_random_field() for _ in range(5)) for _ in range(60)]
    lines = [line[:end] for line in full_lines for end in range(1, len(line) + 1)]
    expected = [next(csv.reader([line])) for line in lines]
    assert evaluate_expression(spark, parsing.csv_cells("value"), lines) == expected


def test_row_key_preserves_null_field_positions(spark):
    flights_df = create_flights_df(spark, [make_flight(carrier=None, flight_day=None)])
    key = flights.row_key()
    result_df = flights_df.select(
        key, flights.extract_key_field(key, "flight_month"), flights.key_period(key)
    )
    assert tuple(result_df.first()) == (";2008;3;;1;ORD;ATL", "3", 200803)


def test_invalid_keys_map_to_period_zero(spark):
    keys = ["QZ;2008;13;1", "QZ;;3;1", "QZ;2147483647;3;1", "Q;Z;2008;3", ""]
    assert_function_outputs(spark, flights.key_period, dict.fromkeys(keys, 0))


@pytest.mark.parametrize(
    ("start", "end", "n_months"),
    [
        ((2007, 6), (2008, 5), 12),
        ((2008, 3), (2008, 4), 2),
        ((2006, 11), (2009, 2), 28),
    ],
)
def test_month_range_is_contiguous_and_inclusive(spark, start, end, n_months):
    months = [
        (year, month) for year in range(2005, 2011) for month in [*range(1, 13), None]
    ]
    calendar_df = create_df(
        spark, {"flight_year": "int", "flight_month": "int"}, months
    )
    assert calendar_df.filter(flights.is_in_month_range(start, end)).count() == n_months


def test_minute_of_day(spark):
    cases = {0: 0, 830: 510, 2400: 1440, 1275: None, 2401: None, -5: None, None: None}
    assert_function_outputs(spark, flights.minute_of_day, cases, "int")


def test_whole_minutes_rounds_up(spark):
    assert_function_outputs(
        spark, report.whole_minutes, {10.5: 11, -2.5: -2, -0.5: 0, 4.0: 4}, "double"
    )

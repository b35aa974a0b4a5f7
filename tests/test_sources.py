from __future__ import annotations

import pytest

from tests.builders import (
    csv_line,
    make_flight,
    create_df,
    rows,
    to_tsv_line,
    write_text_dir,
    read_output_lines,
)
from wingbeat.sources import catalog, lines, schemas, sinks, text


def test_flight_files_round_trip(spark, tmp_path):
    records = [
        make_flight(dep=30, delay=-4.0, carrier="qz "),
        make_flight(arr=None, delay=None, dest=None),
    ]
    input_dir = write_text_dir(tmp_path, map(csv_line, records))
    assert [
        row.asDict() for row in text.read_flights(spark, input_dir).collect()
    ] == records


def test_malformed_flight_lines_do_not_raise_or_corrupt_adjacent_rows(spark, tmp_path):
    # Synthetic, deliberately malformed lines.
    malformed_lines = [
        "yr,qtr,mon",
        '2008,,3,1,,,"Q',
        '2008,,3,1,,,"',
        csv_line(make_flight(), width=30_000),
    ]
    input_dir = write_text_dir(
        tmp_path,
        [*malformed_lines, "", "  ", csv_line(make_flight(), dep_time='"12:30"')],
    )
    result = (
        text.read_flights(spark, input_dir)
        .select("flight_year", "carrier", "dep_time")
        .collect()
    )
    assert result == [
        (None, None, None),
        (2008, "Q", None),
        (2008, None, None),
        (2008, "QZ", 800),
        (2008, "QZ", None),
    ]


def test_distinguishes_escaped_quote_from_line_truncated_after_quote(spark, tmp_path):
    complete_line = csv_line(make_flight(), carrier='""""')
    input_dir = write_text_dir(
        tmp_path, [complete_line, '2008,,3,1,,,""""', '2008,,3,1,,,"']
    )
    assert [row.carrier for row in text.read_flights(spark, input_dir).collect()] == [
        '"',
        '"',
        None,
    ]
    assert rows(text.scan_flights(spark, input_dir).select("carrier")) == [('"',)]


def test_unquoted_text_preserves_special_characters(spark, tmp_path):
    records = [("\0u", "\0s\0", 1), ("#u", '\\"\0', 2)]
    input_dir = write_text_dir(
        tmp_path, [to_tsv_line(schemas.PLAYS, record) for record in records]
    )
    catalog.register_external_table(spark, "odd_plays", schemas.PLAYS, input_dir)
    assert rows(text.read_delimited(spark, input_dir, schemas.PLAYS)) == records
    assert rows(spark.table("odd_plays")) == records


def test_date_as_text_preserves_raw_date_string(spark, tmp_path):
    input_dir = write_text_dir(
        tmp_path, [csv_line(make_flight(), flight_date="9/1/2007")]
    )
    assert text.read_flights(spark, input_dir).first().flight_date is None
    assert (
        text.scan_flights(spark, input_dir, date_as_text=True).first().flight_date
        == "9/1/2007"
    )


def test_read_delimited_nulls_only_invalid_or_missing_fields(spark, tmp_path):
    input_dir = write_text_dir(tmp_path, ["u\ts\tmany", "u\t\t 3 \textra", " u"])
    result = rows(text.read_delimited(spark, input_dir, schemas.PLAYS))
    assert result == [(" u", None, None), ("u", None, 3), ("u", "s", None)]


def test_unclosed_quote_is_literal_in_unquoted_files(spark, tmp_path):
    input_dir = write_text_dir(
        tmp_path, ['T1\t"Open\\\tS1\t\tA1\t\t\t\t\t\t2004\t\t\t']
    )
    result = rows(text.read_by_position(spark, input_dir, schemas.TRACK_POSITIONS))
    assert result == [("T1", '"Open\\', "S1", "A1", 2004)]


def test_delimited_output_is_unquoted_and_never_overwrites(spark, tmp_path):
    plays = create_df(spark, schemas.PLAYS, [(' "u"', None, 3)])
    output_dir = str(tmp_path / "out")
    sinks.write_delimited(plays, output_dir)
    assert read_output_lines(output_dir) == [' "u"\t\t3']
    assert rows(text.read_delimited(spark, output_dir, schemas.PLAYS)) == rows(plays)
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        sinks.write_delimited(plays, output_dir)


def test_lines_are_numbered_in_file_order_across_splits(spark, configure, tmp_path):
    configure({"spark.sql.files.maxPartitionBytes": 300})
    write_text_dir(tmp_path, [f"b{i}" for i in range(200)], "b + c.txt")
    write_text_dir(tmp_path, ["a0", "", "a2"], "a.txt")
    expected = [("a.txt", "a0"), ("a.txt", ""), ("a.txt", "a2")]
    expected += [("b + c.txt", f"b{i}") for i in range(200)]
    result = rows(lines.read_lines(spark, str(tmp_path)))
    assert result == [
        (line_id, *line) for line_id, line in enumerate(expected, start=1)
    ]


def test_external_table_registration_is_idempotent_and_drop_preserves_files(
    spark, tmp_path
):
    input_dir = write_text_dir(tmp_path, ["u\ts\t 3"])
    for _ in range(2):
        catalog.register_external_table(spark, "some_plays", schemas.PLAYS, input_dir)
        assert rows(spark.sql("SELECT * FROM some_plays")) == [("u", "s", 3)]
    catalog.drop_table(spark, "some_plays")
    assert spark.catalog.listTables(pattern="some_plays*") == []
    assert (tmp_path / "input.txt").exists()


def test_external_table_registration_refuses_to_replace_managed_table(spark, tmp_path):
    spark.range(3).write.saveAsTable("precious")
    with pytest.raises(ValueError, match="not an external table"):
        catalog.register_external_table(
            spark, "precious", schemas.ARTIST_TAGS, str(tmp_path)
        )
    assert spark.table("precious").count() == 3


@pytest.mark.parametrize("sep", [None, "\x01"])
def test_append_to_table_resolves_columns_by_position(spark, tmp_path, sep):
    records = [(None, None), (' "old" style', 2**40)]
    schema = {"genre": "string", "listen_count": "bigint"}
    catalog.register_result_table(spark, "chart", schema, str(tmp_path / "chart"), sep)
    catalog.append_to_table(
        create_df(spark, {"tag": "string", "total": "bigint"}, records), "chart"
    )
    assert rows(spark.table("chart")) == records

"""DuckDB reference queries for the jobs in ``plans.jobs``, with no file I/O."""

from wingbeat.plans.shared_sql import (
    FLIGHT_CELLS,
    LOADED_RECORDS,
    PARSED_FLIGHTS,
    TWELVE_MONTHS,
    LATEST_UPDATES,
    parse_int_sql,
    number,
)
from wingbeat.sources.schemas import ARTIST_TAGS, FLIGHT_FIELDS, PLAYS, TRACKS, Schema


def _parse_tsv_sql(lines_table: str, schema: Schema) -> str:
    """Build a query that parses a table of TSV lines, including ``line_id`` and ``width``."""
    raw_fields = {
        name: f"nullif(c[{index}], '')" for index, name in enumerate(schema, start=1)
    }
    fields = ", ".join(
        f"{parse_int_sql(text) if schema[name] == 'int' else text} AS {name}"
        for name, text in raw_fields.items()
    )
    return rf"""
        SELECT {fields}, line_id, len(c) AS width
        FROM (SELECT *, string_split(line, chr(9)) AS c FROM {lines_table})
        WHERE regexp_matches(line, '\S')"""


_TWO_LEG = f"""
WITH {PARSED_FLIGHTS},
legs AS (
  SELECT *, flight_year = 2007 AND flight_month >= 6 OR flight_year = 2008 AND flight_month <= 5
            AS in_window
  FROM parsed WHERE cancelled != 1 AND diverted != 1)
SELECT count(*) AS n_pairs, avg(a.arr_delay + b.arr_delay) AS avg_delay
FROM legs a JOIN legs b ON a.dest = b.origin AND b.dep_time > a.arr_time
WHERE a.origin = 'ORD' AND b.dest = 'JFK' AND a.dest NOT IN ('ORD', 'JFK') AND a.in_window"""

TWO_LEG_SINGLE_INPUT_JOB = f"{_TWO_LEG} AND b.in_window AND a.date_text = b.date_text"

TWO_LEG_STAGED_JOB = (
    f"SELECT 'Average Delay' AS label, * FROM ({TWO_LEG_SINGLE_INPUT_JOB})"
)

TWO_LEG_TWO_INPUTS_JOB = f"{_TWO_LEG} AND b.in_window AND a.flight_date = b.flight_date"

TWO_LEG_FIRST_LEG_WINDOW_JOB = f"{_TWO_LEG} AND a.flight_date = b.flight_date"


def _minute_of_day_sql(text: str) -> str:
    """Build SQL that converts ``hhmm`` text to minutes since midnight, or null if invalid."""
    hhmm = parse_int_sql(text)
    is_valid = f"{hhmm} BETWEEN 0 AND 2400 AND {hhmm} % 100 < 60"
    return f"(CASE WHEN {is_valid} THEN {hhmm} // 100 * 60 + {hhmm} % 100 END)"


MISSED_CONNECTIONS_JOB = f"""
WITH {PARSED_FLIGHTS},
legs AS (
  SELECT origin, dest, flight_date, {_minute_of_day_sql("c[24]")} AS planned_out,
         {_minute_of_day_sql("c[35]")} AS clock_in,
         clock_in + 1440 * (clock_in < planned_out)::INT AS planned_in,
         planned_out + {number("c[26]")} AS actual_out, planned_in + {number("c[37]")} AS actual_in
  FROM parsed
  WHERE cancelled != 1 AND diverted != 1 AND actual_out + actual_in IS NOT NULL
    AND (flight_year = 2007 AND flight_month >= 6 OR flight_year = 2008 AND flight_month <= 5)),
bookings AS (
  SELECT a.dest AS hub, b.actual_out <= a.actual_in AS missed,
         CASE WHEN b.actual_out > a.actual_in THEN b.actual_in
              ELSE (SELECT min(other.actual_in) FROM legs other
                    WHERE other.origin = a.dest AND other.dest = 'JFK'
                      AND other.flight_date = a.flight_date AND other.actual_out > a.actual_in)
         END - b.planned_in AS delay
  FROM legs a
  JOIN legs b ON a.dest = b.origin AND a.flight_date = b.flight_date
  WHERE b.planned_out > a.planned_in
    AND a.origin = 'ORD' AND b.dest = 'JFK' AND a.dest NOT IN ('ORD', 'JFK'))
SELECT hub, count(*) AS n_booked, count(*) FILTER (missed) AS n_missed,
       count(*) - count(delay) AS n_stranded, avg(delay) AS avg_delay
FROM bookings GROUP BY hub"""

_REPORT_LINES = f"""
SELECT carrier,
       carrier || string_agg(printf(', (%d, %d)', flight_month, avg_delay), ''
                             ORDER BY flight_month) AS report_line
FROM ({TWELVE_MONTHS}) GROUP BY carrier"""

REPORTED_LINES = f"""{PARSED_FLIGHTS},
kept AS (
  SELECT * FROM parsed
  WHERE flight_year = 2008 AND flight_month BETWEEN 1 AND 12 AND carrier IS NOT NULL
    AND arr_delay IS NOT NULL AND cancelled != 1)"""

MONTHLY_REPORT_JOB = f"WITH {REPORTED_LINES} {_REPORT_LINES}"

_KEYED_TABLE = f"""
WITH {FLIGHT_CELLS},
keyed AS (
  SELECT concat_ws(';', c[7], c[1], c[3], c[4], c[11], c[12], c[18]) AS row_key, max(c) AS cell
  FROM split WHERE len(c) >= 18 GROUP BY row_key)"""

KEYED_LOAD_JOB = f"""{_KEYED_TABLE}
SELECT row_key, len(cell)::INT AS n_cells, array_to_string(cell, '|') AS cells FROM keyed"""

KEYED_TABLE_SCAN = f"""{_KEYED_TABLE}
SELECT row_key, split_part(row_key, ';', 1) AS carrier, split_part(row_key, ';', 3) AS month_text,
       cell[38] AS delay_text
FROM keyed WHERE cell[1] = '2008' AND cell[42] = '0.00'"""

KEYED_MONTHLY_REPORT_JOB = f"""
WITH kept AS (
  SELECT carrier, {parse_int_sql("month_text")} AS flight_month,
         coalesce({number("delay_text")}, 0) AS arr_delay
  FROM ({KEYED_TABLE_SCAN}) WHERE flight_month BETWEEN 1 AND 12)
{_REPORT_LINES}"""

CARRIER_SORTED_EXPORT = """
SELECT record_id, carrier, flight_month, arr_delay,
       row_number() OVER (PARTITION BY carrier ORDER BY flight_month, record_id) AS place
FROM flights
WHERE flight_year = 2008 AND flight_month BETWEEN 1 AND 12 AND carrier IS NOT NULL
  AND arr_delay IS NOT NULL AND cancelled != 1"""

_DELIVERED_MUSIC = f"""
WITH new_plays AS ({_parse_tsv_sql("play_lines", PLAYS)}),
new_tracks AS ({_parse_tsv_sql("track_lines", TRACKS)}),
new_artist_tags AS ({_parse_tsv_sql("tag_lines", ARTIST_TAGS)}),
joined AS (
  SELECT genre, listen_count, {parse_int_sql("release_year")} AS release_year
  FROM new_plays JOIN new_tracks USING (song_id) JOIN new_artist_tags USING (artist_id))"""

_PLACE = (
    "row_number() OVER (ORDER BY sum(listen_count) DESC NULLS LAST, genre NULLS FIRST)"
)

TOP_GENRES_TABLE_JOB = f"""{_DELIVERED_MUSIC}
SELECT * EXCLUDE (place) FROM (
  SELECT {_PLACE} AS place, genre, sum(listen_count)::BIGINT AS listen_count
  FROM joined WHERE release_year >= 2000 GROUP BY genre QUALIFY place <= 10)"""

TOP_GENRES_FILE_JOB = f"""{_DELIVERED_MUSIC}
SELECT {_PLACE}::INT AS place, genre, sum(listen_count)::BIGINT AS listen_count
FROM joined WHERE release_year BETWEEN 2000 AND 2010 GROUP BY genre QUALIFY place <= 10"""

MUSIC_EXTERNAL_TABLES = _DELIVERED_MUSIC + " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
           count(*) - count({column}) AS n_null, count(DISTINCT {column}) AS n_distinct
    FROM new_{table}"""
    for table, schema in {
        "plays": PLAYS,
        "tracks": TRACKS,
        "artist_tags": ARTIST_TAGS,
    }.items()
    for column in schema
)

FLIGHT_CSV_INGEST = rf"""
WITH {PARSED_FLIGHTS}
SELECT {", ".join(FLIGHT_FIELDS)} FROM parsed WHERE regexp_matches(line, '\S')"""

PLAY_FILE_INGEST = (
    f"{_DELIVERED_MUSIC} SELECT user_id, song_id, listen_count FROM new_plays"
)

TRACK_FILE_INGEST = f"""{_DELIVERED_MUSIC}
SELECT track_id, song_title, song_id, artist_id, {parse_int_sql("release_year")} AS release_year
FROM new_tracks"""

FLIGHT_CSV_QUARANTINE = f"""
WITH {PARSED_FLIGHTS}
SELECT line_id, source_file, line,
       CASE WHEN len(c) < 44 THEN 'short'
            WHEN c[1] != '' AND flight_year IS NULL OR c[3] != '' AND flight_month IS NULL
              OR c[4] != '' AND flight_day IS NULL OR c[6] != '' AND flight_date IS NULL
              OR c[25] != '' AND dep_time IS NULL OR c[36] != '' AND arr_time IS NULL
              OR c[38] != '' AND arr_delay IS NULL OR c[42] != '' AND cancelled IS NULL
              OR c[44] != '' AND diverted IS NULL THEN 'unreadable'
            WHEN '' IN (c[1], c[3], c[4], c[6], c[7], c[11], c[12], c[18], c[42], c[44])
              THEN 'missing'
            WHEN [flight_year, flight_month, flight_day]
              != [year(flight_date), month(flight_date), day(flight_date)] THEN 'inconsistent'
            WHEN cancelled != 1 AND diverted != 1 AND '' IN (c[25], c[36], c[38]) THEN 'untimed'
       END AS reason
FROM parsed WHERE reason IS NOT NULL"""

FLIGHT_FILES_INCREMENTAL_LOAD = f"""
WITH {PARSED_FLIGHTS}
SELECT source_file, count(*) AS n_lines, count(*) FILTER (is_loaded) AS n_loaded,
       count(*) FILTER (NOT is_loaded) AS n_rejected,
       min(flight_date) FILTER (is_loaded) AS first_date,
       max(flight_date) FILTER (is_loaded) AS last_date
FROM (SELECT *, len(c) >= 44 AND flight_year IS NOT NULL AS is_loaded FROM parsed)
GROUP BY source_file"""

_CORRECTED = f"""
WITH {LOADED_RECORDS}, {LATEST_UPDATES},
corrected AS (
  SELECT * FROM winners UNION ALL BY NAME SELECT * FROM loaded ANTI JOIN winners USING (row_key))"""

KEYED_FLIGHTS_UPSERT = f"""{_CORRECTED}
SELECT row_key, flight_date, dep_time, arr_time, arr_delay, cancelled, diverted, update_id
FROM corrected"""

MONTHLY_REPORT_REFRESH = f"""{_CORRECTED},
states AS (
  SELECT *, false AS is_after FROM loaded
  UNION ALL BY NAME
  SELECT *, true AS is_after FROM corrected)
SELECT carrier, flight_month,
       count(*) FILTER (NOT is_after) AS n_before, count(*) FILTER (is_after) AS n_after,
       coalesce(ceil(avg(coalesce(arr_delay, 0)) FILTER (NOT is_after)), 0)::INT AS delay_before,
       coalesce(ceil(avg(coalesce(arr_delay, 0)) FILTER (is_after)), 0)::INT AS delay_after
FROM states
WHERE flight_year = 2008 AND flight_month BETWEEN 1 AND 12 AND carrier != '' AND cancelled = 0
GROUP BY carrier, flight_month"""

PLAYS_MERGE = f"""{_DELIVERED_MUSIC}
SELECT user_id, song_id, sum(listen_count)::BIGINT AS listen_count,
       CASE WHEN count(DISTINCT side) = 2 THEN 'updated' ELSE min(side) END AS merge_action
FROM (SELECT *, 'kept' AS side FROM plays
      UNION ALL BY NAME
      SELECT *, 'inserted' AS side FROM new_plays)
WHERE user_id IS NOT NULL AND song_id IS NOT NULL AND listen_count > 0
GROUP BY user_id, song_id"""

TRACKS_UPSERT = f"""{_DELIVERED_MUSIC},
accepted AS (
  SELECT * EXCLUDE (line_id, width) FROM new_tracks WHERE width = 14 AND track_id != 'track_id'
  QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY line_id DESC) = 1),
changed AS (SELECT * FROM accepted EXCEPT SELECT * FROM tracks)
SELECT track_id, song_title, song_id, artist_id, release_year,
       CASE WHEN track_id IN (SELECT track_id FROM tracks) THEN 'updated' ELSE 'inserted' END
         AS merge_action
FROM changed
UNION ALL
SELECT track_id, song_title, song_id, artist_id, release_year, 'kept'
FROM tracks ANTI JOIN changed USING (track_id)"""

MUSIC_DELIVERY_JOB = f"""{_DELIVERED_MUSIC},
accepted AS (
  SELECT * FROM new_tracks WHERE width = 14 AND track_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY line_id DESC) = 1),
retagged AS (SELECT artist_id FROM new_artist_tags WHERE genre IS NOT NULL),
states AS (
  SELECT 'before' AS state, genre, listen_count, release_year
  FROM plays JOIN tracks USING (song_id) JOIN artist_tags USING (artist_id)
  UNION ALL
  SELECT 'after', genre, listen_count, release_year
  FROM (FROM plays UNION ALL BY NAME FROM new_plays)
  JOIN (FROM accepted UNION ALL BY NAME FROM tracks ANTI JOIN accepted USING (track_id))
    USING (song_id)
  JOIN (FROM new_artist_tags SEMI JOIN retagged USING (artist_id)
        UNION ALL BY NAME FROM artist_tags ANTI JOIN retagged USING (artist_id))
    USING (artist_id)),
charts AS (
  SELECT state, genre, sum(listen_count)::BIGINT AS total,
         row_number() OVER (PARTITION BY state ORDER BY total DESC, genre)::INT AS place
  FROM states
  WHERE {parse_int_sql("release_year")} >= 2000 AND genre IS NOT NULL AND listen_count IS NOT NULL
  GROUP BY state, genre)
SELECT genre,
       min(total) FILTER (state = 'before') AS count_before,
       min(total) FILTER (state = 'after') AS count_after,
       min(place) FILTER (state = 'before') AS place_before,
       min(place) FILTER (state = 'after') AS place_after
FROM charts GROUP BY genre"""

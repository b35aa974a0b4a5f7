"""DuckDB SQL fragments shared by the reference queries."""

from __future__ import annotations


def parse_int_sql(text: str) -> str:
    """Build SQL that parses ``text`` as a 32-bit integer, or null if invalid."""
    pattern = " *[+-]?[0-9]+ *"
    return f"(CASE WHEN regexp_full_match({text}, '{pattern}') THEN TRY_CAST({text} AS INT) END)"


def number(text: str) -> str:
    """Build SQL that parses ``text`` as a double, or null if invalid."""
    pattern = r" *[+-]?[0-9]+(\.[0-9]+)? *"
    return f"(CASE WHEN regexp_full_match({text}, '{pattern}') THEN TRY_CAST({text} AS DOUBLE) END)"


def day(text: str) -> str:
    """Build SQL that parses ``text`` as a ``yyyy-MM-dd`` date, or null if invalid."""
    is_well_formed = f"regexp_full_match({text}, '[0-9]{{4}}(-[0-9][0-9]){{2}}') AND {text} >= '0001'"
    return f"(CASE WHEN {is_well_formed} THEN TRY_CAST({text} AS DATE) END)"


ROW_KEY = """concat(carrier, ';', flight_year, ';', flight_month, ';', flight_day, ';',
                    flight_num, ';', origin, ';', dest)"""

LOADED_RECORDS = f"""
loaded AS (
  SELECT *, {ROW_KEY} AS row_key FROM flights
  QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY record_id DESC) = 1)"""

LATEST_UPDATES = f"""
winners AS (
  SELECT *, {ROW_KEY} AS row_key FROM flight_updates
  QUALIFY row_number() OVER (
    PARTITION BY row_key ORDER BY sent_at DESC NULLS LAST, update_id DESC) = 1)"""

DATED_TRACKS = f"""
dated AS (SELECT * REPLACE ({parse_int_sql("release_year")} AS release_year) FROM tracks),
recent AS (SELECT * FROM dated WHERE release_year >= 2000)"""

# Aggregates ``kept`` (carrier, flight_month, arr_delay) by month, zero-filling missing months.
TWELVE_MONTHS = """
SELECT carrier, flight_month, count(kept.carrier) AS n_flights,
       coalesce(ceil(avg(arr_delay)), 0)::INT AS avg_delay
FROM (SELECT carrier, unnest(range(1, 13))::INT AS flight_month FROM kept GROUP BY carrier)
LEFT JOIN kept USING (carrier, flight_month)
GROUP BY carrier, flight_month"""

# DuckDB lists are 1-indexed, so the field at zero-based position p is c[p + 1].
_CSV_FIELD = ',("(?:[^"]|"")*"?|[^,]*)'
_QUOTED_TEXT = '^"((?:[^"]|"")*)'
FLIGHT_CELLS = f"""
split AS (
  SELECT *, list_transform(
    regexp_extract_all(',' || line, '{_CSV_FIELD}', 1),
    lambda raw: CASE WHEN raw LIKE '"%'
                     THEN replace(regexp_extract(raw, '{_QUOTED_TEXT}', 1), '""', '"')
                     ELSE raw END) AS c
  FROM flight_lines)"""

PARSED_FLIGHTS = f"""{FLIGHT_CELLS},
parsed AS (
  SELECT *, {parse_int_sql("c[1]")} AS flight_year, {parse_int_sql("c[3]")} AS flight_month,
         {parse_int_sql("c[4]")} AS flight_day, {day("c[6]")} AS flight_date,
         nullif(c[6], '') AS date_text, nullif(c[7], '') AS carrier,
         nullif(c[11], '') AS flight_num, nullif(c[12], '') AS origin, nullif(c[18], '') AS dest,
         {parse_int_sql("c[25]")} AS dep_time, {parse_int_sql("c[36]")} AS arr_time,
         {number("c[38]")} AS arr_delay, {number("c[42]")} AS cancelled,
         {number("c[44]")} AS diverted
  FROM split)"""

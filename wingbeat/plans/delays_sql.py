"""DuckDB reference SQL for the queries in ``plans.delays``."""

from wingbeat.plans.shared_sql import LOADED_RECORDS, ROW_KEY, TWELVE_MONTHS

_FLOWN = """
flown AS (
  SELECT * FROM flights
  WHERE carrier IS NOT NULL AND flight_year IS NOT NULL AND flight_month BETWEEN 1 AND 12
    AND cancelled != 1),
timed AS (SELECT * FROM flown WHERE arr_delay IS NOT NULL)"""

_KEYED = f"""{LOADED_RECORDS},
kept AS (
  SELECT carrier, flight_month, coalesce(arr_delay, 0) AS arr_delay FROM loaded
  WHERE flight_year = 2008 AND flight_month BETWEEN 1 AND 12 AND carrier != '' AND cancelled = 0)"""

MONTHLY_DELAY_PATTERN = f"""
WITH {_FLOWN}, kept AS (SELECT * FROM timed WHERE flight_year = 2008) {TWELVE_MONTHS}"""

MONTHLY_DELAY_PATTERN_KEYED = f"WITH {_KEYED} {TWELVE_MONTHS}"

MONTHLY_DELAY_GRID = f"""
WITH {_FLOWN}
SELECT carrier, flight_year, flight_month, count(record_id) AS n_flights,
       count(record_id) - count(arr_delay) AS n_blank, avg(arr_delay) AS avg_skip,
       avg(coalesce(arr_delay, 0)) FILTER (record_id IS NOT NULL) AS avg_zero
FROM (SELECT carrier, flight_year, unnest(range(1, 13))::INT AS flight_month
      FROM flown GROUP BY carrier, flight_year)
LEFT JOIN flown USING (carrier, flight_year, flight_month)
GROUP BY carrier, flight_year, flight_month"""

MONTHLY_DELAY_SERIES = f"""
SELECT carrier, flight_year,
       list(struct_pack(flight_month, avg_delay := coalesce(ceil(avg_skip), 0)::INT)
            ORDER BY flight_month) AS series
FROM ({MONTHLY_DELAY_GRID}) GROUP BY carrier, flight_year HAVING count(avg_skip) > 0"""

CARRIER_MONTHLY_RANKING = f"""
WITH {_FLOWN},
ranks AS (
  SELECT flight_year, flight_month, carrier, count(*) AS n_flights,
         ceil(avg(arr_delay))::INT AS avg_delay,
         rank() OVER (PARTITION BY flight_year, flight_month ORDER BY avg_delay)::INT AS delay_rank
  FROM timed GROUP BY flight_year, flight_month, carrier)
SELECT a.*, b.delay_rank AS previous_rank
FROM ranks a LEFT JOIN ranks b ON a.carrier = b.carrier
 AND (a.flight_year::BIGINT - b.flight_year) * 12 + a.flight_month - b.flight_month = 1"""

CARRIER_YEAR_OVER_YEAR = f"""
WITH {_FLOWN},
months AS (
  SELECT carrier, flight_year, flight_month, avg(arr_delay) AS avg_delay FROM timed GROUP BY ALL)
SELECT *,
       (SELECT avg_delay FROM months p WHERE p.carrier = m.carrier
          AND p.flight_year = m.flight_year - 1 AND p.flight_month = m.flight_month) AS prior_delay,
       (SELECT avg(arr_delay) FROM timed t WHERE t.carrier = m.carrier
          AND t.flight_year = m.flight_year AND t.flight_month <= m.flight_month
       ) AS year_to_date_delay
FROM months m"""

FLIGHT_DELAY_ROLLUP = """
SELECT CASE WHEN carrier IS NULL THEN 'all' WHEN flight_year IS NULL THEN 'carrier'
            WHEN flight_month IS NULL THEN 'year' ELSE 'month' END AS grain,
       carrier, flight_year, flight_month, count(*) AS n_flights,
       count(*) FILTER (cancelled = 1) AS n_cancelled, count(*) FILTER (diverted = 1) AS n_diverted,
       avg(arr_delay) FILTER (cancelled != 1) AS avg_delay
FROM flights
WHERE carrier IS NOT NULL AND flight_year IS NOT NULL AND flight_month BETWEEN 1 AND 12
GROUP BY ROLLUP (carrier, flight_year, flight_month) HAVING count(*) > 0"""

ROUTE_DELAY_PERCENTILES = """
WITH routes AS (
  SELECT origin, dest, count(*) AS n_flights, list(arr_delay ORDER BY arr_delay) AS delays
  FROM flights
  WHERE origin IS NOT NULL AND dest IS NOT NULL AND arr_delay IS NOT NULL
    AND cancelled != 1 AND diverted != 1
  GROUP BY origin, dest)
SELECT origin, dest, n_flights, delays[(n_flights * 50 + 99) // 100] AS p50,
       delays[(n_flights * 90 + 99) // 100] AS p90, delays[(n_flights * 99 + 99) // 100] AS p99,
       delays[n_flights] AS max_delay
FROM routes"""

AIRPORT_ROLLING_DELAY = """
WITH used AS (
  SELECT * FROM flights
  WHERE origin IS NOT NULL AND flight_date IS NOT NULL AND arr_delay IS NOT NULL
    AND cancelled != 1),
calendar AS (
  SELECT origin,
         unnest(generate_series(min(flight_date), max(flight_date), INTERVAL 1 DAY))::DATE AS today
  FROM used GROUP BY origin)
SELECT calendar.origin, today AS flight_date,
       count(*) FILTER (used.flight_date = today) AS n_flights,
       count(arr_delay) AS n_week, avg(arr_delay) AS week_delay
FROM calendar
LEFT JOIN used ON used.origin = calendar.origin AND used.flight_date BETWEEN today - 6 AND today
GROUP BY calendar.origin, today"""

WORST_ROUTES_PER_CARRIER = """
SELECT carrier,
       row_number() OVER (
         PARTITION BY carrier ORDER BY avg(arr_delay) DESC, origin, dest)::INT AS place,
       origin, dest, count(*) AS n_flights, avg(arr_delay) AS avg_delay
FROM flights
WHERE flight_year = 2008 AND carrier IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL
  AND arr_delay IS NOT NULL AND cancelled != 1
GROUP BY carrier, origin, dest HAVING count(*) >= 20 QUALIFY place <= 5"""

ROUTE_SERVICE_GAPS = """
WITH served AS (
  SELECT DISTINCT carrier, origin, dest, date_trunc('month', flight_date)::DATE AS first_day
  FROM flights WHERE cancelled != 1)
SELECT carrier, origin, dest, (a.first_day + INTERVAL 1 MONTH)::DATE AS gap_start,
       (date_diff('month', a.first_day, min(b.first_day)) - 1)::INT AS n_months
FROM served a JOIN served b USING (carrier, origin, dest) WHERE b.first_day > a.first_day
GROUP BY carrier, origin, dest, a.first_day HAVING n_months > 0"""

FLIGHT_FILTER_FUNNEL = """
SELECT 'two_leg' AS question,
       CASE WHEN coalesce(cancelled, 1) = 1 OR coalesce(diverted, 1) = 1 THEN 'not_completed'
            WHEN (flight_year = 2007 AND flight_month >= 6
                  OR flight_year = 2008 AND flight_month <= 5) IS NOT TRUE THEN 'out_of_window'
            WHEN origin IS NULL OR dest IS NULL THEN 'no_airport'
            WHEN origin = 'ORD' AND dest = 'JFK' THEN 'direct'
            WHEN origin = 'ORD' THEN 'first_leg' WHEN dest = 'JFK' THEN 'second_leg'
            ELSE 'other_route' END AS outcome,
       count(*) AS n_rows
FROM flights GROUP BY outcome
UNION ALL
SELECT 'monthly',
       CASE WHEN flight_year IS NULL OR flight_month IS NULL OR carrier IS NULL
                 OR arr_delay IS NULL OR cancelled IS NULL THEN 'missing_field'
            WHEN flight_year != 2008 OR flight_month NOT BETWEEN 1 AND 12 THEN 'out_of_window'
            WHEN cancelled = 1 THEN 'cancelled' ELSE 'kept' END AS outcome,
       count(*)
FROM flights GROUP BY outcome"""

_RECORD = "struct_pack(flight_date, dep_time, arr_time, arr_delay, cancelled, diverted)"

FLIGHT_KEY_CONFLICTS = f"""
SELECT {ROW_KEY} AS row_key, count(*) AS n_records, count(DISTINCT {_RECORD}) AS n_variants,
       max(record_id) AS kept_id, min(arr_delay) AS min_delay, max(arr_delay) AS max_delay
FROM flights GROUP BY row_key HAVING count(*) > 1"""

KEYED_FLIGHT_VERSIONS = f"""
WITH {LOADED_RECORDS},
versions AS (
  SELECT DISTINCT {ROW_KEY} AS row_key, sent_at, update_id, {_RECORD} AS record FROM flight_updates
  UNION ALL
  SELECT row_key, NULL, NULL, {_RECORD} FROM loaded)
SELECT update_id, row_key, sent_at AS valid_from, lead(sent_at) OVER history AS valid_to,
       lead(update_id) OVER history IS NULL AS is_current,
       CASE WHEN row_number() OVER history = 1 THEN 'insert'
            WHEN lag(record) OVER history IS NOT DISTINCT FROM record THEN 'same'
            ELSE 'update' END AS change_kind,
       lag(record.arr_delay) OVER history AS old_delay, record.arr_delay AS new_delay
FROM versions
WINDOW history AS (PARTITION BY row_key ORDER BY sent_at NULLS FIRST, update_id NULLS FIRST)
QUALIFY update_id IS NOT NULL"""

MONTHLY_REPORT_RECONCILIATION = f"""
WITH plain AS ({MONTHLY_DELAY_PATTERN}), keyed AS ({MONTHLY_DELAY_PATTERN_KEYED})
SELECT carrier, flight_month,
       coalesce(plain.n_flights, 0) AS n_plain, coalesce(keyed.n_flights, 0) AS n_keyed,
       coalesce(plain.avg_delay, 0) AS delay_plain, coalesce(keyed.avg_delay, 0) AS delay_keyed,
       delay_plain != delay_keyed AS differs
FROM plain FULL JOIN keyed USING (carrier, flight_month)
WHERE carrier != '' AND n_plain + n_keyed > 0"""

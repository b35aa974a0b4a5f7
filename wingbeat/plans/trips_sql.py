"""DuckDB reference queries for ``plans.trips`` that enumerate every connection."""

_LEGS = """
legs AS (
  SELECT * FROM flights
  WHERE cancelled != 1 AND diverted != 1
    AND (flight_year = 2007 AND flight_month >= 6 OR flight_year = 2008 AND flight_month <= 5))"""

_PAIRS = f"""
WITH {_LEGS},
candidates AS (
  SELECT a.origin, a.dest AS hub, b.dest, a.flight_date, a.flight_year, a.flight_month,
         a.record_id AS first_id, b.record_id AS second_id, b.dep_time AS second_dep_time,
         a.carrier AS first_carrier, b.carrier AS second_carrier,
         (a.arr_time < a.dep_time) IS TRUE AS overnight,
         a.arr_delay + b.arr_delay AS total_delay, b.dep_time > a.arr_time AS connects
  FROM legs a JOIN legs b ON a.dest = b.origin AND a.flight_date = b.flight_date
  WHERE a.origin != a.dest AND b.origin != b.dest AND a.origin != b.dest),
all_pairs AS (SELECT * FROM candidates WHERE connects),
pairs AS (SELECT * FROM all_pairs WHERE origin = 'ORD' AND dest = 'JFK')"""

_SUMMARY = "count(first_id) AS n_pairs, avg(total_delay) AS avg_delay"

TWO_LEG_AVERAGE = f"{_PAIRS} SELECT {_SUMMARY} FROM pairs"

TWO_LEG_CONNECTIONS = f"""{_PAIRS}
SELECT first_id, second_id, flight_date, hub, total_delay FROM pairs"""

TWO_LEG_DELAY_BY_DAY = (
    f"{_PAIRS} SELECT flight_date, {_SUMMARY} FROM pairs GROUP BY flight_date"
)

TWO_LEG_DELAY_BY_MONTH = f"""{_PAIRS},
months AS (
  SELECT year(d)::INT AS flight_year, month(d)::INT AS flight_month
  FROM generate_series(DATE '2007-06-01', DATE '2008-05-01', INTERVAL 1 MONTH) t(d))
SELECT flight_year, flight_month, {_SUMMARY}
FROM months LEFT JOIN pairs USING (flight_year, flight_month)
GROUP BY flight_year, flight_month"""

TWO_LEG_DELAY_BY_HUB = f"""{_PAIRS}
SELECT hub, count(*) AS n_candidates, count(*) FILTER (connects) AS n_pairs,
       avg(total_delay) FILTER (connects) AS avg_delay,
       count(DISTINCT flight_date) FILTER (connects) AS n_days
FROM candidates WHERE origin = 'ORD' AND dest = 'JFK' GROUP BY hub"""

TWO_LEG_MIDNIGHT_AUDIT = f"""{_PAIRS}
SELECT hub, {_SUMMARY}, count(*) FILTER (overnight) AS n_overnight,
       avg(total_delay) FILTER (NOT overnight) AS daytime_delay
FROM pairs GROUP BY hub"""

TWO_LEG_DELAY_BY_CARRIERS = f"""{_PAIRS}
SELECT first_carrier, second_carrier, {_SUMMARY}, max(total_delay) AS max_delay
FROM pairs WHERE first_carrier IS NOT NULL AND second_carrier IS NOT NULL
GROUP BY first_carrier, second_carrier"""

TWO_LEG_NEXT_CONNECTION = f"""{_PAIRS}
SELECT record_id AS first_id, legs.dest AS hub, second_id, total_delay
FROM legs LEFT JOIN pairs ON record_id = pairs.first_id
WHERE legs.origin = 'ORD' AND legs.dest NOT IN ('ORD', 'JFK')
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY second_dep_time, second_id) = 1"""

TWO_LEG_OVERNIGHT_LAYOVERS = f"""
WITH {_LEGS},
timed AS (
  SELECT *, (flight_date - DATE '1970-01-01') * 1440 AS midnight,
         midnight + dep_time // 100 * 60 + dep_time % 100 AS leaves,
         midnight + arr_time // 100 * 60 + arr_time % 100
           + CASE WHEN arr_time < dep_time THEN 1440 ELSE 0 END AS lands
  FROM legs
  WHERE dep_time BETWEEN 0 AND 2400 AND dep_time % 100 < 60
    AND arr_time BETWEEN 0 AND 2400 AND arr_time % 100 < 60)
SELECT a.dest AS hub, ((b.leaves - a.lands) // 60)::INT AS layover_hours, count(*) AS n_pairs,
       count(*) FILTER (a.flight_date != b.flight_date) AS n_other_date,
       avg(a.arr_delay + b.arr_delay) AS avg_delay
FROM timed a JOIN timed b ON a.dest = b.origin AND b.leaves - a.lands BETWEEN 1 AND 720
WHERE a.origin = 'ORD' AND b.dest = 'JFK' AND a.dest NOT IN ('ORD', 'JFK')
GROUP BY hub, layover_hours"""

TWO_LEG_WORST_PER_DAY = f"""{_PAIRS}
SELECT flight_date,
       row_number() OVER (
         PARTITION BY flight_date ORDER BY total_delay DESC, first_id, second_id)::INT AS place,
       first_id, second_id, hub, total_delay
FROM pairs WHERE total_delay IS NOT NULL QUALIFY place <= 3"""

TWO_LEG_DELAY_DISTRIBUTION = f"""{_PAIRS},
bands AS (
  SELECT (floor(total_delay / 15) * 15)::INT AS band_start, count(*) AS n_pairs
  FROM pairs WHERE total_delay IS NOT NULL GROUP BY band_start)
SELECT *, sum(n_pairs) OVER (ORDER BY band_start) / sum(n_pairs) OVER () AS cumulative_share
FROM bands"""

THREE_LEG_DELAY = f"""
WITH {_LEGS}
SELECT a.flight_date, count(*) AS n_trips, avg(a.arr_delay + b.arr_delay + c.arr_delay) AS avg_delay
FROM legs a
JOIN legs b ON b.origin = a.dest AND b.flight_date = a.flight_date AND b.dep_time > a.arr_time
JOIN legs c ON c.origin = b.dest AND c.flight_date = b.flight_date AND c.dep_time > b.arr_time
WHERE a.origin = 'ORD' AND c.dest = 'JFK' AND b.origin != b.dest
  AND b.origin NOT IN ('ORD', 'JFK') AND b.dest NOT IN ('ORD', 'JFK')
GROUP BY a.flight_date"""

TWO_LEG_ALL_ROUTES = f"""{_PAIRS},
routes AS (
  SELECT origin, dest, {_SUMMARY}, count(DISTINCT hub) AS n_hubs
  FROM all_pairs GROUP BY origin, dest),
direct AS (
  SELECT origin, dest, count(*) AS n, avg(arr_delay) AS direct_delay
  FROM legs GROUP BY origin, dest)
SELECT routes.*, coalesce(n, 0) AS n_direct, direct_delay
FROM routes LEFT JOIN direct USING (origin, dest)"""

HUB_DAILY_CONNECTIONS = f"""{_PAIRS}
SELECT hub, flight_date, {_SUMMARY} FROM all_pairs GROUP BY hub, flight_date"""

APPROX_HUB_DELAY_QUANTILES = f"""{_PAIRS},
counted AS (
  SELECT hub, total_delay, count(*) OVER (PARTITION BY hub ORDER BY total_delay) AS at_or_below,
         count(*) OVER (PARTITION BY hub) AS n
  FROM all_pairs WHERE total_delay IS NOT NULL)
SELECT hub, min(total_delay) FILTER (at_or_below * 100 >= n * 50) AS p50,
       min(total_delay) FILTER (at_or_below * 100 >= n * 90) AS p90
FROM counted GROUP BY hub"""

"""DuckDB reference queries for the path searches in ``plans.network``.

An optimal path never revisits an airport, so the airport count bounds the recursion depth.
"""

_COMPLETED = """
completed AS (
  SELECT * FROM flights
  WHERE cancelled != 1 AND diverted != 1 AND origin IS NOT NULL AND dest IS NOT NULL)"""

_MAY_GO_ON = "n_legs < (SELECT count(DISTINCT dest) FROM completed)"

CARRIER_FEWEST_LEGS = f"""
WITH RECURSIVE {_COMPLETED},
routes AS (SELECT DISTINCT carrier, origin, dest FROM completed WHERE carrier IS NOT NULL),
walks AS (
  SELECT *, 1 AS n_legs FROM routes
  UNION
  SELECT w.carrier, w.origin, r.dest, n_legs + 1
  FROM walks w JOIN routes r ON r.carrier = w.carrier AND r.origin = w.dest WHERE {_MAY_GO_ON})
SELECT carrier, origin, dest, min(n_legs) AS n_legs FROM walks WHERE origin != dest GROUP BY ALL"""

SAME_DAY_EARLIEST_ARRIVAL = f"""
WITH RECURSIVE {_COMPLETED},
legs AS (SELECT * FROM completed WHERE flight_date IS NOT NULL AND dep_time < arr_time),
trips AS (
  SELECT flight_date, dest AS airport, arr_time, 1 AS n_legs FROM legs WHERE origin = 'ORD'
  UNION
  SELECT t.flight_date, l.dest, l.arr_time, n_legs + 1
  FROM trips t
  JOIN legs l ON l.flight_date = t.flight_date AND l.origin = t.airport AND l.dep_time > t.arr_time)
SELECT * FROM trips WHERE airport != 'ORD'
QUALIFY row_number() OVER (PARTITION BY flight_date, airport ORDER BY arr_time, n_legs) = 1"""

LEAST_DELAY_PATHS = f"""
WITH RECURSIVE {_COMPLETED},
routes AS (
  SELECT date_trunc('month', flight_date)::DATE AS month_start, origin, dest,
         greatest(ceil(avg(arr_delay)), 0)::BIGINT AS delay
  FROM completed WHERE flight_date IS NOT NULL AND arr_delay IS NOT NULL GROUP BY ALL),
walks AS (
  SELECT month_start, dest AS airport, delay AS total_delay, 1 AS n_legs
  FROM routes WHERE origin = 'ORD'
  UNION
  SELECT w.month_start, r.dest, min(total_delay + delay), n_legs + 1
  FROM walks w JOIN routes r ON r.month_start = w.month_start AND r.origin = w.airport
  WHERE {_MAY_GO_ON} GROUP BY w.month_start, r.dest, n_legs)
SELECT * FROM walks WHERE airport != 'ORD'
QUALIFY row_number() OVER (PARTITION BY month_start, airport ORDER BY total_delay, n_legs) = 1"""

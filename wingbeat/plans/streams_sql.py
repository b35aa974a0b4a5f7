"""Batch reference queries over the full input, matching the final results of ``plans.streams``."""

from wingbeat.plans.jobs_sql import REPORTED_LINES
from wingbeat.plans.music_sql import GENRE_RANKING
from wingbeat.plans.shared_sql import TWELVE_MONTHS, LATEST_UPDATES
from wingbeat.plans.trips_sql import TWO_LEG_DELAY_BY_DAY

STREAM_MONTHLY_REPORT = f"WITH {REPORTED_LINES} {TWELVE_MONTHS}"

STREAM_KEYED_UPSERT = f"""
WITH {LATEST_UPDATES}
SELECT row_key, update_id, sent_at, dep_time, arr_time, arr_delay, cancelled, diverted
FROM winners"""

STREAM_TWO_LEG_DELAY = TWO_LEG_DELAY_BY_DAY

STREAM_UPDATE_COUNTS = """
SELECT sent_date, carrier, count(*) AS n_updates, count(*) FILTER (cancelled = 1) AS n_cancelled,
       count(*) FILTER (sent_date - flight_date > 7) AS n_stale
FROM (SELECT DISTINCT *, make_timestamp(epoch_us(sent_at))::DATE AS sent_date FROM flight_updates)
WHERE sent_at IS NOT NULL AND carrier IS NOT NULL
GROUP BY sent_date, carrier"""

STREAM_TOP_GENRES = (
    f"SELECT place, genre, listen_count FROM ({GENRE_RANKING}) WHERE place <= 10"
)

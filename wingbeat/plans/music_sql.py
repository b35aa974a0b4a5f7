"""DuckDB reference queries for exact ``plans.music`` results, joining unaggregated plays."""

from wingbeat.plans.shared_sql import DATED_TRACKS

_MUSIC = f"""
WITH {DATED_TRACKS},
joined AS (
  SELECT * FROM plays JOIN dated USING (song_id) JOIN artist_tags USING (artist_id)),
counted AS (SELECT * FROM joined WHERE genre IS NOT NULL AND listen_count IS NOT NULL),
positive AS (SELECT * FROM plays WHERE listen_count > 0),
tags AS (SELECT DISTINCT * FROM artist_tags WHERE artist_id IS NOT NULL AND genre IS NOT NULL),
recent_genres AS (SELECT DISTINCT song_id, genre FROM recent JOIN tags USING (artist_id))"""

_LISTENS = "sum(listen_count)::BIGINT AS listen_count"
_CHART_ORDER = "ORDER BY sum(listen_count) DESC NULLS LAST, genre NULLS FIRST"

TOP_GENRES = f"""{_MUSIC}
SELECT row_number() OVER ({_CHART_ORDER})::INT AS place, genre, {_LISTENS}
FROM joined WHERE release_year >= 2000 GROUP BY genre QUALIFY place <= 10"""

TOP_GENRES_FIRST_DECADE = f"""{_MUSIC}
SELECT row_number() OVER ({_CHART_ORDER})::INT AS place, genre, {_LISTENS}
FROM joined WHERE release_year BETWEEN 2000 AND 2010 GROUP BY genre QUALIFY place <= 10"""

SONG_GENRES = f"""{_MUSIC}
SELECT track_id, song_id, artist_id, release_year, genre
FROM recent JOIN artist_tags USING (artist_id)"""

GENRE_RANKING = f"""{_MUSIC}
SELECT genre, {_LISTENS},
       coalesce(sum(listen_count) FILTER (release_year <= 2010), 0)::BIGINT AS listen_count_to_2010,
       row_number() OVER ({_CHART_ORDER})::INT AS place
FROM counted WHERE release_year >= 2000 GROUP BY genre"""

TOP_GENRES_BY_RELEASE_YEAR = f"""{_MUSIC}
SELECT release_year, row_number() OVER (PARTITION BY release_year {_CHART_ORDER})::INT AS place,
       genre, {_LISTENS}
FROM counted WHERE release_year > 0 GROUP BY release_year, genre QUALIFY place <= 10"""

GENRE_SPLIT_PLAYS = f"""{_MUSIC}
SELECT genre, sum(listen_count)::BIGINT AS listens_whole,
       sum(listen_count / n_genres) AS listens_split
FROM (SELECT *, count(*) OVER (PARTITION BY song_id) AS n_genres FROM recent_genres)
JOIN positive USING (song_id) GROUP BY genre"""

GENRE_REACH = f"""{_MUSIC}
SELECT genre, count(DISTINCT user_id) AS n_listeners, count(DISTINCT song_id) AS n_songs,
       row_number() OVER (ORDER BY n_listeners DESC, genre)::INT AS place
FROM positive JOIN recent_genres USING (song_id) WHERE user_id IS NOT NULL GROUP BY genre"""

TOP_ARTISTS_PER_GENRE = f"""{_MUSIC},
artists AS (
  SELECT artist_id, {_LISTENS}
  FROM (SELECT DISTINCT artist_id, song_id FROM recent) JOIN positive USING (song_id)
  GROUP BY artist_id),
named AS (SELECT artist_id, min(artist_name) AS artist_name FROM tracks GROUP BY artist_id)
SELECT genre,
       row_number() OVER (PARTITION BY genre ORDER BY listen_count DESC, artist_id)::INT AS place,
       artist_id, artist_name, listen_count
FROM tags JOIN artists USING (artist_id) JOIN named USING (artist_id) QUALIFY place <= 5"""

LISTENER_FAVOURITE_GENRE = f"""{_MUSIC},
mixes AS (
  SELECT user_id, genre, {_LISTENS}
  FROM (SELECT DISTINCT song_id, genre FROM tracks JOIN tags USING (artist_id))
  JOIN positive USING (song_id) GROUP BY user_id, genre),
totals AS (SELECT user_id, sum(listen_count) AS total FROM positive GROUP BY user_id)
SELECT user_id, genre, listen_count, count(*) OVER (PARTITION BY user_id) AS n_genres,
       listen_count / total AS share
FROM mixes JOIN totals USING (user_id)
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY listen_count DESC, genre) = 1"""

GENRE_JOIN_COVERAGE = f"""{_MUSIC},
judged AS (
  SELECT *,
         (SELECT count(*) FROM recent JOIN artist_tags USING (artist_id)
          WHERE recent.song_id = plays.song_id) AS n_credits,
         CASE WHEN song_id IS NULL THEN 'no_song'
              WHEN NOT EXISTS (FROM tracks WHERE tracks.song_id = plays.song_id) THEN 'no_track'
              WHEN NOT EXISTS (FROM recent WHERE recent.song_id = plays.song_id) THEN 'not_recent'
         END AS loss
  FROM plays)
SELECT coalesce(loss, CASE WHEN n_credits = 0 THEN 'no_tag' ELSE 'counted' END) AS outcome,
       count(*) AS n_rows, count(DISTINCT song_id) AS n_songs,
       sum(coalesce(listen_count, 0))::BIGINT AS listens,
       sum(coalesce(listen_count, 0) * n_credits)::BIGINT AS credited
FROM judged GROUP BY outcome"""

GENRE_SPELLING_MERGE = f"""{_MUSIC},
merged AS (
  SELECT artist_id, genre AS spelling,
         regexp_replace(trim(lower(genre), ' '), ' +', ' ', 'g') AS genre
  FROM tags),
listens AS (
  SELECT genre, sum(listen_count) AS total
  FROM (SELECT DISTINCT artist_id, genre FROM merged)
  JOIN recent USING (artist_id) JOIN plays USING (song_id) GROUP BY genre)
SELECT genre, count(DISTINCT spelling) AS n_spellings, count(DISTINCT artist_id) AS n_artists,
       coalesce(max(total), 0)::BIGINT AS listen_count,
       row_number() OVER (ORDER BY listen_count DESC, genre)::INT AS place
FROM merged LEFT JOIN listens USING (genre) WHERE genre != '' GROUP BY genre"""

GENRE_TAG_PAIRS = f"""{_MUSIC},
sized AS (SELECT *, count(*) OVER (PARTITION BY genre) AS n FROM tags)
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS n_artists,
       count(*) / (a.n + b.n - count(*)) AS jaccard,
       count(*) * (SELECT count(DISTINCT artist_id) FROM tags) / (a.n * b.n) AS lift
FROM sized a JOIN sized b USING (artist_id) WHERE a.genre < b.genre
GROUP BY a.genre, b.genre, a.n, b.n"""

TOP_SONGS = f"""
WITH chart AS (
  SELECT row_number() OVER (ORDER BY sum(listen_count) DESC, song_id)::INT AS place, song_id,
         {_LISTENS}, count(DISTINCT user_id) AS n_listeners
  FROM plays WHERE listen_count > 0 AND song_id IS NOT NULL GROUP BY song_id QUALIFY place <= 100)
SELECT place, song_id, song_title, artist_name, listen_count, n_listeners
FROM chart LEFT JOIN tracks USING (song_id)
QUALIFY row_number() OVER (PARTITION BY place ORDER BY track_id) = 1"""

SONG_CO_LISTENING = """
WITH heard AS (
  SELECT user_id, song_id, count(*) OVER (PARTITION BY song_id) AS audience
  FROM plays WHERE listen_count > 0 AND user_id IS NOT NULL AND song_id IS NOT NULL
  GROUP BY user_id, song_id),
neighbours AS (
  SELECT a.song_id, b.song_id AS other_song_id, count(*) AS n_shared,
         count(*) / (a.audience + b.audience - count(*)) AS jaccard
  FROM heard a JOIN heard b USING (user_id) WHERE a.song_id != b.song_id
  GROUP BY a.song_id, b.song_id, a.audience, b.audience HAVING count(*) >= 2)
SELECT song_id,
       row_number() OVER (PARTITION BY song_id ORDER BY jaccard DESC, other_song_id)::INT AS place,
       other_song_id, n_shared, jaccard
FROM neighbours QUALIFY place <= 10"""

ARTIST_IDENTITY_GROUPS = """
WITH RECURSIVE links AS (
  SELECT a.artist_id, b.artist_id AS other FROM tracks a JOIN tracks b USING (artist_mbid)
  WHERE artist_mbid != ''
  UNION
  SELECT a.artist_id, b.artist_id FROM tracks a JOIN tracks b USING (song_id) WHERE song_id != ''),
reach AS (
  SELECT artist_id, artist_id AS member FROM tracks WHERE artist_id IS NOT NULL
  UNION
  SELECT reach.artist_id, other FROM reach JOIN links ON links.artist_id = member)
SELECT artist_id, min(member) AS group_id, count(DISTINCT member) AS group_size
FROM reach GROUP BY artist_id"""

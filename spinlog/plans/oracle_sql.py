"""DuckDB SQL stating what the play-log and chart jobs return.

Each constant is a complete query over tables registered under their own
names (snapshots, stations, chart_specs, ...).  The test suite runs them in
DuckDB and compares with the Spark jobs.  They are written from the job
definitions, independently of the DataFrame code.
"""

# Plays of both document shapes, before de-duplication (with the snapshot day).
SNAPSHOT_PLAYS_CTE = """
WITH docs AS (
  SELECT s.station, s.day, st.feed, TRY_CAST(s.data AS JSON) AS doc
  FROM snapshots s JOIN stations st ON s.station = st.station
),
clock_plays AS (
  SELECT d.station, d.day,
         e.value->>'artist_name' AS artist,
         e.value->>'song_name' AS song,
         CASE WHEN json_type(e.value->'last_played') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(e.value->>'last_played' AS BIGINT) END AS play_time
  FROM docs d, json_each(d.doc, '$.data.songs') e
  WHERE d.feed = 'clock' AND json_type(d.doc, '$.data.songs') = 'ARRAY'
),
range_events AS (
  SELECT d.station, d.day,
         e.value->>'artist' AS artist,
         e.value->>'title' AS song,
         CASE WHEN json_type(e.value->'id') IN ('BIGINT', 'UBIGINT')
                   OR (json_type(e.value->'id') = 'VARCHAR'
                       AND regexp_full_match(e.value->>'id', '[0-9]+'))
              THEN TRY_CAST(e.value->>'id' AS BIGINT) END AS play_time
  FROM docs d, json_each(d.doc, '$.events') e
  WHERE d.feed = 'range' AND json_type(d.doc, '$.events') = 'ARRAY'
),
range_plays AS (
  SELECT * FROM range_events WHERE song IS NOT NULL AND song <> ''
),
plays AS (
  SELECT DISTINCT station, artist, song, play_time FROM (
    SELECT station, artist, song, play_time FROM clock_plays
    UNION ALL
    SELECT station, artist, song, play_time FROM range_plays)
)
"""

CLOCK_SNAPSHOT_PLAYS_SQL = SNAPSHOT_PLAYS_CTE + "SELECT * FROM clock_plays"
RANGE_SNAPSHOT_PLAYS_SQL = SNAPSHOT_PLAYS_CTE + "SELECT * FROM range_plays"
BLANK_TITLE_FILTER_SQL = RANGE_SNAPSHOT_PLAYS_SQL
PLAY_LOG_SQL = SNAPSHOT_PLAYS_CTE + "SELECT * FROM plays"
PLAYS_UNION_SQL = SNAPSHOT_PLAYS_CTE + """
SELECT station, artist, song, play_time, count(*)::BIGINT AS n_copies
FROM (SELECT station, artist, song, play_time FROM clock_plays
      UNION ALL SELECT station, artist, song, play_time FROM range_plays)
GROUP BY ALL
"""

COUNTS_TRAILING_SQL = SNAPSHOT_PLAYS_CTE + """
SELECT station, artist, song, count(*)::BIGINT AS play_count
FROM plays WHERE play_time >= 1516060800 - 7 * 86400
GROUP BY ALL
"""

COUNTS_TRAILING_AS_OF_SQL = SNAPSHOT_PLAYS_CTE + """
SELECT station, artist, song, count(*)::BIGINT AS play_count
FROM plays WHERE play_time BETWEEN 1515456000 - 7 * 86400 AND 1515456000
GROUP BY ALL
"""

COUNTS_YEAR_2017_SQL = SNAPSHOT_PLAYS_CTE + """
SELECT station, artist, song, count(*)::BIGINT AS play_count
FROM plays WHERE play_time BETWEEN 1483228801 AND 1514764801
GROUP BY ALL
"""

COUNTS_YEAR_2018_SQL = SNAPSHOT_PLAYS_CTE + """
SELECT station, artist, song, count(*)::BIGINT AS play_count
FROM plays WHERE play_time BETWEEN 1514764801 AND 1546300801
GROUP BY ALL
"""

COUNTS_YEAR_CALENDAR_SQL = SNAPSHOT_PLAYS_CTE + """
SELECT y.year::INTEGER AS year, station, artist, song, count(*)::BIGINT AS play_count
FROM plays p JOIN (VALUES (2017, 1483228800, 1514764800), (2018, 1514764800, 1546300800))
     y(year, lo, hi) ON p.play_time >= y.lo AND p.play_time < y.hi
GROUP BY ALL
"""

COUNTS_ALL_TIME_SQL = SNAPSHOT_PLAYS_CTE + """
SELECT station, artist, song, count(*)::BIGINT AS play_count FROM plays GROUP BY ALL
"""


def _hash(week: str) -> str:
    return ("('0x' || substr(md5(coalesce(artist, 'None') || coalesce(song, 'None') || "
            f"CAST({week} AS VARCHAR)), 1, 6))::BIGINT")


WEEKLY_TIEBREAK_SQL = SNAPSHOT_PLAYS_CTE + f"""
SELECT artist, song, 2506::BIGINT AS week, {_hash('2506')} AS tiebreak
FROM (SELECT DISTINCT artist, song FROM plays)
"""

_WEEK_COUNTS = """
week_counts AS (
  SELECT station, artist, song, count(*)::BIGINT AS play_count
  FROM plays WHERE play_time >= 1516060800 - 604800 GROUP BY ALL
)
"""

CHART_RANK_ROTATING_SQL = SNAPSHOT_PLAYS_CTE + "," + _WEEK_COUNTS + f"""
SELECT station,
       row_number() OVER (PARTITION BY station ORDER BY play_count DESC, tiebreak,
                          artist ASC NULLS FIRST, song ASC NULLS FIRST)::BIGINT AS rank,
       artist, song, play_count, tiebreak
FROM (SELECT *, {_hash('2506')} AS tiebreak FROM week_counts)
"""

WEEKLY_TOP100_SQL = f"""
SELECT station, rank, artist, song, play_count
FROM ({CHART_RANK_ROTATING_SQL}) WHERE rank <= 100
"""

CHART_TOP_K_SQL = SNAPSHOT_PLAYS_CTE + "," + _WEEK_COUNTS + """
SELECT * FROM (
  SELECT station,
         row_number() OVER (PARTITION BY station ORDER BY play_count DESC,
                            artist ASC NULLS FIRST, song ASC NULLS FIRST)::BIGINT AS rank,
         artist, song, play_count
  FROM week_counts) WHERE rank <= 200
"""

NETWORK_CHART_SQL = SNAPSHOT_PLAYS_CTE + f"""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY play_count DESC, {_hash('2506')},
                            artist ASC NULLS FIRST, song ASC NULLS FIRST)::BIGINT AS rank,
         artist, song, play_count, stations
  FROM (SELECT artist, song, count(*)::BIGINT AS play_count,
               count(DISTINCT station)::BIGINT AS stations
        FROM plays WHERE play_time >= 1516060800 - 604800 GROUP BY ALL))
WHERE rank <= 100
"""

CHART_WEEK_OVER_WEEK_SQL = SNAPSHOT_PLAYS_CTE + f""",
now_counts AS (SELECT station, artist, song, count(*) AS play_count FROM plays
               WHERE play_time >= 1516060800 - 604800 GROUP BY ALL),
before_counts AS (SELECT station, artist, song, count(*) AS play_count FROM plays
                  WHERE play_time BETWEEN 1515456000 - 604800 AND 1515456000 GROUP BY ALL),
now_rank AS (SELECT station, artist, song, row_number() OVER (PARTITION BY station
               ORDER BY play_count DESC, {_hash('2506')}, artist ASC NULLS FIRST,
               song ASC NULLS FIRST) AS r FROM now_counts),
before_rank AS (SELECT station, artist, song, row_number() OVER (PARTITION BY station
               ORDER BY play_count DESC, {_hash('2505')}, artist ASC NULLS FIRST,
               song ASC NULLS FIRST) AS r FROM before_counts)
SELECT coalesce(n.station, b.station) AS station, coalesce(n.artist, b.artist) AS artist,
       CASE WHEN n.station IS NOT NULL THEN n.song ELSE b.song END AS song,
       n.r::BIGINT AS rank_now, b.r::BIGINT AS rank_before,
       (b.r - n.r)::BIGINT AS movement,
       CASE WHEN b.r IS NULL THEN 'new' WHEN n.r IS NULL THEN 'dropped' ELSE 'stayed' END AS status
FROM now_rank n FULL OUTER JOIN before_rank b
  ON n.station = b.station AND n.artist IS NOT DISTINCT FROM b.artist
     AND n.song IS NOT DISTINCT FROM b.song
"""

CHART_BUILD_SQL = SNAPSHOT_PLAYS_CTE + """,
spec_plays AS (
  SELECT c.spec_no, c.tiebreak, c.candidate_limit, p.artist, p.song
  FROM chart_specs c JOIN plays p ON p.station = c.station
  WHERE CASE WHEN c.period = 'all' THEN true
             WHEN c.period = 'week' THEN p.play_time >= 1516060800 - 604800
             ELSE p.play_time BETWEEN epoch(make_date(CAST(c.period AS INTEGER), 1, 1)) + 1
                               AND epoch(make_date(CAST(c.period AS INTEGER) + 1, 1, 1)) + 1 END
),
spec_counts AS (
  SELECT spec_no, tiebreak, candidate_limit, artist, song, count(*)::BIGINT AS play_count
  FROM spec_plays GROUP BY ALL
),
ranked AS (
  SELECT spec_no, candidate_limit, artist, song, play_count,
         row_number() OVER (PARTITION BY spec_no ORDER BY play_count DESC,
           CASE WHEN tiebreak THEN ('0x' || substr(md5(coalesce(artist, 'None') ||
                coalesce(song, 'None') || '2506'), 1, 6))::BIGINT END,
           artist ASC NULLS FIRST, song ASC NULLS FIRST)::BIGINT AS rank
  FROM spec_counts
)
SELECT spec_no, rank, artist, song, play_count FROM ranked
WHERE candidate_limit IS NULL OR rank <= candidate_limit
"""

# ---------------------------------------------------------------------------
# Resolution and publishing.  Name cleaning in DuckDB (RE2) terms.


def _fold(c: str) -> str:
    return f"regexp_replace({c}, '[^\\x00-\\x7F]', '', 'g')"


def _strip(c: str) -> str:
    return f"regexp_replace({c}, '^[ \\t\\n\\r\\x0B\\f]+|[ \\t\\n\\r\\x0B\\f]+$', '', 'g')"


def _title(c: str) -> str:
    return f"regexp_replace({_strip(f'replace({_fold(c)}, ' + chr(39) + 'The ' + chr(39) + ', ' + chr(39) + chr(39) + ')')}, '\\([^)]*\\)', '', 'g')"


CHARTS_CTE = CHART_BUILD_SQL.replace(
    "SELECT spec_no, rank, artist, song, play_count FROM ranked\nWHERE candidate_limit IS NULL OR rank <= candidate_limit\n",
    "") + """,
charts AS (SELECT spec_no, rank, artist, song, play_count FROM ranked
           WHERE candidate_limit IS NULL OR rank <= candidate_limit),
cache_index AS (SELECT artist_key, song_key, min(song_id) AS cached_id FROM track_cache GROUP BY ALL),
lookup AS (
  SELECT c.spec_no, c.rank, c.artist, c.song, k.artist_key, k.song_key, ci.cached_id
  FROM charts c,
       LATERAL (SELECT """ + _fold("c.artist") + " AS artist_key, " + _title("c.song") + """ AS song_key) k
       LEFT JOIN cache_index ci ON ci.artist_key = k.artist_key AND ci.song_key = k.song_key
),
misses AS (
  SELECT artist_key, song_key, count(*)::BIGINT AS n_rows FROM lookup
  WHERE cached_id IS NULL AND artist_key IS NOT NULL AND song_key IS NOT NULL GROUP BY ALL
),
catalog_keys AS (
  SELECT song_id, popularity, lower(""" + _strip(_fold("artist")) + """) AS m_artist,
         lower(""" + _strip(_title("title")) + """) AS c_title
  FROM track_catalog
),
matches AS (
  SELECT artist_key, song_key, song_id, exact_title FROM (
    SELECT m.artist_key, m.song_key, k.song_id, k.c_title = lower(""" + _strip("m.song_key") + """) AS exact_title,
           row_number() OVER (PARTITION BY m.artist_key, m.song_key
             ORDER BY (k.c_title = lower(""" + _strip("m.song_key") + """)) DESC,
                      k.popularity DESC NULLS LAST, k.song_id) AS rn
    FROM misses m JOIN catalog_keys k
      ON k.m_artist = lower(""" + _strip("m.artist_key") + """)
     AND length(lower(""" + _strip("m.song_key") + """)) > 0
     AND starts_with(k.c_title, lower(""" + _strip("m.song_key") + """)))
  WHERE rn = 1
),
resolved AS (
  SELECT l.spec_no, l.rank, l.artist_key, l.song_key,
         coalesce(l.cached_id, m.song_id) AS song_id, l.cached_id IS NOT NULL AS from_cache
  FROM lookup l LEFT JOIN matches m ON l.artist_key = m.artist_key AND l.song_key = m.song_key
  WHERE coalesce(l.cached_id, m.song_id) IS NOT NULL
),
placed AS (
  SELECT * FROM (
    SELECT r.*, row_number() OVER (PARTITION BY r.spec_no ORDER BY r.rank)::BIGINT AS position, s.size
    FROM resolved r JOIN chart_specs s ON r.spec_no = s.spec_no)
  WHERE position <= size
),
targets AS (
  SELECT s.spec_no, s.name,
         coalesce(f.playlist_id, 'new' || substr(sha256(s.name || chr(1) || CAST(s.spec_no AS VARCHAR)), 1, 19)) AS playlist_id,
         f.playlist_id IS NULL AS created
  FROM chart_specs s LEFT JOIN (SELECT name, arg_min(playlist_id, pos) AS playlist_id
                                FROM playlists GROUP BY name) f ON f.name = s.name
),
assembled AS (
  SELECT t.spec_no, t.name, t.playlist_id, t.created,
         coalesce(p.ids, []::VARCHAR[]) AS track_ids, coalesce(len(p.ids), 0)::BIGINT AS n_tracks
  FROM targets t LEFT JOIN (SELECT spec_no, list(song_id ORDER BY position) AS ids
                            FROM placed GROUP BY spec_no) p ON p.spec_no = t.spec_no
),
new_cache_rows AS (
  SELECT song_id, arg_max(artist_key, (spec_no, rank)) AS artist_key,
         arg_max(song_key, (spec_no, rank)) AS song_key
  FROM placed WHERE NOT from_cache GROUP BY song_id
),
new_cache AS (
  SELECT song_id, artist_key, song_key FROM track_cache
  WHERE song_id NOT IN (SELECT song_id FROM new_cache_rows)
  UNION ALL SELECT * FROM new_cache_rows
)
"""

TRACK_CACHE_LOOKUP_SQL = CHARTS_CTE + "SELECT spec_no, rank, artist_key, song_key, cached_id FROM lookup"
TRACK_CACHE_MISSES_SQL = CHARTS_CTE + "SELECT * FROM misses"
SEARCH_REQUESTS_SQL = CHARTS_CTE + """
SELECT artist_key, song_key, 'artist:' || artist_key || ' track:' || song_key || '*' AS query FROM misses
"""
CATALOG_PREFIX_MATCH_SQL = CHARTS_CTE + "SELECT * FROM matches"
TRACK_RESOLVE_SQL = CHARTS_CTE + "SELECT spec_no, rank, song_id, from_cache FROM resolved"
UNRESOLVED_REPORT_SQL = CHARTS_CTE + """
SELECT l.spec_no, l.rank, l.artist, l.song, l.artist_key, l.song_key,
       'artist:' || l.artist_key || ' track:' || l.song_key || '*' AS query,
       CASE WHEN l.artist IS NULL OR l.song IS NULL THEN 'null_name'
            WHEN """ + _strip("l.song_key") + """ = '' THEN 'empty_title' ELSE 'no_match' END AS reason
FROM lookup l ANTI JOIN resolved r ON l.spec_no = r.spec_no AND l.rank = r.rank
"""
TRACK_RESOLUTION_RATE_SQL = CHARTS_CTE + """
SELECT c.spec_no, count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE r.from_cache)::BIGINT AS n_cache,
       count(*) FILTER (WHERE NOT r.from_cache)::BIGINT AS n_catalog,
       count(*) FILTER (WHERE r.spec_no IS NULL)::BIGINT AS n_unresolved,
       (count(r.spec_no) / count(*))::DOUBLE AS resolved_share
FROM charts c LEFT JOIN resolved r ON c.spec_no = r.spec_no AND c.rank = r.rank
GROUP BY c.spec_no
"""
FIRST_N_RESOLVED_SQL = CHARTS_CTE + "SELECT spec_no, position, rank, song_id, from_cache FROM placed"
PLAYLIST_DUPLICATE_TRACKS_SQL = CHARTS_CTE + """
SELECT spec_no, song_id, count(*)::BIGINT AS n_positions,
       list(position ORDER BY position) AS positions, list(rank::BIGINT ORDER BY position) AS ranks
FROM placed GROUP BY spec_no, song_id HAVING count(*) >= 2
"""
PLAYLIST_GET_OR_CREATE_SQL = CHARTS_CTE + "SELECT spec_no, name, playlist_id, created FROM targets"
PLAYLIST_ASSEMBLE_SQL = CHARTS_CTE + "SELECT spec_no, playlist_id, track_ids, n_tracks FROM assembled"
PLAYLIST_PUBLISH_SQL = CHARTS_CTE + """
SELECT spec_no, name, playlist_id, created, track_ids, n_tracks FROM assembled
"""
TRACK_CACHE_UPSERT_SQL = CHARTS_CTE + "SELECT * FROM new_cache"
CACHE_EVICTION_REPORT_SQL = CHARTS_CTE + """
SELECT o.song_id, o.artist_key AS old_artist_key, o.song_key AS old_song_key,
       n.artist_key AS new_artist_key, n.song_key AS new_song_key
FROM track_cache o JOIN new_cache n ON o.song_id = n.song_id
WHERE o.artist_key IS DISTINCT FROM n.artist_key OR o.song_key IS DISTINCT FROM n.song_key
"""

# ---------------------------------------------------------------------------
# Reports over the play log and the store.

_ALL_SNAPSHOT_PLAYS = """,
snapshot_plays AS (
  SELECT station, day, artist, song, play_time FROM clock_plays
  UNION ALL SELECT station, day, artist, song, play_time FROM range_plays
)
"""


def _utc_date(c: str) -> str:
    return f"(DATE '1970-01-01' + CAST(floor({c} / 86400) AS INTEGER))"


STATION_DAILY_PLAYS_SQL = SNAPSHOT_PLAYS_CTE + f"""
SELECT station, play_day, sum(n)::BIGINT AS n_plays, count(*)::BIGINT AS n_songs
FROM (SELECT station, {_utc_date('play_time')} AS play_day, artist, song, count(*) AS n
      FROM plays WHERE play_time IS NOT NULL GROUP BY ALL)
GROUP BY station, play_day
"""

DUPLICATE_PLAY_REPORT_SQL = SNAPSHOT_PLAYS_CTE + _ALL_SNAPSHOT_PLAYS + """
SELECT station, artist, song, play_time, count(*)::BIGINT AS n_copies,
       min(day) AS first_day, max(day) AS last_day
FROM snapshot_plays GROUP BY station, artist, song, play_time HAVING count(*) >= 2
"""

FUTURE_PLAYS_SQL = SNAPSHOT_PLAYS_CTE + """
SELECT station, artist, song, play_time, (play_time - 1515456000)::BIGINT AS seconds_ahead
FROM plays WHERE play_time > 1515456000
"""

PRE_DAY_PLAYS_SQL = SNAPSHOT_PLAYS_CTE + _ALL_SNAPSHOT_PLAYS + f"""
SELECT station, day, count(*)::BIGINT AS n_plays,
       count(*) FILTER (WHERE {_utc_date('play_time')} < day)::BIGINT AS n_before,
       count(*) FILTER (WHERE {_utc_date('play_time')} > day)::BIGINT AS n_after
FROM snapshot_plays WHERE play_time IS NOT NULL GROUP BY station, day
"""

SNAPSHOT_GAPS_SQL = """
SELECT station, (prev_day + 1)::DATE AS gap_start, (day - 1)::DATE AS gap_end,
       (day - prev_day - 1)::BIGINT AS n_days
FROM (SELECT station, day, lag(day) OVER (PARTITION BY station ORDER BY day) AS prev_day
      FROM (SELECT DISTINCT station, day FROM snapshots))
WHERE day - prev_day > 1
"""

NEW_ADDS_SQL = SNAPSHOT_PLAYS_CTE + """
SELECT * FROM (
  SELECT station, artist, song, min(play_time) AS first_play,
         count(*) FILTER (WHERE play_time BETWEEN 1516060800 - 604800 AND 1516060800)::BIGINT
           AS plays_since
  FROM plays GROUP BY station, artist, song)
WHERE first_play BETWEEN 1516060800 - 604800 AND 1516060800
"""

STATION_OVERLAP_SQL = SNAPSHOT_PLAYS_CTE + """,
week_songs AS (
  SELECT DISTINCT station, artist, song FROM plays
  WHERE play_time BETWEEN 1516060800 - 604800 AND 1516060800
),
sizes AS (SELECT station, count(*) AS n FROM week_songs GROUP BY station),
shared AS (
  SELECT a.station AS station_a, b.station AS station_b, count(*) AS shared
  FROM week_songs a JOIN week_songs b
    ON a.artist IS NOT DISTINCT FROM b.artist AND a.song IS NOT DISTINCT FROM b.song
   AND a.station < b.station
  GROUP BY ALL
)
SELECT s.station_a, s.station_b, s.shared::BIGINT AS shared,
       (s.shared / (na.n + nb.n - s.shared))::DOUBLE AS jaccard
FROM shared s JOIN sizes na ON na.station = s.station_a JOIN sizes nb ON nb.station = s.station_b
"""

ASCII_FOLD_SQL = SNAPSHOT_PLAYS_CTE + f"""
SELECT artist, song, {_fold('artist')} AS artist_ascii, {_fold('song')} AS song_ascii
FROM (SELECT DISTINCT artist, song FROM plays WHERE artist IS NOT NULL AND song IS NOT NULL)
"""

TITLE_NORMALIZE_SQL = SNAPSHOT_PLAYS_CTE + f"""
SELECT song, {_title('song')} AS song_key
FROM (SELECT DISTINCT song FROM plays WHERE song IS NOT NULL)
"""

TITLE_NORMALIZE_TRIMMED_SQL = SNAPSHOT_PLAYS_CTE + f"""
SELECT song, {_strip(_title('song'))} AS song_key
FROM (SELECT DISTINCT song FROM plays WHERE song IS NOT NULL)
"""

SQL_VIEWS_SQL = SNAPSHOT_PLAYS_CTE + """
SELECT 'snapshots' AS name, 'table' AS kind, (SELECT count(*) FROM snapshots)::BIGINT AS n_rows
UNION ALL SELECT 'track_cache', 'table', (SELECT count(*) FROM track_cache)::BIGINT
UNION ALL SELECT 'songs_clock', 'view', (SELECT count(*) FROM clock_plays)::BIGINT
UNION ALL SELECT 'songs_range', 'view', (SELECT count(*) FROM range_plays)::BIGINT
UNION ALL SELECT 'songs', 'view', (SELECT count(*) FROM plays)::BIGINT
UNION ALL SELECT 'last_week_songs', 'view', (SELECT count(*) FROM (SELECT DISTINCT station, artist, song
  FROM plays WHERE play_time >= 1516060800 - 604800))::BIGINT
UNION ALL SELECT 'top_songs_2017', 'view', (SELECT count(*) FROM (SELECT DISTINCT station, artist, song
  FROM plays WHERE play_time BETWEEN 1483228801 AND 1514764801))::BIGINT
UNION ALL SELECT 'top_songs_2018', 'view', (SELECT count(*) FROM (SELECT DISTINCT station, artist, song
  FROM plays WHERE play_time BETWEEN 1514764801 AND 1546300801))::BIGINT
UNION ALL SELECT 'top_songs_all_time', 'view', (SELECT count(*) FROM (SELECT DISTINCT station, artist, song
  FROM plays))::BIGINT
"""

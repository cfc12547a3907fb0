"""DuckDB SQL stating what the jobs over the whole play log return.

Written from the job definitions, as in ``oracle_sql``; the test suite compares
the Spark jobs with them.
"""

from spinlog.plans.landing_sql import over_updated_store
from spinlog.plans.oracle_sql import CHARTS_CTE, PLAY_LOG_SQL, SNAPSHOT_PLAYS_CTE

_WEEKS = """,
weeks AS (SELECT 1516060800 - 604800 * k AS chart_time FROM range(0, 600) r(k)),
weekly AS (
  SELECT p.station, w.chart_time::BIGINT AS chart_time, p.artist, p.song, count(*)::BIGINT AS play_count
  FROM plays p JOIN weeks w ON p.play_time BETWEEN w.chart_time - 604800 AND w.chart_time
  GROUP BY ALL
)"""

_HISTORY = _WEEKS + """,
history AS (
  SELECT station, chart_time, row_number() OVER (PARTITION BY station, chart_time ORDER BY play_count DESC,
           ('0x' || substr(md5(coalesce(artist, 'None') || coalesce(song, 'None') || (chart_time // 604800)::VARCHAR), 1, 6))::BIGINT,
           artist NULLS FIRST, song NULLS FIRST)::BIGINT AS rank, artist, song, play_count
  FROM weekly
)"""

CHART_HISTORY_SQL = SNAPSHOT_PLAYS_CTE + _HISTORY + "SELECT * FROM history"

# A run ends where the song is missing from the station's next chart.
CHART_TRENDS_SQL = SNAPSHOT_PLAYS_CTE + _HISTORY + """,
top AS (SELECT *, dense_rank() OVER (PARTITION BY station ORDER BY chart_time) AS turn FROM history WHERE rank <= 100),
ends AS (
  SELECT *, turn - lag(turn, 1, -1) OVER song > 1 AS starts FROM top
  WINDOW song AS (PARTITION BY station, artist, song ORDER BY turn)
),
runs AS (SELECT *, sum(starts::INT) OVER (PARTITION BY station, artist, song ORDER BY turn) AS run FROM ends),
lengths AS (SELECT station, artist, song, run, count(*) AS n FROM runs GROUP BY ALL),
longest AS (SELECT station, artist, song, max(n)::BIGINT AS longest_run, count(*)::BIGINT - 1 AS returns FROM lengths GROUP BY ALL)
SELECT t.station, t.artist, t.song, min(chart_time)::BIGINT AS first_chart, max(chart_time)::BIGINT AS last_chart, count(*)::BIGINT AS weeks,
       min(rank)::BIGINT AS peak_rank, arg_min(chart_time, (rank, chart_time))::BIGINT AS peak_chart, any_value(longest_run) AS longest_run, any_value(returns) AS returns
FROM top t JOIN longest l ON t.station = l.station AND t.artist IS NOT DISTINCT FROM l.artist AND t.song IS NOT DISTINCT FROM l.song
GROUP BY t.station, t.artist, t.song
"""

STATION_ROTATION_DEPTH_SQL = SNAPSHOT_PLAYS_CTE + _WEEKS + """,
summed AS (
  SELECT station, chart_time, sum(play_count) OVER w AS n_plays, count(*) OVER w AS n_songs,
         row_number() OVER (w ORDER BY play_count DESC) AS songs,
         sum(play_count) OVER (w ORDER BY play_count DESC ROWS UNBOUNDED PRECEDING) AS reached
  FROM weekly WINDOW w AS (PARTITION BY station, chart_time)
)
SELECT station, chart_time, any_value(n_plays)::BIGINT AS n_plays, any_value(n_songs)::BIGINT AS n_songs,
       min(songs) FILTER (reached * 2 >= n_plays)::BIGINT AS songs_50, min(songs) FILTER (reached * 10 >= n_plays * 9)::BIGINT AS songs_90
FROM summed GROUP BY station, chart_time
""".replace("OVER (w ORDER", "OVER (PARTITION BY station, chart_time ORDER")

# Every distinct name takes the place of a chart row, so that all of them are resolved.
TRACK_AIRPLAY_SQL = CHARTS_CTE.replace("""charts AS (SELECT spec_no, rank, artist, song, play_count FROM ranked
           WHERE candidate_limit IS NULL OR rank <= candidate_limit)""", """charts AS (
  SELECT row_number() OVER ()::BIGINT AS spec_no, 1::BIGINT AS rank, artist, song, 0 AS play_count
  FROM (SELECT DISTINCT artist, song FROM plays))""") + """
SELECT r.song_id, count(*)::BIGINT AS n_plays, count(DISTINCT p.station)::BIGINT AS n_stations, count(DISTINCT c.spec_no)::BIGINT AS n_names,
       min(p.play_time) AS first_play, max(p.play_time) AS last_play
FROM plays p JOIN charts c ON p.artist IS NOT DISTINCT FROM c.artist AND p.song IS NOT DISTINCT FROM c.song
     LEFT JOIN resolved r ON r.spec_no = c.spec_no
GROUP BY r.song_id
"""

_NEW_LOG = over_updated_store(PLAY_LOG_SQL)

PLAY_LOG_CHANGES_SQL = f"""
SELECT *, 'added' AS change FROM (SELECT * FROM ({_NEW_LOG}) EXCEPT SELECT * FROM ({PLAY_LOG_SQL}))
UNION ALL
SELECT *, 'removed' AS change FROM (SELECT * FROM ({PLAY_LOG_SQL}) EXCEPT SELECT * FROM ({_NEW_LOG}))
"""
